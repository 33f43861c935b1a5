"""Unigram segmentation of UTF-8 text into SentencePiece pieces: a double-array trie and a batched Viterbi search.

A space stands for the whitespace marker of the pieces. No piece crosses from a word into a following space, so
each run of spaces with the word after it is segmented by itself. The distinct runs of a slice of text advance
together, one byte position at a time; the few very long ones are walked one by one.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from .shingles import span_hashes

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
#: Runs of more bytes than this are searched one by one, as too few others are left to advance with them.
LONG_RUN = 200
_SPACE = 0x20
_CHAR_BYTES = np.ones(256, dtype=np.int64)
_CHAR_BYTES[0xC0:0xE0], _CHAR_BYTES[0xE0:0xF0], _CHAR_BYTES[0xF0:0xF8] = 2, 3, 4


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``value`` of a double-array trie: from state s, byte c leads to t = base[s] + c if check[t] == s."""
    children: list[dict[int, int]] = [{}]
    values = [-1]
    for word, value in words.items():
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                values.append(-1)
            node = children[node][byte]
        values[node] = value
    room = 2 * len(children) + 1024
    used = bytearray(room)
    used[0] = 1
    base, check, value = np.zeros(room, np.int32), np.full(room, -1, np.int32), np.full(room, -1, np.int32)
    waiting = [(0, 0)]
    for node, state in waiting:
        value[state] = values[node]
        if not (steps := children[node]):
            continue
        first, *rest = sorted(steps)
        spot = used.find(0, first + 1)
        while any(used[spot - first + byte] for byte in rest):
            spot = used.find(0, spot + 1)
        base[state] = spot - first
        for byte, child in steps.items():
            used[spot - first + byte] = 1
            check[spot - first + byte] = state
            waiting.append((child, spot - first + byte))
    return base, check, value


def _separated(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs one after another with a zero byte behind each, where every trie walk ends; and where they begin."""
    begins = np.r_[0, np.cumsum(sizes + 1)]
    runs = np.zeros(begins[-1], dtype=np.uint8)
    places = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)
    runs[places] = raw[places + np.repeat(starts - begins[:-1], sizes)]
    return runs, begins[:-1]


@dataclass
class Pieces:
    """A vocabulary ready for segmentation; all of it is bounded by the number of pieces."""

    texts: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def segment(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the texts between the offsets, and each text's first position among them.

        Every text that isn't empty must begin with a space.
        """
        space = raw == _SPACE
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(opens)
        sizes = np.diff(np.r_[starts, len(raw)])
        _, first, same = np.unique(span_hashes(raw, starts, starts + sizes), return_index=True, return_inverse=True)
        runs, begins = _separated(raw, starts[first], sizes[first])
        source = np.arange(len(raw)) + np.repeat(begins[same] - starts, sizes)
        if not np.array_equal(runs[source], raw):  # two runs share a hash
            first = np.arange(len(starts))
            runs, begins = _separated(raw, starts, sizes)
            source = np.arange(len(raw)) + np.repeat(begins - starts, sizes)
        ids = self._best_ids(runs, begins, sizes[first])[source]
        chosen = ids >= 0
        return ids[chosen], np.r_[0, np.cumsum(chosen)][offsets]

    def _best_ids(self, runs: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of the best path through each run, each at its piece's first byte; -1 elsewhere."""
        ids = np.full(len(runs), -1, dtype=np.int32)
        long = sizes > LONG_RUN
        for begin, size in zip(begins[long].tolist(), sizes[long].tolist()):
            self._walk(runs[begin:begin + size + 1].tobytes(), ids[begin:begin + size])
        begins, sizes = begins[~long], sizes[~long]
        piece, origin = self._search(runs, begins, sizes)
        last = begins + sizes - 1
        while len(last):
            first = origin[last]
            ids[first] = piece[last]
            spelled = np.flatnonzero(piece[last] < 0)
            for step in range(4):
                at = first[spelled] + step
                at = at[at <= last[spelled]]
                ids[at] = self.byte_ids[runs[at]]
            more = first > begins
            last, begins = first[more] - 1, begins[more]
        return ids

    def _walk(self, run: bytes, ids: np.ndarray) -> None:
        """Set the ids of the best path through one run, which ends in a zero byte; memory grows with its length."""
        base, check, value = memoryview(self.base), memoryview(self.check), memoryview(self.value)
        scores, unknown, size = memoryview(self.scores), float(self.scores.min()) - UNKNOWN_PENALTY, len(run) - 1
        score = array("d", [-math.inf]) * (size + 1)
        piece, origin = array("i", [-1]) * (size + 1), array("q", [0]) * (size + 1)
        score[0] = 0.0
        for begin in range(size):
            so_far = score[begin]
            if so_far == -math.inf:
                continue
            first = base[0] + run[begin]
            if check[first] != 0 or value[first] < 0:
                end = min(begin + int(_CHAR_BYTES[run[begin]]), size)
                if so_far + unknown > score[end]:
                    score[end], piece[end], origin[end] = so_far + unknown, -1, begin
            state, end = 0, begin
            while check[target := base[state] + run[end]] == state:
                state, end = target, end + 1
                if (found := value[state]) >= 0 and so_far + scores[found] > score[end]:
                    score[end], piece[end], origin[end] = so_far + scores[found], found, begin
        end = size
        while end:
            begin = origin[end]
            if piece[end] < 0:
                ids[begin:end] = self.byte_ids[list(run[begin:end])]
            else:
                ids[begin] = piece[end]
            end = begin

    def _search(self, runs: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte, the last piece of the best path of its run up to there, and the piece's first byte."""
        score = np.full(len(runs), -np.inf)
        piece, origin = np.full(len(runs), -1, np.int32), np.zeros(len(runs), np.int32)

        def offer(end: np.ndarray, total: np.ndarray, ids: np.ndarray | int, begin: np.ndarray) -> None:
            better = np.flatnonzero(total > score[end])
            end = end[better]
            score[end], origin[end] = total[better], begin[better]
            piece[end] = ids if isinstance(ids, int) else ids[better]

        unknown = self.scores.min() - UNKNOWN_PENALTY
        spell = self.value[np.maximum(self.base[0] + np.arange(256), 0)] < 0
        spell |= self.check[self.base[0] + np.arange(256)] != 0
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = begins[order].astype(np.int32), sizes[order]
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
        for step, count in enumerate(active):
            begin = begins[:count] + np.int32(step)
            so_far = score[begin - 1] if step else np.zeros(count)
            if step:
                reached = np.flatnonzero(so_far > -np.inf)
                begin, so_far = begin[reached], so_far[reached]
            odd = np.flatnonzero(spell[runs[begin]])
            if len(odd):
                width = np.minimum(_CHAR_BYTES[runs[begin[odd]]], sizes[:count][reached[odd] if step else odd] - step)
                offer(begin[odd] + width - 1, so_far[odd] + unknown, -1, begin[odd])
            state, at, live = np.zeros(len(begin), np.int32), begin, np.arange(len(begin))
            while len(at):
                target = self.base[state] + runs[at]
                known = np.flatnonzero(self.check[target] == state)
                state, at, live = target[known], at[known], live[known]
                ids = self.value[state]
                stops = np.flatnonzero(ids >= 0)
                ids, source = ids[stops], live[stops]
                offer(at[stops], so_far[source] + self.scores[ids], ids, begin[source])
                at = at + np.int32(1)
        return piece, origin

    def join(self, ids: Sequence[int]) -> str:
        """The text of a sequence of piece ids, without the space that encoding puts in front."""
        return b"".join([self.texts[i] for i in ids])[1:].decode("utf-8", "replace")


def load_pieces(model: bytes) -> Pieces:
    """Read a serialised SentencePiece model.

    A unigram model has log scores. A merge model has ranks instead, which become log scores by Zipf's law: the
    score of the piece of rank r is -log(1 + r).
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    parsed = proto.ModelProto.FromString(model)
    kind = proto.ModelProto.SentencePiece
    scores = np.array([p.score for p in parsed.pieces], dtype=np.float64)
    if parsed.trainer_spec.model_type != proto.TrainerSpec.UNIGRAM:
        scores = -np.log1p(np.maximum(-scores, 0))
    texts, words, byte_ids = [], {}, np.full(256, parsed.trainer_spec.unk_id, np.int32)
    for i, p in enumerate(parsed.pieces):
        text = p.piece.replace(MARKER, " ").encode()
        if p.type == kind.BYTE:
            byte_ids[int(p.piece[3:5], 16)] = i
            text = bytes([int(p.piece[3:5], 16)])
        elif p.type in (kind.NORMAL, kind.USER_DEFINED):
            words[text] = i
        else:
            text = b""
        texts.append(text)
    usable = np.fromiter(words.values(), np.int64)
    scores[np.setdiff1d(np.arange(len(scores)), usable)] = scores[usable].min()
    return Pieces(texts, scores, byte_ids, *double_array(words))
