"""Word-shingle sets of whole texts as arrays of 64-bit hashes, computed on Arrow string buffers.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return;
`A`-`Z` are lower-cased. A text's set holds its distinct five-word shingles. A text of one to four words has
one shingle, the whole sequence; a text without words, an empty text and a null have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
SLICE_BYTES = 1 << 20
PART_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
_PLACE = np.random.default_rng(11).integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finalizer of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``PART_ROWS`` rows, so that a worker holds the results of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(start, PART_ROWS)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, grown on demand."""
    if len(_powers["up"]) < size:
        size = max(size, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about a megabyte: first row, bytes, offsets in them."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, raw[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, by differences of one running polynomial."""
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and for each text the index of its first word (with the total at the end)."""
    inside = ~_SPACE[raw]
    before = np.empty(len(raw) + 1, dtype=bool)
    before[0], before[1:] = False, inside
    cuts = offsets[(offsets > 0) & (offsets < len(raw))]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.empty(len(raw) + 1, dtype=bool)
    after[-1], after[:-1] = False, inside
    after[cuts] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return span_hashes(raw, starts, ends, _FOLDED_VALUES), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a string column, in row order."""
    for _, raw, offsets in text_slices(column):
        words, first = word_hashes(raw, offsets)
        full = np.zeros(max(len(words) - WORDS + 1, 0), dtype=np.uint64)
        for place in range(WORDS):
            full += words[place:place + len(full)] * _PLACE[place]
        full = mix(full)
        for begin, end in zip(first[:-1], first[1:]):
            count = end - begin
            if count >= WORDS:
                yield np.unique(full[begin:end - WORDS + 1])
            elif count:
                yield mix((words[begin:end] * _PLACE[:count]).sum(keepdims=True) + np.uint64(count))
            else:
                yield np.zeros(0, dtype=np.uint64)
