"""Piece encoding against the sentencepiece library with the same scores, and an exact round trip."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.pieces import double_array, load_pieces
from tallyspark.llm.piece_encoding import decode_pieces, encode_texts, encoded_documents, read_model


@pytest.fixture(scope="module")
def model():
    return read_model()


def made_up_texts():
    """Invented texts in several scripts, with runs of spaces, control characters, emoji and a very long word."""
    rng = random.Random(4)
    words = ["the", "Thonsh", "ñasquera", "über", "漢字", "😀", "x" * 30, "a1b2", " ", "don't", "é", "\x07"]
    texts = [None, "", " ", "   ", "\n", "a", " a", "a ", "ab" * 20_000, "  two  gaps   here "]
    return texts + [rng.choice([" ", "  ", "\n", ". "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(80)]


def test_same_pieces_as_the_library(spark, model):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    known, parsed = load_pieces(model), proto.ModelProto.FromString(model)
    parsed.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    for piece, score in zip(parsed.pieces, known.scores):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=parsed.SerializeToString())
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = lambda ids: sum(known.scores[i] for i in ids)
    for r in encode_texts(rows, model).collect():
        want = library.encode(texts[r.doc_id] or "")
        assert r.pieces == want or total(r.pieces) == pytest.approx(total(want), rel=1e-5)


def test_long_runs_without_a_space_are_segmented_like_short_ones(model, monkeypatch):
    known, rng = load_pieces(model), random.Random(8)
    text = " " + "".join(rng.choices(["the", "ing", "漢字", "😀", "é", "\x07", "Q", "ction"], k=3_000))
    raw = np.frombuffer(text.encode(), np.uint8)
    alone, _ = known.segment(raw, np.array([0, len(raw)]))
    monkeypatch.setattr("tallyspark.llm.pieces.LONG_RUN", len(raw))
    assert alone.tolist() == known.segment(raw, np.array([0, len(raw)]))[0].tolist()
    assert known.join(alone) == text[1:]


def test_a_million_bytes_without_a_space_take_seconds(model):
    known, rng = load_pieces(model), random.Random(9)
    raw = np.frombuffer((" " + "".join(rng.choices("abcdefghij/+0123", k=1_000_000))).encode(), np.uint8)
    start = time.perf_counter()
    ids, _ = known.segment(raw, np.array([0, len(raw)]))
    assert time.perf_counter() - start < 20
    assert " " + known.join(ids) == raw.tobytes().decode()


def test_round_trip_keeps_other_columns(spark, model):
    rows = spark.createDataFrame([(i, t, [1], t) for i, t in enumerate(made_up_texts())],
                                 "doc_id long, text string, pieces array<int>, decoded string")
    both = decode_pieces(encode_texts(rows, model), model)
    assert sorted(both.columns) == sorted(rows.columns)
    assert both.filter(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0
    assert encode_texts(rows.limit(0), model).collect() == []


def test_odd_documents_survive(spark, data_dir):
    assert encoded_documents(spark, f"{data_dir}/odd").filter("not round_trip or round_trip is null").count() == 0


def test_double_array_finds_exactly_its_words():
    rng = np.random.default_rng(3)
    words = {bytes(rng.integers(1, 9, rng.integers(1, 6)).astype(np.uint8)): i for i in range(500)}
    base, check, value = double_array(words)

    def find(word):
        state = 0
        for byte in word:
            if check[base[state] + byte] != state:
                return -1
            state = base[state] + byte
        return value[state]

    assert all(find(w) == i for w, i in words.items())
    others = [bytes(rng.integers(1, 9, rng.integers(1, 6)).astype(np.uint8)) for _ in range(500)]
    assert all(find(w) == words.get(w, -1) for w in others)
