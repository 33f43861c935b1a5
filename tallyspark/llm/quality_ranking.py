"""Document quality by pairwise ranking: a Bradley-Terry model learnt from good texts preferred to poor ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shingles import parts
from .storage import stored
from .toxicity import fold

LABELLED, PAIRS = 20_000, 200_000
GOOD_SCORE = 0.3
FOLDS, HELD_OUT = 5, 0
MEASURES = ("words", "word_length", "symbols", "exclamations", "capitals", "digits", "repeats", "variety", "lines_again")
_CLASSES = np.zeros((256, 4))
for _column, _bytes in enumerate((b"#*$%&|<>_=~^{}[]\\", b"!", bytes(range(65, 91)), bytes(range(48, 58)))):
    _CLASSES[list(_bytes), _column] = 1


def measure(text: str | None) -> list[float]:
    """``MEASURES`` of a text: its length and word length, shares of odd characters, and how much it repeats itself."""
    data = (text or "").encode()
    words = data.split()
    n = max(len(words), 1)
    symbols, exclamations, capitals, digits = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES
    lines = [line for line in data.split(b"\n") if line.strip()]
    again = sum(a == b for a, b in zip(words, words[1:]))
    return [min(np.log1p(len(words)), 5.0), min(len(data) / n, 20.0) / 5, min(symbols / n, 1.0), min(exclamations / n, 1.0),
            capitals / max(len(data), 1), digits / max(len(data), 1), np.sqrt(again / n),
            np.log1p(len(set(words))) / np.log1p(n), 1 - len(set(lines)) / max(len(lines), 1)]


@dataclass
class RankingModel:
    """A document's strength is a weighted sum of its measures; strengths compare by the logistic of their difference."""

    weights: np.ndarray

    def strength(self, text: str | None) -> float:
        return float(np.dot(measure(text), self.weights))


def learn_preferences(good: np.ndarray, poor: np.ndarray, steps: int = 400, decay: float = 1e-4, seed: int = 1) -> np.ndarray:
    """Weights that make good rows win against poor ones, by logistic loss on the differences of drawn pairs."""
    rng = np.random.default_rng(seed)
    scale = np.r_[good, poor].std(axis=0) + 1e-6
    pairs = (good[rng.integers(len(good), size=PAIRS)] - poor[rng.integers(len(poor), size=PAIRS)]) / scale
    w = np.zeros(pairs.shape[1])
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(pairs @ w, -30, 30)))
        w += 2.0 * (pairs.T @ lost / len(pairs) - decay * w)
    return w / scale


def train_ranking(documents: DataFrame, labels: DataFrame) -> RankingModel:
    """Learn from at most ``LABELLED`` labelled texts outside the held-out fold, chosen by a hash of the id.

    The driver gets their measures only. Without both good and poor labels, all documents are of equal strength.
    """
    known = labels.filter((fold(FOLDS) != HELD_OUT) & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELLED))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            rows = [[float(x) for x in measure(text.as_py())] for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "quality"])

    rows = (documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality")
            .mapInArrow(measured, "x array<double>, quality int").toPandas())
    good, poor = (np.array(rows["x"][rows["quality"] == q].tolist()) for q in (1, 0))
    return RankingModel(learn_preferences(good, poor) if len(good) and len(poor) else np.zeros(len(MEASURES)))


def rank_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, strength, score) of every whole text; nulls count as empty texts.

    The threshold is the quantile of strength, over all labelled documents outside the held-out fold, at the share of
    poor ones among them. ``score`` is the chance to win against a text at the threshold, moved so that the
    threshold itself reads ``GOOD_SCORE``.
    """
    model = train_ranking(documents, labels)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            strengths = [model.strength(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strengths, pa.float64())], ["doc_id", "strength"])

    ranked = stored(documents.select("doc_id", "text").mapInArrow(compare, "doc_id long, strength double"), "strengths")
    known = labels.filter((fold(FOLDS) != HELD_OUT) & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    judged = ranked.join(known, "doc_id")
    poor = judged.agg(F.avg(1 - F.col("quality"))).first()[0] or 0.0
    around = [max(poor - 0.003, 0.0), min(poor + 0.003, 1.0)]
    near = judged.agg(F.percentile_approx("strength", F.array(*map(F.lit, around)), F.lit(100_000))).first()[0] or [0.0]
    offset = float(np.log(GOOD_SCORE / (1 - GOOD_SCORE)) - np.mean(near))
    return ranked.withColumn("score", 1 / (1 + F.exp(-(F.col("strength") + offset))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, with the fold that was never learnt from marked."""
    documents, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    return rank_documents(documents, labels).select(
        "doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
