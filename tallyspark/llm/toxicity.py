"""Toxicity scores from confirmed toxic texts and unlabelled ones, by non-negative positive-unlabelled learning."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shingles import parts
from .storage import stored, without_ids

#: The weights are fitted on at most this many confirmed and unlabelled texts; all else covers every document.
CONFIRMED, UNLABELLED = 6_000, 18_000
#: Features count if their share among toxic texts is ``CLEAR`` standard errors above chance; with few labels, the best
#: ``FIRST_FEATURES`` need only be ``LIKELY``. There are never more than ``MOST_FEATURES``.
CLEAR, LIKELY, FIRST_FEATURES, MOST_FEATURES = 5, 2, 50, 1_024
REPEATS = (2, 3, 5, 8)
TOXIC_SCORE = 0.7
FOLDS, HELD_OUT = 3, 1
_WORD = re.compile(r"[^\W\d_]+")


def fold(folds: int) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def word_features(text: str) -> set[str]:
    """The text's words, each also by its first 4, 5 and 6 letters, so that unseen endings still count.

    Words with the same first 4 letters are also counted, up to each of ``REPEATS``: a text may mention an insult once,
    where an abusive one heaps them up.
    """
    words = Counter(_WORD.findall(text.lower()))
    starts: Counter = Counter()
    for w, n in words.items():
        starts[w[:4]] += n
    return ({w[:n] for w in words for n in (4, 5, 6)} | {f"{w}." for w in words}
            | {f"{start}*{times}" for start, n in starts.items() if n > 1 for times in REPEATS if n >= times})


@dataclass
class ToxicityModel:
    """Weights of word features; a text's margin is their sum over its features."""

    weights: dict[str, float]

    def margin(self, text: str | None) -> float:
        """To two decimals, so that the margins of any number of texts fit a small histogram."""
        known, found, starts = self.weights.keys(), set(), Counter()
        for w, n in Counter(_WORD.findall((text or "").lower())).items():
            if (start := w[:4]) in self.starts:
                starts[start] += n
                found.update(f for f in (start, w[:5], w[:6], f"{w}.") if f in known)
        found.update(f for start, n in starts.items() for times in REPEATS if n >= times and (f := f"{start}*{times}") in known)
        return round(min(max(sum(self.weights[f] for f in sorted(found)), -30.0), 30.0), 2)

    def __post_init__(self) -> None:
        self.starts = {f.split("*")[0].rstrip(".")[:4] for f in self.weights}


def learn(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.02,
          sparsity: float = 1e-3, seed: int = 1) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier on 0/1 features that minimise the non-negative PU risk.

    With class prior p, the risk is p * E_confirmed[loss(+)] + max(0, E_unlabelled[loss(-)] - p * E_confirmed[loss(-)])
    under logistic loss. Where a batch's estimate of the negative part falls below 0, the step goes up that part
    instead, which keeps the classifier from fitting the unlabelled sample. Small weights are drawn to 0.
    """
    rng = np.random.default_rng(seed)
    w = np.zeros(confirmed.shape[1] + 1, np.float32)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda g: 1 / (1 + np.exp(-np.clip(g, -30, 30)))
    draw = lambda rows, n: np.c_[rows[rng.integers(len(rows), size=n)].astype(np.float32), np.ones(n, np.float32)]
    for step in range(1, steps + 1):
        p, u = draw(confirmed, 300), draw(unlabelled, 900)
        gp, gu = p @ w, u @ w
        negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        grad_negative = u.T @ sigmoid(gu) / len(u) - prior * (p.T @ sigmoid(gp)) / len(p)
        grad = -grad_negative if negative < 0 else grad_negative - prior * (p.T @ sigmoid(-gp)) / len(p)
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        w -= np.float32(rate) * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - sparsity, 0)
    return w[:-1], float(w[-1])


def boundary(margins: np.ndarray, confirmed: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The margin above which a text counts as toxic, without knowing any text that isn't.

    Takes the numbers of confirmed and of unlabelled texts at each of the rising margins. With recall measured on the
    confirmed texts and the share above a cut on the unlabelled ones, the precision is ``prior * recall / share``, so the
    F1 measure can be estimated too. The cut with the largest wins; among near-equal ones, that in the widest gap. If
    all margins are equal, nothing lies above the cut.
    """
    if len(margins) < 2 or not confirmed.sum():
        return float(margins.max(initial=0)) + 10
    cuts, gaps = (margins[1:] + margins[:-1]) / 2, np.diff(margins)
    recall = 1 - np.cumsum(confirmed)[:-1] / confirmed.sum()
    share = 1 - np.cumsum(unlabelled)[:-1] / max(unlabelled.sum(), 1)
    worth = 2 * prior * recall / (prior + share)
    best = np.flatnonzero(worth >= 0.998 * worth.max())
    return float(cuts[best[gaps[best].argmax()]])


def _sample(documents: DataFrame, known: DataFrame, confirmed: int, unlabelled: int) -> DataFrame:
    """(text, confirmed): a bounded number of toxic texts and of any others, chosen by a hash of the id."""
    some = lambda ids, n: ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    toxic = some(known.filter("toxic = 1"), confirmed).withColumn("confirmed", F.lit(True))
    other = some(documents.filter(fold(FOLDS) != HELD_OUT), unlabelled).withColumn("confirmed", F.lit(False))
    chosen = F.broadcast(toxic.unionByName(other))
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").drop("doc_id")


def _telling_features(sample: DataFrame, sizes: dict[bool, int]) -> list[str]:
    """The word features whose share among toxic texts stands out most from the unlabelled ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in parts(batches):
            for text, confirmed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.update((f, confirmed) for f in word_features(text))
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in seen], pa.string()),
                                          pa.array([n if c else 0 for (_, c), n in seen.items()], pa.int64()),
                                          pa.array([0 if c else n for (_, c), n in seen.items()], pa.int64())],
                                         ["feature", "toxic", "other"])

    shares = (sample.select("text", "confirmed").mapInArrow(count, "feature string, toxic long, other long")
              .groupBy("feature").agg((F.sum("toxic") / sizes[True]).alias("a"),
                                      (F.sum("other") / sizes[False]).alias("b")))
    lift = (F.col("a") - F.col("b")) / F.sqrt(F.col("b") + 1 / sizes[True])
    best = (shares.filter(F.col("a") > F.col("b")).select("feature", (lift * sizes[True] ** 0.5).alias("errors"))
            .orderBy(F.desc("errors"), "feature").limit(MOST_FEATURES))
    return [r.feature for i, r in enumerate(best.collect()) if r.errors >= (LIKELY if i < FIRST_FEATURES else CLEAR)]


def train_toxicity(documents: DataFrame, known: DataFrame, prior: float, confirmed: int = CONFIRMED,
                   unlabelled: int = UNLABELLED) -> ToxicityModel:
    """Learn from the known labels. Without a toxic one, or without documents, the model has no weights.

    ``confirmed`` and ``unlabelled`` bound the texts that the weights are fitted on, and so what the submitting process
    gets: a few thousand packed feature rows, whatever the size of the tables.
    """
    sample = stored(_sample(documents, known, confirmed, unlabelled), "toxicity-sample")
    sizes = {r.confirmed: r["count"] for r in sample.groupBy("confirmed").count().collect()}
    if not prior or not sizes.get(True) or not sizes.get(False):
        return ToxicityModel({})
    names = _telling_features(sample, sizes)
    if not names:
        return ToxicityModel({})
    places = {f: i for i, f in enumerate(names)}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            rows = []
            for text in batch.column(0).to_pylist():
                row = np.zeros(len(places), dtype=bool)
                row[[places[f] for f in word_features(text) if f in places]] = True
                rows.append(np.packbits(row).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["bits", "confirmed"])

    packed = sample.select("text", "confirmed").mapInArrow(pack, "bits binary, confirmed boolean").toPandas()
    bits = np.frombuffer(b"".join(packed["bits"]), np.uint8).reshape(len(packed), -1)
    rows, toxic = np.unpackbits(bits, axis=1, count=len(names)), packed["confirmed"].to_numpy(dtype=bool)
    weights, _ = learn(rows[toxic], rows[~toxic], min(prior, 0.99))
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if w})


def text_margins(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, margin) of every whole text; nulls and empty texts have the margin of a text without any word."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            margins = [model.margin(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(margins, pa.float64())], ["doc_id", "margin"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, margin double")


def toxic_above(margins: DataFrame, known: DataFrame, prior: float) -> float:
    """The cut between toxic and clean margins, from a histogram of all documents outside the held-out fold."""
    toxic = known.filter("toxic = 1").select("doc_id").distinct().withColumn("confirmed", F.lit(1))
    counts = (margins.filter(fold(FOLDS) != HELD_OUT).join(toxic, "doc_id", "left").groupBy("margin")
              .agg(F.count("confirmed").alias("confirmed"), F.count(F.lit(1)).alias("documents")).orderBy("margin").toPandas())
    return boundary(*(counts[c].to_numpy() for c in ("margin", "confirmed", "documents")), prior)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every document; from ``TOXIC_SCORE`` on, a text counts as toxic.

    Learns from the labels outside the held-out fold, with the share of toxic rows among them as class prior. Repeated
    rows of a document are scored one by one, and repeated labels count once. Without toxic labels, all scores are near 0.
    """
    known = labels.filter((fold(FOLDS) != HELD_OUT) & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    margins = stored(text_margins(documents, train_toxicity(documents, known, prior)), "toxicity-margins")
    odds = F.exp(F.col("margin") - toxic_above(margins, known, prior)) * TOXIC_SCORE / (1 - TOXIC_SCORE)
    return margins.select("doc_id", (odds / (1 + odds)).alias("score"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC_SCORE``; all their columns stay.

    Rows that share an id go together, if any of their texts is toxic.
    """
    return without_ids(documents, score_toxicity(documents, labels).filter(F.col("score") >= TOXIC_SCORE))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the fold that was never learnt from marked."""
    documents, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    return (score_toxicity(documents, labels)
            .select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))
