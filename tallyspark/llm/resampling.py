"""Draw the documents that look most like a target collection, by importance weights of hashed word runs.

Both collections are counted into the same hash buckets. A bucket that is more common in the target raises the weight of
the documents that use it. Noise with a Gumbel distribution then turns the highest scores into a sample without
replacement in which a document's chance grows with its weight.
"""

from __future__ import annotations

import math
import re
from binascii import crc32
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shingles import parts
from .storage import stored

BUCKETS = 10_000
MOST_WORDS = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def spaced_words(text: bytes) -> bytes:
    """The words of a text, each one space apart: ASCII letters in lower case, digits, and characters beyond ASCII."""
    return SEPARATORS.sub(b" ", text.lower()).strip()


def run_pattern(words: int) -> regex.Pattern:
    """Matches a run of ``words`` whole words in spaced text; overlapped matching then starts one run at each word."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def word_runs(texts: DataFrame, most_words: int = MOST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, runs) per text: the hash bucket of each run of 1 to ``most_words`` words, repeats included."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [run_pattern(words) for words in range(1, most_words + 1)]
        for batch in parts(batches):
            counts, found = [], [np.zeros(0, np.int32)]
            for text in batch.column(1):
                spaced = spaced_words(text.as_py() or b"")
                counts.append(spaced.count(b" ") + 1 if spaced else 0)
                found.append(np.fromiter((crc32(run[0]) % buckets for pattern in patterns
                                          for run in pattern.finditer(spaced, overlapped=True)), np.int32))
            ends = pa.array(np.cumsum([len(runs) for runs in found], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()),
                                              pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))],
                                             ["doc_id", "n_words", "runs"])

    return texts.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        scan, "doc_id long, n_words long, runs array<int>")


def bucket_counts(runs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts. The tasks count first, so the driver gets one number per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = (runs.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
            .toPandas())
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm, in thousandths, of how much more often each bucket occurs in the target than in the corpus."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def mean_gains(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) per document; the weight is the mean gain of its runs, or 0 without any."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy().astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(gains[batch.column(2).flatten().to_numpy()])])
            ends = np.cumsum(lengths)
            weights = (sums[ends] - sums[ends - lengths]) // np.maximum(lengths, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lengths), pa.array(weights)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return runs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Noise in thousandths that a document gets in every run with the same seed."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    number = F.conv(F.left(F.sha2(key.cast("binary"), 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32)))


def ranked_draw(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... by falling ``score`` for the drawn ``percent`` of documents with enough words, else null.

    Scores are whole numbers that span some tens of thousands, so their counts fix each score's first rank and the
    lowest drawn score. Only documents of one score are put in order together.
    """
    able = F.col("n_words") >= least_words
    counts = sorted(((r.score, r.n) for r in scored.filter(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
                     .collect()), reverse=True)
    draws, above, first = percent * sum(n for _, n in counts) // 100, 0, []
    for score, n in counts:
        if above >= draws:
            break
        first.append((score, True, above))
        above += n
    higher = scored.sparkSession.createDataFrame(first, "score long, _able boolean, _above long")
    place = F.row_number().over(Window.partitionBy("score", "_able").orderBy("doc_id")) + F.col("_above")
    return (scored.withColumn("_able", able).join(F.broadcast(higher), ["score", "_able"], "left")
            .withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")).cast("long"))
            .select(*scored.columns, "rank"))


def resampled(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              most_words: int = MOST_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words``, all long.

    Takes ``doc_id`` and ``text`` of the documents and ``text`` of the target; other columns are ignored. The drawn
    documents have a rank. Nulls and texts without words have no features, weight 0 and no rank. Ties go to the smaller
    ``doc_id``; a row that repeats an id is weighed and ranked on its own. An empty target or table is no error.
    """
    runs = stored(word_runs(documents, most_words, buckets), "word-runs")
    of_target = word_runs(target.select(F.lit(0).alias("doc_id"), "text"), most_words, buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(of_target, buckets))
    scored = stored(mean_gains(runs, gains).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)),
                    "importance-scores")
    return ranked_draw(scored, percent, least_words).select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def draw_documents(documents: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The drawn documents with all their columns; for the options see ``resampled``."""
    drawn = resampled(documents, target, **options).filter("rank is not null").select("doc_id").distinct()
    return documents.join(drawn, "doc_id", "left_semi").select(*documents.columns)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight and rank of every document in a draw of a tenth that looks like the benchmark's texts."""
    return resampled(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
