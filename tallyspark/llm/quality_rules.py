"""Quality rules by host: a host whose documents mostly fail loses all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .exact_dedup import normalized
from .storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WORST_RATE = 0.5
# Scripts whose texts put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text, the first included.

    Only texts with an equal pair of window hashes go on to sort the windows with their places, which makes equal
    ones neighbours: n log n, without a shuffle.
    """
    def places(s: Column) -> Column:
        same = lambda x, k, other: F.coalesce(F.get(s, k + other)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, k, -1) | same(x, k, 1)), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        widths = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      let(placed, lambda s: let(places(s), covered))).otherwise(F.lit(0).cast("long"))

    hashes = let(words, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda word, i: (
        F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)))))
    return let(hashes, count)


def document_measures(documents: DataFrame) -> DataFrame:
    """(doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, failed) per document.

    A null text has no words. A document fails the base rules with under 50 words, or when over half of its words lie
    in repeated three-word windows. ``failed`` also holds for over one symbol in ten words, words of under 3 or over
    10 characters on average, and texts of which over half of the lines repeat an earlier one. The length of words isn't
    judged where half of the characters or more belong to scripts without spaces.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.col("source").alias("host"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = rows.select(
        "doc_id", "host", "text", F.length(normalized("text")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (
            F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        let(words_of(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                        repeated_words(w).alias("n_repeat_words"))).alias("w"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    odd_words = (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 10 * F.col("n_words"))
    spaced = 2 * F.regexp_count("text", F.lit(UNSPACED)) < F.col("word_chars")
    junk = ((10 * F.col("n_symbols") > F.col("n_words")) | (2 * F.col("n_dup_lines") > F.col("n_lines"))
            | F.when(odd_words, spaced).otherwise(False))
    return (measured.select("doc_id", "host", "text", "w.n_words", "word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines",
                            "w.n_repeat_words")
            .withColumn("base_failed", failed).withColumn("failed", F.col("base_failed") | junk).drop("n_lines", "text"))


def host_rates(measures: DataFrame) -> DataFrame:
    """(host, n, failures, rate): each host's failure rate by all rules, shrunk by a beta prior fitted to all hosts.

    The prior's mean and strength follow from the mean and variance of the hosts' own rates, so a host with
    few documents is judged mostly by what is usual, and one with many by its own record.
    """
    hosts = stored(measures.groupBy("host").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum(F.col("failed").cast("long")).alias("failures")), "host-rates")
    own = F.col("failures") / F.col("n")
    mean, spread, noise = hosts.agg(F.avg(own), F.var_pop(own), F.avg(1 / F.col("n"))).first()
    mean = min(max(mean or 0.0, 1e-3), 1 - 1e-3)
    between = max((spread or 0.0) - mean * (1 - mean) * (noise or 0.0), 1e-4)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("failures") + mean * strength) / (F.col("n") + strength)
    return hosts.withColumn("rate", shrunk)


def judge_documents(documents: DataFrame, worst_rate: float = WORST_RATE) -> DataFrame:
    """The measures of each document with its host's shrunk failure rate and whether it is kept.

    A document is kept if it passes the base rules itself and its host's rate is at most ``worst_rate``; the other rules
    count towards the host's rate only. Documents without a host are judged as one host. Takes ``doc_id``, ``text`` and ``source`` (the host); other columns are ignored.
    An empty table gives an empty result.
    """
    measures = stored(document_measures(documents), "document-measures")
    rates = stored(host_rates(measures).select(F.col("host").alias("_host"), F.col("rate").alias("host_rate")),
                   "host-verdicts")
    return (measures.join(rates, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= worst_rate)))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures, and whether its own text and its host's record let it stay."""
    judged = judge_documents(read_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host", "host_rate")
