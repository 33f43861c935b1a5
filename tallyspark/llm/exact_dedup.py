"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import likely_among, stored, without_ids

WHITE_SPACE = " \t\n\x0b\x0c\r"
HEAD_CHARS = 256


def normalized(text: str) -> Column:
    """The text without its ASCII white space; a null counts as empty."""
    return reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit("")), WHITE_SPACE,
                  F.coalesce(F.col(text), F.lit("")))


def text_digest(text: str) -> Column:
    """Lower-case hex SHA-256 of the normalised text in UTF-8."""
    return F.sha2(normalized(text).cast("binary"), 256)


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose key occurs more than once. The keys are written first, so that Spark can split a common one."""
    common = stored(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*keys), "exact-keys")
    return rows.join(common, keys, "left_semi")


def one_row_per_id(documents: DataFrame) -> DataFrame:
    """Of rows with equal ``doc_id``, the one with the most characters, then the smallest text; all columns stay.

    Texts are only shuffled if an id repeats, which a count of the ids tells.
    """
    repeated = stored(documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return documents
    again = documents.join(repeated, "doc_id", "left_semi").select(*documents.columns)
    best = F.struct(-F.coalesce(F.length("text"), F.lit(0)), F.coalesce("text", F.lit("")))
    one = again.groupBy("doc_id").agg(F.min_by(F.struct(*documents.columns), best).alias("_row")).select("_row.*")
    return documents.join(repeated, "doc_id", "left_anti").select(*documents.columns).unionByName(one)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size`` (long), ``kept``.

    Texts are equal when they match after their white space is deleted; nulls are empty texts. Of equal texts,
    the one with the most characters stays, then the smallest ``doc_id``. Takes ``doc_id`` and ``text``; other columns are
    ignored. Rows that repeat an id count as one document, see ``one_row_per_id``.

    The first pass keeps three numbers per text. Only texts whose length and beginning occur more than once get a
    full hash: a broadcast of bounded size tells most others apart inside the scan, so no text is shuffled.
    """
    documents = one_row_per_id(documents.select("doc_id", "text"))
    body = normalized("text")
    size, head = F.length(body).alias("size"), F.xxhash64(F.left(body, F.lit(HEAD_CHARS))).alias("head")
    brief = stored(documents.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), size, head),
                   "exact-brief")
    same_size = stored(_repeated(brief, ["size"]), "exact-sizes")  # so that a common length doesn't stay in one task
    alike = stored(_repeated(same_size, ["size", "head"]), "exact-alike")
    hashed = (likely_among(documents.select("doc_id", "text", size, head), alike, ["size", "head"])
              .select("doc_id", text_digest("text").alias("digest")))
    full = stored(alike.join(hashed, "doc_id"), "exact-full")
    keys = ["size", "head", "digest"]
    groups = stored(full.groupBy(*keys)
                    .agg(F.min_by("doc_id", F.struct(-F.col("chars"), "doc_id")).alias("keep_id"),
                         F.count(F.lit(1)).alias("group_size")).filter("group_size > 1"), "exact-groups")
    members = full.join(groups, keys).select("doc_id", "keep_id", "group_size")
    return (brief.select("doc_id").join(members, "doc_id", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay, one of each group of equal texts; all their columns stay."""
    documents = one_row_per_id(documents)
    return without_ids(documents, exact_duplicates(documents).filter(~F.col("kept")))


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for it, its group's size and its digest."""
    documents = one_row_per_id(read_table(spark, root, "documents").select("doc_id", "text"))
    digests = documents.select("doc_id", text_digest("text").alias("text_sha256"))
    return exact_duplicates(documents).join(digests, "doc_id")
