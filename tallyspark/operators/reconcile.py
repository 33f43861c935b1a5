"""Reconciliation of keys, counts and fields between a source and a target.

Each side is aggregated to one row per key before the join, so repeated keys
are counted rather than multiplied and a hot key costs one row in the join.
Labels partition the union of keys: every key gets exactly one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import eq_folded, present


def reconcile_keys(source: DataFrame, target: DataFrame, keys: Sequence[str],
                   mask: DataFrame | None = None, empty_key: Column | None = None) -> DataFrame:
    """Label each key matched, masked, missing or surplus, with row counts per side.

    ``mask`` lists keys known to be absent on purpose (such as non-primary
    duplicates); it excuses only keys missing from the target. Target rows
    whose key fails ``empty_key``'s presence test are set aside as one
    ``empty_key`` row with null key columns.
    """
    keys = list(keys)
    if empty_key is None:
        empty_key = F.lit(True)
        for k in keys:
            empty_key = empty_key & present(F.col(k))
    src = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows"))
    tgt_all = target.withColumn("_present", empty_key)
    tgt = tgt_all.filter("_present").groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    joined = src.join(tgt, keys, "full_outer")
    if mask is not None:
        joined = joined.join(mask.select(*keys).distinct().withColumn("_masked", F.lit(True)), keys, "left")
    else:
        joined = joined.withColumn("_masked", F.lit(None).cast("boolean"))
    labelled = joined.select(
        *keys,
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.when(F.col("source_rows").isNotNull() & F.col("target_rows").isNotNull(), "matched")
        .when(F.col("source_rows").isNotNull() & F.coalesce("_masked", F.lit(False)), "masked")
        .when(F.col("source_rows").isNotNull(), "missing")
        .otherwise("surplus").alias("status"),
    )
    empty = (tgt_all.filter(~F.col("_present")).agg(F.count(F.lit(1)).alias("target_rows"))
             .filter("target_rows > 0")
             .select(*[F.lit(None).cast("string").alias(k) for k in keys], F.lit(0).cast("bigint").alias("source_rows"),
                     "target_rows", F.lit("empty_key").alias("status")))
    return labelled.unionByName(empty)


def reconcile_counts(source: DataFrame, target: DataFrame, keys: Sequence[str],
                     source_count: str = "source_count", target_count: str = "target_count") -> DataFrame:
    """Compare a per-key count on two sides: missing_key, surplus_key, match, too_low, too_high.

    Both inputs must already hold one row per key.
    """
    keys = list(keys)
    j = source.select(*keys, source_count).join(target.select(*keys, target_count), keys, "full_outer")
    s, t = F.col(source_count), F.col(target_count)
    return j.withColumn(
        "status",
        F.when(t.isNull(), "missing_key")
        .when(s.isNull() & (t > 0), "surplus_key")
        .when(F.coalesce(s, F.lit(0)) == t, "match")
        .when(t < F.coalesce(s, F.lit(0)), "too_low")
        .otherwise("too_high"),
    )


def reconcile_fields(joined: DataFrame, keys: Sequence[str], fields: Sequence[tuple[str, str, str]],
                     equal=eq_folded) -> DataFrame:
    """One row per key and differing field: ``(field, expected, actual)``.

    ``fields`` lists (field name, expected column, actual column) over an
    already joined frame; ``equal`` decides equality (trimmed, case-folded and
    null-equals-empty by default).
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(exp).cast("string").alias("expected"),
                 F.col(act).cast("string").alias("actual"), equal(F.col(exp), F.col(act)).alias("same"))
        for name, exp, act in fields
    ])
    return (joined.select(*keys, F.explode(pairs).alias("d"))
            .filter(~F.col("d.same"))
            .select(*keys, "d.field", "d.expected", "d.actual"))


def record_difference(feed: DataFrame, dim: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Two-way difference of whole records per group: ``side`` missing (feed only) or surplus."""
    cols = [*by, *columns]
    f = feed.select(*cols).distinct()
    d = dim.select(*cols).distinct()
    missing = f.join(d, cols, "left_anti").withColumn("side", F.lit("missing"))
    surplus = d.join(f, cols, "left_anti").withColumn("side", F.lit("surplus"))
    return missing.unionByName(surplus)
