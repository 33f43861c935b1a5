"""Keyed operators: keep one row per key, top-n, key differences, overlays.

Where a per-key choice can be written as an aggregate (``min_by`` over a
rank struct) it is, so Spark combines map-side before the shuffle and a hot
key - one that holds a third of the rows - is reduced on every partition
instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType, DateType

Order = Sequence[tuple[str, str]]  # (column name, "asc" | "desc")


def _rank_struct(df: DataFrame, order: Order) -> Column | None:
    """A struct that sorts ascending in the requested order, or None if it cannot be built.

    Ascending parts sort nulls first and descending parts nulls last, as
    Spark's ``orderBy`` does. Descending text cannot be negated, so orders
    that need it fall back to a window.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        t = types.get(name)
        if direction == "asc":
            parts += [c.isNotNull().alias(f"n{i}"), c.alias(f"v{i}")]
        else:
            if isinstance(t, NumericType):
                neg = -c
            elif isinstance(t, TimestampNTZType):
                neg = -F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c)
            elif isinstance(t, TimestampType):
                neg = -F.unix_micros(c)
            elif isinstance(t, DateType):
                neg = -F.unix_date(c)
            else:
                return None
            parts += [c.isNull().alias(f"n{i}"), neg.alias(f"v{i}")]
    return F.struct(*parts)


def keep_one(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """One row per key: the first in ``order``.

    Written as ``min_by(row, rank)``, a partial aggregate, when the order
    allows; otherwise ``row_number() == 1`` over a window.
    """
    cols = df.columns
    if order and all(d == "desc" for _, d in order):
        payload = [c for c in cols if c not in keys]
        if payload:
            rank_desc = F.struct(*[F.col(n).alias(f"v{i}") for i, (n, _) in enumerate(order)])
            picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), rank_desc).alias("_kept"))
            return picked.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in payload]).select(*cols)
    rank = _rank_struct(df, order)
    if rank is not None:
        payload = [c for c in cols if c not in keys]
        if not payload:
            return df.select(*keys).distinct()
        picked = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), rank).alias("_kept"))
        return picked.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in payload]).select(*cols)
    w = Window.partitionBy(*keys).orderBy(*[F.col(n).asc_nulls_first() if d == "asc" else F.col(n).desc_nulls_last()
                                            for n, d in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def newest_n(df: DataFrame, by: Sequence[str], order: Order, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per group in ``order``, numbered from 1.

    For ``n`` under Spark's window-group-limit threshold the optimizer adds a
    per-partition limit before the shuffle, so each task ships at most ``n``
    rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_first() if d == "asc" else F.col(c).desc_nulls_last()
                                          for c, d in order])
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def key_difference(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``left`` that ``right`` lacks (an anti join)."""
    return left.select(*keys).distinct().join(right.select(*keys), list(keys), "left_anti")


def key_intersection(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys on both sides."""
    return left.select(*keys).intersect(right.select(*keys))


def restrict_to_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key appears in ``keys_df`` (a semi join; replaces pasted IN-lists)."""
    return df.join(keys_df.select(*on), list(on), "left_semi")


def union_feeds(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name; columns missing from a frame become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def overlay(base: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed union in which ``updates`` wins for the keys it carries."""
    kept = base.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


def purge_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key is not in ``keys_df``."""
    return df.join(keys_df.select(*on), list(on), "left_anti")


def key_multiplicity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows and distinct rows per key."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))


def time_slice(df: DataFrame, ts: str, as_of: str | None = None, lookback_hours: int | None = None,
               grace_hours: int = 0, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows whose ``ts`` lies strictly inside a window.

    Either a fixed range (``start``/``end``, each optional) or a trailing
    window of ``lookback_hours`` before ``as_of`` minus a ``grace_hours``
    period at the recent end. Bounds are literals, so Catalyst pushes them
    into the scan.
    """
    c = F.col(ts)

    def lit(v):
        return F.lit(v).cast("timestamp_ntz")

    if as_of is not None and lookback_hours is not None:
        lo = F.timestamp_add("HOUR", F.lit(-lookback_hours), lit(as_of))
        hi = F.timestamp_add("HOUR", F.lit(-grace_hours), lit(as_of))
        return df.filter((c > lo) & (c < hi))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c > lit(start))
    if end is not None:
        cond = cond & (c < lit(end))
    return df.filter(cond)


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Keys holding at least ``min_rows`` rows (a partial aggregate; at most ``rows / min_rows`` keys)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") >= min_rows).select(*keys)


def hot_split_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                   min_rows: int = 1_000_000, max_hot: int = 100_000) -> DataFrame:
    """Join where a few keys of ``big`` may hold a large share of its rows.

    Hot keys (``min_rows`` rows or more) are found first; their number is
    bounded by ``rows / min_rows`` and checked against ``max_hot``. Rows of
    ``big`` with a hot key meet a broadcast of ``small``'s rows for those
    keys, so they never enter a shuffle; all other rows take the ordinary
    shuffled join. Supports inner, left, left_semi and left_anti joins. When
    there are no hot keys, or too many to broadcast, it is a plain join.
    """
    keys = list(keys)
    hot = hot_keys(big, keys, min_rows).cache()
    n = hot.count()
    if n == 0 or n > max_hot:
        return big.join(small, keys, how)
    hot_b = F.broadcast(hot)
    small_hot = small.join(hot_b, keys, "left_semi")
    hot_part = big.join(hot_b, keys, "left_semi").join(F.broadcast(small_hot), keys, how)
    cold_part = big.join(hot_b, keys, "left_anti").join(small, keys, how)
    return hot_part.unionByName(cold_part)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``max_rows`` rows, else unchanged.

    The count is one small action; it is the size check that lets a join
    skip shuffling its large side.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
