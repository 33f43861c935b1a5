"""Mix sources to target weights by Poisson replication: each document is repeated a seeded random number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import stored

TEMPERATURE = 0.7
SEED = 20_260_701
LARGEST_MEAN = 500.0


def uniform(*values: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends only on the values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(*values, F.lit(seed)), 11) / F.lit(float(1 << 53))


def poisson_count(mean: Column, u: Column) -> Column:
    """The smallest count whose cumulative Poisson probability exceeds ``u``; ``mean`` is at most ``LARGEST_MEAN``.

    Counts beyond twelve standard deviations over the mean have no probability in double precision.
    """
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    first = F.exp(-mean)
    start = F.struct(F.lit(0).alias("n"), first.alias("chance"), first.alias("total"))

    def step(state: Column, n: Column) -> Column:
        chance = state["chance"] * mean / n
        return F.when(state["total"] > u, state).otherwise(
            F.struct(n.alias("n"), chance.alias("chance"), (state["total"] + chance).alias("total")))

    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["n"])


def repetitions(mean: Column, key: str, seed: int) -> Column:
    """A Poisson count for the row with this key. A large mean is the sum of equal parts, each drawn by itself."""
    parts = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1)).cast("int")
    draw = lambda total, part: total + poisson_count(mean / parts, uniform(key, part, seed=seed))
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), draw)


def repetition_rates(documents: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0,
                     temperature: float = TEMPERATURE) -> DataFrame:
    """(source, n, rate): documents of each source and how often each should occur in the mix on average.

    ``weights`` are the sources' target shares, in any unit; a source without one gets none. By default a share is
    the source's size to the power ``temperature``, so large sources give way to small ones. ``size`` is the
    expected number of rows of the mix per row of the input.
    """
    counts = documents.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(temperature))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        weight = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs else F.lit(0.0)
    weighted = stored(counts.withColumn("weight", weight.cast("double")), "mixing-counts")
    rows, total = weighted.agg(F.sum("n"), F.sum("weight")).first()
    scale = rows * size / total if total else 0.0
    return weighted.select("source", "n", (F.col("weight") * scale / F.col("n")).alias("rate"))


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0,
                seed: int = SEED, temperature: float = TEMPERATURE) -> DataFrame:
    """The documents with each source at its target weight, in random order, plus ``copy`` (1, 2, ...).

    A document is repeated by a Poisson count with its source's rate as mean, inverted from a hash of ``doc_id``
    and the seed, so reruns and retried tasks give the same mix. A null source counts as a source of its own, and
    has no weight in a given mapping. All columns stay, except that a former ``copy`` is replaced. An empty
    table, or weights of 0 only, give no rows.
    """
    rates = repetition_rates(documents, weights, size, temperature).select(F.col("source").alias("_source"), "rate")
    times = documents.drop("copy").join(rates.withColumnRenamed("rate", "_rate"),
                                        F.col("source").eqNullSafe(F.col("_source")))
    copies = F.when(F.col("_rate") > 0, repetitions(F.col("_rate"), "doc_id", seed)).otherwise(0)
    repeated = (times.withColumn("_copies", copies).filter("_copies > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
                .withColumn("_order", F.xxhash64("doc_id", "copy", F.lit(seed + 1))))
    return repeated.repartition("_order").sortWithinPartitions("_order").drop("_source", "_rate", "_copies", "_order")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated so that large sources give way to small ones, in random order."""
    return mix_sources(read_table(spark, root, "documents"))
