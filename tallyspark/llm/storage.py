"""Intermediate tables in the cluster's shared checkpoint folder, and scan-side filters of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

SLOTS = 1 << 18
ID_BITS = 1 << 24


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows once as Parquet under the shared checkpoint folder and read them back.

    Later plans start from the files, so work is not repeated and a lost executor costs at most a reread.
    """
    return _written(rows, shared_dir(rows.sparkSession, name))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored`` for tables that only the block needs: their folders are deleted at its end.

    What the block returns must not read them any more, so it is written with ``stored`` or with an outer block's function.
    """
    made: list[str] = []

    def store(rows: DataFrame, name: str) -> DataFrame:
        made.append(shared_dir(spark, name))
        return _written(rows, made[-1])

    try:
        yield store
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def likely_among(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most rows whose key is not among the wanted ones, without a shuffle of the rows.

    At most ``SLOTS`` hash slots of wanted keys are broadcast, whatever the number of keys. Rows that share a slot
    with a wanted key stay, so an exact join or grouping must follow.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).alias("_slot")
    return (rows.withColumn("_slot", slot).join(F.broadcast(wanted.select(slot).distinct()), "_slot", "left_semi")
            .drop("_slot"))


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with ``_likely``: false if ``doc_id`` is surely not among the ids.

    The ids' hash slots are broadcast as ``ID_BITS`` bits, two megabytes whatever the number of ids.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)) + 1
    bits = (ids.groupBy(F.bitmap_bucket_number(slot).alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = F.getbit(byte, (place % 8).cast("int")) == 1
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket", "left")
            .withColumn("_likely", F.coalesce(likely, F.lit(False))).drop("_bucket", "_bits"))


def likely_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is among the ids, and a few others, without a shuffle of the rows."""
    return _marked(rows, ids).filter("_likely").drop("_likely")


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not among the ids; all their columns stay.

    Only rows that are likely to go meet the ids in a join. The others stay where they are, so most texts are never shuffled.
    """
    ids = stored(ids.select("doc_id"), "left-out-ids")
    marked = _marked(rows, ids)
    doubtful = marked.filter("_likely").join(ids, "doc_id", "left_anti")
    return marked.filter("NOT _likely").unionByName(doubtful).select(*rows.columns)
