"""Shared streaming plumbing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one Parquet table, with the schema taken from the table itself.

    A table stored as a folder of part files streams from that folder; a
    table stored as a single file streams from its parent folder, filtered to
    that file name, so new files landing later are picked up either way.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _local_file(path) or _one_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _one_file(spark: SparkSession, path: str) -> bool:
    """True if the table's first row lies in a file of the table's own name, in whatever store."""
    first = spark.read.parquet(path).select("_metadata.file_path").first()
    return first is not None and first[0].endswith("/" + path.rpartition("/")[2])


def _local_file(path: str) -> bool:
    """True for a single local file, with or without rows."""
    import os

    if "://" in path and not path.startswith("file://"):
        return False
    return os.path.isfile(path.removeprefix("file://"))


def write_partials(out: str):
    """A ``foreachBatch`` sink that writes each micro-batch's partial aggregate under its batch id.

    Replaying a batch after a failure overwrites only that batch's partition,
    so the sink is idempotent and the checkpoint gives exactly-once output.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))
    return sink


def run_available(query) -> None:
    """Block until an ``availableNow`` query has drained its input, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
