"""Hourly stage throughput and worst end-to-end latency per provider system, as a stream.

Event time is the mapper stage time. Each micro-batch becomes partial
aggregates per (system, hour) - counts add, maxima take the greater - so late
rows still land in their hour and the result equals the batch answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ntz_as_instant
from ..session import shared_dir
from .common import run_available, table_stream, write_partials


def latency_rows(tracking: DataFrame) -> DataFrame:
    t = tracking.filter(F.col("mapper_timestamp").isNotNull())
    complete = F.col("duplicate_cleaner_timestamp").isNotNull()
    return t.select(
        "mls", F.date_trunc("hour", F.col("mapper_timestamp")).cast("timestamp_ntz").alias("window_start"),
        complete.alias("complete"),
        F.when(complete, F.timestamp_diff("SECOND", F.col("mapper_timestamp"),
                                          F.col("duplicate_cleaner_timestamp"))).alias("latency"))


def partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("mls", "window_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("complete").alias("complete"), F.max("latency").alias("max_latency_s"))


def stage_latency(tracking: DataFrame) -> DataFrame:
    """Batch form."""
    return combine(partials(latency_rows(tracking)))


def combine(p: DataFrame) -> DataFrame:
    return p.groupBy("mls", "window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("complete").cast("bigint").alias("complete"),
        F.max("max_latency_s").cast("bigint").alias("max_latency_s"))


def start_stage_latency_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                               watermark: str = "6 hours", available_now: bool = True):
    stream = table_stream(spark, root, "stage_tracking")
    timed = stream.withColumn("_event", ntz_as_instant("mapper_timestamp")).withWatermark("_event", watermark)
    writer = (timed.writeStream.foreachBatch(lambda df, bid: write_partials(out)(partials(latency_rows(df)), bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stage_latency_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the stage-latency stream to the end of its input and return the combined result."""
    work = work or shared_dir(spark, "stage_latency")
    run_available(start_stage_latency_stream(spark, root, f"{work}/partials", f"{work}/checkpoint"))
    return combine(spark.read.parquet(f"{work}/partials"))
