"""Raw drop landing lag, per provider and landing day, over the landing table read as a stream.

Each micro-batch is reduced to per-(provider, day) partial counts, written
under its batch id; the answer is the sum of partials. Partials are additive,
so rows that arrive late - days after their landing day - still count, and
no per-key state is held between batches. The watermark on ``landed_at``
tracks event-time progress for monitoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..functions.dates import ntz_as_instant
from ..sources.feeds import drop_date
from .common import run_available, table_stream, write_partials

LATE_AFTER_HOURS = 48


def lag_columns(landings: DataFrame) -> DataFrame:
    """Raw rows with a drop date in their path: (provider_id, landed_day, late)."""
    raw = landings.filter(F.col("feed_class") == "raw").withColumn("_drop", drop_date(F.col("file_path")))
    due = F.timestamp_add("HOUR", F.lit(LATE_AFTER_HOURS), F.to_timestamp_ntz(F.col("_drop")))
    return raw.filter(F.col("_drop").isNotNull()).select(
        "provider_id", F.to_date("landed_at").alias("landed_day"), (F.col("landed_at") >= due).alias("late"))


def partial_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("provider_id", "landed_day").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("late").alias("late_records"))


def landing_lag(landings: DataFrame) -> DataFrame:
    """Batch form: records and late records per provider and landing day."""
    return partial_counts(lag_columns(landings))


def combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("provider_id", "landed_day").agg(
        F.sum("records").cast("bigint").alias("records"), F.sum("late_records").cast("bigint").alias("late_records"))


def start_landing_lag_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                             watermark: str = "2 days", available_now: bool = True):
    stream = table_stream(spark, root, "feed_landings")
    rows = lag_columns(stream.withColumn("_event", ntz_as_instant("landed_at")).withWatermark("_event", watermark))
    writer = (rows.writeStream.foreachBatch(lambda df, bid: write_partials(out)(partial_counts(df), bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def raw_landing_lag_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the landing-lag stream to the end of its input and return the combined result."""
    work = work or shared_dir(spark, "landing_lag")
    q = start_landing_lag_stream(spark, root, f"{work}/partials", f"{work}/checkpoint")
    run_available(q)
    return combine(spark.read.parquet(f"{work}/partials"))
