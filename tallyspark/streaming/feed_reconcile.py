"""Replica changes the warehouse did not pick up within a grace period, continuously.

Both tables are read as streams into one state per listing: the times of its changes and those of its warehouse rows.
The state outlives the watermark, so a change or a warehouse row that lands late still settles the listing. Each
micro-batch writes the listings it touched with their open changes, under its own number; a listing's newest such row
is its present state. A restart goes on from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import instant_as_ntz, ntz_as_instant
from ..session import shared_dir
from .common import run_available, table_stream, write_partials

GRACE_HOURS = 6
LISTING = ["provider_id", "property_id"]


def _times(rows: DataFrame, kind: str, listing_id: str, time: str, delay: str) -> DataFrame:
    return (rows.filter(F.col(time).isNotNull())
            .select("provider_id", F.col(listing_id).alias("property_id"), F.lit(kind).alias("kind"),
                    ntz_as_instant(time).alias("time"))
            .withWatermark("time", delay))


def open_times(changes: Column, seen: Column, grace_hours: int) -> Column:
    """The change times that no warehouse time follows within the grace period."""
    grace = F.expr(f"INTERVAL {grace_hours} HOURS")
    return F.filter(changes, lambda c: ~F.exists(seen, lambda s: (s >= c) & (s <= c + grace)))


def start_open_changes(spark: SparkSession, root: str, out: str, checkpoint: str, grace_hours: int = GRACE_HOURS,
                       delay: str = "1 day", available_now: bool = True, max_files: int = 256) -> StreamingQuery:
    """Keep ``out`` up to date with the open changes; a micro-batch takes at most ``max_files`` new files of each table.

    The watermark, ``delay`` behind the newest times of both tables, shows in the query's progress how far the answer is
    final. It drops nothing.
    """
    changes = _times(table_stream(spark, root, "mls_properties", max_files), "change", "property_id", "mls_update_date", delay)
    facts = _times(table_stream(spark, root, "fact_listings", max_files), "seen", "mlsid", "modificationtimestamp", delay)
    of_kind = lambda kind: F.collect_set(F.when(F.col("kind") == kind, F.col("time")))
    state = changes.unionByName(facts).groupBy(*LISTING).agg(of_kind("change").alias("changes"), of_kind("seen").alias("seen"))
    writer = (state.select(*LISTING, open_times(F.col("changes"), F.col("seen"), grace_hours).alias("open"))
              .writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_partials(out)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def open_changes(spark: SparkSession, out: str, due: Column | None = None, grace_hours: int = GRACE_HOURS) -> DataFrame:
    """Every change that is open in the newest state of its listing.

    With ``due``, a zone-less time such as the stream's watermark, only those whose grace period had ended by then.
    """
    newest = spark.read.parquet(out).groupBy(*LISTING).agg(F.max_by("open", "batch_id").alias("open"))
    rows = newest.select(*LISTING, F.explode("open").alias("time")).select(*LISTING, instant_as_ntz("time").alias("mls_update_date"))
    return rows if due is None else rows.filter(F.timestamp_add("HOUR", F.lit(grace_hours), F.col("mls_update_date")) < due)


def streaming_feed_reconcile(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Take in what has newly landed, and return every change that is open now."""
    work = work or shared_dir(spark, "open_changes")
    run_available(start_open_changes(spark, root, f"{work}/open", f"{work}/checkpoint"))
    return open_changes(spark, f"{work}/open")
