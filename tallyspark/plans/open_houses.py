"""Open-house events followed from the landed feed pages through the warehouse to the serving documents.

Providers name the same four fields in two ways and send them as JSON records or as delimited rows under a header of
their own. Both become one table of events. Each event then gets the first place where it was lost or changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import face_value_time, ntz_to_millis
from ..functions.text import empty_to_null
from ..operators.gates import rollup_counts
from ..operators.keys import keep_one
from ..session import shared_dir
from ..sources import feeds as src
from ..sources.sinks import stored_run, write_run
from ..sources.tables import Tables
from .serving import newest_documents
from .warehouse import publishable

# The two sets of names under which providers send an event's fields.
EVENT_FIELDS = {"event_key": ("OpenHouseKey", "EventRid"), "listing_id": ("ListingId", "ListingRid"),
                "starts": ("StartTime", "OpensAt"), "ends": ("EndTime", "ClosesAt")}
LOCAL_OFFSET_HOURS = 8


def _typed(read: dict[str, Column]) -> list[Column]:
    return [F.trim(read["event_key"]).try_cast("bigint").alias("event_key"), read["listing_id"].alias("listing_id"),
            face_value_time(read["starts"]).alias("starts"), face_value_time(read["ends"]).alias("ends")]


def page_events(pages: DataFrame) -> DataFrame:
    """Every record of the good pages, with its place and text; ``event_key`` is null if the record can't be used.

    A delimited row with fewer fields than its page's header can't, nor can a record without a numeric event key.
    """
    pages = src.unique_pages(pages)
    records = (src.json_page_parts(pages.filter(F.col("feed_class") == "json")).filter("not error_page")
               .select(*src.PAGE_KEY, F.posexplode("_value").alias("position", "record")))
    in_json = {field: F.coalesce(*(empty_to_null(F.get_json_object("record", f"$.{name}")) for name in names))
               for field, names in EVENT_FIELDS.items()}
    rows = (src.xml_page_parts(pages.filter(F.col("feed_class") == "xml")).filter("not error_page")
            .select(*src.PAGE_KEY, "columns", F.posexplode("data").alias("position", "record"))
            .withColumn("fields", src.split_delimited(F.col("record"))))
    value = lambda name: empty_to_null(F.get("fields", (F.array_position("columns", F.lit(name)) - 1).cast("int")))
    whole = F.array_size("fields") >= F.array_size("columns")
    in_rows = {field: F.when(whole, F.coalesce(*map(value, names))) for field, names in EVENT_FIELDS.items()}
    place = [*src.PAGE_KEY, "position", "record"]
    return records.select(*place, *_typed(in_json)).unionByName(rows.select(*place, *_typed(in_rows)))


def newest_events(records: DataFrame) -> DataFrame:
    """The record of each event that was sent last."""
    usable = records.filter("event_key is not null").drop("record")
    return keep_one(usable, ["provider_id", "event_key"],
                    [("fetch_id", "desc"), ("page_no", "desc"), ("position", "desc")]).drop("fetch_id", "page_no", "position")


def follow_events(events: DataFrame, dimension: DataFrame, fact: DataFrame, serving: DataFrame) -> DataFrame:
    """One row per event of either side: ``provider_id``, ``event_key``, ``listing_id`` and the first status that applies."""
    held = (dimension.groupBy("provider_id", F.col("openhousekey").alias("event_key"))
            .agg(F.collect_set(F.struct(F.col("openhousestarttime").alias("starts"), F.col("openhouseendtime").alias("ends")))
                 .alias("times")))
    published = publishable(fact).select("provider_id", F.col("mlsid").alias("listing_id"), F.lit(True).alias("published")).distinct()
    served = newest_documents(serving, F.transform("openHouse", lambda e: e["timestamp"]).alias("served"))
    same = F.exists("times", lambda t: t["starts"].eqNullSafe(F.col("starts")) & t["ends"].eqNullSafe(F.col("ends")))
    instant = ntz_to_millis(F.timestamp_add("HOUR", F.lit(LOCAL_OFFSET_HOURS), F.col("starts")))
    status = (F.when(~F.col("sent"), "surplus").when(F.col("published").isNull(), "not_published")
              .when(F.col("times").isNull(), "missing_in_warehouse").when(~same, "time_differs")
              .when(~F.coalesce(F.exists("served", lambda s: s == instant), F.lit(False)), "missing_in_serving")
              .otherwise("matched"))
    return (events.withColumn("_sent", F.lit(True)).join(held, ["provider_id", "event_key"], "full_outer")
            .withColumn("sent", F.col("_sent").isNotNull())
            .join(published, ["provider_id", "listing_id"], "left").join(served, "listing_id", "left")
            .select("provider_id", "event_key", "listing_id", status.alias("status")))


def open_house_flow_reconcile(spark: SparkSession, root: str, out: str | None = None,
                              run_id: str = "run-2026-07-01") -> DataFrame:
    """Where each open-house event was lost or changed on its way to serving.

    The run also keeps its error pages, the records that were dropped, and the counts per provider and status with totals.
    """
    t = Tables(spark, root)
    out = out or shared_dir(spark, "open_house_flow")
    records = stored_run(page_events(t.open_house_pages), f"{out}/records", run_id)
    pages = t.open_house_pages.withColumns({"entity": F.lit("openhouse"), "file_path": F.lit(None).cast("string")})
    write_run(src.error_pages(pages).drop("entity", "file_path"), f"{out}/error_pages", run_id)
    write_run(records.filter("event_key is null").select(*src.PAGE_KEY, "position", "record"), f"{out}/dropped", run_id)
    found = follow_events(newest_events(records), t.dim_open_houses, t.fact_listings, t.serving_listings)
    found = stored_run(found, f"{out}/findings", run_id)
    write_run(rollup_counts(found, ["provider_id", "status"], "events"), f"{out}/totals", run_id)
    return found
