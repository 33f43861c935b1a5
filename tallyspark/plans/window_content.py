"""Second half of the daily feed check: did photos, agent and open houses arrive with the listings that did?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_true
from ..session import shared_dir
from ..sources.sinks import stored_run, write_run
from ..sources.tables import Tables
from .feeds import window_facts, window_source
from .open_houses import newest_events, page_events

KEY = ["provider_id", "listing_id"]


def matched_listings(landings: DataFrame, fact: DataFrame) -> DataFrame:
    """Listings of the window that feed and warehouse both have: photo count and agent as sent, and the warehouse's key."""
    sent = window_source(landings).select(*KEY, F.col("photo_count").alias("feed_photos"), "agent_key")
    held = window_facts(fact).groupBy("provider_id", F.col("mlsid").alias("listing_id")).agg(
        F.min("listingkeynumeric").alias("resourcerecordkey"))
    return sent.join(held, KEY)


def compare_content(matched: DataFrame, photos: DataFrame, roster: DataFrame, events: DataFrame, dimension: DataFrame) -> DataFrame:
    """What each matched listing was sent with, beside what the warehouse has of it.

    ``matched`` covers one window and is small beside the other tables. Each of them is first reduced to its listings,
    and only then grouped. ``agent_known`` is null for a listing sent without an agent.
    """
    stored = (photos.filter("mediaurl is not null")
              .join(matched.select(*KEY, "resourcerecordkey"), ["provider_id", "resourcerecordkey"])
              .groupBy(*KEY).agg(F.count_distinct("mediaurl").alias("photos")))
    known = (roster.filter(is_true("is_active")).select("provider_id", F.col("memberkeynumeric").alias("agent_key"))
             .join(matched.select("provider_id", "agent_key"), ["provider_id", "agent_key"], "left_semi")
             .distinct().withColumn("known", F.lit(True)))
    own = events.join(matched.select(*KEY), KEY, "left_semi")
    held = (dimension.select("provider_id", F.col("openhousekey").alias("event_key"), F.col("openhousestarttime").alias("starts"),
                             F.col("openhouseendtime").alias("ends")).distinct().withColumn("held", F.lit(True)))
    same = ((own["provider_id"] == held["provider_id"]) & (own["event_key"] == held["event_key"])
            & own["starts"].eqNullSafe(held["starts"]) & own["ends"].eqNullSafe(held["ends"]))
    counted = (own.join(held, same, "left").groupBy(own["provider_id"], own["listing_id"])
               .agg(F.count(F.lit(1)).alias("sent"), F.count("held").alias("arrived")))
    number = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    found = (matched.join(stored, KEY, "left").join(known, ["provider_id", "agent_key"], "left").join(counted, KEY, "left")
             .select(*KEY, "feed_photos", number("photos").alias("warehouse_photos"),
                     F.when(F.col("agent_key").isNotNull(), F.coalesce("known", F.lit(False))).alias("agent_known"),
                     number("sent").alias("feed_events"), number("arrived").alias("warehouse_events")))
    return found.withColumn("aligned", (F.col("feed_photos") == F.col("warehouse_photos"))
                            & (F.col("feed_events") == F.col("warehouse_events")) & F.coalesce("agent_known", F.lit(True)))


def content_gate(found: DataFrame) -> DataFrame:
    """Faults of each kind and the verdict per provider, with a total row (``level`` 1); any fault fails."""
    return (found.rollup("provider_id")
            .agg(F.count(F.lit(1)).alias("listings"), F.count_if(F.col("feed_photos") != F.col("warehouse_photos")).alias("photo_faults"),
                 F.count_if(~F.col("agent_known")).alias("agent_faults"),
                 F.count_if(F.col("feed_events") != F.col("warehouse_events")).alias("event_faults"),
                 F.count_if(~F.col("aligned")).alias("faults"), F.grouping_id("provider_id").cast("int").alias("level"))
            .withColumn("verdict", F.when(F.col("faults") > 0, "fail").otherwise("pass")).drop("faults"))


def feed_window_content(spark: SparkSession, root: str, out: str | None = None, run_id: str = "run-2026-07-01") -> DataFrame:
    """Photos, agent and open houses of each listing that the daily check found in the warehouse.

    The run also keeps the faults and the verdict per provider.
    """
    t = Tables(spark, root)
    out = out or shared_dir(spark, "feed_window_content")
    matched = stored_run(matched_listings(t.feed_landings, t.fact_listings), f"{out}/matched", run_id)
    found = compare_content(matched, t.dim_photos, t.agent_roster, newest_events(page_events(t.open_house_pages)), t.dim_open_houses)
    found = stored_run(found, f"{out}/findings", run_id)
    write_run(content_gate(found), f"{out}/verdicts", run_id)
    return found
