"""Serving documents as they ought to be, built from the warehouse to replace missing or stale ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import ntz_to_millis
from ..functions.timelabels import time_range_label
from ..operators.keys import keep_one
from ..session import shared_dir
from ..sources.sinks import stored_run
from ..sources.tables import Tables
from .open_houses import LOCAL_OFFSET_HOURS
from .repairs import valid_photos
from .warehouse import FACT_NEWEST


def _event(time: Column) -> Column:
    """One open house as documents hold it: the start as an instant, and the label of its hours."""
    clock = lambda t: F.substring(t.cast("string"), 12, 5)
    instant = ntz_to_millis(F.timestamp_add("HOUR", F.lit(LOCAL_OFFSET_HOURS), time["starts"]))
    return F.struct(instant.alias("timestamp"), time_range_label(clock(time["starts"]), clock(time["ends"])).alias("time"))


def build_documents(fact: DataFrame, photos: DataFrame, open_houses: DataFrame) -> DataFrame:
    """One nested document per publishable (provider_id, mlsid), from its newest warehouse row.

    Photos and open houses are gathered per listing key first, so each side is shuffled once and by the same columns.
    Listings without any get empty arrays.
    """
    key = ["provider_id", "listingkeynumeric"]
    listings = keep_one(fact.filter(rules.publishable_fact()).select(
        "provider_id", "mlsid", "listingkeynumeric", "modificationtimestamp", "house_status", "listingprice", "listingaddress",
        "zipcode", "county", "publicremarks", "agentfullname", "agentemail", "agentpreferredphone", "agentstatelicense",
        "officename"), ["provider_id", "mlsid"], FACT_NEWEST)
    urls = (valid_photos(photos).groupBy("provider_id", F.col("resourcerecordkey").alias("listingkeynumeric"))
            .agg(F.sort_array(F.collect_set("mediaurl")).alias("photos")))
    times = (open_houses.filter("openhousedate is not null and openhousestarttime is not null and openhouseendtime is not null")
             .groupBy(*key).agg(F.sort_array(F.collect_set(F.struct(
                 F.col("openhousestarttime").alias("starts"), F.col("openhouseendtime").alias("ends")))).alias("times")))
    expert = F.struct(F.lit("listing-agent").alias("type"), F.col("agentfullname").alias("agent_name"),
                      F.col("agentemail").alias("agent_email"), F.col("agentpreferredphone").alias("agent_phone"),
                      F.col("agentstatelicense").alias("agent_license"), F.col("officename").alias("office_name"))
    events = F.transform("times", _event)
    return listings.join(urls, key, "left").join(times, key, "left").select(
        "provider_id", F.col("mlsid").alias("listing_id"), F.upper("house_status").alias("status"),
        F.col("listingprice").alias("price"), F.col("listingaddress").alias("address"),
        F.substring(F.trim("zipcode"), 1, 5).alias("zip_code"), "county", F.col("publicremarks").alias("description"),
        F.coalesce("photos", F.array().cast("array<string>")).alias("photos"),
        F.coalesce(events, F.array().cast("array<struct<timestamp:bigint,time:string>>")).alias("open_houses"),
        F.array(expert).alias("experts"))


def serving_document_build(spark: SparkSession, root: str, out: str | None = None, run_id: str = "run-2026-07-01") -> DataFrame:
    """Write the document of every publishable listing; a rerun with the same id replaces them."""
    t = Tables(spark, root)
    documents = build_documents(t.fact_listings, t.dim_photos, t.dim_open_houses)
    return stored_run(documents, out or shared_dir(spark, "serving_documents"), run_id)
