"""One work list of all that differs between warehouse and serving, per listing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import present
from ..operators.reconcile import reconcile_counts
from ..session import shared_dir
from ..sources.sinks import stored_run
from ..sources.tables import Tables
from .serving import asset_count, field_differences, key_findings, newest_documents, open_house_comparison

PUBLISHED = 200


def slim_documents(serving: DataFrame) -> DataFrame:
    """Serving documents with all that the checks read: a description only as a mark that there is one, photos by number.

    Several checks of one run can share such a copy, so that the full documents are read once.
    """
    return serving.withColumn("description", F.when(present("description"), "present")).withColumn(
        "assets", F.transform("assets", lambda _: F.lit(True)))


def valid_photos(photos: DataFrame) -> DataFrame:
    """(provider_id, resourcerecordkey, mediaurl) of the warehouse photos that may be shown."""
    return (photos.filter((F.col("mediastatus") == "Valid") & (F.col("publish_status") == PUBLISHED) & F.col("mediaurl").isNotNull())
            .select("provider_id", "resourcerecordkey", "mediaurl"))


def valid_photo_counts(photos: DataFrame, fact: DataFrame) -> DataFrame:
    """(listing_id, source_count) for each publishable listing: its distinct valid, published warehouse photos."""
    listings = fact.filter(rules.publishable_fact()).select(
        "provider_id", F.col("listingkeynumeric").alias("resourcerecordkey"), F.col("mlsid").alias("listing_id")).distinct()
    counted = (valid_photos(photos)
               .join(listings, ["provider_id", "resourcerecordkey"]).select("listing_id", "mediaurl").distinct()
               .groupBy("listing_id").agg(F.count(F.lit(1)).alias("n")))
    return (listings.select("listing_id").distinct().join(counted, "listing_id", "left")
            .select("listing_id", F.coalesce("n", F.lit(0)).alias("source_count")))


def warehouse_photo_comparison(photos: DataFrame, fact: DataFrame, serving: DataFrame) -> DataFrame:
    """Valid warehouse photos against those of the newest indexed document, per listing id of either side."""
    served = newest_documents(serving.filter(rules.serving_indexed()), asset_count().alias("target_count"))
    compared = reconcile_counts(valid_photo_counts(photos, fact), served, ["listing_id"])
    source = F.coalesce("source_count", F.lit(0))
    surplus = (source == 0) & (F.col("target_count") > 0)
    return compared.select("listing_id", source.alias("source_count"), "target_count",
                           F.when(surplus, "surplus_key").otherwise(F.col("status")).alias("status"))


def warehouse_serving_photo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid warehouse photos of each published listing against its newest indexed document."""
    t = Tables(spark, root)
    return warehouse_photo_comparison(t.dim_photos, t.fact_listings, t.serving_listings)


def repair_queue(fact: DataFrame, serving: DataFrame, tracking: DataFrame, photos: DataFrame, open_houses: DataFrame) -> DataFrame:
    """One row per listing with a fault: ``listing_id``, its ``faults`` in alphabetical order, and the ``action`` to take.

    Listings that only one side has are published or removed, whatever else is wrong with them. Listings that are absent
    on purpose are left out.
    """
    keys = key_findings(fact, serving, tracking).select("listing_id", F.col("status").alias("key_status"))
    fault = lambda rows, name: rows.select("listing_id", name.alias("fault"))
    found = reduce(DataFrame.unionByName, [
        fault(field_differences(fact, serving), F.when(F.col("field") == "status", "status").otherwise("contact")),
        fault(warehouse_photo_comparison(photos, fact, serving).filter(F.col("status").isin("too_low", "too_high", "surplus_key")),
              F.lit("photos")),
        fault(open_house_comparison(open_houses, serving, tracking).filter(~F.col("status").isin("match", "source_fault")),
              F.lit("events"))])
    faults = found.groupBy("listing_id").agg(F.sort_array(F.collect_set("fault")).alias("faults"))
    one_sided = F.col("key_status").isin("missing", "surplus")
    action = F.when(F.col("key_status") == "missing", "publish").when(F.col("key_status") == "surplus", "remove").otherwise("refresh")
    return (keys.filter(one_sided | (F.col("key_status") == "matched")).join(faults, "listing_id", "left")
            .select("listing_id", F.when(one_sided, F.array("key_status")).otherwise(F.col("faults")).alias("faults"), action.alias("action"))
            .filter("faults is not null"))


def listing_repair_queue(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """What is wrong with each listing between warehouse and serving, and whether to publish, remove or refresh it."""
    t = Tables(spark, root)
    documents = slim_documents(t.serving_listings).select(
        "_id", "updatedAt", "toIndex", "toDelete", "currentListing", "assets", "openHouse", "expertsInfo")
    documents = stored_run(documents, work or shared_dir(spark, "repair_queue"), "documents")
    return repair_queue(t.fact_listings, documents, t.stage_tracking, t.dim_photos, t.mls_open_houses)
