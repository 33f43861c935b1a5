"""Stage tracking: completeness, primary consistency, stage order, record traces and modes.

The tracking table holds one row per listing id with a timestamp per
pipeline stage (mapper, basic filter, normalizer, mark filter, enrichment,
duplicate cleaner) and the primary flag from duplicate detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import ntz_to_millis
from ..functions.text import is_false, is_true, present
from ..operators.gates import ratio_verdict
from ..sources.tables import Tables

STAGE_COLUMNS = ("mapper_timestamp", "basic_filter_timestamp", "normalizer_timestamp",
                 "mark_filter_timestamp", "enrichment_timestamp", "duplicate_cleaner_timestamp")


def completeness(properties: DataFrame, tracking: DataFrame, cities: DataFrame) -> DataFrame:
    valid = F.broadcast(cities.filter(F.col("real_city").isNotNull() & is_true("is_enabled"))
                        .select(F.col("input_city").alias("city")).distinct().withColumn("_valid", F.lit(True)))
    per_listing = (properties.select("provider_id", "property_id", "city").join(valid, "city", "left")
                   .groupBy("provider_id", "property_id").agg(F.bool_or(F.coalesce("_valid", F.lit(False))).alias("valid")))
    tr = tracking.select("property_id", F.lit(True).alias("_tracked"),
                         (F.col("is_app_primary").isNull() | F.col("mapper_timestamp").isNull()
                          | F.col("enrichment_timestamp").isNull() | F.col("duplicate_cleaner_timestamp").isNull()).alias("_broken"))
    j = per_listing.join(tr, "property_id", "left")
    state = (F.when(~F.col("valid"), "unknown_city").when(F.col("_tracked").isNull(), "missing")
             .when(F.col("_broken"), "broken").otherwise("ok"))
    g = j.withColumn("state", state).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("source"), F.count_if(F.col("state") == "missing").alias("missing"),
        F.count_if(F.col("state") == "broken").alias("broken"),
        F.count_if(F.col("state") == "unknown_city").alias("unknown_city"))
    ratio, verdict = ratio_verdict(F.col("source"), F.col("missing") + F.col("broken"), [F.col("missing"), F.col("broken")])
    return g.select("provider_id", "source", "missing", "broken", "unknown_city", ratio.alias("ratio"), verdict.alias("verdict"))


def tracking_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: listings never tracked, tracked broken, or with an unknown city, and the verdict."""
    t = Tables(spark, root)
    return completeness(t.mls_properties, t.stage_tracking, t.city_lookup)


def primary_findings(tracking: DataFrame, serving: DataFrame, since_ms: int = 1751328000000) -> DataFrame:
    """Primary listings not served, and non-primary ones served on-market, for tracking rows since ``since_ms``."""
    docs = (serving.select(F.col("currentListing.vendorMlsId").alias("property_id"),
                           rules.serving_on_market().alias("on"), rules.serving_off_market().alias("off"))
            .groupBy("property_id").agg(F.bool_or("on").alias("any_on"), F.bool_or(F.col("on") | F.col("off")).alias("any_served")))
    tr = tracking.filter(F.col("last_update_date") >= since_ms).select("property_id", "is_app_primary")
    j = tr.join(docs, "property_id", "left")
    finding = (F.when(is_true("is_app_primary") & ~F.coalesce("any_served", F.lit(False)), "primary_not_served")
               .when(~is_true("is_app_primary") & F.coalesce("any_on", F.lit(False)), "non_primary_on_market"))
    return j.select("property_id", finding.alias("finding")).filter(F.col("finding").isNotNull())


def primary_serving_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Primary tracked listings must be served; non-primary duplicates must never be on-market."""
    t = Tables(spark, root)
    return primary_findings(t.stage_tracking, t.serving_listings)


def stage_issues(tracking: DataFrame, properties: DataFrame) -> DataFrame:
    latest = properties.groupBy("property_id").agg(F.max("mls_update_date").alias("_provider_update"))
    j = tracking.join(latest, "property_id", "left")
    ts = {s: F.col(f"{s}_timestamp") for s in ("mapper", "basic_filter", "normalizer", "mark_filter")}
    tags = [F.when(ts[s].isNull(), F.lit(f"null_{s}")) for s in ts]
    tags += [F.when(~present(f"{v}_version"), F.lit(f"null_{v}_version"))
             for v in ("normalizer", "enrichment", "basic_filter")]
    for a, b in (("mapper", "basic_filter"), ("basic_filter", "normalizer"), ("normalizer", "mark_filter")):
        tags.append(F.when(ts[a] > ts[b], F.lit(f"order_{a}_{b}")))
    tags.append(F.when(F.col("last_update_date") < ntz_to_millis("_provider_update"), F.lit("stale_update")))
    return j.select("property_id", F.explode(F.array_compact(F.array(*tags))).alias("issue"))


def stage_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Tracking rows with missing stage times or versions, stages out of order, or a stale last update."""
    t = Tables(spark, root)
    return stage_issues(t.stage_tracking, t.mls_properties)


FLOW = ("replica", "raw", "tracking", "warehouse", "serving")


def raw_listing_ids(landings: DataFrame) -> DataFrame:
    """Listing ids of raw property drops: the data object's ListingID, key name matched ignoring case."""
    data = F.from_json("body", "struct<data: map<string,string>>")["data"]
    ids = F.map_values(F.map_filter(data, lambda k, v: F.lower(k) == "listingid"))
    return (landings.filter((F.col("feed_class") == "raw") & (F.col("entity") == "property"))
            .select(F.explode(ids).alias("listing_id")))


def trace(properties: DataFrame, landings: DataFrame, tracking: DataFrame, fact: DataFrame, serving: DataFrame) -> DataFrame:
    """Presence of every id in each store and the first stage that lost it."""
    tagged = (properties.select(F.col("property_id").alias("listing_id"), F.lit(0).alias("stage"))
              .unionByName(raw_listing_ids(landings).withColumn("stage", F.lit(1)))
              .unionByName(tracking.select(F.col("property_id").alias("listing_id"), F.lit(2).alias("stage")))
              .unionByName(fact.select(F.col("mlsid").alias("listing_id"), F.lit(3).alias("stage")))
              .unionByName(serving.select(F.col("currentListing.vendorMlsId").alias("listing_id"), F.lit(4).alias("stage")))
              .filter(F.col("listing_id").isNotNull() & (F.col("listing_id") != "")))
    g = tagged.groupBy("listing_id").agg(*[F.bool_or(F.col("stage") == i).alias(f"in_{s}") for i, s in enumerate(FLOW)])
    first_lost = F.lit(None).cast("string")
    for i in range(len(FLOW) - 1, 0, -1):
        earlier = F.lit(False)
        for j in range(i):
            earlier = earlier | F.col(f"in_{FLOW[j]}")
        first_lost = F.when(earlier & ~F.col(f"in_{FLOW[i]}"), F.lit(FLOW[i])).otherwise(first_lost)
    return g.select("listing_id", *[f"in_{s}" for s in FLOW], first_lost.alias("first_lost"))


def record_stage_trace(spark: SparkSession, root: str) -> DataFrame:
    """For every listing id seen anywhere: presence per store and the first stage that lost it."""
    t = Tables(spark, root)
    return trace(t.mls_properties, t.feed_landings, t.stage_tracking, t.fact_listings, t.serving_listings)


def selection_modes(tracking: DataFrame) -> DataFrame:
    any_stage = F.lit(False)
    for c in STAGE_COLUMNS:
        any_stage = any_stage | F.col(c).isNotNull()
    return tracking.select("property_id", any_stage.alias("any_stage"), is_true("is_app_primary").alias("primary"),
                           is_false("is_app_primary").alias("non_primary"),
                           (~is_true("is_app_primary")).alias("non_primary_or_null"))


def tracked_record_modes(spark: SparkSession, root: str) -> DataFrame:
    """Selection-mode flags per tracking row: any stage, primary, non-primary, non-primary or unknown."""
    return selection_modes(Tables(spark, root).stage_tracking)
