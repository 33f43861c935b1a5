"""Portal export against serving and the warehouse.

The export is a sample (a few hundred homes per region), so homes served but
absent from it are not surplus; the checks run from the export's side.
Portal ids sometimes lack their letter prefix, so each listing id is offered
under both spellings and matched with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.providers import portal_source_group
from ..functions.text import empty_to_null, is_true, leading_letters_removed
from ..operators.keys import broadcast_if_small, keep_one
from ..session import shared_dir
from ..sources.portal import REGION, read_portal_csv
from ..sources.sinks import stored_run, write_run
from ..sources.tables import Tables
from .warehouse import FACT_NEWEST, REASON_COLUMNS, reason_of

HOME = ["region_type", "region_name", "mls_number"]
EXCLUDED_TYPES = ("land", "vacant land", "farm", "other")


def screen_export(portal: DataFrame) -> DataFrame:
    """Typed homes the export should hold: no land, farm or other types; ZIP inside a ZIP region; one row per id."""
    bad_type = F.coalesce(F.lower(F.trim("property_type")).isin(*EXCLUDED_TYPES), F.lit(False))
    off_zip = (F.col("region_type") == "zip") & F.coalesce(F.trim("zip_or_postal_code") != F.col("region_name"), F.lit(True))
    kept = portal.filter(~bad_type & ~off_zip).withColumn("mls_number", F.trim("mls_number"))
    one = keep_one(kept, HOME, [("exported_at", "desc"), ("source", "asc"), ("address", "asc"), ("price", "asc")])
    return one.select(*HOME, "source", "property_type", "address", "city",
                      F.col("zip_or_postal_code").alias("zip_code"),
                      F.expr("try_cast(price AS DECIMAL(18,2))").alias("price"),
                      F.expr("try_cast(days_on_market AS BIGINT)").alias("days_on_market"))


def portal_export_screen(spark: SparkSession, root: str) -> DataFrame:
    """The portal homes to check: typed, screened and one per region and id."""
    return screen_export(Tables(spark, root).portal_export)


def match_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Adds ``match_id``: each row offered under its id and the id without leading letters."""
    both = F.array_distinct(F.array(F.col(id_col), leading_letters_removed(id_col)))
    return df.withColumn("match_id", F.explode(both))


def served_documents(serving: DataFrame) -> DataFrame:
    """Documents that count as served: active, pending or contingent and not deleted."""
    cond = rules.prediction_eligible() & ~is_true("toDelete")
    return match_ids(serving.filter(cond).withColumn("listing_id", F.col("currentListing.vendorMlsId")), "listing_id")


def served_homes(homes: DataFrame, serving: DataFrame) -> DataFrame:
    """Homes with ``served`` and the asset count of their newest matching served document."""
    docs = served_documents(serving).select("match_id", "updatedAt", "_id",
                                            F.coalesce(F.array_size("assets"), F.lit(0)).alias("assets"))
    newest = keep_one(docs, ["match_id"], [("updatedAt", "desc"), ("_id", "asc")])
    return (homes.join(newest.withColumnRenamed("match_id", "mls_number"), "mls_number", "left")
            .withColumn("served", F.col("_id").isNotNull()).drop("_id", "updatedAt"))


def trace_homes(homes: DataFrame, serving: DataFrame, fact: DataFrame, cities: DataFrame) -> DataFrame:
    s = served_homes(homes, serving)
    facts = keep_one(match_ids(fact.select("mlsid", *REASON_COLUMNS), "mlsid").drop("mlsid"), ["match_id"], FACT_NEWEST) \
        .withColumnRenamed("match_id", "mls_number").withColumn("_has_fact", F.lit(True))
    j = reason_of(s.join(facts, "mls_number", "left"), cities)
    status = F.when(F.col("served"), "served").when(F.col("_has_fact"), "in_warehouse").otherwise("not_ingested")
    return j.select(*HOME, status.alias("status"),
                    F.when(status == "in_warehouse", F.col("reason")).alias("reason"))


def portal_serving_reconcile(spark: SparkSession, root: str, out: str | None = None,
                             run_id: str = "run-2026-07-01") -> DataFrame:
    """Each screened portal home: served, held in the warehouse with a reason, or never ingested.

    The homes, their number per region and status, and each region's verdict are kept under the run id.
    """
    t = Tables(spark, root)
    out = out or shared_dir(spark, "portal_reconcile")
    traced = stored_run(trace_homes(screen_export(t.portal_export), t.serving_listings, t.fact_listings, t.city_lookup),
                        f"{out}/homes", run_id)
    write_run(reconcile_summary(traced), f"{out}/summary", run_id)
    write_run(region_gate(traced), f"{out}/verdicts", run_id)
    return traced


def reconcile_summary(traced: DataFrame) -> DataFrame:
    """Homes per region and status."""
    return traced.groupBy("region_type", "region_name", "status").agg(F.count(F.lit(1)).alias("homes"))


def region_gate(traced: DataFrame) -> DataFrame:
    """Each region's verdict: a single home that is not served fails it."""
    missing = F.count_if(F.col("status") != "served")
    return traced.groupBy("region_type", "region_name").agg(
        F.count(F.lit(1)).alias("homes"), missing.alias("missing"),
        F.when(missing > 0, "fail").otherwise("pass").alias("verdict"))


def coverage_by_source(homes: DataFrame, serving: DataFrame) -> DataFrame:
    s = served_homes(homes, serving).withColumn("source", portal_source_group("source"))
    g = s.groupBy("region_type", "region_name", "source").agg(
        F.count(F.lit(1)).alias("sampled"), F.count_if("served").alias("found"),
        F.count_if(F.col("served") & (F.col("assets") < 3)).alias("under_3"))
    return g.select("*", (F.lit(100.0) * F.col("found") / F.col("sampled")).alias("found_pct"),
                    F.when(F.col("found") > 0, F.lit(100.0) * (1 - F.col("under_3") / F.col("found"))).alias("photo_pct"))


def portal_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per region and source: share of sampled homes served, and of found homes with three or more photos."""
    t = Tables(spark, root)
    return coverage_by_source(screen_export(t.portal_export), t.serving_listings)


def oldest_missing(homes: DataFrame, serving: DataFrame) -> DataFrame:
    s = served_homes(homes, serving).filter(~F.col("served")).withColumn("source", portal_source_group("source"))
    s = s.withColumn("days", F.coalesce("days_on_market", F.lit(0)))
    pick = s.groupBy("region_type", "region_name", "source").agg(
        F.min_by(F.struct("days", "mls_number", "address"), F.struct(-F.col("days"), F.col("mls_number"))).alias("o"))
    has = F.col("o.days") > 0
    return pick.select("region_type", "region_name", "source",
                       F.when(has, F.col("o.days")).otherwise(0).cast("bigint").alias("days"),
                       F.when(has, F.col("o.mls_number")).otherwise("NA").alias("mls_number"),
                       F.when(has, F.col("o.address")).otherwise("NA").alias("address"))


def portal_oldest_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per region and source, the longest-listed portal home that is not served."""
    t = Tables(spark, root)
    return oldest_missing(screen_export(t.portal_export), t.serving_listings)


def select_regions(portal: DataFrame, serving: DataFrame) -> DataFrame:
    """Documents in each exported region, by ZIP or county, as an equi-join on (type, key)."""
    regions = portal.select("region_type", "region_name").distinct().withColumn(
        "key", F.when(F.col("region_type") == "county", F.lower(F.trim("region_name"))).otherwise(F.col("region_name")))
    keys = F.array(F.struct(F.lit("zip").alias("region_type"), F.trim("location.zipCode").alias("key")),
                   F.struct(F.lit("county").alias("region_type"), F.lower(F.trim("location.county")).alias("key")))
    docs = serving.select(F.col("_id").alias("doc_id"), F.col("currentListing.vendorMlsId").alias("listing_id"),
                          F.explode(keys).alias("k")).select("doc_id", "listing_id", "k.region_type", "k.key")
    # Regions are ZIP codes and counties named by the export: counted, then broadcast when within bounds,
    # so a county holding most documents is never a hot shuffle partition.
    return (docs.join(broadcast_if_small(regions), ["region_type", "key"])
            .select("region_type", "region_name", "doc_id", "listing_id"))


def region_selection(spark: SparkSession, root: str) -> DataFrame:
    """Serving documents inside each region the portal export names."""
    t = Tables(spark, root)
    return select_regions(t.portal_export, t.serving_listings)


def multi_region_ids(portal: DataFrame) -> DataFrame:
    return (portal.select(F.trim("mls_number").alias("mls_number"), "region_type", "region_name").distinct()
            .groupBy("mls_number").agg(F.count(F.lit(1)).alias("regions")).filter("regions > 1"))


def cross_region_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Portal ids exported in more than one region."""
    return multi_region_ids(Tables(spark, root).portal_export)


def load_portal_files(spark: SparkSession, path: str, out: str, run_id: str) -> DataFrame:
    """The records of all portal export files below ``path``, typed, with malformed ones as their text.

    Empty values are null, and so are prices and days that are no numbers. The run also keeps the malformed records, and
    the files without the expected header, whose records are not loaded.
    """
    rows = stored_run(read_portal_csv(spark, path), f"{out}/read", run_id)
    files = rows.groupBy("file").agg(F.bool_or("is_header").alias("known"), F.count(F.lit(1)).alias("records"))
    write_run(files.filter("not known").select("file", "records"), f"{out}/unknown_files", run_id)
    malformed = F.col("record").isNotNull()
    value = lambda name: F.when(~malformed, empty_to_null(name))
    loaded = rows.filter("not is_header").join(files.filter("known").select("file"), "file", "left_semi").select(
        *REGION, *(value(c).alias(c) for c in ("mls_number", "source", "property_type", "address", "city")),
        value("zip_or_postal_code").alias("zip_code"), value("price").try_cast("decimal(18,2)").alias("price"),
        value("days_on_market").try_cast("bigint").alias("days_on_market"), malformed.alias("malformed"), "record")
    write_run(loaded.filter("malformed").select(*REGION, "record"), f"{out}/malformed", run_id)
    return loaded
