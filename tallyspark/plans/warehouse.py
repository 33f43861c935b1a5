"""Warehouse fact jobs: publishable rows, profiles, reasons, duplicate clusters, fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import ntz
from ..functions.text import is_true, present
from ..operators.graph import connected_components
from ..operators.keys import hot_split_join, keep_one, newest_n
from ..sources.tables import Tables

FACT_NEWEST = [("modificationtimestamp", "desc"), ("listingkeynumeric", "asc")]
REASON_COLUMNS = ("modificationtimestamp", "listingkeynumeric", "is_duplicated", "is_filter", "real_city", "zipcode",
                  "housetype", "listingprice", "house_status", "publish_status")


def publishable(fact: DataFrame) -> DataFrame:
    return (fact.filter(rules.publishable_fact())
            .select("provider_id", "mlsid", "listingkeynumeric", "agentkeynumeric").distinct())


def publishable_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct warehouse rows that ought to be served."""
    return publishable(Tables(spark, root).fact_listings)


def profile_categories(fact: DataFrame) -> DataFrame:
    """Counts and smallest id by status, subtype, (type, subtype) and originating system, in one scan."""
    df = fact.select("status", "propertytype", "subtype", F.col("originatingsystemname").alias("source"), "mlsid")
    g = df.groupingSets([["status"], ["subtype"], ["propertytype", "subtype"], ["source"]],
                        "status", "propertytype", "subtype", "source").agg(
        F.count(F.lit(1)).alias("listings"), F.min("mlsid").alias("sample_id"),
        F.grouping_id("status", "propertytype", "subtype", "source").alias("gid"))
    name = (F.when(F.col("gid") == 7, "status").when(F.col("gid") == 13, "subtype")
            .when(F.col("gid") == 9, "type_subtype").otherwise("source"))
    return g.select(name.alias("grouping"), "status", "propertytype", "subtype", "source", "listings", "sample_id")


def category_profile(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse listings profiled by status, subtype, type and subtype, and originating system."""
    return profile_categories(Tables(spark, root).fact_listings)


MISSING_REASONS = ("not_in_warehouse", "duplicated", "filtered", "city_not_enabled", "zip_null",
                   "type_unsupported", "price_low", "status_inactive", "not_published", "unexplained")


def enabled_cities(cities: DataFrame) -> DataFrame:
    """Folded real-city names of enabled lookup rows (a fixed reference table, broadcast)."""
    return F.broadcast(cities.filter(is_true("is_enabled"))
                       .select(F.lower(F.trim("real_city")).alias("_city")).filter(F.col("_city").isNotNull()).distinct())


def reason_of(fact_row: DataFrame, cities: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a (possibly absent) fact row breaks, in ``MISSING_REASONS`` order."""
    j = fact_row.join(enabled_cities(cities), F.lower(F.trim(F.col("real_city"))) == F.col("_city"), "left")
    reason = (F.when(F.col("_has_fact").isNull(), "not_in_warehouse")
              .when(is_true("is_duplicated"), "duplicated")
              .when(is_true("is_filter"), "filtered")
              .when(F.col("_city").isNull(), "city_not_enabled")
              .when(F.col("zipcode").isNull(), "zip_null")
              .when(F.coalesce(F.col("housetype") == "UNSUPPORTED", F.lit(True)), "type_unsupported")
              .when(F.coalesce(F.col("listingprice") < 30000, F.lit(True)), "price_low")
              .when(~is_true(F.col("house_status").isin(*rules.PUBLISHABLE_STATUSES)), "status_inactive")
              .when(F.coalesce(F.col("publish_status") != 200, F.lit(True)), "not_published")
              .otherwise("unexplained"))
    return j.withColumn("reason", reason).drop("_city")


def newest_fact(fact: DataFrame) -> DataFrame:
    """The newest row per listing, with the columns that ``reason_of`` needs."""
    return keep_one(fact.select("provider_id", "mlsid", *REASON_COLUMNS), ["provider_id", "mlsid"], FACT_NEWEST).withColumn("_has_fact", F.lit(True))


def explain_missing(properties: DataFrame, fact: DataFrame, cities: DataFrame) -> DataFrame:
    keys = properties.select("provider_id", F.col("property_id").alias("mlsid")).distinct()
    pub = fact.filter(rules.publishable_fact()).select("provider_id", "mlsid").distinct()
    missing = keys.join(pub, ["provider_id", "mlsid"], "left_anti")
    rows = missing.join(newest_fact(fact), ["provider_id", "mlsid"], "left")
    return reason_of(rows, cities).select("provider_id", F.col("mlsid").alias("listing_id"), "reason")


def missing_reason_explain(spark: SparkSession, root: str) -> DataFrame:
    """One reason per replica listing without a publishable warehouse row."""
    t = Tables(spark, root)
    return explain_missing(t.mls_properties, t.fact_listings, t.city_lookup)


def duplicate_clusters(fact: DataFrame) -> DataFrame:
    """Clusters of warehouse listings describing the same home, with their sizes.

    Each address group is a star around its smallest id (linear in the group,
    never all pairs). Addresses that differ only in case or white space match.
    """
    addr = F.trim(F.regexp_replace(F.lower("listingaddress"), r"\s+", " "))
    zip5 = F.substring(F.trim("zipcode"), 1, 5)
    rows = fact.select("mlsid", addr.alias("addr"), zip5.alias("zip5"), "is_duplicated", "primary_listing_id")
    nodes = rows.select(F.col("mlsid").alias("node")).distinct()
    homes = rows.filter(F.col("addr").isNotNull() & (F.col("addr") != "") & F.col("zip5").isNotNull()) \
                .select("mlsid", "addr", "zip5").distinct()
    hubs = homes.groupBy("addr", "zip5").agg(F.min("mlsid").alias("hub"))
    address_edges = (homes.join(hubs, ["addr", "zip5"])
                     .select(F.col("mlsid").alias("src"), F.col("hub").alias("dst")))
    link_edges = (rows.filter(is_true("is_duplicated") & present("primary_listing_id"))
                  .select(F.col("mlsid").alias("src"), F.col("primary_listing_id").alias("dst"))
                  .join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi"))
    comp = connected_components(nodes, address_edges.unionByName(link_edges))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("mlsid"), F.col("component").alias("cluster_id"),
                                                 F.col("size").cast("bigint"))


def duplicate_listing_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of warehouse listings sharing an address and ZIP or a primary link."""
    return duplicate_clusters(Tables(spark, root).fact_listings)


def change_set(fact: DataFrame, as_of: str = "2026-07-01 00:00:00", per_provider: int = 1000) -> DataFrame:
    """Insert, closed-update and expected rows for one sample per non-empty subtype per provider.

    The sample is the provider's ``per_provider`` smallest ids, then the
    smallest id per subtype among them.
    """
    pool = newest_n(fact.select("provider_id", "mlsid", "subtype", "status", "listingaddress"),
                    ["provider_id"], [("mlsid", "asc")], per_provider, "_n")
    picks = keep_one(pool.filter(present("subtype")).drop("_n"), ["provider_id", "subtype"], [("mlsid", "asc")])
    insert = picks.select("provider_id", "subtype", F.lit("insert").alias("kind"),
                          F.concat(F.lit("Test"), "mlsid").alias("listing_id"), "status",
                          F.regexp_replace("listingaddress", r"^\d+", "0000").alias("address"))
    update = picks.select("provider_id", "subtype", F.lit("update").alias("kind"), F.col("mlsid").alias("listing_id"),
                          F.lit("Closed").alias("status"), F.col("listingaddress").alias("address"))
    return (insert.unionByName(update).withColumn("modified", ntz(as_of))
            .withColumn("expected_label", F.concat_ws("_", "status", "subtype"))
            .select("provider_id", "subtype", "kind", "listing_id", "status", "address", "modified", "expected_label"))


def mock_change_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test change files from sampled warehouse listings, written as value-array JSON pages per provider."""
    from ..session import shared_dir
    from ..sources.sinks import write_value_pages

    out = out or shared_dir(spark, "change_files")
    change_set(Tables(spark, root).fact_listings).write.mode("errorifexists").parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    write_value_pages(changes.filter(F.col("kind") == "insert").drop("expected_label"), f"{out}/inserts", ["provider_id"])
    write_value_pages(changes.filter(F.col("kind") == "update").drop("expected_label"), f"{out}/updates", ["provider_id"])
    changes.select("provider_id", "listing_id", "kind", "expected_label").write.mode("errorifexists") \
        .partitionBy("provider_id").json(f"{out}/expected")
    return changes


def purge_photos(photos: DataFrame, properties: DataFrame, broadcast_limit: int = 1_000_000,
                 hot_rows: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """(kept photo rows, purged keys with row counts) for photos whose listing the replica lacks.

    Photo keys are aggregated before meeting the listing keys, so a hot
    placeholder id is one row in that join. The purged key set is
    checkpointed and counted; when it is within ``broadcast_limit`` rows it
    is broadcast and the photo table streams past it without a shuffle.
    Otherwise photos are semi-joined to the listing keys with hot keys
    (``hot_rows`` photos or more) split off and joined against a broadcast.
    """
    from ..session import ensure_checkpoint_dir

    keys = properties.select("provider_id", "property_id").distinct()
    purged = (photos.groupBy("provider_id", "property_id").agg(F.count(F.lit(1)).alias("rows"))
              .join(keys, ["provider_id", "property_id"], "left_anti"))
    ensure_checkpoint_dir(photos.sparkSession)
    purged = purged.checkpoint()
    if purged.count() <= broadcast_limit:
        kept = photos.join(F.broadcast(purged.select("provider_id", "property_id")), ["provider_id", "property_id"], "left_anti")
    else:
        kept = hot_split_join(photos, keys, ["provider_id", "property_id"], "left_semi", min_rows=hot_rows)
    return kept, purged


def purge_orphan_photos(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Photo rows whose listing is in the replica, written to a new location and read back."""
    from ..session import shared_dir

    t = Tables(spark, root)
    kept, purged = purge_photos(t.mls_photos, t.mls_properties)
    out = out or shared_dir(spark, "photos_purged")
    kept.write.mode("errorifexists").parquet(f"{out}/photos")
    purged.write.mode("errorifexists").parquet(f"{out}/purged_keys")
    return spark.read.parquet(f"{out}/photos").select("provider_id", "property_id", "photo_seq", "media_url", "modified_at")
