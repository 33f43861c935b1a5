"""Replica populations: eligibility, counts per listing, keys, cities, agents and windows.

The replica holds one row per listing version, so a listing may appear more
than once; every job states whether it works on rows or on distinct
(provider_id, property_id) listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import ntz, parse_listing_date
from ..functions.providers import system_name_of
from ..functions.text import present
from ..functions.timelabels import with_time_label
from ..operators.keys import keep_one, newest_n
from ..session import shared_dir
from ..sources.sinks import stored_run, write_run
from ..sources.tables import Tables

LISTING = ["provider_id", "property_id"]


def listings(properties: DataFrame) -> DataFrame:
    return properties.select(*LISTING).distinct()


# --- eligibility ------------------------------------------------------------------


def eligible(properties: DataFrame, profiles=rules.PROFILES) -> DataFrame:
    """(profile, provider_id, property_id) for every profile a listing qualifies under, in one scan.

    Each listing's rows are reduced to one flag per profile (combined
    map-side), and only then expanded into one row per qualifying profile.
    """
    flags = properties.groupBy(*LISTING).agg(*[F.bool_or(rules.eligible_profile(p)).alias(p) for p in profiles])
    tags = F.array_compact(F.array(*[F.when(F.col(p), F.lit(p)) for p in profiles]))
    return flags.select(F.explode(tags).alias("profile"), *LISTING)


def eligible_listings(spark: SparkSession, root: str) -> DataFrame:
    """Replica listings expected downstream under the standalone, six-month and joined profiles."""
    return eligible(Tables(spark, root).mls_properties)


def count_population(properties: DataFrame) -> DataFrame:
    q = properties.filter(rules.eligible_profile("standalone"))
    per_listing = q.groupBy(*LISTING).agg(F.bool_or(present("additional_remarks")).alias("remarks"))
    return per_listing.groupBy("provider_id").agg(F.count(F.lit(1)).alias("eligible"),
                                                  F.count_if("remarks").alias("with_remarks"))


def population_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: standalone-eligible listings and how many of them carry remarks."""
    return count_population(Tables(spark, root).mls_properties)


# --- photos and events per listing -------------------------------------------------


def count_photos(properties: DataFrame, photos: DataFrame) -> DataFrame:
    """Photo rows and distinct photos per listing, zero for listings without photos.

    Photos are reduced to one row per (listing, photo) and then per listing
    before the join, so the placeholder id never meets the listing table as
    raw rows.
    """
    per_photo = (photos.groupBy(*LISTING, "photo_seq", "media_url").agg(F.count(F.lit(1)).alias("n")))
    per_listing = per_photo.groupBy(*LISTING).agg(
        F.sum("n").alias("photo_rows"), F.count_if(F.col("media_url").isNotNull()).alias("photos"))
    return (listings(properties).join(per_listing, LISTING, "left")
            .select(*LISTING, F.coalesce("photo_rows", F.lit(0)).cast("bigint").alias("photo_rows"),
                    F.coalesce("photos", F.lit(0)).cast("bigint").alias("photos")))


def photo_counts_per_listing(spark: SparkSession, root: str) -> DataFrame:
    """Photo rows and distinct photos per replica listing, keeping listings with none."""
    t = Tables(spark, root)
    return count_photos(t.mls_properties, t.mls_photos)


def complete_events(open_houses: DataFrame) -> DataFrame:
    """Distinct open-house rows with a readable date and both times present."""
    return (open_houses.distinct()
            .filter(parse_listing_date("fromdate").isNotNull()
                    & (F.length(F.trim("fromtime")) > 0) & (F.length(F.trim("totime")) > 0)))


def count_events(properties: DataFrame, open_houses: DataFrame) -> DataFrame:
    ev = (complete_events(open_houses).groupBy("provider_id", F.col("mlnumber").alias("property_id"))
          .agg(F.count(F.lit(1)).alias("events")))
    return (listings(properties).join(ev, LISTING, "left")
            .select(*LISTING, F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))


def event_counts_per_listing(spark: SparkSession, root: str) -> DataFrame:
    """Complete open-house events per replica listing, zero when none."""
    t = Tables(spark, root)
    return count_events(t.mls_properties, t.mls_open_houses)


def gather_events(open_houses: DataFrame) -> DataFrame:
    """One sorted array of distinct (date, from_time, to_time) per listing, and the repeats dropped."""
    ev = open_houses.select("provider_id", F.col("mlnumber").alias("listing_id"),
                            F.struct(parse_listing_date("fromdate").alias("date"),
                                     F.col("fromtime").alias("from_time"),
                                     F.col("totime").alias("to_time")).alias("e"))
    return (ev.groupBy("provider_id", "listing_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("e")).alias("events"))
            .select("provider_id", "listing_id", "events",
                    (F.col("rows") - F.array_size("events")).cast("bigint").alias("repeats")))


def collect_listing_events(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct open-house events per listing with the count of exact repeats."""
    return gather_events(Tables(spark, root).mls_open_houses)


def upcoming(properties: DataFrame, open_houses: DataFrame, after: str = "2026-06-29") -> DataFrame:
    """Distinct events of joined-profile listings ending after ``after``, by start date."""
    keys = properties.filter(rules.eligible_profile("joined")).select(*LISTING).distinct()
    start = parse_listing_date("fromdate")
    ev = (open_houses.join(keys.withColumnRenamed("property_id", "mlnumber"), ["provider_id", "mlnumber"], "left_semi")
          .select("provider_id", F.col("mlnumber").alias("listing_id"), start.alias("start_date"),
                  F.coalesce(parse_listing_date("todate"), start).alias("end_date"),
                  F.col("fromtime").alias("from_time"), F.col("totime").alias("to_time")))
    return ev.filter(F.col("end_date") > F.lit(after).cast("date")).distinct().orderBy("start_date", "provider_id", "listing_id")


def upcoming_open_houses(spark: SparkSession, root: str) -> DataFrame:
    """Open houses of eligible listings that end after the date two days back, by start date."""
    t = Tables(spark, root)
    return upcoming(t.mls_properties, t.mls_open_houses)


def label_times(open_houses: DataFrame) -> DataFrame:
    pairs = open_houses.select(F.col("fromtime").alias("from_time"), F.col("totime").alias("to_time")).distinct()
    return with_time_label(pairs, "from_time", "to_time")


def open_house_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """12-hour range label for every distinct start/end time pair."""
    return label_times(Tables(spark, root).mls_open_houses)


# --- keys --------------------------------------------------------------------------


def multiplicity(properties: DataFrame) -> DataFrame:
    """Repeated listing keys and, per provider, rows with an empty key."""
    whole = F.struct(*[F.col(c) for c in properties.columns])
    empty = ~present("property_id")
    rep = (properties.filter(~empty).groupBy(*LISTING)
           .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))
           .filter("rows > 1").withColumn("kind", F.lit("repeated")))
    emp = (properties.filter(empty).groupBy("provider_id")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))
           .select("provider_id", F.lit(None).cast("string").alias("property_id"), "rows", "distinct_rows",
                   F.lit("empty").alias("kind")))
    return rep.unionByName(emp).select("provider_id", "property_id", "kind", "rows", "distinct_rows")


def key_multiplicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Replica listing keys that repeat, and empty keys per provider, with row counts."""
    return multiplicity(Tables(spark, root).mls_properties)


def newest_keys(properties: DataFrame, n: int = 500) -> DataFrame:
    latest = (properties.filter(F.col("mls_update_date").isNotNull())
              .groupBy(*LISTING).agg(F.max("mls_update_date").alias("updated")))
    return (newest_n(latest, ["provider_id"], [("updated", "desc"), ("property_id", "asc")], n)
            .select(*LISTING, F.col("rank").cast("int"), "updated"))


def newest_per_provider(spark: SparkSession, root: str) -> DataFrame:
    """The 500 most recently updated listings of each provider, ranked from 1."""
    return newest_keys(Tables(spark, root).mls_properties)


# --- cities -------------------------------------------------------------------------


def resolve_cities(properties: DataFrame, cities: DataFrame) -> DataFrame:
    """Every city spelling with its real city and county, status, and listing count.

    The lookup is a fixed reference table (a few hundred spellings), so it is
    broadcast; the listing side is aggregated per spelling first.
    """
    per_city = properties.groupBy("city").agg(F.count_distinct(F.struct(*LISTING)).alias("listings"))
    lookup = F.broadcast(cities.select(F.col("input_city").alias("city"), "real_city", "real_county", "is_enabled"))
    j = per_city.join(lookup, "city", "left")
    status = (F.when(F.col("real_city").isNull(), "unknown").when(~F.col("is_enabled"), "disabled").otherwise("ok"))
    return j.select("city", "real_city", "real_county", status.alias("status"), F.col("listings").cast("bigint"))


def canonical_city_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Map every replica city spelling to its real city and county, flagging disabled and unknown ones."""
    t = Tables(spark, root)
    return resolve_cities(t.mls_properties, t.city_lookup)


# --- rules ---------------------------------------------------------------------------


RULES = ("wrong_origin", "price_missing", "price_low")


def violations(properties: DataFrame) -> DataFrame:
    """One row per listing and rule that any of its rows breaks (flags combined per listing first)."""
    price = F.col("listing_price")
    broken = {
        "wrong_origin": F.coalesce(F.col("originatingsystemname") != system_name_of("provider_id"), F.lit(True)),
        "price_missing": price.isNull() | (price == 0),
        "price_low": F.coalesce((price > 0) & (price < 10000), F.lit(False)),
    }
    flags = properties.groupBy(*LISTING).agg(*[F.bool_or(broken[r]).alias(r) for r in RULES])
    tags = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return flags.select(*LISTING, F.explode(tags).alias("rule"))


def violation_counts(found: DataFrame) -> DataFrame:
    """Listings per provider and rule."""
    return found.groupBy("provider_id", "rule").agg(F.count(F.lit(1)).alias("listings"))


def listing_rule_violations(spark: SparkSession, root: str, out: str | None = None,
                            run_id: str = "run-2026-07-01") -> DataFrame:
    """Data-quality rules each replica listing breaks: wrong origin, missing price, low price.

    The violations and their number per provider and rule are kept under the run id.
    """
    out = out or shared_dir(spark, "rule_violations")
    found = stored_run(violations(Tables(spark, root).mls_properties), f"{out}/listings", run_id)
    write_run(violation_counts(found), f"{out}/counts", run_id)
    return found


def price_quantiles(properties: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile asking price per provider (Greenwald-Khanna sketch).

    Each listing contributes the price of its newest row (ties to the smaller
    price); listings whose newest row has no price are left out.
    """
    rows = properties.select(*LISTING, "last_update_date", "listing_price",
                             F.col("listing_price").isNull().alias("_no_price"))
    latest = keep_one(rows, LISTING, [("last_update_date", "desc"), ("_no_price", "asc"), ("listing_price", "asc")]) \
        .filter(F.col("listing_price").isNotNull())
    q = F.percentile_approx(F.col("listing_price").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return latest.groupBy("provider_id").agg(q.alias("q")).select(
        "provider_id", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price percentiles per provider, for sanity bands."""
    return price_quantiles(Tables(spark, root).mls_properties)


# --- windows ---------------------------------------------------------------------------


def month_windows(properties: DataFrame, end: str = "2026-07-01 00:00:00") -> DataFrame:
    """Half-open calendar-month windows from each provider's first update to ``end``."""
    rng = (properties.groupBy("provider_id").agg(F.min("mls_update_date").alias("start"))
           .withColumn("end", ntz(end)).filter(F.col("start") < F.col("end")))
    months = F.sequence(F.date_trunc("month", "start").cast("timestamp_ntz"),
                        F.date_trunc("month", "end").cast("timestamp_ntz"), F.expr("INTERVAL 1 MONTH"))
    w = rng.select("provider_id", "start", "end", F.explode(months).alias("m"))
    return (w.select("provider_id",
                     F.greatest("m", "start").alias("window_start"),
                     F.least(F.col("m") + F.expr("INTERVAL 1 MONTH"), F.col("end")).alias("window_end"))
            .filter(F.col("window_start") < F.col("window_end")))


def provider_month_windows(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month backfill windows per provider, clipped at both ends."""
    return month_windows(Tables(spark, root).mls_properties)
