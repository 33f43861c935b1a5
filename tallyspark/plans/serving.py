"""Warehouse against serving: keys, fields, photos, events, gates and history.

The serving store keeps one or more documents per listing; every comparison
uses the newest document per listing id (greatest ``updatedAt``, ties to the
smallest ``_id``), chosen once with a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import date_at_offset, midnight_millis, millis_to_ntz, seconds_to_ntz, parse_listing_date
from ..functions.providers import provider_of_vendor_code
from ..functions.text import is_false, is_true, null_as_empty, present
from ..functions.timelabels import with_time_label
from ..operators.gates import ratio_verdict, rollup_counts
from ..operators.keys import keep_one
from ..operators.reconcile import reconcile_fields, reconcile_keys
from ..session import shared_dir
from ..sources.sinks import stored_run, write_run
from ..sources.tables import Tables

NEWEST_FIRST = [("_updated", "desc"), ("_document", "asc")]


def newest_documents(serving: DataFrame, *columns: Column) -> DataFrame:
    """``listing_id`` (``currentListing.vendorMlsId``) and the given columns of its newest document, null ids left out.

    Only what the columns name is read and shuffled, not whole documents.
    """
    docs = serving.select(F.col("currentListing.vendorMlsId").alias("listing_id"), F.col("updatedAt").alias("_updated"),
                          F.col("_id").alias("_document"), *columns).filter(F.col("listing_id").isNotNull())
    return keep_one(docs, ["listing_id"], NEWEST_FIRST).drop("_updated", "_document")


def listing_agent(experts: str = "expertsInfo"):
    """The first expertsInfo element whose type is ``listing-agent`` (null if none)."""
    return F.get(F.filter(F.col(experts), lambda e: e["type"] == "listing-agent"), 0)


def asset_count(c: str = "assets"):
    """Number of photos on a document; 0 when the array is null."""
    return F.coalesce(F.array_size(F.col(c)), F.lit(0)).cast("bigint")


def masked_keys(tracking: DataFrame) -> DataFrame:
    """Listing ids tracked as non-primary duplicates: absent downstream on purpose."""
    return tracking.filter(is_false("is_app_primary")).select(F.col("property_id").alias("listing_id")).distinct()


# --- flat view and population -----------------------------------------------------


def flatten_serving(serving: DataFrame) -> DataFrame:
    agent = listing_agent()
    return newest_documents(
        serving,
        F.col("_id").alias("doc_id"),
        F.col("currentListing.listingStatus").alias("status"),
        F.col("location.zipCode").alias("zip_code"),
        F.col("location.county").alias("county"),
        F.col("location.address1").alias("address"),
        asset_count().alias("photo_count"),
        F.when(is_true("hasOpenHouse"), F.coalesce(F.array_size("openHouse"), F.lit(0))).otherwise(0).cast("bigint").alias("event_count"),
        agent["agentName"].alias("agent_name"),
        F.col("updatedAt").alias("updated_at"),
    )


def serving_flat_view(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per served listing from its newest document."""
    return flatten_serving(Tables(spark, root).serving_listings)


def label_population(serving: DataFrame) -> DataFrame:
    return serving.select(
        F.col("_id").alias("doc_id"),
        rules.serving_indexed().alias("indexed"),
        rules.serving_on_market().alias("on_market"),
        rules.serving_off_market().alias("off_market"),
        rules.prediction_eligible().alias("prediction_eligible"),
    )


def serving_population(spark: SparkSession, root: str) -> DataFrame:
    """Indexed, on-market, off-market and prediction-eligible flags per document."""
    return label_population(Tables(spark, root).serving_listings)


# --- keys ---------------------------------------------------------------------------


def key_findings(fact: DataFrame, serving: DataFrame, tracking: DataFrame) -> DataFrame:
    """Publishable warehouse listings against indexed serving documents, by listing id."""
    source = fact.filter(rules.publishable_fact()).select(F.col("mlsid").alias("listing_id"))
    target = serving.filter(rules.serving_indexed()).select(F.col("currentListing.vendorMlsId").alias("listing_id"))
    return reconcile_keys(source, target, ["listing_id"], masked_keys(tracking))


def warehouse_serving_keys(spark: SparkSession, root: str) -> DataFrame:
    """Matched, masked, missing and surplus listing ids between warehouse and serving."""
    t = Tables(spark, root)
    return key_findings(t.fact_listings, t.serving_listings, t.stage_tracking)


def key_findings_with_provider(fact: DataFrame, serving: DataFrame, tracking: DataFrame) -> DataFrame:
    """Key findings with each key's provider and whether its newest document has no photos.

    One aggregate per side: the warehouse side gives row counts and the
    provider per key; the serving side gives indexed row counts, the vendor
    code of the newest indexed document (a surplus key's provider) and the
    photo count of the newest document of any kind. The sides then meet in
    one full outer join.
    """
    src = (fact.filter(rules.publishable_fact())
           .groupBy(F.col("mlsid").alias("listing_id"))
           .agg(F.count(F.lit(1)).alias("source_rows"), F.min("provider_id").alias("src_provider")))
    key = F.col("currentListing.vendorMlsId")
    newest = F.struct((-F.col("updatedAt")).alias("u"), F.col("_id").alias("i"))
    indexed = rules.serving_indexed()
    docs = serving.filter(key.isNotNull()).select(
        key.alias("listing_id"), (indexed & present(key)).alias("indexed"), newest.alias("rank"),
        F.col("currentListing.mlsVendorType").alias("code"), asset_count().alias("assets"))
    tgt = docs.groupBy("listing_id").agg(
        F.count_if("indexed").alias("target_rows"),
        F.min_by("code", F.when(F.col("indexed"), F.col("rank"))).alias("code"),
        F.min_by("assets", F.col("rank")).alias("newest_assets"))
    j = (src.join(tgt.filter("target_rows > 0"), "listing_id", "full_outer")
         .join(masked_keys(tracking).withColumn("_masked", F.lit(True)), "listing_id", "left"))
    has_s, has_t = F.col("source_rows").isNotNull(), F.col("target_rows").isNotNull()
    status = (F.when(has_s & has_t, "matched").when(has_s & F.coalesce("_masked", F.lit(False)), "masked")
              .when(has_s, "missing").otherwise("surplus"))
    keyed = j.select(
        "listing_id", F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"), status.alias("status"),
        F.when(has_s, F.col("src_provider")).otherwise(provider_of_vendor_code(F.col("code"))).cast("int").alias("provider_id"),
        (has_s & has_t & (F.coalesce("newest_assets", F.lit(0)) == 0)).alias("no_assets"))
    empty = (serving.filter(indexed & ~present(key)).agg(F.count(F.lit(1)).alias("target_rows"))
             .filter("target_rows > 0")
             .select(F.lit(None).cast("string").alias("listing_id"), F.lit(0).cast("bigint").alias("source_rows"),
                     "target_rows", F.lit("empty_key").alias("status"), F.lit(None).cast("int").alias("provider_id"),
                     F.lit(False).alias("no_assets")))
    return keyed.unionByName(empty)


def gate_key_findings(findings: DataFrame) -> DataFrame:
    """Misalignment ratio and verdict per provider and overall (provider null), in one rollup."""
    keyed = findings.filter(F.col("status") != "empty_key")
    g = keyed.rollup("provider_id").agg(
        F.count_if(F.col("status").isin("matched", "masked", "missing")).alias("source"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "surplus").alias("surplus"),
        F.count_if(F.col("no_assets")).alias("no_assets"),
        F.grouping_id("provider_id").alias("_level"))
    out = g.filter((F.col("_level") == 1) | F.col("provider_id").isNotNull())
    ratio, verdict = ratio_verdict(F.col("source"), F.col("missing") + F.col("surplus") + F.col("no_assets"),
                                   [F.col("missing"), F.col("surplus")])
    return out.select("provider_id", "source", "missing", "surplus", "no_assets",
                      ratio.alias("ratio"), verdict.alias("verdict"))


def alignment_gate(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-to-serving misalignment ratio and pass/fail/no-data verdict per provider and overall."""
    t = Tables(spark, root)
    return gate_key_findings(key_findings_with_provider(t.fact_listings, t.serving_listings, t.stage_tracking))


def findings_rollup(findings: DataFrame, run_id: str) -> DataFrame:
    """Key findings per provider and status, with provider totals and a grand total."""
    keyed = findings.filter(F.col("status") != "empty_key")
    return (rollup_counts(keyed, ["provider_id", "status"])
            .select(F.lit(run_id).alias("run_id"), "provider_id", "status", "level", "keys"))


def findings_history_write(spark: SparkSession, root: str, history: str | None = None,
                           run_id: str = "run-2026-07-01") -> DataFrame:
    """Roll key findings up and keep the run's rollup and findings in history tables by run id.

    Rerunning a run id replaces only that run's partition. The result is read
    back from the written rollup table.
    """
    t = Tables(spark, root)
    findings = key_findings_with_provider(t.fact_listings, t.serving_listings, t.stage_tracking)
    history = history or shared_dir(spark, "findings_history")
    findings = stored_run(findings, f"{history}/findings", run_id)
    return (stored_run(findings_rollup(findings, run_id), f"{history}/rollup", run_id)
            .select(F.lit(run_id).alias("run_id"), "provider_id", "status", "level", "keys"))


# --- fields -------------------------------------------------------------------------

CONTACT_FIELDS = (
    ("status", "house_status", "doc_listingStatus"),
    ("agent_name", "agentfullname", "doc_agentName"),
    ("agent_email", "agentemail", "doc_agentEmail"),
    ("agent_phone", "agentpreferredphone", "doc_agentPhone"),
    ("agent_license", "agentstatelicense", "doc_agentBRE"),
    ("office_name", "officename", "doc_officeName"),
)


def field_differences(fact: DataFrame, serving: DataFrame) -> DataFrame:
    pub = fact.filter(rules.publishable_fact()).withColumnRenamed("mlsid", "listing_id")
    single = pub.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n")).filter("n = 1").select("listing_id")
    src = pub.join(single, "listing_id", "left_semi").select(
        "listing_id", *[F.col(exp) for _, exp, _ in CONTACT_FIELDS])
    agent = listing_agent()
    tgt = newest_documents(
        serving,
        F.col("currentListing.listingStatus").alias("doc_listingStatus"),
        *[agent[f].alias(f"doc_{f}") for f in ("agentName", "agentEmail", "agentPhone", "agentBRE", "officeName")])
    return reconcile_fields(src.join(tgt, "listing_id"), ["listing_id"], CONTACT_FIELDS)


def warehouse_serving_fields(spark: SparkSession, root: str) -> DataFrame:
    """Status and listing-agent contact fields that differ between warehouse and newest document."""
    t = Tables(spark, root)
    return field_differences(t.fact_listings, t.serving_listings)


# --- photos -------------------------------------------------------------------------


def provider_photo_counts(photos: DataFrame) -> DataFrame:
    """Distinct (photo_seq, media_url) per listing id, media_url not null; provider ignored.

    The distinct step shuffles on the whole photo key, so a placeholder id
    holding a large share of rows is spread across tasks before the count.
    """
    return (photos.filter(F.col("media_url").isNotNull())
            .select(F.col("property_id").alias("listing_id"), "photo_seq", "media_url").distinct()
            .groupBy("listing_id").agg(F.count(F.lit(1)).alias("s")))


def photo_count_comparison(photos: DataFrame, serving: DataFrame) -> DataFrame:
    s = provider_photo_counts(photos)
    t = newest_documents(serving, asset_count().alias("t"))
    j = s.join(t, "listing_id", "full_outer")
    sc, tc = F.coalesce("s", F.lit(0)), F.col("t")
    return j.select(
        "listing_id",
        sc.cast("bigint").alias("source_count"),
        tc.cast("bigint").alias("target_count"),
        F.when(tc.isNull(), "missing_key")
        .when(F.col("s").isNull() & (tc > 0), "surplus_key")
        .when(sc == tc, "match").when(tc < sc, "too_low").otherwise("too_high").alias("status"))


def serving_photo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Provider photo count against the newest serving document's photo count, per listing id."""
    t = Tables(spark, root)
    return photo_count_comparison(t.mls_photos, t.serving_listings)


def _photo_gaps(photos: DataFrame, serving: DataFrame) -> DataFrame:
    s = provider_photo_counts(photos)
    t = newest_documents(serving, asset_count().alias("t"), F.lit(True).alias("has_document"))
    j = s.join(t, "listing_id", "left").unionByName(
        t.filter("t > 0").join(s, "listing_id", "left_anti").withColumn("s", F.lit(None).cast("bigint")))
    sc, tc = F.col("s"), F.coalesce("t", F.lit(0))
    cls = (F.when(sc.isNull(), "surplus_key").when((tc == sc) & (sc > 0), "match").when(tc == 0, "zero_target")
           .when((tc < 3) & (sc > 2), "placeholder").when(tc > sc, "surplus").otherwise("missing"))
    return j.select("listing_id", sc.cast("bigint").alias("source_count"), tc.cast("bigint").alias("target_count"),
                    cls.alias("class"), F.coalesce("has_document", F.lit(False)).alias("has_document")).withColumn(
        "low_source", F.coalesce((F.col("class") != "match") & (F.col("source_count") < 3), F.lit(False)))


def photo_gap_classification(photos: DataFrame, serving: DataFrame) -> DataFrame:
    return _photo_gaps(photos, serving).drop("has_document")


def photo_gap_gate(photos: DataFrame, serving: DataFrame) -> DataFrame:
    return gap_verdict(_photo_gaps(photos, serving))


def gap_verdict(gaps: DataFrame) -> DataFrame:
    """Passes only if no key is missing and the photo totals agree over keys on both sides
    (keys with provider photos and a serving document, zero-photo documents included)."""
    both = F.col("source_count").isNotNull() & F.col("has_document")
    return gaps.agg(
        F.count_if(F.col("class") == "missing").alias("missing"),
        F.coalesce(F.sum(F.when(both, F.col("source_count"))), F.lit(0)).alias("source_total"),
        F.coalesce(F.sum(F.when(both, F.col("target_count"))), F.lit(0)).alias("target_total"),
    ).withColumn("passes", (F.col("missing") == 0) & (F.col("source_total") == F.col("target_total")))


def photo_gap_classes(spark: SparkSession, root: str, out: str | None = None, run_id: str = "run-2026-07-01") -> DataFrame:
    """Photo gap class per listing: match, zero_target, placeholder, surplus, missing, surplus_key.

    The run also keeps its verdict.
    """
    t = Tables(spark, root)
    out = out or shared_dir(spark, "photo_gaps")
    gaps = stored_run(_photo_gaps(t.mls_photos, t.serving_listings), f"{out}/listings", run_id)
    write_run(gap_verdict(gaps), f"{out}/verdict", run_id)
    return gaps.drop("has_document")


# --- open houses ----------------------------------------------------------------------


def open_house_comparison(open_houses: DataFrame, serving: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per listing: event counts on each side and the first status that applies.

    Both sides become rows of (listing, date, folded label) tagged with the
    side they came from; one aggregate per event and one per listing give
    the counts, whether the multisets differ and whether a source label is
    missing - two shuffles, no joins between the sides.
    """
    mask = masked_keys(tracking)
    src = (with_time_label(open_houses.distinct(), "fromtime", "totime")
           .select(F.col("mlnumber").alias("listing_id"), parse_listing_date("fromdate").alias("date"), "label")
           .select("listing_id", "date", F.lower("label").alias("l"), F.lit(1).alias("s"), F.lit(0).alias("t"),
                   F.col("label").isNull().alias("fault")))
    tgt = (newest_documents(serving, F.col("openHouse")).select("listing_id", F.explode("openHouse").alias("e"))
           .select("listing_id", date_at_offset(millis_to_ntz(F.col("e.timestamp"))).alias("date"),
                   F.lower(F.col("e.time")).alias("l"), F.lit(0).alias("s"), F.lit(1).alias("t"), F.lit(False).alias("fault")))
    per_event = (src.unionByName(tgt).join(mask, "listing_id", "left_anti")
                 .groupBy("listing_id", "date", "l")
                 .agg(F.sum("s").alias("s"), F.sum("t").alias("t"), F.bool_or("fault").alias("fault")))
    per_key = per_event.groupBy("listing_id").agg(
        F.sum("s").alias("source_events"), F.sum("t").alias("target_events"),
        F.bool_or(F.col("s") != F.col("t")).alias("differ"), F.bool_or("fault").alias("fault"))
    s, t = F.col("source_events"), F.col("target_events")
    status = (F.when(t == 0, "missing_listing").when(s == 0, "surplus_listing").when(F.col("fault"), "source_fault")
              .when(s > t, "missing_events").when(s < t, "surplus_events")
              .when(F.col("differ"), "wrong_events").otherwise("match"))
    return per_key.select("listing_id", s.cast("bigint").alias("source_events"), t.cast("bigint").alias("target_events"),
                          status.alias("status"))


def open_house_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Provider open-house events against the newest serving document's events, per listing."""
    t = Tables(spark, root)
    return open_house_comparison(t.mls_open_houses, t.serving_listings, t.stage_tracking)


# --- document fields ----------------------------------------------------------------


def normalize_epochs(serving: DataFrame) -> DataFrame:
    return serving.select(
        F.col("_id").alias("doc_id"),
        date_at_offset(seconds_to_ntz(F.col("createdAt"))).alias("created_date"),
        date_at_offset(millis_to_ntz(F.col("currentListing.listDate"))).alias("listed_date"),
        date_at_offset(millis_to_ntz(F.col("updatedAt"))).alias("updated_date"),
        midnight_millis(seconds_to_ntz(F.col("createdAt"))).cast("bigint").alias("created_midnight_ms"),
    )


def epoch_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Serving epochs (seconds and milliseconds) as UTC-8 dates and UTC-midnight milliseconds."""
    return normalize_epochs(Tables(spark, root).serving_listings)


def attribution(serving: DataFrame) -> DataFrame:
    agent = listing_agent()
    year = F.year(millis_to_ntz(F.col("currentListing.listDate"))).cast("string")
    text = F.concat(
        null_as_empty("description"),
        F.lit("\n\nListing provided courtesy of "), null_as_empty(agent["agentName"]), F.lit(", "),
        null_as_empty(agent["officeName"]),
        F.lit("\n\nProperty Information ©"), null_as_empty(year), F.lit(" "),
        null_as_empty("currentListing.mlsVendorType"), F.lit(", Inc. All Rights reserved"))
    return serving.select(F.col("_id").alias("doc_id"), text.alias("expected"))


def description_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Expected served description: listing description plus the provider attribution."""
    return attribution(Tables(spark, root).serving_listings)


def approx_listings_by_zip(serving: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct listing ids per ZIP; ``rsd`` is the relative standard deviation."""
    z = F.substring(F.trim(F.col("location.zipCode")), 1, 5)
    return (serving.select(z.alias("zip_code"), F.col("currentListing.vendorMlsId").alias("id"))
            .filter(F.col("zip_code").isNotNull() & (F.col("zip_code") != ""))
            .groupBy("zip_code").agg(F.approx_count_distinct("id", rsd).cast("double").alias("listings")))


def approx_distinct_listings_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct served listings per ZIP code."""
    return approx_listings_by_zip(Tables(spark, root).serving_listings)
