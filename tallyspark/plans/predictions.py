"""Price prediction checks: coverage, ratio band, curve shape, required fields, and the model.

Predictions are keyed by a listing's external id; every check uses the
newest prediction per listing and the newest document per external id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import is_true
from ..operators.keys import keep_one
from ..session import shared_dir
from ..sources.sinks import stored_run, write_run
from ..sources.tables import Tables

COVERAGE_SINCE = 1780272000  # 2026-06-01 00:00:00 UTC in epoch seconds: 30 days before the as-of time
COVERAGE_FLOOR = 0.7


def coverage(serving: DataFrame, since: int = COVERAGE_SINCE, floor: float = COVERAGE_FLOOR) -> DataFrame:
    active = serving.filter(rules.active_for_predictions() & (F.col("createdAt") >= since))
    g = active.agg(F.count(F.lit(1)).alias("active"), F.count_if(is_true("hasOfferPrediction")).alias("with_prediction"))
    cov = F.when(F.col("active") > 0, F.col("with_prediction") / F.col("active")).otherwise(F.lit(0.0)).cast("double")
    return g.select("active", "with_prediction", cov.alias("coverage"),
                    ((cov >= floor) & (F.col("active") > 0)).alias("passes"))


def prediction_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of recent active serving listings with a price prediction; passes at 0.7."""
    return coverage(Tables(spark, root).serving_listings)


def newest_predictions(predictions: DataFrame) -> DataFrame:
    p = predictions.filter(F.col("listingId").isNotNull())
    return keep_one(p, ["listingId"], [("updatedAt", "desc")])


def ratio_band(predictions: DataFrame, serving: DataFrame, low: str = "0.85", high: str = "1.15") -> DataFrame:
    docs = serving.filter(rules.active_for_predictions() & is_true("hasOfferPrediction")) \
        .withColumn("listingId", F.col("currentListing.listingExternalId")).filter(F.col("listingId").isNotNull())
    asked = keep_one(docs.select("listingId", "updatedAt", "_id", F.col("currentListing.price").alias("asked")),
                     ["listingId"], [("updatedAt", "desc"), ("_id", "asc")])
    pred = newest_predictions(predictions).select("listingId", F.col("pricePrediction.price").alias("predicted"))
    j = pred.join(asked.select("listingId", "asked"), "listingId").filter(
        F.col("predicted").isNotNull() & F.col("asked").isNotNull() & (F.col("asked") > 0))
    ratio = F.round(F.col("predicted") / F.col("asked"), 3).cast("decimal(10,3)")
    return j.select(F.col("listingId").alias("listing_id"), F.col("predicted").cast("decimal(18,2)"),
                    F.col("asked").cast("decimal(18,2)"), ratio.alias("ratio")).withColumn(
        "fault", (F.col("ratio") < F.lit(low).cast("decimal(10,3)")) | (F.col("ratio") > F.lit(high).cast("decimal(10,3)")))


def band_summary(band: DataFrame) -> DataFrame:
    """Fault rate of the ratio band; no compared rows is a failure."""
    return band.agg(F.count(F.lit(1)).alias("rows"), F.count_if("fault").alias("faults")).select(
        "rows", "faults", F.try_divide(F.col("faults"), F.col("rows")).alias("fault_rate"),
        ((F.col("rows") > 0) & (F.col("faults") == 0)).alias("passes"))


def prediction_ratio_band(spark: SparkSession, root: str, out: str | None = None,
                          run_id: str = "run-2026-07-01") -> DataFrame:
    """Predictions against the asking price, with those outside 15% of it flagged; also keeps the run's fault rate."""
    t = Tables(spark, root)
    out = out or shared_dir(spark, "prediction_band")
    band = stored_run(ratio_band(t.price_predictions, t.serving_listings), f"{out}/listings", run_id)
    write_run(band_summary(band), f"{out}/summary", run_id)
    return band


def curve_faults(predictions: DataFrame) -> DataFrame:
    """Walk each newest curve in stored order against running maxima starting at 0 and 90."""
    p = newest_predictions(predictions)
    zero = F.struct(F.lit(0).cast("decimal(18,2)").alias("amax"), F.lit(0).alias("af"),
                    F.lit(90.0).alias("pmax"), F.lit(0).alias("pf"))

    def step(acc, pt):
        a_ok = F.coalesce(pt["amount"] > acc["amax"], F.lit(False))
        p_ok = F.coalesce(pt["probability"] > acc["pmax"], F.lit(False))
        return F.struct(F.when(a_ok, pt["amount"].cast("decimal(18,2)")).otherwise(acc["amax"]).alias("amax"),
                        (acc["af"] + F.when(a_ok, 0).otherwise(1)).alias("af"),
                        F.when(p_ok, pt["probability"]).otherwise(acc["pmax"]).alias("pmax"),
                        (acc["pf"] + F.when(p_ok, 0).otherwise(1)).alias("pf"))

    walked = F.aggregate(F.coalesce("predictions", F.array().cast(p.schema["predictions"].dataType)), zero, step)
    return p.select(F.col("listingId").alias("listing_id"),
                    F.coalesce(F.array_size("predictions"), F.lit(0)).cast("bigint").alias("points"),
                    walked["af"].cast("bigint").alias("amount_faults"),
                    walked["pf"].cast("bigint").alias("probability_faults")).withColumn(
        "faulty", (F.col("amount_faults") > 0) | (F.col("probability_faults") > 0))


def prediction_curve_check(spark: SparkSession, root: str) -> DataFrame:
    """Amount and probability faults of each listing's newest prediction curve."""
    return curve_faults(Tables(spark, root).price_predictions)


def missing_fields(serving: DataFrame) -> DataFrame:
    def bad_text(c):
        return F.col(c).isNull() | F.trim(F.col(c)).isin("", "0")
    active = serving.filter(rules.active_for_predictions())
    tags = F.array_compact(F.array(
        F.when(bad_text("_id"), F.lit("id")),
        F.when(bad_text("currentListing.listingExternalId"), F.lit("external_id")),
        F.when(F.col("currentListing.price").isNull() | (F.col("currentListing.price") == 0), F.lit("price"))))
    return active.select(F.col("_id").alias("doc_id"), F.explode(tags).alias("field"))


def prediction_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Active serving listings whose id, external id or price is missing, empty or zero."""
    return missing_fields(Tables(spark, root).serving_listings)


def sanity(serving: DataFrame, predictions: DataFrame) -> DataFrame:
    """One summary row: each check contributes a one-row aggregate, combined by union and a
    global aggregate (no join between the parts)."""
    cols = ["coverage", "coverage_pass", "compared", "band_faults", "curves", "curve_faults", "required_faults"]
    parts = [
        coverage(serving).select("coverage", F.col("passes").alias("coverage_pass")),
        ratio_band(predictions, serving).agg(F.count(F.lit(1)).alias("compared"), F.count_if("fault").alias("band_faults")),
        curve_faults(predictions).agg(F.count(F.lit(1)).alias("curves"), F.count_if("faulty").alias("curve_faults")),
        missing_fields(serving).agg(F.count_distinct("doc_id").alias("required_faults")),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.unionByName(p, allowMissingColumns=True)
    row = row.agg(*[F.max(c).alias(c) for c in cols])
    ok = (F.col("coverage_pass") & (F.col("compared") > 0) & (F.col("band_faults") == 0)
          & (F.col("curve_faults") == 0) & (F.col("required_faults") == 0))
    return row.select(*cols, F.when(ok, "pass").otherwise("fail").alias("verdict"))


def prediction_sanity(spark: SparkSession, root: str, history: str | None = None,
                      run_id: str = "run-2026-07-01") -> DataFrame:
    """Coverage, ratio band, curve and required-field checks reduced to one verdict, kept under a run id."""
    from ..session import shared_dir
    from ..sources.sinks import write_run

    t = Tables(spark, root)
    history = history or shared_dir(spark, "prediction_sanity")
    write_run(sanity(t.serving_listings, t.price_predictions), history, run_id)
    return spark.read.parquet(history).filter(F.col("run_id") == run_id).drop("run_id")
