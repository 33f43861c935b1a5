"""Expected values per stage, derived from raw drops, against each stage's actual values.

The newest raw property record per listing gives the expected mapped values
(status, price, ZIP, city, address). The warehouse stage is the newest fact
row, the serving stage the newest document, and the prediction stage asks
that a served listing has a prediction. One row per listing, stage and
differing field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import eq_folded
from ..operators.keys import keep_one
from ..operators.reconcile import reconcile_fields
from ..sources import feeds as src
from ..sources.tables import Tables
from .serving import newest_documents
from .warehouse import FACT_NEWEST


def expected_from_raw(landings: DataFrame) -> DataFrame:
    recs = src.raw_records(landings, "property")
    def g(key):
        return src.get_ignore_case(F.col("data"), key)

    mapped = recs.select("provider_id", g("ListingID").alias("listing_id"), "landed_at", "body",
                         g("Status").alias("x_status"),
                         g("ListPrice").try_cast("decimal(18,2)").cast("string").alias("x_price"),
                         F.substring(F.trim(g("PostalCode")), 1, 5).alias("x_zip"), g("City").alias("x_city"),
                         g("Address").alias("x_address")).filter(F.col("listing_id").isNotNull())
    return keep_one(mapped, ["provider_id", "listing_id"], [("landed_at", "desc"), ("body", "asc")]).drop("landed_at", "body")


def compare_stages(landings: DataFrame, fact: DataFrame, serving: DataFrame, predictions: DataFrame) -> DataFrame:
    exp = expected_from_raw(landings)
    wh = keep_one(fact.select("provider_id", "mlsid", "status", "listingprice", "zipcode", "city", "listingaddress",
                              *[name for name, _ in FACT_NEWEST]), ["provider_id", "mlsid"], FACT_NEWEST).select(
        "provider_id", F.col("mlsid").alias("listing_id"), F.col("status").alias("w_status"),
        F.col("listingprice").cast("string").alias("w_price"), F.substring(F.trim("zipcode"), 1, 5).alias("w_zip"),
        F.col("city").alias("w_city"), F.col("listingaddress").alias("w_address"))
    docs = newest_documents(
        serving, F.col("currentListing.price").cast("string").alias("s_price"),
        F.substring(F.trim("location.zipCode"), 1, 5).alias("s_zip"), F.col("location.address1").alias("s_address"),
        F.col("currentListing.listingExternalId").alias("external_id"))
    keys = ["provider_id", "listing_id"]
    w = reconcile_fields(exp.join(wh, keys), keys, [(f, f"x_{f}", f"w_{f}") for f in ("status", "price", "zip", "city", "address")],
                         eq_folded).withColumn("stage", F.lit("warehouse"))
    s = reconcile_fields(exp.join(docs, "listing_id"), keys, [(f, f"x_{f}", f"s_{f}") for f in ("price", "zip", "address")],
                         eq_folded).withColumn("stage", F.lit("serving"))
    has_pred = predictions.filter(F.col("listingId").isNotNull()).select(F.col("listingId").alias("external_id")).distinct()
    p = (exp.select(*keys).join(docs.filter(F.col("external_id").isNotNull()), "listing_id")
         .join(has_pred, "external_id", "left_anti")
         .select(*keys, F.lit("prediction").alias("field"), F.lit("present").alias("expected"),
                 F.lit("absent").alias("actual"), F.lit("prediction").alias("stage")))
    return w.unionByName(s).unionByName(p).select("provider_id", "listing_id", "stage", "field", "expected", "actual")


def stage_value_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Fields whose warehouse or serving value differs from the value derived from the raw drop."""
    t = Tables(spark, root)
    return compare_stages(t.feed_landings, t.fact_listings, t.serving_listings, t.price_predictions)
