"""Document-store exports and raw drop folders.

Serving and prediction collections arrive as JSON-lines or Parquet exports
with a declared schema (no inference). Raw drops land as JSON files under
``<root>/<provider>/<entity>/<YYYY>/<MM>/<DD>/``; reading a day names those
folders directly, so only that day's files are listed and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SERVING_SCHEMA = (
    "_id STRING, createdAt BIGINT, updatedAt BIGINT, description STRING, toIndex BOOLEAN, toDelete BOOLEAN, "
    "hasOpenHouse BOOLEAN, hasOfferPrediction BOOLEAN, "
    "currentListing STRUCT<vendorMlsId: STRING, listingExternalId: STRING, mlsVendorType: STRING, listingStatus: STRING, "
    "listingType: STRING, listDate: BIGINT, price: DECIMAL(18,2)>, "
    "location STRUCT<address1: STRING, zipCode: STRING, county: STRING, areaId: INT, neighborhood: STRING, "
    "inServiceArea: BOOLEAN, lat: DOUBLE, lng: DOUBLE>, "
    "assets ARRAY<STRUCT<url: STRING>>, openHouse ARRAY<STRUCT<timestamp: BIGINT, time: STRING>>, "
    "expertsInfo ARRAY<STRUCT<type: STRING, agentName: STRING, agentEmail: STRING, agentPhone: STRING, agentBRE: STRING, "
    "officeName: STRING>>")

PREDICTION_SCHEMA = ("listingId STRING, updatedAt BIGINT, pricePrediction STRUCT<price: DECIMAL(18,2)>, "
                     "predictions ARRAY<STRUCT<amount: DECIMAL(18,2), probability: DOUBLE>>")

RAW_SCHEMA = "data MAP<STRING, STRING>, meta MAP<STRING, STRING>"


def read_documents(spark: SparkSession, path: str, schema: str | StructType = SERVING_SCHEMA,
                   fmt: str = "json") -> DataFrame:
    """A document export with an explicit schema; ``fmt`` is ``json`` (JSON lines) or ``parquet``."""
    reader = spark.read.schema(schema)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def read_raw_drops(spark: SparkSession, root: str, provider: int | str, entity: str, day: str) -> DataFrame:
    """One day's raw drop records of one provider and entity, with the file each came from.

    ``day`` is ``YYYY-MM-DD``; records that do not parse keep null ``data``.
    """
    y, m, d = day.split("-")
    path = f"{root.rstrip('/')}/{provider}/{entity}/{y}/{m}/{d}/"
    df = spark.read.schema(RAW_SCHEMA).json(path)
    return df.select(F.lit(int(provider)).alias("provider_id"), F.lit(entity).alias("entity"),
                     F.col("_metadata.file_path").alias("file_path"), "data", "meta")
