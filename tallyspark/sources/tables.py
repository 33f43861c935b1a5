"""Relational scans over a folder of Parquet tables.

Each table lives at ``<root>/<name>.parquet``. Selecting columns and adding
a filter here lets Catalyst push both into the Parquet scan (``ReadSchema``
and ``PushedFilters`` in the plan); the same spec reads a JDBC table when a
URL is given instead of a folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

LISTING_TABLES = (
    "mls_properties", "mls_photos", "mls_open_houses", "agent_roster",
    "fact_listings", "serving_listings", "price_predictions", "stage_tracking",
    "feed_landings", "portal_export", "city_lookup", "geo_areas",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str | Column] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Projected, filtered scan of one table."""
    df = spark.read.parquet(table_path(root, name))
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    return df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Partitioned JDBC scan; Catalyst pushes simple filters into the query."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions or 8)))
    return reader.load()


class Tables:
    """Lazy access to the listing tables under one root: ``Tables(spark, root).fact_listings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
