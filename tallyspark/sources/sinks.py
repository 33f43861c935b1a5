"""Result sinks: run-partitioned history tables and change files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_run(df: DataFrame, path: str, run_id: str, run_col: str = "run_id") -> None:
    """Write one run's rows under ``path`` partitioned by run id.

    A rerun of the same run id replaces that run's partition, also when it has
    no rows any more; other runs are untouched. A run without rows still
    leaves a file with the columns, so the table can always be read.
    """
    df.drop(run_col).write.mode("overwrite").parquet(f"{path}/{run_col}={run_id}")


def stored_run(df: DataFrame, path: str, run_id: str, run_col: str = "run_id") -> DataFrame:
    """Write one run's rows as ``write_run`` does and read them back, so that later steps don't compute them again."""
    write_run(df, path, run_id, run_col)
    rows = df.drop(run_col)
    return df.sparkSession.read.schema(rows.schema).parquet(f"{path}/{run_col}={run_id}")


def write_value_pages(df: DataFrame, path: str, by: list[str], page_size: int = 100,
                      pages_per_bucket: int = 100) -> None:
    """Write rows as ``{"value": [...]}`` JSON pages of at most ``page_size`` records per group, to a new folder.

    Records are first spread over hash buckets (sized from a per-group count
    so a bucket holds about ``pages_per_bucket`` pages) and numbered within
    their bucket, so no window, task or page holds an unbounded group - even
    when one group holds most of the rows.
    """
    from pyspark.sql import Window

    fields = [c for c in df.columns if c not in by]
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_buckets", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(page_size * pages_per_bucket))))
    salted = df.join(sizes, by).withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in fields]), F.col("_buckets")))
    w = Window.partitionBy(*by, "_bucket").orderBy(*[F.col(c) for c in fields])
    record = F.to_json(F.struct(*[F.col(c) for c in fields]))
    pages = (salted.withColumn("_page", F.floor((F.row_number().over(w) - 1) / page_size))
             .groupBy(*by, "_bucket", "_page").agg(F.collect_list(record).alias("_records"))
             .select(*by, F.concat(F.lit('{"value":['), F.array_join("_records", ","), F.lit("]}")).alias("value")))
    pages.write.mode("errorifexists").partitionBy(*by).text(path)


def existing_table(spark, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no such folder yet. Any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_version(df: DataFrame, path: str, version_col: str = "version") -> int:
    """Append ``df`` as the next version of a versioned table and return the version number.

    Earlier versions are kept; readers take the greatest version. Nothing
    already under ``path`` is removed.
    """
    known = existing_table(df.sparkSession, path)
    version = 1 + ((known.agg(F.max(version_col)).first()[0] or 0) if known else 0)
    df.withColumn(version_col, F.lit(version)).write.mode("append").partitionBy(version_col).parquet(path)
    return version


def read_latest(spark, path: str, version_col: str = "version"):
    """The rows of the greatest version of a versioned table, or None when it has none yet."""
    df = existing_table(spark, path)
    if df is None:
        return None
    latest = df.agg(F.max(version_col)).first()[0]
    return df.filter(F.col(version_col) == latest).drop(version_col)
