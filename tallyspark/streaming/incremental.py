"""Incremental extract of replica listings by high-water marks, in four flows.

* ``updated``    - provider update time after the flow's mark;
* ``missed``     - replica update after the mark although the provider update is not
  (changes the provider time alone would miss);
* ``on_market`` / ``off_market`` - each updated listing by the status of its newest updated row.

Marks live in a table keyed by (provider_id, flow), versioned by run. The
next marks are committed only after the extract is written, so a run that
stops midway leaves the old marks in place and a rerun resumes from them:
no gaps, no repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ntz
from ..operators.keys import keep_one
from ..plans.vocabulary import OFF_MARKET_STATUS_NAMES
from ..session import shared_dir
from ..sources.sinks import existing_table
from ..sources.tables import Tables

FLOWS = ("updated", "missed", "on_market", "off_market")
KEY = ["provider_id", "property_id"]


def initial_marks(properties: DataFrame, first_mark: str) -> DataFrame:
    """Every provider's four flows at ``first_mark`` (flows attached by ``explode``, not a join)."""
    return (properties.select("provider_id").distinct()
            .withColumn("flow", F.explode(F.array(*[F.lit(f) for f in FLOWS])))
            .withColumn("mark", ntz(first_mark)))


def read_marks(spark: SparkSession, marks_path: str) -> DataFrame | None:
    """The last committed marks, or None before the first commit."""
    m = existing_table(spark, marks_path)
    if m is None:
        return None
    latest = m.groupBy("provider_id", "flow").agg(F.max("version").alias("version"))
    return m.join(latest, ["provider_id", "flow", "version"]).select("provider_id", "flow", "mark")


def extract(properties: DataFrame, marks: DataFrame, as_of: str) -> DataFrame:
    """One row per flow and key, with each (provider, flow)'s next mark."""
    m = marks.groupBy("provider_id").pivot("flow", list(FLOWS)).agg(F.first("mark"))
    # One row per provider: broadcast, so a provider holding most listings never lands in one task.
    p = properties.join(F.broadcast(m), "provider_id")
    now = ntz(as_of)
    upd = p.filter((F.col("mls_update_date") > F.col("updated")) & (F.col("mls_update_date") <= now))
    missed = p.filter((F.col("last_update_date") > F.col("missed")) & (F.col("last_update_date") <= now)
                      & (F.col("mls_update_date") <= F.col("missed")))
    newest = keep_one(upd.select(*KEY, "last_update_date", "mls_update_date", "listing_status"), KEY,
                      [("last_update_date", "desc"), ("mls_update_date", "desc"), ("listing_status", "desc")])
    status = F.lower(F.trim("listing_status"))
    market = (newest.filter(F.col("listing_status").isNotNull())
              .select(*KEY, F.when(status.isin(*OFF_MARKET_STATUS_NAMES), "off_market").otherwise("on_market").alias("flow")))
    rows = (upd.select(F.lit("updated").alias("flow"), *KEY, F.col("mls_update_date").alias("t"))
            .unionByName(missed.select(F.lit("missed").alias("flow"), *KEY, F.col("last_update_date").alias("t")))
            .unionByName(market.select("flow", *KEY, F.lit(None).cast("timestamp_ntz").alias("t"))))
    used = rows.groupBy("provider_id", "flow").agg(F.max("t").alias("used"))
    upd_used = used.filter(F.col("flow") == "updated").select("provider_id", F.col("used").alias("upd_used"))
    nxt = (marks.join(used, ["provider_id", "flow"], "left").join(upd_used, "provider_id", "left")
           .select("provider_id", "flow",
                   F.coalesce(F.when(F.col("flow").isin("on_market", "off_market"), F.col("upd_used")).otherwise(F.col("used")),
                              F.col("mark")).alias("next_mark")))
    keys = rows.select("flow", *KEY).distinct()
    return keys.join(nxt, ["provider_id", "flow"]).select("flow", *KEY, "next_mark")


def run_extract(spark: SparkSession, properties: DataFrame, marks_path: str, out: str, as_of: str,
                first_mark: str, version: int | None = None) -> DataFrame:
    """Extract, write, then commit the next marks; returns the written extract.

    A provider seen for the first time starts at ``first_mark``, whichever run it appears in.
    """
    marks, known = initial_marks(properties, first_mark), read_marks(spark, marks_path)
    if known is None:
        version = version or 1
    else:
        marks = known.unionByName(marks.join(known, ["provider_id", "flow"], "left_anti"))
        version = version or spark.read.parquet(marks_path).agg(F.max("version")).first()[0] + 1
    result = extract(properties, marks, as_of)
    result.write.mode("overwrite").parquet(f"{out}/version={version}")
    written = spark.read.parquet(f"{out}/version={version}")
    nxt = written.select("provider_id", "flow", F.col("next_mark").alias("mark")).distinct()
    committed = marks.join(nxt, ["provider_id", "flow"], "left_anti").unionByName(nxt)
    committed.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(marks_path)
    return written


def incremental_listing_extract(spark: SparkSession, root: str, work: str | None = None,
                                as_of: str = "2026-07-01 00:00:00", first_mark: str = "2026-06-24 00:00:00") -> DataFrame:
    """First run of the incremental extract (every mark at ``first_mark``), with marks committed after it."""
    work = work or shared_dir(spark, "incremental")
    return run_extract(spark, Tables(spark, root).mls_properties, f"{work}/marks", f"{work}/extract", as_of, first_mark)
