"""One table of verdicts: every gate's ratio and verdict per check and provider.

The monitoring runs many checks; this job runs their gates over the same
tables and stacks the results so a dashboard (or an alert) reads one table.
A null provider is the check's overall row; checks that gate only overall
have just that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.gates import ratio_verdict
from ..session import shared_dir
from ..sources.sinks import stored_run
from ..sources.tables import Tables
from .coverage import remarks_keys, zip_coverage, zip_coverage_summary
from .feeds import agent_difference, agent_gate, window_findings
from .predictions import sanity
from .repairs import slim_documents
from .serving import gate_key_findings, key_findings_with_provider, photo_gap_gate
from .tracking import completeness


def _row(df: DataFrame, check: str, provider="provider_id", ratio="ratio", verdict="verdict") -> DataFrame:
    def pick(c):
        return F.col(c) if isinstance(c, str) else c

    return df.select(F.lit(check).alias("check"), pick(provider).cast("int").alias("provider_id"),
                     pick(ratio).cast("double").alias("ratio"), pick(verdict).alias("verdict"))


def window_gate(findings: DataFrame) -> DataFrame:
    """The daily window check per provider and overall: missing share of the screened feed keys.

    Surplus doesn't count: the warehouse also holds listings that changed just outside the window.
    """
    g = findings.rollup("provider_id").agg(
        F.count_if(F.col("status") != "surplus").alias("source"), F.count_if(F.col("status") == "missing").alias("missing"),
        F.grouping_id("provider_id").alias("_level"))
    g = g.filter((F.col("_level") == 1) | F.col("provider_id").isNotNull())
    ratio, verdict = ratio_verdict(F.col("source"), F.col("missing"), [F.col("missing")])
    return g.select("provider_id", ratio.alias("ratio"), verdict.alias("verdict"))


def summarize(t: Tables, documents: DataFrame) -> DataFrame:
    """The verdicts of all checks; ``documents`` are the serving documents, or a slim copy that the checks share."""
    none = F.lit(None)

    def passfail(c):
        return F.when(F.col(c), "pass").otherwise("fail")

    parts = [
        _row(gate_key_findings(key_findings_with_provider(t.fact_listings, documents, t.stage_tracking)),
             "warehouse_serving"),
        _row(completeness(t.mls_properties, t.stage_tracking, t.city_lookup), "tracking"),
        _row(remarks_keys(t.mls_properties, documents, t.stage_tracking), "remarks", ratio=none),
        _row(zip_coverage_summary(zip_coverage(documents, t.geo_areas)), "zip_coverage"),
        _row(window_gate(window_findings(t.feed_landings, t.fact_listings)), "feed_window"),
        _row(photo_gap_gate(t.mls_photos, documents), "photos",
             provider=none, ratio=none, verdict=passfail("passes")),
        _row(agent_gate(agent_difference(t.feed_landings, t.agent_roster)), "agent_dimension",
             provider=none, ratio=none, verdict=passfail("passes")),
        _row(sanity(documents, t.price_predictions), "predictions", provider=none,
             ratio=F.col("coverage") * 100),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monitoring_summary(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every gate's ratio and verdict per check and provider, in one table. The serving documents are read once."""
    t = Tables(spark, root)
    return summarize(t, stored_run(slim_documents(t.serving_listings), work or shared_dir(spark, "summary"), "documents"))
