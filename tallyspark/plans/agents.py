"""Agents and offices: orphan keys, dimension differences, contact resolution.

The agent roster is a warehouse dimension keyed by (provider_id,
memberkeynumeric) with versions over time; lookups reduce it to one winning
row per lookup key before joining, so listings never multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, is_true
from ..operators.keys import hot_split_join, keep_one
from ..sources.tables import Tables

EARLIEST_FIRST = [("modificationtimestamp", "asc"), ("memberkeynumeric", "asc")]


def find_orphans(properties: DataFrame, roster: DataFrame) -> DataFrame:
    """Referenced agent keys with no active roster row; listings are counted per key before the anti
    join, so a key named by many listings is one row there."""
    refs = (properties.select("provider_id", F.trim("listing_agent_id").alias("agent_key"), "property_id")
            .filter(F.col("agent_key").isNotNull() & (F.col("agent_key") != ""))
            .groupBy("provider_id", "agent_key").agg(F.count_distinct("property_id").alias("listings")))
    active = (roster.filter(is_true("is_active"))
              .select("provider_id", F.trim("memberkeynumeric").alias("agent_key")).distinct())
    return refs.join(active, ["provider_id", "agent_key"], "left_anti")


def orphan_agent_keys(spark: SparkSession, root: str) -> DataFrame:
    """Agent keys replica listings name that have no active agent row for the same provider."""
    t = Tables(spark, root)
    return find_orphans(t.mls_properties, t.agent_roster)


def first_usable(*cols: str):
    """The first column value that is not null or blank."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def expected_contacts(properties: DataFrame, roster: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Expected agent and office contacts per listing: agent by id, office by name."""
    base = properties.select("provider_id", "property_id", "listing_agent_id", "office_name").distinct()
    agent_rows = keep_one(roster.select("provider_id", "memberkeynumeric", "modificationtimestamp",
                                        "memberfullname", "memberemail", "memberpreferredphone", "membercellphone"),
                          ["provider_id", "memberkeynumeric"], [("modificationtimestamp", "asc")])
    office_rows = keep_one(roster.select("provider_id", F.lower(F.trim("officename")).alias("office_key"),
                                         "modificationtimestamp", "memberkeynumeric", "officephone")
                           .filter(F.col("office_key").isNotNull()),
                           ["provider_id", "office_key"], EARLIEST_FIRST)
    agents = agent_rows.select(
        "provider_id", F.col("memberkeynumeric").alias("agent_key"),
        F.col("memberfullname").alias("agent_name"),
        blank_to_null("memberemail").alias("agent_email"),
        first_usable("memberpreferredphone", "membercellphone").alias("agent_phone"))
    offices = office_rows.select("provider_id", "office_key", blank_to_null("officephone").alias("office_phone"))
    keyed = base.withColumn("agent_key", F.when(F.trim("listing_agent_id") != "", F.trim("listing_agent_id"))) \
                .withColumn("office_key", F.lower(F.trim("office_name")))
    # An agent or office may be named by a large share of listings: hot keys meet a broadcast.
    with_agent = hot_split_join(keyed, agents, ["provider_id", "agent_key"], "left", min_rows=hot_rows)
    return (hot_split_join(with_agent, offices, ["provider_id", "office_key"], "left", min_rows=hot_rows)
            .select("provider_id", "property_id", "listing_agent_id", "office_name",
                    "agent_name", "agent_email", "agent_phone", "office_phone"))


def agent_lookup_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Expected agent and office contacts per replica listing from the roster."""
    t = Tables(spark, root)
    return expected_contacts(t.mls_properties, t.agent_roster)


INLINE_CONTACT_PROVIDERS = (1, 2)


def resolve_contacts(fact: DataFrame, roster: DataFrame, inline=INLINE_CONTACT_PROVIDERS,
                     hot_rows: int = 1_000_000) -> DataFrame:
    """Agent and office contacts per warehouse listing, from the roster or inline on the fact row."""
    cols = ["agent_name", "agent_email", "agent_phone", "agent_license", "office_name", "office_phone"]
    inline_rows = fact.filter(F.col("provider_id").isin(*inline)).select(
        "provider_id", "mlsid", F.col("agentfullname").alias("agent_name"), F.col("agentemail").alias("agent_email"),
        F.col("agentpreferredphone").alias("agent_phone"), F.col("agentstatelicense").alias("agent_license"),
        F.col("officename").alias("office_name"), F.col("officephone").alias("office_phone"))
    active = roster.filter(is_true("is_active"))
    agents = active.select("provider_id", F.col("memberkeynumeric").alias("agentkeynumeric"),
                           F.col("memberfullname").alias("agent_name"), F.col("memberemail").alias("agent_email"),
                           F.col("memberpreferredphone").alias("agent_phone"),
                           F.col("memberstatelicense").alias("agent_license"))
    offices = active.select("provider_id", "officekeynumeric", F.col("officename").alias("office_name"),
                            F.col("officephone").alias("office_phone")).distinct()  # one row per office, not per agent
    listed = fact.filter(~F.col("provider_id").isin(*inline)).select("provider_id", "mlsid", "agentkeynumeric", "officekeynumeric")
    with_agent = hot_split_join(listed, agents, ["provider_id", "agentkeynumeric"], "inner", min_rows=hot_rows)
    joined = (hot_split_join(with_agent, offices, ["provider_id", "officekeynumeric"], "inner", min_rows=hot_rows)
              .select("provider_id", "mlsid", *cols))
    out = inline_rows.unionByName(joined)
    for c in ("agent_email", "agent_phone", "office_name", "office_phone"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    return out.distinct()


def contact_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each warehouse listing's agent and office contacts, from the active dimension or inline."""
    t = Tables(spark, root)
    return resolve_contacts(t.fact_listings, t.agent_roster)
