"""Landed feed listings held against the rules that their provider's feed request sets.

A feed request asks a provider for some of its listings only. Records that break the request show that the provider
ignores part of it. The rules are rows of a table: a name, the providers they bind, and a test. Some tests read the
listing's rows in the replica, which are reduced to one row of facts per listing first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.providers import system_name_of
from ..operators.keys import keep_one
from ..sources.feeds import parse_compact_pages, parse_json_pages
from ..sources.tables import Tables

LISTING = ["provider_id", "listing_id"]
RESIDENTIAL_TYPES = ("residential", "residential income")
LEAST_PRICE = 30_000


@dataclass(frozen=True)
class RequestRule:
    """A record of one of ``providers`` keeps the rule if ``test``, a column over record and replica facts, is true."""

    name: str
    providers: tuple[int, ...]
    test: Callable[[], Column]


REQUEST_RULES = (
    RequestRule("residential", (1, 2, 9), lambda: F.col("residential")),
    RequestRule("origin", (5, 9), lambda: F.col("own_system")),
    RequestRule("photo", (2,), lambda: F.col("photo_count") >= 1),
    RequestRule("active", (2,), lambda: F.col("status") == "Active"),
    RequestRule("price", (2, 5), lambda: F.col("price") >= LEAST_PRICE),
)


def replica_facts(properties: DataFrame) -> DataFrame:
    """Per listing, whether any of its rows is residential and whether any comes from the provider's own system."""
    return (properties.groupBy("provider_id", F.col("property_id").alias("listing_id"))
            .agg(F.bool_or(F.lower("property_type").isin(*RESIDENTIAL_TYPES)).alias("residential"),
                 F.bool_or(F.col("originatingsystemname") == system_name_of("provider_id")).alias("own_system")))


def feed_listings(landings: DataFrame) -> DataFrame:
    """The first record of each listing on the JSON and delimited pages."""
    fields = ["status", "price", "photo_count"]
    records = (parse_json_pages(landings).select(*LISTING, "fetch_id", "page_no", "position", *fields)
               .unionByName(parse_compact_pages(landings).filter("accepted")
                            .select(*LISTING, "fetch_id", "page_no", F.col("row_no").alias("position"), *fields)))
    return keep_one(records.filter("listing_id is not null"), LISTING,
                    [("fetch_id", "asc"), ("page_no", "asc"), ("position", "asc")]).select(*LISTING, *fields)


def broken_rules(listings: DataFrame, properties: DataFrame, rules: Sequence[RequestRule] = REQUEST_RULES) -> DataFrame:
    """One row per listing and broken rule. A test that is null counts as broken, so an unknown listing breaks its rules."""
    broken = [F.when(F.col("provider_id").isin(*r.providers) & ~F.coalesce(r.test(), F.lit(False)), F.lit(r.name)) for r in rules]
    return (listings.filter(F.col("provider_id").isin(*{p for r in rules for p in r.providers}))
            .join(replica_facts(properties), LISTING, "left")
            .select(*LISTING, F.explode(F.array_compact(F.array(*broken))).alias("rule")))


def feed_request_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Feed listings that break a rule of their provider's request, with the rule's name."""
    t = Tables(spark, root)
    return broken_rules(feed_listings(t.feed_landings), t.mls_properties)
