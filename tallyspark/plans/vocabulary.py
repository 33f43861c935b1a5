"""House types, market status and per-provider listing rules, as versioned configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.providers import provider_aliases
from ..functions.text import col, present
from ..sources.sinks import read_latest
from ..sources.tables import Tables

# House-type vocabulary: lower-cased provider type values for each class, tested in this order.
HOUSE_TYPE_VOCABULARY = (
    ("other", ("office", "ranch", "residential lot", "land", "commercial", "farm")),
    ("condo", ("condominium", "stock cooperative", "loft")),
    ("house", ("single family residence", "manufactured home", "residential")),
    ("multifamily", ("duplex", "triplex", "quadruplex", "2 units", "residential income", "multi family")),
    ("townhouse", ("townhouse",)),
)


def classify_house_type(type_columns=("property_sub_type", "property_type"), vocabulary=HOUSE_TYPE_VOCABULARY):
    """(type value, house type, residential class) from the first non-empty type field.

    The value is lower-cased and matched against the classes in order; an
    unmatched value is kept as it is. Multifamily is class ``ri``, all else ``re``.
    """
    value = F.coalesce(*[F.when(present(c), F.col(c)) for c in type_columns])
    low = F.lower(value)
    house = F.lit(None).cast("string")
    for name, values in reversed(vocabulary):
        house = F.when(low.isin(*values), F.lit(name)).otherwise(house)
    house = F.coalesce(house, low)
    cls = F.when(house == "multifamily", "ri").otherwise("re")
    return value, house, cls


def house_types(properties: DataFrame) -> DataFrame:
    value, house, cls = classify_house_type()
    return properties.select("provider_id", "property_id", value.alias("type_value"),
                             house.alias("house_type"), cls.alias("residential_class")).distinct()


def house_type_classification(spark: SparkSession, root: str) -> DataFrame:
    """House type and residential class per replica listing."""
    return house_types(Tables(spark, root).mls_properties)


# Provider statuses that mean a listing has left the market (trimmed, lower-cased).
OFF_MARKET_STATUS_NAMES = ("closed", "sold", "expired", "withdrawn", "canceled", "delete", "off market")
STATUS_ROWS = "provider_id int, status string, market string"


def common_statuses(spark: SparkSession) -> DataFrame:
    """The off-market names that hold for every provider, as rows of a status table (``provider_id`` null)."""
    return spark.createDataFrame([(None, name, "off_market") for name in OFF_MARKET_STATUS_NAMES], STATUS_ROWS)


def market_status(properties: DataFrame, statuses: DataFrame | None = None) -> DataFrame:
    """Replica statuses with ``market``: as a status table of ``STATUS_ROWS`` says, else ``on_market``; null without a status.

    Names and codes match trimmed and ignoring case. A provider's own row for a status replaces the common row. The
    table holds a few rows per provider, so it is broadcast.
    """
    statuses = statuses if statuses is not None else common_statuses(properties.sparkSession)
    named = statuses.select("provider_id", F.lower(F.trim("status")).alias("_status"), "market")
    common = named.filter("provider_id is null").groupBy("_status").agg(F.max("market").alias("_common"))
    own = named.filter("provider_id is not null").groupBy("provider_id", "_status").agg(F.max("market").alias("_own"))
    rows = properties.select("provider_id", "property_id", "listing_status").distinct()
    market = F.when(F.col("listing_status").isNotNull(), F.coalesce("_own", "_common", F.lit("on_market")))
    return (rows.withColumn("_status", F.lower(F.trim("listing_status")))
            .join(F.broadcast(common), "_status", "left").join(F.broadcast(own), ["provider_id", "_status"], "left")
            .select("provider_id", "property_id", "listing_status", market.alias("market")))


def market_status_labels(spark: SparkSession, root: str, statuses: str | None = None) -> DataFrame:
    """On- or off-market label per replica listing row from provider statuses.

    ``statuses`` is the path of a versioned status table; its newest version is used.
    """
    return market_status(Tables(spark, root).mls_properties, read_latest(spark, statuses) if statuses else None)


# Versioned per-provider listing rules. Each provider names the type column it
# uses, whether types compare case-sensitively, multi-unit types (accepted as
# they are), single-unit types (accepted with a bedroom or bathroom), active
# statuses, excluded originating systems and an excluded agent-id pattern.
_ACTIVE = ("Active", "Active Under Contract", "Back on Market", "Coming Soon", "Contingent", "Contingent - Show",
           "New", "Pending", "Pending (Do Not Show)", "Pending Sale", "Price Change")
_SINGLE = ("single family residence", "condominium", "townhouse", "manufactured home", "loft", "stock cooperative")
_MULTI = ("duplex", "triplex", "quadruplex", "2 units")
_V1_ACTIVE = ("Active", "Pending")
# Property types that two providers require besides the subtype: accepted as they are, and accepted with rooms.
_HOMES = (("residential income",), ("residential",))
PROVIDER_RULES = {
    # The earlier rule set: only Active and Pending statuses, single-unit homes need rooms everywhere.
    "v1": {pid: dict(type_column="property_sub_type", case_sensitive=False, multi=_MULTI, single=_SINGLE,
                     active=_V1_ACTIVE, exclude_origins=(), exclude_agent_pattern=None)
           for pid in (1, 2, 3, 4, 5, 7, 9)},
    "v2": {
        1: dict(type_column="property_sub_type", case_sensitive=False, multi=_MULTI, single=_SINGLE, active=_ACTIVE,
                exclude_origins=(), exclude_agent_pattern=None),
        2: dict(type_column="property_sub_type", homes=_HOMES, untyped=True, case_sensitive=False, multi=_MULTI,
                single=_SINGLE, active=_ACTIVE, exclude_origins=("xshare", "neighbor board"),
                exclude_agent_pattern=r"^0+$"),
        3: dict(type_column="property_sub_type", case_sensitive=True, multi=("Duplex", "Triplex", "Quadruplex", "2 Units"),
                single=("Single Family Residence", "Condominium", "Townhouse", "Loft"), active=_ACTIVE,
                exclude_origins=(), exclude_agent_pattern=None),
        4: dict(type_column="property_sub_type", case_sensitive=True, multi=("Duplex", "Triplex", "Quadruplex", "2 Units"),
                single=("Single Family Residence", "Condominium", "Townhouse", "Manufactured Home"), active=_ACTIVE,
                exclude_origins=(), exclude_agent_pattern=None),
        5: dict(type_column="property_sub_type", case_sensitive=False, multi=_MULTI, single=_SINGLE, active=_ACTIVE,
                exclude_origins=(), exclude_agent_pattern=None),
        7: dict(type_column="property_sub_type", case_sensitive=False, multi=_MULTI, single=_SINGLE, active=_ACTIVE,
                exclude_origins=(), exclude_agent_pattern=None),
        9: dict(type_column="property_sub_type", homes=_HOMES, untyped=False, case_sensitive=False, multi=_MULTI,
                single=_SINGLE, active=_ACTIVE, exclude_origins=("xshare", "neighbor board"),
                exclude_agent_pattern=None),
    },
}


def _one_of(column: str, values, case_sensitive: bool = False) -> F.Column:
    col = F.col(column)
    return col.isin(*values) if case_sensitive else F.lower(col).isin(*[x.lower() for x in values])


def _type_test(cfg: dict, rooms: F.Column) -> F.Column:
    """Multi-unit subtypes, and single-unit ones with rooms. Where ``homes`` is set, the property type must fit too;
    with ``untyped``, it decides by itself when there is no subtype."""
    column, exact = cfg["type_column"], cfg["case_sensitive"]
    typed = _one_of(column, cfg["multi"], exact) | (_one_of(column, cfg["single"], exact) & rooms)
    if not cfg.get("homes"):
        return typed
    income, roomed = cfg["homes"]
    home = _one_of("property_type", income) | (_one_of("property_type", roomed) & rooms)
    if cfg["untyped"]:
        return F.when(F.col(column).isNull(), home).otherwise(_one_of("property_type", income + roomed) & typed)
    return home & _one_of(column, cfg["multi"] + cfg["single"], exact)


def provider_rule(cfg: dict) -> F.Column:
    rooms = (F.col("total_bedrooms") > 0) | (F.col("total_bathrooms") > 0)
    rule = _type_test(cfg, F.coalesce(rooms, F.lit(False))) & F.col("listing_status").isin(*cfg["active"])
    if cfg["exclude_origins"]:
        rule = rule & ~F.lower(F.col("originatingsystemname")).isin(*cfg["exclude_origins"])
    if cfg["exclude_agent_pattern"]:
        rule = rule & ~F.coalesce(F.col("listing_agent_id").rlike(cfg["exclude_agent_pattern"]), F.lit(False))
    return F.coalesce(rule, F.lit(False))


def apply_provider_rules(properties: DataFrame, version: str = "v2") -> DataFrame:
    """Rows passing their own provider's rules: one filter, an OR over providers."""
    cond = F.lit(False)
    for pid, cfg in PROVIDER_RULES[version].items():
        cond = cond | ((F.col("provider_id") == pid) & provider_rule(cfg))
    return properties.filter(cond)


def provider_rule_filter(spark: SparkSession, root: str, version: str = "v2") -> DataFrame:
    """Replica listings that pass their provider's type, room, status, origin and agent rules (a rule version)."""
    return (apply_provider_rules(Tables(spark, root).mls_properties, version)
            .select("provider_id", "property_id", "listing_status", "property_type", "property_sub_type").distinct())


def resolve_providers(df: DataFrame, alias_col: str, spark: SparkSession | None = None) -> DataFrame:
    """Attach provider id, market and serving code to an alias column.

    The alias table is small and fixed, so it is a map literal evaluated in
    the projection: no join, no shuffle.
    """
    entries = []
    for alias, pid, market, code in provider_aliases():
        entries += [F.lit(alias), F.struct(F.lit(pid).alias("id"), F.lit(market).alias("market"), F.lit(code).alias("code"))]
    hit = F.try_element_at(F.create_map(*entries), F.lower(F.trim(F.col(alias_col))))
    return df.withColumns({"alias_provider_id": hit["id"], "market": hit["market"], "serving_code": hit["code"]})


def provider_alias_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Provider aliases named in landed raw records, resolved to provider id, market and serving code."""
    landings = Tables(spark, root).feed_landings.filter(F.col("feed_class") == "raw")
    named = landings.select(
        "provider_id",
        F.get_json_object("body", "$.meta.provider").alias("alias")).filter(F.col("alias").isNotNull())
    resolved = resolve_providers(named.distinct(), "alias", spark)
    return resolved.select("provider_id", "alias", "alias_provider_id", "market", "serving_code")
