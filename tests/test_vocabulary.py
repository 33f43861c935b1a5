"""Purpose tests for the configurable jobs: house types, market labels, provider rules, aliases, validation."""

from pyspark.sql import functions as F

from tallyspark.plans import vocabulary

PROPS = ("provider_id int, property_id string, property_type string, property_sub_type string, listing_status string, "
         "total_bedrooms int, total_bathrooms double, originatingsystemname string, listing_agent_id string")


def test_house_types(spark):
    df = spark.createDataFrame([
        (1, "a", "Residential", "Condominium", None, None, None, None, None),
        (1, "b", "Residential Income", "  ", None, None, None, None, None),
        (1, "c", "Land", None, None, None, None, None, None),
        (1, "d", "Residential", "Yurt", None, None, None, None, None),
        (1, "e", None, None, None, None, None, None, None)], PROPS)
    got = {r.property_id: (r.house_type, r.residential_class) for r in vocabulary.house_types(df).collect()}
    assert got == {"a": ("condo", "re"), "b": ("multifamily", "ri"), "c": ("other", "re"), "d": ("yurt", "re"),
                   "e": (None, "re")}


def test_market_labels(spark):
    df = spark.createDataFrame([(1, "a", None, None, " Sold ", None, None, None, None),
                                (1, "b", None, None, "Active", None, None, None, None),
                                (1, "c", None, None, None, None, None, None, None),
                                (1, "d", None, None, "OFF MARKET", None, None, None, None)], PROPS)
    got = {r.property_id: r.market for r in vocabulary.market_status(df).collect()}
    assert got == {"a": "off_market", "b": "on_market", "c": None, "d": "off_market"}


def test_provider_rules(spark):
    df = spark.createDataFrame([
        (1, "single_with_room", "Residential", "Condominium", "Active", 2, None, "axmls", "8"),
        (1, "single_no_room", "Residential", "Condominium", "Active", 0, 0.0, "axmls", "8"),
        (1, "multi_no_room", "Residential Income", "Duplex", "Active", None, None, "axmls", "8"),
        (1, "closed", "Residential", "Condominium", "Closed", 2, 1.0, "axmls", "8"),
        (2, "shared_origin", "Residential", "Condominium", "Active", 2, 1.0, "xshare", "8"),
        (2, "agent_pattern", "Residential", "Condominium", "Active", 2, 1.0, "crdata", "000"),
        (3, "wrong_case", "Residential", "condominium", "Active", 2, 1.0, "qfboard", "8"),
        (3, "right_case", "Residential", "Condominium", "Active", 2, 1.0, "qfboard", "8")], PROPS)
    got = {r.property_id for r in vocabulary.apply_provider_rules(df).collect()}
    assert got == {"single_with_room", "multi_no_room", "right_case"}


def test_alias_resolution(spark):
    df = spark.createDataFrame([("AXMLS",), (" ax mls ",), ("ehboard",), ("9",), ("nobody",)], "a string")
    got = {r.a: (r.alias_provider_id, r.market, r.serving_code) for r in vocabulary.resolve_providers(df, "a", spark).collect()}
    assert got["AXMLS"] == (1, "ca_axmls", "AXMLS") and got[" ax mls "] == (1, "ca_axmls", "AXMLS")
    assert got["ehboard"] == got["9"] == (9, "ca_ehboard", "EHBOARD") and got["nobody"] == (None, None, None)


def test_rule_versions_differ_only_where_configured(spark):
    df = spark.createDataFrame([
        (1, "active", "Residential", "Condominium", "Active", 2, None, "axmls", "8"),
        (1, "coming_soon", "Residential", "Condominium", "Coming Soon", 2, None, "axmls", "8"),
        (2, "shared_origin", "Residential", "Condominium", "Active", 2, 1.0, "xshare", "8")], PROPS)
    v1 = {r.property_id for r in vocabulary.apply_provider_rules(df, "v1").collect()}
    v2 = {r.property_id for r in vocabulary.apply_provider_rules(df, "v2").collect()}
    assert v1 == {"active", "shared_origin"} and v2 == {"active", "coming_soon"}


def test_two_providers_need_a_residential_type_besides_the_subtype(spark):
    from tallyspark.plans.vocabulary import PROVIDER_RULES, provider_rule

    cases = {  # (type, subtype, bedrooms): passes for provider 2, for provider 9
        ("Residential", "Condominium", 2): (True, True),
        ("Residential", "Condominium", None): (False, False),
        ("Residential Lease", "Condominium", 2): (False, False),
        ("Residential Income", "Duplex", 0): (True, True),
        ("Commercial", "Duplex", 2): (False, False),
        ("Residential", None, 2): (True, False),
        ("Residential", None, 0): (False, False),
        ("Residential Income", None, 0): (True, False),
        (None, "Condominium", 2): (False, False),
    }
    rows = spark.createDataFrame([(*k, 0.0, "Active", "own", "17") for k in cases],
                                 "property_type string, property_sub_type string, total_bedrooms int, total_bathrooms double,"
                                 " listing_status string, originatingsystemname string, listing_agent_id string")
    tests = [provider_rule(PROVIDER_RULES["v2"][p]).alias(f"p{p}") for p in (2, 9)]
    got = {(r[0], r[1], r[2]): (r.p2, r.p9) for r in rows.select("*", *tests).collect()}
    assert got == cases
