"""Coverage checks: remarks through the flow, ZIP coverage areas, and neighborhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.geometry import edge_near, polygon_contains
from ..functions.providers import VENDOR_CODES, provider_of_vendor_code
from ..functions.text import is_true, present
from ..operators.gates import ratio_verdict
from ..session import shared_dir
from ..sources.sinks import stored_run, write_run
from ..sources.tables import Tables
from .serving import masked_keys, newest_documents

CELLS_ACROSS = 8


def funnel(properties: DataFrame, fact: DataFrame, serving: DataFrame) -> DataFrame:
    per_listing = properties.groupBy("provider_id", "property_id").agg(
        F.bool_or(present("additional_remarks")).alias("remarks"))
    mirror = (fact.groupBy("provider_id", F.col("mlsid").alias("property_id"))
              .agg(F.bool_or(present("publicremarks")).alias("kept")))
    served = newest_documents(serving, present("description").alias("described")).withColumnRenamed("listing_id", "property_id")
    j = per_listing.join(mirror, ["provider_id", "property_id"], "left").join(served, "property_id", "left")
    r = F.col("remarks")
    return j.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(r).alias("with_remarks"),
        F.count_if(r & is_true("kept")).alias("mirror_kept"),
        F.count_if(r & F.col("kept").isNotNull() & ~F.col("kept")).alias("mirror_lost"),
        F.count_if(r & F.col("kept").isNull()).alias("mirror_absent"),
        F.count_if(r & is_true("described")).alias("served"))


def remarks_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: listings with remarks, kept or lost in the warehouse copy, and served with a description."""
    t = Tables(spark, root)
    return funnel(t.mls_properties, t.fact_listings, t.serving_listings)


def remarks_keys(properties: DataFrame, serving: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per provider: remarks keys matched, masked, missing and surplus, repeats, empty keys and a verdict.

    One aggregate per side (row count and provider per key) meets in one
    full outer join; the mask is a left join.
    """
    src = (properties.filter(present("additional_remarks"))
           .groupBy(F.col("property_id").alias("listing_id")).agg(F.min("provider_id").alias("sp")))
    docs = serving.filter(present("description")).select(
        F.col("currentListing.vendorMlsId").alias("listing_id"),
        provider_of_vendor_code(F.col("currentListing.mlsVendorType")).alias("tp"),
        present(F.col("currentListing.vendorMlsId")).alias("ok"))
    tgt = docs.filter("ok").groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"), F.min("tp").alias("tp"))
    j = (src.withColumn("_s", F.lit(True)).join(tgt, "listing_id", "full_outer")
         .join(masked_keys(tracking).withColumn("_masked", F.lit(True)), "listing_id", "left"))
    has_s, has_t = F.col("_s").isNotNull(), F.col("n").isNotNull()
    status = (F.when(has_s & has_t, "matched").when(has_s & F.coalesce("_masked", F.lit(False)), "masked")
              .when(has_s, "missing").otherwise("surplus"))
    keyed = (j.select(F.coalesce("sp", "tp").alias("provider_id"), status.alias("status"),
                      F.when(has_s & has_t, F.col("n") - 1).otherwise(0).alias("dup"))
             .filter(F.col("provider_id").isNotNull()))
    per = keyed.groupBy("provider_id").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("matched", "masked", "missing", "surplus")],
        F.sum("dup").alias("duplicates"))
    empty = (docs.filter(~F.col("ok") & F.col("tp").isNotNull())
             .groupBy(F.col("tp").alias("provider_id")).agg(F.count(F.lit(1)).alias("empty_keys")))
    out = per.join(empty, "provider_id", "full_outer").na.fill(0)
    verdict = (F.when((F.col("missing") > 500) | (F.col("surplus") > 500) | (F.col("empty_keys") > 0), "fail")
               .when((F.col("missing") > 0) | (F.col("surplus") > 0), "warn").otherwise("pass"))
    return out.select("provider_id", *[F.col(c).cast("bigint") for c in
                                       ("matched", "masked", "missing", "surplus", "duplicates", "empty_keys")],
                      verdict.alias("verdict"))


def remarks_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: replica listings with remarks against documents with descriptions, with a verdict."""
    t = Tables(spark, root)
    return remarks_keys(t.mls_properties, t.serving_listings, t.stage_tracking)


def zip_coverage(serving: DataFrame, areas: DataFrame, providers=tuple(VENDOR_CODES)) -> DataFrame:
    """Listing ZIPs and service-area flags per provider against the ZIP coverage areas.

    Each provider is scoped on its own. The coverage side is the fixed ZIP
    area table, repeated once per configured provider by ``explode`` (no
    join) and then kept only for providers that have listings.
    """
    zip5 = F.substring(F.trim("location.zipCode"), 1, 5)
    listed = (serving.filter(is_true(F.col("currentListing.listingStatus").isin("ACTIVE", "PENDING")))
              .select(provider_of_vendor_code(F.col("currentListing.mlsVendorType")).alias("provider_id"),
                      zip5.alias("zip_code"), is_true("location.inServiceArea").alias("flag"))
              .filter(F.col("provider_id").isNotNull() & F.col("zip_code").isNotNull() & (F.col("zip_code") != ""))
              .groupBy("provider_id", "zip_code").agg(F.bool_or("flag").alias("listing_flag")))
    covered = (areas.filter(F.col("level") == 1)
               .select(F.col("name").alias("zip_code"), F.coalesce("in_service_area", F.lit(False)).alias("area_flag"))
               .withColumn("provider_id", F.explode(F.array(*[F.lit(p) for p in providers])))
               .join(listed.select("provider_id").distinct(), "provider_id", "left_semi"))
    j = listed.join(covered, ["provider_id", "zip_code"], "full_outer")
    status = (F.when(F.col("listing_flag").isNotNull() & F.col("area_flag").isNotNull(),
                     F.when(F.col("listing_flag") == F.col("area_flag"), "covered").otherwise("flag_differs"))
              .when(F.col("listing_flag").isNotNull(), "missing_coverage")
              .when(F.col("area_flag"), "unlisted"))
    return j.select(F.col("provider_id").cast("int"), "zip_code", status.alias("status")).filter(F.col("status").isNotNull())


def zip_coverage_summary(found: DataFrame) -> DataFrame:
    """Per provider ratio of missing-coverage plus unlisted ZIPs to listing ZIPs."""
    g = found.groupBy("provider_id").agg(
        F.count_if(F.col("status") != "unlisted").alias("listing_zips"),
        F.count_if(F.col("status") == "missing_coverage").alias("missing_coverage"),
        F.count_if(F.col("status") == "unlisted").alias("unlisted"))
    ratio, verdict = ratio_verdict(F.col("listing_zips"), F.col("missing_coverage") + F.col("unlisted"), [])
    return g.select("*", ratio.alias("ratio"), verdict.alias("verdict"))


def population_coverage(properties: DataFrame, fact: DataFrame, serving: DataFrame) -> DataFrame:
    """Per population and provider, how many listings are expected and served, with a verdict.

    ``settled`` and ``undated`` come from the replica, ``unsold`` and ``benchmark`` from the warehouse. The benchmark
    allows no missing listing. The others fail beyond one percent or 500 missing listings.
    """
    def members(rows: DataFrame, listing_id: str, tests: dict) -> DataFrame:
        flags = rows.groupBy("provider_id", F.col(listing_id).alias("listing_id")).agg(
            *(F.bool_or(test).alias(name) for name, test in tests.items()))
        names = F.array_compact(F.array(*(F.when(F.col(name), F.lit(name)) for name in tests)))
        return flags.select("provider_id", "listing_id", F.explode(names).alias("profile"))

    expected = (members(properties, "property_id", {p: rules.eligible_profile(p) for p in ("settled", "undated")})
                .unionByName(members(fact, "mlsid", {"unsold": rules.unsold_fact(), "benchmark": rules.benchmark_fact()})))
    served = (serving.filter(rules.serving_indexed()).select(F.col("currentListing.vendorMlsId").alias("listing_id"))
              .distinct().withColumn("_served", F.lit(True)))
    counts = (expected.join(served, "listing_id", "left").groupBy("profile", "provider_id")
              .agg(F.count(F.lit(1)).alias("expected"), F.count("_served").alias("served"))
              .withColumn("missing", F.col("expected") - F.col("served")))
    ratio, verdict = ratio_verdict(F.col("expected"), F.col("missing"), [F.col("missing")])
    strict = F.when(F.col("missing") > 0, "fail").otherwise("pass")
    return counts.select("*", ratio.alias("ratio"), F.when(F.col("profile") == "benchmark", strict).otherwise(verdict).alias("verdict"))


def profile_serving_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of each wider listing population is served, per provider."""
    t = Tables(spark, root)
    return population_coverage(t.mls_properties, t.fact_listings, t.serving_listings)


def zip_coverage_reconcile(spark: SparkSession, root: str, out: str | None = None, run_id: str = "run-2026-07-01") -> DataFrame:
    """Per provider: on-market listing ZIPs and flags against the ZIP coverage areas.

    The run also keeps each provider's ratio and verdict.
    """
    t = Tables(spark, root)
    out = out or shared_dir(spark, "zip_coverage")
    found = stored_run(zip_coverage(t.serving_listings, t.geo_areas), f"{out}/zips", run_id)
    write_run(zip_coverage_summary(found), f"{out}/verdicts", run_id)
    return found


def polygon_cells(polygons: DataFrame, across: int = CELLS_ACROSS) -> DataFrame:
    """(level, cx, cy, area_id, inside): the grid cells that each polygon's bounding box touches.

    Cells of a level are 2^level degrees wide. Each polygon takes the level at which it is ``across`` cells wide at most, so
    it has as many cells whether it is a block or a county. ``inside`` marks cells that lie wholly in the polygon: none of its
    edges comes near them, and their centre is in it.
    """
    ends = lambda field: [F.array_min(F.transform(F.col("rings")[0], lambda p: p[field])),
                          F.array_max(F.transform(F.col("rings")[0], lambda p: p[field]))]
    (x0, x1), (y0, y1) = ends("x"), ends("y")
    extent = F.greatest(x1 - x0, y1 - y0, F.lit(1e-9))
    level = F.ceil(F.log2(extent / across)).cast("int")
    spans = lambda low, high: F.explode(F.sequence(F.floor(low / F.col("width")), F.floor(high / F.col("width"))))
    cells = (polygons.withColumn("level", level).withColumn("width", F.pow(F.lit(2.0), F.col("level")))
             .withColumn("cx", spans(x0, x1)).withColumn("cy", spans(y0, y1))
             .withColumn("mx", (F.col("cx") + 0.5) * F.col("width")).withColumn("my", (F.col("cy") + 0.5) * F.col("width")))
    return cells.select("level", "cx", "cy", "area_id",
                        (~edge_near("rings", "mx", "my", "width / 2") & polygon_contains("rings", "mx", "my")).alias("inside"))


def assign_neighborhoods(serving: DataFrame, areas: DataFrame) -> DataFrame:
    """The level-2 polygon containing each document's point, smallest area id on overlap.

    A point looks up its cell at each level of the grid. In a cell that lies wholly in a polygon it is done; only in the
    other cells is it held against the polygon itself. Polygons are a fixed reference table: they are broadcast, each once.
    """
    polygons = areas.filter(F.col("level") == 2).select("area_id", "name", "rings").filter("size(rings[0]) > 0")
    cells = polygon_cells(polygons)
    levels = F.array(*(F.lit(r.level) for r in cells.select("level").distinct().collect())).cast("array<int>")  # a few numbers
    docs = serving.select(F.col("_id").alias("doc_id"), F.col("location.lng").alias("px"), F.col("location.lat").alias("py"))
    at = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), F.col("level")))
    placed = (docs.filter("px is not null and py is not null").withColumn("level", F.explode(levels))
              .select("doc_id", "px", "py", "level", at("px").alias("cx"), at("py").alias("cy")))
    hits = (placed.join(F.broadcast(cells), ["level", "cx", "cy"]).join(F.broadcast(polygons), "area_id")
            .filter(F.col("inside") | polygon_contains("rings", "px", "py"))
            .groupBy("doc_id").agg(F.min_by(F.struct("area_id", "name"), F.col("area_id")).alias("a")))
    return (docs.select("doc_id").join(hits, "doc_id", "left")
            .select("doc_id", F.col("a.area_id").alias("area_id"), F.col("a.name").alias("name")))


def neighborhood_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The neighborhood polygon containing each serving document's coordinates."""
    t = Tables(spark, root)
    return assign_neighborhoods(t.serving_listings, t.geo_areas)
