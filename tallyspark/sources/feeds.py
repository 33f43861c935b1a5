"""Landed feed pages and raw drops, parsed in Spark.

``feed_landings`` holds one row per landed unit: a JSON page
(``{"@odata.count": n, "value": [...]}``), a compact XML page (``RETS`` with a
``COUNT Records`` total, a tab-delimited ``COLUMNS`` header and ``DATA`` rows
carrying one extra tab at each end), or one raw drop record
(``{"data": {...}, "meta": {...}}``). Pages are parsed with built-in JSON and
regular-expression functions, so parsing scales with the number of pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import face_value_time
from ..functions.text import empty_to_null
from ..operators.keys import keep_one

PAGE_KEY = ["provider_id", "fetch_id", "page_no"]


def unique_pages(landings: DataFrame) -> DataFrame:
    """One row per (provider_id, fetch_id, page_no): the page landed first (a page landed twice counts once)."""
    return keep_one(landings, PAGE_KEY, [("landed_at", "asc"), ("body", "asc")])


# --- JSON pages -----------------------------------------------------------------------

_JSON_PAGE = "struct<`@odata.count`: string, value: array<string>>"
_JSON_RECORD = ("struct<ListingId: string, StandardStatus: string, ListPrice: string, StateOrProvince: string, "
                "LotSizeSquareFeet: string, LivingArea: string, PostalCode: string, HouseType: string, "
                "UnparsedAddress: string, ListingAgentKeyNumeric: string, ListAgentKeyNumeric: string, "
                "PhotosCount: string, ModificationTimestamp: string>")


def json_page_parts(pages: DataFrame) -> DataFrame:
    """Adds ``_keys`` (top-level keys, null when not a JSON object), ``_value`` (elements as JSON text),
    ``declared_total`` and ``error_page``."""
    parsed = F.from_json("body", _JSON_PAGE)
    keys = F.json_object_keys("body")
    return pages.select(
        "*", keys.alias("_keys"), parsed["value"].alias("_value"),
        F.expr("try_cast(from_json(body, 'struct<`@odata.count`: string>')['@odata.count'] AS BIGINT)").alias("declared_total"),
    ).withColumn("error_page", F.col("_keys").isNull() | F.col("_value").isNull()
                 | F.coalesce(F.array_contains("_keys", "Message"), F.lit(False)))


def parse_json_pages(landings: DataFrame) -> DataFrame:
    """One typed listing record per value element of each good JSON page."""
    pages = json_page_parts(unique_pages(landings.filter(F.col("feed_class") == "json")))
    good = pages.filter(~F.col("error_page"))
    el = good.select(*PAGE_KEY, "declared_total", F.posexplode("_value").alias("position", "e"))
    r = F.from_json("e", _JSON_RECORD)
    media = F.json_array_length(F.get_json_object("e", "$.Media"))
    return el.select(
        *PAGE_KEY, F.col("position").cast("int"),
        r["ListingId"].alias("listing_id"), r["StandardStatus"].alias("status"),
        r["ListPrice"].try_cast("decimal(18,2)").alias("price"), r["StateOrProvince"].alias("state"),
        r["LotSizeSquareFeet"].try_cast("bigint").alias("lot_size"), r["LivingArea"].try_cast("bigint").alias("living_area"),
        r["PostalCode"].alias("postal_code"), r["HouseType"].alias("house_type"), r["UnparsedAddress"].alias("address"),
        F.coalesce(empty_to_null(r["ListingAgentKeyNumeric"]), empty_to_null(r["ListAgentKeyNumeric"])).alias("agent_key"),
        F.coalesce(media.cast("bigint"), r["PhotosCount"].try_cast("bigint"), F.lit(0)).cast("bigint").alias("photo_count"),
        face_value_time(r["ModificationTimestamp"]).alias("modified"),
        F.col("declared_total"))


def json_error_pages(landings: DataFrame) -> DataFrame:
    pages = json_page_parts(unique_pages(landings.filter(F.col("feed_class") == "json")))
    return pages.filter("error_page").select(*PAGE_KEY, "entity", "file_path", "landed_at", "body")


# --- compact XML pages -------------------------------------------------------------------

STANDARD_LAYOUT = ("living_area", "lot_size", "address", "price", "city", "listing_id", "photo_count", "state",
                   "status", "property_type", "modified", "zip", "agent_key")
MULTI_UNIT_LAYOUT = ("unit1_area", "unit2_area", "unit3_area", "unit4_area") + STANDARD_LAYOUT[1:]
AGENT_LAYOUT = ("agent_name", "agent_email", "agent_phone", "agent_license", "office_name")


def unescape(c: Column) -> Column:
    """XML character entities to text; ``&amp;`` last so it cannot create new entities."""
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&#9;", "\t"), ("&amp;", "&")):
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def split_delimited(c: Column) -> Column:
    """Remove exactly one tab at each end, split on every tab keeping empty fields, unescape each field."""
    stripped = F.regexp_replace(c, r"^\t|\t$", "")
    return F.transform(F.split(stripped, "\t", -1), unescape)


def xml_page_parts(pages: DataFrame) -> DataFrame:
    """Adds reply code, declared count, header names and the DATA rows of compact XML pages."""
    body = F.col("body")
    return pages.select(
        "*",
        F.regexp_extract(body, r'<RETS[^>]*\sReplyCode="([^"]*)"', 1).alias("reply_code"),
        F.regexp_extract(body, r'<COUNT[^>]*\sRecords="([^"]*)"', 1).try_cast("bigint").alias("declared_total"),
        split_delimited(F.regexp_extract(body, r"(?s)<COLUMNS>(.*?)</COLUMNS>", 1)).alias("columns"),
        F.regexp_extract_all(body, F.lit(r"(?s)<DATA>(.*?)</DATA>"), 1).alias("data"),
    ).withColumn("error_page", F.col("reply_code") != "0")


def error_pages(landings: DataFrame) -> DataFrame:
    """JSON and XML pages that are error messages or cannot be parsed."""
    pages = xml_page_parts(unique_pages(landings.filter(F.col("feed_class") == "xml")))
    failed = pages.filter("error_page").select(*PAGE_KEY, "entity", "file_path", "landed_at", "body")
    return json_error_pages(landings).unionByName(failed)


def _whole(c: Column) -> Column:
    return F.trim(c).try_cast("bigint")


def unit_area_total(fields: Column) -> Column:
    """Sum of the first four fields read as whole numbers, blank as 0; null if any is neither."""
    parts = [F.get(fields, i) for i in range(4)]
    total = F.lit(0).cast("bigint")
    ok = F.lit(True)
    for p in parts:
        blank = F.coalesce(F.trim(p) == "", F.lit(True))
        total = total + F.when(blank, 0).otherwise(F.coalesce(_whole(p), F.lit(0)))
        ok = ok & (blank | _whole(p).isNotNull())
    return F.when(ok, total)


def parse_compact_pages(landings: DataFrame, entity: str = "listing") -> DataFrame:
    """Positional rows of compact XML listing pages by the standard (13) or multi-unit (16) layout."""
    pages = xml_page_parts(unique_pages(landings.filter((F.col("feed_class") == "xml") & (F.col("entity") == entity))))
    rows = (pages.filter(~F.col("error_page"))
            .select(*PAGE_KEY, "declared_total", (F.array_size("columns") == 16).alias("multi"),
                    F.posexplode("data").alias("row_no", "raw"))
            .withColumn("f", split_delimited(F.col("raw"))))
    accepted = F.when(F.col("multi"), F.array_size("f") >= 16).otherwise(F.array_size("f") >= 13)

    def field(name: str) -> Column:
        def at(layout):
            return F.get("f", layout.index(name)) if name in layout else F.lit(None).cast("string")
        v = F.when(F.col("multi"), at(MULTI_UNIT_LAYOUT)).otherwise(at(STANDARD_LAYOUT))
        return F.when(accepted, empty_to_null(v))

    living = F.when(F.col("multi"), unit_area_total(F.col("f"))).otherwise(field("living_area").try_cast("bigint"))
    return rows.select(
        *PAGE_KEY, F.col("row_no").cast("int"), accepted.alias("accepted"),
        field("listing_id").alias("listing_id"), field("status").alias("status"),
        field("price").try_cast("decimal(18,2)").alias("price"), field("city").alias("city"), field("zip").alias("zip"),
        F.when(accepted, living).alias("living_area"), field("lot_size").try_cast("bigint").alias("lot_size"),
        field("photo_count").try_cast("bigint").alias("photo_count"), field("agent_key").alias("agent_key"),
        field("property_type").alias("property_type"), face_value_time(field("modified")).alias("modified"),
        "declared_total", "multi", F.col("f").alias("fields"), field("state").alias("state"),
        field("address").alias("address"))


def xml_header_records(landings: DataFrame, entity: str = "listing") -> DataFrame:
    """DATA rows of good XML pages as header-name maps; rows with fewer fields than the header are dropped."""
    pages = xml_page_parts(unique_pages(landings.filter((F.col("feed_class") == "xml") & (F.col("entity") == entity))))
    rows = (pages.filter(~F.col("error_page"))
            .select(*PAGE_KEY, "columns", F.posexplode("data").alias("row_no", "raw"))
            .withColumn("f", split_delimited(F.col("raw")))
            .filter(F.array_size("f") >= F.array_size("columns")))
    n = F.least(F.array_size("columns"), F.array_size("f"))
    return rows.select(*PAGE_KEY, "row_no", "columns", "f",
                       F.map_from_arrays(F.slice("columns", 1, n), F.slice("f", 1, n)).alias("rec"))


# --- raw drops -------------------------------------------------------------------------

RAW_BODY = "struct<data: map<string,string>, meta: map<string,string>>"


def raw_records(landings: DataFrame, entity: str | None = None) -> DataFrame:
    """Raw drop rows whose body is a JSON object with an object ``data``, with ``data`` as a text map."""
    raw = landings.filter(F.col("feed_class") == "raw")
    if entity:
        raw = raw.filter(F.col("entity") == entity)
    parsed = raw.withColumn("_doc", F.from_json("body", RAW_BODY)).withColumn("_keys", F.json_object_keys("body"))
    ok = F.col("_keys").isNotNull() & F.col("_doc.data").isNotNull()
    return parsed.filter(ok).select(*[c for c in raw.columns], F.col("_doc.data").alias("data"),
                                    F.col("_doc.meta").alias("meta"))


def get_ignore_case(m: Column, key: str) -> Column:
    """Value of ``key`` in a text map, the key name matched ignoring case (first key in sorted order)."""
    hits = F.array_sort(F.map_entries(F.map_filter(m, lambda k, v: F.lower(k) == key.lower())))
    return F.get(hits, 0)["value"]


def fold_case(m: Column, values: bool = True) -> tuple[Column, Column]:
    """(folded map, collided): keys and (when ``values``) string values lower-cased.

    Entries are sorted by (folded key, original key) and walked once with
    ``aggregate``; the first entry of each folded key is kept, so when two
    keys fold together the one that sorts first in its original spelling
    wins. A value that is a JSON array or object keeps its case. Folding a
    folded map changes nothing.
    """
    tagged = F.array_sort(F.transform(F.map_entries(m), lambda e: F.struct(
        F.lower(e["key"]).alias("lk"), e["key"].alias("key"), e["value"].alias("value"))))
    init = F.struct(F.array().cast("array<struct<key:string,value:string>>").alias("kv"),
                    F.lit(None).cast("string").alias("last"))

    def step(acc, e):
        nested = e["value"].rlike(r"^\s*[\[{]") & F.try_parse_json(e["value"]).isNotNull()
        v = F.when(nested, e["value"]).otherwise(F.lower(e["value"])) if values else e["value"]
        kept = F.struct(F.array_append(acc["kv"], F.struct(e["lk"].alias("key"), v.alias("value"))).alias("kv"),
                        e["lk"].alias("last"))
        return F.when(acc["last"].isNull() | (acc["last"] != e["lk"]), kept).otherwise(acc)

    folded = F.map_from_entries(F.aggregate(tagged, init, step)["kv"])
    keys = F.map_keys(m)
    collided = F.array_size(F.array_distinct(F.transform(keys, lambda k: F.lower(k)))) < F.array_size(keys)
    return folded, collided


def drop_date(path: Column) -> Column:
    """The YYYY/MM/DD after provider and entity in a drop path, as a date (null when absent)."""
    m = F.regexp_extract(path, r"^[^/]+/[^/]+/(\d{4}/\d{2}/\d{2})/", 1)
    return F.when(m != "", F.try_to_date(m, "yyyy/MM/dd"))
