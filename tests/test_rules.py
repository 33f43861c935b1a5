"""Rule vectors on small hand-built rows, including null and odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.functions.dates import date_at_offset, midnight_millis, millis_to_ntz, parse_listing_date, seconds_to_ntz
from tallyspark.functions.timelabels import time_range_label
from tallyspark.operators.gates import ratio_verdict
from tallyspark.operators.reconcile import reconcile_keys
from tallyspark.plans import predictions, replica, serving
from tallyspark.sources.feeds import unit_area_total


def test_time_labels(spark):
    pairs = [("13:00", "16:00", "1:00-4:00PM"), ("09:30", "12:00", "9:30AM-12:00PM"),
             ("01:00PM", "04:00PM", "1:00-4:00PM"), ("00:00", "16:00", None), ("00:30", "02:00", "12:30-2:00AM"),
             ("", "10:00", None), (None, "10:00", None), ("25:00", "10:00", None), (" 11:00AM ", "01:00PM", "11:00AM-1:00PM"),
             ("12:00AM", "12:30AM", "12:00-12:30AM"), ("10:00", "00:00", None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(time_range_label("a", "b")).collect()]
    assert got == [c for _, _, c in pairs]


def test_listing_dates(spark):
    df = spark.createDataFrame([("2026-06-01",), ("06/13/2026",), ("2026-06-01T00:00:00",), ("2026-06-01T10:00:00",),
                                ("2026-02-30",), ("junk",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_listing_date("d")).collect()]
    assert got == [dt.date(2026, 6, 1), dt.date(2026, 6, 13), dt.date(2026, 6, 1), None, None, None, None]


def test_epochs(spark):
    df = spark.createDataFrame([(1577836800000, 1577892600)], "ms long, s long")
    r = df.select(date_at_offset(millis_to_ntz("ms")).alias("d"), midnight_millis(seconds_to_ntz("s")).alias("m")).first()
    assert r.d == dt.date(2019, 12, 31) and r.m == 1577836800000


def test_unit_area_total(spark):
    df = spark.createDataFrame([(["800", "", "650", "0", "999"],), (["800", "x", "1", "1"],), ([" 5", " ", "1", "2"],)], "f array<string>")
    assert [r[0] for r in df.select(unit_area_total(F.col("f"))).collect()] == [1450, None, 8]


def test_gate_examples(spark):
    df = spark.createDataFrame([(1000, 10), (1000, 11), (100000, 500), (100000, 501), (0, 0)], "source long, missing long")
    ratio, verdict = ratio_verdict(F.col("source"), F.col("missing"), [F.col("missing")])
    got = [(r[0], r[1]) for r in df.select(ratio, verdict).collect()]
    assert [v for _, v in got] == ["pass", "fail", "pass", "fail", "no_data"]
    assert got[4][0] is None


def test_reconcile_keys_vector(spark):
    src = spark.createDataFrame([("a",), ("b",), ("c",)], "listing_id string")
    tgt = spark.createDataFrame([("a",), ("a",), ("d",), (None,), ("  ",)], "listing_id string")
    mask = spark.createDataFrame([("c",), ("d",)], "listing_id string")
    got = {(r.listing_id, r.source_rows, r.target_rows, r.status) for r in reconcile_keys(src, tgt, ["listing_id"], mask).collect()}
    assert got == {("a", 1, 2, "matched"), ("b", 1, 0, "missing"), ("c", 1, 0, "masked"), ("d", 0, 1, "surplus"),
                   (None, 0, 2, "empty_key")}


def test_reconcile_properties(spark):
    x = spark.range(50).select(F.col("id").cast("string").alias("k"))
    y = spark.range(25, 80).select(F.col("id").cast("string").alias("k"))
    same = reconcile_keys(x, x, ["k"]).groupBy("status").count().collect()
    assert [(r.status, r[1]) for r in same] == [("matched", 50)]
    a = {(r.k, r.status) for r in reconcile_keys(x, y, ["k"]).collect()}
    b = {(r.k, r.status) for r in reconcile_keys(y, x, ["k"]).collect()}
    swap = {"missing": "surplus", "surplus": "missing", "matched": "matched"}
    assert {(k, swap[s]) for k, s in a} == b
    assert len(a) == 80


def _docs(spark, rows):
    schema = ("_id string, updatedAt long, currentListing struct<vendorMlsId:string>, assets array<struct<url:string>>")
    return spark.createDataFrame(rows, schema)


def test_photo_gap_vector(spark):
    pairs = {"m": (5, 5), "z": (5, 0), "p": (5, 2), "s": (5, 7), "x": (5, 4), "l": (2, 1), "k": (None, 3)}
    photos = [(1, key, i, f"u{i}", None) for key, (s, _) in pairs.items() if s for i in range(s)]
    photos += [(1, "m", 0, "u0", None), (1, "m", 9, None, None)]  # an exact repeat and a null URL count nothing
    ph = spark.createDataFrame(photos, "provider_id int, property_id string, photo_seq int, media_url string, modified_at timestamp")
    docs = _docs(spark, [(f"d{key}", 1, (key,), [(f"a{i}",) for i in range(t)] if t else None) for key, (_, t) in pairs.items()]
                 + [("old", 0, ("m",), [])])
    got = {r.listing_id: (r.class_, r.low_source) for r in
           serving.photo_gap_classification(ph, docs).withColumnRenamed("class", "class_").collect()}
    assert got == {"m": ("match", False), "z": ("zero_target", False), "p": ("placeholder", False),
                   "s": ("surplus", False), "x": ("missing", False), "l": ("missing", True), "k": ("surplus_key", False)}


def test_curve_examples(spark):
    rows = [("a", 1, [(Decimal(100), 91.0), (Decimal(110), 95.0)]), ("b", 1, [(Decimal(100), 90.0)]),
            ("c", 1, [(Decimal(100), 91.0), (Decimal(90), 92.0), (Decimal(95), 93.0)]), ("d", 1, None),
            ("e", 1, [(None, 95.0)]), ("a", 0, [(Decimal(1), 1.0)]), (None, 5, [(Decimal(1), 1.0)])]
    df = spark.createDataFrame(rows, "listingId string, updatedAt long, "
                               "predictions array<struct<amount:decimal(18,2),probability:double>>")
    got = {r.listing_id: (r.points, r.amount_faults, r.probability_faults, r.faulty)
           for r in predictions.curve_faults(df.withColumn("pricePrediction", F.lit(None))).collect()}
    assert got == {"a": (2, 0, 0, False), "b": (1, 0, 1, True), "c": (3, 2, 0, True), "d": (0, 0, 0, False),
                   "e": (1, 1, 0, True)}


def test_ratio_band_edges(spark):
    docs = spark.createDataFrame(
        [(f"d{i}", 1, True, (f"L{i}", "ACTIVE", Decimal(1000)), ("1 Main St",)) for i in range(4)],
        "_id string, updatedAt long, hasOfferPrediction boolean, "
        "currentListing struct<listingExternalId:string, listingStatus:string, price:decimal(18,2)>, location struct<address1:string>")
    preds = spark.createDataFrame([(f"L{i}", 1, (Decimal(p),)) for i, p in enumerate([849, 850, 1150, 1151])],
                                  "listingId string, updatedAt long, pricePrediction struct<price:decimal(18,2)>")
    got = {r.listing_id: r.fault for r in predictions.ratio_band(preds, docs).collect()}
    assert got == {"L0": True, "L1": False, "L2": False, "L3": True}


def test_coverage_examples(spark):
    def docs(n, k):
        return spark.createDataFrame(
            [(f"d{i}", 1780272000 + i, i < k, ("ACTIVE",), (None,)) for i in range(n)],
            "_id string, createdAt long, hasOfferPrediction boolean, currentListing struct<listingStatus:string>, "
            "location struct<address1:string>")
    assert predictions.coverage(docs(10, 7)).first().passes is True
    assert predictions.coverage(docs(10, 6)).first().passes is False
    empty = predictions.coverage(docs(0, 0)).first()
    assert (empty.active, empty.coverage, empty.passes) == (0, 0.0, False)


def test_month_windows(spark):
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1)), (2, None), (3, dt.datetime(2026, 7, 1))],
                               "provider_id int, mls_update_date timestamp_ntz")
    w = replica.month_windows(df, end="2020-07-23 00:00:00").orderBy("window_start").collect()
    assert len(w) == 7 and w[0].window_end == dt.datetime(2020, 2, 1) and w[-1].window_end == dt.datetime(2020, 7, 23)
    assert all(a.window_end == b.window_start for a, b in zip(w, w[1:]))


def test_profile_price_edge(spark):
    row = dict(provider_id=1, property_id="A1", display_address="1 Main St", street_number="1", city="Sunnyvale",
               state="CA", listing_price=Decimal(30000), office_name="Other Realty", is_residential_lease=None,
               mls_update_date=dt.datetime(2026, 1, 1), last_update_date=dt.datetime(2026, 3, 1))
    null_office = dict(row, property_id="A2", office_name=None)
    palms = dict(row, property_id="A3", city="29 Palms", listing_price=Decimal(40000))
    schema = ("provider_id int, property_id string, display_address string, street_number string, city string, state string, "
              "listing_price decimal(18,2), office_name string, is_residential_lease string, mls_update_date timestamp_ntz, "
              "last_update_date timestamp_ntz")
    df = spark.createDataFrame([tuple(r.values()) for r in (row, null_office, palms)], schema)
    got = {(r.profile, r.property_id) for r in replica.eligible(df).collect()}
    assert got == {("joined", "A1"), ("standalone", "A3"), ("joined", "A3")}


def test_photo_gate_counts_zero_photo_documents(spark):
    ph = spark.createDataFrame([(1, "a", 1, "u1", None), (1, "a", 2, "u2", None), (1, "b", 1, "u1", None)],
                               "provider_id int, property_id string, photo_seq int, media_url string, modified_at timestamp")
    docs = _docs(spark, [("d1", 1, ("a",), [("x",), ("y",)]), ("d2", 1, ("b",), [])])
    g = serving.photo_gap_gate(ph, docs).first()
    assert (g.missing, g.source_total, g.target_total, g.passes) == (0, 3, 2, False)
    ok = serving.photo_gap_gate(ph.filter("property_id = 'a'"), docs.filter("_id = 'd1'")).first()
    assert ok.passes is True


def test_neighborhood_cells_do_not_grow_with_a_polygon(spark):
    import random

    from tallyspark.plans.coverage import assign_neighborhoods, polygon_cells

    # Made-up areas: a triangle, a square with a hole, and the same square a thousand times larger, elsewhere.
    square = lambda x, y, w: [(x, y), (x + w, y), (x + w, y + w), (x, y + w), (x, y)]
    areas = [(1, 2, "triangle", [[(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)]]), (2, 2, "ring", [square(2.0, 0.0, 1.0), square(2.25, 0.25, 0.5)]),
             (3, 2, "large", [square(-2000.0, 0.0, 1000.0), square(-1750.0, 250.0, 500.0)]), (4, 1, "other level", [square(-9.0, -9.0, 99.0)])]
    table = spark.createDataFrame(areas, "area_id int, level int, name string, rings array<array<struct<x:double,y:double>>>")
    cells = polygon_cells(table.filter("level = 2")).groupBy("area_id").agg({"inside": "count"}).collect()
    assert all(r[1] <= 100 for r in cells) and len(cells) == 3
    assert polygon_cells(table).filter("inside").count() > 20
    rng = random.Random(3)
    points = [(rng.uniform(-0.2, 3.2), rng.uniform(-0.2, 1.2)) for _ in range(600)]
    points += [(rng.uniform(-2100, -900), rng.uniform(-100, 1100)) for _ in range(400)]

    def area(x, y):
        if x > 0 and y > 0 and x + y < 1:
            return 1
        for i, left, w in ((2, 2, 1), (3, -2000, 1000)):
            u, v = (x - left) / w, y / w
            if 0 < u < 1 and 0 < v < 1 and not (0.25 <= u <= 0.75 and 0.25 <= v <= 0.75):
                return i

    docs = spark.createDataFrame([(str(i), p) for i, p in enumerate(points)] + [("none", (None, 1.0))],
                                 "_id string, location struct<lng:double,lat:double>")
    got = {r.doc_id: r.area_id for r in assign_neighborhoods(docs, table).collect()}
    assert got == {str(i): area(*p) for i, p in enumerate(points)} | {"none": None}
