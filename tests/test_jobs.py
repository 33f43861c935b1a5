"""Brute-force, round-trip and restart checks for jobs whose result SQL cannot state simply."""

import os
import random
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from tallyspark.operators.graph import connected_components
from tallyspark.operators.keys import keep_one
from tallyspark.plans import coverage, documents, replica, serving, warehouse, window_content
from tallyspark.sources import feeds as src
from tallyspark.streaming import incremental, landing_lag


def _fresh():
    return tempfile.mkdtemp(prefix="tallyspark-job-")


def test_clusters_match_union_find(spark, sf001):
    fact = spark.read.parquet(os.path.join(sf001, "fact_listings.parquet"))
    got = {r.mlsid: (r.cluster_id, r.size) for r in warehouse.duplicate_clusters(fact).collect()}
    rows = fact.select("mlsid", "listingaddress", "zipcode", "is_duplicated", "primary_listing_id").collect()
    parent = {r.mlsid: r.mlsid for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    homes = defaultdict(list)
    for r in rows:
        addr = " ".join((r.listingaddress or "").lower().strip().split())
        if addr and r.zipcode is not None:
            homes[(addr, r.zipcode.strip()[:5])].append(r.mlsid)
        if r.is_duplicated and r.primary_listing_id and r.primary_listing_id.strip() and r.primary_listing_id in parent:
            union(r.mlsid, r.primary_listing_id)
    for ids in homes.values():
        for i in ids[1:]:
            union(ids[0], i)
    comps = defaultdict(list)
    for m in parent:
        comps[find(m)].append(m)
    want = {m: (min(ms), len(ms)) for ms in comps.values() for m in ms}
    assert got == want


def test_components_on_a_chain(spark):
    nodes = spark.createDataFrame([(str(i),) for i in range(10)], "node string")
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(6)], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{str(i): "0" for i in range(7)}, "7": "7", "8": "8", "9": "9"}


def test_components_on_a_long_shuffled_chain(spark, monkeypatch):
    from tallyspark.operators import graph

    rounds, contract = [], graph._contract
    monkeypatch.setattr(graph, "_contract", lambda links: rounds.append(1) or contract(links))
    order = random.Random(1).sample(range(1000), 1000)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src int, dst int")
    got = connected_components(spark.range(1000).toDF("node"), edges)
    assert [r.component for r in got.select("component").distinct().collect()] == [0]
    assert len(rounds) < 20


def test_addresses_match_whatever_their_white_space(spark):
    from tallyspark.plans.warehouse import duplicate_clusters

    rows = [("b", "\t1 Main  St"), ("a", "1 main\tst\n"), ("c", "1 mainst")]
    fact = spark.createDataFrame([(i, a, "94000", False, None) for i, a in rows], "mlsid string, listingaddress string,"
                                 " zipcode string, is_duplicated boolean, primary_listing_id string")
    assert {r.mlsid: r.cluster_id for r in duplicate_clusters(fact).collect()} == {"a": "a", "b": "a", "c": "c"}


def _inside(ring, x, y):
    inside, n = False, len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) <= 1e-12 and min(x1, x2) <= x <= max(x1, x2) \
                and min(y1, y2) <= y <= max(y1, y2):
            return None
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def test_neighborhoods_match_brute_force(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "serving_listings.parquet"))
    areas = spark.read.parquet(os.path.join(sf001, "geo_areas.parquet"))
    got = {r.doc_id: r.area_id for r in coverage.assign_neighborhoods(docs, areas).collect()}
    polys = [(r.area_id, [[(p.x, p.y) for p in ring] for ring in r.rings])
             for r in areas.filter("level = 2").collect()]
    want = {}
    for d in docs.select("_id", "location.lng", "location.lat").collect():
        hit = None
        if d.lng is not None and d.lat is not None:
            for aid, rings in sorted(polys):
                if _inside(rings[0], d.lng, d.lat) is True and not any(_inside(h, d.lng, d.lat) is not False for h in rings[1:]):
                    hit = aid
                    break
        want[d._id] = hit
    assert got == want


def test_approx_distinct_within_five_percent(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "serving_listings.parquet"))
    approx = {r.zip_code: r.listings for r in serving.approx_listings_by_zip(docs).collect()}
    z = F.substring(F.trim("location.zipCode"), 1, 5)
    exact = {r[0]: r[1] for r in docs.select(z.alias("z"), F.col("currentListing.vendorMlsId").alias("i"))
             .filter("z IS NOT NULL AND z <> ''").groupBy("z").agg(F.count_distinct("i")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_price_quantiles_within_rank_bounds(spark, sf001):
    props = spark.read.parquet(os.path.join(sf001, "mls_properties.parquet"))
    got = {r.provider_id: r for r in replica.price_quantiles(props).collect()}
    newest = {}
    for r in props.select("provider_id", "property_id", "last_update_date", "listing_price").collect():
        k = (r.provider_id, r.property_id)
        rank = (r.last_update_date is not None, r.last_update_date or 0, r.listing_price is not None,
                -(r.listing_price or 0))
        if k not in newest or rank > newest[k][0]:
            newest[k] = (rank, r.listing_price)
    prices = defaultdict(list)
    for (pid, _), (_, price) in newest.items():
        if price is not None:
            prices[pid].append(float(price))
    import math
    for pid, ps in prices.items():
        ps.sort()
        n = len(ps)
        for q, v in ((0.1, got[pid].p10), (0.5, got[pid].p50), (0.9, got[pid].p90)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert ps[lo - 1] <= v <= ps[hi - 1]


def test_keep_one_paths_agree(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "serving_listings.parquet")).select(
        F.col("currentListing.vendorMlsId").alias("k"), "_id", "updatedAt")
    a = keep_one(docs, ["k"], [("updatedAt", "desc"), ("_id", "asc")]).collect()
    b = keep_one(docs, ["k"], [("_id", "desc"), ("updatedAt", "desc")]).collect()
    from pyspark.sql import Window
    w = Window.partitionBy("k").orderBy(F.col("updatedAt").desc(), F.col("_id").asc())
    c = docs.withColumn("r", F.row_number().over(w)).filter("r = 1").drop("r").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, c), key=repr)
    w2 = Window.partitionBy("k").orderBy(F.col("_id").desc(), F.col("updatedAt").desc())
    d = docs.withColumn("r", F.row_number().over(w2)).filter("r = 1").drop("r").collect()
    assert sorted(map(tuple, b), key=repr) == sorted(map(tuple, d), key=repr)


def test_case_fold_is_idempotent_and_flags_collisions(spark):
    # Invented raw records for the test: one has two spellings of the same key.
    df = spark.createDataFrame([({"ListingID": "AX1", "City": "Ñandú Park", "Baths": None},),
                                ({"LISTINGID": "B", "ListingID": "a"},)], "data map<string,string>")
    once, hit = src.fold_case(F.col("data"))
    r = df.select(once.alias("m"), hit.alias("c")).collect()
    assert r[0].m == {"listingid": "ax1", "city": "ñandú park", "baths": None} and r[0].c is False
    assert r[1].m == {"listingid": "b"} and r[1].c is True
    twice = df.select(once.alias("m")).select(src.fold_case(F.col("m"))[0].alias("m")).collect()
    assert [x.m for x in twice] == [x.m for x in r]


def test_landing_lag_restart_does_not_double_count(spark, sf001):
    work = _fresh()
    q = landing_lag.start_landing_lag_stream(spark, sf001, f"{work}/p", f"{work}/cp")
    q.awaitTermination()
    first = landing_lag.combine(spark.read.parquet(f"{work}/p")).collect()
    q = landing_lag.start_landing_lag_stream(spark, sf001, f"{work}/p", f"{work}/cp")
    q.awaitTermination()
    second = landing_lag.combine(spark.read.parquet(f"{work}/p")).collect()
    batch = landing_lag.landing_lag(spark.read.parquet(os.path.join(sf001, "feed_landings.parquet"))).collect()
    key = lambda r: (r.provider_id, r.landed_day)
    assert sorted(first, key=key) == sorted(second, key=key)
    assert {key(r): (r.records, r.late_records) for r in first} == {key(r): (r.records, r.late_records) for r in batch}


def test_incremental_resumes_from_committed_marks(spark, sf001):
    work = _fresh()
    props = spark.read.parquet(os.path.join(sf001, "mls_properties.parquet"))
    first = incremental.run_extract(spark, props, f"{work}/marks", f"{work}/out", "2026-06-27 00:00:00", "2026-06-24 00:00:00")
    second = incremental.run_extract(spark, props, f"{work}/marks", f"{work}/out", "2026-07-01 00:00:00", "2026-06-24 00:00:00")
    whole = incremental.run_extract(spark, props, f"{work}/marks2", f"{work}/out2", "2026-07-01 00:00:00", "2026-06-24 00:00:00")
    upd = lambda df: {(r.provider_id, r.property_id) for r in df.filter("flow = 'updated'").collect()}
    assert upd(first) | upd(second) == upd(whole)
    m1 = {r.provider_id: r.next_mark for r in first.filter("flow = 'updated'").select("provider_id", "next_mark").distinct().collect()}
    m2 = {r.provider_id: r.next_mark for r in second.filter("flow = 'updated'").select("provider_id", "next_mark").distinct().collect()}
    assert all(m2[p] >= m1[p] for p in m1 if p in m2)
    marks = incremental.read_marks(spark, f"{work}/marks")
    assert marks.count() == props.select("provider_id").distinct().count() * len(incremental.FLOWS)


def test_findings_history_rerun_replaces_only_its_run(spark, sf001):
    hist = _fresh()
    serving.findings_history_write(spark, sf001, hist, "run-a")
    serving.findings_history_write(spark, sf001, hist, "run-b")
    before = spark.read.parquet(f"{hist}/rollup").groupBy("run_id").count().collect()
    serving.findings_history_write(spark, sf001, hist, "run-a")
    after = spark.read.parquet(f"{hist}/rollup").groupBy("run_id").count().collect()
    assert sorted(before) == sorted(after) and len(after) == 2
    lv = spark.read.parquet(f"{hist}/rollup").filter("run_id = 'run-a'")
    totals = {r.level: r.k for r in lv.groupBy("level").agg(F.sum("keys").alias("k")).collect()}
    assert totals[0] == totals[1] == totals[3]


def test_change_set_shape(spark, sf001):
    fact = spark.read.parquet(os.path.join(sf001, "fact_listings.parquet"))
    rows = warehouse.change_set(fact).collect()
    by = defaultdict(dict)
    for r in rows:
        by[(r.provider_id, r.subtype)][r.kind] = r
    subtypes = {(r.provider_id, r.subtype) for r in fact.filter("trim(subtype) <> ''").select("provider_id", "subtype").collect()}
    assert set(by) <= subtypes and len(by) > 0
    for (pid, st), kinds in by.items():
        ins, upd = kinds["insert"], kinds["update"]
        assert ins.listing_id == "Test" + upd.listing_id and upd.status == "Closed"
        assert ins.address is None or not ins.address[:1].isdigit() or ins.address.startswith("0000")
        assert upd.expected_label == f"Closed_{st}"


def test_stage_comparison_on_made_up_rows(spark):
    from tallyspark.plans import stages

    # Made-up landed drop, warehouse row and document for the test.
    body = '{"data":{"LISTINGID":"AX1","STATUS":"Active","LISTPRICE":"500000","POSTALCODE":"95001","CITY":"Aptos","ADDRESS":"1 Main St"},"meta":{}}'
    land = spark.createDataFrame([(1, "property", "raw", "d0", 0, "1/property/2026/06/01/d.json", 10,
                                   __import__("datetime").datetime(2026, 6, 1), body)],
                                 "provider_id int, entity string, feed_class string, fetch_id string, page_no int, "
                                 "file_path string, file_bytes long, landed_at timestamp_ntz, body string")
    fact = spark.createDataFrame([(1, "AX1", "3", "Pending", 500000.0, "95001-1234", "aptos ", "1 Main St", None)],
                                 "provider_id int, mlsid string, listingkeynumeric string, status string, listingprice double, "
                                 "zipcode string, city string, listingaddress string, modificationtimestamp timestamp_ntz") \
        .withColumn("listingprice", F.col("listingprice").cast("decimal(18,2)"))
    docs = spark.createDataFrame([("d1", 1, ("AX1", "E1", 510000), ("95001", "1 Main St"))],
                                 "_id string, updatedAt long, currentListing struct<vendorMlsId:string, listingExternalId:string, "
                                 "price:int>, location struct<zipCode:string, address1:string>") \
        .withColumn("currentListing", F.struct(F.col("currentListing.vendorMlsId").alias("vendorMlsId"),
                                               F.col("currentListing.listingExternalId").alias("listingExternalId"),
                                               F.col("currentListing.price").cast("decimal(18,2)").alias("price")))
    preds = spark.createDataFrame([("E2",)], "listingId string")
    got = {(r.stage, r.field, r.expected, r.actual) for r in stages.compare_stages(land, fact, docs, preds).collect()}
    assert got == {("warehouse", "status", "Active", "Pending"), ("serving", "price", "500000.00", "510000.00"),
                   ("prediction", "prediction", "present", "absent")}


def test_time_slice_bounds(spark):
    import datetime as dt
    from tallyspark.operators.keys import time_slice

    df = spark.createDataFrame([(dt.datetime(2026, 6, 30, h),) for h in range(24)], "t timestamp_ntz")
    got = time_slice(df, "t", as_of="2026-07-01 00:00:00", lookback_hours=24, grace_hours=5).count()
    assert got == 18
    assert time_slice(df, "t", start="2026-06-30 00:00:00").count() == 23
    assert time_slice(df, "t", end="2026-06-30 02:00:00").count() == 2


def test_raw_drop_round_trip(spark):
    from tallyspark.sources.documents import read_raw_drops

    root = _fresh()
    day = os.path.join(root, "3", "property", "2026", "06", "01")
    os.makedirs(day)
    # Made-up drop records for the test: one good, one truncated.
    with open(os.path.join(day, "drop-0.json"), "w") as fh:
        fh.write('{"data": {"ListingID": "QF1", "Status": "New"}, "meta": {"provider": "3"}}\n{"data": {"ListingID": "QF2"\n')
    other = os.path.join(root, "3", "property", "2026", "06", "02")
    os.makedirs(other)
    with open(os.path.join(other, "drop-0.json"), "w") as fh:
        fh.write('{"data": {"ListingID": "QF9"}, "meta": {}}\n')
    rows = read_raw_drops(spark, root, 3, "property", "2026-06-01").collect()
    ids = sorted((r.data or {}).get("ListingID") or "" for r in rows)
    assert ids == ["", "QF1"] and all(r.file_path.endswith("drop-0.json") and "/06/01/" in r.file_path for r in rows)


def test_document_export_round_trip(spark, sf001):
    from tallyspark.sources.documents import read_documents

    docs = spark.read.parquet(os.path.join(sf001, "serving_listings.parquet"))
    out = os.path.join(_fresh(), "docs")
    docs.write.json(out)
    back = read_documents(spark, out)
    assert sorted(map(tuple, back.select("_id", "updatedAt", "currentListing.vendorMlsId").collect())) == \
        sorted(map(tuple, docs.select("_id", "updatedAt", "currentListing.vendorMlsId").collect()))


def test_value_pages_hold_every_row_once(spark):
    import glob
    import json
    from tallyspark.sources.sinks import write_value_pages

    df = spark.range(2350).select((F.col("id") % 3).cast("int").alias("provider_id"), F.col("id").alias("n"))
    df = df.unionByName(spark.range(5000).select(F.lit(7).alias("provider_id"), (F.col("id") + 10000).alias("n")))
    out = os.path.join(_fresh(), "pages")
    write_value_pages(df, out, ["provider_id"], page_size=100, pages_per_bucket=5)
    seen = []
    for f in glob.glob(f"{out}/provider_id=*/part-*"):
        pid = int(f.split("provider_id=")[1].split("/")[0])
        for line in open(f):
            page = json.loads(line)["value"]
            assert 0 < len(page) <= 100
            seen += [(pid, r["n"]) for r in page]
    assert sorted(seen) == sorted((r.provider_id, r.n) for r in df.collect())


def test_summary_agrees_with_each_gate(spark, sf001):
    from tallyspark.plans import summary, tracking

    s = summary.monitoring_summary(spark, sf001)
    def pick(df):
        return sorted((r.provider_id or 0, r.verdict, round(r.ratio or -1, 9)) for r in df.collect())

    assert pick(s.filter("check = 'warehouse_serving'")) == pick(serving.alignment_gate(spark, sf001))
    assert pick(s.filter("check = 'tracking'")) == pick(tracking.tracking_completeness(spark, sf001))
    keys = s.select("check", "provider_id").collect()
    assert len(keys) == len(set(keys))


def test_hot_split_join_equals_plain_join(spark):
    from tallyspark.operators.keys import hot_split_join

    # One key holds a third of the rows.
    big = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"), "id")
    small = spark.range(0, 3000, 2).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        a = sorted(map(tuple, hot_split_join(big, small, ["k"], how, min_rows=100).collect()), key=repr)
        b = sorted(map(tuple, big.join(small, ["k"], how).collect()), key=repr)
        assert a == b, how


def test_rerun_without_rows_replaces_the_run(spark, tmp_path):
    from tallyspark.sources.sinks import write_run

    rows = spark.createDataFrame([(1, "missing"), (2, "surplus")], "id int, status string")
    path = str(tmp_path / "history")
    write_run(rows, path, "a")
    write_run(rows, path, "b")
    write_run(rows.limit(0), path, "a")
    assert {(r.id, r.run_id) for r in spark.read.parquet(path).collect()} == {(1, "b"), (2, "b")}
    write_run(rows.limit(0), path, "b")
    assert spark.read.parquet(path).columns == ["id", "status", "run_id"]
    assert spark.read.parquet(path).count() == 0


def test_purge_with_hot_split(spark, sf001):
    photos = spark.read.parquet(os.path.join(sf001, "mls_photos.parquet"))
    props = spark.read.parquet(os.path.join(sf001, "mls_properties.parquet"))
    kept_small, _ = warehouse.purge_photos(photos, props, broadcast_limit=0, hot_rows=50)
    kept_plain = photos.join(props.select("provider_id", "property_id").distinct(), ["provider_id", "property_id"], "left_semi")
    assert sorted(map(tuple, kept_small.collect()), key=repr) == sorted(map(tuple, kept_plain.collect()), key=repr)


def test_contact_lookups_with_hot_split(spark, sf001):
    from tallyspark.plans import agents

    props = spark.read.parquet(os.path.join(sf001, "mls_properties.parquet"))
    fact = spark.read.parquet(os.path.join(sf001, "fact_listings.parquet"))
    roster = spark.read.parquet(os.path.join(sf001, "agent_roster.parquet"))
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(agents.expected_contacts(props, roster, hot_rows=3)) == rows(agents.expected_contacts(props, roster))
    assert rows(agents.resolve_contacts(fact, roster, hot_rows=3)) == rows(agents.resolve_contacts(fact, roster))


def test_components_of_a_star_and_a_chain(spark):
    # A star of 40 members around node 0, a chain 100-101-102, and an isolated node.
    nodes = spark.createDataFrame([(i,) for i in list(range(41)) + [100, 101, 102, 200]], "node int")
    edges = spark.createDataFrame([(i, 0) for i in range(1, 41)] + [(100, 101), (101, 102)], "src int, dst int")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 200: 200}


def test_any_fault_of_the_window_content_fails_its_provider(spark):
    found = spark.createDataFrame(
        [(1, "a", 3, 3, True, 0, 0, True), (1, "b", 2, 2, None, 1, 1, True), (2, "c", 1, 1, False, 0, 0, False),
         (2, "d", 4, 1, True, 2, 1, False)],
        "provider_id int, listing_id string, feed_photos long, warehouse_photos long, agent_known boolean, "
        "feed_events long, warehouse_events long, aligned boolean")
    got = {(r.level, r.provider_id): (r.listings, r.photo_faults, r.agent_faults, r.event_faults, r.verdict)
           for r in window_content.content_gate(found).collect()}
    assert got == {(0, 1): (2, 0, 0, 0, "pass"), (0, 2): (2, 1, 1, 1, "fail"), (1, None): (4, 1, 1, 1, "fail")}


def test_a_rerun_replaces_the_serving_documents(spark, sf001):
    out = _fresh()
    first = documents.serving_document_build(spark, sf001, out).count()
    again = documents.serving_document_build(spark, sf001, out).count()
    assert first == again == spark.read.parquet(out).count() > 0
