"""Later runs on changed tables, late rows, and the summaries that jobs keep per run. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import coverage, portal, predictions, replica, serving, warehouse
from tallyspark.sources import feeds as pages
from tallyspark.sources.tables import Tables
from tallyspark.streaming import feed_reconcile, incremental

T = "TIMESTAMP_NTZ'2026-06-{} 00:00:00'"


def rows(spark, *selects):
    return spark.sql(" UNION ALL ".join("SELECT " + s for s in selects))


def listing(provider, name, day, status="Active"):
    return (f"{provider} AS provider_id, '{name}' AS property_id, {T.format(day)} AS mls_update_date, "
            f"{T.format(day)} AS last_update_date, '{status}' AS listing_status, 500000.00BD AS listing_price")


def test_a_new_provider_is_extracted_from_the_first_mark(spark, tmp_path):
    args = f"{tmp_path}/marks", f"{tmp_path}/out"
    one = rows(spark, listing(1, "a", 25))
    incremental.run_extract(spark, one, *args, "2026-06-26 00:00:00", "2026-06-24 00:00:00")
    both = one.unionByName(rows(spark, listing(2, "b", 25)))
    second = incremental.run_extract(spark, both, *args, "2026-06-28 00:00:00", "2026-06-24 00:00:00")
    assert {(r.provider_id, r.property_id) for r in second.collect()} == {(2, "b")}


def test_late_changes_and_late_warehouse_rows_count(spark, tmp_path):
    def land(changes, facts):
        rows(spark, *changes).coalesce(1).write.mode("append").parquet(f"{tmp_path}/mls_properties.parquet")
        rows(spark, *[f"1 AS provider_id, '{i}' AS mlsid, {T.format(d)} AS modificationtimestamp" for i, d in facts]
             ).coalesce(1).write.mode("append").parquet(f"{tmp_path}/fact_listings.parquet")
        found = feed_reconcile.streaming_feed_reconcile(spark, str(tmp_path), f"{tmp_path}/work")
        return {r.property_id for r in found.collect()}

    assert land([listing(1, "a", 10), listing(1, "b", 28)], [("b", 28)]) == {"a"}
    assert land([listing(1, "late", 11)], [("a", 10)]) == {"late"}
    # "c" was in the warehouse before its change landed; "b" changed again and is open again.
    assert land([listing(1, "b", 29)], [("c", 9), ("late", 12)]) == {"late", "b"}
    assert land([listing(1, "c", 9)], [("b", 29)]) == {"late"}
    batches = spark.read.parquet(f"{tmp_path}/work/open").groupBy("batch_id").agg(F.collect_set("property_id").alias("ids"))
    assert sorted(map(sorted, (r.ids for r in batches.collect()))) == [["a", "b"], ["a", "late"], ["b", "c"], ["b", "c", "late"]]
    at = lambda day: F.expr(f"TIMESTAMP_NTZ'2026-06-{day} 05:00:00'")
    due = {day: feed_reconcile.open_changes(spark, f"{tmp_path}/work/open", at(day)).count() for day in (11, 12)}
    assert due == {11: 0, 12: 1}


def test_json_values_keep_their_case(spark):
    data = rows(spark, """map('Media', '["URL/A"]', 'City', 'Los Angeles', 'Note', '[See Agent') AS data""")
    once = data.select(pages.fold_case(F.col("data"))[0].alias("data"))
    twice = once.select(pages.fold_case(F.col("data"))[0].alias("data"))
    assert once.first()["data"] == {"media": '["URL/A"]', "city": "los angeles", "note": "[see agent"}
    assert once.first() == twice.first()


def test_every_page_with_an_error_reply_is_reported(spark, sf001):
    landings = spark.read.parquet(f"{sf001}/feed_landings.parquet").limit(0)
    page = dict(provider_id=1, entity="listing", feed_class="xml", fetch_id="f", file_path="p", file_bytes=9)
    made = [page | dict(page_no=1, body='<RETS ReplyCode="20201" ReplyText="No Records Found."></RETS>'),
            page | dict(page_no=2, body='<RETS ReplyCode="0"><COUNT Records="0"/></RETS>'),
            page | dict(page_no=3, body='{"Message": "down"}', feed_class="json")]
    found = pages.error_pages(landings.unionByName(spark.createDataFrame(made, landings.drop("landed_at").schema),
                                                   allowMissingColumns=True))
    assert {r.page_no for r in found.collect()} == {1, 3}


def test_one_missing_home_fails_its_region(spark):
    homes = [("zip", "90001", "1", "served"), ("zip", "90001", "2", "in_warehouse"), ("zip", "90002", "3", "served")]
    traced = spark.createDataFrame(homes, "region_type string, region_name string, mls_number string, status string")
    assert {r.region_name: r.verdict for r in portal.region_gate(traced).collect()} == {"90001": "fail", "90002": "pass"}


def test_summaries_are_kept_with_the_run(spark, sf001, tmp_path):
    found = replica.listing_rule_violations(spark, sf001, f"{tmp_path}/rules", "r")
    counts = spark.read.parquet(f"{tmp_path}/rules/counts").filter("run_id = 'r'")
    assert counts.agg(F.sum("listings")).first()[0] == found.count() > 0
    band = predictions.prediction_ratio_band(spark, sf001, f"{tmp_path}/band", "r")
    rate = spark.read.parquet(f"{tmp_path}/band/summary").first()
    assert (rate.rows, rate.faults) == (band.count(), band.filter("fault").count())
    homes = portal.portal_serving_reconcile(spark, sf001, f"{tmp_path}/portal", "r")
    assert spark.read.parquet(f"{tmp_path}/portal/summary").agg(F.sum("homes")).first()[0] == homes.count()


@pytest.mark.parametrize("job", [serving.serving_photo_counts, serving.open_house_reconcile, serving.serving_flat_view,
                                 serving.warehouse_serving_fields, warehouse.missing_reason_explain])
def test_long_texts_are_not_read_for_other_fields(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(text in plan for text in ("description", "publicremarks", "rawjson"))


def test_the_funnel_reads_one_text_per_side(spark, sf001):
    plan = coverage.remarks_funnel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "rawjson" not in plan and "expertsInfo" not in plan


def test_the_summary_does_not_depend_on_the_slim_copy(spark, sf001):
    from tallyspark.plans import summary

    tables = Tables(spark, sf001)
    whole = summary.summarize(tables, tables.serving_listings).collect()
    assert sorted(map(repr, whole)) == sorted(map(repr, summary.monitoring_summary(spark, sf001).collect()))
    plan = summary.monitoring_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "serving_listings" not in plan
