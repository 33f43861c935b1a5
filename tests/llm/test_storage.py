"""Rows left out by id: the same rows as an anti join gives, but few of them in the join."""

from pyspark.sql import functions as F

from tallyspark.llm.storage import likely_with_ids, without_ids


def test_rows_of_the_ids_go_and_all_others_stay(spark):
    rows = spark.range(-3000, 3000).select("id", F.when(F.col("id") % 50 != 0, F.col("id")).alias("doc_id"))
    rows = rows.unionByName(rows.filter("id > 2900"))
    ids = rows.filter("doc_id % 3 = 0").select("doc_id")
    got = without_ids(rows, ids)
    assert got.columns == rows.columns
    expected = rows.filter("doc_id IS NULL OR doc_id % 3 <> 0")
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in expected.collect())
    assert without_ids(rows, ids.limit(0)).count() == rows.count()


def test_few_other_rows_meet_the_ids(spark):
    rows = spark.range(100_000).withColumnRenamed("id", "doc_id")
    likely = {r.doc_id for r in likely_with_ids(rows, rows.filter("doc_id % 10 = 0")).collect()}
    assert likely >= set(range(0, 100_000, 10)) and len(likely) < 10_500
