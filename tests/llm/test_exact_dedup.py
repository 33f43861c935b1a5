"""Exact duplicate groups against plain Python."""

import hashlib
import os
import re

from tallyspark.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_report, exact_duplicates


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}


def test_groups_match_plain_python(spark):
    head = "same beginning " * 40
    texts = [None, "", " \t\n", "a b", "ab", "a b", "a  b", "AB", head + "x1", head + "x2", head + "x 1", head + "x1",
             "é漢 😀", "é 漢😀", "\x0b\x0cab\r"]
    rows = list(enumerate(texts + texts[:6]))
    documents = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, size int").repartition(4)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents).collect()}
    assert got == expected(rows)
    stays = drop_exact_duplicates(documents)
    assert stays.columns == documents.columns
    assert {r.doc_id for r in stays.collect()} == {i for i, (_, _, kept) in expected(rows).items() if kept}


def test_odd_table_with_digests(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    want = expected(rows)
    for r in exact_duplicate_report(spark, root).collect():
        text = re.sub(r"[\x20\x09-\x0D]", "", dict(rows)[r.doc_id] or "")
        assert (r.keep_id, r.group_size, r.kept) == want.pop(r.doc_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert not want


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_ids_count_once(spark):
    long = "a very long text " * 50_000
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (2, "a  b"), (2, None), (3, None), (3, None), (4, long), (5, long + " ")]
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, size int, _n int")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents).collect()}
    assert got == expected([(1, "a b"), (2, "a  b"), (3, None), (4, long), (5, long + " ")])
    stays = drop_exact_duplicates(documents)
    assert stays.columns == documents.columns and sorted(r.doc_id for r in stays.collect()) == [2, 3, 5]
