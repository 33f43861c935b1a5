"""Importance resampling against plain Python."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

from tallyspark.llm.resampling import benchmark_like_documents, draw_documents, resampled


def features(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def expected(documents, target, percent=10, least=20, most=1, buckets=10_000, seed=2024):
    """{doc_id: (n_features, weight, score, rank)} for unique ids."""
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    corpus = Counter(bucket(f) for _, t in documents for f in features(t, most)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t, most)[1])
    S, T, rows = sum(corpus.values()), sum(wanted.values()), {}
    for i, text in documents:
        words, found = features(text, most)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((corpus[b] + 1) * (T + buckets))))
                 for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)]
    able = sorted((-r[2], i) for i, r in rows.items() if r[3] >= least)
    ranks = {i: k + 1 for k, (_, i) in enumerate(able[:percent * len(able) // 100])}
    return {i: (n, w, s, ranks.get(i)) for i, (n, w, s, _) in rows.items()}


def found(rows):
    return {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in rows.collect()}


def test_both_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
        target = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
        assert found(benchmark_like_documents(spark, root)) == expected(documents, target)


def test_longer_runs_and_odd_rows(spark):
    texts = [None, "", " .,; ", "One", "one TWO", "one two one two one two", "d'accord 3x4 é漢字😀 Ünder_score", "\x7fa{b}c\x00d",
             "very long " * 40_000 + "end"]
    documents = [(i, t) for i, t in enumerate(texts * 5)]
    target = ["two one", None, "3x4 é漢字😀"]
    rows = spark.createDataFrame([(*d, "a", 1) for d in documents], "doc_id long, text string, score string, rank int")
    options = {"percent": 50, "least": 2, "most": 3, "buckets": 7, "seed": 5}
    wanted = expected(documents, target, **options)
    settings = {"percent": 50, "least_words": 2, "most_words": 3, "buckets": 7, "seed": 5}
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    assert found(resampled(rows.repartition(5), goal, **settings)) == wanted
    drawn = draw_documents(rows, goal, **settings)
    assert drawn.columns == rows.columns
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(i for i, r in wanted.items() if r[3])


def test_repeated_rows_and_empty_tables(spark):
    words = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(7, words)] * 20 + [(None, words)], "doc_id long, text string")
    none = rows.limit(0)
    ranks = [r.rank for r in resampled(rows, none.select("text")).collect() if r.rank]
    assert sorted(ranks) == [1, 2]
    assert resampled(none, rows.select("text")).collect() == []
