"""Poisson counts against the distribution itself, and the weights that a mix reaches."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.mixing import mix_sources, poisson_count, repetitions


def inverse(mean, u):
    n, chance = 0, math.exp(-mean)
    total = chance
    while total <= u:
        n += 1
        chance *= mean / n
        total += chance
    return n


def test_inversion_matches_the_distribution(spark):
    cases = [(m, u) for m in (0.01, 0.7, 3.0, 40.0, 400.0) for u in (0.0, 0.1, 0.5, 0.9, 0.999999)]
    rows = spark.createDataFrame(cases, "mean double, u double")
    got = rows.select("mean", "u", poisson_count(F.col("mean"), F.col("u")).alias("n")).collect()
    assert [r.n for r in got] == [inverse(r.mean, r.u) for r in got]


@pytest.mark.parametrize("mean", [0.3, 2.0, 1700.0])
def test_mean_and_variance(spark, mean):
    n = repetitions(F.lit(mean), "id", 5).alias("n")
    got = spark.range(4000).select(n).agg(F.avg("n"), F.var_samp("n")).first()
    assert got[0] == pytest.approx(mean, abs=5 * math.sqrt(mean / 4000))
    assert got[1] == pytest.approx(mean, rel=0.15)


def test_mix_reaches_target_weights_and_repeats_itself(spark):
    rows = [(i, f"t{i}", "big" if i % 10 else "small", 1) for i in range(5000)] + [(9000, None, None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int")
    mix = mix_sources(documents, {"big": 1, "small": 3, "absent": 0})
    assert mix.columns == [*documents.columns, "copy"]
    got = [tuple(r) for r in mix.collect()]
    share = Counter(r[2] for r in got)
    assert share["small"] / len(got) == pytest.approx(0.75, abs=0.05)
    assert None not in share
    assert sorted(got) == sorted(tuple(r) for r in mix_sources(documents.repartition(7), {"big": 1, "small": 3}).collect())
    copies = Counter(r[0] for r in got)
    assert all(set(range(1, copies[r[0]] + 1)) >= {r[4]} for r in got)
    ids = [r[0] for r in got]
    assert sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) == pytest.approx(0.5, abs=0.05)


def test_default_mix_keeps_null_sources_and_empty_tables_stay_empty(spark):
    rows = [(i, "t", None if i % 2 else "a") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.source for r in mix_sources(documents).collect()} == {None, "a"}
    assert mix_sources(documents.limit(0)).collect() == []
    assert mix_sources(documents, {"a": 0.0}).collect() == []
