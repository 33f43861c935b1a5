"""Whitened embeddings against the eigendecomposition of the full covariance."""

import os

import numpy as np
import pytest

from tallyspark.llm.spectrum import combined, no_vectors, with_block
from tallyspark.llm.whitening import fixed_point, whitened_embeddings, whitened_vectors

VECTORS = "vec_id long, vector array<long>"


def check(rows, vectors, components):
    """Compare the returned rows with numpy's result for (id, whole numbers) pairs."""
    x = np.array([v for _, v in vectors], dtype=np.int64)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    want = centred @ axes / np.sqrt(values)
    by_place = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(by_place) == n * components
    got = np.array([[by_place[i, c + 1].whitened for c in range(components)] for i, _ in vectors])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    for (i, _), deviation in zip(vectors, ((n * x - sums)**2).sum(axis=1)):
        r = by_place[i, 1]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[0] / np.trace(covariance), rel=1e-9)


def test_one_vector_after_another():
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(400, 12)) * rng.integers(1, 90, 12)).astype(np.int64) + 1_000_000
    x[:, 4], x[:90], x[200:] = 5, x[0], x[200:] - 700
    singly, blocks = no_vectors(12), no_vectors(12)
    for row in x[:150]:
        singly = with_block(singly, row[None])
    for start in range(150, 400, 60):
        blocks = with_block(blocks, x[start:min(start + 60, 400)])
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    for s in (combined(singly, blocks), combined(blocks, singly)):
        assert np.allclose(s.axes * s.values @ s.axes.T, scatter, atol=1e-9 * np.trace(scatter))
        assert np.allclose(s.axes.T @ s.axes, np.eye(12), atol=1e-12)
        assert (s.sums == x.sum(axis=0)).all() and s.count == 400


def test_embeddings_of_both_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
        whole = [(r.vec_id, [int(np.floor(64.0 * c)) + 1_000_000 for c in r.embedding]) for r in rows
                 if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
        check(whitened_embeddings(spark, root).collect(), whole, 32)


def test_entries_that_are_no_numbers(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")]), (6, [])]
    made = spark.createDataFrame(rows, "vec_id long, vector array<float>").select("vec_id", fixed_point("vector", 4, 100))
    assert [r[1] for r in made.orderBy("vec_id").collect()] == [[102, 99], None, None, None, None, []]


def test_odd_rows(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [int(v) for v in rng.integers(0, 50, 3)]) for i in range(40)]
    others = [(90, None), (91, [1, 2]), (92, []), (93, [1, 2, 3, 4])]
    rows = spark.createDataFrame([(*r, 1, "x") for r in vectors + others], VECTORS + ", component int, n string")
    check(whitened_vectors(rows.repartition(7), 2).collect(), vectors, 2)
    twice = whitened_vectors(spark.createDataFrame(vectors + vectors, VECTORS), 1).collect()
    assert len(twice) == 80 and {r.n for r in twice} == {80}


def test_fewer_directions_than_components(spark):
    line = [(i, [i * i, 2 * i * i, 9]) for i in range(20)]
    assert {r.component for r in whitened_vectors(spark.createDataFrame(line, VECTORS)).collect()} == {1}
    for rows in ([], [(1, None)], [(1, [4, 5])], [(i, [4, 5]) for i in range(9)]):
        assert whitened_vectors(spark.createDataFrame(rows, VECTORS)).collect() == []
