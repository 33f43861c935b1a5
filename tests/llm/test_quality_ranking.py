"""The quality ranking: held-out accuracy, learning from pairs, and odd input."""

import os

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm.quality_ranking import document_quality, learn_preferences, rank_documents


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    got = (document_quality(spark, root).filter("held_out").join(labels, "doc_id").groupBy("quality")
           .agg(F.avg("predicted")).collect())
    share = dict(map(tuple, got))
    assert share[1] > 0.97 and share[0] < 0.03


def test_pairs_order_the_rows():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(2000, 3))
    good = rows @ [2.0, -1.0, 0.0] + rng.logistic(size=2000) > 0
    w = learn_preferences(rows[good], rows[~good])
    assert w[0] > 1 and w[1] < -0.5 and abs(w[2]) < 0.3


def test_odd_documents_and_missing_labels(spark):
    documents = spark.createDataFrame([(0, None, 1.0), (1, "", 1.0), (2, "a b " * 40_000, 1.0), (3, "\n \n", 1.0)],
                                      "doc_id long, text string, strength double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in rank_documents(documents, none).collect())
    some = spark.createDataFrame([(0, 1, None), (2, 0, "x"), (2, 0, "x"), (3, None, "x")], "doc_id long, quality int, text string")
    assert {r.doc_id for r in rank_documents(documents, some).collect()} == {0, 1, 2, 3}
    assert rank_documents(documents.limit(0), some).collect() == []
