"""The toxicity classifier: held-out accuracy, the risk estimate itself, and odd input."""

import os

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm.toxicity import (TOXIC_SCORE, ToxicityModel, boundary, document_toxicity, drop_toxic, learn,
                                     word_features)


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scores = document_toxicity(spark, root)
    got = (scores.filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect())
    share = dict(map(tuple, got))
    assert share[1] > 0.85 and share[0] < 0.015


def test_learning_from_positive_and_unlabelled_rows_finds_the_marking_feature():
    rng = np.random.default_rng(0)
    noise = rng.random((3000, 20)) < 0.3
    toxic = rng.random(3000) < 0.2
    noise[:, 0] = toxic
    weights, _ = learn(noise[toxic][:200], noise, 0.2)
    margins = (noise @ weights).round(2)
    levels, place = np.unique(margins, return_inverse=True)
    count = lambda rows: np.bincount(rows, minlength=len(levels))
    assert weights.argmax() == 0
    assert ((margins > boundary(levels, count(place[toxic][:200]), count(place), 0.2)) == toxic).mean() > 0.98


def made_up(spark):
    """Invented documents: every third one holds a word that stands for an insult."""
    texts = [f"plain words number {i} and so on" + (" grumpfish" if i % 3 == 0 else "") for i in range(300)]
    rows = [(i, t, 0.5) for i, t in enumerate(texts)] + [(1000, None, 0.5), (1001, "", 0.5), (1002, "w " * 50_000, 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double")


def test_toxic_documents_go_and_columns_stay(spark):
    documents = made_up(spark)
    labels = spark.createDataFrame([(i, int(i % 3 == 0), i) for i in range(0, 300, 2)] + [(1000, None, 1), (0, 1, 2)],
                                   "doc_id long, toxic int, text int")
    kept = drop_toxic(documents, labels)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 3} | {1000, 1001, 1002}


def test_margins_add_up_the_features_of_each_text():
    weights = {"grum": 0.5, "grumpf": 0.25, "grumpfish.": 1.0, "grum*2": 2.0, "grum*5": 4.0, "plai*3": 8.0, "so.": -0.125}
    for text in ["", "so", "grumpfish", "Grumpy grumble so on", "grumpfish " * 6, "plain plaid plainly and so", "plain plain"]:
        want = sum(w for f, w in weights.items() if f in word_features(text))
        assert ToxicityModel(weights).margin(text) == round(want, 2)
    assert ToxicityModel(weights).margin(None) == 0


def test_repeated_ids_go_together(spark):
    documents = made_up(spark)
    twice = documents.union(spark.createDataFrame([(1, "so many words, grumpfish", 0.5), (2, "plain words", 0.5)], documents.schema))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 300, 2)] * 2, "doc_id long, toxic int")
    kept = [r.doc_id for r in drop_toxic(twice, labels).collect()]
    assert sorted(kept) == sorted([i for i in range(2, 300) if i % 3] + [2, 1000, 1001, 1002])


def test_without_toxic_labels_or_documents(spark):
    documents, none = made_up(spark), spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(documents, none).count() == documents.count()
    assert drop_toxic(documents.limit(0), none).collect() == []
    assert 0 < TOXIC_SCORE < 1
