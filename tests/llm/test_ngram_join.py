"""Near-duplicate classes against all pairs compared in plain Python."""

import random
import re
import uuid

import numpy as np
import pytest

from tallyspark.llm import storage
from tallyspark.llm.ngram_join import keep_one_per_class, ngram_classes
from tallyspark.llm.prefix_tree import build_tree, search_tree

SPACE = " \t\n\x0b\x0c\r"


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(f"[^{SPACE}]+", lowered)
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}

    def find(x):
        while low[x] != x:
            x = low[x]
        return x

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                low[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_texts(seed):
    """Invented texts: chains of edited copies, shared passages, repeats, short and empty texts, odd characters."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", " \n\t", "One two", "one  TWO", "one two three four five", "One Two Three Four Five",
             "Élan élan", "élan élan", "a b c d e " * 50, "a b c d e " * 60, "  x"]
    for _ in range(25):
        words = [word() for _ in range(rng.randint(1, 120))]
        if rng.random() < 0.5:
            words.append(passage)
        for _ in range(rng.randint(1, 8)):
            texts.append(rng.choice([" ", "\n", "\t "]).join(words))
            words = list(words)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = word()
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_classes_match_all_pairs(spark, seed):
    rows = made_up_texts(seed)
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_classes(documents).collect()}
    assert got == brute_force(rows)


def test_one_document_of_each_class_stays(spark):
    rows = [(i, t, i) for i, t in made_up_texts(4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, size long")
    kept = keep_one_per_class(documents)
    assert kept.columns == documents.columns
    expected = {i for i, (_, low) in brute_force([r[:2] for r in rows]).items() if i == low}
    assert {r.doc_id for r in kept.collect()} == expected


def test_empty_table(spark):
    assert ngram_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_search_matches_set_comparison():
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 200, 60).astype(np.uint64))
    sets = [np.unique(np.r_[base[rng.random(len(base)) < 0.95], rng.integers(0, 200, rng.integers(0, 8))]
                      .astype(np.uint64)) for _ in range(60)]
    tree = build_tree(sets)
    for probe in sets:
        expected = {(i, len(np.intersect1d(s, probe))) for i, s in enumerate(sets)
                    if 100 * len(np.intersect1d(s, probe)) >= 80 * len(np.union1d(s, probe))}
        assert set(search_tree(tree, probe, 80)) == expected


def test_only_the_result_is_left_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_dir", lambda spark, name: f"{tmp_path}/{name}/{uuid.uuid4().hex}")
    classes = ngram_classes(spark.createDataFrame(made_up_texts(5), "doc_id long, text string"))
    assert {p.parent.parent.name for p in tmp_path.glob("*/*/*.parquet")} == {"ngram-classes"}
    assert classes.count() == len(made_up_texts(5))
