"""SimHash classes against plain Python over all pairs."""

import os
import random
import re

import xxhash

from tallyspark.llm.simhash import fingerprint_links, one_per_simhash_class, simhash_classes, simhash_document_classes


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def lowest_reachable(prints):
    """{id: smallest id reachable} for (id, fingerprint) rows, by comparing all fingerprints."""
    lowest = {}
    for i, p in prints:
        lowest[p] = min(i, lowest.get(p, i))
    left, out = set(lowest), {}
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {q for q in left if any((p ^ q).bit_count() <= 3 for p in new)}
            left -= new
        out |= dict.fromkeys(group, min(lowest[p] for p in group))
    return {i: out[p] for i, p in prints}


def check(rows, documents):
    prints = [(i, plain_print(t)) for i, t in documents]
    want = lowest_reachable(prints)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(i, f"{p:016x}", want[i]) for i, p in prints}
    assert len(rows) == len(documents)


def test_both_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
        check(simhash_document_classes(spark, root).collect(), documents)


def test_odd_rows(spark):
    rng = random.Random(4)
    base = [f"word{rng.randrange(900)}" for _ in range(400)]
    near = [" ".join(base[:k] + ["new"] + base[k:]) for k in range(0, 400, 40)]
    texts = [None, "", " \t\n", "A", "a", "a b", "A  B", "a b c", "é 漢字 😀 é", "x\x0by\x0cz", "\x1fa b\x85c", "long text " * 60_000,
             *near, *near]
    documents = list(enumerate(texts, start=5))
    rows = spark.createDataFrame([(*d, 1, "z") for d in documents], "doc_id long, text string, print int, node string")
    check(simhash_classes(rows.repartition(5)).collect(), documents)
    kept = one_per_simhash_class(rows)
    want = lowest_reachable([(i, plain_print(t)) for i, t in documents])
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    twice = spark.createDataFrame([(3, "a b"), (3, "a b"), (4, "a b")], "doc_id long, text string")
    assert [r.component_id for r in simhash_classes(twice).collect()] == [3, 3, 3]
    assert simhash_classes(rows.limit(0)).collect() == []


def test_short_and_long_lists_link_alike(spark):
    rng = random.Random(8)
    values = set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 5))})
            values.add(value)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(s,) for s in signed.values()], "print long")
    want = lowest_reachable([(signed[v], v) for v in values])
    for longest in (1000, 3, 1):
        links = [(r.one, r.other) for r in fingerprint_links(prints, longest).collect()]
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)
        lowest = {s: s for s in signed.values()}
        for _ in values:
            changed = False
            for a, b in links:
                if lowest[a] != lowest[b]:
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                    changed = True
            if not changed:
                break
        assert lowest == want
