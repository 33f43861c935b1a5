"""Repeated passages: what goes still stands whole elsewhere, and planted passages go. All texts are made up."""

import os
import random

from pyspark.sql import functions as F

from tallyspark.llm.line_dedup import remove_repeated_lines, repeated_chunks

SPACE = " \t\n\x0b\x0c\r"


def removed(before, after):
    """The runs of lines that are gone, as texts; ``after`` must be what is left of ``before``, in order."""
    runs, left, last = [], (after.split("\n") if after else []), -2
    for k, line in enumerate(before.split("\n")):
        if left and left[0] == line:
            left.pop(0)
        else:
            runs = [*runs[:-1], runs[-1] + [line]] if last == k - 1 else [*runs, [line]]
            last = k
    assert not left
    return ["\n".join(run) for run in runs]


def deduplicate(spark, texts, **options):
    documents = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)],
                                      "doc_id long, text string, n_removed int, place string").repartition(5)
    result = remove_repeated_lines(documents, **options)
    assert sorted(result.columns) == sorted(documents.columns)
    rows = {r.doc_id: r for r in result.collect()}
    assert len(rows) == len(texts)
    return [rows[i].text for i in range(len(texts))], [rows[i].n_removed for i in range(len(texts))]


def made_up_documents():
    rng = random.Random(9)
    line = lambda: " ".join(rng.choice(["a", "bé", "漢", "d"]) + str(rng.randrange(9999)) for _ in range(5))
    shared = ["\n".join(line() for _ in range(n)) for n in (2, 2, 3, 3, 5, 12)] + [line() + "\n \n" + line()]
    texts = []
    for _ in range(60):
        parts = [line() for _ in range(rng.randint(1, 9))]
        parts.insert(rng.randint(0, len(parts)), rng.choice(shared))
        texts.append("\n".join(parts))
    return texts, shared


def test_planted_passages_go_but_for_their_first_copy(spark):
    texts, shared = made_up_documents()
    texts += [texts[3], texts[3], shared[0] + "\n" + shared[1] + "\n" + shared[0]]
    got, _ = deduplicate(spark, texts, least_chars=20)
    for passage in shared:
        assert sum(text.count(passage) for text in texts) > 1
        assert sum(text.count(passage) for text in got) == 1
    assert got[3] and not got[60].strip(SPACE) and not got[61].strip(SPACE)


def test_all_that_goes_stands_whole_elsewhere(spark):
    rng = random.Random(1)
    # Few different lines, so that repeated runs overlap in every way.
    texts = ["\n".join(rng.choice("abcdefgh") * 9 for _ in range(rng.randint(0, 12))) for _ in range(150)]
    got, counts = deduplicate(spark, texts, least_chars=1)
    assert sum(counts) > 100
    for before, after, count in zip(texts, got, counts):
        assert before.count("\n") - (after.count("\n") if after else -1) == count or not count
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("body", F.xxhash64("text"))
    chunks = repeated_chunks(rows, 1).collect()
    assert len(chunks) > 50 and sum(r.high - r.low + 1 for r in chunks) == sum(counts)
    for r in chunks:
        passage = "\n".join(texts[r.doc_id].split("\n")[r.low:r.high + 1])
        assert any(f"\n{passage}\n" in f"\n{text}\n" for text in got)


def test_neighbours_of_a_passage_do_not_tear_it(spark):
    a, b = "shared A, a line of some length for the test", "shared B, another line of some length"
    got, _ = deduplicate(spark, [a, f"first line\n{a}\n{b}", f"{a}\n{b}\nend"])
    assert got == [a, f"first line\n{a}\n{b}", "end"]


def test_closing_lines_of_code_stay(spark):
    code = ["def f(x) {\n  if (x) {\n    g(x);\n  }\n}", "def h(y) {\n  while (y) {\n    k(y);\n  }\n}"]
    assert deduplicate(spark, code)[0] == code


def test_odd_texts(spark):
    long = "\n".join(f"line {i} of a very long text" for i in range(30_000))
    texts = [None, "", "\n", "\n\n\n\n", "one line " * 9, "one line " * 9, "\n\n\n\n", "a\n\nb", "a\nb", long, long + "\nend", "x" * 300_000]
    got, counts = deduplicate(spark, texts)
    assert got[:10] == texts[:10] and got[10:] == ["end", "x" * 300_000] and counts == [0] * 10 + [30_000, 0]
    twice = spark.createDataFrame([(1, long[:900]), (1, long[:900]), (1, "b"), (2, long[:900])], "doc_id long, text string")
    assert sorted(r.text for r in remove_repeated_lines(twice).collect()) == sorted(["b", "", long[:900], long[:900]])
    assert remove_repeated_lines(twice.limit(0)).collect() == []


def test_most_repeated_passages_of_real_length_go(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = {r.doc_id: r.text or "" for r in documents.collect()}
    got = {r.doc_id: r.text or "" for r in remove_repeated_lines(documents).collect()}

    def passages(texts):
        """How often each run of two lines with over 50 words stands in the texts."""
        found = {}
        for text in texts:
            lines = text.split("\n")
            for pair in zip(lines, lines[1:]):
                if all(p.strip(SPACE) for p in pair) and len(" ".join(pair).split()) > 50:
                    found[pair] = found.get(pair, 0) + 1
        return sum(n - 1 for n in found.values())

    assert passages(got.values()) <= 0.1 * passages(rows.values())
    for i, text in rows.items():
        for run in removed(text, got[i]):
            first, last = run.strip("\n").split("\n")[0], run.strip("\n").split("\n")[-1]
            assert any(first in other for other in got.values()) and any(last in other for other in got.values())
