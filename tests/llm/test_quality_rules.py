"""Document measures against plain Python, and the effect of a bad host."""

import random
import re
from collections import Counter

from tallyspark.llm.quality_rules import document_measures, judge_documents

SPACE = " \t\n\x0b\x0c\r"


def measures(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_measures_match_plain_python(spark):
    rng = random.Random(2)
    # Invented texts: short vocabularies repeat windows and lines; odd characters, nulls and empty texts.
    texts = [None, "", " ", "\n\n", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x\n x\nx\nx", "#*$%&|<>é漢😀   b"]
    for size in (5, 40, 60, 300, 3000):
        for n_words in (2, 4, 30):
            texts.append("".join(rng.choice(["ab", "c#", "é", "漢", "d<"][:n_words] + [str(rng.randrange(n_words))])
                                 + rng.choice([" ", "\n", "\t ", "\r\n"]) for _ in range(size)))
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                                      "doc_id long, text string, source string")
    got = {r.doc_id: tuple(r)[1:] for r in document_measures(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_bad_host_loses_its_good_documents(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), "buy now " * 40
    rows = [(i, good if i % 10 else bad, "usual") for i in range(200)]
    rows += [(1000 + i, bad if i % 10 else good, "spam") for i in range(200)]
    rows += [(2000, good, "new"), (2001, bad, None), (2002, good, None)]
    documents = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, source string, rate double")
    kept = {r.doc_id for r in judge_documents(documents).filter("kept").collect()}
    assert {i for i, t, host in rows if t == good and host == "usual"} <= kept
    assert not {i for i in kept if 1000 <= i < 2000}
    assert 2000 in kept and 2001 not in kept


def test_host_of_junk_loses_its_good_documents(spark):
    good = " ".join(f"word{i}" for i in range(80))
    # Invented junk of 80 different words each: symbols, tiny words, endless words, and lines that repeat.
    junk = [" ".join(f"w{i}#|$" for i in range(80)), " ".join(chr(97 + i // 9) + str(i % 9) for i in range(80)),
            " ".join(f"{i:012}" for i in range(80)), good + "\nsame line" * 9]
    rows = [(i, good, "usual") for i in range(200)]
    rows += [(1000 + i, junk[i % 4] if i % 10 else good, "junk") for i in range(200)]
    rows += [(2000 + i, text, "usual") for i, text in enumerate(junk)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert not any(r.base_failed for r in judged)
    # On a good host, a document that passes the base rules stays, junk or not.
    assert {r.doc_id for r in judged if r.kept} == {*range(200), *range(2000, 2004)}


def test_host_rates_and_verdicts_match_plain_python(spark):
    rng = random.Random(6)
    # Made-up hosts with different shares of junk; one writes Japanese, in phrases of 14 characters between spaces.
    phrase = lambda: "".join(chr(0x3042 + rng.randrange(80)) for _ in range(14))
    rows = [(i, " ".join(phrase() for _ in range(60)), "japanese") for i in range(50)]
    for host in range(12):
        for _ in range(rng.choice([2, 9, 40])):
            word = "w{}#|" if rng.random() < host / 11 else "word{}"
            rows.append((len(rows), " ".join(word.format(i) for i in range(rng.choice([30, 60, 90, 90]))), f"host{host}"))
    failed = {i: len(t.split()) < 50 or "#" in t for i, t, _ in rows}
    hosts = {h: [failed[i] for i, _, other in rows if other == h] for h in {h for *_, h in rows}}
    own = [sum(f) / len(f) for f in hosts.values()]
    mean = sum(own) / len(own)
    spread = sum((x - mean)**2 for x in own) / len(own) - mean * (1 - mean) * sum(1 / len(f) for f in hosts.values()) / len(own)
    strength = max(mean * (1 - mean) / max(spread, 1e-4) - 1, 1)
    rates = {h: (sum(f) + mean * strength) / (len(f) + strength) for h, f in hosts.items()}
    for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        assert abs(r.host_rate - rates[r.host]) < 1e-9 and r.failed == failed[r.doc_id]
        assert r.kept == (len(rows[r.doc_id][1].split()) >= 50 and rates[r.host] <= 0.5)
    assert rates["japanese"] < 0.1 and max(rates.values()) > 0.5


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
