"""Licence matches against a plain Python comparison with every template."""

import re

from tallyspark.llm.license_scan import scan_licenses, telling_words
from tallyspark.llm.license_texts import LICENSE_TEXTS


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def best(passage):
    own, found = pairs(passage), []
    for name, text in LICENSE_TEXTS:
        wanted = pairs(text)
        dice = 2 * len(own & wanted) / (len(own) + len(wanted)) if own else 0
        if dice >= 0.8:
            found.append((-dice, name))
    return min(found, default=None)


def best_runs(text):
    """(first word, licence) -> share, from every run of a template's size that starts with one of its pairs."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    own, starts = list(zip(words, words[1:])), {}
    for name, template in LICENSE_TEXTS:
        wanted, length = pairs(template), len(re.findall(r"[^\W_]+", template)) - 1
        for k, pair in enumerate(own):
            share = len(wanted & set(own[k:k + length])) / len(wanted)
            if pair in wanted and share >= 0.8:
                starts.setdefault(k, []).append((-share, -length, name))
    passages, last = {}, {}
    for k in sorted(starts):
        order, shorter, name = min(starts[k])
        first, end = last.get(name, (None, -1))
        if k > end:
            first = k
        passages.setdefault((first, name), []).append((order, k))
        last[name] = first, max(end, k - shorter)
    return {(min(found)[1], name): round(min(found)[0], 9) for (_, name), found in passages.items()}


def comment_block(text):
    words = text.split()
    return "\n".join("# " + " ".join(words[k:k + 9]) for k in range(0, len(words), 9))


def test_wording_is_found_inside_lines_and_comment_blocks(spark):
    full = {name: text for name, text in LICENSE_TEXTS[-7:]}
    texts = ["We wrote this in spring. Released under the MIT License. Send us your remarks and questions.",
             "# Copyright (c) 2020 A. Nyone\n#\n" + comment_block(full["MIT"]) + "\nimport os\nprint(os.name)",
             "x = 1\n# tool, a made-up program\n" + comment_block(full["GPL-3.0"]) + "\ny = 2",
             "Released under the MIT License. And again: released under the MIT License. Docs: licensed under CC BY 4.0.",
             "The license of the software is not the point of this text, and the use of it is free."]
    got = {}
    for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        if r.unit == "words":
            got[r.doc_id, r.place, r.license] = round(-r.dice, 9)
    assert got == {(i, *key): share for i, text in enumerate(texts) for key, share in best_runs(text).items()}
    assert sorted((i, name) for i, _, name in got) == [(0, "MIT"), (1, "MIT"), (2, "GPL-3.0"), (3, "CC-BY-4.0"),
                                                       (3, "MIT"), (3, "MIT")]


def test_licences_that_differ_in_a_word_keep_their_names(spark):
    """Every wording is named rightly on a line of its own, inside other text, and with a changed name in it."""
    given = [(name, text) for name, text in LICENSE_TEXTS if name not in ("BSD", "ISC", "Unlicense")]
    rows = [(3 * i + k, form) for i, (_, text) in enumerate(given) for k, form in enumerate(
        [text, f"Some remarks come first. {text} Others follow at the end.", text.replace("This program", "Tallybird")])]
    got = {i: set() for i, _ in rows}
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got[r.doc_id].add(r.license)
    wrong = {text: got[i] for i, text in rows if got[i] - {"BSD"} != {given[i // 3][0]}}
    assert wrong == {}


def test_matches_equal_a_comparison_with_every_template(spark):
    mit = LICENSE_TEXTS[2][1]
    texts = [None, "", "MIT", "released under the mit licence", "Some words.\nReleased under the MIT License.\nMore.",
             "licensed under CC-BY-NC 4.0", "Licensed under the Apache License, Version 2.0, too", mit,
             mit[:300] + "\n" + mit[300:], "Intro words here.\n\n" + mit[:200] + "\n" + mit[200:] + "\n \nEnd of it.",
             mit.replace("Software", "Library"), "no licence here at all " * 40]
    got = {}
    for r in scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                                 "doc_id long, text string, license string")).collect():
        got[r.doc_id, r.unit, r.place] = (round(-r.dice, 9), r.license)
    want = {}
    for i, text in enumerate(texts):
        paragraphs = re.split(r"\n[\x20\x09-\x0D]*\n", text or "")
        units = [("line", k, x) for k, x in enumerate((text or "").split("\n"))]
        units += [("paragraph", k, x) for k, x in enumerate(paragraphs) if "\n" in x]
        units += [("text", 0, text)] if len(paragraphs) > 1 else []
        for unit, k, passage in units:
            if found := best(passage):
                want[i, unit, k] = (round(found[0], 9), found[1])
        for (k, name), share in best_runs(text).items():
            want[i, "words", k] = (share, name)
    assert got == want
    assert (9, "paragraph", 1) in got and (4, "line", 1) in got


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_no_template_can_be_matched_without_a_telling_word():
    telling = telling_words(LICENSE_TEXTS, 80)
    for _, text in LICENSE_TEXTS:
        wanted = pairs(text)
        free = {p for p in wanted if telling.isdisjoint(p)}
        assert 2 * len(free) / (len(free) + len(wanted)) < 0.8
