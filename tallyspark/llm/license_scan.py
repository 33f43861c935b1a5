"""Find licence wording in texts: Dice similarity of word pairs between passages and licence templates."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .license_texts import LICENSE_TEXTS
from .quality_rules import let

PERCENT = 80

#: Words too frequent in English or German to tell licence wording from other text.
COMMON_WORDS = frozenset("a all an and any are as at be by for from in is it may mit not of on or that the this to "
                         "under use whom with you".split())


def passages(text: Column) -> Column:
    """Each line, each paragraph of several lines, and the whole text if it has several paragraphs, with its place."""
    def numbered(parts: Column, unit: str) -> Column:
        return F.transform(parts, lambda part, i: F.struct(F.lit(unit).alias("unit"), i.alias("place"),
                                                           part.alias("passage")))

    paragraphs = F.split(text, r"\n[\x20\x09-\x0D]*\n")
    several = F.filter(numbered(paragraphs, "paragraph"), lambda x: F.contains(x["passage"], F.lit("\n")))
    whole = F.when(F.size(paragraphs) > 1, numbered(F.array(text), "text"))
    return F.concat(numbered(F.split(text, "\n"), "line"), several,
                    F.coalesce(whole, F.slice(numbered(F.array(text), "text"), 1, 0)))


def pair_hashes(text: Column) -> Column:
    """A hash for each two neighbouring words, in order; letter case and punctuation don't count."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return let(words, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))),
                                            lambda word, i: F.xxhash64(word, F.get(w, i + 1))))


def word_pairs(rows: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """The distinct pairs of neighbouring words (``pairs``) and their number; letter case and punctuation don't count.

    The number is never null and rows without pairs stay: a filter on it would find the pairs of each row again.
    """
    pairs = F.array_distinct(pair_hashes(F.col(text)))
    return rows.select(*keep, pairs.alias("pairs")).withColumn("n_pairs", F.coalesce(F.size("pairs"), F.lit(0)))


def telling_words(texts: Sequence[tuple[str, str]], percent: int) -> set[str]:
    """Words of which every passage that reaches the similarity holds at least one.

    Such a passage shares at least ``percent / (200 - percent)`` of a template's pairs. So words are chosen until
    fewer pairs than that are free of them. Frequent words are chosen only where the others don't suffice.
    """
    chosen: set[str] = set()
    words = [re.findall(r"[^\W_]+", text.lower()) for _, text in texts]
    for pairs in sorted((set(zip(w, w[1:])) for w in words if len(w) > 1), key=len):
        least = math.ceil(len(pairs) * percent / (200 - percent))
        while len(free := [pair for pair in pairs if chosen.isdisjoint(pair)]) >= least:
            count = Counter(word for pair in free for word in set(pair))
            chosen.add(max(count, key=lambda word: (word not in COMMON_WORDS, count[word], len(word), word)))
    return chosen


def templates(spark: SparkSession, texts: Sequence[tuple[str, str]], percent: int) -> DataFrame:
    """A row for each template and each passage size that could reach the similarity.

    With ``a`` and ``b`` pairs, the Dice coefficient is at most ``2 * min(a, b) / (a + b)``, which bounds ``b`` on
    both sides. The rows are as many as the given texts have words, times a constant.
    """
    given = spark.createDataFrame(list(texts), "license string, text string")
    sized = (word_pairs(given, "text", ["license"]).filter("n_pairs > 0")
             .withColumnsRenamed({"pairs": "wanted", "n_pairs": "n_wanted"}))
    low = F.ceil(F.col("n_wanted") * percent / (200 - percent))
    high = F.floor(F.col("n_wanted") * (200 - percent) / percent)
    return sized.withColumn("n_pairs", F.explode(F.sequence(low.cast("int"), high.cast("int"))))


def wording_inside(documents: DataFrame, texts: Sequence[tuple[str, str]], percent: int) -> DataFrame:
    """(doc_id, unit, place, license, dice) for licence wording anywhere in a text, whatever stands around it.

    Every run of as many words as a template has is a candidate if it starts with two words of it. ``dice`` is the
    share of the template's word pairs in the run, which is the Dice coefficient of two equally large sets. Runs
    with the same start give the best template, the longest of equals. Overlapping runs of one licence are one passage, and ``place``
    is the number of the first word of its best run.
    """
    given = documents.sparkSession.createDataFrame([(i, *x) for i, x in enumerate(texts)],
                                                   "template int, license string, text string")
    known = (given.select("template", "license", pair_hashes(F.col("text")).alias("pairs"))
             .select("template", "license", F.size("pairs").alias("length"),
                     F.size(F.array_distinct("pairs")).alias("n_wanted"),
                     F.explode(F.array_distinct("pairs")).alias("pair")))
    hits = (documents.select("doc_id", F.posexplode(pair_hashes(F.col("text"))).alias("place", "pair"))
            .join(F.broadcast(known), "pair").groupBy("doc_id", "template", "license", "length", "n_wanted")
            .agg(F.sort_array(F.collect_list(F.struct("place", "pair"))).alias("hits")))
    least = F.ceil(F.col("n_wanted") * percent / 100).cast("int")

    def run(hit: Column, i: Column) -> Column:
        end = hit["place"] + F.col("length")
        inside = F.filter(F.slice("hits", i + 1, F.col("length")), lambda other: other["place"] < end)
        shared = F.when(F.get("hits", i + least - 1)["place"] < end,
                        F.size(F.array_distinct(F.transform(inside, lambda other: other["pair"]))))
        return F.struct(hit["place"].alias("place"), F.coalesce(shared, F.lit(0)).alias("shared"))

    runs = (hits.filter(F.size("hits") >= least)
            .select("doc_id", "license", "length", "n_wanted", F.explode(F.transform("hits", run)).alias("run"))
            .filter(100 * F.col("run.shared") >= percent * F.col("n_wanted"))
            .groupBy("doc_id", F.col("run.place").alias("place"))
            .agg(F.min(F.struct((-F.col("run.shared") / F.col("n_wanted")).alias("order"), (-F.col("length")).alias("shorter"),
                                "license")).alias("best"))
            .select("doc_id", "place", "best.order", "best.license", (-F.col("best.shorter")).alias("length")))
    before = Window.partitionBy("doc_id", "license").orderBy("place")
    covered = F.max(F.col("place") + F.col("length")).over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = runs.withColumn("new", F.coalesce(F.col("place") > covered, F.lit(True)).cast("int"))
    return (apart.withColumn("passage", F.sum("new").over(before)).groupBy("doc_id", "license", "passage")
            .agg(F.min(F.struct("order", "place")).alias("best"))
            .select("doc_id", F.lit("words").alias("unit"), "best.place", "license", (-F.col("best.order")).alias("dice")))


def scan_licenses(documents: DataFrame, texts: Sequence[tuple[str, str]] = LICENSE_TEXTS,
                  percent: int = PERCENT) -> DataFrame:
    """(doc_id, unit, place, license, dice) for each passage that words a licence; the best template per passage.

    ``unit`` is line, paragraph or text and ``place`` its number in the document from 0, or ``unit`` is words and
    ``place`` the first word's number, for wording found anywhere in the text. Equally good templates give the first licence by name. Takes ``doc_id`` and ``text``; other columns are ignored. Nulls, empty texts and
    passages of one word match nothing; an empty table gives no rows. Whole units meet only templates of a fitting
    size, by an equi-join on the number of pairs. Documents and passages without any telling word are left out
    before their pairs are made, which loses no match.
    """
    telling = r"(?<![\p{L}\p{N}])(?:" + "|".join(sorted(telling_words(texts, percent))) + r")(?![\p{L}\p{N}])"
    known = F.broadcast(templates(documents.sparkSession, texts, percent))
    told = documents.filter(F.lower("text").rlike(telling))
    parts = (told.select("doc_id", F.explode(passages(F.col("text"))).alias("p"))
             .select("doc_id", "p.unit", "p.place", "p.passage").filter(F.lower("passage").rlike(telling)))
    own = ["doc_id", "unit", "place"]
    both = F.size(F.array_intersect("pairs", "wanted"))
    scored = (word_pairs(parts, "passage", own).join(known, "n_pairs")
              .withColumn("dice", 2 * both / (F.col("n_pairs") + F.col("n_wanted")))
              .filter(100 * F.col("dice") >= percent))
    units = (scored.groupBy(*own).agg(F.min(F.struct((-F.col("dice")).alias("order"), "license")).alias("best"))
             .select(*own, "best.license", (-F.col("best.order")).alias("dice")))
    return units.unionByName(wording_inside(told, texts, percent))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of every document that words a licence."""
    return scan_licenses(read_table(spark, root, "documents"))
