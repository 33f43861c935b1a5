"""Near-duplicate classes of texts: an exact Jaccard join of shingle sets by prefix tree.

Every text becomes its set of five-word shingles in one global order, rarest first. Two sets can only reach the
similarity if they share a member among the first few of that order, so only those meet in a shuffle. The sets
that meet are compared in prefix trees, where sets with a common beginning share their partial overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import read_table
from .prefix_tree import build_tree, search_tree
from .shingles import parts, shingle_sets
from .storage import likely_with_ids, passing_tables, stored, without_ids

SLOTS = 1 << 16
PERCENT = 80
SKETCH_BITS = 1024
Store = Callable[[DataFrame, str], DataFrame]


def shingle_order(texts: DataFrame) -> np.ndarray:
    """A frequency class for each of ``SLOTS`` hash slots, from the shingles of every text.

    Slots near the usual load are class 0; a frequent shingle lifts its slot to a higher class. Any classes give
    right results, since they only fix the order; good ones put frequent shingles last. The driver gets one
    number per slot, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(SLOTS, dtype=np.int64)
        for batch in parts(batches):
            members = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0))])
            loads += np.bincount((members % SLOTS).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(loads)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(loads[used])], ["slot", "load"])

    rows = (texts.select("text").mapInArrow(count, "slot long, load long")
            .groupBy("slot").agg(F.sum("load").alias("load")).toPandas())
    loads = np.zeros(SLOTS)
    loads[rows["slot"].to_numpy(dtype=np.int64)] = rows["load"].to_numpy(dtype=np.float64)
    usual = np.median(loads)
    excess = (loads - usual) / (4 * max(np.sqrt(usual), 1))
    return np.where(excess < 1, 0, np.floor(np.log2(np.maximum(excess, 1))) + 1).astype(np.uint64)


def _ordered(members: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The set as keys in the global order: frequency class in the top byte, then the hash."""
    keys = (classes[(members % SLOTS).astype(np.int64)] << np.uint64(56)) | (members >> np.uint64(8))
    keys.sort()
    return keys


def prefix_size(size: int, percent: int) -> int:
    """How many first members two sets must compare: a partner shares at least ``percent`` of the set."""
    return size - -(-percent * size // 100) + 1 if size else 0


def shingle_prefixes(texts: DataFrame, classes: np.ndarray, percent: int) -> DataFrame:
    """(doc_id, size, print_a, print_b, prefix, sketch) per text: set size, a 128-bit fingerprint, first members, and
    ``SKETCH_BITS`` bits, of which each member sets one."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sizes, a, b, prefixes, sketches = [], [], [], [], []
            for members in shingle_sets(batch.column(1)):
                sizes.append(len(members))
                a.append(int(members.sum().astype(np.int64)))
                b.append(int((members * (members >> np.uint64(32) | np.uint64(1))).sum().astype(np.int64)))
                prefixes.append(_ordered(members, classes)[:prefix_size(len(members), percent)].view(np.int64))
                bits = np.zeros(SKETCH_BITS, dtype=bool)
                bits[(members % SKETCH_BITS).astype(np.int64)] = True
                sketches.append(np.packbits(bits).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "size", "print_a", "print_b", "prefix", "sketch"])

    return texts.select("doc_id", "text").mapInArrow(
        convert, "doc_id long, size long, print_a long, print_b long, prefix array<long>, sketch array<long>")


def _ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("src", "dst")).alias("doc_id"))


def _possible_links(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) that may reach the similarity by their sketches, a small part of the size of whole sets.

    A bit that only one sketch has stands for a member that only its set has, so no link is lost.
    """
    def only(one: str, other: str) -> Column:
        bits = F.zip_with(f"sketch_{one}", f"sketch_{other}", lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.aggregate(bits, F.lit(0), lambda total, n: total + n)

    known = likely_with_ids(nodes.select(F.col("node").alias("doc_id"), "size", "sketch"), _ids(pairs))
    for end in ("src", "dst"):
        pairs = pairs.join(known.toDF(end, f"size_{end}", f"sketch_{end}"), end)
    common = F.least(F.col("size_src") - only("src", "dst"), F.col("size_dst") - only("dst", "src"))
    return (pairs.filter((100 + percent) * common >= percent * (F.col("size_src") + F.col("size_dst")))
            .select("src", "dst"))


def _jaccard_links(pairs: DataFrame, texts: DataFrame, classes: np.ndarray, percent: int, store: Store) -> DataFrame:
    """The pairs (src, dst) whose whole sets reach the similarity, searched in one prefix tree per ``src``.

    Sets are made only for texts that are likely in a pair, inside the scan, so no text is shuffled. They go as soon as
    the links are stored.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            keys = [_ordered(members, classes).tobytes() for members in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary())], ["doc_id", "keys"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            src = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.r_[True, src[1:] != src[:-1]]) if len(src) else []
            found: tuple[list, list] = ([], [])
            for begin, end in zip(starts, [*starts[1:], len(src)]):
                members = [np.frombuffer(k.as_buffer(), np.uint64) for k in batch.column(3)[begin:end]]
                probe = np.frombuffer(batch.column(2)[begin].as_buffer(), np.uint64)
                for index, _ in search_tree(build_tree(members), probe, percent):
                    found[0].append(src[begin])
                    found[1].append(batch.column(1)[begin + index].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["src", "dst"])

    with passing_tables(texts.sparkSession) as briefly:
        known = briefly(likely_with_ids(texts.select("doc_id", "text"), _ids(pairs))
                        .mapInArrow(sets, "doc_id long, keys binary"), "ngram-sets")
        members = known.select(F.col("doc_id").alias("dst"), F.col("keys").alias("member"))
        probes = known.select(F.col("doc_id").alias("src"), F.col("keys").alias("probe"))
        return store(pairs.join(members, "dst").join(probes, "src").select("src", "dst", "probe", "member")
                     .mapInArrow(search, "src long, dst long"), "ngram-links")


def _meetings(reps: DataFrame) -> DataFrame:
    """(key, node, place, low) for each prefix member that several sets share; ``low`` is the smallest node with it."""
    places = reps.select("node", F.posexplode("prefix").alias("place", "key"))
    shared = (places.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .filter(F.col("low") < F.col("high")).select("key", "low"))
    return places.join(shared, "key").select("key", "node", "place", "low")


def _first_pairs(meetings: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each set, the one smallest partner it meets most often: links most copies without pairing them all."""
    counted = meetings.filter(F.col("node") > F.col("low")).groupBy("node", "low").agg(F.count(F.lit(1)).alias("met"))
    return (counted.join(nodes.select("node", "size"), "node").filter(F.col("met") * 20 >= F.col("size")).groupBy("node")
            .agg(F.max_by("low", F.struct("met", -F.col("low"))).alias("src"))
            .select("src", F.col("node").alias("dst")))


def _remaining_pairs(meetings: DataFrame, labels: DataFrame, percent: int, store: Store) -> DataFrame:
    """Every pair of sets in different classes that may still reach the similarity.

    ``labels`` has each node's class (``label``), ``size`` and last prefix member (``last``).
    Keys whose sets are all in one class are done. For the rest, classes meet first and then their sets, so sets
    of one class are never compared. A pair stays if the sizes fit, if each shared member's places leave enough
    members before and after it, and if the shared members suffice together with what one set has behind its
    prefix: of two sets, the one whose prefix ends first can share nothing else.
    """
    met = meetings.drop("low").join(labels, "node")
    open_keys = (met.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b"))
                 .filter(F.col("a") < F.col("b")).select("key"))
    met = store(met.join(open_keys, "key"), "ngram-open")
    sides = met.select("key", "label").distinct()
    left, right = (met.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "last", "place", "label")))
                   for side in "ab")
    classes = (sides.withColumnRenamed("label", "label_a").join(sides.withColumnRenamed("label", "label_b"), "key")
               .filter(F.col("label_a") < F.col("label_b")))
    needed = percent * (F.col("size_a") + F.col("size_b"))
    possible = F.least("place_a", "place_b") + F.least(F.col("size_a") - F.col("place_a"),
                                                       F.col("size_b") - F.col("place_b"))
    first = (F.when(F.col("last_a") < F.col("last_b"), F.col("size_a"))
             .when(F.col("last_a") > F.col("last_b"), F.col("size_b")).otherwise(F.least("size_a", "size_b")))
    behind = F.least("size_a", "size_b", F.ceil(first * percent / 100) - 1)
    pairs = (classes.join(left, ["key", "label_a"]).join(right, ["key", "label_b"])
             .filter(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
             .filter((100 + percent) * possible >= needed)
             .select("node_a", "node_b", (needed - (100 + percent) * behind).alias("missing"))
             .groupBy("node_a", "node_b").agg(F.count(F.lit(1)).alias("met"), F.min("missing").alias("missing")))
    return (pairs.filter((100 + percent) * F.col("met") >= F.col("missing"))
            .select(F.least("node_a", "node_b").alias("src"), F.greatest("node_a", "node_b").alias("dst")))


def ngram_classes(texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Classes of texts connected by links of Jaccard similarity ``percent`` / 100 or more.

    Takes ``doc_id`` (long, unique) and ``text``; other columns are ignored. Returns one row per text: ``doc_id``,
    ``n_shingles`` (size of its set) and ``component_id`` (smallest doc_id reachable by links, itself included).
    Nulls, empty texts and texts without words have size 0 and are linked with nothing. No link is lost: equal sets
    are merged first, then most near copies join through one partner each, and only then all pairs that are
    still in different classes and pass the exact bounds are searched. An empty table gives an empty result.
    """
    with passing_tables(texts.sparkSession) as store:
        return stored(_classes(texts, percent, store), "ngram-classes")


def _classes(texts: DataFrame, percent: int, store: Store) -> DataFrame:
    classes = shingle_order(texts)
    prints = ["size", "print_a", "print_b"]
    with passing_tables(texts.sparkSession) as store_reps:
        with passing_tables(texts.sparkSession) as store_sets:
            sets = store_sets(shingle_prefixes(texts, classes, percent), "ngram-prefixes")
            reps = store_reps(sets.filter("size > 0").groupBy(*prints)
                              .agg(F.min("doc_id").alias("node"), F.any_value("prefix").alias("prefix"),
                                   F.any_value("sketch").alias("sketch")), "ngram-reps")
            members = store(sets.select("doc_id", *prints), "ngram-members")
        nodes = store(reps.select("node", *prints, "sketch", F.element_at("prefix", -1).alias("last")), "ngram-nodes")
        meetings = store(_meetings(reps), "ngram-meetings")

    def links_among(pairs: DataFrame) -> DataFrame:
        possible = store(_possible_links(store(pairs, "ngram-pairs"), nodes, percent), "ngram-possible")
        return _jaccard_links(possible, texts, classes, percent, store)

    links = links_among(_first_pairs(meetings, nodes))
    labels = store(connected_components(nodes, links).withColumnRenamed("component", "label")
                   .join(nodes.select("node", "size", "last"), "node"), "ngram-labels")
    more = links_among(_remaining_pairs(meetings, labels, percent, store))
    joined = connected_components(nodes, links.unionByName(more))
    named = nodes.select("node", *prints).join(joined, "node").drop("node")
    return (members.join(named, prints, "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_per_class(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents that are the smallest doc_id of their class; all their columns stay."""
    return without_ids(documents, ngram_classes(documents, percent).filter("doc_id <> component_id"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and shingle count of every document."""
    return ngram_classes(read_table(spark, root, "documents"))
