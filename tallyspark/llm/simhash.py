"""Near-duplicate classes of texts by SimHash: an index of fingerprints by the bytes they have in common.

A fingerprint has eight bytes. Two fingerprints that differ in three bits at most agree in at least five of their bytes,
at the same positions. So the index has one list for every five positions and the values there: whoever meets in a list
has reached the guaranteed number of matches, and only the differing bits remain to be counted. Lists of single bytes
would hold a 256th of all fingerprints each, and the pairs in them would grow with the square of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.graph import connected_components
from ..sources.tables import read_table
from .shingles import parts
from .storage import stored

WORDS = 3
SEED = 42
DISTANCE = 3
LONGEST_PAIRED_LIST = 64
CHUNK = 1 << 16


def fingerprint(text: bytes) -> int:
    """The 64 bits that are set in over half of the XXH64 hashes of the text's shingles of ``WORDS`` words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with fewer words has one
    shingle, the whole sequence; without words all bits are 0. The result is signed, as a long in a table.
    """
    words = text.lower().split()
    if not words:
        return 0
    spaced, last = b" ".join(words), max(len(words) - WORDS, 0)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:last] + 1)
    hashes = np.fromiter((xxh64_intdigest(spaced[start:end], SEED)
                          for start, end in zip(starts.tolist(), ends[-last - 1:].tolist())), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        chunk = hashes[start:start + CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(chunk, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(texts: DataFrame) -> DataFrame:
    """(doc_id, print) per text."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found = [fingerprint(text.as_py() or b"") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "print"])

    return texts.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        convert, "doc_id long, print long")


def _index(prints: DataFrame) -> DataFrame:
    """(places, bytes, print): each fingerprint in the lists of every ``8 - DISTANCE`` of its bytes."""
    masks = [sum(0xFF << 8 * place for place in places) for places in combinations(range(8), 8 - DISTANCE)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return prints.select("print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in signed)))
                         .alias("places", "bytes"))


def _close(one: str, other: str) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other))) <= DISTANCE


def _links_of_long_lists(prints: DataFrame) -> DataFrame:
    """Links (one, other) that connect whatever is in reach, without comparing pairs.

    If two fingerprints differ in up to three bits, some 64-bit value is one bit from the first at most and two bits from
    the second. So each fingerprint visits the 2,081 values up to two bits away. At each value, all its visitors are
    linked with the smallest of those that are within one bit of it.
    """
    bit = lambda n: F.expr(f"if({n} < 64, shiftleft(1L, {n}), 0L)")
    visits = (prints.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(64))))
              .withColumn("j", F.explode(F.sequence(F.col("i"), F.lit(64)))).filter("i < j or i = 64")
              .select("print", (F.col("j") == 64).alias("near"),
                      F.col("print").bitwiseXOR(bit("i")).bitwiseXOR(bit("j")).alias("value")))
    hubs = visits.filter("near").groupBy("value").agg(F.min("print").alias("one"))
    return (visits.join(hubs, "value").filter("one <> print").select("one", F.col("print").alias("other")).distinct())


def fingerprint_links(prints: DataFrame, longest: int = LONGEST_PAIRED_LIST) -> DataFrame:
    """Links (one, other) between the distinct values of ``print``, that connect all that differ in three bits at most.

    Lists of up to ``longest`` fingerprints are compared pair by pair; longer ones, which hold close variants of one text,
    are linked through the values around them. No link is lost in either way.
    """
    keys = ["places", "bytes"]
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys))  # five fixed bytes leave 2^24 values in a list at most
    entries = stored(_index(prints).withColumn("n", size).filter("n > 1"), "simhash-entries")
    short = entries.filter(F.col("n") <= longest)
    pairs = (short.select(*keys, F.col("print").alias("one"))
             .join(short.select(*keys, F.col("print").alias("other")), keys)
             .filter((F.col("one") < F.col("other")) & _close("one", "other")).select("one", "other").distinct())
    crowded = entries.filter(F.col("n") > longest).select("print").distinct()
    return pairs.unionByName(_links_of_long_lists(crowded))


def simhash_classes(texts: DataFrame, longest: int = LONGEST_PAIRED_LIST) -> DataFrame:
    """Classes of texts whose fingerprints are connected by links of three differing bits or fewer.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per text: ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id`` (smallest doc_id reachable, itself included). Nulls, empty texts and texts without
    words have the fingerprint 0 and are linked like any other. A row that repeats an id returns each time.
    """
    prints = stored(fingerprints(texts), "simhash-prints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    links = stored(fingerprint_links(nodes.select("print"), longest), "simhash-links")
    classes = connected_components(links.select(F.explode(F.array("one", "other")).alias("print")),
                                   links.select(F.col("one").alias("src"), F.col("other").alias("dst")), "print")
    named = stored(nodes.join(classes, "print", "left").withColumn("component", F.coalesce("component", "print")),
                   "simhash-components")
    lowest = stored(named.groupBy("component").agg(F.min("node").alias("component_id")), "simhash-lowest")
    of_print = stored(named.join(lowest, "component").select("print", "component_id"), "simhash-classes")
    return (prints.join(of_print, "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def one_per_simhash_class(documents: DataFrame) -> DataFrame:
    """The documents that are the smallest doc_id of their class; all their columns stay."""
    dropped = simhash_classes(documents).filter("doc_id <> component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def simhash_document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash_classes(read_table(spark, root, "documents"))
