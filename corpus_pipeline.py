"""Prepare a text corpus for training: drop toxic texts and copies, mix the sources, and encode the rest.

Each stage takes the session, the documents that the stage before it left, and the folder of tables, and returns the
documents for the next one. The last stage adds the piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.exact_dedup import drop_exact_duplicates
from tallyspark.llm.mixing import mix_sources
from tallyspark.llm.ngram_join import keep_one_per_class
from tallyspark.llm.piece_encoding import encode_texts, read_model
from tallyspark.llm.storage import stored
from tallyspark.llm.toxicity import drop_toxic
from tallyspark.sources.tables import read_table


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that a classifier learnt from the labels calls toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose texts differ in white space at most."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a shingle similarity of 0.8 or more."""
    return keep_one_per_class(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that large sources give way to small ones, in random order."""
    return mix_sources(docs).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return encode_texts(docs, read_model())


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact dedup", without_exact_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
