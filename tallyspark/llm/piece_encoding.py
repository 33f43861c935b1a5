"""Encode texts as SentencePiece ids by a unigram search, and decode them again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ..sources.tables import read_table
from .pieces import load_pieces
from .shingles import parts, text_slices

MODEL = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, read where the job is submitted; by default from the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """The documents with ``pieces``, the ids of the likeliest segmentation of each whole text.

    A space is put in front and spaces count as the whitespace marker; characters without a piece are spelled in
    bytes. Nulls and empty texts give an empty array. All columns stay, except that a former ``pieces`` is
    replaced. The vocabulary goes out with the function; the model sets its size.
    """
    rows = documents.drop("pieces")
    vocabulary = load_pieces(model)
    place = rows.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for _, raw, offsets in text_slices(batch.column(place)):
                filled = np.diff(offsets) > 0
                spaced = np.insert(raw, offsets[:-1][filled], 0x20)
                found, first = vocabulary.segment(spaced, offsets + np.r_[0, np.cumsum(filled)])
                ids.append(found)
                counts.append(np.diff(first))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                             pa.array(np.concatenate(ids), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "pieces"])

    schema = StructType([*rows.schema.fields, StructField("pieces", ArrayType(IntegerType(), False))])
    return rows.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows with ``decoded``, the text that their ``pieces`` spell; null or empty arrays give an empty text."""
    rows = encoded.drop("decoded")
    vocabulary = load_pieces(model)
    place = rows.columns.index("pieces")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            lists = batch.column(place).fill_null([])
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = [vocabulary.join(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("decoded", StringType())]))


def encoded_documents(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text again."""
    model = read_model(model_path)
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    both = decode_pieces(encode_texts(documents, model), model)
    return both.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
