"""Whitening of embeddings: principal components of unit variance, by an eigendecomposition that grows with the data.

Each task keeps the spectrum of the vectors it has read and changes it by one outer product after another. The spectra
are combined in the same way. A last pass projects all vectors on the combined axes and solves the small problem that is
left (the Rayleigh-Ritz step), which brings the components to full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shingles import parts
from .spectrum import EPS, Spectrum, combined, no_vectors, with_block

COMPONENTS = 32
BLOCK_ROWS = 4096
FIRST_MERGES = 256
SPECTRUM = "dims int, part int, count long, sums binary, spread binary, axes binary"
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


@dataclass
class Whitening:
    """``axes`` (columns) turn a centred vector into components of unit variance; ``explained`` is each one's share.

    ``count`` and ``sums`` give the exact mean of the vectors it was learnt from.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def fixed_point(vector: str, steps: int = 64, shift: int = 1_000_000) -> Column:
    """The entries as whole numbers of 1/``steps``, moved by ``shift``; null if any entry is null or not finite."""
    entries = F.col(vector).cast("array<double>")
    whole = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(entries, lambda x: F.floor(x * steps) + shift))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _packed(dims: int, part: int, s: Spectrum) -> tuple:
    return dims, part, s.count, s.sums.tobytes(), s.values.tobytes(), s.axes.tobytes()


def _unpacked(row) -> Spectrum:
    axes = np.frombuffer(row.axes).reshape(row.dims, row.dims)
    return Spectrum(int(row.count), np.frombuffer(row.sums, np.int64), np.frombuffer(row.spread), axes)


def partition_spectra(vectors: DataFrame) -> DataFrame:
    """One spectrum for each task and vector length, from a column ``vector`` of whole numbers."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, Spectrum] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                column = batch.column(0).slice(start, BLOCK_ROWS)
                lengths = column.value_lengths().to_numpy()
                for dims in map(int, np.unique(lengths)):
                    block = _matrix(column.filter(pa.array(lengths == dims)), dims)
                    known[dims] = with_block(known.get(dims) or no_vectors(dims), block)
        part = TaskContext.get().partitionId()
        rows = [_packed(dims, part, s) for dims, s in known.items()]
        names = ["dims", "part", "count", "sums", "spread", "axes"]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return vectors.select("vector").mapInArrow(grow, SPECTRUM)


def combined_spectra(spectra: DataFrame) -> DataFrame:
    """One spectrum for each vector length; ``FIRST_MERGES`` groups of tasks first, so that no task gets all of them."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found = None
        for row in rows.sort_values("part").itertuples():
            found = combined(found, _unpacked(row)) if found else _unpacked(row)
        return pd.DataFrame([_packed(int(rows.dims.iloc[0]), int(rows.part.min()), found)], columns=rows.columns)

    first = spectra.groupBy("dims", F.pmod("part", F.lit(FIRST_MERGES)).alias("_group"))
    return first.applyInPandas(merge, SPECTRUM).groupBy("dims").applyInPandas(merge, SPECTRUM)


def projected_covariance(vectors: DataFrame, count: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance of the centred vectors' products with ``axes``, summed up by Spark."""
    size = axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in parts(batches):
            on_axes = (count * _matrix(batch.column(0), len(sums)) - sums) / count @ axes
            total += on_axes.T @ on_axes
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "total"])

    sums_by_place = (vectors.select("vector").mapInArrow(products, "place long, total double")
                     .groupBy("place").agg(F.sum("total").alias("total")).toPandas().sort_values("place"))
    return sums_by_place["total"].to_numpy().reshape(size, size) / count


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the strongest ``components`` from all rows of a column ``vector`` of whole numbers.

    Vectors whose length isn't the most frequent one (of equally frequent ones, the longest) are left out. There are
    fewer components where the vectors vary in fewer directions, and none, with None as the result, without vectors.
    The driver gets one spectrum: as many numbers as a vector has, squared.
    """
    row = combined_spectra(partition_spectra(vectors)).orderBy(F.desc("count"), F.desc("dims")).first()
    if not row:
        return None
    count, sums = row["count"], np.frombuffer(row.sums, np.int64)
    same_length = vectors.filter(F.size("vector") == row.dims)
    axes, _ = np.linalg.qr(np.frombuffer(row.axes).reshape(row.dims, row.dims))
    values, turn = np.linalg.eigh(projected_covariance(same_length, count, sums, axes))
    values, axes = values[::-1], (axes @ turn)[:, ::-1]
    used = min(components, int((values > values[0] * row.dims * 64 * EPS).sum()))
    return Whitening(count, sums, axes[:, :used] / np.sqrt(values[:used]), values[:used] / values.sum())


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: see ``WHITENED`` for the columns.

    Takes ``vec_id`` and ``vector`` (array of long, see ``fixed_point``); other columns are ignored. ``deviation`` is the
    exact squared distance from the mean, times the squared number ``n`` of vectors, or null where a long can't hold it.
    ``identity_error`` is the largest difference between the covariance of all whitened vectors, measured on them, and the
    identity matrix. Null and empty vectors and those of a rare length give no rows; repeated rows and ids count and
    return each time. Without vectors, or if all are equal, the result is empty.
    """
    vectors = vectors.select("vec_id", "vector").filter("size(vector) > 0")
    model = fit_whitening(vectors, components)
    if not model or not model.axes.shape[1]:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    count, sums, axes, explained = model.count, model.sums, model.axes, model.explained
    size = len(explained)
    vectors = vectors.filter(F.size("vector") == len(sums))
    error = float(np.abs(projected_covariance(vectors, count, sums, axes) - np.eye(size)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            apart = count * _matrix(batch.column(1), len(sums)) - sums
            fits = (apart.astype(np.float64)**2).sum(axis=1) < 2.0**63
            deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
            places = pa.array(np.repeat(np.arange(batch.num_rows), size))
            every = batch.num_rows * size
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(places), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(np.full(every, count)), deviation.take(places), pa.array((apart / count @ axes).ravel()),
                 pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(every, error))],
                [field.split()[0] for field in WHITENED.split(", ")])

    return vectors.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their 32 strongest components, each of unit variance."""
    return whitened_vectors(read_table(spark, root, "embeddings").select("vec_id", fixed_point("embedding").alias("vector")))
