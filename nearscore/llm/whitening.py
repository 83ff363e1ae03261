"""Whitening of embedding vectors: uncorrelated components, each of variance one.

Entries are taken as whole numbers, 64 to a unit, so that sums over any number of vectors
are exact.  One pass over the vectors gives their means, a second the scatter of the centred
vectors, summed over the tasks.  A pivoted Cholesky factorisation of the scatter stops where the
vectors have no variance left; one-sided Jacobi rotations then make the columns of the
triangular factor orthogonal.  Their squared lengths are the eigenvalues, their
directions the components.  Only matrices of the vectors' own dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearscore.llm.common import read_table

STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 32
# Entries of a batch that are worked on at once.
AT_ONCE = 1 << 20
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_numbers(batch: pa.RecordBatch, length: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and entries of the vectors of each length, or of one, as whole numbers.

    Left out are null and empty vectors, and those with an entry that is null, not finite or beyond a long.
    """
    vectors = batch["embedding"].cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    for own in np.unique(lengths[lengths > 0]) if length is None else [length]:
        all_rows = np.flatnonzero(lengths == own)
        for start in range(0, len(all_rows), max(1, AT_ONCE // own)):
            rows = all_rows[start : start + max(1, AT_ONCE // own)]
            entries = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, own) * STEPS
            fits = (np.abs(entries) < 2.0**62).all(axis=1)
            yield batch["vec_id"].take(pa.array(rows[fits])), np.floor(entries[fits]).astype(np.int64) + SHIFT


class Means(NamedTuple):
    """Number and exact sums of the vectors that take part."""

    n: int
    sums: list[int]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean: first its whole part, so that the rest keeps its precision."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The sum over dimensions of (n x - sum)^2, null where it is beyond a long."""
        wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in self.sums], np.int64)
        # Arithmetic modulo 2^64 is exact for every result that fits.
        exact = ((x * np.int64(self.n) - wrapped) ** 2).sum(axis=1)
        return pa.array(exact, mask=(self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2 >= 2.0**63)


def vector_means(vectors: DataFrame) -> Means | None:
    """Number and sums of the vectors of the commonest length (the longest, if several are); None without any."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list[int]] = {}
        for batch in batches:
            for _, x in whole_numbers(batch):
                own = totals.setdefault(x.shape[1], [0] * (x.shape[1] + 1))
                halves = zip((x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist())
                for k, total in enumerate([len(x), *((high << 32) + low for high, low in halves)]):
                    own[k] += total
        for length, own in totals.items():
            numbers = pa.array([Decimal(t) for t in own], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(own), pa.int32()), pa.array(range(len(own)), pa.int32()), numbers], ["length", "place", "total"])

    totals = vectors.mapInArrow(add, "length int, place int, total decimal(38,0)").groupBy("length", "place").agg(F.sum("total").alias("total"))
    found: dict[int, dict[int, int]] = {}
    for row in totals.collect():
        found.setdefault(row["length"], {})[row["place"]] = int(row["total"])
    found = {length: own for length, own in found.items() if own[0]}
    if not found:
        return None
    best = max(found, key=lambda length: (found[length][0], length))
    return Means(found[best][0], [found[best][k + 1] for k in range(best)])


def summed_products(vectors: DataFrame, length: int, rows: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of the outer product of ``rows`` (of ``size`` entries) with itself."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, x in whole_numbers(batch, length):
                made = rows(x)
                total += made.T @ made
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "total"])

    sums = vectors.mapInArrow(multiply, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    found = np.zeros(size * size)
    found[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return found.reshape(size, size)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semidefinite matrix, a column for each of its ranks.

    Its rows are in the order of the matrix; put in the order of the pivots, they form a triangle.
    """
    rest, columns = np.diag(matrix).copy(), []
    factor = np.zeros((len(matrix), 0))
    least = rest.max(initial=0) * len(matrix) * np.finfo(float).eps
    for _ in range(len(matrix)):
        pivot = int(np.argmax(rest))
        if rest[pivot] <= least:
            break
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        column[columns] = 0
        columns.append(pivot)
        factor = np.column_stack([factor, column])
        rest -= column**2
        rest[columns] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; longest first.

    Each round rotates pairs that share no column, so that they turn together.
    """
    a = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order = np.arange(a.shape[1])
    half = len(order) // 2
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(order) - 1):
            p, q = order[:half], order[half:][::-1]
            left, right = a[:, p], a[:, q]
            own_p, own_q, both = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            turn = np.abs(both) > 1e-16 * np.sqrt(own_p * own_q)
            largest = max(largest, (np.abs(both[turn]) / np.sqrt(own_p * own_q)[turn]).max(initial=0))
            zeta = (own_q - own_p)[turn] / (2 * both[turn])
            tangent = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
            cos = 1 / np.hypot(1, tangent)
            sin, p, q, left, right = cos * tangent, p[turn], q[turn], left[:, turn], right[:, turn]
            a[:, p], a[:, q] = cos * left - sin * right, sin * left + cos * right
            order = np.r_[order[0], order[-1], order[1:-1]]
        if largest < 1e-15 * len(a):
            break
    lengths = np.linalg.norm(a, axis=0)
    return a[:, np.argsort(-lengths, kind="stable")[: factor.shape[1]]]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for ``vec_id, embedding``.

    A vector takes no part if it is null, empty, of another length than most, or holds an entry
    that is null, not finite or too large for a long.  Components are numbered from 1 by falling
    eigenvalue; directions without variance have none, so equal vectors, or a single one, give
    no rows, and neither does an empty table.  Repeated rows count and are returned each.  A
    null id stays null.  Extra columns are ignored.  ``deviation`` is null where it is beyond a long.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    nothing = vectors.sparkSession.createDataFrame([], WHITENED)
    means = vector_means(vectors)
    if means is None:
        return nothing
    length = len(means.sums)
    covariance = summed_products(vectors, length, means.centred, length) / means.n
    rotated = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    if not rotated.shape[1]:
        return nothing
    values = (rotated**2).sum(axis=0)
    explained = values / np.trace(covariance)
    # A column over its length is the component; over it again, the component has variance one.
    projection = rotated / values
    size = len(values)
    whitened = summed_products(vectors, length, lambda x: means.centred(x) @ projection, size) / means.n
    error = float(np.abs(whitened - np.eye(size)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in whole_numbers(batch, length):
                each = np.repeat(np.arange(len(x)), size)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(each), means.n)),
                        means.deviations(x).take(pa.array(each)),
                        pa.array((means.centred(x) @ projection).ravel()),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(len(each), error)),
                    ],
                    [field.split()[0] for field in WHITENED.split(", ")],
                )

    return vectors.mapInArrow(rows, WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``embeddings`` on their 32 strongest components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
