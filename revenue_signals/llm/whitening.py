"""Whitening of embeddings along their leading components.

Vectors are rounded down to whole steps, so that their mean and their
distances from it are exact. The components come from the distinct vectors:
tasks centre their rows and reduce them block by block to small triangular
matrices (QR), which are stacked and reduced again until one is left. Its
singular values and vectors (see ``bidiagonal``) are those of the whole
centred table, and the covariance, which would square all rounding errors, is
never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bidiagonal import leading_directions
from .storage import stored

COMPONENTS, STEPS = 4, 256
_BLOCK_VALUES, _STACKED = 1 << 20, 32
_LONGEST = (1 << 63) - 1


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The upper triangular factor of some rows, filled up with zeros to a square."""
    factor = np.linalg.qr(rows, mode="r")
    return np.vstack([factor, np.zeros((rows.shape[1] - len(factor), rows.shape[1]))])


def _reduced(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows (column v); one small matrix reaches the driver."""
    width = len(mean)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, width))
        for batch in batches:
            values = _matrix(batch.column("v"), width)
            for at in range(0, len(values), max(1, _BLOCK_VALUES // width)):
                held = _triangle(np.vstack([held, values[at : at + max(1, _BLOCK_VALUES // width)] - mean]))
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array([held.ravel().tolist()], pa.list_(pa.float64()))], ["factor"])

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, width))
        for batch in batches:
            for factor in batch.column("factor"):
                held = _triangle(np.vstack([held, factor.values.to_numpy().reshape(width, width)]))
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array([held.ravel().tolist()], pa.list_(pa.float64()))], ["factor"])

    factors = stored(rows.select("v").mapInArrow(blocks, "factor array<double>"))
    count = factors.count()
    while count > 1:
        count = -(-count // _STACKED)
        factors = stored(factors.repartition(count).mapInArrow(stack, "factor array<double>"))
        count = min(count, factors.count())
    return np.array(factors.first().factor).reshape(width, width)


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", *, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for every row and each of the ``components`` largest components.

    Each entry counts in whole steps of 1 / ``steps``, rounded down. Mean,
    components and variances are those of the n distinct vectors; each counts
    once, however often it occurs.

    - deviation: squared distance from the mean, times n squared, exact; null if it exceeds 64 bits.
    - whitened: the centred row along the component, over the component's standard deviation.
    - explained: the component's share of the whole variance.
    - identity_error: how far the covariance of the whitened distinct vectors is from the identity at most.

    Components are numbered from 1 by falling variance. Those without
    variance, as in a table of equal vectors, have null for the last three.
    Rows with a null vector, null or non-finite entries or another length
    than most are left out; rows with null or equal keys stay. Other columns
    are not read.
    """
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(F.forall("v", real))
    rows = stored(rows.select("id", F.transform("v", lambda x: F.floor(x * steps).cast("long")).alias("v")))
    sizes = {r.width: r["count"] for r in rows.groupBy(F.size("v").alias("width")).count().collect()}
    width = max(sizes, key=lambda w: (sizes[w], w), default=0)
    if not width:
        return spark.createDataFrame([], schema).withColumnRenamed("id", key)
    rows = rows.where(F.size("v") == width)
    distinct = stored(rows.select("v").distinct())

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * width
        for batch in batches:
            values = _matrix(batch.column("v"), width)
            small = np.abs(values.astype(np.float64)).max(initial=0) * len(values) < _LONGEST / 2
            total = [a + int(b) for a, b in zip(total, (values if small else values.astype(object)).sum(axis=0), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(map(str, total)))], ["dimension", "total"])

    n = distinct.count()
    added = distinct.mapInArrow(sums, "dimension int, total string").groupBy("dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = [int(r.total) for r in added.orderBy("dimension").collect()]
    mean = np.array([t / n for t in total])
    factor = _reduced(distinct, mean)
    variances, directions = leading_directions(factor / np.sqrt(n), components)
    whole = float(np.square(factor).sum() / n)
    axes = directions / np.sqrt(variances)
    found = len(variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((found + 1, found + 1))
        for batch in batches:
            placed = (_matrix(batch.column("v"), width) - mean) @ axes
            placed = np.hstack([placed, np.ones((len(placed), 1))])
            out += placed.T @ placed
        at = np.indices(out.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0], pa.int32()), pa.array(at[1], pa.int32()), pa.array(out.ravel())], ["a", "b", "total"])

    error = None
    if found:
        moments = np.zeros((found + 1, found + 1))
        for r in distinct.mapInArrow(products, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
            moments[r.a, r.b] = r.total / n
        error = float(np.abs(moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(found)).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(1, min(components, width) + 1)
        lacking = len(numbers) - found
        for batch in batches:
            values = _matrix(batch.column("v"), width)
            size = max(np.abs(values.astype(np.float64)).max(initial=0) * n, float(max(map(abs, total))))
            exact = values if size * size * 4 * width < _LONGEST else values.astype(object)
            away = ((exact * n - np.array(total, exact.dtype)) ** 2).sum(axis=1)
            away = [x if x <= _LONGEST else None for x in away.tolist()]
            placed = np.hstack([(values - mean) @ axes, np.zeros((len(values), lacking))])
            empty = np.tile(numbers > found, len(values))
            again = np.repeat(np.arange(len(values)), len(numbers))
            share = np.concatenate([variances / whole if found else variances, np.zeros(lacking)])
            columns = [
                batch.column("id").take(pa.array(again)), pa.array(np.tile(numbers, len(values)), pa.int32()), pa.array(np.full(len(again), n)),
                pa.array(away, pa.int64()).take(pa.array(again)), pa.array(placed.ravel(), mask=empty), pa.array(np.tile(share, len(values)), mask=empty),
                pa.array(np.full(len(again), error or 0.0), mask=empty),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, schema).withColumnRenamed("id", key)
