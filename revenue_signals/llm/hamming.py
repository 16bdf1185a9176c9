"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred, rotated so that their signs lose least (iterative
quantisation), and kept as one bit a dimension. A code is split into
substrings of eight bits, each with its own index of buckets. Two codes
within a Hamming radius agree in some substring to within the radius over the
number of substrings (pigeonhole), so probing the buckets near a query's
substrings finds every code within the radius. These are then ranked by
their exact inner products.

The rotation and the radius are learnt from a bounded sample; the index
holds every vector. Queries meet the index block by block, in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS, NEIGHBOURS, COVERED = 8_000, 20, 0.985
_BLOCK_ROWS = 50_000
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


@dataclass
class Codes:
    """How vectors become codes, and the Hamming radius that holds nearly all true neighbours."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def fit(sample: np.ndarray, neighbours: int = NEIGHBOURS, covered: float = COVERED, rounds: int = 30, seed: int = 3) -> Codes:
    """Learn the rotation, and the radius that covers this share of the sample's own nearest neighbours.

    In the whole table the nearest neighbours are nearer than in a sample of
    it, so the radius covers at least as many there.
    """
    rng = np.random.default_rng(seed)
    centre, width = sample.mean(axis=0), sample.shape[1]
    centred = sample - centre
    rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
    for _ in range(rounds):
        signs = np.where(centred @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(centred.T @ signs)
        rotation = left @ right
    codes = Codes(centre, rotation, width)
    packed = codes.encode(sample)
    asked = rng.permutation(len(sample))[:400]
    likeness = sample[asked] @ sample.T
    likeness[np.arange(len(asked)), asked] = -np.inf
    near = np.argsort(-likeness, axis=1, kind="stable")[:, : max(1, min(neighbours, len(sample) - 1))]
    distances = _BITS[packed[asked][:, None, :] ^ packed[near]].sum(axis=2)
    codes.radius = int(np.quantile(distances, covered, method="higher"))
    return codes


class BlockIndex:
    """The codes of one block of vectors, with a table of buckets for each substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.orders = [np.argsort(c, kind="stable") for c in codes.T]
        self.begins = [np.searchsorted(c[o], np.arange(257)) for c, o in zip(codes.T, self.orders, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows whose codes differ in at most ``radius`` bits, in ascending order."""
        near = radius // len(code)
        seen = np.zeros(len(self.codes), bool)
        for value, order, begins in zip(code, self.orders, self.begins, strict=True):
            for bucket in np.flatnonzero(_BITS[np.arange(256) ^ value] <= near):
                seen[order[begins[bucket] : begins[bucket + 1]]] = True
        rows = np.flatnonzero(seen)
        return rows[_BITS[self.codes[rows] ^ code].sum(axis=1) <= radius]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", *, neighbours: int = NEIGHBOURS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(query_id, rank, key, score): for each query its nearest vectors by inner product, never the one with its own key.

    Ties go to the smaller key. Vectors that are null, zero or of another
    length than most, or that hold null or non-finite components, take no
    part, neither do rows with a null key. If the radius holds fewer than
    ``neighbours`` vectors of a block, it grows until it does, so a query gets
    all others if there are fewer. Rows with equal keys count as so many vectors.
    """
    def usable(df: DataFrame) -> DataFrame:
        items = F.col(vector)
        real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
        return df.select(F.col(key).cast("long").alias("id"), items.cast("array<double>").alias("v")).where(F.col("id").isNotNull() & F.forall("v", real) & F.exists("v", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries)
    sizes = {r.width: r["count"] for r in rows.groupBy(F.size("v").alias("width")).count().collect()}
    schema = f"query_id long, rank int, {key} long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema)
    width = max(sizes, key=lambda w: (sizes[w], w))
    rows, asked = (x.where(F.size("v") == width) for x in (rows, asked))
    total, share = sizes[width], sample_rows / sizes[width]
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))).select("v").toArrow()
    codes = fit(_matrix(sample["v"], width), neighbours) if len(sample) > 1 else Codes(np.zeros(width), np.eye(width), width)

    def search(index: pa.Table, queries_: pa.Table) -> pa.Table:
        if not len(index) or not len(queries_):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids = index["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, held = ids[order], _matrix(index["v"], width)[order]
        block = BlockIndex(codes.encode(held))
        out = []
        wanted = _matrix(queries_["v"], width)
        for own, query, code in zip(queries_["id"].to_numpy(), wanted, codes.encode(wanted), strict=True):
            radius, rows_ = codes.radius, np.empty(0, np.int64)
            while True:
                rows_ = block.within(code, radius)
                rows_ = rows_[ids[rows_] != own]
                if len(rows_) >= neighbours or radius >= width:
                    break
                radius = min(width, radius + 4)
            scores = (held[rows_] * query).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:neighbours]
            out.append((np.full(len(best), own), ids[rows_[best]], scores[best]))
        query_id, id_, score = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"query_id": query_id, "id": id_, "score": score})

    blocks = 1 + total // _BLOCK_ROWS
    groups = 1 + asked.count() // _BLOCK_ROWS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    index = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("group", every(groups))
    batches = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    found = index.groupBy("block", "group").cogroup(batches.groupBy("block", "group")).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(key), "score")
