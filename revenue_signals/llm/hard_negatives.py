"""Hard negatives for contrastive training, by the threshold algorithm.

For an anchor, the positives are its nearest rows of the same label, and the
hard negatives of a positive are the nearest rows of other labels whose score
lies within a window below the positive's. A score is the inner product of
vectors rounded down to whole steps, so it is exact.

Rows are dealt into blocks. A block keeps one list of its rows for each
dimension, sorted by that component. For an anchor, the lists are read from
the end that its component's sign favours, all at the same pace; each row met
is looked up and scored in full. No row not yet met can score more than the
values at which the lists stand allow (the threshold). Reading stops once the
threshold lies strictly below the last score wanted in every window, or below
the window itself. The blocks' best rows are then merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import parts_for, stored

POSITIVES, NEGATIVES, STEPS = 5, 10, 256
LEAST_PERCENT, MOST_PERCENT = 30, 90
_BLOCK_VALUES, _LEAST_BLOCK, _GROUP_ROWS = 16 << 20, 2_000, 50_000
_EXACT = 1 << 53
_LONGEST = (1 << 63) - 1


class SortedLists:
    """A block of whole-number vectors, with its rows sorted by each dimension."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = float(np.abs(values.astype(np.float64)).max(initial=0))
        self.exact = values
        self.order = np.argsort(values, axis=0, kind="stable").T.astype(np.int32)
        self.values = values.astype(np.float64)
        self.sorted = np.take_along_axis(self.values.T, self.order, axis=1)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int | None, int | None]], wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least, most) of 100 times the score, the rows and scores of its ``wanted`` best allowed rows.

        Among equal scores, earlier rows come first. None leaves a side open.
        """
        rows = len(self.values)
        a = anchor.astype(np.float64)
        if self.size * np.abs(a).sum() >= _EXACT:  # beyond what doubles hold: whole numbers of any length, all rows
            scores = self.exact.astype(object) @ anchor.astype(object)
            return [self._best(scores, allowed & self._within(scores, w), wanted) for w in windows]
        up, down = np.flatnonzero(a > 0), np.flatnonzero(a < 0)
        met, scores = np.zeros(rows, bool), np.zeros(rows, np.int64)
        depth, step = 0, max(32, rows // 16)
        while depth < rows:
            end = min(rows, depth + step)
            now = np.zeros(rows, bool)
            now[self.order[up, rows - end : rows - depth]] = True
            now[self.order[down, depth:end]] = True
            if end == rows:
                now[:] = True
            new = np.flatnonzero(now & ~met)
            met[new] = True
            scores[new] = (self.values[new] @ a).astype(np.int64)
            threshold = int(self.sorted[up, rows - end] @ a[up] + self.sorted[down, end - 1] @ a[down])
            if all(self._settled(scores, met & allowed, w, wanted, threshold) for w in windows):
                break
            depth, step = end, step * 2
        return [self._best(scores, met & allowed & self._within(scores, w), wanted) for w in windows]

    @staticmethod
    def _within(scores: np.ndarray, window: tuple[int | None, int | None]) -> np.ndarray:
        least, most = window
        inside = np.ones(len(scores), bool)
        if least is not None:
            inside &= (100 * scores >= least).astype(bool)
        if most is not None:
            inside &= (100 * scores <= most).astype(bool)
        return inside

    def _settled(self, scores: np.ndarray, usable: np.ndarray, window: tuple[int | None, int | None], wanted: int, threshold: int) -> bool:
        if window[0] is not None and 100 * threshold < window[0]:
            return True
        found = scores[usable & self._within(scores, window)]
        return len(found) >= wanted and threshold < np.partition(found, len(found) - wanted)[len(found) - wanted]

    @staticmethod
    def _best(scores: np.ndarray, usable: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(usable)
        best = rows[np.argsort(-scores[rows], kind="stable")[:wanted]]
        return best, scores[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _long(score: int) -> int:
    return max(-_LONGEST - 1, min(_LONGEST, int(score)))


def hard_negatives(
    vectors: DataFrame, anchors: Callable[[DataFrame], DataFrame], key: str = "vec_id", vector: str = "embedding", label: str = "label", *,
    positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST_PERCENT, most: int = MOST_PERCENT, steps: int = STEPS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` picks from a table with the column ``key``.

    Each component counts in whole steps of 1 / ``steps``, rounded down. An
    anchor's positives are the best ``positives`` other rows of its label. For
    each, the best ``negatives`` rows of other labels are returned whose
    scores lie between ``least`` and ``most`` percent of the positive's, both
    included. Ties go to the smaller key.

    Rows with a null key, label or vector, with null or non-finite
    components, or of another length than most take no part. Rows with the
    anchor's key are never its positives or negatives; other rows with equal
    keys count each for itself. Components and scores beyond 64 bits are cut
    to that range. Other columns are not read.
    """
    spark, result = vectors.sparkSession, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(F.col(key).cast("long").alias(key), F.col(label).alias("_label"), F.col(vector).cast("array<double>").alias("_v"))
    rows = rows.where(F.col(key).isNotNull() & F.col("_label").isNotNull() & F.forall("_v", real))
    whole = F.transform("_v", lambda x: F.floor(x * steps).cast("long")).alias("v")
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), F.col(key), F.col("_label").alias("label"), whole))
    sizes = {r.width: r["count"] for r in rows.groupBy(F.size("v").alias("width")).count().collect()}
    width = max(sizes, key=lambda w: (sizes[w], w), default=0)
    if not width:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("v") == width)
    asked = anchors(rows).select("row", F.col(key).alias("id"), F.col("label").alias("label"), F.col("v").alias("v"))

    blocks = max(1 + sizes[width] * width // _BLOCK_VALUES, min(parts_for(spark), 1 + sizes[width] // _LEAST_BLOCK))
    groups = 1 + asked.count() // _GROUP_ROWS
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select(F.col(key).alias("id"), "label", "v", deal(blocks).alias("block"), every(groups).alias("group")).groupBy("block", "group")

    def in_blocks(batch: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        dealt = batch.withColumn("group", deal(groups)).withColumn("block", every(blocks))
        return index.cogroup(dealt.groupBy("block", "group")).applyInArrow(search, schema)

    def sorted_block(held: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        held = held.sort_by("id")
        codes = held["label"].combine_chunks().dictionary_encode()
        names = {name: i for i, name in enumerate(codes.dictionary.to_pylist())}
        return held["id"].to_numpy(), codes.indices.to_numpy(), names, _matrix(held["v"], width)

    def alike(held: pa.Table, batch: pa.Table) -> pa.Table:
        out = []
        if len(held) and len(batch):
            ids, labels, names, values = sorted_block(held)
            wanted, of_label = _matrix(batch["v"], width), {}
            for row, own, name, anchor in zip(batch["row"].to_pylist(), batch["id"].to_pylist(), batch["label"].to_pylist(), wanted, strict=True):
                if name in names:
                    if name not in of_label:
                        members = np.flatnonzero(labels == names[name])
                        of_label[name] = members, SortedLists(values[members])
                    members, lists = of_label[name]
                    ((best, scores),) = lists.search(anchor, ids[members] != own, [(None, None)], positives)
                    out += [(row, i, _long(s)) for i, s in zip(ids[members[best]].tolist(), scores.tolist(), strict=True)]
        return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(["row", "positive_id", "positive_score"])})

    def unlike(held: pa.Table, batch: pa.Table) -> pa.Table:
        out = []
        if len(held) and len(batch):
            ids, labels, names, values = sorted_block(held)
            lists, wanted = SortedLists(values), _matrix(batch["v"], width)
            for row, own, name, found, anchor in zip(*(batch[n].to_pylist() for n in ("row", "id", "label", "found")), wanted, strict=True):
                windows = [(least * f["positive_score"], most * f["positive_score"]) for f in found]
                best = lists.search(anchor, (ids != own) & (labels != names.get(name, -1)), windows, negatives)
                out += [(row, f["place"], i, _long(s)) for f, (at, scores) in zip(found, best, strict=True) for i, s in zip(ids[at].tolist(), scores.tolist(), strict=True)]
        return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(["row", "place", "negative_id", "negative_score"])})

    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")).cast("long")
    near = in_blocks(asked, alike, "row long, positive_id long, positive_score long").withColumn("place", place).where(F.col("place") <= positives)
    near = stored(near)
    windows = near.groupBy("row").agg(F.collect_list(F.struct("place", "positive_score")).alias("found"))
    best = in_blocks(asked.join(windows, "row"), unlike, "row long, place long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= negatives)
    named = near.join(asked.select("row", F.col("id").alias("anchor_id")), "row")
    return ranked.join(named, ["row", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
