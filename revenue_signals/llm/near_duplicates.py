"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct runs of five words (a shorter document
is one run; one without words has the empty set and links with nothing).
One hash function deals a set's members into bins and keeps each bin's
smallest. An empty bin borrows from another bin, found by a hash of its own
number and the attempt, so that two sets borrow alike (optimal
densification). Bins are read in bands; documents that agree in a whole
band share a bucket.

Within a bucket, members are first compared with at most three centres;
which members become centres changes between buckets. That links most of a
large group at a cost linear in its size. Members that are still outside
their bucket's largest component are then compared with all members of other
components, so no pair that could join two components is left out. Each set
has a parity bitmap: a bit for every remainder of its members' hashes, set if
an odd number of them has it. Two bitmaps differ in no more bits than their
sets differ in members, which rules out most of these pairs exactly.
Candidates are confirmed on their full sets. Documents with equal sets are
one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import stored
from .words import hashes, mixed, runs, slices, split, whole

SHINGLE_WORDS, BANDS, ROWS, PERCENT = 5, 64, 6, 75
_CENTRES, _ORDERS = 3, 2
_BLOCK = 1_000
_PARITY_WORDS = 16
_PARITY = [f"parity{i}" for i in range(_PARITY_WORDS)]


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's set of word runs, as sorted 64-bit hashes."""
    codes, starts, vocabulary = split(texts, lower=True)
    words = hashes(vocabulary)[codes] if len(vocabulary) else np.empty(0, np.uint64)
    shingles = runs(words, width)
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        if end - start >= width:
            found = np.sort(shingles[start : end - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield np.array([whole(words[start:end])] if end > start else [], np.uint64)


def _probes(bins: int, attempts: int) -> np.ndarray:
    """For each bin, the bins that it borrows from in turn."""
    numbers = np.arange(bins, dtype=np.uint64)[:, None] * np.uint64(1 << 32) + np.arange(attempts, dtype=np.uint64)
    return (mixed(numbers, 11) % np.uint64(bins)).astype(np.int32)


def _densified(members: np.ndarray, bins: int, probes: np.ndarray) -> np.ndarray:
    """The smallest member of each bin; empty bins take their first probe's that isn't empty."""
    place = ((members >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    out, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    out[place[first]], filled[place[first]] = members[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        hits = filled[probes[empty]]
        source = probes[empty, hits.argmax(axis=1)]
        missed = ~hits[np.arange(len(empty)), hits.argmax(axis=1)]
        source[missed] = place[0]  # beyond the last attempt: the first bin in use
        out[empty] = out[source]
    return out


def _parity(members: np.ndarray) -> np.ndarray:
    """The bitmap of a set, as 64-bit words."""
    odd = np.bincount((members & np.uint64(64 * _PARITY_WORDS - 1)).astype(np.int64), minlength=64 * _PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    bins = bands * rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = _probes(bins, 1024)
        salts = mixed(np.arange(bands, dtype=np.uint64), 13)
        for batch in batches:
            for part in slices(batch):
                sizes, keys, buckets, parities = [], [], [], []
                for members in _sets(part.column("text"), width):
                    sizes.append(len(members))
                    if len(members):
                        keys.append(members.tobytes())
                        values = _densified(members, bins, probes).reshape(bands, rows)
                        band = salts.copy()
                        for i in range(rows):
                            band = mixed(band ^ values[:, i], i)
                        buckets.append(band.view(np.int64))
                        parities.append(_parity(members))
                    else:
                        keys.append(None)
                        buckets.append(None)
                        parities.append(None)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.array([None if k is None else xxhash.xxh3_128_digest(k) for k in keys], pa.binary()), pa.array(buckets, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64()))], ["id", "n", "same", "buckets", "parity"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, n long, same binary, buckets array<long>, parity array<long>")


def _shared(nodes: DataFrame) -> DataFrame:
    """The members (id, n) of each bucket that has several, with the bucket's size and up to three of its members as centres."""
    members = nodes.select("id", "n", F.explode("buckets").alias("bucket"))
    order = F.xxhash64("id", F.pmod("bucket", F.lit(_ORDERS)))
    turn = F.pmod(order, F.lit(_CENTRES))
    centres = members.groupBy("bucket").agg(F.count("*").alias("size"), *[F.min(F.when(turn == i, F.struct(order.alias("o"), "id"))).alias(f"c{i}") for i in range(_CENTRES)]).where("size > 1").select("bucket", "size", F.array(*[f"c{i}.id" for i in range(_CENTRES)]).alias("centres"))
    # Both sides grow with the documents, so neither is ever sent to all executors.
    return members.join(centres.hint("merge"), "bucket")


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes to compare first, a < b: each member of a bucket with its centres."""
    pairs = shared.select("id", F.explode(F.filter("centres", lambda c: c != F.col("id"))).alias("c"))
    return pairs.select(F.least("id", "c").alias("a"), F.greatest("id", "c").alias("b")).distinct()


def _apart(nodes: DataFrame, shared: DataFrame, labels: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """All other pairs (a, b), a < b, that share a bucket but no component, unless their sets' sizes or bitmaps rule a link out.

    At least one of such a pair is outside the bucket's largest component.
    These outsiders meet the bucket's members in blocks, so a large bucket is
    the work of many tasks.
    """
    placed = shared.where("size > 2").join(labels.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", "n", F.coalesce("component", "id").alias("place"))
    places = placed.groupBy("bucket", "place").agg(F.count("*").alias("held"))
    open_ = places.groupBy("bucket").agg(F.count("*").alias("places"), F.sum("held").alias("size"), F.max(F.struct("held", "place")).alias("main")).where("places > 1")
    open_ = open_.select("bucket", F.col("main.place").alias("main"), F.ceil((F.col("size") - F.col("main.held")) / _BLOCK).cast("int").alias("rows"), F.ceil(F.col("size") / _BLOCK).cast("int").alias("columns"))
    parity = nodes.select("id", *[F.element_at("parity", i + 1).alias(name) for i, name in enumerate(_PARITY)])
    members = placed.join(open_, "bucket").join(parity, "id")

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    outside = members.where("place <> main").select("bucket", dealt("rows").alias("row"), numbers("columns").alias("column"), F.col("id").alias("x"), F.col("n").alias("x_n"), F.col("place").alias("x_place"), *[F.col(name).alias(f"x_{name}") for name in _PARITY])
    every = members.select("bucket", numbers("rows").alias("row"), dealt("columns").alias("column"), "id", "n", "place", (F.col("place") == F.col("main")).alias("inside"), *_PARITY)
    met = outside.join(every, ["bucket", "row", "column"]).where("x_place <> place and (inside or x < id)").where(100 * F.least("n", "x_n") >= percent * F.greatest("n", "x_n"))
    # Linked sets differ in at most (100 - percent) / 100 of their union, which is half of both sizes and the difference.
    differ = reduce(Column.__add__, [F.bit_count(F.col(name).bitwiseXOR(F.col(f"x_{name}"))) for name in _PARITY])
    met = met.where(differ * (100 + percent) <= (100 - percent) * (F.col("n") + F.col("x_n")))
    return met.select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")).distinct().join(compared, ["a", "b"], "left_anti")


def _confirmed(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets share enough members."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # 40 bits of each member are enough to tell two sets' members apart
            for part in slices(batch):
                held = [np.unique((s >> np.uint64(24)).astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for s in _sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(held, pa.binary())], ["id", "held"])

    def wide(held: bytes) -> np.ndarray:
        out = np.zeros((len(held) // 5, 8), np.uint8)
        out[:, :5] = np.frombuffer(held, np.uint8).reshape(-1, 5)
        return out.view("<u8").ravel()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, old, one = [], None, None
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = x.as_py(), y.as_py()
                if x != old:
                    old, one = x, wide(x)
                other = wide(y)
                both = np.sort(np.concatenate([one, other]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = docs.schema["id"].dataType.simpleString()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    held = stored(docs.join(wanted, "id").mapInArrow(members, f"id {kind}, held binary"))
    both = pairs.join(held.select(F.col("id").alias("a"), F.col("held").alias("x")), "a").join(held.select(F.col("id").alias("b"), F.col("held").alias("y")), "b")
    return both.mapInArrow(confirm, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *, width: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = ROWS, percent: int = PERCENT) -> DataFrame:
    """One row per document: key, n_shingles, component_id (smallest linked key, itself included), kept (whether that is its own).

    Documents are linked if their sets of ``width``-word runs share at least
    ``percent`` in 100 of their union. A pair just at that limit is missed
    with a chance of about 4 in a million with the default bands.

    Rows with a null key come back with null component_id and kept true: they
    can't be told apart, so none is removed. Repeated keys count as one
    document with several texts, and each of their rows comes back.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(texts, width, bands, rows))
    first = sketches.where("id is not null and same is not null").groupBy("same").agg(F.min("id").alias("first"))
    nodes = sketches.join(first.withColumnRenamed("first", "id"), ["same", "id"], "left_semi")
    shared = stored(_shared(nodes))
    pairs = stored(_candidates(shared))
    keyed = texts.where("id is not null")
    links = _confirmed(keyed, pairs, width, percent)
    equal = sketches.select("id", "same").join(first, "same").where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    labels = stored(components(links.union(equal)))
    further = _confirmed(keyed, stored(_apart(nodes, shared, labels, pairs, percent)), width, percent)
    a, b = (labels.select(F.col("node").alias(x), F.col("component").alias(f"at_{x}")) for x in "ab")
    joined = components(further.join(a, "a", "left").join(b, "b", "left").select(F.coalesce("at_a", "a").alias("a"), F.coalesce("at_b", "b").alias("b")))
    found = sketches.select("id", "n").join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("place", F.coalesce("component", "id"))
    found = found.join(joined.select(F.col("node").alias("place"), F.col("component").alias("onward")), "place", "left")
    component = F.coalesce("onward", "place")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
