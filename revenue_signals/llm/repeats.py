"""Passages that repeat across documents, found by relative Lempel-Ziv parsing.

Every document is factored against all documents with smaller keys. The
reference is indexed in blocks: a block spans the windows of ``window``
words that share their smallest short word run (the anchor), so a passage
of that length is cut alike wherever it stands. Parsing takes whole blocks
that the index knows from an earlier document; consecutive ones form a
factor. At factor boundaries, where a block's surroundings differ, its
windows are looked up one by one. A word is a repeat if a factor of at least
``window`` words covers it.

Blocks and windows are compared by hashes through shuffles with partial
aggregation, so a passage that very many documents share is one row for each
task, not a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from .storage import stored
from .words import _ODD, hashes, mixed, runs, slices, split

WINDOW_WORDS, ANCHOR_WORDS = 50, 12
_PLACE = np.uint64((1 << 24) - 1)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, starts, vocabulary = split(texts)
    return (hashes(vocabulary)[codes] if len(vocabulary) else np.empty(0, np.uint64)), starts


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _blocks(words: np.ndarray, starts: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(document, first window, last window, anchor, content) of every block; windows count from the document's start.

    Beyond the places that fit beside a hash, words are read in stretches that
    overlap by all but one word of a window, so each window is in one stretch.
    """
    most = int(_PLACE) + 1
    if len(words) > most:
        found = []
        for begin in range(0, len(words) - window + 1, most - window + 1):
            cut = np.clip(starts, begin, min(begin + most, len(words)))
            document, first, last, *rest = _blocks(words[begin : begin + most], cut - begin, window, anchor)
            moved = (cut - starts)[document]
            found.append((document, first + moved, last + moved, *rest))
        return tuple(map(np.concatenate, zip(*found, strict=True)))
    if len(words) < window:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = runs(words, anchor)
    place = np.arange(len(grams), dtype=np.uint64)
    at = (_least((grams & ~_PLACE) | place, window - anchor + 1) & _PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = np.flatnonzero(owner[: len(words) - window + 1] == owner[window - 1 :])
    new = np.ones(len(inside), bool)
    new[1:] = (at[inside[1:]] != at[inside[:-1]]) | (owner[inside[1:]] != owner[inside[:-1]])
    head = np.flatnonzero(new)
    first, last = inside[head], inside[np.concatenate([head[1:], [len(inside)]]) - 1] if len(inside) else inside
    base, inverse = np.uint64(_ODD), np.uint64(pow(_ODD, -1, 1 << 64))
    ups, downs = np.full(len(words), base), np.full(len(words), inverse)
    ups[0] = downs[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(ups), dtype=np.uint64)])
    content = mixed((total[last + window] - total[first]) * np.cumprod(downs)[first]) + mixed((at[first] - first).astype(np.uint64) * np.uint64(1 << 20) + (last - first).astype(np.uint64))
    document = owner[first]
    return document, first - starts[document], last - starts[document], grams[at[first]], content


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", *, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """(key, mark, spans): for each document that repeats an earlier one, runs of windows as (first, last), counted in words.

    Windows first to last, each ``window`` words long, also start in a
    document with a smaller key; they cover words first to last + window - 1.
    Rows with a null key or text have no spans, and serve as no reference.
    Where rows share a key, each has its own spans: ``mark``, a hash of the
    text, tells them apart.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text")).where("id is not null and text is not null")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                document, first, last, anchors, content = _blocks(*_word_hashes(part.column("text")), window, anchor)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(document)), part.column("mark").take(pa.array(document)), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(anchors.view(np.int64)), pa.array(content.view(np.int64))], ["id", "mark", "first", "last", "anchor", "content"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, starts = _word_hashes(part.column("text"))
                whole = runs(words, window)
                owners, places = [], []
                for i, edges in enumerate(part.column("edges").to_pylist()):
                    for edge in edges:
                        places.append(np.arange(edge["first"], edge["last"] + 1) + starts[i])
                        owners.append(np.full(len(places[-1]), i))
                if places:
                    at, owner = np.concatenate(places), np.concatenate(owners)
                    yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner)), part.column("mark").take(pa.array(owner)), pa.array((at - starts[owner]).astype(np.int32)), pa.array(whole[at].view(np.int64))], ["id", "mark", "first", "content"])

    indexed = stored(texts.mapInArrow(blocks, f"id {kind}, mark long, first int, last int, anchor long, content long"))
    # The summaries are stored before each join: only then can Spark split a join whose key a very common passage fills.
    known = stored(indexed.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), (F.min("content") != F.max("content")).alias("differs")).where("low < high").select("anchor", "differs"))
    shared = stored(indexed.join(known, "anchor"))
    earliest = stored(shared.groupBy("anchor", "content").agg(F.min("id").alias("source")))
    judged = stored(shared.join(earliest, ["anchor", "content"]).select("id", "mark", "first", "last", "differs", (F.col("id") > F.col("source")).alias("repeat")))
    edges = judged.where("differs and not repeat").groupBy("id", "mark").agg(F.collect_set(F.struct("first", "last")).alias("edges"))
    looked = stored(texts.join(edges, ["id", "mark"]).mapInArrow(windows, f"id {kind}, mark long, first int, content long"))
    sources = stored(looked.groupBy("content").agg(F.min("id").alias("source"), F.max("id").alias("high")).where("source < high").select("content", "source"))
    single = looked.join(sources, "content").where("id > source").select("id", "mark", "first", F.col("first").alias("last"))
    spans = judged.where("repeat").select("id", "mark", "first", "last").union(single)
    return spans.groupBy("id", "mark").agg(F.collect_set(F.struct("first", "last")).alias("spans")).withColumnRenamed("id", key)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", *, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Every document with its repeated words taken out.

    Adds n_words, n_removed, kept_sha256 (of the kept words joined by single
    spaces) and kept_text: the text as it was if nothing was removed, else
    the kept words joined by single spaces. All other columns stay; columns
    with these names are replaced. A null text has no words; its kept_text
    is null. Rows that share a key are cut each by its own text, and are no
    reference for one another.
    """
    spans = repeated_spans(docs, key, text, window=window, anchor=anchor).select(F.col(key).alias("_repeats_key"), F.col("mark").alias("_repeats_mark"), F.col("spans").alias("_spans"))
    given = docs.drop("n_words", "n_removed", "kept_sha256", "kept_text", "_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed, digests, kept = batch.column(text).to_pylist(), [], [], [], []
            for body, found in zip(texts, batch.column("_spans").to_pylist(), strict=True):
                words = (body or "").encode().split()
                counts.append(len(words))
                if found:
                    depth = np.zeros(len(words) + 1, np.int32)
                    np.add.at(depth, [x["first"] for x in found], 1)
                    np.add.at(depth, [x["last"] + window for x in found], -1)
                    stays = np.cumsum(depth[:-1]) == 0
                    words = [w for w, stay in zip(words, stays.tolist(), strict=True) if stay]
                joined = b" ".join(words)
                removed.append(counts[-1] - len(words))
                digests.append(hashlib.sha256(joined).hexdigest())
                kept.append(joined.decode() if found else body)
            rest = [name for name in batch.schema.names if name != "_spans"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests), pa.array(kept, pa.string())], [*rest, "n_words", "n_removed", "kept_sha256", "kept_text"])

    schema = StructType([*given.schema.fields]).add("n_words", LongType()).add("n_removed", LongType()).add("kept_sha256", StringType()).add("kept_text", StringType())
    own = (F.col(key) == F.col("_repeats_key")) & (F.xxhash64(text) == F.col("_repeats_mark"))
    return given.join(spans, own, "left").drop("_repeats_key", "_repeats_mark").mapInArrow(cut, schema)
