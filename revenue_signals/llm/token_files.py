"""Token ids in binary shards with constant-time access by document key.

Documents are tokenised and stored in ascending order of their keys. One
shard holds a range of keys: the raw little-endian ids of its documents, one
after the other, and an index. The index is a minimal perfect hash of the
keys: each level is a bit array in which a key owns its bit if no other key
of that level fell on it; the others go on to the next level. The number of
bits set before a key's bit is its slot, which holds a fingerprint of the
key (so that unknown keys are noticed) and the document's place.

Shards are rows of a Parquet table (shard, tokens, width, low, high, keys, index, payload),
so they live in any store that Spark reads and writes. ``width`` is the
number of bytes of an id, ``low`` and ``high`` are the smallest and the
largest key, ``keys`` all of them in order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import parts_for, range_part
from .words import cut_apart, mixed, slices

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
_BITS_PER_KEY, _REMEMBERED = 2, 600_000
_SLOT = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("offset", "<u8")])


class KeyIndex:
    """A minimal perfect hash over 64-bit keys, with a slot for each."""

    def __init__(self, levels: list[np.ndarray], slots: np.ndarray) -> None:
        self.levels, self.slots = levels, slots
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x) - x for x in levels]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys, level + 1) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> KeyIndex:
        """Index distinct keys."""
        levels, left = [], keys.astype(np.int64).view(np.uint64)
        while len(left):
            size = _BITS_PER_KEY * len(left)
            place = cls._place(left, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone.astype(np.int64))
            left = left[~alone[place]]
        out = cls(levels, np.zeros(len(keys), _SLOT))
        slot = out._slots_of(keys)
        out.slots["fingerprint"][slot] = cls._fingerprints(keys)
        out.slots["offset"][slot], out.slots["length"][slot] = offsets, lengths
        return out

    @staticmethod
    def _fingerprints(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys.astype(np.int64).view(np.uint64)) >> np.uint64(32)).astype(np.uint32)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.int64).view(np.uint64)
        out = np.full(len(keys), -1)
        for i, bits in enumerate(self.levels):
            open_ = np.flatnonzero(out < 0)
            if not len(open_):
                break
            place = self._place(keys[open_], i, len(bits))
            own = bits[place] == 1
            out[open_[own]] = self.before[i] + self.ranks[i][place[own]]
        return out

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(found, offset, length) for each key, in constant time each."""
        slot = self._slots_of(keys)
        held = self.slots[np.maximum(slot, 0)] if len(self.slots) else np.zeros(len(keys), _SLOT)
        return (slot >= 0) & (held["fingerprint"] == self._fingerprints(keys)), held["offset"], held["length"]

    def to_bytes(self) -> bytes:
        """Number of levels, their sizes in bits, the packed bits, the slots."""
        head = struct.pack(f"<{len(self.levels) + 1}I", len(self.levels), *map(len, self.levels))
        return head + b"".join(np.packbits(x.astype(bool)).tobytes() for x in self.levels) + self.slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        """The index that ``to_bytes`` wrote."""
        (count,) = struct.unpack_from("<I", data)
        sizes, at, levels = struct.unpack_from(f"<{count}I", data, 4), 4 + 4 * count, []
        for size in sizes:
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size).astype(np.int64))
            at += -(-size // 8)
        return cls(levels, np.frombuffer(data, _SLOT, offset=at))


def _cuts() -> np.ndarray:
    """Where this tokenizer's tokens always end: before white space, and between a letter and a sentence's punctuation."""
    out = np.zeros((256, 256), bool)
    space = [9, 10, 11, 12, 13, 32]
    out[:, space] = True
    out[np.ix_(space, space)] = False
    out[np.ix_([*range(65, 91), *range(97, 123)], [ord(c) for c in '.,;:!?)"'])] = True
    return out.ravel()


class _Tokens:
    """Token ids of texts; each distinct part of a text is tokenised once."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.cuts = _cuts()
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, starts): text i has ids[starts[i]:starts[i + 1]]."""
        codes, starts, words = cut_apart(texts, self.cuts)
        if len(self.rows) > _REMEMBERED:
            self.clear()
        words = words.to_pylist()
        new = [w for w in words if w not in self.rows]
        if new:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.rows.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new)), strict=True))
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))[codes]
        sizes = self.ends[rows + 1] - self.ends[rows]
        until = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(until[-1]) + np.repeat(self.ends[rows] - until[:-1], sizes)], until[starts]


def write_shards(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", *, end_id: int = END_ID) -> None:
    """Tokenise every text, append ``end_id`` to each, and write the shards to the table ``path``.

    ``tokenizer`` is a file of the tokenizers library. Keys are whole
    numbers; rows with a null key can't be found again and are left out. Null
    and empty texts have only the end id. Rows that share a key are stored
    one after the other, in order of their texts, as one document.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("id is not null")
    # Few large tasks: each tokenises a distinct word once.
    tasks = max(1, parts_for(docs.sparkSession) // 2)
    parts = 2 * tasks
    dealt = rows.withColumn("shard", range_part(rows, "id", parts).cast("int"))

    def build(shard: int, ids: list[int], tokens: list[np.ndarray]) -> pa.RecordBatch:
        keys, first = np.unique(np.array(ids, np.int64), return_index=True)
        ends = np.cumsum([0, *map(len, tokens)])
        starts = ends[first]
        lengths = np.diff([*starts, ends[-1]])
        payload = np.concatenate(tokens)
        narrow = payload.astype("<u2" if payload.max() < 65_536 else "<u4")
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([len(payload)], pa.int64()), pa.array([narrow.itemsize], pa.int32()), pa.array([keys[0]], pa.int64()), pa.array([keys[-1]], pa.int64()), pa.array([keys.astype("<i8").tobytes()], pa.binary()), pa.array([KeyIndex.build(keys, starts, lengths).to_bytes()], pa.binary()), pa.array([narrow.tobytes()], pa.binary())], ["shard", "tokens", "width", "low", "high", "keys", "index", "payload"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        encoder, current, ids, tokens = _Tokens(definition), None, [], []
        for batch in batches:
            for part in slices(batch):
                values, starts = encoder.encode(part.column("text"))
                for i, (shard, id_) in enumerate(zip(part.column("shard").to_pylist(), part.column("id").to_pylist(), strict=True)):
                    if shard != current and ids:
                        yield build(current, ids, tokens)
                        ids, tokens = [], []
                    current = shard
                    ids.append(id_)
                    tokens.append(np.append(values[starts[i] : starts[i + 1]], np.uint32(end_id)))
        if ids:
            yield build(current, ids, tokens)

    ordered = dealt.repartition(tasks, "shard").sortWithinPartitions("shard", "id", "text")
    ordered.mapInArrow(write, "shard int, tokens long, width int, low long, high long, keys binary, index binary, payload binary").write.option("compression", "zstd").parquet(path)


def _firsts(shards: DataFrame) -> dict[int, int]:
    """For each shard, the number of ids in all shards before it; two numbers a shard reach the driver."""
    out, total = {}, 0
    for row in sorted(shards.select("shard", "tokens").collect()):
        out[row.shard] = total
        total += row.tokens
    return out


def _found(shard: int, first: int, index: bytes, payload: bytes, width: int, keys: np.ndarray) -> pa.RecordBatch:
    """What the shard's index and payload say of these keys; unknown ones are left out."""
    held, offsets, lengths = KeyIndex.from_bytes(index).find(keys)
    tokens = np.frombuffer(payload, f"<u{width}")
    offsets, lengths = offsets[held].astype(np.int64), lengths[held].astype(np.int64)
    sums = [zlib.crc32(tokens[a : a + n].astype("<u4").tobytes()) for a, n in zip(offsets, lengths, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(keys[held]), pa.array(offsets + first), pa.array(lengths), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])


_RESULT = "id long, start long, n_tokens long, ids_crc32 long"


def read_all(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every stored document: key, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is that of its ids as little-endian unsigned 32-bit
    numbers. Each shard is read where it lies, without a shuffle.
    """
    shards = spark.read.parquet(path)
    firsts = _firsts(shards)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _found(row["shard"], firsts[row["shard"]], row["index"], row["payload"], row["width"], np.frombuffer(row["keys"], "<i8"))

    return shards.mapInArrow(read, _RESULT).withColumnRenamed("id", key)


def find(spark: SparkSession, path: str, keys: list[int], key: str = "doc_id") -> DataFrame:
    """The same columns for some keys only. Of each shard that can hold one, its index is asked; unknown keys give no row."""
    shards = spark.read.parquet(path)
    firsts, asked = _firsts(shards), np.unique(np.array(keys, np.int64))
    wanted = shards.where(F.exists(F.array(*[F.lit(int(k)) for k in asked]), lambda k: (k >= F.col("low")) & (k <= F.col("high"))))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _found(row["shard"], firsts[row["shard"]], row["index"], row["payload"], row["width"], asked)

    return wanted.drop("keys").mapInArrow(look, _RESULT).withColumnRenamed("id", key)
