"""Words, word hashes and runs of words for Arrow batches of texts.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``most`` bytes of text each (one row at least), to bound memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + most, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def split(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(codes, starts, vocabulary): the words of text i are vocabulary[codes[starts[i]:starts[i + 1]]].

    A null text has no words. ``lower`` turns A-Z, and no other letters, to lower case.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, vocabulary = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    starts = starts - starts[0]
    empty = pc.index(vocabulary, "").as_py()
    if empty >= 0:  # what stands before leading or after trailing white space
        real = codes != empty
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return codes, starts, vocabulary


def cut_apart(texts: pa.Array, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(codes, starts, vocabulary) of texts cut between certain neighbours.

    ``cuts`` has a flag for each pair of bytes, first * 256 + second. The
    parts joined are the text again.
    """
    texts = pc.fill_null(texts, "")
    if texts.offset:
        texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]] if len(texts) and texts.buffers()[2] else np.empty(0, np.uint8)
    begins = np.zeros(len(data), bool)
    begins[1:] = cuts[data[:-1].astype(np.uint16) * 256 + data[1:]]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    begins[: offsets[0]] = False
    heads = np.flatnonzero(begins)
    ends = np.concatenate([heads, [offsets[-1]]]).astype(np.int32)
    coded = pa.StringArray.from_buffers(len(heads), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(heads, offsets), coded.dictionary


def hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Each 64-bit value stirred, so that all its bits depend on all of its input."""
    values = values + np.uint64((seed * _ODD + _ODD) & _MASK)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values; built from runs of 1, 2, 4, ... values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, part, size = np.zeros(n, np.uint64), 0, values, 1
    while True:
        if width & size:
            out = out * np.uint64(pow(_ODD, size, 1 << 64)) + part[done : done + n]
            done += size
        if done == width:
            return mixed(out)
        part = part[:-size] * np.uint64(pow(_ODD, size, 1 << 64)) + part[size:]
        size *= 2


def whole(values: np.ndarray) -> np.uint64:
    """One hash of a whole sequence of 64-bit values, in order."""
    return np.uint64(xxhash.xxh3_64_intdigest(np.ascontiguousarray(values).tobytes()))
