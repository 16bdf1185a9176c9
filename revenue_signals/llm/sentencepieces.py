"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

A text gets a leading space and is cut between characters that no piece
holds side by side, which is before every marked word (one that starts with
its spaces) and around most punctuation. No piece can cross such a cut, so
each distinct word is encoded once per task. Distinct words are sorted, which visits the trie
of their prefixes depth first: the best scores up to a common prefix are
kept from one word to the next. Characters outside the vocabulary become
byte pieces, so decoding restores every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import Vocabulary
from .words import cut_apart, slices

_REMEMBERED = 600_000
_UNKNOWN_COST = 10.0


def best_pieces(words: Iterable[str], vocabulary: Vocabulary, endings: dict[str, int] | None = None) -> Iterator[tuple[str, list[int]]]:
    """Each distinct marked word with the ids of its best segmentation, in sorted order.

    The best segmentation has the largest sum of weights; of equal ones, the
    one whose last piece is shortest. ``endings`` are the vocabulary's, if
    the caller has them already.
    """
    known, weights, sizes = (endings or vocabulary.endings()).get, vocabulary.weights.tolist(), vocabulary.sizes()
    rare = min(weights) - _UNKNOWN_COST
    scores, last, before = [0.0], [-1], ""  # by prefix length: the best score, and its last piece or -1 for a character's bytes
    for word in sorted(set(words)):
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del scores[shared + 1 :], last[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            start = end - 1
            top, step = scores[start] + rare, -1
            while start >= 0 and (piece := known(word[start:end])) is not None:
                if piece >= 0 and (score := scores[start] + weights[piece]) > top:
                    top, step = score, piece
                start -= 1
            scores.append(top)
            last.append(step)
        out, end = [], len(word)
        while end:
            piece = last[end]
            if piece >= 0:
                out.append(piece)
                end -= sizes[piece]
            else:
                out += [vocabulary.byte_ids[b] for b in reversed(word[end - 1].encode())]
                end -= 1
        out.reverse()
        yield word, out
        before = word


def _marked_words(texts: pa.Array, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(codes, starts, vocabulary) of the texts' marked words."""
    texts = pc.fill_null(texts, "")
    return cut_apart(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")), cuts)


class Encoder:
    """Encodes batches of texts and remembers the words that it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.endings, self.cuts = vocabulary, vocabulary.endings(), vocabulary.cuts()
        self.rows: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The piece ids of each text; none for null and empty texts."""
        codes, starts, words = _marked_words(texts, self.cuts)
        if len(self.rows) > _REMEMBERED:
            self.__init__(self.vocabulary)
        words = words.to_pylist()
        new = [w for w in words if w not in self.rows]
        if new:
            sizes, flat = [], []
            for word, found in best_pieces(new, self.vocabulary, self.endings):
                self.rows[word] = len(self.ends) - 1 + len(sizes)
                sizes.append(len(found))
                flat += found
            self.ids = np.concatenate([self.ids, np.array(flat, np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))[codes]
        sizes = self.ends[rows + 1] - self.ends[rows]
        until = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(until[-1]) + np.repeat(self.ends[rows] - until[:-1], sizes)
        return pa.ListArray.from_arrays(pa.array(until[starts], pa.int32()), pa.array(self.ids[at]))


def decode_lists(lists: pa.ListArray, values: pa.Array) -> pa.Array:
    """The text of each list of piece ids; ``values`` holds each id's bytes. Null lists give null, broken UTF-8 is replaced."""
    parts = values.take(lists.flatten())
    offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
    ends = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset :][offsets]
    data = bytes(parts.buffers()[2] or b"")
    missing = lists.is_null().to_pylist()
    return pa.array([None if gone else data[a + (data[a : a + 1] == b" ") : b].decode(errors="replace") for a, b, gone in zip(ends[:-1], ends[1:], missing, strict=True)], pa.string())


def encoded(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", output: str = "piece_ids") -> DataFrame:
    """Add each text's piece ids as an array; null and empty texts get an empty one. A column named ``output`` is replaced."""
    given = docs.drop(output)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, encoder.encode(part.column(text))], [*part.schema.names, output])

    return given.mapInArrow(encode, given.withColumn(output, F.array().cast("array<int>")).schema)


def decoded(docs: DataFrame, vocabulary: Vocabulary, pieces: str = "piece_ids", output: str = "decoded") -> DataFrame:
    """Add the text that the piece ids stand for. A column named ``output`` is replaced."""
    given = docs.drop(output)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = pa.array(vocabulary.values, pa.binary())
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, decode_lists(part.column(pieces), values)], [*part.schema.names, output])

    return given.mapInArrow(decode, given.withColumn(output, F.lit("").cast("string")).schema)
