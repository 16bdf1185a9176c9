"""Exact token counts of whole texts, with bounded memory for huge ones.

A text of up to ``CHUNK_CHARS`` characters is taken apart where words always
end, before white space, and each distinct part is encoded once. A longer one
is encoded in chunks that overlap. Each chunk reports where its tokens and
its words (the parts that the tokenizer splits before it merges bytes) begin.
The split reads forwards only, so once two overlapping chunks begin a word at
the same character, both go on alike from there: the tokens before that
character are taken from the left chunk, those after it from the right one.
If an overlap holds no such place, as within one endless word, it is doubled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import cut_apart, slices

TOKENIZER_FILE, TOKEN_LIMIT = "byte_bpe_50k.json", 512
CHUNK_CHARS, OVERLAP_CHARS = 60_000, 200
_REMEMBERED = 1_000_000


def _cuts() -> np.ndarray:
    """Pairs of bytes between which a word always ends: the last byte of a character that can't be white space, and an ASCII white space."""
    out = np.zeros((256, 256), bool)
    ends_space = [0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF, *range(0x80, 0x8B)]  # last bytes of white space beyond ASCII
    solid = [b for b in (*range(33, 127), *range(0x80, 0xC0)) if b not in ends_space]
    out[np.ix_(solid, [9, 10, 11, 12, 13, 32])] = True
    return out.ravel()


class TokenCounter:
    """Counts a text's tokens as its tokenizer (the definition of a tokenizers file) gives them.

    Only tokenizers that split texts by the byte-level pattern, without
    normalisation or special tokens that look around them, are proven to
    split alike from any word's beginning; others encode every text at once.
    """

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        before, added = parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
        plain = all(not (t["single_word"] or t["lstrip"] or t["rstrip"]) for t in added)
        forwards = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        self.splittable = bool(forwards and plain and not parts.get("normalizer"))
        self.chunk, self.overlap = chunk, overlap
        self.cuts, self.known = _cuts() & self.splittable, {}
        # What a chunk's end may have cut: a special token, or white space whose last character belongs to the next word.
        self.unsure = max([3, *(len(t["content"]) for t in added)]) + 3

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        long = pc.greater(pc.utf8_length(texts), self.chunk).to_numpy(zero_copy_only=False) & self.splittable
        out = np.zeros(len(texts), np.int64)
        codes, starts, parts = cut_apart(texts.filter(pa.array(~long)), self.cuts)
        if len(self.known) > _REMEMBERED:
            self.known = {}
        parts = parts.to_pylist()
        new = [part for part in parts if part not in self.known]
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        sizes = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        out[~long] = np.diff(np.concatenate([[0], np.cumsum(sizes[codes])])[starts])
        for i in np.flatnonzero(long):
            out[i] = self._spliced(texts[int(i)].as_py())
        return out

    def _encoded(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        """(characters at which words begin, tokens before each, tokens in all) of text[start:end]."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array(found.word_ids, np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-1))
        offsets = found.offsets
        return np.array([offsets[i][0] for i in first], np.int64) + start, first, len(words)

    def _spliced(self, text: str) -> int:
        total, start, overlap = 0, 0, self.overlap
        middle = self.chunk
        left = self._encoded(text, start, middle + overlap)
        done = 0  # tokens of the left chunk that an earlier one has given
        while middle + overlap < len(text):
            after = middle + self.chunk
            right = self._encoded(text, middle, after + overlap)
            sure = left[0][(left[0] >= middle) & (left[0] <= middle + overlap - self.unsure)]
            common = np.intersect1d(sure, right[0])
            if len(common):
                place = int(common[0])
                total += int(left[1][np.searchsorted(left[0], place)]) - done
                done = int(right[1][np.searchsorted(right[0], place)])
                start, middle, left = place, after, right
                if overlap > self.overlap:
                    overlap = self.overlap
                    left, done = self._encoded(text, start, middle + overlap), 0
            else:
                overlap *= 2
                left, done = self._encoded(text, start, middle + overlap), 0
        return total + left[2] - done


def token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", *, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) for every row: its UTF-8 bytes, its tokens, and whether these are more than ``limit``.

    ``tokenizer`` is a file of the tokenizers library. No begin, end or
    padding tokens are added; special strings inside a text count as the
    library counts them. A null text counts as an empty one. Rows with equal
    or null keys are counted each for itself. Other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        counter = TokenCounter(definition)
        for batch in batches:
            for part in slices(batch):
                texts = pc.fill_null(part.column("text"), "")
                tokens = pa.array(counter.count(texts))
                yield pa.RecordBatch.from_arrays([part.column("id"), pc.binary_length(texts).cast(pa.int64()), tokens, pc.greater(tokens, limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", key)
