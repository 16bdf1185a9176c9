"""Language-model scores from the lattice of all subword segmentations.

A word's probability is the sum over all its segmentations into pieces, each
the product of its pieces' probabilities; a forward recursion in log space
adds them up. The pieces are those of a public vocabulary, whose own scores
weight the segmentations at first; how often a new word uses each piece is
then learnt from the training documents by expectation maximisation. A word
that occurs in training is one more piece, which only stands alone; its
probability comes from its count, less a discount that pays for new words.
A document's probability is the product of its words' and of one end symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .pieces import Vocabulary
from .storage import stored
from .words import slices, split

ROUNDS, PRIOR = 4, 1_000.0
_BLOCK_BYTES = 24 << 20
_LN10 = log(10)


@dataclass
class Lattice:
    """Natural log probabilities of the vocabulary's pieces, of one byte of a character outside it, and of a word's end."""

    vocabulary: Vocabulary
    weights: list[float]
    byte: float
    end: float

    def _edges(self, word: str, end: int, known) -> list[tuple[int, int, float]]:
        """(start, piece, log probability) of every piece that ends at a place; piece -1 is one character spelt in bytes."""
        out, start = [], end - 1
        while start >= 0 and (piece := known(word[start:end])) is not None:
            if piece >= 0:
                out.append((start, piece, self.weights[piece]))
            start -= 1
        if not out or out[0][0] < end - 1:
            out.append((end - 1, -1, self.byte * len(word[end - 1].encode())))
        return out

    def log_chances(self, words: Iterable[str]) -> Iterator[float]:
        """The log probability of each word, over all its segmentations. Sorted words share their prefixes' sums."""
        known, forward, before = self.vocabulary.endings().get, [0.0], ""
        for word in words:
            word = " " + word
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del forward[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                terms = [forward[start] + weight for start, _, weight in self._edges(word, end, known)]
                top = max(terms)
                forward.append(top if len(terms) == 1 else top + log(sum([exp(t - top) for t in terms])))
            yield forward[-1] + self.end
            before = word

    def uses(self, words: Iterable[str]) -> tuple[np.ndarray, float]:
        """How often each piece, and bytes, are expected to be used in these words."""
        pieces, spelt, known = [0.0] * len(self.weights), 0.0, self.vocabulary.endings().get
        for word in words:
            word = " " + word
            forward, edges = [0.0], [[]]
            for end in range(1, len(word) + 1):
                edges.append(self._edges(word, end, known))
                terms = [forward[start] + weight for start, _, weight in edges[-1]]
                top = max(terms)
                forward.append(top + log(sum([exp(t - top) for t in terms])))
            share = [0.0] * len(word) + [1.0]  # the expected number of segmentations through each place
            for end in range(len(word), 0, -1):
                if share[end]:
                    for start, piece, weight in edges[end]:
                        part = share[end] * exp(forward[start] + weight - forward[end])
                        share[start] += part
                        if piece >= 0:
                            pieces[piece] += part
                        else:
                            spelt += part * len(word[start:end].encode())
        return np.array(pieces), spelt


def _learnt(vocabulary: Vocabulary, size: int, uses: Callable[[Lattice], tuple[np.ndarray, float]], rounds: int, prior: float) -> Lattice:
    """Expectation maximisation over ``size`` words, given how often a lattice is expected to use each piece in them."""
    own = np.zeros(len(vocabulary.weights))
    ids = list(vocabulary.ids.values())
    own[ids] = np.exp(vocabulary.weights[ids])
    own /= own.sum()
    ends = size + 1

    def lattice(pieces: np.ndarray, spelt: float) -> Lattice:
        used, spelt = pieces + prior * own, spelt + prior / 1000
        total = used.sum() + spelt + ends
        return Lattice(vocabulary, np.log(np.maximum(used, 1e-300) / total).tolist(), log(spelt / total / 256), log(ends / total))

    out = lattice(np.zeros(len(own)), 0.0)
    for _ in range(rounds if size else 0):
        out = lattice(*uses(out))
    return out


def fit(vocabulary: Vocabulary, words: list[str], *, rounds: int = ROUNDS, prior: float = PRIOR) -> Lattice:
    """Learn from distinct words how often a new word uses each piece.

    The vocabulary's own probabilities count as ``prior`` further uses, so
    pieces that the words never need keep a chance.
    """
    return _learnt(vocabulary, len(words), lambda model: model.uses(words), rounds, prior)


def fit_table(vocabulary: Vocabulary, words: DataFrame, size: int, *, rounds: int = ROUNDS, prior: float = PRIOR) -> Lattice:
    """As ``fit``, from a table's column ``word`` with ``size`` distinct words.

    Tasks add up the expected uses in their words; only one sum for each
    piece reaches Spark's driver.
    """

    def uses(model: Lattice) -> tuple[np.ndarray, float]:
        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, spelt = model.uses(word for batch in batches for word in batch.column("word").to_pylist())
            used = np.flatnonzero(pieces)
            yield pa.RecordBatch.from_arrays([pa.array([*used, -1], pa.int32()), pa.array([*pieces[used], spelt], pa.float64())], ["piece", "uses"])

        sums = words.select("word").mapInArrow(expected, "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        pieces = np.zeros(len(model.weights) + 1)  # the last place, -1, is for bytes
        pieces[sums["piece"].to_numpy()] = sums["uses"].to_numpy()
        return pieces[:-1], float(pieces[-1])

    return _learnt(vocabulary, size, uses, rounds, prior)


def scored(docs: DataFrame, vocabulary: Vocabulary, kept_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model learnt from the rows where ``kept_out`` is false.

    One row per document: key, held_out, n_tokens (words and the end),
    n_known (of these, found in training), train_tokens, base_score (log10
    likelihood under smoothed word counts) and score (log10 probability under
    the lattice). A-Z count as lower case. A null text is scored as an empty
    one. Rows with a null key are scored like others.

    Word counts cover all training documents, and piece probabilities are
    fitted on all their distinct words.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(kept_out, F.lit(False)).alias("out"))
    size = texts.agg(F.sum(F.octet_length("text")).alias("bytes"), F.sum(F.when(~F.col("out"), 1)).alias("trained")).first()
    blocks = 1 + (size.bytes or 0) // _BLOCK_BYTES
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", F.substring("text", 1, 40)), F.lit(blocks)).cast("int"))

    def count(block: pa.Table) -> pa.Table:
        found = []
        for batch in block.to_batches():
            for part in slices(batch):
                codes, starts, words = split(part.column("text"), lower=True)
                train = np.repeat(~part.column("out").to_numpy(zero_copy_only=False), np.diff(starts))
                found.append(pa.table({"word": words, "n": np.bincount(codes, weights=train, minlength=len(words)).astype(np.int64)}))
        summed = pa.concat_tables(found).group_by("word").aggregate([("n", "sum")])
        return pa.table({"block": pa.repeat(block.column("block")[0], len(summed)), "word": summed["word"], "n": summed["n_sum"]})

    by_block = stored(dealt.groupBy("block").applyInArrow(count, "block int, word string, n long"))
    counted = stored(by_block.groupBy("word").agg(F.sum("n").alias("n")))
    times = lambda n: F.count(F.when(F.col("n") == n, 1))
    known = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct"), times(1).alias("once"), times(2).alias("twice")).first()
    trained = size.trained or 0
    total, distinct = known.tokens + trained, known.distinct + (trained > 0)
    model = fit_table(vocabulary, counted.where("n > 0").repartition("word"), known.distinct)
    discount = known.once / (known.once + 2 * known.twice) if known.twice else 0.5
    new = discount * distinct / total if total else 1.0  # the chance that a token is a new word

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(model.log_chances(batch.column("word").to_pylist())), pa.float64())], ["word", "n", "chance"])

    rated = counted.repartition("word").sortWithinPartitions("word").mapInArrow(chances, "word string, n long, chance double")
    given = by_block.select("block", "word").join(rated, "word").select("block", "word", "n", "chance")
    end_count = trained

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        known_words = pc.cast(found["word"].combine_chunks(), pa.string())
        n = found["n"].to_numpy()
        seen_chance = np.log(np.maximum(n - discount, 1e-300) / max(total, 1))
        values = np.stack([np.log10(n + 0.5), n > 0, np.logaddexp(np.where(n > 0, seen_chance, -np.inf), found["chance"].to_numpy() + np.log(new)) / _LN10])
        out = []
        for batch in block.to_batches():
            for part in slices(batch):
                codes, starts, words = split(part.column("text"), lower=True)
                own = values[:, pc.index_in(words, known_words).to_numpy(zero_copy_only=False).astype(np.int64)[codes]] if len(codes) else np.zeros((3, 0))
                total_ = np.concatenate([np.zeros((3, 1)), np.cumsum(own, axis=1)], axis=1)
                base, seen, chance = total_[:, starts[1:]] - total_[:, starts[:-1]]
                tokens = np.diff(starts) + 1
                floor = np.log10(total + 0.5 * (distinct + 1))
                out.append(pa.table({"id": part.column("id"), "held_out": part.column("out"), "n_tokens": tokens, "n_known": np.rint(seen).astype(np.int64) + (end_count > 0), "train_tokens": np.full(len(tokens), total), "base_score": base + np.log10(end_count + 0.5) - tokens * floor, "score": chance + np.log10(max(end_count - discount, 0.5) / max(total, 1))}))
        return pa.concat_tables(out) if out else None

    result = dealt.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return result.withColumnRenamed("id", key)
