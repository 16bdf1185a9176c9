"""Document fingerprints by Order MinHash.

A text is cut into overlapping runs of ``k`` characters; equal runs are
told apart by their occurrence number. Each of ``hashes`` random orders
selects the ``tuple_size`` smallest numbered runs, which are put back into
text order and hashed as a tuple. Two texts agree in many positions of
their signatures only if they share runs *in the same order*, so the share
of equal positions follows edit distance, not just overlap.

A fingerprint is the signature in hexadecimal, four digits per position.
Null and empty texts have the empty fingerprint; a text shorter than ``k``
counts as one run. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import parts_for, range_part
from .words import mixed, runs, whole

K, HASHES, TUPLE = 8, 32, 2
_BLOCK = 4096


def _numbered(grams: np.ndarray) -> np.ndarray:
    """Each run's hash stirred with how often the same run stood before it."""
    n = len(grams)
    low = np.uint64((1 << n.bit_length()) - 1)
    order = np.sort((grams & ~low) | np.arange(n, dtype=np.uint64))
    at, kind = (order & low).astype(np.int64), order & ~low
    index = np.arange(n)
    first = np.maximum.accumulate(np.where(np.concatenate([[True], kind[1:] != kind[:-1]]), index, 0))
    again = np.empty(n, np.uint64)
    again[at] = index - first
    return mixed(grams + again * np.uint64(0x9E3779B97F4A7C15))


def _at_most(ranks: np.ndarray, limit: np.uint32) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the few values up to a limit, looked for eight flags at a time."""
    rows, width = ranks.shape
    flags = np.zeros((rows, -(-width // 8) * 8), bool)
    np.less_equal(ranks, limit, out=flags[:, :width])
    eight = np.flatnonzero(flags.view(np.uint64))
    inside = np.flatnonzero(flags.reshape(-1, 8)[eight])
    at = eight[inside >> 3] * 8 + (inside & 7)
    row = at // flags.shape[1]
    return row, at - row * flags.shape[1]


def signature(text: str | None, k: int = K, hashes: int = HASHES, tuple_size: int = TUPLE) -> np.ndarray:
    """``hashes`` 16-bit numbers; none for a null or empty text."""
    if not text:
        return np.empty(0, np.uint16)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    grams = runs(points, k) if len(points) >= k else np.array([whole(points)])
    n, take = len(grams), min(tuple_size, len(grams))
    small = (_numbered(grams) >> np.uint64(32)).astype(np.uint32)
    factors = (mixed(np.arange(hashes, dtype=np.uint64), 7) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    expected = 6.0 * tuple_size
    while True:  # only values below a limit can be among the smallest; the limit rises until each order has enough
        limit = np.uint32(min(2**32 - 1, expected / n * 2**32))
        found = []
        for start in range(0, n, _BLOCK):
            ranks = small[start : start + _BLOCK] * factors[:, None]
            row, column = _at_most(ranks, limit)
            found.append((row, column + start, ranks[row, column]))
        row, column, rank = (np.concatenate(x) for x in zip(*found, strict=True))
        if limit == 2**32 - 1 or np.bincount(row, minlength=hashes).min() >= take:
            break
        expected *= 4
    order = np.argsort((row.astype(np.uint64) << np.uint64(32)) | rank, kind="stable")
    firsts = np.searchsorted(row[order], np.arange(hashes))
    chosen = np.sort(column[order][firsts[:, None] + np.arange(take)], axis=1)
    out = np.arange(hashes, dtype=np.uint64)
    for i in range(take):
        out = mixed(out + grams[chosen[:, i]], i + 1)
    return (out >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal positions of two signatures; two empty texts are alike, an empty and another one are not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return float(np.mean(a == b))


def _hex(signature_: np.ndarray) -> str:
    return signature_.astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint; every row and column is kept, a column named ``output`` is replaced."""

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: _hex(signature(x)), na_action=None)

    return docs.withColumn(output, fingerprint(F.col(text)))


def _with_follower(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deal documents into parts by descending key; the first of the next part follows each part's last, marked ``extra``."""
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body")).where("id is not null")
    parts = 4 * parts_for(docs.sparkSession)
    part = range_part(rows, "id", parts)
    tops = sorted(rows.select("id", part.alias("part")).groupBy("part").agg(F.max("id").alias("id")).collect())  # one row a part
    spark = docs.sparkSession
    follows = spark.createDataFrame([(top.id, tops[(i + 1) % len(tops)].part) for i, top in enumerate(tops)], f"id {rows.schema['id'].dataType.simpleString()}, above int")
    own = F.struct(part.cast("int").alias("part"), F.lit(False).alias("extra"))
    other = F.struct(F.col("above").alias("part"), F.lit(True).alias("extra"))
    dealt = rows.join(F.broadcast(follows), "id", "left").select("id", "body", F.explode(F.when(F.col("above").isNull(), F.array(own)).otherwise(F.array(own, other))).alias("to"))
    return dealt.select("id", "body", "to.*").repartition(parts_for(spark), "part").sortWithinPartitions("part", "extra", F.desc("id"), "body")


def compare_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and the same text with its second half exchanged, and say how alike they are.

    The last floor(n / 2) characters of a text make way for as many (or
    all) from the start of the next document in descending order of
    ``key``; the first document follows the last. Documents whose key is
    null have no place in that order and are left out; rows with equal keys
    are taken in order of their text. One row per document: key, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness to
    the edited text) and near_next (to the next document).

    Whole texts are shuffled once, into ranges of the key; only one boundary
    document for each range is sent twice.
    """
    kind = docs.schema[key].dataType.simpleString()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the document whose successor comes next: part, key, text, signature

        for batch in batches:
            out = []
            for id_, body, part, extra in batch[["id", "body", "part", "extra"]].itertuples(index=False, name=None):
                if last is None and extra:
                    continue  # a further row with the boundary's key
                own = signature(body)
                if last is not None:
                    _, before, old, sign = last
                    half = len(old) // 2
                    edited = old[: len(old) - half] + body[:half]
                    other = signature(edited) if edited != old else sign
                    out.append((before, len(old), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), _hex(sign), _hex(other), likeness(sign, other), likeness(sign, own)))
                last = None if extra else (part, id_, body, own)
            yield pd.DataFrame(out, columns=["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    result = _with_follower(docs, key, text).mapInPandas(compare, f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return result.withColumnRenamed("key", key)
