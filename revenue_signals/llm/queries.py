"""The operators applied to landed tables: one function of (spark, folder) each.

A folder holds one Parquet dataset per table: ``documents`` (doc_id, text,
lang, source), ``pages`` (page_id, html) and ``embeddings`` (vec_id,
embedding). Every function reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import hamming, language, lattice, mixing, near_duplicates, order_minhash, pieces, render, repeats, sentencepieces, token_counts, token_files, whitening
from .storage import shared_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def edited_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints follow edits: each document against itself with half its text exchanged, and against the next one."""
    return order_minhash.compare_edited(_documents(spark, folder))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every text as subword ids, and whether decoding them restores it."""
    vocabulary = pieces.load(pieces.model_path())
    coded = sentencepieces.encoded(_documents(spark, folder).select("doc_id", "text"), vocabulary)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return sentencepieces.decoded(coded, vocabulary).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", same.alias("restored"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, predicted from its text by a network that has seen three quarters of the labels."""
    docs = _documents(spark, folder)
    kept_out = language.held_out(F.col("doc_id"), 4, 2)
    network = language.learn(docs.where(~kept_out))
    return language.with_language(docs.select("doc_id", kept_out.alias("held_out"), "text"), network).select("doc_id", "held_out", "lang_pred", "score")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under a subword lattice and under word counts, learnt from four fifths of the documents."""
    vocabulary = pieces.load(pieces.model_path())
    return lattice.scored(_documents(spark, folder), vocabulary, language.held_out(F.col("doc_id"), 5, 1))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each web page, laid out in lines."""
    return render.with_text(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "text")


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of what is left."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return repeats.without_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return hamming.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to shards, then look each document up in them by its key."""
    docs, path = _documents(spark, folder), shared_folder(spark)
    token_files.write_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    return token_files.read_all(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    copies = mixing.with_copies(_documents(spark, folder))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies."""
    return near_duplicates.near_duplicates(_documents(spark, folder))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four components in which vectors differ most, each scaled to variance one."""
    return whitening.whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it exceeds the token limit."""
    return token_counts.token_counts(_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
