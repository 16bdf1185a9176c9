"""From raw documents to subword ids, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run``
writes every stage's result to the shared folder and reads it again as the
next one's input. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revenue_signals.llm import language, mixing, near_duplicates, pieces, repeats, sentencepieces
from revenue_signals.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is recognisable; without any labels to learn from, only those without a letter."""
    return language.recognised(docs, language.learn(docs, noise=True))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    dropped = groups.where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that stand in an earlier document; documents with nothing left go."""
    cut = repeats.without_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.col("kept_text")
    return cut.withColumns({"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by their sources' target weights; a document taken twice is there twice."""
    return mixing.mixed(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text as subword ids."""
    coded = sentencepieces.encoded(docs.select("doc_id", "source", "lang", "text"), pieces.load(pieces.model_path()))
    return coded.select("doc_id", "source", "lang", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("known language", known_language),
    ("one of each near copy", one_of_each),
    ("without repeated passages", without_repeats),
    ("mixed to target weights", mixed_sources),
    ("subword ids", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
