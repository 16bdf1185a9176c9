"""Closed code lists (regions, products, channels) as a type-1 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_dimension(code_lists: DataFrame) -> DataFrame:
    """One row per (kind, code): the surrogate id of its first listing, the
    label of its latest listing, and when it was first and last listed.

    Labels change in place while the surrogate id stays; exact repeated rows
    count once. Ties on the latest ``updated_at`` go to the greater label.
    """
    return (
        code_lists.dropDuplicates()
        .groupBy("kind", "code")
        .agg(
            F.min_by("code_id", F.struct("updated_at", "code_id")).alias("code_id"),
            F.max_by("label", F.struct("updated_at", "label")).alias("label"),
            F.min("updated_at").alias("first_listed_at"),
            F.max("updated_at").alias("label_updated_at"),
        )
        .select("kind", "code", F.col("code_id").cast("int").alias("code_id"), "label",
                "first_listed_at", "label_updated_at")
    )


# The type-1 code dimension stated in SQL (DuckDB dialect).
CODE_LIST_UPSERT_SQL = """
WITH rows AS (SELECT DISTINCT kind, code, label, code_id, updated_at FROM code_lists)
SELECT kind, code,
  CAST(arg_min(code_id, (updated_at, code_id)) AS INTEGER) AS code_id,
  arg_max(label, (updated_at, label)) AS label,
  min(updated_at) AS first_listed_at,
  max(updated_at) AS label_updated_at
FROM rows GROUP BY kind, code
"""
