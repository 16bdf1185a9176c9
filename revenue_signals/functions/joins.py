"""Join, grouping and top-1 helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list, name: str = "_rn") -> DataFrame:
    """Keep the first row per key under ``order`` (a list of sort columns).

    ``row_number() = 1`` lets Spark prune each key's sort to one row
    (a window group limit) instead of ranking whole groups.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) == 1).drop(name)


def sort_hash(name: str) -> Column:
    """A hash to group by ahead of the text column ``name``, which leaves the groups as they are.

    Spark sorts rows by the first 8 bytes of the first key and compares whole values only on ties. Ids that begin
    alike tie all the time, their hashes hardly ever."""
    return F.xxhash64(name).alias(f"_{name}_hash")
