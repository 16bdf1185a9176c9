"""Warehouse tables on shared storage: ordinary Parquet datasets, written the ways the jobs need.

- ``replace``: a full rebuild (the KPI series);
- ``insert_if_absent``: first write wins on a key, appending only new keys
  (facts, rates, hypotheses, notifications, reviews, actions);
- ``upsert``: rows replace those with the same key, other keys and versions
  stay (scores, decisions, customers). Such a table is partitioned by month or
  by a hash of its key, and only the partitions that hold new rows are written;
- ``append``: add rows to an append-only log (run ledger, operational events).

Rows are computed and stored in the checkpoint folder before a table is
touched, so a job that fails while computing leaves its tables as they were.
A table has one writer at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revenue_signals import session

PART = "table_part"
KEY_PARTS = 64


def read(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """The table's rows, or None for a table never written."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(table).drop(PART)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table, or an empty frame with ``schema``."""
    df = read(spark, table, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def _computed(spark: SparkSession, rows: DataFrame) -> DataFrame:
    session.checkpoint_dir(spark)
    return rows.checkpoint(eager=True)


def replace(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Make ``rows`` the whole table."""
    _computed(spark, rows).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(table)


def append(spark: SparkSession, log: str, rows: DataFrame) -> None:
    """Append rows to an append-only log; existing rows are never rewritten."""
    rows.write.mode("append").parquet(log)


def insert_if_absent(spark: SparkSession, table: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """Append the rows whose key is not stored yet (first write wins) and return them."""
    current = read(spark, table)
    new = rows.dropDuplicates(key)
    if current is not None:
        new = new.join(current.select(*key), key, "left_anti").select(*rows.columns)
    new = _computed(spark, new)
    append(spark, table, new)
    return new


def _part(key: list[str]) -> Column:
    """The partition of a row: the month of its date, or a slice of its key's hashes."""
    if "calendar_date" in key:
        return F.year("calendar_date") * 100 + F.month("calendar_date")
    return F.pmod(F.xxhash64(*key), F.lit(KEY_PARTS)).cast("int")


def upsert(spark: SparkSession, table: str, rows: DataFrame, key: list[str]) -> None:
    """Replace stored rows sharing a key with ``rows``; keep all others."""
    new = _computed(spark, rows.withColumn(PART, _part(key)))
    if read(spark, table) is not None:
        touched = [r[PART] for r in new.select(PART).distinct().collect()]  # one number a partition
        held = spark.read.parquet(table).filter(F.col(PART).isin(touched))
        new = _computed(spark, held.join(new.select(*key), key, "left_anti").unionByName(new))
    new.repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(table)
