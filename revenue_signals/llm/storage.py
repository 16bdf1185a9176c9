"""Where intermediate tables go, and how a key range is cut into parts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new path in the folder that the driver and all executors share.

    That is ``spark.checkpoint.dir``, or the folder given to
    ``setCheckpointDir``; only a local session may have neither, and gets a
    temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tables-")
        spark.sparkContext.setCheckpointDir(folder)
    return f"{folder.rstrip('/')}/{uuid.uuid4()}"


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and written to the shared folder as a table.

    This cuts the lineage as ``checkpoint()`` does, so a lost executor costs
    no recomputation, but the files are compressed and later reads take only
    the columns they need. Like checkpoints, the files stay until the
    folder's owner clears it.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts_for(spark: SparkSession) -> int:
    """How many parts a table is dealt into: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_part(df: DataFrame, key: str, parts: int) -> Column:
    """The part (from 0) of each row when a numeric key's range is cut into about equal numbers of rows.

    The cuts are approximate quantiles: at most ``parts`` numbers reach
    the driver. Equal keys share a part; null keys are in part -1.
    """
    cuts = sorted(set(df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    if not cuts:
        return F.when(F.col(key).isNull(), -1).otherwise(0)
    bounds = F.array(*[F.lit(int(c)) for c in cuts]) if all(float(c).is_integer() for c in cuts) else F.array(*[F.lit(c) for c in cuts])
    return F.when(F.col(key).isNull(), -1).otherwise(F.size(F.filter(bounds, lambda c: c < F.col(key))))
