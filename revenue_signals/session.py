"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings each job needs for correct results, whatever the cluster defaults:
# UTC business dates, last-wins duplicate JSON keys in landed payloads, and
# adaptive execution for skewed keys.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Settings for speed. Typing landed payloads costs far more than reading them,
# so files are read in small splits that occupy all cores; and generated methods
# above 8000 bytes of bytecode are never compiled by the JVM, so Spark must not
# fuse operators beyond that.
SPEED_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings of REQUIRED_CONF and SPEED_CONF to a session."""
    for key, value in (REQUIRED_CONF | SPEED_CONF).items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shuffle_parts(spark: SparkSession) -> int:
    """How many parts a shuffle has in this session."""
    setting = str(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one set
    on the context earlier). Only a local session without one, as in tests,
    gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="revenue-signals-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "revenue-signals") -> SparkSession:
    """A local session for tests and single-machine runs, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("SPARK_DRIVER_MEMORY", "8g"))
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
