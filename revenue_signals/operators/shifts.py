"""Slow declines and lasting level shifts of revenue.

A day's deviation from its baseline may be small and still recur for weeks. The
median deviation over a window of scored days shows such a shift, while one
extreme day can't move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHIFT_DAYS = 21
SHIFT_PCT = 20.0


def sustained_shifts(scores: DataFrame, days: int = SHIFT_DAYS, limit_pct: float = SHIFT_PCT) -> DataFrame:
    """The typical deviation of each scored day's window: itself and the ``days`` - 1 scored days before it.

    ``scores`` holds detector scores with ``series`` and the KPI's
    ``net_revenue_usd``. Days without a full window give no row; days whose
    baseline median is 0 count for the window's length only.
    """
    median = F.col("revenue_baseline_median").cast("double")
    scored = scores.filter(F.col("baseline_status") == "scored").withColumn(
        "_pct", F.try_divide(100 * (F.col("net_revenue_usd").cast("double") - median), F.abs(median)))
    window = Window.partitionBy("series").orderBy("calendar_date").rowsBetween(1 - days, 0)
    seen = scored.select(
        "series", "calendar_date", F.min("calendar_date").over(window).alias("window_from"),
        F.percentile("_pct", F.lit(0.5)).over(window).alias("typical_deviation_pct"),
        F.count(F.lit(1)).over(window).alias("_days"), F.sum(F.col("is_anomaly").cast("int")).over(window).cast("int").alias("flagged_days"))
    return seen.filter(F.col("_days") == days).select(
        "series", "calendar_date", "window_from", "typical_deviation_pct",
        F.coalesce(F.abs("typical_deviation_pct") >= limit_pct, F.lit(False)).alias("is_shift"), "flagged_days")
