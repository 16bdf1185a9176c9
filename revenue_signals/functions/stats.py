"""Robust statistics over small array columns (a baseline of at most a few
dozen values), written with Spark's higher-order functions so they run
inside the JVM without a Python worker.

Each intermediate (sorted values, median, sorted deviations, MAD, scale)
is added as its own column in its own projection. Sorting once and
referring to the sorted column keeps expression trees linear instead of
re-sorting the same array in every branch that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def median_of_sorted(s: Column) -> Column:
    """Median of an ascending double array; an even count averages the middle two. NULL when empty."""
    n = F.size(s)
    mid = F.floor(n / 2).cast("int")
    odd = F.element_at(s, mid + 1)
    even = (F.element_at(s, F.greatest(mid, F.lit(1))) + F.element_at(s, mid + 1)) / 2.0
    return F.when(n <= 0, F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise(even)


def mean(values: Column) -> Column:
    """Arithmetic mean of a double array, summed left to right. NULL when empty."""
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values))


def with_robust_stats(df: DataFrame, values: Column, observed: Column, prefix: str, deviation: str,
                      mad_scale: float, mean_abs_dev_scale: float, relative_floor: float) -> DataFrame:
    """Add ``{prefix}median``, ``mad``, ``mean_abs_dev``, ``scale``, ``z`` and
    ``deviation`` for one signal.

    spread = mad_scale x MAD when MAD > 0, else mean_abs_dev_scale x mean
    absolute deviation; scale = max(spread, relative_floor x |median|),
    NULL when 0; z = (observed - median) / scale, uncapped; deviation is
    100 x (observed - median) / median ('percent', NULL when the median is 0)
    or observed - median ('absolute').
    """
    p = prefix
    df = df.withColumns({f"{p}sorted": F.array_sort(F.transform(values, lambda x: x.cast("double"))),
                         f"{p}observed": observed.cast("double")})
    df = df.withColumn(f"{p}median", median_of_sorted(F.col(f"{p}sorted")))
    m = F.col(f"{p}median")
    df = df.withColumn(f"{p}devs", F.array_sort(F.transform(F.col(f"{p}sorted"), lambda x: F.abs(x - m))))
    df = df.withColumns({f"{p}mad": median_of_sorted(F.col(f"{p}devs")),
                         f"{p}mean_abs_dev": mean(F.col(f"{p}devs"))})
    mad, mean_dev = F.col(f"{p}mad"), F.col(f"{p}mean_abs_dev")
    spread = F.when(mad > 0, mad * mad_scale).otherwise(mean_dev * mean_abs_dev_scale)
    df = df.withColumn(f"{p}_raw_scale", F.greatest(spread, F.abs(m) * relative_floor))
    raw = F.col(f"{p}_raw_scale")
    df = df.withColumn(f"{p}scale", F.when(raw == 0, F.lit(None).cast("double")).otherwise(raw))
    o = F.col(f"{p}observed")
    dev = F.when(m != 0, 100.0 * (o - m) / m) if deviation == "percent" else o - m
    df = df.withColumns({f"{p}z": (o - m) / F.col(f"{p}scale"), f"{p}deviation": dev})
    return df.drop(f"{p}sorted", f"{p}devs", f"{p}_raw_scale")
