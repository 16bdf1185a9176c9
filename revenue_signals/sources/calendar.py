"""The business calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revenue_signals import config


def calendar_days(spark: SparkSession, date_from: str = config.CALENDAR_FROM,
                  date_to: str = config.CALENDAR_TO) -> DataFrame:
    """One row per date in [date_from, date_to] with its calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        "calendar_date",
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("iso_week"),
        (F.weekday(d) + 1).alias("iso_day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def calendar_dim(spark: SparkSession, typed: DataFrame, date_from: str = config.CALENDAR_FROM,
                 date_to: str = config.CALENDAR_TO) -> DataFrame:
    """The calendar with the number of typed arrivals dated on each day
    (re-deliveries and invalid orders included; 0 when none)."""
    arrivals = typed.filter(F.col("order_date").isNotNull()).groupBy(
        F.col("order_date").alias("calendar_date")).agg(F.count(F.lit(1)).alias("order_arrivals"))
    return calendar_days(spark, date_from, date_to).join(arrivals, "calendar_date", "left").withColumn(
        "order_arrivals", F.coalesce("order_arrivals", F.lit(0)).cast("bigint"))
