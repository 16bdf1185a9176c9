"""Exchange-rate feed: flatten responses into stored daily rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revenue_signals import config
from revenue_signals.functions import json as J

RATE_COLUMNS = ["currency", "rate_date", "rate_to_usd", "source", "response_id"]


def rate_publications(rate_feed: DataFrame) -> DataFrame:
    """Every valid (currency, date, rate) published by every response.

    Each body maps date text to an object whose ``USD`` entry is the rate in
    USD per unit. Dates must be exactly yyyy-MM-dd; null, non-numeric, zero
    and negative rates are dropped; unreadable bodies give nothing.
    """
    entries = rate_feed.select(
        "response_id", "fetched_at",
        F.upper(J.strip(F.col("currency"))).alias("currency"),
        F.explode(F.try_variant_get(J.parse(F.col("body")), "$", "map<string,variant>")).alias("_date", "_entry"),
    )
    rate = J.as_decimal(F.try_variant_get(F.col("_entry"), "$.USD", "variant"), 18, 8)
    return entries.select(
        "response_id", "fetched_at", "currency",
        F.when(F.col("_date").rlike(J.ISO_DATE_TEXT), F.col("_date").try_cast("date")).alias("rate_date"),
        rate.alias("rate_to_usd"),
    ).filter(F.col("rate_date").isNotNull() & (F.col("rate_to_usd") > 0))


def parse_rate_feed(rate_feed: DataFrame) -> DataFrame:
    """One stored rate per (currency, date): the first valid publication.

    Later revisions of a published date are ignored (first write wins),
    ordering publications by (fetched_at, response_id). No gaps are filled.
    """
    pubs = rate_publications(rate_feed)
    first = pubs.groupBy("currency", "rate_date").agg(
        F.min_by(F.struct("rate_to_usd", "response_id"), F.struct("fetched_at", "response_id")).alias("p"))
    return first.select(
        "currency", "rate_date", F.col("p.rate_to_usd").alias("rate_to_usd"), F.lit("feed").alias("source"),
        F.col("p.response_id").alias("response_id"),
    )


def identity_usd_rates(spark: SparkSession, rates: DataFrame | None = None,
                       date_from: str = config.CALENDAR_FROM, date_to: str = config.CALENDAR_TO) -> DataFrame:
    """A USD rate of 1 for every calendar day that lacks one, source 'identity'."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))).alias("rate_date"))
    out = days.select(
        F.lit("USD").alias("currency"), "rate_date", F.lit(1).cast("decimal(18,8)").alias("rate_to_usd"),
        F.lit("identity").alias("source"),
    )
    if rates is not None:
        out = out.join(rates.filter(F.col("currency") == "USD").select("currency", "rate_date"),
                       ["currency", "rate_date"], "left_anti")
    return out


# USD identity rates over the default calendar (DuckDB dialect); the feed
# never carries USD, so every day appears.
IDENTITY_USD_RATES_SQL = """
SELECT 'USD' AS currency, CAST(d AS DATE) AS rate_date, CAST(1 AS DECIMAL(18,8)) AS rate_to_usd,
       'identity' AS source
FROM range(DATE '2025-01-01', DATE '2028-01-01', INTERVAL 1 DAY) t(d)
"""
