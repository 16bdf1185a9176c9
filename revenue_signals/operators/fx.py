"""Currency conversion of order facts.

The as-of lookup (latest rate within seven days, never a later one) is
turned into an equi-join: each stored rate is expanded over the order dates
it serves, so the fact side is joined on (currency, date) without a range
condition. The expanded rate calendar grows with days x currencies, not
with orders; Spark broadcasts it when its measured size is under the
broadcast threshold (at plan time from file statistics, or at run time
through adaptive execution) and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revenue_signals import config


def usd(local: Column, rate: Column) -> Column:
    """Local amount x rate, rounded half away from zero to 4 places.

    The local amount is narrowed to decimal(18,4) first, so the product is an
    exact decimal(37,12) and rounding happens once. An amount that does not fit
    is NULL, so one absurd order cannot stop a whole load.
    """
    return F.round(local.try_cast("decimal(18,4)") * rate.cast("decimal(18,8)"), 4).try_cast("decimal(18,4)")


def with_usd_amounts(facts: DataFrame) -> DataFrame:
    rate = F.col("exchange_rate_to_usd")
    return facts.withColumns({
        "gross_amount_usd": usd(F.col("gross_amount_local"), rate),
        "refund_amount_usd": usd(F.col("refund_amount_local"), rate),
        "net_amount_usd": usd(F.col("net_amount_local"), rate),
    })


def rate_validity(rates: DataFrame, max_age_days: int = config.FX_MAX_AGE_DAYS) -> DataFrame:
    """Expand each rate over the order dates for which it is the latest one
    at most ``max_age_days`` old: [rate_date, min(next rate - 1, rate_date + max_age)]."""
    w = Window.partitionBy("currency").orderBy("rate_date")
    nxt = F.lead("rate_date").over(w)
    bounded = rates.select(
        "currency", "rate_date", "rate_to_usd",
        F.least(F.date_add("rate_date", max_age_days),
                F.coalesce(F.date_sub(nxt, 1), F.date_add("rate_date", max_age_days))).alias("_last_day"),
    )
    return bounded.select(
        "currency", "rate_date", "rate_to_usd",
        F.explode(F.sequence("rate_date", "_last_day")).alias("order_date"),
    )


def attach_rates_asof(facts: DataFrame, rates: DataFrame, max_age_days: int = config.FX_MAX_AGE_DAYS) -> DataFrame:
    """Attach to each fact the latest rate of its currency dated within
    [order_date - max_age_days, order_date]. USD is 1 on its own date.
    Without a qualifying rate, the rate and USD amounts stay NULL."""
    feed = rates.filter(F.col("currency") != "USD")
    serving = rate_validity(feed, max_age_days).select(
        "currency", "order_date", F.col("rate_date").alias("_rate_date"), F.col("rate_to_usd").alias("_rate"))
    joined = facts.join(serving, ["currency", "order_date"], "left")
    is_usd = F.col("currency") == "USD"
    out = joined.withColumns({
        "rate_date": F.when(is_usd, F.col("order_date")).otherwise(F.col("_rate_date")),
        "exchange_rate_to_usd": F.when(is_usd, F.lit(1)).otherwise(F.col("_rate")).cast("decimal(18,8)"),
    }).drop("_rate_date", "_rate")
    return with_usd_amounts(out)


def attach_rates_same_day(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach only a rate published for the order's own date (USD is 1)."""
    same = rates.filter(F.col("currency") != "USD").select(
        "currency", F.col("rate_date").alias("order_date"), F.col("rate_to_usd").alias("_rate"))
    joined = facts.join(same, ["currency", "order_date"], "left")
    rated = joined.withColumn(
        "exchange_rate_to_usd",
        F.when(F.col("currency") == "USD", F.lit(1)).otherwise(F.col("_rate")).cast("decimal(18,8)"),
    ).drop("_rate")
    dated = rated.withColumn("rate_date", F.when(F.col("exchange_rate_to_usd").isNotNull(), F.col("order_date")))
    return with_usd_amounts(dated)


def fill_missing_rates(rated: DataFrame, rates: DataFrame, max_age_days: int = config.FX_MAX_AGE_DAYS) -> DataFrame:
    """Attach as-of rates to facts that have none, never replacing an applied rate."""
    has = rated.filter(F.col("exchange_rate_to_usd").isNotNull())
    missing = rated.filter(F.col("exchange_rate_to_usd").isNull()).drop(
        "exchange_rate_to_usd", "rate_date", "gross_amount_usd", "refund_amount_usd", "net_amount_usd")
    return has.unionByName(attach_rates_asof(missing, rates, max_age_days))


def fx_backfill_plan(same_day_rated: DataFrame, as_of_date: str, max_age_days: int = config.FX_MAX_AGE_DAYS) -> DataFrame:
    """Which currencies and shared date span the rate sync must request."""
    non_usd = same_day_rated.filter(F.col("currency") != "USD")
    per_currency = non_usd.groupBy("currency").agg(
        F.count_if(F.col("exchange_rate_to_usd").isNull()).alias("pending_orders"),
        F.min(F.when(F.col("exchange_rate_to_usd").isNull(), F.col("order_date"))).alias("_first"),
        F.max(F.when(F.col("exchange_rate_to_usd").isNull(), F.col("order_date"))).alias("_last"),
    )
    w = Window.partitionBy()
    first = F.min("_first").over(w)
    last = F.max("_last").over(w)
    as_of = F.lit(as_of_date).cast("date")
    return per_currency.select(
        "currency",
        F.when(first.isNull(), F.date_sub(as_of, max_age_days)).otherwise(F.date_sub(first, max_age_days)).alias("range_from"),
        F.when(last.isNull(), as_of).otherwise(last).alias("range_to"),
        "pending_orders",
    )


def fx_coverage(stored_rates: DataFrame, asof_rated: DataFrame) -> DataFrame:
    """Stored-rate coverage per (currency, source) and unconverted facts per currency."""
    coverage = stored_rates.groupBy("currency", "source").agg(
        F.count(F.lit(1)).alias("rate_count"),
        F.min("rate_date").alias("first_rate_date"),
        F.max("rate_date").alias("last_rate_date"),
    )
    unconverted = asof_rated.groupBy("currency").agg(
        F.count_if(F.col("exchange_rate_to_usd").isNull()).alias("unconverted_orders"))
    missing = unconverted.join(coverage.select("currency").distinct(), "currency", "left_anti").select(
        "currency", F.lit(None).cast("string").alias("source"), F.lit(0).cast("bigint").alias("rate_count"),
        F.lit(None).cast("date").alias("first_rate_date"), F.lit(None).cast("date").alias("last_rate_date"))
    rows = coverage.unionByName(missing)
    return rows.join(unconverted, "currency", "left").select(
        "currency", "source", "rate_count", "first_rate_date", "last_rate_date",
        F.coalesce("unconverted_orders", F.lit(0)).cast("bigint").alias("unconverted_orders"),
    )
