"""Daily sales and KPI series from converted facts.

The fact-sized work is one partial/final hash aggregation per (keys, date).
Everything after that runs on one row per series day. ``keys`` selects the
series: empty for the company-wide series, e.g. ``["region_id"]`` for one
series per region; windows partition by the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revenue_signals.functions.joins import sort_hash


def _ratio(num: Column, den: Column, places: int, dtype: str) -> Column:
    """num / den rounded half away from zero; NULL on a zero or NULL denominator."""
    return F.round(F.try_divide(num, den), places).try_cast(dtype)


def iso_day_of_week(d: Column) -> Column:
    """ISO weekday, Monday 1 .. Sunday 7."""
    return F.weekday(d) + 1


def new_customers(facts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Customers whose first fact (within the series) falls on each date."""
    keys = list(keys or [])
    first = facts.groupBy(*keys, "customer_id").agg(F.min("order_date").alias("calendar_date"))
    return first.groupBy(*keys, "calendar_date").agg(F.count(F.lit(1)).alias("new_customers"))


def daily_sales(rated: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Orders, customers, units and USD money per order date.

    Money sums cover converted facts only (NULL when none); order value is
    gross USD over all orders; 2-place money, 4-place refund rate.
    """
    keys = list(keys or [])
    agg = rated.groupBy(*keys, F.col("order_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross_amount_usd").alias("_gross"),
        F.sum("refund_amount_usd").alias("_refund"),
        F.sum("net_amount_usd").alias("_net"),
        F.count_if(F.col("exchange_rate_to_usd").isNull()).alias("orders_pending_fx"),
    )
    gross = F.col("_gross").cast("decimal(18,4)")
    refund = F.col("_refund").cast("decimal(18,4)")
    return agg.select(
        *keys, "calendar_date", "orders_count", "distinct_customers", "units",
        F.round("_gross", 2).try_cast("decimal(18,2)").alias("gross_revenue_usd"),
        F.round("_refund", 2).try_cast("decimal(18,2)").alias("refund_amount_usd"),
        F.round("_net", 2).try_cast("decimal(18,2)").alias("net_revenue_usd"),
        _ratio(gross, F.col("orders_count").cast("decimal(20,0)"), 2, "decimal(18,2)").alias("average_order_value_usd"),
        _ratio(refund, gross, 4, "decimal(9,4)").alias("refund_rate"),
        "orders_pending_fx",
    )


def rolling_means(kpi: DataFrame, keys: list[str] | None = None, column: str = "net_revenue_usd") -> DataFrame:
    """Trailing 7- and 28-calendar-day means of ``column`` and their sample sizes.

    Frames are calendar ranges over the day number, so missing days and
    NULL values shrink the sample instead of reaching further back.
    """
    keys = list(keys or [])
    day = F.unix_date("calendar_date")
    w7 = Window.partitionBy(*keys).orderBy(day).rangeBetween(-6, 0)
    w28 = Window.partitionBy(*keys).orderBy(day).rangeBetween(-27, 0)
    return kpi.withColumns({
        "rolling_7d_avg_net_revenue_usd": F.round(F.avg(column).over(w7), 4).cast("decimal(18,4)"),
        "sample_7d": F.count(column).over(w7).cast("int"),
        "rolling_28d_avg_net_revenue_usd": F.round(F.avg(column).over(w28), 4).cast("decimal(18,4)"),
        "sample_28d": F.count(column).over(w28).cast("int"),
    })


KPI_COLUMNS = [
    "calendar_date", "day_of_week", "is_weekend", "orders_count", "converted_orders", "orders_pending_fx",
    "gross_revenue_usd", "refund_amount_usd", "net_revenue_usd", "average_order_value_usd", "refund_rate",
    "fx_completeness_pct", "is_complete", "new_customers", "rolling_7d_avg_net_revenue_usd",
    "rolling_28d_avg_net_revenue_usd",
]


def day_measures() -> list[Column | str]:
    """A day's KPI columns from its order count, converted orders and USD sums."""
    return [
        iso_day_of_week(F.col("calendar_date")).alias("day_of_week"),
        (iso_day_of_week(F.col("calendar_date")) >= 6).alias("is_weekend"),
        "orders_count",
        "converted_orders",
        (F.col("orders_count") - F.col("converted_orders")).alias("orders_pending_fx"),
        "gross_revenue_usd",
        "refund_amount_usd",
        "net_revenue_usd",
        _ratio(F.col("net_revenue_usd"), F.col("converted_orders").cast("decimal(20,0)"), 4, "decimal(18,4)")
        .alias("average_order_value_usd"),
        _ratio(F.col("refund_amount_usd"), F.col("gross_revenue_usd"), 6, "decimal(9,6)").alias("refund_rate"),
        _ratio(F.col("converted_orders").cast("decimal(20,0)") * 100, F.col("orders_count").cast("decimal(20,0)"), 3,
               "decimal(6,3)").alias("fx_completeness_pct"),
        (F.col("orders_count") == F.col("converted_orders")).alias("is_complete"),
    ]


def kpi_daily(rated: DataFrame, keys: list[str] | None = None, with_extras: bool = False) -> DataFrame:
    """The daily KPI series: one row per (keys, order date) having a fact.

    Order value = net USD / converted orders (4 places); refund rate =
    refunds / gross (6 places); FX completeness = 100 x converted / orders
    (3 places). A day is complete when no order lacks a rate. Rolling means
    include the current day and partly converted days. With ``with_extras``
    the distinct-customer and unit counts of the day are kept as well.
    """
    keys = list(keys or [])
    money = ["gross_revenue_usd", "refund_amount_usd", "net_revenue_usd"]
    # Orders are read once: a customer's days first, then each customer's first day, then the days' totals.
    visits = rated.groupBy(*keys, "customer_id", F.col("order_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count("exchange_rate_to_usd").alias("converted_orders"),
        F.sum("gross_amount_usd").alias("gross_revenue_usd"),
        F.sum("refund_amount_usd").alias("refund_amount_usd"),
        F.sum("net_amount_usd").alias("net_revenue_usd"),
        *([F.sum("quantity").alias("units_sold")] if with_extras else []),
    )
    first_day = F.min("calendar_date").over(Window.partitionBy(sort_hash("customer_id"), *keys, "customer_id"))
    aggs = [
        F.sum("orders_count").alias("orders_count"),
        F.sum("converted_orders").alias("converted_orders"),
        *[F.sum(c).try_cast("decimal(18,4)").alias(c) for c in money],
        F.count_if(F.col("calendar_date") == F.col("_first_day")).alias("new_customers"),
    ]
    if with_extras:
        aggs += [F.count("customer_id").alias("customers_count"), F.sum("units_sold").cast("bigint").alias("units_sold")]
    daily = visits.withColumn("_first_day", first_day).groupBy(*keys, "calendar_date").agg(*aggs)
    extras = ["customers_count", "units_sold"] if with_extras else []
    kpi = daily.select(
        *keys,
        "calendar_date",
        *day_measures(),
        "new_customers",
        *extras,
    )
    rolled = rolling_means(kpi, keys).drop("sample_7d", "sample_28d")
    return rolled.select(*keys, *KPI_COLUMNS, *extras)


def approx_daily_customers(facts: DataFrame) -> DataFrame:
    """Distinct customers and orders per (order date, region).

    Orders are first counted per customer, which partial aggregation does
    before the shuffle, so the second count sees one row per customer and
    day however often they order. The counts are exact.
    """
    per_customer = facts.groupBy(F.col("order_date").alias("calendar_date"), "region_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"))
    return per_customer.groupBy("calendar_date", "region_id").agg(
        F.count("customer_id").alias("approx_customers"), F.sum("_orders").alias("orders_count"))


def approx_order_value_quantiles(rated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of converted order value per day.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most n / accuracy) and returns values that occur in the data.
    """
    converted = rated.filter(F.col("net_amount_usd").isNotNull())
    q = F.percentile_approx("net_amount_usd", [0.5, 0.9, 0.99], accuracy)
    return converted.groupBy(F.col("order_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("converted_orders"), q.alias("_q")).select(
        "calendar_date", "converted_orders",
        F.col("_q")[0].cast("decimal(18,4)").alias("p50_net_usd"),
        F.col("_q")[1].cast("decimal(18,4)").alias("p90_net_usd"),
        F.col("_q")[2].cast("decimal(18,4)").alias("p99_net_usd"),
    )
