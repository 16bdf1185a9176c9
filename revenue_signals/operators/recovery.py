"""The fact table after every way in: landed orders, file envelopes, replayed dead letters.

The loads have a fixed priority, so which payload brings an order is one
minimum per order id over all valid payloads together. That needs a single
shuffle with partial aggregation, however many loads there are, and the
result does not depend on when each load ran.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revenue_signals.operators import orders


def revalidated(validated: DataFrame, codes: DataFrame, as_of: Column) -> DataFrame:
    """Failed arrivals judged again as if received at ``as_of``, when more codes may be known. Their payloads are
    not read again: typing does not depend on the clock."""
    typed = [c for c in validated.columns if c not in ("region_id", "product_id", "channel_id", "errors", "error_message", "is_valid")]
    return orders.validate_orders(validated.filter(~F.col("is_valid")).select(*typed).withColumn("received_at", as_of), codes)


def consolidated_facts(landing: DataFrame, envelopes: DataFrame, replays: DataFrame) -> DataFrame:
    """One fact per order id with its ``origin`` and ``source_id``, from validated arrivals of three loads.

    An order belongs to the first load that brings it: 'landing' (earliest
    arrival), then 'envelope' (earliest fetch, then envelope, then place in
    it), then 'replay' (smallest original arrival), whatever values later
    payloads carry.
    """
    nothing = F.lit(None)
    loads = (("landing", landing, nothing, nothing), ("envelope", envelopes, F.col("received_at"), F.col("element_index")),
             ("replay", replays, nothing, nothing))
    payloads = [
        rows.filter("is_valid").select(
            "order_id", F.struct(*orders.FACT_FIELDS, F.lit(origin).alias("origin"), F.col("ingestion_id").alias("source_id")).alias("f"),
            F.struct(F.lit(turn).alias("load"), at.cast("timestamp").alias("at"), F.col("ingestion_id").alias("id"),
                     place.cast("int").alias("place")).alias("turn"))
        for turn, (origin, rows, at, place) in enumerate(loads)]
    first = reduce(DataFrame.unionByName, payloads).groupBy("order_id").agg(F.min_by("f", "turn").alias("f"))
    return orders.as_facts(first.select("order_id", "f", F.col("f.origin").alias("origin"), F.col("f.source_id").alias("source_id")))


def restatement(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """What restated (KPI series, decisions) change against the earlier ones, one row per date that either side has."""
    sides = []
    for name, (series, decisions) in (("before", before), ("after", after)):
        sides.append(series.join(decisions.select("calendar_date", "severity"), "calendar_date", "left").select(
            "calendar_date", F.col("orders_count").alias(f"orders_{name}"), F.col("net_revenue_usd").alias(f"net_{name}"),
            F.col("severity").alias(f"severity_{name}")))
    both = sides[0].join(sides[1], "calendar_date", "full")
    return both.select("calendar_date", "orders_before", "orders_after", "net_before", "net_after", "severity_before", "severity_after",
                       (~F.col("severity_before").eqNullSafe(F.col("severity_after"))).alias("verdict_changed"))
