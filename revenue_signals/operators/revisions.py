"""What the sources corrected after the warehouse had stored it: order values and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revenue_signals.operators import fx, orders
from revenue_signals.sources import rates as R

COMPARED = ("channel", "currency", "customer_id", "order_date", "product", "quantity", "refund_amount", "region", "unit_price")


def order_revisions(validated: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders whose latest valid arrival differs from the one loaded, with the differing fields and both net values in USD.

    Both arrivals come from one aggregation per order. Typed values are
    compared, so padding and number formats are no change. Only changed
    orders are valued, each version at the rate of its own currency and date.
    """
    arrival = F.struct("ingestion_id", *COMPARED)
    both = validated.filter("is_valid").groupBy("order_id").agg(
        F.min_by(arrival, "ingestion_id").alias("loaded"), F.max_by(arrival, "ingestion_id").alias("latest"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"loaded.{name}").eqNullSafe(F.col(f"latest.{name}")), F.lit(name)) for name in COMPARED]))
    changed = both.withColumn("changed_fields", differing).filter(F.size("changed_fields") > 0)
    versions = changed.select("order_id", "changed_fields", F.col("latest.ingestion_id").alias("latest_ingestion_id"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("version"), *[F.col(f"{name}.{c}").alias(c) for c in ("order_date", "currency", "quantity", "unit_price", "refund_amount")])
        for name in ("loaded", "latest")])))
    gross, net = orders.local_amounts(F.col("quantity"), F.col("unit_price"), F.col("refund_amount"))
    valued = fx.attach_rates_asof(versions.withColumns({
        "gross_amount_local": gross, "refund_amount_local": F.col("refund_amount"), "net_amount_local": net}), rates)
    pairs = valued.groupBy("order_id", "latest_ingestion_id", "changed_fields").agg(*[
        F.max(F.when(F.col("version") == name, F.col("net_amount_usd"))).alias(f"{name}_net_usd") for name in ("loaded", "latest")])
    return pairs.withColumn("delta_usd", (F.col("latest_net_usd") - F.col("loaded_net_usd")).try_cast("decimal(18,4)"))


def rate_revision_impact(rate_feed: DataFrame, stored: DataFrame, rated: DataFrame) -> DataFrame:
    """Stored rates that the provider has since corrected, and by how much the orders converted with them are off.

    The corrected rates are few, so the facts are reduced to those that used
    one before anything is summed.
    """
    latest = R.rate_publications(rate_feed).groupBy("currency", "rate_date").agg(
        F.max_by("rate_to_usd", F.struct("fetched_at", "response_id")).alias("latest_rate"))
    revised = stored.select("currency", "rate_date", F.col("rate_to_usd").alias("stored_rate")).join(latest, ["currency", "rate_date"]).filter(
        "stored_rate <> latest_rate")
    affected = rated.join(revised, ["currency", "rate_date"]).groupBy("currency", "rate_date").agg(
        F.count(F.lit(1)).alias("orders_affected"), F.sum("net_amount_usd").alias("stored"),
        F.sum(fx.usd(F.col("net_amount_local"), F.col("latest_rate"))).alias("latest"))
    money = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(28,4)")
    return revised.join(affected, ["currency", "rate_date"], "left").select(
        "currency", "rate_date", "stored_rate", "latest_rate", F.coalesce("orders_affected", F.lit(0)).alias("orders_affected"),
        money("stored").alias("stored_net_usd"), money("latest").alias("latest_net_usd"),
        (money("latest") - money("stored")).cast("decimal(28,4)").alias("delta_usd"))
