"""Which regions, products and channels moved revenue on the flagged days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ("region", "product", "channel")


def segment_days(rated: DataFrame) -> DataFrame:
    """Net revenue per day and segment of each dimension, from one pass over the facts.

    Facts are first summed per combination of codes, so what is split by
    dimension no longer grows with the orders.
    """
    ids = [f"{name}_id" for name in DIMENSIONS]
    cells = rated.groupBy("order_date", *ids).agg(F.sum("net_amount_usd").alias("net"))
    segments = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("segment_id")) for name in DIMENSIONS])
    return cells.select("order_date", "net", F.inline(segments)).groupBy("order_date", "dimension", "segment_id").agg(
        F.sum("net").cast("decimal(28,4)").alias("net"))


def anomaly_drivers(rated: DataFrame, baselined: DataFrame, scores: DataFrame) -> DataFrame:
    """Each segment's revenue on a flagged day against its mean over the day's baseline days, largest movement first.

    ``baselined`` holds the KPI days with their baselines. A baseline day
    without the segment counts as 0, so the movements of a dimension add up
    to the day's. Segments without a fact on any of these days are left out.
    """
    flagged = baselined.join(scores.filter("is_anomaly").select("calendar_date"), "calendar_date", "left_semi")
    dates = F.col("baseline.calendar_date")
    days = flagged.select("calendar_date", F.size(dates).alias("size"), F.explode(F.concat(F.array("calendar_date"), dates)).alias("order_date"))
    own = F.col("order_date") == F.col("calendar_date")
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("net"))), F.lit(0)).cast("decimal(28,4)")
    moved = days.join(segment_days(rated), "order_date").groupBy("calendar_date", "dimension", "segment_id").agg(
        total(own).try_cast("decimal(18,4)").alias("actual_usd"),
        F.round(total(~own) / F.first("size").cast("decimal(10,0)"), 4).try_cast("decimal(18,4)").alias("expected_usd"))
    moved = moved.withColumn("delta_usd", (F.col("actual_usd") - F.col("expected_usd")).try_cast("decimal(18,4)"))
    order = Window.partitionBy("calendar_date", "dimension").orderBy(F.desc(F.abs("delta_usd")), "segment_id")
    return moved.withColumn("driver_rank", F.row_number().over(order))
