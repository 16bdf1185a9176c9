"""What each morning's detection run could know.

Late orders keep changing a day after its morning has passed. The facts are
therefore summed once per order date and the morning from which each counts;
running sums over these give every day a series of versions, each valid from
one morning until the next late arrival. A morning's run then sees, for its own
day and for every baseline day, the version valid that morning. All mornings
are scored together; none needs a run of its own, and what is joined grows
with the calendar, not with the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revenue_signals import config
from revenue_signals.config import DecisionThresholds, DetectorSettings
from revenue_signals.operators import decide, detect, kpi

RUN_HOUR = 7
DECISION_TIME = (7, 30)


def day_versions(rated: DataFrame, hour: int = RUN_HOUR, minute: int = 0) -> DataFrame:
    """KPI measures of each date as known from the run of ``valid_from`` to that of ``valid_to`` (NULL: still valid).

    The run for a date takes place at ``hour``:``minute`` on the following day
    and knows the facts received before. ``rated`` carries their ``received_at``.
    """
    run = F.greatest(F.col("order_date"), F.to_date(F.col("received_at") - F.make_dt_interval(hours=F.lit(hour), mins=F.lit(minute))))
    sums = {"gross_revenue_usd": "gross_amount_usd", "refund_amount_usd": "refund_amount_usd", "net_revenue_usd": "net_amount_usd"}
    added = rated.groupBy(F.col("order_date").alias("calendar_date"), run.alias("valid_from")).agg(
        F.count(F.lit(1)).alias("orders_count"), F.count("exchange_rate_to_usd").alias("converted_orders"),
        *[F.sum(column).alias(name) for name, column in sums.items()])
    so_far = Window.partitionBy("calendar_date").orderBy("valid_from")
    known = added.select(
        "calendar_date", "valid_from", F.date_sub(F.lead("valid_from").over(so_far), 1).alias("valid_to"),
        *[F.sum(name).over(so_far).alias(name) for name in ("orders_count", "converted_orders")],
        *[F.sum(name).over(so_far).try_cast("decimal(18,4)").alias(name) for name in sums])
    return known.select("calendar_date", "valid_from", "valid_to", *kpi.day_measures())


def morning_scores(versions: DataFrame, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """The detector's score of every date in its own morning's run, for dates of which any fact was known then.
    ``versions`` is read twice, so it should be stored."""
    own = versions.filter("valid_from = calendar_date").drop("valid_from", "valid_to").withColumn("eligible", detect.eligible())
    past = versions.filter(detect.eligible()).select(
        "day_of_week", "is_weekend", "valid_from", "valid_to", F.col("calendar_date").alias("day"), F.struct(*detect.BASELINE_FIELDS).alias("item"))
    seen = (F.col("day") < F.col("calendar_date")) & (F.col("valid_from") <= F.col("calendar_date")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("calendar_date")))
    for group, size, name, count in (("day_of_week", settings.same_weekday_window, "_same_weekday", "_n_dow"),
                                     ("is_weekend", settings.day_type_window, "_same_type", "_n_type")):
        latest = F.reverse(F.slice(F.sort_array(F.collect_list("item"), asc=False), 1, size))  # at most one item a day
        found = own.select("calendar_date", group).join(past, group).filter(seen).groupBy("calendar_date").agg(
            latest.alias(name), F.count(F.lit(1)).alias(count))
        own = own.join(found, "calendar_date", "left").fillna(0, [count])
    return detect.score(detect.chosen_baseline(own, settings), settings=settings, keep=["orders_count"])


def morning_backtest(mornings: DataFrame, final: DataFrame) -> DataFrame:
    """Each date's verdict in its own morning's run beside the ``final`` one, which knows all later arrivals."""
    early = mornings.select("calendar_date", "orders_count", "baseline_status", "anomaly_score", F.col("is_anomaly").alias("flag"))
    both = final.select("calendar_date", F.col("is_anomaly").alias("final_flag")).join(early, "calendar_date", "left")
    flag = F.coalesce("flag", F.lit(False))
    outcome = (F.when(flag & F.col("final_flag"), "confirmed").when(flag, "false_alarm")
               .when(F.col("final_flag"), "missed").otherwise("quiet"))
    return both.select("calendar_date", F.coalesce("orders_count", F.lit(0)).alias("morning_orders"), F.col("baseline_status").alias("morning_status"),
                       F.col("anomaly_score").alias("morning_score"), flag.alias("morning_flag"), "final_flag", outcome.alias("outcome"))


def verdict_history(versions: DataFrame, hour: int = DECISION_TIME[0], minute: int = DECISION_TIME[1],
                    settings: DetectorSettings = DetectorSettings(), thresholds: DecisionThresholds = DecisionThresholds()) -> DataFrame:
    """Every severity that a date was given by some morning's decision run, from the run that first gave it.

    Each run is scored as a series of its own, over the versions it could
    know. Only dates that a new version may have moved are scored: those from
    the earliest date with one on. ``versions`` come from ``day_versions`` with
    the same time and are read twice, so they should be stored.
    """
    last = versions.agg(F.max("valid_from")).first()[0]  # nothing changes after this run
    runs = F.sequence("valid_from", F.coalesce("valid_to", F.lit(last).cast("date")))
    known = versions.withColumn("run", F.explode(runs)).withColumn(
        "_moved", F.min(F.when(F.col("run") == F.col("valid_from"), F.col("calendar_date"))).over(Window.partitionBy("run")))
    known = known.drop("valid_from", "valid_to")
    baselined = detect.calendar_baseline(known, ["run"], settings).filter(F.col("calendar_date") >= F.col("_moved"))
    scores = detect.stored_scores(detect.score(baselined, ["run"], settings=settings))
    decided = decide.decide(decide.business_impact(scores, known, thresholds, ["run"]))
    earlier = Window.partitionBy("calendar_date").orderBy("run")  # one row a run
    changes = decided.withColumn("previous_severity", F.lag("severity").over(earlier)).filter(~F.col("severity").eqNullSafe(F.col("previous_severity")))
    rank = F.array(*[F.lit(s) for s in config.SEVERITIES])
    return changes.select(
        "calendar_date", (F.date_add("run", 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(hour), mins=F.lit(minute))).alias("decided_at"),
        "severity", "previous_severity", F.col("actual_net_revenue_usd").alias("net_revenue_usd"),
        F.coalesce(F.array_position(rank, F.col("severity")) > F.array_position(rank, F.col("previous_severity")), F.lit(False)).alias("escalated"))
