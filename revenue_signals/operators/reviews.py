"""Human review queue: enqueue, ageing, workload, audit and work list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revenue_signals.config import OperationalSettings

SEVERITY_ORDER = {"critical": 1, "major": 2, "minor": 3}


def severity_rank(c: Column) -> Column:
    expr = None
    for name, rank in SEVERITY_ORDER.items():
        expr = F.when(c == name, F.lit(rank)) if expr is None else expr.when(c == name, F.lit(rank))
    return expr.otherwise(F.lit(len(SEVERITY_ORDER) + 1))


def has_hypothesis(hypotheses: DataFrame) -> DataFrame:
    return hypotheses.select("calendar_date", "decision_version").distinct().withColumn("hypothesis_available",
                                                                                        F.lit(True))


def review_enqueue(decisions: DataFrame, reviews: DataFrame, hypotheses: DataFrame) -> DataFrame:
    """One pending review per human-review decision that has none yet."""
    cands = decisions.filter(F.col("routing") == "human_review")
    new = cands.join(reviews.select("calendar_date", "decision_version"), ["calendar_date", "decision_version"],
                     "left_anti")
    return new.join(has_hypothesis(hypotheses), ["calendar_date", "decision_version"], "left").select(
        "calendar_date", "decision_version", "severity", "primary_reason_code", F.lit("pending").alias("status"),
        F.coalesce("hypothesis_available", F.lit(False)).alias("hypothesis_available"),
    )


def _hours(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 3.6e9


def review_ageing(states: DataFrame, as_of: Column, ops: OperationalSettings = OperationalSettings()) -> DataFrame:
    """Open reviews with age, hours in the current state and an ageing band."""
    open_ = states.filter(F.col("status").isin("pending", "in_review"))
    age = _hours(as_of, F.col("created_at"))
    band = (F.when(age >= ops.review_critical_hours, F.lit("critically_overdue"))
            .when(age >= ops.review_overdue_hours, F.lit("overdue"))
            .when(age >= ops.review_warning_hours, F.lit("warning"))
            .otherwise(F.lit("fresh")))
    return open_.select(
        "review_id", "status", age.alias("age_hours"), _hours(as_of, F.col("updated_at")).alias("hours_in_state"),
        band.alias("band"), (age >= ops.review_overdue_hours).alias("escalatable"), "last_command",
        "created_at", "severity",
    )


def review_status(states: DataFrame, ageing: DataFrame) -> DataFrame:
    """Workload by (status, severity) with ageing bands of open reviews."""
    df = states.join(ageing.select("review_id", "band"), "review_id", "left")
    return df.groupBy("status", "severity").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("band") == "warning").alias("warning"),
        F.count_if(F.col("band") == "overdue").alias("overdue"),
        F.count_if(F.col("band") == "critically_overdue").alias("critically_overdue"),
        F.count_if(F.col("status") == "approved").alias("approved"),
    )


def review_audit(states: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per review: accepted transitions, seconds to resolution, decision drift."""
    dec = decisions.select("calendar_date", "decision_version", F.col("severity").alias("_dsev"),
                           F.col("routing").alias("_routing"))
    df = states.join(dec, ["calendar_date", "decision_version"], "left")
    drifted = (F.col("_dsev").isNull() | ~F.col("_dsev").eqNullSafe(F.col("severity"))
               | (F.col("_routing") != "human_review"))
    secs = F.when(F.col("closed_at").isNotNull() & F.col("status").isin("resolved", "dismissed", "approved"),
                  F.floor((F.unix_micros("closed_at") - F.unix_micros("created_at")) / 1_000_000)).cast("bigint")
    return df.select("review_id", "status", F.col("accepted_commands").alias("transitions"),
                     secs.alias("seconds_to_resolution"), F.coalesce(drifted, F.lit(True)).alias("drifted"),
                     "resolution", "calendar_date", "decision_version")


def priority_queue(states: DataFrame, limit: int = 20) -> DataFrame:
    """Open reviews, worst severity first, then oldest."""
    open_ = states.filter(F.col("status").isin("pending", "in_review")).withColumn(
        "_sev", severity_rank(F.col("severity")))
    top = open_.orderBy("_sev", "created_at", "review_id").limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy("_sev", "created_at", "review_id")).cast("int").alias("rank"),
        "review_id", "severity", "status", "created_at", "assigned_to",
    )
