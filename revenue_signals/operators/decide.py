"""Deterministic decision layer: business impact, severity, routing, reasons.

Rules read the scores as stored (rounded decimals), and the first matching
rule wins in each list. All of this runs on one row per scored day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revenue_signals import config
from revenue_signals.config import DecisionThresholds


def business_impact(stored: DataFrame, kpi: DataFrame, thresholds: DecisionThresholds = DecisionThresholds(),
                    keys: list[str] | None = None, day_size: str | None = None) -> DataFrame:
    """Expected and actual revenue, deltas, impact tier and damage flags per scored day.

    ``stored`` are stored scores (see ``detect.stored_scores``); the KPI row
    of the same day gives the actual net revenue. ``day_size`` names a column
    of ``stored`` with the business's usual daily revenue: the money limits
    then follow it, from those set for ``typical_day_usd``. Without a positive
    size the tier is unknown.
    """
    keys = list(keys or [])
    t = thresholds
    df = stored.join(kpi.select(*keys, "calendar_date", F.col("net_revenue_usd").alias("actual_net_revenue_usd")),
                     [*keys, "calendar_date"], "left")
    expected = F.col("revenue_baseline_median").cast("decimal(18,4)")
    actual = F.col("actual_net_revenue_usd").cast("decimal(18,4)")
    delta = (actual - expected).cast("decimal(18,4)")
    pct = F.when(expected != 0, F.round(F.try_divide(delta * 100, F.abs(expected)), 4)).cast("decimal(14,4)")
    df = df.withColumns({
        "expected_net_revenue_usd": expected,
        "actual_net_revenue_usd": actual,
        "revenue_delta_usd": delta,
        "revenue_delta_pct": pct,
    })
    d, p = F.abs(F.col("revenue_delta_usd")), F.abs(F.col("revenue_delta_pct"))
    sized = F.lit(True) if day_size is None else F.coalesce(F.col(day_size) > 0, F.lit(False))

    def reaches(limit: float) -> Column:
        return d >= limit if day_size is None else d * t.typical_day_usd >= F.col(day_size) * limit

    tier = (F.when(F.col("baseline_status") != "scored", F.lit(None).cast("string"))
            .when(F.col("revenue_delta_usd").isNull() | F.col("revenue_delta_pct").isNull() | ~sized, F.lit("unknown"))
            .when(reaches(t.severe_revenue_delta_usd) & (p >= t.severe_revenue_delta_pct), F.lit("severe"))
            .when(reaches(t.material_revenue_delta_usd) & (p >= t.material_revenue_delta_pct), F.lit("material"))
            .when(reaches(t.trivial_revenue_delta_usd), F.lit("limited"))
            .otherwise(F.lit("trivial")))
    flags = {
        "refund_spike": F.coalesce(F.col("refund_rate_deviation") >= F.lit(t.refund_rate_spike_severe), F.lit(False)),
        "aov_collapse": F.coalesce(F.col("aov_deviation_pct") <= F.lit(-t.aov_decline_pct_severe), F.lit(False)),
        "orders_collapse": F.coalesce(F.col("orders_deviation_pct") <= F.lit(-t.orders_decline_pct_severe),
                                      F.lit(False)),
    }
    df = df.withColumn("business_impact_tier", tier).withColumns(flags)
    damage = sum((F.col(c).cast("int") for c in ("aov_collapse", "orders_collapse")), F.col("refund_spike").cast("int"))
    return df.withColumns({
        "damage_count": damage.cast("int"),
        "multi_signal": F.coalesce(F.col("signal_count") >= t.multi_signal_min_count, F.lit(False)),
    })


def decide(impact: DataFrame, version: str = config.DECISION_VERSION) -> DataFrame:
    """Severity, routing, decision, permission flags and the primary reason."""
    tier = F.col("business_impact_tier")
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False)) & (F.col("baseline_status") == "scored")
    severe, material = tier == "severe", tier == "material"
    dmg, multi = F.col("damage_count"), F.col("multi_signal")
    severity = (F.when(~flagged, F.lit("none"))
                .when(tier == "unknown", F.lit("major"))
                .when(severe & ((dmg >= 1) | multi), F.lit("critical"))
                .when((material | severe) & (dmg >= 2), F.lit("critical"))
                .when(material | severe, F.lit("major"))
                .otherwise(F.lit("minor")))
    df = impact.withColumn("decision_version", F.lit(version)).withColumn("severity", severity)
    sev = F.col("severity")
    routing = (F.when(sev == "none", F.lit("no_action")).when(sev == "minor", F.lit("auto_notify"))
               .otherwise(F.lit("human_review")))
    status = F.col("baseline_status")
    primary = (F.when(sev == "critical", F.lit("CRITICAL_COMBINED_IMPACT"))
               .when(flagged & (tier == "unknown"), F.lit("BUSINESS_IMPACT_UNAVAILABLE"))
               .when(sev == "major", F.lit("HIGH_REVENUE_IMPACT"))
               .when((sev == "minor") & F.col("refund_spike"), F.lit("SEVERE_REFUND_SPIKE"))
               .when((sev == "minor") & F.col("aov_collapse"), F.lit("SEVERE_AOV_DECLINE"))
               .when((sev == "minor") & F.col("orders_collapse"), F.lit("HIGH_ORDER_VOLUME_DECLINE"))
               .when((sev == "minor") & multi, F.lit("MULTI_SIGNAL_EVENT"))
               .when(sev == "minor", F.lit("INSUFFICIENT_BUSINESS_IMPACT"))
               .when(status == "insufficient_history", F.lit("INSUFFICIENT_HISTORY"))
               .when(status == "incomplete_kpi", F.lit("INCOMPLETE_KPI"))
               .otherwise(F.lit("NORMAL_VARIATION")))
    df = df.withColumn("routing", routing)
    return df.withColumns({
        "decision": F.when(F.col("routing") == "no_action", F.lit("no_action")).otherwise(F.lit("action_required")),
        "notification_allowed": sev == "minor",
        "human_review_required": F.col("routing") == "human_review",
        "primary_reason_code": primary,
    })


def reason_codes(decided: DataFrame) -> Column:
    """Every applicable reason code, in vocabulary order (NULLs removed)."""
    tier = F.col("business_impact_tier")
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False)) & (F.col("baseline_status") == "scored")
    status = F.col("baseline_status")

    def code(cond: Column, name: str) -> Column:
        return F.when(cond, F.lit(name))

    return F.array_compact(F.array(
        code(flagged, "STATISTICAL_ANOMALY"),
        code(flagged & tier.isin("material", "severe"), "HIGH_REVENUE_IMPACT"),
        code(flagged & tier.isin("trivial", "limited"), "INSUFFICIENT_BUSINESS_IMPACT"),
        code(flagged & (tier == "unknown"), "BUSINESS_IMPACT_UNAVAILABLE"),
        code(flagged & F.col("refund_spike"), "SEVERE_REFUND_SPIKE"),
        code(flagged & F.col("aov_collapse"), "SEVERE_AOV_DECLINE"),
        code(flagged & F.col("orders_collapse"), "HIGH_ORDER_VOLUME_DECLINE"),
        code(flagged & F.col("multi_signal"), "MULTI_SIGNAL_EVENT"),
        code(F.col("severity") == "critical", "CRITICAL_COMBINED_IMPACT"),
        code(status == "insufficient_history", "INSUFFICIENT_HISTORY"),
        code(status == "incomplete_kpi", "INCOMPLETE_KPI"),
        code((status == "scored") & ~flagged, "NORMAL_VARIATION"),
    ))


DECISION_COLUMNS = [
    "calendar_date", "decision_version", "baseline_status", "is_anomaly", "anomaly_score", "business_impact_tier",
    "severity", "routing", "decision", "notification_allowed", "human_review_required", "primary_reason_code",
    "reason_codes",
]


def decisions(stored: DataFrame, kpi: DataFrame, version: str = config.DECISION_VERSION,
              thresholds: DecisionThresholds = DecisionThresholds(), keys: list[str] | None = None,
              day_size: str | None = None) -> DataFrame:
    """The whole decision step: impact, verdict and sorted reason codes per day.

    Keeps every impact and score column so later reports need no re-join.
    """
    decided = decide(business_impact(stored, kpi, thresholds, keys, day_size), version)
    return decided.withColumn("reason_codes", F.array_sort(reason_codes(decided)))


def trailing_day_size(kpi: DataFrame, days: int = 90) -> DataFrame:
    """The median net revenue of the complete days among the ``days`` calendar days before each date (4 places)."""
    earlier = Window.orderBy(F.unix_date("calendar_date")).rangeBetween(-days, -1)  # one row a date
    values = F.sort_array(F.collect_list(F.when(F.col("is_complete"), F.col("net_revenue_usd"))).over(earlier))
    known = kpi.select("calendar_date", values.alias("_v")).withColumn("_n", F.size("_v"))
    middle = F.expr("try_element_at(_v, cast((_n + 1) div 2 as int)) + try_element_at(_v, cast(_n div 2 + 1 as int))")
    return known.select("calendar_date", F.when(F.col("_n") > 0, F.round(middle / 2, 4)).cast("decimal(18,4)").alias("trailing_median_usd"))


def scaled_decisions(stored: DataFrame, kpi: DataFrame, version: str = config.SCALED_VERSION,
                     thresholds: DecisionThresholds = DecisionThresholds()) -> DataFrame:
    """Decisions whose money limits follow the business's own size, as known before each date."""
    sized = stored.join(trailing_day_size(kpi), "calendar_date", "left")
    return decisions(sized, kpi, version, thresholds, day_size="trailing_median_usd")


def against_fixed_limits(scaled: DataFrame, fixed: DataFrame) -> DataFrame:
    """Each date's decision under scaled limits beside that under fixed ones."""
    both = scaled.join(fixed.select("calendar_date", F.col("severity").alias("fixed_severity")), "calendar_date")
    return both.select("calendar_date", "decision_version", "trailing_median_usd", "business_impact_tier", "severity", "primary_reason_code",
                       "fixed_severity", (F.col("severity") != F.col("fixed_severity")).alias("verdict_changed"))


def decision_reasons(decided: DataFrame) -> DataFrame:
    """One row per (date, version, reason code)."""
    return decided.select("calendar_date", "decision_version", F.explode("reason_codes").alias("reason_code"))


def threshold_changes(spark, versions_with_decisions: DataFrame, current: DecisionThresholds = DecisionThresholds(),
                      versions: tuple[str, ...] = ("decision-v1", "decision-v2"),
                      proposals: tuple[tuple[str, str, float | None], ...] = (
                          ("severe_revenue_delta_usd", "update", 8000.0),
                          ("multi_signal_min_count", "delete", None),
                          ("severe_pct_max", "update", 50.0),
                      )) -> DataFrame:
    """Accept or refuse proposed threshold changes. A key outside the
    thresholds is unknown; a version that already produced decisions is frozen."""
    known = list(current.as_dict())
    rows = [(v, k, change) for v in versions for (k, change, _value) in proposals]
    props = spark.createDataFrame(rows, "decision_version string, threshold_key string, change string")
    used = versions_with_decisions.select("decision_version").distinct().withColumn("_used", F.lit(True))
    df = props.join(used, "decision_version", "left")
    is_known = F.col("threshold_key").isin(*known)
    reason = (F.when(~is_known, F.lit("unknown_key"))
              .when(F.coalesce(F.col("_used"), F.lit(False)), F.lit("version_has_decisions")))
    return df.select(
        "decision_version", "threshold_key", "change",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("refused")).alias("outcome"),
        reason.alias("reason"),
    )


def decision_audit(decided: DataFrame) -> DataFrame:
    """Evidence, money, verdict and the sorted reason list in one row."""
    return decided.select(
        "calendar_date", "decision_version", "actual_net_revenue_usd", "expected_net_revenue_usd",
        "revenue_delta_usd", "revenue_delta_pct", "business_impact_tier", "anomaly_score", "signal_count",
        "severity", "routing", "decision", "primary_reason_code",
        F.array_join(F.array_sort("reason_codes"), ", ").alias("reasons"),
    )


def severity_summary(spark, decided: DataFrame, as_of_date: str) -> DataFrame:
    """Per severity (all four, zeros included): counts and summed |delta|."""
    sev = spark.createDataFrame([(s, i) for i, s in enumerate(config.SEVERITIES)], "severity string, _ord int")
    recent = F.col("calendar_date") >= F.date_sub(F.lit(as_of_date).cast("date"), 30)
    agg = decided.groupBy("severity").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("decision") == "action_required").alias("actionable"),
        F.count_if("human_review_required").alias("review"),
        F.count_if("notification_allowed").alias("notifiable"),
        F.count_if(recent).alias("last_30_days"),
        F.sum(F.abs("revenue_delta_usd")).alias("abs_delta_usd"),
    )
    out = F.broadcast(sev).join(agg, "severity", "left")
    return out.select(
        "severity",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total", "actionable", "review", "notifiable",
                                                                     "last_30_days")],
        F.coalesce("abs_delta_usd", F.lit(0)).cast("decimal(18,4)").alias("abs_delta_usd"),
    )


def reason_frequency(spark, decided: DataFrame) -> DataFrame:
    """How often each of the twelve codes fires, zeros included."""
    vocab = spark.createDataFrame([(c,) for c in config.REASON_CODES], "reason_code string")
    fired = decision_reasons(decided).groupBy("reason_code").agg(F.count(F.lit(1)).alias("decisions"))
    primary = decided.groupBy(F.col("primary_reason_code").alias("reason_code")).agg(
        F.count(F.lit(1)).alias("primary_decisions"))
    return F.broadcast(vocab).join(fired, "reason_code", "left").join(primary, "reason_code", "left").select(
        "reason_code",
        F.coalesce("decisions", F.lit(0)).cast("bigint").alias("decisions"),
        F.coalesce("primary_decisions", F.lit(0)).cast("bigint").alias("primary_decisions"),
    )


def stage_summaries(spark, kpi: DataFrame, scores: DataFrame, decided: DataFrame) -> DataFrame:
    """Counts per pipeline stage, one row per (stage, measure)."""
    def count_rows(stage: str, df: DataFrame, measures: dict[str, Column]) -> DataFrame:
        agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in measures.items()])
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(stage).alias("stage"), F.lit(name).alias("measure"),
                     F.col(name).cast("bigint").alias("measure_value"), F.lit(None).cast("string").alias("value_text"))
            for name in measures])).alias("r")).select("r.*")

    kpi_counts = count_rows("kpi", kpi, {"complete_dates": F.col("is_complete"),
                                         "incomplete_dates": ~F.col("is_complete")})
    span = kpi.agg(F.min("calendar_date").alias("a"), F.max("calendar_date").alias("b")).select(F.explode(F.array(
        F.struct(F.lit("kpi").alias("stage"), F.lit("first_date").alias("measure"),
                 F.lit(None).cast("bigint").alias("measure_value"),
                 F.date_format("a", "yyyy-MM-dd").alias("value_text")),
        F.struct(F.lit("kpi").alias("stage"), F.lit("last_date").alias("measure"),
                 F.lit(None).cast("bigint").alias("measure_value"),
                 F.date_format("b", "yyyy-MM-dd").alias("value_text")),
    )).alias("r")).select("r.*")
    det = count_rows("detection", scores, {
        "scored": F.col("baseline_status") == "scored",
        "flagged": F.col("is_anomaly"),
        "insufficient_history": F.col("baseline_status") == "insufficient_history",
        "incomplete_kpi": F.col("baseline_status") == "incomplete_kpi",
    })
    measures = {f"severity_{s}": F.col("severity") == s for s in config.SEVERITIES}
    measures.update({f"routing_{r}": F.col("routing") == r for r in config.ROUTINGS})
    dec = count_rows("decision", decided, measures)
    return kpi_counts.unionByName(span).unionByName(det).unionByName(dec)
