"""Robust statistics, baseline selection, scoring and the decision rules."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revenue_signals.config import DetectorSettings
from revenue_signals.functions import stats
from revenue_signals.operators import decide as D
from revenue_signals.operators import detect as W

S = DetectorSettings()


def robust(spark, values, observed):
    df = spark.createDataFrame([(values, observed)], "v array<double>, o double")
    out = stats.with_robust_stats(df, F.col("v"), F.col("o"), "", "percent", S.mad_scale, S.mean_abs_dev_scale,
                                  S.relative_floor)
    return out.collect()[0]


def test_hand_worked_statistics(spark):
    r = robust(spark, [1.0, 2.0, 3.0, 4.0], 2.5)
    assert r.median == 2.5
    r = robust(spark, [1.0, 2.0, 3.0, 4.0, 5.0], 10.0)
    assert (r.mad, r.scale) == (1.0, 1.4826) and math.isclose(r.z, 4.7214, abs_tol=1e-4)
    r = robust(spark, [5.0, 5.0, 5.0, 5.0, 99.0], 5.0)
    assert r.mad == 0 and math.isclose(r.scale, 1.2533 * 18.8)
    r = robust(spark, [22.0, 23.0, 23.0, 23.0, 24.0, 23.0, 24.0], 23.0)
    assert math.isclose(r.scale, 1.15)
    r = robust(spark, [7.0] * 6, 7.0)
    assert math.isclose(r.scale, 0.35)
    r = robust(spark, [0.0] * 6, 1.0)
    assert r.scale is None and r.z is None and r.deviation is None


def series(spark, days, start=dt.date(2026, 1, 5), revenue=lambda i: 1000.0, complete=lambda i: True):
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        rows.append((d, d.weekday() + 1, d.weekday() >= 5, 50, Decimal(str(revenue(i))).quantize(Decimal("0.0001")),
                     Decimal("20.0000"), Decimal("0.020000"), complete(i)))
    return spark.createDataFrame(rows, "calendar_date date, day_of_week int, is_weekend boolean, orders_count bigint, "
                                       "net_revenue_usd decimal(18,4), average_order_value_usd decimal(18,4), "
                                       "refund_rate decimal(9,6), is_complete boolean")


def test_baseline_choice_counts_rows_and_never_looks_ahead(spark):
    kpi = series(spark, 70, complete=lambda i: i % 9 != 4)
    b = {r.calendar_date: r for r in W.calendar_baseline(kpi).collect()}
    for d, r in b.items():
        if r.baseline is not None:
            assert all(x.calendar_date < d for x in r.baseline)
            if r.baseline_kind == "same_weekday":
                assert all(x.calendar_date.weekday() == d.weekday() for x in r.baseline) and len(r.baseline) <= 8
    first = min(d for d, r in b.items() if r.baseline_kind is not None)
    assert b[first].baseline_kind == "same_day_type"
    scores = W.detect_anomalies(kpi)
    longer = W.detect_anomalies(series(spark, 90, complete=lambda i: i % 9 != 4))
    cut = dt.date(2026, 1, 5) + dt.timedelta(days=69)
    a = scores.select("calendar_date", "anomaly_score").collect()
    c = longer.filter(F.col("calendar_date") <= F.lit(cut)).select("calendar_date", "anomaly_score").collect()
    assert sorted(a) == sorted(c)


def test_flat_series_flags_nothing_and_a_shock_is_flagged(spark):
    kpi = series(spark, 80, revenue=lambda i: 1000 + 30 * math.sin(i) if i != 77 else 300)
    out = {r.calendar_date: r for r in W.detect_anomalies(kpi).collect()}
    shock = dt.date(2026, 1, 5) + dt.timedelta(days=77)
    assert out[shock].is_anomaly and out[shock].dominant_signal == "revenue"
    assert not any(r.is_anomaly for d, r in out.items() if d != shock)
    assert all(r.signal_count == 0 for r in out.values() if r.baseline_status != "scored")


# Decision cases: (status, flagged, actual, expected, signals, refund dev, aov dev, orders dev) -> severity, reason.
DECISION_CASES = [
    ("scored", False, "10000", "9800", 0, 0, 0, 0, "none", "NORMAL_VARIATION"),
    ("insufficient_history", False, "10000", None, 0, 0, 0, 0, "none", "INSUFFICIENT_HISTORY"),
    ("incomplete_kpi", False, None, None, 0, 0, 0, 0, "none", "INCOMPLETE_KPI"),
    ("scored", True, "11500", "10000", 1, 0, 0, 0, "minor", "INSUFFICIENT_BUSINESS_IMPACT"),
    ("scored", True, "16000", "10000", 1, 0, 0, 0, "major", "HIGH_REVENUE_IMPACT"),
    ("scored", True, "1200", "750", 1, 0, 0, 0, "minor", "INSUFFICIENT_BUSINESS_IMPACT"),
    ("scored", True, "2000", "12000", 3, 0.25, -20, -10, "critical", "CRITICAL_COMBINED_IMPACT"),
    ("scored", True, "11500", "10000", 1, 0.15, 0, 0, "minor", "SEVERE_REFUND_SPIKE"),
    ("scored", True, "11500", "10000", 1, 0, -40, 0, "minor", "SEVERE_AOV_DECLINE"),
    ("scored", True, "11500", "10000", 1, 0, 0, -45, "minor", "HIGH_ORDER_VOLUME_DECLINE"),
    ("scored", True, "11500", "10000", 4, 0, 0, 0, "minor", "MULTI_SIGNAL_EVENT"),
    ("scored", True, "16000", "10000", 1, 0.20, -35, 0, "critical", "CRITICAL_COMBINED_IMPACT"),
    ("scored", True, "11000", None, 2, 0, 0, 0, "major", "BUSINESS_IMPACT_UNAVAILABLE"),
    ("scored", True, "11500", "10000", 2, -0.15, 40, 50, "minor", "INSUFFICIENT_BUSINESS_IMPACT"),
]


def test_decision_cases(spark):
    rows, kpi_rows = [], []
    for i, (st, flag, actual, exp, sig, rdev, adev, odev, _, _) in enumerate(DECISION_CASES):
        d = dt.date(2026, 3, 1) + dt.timedelta(days=i)
        rows.append((d, st, flag, Decimal(exp) if exp else None, sig, Decimal(str(rdev)), Decimal(str(adev)),
                     Decimal(str(odev)), Decimal("3.0")))
        kpi_rows.append((d, Decimal(actual) if actual else None))
    stored = spark.createDataFrame(rows, "calendar_date date, baseline_status string, is_anomaly boolean, "
                                         "revenue_baseline_median decimal(18,4), signal_count int, "
                                         "refund_rate_deviation decimal(14,6), aov_deviation_pct decimal(14,4), "
                                         "orders_deviation_pct decimal(14,4), anomaly_score decimal(12,4)")
    kpi = spark.createDataFrame(kpi_rows, "calendar_date date, net_revenue_usd decimal(18,4)")
    out = D.decisions(stored, kpi).orderBy("calendar_date").collect()
    assert [(r.severity, r.primary_reason_code) for r in out] == [(c[8], c[9]) for c in DECISION_CASES]
    assert all(r.primary_reason_code in r.reason_codes for r in out)
    assert [r.routing for r in out[:5]] == ["no_action", "no_action", "no_action", "auto_notify", "human_review"]
    assert out[6].reason_codes == sorted(["STATISTICAL_ANOMALY", "HIGH_REVENUE_IMPACT", "SEVERE_REFUND_SPIKE",
                                          "MULTI_SIGNAL_EVENT", "CRITICAL_COMBINED_IMPACT"])


def test_threshold_guard_and_severity_summary(spark):
    used = spark.createDataFrame([("decision-v1",)], "decision_version string")
    out = {(r.decision_version, r.threshold_key): (r.change, r.outcome, r.reason)
           for r in D.threshold_changes(spark, used).collect()}
    assert out[("decision-v1", "severe_revenue_delta_usd")] == ("update", "refused", "version_has_decisions")
    assert out[("decision-v2", "severe_revenue_delta_usd")] == ("update", "accepted", None)
    assert out[("decision-v2", "multi_signal_min_count")] == ("delete", "accepted", None)
    assert out[("decision-v1", "severe_pct_max")] == ("update", "refused", "unknown_key")
    decided = spark.createDataFrame(
        [(dt.date(2027, 2, 20), "minor", "action_required", False, True, Decimal("-1500.0000")),
         (dt.date(2026, 1, 1), "minor", "action_required", False, True, Decimal("900.0000")),
         (dt.date(2027, 2, 25), "none", "no_action", False, False, None)],
        "calendar_date date, severity string, decision string, human_review_required boolean, "
        "notification_allowed boolean, revenue_delta_usd decimal(18,4)")
    rows = {r.severity: r for r in D.severity_summary(spark, decided, "2027-03-01").collect()}
    assert set(rows) == {"none", "minor", "major", "critical"}
    assert (rows["minor"].total, rows["minor"].last_30_days, rows["minor"].abs_delta_usd) == (2, 1, Decimal("2400.0000"))
    assert (rows["critical"].total, rows["critical"].abs_delta_usd) == (0, Decimal("0.0000"))


def test_summaries_list_every_vocabulary_value(spark):
    kpi = spark.createDataFrame([(dt.date(2026, 1, 1), True), (dt.date(2026, 1, 2), False)],
                                "calendar_date date, is_complete boolean")
    scores = spark.createDataFrame([("scored", True), ("incomplete_kpi", False)],
                                   "baseline_status string, is_anomaly boolean")
    decided = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "decision-v1", "minor", "auto_notify", "SEVERE_REFUND_SPIKE",
          ["SEVERE_REFUND_SPIKE", "STATISTICAL_ANOMALY"])],
        "calendar_date date, decision_version string, severity string, routing string, primary_reason_code string, "
        "reason_codes array<string>")
    stages = {(r.stage, r.measure): (r.measure_value, r.value_text)
              for r in D.stage_summaries(spark, kpi, scores, decided).collect()}
    assert stages[("kpi", "first_date")] == (None, "2026-01-01") and stages[("kpi", "incomplete_dates")] == (1, None)
    assert stages[("decision", "severity_critical")] == (0, None) and stages[("decision", "routing_auto_notify")][0] == 1
    assert len([k for k in stages if k[0] == "decision"]) == 7
    freq = {r.reason_code: (r.decisions, r.primary_decisions) for r in D.reason_frequency(spark, decided).collect()}
    assert len(freq) == 12 and freq["SEVERE_REFUND_SPIKE"] == (1, 1) and freq["INCOMPLETE_KPI"] == (0, 0)
