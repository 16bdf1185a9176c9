"""Health board rules, the retry queue and run recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revenue_signals.operators import operations as OP

AS_OF = dt.datetime(2027, 3, 1, 0, 0, 0)
RUN_SCHEMA = ("run_id bigint, execution_id string, source string, batch_id string, window_from date, "
              "window_to date, started_at timestamp, finished_at timestamp, status string, error_message string")


def hours_ago(h):
    return AS_OF - dt.timedelta(hours=h)


def run(rid, source, status, started_h, finished=True):
    start = hours_ago(started_h)
    return (rid, None, source, f"b{rid}", None, None, start, start + dt.timedelta(minutes=5) if finished else None,
            status, None)


def test_pipeline_health_rules(spark):
    runs = spark.createDataFrame([
        run(1, "orders_ingestion", "success", 6.04),  # rounds to 6.0: not above the 6 h limit
        run(2, "fx_rate_sync", "failed", 1),
        run(3, "kpi_refresh", "success", 36.2),  # stale
        run(4, "anomaly_detection", "partial", 2),
        run(5, "anomaly_decision", "running", 2.5, finished=False),  # open over 120 minutes
        run(6, "root_cause_analysis", "running", 1.9, finished=False),
        run(7, "notification_routing", "success", 3), run(8, "notification_routing", "failed", 30),
        run(9, "remediation_execution", "success", 1),
    ], RUN_SCHEMA)
    empty = spark.range(0)
    conditions = {"stale_runs": spark.range(1), "failed_runs_24h": spark.range(1), "open_reviews": spark.range(3),
                  "unknown_executions": empty}
    health = {r.component: r for r in OP.operational_health(spark, runs, F.lit(AS_OF), conditions).collect()}
    got = {c: (r.status, r.reason) for c, r in health.items()}
    assert got["orders_ingestion"] == ("healthy", "ok")
    assert got["fx_rate_sync"] == ("failed", "last_run_failed")
    assert got["kpi_refresh"] == ("degraded", "stale")
    assert got["anomaly_detection"] == ("warning", "last_run_partial")
    assert got["anomaly_decision"] == ("degraded", "run_stuck")
    assert got["root_cause_analysis"] == ("healthy", "ok")
    assert got["notification_routing"] == ("healthy", "ok")
    assert got["ingestion_replay"] == ("warning", "never_run")
    assert got["stale_runs"] == ("degraded", "stale_runs")
    assert got["failed_runs_24h"] == ("warning", "failed_runs_24h")
    assert got["open_reviews"] == ("warning", "open_reviews")
    assert got["unknown_executions"] == ("healthy", "ok")
    assert health["orders_ingestion"].observed == 6.0 and health["open_reviews"].observed == 3.0
    summary = OP.health_summary(OP.operational_health(spark, runs, F.lit(AS_OF), conditions)).collect()[0]
    assert summary.overall_status == "failed" and summary.failed == 1
    assert summary.problems.startswith("fx_rate_sync:last_run_failed, anomaly_decision:run_stuck")


def test_recovery_and_retry_queue(spark):
    runs = spark.createDataFrame([
        run(1, "kpi_refresh", "running", 2.01, finished=False),
        run(2, "kpi_refresh", "running", 1.99, finished=False),
        run(3, "kpi_refresh", "failed", 5),
    ], RUN_SCHEMA)
    recovered = OP.recover_stale_runs(runs, F.lit(AS_OF)).collect()
    assert [(r.run_id, r.open_minutes) for r in recovered] == [(1, 120)]
    after = OP.apply_run_recovery(runs, OP.recover_stale_runs(runs, F.lit(AS_OF)))
    assert OP.recover_stale_runs(after, F.lit(AS_OF)).count() == 0
    delivery = spark.createDataFrame(
        [(dt.date(2027, 2, 1), "decision-v1", "webhook", "ops", "failed", 2, hours_ago(1)),
         (dt.date(2027, 2, 1), "decision-v1", "webhook", "fin", "abandoned", 3, hours_ago(1))],
        "calendar_date date, decision_version string, channel string, recipient string, status string, "
        "attempts int, last_attempt_at timestamp")
    actions = spark.createDataFrame([(7, "failed", 3, hours_ago(2)), (8, "failed", 1, hours_ago(2))],
                                    "action_id bigint, status string, attempt_count int, last_claimed_at timestamp")
    candidates = spark.createDataFrame([("b9", 0, 4)], "batch_id string, attempts_used bigint, rows_with_budget bigint")
    queue = {(r.kind, r.item_key): r for r in OP.retry_queue(after, delivery, actions, candidates).collect()}
    assert queue[("notification", "2027-02-01|decision-v1|webhook|ops")].disposition == "retry"
    assert queue[("notification", "2027-02-01|decision-v1|webhook|fin")].terminal
    assert queue[("action", "7")].next_retry_at is None and queue[("action", "8")].eligible
    assert queue[("replay", "b9")].next_retry_at is None and queue[("replay", "b9")].eligible
    assert queue[("run", "1")].next_retry_at == AS_OF + dt.timedelta(minutes=30)


def test_review_ageing_bands(spark):
    from revenue_signals.operators import reviews as RV

    rows = [(i, "pending", AS_OF - dt.timedelta(hours=h), AS_OF - dt.timedelta(hours=1), None)
            for i, h in enumerate([23.99, 24, 71.9, 72, 168, 500], start=1)]
    rows.append((7, "resolved", AS_OF - dt.timedelta(hours=500), AS_OF, "resolve"))
    states = spark.createDataFrame(rows, "review_id bigint, status string, created_at timestamp, "
                                         "updated_at timestamp, last_command string").withColumn(
        "severity", F.lit("major"))
    out = {r.review_id: (r.band, r.escalatable) for r in RV.review_ageing(states, F.lit(AS_OF)).collect()}
    assert out == {1: ("fresh", False), 2: ("warning", False), 3: ("warning", False), 4: ("overdue", True),
                   5: ("critically_overdue", True), 6: ("critically_overdue", True)}
