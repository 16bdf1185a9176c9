"""Lasting shifts, scaled limits, replayed verdicts and daily sweeps, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revenue_signals.operators import decide, detect, kpi, mornings, shifts, sweeps

START = dt.date(2025, 3, 3)
UTC = dt.timezone.utc


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=UTC)


def test_a_shift_needs_most_days_of_the_window(spark):
    def series(name, actual):
        return [(name, START + dt.timedelta(days=n), "scored", Decimal(v), 100.0, v == 0) for n, v in enumerate(actual)]

    rows = (series("one day", [100] * 12 + [0] + [100] * 9) + series("half", [100] * 10 + [75] * 12) + series("short", [50] * 20)
            + [("half", START + dt.timedelta(days=40), "incomplete_kpi", Decimal(0), None, False)])
    scores = spark.createDataFrame(rows, "series string, calendar_date date, baseline_status string, net_revenue_usd decimal(18,4), revenue_baseline_median double, is_anomaly boolean")
    got = {(r.series, (r.calendar_date - START).days): (r.window_from, r.typical_deviation_pct, r.is_shift, r.flagged_days) for r in shifts.sustained_shifts(scores).collect()}
    day = lambda n: START + dt.timedelta(days=n)
    assert got == {("one day", 20): (day(0), 0.0, False, 1), ("one day", 21): (day(1), 0.0, False, 1),
                   ("half", 20): (day(0), -25.0, True, 0), ("half", 21): (day(1), -25.0, True, 0)}


def test_a_window_of_zero_baselines_has_no_typical_deviation(spark):
    rows = [("a", START + dt.timedelta(days=n), "scored", Decimal(5), 0.0, False) for n in range(21)]
    scores = spark.createDataFrame(rows, "series string, calendar_date date, baseline_status string, net_revenue_usd decimal(18,4), revenue_baseline_median double, is_anomaly boolean")
    assert [(r.typical_deviation_pct, r.is_shift) for r in shifts.sustained_shifts(scores).collect()] == [(None, False)]


def test_day_size_is_the_median_of_complete_days_before(spark):
    rows = [(START, True, Decimal("1.0001")), (START + dt.timedelta(days=1), True, Decimal("2")), (START + dt.timedelta(days=2), False, Decimal("99")),
            (START + dt.timedelta(days=3), True, None), (START + dt.timedelta(days=90), True, Decimal("7")), (START + dt.timedelta(days=91), True, Decimal("8"))]
    got = decide.trailing_day_size(spark.createDataFrame(rows, "calendar_date date, is_complete boolean, net_revenue_usd decimal(18,4)")).collect()
    assert [r.trailing_median_usd for r in sorted(got)] == [
        None, Decimal("1.0001"), Decimal("1.5001"), Decimal("1.5001"), Decimal("1.5001"), Decimal("4.5")]


def test_scaled_limits_follow_the_size_of_the_business(spark):
    schema = ("calendar_date date, baseline_status string, is_anomaly boolean, signal_count int, revenue_baseline_median decimal(18,4), size decimal(18,4), "
              "refund_rate_deviation double, aov_deviation_pct double, orders_deviation_pct double")
    row = lambda n, median, size: (START + dt.timedelta(days=n), "scored", True, 1, Decimal(median), None if size is None else Decimal(size), 0.0, 0.0, 0.0)
    scores = spark.createDataFrame([row(0, 10000, 11146), row(1, 100, "111.46"), row(2, 10000, 111460), row(3, 10000, None), row(4, 10000, 0)], schema)
    actual = spark.createDataFrame([(START + dt.timedelta(days=n), Decimal(v)) for n, v in enumerate((6000, 60, 6000, 6000, 6000))], "calendar_date date, net_revenue_usd decimal(18,4)")
    tiers = {(r.calendar_date - START).days: r.business_impact_tier for r in decide.business_impact(scores, actual, day_size="size").collect()}
    assert tiers == {0: "material", 1: "material", 2: "trivial", 3: "unknown", 4: "unknown"}


def late_orders(spark, days: int = 50):
    rows = []
    for n in range(days):
        day = START + dt.timedelta(days=n)
        for k in range(4):
            late = (n * 7) % 13 if k == 3 else 0  # every fourth order comes up to twelve days late
            price = 4000 + 100 * ((n * 13 + k * 5) % 7) + (30000 if n in (38, 45) and k == 3 else 0) - (3500 if n == 41 and k < 3 else 0)
            received = dt.datetime.combine(day + dt.timedelta(days=late), dt.time(8 + k), UTC) + dt.timedelta(hours=0 if k else 23.5)
            rows.append((day, received, None if n == 40 and k == 3 else Decimal(1), Decimal(price), Decimal(k)))
    rated = spark.createDataFrame(rows, "order_date date, received_at timestamp, exchange_rate_to_usd decimal(18,8), gross decimal(18,4), refund_amount_usd decimal(18,4)")
    return rated.select("*", F.col("gross").alias("gross_amount_usd"), (F.col("gross") - F.col("refund_amount_usd")).cast("decimal(18,4)").alias("net_amount_usd"),
                        F.lit("C").alias("customer_id")).persist()


def test_verdict_history_equals_a_decision_run_each_morning(spark):
    rated = late_orders(spark)
    got = mornings.verdict_history(mornings.day_versions(rated, 7, 30).persist()).collect()
    stood = {}
    for r in sorted(got, key=lambda r: r.decided_at):
        assert r.previous_severity == stood.get(r.calendar_date, [(None, None)])[-1][1]
        stood.setdefault(r.calendar_date, []).append((r.decided_at, r.severity))
    assert any(len(v) > 1 for v in stood.values()) and any(r.escalated for r in got)
    for n in (42, 62):  # runs on these mornings, the last after all arrivals
        run = START + dt.timedelta(days=n)
        clock = dt.datetime.combine(run, dt.time(7, 30), UTC)
        known = rated.filter((F.col("received_at") < F.lit(clock)) & (F.col("order_date") < F.lit(run)))
        series = kpi.kpi_daily(known)
        expected = {r.calendar_date: r.severity for r in decide.decisions(detect.stored_scores(detect.detect_anomalies(series)), series).select("calendar_date", "severity").collect()}
        naive = clock.replace(tzinfo=None)
        mine = {d: [s for t, s in v if t.replace(tzinfo=None) <= naive] for d, v in stood.items()}
        assert {d: v[-1] for d, v in mine.items() if v} == expected


ACTIONS = "action_id bigint, status string, attempt_count int, last_claimed_at timestamp, updated_at timestamp"
COMMANDS = "command_id bigint, action_id bigint, command string, actor string, reason string, outcome string, evidence string, issued_at timestamp"


def swept_by_hand(actions, commands, last):
    """All sweeps and commands one after the other, each on the state that the one before left."""
    found, moves = [], {("approved", "claim"): "executing", ("failed", "claim"): "executing"}
    for action, status, attempts, claimed, updated in actions:
        mine = sorted((c[7], c[0], c) for c in commands if c[1] == action)
        events = [(t, 0, i, c) for t, i, c in mine]
        sweep = dt.datetime(2025, 12, 1, 9, 30, tzinfo=UTC)
        while sweep <= last:
            events.append((sweep, 1, 0, None))
            sweep += dt.timedelta(days=1)
        recovery = None
        for time, is_sweep, _, c in sorted(events, key=lambda e: e[:3]):
            if is_sweep:
                if status == "executing" and claimed and time - claimed >= dt.timedelta(minutes=60) and time >= updated:
                    status, recovery = "execution_unknown", ["action", action, time.replace(tzinfo=None), 0]
                    found.append(recovery)
                continue
            to = moves.get((status, c[2]))
            if c[2] == "claim" and status == "failed" and attempts >= 3:
                to = None
            if c[2] == "record_result" and status == "executing":
                to = "executed" if c[5] == "success" else "failed"
            if c[2] == "reconcile" and status == "execution_unknown" and c[6]:
                to = c[5]
            if not c[3]:
                to = None
            if to:
                status, recovery = to, None
                if c[2] == "claim":
                    attempts, claimed = attempts + 1, time
            elif c[2] == "record_result" and recovery:
                recovery[3] += 1
    return sorted(map(tuple, found))


def test_sweeps_between_commands_equal_a_replay_by_hand(spark):
    actions = [(1, "approved", 0, None, at(1)), (2, "executing", 1, at(1, 9), at(3, 9, 30)), (3, "executing", 1, None, at(1)), (4, "failed", 3, None, at(1)),
               (5, "approved", 0, None, at(1)), (6, "executing", 2, at(2, 8, 30), at(2, 8, 30)), (7, "approved", 0, None, at(1))]
    steps = [
        (1, "claim", "a", None, None, at(2, 8, 30)), (1, "record_result", "a", "success", None, at(2, 9, 30)),  # reported just before the sweep
        (2, "record_result", "a", "success", None, at(4)), (2, "record_result", "", "success", None, at(5)), (2, "reconcile", "a", "failed", "seen", at(6)),
        (2, "record_result", "a", "success", None, at(7)), (2, "claim", "a", None, None, at(8, 9)), (2, "record_result", "a", "success", None, at(9, 12)),
        (3, "claim", "a", None, None, at(2)), (3, "record_result", "a", "permanent_failure", None, at(9)), (3, "claim", "a", None, None, at(10, 8, 31)),
        (4, "claim", "a", None, None, at(2)), (5, "claim", "", None, None, at(2)), (5, "claim", "a", None, None, at(3, 8, 30)),
        (5, "record_result", "a", "success", None, at(3, 9, 31)),
        (7, "claim", "a", None, None, at(2, 7)), (7, "record_result", "a", "retryable_failure", None, at(2, 8)), (7, "claim", "a", None, None, at(2, 9))]
    commands = [(n, a, c, who, None, outcome, evidence, t) for n, (a, c, who, outcome, evidence, t) in enumerate(steps)]
    got = sweeps.action_recoveries(spark.createDataFrame(actions, ACTIONS), spark.createDataFrame(commands, COMMANDS), last="2026-01-20").collect()
    expected = swept_by_hand(actions, commands, at(20, 9, 30))
    assert sorted(map(tuple, got)) == expected and {r[1] for r in expected} == {2, 3, 5, 6, 7}


def test_runs_are_failed_by_the_first_sweep_after_their_limit(spark):
    runs = spark.createDataFrame([(1, "running", at(2, 7, 29)), (2, "running", at(2, 7, 30)), (3, "success", at(2)), (4, "running", at(20, 8))],
                                 "run_id bigint, status string, started_at timestamp")
    got = {r.entity_id: r.recovered_at for r in sweeps.run_recoveries(runs, last="2026-01-20").collect()}
    assert got == {1: at(2, 9, 30).replace(tzinfo=None), 2: at(3, 9, 30).replace(tzinfo=None)}
