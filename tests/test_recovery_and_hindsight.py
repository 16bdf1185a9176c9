"""Recovered orders, source revisions, drivers of flagged days and morning verdicts, on small made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revenue_signals.operators import detect, drivers, fx, kpi, mornings, recovery, revisions

ARRIVAL = ("order_id string, order_date date, customer_id string, region_id int, product_id int, channel_id int, quantity int, "
           "unit_price decimal(14,4), currency string, refund_amount decimal(18,4), ingestion_id bigint, received_at timestamp, "
           "element_index int, is_valid boolean")
DAY = dt.date(2025, 5, 5)
EUR_RATE = [("EUR", DAY, Decimal("1.1"))]
RATES = "currency string, rate_date date, rate_to_usd decimal(18,8)"


def arrival(order, source, price, at=1, place=None, valid=True, currency="USD"):
    return (order, DAY, "C1", 1, 1, 1, 2, Decimal(price), currency, Decimal(0), source, dt.datetime(2025, 6, at), place, valid)


def test_an_order_belongs_to_the_first_load_that_brings_it(spark):
    landed = spark.createDataFrame([
        arrival("a", 7, "1"), arrival("a", 3, "2"), arrival("b", 1, "3", valid=False)], ARRIVAL)
    files = spark.createDataFrame([
        arrival("a", 1, "9", place=0), arrival("b", 20, "4", at=3, place=0), arrival("b", 30, "5", at=2, place=1),
        arrival("b", 30, "6", at=2, place=0), arrival("c", 40, "7", valid=False)], ARRIVAL)
    replays = spark.createDataFrame([arrival("b", 1, "3"), arrival("c", 9, "8"), arrival("c", 8, "9999999999")], ARRIVAL)
    got = recovery.consolidated_facts(landed, files, replays).collect()
    assert {(r.order_id, r.origin, r.source_id, r.unit_price) for r in got} == {
        ("a", "landing", 3, 2), ("b", "envelope", 30, 6), ("c", "replay", 8, 9999999999)}
    assert len(got) == 3 and {r.net_amount_local for r in got} == {4, 12, 19999999998}


def test_restatement_keeps_dates_of_either_side(spark):
    day = lambda n: dt.date(2025, 5, n)
    series = "calendar_date date, orders_count bigint, net_revenue_usd decimal(18,4)"
    verdicts = "calendar_date date, severity string"
    before = (spark.createDataFrame([(day(1), 1, Decimal(5)), (day(2), 2, None)], series),
              spark.createDataFrame([(day(1), "none"), (day(2), "minor")], verdicts))
    after = (spark.createDataFrame([(day(1), 1, Decimal(5)), (day(2), 3, Decimal(7)), (day(3), 1, Decimal(1))], series),
             spark.createDataFrame([(day(1), "none"), (day(2), "major"), (day(3), "none")], verdicts))
    got = sorted(tuple(r) for r in recovery.restatement(before, after).collect())
    assert got == [(day(1), 1, 1, 5, 5, "none", "none", False), (day(2), 2, 3, None, 7, "minor", "major", True),
                   (day(3), None, 1, None, 1, None, "none", True)]


def test_revisions_compare_the_loaded_with_the_latest_valid_arrival(spark):
    schema = ("order_id string, ingestion_id bigint, order_date date, region string, product string, channel string, customer_id string, "
              "quantity int, unit_price decimal(14,4), currency string, refund_amount decimal(18,4), is_valid boolean")
    row = lambda order, source, price="10", currency="EUR", region="EU", valid=True, day=DAY: (
        order, source, day, region, "P", "web", "C", 1, Decimal(price), currency, Decimal(0), valid)
    arrivals = spark.createDataFrame([
        row("same", 1), row("same", 2), row("back", 3), row("back", 4, "11"), row("back", 5), row("price", 6), row("price", 7, "99", valid=False),
        row("price", 8, "12", region="US"), row("unrated", 9), row("unrated", 10, currency="JPY"), row("once", 11)], schema)
    got = {r.order_id: tuple(r)[1:] for r in revisions.order_revisions(arrivals, spark.createDataFrame(EUR_RATE, RATES)).select(
        "order_id", "latest_ingestion_id", "changed_fields", "loaded_net_usd", "latest_net_usd", "delta_usd").collect()}
    assert got == {"price": (8, ["region", "unit_price"], 11, Decimal("13.2"), Decimal("2.2")), "unrated": (10, ["currency"], 11, None, None)}


def test_corrected_rates_and_the_orders_converted_before(spark):
    # Made-up rate responses: one date corrected, one corrected and restored, one never changed.
    feed = spark.createDataFrame([
        (1, "EUR", dt.datetime(2025, 5, 6), '{"2025-05-05": {"USD": 1.1}, "2025-05-06": {"USD": 2}, "2025-05-07": {"USD": 3}}'),
        (2, "EUR", dt.datetime(2025, 5, 8), '{"2025-05-05": {"USD": 1.2}, "2025-05-06": {"USD": 9}}'),
        (3, "EUR", dt.datetime(2025, 5, 9), '{"2025-05-06": {"USD": 2}, "2025-05-05": {"USD": 0}}'),
    ], "response_id bigint, currency string, fetched_at timestamp, body string")
    stored = revisions.R.parse_rate_feed(feed)
    amounts = "order_id string, order_date date, currency string, gross_amount_local decimal(18,4), refund_amount_local decimal(18,4), net_amount_local decimal(18,4)"
    facts = spark.createDataFrame([("a", DAY, "EUR", Decimal(10), Decimal(0), Decimal(10)), ("b", DAY, "EUR", None, Decimal(0), None),
                                   ("c", DAY, "USD", Decimal(1), Decimal(0), Decimal(1))], amounts)
    got = revisions.rate_revision_impact(feed, stored, fx.attach_rates_asof(facts, stored)).collect()
    assert [tuple(r) for r in got] == [("EUR", DAY, Decimal("1.1"), Decimal("1.2"), 2, 11, 12, 1)]


def test_drivers_add_up_and_count_absent_days_as_nothing(spark):
    days = [DAY - dt.timedelta(days=7 * k) for k in range(4)]
    facts = [(days[0], 1, 1, 1, "30"), (days[0], 2, 1, 1, "10"), (days[1], 1, 1, 2, "60"), (days[2], 3, 1, 1, "9"), (days[3], 1, 2, 1, None),
             (DAY - dt.timedelta(days=1), 9, 9, 9, "5")]
    rated = spark.createDataFrame([(d, r, p, c, None if x is None else Decimal(x)) for d, r, p, c, x in facts],
                                  "order_date date, region_id int, product_id int, channel_id int, net_amount_usd decimal(18,4)")
    baselined = spark.createDataFrame([(DAY, [(d,) for d in days[:0:-1]]), (days[1], None)], "calendar_date date, baseline array<struct<calendar_date:date>>")
    scores = spark.createDataFrame([(DAY, True), (days[1], False)], "calendar_date date, is_anomaly boolean")
    got = {(r.dimension, r.segment_id): (r.actual_usd, r.expected_usd, r.delta_usd, r.driver_rank) for r in drivers.anomaly_drivers(rated, baselined, scores).collect()}
    assert got == {
        ("region", 1): (30, 20, 10, 1), ("region", 2): (10, 0, 10, 2), ("region", 3): (0, 3, -3, 3),
        ("product", 1): (40, 23, 17, 1), ("product", 2): (0, 0, 0, 2), ("channel", 1): (40, 3, 37, 1), ("channel", 2): (0, 20, -20, 2)}


def test_each_morning_equals_a_run_on_what_was_received_by_then(spark):
    rows, start = [], dt.date(2025, 3, 3)
    for n in range(70):
        day = start + dt.timedelta(days=n)
        for k in range(4):
            late = (n * 7 + k * 3) % 11 if k == 3 else 0  # every fourth order comes up to ten days late
            price = 100 + (n * 13 + k * 5) % 17 + (900 if n in (50, 60) else 0)
            at = dt.datetime.combine(day + dt.timedelta(days=late), dt.time(8 + k)) + dt.timedelta(hours=0 if k else 22.999)
            rows.append((day, at, None if n == 40 and k == 3 else Decimal(1), Decimal(price), Decimal(k)))
    rated = spark.createDataFrame(rows, "order_date date, received_at timestamp, exchange_rate_to_usd decimal(18,8), gross decimal(18,4), refund_amount_usd decimal(18,4)")
    rated = rated.select("*", F.col("gross").alias("gross_amount_usd"), (F.col("gross") - F.col("refund_amount_usd")).cast("decimal(18,4)").alias("net_amount_usd"),
                         F.lit("C").alias("customer_id")).persist()
    final = detect.detect_anomalies(kpi.kpi_daily(rated))
    got = {r.calendar_date: r for r in mornings.morning_backtest(mornings.morning_scores(mornings.day_versions(rated).persist()), final).collect()}
    assert len(got) == 70 and {r.outcome for r in got.values()} > {"quiet"}
    for n in (40, 50, 61):
        day = start + dt.timedelta(days=n)
        known = rated.filter(F.col("received_at") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(7)))).filter(F.col("order_date") <= F.lit(day))
        run = detect.detect_anomalies(kpi.kpi_daily(known), keep=["orders_count"]).filter(F.col("calendar_date") == F.lit(day)).first()
        mine = got[day]
        assert (mine.morning_orders, mine.morning_status, mine.morning_score, mine.morning_flag) == (
            run.orders_count, run.baseline_status, run.anomaly_score, run.is_anomaly)
