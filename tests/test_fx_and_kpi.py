"""As-of currency conversion and the daily KPI series."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revenue_signals.operators import fx, kpi
from revenue_signals.sources import rates as R

FACT_SCHEMA = ("order_id string, order_date date, customer_id string, region_id int, quantity int, "
               "unit_price decimal(14,4), currency string, refund_amount_local decimal(18,4), "
               "gross_amount_local decimal(18,4), net_amount_local decimal(18,4)")


def fact(spark_rows, oid, day, cur="EUR", qty=1, price="100", refund="0", cust="C1", region=1):
    gross = Decimal(price) * qty
    spark_rows.append((oid, dt.date.fromisoformat(day), cust, region, qty, Decimal(price), cur, Decimal(refund),
                       gross, gross - Decimal(refund)))


def test_rate_feed_first_publication_wins(spark):
    # Made-up rate responses: a revision, a bad date key, a zero and a string rate.
    feed = spark.createDataFrame([
        (1, " eur", dt.datetime(2025, 2, 8), '{"2025-02-06": {"USD": 1.1}, "2025-02-07": {"USD": 1.2}}'),
        (2, "EUR", dt.datetime(2025, 2, 9), '{"2025-02-07": {"USD": 9.9}, "07/02/2025": {"USD": 1.0}}'),
        (3, "EUR", dt.datetime(2025, 2, 11), '{"2025-02-10": {"USD": 1.3}, "2025-02-11": {"USD": 0}}'),
        (4, "GBP", dt.datetime(2025, 2, 11), '{"2025-02-10": {"USD": "1.25"}, "2025-02-11": {"USD": null}}'),
        (5, "BRL", dt.datetime(2025, 2, 11), 'not json'),
    ], "response_id bigint, currency string, fetched_at timestamp, body string")
    got = {(r.currency, str(r.rate_date)): (r.rate_to_usd, r.response_id)
           for r in R.parse_rate_feed(feed).collect()}
    assert got == {("EUR", "2025-02-06"): (Decimal("1.10000000"), 1), ("EUR", "2025-02-07"): (Decimal("1.20000000"), 1),
                   ("EUR", "2025-02-10"): (Decimal("1.30000000"), 3), ("GBP", "2025-02-10"): (Decimal("1.25000000"), 4)}


def test_asof_rate_within_seven_days(spark):
    rates = spark.createDataFrame([
        ("EUR", dt.date(2025, 2, 6), Decimal("1.1")), ("EUR", dt.date(2025, 2, 7), Decimal("1.2")),
        ("EUR", dt.date(2025, 2, 10), Decimal("1.3")), ("CHF", dt.date(2025, 1, 2), Decimal("1.05")),
        ("GBP", dt.date(2025, 3, 1), Decimal("1.25")),
    ], "currency string, rate_date date, rate_to_usd decimal(18,8)")
    rows = []
    for oid, day, cur in [("thu", "2025-02-06", "EUR"), ("fri", "2025-02-07", "EUR"), ("sat", "2025-02-08", "EUR"),
                          ("sun", "2025-02-09", "EUR"), ("mon", "2025-02-10", "EUR"), ("chf", "2025-02-10", "CHF"),
                          ("g7", "2025-03-08", "GBP"), ("g8", "2025-03-09", "GBP"), ("usd", "2025-03-09", "USD"),
                          ("early", "2025-02-05", "EUR")]:
        fact(rows, oid, day, cur)
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    got = {r.order_id: (r.exchange_rate_to_usd, r.gross_amount_usd, r.rate_date)
           for r in fx.attach_rates_asof(facts, rates).collect()}
    assert got["thu"][:2] == (Decimal("1.10000000"), Decimal("110.0000"))
    assert got["sat"][:2] == (Decimal("1.20000000"), Decimal("120.0000"))
    assert got["sun"][2] == dt.date(2025, 2, 7)
    assert got["mon"][0] == Decimal("1.30000000")
    assert got["chf"] == (None, None, None)
    assert got["g7"][0] == Decimal("1.25000000") and got["g8"][0] is None
    assert got["usd"] == (Decimal("1.00000000"), Decimal("100.0000"), dt.date(2025, 3, 9))
    assert got["early"][0] is None
    same = {r.order_id: r.exchange_rate_to_usd for r in fx.attach_rates_same_day(facts, rates).collect()}
    assert same["sat"] is None and same["fri"] == Decimal("1.20000000")


def test_kpi_day_and_rolling_means(spark):
    rows = []
    fact(rows, "a", "2026-06-01", "USD", 2, "50", "10", "C1")
    fact(rows, "b", "2026-06-01", "USD", 1, "30", "0", "C2")
    fact(rows, "c", "2026-06-01", "EUR", 1, "20", "0", "C3")  # no rate: pending
    fact(rows, "d", "2026-06-03", "USD", 1, "70", "0", "C1")
    fact(rows, "e", "2026-05-30", "USD", 1, "10", "0", "C2")  # a late, earlier order moves C2's first day
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    rated = fx.attach_rates_asof(facts, spark.createDataFrame([], "currency string, rate_date date, rate_to_usd decimal(18,8)"))
    out = {str(r.calendar_date): r for r in kpi.kpi_daily(rated).collect()}
    d1 = out["2026-06-01"]
    assert (d1.orders_count, d1.converted_orders, d1.orders_pending_fx, d1.is_complete) == (3, 2, 1, False)
    assert d1.gross_revenue_usd == Decimal("130.0000") and d1.net_revenue_usd == Decimal("120.0000")
    assert d1.average_order_value_usd == Decimal("60.0000")
    assert d1.refund_rate == Decimal("0.076923") and d1.fx_completeness_pct == Decimal("66.667")
    assert d1.new_customers == 2 and out["2026-05-30"].new_customers == 1 and out["2026-06-03"].new_customers == 0
    # Rolling means cover KPI rows in [d - 6, d]: (10 + 120 + 70) / 3.
    assert out["2026-06-03"].rolling_7d_avg_net_revenue_usd == Decimal("66.6667")
    assert (d1.day_of_week, out["2026-05-30"].is_weekend) == (1, True)
    sales = {str(r.calendar_date): r for r in kpi.daily_sales(rated).collect()}
    assert sales["2026-06-01"].average_order_value_usd == Decimal("43.33")
    assert sales["2026-06-01"].orders_pending_fx == 1 and sales["2026-06-01"].units == 4


def test_customer_dimension_first_batch_and_late_orders(spark):
    from revenue_signals.operators import orders

    # Made-up facts: C1 is a hot customer with many orders across two batches.
    rows = [(f"h{i}", dt.date(2026, 3, 10), "C1", 1, 1000 + i) for i in range(50)]
    rows += [("x1", dt.date(2026, 3, 12), "C1", 2, 5),  # first batch, later date: region stays 1
             ("late", dt.date(2026, 3, 1), "C1", 3, 2001),  # second batch, earlier date: moves first_seen only
             ("y1", dt.date(2026, 3, 11), "C2", 4, 2002)]
    facts = spark.createDataFrame(rows, "order_id string, order_date date, customer_id string, region_id int, "
                                        "source_ingestion_id bigint")
    landing = spark.createDataFrame([(i, "b1" if i < 2000 else "b2") for i in [5] + list(range(1000, 1050)) +
                                     [2001, 2002]], "ingestion_id bigint, batch_id string")
    got = {r.customer_id: r for r in orders.resolve_customers(facts, landing).collect()}
    assert (got["C1"].region_id, got["C1"].first_seen_date, got["C1"].orders_count) == (1, dt.date(2026, 3, 1), 52)
    assert (got["C2"].region_id, got["C2"].first_seen_date) == (4, dt.date(2026, 3, 11))
    firsts = {r.calendar_date: r.new_customers for r in kpi.new_customers(facts).collect()}
    assert firsts == {dt.date(2026, 3, 1): 1, dt.date(2026, 3, 11): 1}
