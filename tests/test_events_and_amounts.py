"""Refusal reasons, rate dates, oversized amounts and envelope texts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from revenue_signals.operators import fx, kpi, orders
from revenue_signals.sources.envelopes import parse_feed_envelopes

REVIEWS = "review_id bigint, status string"
REVIEW_COMMANDS = "command_id bigint, review_id bigint, command string, actor string, resolution string, note string, issued_at timestamp"
ACTIONS = "action_id bigint, status string, attempt_count int, last_claimed_at timestamp"
ACTION_COMMANDS = "command_id bigint, action_id bigint, command string, actor string, reason string, outcome string, evidence string, issued_at timestamp"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 5, 1, 12, minute)


def test_every_rate_carries_its_date_and_gaps_reach_back_seven_days(spark):
    day = lambda d: dt.date(2026, 3, d)
    facts = spark.createDataFrame(
        [(name, day(d), currency, *[Decimal(1)] * 3) for name, d, currency in
         (("usd", 9, "USD"), ("same", 2, "EUR"), ("weekend", 7, "EUR"), ("seven", 13, "EUR"), ("eight", 14, "EUR"))],
        "order_id string, order_date date, currency string, gross_amount_local decimal(18,4), "
        "refund_amount_local decimal(18,4), net_amount_local decimal(18,4)")
    rates = spark.createDataFrame([("EUR", day(2), Decimal("1.1")), ("EUR", day(6), Decimal("1.2"))],
                                  "currency string, rate_date date, rate_to_usd decimal(18,8)")
    filled = fx.fill_missing_rates(fx.attach_rates_same_day(facts, rates), rates)
    got = {r.order_id: r.rate_date for r in filled.collect()}
    assert got == {"usd": day(9), "same": day(2), "weekend": day(6), "seven": day(6), "eight": None}


def test_an_oversized_order_is_loaded_without_money_beside_normal_ones(spark):
    row = lambda i, quantity, price: (i, f"o{i}", dt.date(2026, 1, 5), "c", 1, 1, 1, quantity, Decimal(price), "USD", Decimal(0), True)
    checked = spark.createDataFrame([row(1, 2_000_000_000, "9999999999.9"), row(2, 3, "2.5")],
                                    "ingestion_id bigint, order_id string, order_date date, customer_id string, region_id int, product_id int, "
                                    "channel_id int, quantity int, unit_price decimal(14,4), currency string, refund_amount decimal(18,4), is_valid boolean")
    facts = orders.load_facts(checked)
    assert {r.order_id: r.gross_amount_local for r in facts.collect()} == {"o1": None, "o2": Decimal("7.5")}
    none = spark.createDataFrame([], "currency string, rate_date date, rate_to_usd decimal(18,8)")
    (day,) = kpi.kpi_daily(fx.attach_rates_asof(facts, none)).collect()
    assert (day.orders_count, day.gross_revenue_usd) == (2, Decimal("7.5"))


def test_envelope_elements_keep_their_own_text(spark):
    body = '{"count": 4, "orders": [{"b": 1, "a": 0.0, "b": 2}, "x", null, [1]]}'
    schema = "envelope_id bigint, fetched_at timestamp, http_status int, body string"
    got = parse_feed_envelopes(spark.createDataFrame([(1, at(1), 200, body)], schema)).orderBy("element_index").collect()
    assert [r.payload for r in got] == ['{"b":1,"a":0.0,"b":2}', '"x"', "null", "[1]"]
    assert json.loads(got[0].payload)["b"] == 2
