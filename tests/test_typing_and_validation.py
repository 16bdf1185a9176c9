"""Typing and validation of landed order payloads, including broken ones."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from revenue_signals.operators import orders
from revenue_signals.sources.codes import code_dimension

T0 = dt.datetime(2026, 6, 16, 12, 0, 0)

BASE = {"order_id": "ORD-1", "order_date": "2026-06-15", "region": "NA", "product": "SKU-1042", "channel": "web",
        "customer_id": "C-1", "quantity": 2, "unit_price": 100.00, "currency": "USD", "refund_amount": 0}


def variant(**changes):
    doc = dict(BASE)
    for key, value in changes.items():
        if value is ...:
            doc.pop(key)
        else:
            doc[key] = value
    return json.dumps(doc)


CODES = [("region", "NA", "North America", 1), ("region", "EMEA", "Europe", 2),
         ("product", "SKU-1042", "Widget", 1), ("channel", "web", "Web", 1)]


@pytest.fixture(scope="module")
def codes(spark):
    listed = dt.datetime(2025, 1, 2, 8, 0, 0)
    rows = [(k, c, lbl, i, listed) for k, c, lbl, i in CODES]
    # A code listed only after the test arrivals.
    rows.append(("product", "SKU-9100", "Service plan", 7, dt.datetime(2027, 1, 20)))
    df = spark.createDataFrame(rows, "kind string, code string, label string, code_id int, updated_at timestamp")
    return code_dimension(df)


def check(spark, codes, payloads):
    landing = spark.createDataFrame(
        [(i, "b1", T0, p) for i, p in enumerate(payloads, start=1)],
        "ingestion_id bigint, batch_id string, received_at timestamp, source_payload string")
    typed = orders.typed_orders(landing)
    out = orders.validate_orders(typed, codes).orderBy("ingestion_id").collect()
    return out


CASES = [
    (variant(), None),
    (variant(region="EMEA", currency="EUR"), None),
    (variant(refund_amount=200.0), None),
    (variant(currency="usd"), None),
    (variant(quantity=0), "quantity must be greater than zero"),
    (variant(quantity=-5), "quantity must be greater than zero; refund_amount exceeds gross amount"),
    (variant(quantity="two"), "quantity is missing or not numeric"),
    (variant(unit_price=-1), "unit_price must not be negative; refund_amount exceeds gross amount"),
    (variant(refund_amount=-1), "refund_amount must not be negative"),
    (variant(refund_amount=200.01), "refund_amount exceeds gross amount"),
    (variant(order_id="  "), "order_id is missing or empty"),
    (variant(customer_id=""), "customer_id is missing or empty"),
    (variant(order_date="15/06/2026"), "order_date is missing or not a valid date"),
    (variant(currency="US"), "currency is not a 3-letter ISO code: US"),
    (variant(currency="XXX"), "unsupported currency: XXX"),
    (variant(region="Mars"), "unknown region: Mars"),
    (variant(product="SKU-0000"), "unknown product: SKU-0000"),
    (variant(channel="Web"), "unknown channel: Web"),
    (variant(quantity="x", unit_price="y", currency="ZZ", region="MOON"),
     "unknown region: MOON; quantity is missing or not numeric; unit_price is missing or not numeric; "
     "currency is not a 3-letter ISO code: ZZ"),
]


def test_documented_payload_cases(spark, codes):
    out = check(spark, codes, [p for p, _ in CASES])
    assert [r.error_message for r in out] == [m for _, m in CASES]
    assert [r.is_valid for r in out] == [m is None for _, m in CASES]


def test_odd_payloads(spark, codes):
    payloads = [
        '{"order_id": "A", "order_id": "B", "order_date": "2026-06-15"}',  # duplicate key: last wins
        "[1, 2, 3]",  # not an object
        '{"order_id": "TRUNC", "quantity": ',  # truncated text
        variant(quantity=" 2.5 "),  # numeric string rounds half away from zero
        variant(quantity=0.4),  # rounds to 0
        variant(order_date="2026-02-30"),  # not a real date
        variant(order_date="2030-01-01"),  # outside the calendar
        variant(refund_amount=...),  # missing refund is an error, not zero
        variant(product="SKU-9100"),  # listed only after arrival
        variant(order_id=12345),  # numeric id kept as text
        variant(unit_price="1e2"),  # exponent in a numeric string
    ]
    out = check(spark, codes, payloads)
    typed = {r.ingestion_id: r for r in out}
    assert typed[1].order_id == "B"
    assert typed[2].order_id is None and typed[2].error_message.startswith("order_id is missing")
    assert typed[3].order_id is None and not typed[3].is_valid
    assert typed[4].quantity == 3 and typed[4].is_valid
    assert typed[5].quantity == 0 and "quantity must be greater than zero" in typed[5].error_message
    assert typed[6].order_date is None
    assert typed[7].error_message == "order_date 2030-01-01 is outside dim_date"
    assert typed[8].error_message == "refund_amount is missing or not numeric"
    assert typed[9].error_message == "unknown product: SKU-9100"
    assert typed[10].order_id == "12345" and typed[10].is_valid
    assert typed[11].unit_price == Decimal("100.0000")


def test_first_valid_arrival_wins(spark, codes):
    payloads = [variant(refund_amount=0), variant(refund_amount=5), variant(order_id=" ORD-1 ", quantity=0),
                variant(order_id="ORD-2")]
    landing = spark.createDataFrame(
        [(i, "b1", T0, p) for i, p in enumerate(payloads, start=1)],
        "ingestion_id bigint, batch_id string, received_at timestamp, source_payload string")
    checked = orders.validate_orders(orders.typed_orders(landing), codes)
    facts = orders.load_facts(checked)
    got = {r.order_id: (r.source_ingestion_id, r.refund_amount_local) for r in facts.collect()}
    assert got == {"ORD-1": (1, Decimal("0.0000")), "ORD-2": (4, Decimal("0.0000"))}
    status = {r.ingestion_id: r.processing_status for r in orders.settle_staging(checked, facts).collect()}
    assert status == {1: "processed", 2: "skipped", 3: "failed", 4: "processed"}
    runs = orders.ingestion_runs(checked, orders.settle_staging(checked, facts)).collect()[0]
    assert (runs.records_received, runs.records_accepted, runs.records_rejected, runs.records_duplicate) == (4, 2, 1, 1)
    assert runs.status == "partial"


def test_replay_outcomes(spark, codes):
    from pyspark.sql import functions as F

    payloads = [
        variant(order_id="R1", product="SKU-9100"),  # code listed only after arrival: succeeds on replay
        variant(order_id="ORD-1", product="SKU-9100"),  # its order already has a fact: duplicate
        variant(order_id="R2", quantity="many"),  # still invalid
        variant(order_id="ORD-1"),  # valid: loads ORD-1
        variant(order_id="R1", product="SKU-9100", refund_amount=1),  # later copy of R1: duplicate
    ]
    landing = spark.createDataFrame(
        [(i, "b1", T0, p) for i, p in enumerate(payloads, start=1)],
        "ingestion_id bigint, batch_id string, received_at timestamp, source_payload string")
    checked = orders.validate_orders(orders.typed_orders(landing), codes)
    facts = orders.load_facts(checked)
    staging = orders.settle_staging(checked, facts)
    as_of = F.lit("2027-03-01T00:00:00Z").cast("timestamp")
    out = {r.original_ingestion_id: (r.outcome, r.error_message)
           for r in orders.replay_dead_letters(landing, staging, codes, facts, as_of).collect()}
    assert out == {1: ("succeeded", None), 2: ("duplicate", None),
                   3: ("failed_again", "quantity is missing or not numeric"), 5: ("duplicate", None)}
