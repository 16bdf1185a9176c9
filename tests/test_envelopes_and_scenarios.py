"""Feed envelopes, and the backtest scenario transforms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from revenue_signals.operators import scenarios
from revenue_signals.sources import envelopes


def test_envelope_checks(spark):
    bodies = [
        (1, '{"count": 2, "orders": [{"order_id": "A"}, {"order_id": "B"}]}'),
        (2, '{"count": 0, "orders": []}'),
        (3, '<html>busy</html>'),
        (4, '{"count": 1, "count": 1, "orders": [{}]}'),
        (5, '{"count": 1, "data": [{}]}'),
        (6, '{"count": 3, "orders": [{}]}'),
        (7, '{"count": "1", "orders": [{}]}'),
        (8, '[{"order_id": "A"}]'),
        (9, '{"count": 1, "orders": ["not an object"]}'),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2026, 1, 1), b) for i, b in bodies],
                               "envelope_id bigint, fetched_at timestamp, body string")
    out = envelopes.parse_feed_envelopes(df).collect()
    errors = {r.envelope_id: r.error for r in out}
    assert errors == {1: None, 3: "not_object", 4: "duplicate_keys", 5: "missing_orders", 6: "count_mismatch",
                      7: "count_mismatch", 8: "not_object", 9: None}
    good = sorted((r.envelope_id, r.element_index, r.payload) for r in out if r.error is None)
    assert good == [(1, 0, '{"order_id":"A"}'), (1, 1, '{"order_id":"B"}'), (9, 0, '"not an object"')]


def test_pick_smallest_matches_brute_force(spark):
    # Skewed groups: one holds most rows, some have fewer rows than k.
    rows = [("g1", f"o{i}") for i in range(3000)] + [("g2", f"p{i}") for i in range(7)] + [("g3", "q0")]
    df = spark.createDataFrame(rows, "g string, order_id string")
    k = spark.createDataFrame([("g1", 1234), ("g2", 10), ("g3", 0)], "g string, k bigint")
    got = sorted((r.g, r.order_id) for r in scenarios.pick_smallest(df, ["g"], k, "order_id").collect())
    h = F.xxhash64("order_id", F.lit(scenarios.DEFAULT_SEED))
    ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy("g").orderBy(h, "order_id"))).join(k, "g")
    want = sorted((r.g, r.order_id) for r in ranked.filter(F.col("_r") <= F.col("k")).collect())
    assert got == want and len(got) == 1234 + 7


FACTS = ("order_id string, order_date date, region_id int, quantity int, unit_price decimal(14,4), currency string, "
         "refund_amount_local decimal(18,4), gross_amount_local decimal(18,4), net_amount_local decimal(18,4)")


def facts(spark):
    day = dt.date(2026, 5, 13)
    rows = []
    for i in range(20):
        refund = Decimal("5") if i < 3 else Decimal("0")
        cur = "JPY" if i % 5 == 0 else "USD"
        price = Decimal("1001.0000") if cur == "JPY" else Decimal("19.9900")
        rows.append((f"o{i}", day, 2 if i % 2 else 1, 2, price, cur, refund, price * 2, price * 2 - refund))
    rows.append(("other", dt.date(2026, 5, 14), 1, 1, Decimal("10"), "USD", Decimal("0"), Decimal("10"), Decimal("10")))
    return spark.createDataFrame(rows, FACTS)


def test_price_drop_rounds_to_minor_unit(spark):
    f = facts(spark)
    sel = F.col("order_date") == F.lit("2026-05-13").cast("date")
    out = {r.order_id: r for r in scenarios.inject_price_drop(f, F.lit(0.3), sel).collect()}
    assert out["o1"].unit_price == Decimal("13.9900")  # 19.99 x 0.7 = 13.993
    assert out["o0"].unit_price == Decimal("701.0000")  # 1001 x 0.7 = 700.7, whole yen
    assert out["o1"].gross_amount_local == Decimal("27.9800")
    assert out["o2"].refund_amount_local == Decimal("3.5000")
    assert out["other"].unit_price == Decimal("10.0000")
    impact = {r.currency: r for r in scenarios.injection_impact(f, scenarios.inject_price_drop(f, F.lit(0.3), sel),
                                                                  sel).collect()}
    assert impact["USD"].matched == 16 and impact["USD"].modified == 16 and impact["JPY"].removed == 0


def test_refund_spike_and_volume_drop_counts(spark):
    f = facts(spark)
    sel = F.col("order_date") == F.lit("2026-05-13").cast("date")
    spiked = scenarios.inject_refund_spike(f, F.lit(0.5), sel).filter(sel)
    full = spiked.filter(F.col("refund_amount_local") > 0).collect()
    # n = 20, share = 0.475, target = round-half-even(9.5) = 10: 3 topped up plus 7 new.
    assert len(full) == 10
    assert all(r.refund_amount_local == r.gross_amount_local for r in full)
    dropped = scenarios.inject_volume_drop(f, F.lit(0.4), sel)
    assert dropped.filter(sel).count() == 12 and dropped.filter(~sel).count() == 1
    again = scenarios.inject_volume_drop(f, F.lit(0.4), sel)
    assert sorted(r.order_id for r in dropped.collect()) == sorted(r.order_id for r in again.collect())


def test_backtest_matches_full_recomputation(spark, data_root):
    import os

    from revenue_signals.operators import detect, fx, kpi
    from revenue_signals.plans.warehouse import Warehouse

    wh = Warehouse(spark, os.path.join(data_root, "sf0.01"))
    day = "2026-05-13"
    quick = scenarios.detector_backtest(wh.rated, wh.kpi, days=(day,), strengths=(0.6,),
                                        kinds=("price_drop", "volume_drop")).collect()
    sel = F.col("order_date") == F.lit(day).cast("date")
    for kind, inject in (("price_drop", scenarios.inject_price_drop), ("volume_drop", scenarios.inject_volume_drop)):
        facts = fx.with_usd_amounts(inject(wh.rated, F.lit(0.6), sel))
        full = detect.detect_anomalies(kpi.kpi_daily(facts)).filter(F.col("calendar_date") == F.lit(day).cast("date"))
        want = full.select("anomaly_score", "is_anomaly").collect()[0]
        got = [r for r in quick if r.kind == kind][0]
        assert got.is_anomaly == want.is_anomaly
        assert (got.anomaly_score is None and want.anomaly_score is None) or \
            abs(got.anomaly_score - want.anomaly_score) < 1e-9


def test_envelope_ingest_counts(spark):
    import json

    from revenue_signals.operators import orders
    from revenue_signals.sources.codes import code_dimension

    def order(oid, qty=1):
        # A made-up order payload for the test.
        return {"order_id": oid, "order_date": "2026-06-15", "region": "NA", "product": "P1", "channel": "web",
                "customer_id": "C1", "quantity": qty, "unit_price": 10, "currency": "USD", "refund_amount": 0}

    bodies = [
        (1, dt.datetime(2026, 6, 16, 1), {"count": 3, "orders": [order("A"), order("B", 0), order("OLD")]}),
        (2, dt.datetime(2026, 6, 16, 2), {"count": 2, "orders": [order(" A "), order("C")]}),
        (3, dt.datetime(2026, 6, 16, 3), {"count": 9, "orders": [order("D")]}),
    ]
    env = spark.createDataFrame([(i, t, json.dumps(b)) for i, t, b in bodies],
                                "envelope_id bigint, fetched_at timestamp, body string")
    listed = dt.datetime(2025, 1, 2)
    codes = code_dimension(spark.createDataFrame(
        [("region", "NA", "North America", 1, listed), ("product", "P1", "Part", 1, listed),
         ("channel", "web", "Web", 1, listed)], "kind string, code string, label string, code_id int, "
                                                "updated_at timestamp"))
    existing = spark.createDataFrame([("OLD",)], "order_id string")
    out = {r.envelope_id: (r.error, r.received, r.accepted, r.rejected, r.duplicate)
           for r in orders.feed_envelope_ingest(envelopes.parse_feed_envelopes(env), codes, existing).collect()}
    assert out == {1: (None, 3, 1, 1, 1), 2: (None, 2, 1, 0, 1), 3: ("count_mismatch", 0, 0, 0, 0)}
