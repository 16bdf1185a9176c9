"""The scheduled jobs write the same results as the queries, and a rerun
adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revenue_signals import config
from revenue_signals.operators import decide as D
from revenue_signals.plans import jobs
from revenue_signals.plans.warehouse import Warehouse
from revenue_signals.sources import store
from conftest import rows

AS_OF = "2027-03-01T00:00:00Z"


def test_daily_run_is_idempotent(spark, data_root):
    landed = os.path.join(data_root, "sf0.001")
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    jobs.daily_run(spark, landed, warehouse, AS_OF)
    wh = Warehouse(spark, landed)
    facts = store.read(spark, f"{warehouse}/facts")
    assert rows(facts.collect()) == rows(wh.facts.select(*facts.columns).collect())
    kpi = store.read(spark, f"{warehouse}/kpi_daily")
    assert rows(kpi.collect()) == rows(wh.kpi.select(*kpi.columns).collect())
    decisions = store.read(spark, f"{warehouse}/anomaly_decisions")
    assert rows(decisions.collect()) == rows(wh.decisions.select(*D.DECISION_COLUMNS).collect())

    n_facts, n_days, decided = facts.count(), kpi.count(), rows(decisions.collect())
    again = jobs.orders_ingestion(spark, landed, warehouse, AS_OF)
    assert again.count() == 0  # every batch has a closed run
    jobs.fx_rate_sync(spark, landed, warehouse, AS_OF)
    jobs.kpi_refresh(spark, warehouse, AS_OF)
    jobs.anomaly_detection(spark, warehouse, AS_OF, mode="incremental")
    jobs.anomaly_decision(spark, warehouse, AS_OF)
    assert store.read(spark, f"{warehouse}/facts").count() == n_facts
    assert rows(store.read(spark, f"{warehouse}/anomaly_decisions").collect()) == decided
    assert store.read(spark, f"{warehouse}/anomaly_scores").count() == n_days
    ledger = store.read(spark, f"{warehouse}/run_ledger")
    sources = {r.source for r in ledger.select("source").distinct().collect()}
    assert sources == {"orders_ingestion", "fx_rate_sync", "kpi_refresh", "anomaly_detection", "anomaly_decision"}

    jobs.scaled_decision(spark, warehouse, AS_OF)
    assert store.read(spark, f"{warehouse}/decision_day_sizes").count() == n_days
    graded = store.read(spark, f"{warehouse}/anomaly_decisions")
    assert rows(graded.filter(F.col("decision_version") == config.DECISION_VERSION).collect()) == decided
    assert graded.filter(F.col("decision_version") == config.SCALED_VERSION).count() == n_days

    counts = []
    for _ in range(2):
        jobs.order_recovery(spark, landed, warehouse, AS_OF)
        jobs.restatement(spark, warehouse, AS_OF)
        counts.append({t: store.read(spark, f"{warehouse}/{t}").count() for t in (
            "all_facts", "quarantined_envelopes", "replayed_arrivals", "kpi_daily_restated", "anomaly_decisions")})
    assert counts[0] == counts[1]
    assert rows(store.read(spark, f"{warehouse}/all_facts").select("order_id", "origin").collect()) == rows(wh.recovered.select("order_id", "origin").collect())
    verdicts = store.read(spark, f"{warehouse}/anomaly_decisions")
    assert rows(verdicts.filter(F.col("decision_version") == config.DECISION_VERSION).collect()) == decided
    assert verdicts.filter(F.col("decision_version") == config.RESTATED_VERSION).count() == counts[0]["kpi_daily_restated"]


def test_purge_keeps_recent_and_failed_rows(spark, data_root):
    landed = os.path.join(data_root, "sf0.001")
    warehouse = tempfile.mkdtemp(prefix="warehouse-purge-")
    jobs.orders_ingestion(spark, landed, warehouse, AS_OF)
    before = store.read(spark, f"{warehouse}/staging").checkpoint(eager=True)
    report = {r.processing_status: r for r in jobs.purge_staging(spark, warehouse, AS_OF).collect()}
    after = store.read(spark, f"{warehouse}/staging")
    assert after.count() == before.count() - sum(r.purged for r in report.values())
    assert after.filter("processing_status = 'failed'").count() == before.filter("processing_status = 'failed'").count()
    assert report["failed"].purged == 0


def test_two_landings_keep_all_customers_and_purged_rows_stay_away(spark, data_root):
    landing = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_landing.parquet"))
    batches = [r.batch_id for r in landing.select("batch_id").distinct().orderBy("batch_id").collect()]
    warehouse, folders = tempfile.mkdtemp(prefix="warehouse-two-"), []
    for part in (batches[::2], batches[1::2]):
        folders.append(tempfile.mkdtemp(prefix="landed-"))
        landing.filter(F.col("batch_id").isin(part)).write.parquet(f"{folders[-1]}/order_landing.parquet")
        os.symlink(os.path.join(data_root, "sf0.001", "code_lists.parquet"), f"{folders[-1]}/code_lists.parquet")
        jobs.orders_ingestion(spark, folders[-1], warehouse, AS_OF)
    facts = store.read(spark, f"{warehouse}/facts")
    customers = store.read(spark, f"{warehouse}/customers")
    want = facts.groupBy("customer_id").agg(F.min("order_date").alias("d"), F.count("*").alias("n"))
    assert rows(customers.select("customer_id", "first_seen_date", "orders_count").collect()) == rows(want.collect())
    jobs.purge_staging(spark, warehouse, AS_OF)
    kept = store.read(spark, f"{warehouse}/staging").count()
    jobs.orders_ingestion(spark, folders[0], warehouse, AS_OF)
    assert store.read(spark, f"{warehouse}/staging").count() == kept


def test_failed_run_is_completed_and_late_rows_are_read(spark, data_root, monkeypatch):
    landing = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_landing.parquet"))
    warehouse, folders = tempfile.mkdtemp(prefix="warehouse-fail-"), []
    for part in (landing.filter("ingestion_id % 3 > 0"), landing):  # the rest lands later, in the same batches
        folders.append(tempfile.mkdtemp(prefix="landed-"))
        part.write.parquet(f"{folders[-1]}/order_landing.parquet")
        os.symlink(os.path.join(data_root, "sf0.001", "code_lists.parquet"), f"{folders[-1]}/code_lists.parquet")

    def fail(*args):
        raise RuntimeError("stopped before customers are stored")

    with monkeypatch.context() as m:
        m.setattr(store, "upsert", fail)
        with pytest.raises(RuntimeError):
            jobs.orders_ingestion(spark, folders[0], warehouse, AS_OF)
    for folder in folders:
        jobs.orders_ingestion(spark, folder, warehouse, AS_OF)
        facts = store.read(spark, f"{warehouse}/facts")
        want = facts.groupBy("customer_id").agg(F.min("order_date").alias("d"), F.count("*").alias("n"))
        customers = store.read(spark, f"{warehouse}/customers")
        assert rows(customers.select("customer_id", "first_seen_date", "orders_count").collect()) == rows(want.collect())
    assert store.read(spark, f"{warehouse}/staging").count() == landing.count()
    assert jobs.orders_ingestion(spark, folders[1], warehouse, AS_OF).count() == 0


def test_a_second_sweep_recovers_nothing_again(spark, data_root):
    landed, warehouse = os.path.join(data_root, "sf0.01"), tempfile.mkdtemp(prefix="warehouse-sweep-")
    first, second = ({r.step: r.changed for r in jobs.maintenance_sweep(spark, landed, warehouse, AS_OF).collect()} for _ in range(2))
    assert first["recover_stale_runs"] > 0 and first["recover_stale_actions"] > 0
    assert second["recover_stale_runs"] == second["recover_stale_actions"] == 0
    log = store.read(spark, f"{warehouse}/operational_log").groupBy("event").count().collect()
    assert {r.event: r["count"] for r in log if r.event.endswith("recovered")} == {
        "run_recovered": first["recover_stale_runs"], "action_recovered": first["recover_stale_actions"]}


def test_upserts_rewrite_only_what_shares_a_key(spark):
    table, schema = f"{tempfile.mkdtemp(prefix='table-')}/scores", "calendar_date date, version string, score int"
    day = lambda month, n: dt.date(2025, month, n)
    put = lambda *given: store.upsert(spark, table, spark.createDataFrame(given, schema), ["calendar_date", "version"])
    assert store.read(spark, table) is None
    put((day(1, 1), "a", 1), (day(1, 2), "a", 2), (day(2, 1), "a", 3))
    put((day(1, 1), "a", 9), (day(1, 1), "b", 8))
    assert sorted(map(tuple, store.read(spark, table).collect())) == [
        (day(1, 1), "a", 9), (day(1, 1), "b", 8), (day(1, 2), "a", 2), (day(2, 1), "a", 3)]
