"""Spark results against independent DuckDB statements, and invariants of
the whole pipeline on the landed sample tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from revenue_signals.oracles import ORACLE_SQL
from revenue_signals.plans import queries as Q
from revenue_signals.plans.warehouse import Warehouse
from conftest import rows

TABLES = ["order_landing", "feed_envelopes", "rate_feed", "code_lists", "run_ledger", "run_errors", "model_responses",
          "delivery_attempts", "review_items", "review_commands", "remediation_actions", "action_commands"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_oracle(spark, duck, folder, name):
    got = getattr(Q, name)(spark, folder).collect()
    want = duck.execute(ORACLE_SQL[name]).fetchall()
    assert rows(got) == rows(want)


def test_whole_graph_invariants(spark, folder):
    wh = Warehouse(spark, folder)
    landing = wh.table("order_landing").count()
    status = {r.processing_status: r["count"] for r in wh.staging_status.groupBy("processing_status").count().collect()}
    assert sum(status.values()) == landing and "pending" not in status
    facts = wh.facts
    assert facts.count() == facts.select("order_id").distinct().count() == status["processed"]
    runs = Q.orders_ingestion_run(spark, folder).agg(
        F.sum("records_received"), F.sum("records_accepted"), F.sum("records_rejected"), F.sum("records_duplicate"))
    rec, acc, rej, dup = runs.collect()[0]
    assert rec == acc + rej + dup == landing
    kpi = wh.kpi
    assert kpi.count() == facts.select("order_date").distinct().count()
    assert wh.decisions.count() == kpi.count() == wh.scores.count()
    feed = Q.feed_envelope_ingest(spark, folder).collect()
    assert all(r.received == r.accepted + r.rejected + r.duplicate for r in feed)
    health = Q.operational_health(spark, folder)
    assert health.count() == 19


def test_results_do_not_depend_on_partitioning(spark, folder):
    wh = Warehouse(spark, folder)
    base = wh.decisions.collect()
    shuffled = Warehouse(spark, folder, landing=wh.table("order_landing").repartition(7, "batch_id"))
    assert rows(shuffled.decisions.collect()) == rows(base)


def test_fact_path_plan_stays_in_the_jvm(spark, folder):
    from revenue_signals.operators import kpi

    wh = Warehouse(spark, folder)
    plan = kpi.kpi_daily(wh.rated)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    scan = wh.table("order_landing").select("ingestion_id").filter(F.col("ingestion_id") > 5)
    assert "PushedFilters: [IsNotNull(ingestion_id), GreaterThan(ingestion_id,5)]" in \
        scan._jdf.queryExecution().executedPlan().toString()
