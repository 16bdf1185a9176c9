"""How the warehouse reads landed orders: evenly over tasks, and once per query."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from revenue_signals.operators import evidence, kpi
from revenue_signals.plans.warehouse import Warehouse


@pytest.fixture()
def landed(spark, tmp_path) -> str:
    """Made-up orders in a single file, and the code lists they need."""
    payload = {"order_date": "2026-05-13", "region": "NA", "product": "P", "channel": "web", "quantity": 2,
               "unit_price": 1.5, "currency": "USD", "refund_amount": 0}
    orders = spark.range(1, 401).select(
        F.col("id").alias("ingestion_id"), F.lit("b").alias("batch_id"),
        F.lit("2026-05-14 00:00:00").cast("timestamp").alias("received_at"),
        F.concat(F.format_string('{"order_id": "O%d", "customer_id": "C%d", ', "id", F.col("id") % 7),
                 F.lit(json.dumps(payload)[1:])).alias("source_payload"))
    orders.coalesce(1).write.parquet(str(tmp_path / "order_landing.parquet"))
    codes = [("region", "NA", "NA", 1), ("product", "P", "P", 2), ("channel", "web", "Web", 3)]
    spark.createDataFrame(codes, "kind string, code string, label string, code_id int").withColumn(
        "updated_at", F.lit("2020-01-01 00:00:00").cast("timestamp")).write.parquet(str(tmp_path / "code_lists.parquet"))
    spark.createDataFrame([], "response_id bigint, currency string, fetched_at timestamp, window_from date, window_to date, "
                              "body string").write.parquet(str(tmp_path / "rate_feed.parquet"))
    return str(tmp_path)


def test_one_file_is_parsed_by_many_tasks(spark, landed):
    parts = [r["count"] for r in Warehouse(spark, landed).typed.groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) == 4 and max(parts) < 200


def test_validated_arrivals_take_no_executor_memory(spark, landed):
    wh = Warehouse(spark, landed)
    assert wh.facts.count() == 400
    assert not wh.validated.is_cached


def test_kept_relations_are_read_from_storage(spark, landed):
    wh = Warehouse(spark, landed).keep("validated")
    plan = wh.staging_status._jdf.queryExecution().optimizedPlan().toString()
    assert "parse_json" not in plan
    assert {r.processing_status: r["count"] for r in wh.staging_status.groupBy("processing_status").count().collect()} == {
        "processed": 400}


def test_daily_series_carries_customers_and_units(spark, landed):
    wh = Warehouse(spark, landed)
    found = wh.daily.select("calendar_date", "customers_count", "units_sold").collect()
    assert found == evidence.day_extras(wh.rated).collect()
    assert (found[0].customers_count, found[0].units_sold) == (7, 800)


def test_ids_that_begin_alike_are_sorted_by_their_hashes(spark, landed):
    wh = Warehouse(spark, landed)
    facts = wh.facts._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64(order_id" in facts and "Sort [order_id" not in facts
    series = kpi.kpi_daily(wh.rated)._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64(customer_id" in series and "Sort [customer_id" not in series
