"""Scheduled jobs that read landed inputs and write warehouse tables.

Each job is idempotent: observations are inserted first-write-wins,
derived results are replaced or upserted per version, and every run
appends one row to the run ledger. Re-running a job on the same inputs adds
nothing and yields the same tables.

Tables (under ``warehouse``): staging, purged, dead_letters, facts, fact_rates,
customers, rates, kpi_daily, anomaly_scores, anomaly_decisions,
decision_reasons, run_ledger.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revenue_signals import config, session
from revenue_signals.config import Settings
from revenue_signals.operators import decide as D
from revenue_signals.operators import detect as W
from revenue_signals.operators import fx, kpi, orders
from revenue_signals.sources import rates as R
from revenue_signals.sources import store
from revenue_signals.sources.codes import code_dimension
from revenue_signals.sources.tables import read_table

FACT_SCHEMA = ("order_id string, order_date date, customer_id string, region_id int, product_id int, "
               "channel_id int, quantity int, unit_price decimal(14,4), currency string, "
               "refund_amount_local decimal(18,4), gross_amount_local decimal(18,4), "
               "net_amount_local decimal(18,4), source_ingestion_id bigint")
FACT_RATE_SCHEMA = "order_id string, rate_date date, exchange_rate_to_usd decimal(18,8)"
RATE_SCHEMA = "currency string, rate_date date, rate_to_usd decimal(18,8), source string"
LEDGER_SCHEMA = ("source string, batch_id string, window_from date, window_to date, started_at timestamp, "
                 "finished_at timestamp, status string, records_received bigint, records_accepted bigint, "
                 "records_rejected bigint, records_duplicate bigint, error_message string")


def _path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def _ledger(spark: SparkSession, warehouse: str, rows: DataFrame) -> None:
    cols = [c.split(" ")[0] for c in LEDGER_SCHEMA.split(", ")]
    full = rows
    for c, t in (c.split(" ") for c in LEDGER_SCHEMA.split(", ")):
        if c not in full.columns:
            full = full.withColumn(c, F.lit(None).cast(t))
    store.append(spark, _path(warehouse, "run_ledger"), full.select(*cols))


def _run_row(spark: SparkSession, source: str, status: str, as_of: str, message: str | None = None) -> DataFrame:
    return spark.createDataFrame([(source, status, message)], "source string, status string, error_message string") \
        .withColumns({"started_at": F.lit(as_of).cast("timestamp"), "finished_at": F.current_timestamp()})


def _facts(spark: SparkSession, warehouse: str) -> DataFrame:
    return store.read_or_empty(spark, _path(warehouse, "facts"), FACT_SCHEMA)


def orders_ingestion(spark: SparkSession, landed: str, warehouse: str, as_of: str) -> DataFrame:
    """Land, type and validate payloads; load first-seen facts and customers;
    attach same-day rates; settle staging; close one run per batch.

    Arrivals are read until they are staged and their batch has a closed run,
    so a rerun does nothing, rows that land late in a closed batch are still
    read, and purged staging rows stay purged. Staging is written after all
    results: a rerun after a failure completes what is missing."""
    session.configure(spark)
    ledger = store.read_or_empty(spark, _path(warehouse, "run_ledger"), LEDGER_SCHEMA)
    closed = ledger.filter((F.col("source") == "orders_ingestion") & F.col("batch_id").isNotNull()).select("batch_id").distinct()
    done = store.read_or_empty(spark, _path(warehouse, "staging"), "ingestion_id bigint").union(
        store.read_or_empty(spark, _path(warehouse, "purged"), "ingestion_id bigint"))
    arrivals = read_table(spark, landed, "order_landing")
    settled = arrivals.join(closed, "batch_id", "left_semi").join(done, "ingestion_id", "left_semi").select("ingestion_id")
    landing = arrivals.join(settled, "ingestion_id", "left_anti")
    codes = code_dimension(read_table(spark, landed, "code_lists"))
    checked = orders.validate_orders(orders.typed_orders(landing), codes)
    checked = checked.checkpoint(eager=True)
    store.insert_if_absent(spark, _path(warehouse, "facts"),
                           orders.load_facts(checked).select(*orders.FACT_COLUMNS), ["order_id"])
    facts = _facts(spark, warehouse)
    # Also the facts that an earlier, failed run stored from these arrivals.
    loaded = facts.join(checked.select(F.col("ingestion_id").alias("source_ingestion_id")), "source_ingestion_id",
                        "left_semi").select(*facts.columns)
    status = orders.settle_staging(checked, facts).checkpoint(eager=True)
    store.insert_if_absent(spark, _path(warehouse, "dead_letters"), orders.dead_letters(checked, landing),
                           ["ingestion_id"])
    customers = _path(warehouse, "customers")
    store.upsert(spark, customers, orders.merged_customers(store.read(spark, customers),
                                                           orders.resolve_customers(loaded, arrivals), facts), ["customer_id"])
    rates = store.read_or_empty(spark, _path(warehouse, "rates"), RATE_SCHEMA)
    same_day = fx.attach_rates_same_day(loaded, rates).filter(F.col("exchange_rate_to_usd").isNotNull()).select(
        "order_id", F.col("order_date").alias("rate_date"), "exchange_rate_to_usd")
    store.insert_if_absent(spark, _path(warehouse, "fact_rates"), same_day, ["order_id"])
    runs = orders.ingestion_runs(checked, status).checkpoint(eager=True)
    staged = orders.stage_raw(landing).drop("processing_status").join(status, "ingestion_id")
    store.insert_if_absent(spark, _path(warehouse, "staging"), staged, ["ingestion_id"])
    ledger = runs.withColumns({"source": F.lit("orders_ingestion"), "started_at": F.lit(as_of).cast("timestamp"),
                               "finished_at": F.current_timestamp()})
    _ledger(spark, warehouse, ledger)
    return runs


def fx_rate_sync(spark: SparkSession, landed: str, warehouse: str, as_of: str) -> DataFrame:
    """Store first-published rates and USD identity rates, then attach the
    latest rate within seven days to facts that have none."""
    session.configure(spark)
    feed = R.parse_rate_feed(read_table(spark, landed, "rate_feed")).drop("response_id")
    store.insert_if_absent(spark, _path(warehouse, "rates"), feed.unionByName(R.identity_usd_rates(spark, feed)),
                           ["currency", "rate_date"])
    rates = store.read_or_empty(spark, _path(warehouse, "rates"), RATE_SCHEMA)
    facts = _facts(spark, warehouse)
    applied = store.read_or_empty(spark, _path(warehouse, "fact_rates"), FACT_RATE_SCHEMA)
    unrated = facts.join(applied.select("order_id"), "order_id", "left_anti")
    attached = fx.attach_rates_asof(unrated, rates.filter(F.col("source") == "feed")).filter(
        F.col("exchange_rate_to_usd").isNotNull()).select("order_id", "rate_date", "exchange_rate_to_usd")
    store.insert_if_absent(spark, _path(warehouse, "fact_rates"), attached, ["order_id"])
    pending = facts.join(store.read_or_empty(spark, _path(warehouse, "fact_rates"), FACT_RATE_SCHEMA)
                         .select("order_id"), "order_id", "left_anti").count()
    status = "partial" if pending else "success"
    _ledger(spark, warehouse, _run_row(spark, "fx_rate_sync", status, as_of))
    return rated_facts(spark, warehouse)


def rated_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stored facts with their applied rate and USD amounts."""
    applied = store.read_or_empty(spark, _path(warehouse, "fact_rates"), FACT_RATE_SCHEMA)
    return fx.with_usd_amounts(_facts(spark, warehouse).join(applied, "order_id", "left"))


def kpi_refresh(spark: SparkSession, warehouse: str, as_of: str) -> DataFrame:
    """Rebuild the KPI table whole; a failure keeps the previous version."""
    series = kpi.kpi_daily(rated_facts(spark, warehouse)).checkpoint(eager=True)
    store.replace(spark, _path(warehouse, "kpi_daily"), series)
    incomplete = series.filter(~F.col("is_complete")).count()
    _ledger(spark, warehouse, _run_row(spark, "kpi_refresh", "partial" if incomplete else "success", as_of))
    return series


def anomaly_detection(spark: SparkSession, warehouse: str, as_of: str, mode: str = "full",
                      version: str = config.DETECTOR_VERSION, settings: Settings = Settings()) -> DataFrame:
    """Score KPI days and upsert the stored (rounded) scores by (date, version).

    ``mode='incremental'`` scores only days without a result for ``version``;
    baselines always use the whole history."""
    series = store.read(spark, _path(warehouse, "kpi_daily"))
    existing = store.read(spark, _path(warehouse, "anomaly_scores"))
    if mode == "incremental" and existing is not None:
        scores = W.detect_incremental(series, existing, version=version, settings=settings.detector)
    else:
        scores = W.detect_anomalies(series, version=version, settings=settings.detector)
    stored = W.stored_scores(scores).checkpoint(eager=True)
    store.upsert(spark, _path(warehouse, "anomaly_scores"), stored, ["calendar_date", "detector_version"])
    unscorable = stored.filter(F.col("baseline_status") == "incomplete_kpi").count()
    empty = stored.count() == 0 and mode == "full"
    _ledger(spark, warehouse, _run_row(spark, "anomaly_detection", "partial" if unscorable or empty else "success",
                                       as_of))
    return stored


def anomaly_decision(spark: SparkSession, warehouse: str, as_of: str, detector_version: str = config.DETECTOR_VERSION,
                     version: str = config.DECISION_VERSION, settings: Settings = Settings()) -> DataFrame | None:
    """Grade stored scores into decisions when upstream is ready; upsert
    decisions by (date, version) and replace their reason rows whole."""
    scores = store.read(spark, _path(warehouse, "anomaly_scores"))
    ledger = store.read_or_empty(spark, _path(warehouse, "run_ledger"), LEDGER_SCHEMA)
    latest = ledger.filter(F.col("source") == "anomaly_detection").agg(
        F.max_by("status", "finished_at").alias("s")).first()["s"]
    if scores is None or latest in ("running", "failed"):
        _ledger(spark, warehouse, _run_row(spark, "anomaly_decision", "failed", as_of, "upstream not ready"))
        return None
    series = store.read(spark, _path(warehouse, "kpi_daily"))
    decided = D.decisions(scores.filter(F.col("detector_version") == detector_version), series, version,
                          settings.thresholds).checkpoint(eager=True)
    store.upsert(spark, _path(warehouse, "anomaly_decisions"), decided.select(*D.DECISION_COLUMNS),
                 ["calendar_date", "decision_version"])
    store.upsert(spark, _path(warehouse, "decision_reasons"), D.decision_reasons(decided),
                 ["calendar_date", "decision_version"])
    unknown = decided.filter(F.col("business_impact_tier") == "unknown").count()
    _ledger(spark, warehouse, _run_row(spark, "anomaly_decision", "partial" if unknown else "success", as_of))
    return decided


def _status(done: int, failed: int) -> str:
    """partial when some items fail, failed when all do."""
    if failed and not done:
        return "failed"
    return "partial" if failed else "success"


def explanation_requests(spark: SparkSession, landed: str, warehouse: str, as_of: str) -> DataFrame:
    """Write one model request per worklisted anomaly whose evidence is
    strictly earlier than its date; refused packages are counted, not sent."""
    from revenue_signals.operators import evidence as E
    from revenue_signals.plans.warehouse import Warehouse
    wh = Warehouse(spark, landed, as_of=as_of)
    reqs = E.explanation_requests(E.analysis_worklist(wh.decisions, wh.hypotheses), wh.packages).checkpoint(eager=True)
    store.insert_if_absent(spark, _path(warehouse, "explanation_requests"), reqs.filter(~F.col("refused")),
                           ["calendar_date", "decision_version", "prompt_version", "model_name", "evidence_digest"])
    refused = reqs.filter("refused").count()
    _ledger(spark, warehouse, _run_row(spark, "root_cause_analysis", _status(reqs.count() - refused, refused), as_of))
    return reqs


def hypothesis_intake(spark: SparkSession, landed: str, warehouse: str, as_of: str) -> DataFrame:
    """Store accepted hypotheses (first write wins per decision, prompt and
    model) and quarantine rejected responses with their reason."""
    from revenue_signals.plans.warehouse import Warehouse
    wh = Warehouse(spark, landed, as_of=as_of)
    key = ["calendar_date", "decision_version", "prompt_version", "model_name"]
    stored = store.insert_if_absent(spark, _path(warehouse, "hypotheses"), wh.hypotheses, key)
    rejected = wh.validated_responses.filter(~F.col("accepted")).select(
        "response_id", "calendar_date", "decision_version", "prompt_version", "model_name", "reason")
    store.insert_if_absent(spark, _path(warehouse, "rejected_responses"), rejected, ["response_id"])
    return stored


def notification_routing(spark: SparkSession, landed: str, warehouse: str, as_of: str) -> None:
    """Queue due webhook notifications and open a pending review, with its
    opening event, for every human-review decision; nothing twice."""
    from revenue_signals.operators import delivery as DL
    from revenue_signals.operators import reviews as RV
    from revenue_signals.plans.warehouse import Warehouse
    wh = Warehouse(spark, landed, as_of=as_of)
    notes = store.insert_if_absent(spark, _path(warehouse, "notifications"),
                                   DL.notification_outbox(wh.decisions, wh.delivery, wh.hypotheses),
                                   DL.NOTIFICATION_KEY)
    reviews = store.insert_if_absent(spark, _path(warehouse, "review_queue"),
                                     RV.review_enqueue(wh.decisions, wh.table("review_items"), wh.hypotheses),
                                     ["calendar_date", "decision_version"])
    store.append(spark, _path(warehouse, "review_events"), reviews.select(
        "calendar_date", "decision_version", F.lit(None).cast("string").alias("from_status"),
        F.lit("pending").alias("to_status"), F.lit("created").alias("event"), F.lit("system").alias("actor"),
        F.lit(as_of).cast("timestamp").alias("occurred_at")))
    queued = notes.count() + reviews.count()
    _ledger(spark, warehouse, _run_row(spark, "notification_routing", "success", as_of,
                                       None if queued else "nothing due"))


def remediation_execution(spark: SparkSession, landed: str, warehouse: str, as_of: str) -> DataFrame:
    """Claim due actions in priority order, record one attempt per claim and
    write an execution request per claim keyed by its idempotency key."""
    from revenue_signals.operators import actions as A
    from revenue_signals.plans.warehouse import Warehouse
    wh = Warehouse(spark, landed, as_of=as_of)
    claims = A.remediation_execution(wh.pending_execution, wh.as_of).checkpoint(eager=True)
    new = store.insert_if_absent(spark, _path(warehouse, "execution_requests"),
                                 A.action_requests(claims, wh.action_folded, wh.review_folded, wh.decided),
                                 ["idempotency_key"])
    store.append(spark, _path(warehouse, "action_attempts"), claims.join(
        new.select("idempotency_key"), "idempotency_key").select(
        "action_id", "attempt_number", "claimed_at", "idempotency_key", F.lit("claimed").alias("outcome")))
    _ledger(spark, warehouse, _run_row(spark, "remediation_execution", "success", as_of))
    return claims


def purge_staging(spark: SparkSession, warehouse: str, as_of: str, days: int = 90) -> DataFrame:
    """Rewrite the stored staging table without settled rows older than the
    retention period (pending and failed rows always stay). Returns the
    per-status report of what was removed."""
    from revenue_signals.operators import operations as OP
    staged = store.read(spark, _path(warehouse, "staging"))
    if staged is None:
        return spark.createDataFrame([], "processing_status string, row_count bigint, eligible bigint, "
                                         "purged bigint, kept bigint")
    staged = staged.checkpoint(eager=True)
    landing = staged.select("ingestion_id", "received_at")
    clock = F.lit(as_of).cast("timestamp")
    report = OP.purge_staging(staged.select("ingestion_id", "processing_status"), landing, clock, None, days)
    kept = OP.purge_plan(staged.drop("received_at"), landing, clock, None, days)
    gone = staged.select("ingestion_id").join(kept.select("ingestion_id"), "ingestion_id", "left_anti")
    store.insert_if_absent(spark, _path(warehouse, "purged"), gone, ["ingestion_id"])
    store.replace(spark, _path(warehouse, "staging"), kept.select(*staged.columns))
    return report


def maintenance_sweep(spark: SparkSession, landed: str, warehouse: str, as_of: str,
                      purge: bool = False) -> DataFrame:
    """Recover stale runs and actions, store each recovery and log it, purge staging when asked, and report the steps.

    Later sweeps start from the stored recoveries, so they recover nothing
    again. The log follows from what is stored: a sweep that failed before
    logging is completed by the next.
    """
    if purge:
        purge_staging(spark, warehouse, as_of)
    from revenue_signals.operators import actions as A
    from revenue_signals.operators import operations as OP
    from revenue_signals.plans import queries as Q
    from revenue_signals.plans.warehouse import Warehouse
    runs, actions = _path(warehouse, "run_recoveries"), _path(warehouse, "action_recoveries")
    wh = Warehouse(spark, landed, as_of=as_of, run_recoveries=store.read(spark, runs), action_recoveries=store.read(spark, actions))
    report = wh.materialize(Q.sweep_report(wh))
    store.insert_if_absent(spark, runs, wh.recovered_runs, ["run_id"])
    store.insert_if_absent(spark, actions, wh.recovered_actions, ["action_id", "last_claimed_at"])
    reconciled = A.reconcile_actions(wh.table("remediation_actions"), wh.table("action_commands"))
    no_replays = spark.createDataFrame([], "original_ingestion_id bigint, original_batch_id string, "
                                           "attempt_number int, outcome string, error_message string")
    log = OP.operational_log(store.read(spark, runs), store.read(spark, actions), reconciled, no_replays)
    store.insert_if_absent(spark, _path(warehouse, "operational_log"), log, ["event", "entity_id", "detail"])
    return report


def order_recovery(spark: SparkSession, landed: str, warehouse: str, as_of: str) -> DataFrame:
    """Store the facts of all loads (landed orders, file envelopes, replayed dead letters) with their origin.

    Bad envelopes are quarantined with their error. Every replayed payload is
    copied into a replay batch that names the arrival it comes from. Only
    orders without a fact are added, so a second run adds none. One
    run-ledger row per load counts the facts it brought.
    """
    from revenue_signals.plans.warehouse import Warehouse
    from revenue_signals.sources.envelopes import parse_feed_envelopes
    wh = Warehouse(spark, landed, as_of=as_of).keep("validated")
    bad = parse_feed_envelopes(wh.table("feed_envelopes")).filter(F.col("error").isNotNull()).select("envelope_id", "fetched_at", "error")
    store.insert_if_absent(spark, _path(warehouse, "quarantined_envelopes"), bad, ["envelope_id"])
    copies = orders.dead_letters(wh.validated, wh.table("order_landing")).select(
        F.concat(F.lit("replay-"), F.lit(as_of)).alias("batch_id"), F.col("ingestion_id").alias("original_ingestion_id"),
        F.col("batch_id").alias("original_batch_id"), "source_payload")
    store.insert_if_absent(spark, _path(warehouse, "replayed_arrivals"), copies, ["original_ingestion_id"])
    new = store.insert_if_absent(spark, _path(warehouse, "all_facts"), wh.recovered, ["order_id"])
    loads = spark.createDataFrame([("landing", "orders_ingestion"), ("envelope", "envelope_ingestion"), ("replay", "ingestion_replay")], "origin string, source string")
    counts = loads.join(new.groupBy("origin").agg(F.count(F.lit(1)).alias("records_accepted")), "origin", "left")
    _ledger(spark, warehouse, counts.fillna(0).drop("origin").withColumns({
        "status": F.lit("success"), "started_at": F.lit(as_of).cast("timestamp"), "finished_at": F.current_timestamp()}))
    return new


def restatement(spark: SparkSession, warehouse: str, as_of: str, settings: Settings = Settings()) -> DataFrame:
    """Rebuild KPIs, scores and decisions from the facts of all loads, stored under a decision version of their own."""
    series = kpi.kpi_daily(store.read(spark, _path(warehouse, "all_facts"))).checkpoint(eager=True)
    store.replace(spark, _path(warehouse, "kpi_daily_restated"), series)
    scores = W.stored_scores(W.detect_anomalies(series, settings=settings.detector))
    decided = D.decisions(scores, series, config.RESTATED_VERSION, settings.thresholds).checkpoint(eager=True)
    store.upsert(spark, _path(warehouse, "anomaly_decisions"), decided.select(*D.DECISION_COLUMNS), ["calendar_date", "decision_version"])
    _ledger(spark, warehouse, _run_row(spark, "anomaly_decision", "success", as_of))
    return decided


def scaled_decision(spark: SparkSession, warehouse: str, as_of: str, settings: Settings = Settings()) -> DataFrame:
    """Grade stored scores under limits that follow the business's size; store decisions and day sizes as a version of their own."""
    series, scores = store.read(spark, _path(warehouse, "kpi_daily")), store.read(spark, _path(warehouse, "anomaly_scores"))
    decided = D.scaled_decisions(scores.filter(F.col("detector_version") == config.DETECTOR_VERSION), series,
                                 thresholds=settings.thresholds).checkpoint(eager=True)
    key = ["calendar_date", "decision_version"]
    store.upsert(spark, _path(warehouse, "anomaly_decisions"), decided.select(*D.DECISION_COLUMNS), key)
    store.upsert(spark, _path(warehouse, "decision_day_sizes"), decided.select(*key, "trailing_median_usd"), key)
    _ledger(spark, warehouse, _run_row(spark, "anomaly_decision", "success", as_of))
    return decided


def verdict_replay(spark: SparkSession, landed: str, warehouse: str, as_of: str) -> DataFrame:
    """Store each verdict with the time from which it stood, and one follow-up notice per verdict that got worse; nothing twice."""
    from revenue_signals.plans import queries as Q
    key = ["calendar_date", "decided_at"]
    new = store.insert_if_absent(spark, _path(warehouse, "verdict_history"), Q.verdict_history(spark, landed), key)
    worse = store.read(spark, _path(warehouse, "verdict_history")).filter("escalated").select(*key, "previous_severity", "severity")
    store.insert_if_absent(spark, _path(warehouse, "follow_up_notices"), worse, key)
    _ledger(spark, warehouse, _run_row(spark, "anomaly_decision", "success", as_of))
    return new


def daily_run(spark: SparkSession, landed: str, warehouse: str, as_of: str) -> DataFrame | None:
    """Ingestion, rate sync, KPI refresh, detection and decisions in order."""
    orders_ingestion(spark, landed, warehouse, as_of)
    fx_rate_sync(spark, landed, warehouse, as_of)
    kpi_refresh(spark, warehouse, as_of)
    anomaly_detection(spark, warehouse, as_of)
    return anomaly_decision(spark, warehouse, as_of)


JOBS = ("orders_ingestion", "fx_rate_sync", "kpi_refresh", "anomaly_detection", "anomaly_decision", "daily",
        "explanation_requests", "hypothesis_intake", "notification_routing", "remediation_execution",
        "maintenance_sweep", "order_recovery", "restatement", "scaled_decision", "verdict_replay")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a revenue-monitoring job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--landed", help="folder of landed input tables")
    parser.add_argument("--warehouse", required=True, help="folder of warehouse tables")
    parser.add_argument("--as-of", default="2027-03-01T00:00:00Z", help="the job's clock (UTC)")
    parser.add_argument("--mode", default="full", choices=("full", "incremental"))
    parser.add_argument("--purge", action="store_true", help="maintenance: remove settled staging rows past retention")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"revenue-signals-{args.job}").getOrCreate()
    session.configure(spark)
    session.checkpoint_dir(spark)
    if args.job == "orders_ingestion":
        orders_ingestion(spark, args.landed, args.warehouse, args.as_of)
    elif args.job == "fx_rate_sync":
        fx_rate_sync(spark, args.landed, args.warehouse, args.as_of)
    elif args.job == "kpi_refresh":
        kpi_refresh(spark, args.warehouse, args.as_of)
    elif args.job == "anomaly_detection":
        anomaly_detection(spark, args.warehouse, args.as_of, args.mode)
    elif args.job == "anomaly_decision":
        anomaly_decision(spark, args.warehouse, args.as_of)
    elif args.job == "restatement":
        restatement(spark, args.warehouse, args.as_of)
    elif args.job == "scaled_decision":
        scaled_decision(spark, args.warehouse, args.as_of)
    elif args.job == "daily":
        daily_run(spark, args.landed, args.warehouse, args.as_of)
    elif args.job == "maintenance_sweep":
        maintenance_sweep(spark, args.landed, args.warehouse, args.as_of, purge=args.purge)
    else:
        downstream = {"explanation_requests": explanation_requests, "hypothesis_intake": hypothesis_intake,
                      "notification_routing": notification_routing, "remediation_execution": remediation_execution,
                      "maintenance_sweep": maintenance_sweep, "order_recovery": order_recovery, "verdict_replay": verdict_replay}
        downstream[args.job](spark, args.landed, args.warehouse, args.as_of)


if __name__ == "__main__":
    main()
