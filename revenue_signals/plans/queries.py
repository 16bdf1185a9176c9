"""Named report and job queries over a warehouse folder.

Each function takes a SparkSession and the folder holding the landed
tables, and returns a lazy DataFrame with the report's documented columns.
Parameters that a scheduler would pass (clock, versions, limits) default
to the values the monitoring deployment runs with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from revenue_signals.operators import actions as A
from revenue_signals.operators import decide as D
from revenue_signals.operators import delivery as DL
from revenue_signals.operators import detect as W
from revenue_signals.operators import evidence as E
from revenue_signals.operators import lifecycle as L
from revenue_signals.operators import operations as OP
from revenue_signals.operators import reports
from revenue_signals.operators import reviews as RV
from revenue_signals import config
from revenue_signals.operators import drivers, fx, kpi, mornings, orders, recovery, revisions, scenarios, shifts, sweeps
from revenue_signals.sources import envelopes
from revenue_signals.plans.warehouse import Warehouse
from revenue_signals.sources import rates as R
from revenue_signals.sources.calendar import calendar_dim as build_calendar
from revenue_signals.sources.codes import code_dimension


# -- ingestion ------------------------------------------------------------------

def stage_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows with the order id extracted; nothing rejected or merged."""
    return orders.stage_raw(Warehouse(spark, folder).table("order_landing"))


def typed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten typed order fields of every arrival."""
    return Warehouse(spark, folder).typed.select(*orders.TYPED_COLUMNS)


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and the joined failure messages of every arrival."""
    return Warehouse(spark, folder).validated.select("ingestion_id", "is_valid", "error_message")


def load_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One fact per order id from its earliest valid arrival."""
    return Warehouse(spark, folder).facts.select(*orders.FACT_COLUMNS)


def settle_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Final staging status of every arrival."""
    return Warehouse(spark, folder).staging_status


def orders_ingestion_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run-ledger summary of every ingestion batch."""
    wh = Warehouse(spark, folder).keep("validated")
    return orders.ingestion_runs(wh.validated, wh.staging_status)


def resolve_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension built from facts."""
    wh = Warehouse(spark, folder)
    return orders.resolve_customers(wh.facts, wh.table("order_landing"))


def order_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival behind every fact."""
    wh = Warehouse(spark, folder).keep("validated")
    return orders.order_lineage(wh.facts, wh.validated, wh.table("order_landing"))


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected arrivals per batch and failure message."""
    return orders.dead_letter_summary(Warehouse(spark, folder).validated)


def quarantined_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected arrival with its untouched payload and all its failures."""
    wh = Warehouse(spark, folder)
    rejected = orders.dead_letters(wh.validated, wh.table("order_landing"))
    return rejected.select("ingestion_id", "batch_id", "received_at", F.coalesce("order_id", F.lit("")).alias("order_id"),
                           "source_payload", F.col("errors").alias("reasons"))


def calendar_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The business calendar with arrivals dated on each day."""
    wh = Warehouse(spark, folder)
    return build_calendar(spark, wh.typed)


def code_list_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Code lists as a type-1 dimension."""
    return code_dimension(Warehouse(spark, folder).table("code_lists"))


# -- rates -------------------------------------------------------------------------

def parse_rate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """First valid publication per (currency, date)."""
    return Warehouse(spark, folder).feed_rates.select(*R.RATE_COLUMNS)


def identity_usd_rates(spark: SparkSession, folder: str) -> DataFrame:
    """USD identity rates for each calendar day lacking one."""
    return Warehouse(spark, folder).identity_rates


def attach_rates_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with a same-day rate only."""
    return Warehouse(spark, folder).same_day_rated.select(
        "order_id", "exchange_rate_to_usd", "gross_amount_usd", "refund_amount_usd", "net_amount_usd")


def attach_rates_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with the latest rate at most seven days old."""
    return Warehouse(spark, folder).rated.select(
        "order_id", "rate_date", "exchange_rate_to_usd", "gross_amount_usd", "refund_amount_usd", "net_amount_usd")


def fx_rate_sync_run(spark: SparkSession, folder: str) -> DataFrame:
    """Facts after the rate sync: same-day rates kept, gaps filled as of."""
    wh = Warehouse(spark, folder).keep("facts")
    filled = fx.fill_missing_rates(wh.same_day_rated, wh.feed_rates)
    return filled.select("order_id", "order_date", "currency", "rate_date", "exchange_rate_to_usd",
                         "gross_amount_usd", "refund_amount_usd", "net_amount_usd")


def fx_backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Currencies and date span the next rate sync must request."""
    wh = Warehouse(spark, folder)
    return fx.fx_backfill_plan(wh.same_day_rated, wh.as_of_date)


def fx_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Stored-rate coverage and unconverted facts per currency."""
    wh = Warehouse(spark, folder)
    return fx.fx_coverage(wh.stored_rates, wh.rated)


# -- KPIs ---------------------------------------------------------------------------

def kpi_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily KPI series."""
    return Warehouse(spark, folder).kpi


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales view with order value over all orders."""
    return kpi.daily_sales(Warehouse(spark, folder).rated)


def regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per region, labelled from the code lists."""
    wh = Warehouse(spark, folder)
    regions = wh.codes.filter(F.col("kind") == "region").select(
        F.col("code_id").alias("region_id"), F.col("code").alias("region_code"), F.col("label").alias("region_name"))
    sales = kpi.daily_sales(wh.rated, ["region_id"])
    return sales.join(F.broadcast(regions), "region_id", "left").select(
        "calendar_date", "region_code", "region_name", "orders_count", "distinct_customers", "units",
        "gross_revenue_usd", "refund_amount_usd", "net_revenue_usd", "average_order_value_usd", "refund_rate",
        "orders_pending_fx")


def new_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose first order falls on each date."""
    return kpi.new_customers(Warehouse(spark, folder).facts)


def rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7- and 28-day net revenue means with sample sizes."""
    k = Warehouse(spark, folder).kpi.select("calendar_date", "net_revenue_usd")
    return kpi.rolling_means(k).select("calendar_date", "rolling_7d_avg_net_revenue_usd", "sample_7d",
                                       "rolling_28d_avg_net_revenue_usd", "sample_28d")


# -- detection and decisions ---------------------------------------------------------

def calendar_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's chosen baseline as lists, oldest first."""
    wh = Warehouse(spark, folder)
    return W.baseline_lists(W.calendar_baseline(wh.kpi, settings=wh.settings.detector))


def robust_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Robust statistics per scoreable day and signal."""
    wh = Warehouse(spark, folder)
    b = W.calendar_baseline(wh.kpi, settings=wh.settings.detector)
    return W.robust_signals(b, wh.settings.detector).select(
        "calendar_date", "signal", "observed", "median", "mad", "mean_abs_dev", "scale", "z", "deviation")


def anomaly_detection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned scores for every KPI day."""
    return Warehouse(spark, folder).scores.select(*W.DETECTION_COLUMNS)


def detect_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of days not yet scored, given scores up to 2026-06-30."""
    wh = Warehouse(spark, folder)
    existing = wh.scores.filter(F.col("calendar_date") <= F.lit("2026-06-30").cast("date"))
    return W.detect_incremental(wh.kpi, existing, settings=wh.settings.detector).select(
        "calendar_date", "detector_version", "baseline_status", "anomaly_score", "is_anomaly", "signal_count",
        "dominant_signal")


def business_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Money impact, tier and damage flags per day."""
    return Warehouse(spark, folder).decided.select(
        "calendar_date", "expected_net_revenue_usd", "actual_net_revenue_usd", "revenue_delta_usd",
        "revenue_delta_pct", "business_impact_tier", "refund_spike", "aov_collapse", "orders_collapse",
        "damage_count", "multi_signal")


def decide_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Severity, routing, decision and primary reason per day."""
    return Warehouse(spark, folder).decided.select(
        "calendar_date", "severity", "routing", "decision", "notification_allowed", "human_review_required",
        "primary_reason_code")


def decision_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every applicable reason code per decision."""
    return D.decision_reasons(Warehouse(spark, folder).decided)


def anomaly_decision_run(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned decisions for every scored, unscored or flagged day."""
    return Warehouse(spark, folder).decisions


def decision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per decision."""
    return D.decision_audit(Warehouse(spark, folder).decided)


def severity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and summed |delta| per severity."""
    wh = Warehouse(spark, folder)
    return D.severity_summary(spark, wh.decided, wh.as_of_date)


def reason_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each reason code fires."""
    return D.reason_frequency(spark, Warehouse(spark, folder).decided)


def stage_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per pipeline stage."""
    wh = Warehouse(spark, folder)
    return D.stage_summaries(spark, wh.kpi, wh.scores, wh.decided)


def threshold_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and refused threshold proposals."""
    return D.threshold_changes(spark, Warehouse(spark, folder).decisions)


def anomaly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every flagged day with its verdict, if any."""
    wh = Warehouse(spark, folder)
    flagged = wh.scores.filter("is_anomaly").select("calendar_date", "anomaly_score", "dominant_signal",
                                                   "signal_count")
    verdicts = wh.decisions.select("calendar_date", "severity", "routing", "primary_reason_code")
    return flagged.join(verdicts, "calendar_date", "left")


def sustained_shift_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Slow declines and lasting level shifts of revenue, company-wide and per region."""
    wh = Warehouse(spark, folder).keep("rated")
    needed = ["calendar_date", "baseline_status", "net_revenue_usd", "revenue_baseline_median", "is_anomaly"]
    company = wh.scores.join(wh.kpi.select("calendar_date", "net_revenue_usd"), "calendar_date").select(F.lit("company").alias("series"), *needed)
    keys = ["region_id"]
    by_region = wh.materialize(kpi.kpi_daily(wh.rated, keys))  # one row per region and day, read several times
    regions = W.detect_anomalies(by_region, keys, settings=wh.settings.detector, keep=["net_revenue_usd"]).select(
        F.col("region_id").cast("string").alias("series"), *needed)
    return shifts.sustained_shifts(company.unionByName(regions))


def scaled_decision_run(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions under money limits that follow the business's size, against those under fixed limits."""
    wh = Warehouse(spark, folder)
    return D.against_fixed_limits(D.scaled_decisions(wh.stored_scores, wh.kpi, thresholds=wh.settings.thresholds), wh.decided)


def segment_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs and detector per region series."""
    wh = Warehouse(spark, folder)
    keys = ["region_id"]
    series = kpi.kpi_daily(wh.rated, keys)
    scored = W.detect_anomalies(series, keys, settings=wh.settings.detector, keep=["net_revenue_usd"])
    return scored.select("region_id", "calendar_date", "baseline_status", "net_revenue_usd",
                         "revenue_baseline_median", "anomaly_score", "is_anomaly", "signal_count", "dominant_signal")


def channel_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs and detector per sales-channel series, for channel-level incidents."""
    wh = Warehouse(spark, folder)
    keys = ["channel_id"]
    series = kpi.kpi_daily(wh.rated, keys)
    scored = W.detect_anomalies(series, keys, settings=wh.settings.detector, keep=["net_revenue_usd"])
    return scored.select("channel_id", "calendar_date", "baseline_status", "net_revenue_usd",
                         "revenue_baseline_median", "anomaly_score", "is_anomaly", "signal_count", "dominant_signal")


def severity_trend_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly flagged region-days and their peak score."""
    seg = segment_anomaly_detection(spark, folder)
    return seg.groupBy("region_id", F.trunc("calendar_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("is_anomaly").alias("flagged"),
        F.max("anomaly_score").alias("max_score"),
    )


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per (date, region); exact when small."""
    return kpi.approx_daily_customers(Warehouse(spark, folder).facts)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily quantiles of converted order value."""
    return kpi.approx_order_value_quantiles(Warehouse(spark, folder).rated)


def exec_kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Executive daily series with the newest baseline and verdict."""
    wh = Warehouse(spark, folder)
    return reports.exec_kpi_daily(wh.kpi, wh.scores, wh.decisions, wh.hypotheses)

# -- explanations -----------------------------------------------------------------------------

def evidence_history(spark: SparkSession, folder: str) -> DataFrame:
    """Prior comparable days an explainer may see, newest first."""
    return Warehouse(spark, folder).history


def evidence_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Grounded evidence per actionable decision."""
    return Warehouse(spark, folder).packages.select(*E.PACKAGE_COLUMNS)


def evidence_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Content digest per evidence package."""
    return E.evidence_digest(Warehouse(spark, folder).packages).select(
        "calendar_date", "decision_version", "evidence_digest")


def analysis_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Actionable decisions still lacking a hypothesis, oldest first."""
    wh = Warehouse(spark, folder)
    return E.analysis_worklist(wh.decisions, wh.hypotheses)


def explanation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Model requests with instructions and delimited, escaped evidence."""
    wh = Warehouse(spark, folder)
    return E.explanation_requests(E.analysis_worklist(wh.decisions, wh.hypotheses), wh.packages)


def explanation_request_run(spark: SparkSession, folder: str) -> DataFrame:
    """The request table of one explanation run (refused packages left out)."""
    reqs = explanation_requests(spark, folder)
    return reqs.filter(~F.col("refused")).select(
        "calendar_date", "decision_version", "prompt_version", "model_name", "evidence_digest", "metrics")


def validate_hypotheses(spark: SparkSession, folder: str) -> DataFrame:
    """Strict validation of every raw model response."""
    return Warehouse(spark, folder).validated_responses.select(
        "response_id", "accepted", "reason", "supporting_metrics", "missing_evidence", "recommended_checks")


def hypothesis_intake_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hypotheses, first accepted response per key."""
    return Warehouse(spark, folder).hypotheses.select(*E.INTAKE_COLUMNS)


def hypothesis_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hypotheses and whether their copied verdict is current."""
    wh = Warehouse(spark, folder)
    return E.hypothesis_audit(wh.hypotheses, wh.decisions)


def evidence_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Most-cited metrics and evidence gaps."""
    return E.evidence_frequency(Warehouse(spark, folder).hypotheses)


def hypothesis_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Latest hypothesis per date as readable lines."""
    return E.hypothesis_sheet(Warehouse(spark, folder).hypotheses)


# -- notifications ------------------------------------------------------------------------------

def delivery_state(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery status per notification."""
    return Warehouse(spark, folder).delivery.drop("errors")


def stale_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Unsent notifications idle for over three hours."""
    return Warehouse(spark, folder).stale_notifications


def notification_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Notifications due for delivery."""
    wh = Warehouse(spark, folder)
    return DL.notification_outbox(wh.decisions, wh.delivery, wh.hypotheses)


def notification_content(spark: SparkSession, folder: str) -> DataFrame:
    """Subject and body of every due notification."""
    wh = Warehouse(spark, folder)
    return DL.notification_content(DL.notification_outbox(wh.decisions, wh.delivery, wh.hypotheses), wh.decided,
                                   wh.hypotheses)


def notification_status(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery report by status and severity."""
    wh = Warehouse(spark, folder)
    return DL.notification_status(wh.delivery, wh.decisions)


def notification_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery state and decision drift per notification."""
    wh = Warehouse(spark, folder)
    return DL.notification_audit(wh.delivery, wh.decisions)


def review_enqueue(spark: SparkSession, folder: str) -> DataFrame:
    """New pending reviews for human-review decisions."""
    wh = Warehouse(spark, folder)
    return RV.review_enqueue(wh.decisions, wh.table("review_items"), wh.hypotheses)


def notification_routing_run(spark: SparkSession, folder: str) -> DataFrame:
    """Everything one routing run queues: notifications and reviews."""
    wh = Warehouse(spark, folder)
    notes = DL.notification_outbox(wh.decisions, wh.delivery, wh.hypotheses).select(
        F.lit("notification").alias("kind"), "calendar_date", "decision_version", "recipient", "severity",
        "hypothesis_available")
    revs = RV.review_enqueue(wh.decisions, wh.table("review_items"), wh.hypotheses).select(
        F.lit("review").alias("kind"), "calendar_date", "decision_version", F.lit(None).cast("string").alias("recipient"),
        "severity", "hypothesis_available")
    return notes.unionByName(revs)


# -- reviews and actions -------------------------------------------------------------------------

def review_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Review states after applying their commands."""
    return Warehouse(spark, folder).review_folded.select(*L.REVIEW_STATE_COLUMNS)


def review_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Open reviews with age and ageing band."""
    return Warehouse(spark, folder).review_ageing.select(
        "review_id", "status", "age_hours", "hours_in_state", "band", "escalatable", "last_command")


def review_status(spark: SparkSession, folder: str) -> DataFrame:
    """Review workload by status and severity."""
    wh = Warehouse(spark, folder)
    return RV.review_status(wh.review_folded, wh.review_ageing)


def review_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Transitions, time to resolution and drift per review."""
    return Warehouse(spark, folder).review_audit.select(
        "review_id", "status", "transitions", "seconds_to_resolution", "drifted")


def priority_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The review work list."""
    return RV.priority_queue(Warehouse(spark, folder).review_folded)


def action_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Action states after applying their commands."""
    return Warehouse(spark, folder).action_folded.select(*L.ACTION_STATE_COLUMNS)


def action_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible severities and violations per action type."""
    return A.action_policy(spark, Warehouse(spark, folder).table("remediation_actions"))


def propose_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed or refused follow-up actions for every review."""
    wh = Warehouse(spark, folder)
    return A.propose_actions(spark, wh.review_folded, wh.review_log, wh.decisions,
                             wh.table("remediation_actions")).select(
        "review_id", "action_type", "severity", "outcome", "reason")


def pending_execution(spark: SparkSession, folder: str) -> DataFrame:
    """The execution work list."""
    return Warehouse(spark, folder).pending_execution


def remediation_execution_run(spark: SparkSession, folder: str) -> DataFrame:
    """Claims of one execution run."""
    wh = Warehouse(spark, folder)
    return A.remediation_execution(wh.pending_execution, wh.as_of)


def action_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound request per claimed action."""
    wh = Warehouse(spark, folder)
    claims = A.remediation_execution(wh.pending_execution, wh.as_of)
    return A.action_requests(claims, wh.action_folded, wh.review_folded, wh.decided)


def recover_stale_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Actions stuck executing, moved to an unknown outcome."""
    return Warehouse(spark, folder).recovered_actions


def reconcile_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown outcomes settled from human findings."""
    wh = Warehouse(spark, folder)
    return A.reconcile_actions(wh.table("remediation_actions"), wh.table("action_commands"))


def remediation_status(spark: SparkSession, folder: str) -> DataFrame:
    """Action report by status, type and severity."""
    return A.remediation_status(Warehouse(spark, folder).action_folded)


def remediation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain per action."""
    return Warehouse(spark, folder).remediation_audit.select(
        "action_id", "review_id", "status", "review_status", "successes", "side_effect", "seconds_to_execution",
        "drifted")


def turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Mean time per review resolution and per action type."""
    wh = Warehouse(spark, folder)
    return A.turnaround(wh.review_audit, wh.remediation_audit)


def snapshot_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and actions checked against their decision snapshot."""
    wh = Warehouse(spark, folder)
    return reports.snapshot_check(wh.table("review_items"), wh.table("remediation_actions"), wh.decisions)


# -- operations --------------------------------------------------------------------------------------

def recover_stale_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs open for over two hours, failed."""
    return Warehouse(spark, folder).recovered_runs


def close_failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Running runs closed by their logged scheduler errors."""
    wh = Warehouse(spark, folder)
    return OP.close_failed_runs(wh.table("run_ledger"), wh.table("run_errors"))


def ingestion_window(spark: SparkSession, folder: str) -> DataFrame:
    """The next order poll's window."""
    wh = Warehouse(spark, folder)
    return OP.ingestion_window(spark, wh.table("run_ledger"), wh.as_of)


def run_history_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Latest runs, counts and median duration per source."""
    wh = Warehouse(spark, folder)
    return OP.run_history_by_source(wh.table("run_ledger"), wh.as_of)


def upstream_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Readiness of the decision and explanation stages."""
    wh = Warehouse(spark, folder)
    return OP.upstream_readiness(spark, wh.table("run_ledger"), wh.scores, wh.decisions)


def replay_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Failed rows per batch that can still be replayed."""
    return Warehouse(spark, folder).replay_candidates


def retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows per retention disposition."""
    wh = Warehouse(spark, folder)
    return OP.retention_report(wh.staging_status, wh.table("order_landing"), wh.as_of,
                               wh.settings.operations.retention_days)


def purge_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run purge report per staging status."""
    wh = Warehouse(spark, folder)
    return OP.purge_staging(wh.staging_status, wh.table("order_landing"), wh.as_of, None,
                            wh.settings.operations.retention_days)


def retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """All retryable failures in one shape."""
    wh = Warehouse(spark, folder)
    return OP.retry_queue(wh.table("run_ledger"), wh.delivery, wh.action_folded, wh.replay_candidates,
                          wh.settings.operations.retry_backoff_minutes)


def attention_items(spark: SparkSession, folder: str) -> DataFrame:
    """Everything needing a person."""
    wh = Warehouse(spark, folder)
    return OP.attention_items(retry_queue(spark, folder), wh.review_ageing)


def operational_health(spark: SparkSession, folder: str) -> DataFrame:
    """Health of every pipeline and operating condition."""
    return Warehouse(spark, folder).health


def health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-line health verdict."""
    return OP.health_summary(Warehouse(spark, folder).health)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows breaking domain rules."""
    wh = Warehouse(spark, folder)
    return OP.constraint_audit(spark, wh.table("review_items"), wh.table("remediation_actions"),
                               wh.table("run_ledger"))


# -- reports -------------------------------------------------------------------------------------------

def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Five headline tiles for the latest complete day."""
    wh = Warehouse(spark, folder)
    return reports.headline_kpis(wh.kpi, wh.scores)


def recent_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The last sixty days of the executive series."""
    return reports.recent_trend(exec_kpi_daily(spark, folder))


def actionable_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Furthest stage of every actionable anomaly."""
    wh = Warehouse(spark, folder)
    return reports.actionable_anomalies(wh.decisions, wh.hypotheses, wh.delivery, wh.table("review_items"),
                                        wh.review_folded, wh.table("remediation_actions"), wh.action_folded)


def audit_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One uniform audit stream."""
    return Warehouse(spark, folder).audit_stream


def audit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per audit stream and actor."""
    return reports.audit_activity(Warehouse(spark, folder).audit_stream)


def recent_records(spark: SparkSession, folder: str) -> DataFrame:
    """The newest fifty audit events."""
    return reports.recent_records(Warehouse(spark, folder).audit_stream)


def verdict_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose decision changed or vanished."""
    wh = Warehouse(spark, folder)
    return reports.verdict_drift(E.hypothesis_audit(wh.hypotheses, wh.decisions),
                                 DL.notification_audit(wh.delivery, wh.decisions), wh.review_audit,
                                 wh.remediation_audit)


def result_diff(spark: SparkSession, folder: str) -> DataFrame:
    """KPI rows changed by orders received after year end."""
    wh = Warehouse(spark, folder).keep("validated")
    cutoff = F.lit("2027-01-01T00:00:00Z").cast("timestamp")
    early = orders.load_facts(wh.validated.filter(F.col("received_at") < cutoff))
    before = wh.materialize(kpi.kpi_daily(fx.attach_rates_asof(early, wh.feed_rates)))
    diff = reports.result_diff(before, wh.kpi, kpi.KPI_COLUMNS)
    return diff.select("side", "calendar_date", "orders_count", "net_revenue_usd", "is_complete")


# -- feeds, replay, maintenance ----------------------------------------------------------------------

def parse_feed_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Checked envelopes exploded into one payload per order."""
    return envelopes.parse_feed_envelopes(Warehouse(spark, folder).table("feed_envelopes")).select(
        "envelope_id", "element_index", "payload", "error")


def feed_envelope_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per envelope: received, accepted, rejected and duplicate orders."""
    wh = Warehouse(spark, folder)
    parsed = envelopes.parse_feed_envelopes(wh.table("feed_envelopes"))
    return orders.feed_envelope_ingest(parsed, wh.codes, wh.facts)


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of re-submitting every failed arrival once."""
    wh = Warehouse(spark, folder).keep("validated")
    return orders.replay_dead_letters(wh.table("order_landing"), wh.staging_status, wh.codes, wh.facts, wh.as_of)


def replay_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay attempts per outcome."""
    return orders.replay_outcomes(replay_dead_letters(spark, folder))


def operational_log(spark: SparkSession, folder: str) -> DataFrame:
    """Recoveries, reconciliations and replays as operational events."""
    wh = Warehouse(spark, folder)
    reconciled = A.reconcile_actions(wh.table("remediation_actions"), wh.table("action_commands"))
    return OP.operational_log(wh.recovered_runs, wh.recovered_actions, reconciled, replay_dead_letters(spark, folder))


def maintenance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """One maintenance pass with purge and replay disabled."""
    return sweep_report(Warehouse(spark, folder))


def sweep_report(wh: Warehouse) -> DataFrame:
    """What each step of a maintenance pass over this state changes or reports."""
    return OP.maintenance_sweep(wh.spark, {
        "recover_stale_runs": wh.recovered_runs,
        "recover_stale_actions": wh.recovered_actions,
        "review_escalations": wh.review_ageing.filter("escalatable"),
        "purge_staging": None,
        "replay_dead_letters": None,
        "stale_notifications": wh.stale_notifications,
        "health": wh.health.filter(F.col("status") != "healthy"),
    })


# -- analyst views --------------------------------------------------------------------------------------

def anomaly_investigation(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per anomaly date across every layer."""
    wh = Warehouse(spark, folder)
    return reports.anomaly_investigation(wh.kpi, wh.scores, wh.decided, wh.hypotheses, wh.delivery, wh.review_folded,
                                         wh.action_folded, wh.table("run_ledger"), wh.as_of)


def investigation_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The investigation as ordered, labelled lines."""
    return reports.investigation_detail(anomaly_investigation(spark, folder))


def incident_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Ten fixed steps per anomaly date."""
    return reports.incident_timeline(anomaly_investigation(spark, folder))


# -- scenarios ------------------------------------------------------------------------------------------------

def _region_id(wh: Warehouse, code: str):
    return wh.codes.filter((F.col("kind") == "region") & (F.col("code") == code)).select("code_id").scalar()


def inject_price_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Facts after a 30 % price drop on 2026-05-13."""
    wh = Warehouse(spark, folder)
    sel = F.col("order_date") == F.lit("2026-05-13").cast("date")
    return scenarios.inject_price_drop(wh.facts, F.lit(0.3), sel).select(
        "order_id", "order_date", "currency", "quantity", "unit_price", "refund_amount_local", "gross_amount_local")


def inject_refund_spike(spark: SparkSession, folder: str) -> DataFrame:
    """Facts after a refund spike of strength 0.5 in EMEA on 2026-05-13."""
    wh = Warehouse(spark, folder).keep("facts")
    sel = (F.col("order_date") == F.lit("2026-05-13").cast("date")) & (F.col("region_id") == _region_id(wh, "EMEA"))
    return scenarios.inject_refund_spike(wh.facts, F.lit(0.5), sel).select(
        "order_id", "order_date", "gross_amount_local", "refund_amount_local")


def inject_volume_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Facts after a 40 % volume drop in NA on 2026-05-13."""
    wh = Warehouse(spark, folder).keep("facts")
    sel = (F.col("order_date") == F.lit("2026-05-13").cast("date")) & (F.col("region_id") == _region_id(wh, "NA"))
    return scenarios.inject_volume_drop(wh.facts, F.lit(0.4), sel).select(
        "order_id", "order_date", "region_id", "net_amount_local")


def injection_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What the price-drop scenario changed, per currency."""
    wh = Warehouse(spark, folder).keep("facts")
    sel = F.col("order_date") == F.lit("2026-05-13").cast("date")
    after = scenarios.inject_price_drop(wh.facts, F.lit(0.3), sel)
    return scenarios.injection_impact(wh.facts, after, sel)


def detector_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Detector recall over injected scenarios."""
    wh = Warehouse(spark, folder).keep("rated")
    return scenarios.detector_backtest(wh.rated, wh.kpi, settings=wh.settings.detector)


# -- streaming -------------------------------------------------------------------------------------------------


# -- recovered orders, revisions and hindsight ------------------------------------------

CONSOLIDATED_COLUMNS = [
    "order_id", "origin", "source_id", "order_date", "customer_id", "region_id", "product_id", "channel_id", "quantity", "unit_price",
    "currency", "refund_amount_local", "net_amount_local", "exchange_rate_to_usd", "net_amount_usd",
]


def consolidated_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """All facts after landed orders, file envelopes and replayed dead letters, each naming the load that brought it."""
    return Warehouse(spark, folder).recovered.select(*CONSOLIDATED_COLUMNS)


def recovery_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Which days' KPIs and verdicts change once the recovered orders count as well."""
    wh = Warehouse(spark, folder).keep("validated")
    series = wh.materialize(kpi.kpi_daily(wh.recovered))
    scores = W.stored_scores(W.detect_anomalies(series, settings=wh.settings.detector))
    restated = D.decisions(scores, series, config.RESTATED_VERSION, wh.settings.thresholds)
    return recovery.restatement((wh.kpi, wh.decided), (series, restated))


def order_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded orders whose source has since sent other values, and what that is worth."""
    wh = Warehouse(spark, folder)
    return revisions.order_revisions(wh.validated, wh.feed_rates).select(
        "order_id", "latest_ingestion_id", "changed_fields", "loaded_net_usd", "latest_net_usd", "delta_usd")


def rate_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange rates corrected after they were stored, and the revenue converted at the old ones."""
    wh = Warehouse(spark, folder).keep("rated")
    return revisions.rate_revision_impact(wh.table("rate_feed"), wh.feed_rates, wh.rated)


def anomaly_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The regions, products and channels that moved revenue on each flagged day."""
    wh = Warehouse(spark, folder).keep("rated")
    return drivers.anomaly_drivers(wh.rated, W.calendar_baseline(wh.kpi, settings=wh.settings.detector), wh.scores)


def morning_detection_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What each morning's detection run flagged from the orders received by then, against the final verdict."""
    wh = Warehouse(spark, folder).keep("validated")
    rated = fx.attach_rates_asof(orders.load_facts(wh.validated, carry=("received_at",)), wh.feed_rates)
    versions = wh.materialize(mornings.day_versions(rated))
    return mornings.morning_backtest(mornings.morning_scores(versions, wh.settings.detector), wh.scores)


def verdict_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each day's verdict first stood, and how orders that came later changed it."""
    wh = Warehouse(spark, folder)
    rated = fx.attach_rates_asof(orders.load_facts(wh.validated, carry=("received_at",)), wh.feed_rates)
    versions = wh.materialize(mornings.day_versions(rated, *mornings.DECISION_TIME))
    return mornings.verdict_history(versions, settings=wh.settings.detector, thresholds=wh.settings.thresholds)


def scheduled_recovery_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every run and action that daily maintenance recovered, and the results that came too late."""
    wh = Warehouse(spark, folder)
    ops = wh.settings.operations
    return sweeps.run_recoveries(wh.table("run_ledger"), ops.stale_run_minutes).unionByName(
        sweeps.action_recoveries(wh.table("remediation_actions"), wh.table("action_commands"), ops.stale_action_minutes))
