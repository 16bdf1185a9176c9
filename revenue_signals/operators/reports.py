"""Presentation reports: executive series, headline tiles, stage tracking,
audit streams, drift and analyst views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revenue_signals.functions.joins import latest_per_key


def newest_version(df: DataFrame, version_col: str, key: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest version string."""
    key = key or ["calendar_date"]
    return latest_per_key(df, key, [F.col(version_col).desc()])


def exec_kpi_daily(kpi: DataFrame, scores: DataFrame, decisions: DataFrame, hypotheses: DataFrame) -> DataFrame:
    """KPIs with the newest baseline and verdict, percent against baseline and
    whether an explanation exists (never its text)."""
    sc = newest_version(scores, "detector_version").select("calendar_date", "revenue_baseline_median", "is_anomaly")
    dec = newest_version(decisions, "decision_version").select("calendar_date", "decision_version", "severity",
                                                               "routing")
    hyp = hypotheses.select("calendar_date", "decision_version").distinct().withColumn("_hyp", F.lit(True))
    df = kpi.join(sc, "calendar_date", "left").join(dec, "calendar_date", "left").join(
        hyp, ["calendar_date", "decision_version"], "left")
    m = F.col("revenue_baseline_median")
    pct = F.when(m.isNotNull() & (m != 0), F.round(100 * (F.col("net_revenue_usd").cast("double") - m) / m, 2))
    return df.select(
        "calendar_date", "orders_count", "net_revenue_usd", "average_order_value_usd", "refund_rate", "is_complete",
        "revenue_baseline_median", pct.cast("decimal(14,2)").alias("pct_vs_baseline"), "is_anomaly", "severity",
        "routing", F.coalesce("_hyp", F.lit(False)).alias("has_hypothesis"),
    )


def recent_trend(exec_kpi: DataFrame, days: int = 60) -> DataFrame:
    """The last ``days`` days of the executive series."""
    last = exec_kpi.agg(F.max("calendar_date").alias("_last"))
    return exec_kpi.join(F.broadcast(last), F.col("calendar_date") >= F.date_sub("_last", days)).select(
        "calendar_date", "net_revenue_usd", "orders_count", "revenue_baseline_median", "is_anomaly", "severity")


def headline_kpis(kpi: DataFrame, scores: DataFrame) -> DataFrame:
    """Five tiles for the latest complete day against their comparison figures."""
    complete = kpi.filter("is_complete")
    # One row per day: the previous complete day's values ride along via lead().
    w = Window.orderBy(F.col("calendar_date").desc())
    d = complete.select(
        "*", F.row_number().over(w).alias("_r"),
        F.lead("orders_count").over(w).alias("p_orders"),
        F.lead("average_order_value_usd").over(w).alias("p_aov"),
        F.lead("refund_rate").over(w).alias("p_refund"),
    ).filter("_r = 1")
    med = newest_version(scores, "detector_version").select("calendar_date", "revenue_baseline_median")
    df = d.join(med, "calendar_date", "left")

    def tile(metric: str, cur: Column, cmp: Column) -> Column:
        c, k = cur.cast("double"), cmp.cast("double")
        return F.struct(F.lit(metric).alias("metric"), c.alias("current_value"), k.alias("comparison_value"),
                        F.when(k.isNotNull() & (k != 0), 100.0 * (c - k) / k).alias("change_pct"))

    tiles = F.array(
        tile("net_revenue_usd", F.col("net_revenue_usd"), F.col("revenue_baseline_median")),
        tile("orders_count", F.col("orders_count"), F.col("p_orders")),
        tile("average_order_value_usd", F.col("average_order_value_usd"), F.col("p_aov")),
        tile("refund_rate", F.col("refund_rate"), F.col("p_refund")),
        tile("rolling_revenue", F.col("rolling_7d_avg_net_revenue_usd"), F.col("rolling_28d_avg_net_revenue_usd")),
    )
    return df.select("calendar_date", F.explode(tiles).alias("t")).select(
        "t.metric", "calendar_date", "t.current_value", "t.comparison_value", "t.change_pct")


STAGES = ("decided", "explained", "notified", "queued_for_review", "reviewed", "action_proposed", "action_executed")


def actionable_anomalies(decisions: DataFrame, hypotheses: DataFrame, delivery: DataFrame, review_items: DataFrame,
                         review_states: DataFrame, actions: DataFrame, action_states: DataFrame) -> DataFrame:
    """Each actionable anomaly with the furthest stage it reached."""
    key = ["calendar_date", "decision_version"]

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key).distinct().withColumn(name, F.lit(True))

    closed = review_states.filter(F.col("status").isin("resolved", "dismissed", "approved"))
    executed = action_states.filter(F.col("status") == "executed")
    df = decisions.filter(F.col("decision") == "action_required").select(*key, "severity", "routing")
    for name, src in (("explained", hypotheses), ("notified", delivery.filter(F.col("status") == "sent")),
                      ("queued_for_review", review_items), ("reviewed", closed), ("action_proposed", actions),
                      ("action_executed", executed)):
        df = df.join(flag(src, f"_{name}"), key, "left")
    stage = F.lit("decided")
    for name in STAGES[1:]:
        stage = F.when(F.coalesce(F.col(f"_{name}"), F.lit(False)), F.lit(name)).otherwise(stage)
    return df.select(*key, "severity", "routing", stage.alias("furthest_stage"))


def audit_event_stream(delivery_attempts: DataFrame, review_log: DataFrame, action_log: DataFrame,
                       hypotheses: DataFrame, recovered_runs: DataFrame, as_of: Column) -> DataFrame:
    """Delivery attempts, accepted review and action transitions, stored
    hypotheses and run recoveries as uniform events."""
    cols = ["stream", "entity_key", "actor", "occurred_at", "from_status", "to_status", "source_id"]
    w = Window.partitionBy("calendar_date", "decision_version", "channel", "recipient").orderBy(
        "attempted_at", "attempt_id")
    d = delivery_attempts.withColumn("_prev", F.lag("status_after").over(w)).select(
        F.lit("delivery").alias("stream"), F.col("attempt_id").cast("string").alias("entity_key"),
        F.lit("system").alias("actor"), F.col("attempted_at").alias("occurred_at"),
        F.col("_prev").alias("from_status"), F.col("status_after").alias("to_status"),
        F.col("attempt_id").alias("source_id"))
    r = review_log.filter("accepted").select(
        F.lit("review").alias("stream"), F.col("review_id").cast("string").alias("entity_key"), "actor",
        F.col("issued_at").alias("occurred_at"), "from_status", "to_status", F.col("command_id").alias("source_id"))
    a = action_log.filter("accepted").select(
        F.lit("action").alias("stream"), F.col("action_id").cast("string").alias("entity_key"), "actor",
        F.col("issued_at").alias("occurred_at"), "from_status", "to_status", F.col("command_id").alias("source_id"))
    h = hypotheses.select(
        F.lit("hypothesis").alias("stream"),
        F.concat_ws("|", F.col("calendar_date").cast("string"), "decision_version", "prompt_version",
                    "model_name").alias("entity_key"),
        F.col("model_name").alias("actor"), F.col("received_at").alias("occurred_at"),
        F.lit(None).cast("string").alias("from_status"), F.lit("stored").alias("to_status"),
        F.col("response_id").alias("source_id"))
    o = recovered_runs.select(
        F.lit("operations").alias("stream"), F.col("run_id").cast("string").alias("entity_key"),
        F.lit("system").alias("actor"), as_of.alias("occurred_at"), F.lit("running").alias("from_status"),
        F.lit("failed").alias("to_status"), F.col("run_id").alias("source_id"))
    return d.select(*cols).unionByName(r.select(*cols)).unionByName(a.select(*cols)).unionByName(
        h.select(*cols)).unionByName(o.select(*cols))


def audit_activity(stream: DataFrame) -> DataFrame:
    """Events, time span and distinct actors per (stream, actor)."""
    per = stream.groupBy("stream", "actor").agg(
        F.count(F.lit(1)).alias("events"), F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"))
    tot = stream.groupBy("stream").agg(F.count(F.lit(1)).alias("stream_events"),
                                       F.count_distinct("actor").alias("stream_actors"))
    return per.join(tot, "stream")


def recent_records(stream: DataFrame, limit: int = 50) -> DataFrame:
    """The newest audit events, ranked from 1."""
    order = [F.col("occurred_at").desc(), F.col("stream").asc(), F.col("source_id").desc()]
    top = stream.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "stream", "entity_key", "actor", "occurred_at", "to_status")


def verdict_drift(hyp_audit: DataFrame, note_audit: DataFrame, rev_audit: DataFrame, rem_audit: DataFrame) -> DataFrame:
    """Every record whose decision has since changed or vanished."""
    cols = ["kind", "item_key", "calendar_date", "decision_version"]
    h = hyp_audit.filter(~F.col("verdict_current")).select(
        F.lit("hypothesis").alias("kind"),
        F.concat_ws("|", F.col("calendar_date").cast("string"), "decision_version", "prompt_version", "model_name")
        .alias("item_key"), "calendar_date", "decision_version")
    n = note_audit.filter("drifted").select(
        F.lit("notification").alias("kind"),
        F.concat_ws("|", F.col("calendar_date").cast("string"), "decision_version", "channel", "recipient")
        .alias("item_key"), "calendar_date", "decision_version")
    r = rev_audit.filter("drifted").select(F.lit("review").alias("kind"), F.col("review_id").cast("string")
                                           .alias("item_key"), "calendar_date", "decision_version")
    a = rem_audit.filter("drifted").select(F.lit("action").alias("kind"), F.col("action_id").cast("string")
                                           .alias("item_key"), "calendar_date", "decision_version")
    return h.select(*cols).unionByName(n.select(*cols)).unionByName(r.select(*cols)).unionByName(a.select(*cols))


def snapshot_check(review_items: DataFrame, actions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Stored reviews and actions against their decision's snapshot."""
    dec = decisions.select("calendar_date", "decision_version", F.col("severity").alias("_dsev"),
                           F.col("routing").alias("_routing"), F.lit(True).alias("_found"))
    recs = review_items.select(F.lit("review").alias("kind"), F.col("review_id").alias("record_id"), "calendar_date",
                               "decision_version", "severity").unionByName(
        actions.select(F.lit("action").alias("kind"), F.col("action_id").alias("record_id"), "calendar_date",
                       "decision_version", "severity"))
    df = recs.join(dec, ["calendar_date", "decision_version"], "left")
    reason = (F.when(F.col("_found").isNull(), F.lit("no_decision"))
              .when(F.col("_routing") != "human_review", F.lit("not_review_routed"))
              .when(~F.col("_dsev").eqNullSafe(F.col("severity")), F.lit("severity_mismatch")))
    return df.select("kind", "record_id", "calendar_date", "decision_version",
                     F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("refused")).alias("outcome"),
                     reason.alias("reason"))


def result_diff(before: DataFrame, after: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows found on one side and not the other, compared as multisets."""
    cols = columns or before.columns
    b, a = before.select(*cols), after.select(*cols)
    return (b.exceptAll(a).withColumn("side", F.lit("before_only"))
            .unionByName(a.exceptAll(b).withColumn("side", F.lit("after_only"))))


def anomaly_investigation(kpi: DataFrame, scores: DataFrame, decided: DataFrame, hypotheses: DataFrame,
                          delivery: DataFrame, review_states: DataFrame, action_states: DataFrame, runs: DataFrame,
                          as_of: Column) -> DataFrame:
    """One wide row per flagged or actionable date across every layer.

    Evidence comes from facts, baseline and decision; model output is kept
    in ``model_`` columns and marked unverified. Counts of notifications,
    reviews and actions are aggregated once per date before joining, so a
    date never multiplies into several rows.
    """
    key = ["calendar_date", "decision_version"]
    dec = newest_version(decided, "decision_version")
    dates = dec.filter(F.col("is_anomaly") | (F.col("decision") == "action_required"))
    hyp = latest_per_key(hypotheses, key, [F.col("received_at").desc(), F.col("response_id").desc()]).select(
        *key, F.col("summary").alias("model_summary"), F.col("primary_hypothesis").alias("model_primary_hypothesis"),
        F.col("confidence").alias("model_confidence"), F.col("model_name").alias("model_used"),
        F.array_join("recommended_checks", "; ").alias("model_recommended_checks"),
        F.lit(False).alias("model_verified"))
    notes = delivery.groupBy(*key).agg(
        F.count(F.lit(1)).alias("notifications"), F.count_if(F.col("status") == "sent").alias("notifications_sent"),
        F.count_if(F.col("status") == "abandoned").alias("notifications_abandoned"))
    revs = review_states.groupBy(*key).agg(
        F.count(F.lit(1)).alias("reviews"), F.max_by("status", F.struct("created_at", "review_id")).alias("review_status"),
        F.max_by("resolution", F.struct("created_at", "review_id")).alias("review_resolution"))
    acts = action_states.groupBy(*key).agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("status") == "executed").alias("actions_executed"),
        F.sort_array(F.collect_set("action_type")).alias("action_types"))
    def latest_status(source: str) -> Column:
        # Scalar subquery: the producer's latest run status, shared by every row.
        return runs.filter(F.col("source") == source).agg(
            F.max_by("status", F.struct("started_at", "run_id"))).scalar()

    k = kpi.select("calendar_date", "orders_count", "converted_orders", "gross_revenue_usd", "refund_amount_usd",
                   F.col("net_revenue_usd").alias("kpi_net_revenue_usd"), F.col("average_order_value_usd").alias(
                       "kpi_average_order_value_usd"), F.col("refund_rate").alias("kpi_refund_rate"),
                   "fx_completeness_pct", "is_complete", "new_customers", "rolling_7d_avg_net_revenue_usd",
                   "rolling_28d_avg_net_revenue_usd")
    df = (dates.join(k, "calendar_date", "left")
          .join(hyp, key, "left").join(notes, key, "left").join(revs, key, "left").join(acts, key, "left")
          .withColumns({"kpi_run_status": latest_status("kpi_refresh"),
                        "detection_run_status": latest_status("anomaly_detection"),
                        "decision_run_status": latest_status("anomaly_decision")}))
    return df.select(
        "calendar_date", "decision_version", "baseline_status", "is_anomaly", "anomaly_score", "signal_count",
        "dominant_signal", "revenue_baseline_median", "revenue_robust_z", "aov_deviation_pct", "orders_deviation_pct",
        "refund_rate_deviation", "orders_count", "converted_orders", "gross_revenue_usd", "refund_amount_usd",
        "kpi_net_revenue_usd", "kpi_average_order_value_usd", "kpi_refund_rate", "fx_completeness_pct",
        "is_complete", "new_customers", "rolling_7d_avg_net_revenue_usd", "rolling_28d_avg_net_revenue_usd",
        "expected_net_revenue_usd", "revenue_delta_usd", "revenue_delta_pct", "business_impact_tier", "severity",
        "routing", "decision", "primary_reason_code", F.array_join("reason_codes", ", ").alias("reasons"),
        "model_summary", "model_primary_hypothesis", "model_confidence", "model_used", "model_recommended_checks",
        F.coalesce("model_verified", F.lit(False)).alias("model_verified"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("notifications", "notifications_sent", "notifications_abandoned", "reviews", "actions",
           "actions_executed")],
        "review_status", "review_resolution", "action_types", "kpi_run_status", "detection_run_status",
        "decision_run_status", as_of.alias("as_of"),
    )


# (layer, label, column) of the narrative lines, in reading order.
DETAIL_LINES = (
    ("facts", "Orders", "orders_count"),
    ("facts", "Orders converted to USD", "converted_orders"),
    ("facts", "Gross revenue (USD)", "gross_revenue_usd"),
    ("facts", "Refunds (USD)", "refund_amount_usd"),
    ("facts", "Net revenue (USD)", "kpi_net_revenue_usd"),
    ("facts", "Average order value (USD)", "kpi_average_order_value_usd"),
    ("facts", "Refund rate", "kpi_refund_rate"),
    ("facts", "FX completeness (%)", "fx_completeness_pct"),
    ("facts", "New customers", "new_customers"),
    ("facts", "Rolling 7-day net revenue (USD)", "rolling_7d_avg_net_revenue_usd"),
    ("facts", "Rolling 28-day net revenue (USD)", "rolling_28d_avg_net_revenue_usd"),
    ("baseline", "Baseline status", "baseline_status"),
    ("baseline", "Baseline median net revenue (USD)", "revenue_baseline_median"),
    ("detection", "Anomaly score", "anomaly_score"),
    ("detection", "Flagged", "is_anomaly"),
    ("detection", "Significant signals", "signal_count"),
    ("detection", "Dominant signal", "dominant_signal"),
    ("detection", "Revenue robust z", "revenue_robust_z"),
    ("detection", "Order value deviation (%)", "aov_deviation_pct"),
    ("detection", "Order volume deviation (%)", "orders_deviation_pct"),
    ("detection", "Refund rate deviation", "refund_rate_deviation"),
    ("decision", "Expected net revenue (USD)", "expected_net_revenue_usd"),
    ("decision", "Revenue delta (USD)", "revenue_delta_usd"),
    ("decision", "Revenue delta (%)", "revenue_delta_pct"),
    ("decision", "Business impact tier", "business_impact_tier"),
    ("decision", "Severity", "severity"),
    ("decision", "Routing", "routing"),
    ("decision", "Primary reason", "primary_reason_code"),
    ("decision", "All reasons", "reasons"),
    ("hypothesis", "Model summary (unverified)", "model_summary"),
    ("hypothesis", "Model primary hypothesis (unverified)", "model_primary_hypothesis"),
    ("hypothesis", "Model confidence", "model_confidence"),
    ("hypothesis", "Model recommended checks", "model_recommended_checks"),
    ("notification", "Notifications sent", "notifications_sent"),
    ("notification", "Notifications abandoned", "notifications_abandoned"),
    ("review", "Review status", "review_status"),
    ("review", "Review resolution", "review_resolution"),
    ("remediation", "Actions", "actions"),
    ("remediation", "Actions executed", "actions_executed"),
    ("operations", "Latest decision run", "decision_run_status"),
)


def investigation_detail(investigation: DataFrame) -> DataFrame:
    """The investigation as ordered, labelled lines, each stamped with its
    layer; NULL values give no line. One ``inline`` instead of a union per line."""
    lines = F.array(*[F.struct(F.lit(i + 1).alias("line_no"), F.lit(layer).alias("layer"), F.lit(label).alias("label"),
                               F.col(col).cast("string").alias("value"))
                      for i, (layer, label, col) in enumerate(DETAIL_LINES)])
    return investigation.select("calendar_date", "decision_version", F.inline(lines)).filter(
        F.col("value").isNotNull())


def incident_timeline(investigation: DataFrame) -> DataFrame:
    """Exactly ten steps per anomaly date, each reached or not, with detail."""
    c = F.col

    def step(n: int, name: str, reached: Column, detail: Column) -> Column:
        return F.struct(F.lit(n).alias("step_no"), F.lit(name).alias("step"),
                        F.coalesce(reached, F.lit(False)).alias("reached"), detail.alias("detail"))

    steps = F.array(
        step(1, "orders_received", c("orders_count") > 0, F.concat_ws(" ", c("orders_count").cast("string"), F.lit("orders"))),
        step(2, "kpi_computed", c("kpi_net_revenue_usd").isNotNull(),
             F.concat(F.lit("complete="), c("is_complete").cast("string"))),
        step(3, "baseline_scored", c("baseline_status") == "scored", c("baseline_status")),
        step(4, "anomaly_flagged", c("is_anomaly"), F.concat(F.lit("score "), c("anomaly_score").cast("string"))),
        step(5, "decision_made", c("severity").isNotNull(), F.concat_ws(" / ", c("severity"), c("primary_reason_code"))),
        step(6, "explained", c("model_summary").isNotNull(), c("model_confidence")),
        step(7, "notified", c("notifications_sent") > 0, c("notifications_sent").cast("string")),
        step(8, "review_opened", c("reviews") > 0, c("review_status")),
        step(9, "review_closed", c("review_status").isin("resolved", "dismissed", "approved"), c("review_resolution")),
        step(10, "remediated", c("actions_executed") > 0, F.array_join(c("action_types"), ", ")),
    )
    return investigation.select("calendar_date", "decision_version", F.inline(steps))
