"""Operational jobs over the run ledger, staging and work queues: recovery,
replay, retention, retry queues, health and constraint audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revenue_signals import config
from revenue_signals.config import OperationalSettings


def _minutes(c: Column | int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(c) if isinstance(c, int) else c)


# -- run ledger ---------------------------------------------------------------------------

def recover_stale_runs(runs: DataFrame, as_of: Column, minutes: int = 120) -> DataFrame:
    """Runs open for more than ``minutes``: failed at ``as_of``."""
    stale = runs.filter((F.col("status") == "running") & (F.col("started_at") < as_of - _minutes(minutes)))
    return stale.select(
        "run_id", "source", F.lit("failed").alias("new_status"), as_of.alias("finished_at"),
        F.lit(f"recovered: run exceeded {minutes} minutes").alias("error_message"),
        F.floor((F.unix_micros(as_of) - F.unix_micros("started_at")) / 60_000_000).cast("bigint").alias("open_minutes"),
    )


def apply_run_recovery(runs: DataFrame, recovered: DataFrame) -> DataFrame:
    """The run ledger after a recovery pass."""
    rec = recovered.select("run_id", F.col("finished_at").alias("_fin"), F.col("error_message").alias("_err"))
    df = runs.join(rec, "run_id", "left")
    hit = F.col("_fin").isNotNull()
    return df.withColumns({
        "status": F.when(hit, F.lit("failed")).otherwise(F.col("status")),
        "finished_at": F.when(hit, F.col("_fin")).otherwise(F.col("finished_at")),
        "error_message": F.when(hit, F.col("_err")).otherwise(F.col("error_message")),
    }).drop("_fin", "_err")


def close_failed_runs(runs: DataFrame, errors: DataFrame) -> DataFrame:
    """Running runs whose execution logged an error: failed with the first error."""
    first = errors.filter(F.col("execution_id").isNotNull()).groupBy("execution_id").agg(
        F.min_by(F.struct("error_message", "occurred_at"), F.struct("occurred_at", "error_id")).alias("e"))
    running = runs.filter((F.col("status") == "running") & F.col("execution_id").isNotNull())
    return running.join(first, "execution_id").select(
        "run_id", "execution_id", F.lit("failed").alias("new_status"), F.col("e.error_message").alias("error_message"),
        F.col("e.occurred_at").alias("finished_at"),
    )


def ingestion_window(spark: SparkSession, runs: DataFrame, as_of: Column, source: str = "orders_ingestion",
                     cold_start_days: int = 180) -> DataFrame:
    """The next poll's window: one day before the last good run's end, or a
    cold start ``cold_start_days`` back; up to today."""
    good = runs.filter((F.col("source") == source) & F.col("status").isin("success", "partial"))
    last = good.agg(F.max_by("window_to", F.struct("started_at", "run_id")).alias("last_to"))
    today = F.to_date(as_of)
    return last.select(
        F.when(F.col("last_to").isNull(), F.date_sub(today, cold_start_days))
        .otherwise(F.date_sub("last_to", 1)).alias("window_from"),
        today.alias("window_to"),
        F.col("last_to").isNull().alias("cold_start"),
    )


def run_history_by_source(runs: DataFrame, as_of: Column) -> DataFrame:
    """Per source: latest run, latest success, recent counts, median duration."""
    order = F.struct("started_at", "run_id")
    in24 = (F.col("started_at") >= as_of - F.expr("INTERVAL 24 HOURS")) & (F.col("started_at") <= as_of)
    in7 = (F.col("started_at") >= as_of - F.expr("INTERVAL 7 DAYS")) & (F.col("started_at") <= as_of)
    dur = F.when(in7 & F.col("finished_at").isNotNull(),
                 (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6)
    return runs.groupBy("source").agg(
        F.max_by("status", order).alias("latest_status"),
        F.max_by("started_at", order).alias("latest_started_at"),
        F.max(F.when(F.col("status") == "success", F.col("started_at"))).alias("last_success_at"),
        F.count_if(in24).alias("runs_24h"),
        F.count_if(in7).alias("runs_7d"),
        F.median(dur).alias("median_duration_s"),
    )


def upstream_readiness(spark: SparkSession, runs: DataFrame, scores: DataFrame, decisions: DataFrame) -> DataFrame:
    """Whether each consumer's input exists and its producer's latest run is
    neither running nor failed (a producer never run counts as ready)."""
    latest = runs.groupBy("source").agg(F.max_by("status", F.struct("started_at", "run_id")).alias("latest_status"))
    counts = scores.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("anomaly_decision").alias("stage"), F.lit("anomaly_detection").alias("producer"),
        F.col("n").alias("input_rows")).unionByName(
        decisions.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("root_cause_analysis").alias("stage"), F.lit("anomaly_decision").alias("producer"),
            F.col("n").alias("input_rows")))
    df = counts.join(latest.withColumnRenamed("source", "producer"), "producer", "left")
    return df.select(
        "stage", "producer", "input_rows", "latest_status",
        ((F.col("input_rows") > 0) & ~F.coalesce(F.col("latest_status").isin("running", "failed"), F.lit(False)))
        .alias("ready"),
    )


# -- replay and retention -------------------------------------------------------------------

def replay_candidates(staging: DataFrame, landing: DataFrame, replays: DataFrame | None = None,
                      attempts: int = 3, excerpt: int = 120) -> DataFrame:
    """Per batch: failed rows, replay attempts used, rows with budget left and
    up to three distinct short error texts."""
    failed = staging.filter(F.col("processing_status") == "failed").join(
        landing.select("ingestion_id", "batch_id"), "ingestion_id")
    if replays is not None:
        used = replays.groupBy(F.col("original_ingestion_id").alias("ingestion_id")).agg(
            F.max("attempt_number").alias("_used"))
        failed = failed.join(used, "ingestion_id", "left")
    else:
        failed = failed.withColumn("_used", F.lit(0))
    used_col = F.coalesce("_used", F.lit(0))
    counts = failed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("failed_rows"),
        F.sum(used_col).cast("bigint").alias("attempts_used"),
        F.count_if(used_col < attempts).alias("rows_with_budget"),
    )
    # Distinct short errors first (a distributed aggregation), then only the
    # three lowest per batch are kept, so no batch gathers all its errors.
    short = failed.select("batch_id", F.substring("error_message", 1, excerpt).alias("e")).distinct()
    lowest = short.withColumn("_rank", F.row_number().over(Window.partitionBy("batch_id").orderBy("e"))).filter(
        F.col("_rank") <= 3)
    errors = lowest.groupBy("batch_id").agg(F.array_sort(F.collect_list("e")).alias("errors"))
    return counts.join(errors, "batch_id", "left").select(
        "batch_id", "failed_rows", "attempts_used", "rows_with_budget",
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"))


def retention_report(staging: DataFrame, landing: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Staging rows and age range per retention disposition."""
    df = staging.join(landing.select("ingestion_id", "received_at"), "ingestion_id")
    limit = as_of - F.make_dt_interval(F.lit(days))
    disp = (F.when(F.col("processing_status") == "pending", F.lit("protected_pending"))
            .when(F.col("processing_status") == "failed", F.lit("protected_failed"))
            .when(F.col("received_at") >= limit, F.lit("protected_recent"))
            .otherwise(F.lit("eligible")))
    return df.groupBy(disp.alias("disposition")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("received_at").alias("oldest_received_at"),
        F.max("received_at").alias("newest_received_at"))


def purge_staging(staging: DataFrame, landing: DataFrame, as_of: Column, replays: DataFrame | None = None,
                  days: int = 90) -> DataFrame:
    """Per status: rows, rows past retention (processed and skipped only),
    rows purged (not named by any replay) and rows kept."""
    df = staging.join(landing.select("ingestion_id", "received_at"), "ingestion_id")
    limit = as_of - F.make_dt_interval(F.lit(days))
    eligible = F.col("processing_status").isin("processed", "skipped") & (F.col("received_at") < limit)
    df = df.withColumn("_eligible", eligible)
    if replays is not None:
        named = replays.select(F.col("original_ingestion_id").alias("ingestion_id")).unionByName(
            replays.select(F.col("replay_ingestion_id").alias("ingestion_id"))).distinct().withColumn("_named",
                                                                                                       F.lit(True))
        df = df.join(named, "ingestion_id", "left")
    else:
        df = df.withColumn("_named", F.lit(None).cast("boolean"))
    purged = F.col("_eligible") & ~F.coalesce("_named", F.lit(False))
    agg = df.groupBy("processing_status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if("_eligible").alias("eligible"),
        F.count_if(purged).alias("purged"))
    return agg.withColumn("kept", F.col("row_count") - F.col("purged"))


def purge_plan_eligible(staging: DataFrame, landing: DataFrame, as_of: Column, replays: DataFrame | None = None,
                        days: int = 90) -> DataFrame:
    """Staging rows past retention in a purgeable status (processed, skipped)."""
    df = staging.join(landing.select("ingestion_id", "received_at"), "ingestion_id")
    limit = as_of - F.make_dt_interval(F.lit(days))
    return df.filter(F.col("processing_status").isin("processed", "skipped") & (F.col("received_at") < limit))


def purge_plan(staging: DataFrame, landing: DataFrame, as_of: Column, replays: DataFrame | None = None,
               days: int = 90) -> DataFrame:
    """Staging rows that a non-dry purge keeps."""
    df = staging.join(landing.select("ingestion_id", "received_at"), "ingestion_id")
    limit = as_of - F.make_dt_interval(F.lit(days))
    gone = F.col("processing_status").isin("processed", "skipped") & (F.col("received_at") < limit)
    if replays is not None:
        named = replays.select(F.col("original_ingestion_id").alias("ingestion_id")).unionByName(
            replays.select(F.col("replay_ingestion_id").alias("ingestion_id")))
        df = df.join(named.distinct().withColumn("_named", F.lit(True)), "ingestion_id", "left")
        gone = gone & ~F.coalesce("_named", F.lit(False))
    return df.filter(~gone).drop("_named")


# -- retry queue, health ---------------------------------------------------------------------

def retry_queue(runs: DataFrame, delivery: DataFrame, action_states: DataFrame, candidates: DataFrame,
                backoff_minutes: int = 30, max_attempts: int = 3) -> DataFrame:
    """Runs, notifications, actions and replayable batches in one shape."""
    back = _minutes(backoff_minutes)
    run_rows = runs.filter(F.col("status") == "failed").select(
        F.lit("run").alias("kind"), F.col("run_id").cast("string").alias("item_key"), F.lit(1).alias("attempts"),
        F.lit(True).alias("eligible"), F.coalesce("finished_at", "started_at").alias("_last"))
    note_rows = delivery.filter(F.col("status").isin("failed", "abandoned")).select(
        F.lit("notification").alias("kind"),
        F.concat_ws("|", F.col("calendar_date").cast("string"), "decision_version", "channel", "recipient")
        .alias("item_key"),
        F.col("attempts").cast("int").alias("attempts"),
        ((F.col("status") == "failed") & (F.col("attempts") < max_attempts)).alias("eligible"),
        F.col("last_attempt_at").alias("_last"))
    act_rows = action_states.filter(F.col("status") == "failed").select(
        F.lit("action").alias("kind"), F.col("action_id").cast("string").alias("item_key"),
        F.col("attempt_count").cast("int").alias("attempts"), (F.col("attempt_count") < max_attempts).alias("eligible"),
        F.col("last_claimed_at").alias("_last"))
    rep_rows = candidates.select(
        F.lit("replay").alias("kind"), F.col("batch_id").alias("item_key"),
        F.col("attempts_used").cast("int").alias("attempts"), (F.col("rows_with_budget") > 0).alias("eligible"),
        F.lit(None).cast("timestamp").alias("_last"))
    rows = run_rows.unionByName(note_rows).unionByName(act_rows).unionByName(rep_rows)
    return rows.select(
        "kind", "item_key", "attempts", "eligible",
        F.when(F.col("eligible"), F.col("_last") + back).alias("next_retry_at"),
        (~F.col("eligible")).alias("terminal"),
        F.when(F.col("eligible"), F.lit("retry")).otherwise(F.lit("terminal")).alias("disposition"),
    )


def attention_items(queue: DataFrame, ageing: DataFrame) -> DataFrame:
    """The retry queue plus reviews past their fresh period."""
    q = queue.select("kind", "item_key", "disposition", F.col("next_retry_at").alias("since"))
    r = ageing.filter(F.col("band") != "fresh").select(
        F.lit("review").alias("kind"), F.col("review_id").cast("string").alias("item_key"),
        F.col("band").alias("disposition"), F.col("created_at").alias("since"))
    return q.unionByName(r)


HEALTH_RANK = {"failed": 1, "degraded": 2, "warning": 3, "healthy": 4}


def _rank(status: Column) -> Column:
    return (F.when(status == "failed", 1).when(status == "degraded", 2).when(status == "warning", 3)
            .otherwise(4))


def operational_health(spark: SparkSession, runs: DataFrame, as_of: Column, conditions: dict[str, DataFrame],
                       ops: OperationalSettings = OperationalSettings()) -> DataFrame:
    """Status, reason, observed value and rank for every pipeline and
    operating condition, worst first.

    ``conditions`` maps each condition name to a DataFrame of its items; its
    row count is the observed value.
    """
    sources = spark.createDataFrame([(s,) for s in config.PIPELINE_SOURCES], "source string")
    latest = runs.groupBy("source").agg(F.max_by(F.struct("status", "started_at"),
                                                  F.struct("started_at", "run_id")).alias("l"))
    p = F.broadcast(sources).join(latest, "source", "left")
    age = F.round((F.unix_micros(as_of) - F.unix_micros("l.started_at")) / 3.6e9, 1)
    limit = F.when(F.col("source") == "orders_ingestion", F.lit(ops.ingestion_max_age_hours)).otherwise(
        F.lit(ops.default_max_age_hours))
    st = F.col("l.status")
    # Ages are compared as rounded to 0.1 h, for the stuck-run rule too.
    run_minutes = age * 60
    status_reason = (
        F.when(F.col("l").isNull(), F.struct(F.lit("warning").alias("s"), F.lit("never_run").alias("r")))
        .when(st == "failed", F.struct(F.lit("failed").alias("s"), F.lit("last_run_failed").alias("r")))
        .when(age > limit, F.struct(F.lit("degraded").alias("s"), F.lit("stale").alias("r")))
        .when(st == "partial", F.struct(F.lit("warning").alias("s"), F.lit("last_run_partial").alias("r")))
        .when((st == "running") & (run_minutes > ops.stale_run_minutes),
              F.struct(F.lit("degraded").alias("s"), F.lit("run_stuck").alias("r")))
        .otherwise(F.struct(F.lit("healthy").alias("s"), F.lit("ok").alias("r"))))
    pipes = p.select(F.col("source").alias("component"), F.lit("pipeline").alias("kind"),
                     status_reason.alias("sr"), F.when(F.col("l").isNotNull(), age).cast("double").alias("observed"))
    pipes = pipes.select("component", "kind", F.col("sr.s").alias("status"), F.col("sr.r").alias("reason"), "observed")
    degrade_from = {"stale_runs": 1, "abandoned_notifications": 1, "unknown_executions": 1, "failed_runs_24h": 2}
    conds = None
    for name, df in conditions.items():
        n = df.agg(F.count(F.lit(1)).alias("n"))
        deg = degrade_from.get(name)
        status = F.when(F.col("n") == 0, F.lit("healthy"))
        if deg is not None:
            status = status.when(F.col("n") >= deg, F.lit("degraded"))
        status = status.otherwise(F.lit("warning"))
        row = n.select(F.lit(name).alias("component"), F.lit("condition").alias("kind"), status.alias("status"),
                       F.when(F.col("n") == 0, F.lit("ok")).otherwise(F.lit(name)).alias("reason"),
                       F.col("n").cast("double").alias("observed"))
        conds = row if conds is None else conds.unionByName(row)
    rows = pipes.unionByName(conds) if conds is not None else pipes
    return rows.withColumn("rank", _rank(F.col("status")).cast("int"))


def health_summary(health: DataFrame) -> DataFrame:
    """One row: worst status, rows per status, ordered unhealthy components."""
    probs = F.array_sort(F.collect_list(F.when(F.col("status") != "healthy",
                                               F.struct("rank", "component", "reason"))))
    agg = health.agg(
        F.min_by("status", F.struct("rank", "component")).alias("overall_status"),
        *[F.count_if(F.col("status") == s).cast("int").alias(s) for s in ("failed", "degraded", "warning", "healthy")],
        probs.alias("_p"),
    )
    return agg.select("overall_status", "failed", "degraded", "warning", "healthy",
                      F.array_join(F.transform("_p", lambda x: F.concat_ws(":", x["component"], x["reason"])), ", ")
                      .alias("problems"))


# -- constraint audit --------------------------------------------------------------------------

def constraint_audit(spark: SparkSession, reviews: DataFrame, actions: DataFrame, runs: DataFrame,
                     policy: dict[str, tuple[str, ...]] = config.ACTION_POLICY) -> DataFrame:
    """Stored rows breaking range, vocabulary, cross-column, uniqueness or
    policy rules. As in SQL checks, a rule whose operands are NULL passes."""
    def broken(df: DataFrame, table: str, key: str, rules: dict[str, Column]) -> DataFrame:
        arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
        return df.select(F.lit(table).alias("table_name"), F.explode(F.array_compact(arr)).alias("rule"),
                         F.col(key).alias("row_id"))

    def is_true(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    ends = ("resolved", "dismissed", "approved")
    r = broken(reviews, "review_items", "review_id", {
        "status_vocab": is_true(~F.col("status").isin(*config.REVIEW_STATUSES)),
        "resolution_required": is_true(F.col("status").isin(*ends) & F.col("resolution").isNull()),
        "approval_resolution": is_true((F.col("status") == "approved")
                                       & ~F.col("resolution").isin(*config.APPROVAL_RESOLUTIONS)),
        "assignee_required": is_true((F.col("status") == "in_review") & F.col("assigned_to").isNull()),
    })
    pol = F.map_from_entries(F.array(*[F.struct(F.lit(k), F.array(*[F.lit(s) for s in v])) for k, v in policy.items()]))
    allowed = F.element_at(pol, F.col("action_type"))
    authorised = ("approved", "executing", "executed", "failed", "execution_unknown")
    a = broken(actions, "remediation_actions", "action_id", {
        "status_vocab": is_true(~F.col("status").isin(*config.ACTION_STATUSES)),
        "attempts_range": is_true((F.col("attempt_count") < 0) | (F.col("attempt_count") > 3)),
        "authorisation_required": is_true(F.col("status").isin(*authorised) & F.col("authorized_by").isNull()),
        "policy": is_true(~F.coalesce(F.array_contains(allowed, F.col("severity")), F.lit(False))
                          & F.col("action_type").isNotNull() & F.col("severity").isNotNull()),
    })
    dup = runs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(
        "batch_id", F.lit(True).alias("_dup"))
    rl = runs.join(dup, "batch_id", "left")
    g = broken(rl, "run_ledger", "run_id", {
        "status_vocab": is_true(~F.col("status").isin(*config.RUN_STATUSES)),
        "finish_order": is_true(F.col("finished_at") < F.col("started_at")),
        "running_open": is_true(((F.col("status") == "running") & F.col("finished_at").isNotNull())
                                | ((F.col("status") != "running") & F.col("finished_at").isNull())),
        "batch_unique": is_true(F.col("_dup")),
    })
    return r.unionByName(a).unionByName(g)


def operational_log(recovered_runs: DataFrame, recovered_actions: DataFrame, reconciled: DataFrame,
                    replays: DataFrame) -> DataFrame:
    """The append-only operational event log: one event per recovery,
    reconciliation and replay, with the source row as JSON detail."""
    def event(df: DataFrame, name: str, actor: Column, reason: Column, entity: str) -> DataFrame:
        return df.select(F.lit(name).alias("event"), actor.alias("actor"), reason.alias("reason_code"),
                         F.col(entity).cast("bigint").alias("entity_id"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
                         .alias("detail"))

    return (event(recovered_runs, "run_recovered", F.lit("system"), F.lit("stale_run"), "run_id")
            .unionByName(event(recovered_actions, "action_recovered", F.lit("system"), F.lit("stale_execution"),
                               "action_id"))
            .unionByName(event(reconciled.filter(F.col("command_id").isNotNull()), "action_reconciled",
                               F.col("reconciled_by"), F.lit("manual_reconciliation"), "action_id"))
            .unionByName(event(replays, "row_replayed", F.lit("system"), F.col("outcome"), "original_ingestion_id")))


SWEEP_STEPS = ("recover_stale_runs", "recover_stale_actions", "review_escalations", "purge_staging",
               "replay_dead_letters", "stale_notifications", "health")


def maintenance_sweep(spark: SparkSession, steps: dict[str, DataFrame | None]) -> DataFrame:
    """One row per maintenance step in order: 'done' with the number of rows
    it changed or reported, or 'skipped' with 0 when disabled (None)."""
    rows = None
    for i, name in enumerate(SWEEP_STEPS, start=1):
        df = steps.get(name)
        if df is None:
            part = spark.range(1).select(F.lit(i).alias("step_order"), F.lit(name).alias("step"),
                                         F.lit("skipped").alias("status"), F.lit(0).cast("bigint").alias("changed"))
        else:
            part = df.agg(F.count(F.lit(1)).alias("_n")).select(
                F.lit(i).alias("step_order"), F.lit(name).alias("step"), F.lit("done").alias("status"),
                F.col("_n").cast("bigint").alias("changed"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


# Stale-run recovery stated in SQL at the default clock (DuckDB dialect).
RECOVER_STALE_RUNS_SQL = """
SELECT run_id, source, 'failed' AS new_status,
  TIMESTAMPTZ '2027-03-01 00:00:00+00' AS finished_at,
  'recovered: run exceeded 120 minutes' AS error_message,
  CAST(floor(epoch(TIMESTAMPTZ '2027-03-01 00:00:00+00' - started_at) / 60) AS BIGINT) AS open_minutes
FROM run_ledger
WHERE status = 'running' AND started_at < TIMESTAMPTZ '2027-03-01 00:00:00+00' - INTERVAL 120 MINUTE
"""

# Runs closed by their earliest logged scheduler error (DuckDB dialect).
CLOSE_FAILED_RUNS_SQL = """
WITH first_error AS (
  SELECT execution_id, arg_min(error_message, (occurred_at, error_id)) AS error_message,
         min(occurred_at) AS finished_at
  FROM run_errors WHERE execution_id IS NOT NULL GROUP BY execution_id
)
SELECT r.run_id, r.execution_id, 'failed' AS new_status, e.error_message, e.finished_at
FROM run_ledger r JOIN first_error e USING (execution_id)
WHERE r.status = 'running'
"""

# Next order-poll window at the default clock (DuckDB dialect).
INGESTION_WINDOW_SQL = """
WITH last AS (
  SELECT arg_max(window_to, (started_at, run_id)) AS last_to
  FROM run_ledger WHERE source = 'orders_ingestion' AND status IN ('success', 'partial')
)
SELECT CASE WHEN last_to IS NULL THEN DATE '2027-03-01' - INTERVAL 180 DAY
            ELSE last_to - INTERVAL 1 DAY END::DATE AS window_from,
       DATE '2027-03-01' AS window_to,
       last_to IS NULL AS cold_start
FROM last
"""

# Run history per source at the default clock (DuckDB dialect).
RUN_HISTORY_BY_SOURCE_SQL = """
SELECT source,
  arg_max(status, (started_at, run_id)) AS latest_status,
  max(started_at) AS latest_started_at,
  max(started_at) FILTER (WHERE status = 'success') AS last_success_at,
  count(*) FILTER (WHERE started_at BETWEEN TIMESTAMPTZ '2027-03-01 00:00:00+00' - INTERVAL 24 HOUR
                                        AND TIMESTAMPTZ '2027-03-01 00:00:00+00') AS runs_24h,
  count(*) FILTER (WHERE started_at BETWEEN TIMESTAMPTZ '2027-03-01 00:00:00+00' - INTERVAL 7 DAY
                                        AND TIMESTAMPTZ '2027-03-01 00:00:00+00') AS runs_7d,
  median(epoch(finished_at - started_at)) FILTER (
    WHERE finished_at IS NOT NULL
      AND started_at BETWEEN TIMESTAMPTZ '2027-03-01 00:00:00+00' - INTERVAL 7 DAY
                         AND TIMESTAMPTZ '2027-03-01 00:00:00+00') AS median_duration_s
FROM run_ledger GROUP BY source
"""


# Stored rows breaking the domain rules (DuckDB dialect). A NULL operand passes.
CONSTRAINT_AUDIT_SQL = """
SELECT 'review_items' AS table_name, rule, review_id AS row_id FROM (
  SELECT review_id, 'status_vocab' AS rule FROM review_items
   WHERE status NOT IN ('pending', 'in_review', 'resolved', 'dismissed', 'approved')
  UNION ALL SELECT review_id, 'resolution_required' FROM review_items
   WHERE status IN ('resolved', 'dismissed', 'approved') AND resolution IS NULL
  UNION ALL SELECT review_id, 'approval_resolution' FROM review_items
   WHERE status = 'approved' AND resolution NOT IN ('confirmed', 'requires_follow_up')
  UNION ALL SELECT review_id, 'assignee_required' FROM review_items
   WHERE status = 'in_review' AND assigned_to IS NULL)
UNION ALL
SELECT 'remediation_actions', rule, action_id FROM (
  SELECT action_id, 'status_vocab' AS rule FROM remediation_actions
   WHERE status NOT IN ('proposed', 'approved', 'rejected', 'cancelled', 'executing', 'executed', 'failed',
                        'execution_unknown')
  UNION ALL SELECT action_id, 'attempts_range' FROM remediation_actions
   WHERE attempt_count < 0 OR attempt_count > 3
  UNION ALL SELECT action_id, 'authorisation_required' FROM remediation_actions
   WHERE status IN ('approved', 'executing', 'executed', 'failed', 'execution_unknown') AND authorized_by IS NULL
  UNION ALL SELECT action_id, 'policy' FROM remediation_actions
   WHERE action_type IS NOT NULL AND severity IS NOT NULL AND NOT (
     (action_type IN ('create_investigation', 'request_operations_review') AND severity IN ('critical', 'major'))
     OR (action_type = 'request_refund_review' AND severity = 'critical')))
UNION ALL
SELECT 'run_ledger', rule, run_id FROM (
  SELECT run_id, 'status_vocab' AS rule FROM run_ledger
   WHERE status NOT IN ('running', 'success', 'partial', 'failed')
  UNION ALL SELECT run_id, 'finish_order' FROM run_ledger WHERE finished_at < started_at
  UNION ALL SELECT run_id, 'running_open' FROM run_ledger
   WHERE (status = 'running' AND finished_at IS NOT NULL) OR (status <> 'running' AND finished_at IS NULL)
  UNION ALL SELECT run_id, 'batch_unique' FROM run_ledger
   WHERE batch_id IN (SELECT batch_id FROM run_ledger GROUP BY batch_id HAVING count(*) > 1))
"""
