"""Remediation actions: proposal, work list, execution claims, recovery,
reconciliation and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revenue_signals import config


def policy_table(spark: SparkSession, policy: dict[str, tuple[str, ...]] = config.ACTION_POLICY) -> DataFrame:
    """(action_type, eligible_severities) of a policy version, severities sorted."""
    return spark.createDataFrame([(k, sorted(v)) for k, v in policy.items()],
                                 "action_type string, eligible_severities array<string>")


def action_policy(spark: SparkSession, actions: DataFrame,
                  policy: dict[str, tuple[str, ...]] = config.ACTION_POLICY) -> DataFrame:
    """Eligible severities per action type and how many stored actions break it."""
    pol = F.broadcast(policy_table(spark, policy))
    bad = actions.join(pol, "action_type").filter(
        F.col("severity").isNull() | ~F.array_contains("eligible_severities", F.col("severity")))
    counts = bad.groupBy("action_type").agg(F.count(F.lit(1)).alias("violating_actions"))
    return pol.join(counts, "action_type", "left").select(
        "action_type", "eligible_severities",
        F.coalesce("violating_actions", F.lit(0)).cast("bigint").alias("violating_actions"))


def propose_actions(spark: SparkSession, reviews: DataFrame, review_log: DataFrame, decisions: DataFrame,
                    actions: DataFrame, policy: dict[str, tuple[str, ...]] = config.ACTION_POLICY,
                    action_types: tuple[str, ...] = config.ACTION_TYPES) -> DataFrame:
    """Every review paired with each action type, proposed or refused with the
    first failing reason: not_approved, no_approver, snapshot_mismatch,
    not_allowed, exists."""
    approver = review_log.filter(F.col("accepted") & (F.col("command") == "approve")).groupBy("review_id").agg(
        F.max_by("actor", F.struct("issued_at", "command_id")).alias("_approver"))
    reqs = reviews.select("review_id", "calendar_date", "decision_version", "severity", "status", "assigned_to",
                          F.explode(F.array(*[F.lit(a) for a in action_types])).alias("action_type"))
    dec = decisions.select("calendar_date", "decision_version", F.col("severity").alias("_dsev"))
    pol = F.broadcast(policy_table(spark, policy))
    existing = actions.select("review_id", "action_type", "decision_version").distinct().withColumn("_exists",
                                                                                                     F.lit(True))
    df = (reqs.join(approver, "review_id", "left")
          .join(dec, ["calendar_date", "decision_version"], "left")
          .join(pol, "action_type", "left")
          .join(existing, ["review_id", "action_type", "decision_version"], "left"))
    who = F.coalesce(F.col("_approver"), F.col("assigned_to"))
    reason = (F.when(F.col("status") != "approved", F.lit("not_approved"))
              .when(F.coalesce(F.trim(who), F.lit("")) == "", F.lit("no_approver"))
              .when(F.col("_dsev").isNull() | (F.col("_dsev") != F.col("severity")), F.lit("snapshot_mismatch"))
              .when(~F.coalesce(F.array_contains("eligible_severities", F.col("severity")), F.lit(False)),
                    F.lit("not_allowed"))
              .when(F.coalesce("_exists", F.lit(False)), F.lit("exists")))
    return df.select(
        "review_id", "action_type", "severity",
        F.when(reason.isNull(), F.lit("proposed")).otherwise(F.lit("refused")).alias("outcome"),
        reason.alias("reason"), "calendar_date", "decision_version", who.alias("approved_by"),
    )


def pending_execution(states: DataFrame, limit: int = 50, max_attempts: int = config.MAX_ACTION_ATTEMPTS) -> DataFrame:
    """Approved actions and failed ones with retries left; critical first,
    then oldest authorisation (NULLs last), then id."""
    due = states.filter((F.col("status") == "approved")
                        | ((F.col("status") == "failed") & (F.col("attempt_count") < max_attempts)))
    order = [F.when(F.col("severity") == "critical", 0).otherwise(1), F.col("authorized_at").asc_nulls_last(),
             F.col("action_id")]
    top = due.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "action_id", "action_type", "severity", "status", "attempt_count", "authorized_at",
    )


def remediation_execution(work: DataFrame, as_of: Column) -> DataFrame:
    """Claim each work-list action once: executing, next attempt number, and
    an idempotency key stable across reruns for (action, attempt)."""
    attempt = (F.col("attempt_count") + 1).cast("int")
    return work.select(
        "action_id", attempt.alias("attempt_number"), "action_type", "severity",
        F.lit("executing").alias("status"), as_of.alias("claimed_at"),
        F.sha2(F.concat_ws(":", F.lit("remediation"), F.col("action_id").cast("string"), attempt.cast("string")),
               256).alias("idempotency_key"),
    )


def recover_stale_actions(states: DataFrame, as_of: Column, minutes: int = 60) -> DataFrame:
    """Actions executing since a claim at least ``minutes`` old."""
    limit = as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    stale = states.filter((F.col("status") == "executing") & (F.col("last_claimed_at") <= limit))
    return stale.select(
        "action_id", F.lit("executing").alias("previous_status"), F.lit("execution_unknown").alias("new_status"),
        F.lit("unknown").alias("attempt_outcome"), "last_claimed_at", as_of.alias("recovered_at"),
    )


def apply_action_recovery(states: DataFrame, recovered: DataFrame) -> DataFrame:
    """Action states after earlier recoveries: an execution that was recovered and has not reported back since is unknown."""
    known = recovered.select("action_id", "last_claimed_at").distinct().withColumn("_recovered", F.lit(True))
    lost = F.col("_recovered") & (F.col("status") == "executing")
    return states.join(known, ["action_id", "last_claimed_at"], "left").withColumn(
        "status", F.when(lost, F.lit("execution_unknown")).otherwise(F.col("status"))).select(*states.columns)


def reconcile_actions(actions: DataFrame, commands: DataFrame) -> DataFrame:
    """Settle stored unknown outcomes from human findings: the first finding
    with an actor, evidence and outcome executed or failed wins."""
    unknown = actions.filter(F.col("status") == "execution_unknown").select("action_id")
    findings = commands.filter(F.col("command") == "reconcile").join(unknown, "action_id")
    valid = ((F.coalesce(F.trim("actor"), F.lit("")) != "") & (F.coalesce(F.trim("evidence"), F.lit("")) != "")
             & F.col("outcome").isin("executed", "failed"))
    order = F.struct("issued_at", "command_id")
    win = findings.withColumn("_ok", valid).groupBy("action_id").agg(
        F.min_by(F.struct("outcome", "actor", "command_id"), F.when(F.col("_ok"), order)).alias("w"),
        F.count(F.lit(1)).alias("_n"),
    )
    df = unknown.join(win, "action_id", "left")
    won = F.col("w").isNotNull() & F.col("w.command_id").isNotNull()
    return df.select(
        "action_id",
        F.when(won, F.col("w.outcome")).otherwise(F.lit("execution_unknown")).alias("new_status"),
        F.when(won, F.col("w.actor")).alias("reconciled_by"),
        F.when(won, F.col("w.command_id")).alias("command_id"),
        (F.coalesce("_n", F.lit(0)) - F.when(won, 1).otherwise(0)).cast("int").alias("refused_findings"),
    )


def remediation_status(states: DataFrame) -> DataFrame:
    """Action report by (status, action type, severity)."""
    return states.groupBy("status", "action_type", "severity").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("authorized_by").isNotNull()).alias("authorised"),
        F.count_if(F.col("status") == "executed").alias("executed"),
        F.sum("attempt_count").cast("bigint").alias("attempts"),
    )


def remediation_audit(states: DataFrame, review_states: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per action: review state, successes, side effect, time from
    authorisation to success, and whether its decision drifted."""
    rev = review_states.select("review_id", F.col("status").alias("review_status"))
    dec = decisions.select("calendar_date", "decision_version", F.col("severity").alias("_dsev"))
    df = states.join(rev, "review_id", "left").join(dec, ["calendar_date", "decision_version"], "left")
    secs = F.when(F.col("success_at").isNotNull() & F.col("authorized_at").isNotNull(),
                  F.floor((F.unix_micros("success_at") - F.unix_micros("authorized_at")) / 1_000_000)).cast("bigint")
    return df.select(
        "action_id", "review_id", "status", "review_status", "successes", (F.col("successes") > 0).alias("side_effect"),
        secs.alias("seconds_to_execution"),
        (F.col("_dsev").isNull() | (F.col("_dsev") != F.col("severity"))).alias("drifted"),
        "action_type", "calendar_date", "decision_version",
    )


def action_requests(claims: DataFrame, states: DataFrame, review_states: DataFrame, decisions: DataFrame) -> DataFrame:
    """Outbound request per claimed action: action, review and decision blocks
    as JSON, with no model-written text."""
    st = states.select("action_id", "review_id", "calendar_date", "decision_version", "authorized_by", "authorized_at")
    rev = review_states.select("review_id", F.col("status").alias("review_status"),
                               F.col("resolution").alias("review_resolution"),
                               F.col("assigned_to").alias("reviewer"))
    dec = decisions.select("calendar_date", "decision_version", F.col("severity").alias("decision_severity"),
                           "primary_reason_code", "reason_codes", "actual_net_revenue_usd", "expected_net_revenue_usd",
                           "revenue_delta_usd", "revenue_delta_pct", "business_impact_tier")
    df = claims.join(st, "action_id", "left").join(rev, "review_id", "left").join(
        dec, ["calendar_date", "decision_version"], "left")
    payload = F.struct(
        F.struct("action_id", "action_type", "attempt_number", "idempotency_key", "authorized_by",
                 "authorized_at").alias("action"),
        F.struct("review_id", "review_status", "review_resolution", "reviewer").alias("review"),
        F.struct("calendar_date", "decision_version", "decision_severity", "primary_reason_code", "reason_codes",
                 "business_impact_tier", "actual_net_revenue_usd", "expected_net_revenue_usd", "revenue_delta_usd",
                 "revenue_delta_pct").alias("observed"),
    )
    return df.select("action_id", "attempt_number", "idempotency_key",
                     F.to_json(payload, {"ignoreNullFields": "false"}).alias("request_body"))


def turnaround(review_audit: DataFrame, remediation_audit: DataFrame) -> DataFrame:
    """Count and mean seconds per review resolution and per action type."""
    r = review_audit.filter(F.col("seconds_to_resolution").isNotNull()).groupBy(
        F.col("resolution").alias("category")).agg(F.count(F.lit(1)).alias("items"),
                                                   F.avg("seconds_to_resolution").alias("mean_seconds"))
    a = remediation_audit.filter(F.col("seconds_to_execution").isNotNull()).groupBy(
        F.col("action_type").alias("category")).agg(F.count(F.lit(1)).alias("items"),
                                                    F.avg("seconds_to_execution").alias("mean_seconds"))
    return (r.select(F.lit("review").alias("kind"), "category", "items", "mean_seconds")
            .unionByName(a.select(F.lit("action").alias("kind"), "category", "items", "mean_seconds")))


# Action policy version 1 and its violations (DuckDB dialect).
ACTION_POLICY_SQL = """
WITH policy(action_type, eligible_severities) AS (VALUES
  ('create_investigation', ['critical', 'major']),
  ('request_operations_review', ['critical', 'major']),
  ('request_refund_review', ['critical']))
SELECT p.action_type, p.eligible_severities,
  (SELECT count(*) FROM remediation_actions a
   WHERE a.action_type = p.action_type
     AND (a.severity IS NULL OR NOT list_contains(p.eligible_severities, a.severity))) AS violating_actions
FROM policy p
"""


# Reconciliation of stored unknown outcomes from findings (DuckDB dialect).
RECONCILE_ACTIONS_SQL = """
WITH findings AS (
  SELECT c.*, coalesce(trim(c.actor), '') <> '' AND coalesce(trim(c.evidence), '') <> ''
              AND c.outcome IN ('executed', 'failed') AS ok
  FROM action_commands c
  JOIN remediation_actions a USING (action_id)
  WHERE a.status = 'execution_unknown' AND c.command = 'reconcile'
), winner AS (
  SELECT action_id, arg_min(command_id, (issued_at, command_id)) AS command_id
  FROM findings WHERE ok GROUP BY action_id
)
SELECT a.action_id,
  coalesce(f.outcome, 'execution_unknown') AS new_status,
  f.actor AS reconciled_by,
  w.command_id,
  CAST((SELECT count(*) FROM findings x WHERE x.action_id = a.action_id)
       - CASE WHEN w.command_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS refused_findings
FROM remediation_actions a
LEFT JOIN winner w USING (action_id)
LEFT JOIN findings f ON f.action_id = a.action_id AND f.command_id = w.command_id
WHERE a.status = 'execution_unknown'
"""
