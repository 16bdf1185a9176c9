"""Notification outbox and webhook delivery state.

A notification's state after its last attempt depends only on that attempt
and its position, so delivery state is a plain aggregation per key (last
attempt by time then id), not a fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revenue_signals import config
from revenue_signals.functions.joins import latest_per_key

NOTIFICATION_KEY = ["calendar_date", "decision_version", "channel", "recipient"]


def classify_attempt(status_code: Column, error_kind: Column) -> Column:
    """'success' below HTTP 300; 'retryable' for timeouts, transport errors
    and retryable statuses; anything else is 'permanent'."""
    return (F.when(status_code < 300, F.lit("success"))
            .when(F.coalesce(error_kind.isin(*config.RETRYABLE_ERROR_KINDS), F.lit(False))
                  | F.coalesce(status_code.isin(*config.RETRYABLE_HTTP_STATUSES), F.lit(False)), F.lit("retryable"))
            .otherwise(F.lit("permanent")))


def numbered_attempts(attempts: DataFrame, max_attempts: int = config.MAX_DELIVERY_ATTEMPTS) -> DataFrame:
    """Each attempt with its number and the status it set."""
    w = Window.partitionBy(*NOTIFICATION_KEY).orderBy("attempted_at", "attempt_id")
    df = attempts.withColumns({
        "attempt_number": F.row_number().over(w),
        "outcome": classify_attempt(F.col("status_code"), F.col("error_kind")),
    })
    return df.withColumn(
        "status_after",
        F.when(F.col("outcome") == "success", F.lit("sent"))
        .when((F.col("outcome") == "retryable") & (F.col("attempt_number") < max_attempts), F.lit("failed"))
        .otherwise(F.lit("abandoned")),
    )


def delivery_state(attempts: DataFrame, max_attempts: int = config.MAX_DELIVERY_ATTEMPTS) -> DataFrame:
    """One row per notification key: status after the last attempt, attempt
    count, last attempt time, sent time (cleared by a later failed resend)
    and the latest failure's message."""
    outcome = classify_attempt(F.col("status_code"), F.col("error_kind"))
    order = F.struct("attempted_at", "attempt_id")
    agg = attempts.withColumn("_outcome", outcome).groupBy(*NOTIFICATION_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by("_outcome", order).alias("_last_outcome"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.max_by("attempted_at", order).alias("_last_at"),
        F.max_by(F.when(F.col("_outcome") != "success", F.col("error_message")),
                 F.when(F.col("_outcome") != "success", order)).alias("last_error"),
        F.count_if(F.col("_outcome") != "success").alias("errors"),
    )
    status = (F.when(F.col("_last_outcome") == "success", F.lit("sent"))
              .when((F.col("_last_outcome") == "retryable") & (F.col("attempts") < max_attempts), F.lit("failed"))
              .otherwise(F.lit("abandoned")))
    return agg.select(
        *NOTIFICATION_KEY, status.alias("status"), "attempts", F.col("_last_at").alias("last_attempt_at"),
        F.when(F.col("_last_outcome") == "success", F.col("_last_at")).alias("sent_at"), "last_error", "errors",
    )


def stale_notifications(state: DataFrame, as_of: Column, idle_minutes: int = 180,
                        max_attempts: int = config.MAX_DELIVERY_ATTEMPTS) -> DataFrame:
    """Unsent notifications idle for more than ``idle_minutes``."""
    idle = F.floor((F.unix_micros(as_of) - F.unix_micros("last_attempt_at")) / 60_000_000).cast("bigint")
    idle_since = as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(idle_minutes))
    return state.filter((F.col("status") != "sent") & (F.col("last_attempt_at") < idle_since)).select(
        *NOTIFICATION_KEY, "status", "attempts", idle.alias("idle_minutes"),
        ((F.col("status") == "failed") & (F.col("attempts") < max_attempts)).alias("retry_eligible"),
        (F.col("status") == "abandoned").alias("terminal"),
    )


def notification_outbox(decisions: DataFrame, state: DataFrame, hypotheses: DataFrame,
                        version: str = config.DECISION_VERSION, channel: str = config.NOTIFICATION_CHANNEL,
                        recipients: tuple[str, ...] = config.NOTIFICATION_RECIPIENTS, resend: bool = False,
                        max_attempts: int = config.MAX_DELIVERY_ATTEMPTS) -> DataFrame:
    """Notifications due for delivery: one per auto-notified decision, channel
    and recipient, new or retryable (sent and abandoned ones only on resend)."""
    # The recipient list is a short parameter: each candidate row expands to
    # one row per recipient, with no join.
    cands = decisions.filter((F.col("routing") == "auto_notify") & (F.col("decision_version") == version)).select(
        "calendar_date", "decision_version", "severity", F.lit(channel).alias("channel"),
        F.explode(F.array(*[F.lit(r) for r in recipients])).alias("recipient"))
    df = cands.join(state.select(*NOTIFICATION_KEY, F.col("status").alias("_state"),
                                 F.col("attempts").alias("_attempts")), NOTIFICATION_KEY, "left")
    due = F.col("_state").isNull() | ((F.col("_state") == "failed") & (F.col("_attempts") < max_attempts))
    if resend:
        due = due | F.col("_state").isin("sent", "abandoned")
    has_hyp = hypotheses.select("calendar_date", "decision_version").distinct().withColumn("_hyp", F.lit(True))
    return df.filter(due).join(has_hyp, ["calendar_date", "decision_version"], "left").select(
        *NOTIFICATION_KEY, "severity",
        F.when(F.col("_state").isNull(), F.lit("new")).when(F.col("_state") == "failed", F.lit("retry"))
        .otherwise(F.lit("resend")).alias("reason"),
        F.coalesce("_attempts", F.lit(0)).cast("int").alias("attempts_so_far"),
        F.coalesce("_hyp", F.lit(False)).alias("hypothesis_available"),
    )


def notification_status(state: DataFrame, decisions: DataFrame) -> DataFrame:
    """Delivery report by (status, severity)."""
    sev = decisions.select("calendar_date", "decision_version", "severity")
    df = state.join(sev, ["calendar_date", "decision_version"], "left")
    return df.groupBy("status", "severity").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.max("last_attempt_at").alias("last_attempt_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


def notification_audit(state: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per notification: delivery state and whether its decision drifted."""
    dec = decisions.select("calendar_date", "decision_version", F.col("severity").alias("decision_severity"),
                           F.col("routing").alias("_routing"))
    df = state.join(dec, ["calendar_date", "decision_version"], "left")
    return df.select(
        *NOTIFICATION_KEY, "status", "attempts", "last_attempt_at", "decision_severity",
        (F.col("_routing").isNull() | (F.col("_routing") != "auto_notify")).alias("drifted"),
    )


def notification_content(outbox: DataFrame, decisions: DataFrame, hypotheses: DataFrame,
                         max_checks: int = 4, max_gaps: int = 4) -> DataFrame:
    """Subject and plain-text body of each due notification.

    Observed facts come from the decision; the model's hypothesis, when one
    exists, is quoted as unverified with at most four checks and four gaps.
    """
    dec = decisions.select("calendar_date", "decision_version", "actual_net_revenue_usd", "expected_net_revenue_usd",
                           "revenue_delta_usd", "revenue_delta_pct", "primary_reason_code", "business_impact_tier")
    # The newest stored hypothesis of each decision, so a message never repeats.
    hyp = latest_per_key(hypotheses, ["calendar_date", "decision_version"],
                         [F.col("received_at").desc(), F.col("response_id").desc()]).select(
        "calendar_date", "decision_version", "summary", "primary_hypothesis", "confidence", "recommended_checks",
        "missing_evidence")
    df = outbox.join(dec, ["calendar_date", "decision_version"], "left").join(
        hyp, ["calendar_date", "decision_version"], "left")
    direction = F.when(F.col("revenue_delta_usd") < 0, F.lit("below")).otherwise(F.lit("above"))
    amount = F.coalesce(F.format_number(F.abs(F.col("revenue_delta_usd")), 2), F.lit("n/a"))
    subject = F.concat_ws(" ", F.concat(F.lit("["), F.upper("severity"), F.lit("]")), F.lit("Revenue"),
                          direction, F.lit("baseline on"), F.date_format("calendar_date", "yyyy-MM-dd"),
                          F.concat(F.lit("by USD "), amount))
    checks = F.slice(F.coalesce("recommended_checks", F.array().cast("array<string>")), 1, max_checks)
    gaps = F.slice(F.coalesce("missing_evidence", F.array().cast("array<string>")), 1, max_gaps)
    observed = F.concat_ws("\n", F.lit("Observed:"),
                           F.concat(F.lit("  net revenue USD "),
                                    F.coalesce(F.format_number("actual_net_revenue_usd", 2), F.lit("n/a"))),
                           F.concat(F.lit("  baseline median USD "),
                                    F.coalesce(F.format_number("expected_net_revenue_usd", 2), F.lit("n/a"))),
                           F.concat(F.lit("  change "), F.coalesce(F.format_number("revenue_delta_pct", 2), F.lit("n/a")),
                                    F.lit(" %")),
                           F.concat(F.lit("  reason "), F.col("primary_reason_code")))
    hypothesis = F.when(F.col("summary").isNotNull(), F.concat_ws(
        "\n", F.lit("Hypothesis (model-generated, not confirmed):"), F.concat(F.lit("  "), F.col("summary")),
        F.concat(F.lit("  confidence "), F.col("confidence")),
        F.lit("Recommended checks:"), F.array_join(F.transform(checks, lambda x: F.concat(F.lit("  - "), x)), "\n"),
        F.lit("Evidence gaps:"), F.array_join(F.transform(gaps, lambda x: F.concat(F.lit("  - "), x)), "\n"),
    )).otherwise(F.lit("No hypothesis available."))
    return df.select(*NOTIFICATION_KEY, "severity", subject.alias("subject"),
                     F.concat_ws("\n\n", observed, hypothesis).alias("body"),
                     F.size(checks).alias("checks_included"))


# Delivery state stated in SQL over the raw attempt log (DuckDB dialect).
DELIVERY_STATE_SQL = """
WITH a AS (
  SELECT *,
    CASE WHEN status_code < 300 THEN 'success'
         WHEN error_kind IN ('timeout', 'transport')
              OR status_code IN (408, 425, 429, 500, 502, 503, 504, 507, 509) THEN 'retryable'
         ELSE 'permanent' END AS outcome,
    row_number() OVER (PARTITION BY calendar_date, decision_version, channel, recipient
                       ORDER BY attempted_at, attempt_id) AS n,
    count(*) OVER (PARTITION BY calendar_date, decision_version, channel, recipient) AS total
  FROM delivery_attempts
), last_error AS (
  SELECT calendar_date, decision_version, channel, recipient,
         arg_max(error_message, n) AS last_error
  FROM a WHERE outcome <> 'success'
  GROUP BY ALL
)
SELECT a.calendar_date, a.decision_version, a.channel, a.recipient,
  CASE WHEN outcome = 'success' THEN 'sent'
       WHEN outcome = 'retryable' AND n < 3 THEN 'failed'
       ELSE 'abandoned' END AS status,
  CAST(total AS INTEGER) AS attempts,
  attempted_at AS last_attempt_at,
  CASE WHEN outcome = 'success' THEN attempted_at END AS sent_at,
  e.last_error
FROM a LEFT JOIN last_error e USING (calendar_date, decision_version, channel, recipient)
WHERE n = total
"""

# Unsent notifications idle for more than 180 minutes at the default clock (DuckDB dialect).
STALE_NOTIFICATIONS_SQL = f"""
WITH state AS ({DELIVERY_STATE_SQL})
SELECT calendar_date, decision_version, channel, recipient, status, attempts,
  CAST(floor(epoch(TIMESTAMPTZ '2027-03-01 00:00:00+00' - last_attempt_at) / 60) AS BIGINT) AS idle_minutes,
  status = 'failed' AND attempts < 3 AS retry_eligible,
  status = 'abandoned' AS terminal
FROM state
WHERE status <> 'sent' AND last_attempt_at < TIMESTAMPTZ '2027-03-01 00:00:00+00' - INTERVAL 180 MINUTE
"""
