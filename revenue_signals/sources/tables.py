"""Raw warehouse inputs, read with explicit schemas.

Each landed table is one Parquet dataset named after the table inside a
warehouse folder. Reading with a declared schema means a producer that
adds or retypes a column fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    "order_landing": "ingestion_id bigint, batch_id string, received_at timestamp, source_payload string",
    "feed_envelopes": (
        "envelope_id bigint, source string, window_from date, window_to date, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "rate_feed": (
        "response_id bigint, currency string, fetched_at timestamp, window_from date, window_to date, body string"
    ),
    "code_lists": "kind string, code string, label string, code_id int, updated_at timestamp",
    "run_ledger": (
        "run_id bigint, execution_id string, source string, batch_id string, window_from date, window_to date, "
        "started_at timestamp, finished_at timestamp, status string, error_message string"
    ),
    "run_errors": (
        "error_id bigint, occurred_at timestamp, workflow_name string, execution_id string, node_name string, "
        "error_message string, error_stack string"
    ),
    "model_responses": (
        "response_id bigint, calendar_date date, decision_version string, prompt_version string, "
        "model_name string, received_at timestamp, body string"
    ),
    "delivery_attempts": (
        "attempt_id bigint, calendar_date date, decision_version string, channel string, recipient string, "
        "attempted_at timestamp, status_code int, error_kind string, error_message string"
    ),
    "review_items": (
        "review_id bigint, calendar_date date, decision_version string, severity string, status string, "
        "assigned_to string, claimed_at timestamp, resolution string, created_at timestamp, updated_at timestamp"
    ),
    "review_commands": (
        "command_id bigint, review_id bigint, command string, actor string, resolution string, note string, "
        "issued_at timestamp"
    ),
    "remediation_actions": (
        "action_id bigint, review_id bigint, calendar_date date, decision_version string, severity string, "
        "action_type string, status string, attempt_count int, proposed_by string, proposed_at timestamp, "
        "authorized_by string, authorized_at timestamp, last_claimed_at timestamp, updated_at timestamp"
    ),
    "action_commands": (
        "command_id bigint, action_id bigint, command string, actor string, reason string, outcome string, "
        "evidence string, issued_at timestamp"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
