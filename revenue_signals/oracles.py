"""Independent statements of some query results, in DuckDB SQL.

Each statement reads the landed tables as views named after them and
returns the same rows as the Spark query of the same name. The SQL lives
beside the Spark code it restates; this module only gathers it.
"""

from __future__ import annotations

from revenue_signals.operators.actions import ACTION_POLICY_SQL, RECONCILE_ACTIONS_SQL
from revenue_signals.operators.delivery import DELIVERY_STATE_SQL, STALE_NOTIFICATIONS_SQL
from revenue_signals.operators.operations import (
    CLOSE_FAILED_RUNS_SQL,
    CONSTRAINT_AUDIT_SQL,
    INGESTION_WINDOW_SQL,
    RECOVER_STALE_RUNS_SQL,
    RUN_HISTORY_BY_SOURCE_SQL,
)
from revenue_signals.sources.codes import CODE_LIST_UPSERT_SQL
from revenue_signals.sources.rates import IDENTITY_USD_RATES_SQL

ORACLE_SQL: dict[str, str] = {
    "delivery_state": DELIVERY_STATE_SQL,
    "recover_stale_runs": RECOVER_STALE_RUNS_SQL,
    "close_failed_runs": CLOSE_FAILED_RUNS_SQL,
    "ingestion_window": INGESTION_WINDOW_SQL,
    "run_history_by_source": RUN_HISTORY_BY_SOURCE_SQL,
    "code_list_upsert": CODE_LIST_UPSERT_SQL,
    "identity_usd_rates": IDENTITY_USD_RATES_SQL,
    "action_policy": ACTION_POLICY_SQL,
    "stale_notifications": STALE_NOTIFICATIONS_SQL,
    "reconcile_actions": RECONCILE_ACTIONS_SQL,
    "constraint_audit": CONSTRAINT_AUDIT_SQL,
}
