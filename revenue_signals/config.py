"""Business constants of the revenue monitor, gathered in one place.

Every job takes these as defaults and lets callers override them, so a
deployment can change a threshold or a calendar without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import ClassVar

# Valid business calendar (inclusive).
CALENDAR_FROM = "2025-01-01"
CALENDAR_TO = "2027-12-31"

# Currencies accepted at ingestion.
SUPPORTED_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "BRL")

# Currencies priced without minor units (zero decimal places).
ZERO_DECIMAL_CURRENCIES = ("JPY",)

# An as-of exchange rate may be at most this many days older than the order.
FX_MAX_AGE_DAYS = 7

# Detector and decision versions written by the default jobs.
DETECTOR_VERSION = "detector-v1"
DECISION_VERSION = "decision-v1"
#: Decisions over the recovered facts, stored beside the first ones.
RESTATED_VERSION = "decision-v1-restated"
#: Decisions whose money limits follow the business's size.
SCALED_VERSION = "decision-v3"
PROMPT_VERSION = "prompt-4"
MODEL_NAME = "textgen-large-2"


@dataclass(frozen=True)
class Signal:
    """One detector signal: a KPI column scored against its baseline."""

    name: str
    column: str
    weight: float
    # "percent": 100 * (x - m) / m; "absolute": x - m
    deviation: str


# Detector signals: name, KPI column, weight in the score, deviation kind.
SIGNALS = (
    Signal("revenue", "net_revenue_usd", 1.0, "percent"),
    Signal("aov", "average_order_value_usd", 0.5, "percent"),
    Signal("refund", "refund_rate", 0.5, "absolute"),
    Signal("orders", "orders_count", 0.5, "percent"),
)


@dataclass(frozen=True)
class DetectorSettings:
    """Robust-baseline detector parameters."""

    same_weekday_window: int = 8
    same_weekday_min: int = 6
    day_type_window: int = 20
    day_type_min: int = 10
    mad_scale: float = 1.4826
    mean_abs_dev_scale: float = 1.2533
    relative_floor: float = 0.05
    z_cap: float = 10.0
    z_free: float = 1.0
    anomaly_threshold: float = 2.5
    significant_z: float = 3.5


@dataclass(frozen=True)
class DecisionThresholds:
    """Business-impact thresholds of one decision version."""

    trivial_revenue_delta_usd: float = 1000
    material_revenue_delta_usd: float = 4000
    severe_revenue_delta_usd: float = 9000
    material_revenue_delta_pct: float = 20
    severe_revenue_delta_pct: float = 40
    refund_rate_spike_severe: float = 0.10
    aov_decline_pct_severe: float = 30
    orders_decline_pct_severe: float = 30
    multi_signal_min_count: int = 3

    #: The median trading day for which the money limits were set.
    typical_day_usd: ClassVar[int] = 11146

    def as_dict(self) -> dict[str, float]:
        return {k: getattr(self, k) for k in self.__dataclass_fields__ if k != "typical_day_usd"}


# Decision reason vocabulary (12 codes).
REASON_CODES = (
    "STATISTICAL_ANOMALY",
    "HIGH_REVENUE_IMPACT",
    "INSUFFICIENT_BUSINESS_IMPACT",
    "BUSINESS_IMPACT_UNAVAILABLE",
    "SEVERE_REFUND_SPIKE",
    "SEVERE_AOV_DECLINE",
    "HIGH_ORDER_VOLUME_DECLINE",
    "MULTI_SIGNAL_EVENT",
    "CRITICAL_COMBINED_IMPACT",
    "INSUFFICIENT_HISTORY",
    "INCOMPLETE_KPI",
    "NORMAL_VARIATION",
)

SEVERITIES = ("none", "minor", "major", "critical")
ROUTINGS = ("no_action", "auto_notify", "human_review")

# Review queue vocabulary.
REVIEW_STATUSES = ("pending", "in_review", "resolved", "dismissed", "approved")
REVIEW_RESOLUTIONS = ("confirmed", "false_positive", "expected_business_variation", "requires_follow_up")
APPROVAL_RESOLUTIONS = ("confirmed", "requires_follow_up")

# Remediation vocabulary.
ACTION_STATUSES = (
    "proposed", "approved", "rejected", "cancelled", "executing", "executed", "failed", "execution_unknown",
)
ACTION_TYPES = ("create_investigation", "request_operations_review", "request_refund_review")
MAX_ACTION_ATTEMPTS = 3

# Action policy, version 1: which severities may request which action.
ACTION_POLICY = {
    "create_investigation": ("critical", "major"),
    "request_operations_review": ("critical", "major"),
    "request_refund_review": ("critical",),
}

# Notification delivery.
NOTIFICATION_CHANNEL = "webhook"
NOTIFICATION_RECIPIENTS = ("ops-alerts", "finance-desk", "regional-leads", "exec-digest")
MAX_DELIVERY_ATTEMPTS = 3
# HTTP statuses treated as retryable delivery failures.
RETRYABLE_HTTP_STATUSES = (408, 425, 429, 500, 502, 503, 504, 507, 509)
RETRYABLE_ERROR_KINDS = ("timeout", "transport")

# Pipeline sources in the run ledger.
PIPELINE_SOURCES = (
    "orders_ingestion", "fx_rate_sync", "kpi_refresh", "anomaly_detection", "anomaly_decision",
    "root_cause_analysis", "notification_routing", "remediation_execution", "ingestion_replay",
)
RUN_STATUSES = ("running", "success", "partial", "failed")


@dataclass(frozen=True)
class OperationalSettings:
    """Timeouts and retention of the operational jobs."""

    stale_run_minutes: int = 120
    stale_action_minutes: int = 60
    stale_notification_minutes: int = 180
    retry_backoff_minutes: int = 30
    retention_days: int = 90
    review_warning_hours: float = 24
    review_overdue_hours: float = 72
    review_critical_hours: float = 168
    ingestion_max_age_hours: float = 6
    default_max_age_hours: float = 36
    cold_start_days: int = 180
    replay_attempts: int = 3
    note_max_chars: int = 4000
    error_excerpt_chars: int = 120


@dataclass(frozen=True)
class Settings:
    """All tunables of one deployment."""

    detector: DetectorSettings = field(default_factory=DetectorSettings)
    thresholds: DecisionThresholds = field(default_factory=DecisionThresholds)
    operations: OperationalSettings = field(default_factory=OperationalSettings)
