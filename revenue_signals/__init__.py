"""Revenue monitoring on Spark: order ingestion, currency conversion, daily
KPIs, robust anomaly detection, rule-based decisions, explanations,
notifications, reviews, remediation and operational reporting."""

__version__ = "0.1.0"
