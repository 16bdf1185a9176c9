"""The revenue-monitoring warehouse as one lazily built DataFrame graph.

``Warehouse`` reads the landed tables of one folder and exposes every
derived relation (typed orders, facts, rates, KPIs, scores, decisions,
lifecycle states, ...) as a cached property. Each property is a lazy plan:
nothing runs until a caller acts on a result, and relations shared by
several reports are defined once so Spark can reuse their exchanges.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revenue_signals import config, session
from revenue_signals.config import Settings
from revenue_signals.operators import actions as A
from revenue_signals.operators import decide as D
from revenue_signals.operators import delivery as DL
from revenue_signals.operators import detect as W
from revenue_signals.operators import evidence as E
from revenue_signals.operators import lifecycle as L
from revenue_signals.operators import operations as OP
from revenue_signals.operators import recovery as RC
from revenue_signals.operators import reviews as RV
from revenue_signals.operators import fx, kpi, orders
from revenue_signals.sources import rates as R
from revenue_signals.sources.codes import code_dimension
from revenue_signals.sources.envelopes import parse_feed_envelopes
from revenue_signals.sources.tables import read_table


class Warehouse:
    """Derived relations over the landed tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = Settings(),
                 as_of: str = "2027-03-01T00:00:00Z", landing: DataFrame | None = None,
                 run_recoveries: DataFrame | None = None, action_recoveries: DataFrame | None = None):
        self.spark = session.configure(spark)
        self.folder = folder
        self.settings = settings
        self.as_of_text = as_of
        self._landing = landing
        # What earlier maintenance recovered, on top of the landed state.
        self._run_recoveries, self._action_recoveries = run_recoveries, action_recoveries
        self._kept: set[str] = set()

    # -- raw tables ---------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name == "order_landing" and self._landing is not None:
            return self._landing
        landed = read_table(self.spark, self.folder, name)
        if name == "run_ledger" and self._run_recoveries is not None:
            return OP.apply_run_recovery(landed, self._run_recoveries)
        return landed

    @property
    def as_of(self):
        return F.lit(self.as_of_text).cast("timestamp")

    @property
    def as_of_date(self) -> str:
        return self.as_of_text[:10]

    def keep(self, name: str) -> "Warehouse":
        """Compute an order-sized relation once and read it from the shared checkpoint folder from then on.

        For queries that read it more than once: its compressed files take no memory from the executors, and
        each later read takes only the columns it needs. Call it before deriving other relations from it."""
        if name not in self._kept:
            df = getattr(self, name)
            path = f"{session.checkpoint_dir(self.spark).rstrip('/')}/{name}-{uuid.uuid4()}"
            df.write.parquet(path)
            self.__dict__[name] = self.spark.read.schema(df.schema).parquet(path)
            self._kept.add(name)
        return self

    # -- ingestion ------------------------------------------------------------
    @cached_property
    def codes(self) -> DataFrame:
        return code_dimension(self.table("code_lists"))

    @cached_property
    def typed(self) -> DataFrame:
        """Typed arrivals. Parsing costs far more than moving the payloads, and a file may hold any number of
        them in a block that a single task must read, so they are first dealt evenly over all tasks."""
        return orders.typed_orders(self.table("order_landing").repartition(session.shuffle_parts(self.spark), "ingestion_id"))

    @cached_property
    def validated(self) -> DataFrame:
        """Typed and validated arrivals; ``keep`` them where several stages read them."""
        return orders.validate_orders(self.typed, self.codes)

    @cached_property
    def facts(self) -> DataFrame:
        return orders.load_facts(self.validated)

    @cached_property
    def staging_status(self) -> DataFrame:
        self.keep("validated")
        return orders.settle_staging(self.validated, orders.load_facts(self.validated))

    # -- rates ----------------------------------------------------------------
    @cached_property
    def feed_rates(self) -> DataFrame:
        return R.parse_rate_feed(self.table("rate_feed"))

    @cached_property
    def identity_rates(self) -> DataFrame:
        return R.identity_usd_rates(self.spark, self.feed_rates)

    @cached_property
    def stored_rates(self) -> DataFrame:
        return self.feed_rates.drop("response_id").unionByName(self.identity_rates)

    @cached_property
    def rated(self) -> DataFrame:
        """Facts with the as-of rate and USD amounts."""
        return fx.attach_rates_asof(self.facts, self.feed_rates)

    @cached_property
    def same_day_rated(self) -> DataFrame:
        return fx.attach_rates_same_day(self.facts, self.feed_rates)

    # -- KPIs, detection, decisions --------------------------------------------
    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a small stage output to the shared checkpoint folder and read
        it back, cutting its lineage so later plans start from a table."""
        session.checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def daily(self) -> DataFrame:
        """The daily KPI series with each day's customers and units, materialized: one row per day whatever
        the order volume, and the starting table of every later stage."""
        return self.materialize(kpi.kpi_daily(self.rated, with_extras=True))

    @cached_property
    def kpi(self) -> DataFrame:
        """The daily KPI series."""
        return self.daily.select(*kpi.KPI_COLUMNS)

    @cached_property
    def scores(self) -> DataFrame:
        """Detector scores of every KPI day (materialized, one row per day)."""
        return self.materialize(W.detect_anomalies(self.kpi, settings=self.settings.detector))

    @cached_property
    def stored_scores(self) -> DataFrame:
        return W.stored_scores(self.scores)

    @cached_property
    def decided(self) -> DataFrame:
        """Decisions with impact, verdict and reason codes (all columns; materialized)."""
        return self.materialize(
            D.decisions(self.stored_scores, self.kpi, config.DECISION_VERSION, self.settings.thresholds))

    @cached_property
    def decisions(self) -> DataFrame:
        return self.decided.select(*D.DECISION_COLUMNS)

    # -- recovered orders -------------------------------------------------------------
    @cached_property
    def recovered(self) -> DataFrame:
        """Facts of landed orders, file envelopes and replayed dead letters, rated."""
        self.keep("validated")
        arrivals = orders.envelope_arrivals(parse_feed_envelopes(self.table("feed_envelopes")), self.codes)
        replays = RC.revalidated(self.validated, self.codes, self.as_of)
        return fx.attach_rates_asof(RC.consolidated_facts(self.validated, arrivals, replays), self.feed_rates)

    # -- explanations -----------------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        return E.evidence_history(self.kpi)

    @cached_property
    def packages(self) -> DataFrame:
        extras = self.daily.select("calendar_date", "customers_count", "units_sold")
        return E.evidence_packages(self.decided, self.kpi, extras, self.history)

    @cached_property
    def validated_responses(self) -> DataFrame:
        return E.validate_hypotheses(self.table("model_responses"), self.packages)

    @cached_property
    def hypotheses(self) -> DataFrame:
        """Stored hypotheses (first accepted response per key)."""
        return E.hypothesis_intake(self.validated_responses, self.decided)

    # -- notifications, reviews, actions -------------------------------------------------
    @cached_property
    def delivery(self) -> DataFrame:
        return DL.delivery_state(self.table("delivery_attempts"))

    @cached_property
    def review_log(self) -> DataFrame:
        """Every review command with its outcome (materialized)."""
        return self.materialize(L.review_log(self.table("review_items"), self.table("review_commands"),
                                             self.settings.operations.note_max_chars))

    @cached_property
    def review_folded(self) -> DataFrame:
        return L.review_states(self.table("review_items"), self.review_log)

    @cached_property
    def action_log(self) -> DataFrame:
        """Every action command with its outcome (materialized)."""
        return self.materialize(L.action_log(self.table("remediation_actions"), self.table("action_commands")))

    @cached_property
    def action_folded(self) -> DataFrame:
        states = L.action_states(self.table("remediation_actions"), self.action_log)
        return states if self._action_recoveries is None else A.apply_action_recovery(states, self._action_recoveries)

    @cached_property
    def review_ageing(self) -> DataFrame:
        return RV.review_ageing(self.review_folded, self.as_of, self.settings.operations)

    @cached_property
    def review_audit(self) -> DataFrame:
        return RV.review_audit(self.review_folded, self.decisions)

    @cached_property
    def remediation_audit(self) -> DataFrame:
        return A.remediation_audit(self.action_folded, self.review_folded, self.decisions)

    @cached_property
    def pending_execution(self) -> DataFrame:
        return A.pending_execution(self.action_folded)

    # -- operations -------------------------------------------------------------------------
    @cached_property
    def recovered_runs(self) -> DataFrame:
        return OP.recover_stale_runs(self.table("run_ledger"), self.as_of, self.settings.operations.stale_run_minutes)

    @cached_property
    def recovered_actions(self) -> DataFrame:
        return A.recover_stale_actions(self.action_folded, self.as_of, self.settings.operations.stale_action_minutes)

    @cached_property
    def stale_notifications(self) -> DataFrame:
        return DL.stale_notifications(self.delivery, self.as_of, self.settings.operations.stale_notification_minutes)

    @cached_property
    def replay_candidates(self) -> DataFrame:
        return OP.replay_candidates(self.staging_status, self.table("order_landing"))

    @cached_property
    def health(self) -> DataFrame:
        self.keep("staging_status")
        runs = self.table("run_ledger")
        day_ago = self.as_of - F.expr("INTERVAL 24 HOURS")
        ops = self.settings.operations
        landing = self.table("order_landing")
        conditions = {
            "stale_runs": self.recovered_runs,
            "abandoned_notifications": self.delivery.filter(F.col("status") == "abandoned"),
            "unknown_executions": self.action_folded.filter(F.col("status") == "execution_unknown"),
            "failed_runs_24h": runs.filter((F.col("status") == "failed") & (F.col("started_at") >= day_ago)
                                           & (F.col("started_at") <= self.as_of)),
            "stale_notifications": self.stale_notifications,
            "overdue_reviews": self.review_ageing.filter(F.col("band").isin("overdue", "critically_overdue")),
            "open_reviews": self.review_folded.filter(F.col("status").isin("pending", "in_review")),
            "proposed_actions": self.action_folded.filter(F.col("status") == "proposed"),
            "replayable_batches": self.replay_candidates,
            "purgeable_rows": OP.purge_plan_eligible(self.staging_status, landing, self.as_of, None,
                                                     ops.retention_days),
        }
        return OP.operational_health(self.spark, runs, self.as_of, conditions, ops)

    @cached_property
    def audit_stream(self) -> DataFrame:
        from revenue_signals.operators import reports
        return reports.audit_event_stream(DL.numbered_attempts(self.table("delivery_attempts")), self.review_log,
                                          self.action_log, self.hypotheses, self.recovered_runs, self.as_of)
