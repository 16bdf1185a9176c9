"""Every recovery that daily maintenance made between the commands.

A sweep moves actions that have been executing for too long to an unknown
outcome, and later commands meet that status. Sweeps are therefore commands of
their own in the ordered fold of ``lifecycle``: one age limit before a sweep, a
mark turns 'executing' into 'executing for long', and the sweep itself
moves only actions in that state. Only sweeps that a claim could make due enter
the fold, so its length follows the commands and not the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revenue_signals import config
from revenue_signals.operators import lifecycle as L

SWEEP_MINUTE = 9 * 60 + 30
LAST_SWEEP = "2027-02-28"
_DAY, _MINUTE = 86_400_000_000, 60_000_000
_LAST_ID = 2**63 - 1


def sweep_after(moment: Column, minute: int = SWEEP_MINUTE, *, strictly: bool = False) -> Column:
    """The first daily sweep at (or, ``strictly``, only after) a moment; ``minute`` counts from midnight UTC."""
    since = F.unix_micros(moment) - minute * _MINUTE
    day = F.floor(since / _DAY)
    days = day + 1 if strictly else F.when(since - day * _DAY == 0, day).otherwise(day + 1)
    return F.timestamp_micros((days * _DAY + minute * _MINUTE).cast("long"))


def _until(last: str, minute: int) -> Column:
    return F.lit(last).cast("date").cast("timestamp") + F.make_dt_interval(mins=F.lit(minute))


def run_recoveries(runs: DataFrame, stale_minutes: int = 120, minute: int = SWEEP_MINUTE, last: str = LAST_SWEEP) -> DataFrame:
    """Each run still open more than ``stale_minutes`` after its start, with the sweep that failed it."""
    swept = sweep_after(F.col("started_at") + F.make_dt_interval(mins=F.lit(stale_minutes)), minute, strictly=True)
    return runs.filter(F.col("status") == "running").select(
        F.lit("run").alias("kind"), F.col("run_id").alias("entity_id"), swept.alias("recovered_at"), F.lit(0).alias("late_results")).filter(
        F.col("recovered_at") <= _until(last, minute))


def action_recoveries(actions: DataFrame, commands: DataFrame, stale_minutes: int = 60, minute: int = SWEEP_MINUTE, last: str = LAST_SWEEP) -> DataFrame:
    """Each recovery of an action, with the results reported after it and refused.

    An action is recovered at most once per claim. Sweeps before its stored
    ``updated_at`` skip it, and an execution without a claim time is never
    recovered.
    """
    a = L.STATES_A_STATUS
    executing, unknown = (config.ACTION_STATUSES.index(s) * a for s in ("executing", "execution_unknown"))
    aged = (len(config.ACTION_STATUSES) + 1) * a  # executing for long; the next block is executing since an unknown time
    timeless, states = aged + a, aged + 2 * a
    age = F.make_dt_interval(mins=F.lit(stale_minutes))

    start = L.action_start()
    begun = F.when((F.col("status") == "executing") & F.col("last_claimed_at").isNull(), start - executing + timeless).otherwise(start)
    stored = actions.select("action_id", begun.cast("int").alias("_s0"), F.coalesce("updated_at", F.lit(0).cast("timestamp")).alias("_from"),
                            F.when(F.col("status") == "executing", F.col("last_claimed_at")).alias("_claimed"))
    given = commands.join(stored.select("action_id", "_s0"), "action_id")
    claims = commands.filter(F.col("command") == "claim").select("action_id", F.col("issued_at").alias("_at")).join(
        stored.select("action_id", "_s0", "_from"), "action_id").unionByName(
        stored.filter("_claimed is not null").select("action_id", F.col("_claimed").alias("_at"), "_s0", "_from"))
    due = claims.select("action_id", "_s0", sweep_after(F.greatest(F.col("_at") + age, F.col("_from")), minute).alias("_sweep")).filter(
        F.col("_sweep") <= _until(last, minute)).distinct()

    def moves(move: dict[int, int]) -> Column:
        return F.array(*[F.lit(move.get(s, s)) for s in range(states)])

    # What a command does when it meets each state: the state reached, or a negative number when it changes nothing.
    known = L.verdicts("action")
    met = F.concat(known, F.slice(known, executing + 1, a), F.slice(known, executing + 1, a))
    given = given.select("action_id", "command_id", "issued_at", "command", "_s0", met.alias("_met")).withColumn(
        "_t", F.transform("_met", lambda v, s: F.when(v >= 0, v).otherwise(s)))
    none = F.lit(None).cast("array<int>")
    # At equal times a sweep comes after the commands.
    marks = due.select("action_id", F.lit(_LAST_ID).alias("command_id"), (F.col("_sweep") - age).alias("issued_at"), F.lit("mark").alias("command"), "_s0",
                       none.alias("_met"), moves({executing + b: aged + b for b in range(a)}).alias("_t"))
    sweeps = due.select("action_id", F.lit(_LAST_ID).alias("command_id"), F.col("_sweep").alias("issued_at"), F.lit("sweep").alias("command"), "_s0",
                        none.alias("_met"), moves({aged + b: unknown + b for b in range(a)}).alias("_t"))
    folded = L.prefix_states(given.unionByName(marks).unionByName(sweeps), "action_id", F.col("_s0"))

    before = F.col("_before")
    recovered = folded.filter((F.col("command") == "sweep") & before.between(aged, aged + a - 1)).select(
        "action_id", "_i", F.col("issued_at").alias("recovered_at"))
    late = folded.filter((F.col("command") == "record_result") & before.between(unknown, unknown + a - 1) & (F.element_at("_met", before + 1) < -1)).select(
        "action_id", F.col("_i").alias("_late"))
    # An action has at most one recovery per attempt, so this join adds few rows. The latest recovery before a result is its own.
    owner = late.join(recovered, "action_id").filter("_i < _late").groupBy("action_id", "_late").agg(F.max("_i").alias("_i"))
    counted = owner.groupBy("action_id", "_i").agg(F.count(F.lit(1)).alias("_n"))
    return recovered.join(counted, ["action_id", "_i"], "left").select(
        F.lit("action").alias("kind"), F.col("action_id").alias("entity_id"), "recovered_at", F.coalesce("_n", F.lit(0)).cast("int").alias("late_results"))
