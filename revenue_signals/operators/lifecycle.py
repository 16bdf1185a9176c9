"""Review and remediation-action state machines.

Commands are applied per entity in (issued_at, command_id) order, starting
from the stored state. Whether a command is accepted depends on the state
that the earlier *accepted* commands produced, so this is an ordered fold.

The fold is computed without gathering any entity's commands in one place.
Each machine has a small, finite state space, so every command is a
function from states to states, written as a vector ``t`` with ``t[s]`` the
state after the command when it meets state ``s`` (a refused command maps
``s`` to itself). Composition of such vectors is associative, so an
entity's log is cut into blocks of ``BLOCK`` commands: each block becomes one
vector, the vectors of all earlier blocks are composed by pointer doubling
(one self-join on (entity, block) per round), and each block's commands are
then applied in order from the state in which it begins. An entity holding a
third of all commands is spread over many tasks like any other: positions
come from a range-partitioned global sort, and the joins key on (entity,
block).

With the state before each command known, its outcome (accepted, refused
with a reason, or a no-op) is a row-local expression, and the final entity
state is an aggregation over its accepted commands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revenue_signals import config, session

LOG_COLUMNS = ["command_id", "command", "actor", "issued_at", "from_status", "to_status", "accepted", "noop",
               "reason"]


def _blank(c: Column) -> Column:
    return F.coalesce(F.trim(c), F.lit("")) == ""


def _materialize(df: DataFrame) -> DataFrame:
    session.checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def positions(commands: DataFrame, key: str) -> DataFrame:
    """Add ``_i``, each command's 1-based position within its entity in
    (issued_at, command_id) order, without a window per entity.

    A range-partitioned global sort spreads even a very large entity over
    several partitions; each row's global index is its partition's offset
    (from per-partition counts, one small table) plus its place in the
    partition, and an entity's positions count from its smallest index.
    """
    order = [key, "issued_at", "command_id"]
    parts = session.shuffle_parts(commands.sparkSession)
    ranged = commands.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumns({
        "_part": F.spark_partition_id(),
        # Increases by one per row within a partition, in sorted order.
        "_row": F.monotonically_increasing_id(),
    })
    ranged = _materialize(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = counts.select("_part", "_first", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_offset"))
    indexed = ranged.join(F.broadcast(offsets), "_part").withColumn(
        "_g", F.coalesce("_offset", F.lit(0)) + F.col("_row") - F.col("_first"))
    start = indexed.groupBy(key).agg(F.min("_g").alias("_g0"))
    return indexed.join(start, key).withColumn("_i", (F.col("_g") - F.col("_g0") + 1).cast("int")).drop(
        "_part", "_row", "_first", "_offset", "_g", "_g0")


# Commands applied in one pass; longer logs are several such blocks.
BLOCK = 64


def prefix_states(commands: DataFrame, key: str, start: Column) -> DataFrame:
    """Number each entity's commands and find the state before each one.

    ``commands`` carries ``_t`` (transition vector, array<int>) and
    ``_s0`` (the entity's start state). Adds ``_i`` (1-based position in
    (issued_at, command_id) order) and ``_before`` (state before the command).
    """
    numbered = positions(commands, key).withColumn("_b", F.floor((F.col("_i") - 1) / BLOCK).cast("int"))
    cmds = _materialize(numbered)
    blocks = _materialize(cmds.groupBy(key, "_b").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_i").alias("i"), F.col("_t").alias("t")))).alias("_seq"),
        F.first("_s0").alias("_s0")))
    # What a whole block does to each state; then, by doubling, what all blocks up to it do.
    identity = F.transform(F.element_at("_seq", 1)["t"], lambda _, s: s)
    whole = F.aggregate("_seq", identity, lambda p, x: F.transform(p, lambda s: F.element_at(x["t"], s + 1)))
    prefix = blocks.select(key, "_b", whole.alias("_p"))
    count, reach = (blocks.agg(F.max("_b")).first()[0] or 0) + 1, 1
    while reach < count:
        earlier = prefix.select(key, (F.col("_b") + reach).alias("_b"), F.col("_p").alias("_q"))
        combined = F.when(F.col("_q").isNull(), F.col("_p")).otherwise(
            F.transform("_q", lambda s: F.element_at(F.col("_p"), s + 1)))
        prefix = _materialize(prefix.join(earlier, [key, "_b"], "left").select(key, "_b", combined.alias("_p")))
        reach *= 2
    previous = prefix.select(key, (F.col("_b") + 1).alias("_b"), F.col("_p").alias("_prev"))
    begun = blocks.join(previous, [key, "_b"], "left").withColumn(
        "_begin", F.coalesce(F.element_at("_prev", F.col("_s0") + 1), F.col("_s0")).cast("int"))
    init = F.struct(F.col("_begin").alias("state"), F.array().cast("array<struct<_i:int,_before:int>>").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        return F.struct(F.element_at(x["t"], acc["state"] + 1).cast("int").alias("state"),
                        F.concat(acc["out"], F.array(F.struct(x["i"].cast("int").alias("_i"),
                                                              acc["state"].alias("_before")))).alias("out"))

    befores = begun.select(key, F.inline(F.aggregate("_seq", init, step)["out"]))
    return cmds.drop("_b").join(befores, [key, "_i"])


def _index_of(status: Column, states: tuple[str, ...]) -> Column:
    """Position of ``status`` in ``states``; unknown statuses map to the last slot."""
    expr = F.lit(len(states))
    for i, name in reversed(list(enumerate(states))):
        expr = F.when(status == name, F.lit(i)).otherwise(expr)
    return expr


def _name_of(index: Column, states: tuple[str, ...], stored: Column) -> Column:
    expr = stored
    for i, name in reversed(list(enumerate(states))):
        expr = F.when(index == i, F.lit(name)).otherwise(expr)
    return expr


# -- reviews ------------------------------------------------------------------------------

REVIEW_STATES = config.REVIEW_STATUSES  # pending, in_review, resolved, dismissed, approved (+ any other)
REVIEW_COMMANDS = ("claim", "release", "resolve", "dismiss", "approve")
# Allowed review transitions: (from status, command) -> to status.
REVIEW_MOVES = {
    ("pending", "claim"): "in_review",
    ("pending", "dismiss"): "dismissed",
    ("in_review", "release"): "pending",
    ("in_review", "resolve"): "resolved",
    ("in_review", "dismiss"): "dismissed",
    ("in_review", "approve"): "approved",
}


def _review_rejection(cmd: Column, actor: Column, resolution: Column, moved: Column) -> Column:
    """First failing check of a review command in a state (``moved`` is NULL
    when the transition is not allowed), or NULL when accepted."""
    is_end = cmd.isin("resolve", "dismiss", "approve")
    return (F.when(~F.coalesce(cmd.isin(*REVIEW_COMMANDS), F.lit(False)), F.lit("unknown_command"))
            .when(_blank(actor), F.lit("missing_actor"))
            .when(moved.isNull(), F.lit("transition_not_allowed"))
            .when(is_end & ~F.coalesce(resolution.isin(*config.REVIEW_RESOLUTIONS), F.lit(False)),
                  F.lit("resolution_required"))
            .when((cmd == "approve") & ~F.coalesce(resolution.isin(*config.APPROVAL_RESOLUTIONS), F.lit(False)),
                  F.lit("approval_resolution")))


def _review_target(state: int, cmd: Column) -> Column:
    """Target status index of ``cmd`` from the state with index ``state`` (NULL if not allowed)."""
    name = REVIEW_STATES[state] if state < len(REVIEW_STATES) else None
    expr = F.lit(None).cast("int")
    for (frm, c), to in REVIEW_MOVES.items():
        if frm == name:
            expr = F.when(cmd == c, F.lit(REVIEW_STATES.index(to))).otherwise(expr)
    return expr


def review_log(items: DataFrame, commands: DataFrame, note_max_chars: int = 4000) -> DataFrame:
    """Every command with its outcome, for commands naming a stored review
    (others are refused as unknown, see ``events.refusal_log``)."""
    n = len(REVIEW_STATES) + 1
    cmd, actor, res = F.col("command"), F.col("actor"), F.col("resolution")
    vector = []
    for s in range(n):
        target = _review_target(s, cmd)
        ok = _review_rejection(cmd, actor, res, target).isNull()
        vector.append(F.when(ok, target).otherwise(F.lit(s)))
    start = items.select("review_id", _index_of(F.col("status"), REVIEW_STATES).alias("_s0"),
                         F.col("status").alias("_stored"))
    cmds = commands.withColumn("note", F.substring("note", 1, note_max_chars)).join(start, "review_id")
    folded = prefix_states(cmds.withColumn("_t", F.array(*vector)), "review_id", F.col("_s0"))
    before = F.col("_before")
    target = F.lit(None).cast("int")
    for s in range(n):
        target = F.when(before == s, _review_target(s, cmd)).otherwise(target)
    reason = _review_rejection(cmd, actor, res, target)
    after = F.when(reason.isNull(), target).otherwise(before)
    return folded.select(
        "review_id", "command_id", "command", "actor", "issued_at", "resolution", "note", "_i",
        _name_of(before, REVIEW_STATES, F.col("_stored")).alias("from_status"),
        _name_of(after, REVIEW_STATES, F.col("_stored")).alias("to_status"),
        reason.isNull().alias("accepted"), F.lit(False).alias("noop"), reason.alias("reason"),
    )


REVIEW_STATE_COLUMNS = ["review_id", "status", "assigned_to", "claimed_at", "resolution", "updated_at",
                        "accepted_commands", "refused_commands"]


def review_states(items: DataFrame, log: DataFrame) -> DataFrame:
    """Final review states from the stored rows and the command log."""
    order = F.struct("issued_at", "command_id")
    acc = F.col("accepted")
    assign = F.when(acc & F.col("command").isin("claim", "release"), order)
    end = acc & F.col("command").isin("resolve", "dismiss", "approve")
    agg = log.groupBy("review_id").agg(
        F.count_if(acc).cast("int").alias("_accepted"),
        F.count_if(~acc).cast("int").alias("_refused"),
        F.max_by("to_status", F.when(acc, order)).alias("_status"),
        F.max_by(F.struct(F.when(F.col("command") == "claim", F.col("actor")).alias("who"),
                          F.when(F.col("command") == "claim", F.col("issued_at")).alias("at")), assign).alias("_assign"),
        F.max(assign).isNotNull().alias("_assigned_changed"),
        F.max_by("resolution", F.when(end, order)).alias("_resolution"),
        F.max(F.when(end, F.col("issued_at"))).alias("closed_at"),
        F.max(F.when(acc, F.col("issued_at"))).alias("_updated"),
        F.max_by("command", F.when(acc, order)).alias("last_command"),
    )
    df = items.join(agg, "review_id", "left")
    changed = F.coalesce("_assigned_changed", F.lit(False))
    return df.select(
        "review_id", "calendar_date", "decision_version", "severity", "created_at",
        F.coalesce("_status", "status").alias("status"),
        F.when(changed, F.col("_assign.who")).otherwise(F.col("assigned_to")).alias("assigned_to"),
        F.when(changed, F.col("_assign.at")).otherwise(F.col("claimed_at")).alias("claimed_at"),
        F.coalesce("_resolution", "resolution").alias("resolution"),
        F.coalesce("_updated", "updated_at").alias("updated_at"),
        F.coalesce("_accepted", F.lit(0)).alias("accepted_commands"),
        F.coalesce("_refused", F.lit(0)).alias("refused_commands"),
        "last_command", "closed_at",
    )


def review_fold(items: DataFrame, commands: DataFrame, note_max_chars: int = 4000) -> DataFrame:
    """Review states after applying their commands in order."""
    return review_states(items, review_log(items, commands, note_max_chars))


# -- remediation actions -------------------------------------------------------------------

ACTION_STATES = config.ACTION_STATUSES  # proposed .. execution_unknown (+ any other)
ACTION_COMMANDS = ("authorize", "reject", "cancel", "claim", "record_result", "reconcile")
_BUCKETS = config.MAX_ACTION_ATTEMPTS + 1  # attempt counts 0, 1, 2 and "3 or more"


def _action_move(status: str | None, attempts: int, c: dict[str, Column]) -> tuple[Column, Column]:
    """(target status name or NULL, is_noop) of a command meeting (status, attempts)."""
    cmd, outcome = c["command"], c["outcome"]
    has_reason, has_evidence = ~_blank(c["reason"]), ~_blank(c["evidence"])
    none = F.lit(None).cast("string")
    target, noop = none, F.lit(False)
    if status == "proposed":
        target = (F.when(cmd == "authorize", F.lit("approved"))
                  .when((cmd == "reject") & has_reason, F.lit("rejected"))
                  .when((cmd == "cancel") & has_reason, F.lit("cancelled")))
    elif status == "approved":
        target = (F.when(cmd == "claim", F.lit("executing"))
                  .when((cmd == "cancel") & has_reason, F.lit("cancelled")))
        noop = cmd == "authorize"
    elif status == "executing":
        target = (F.when((cmd == "record_result") & (outcome == "success"), F.lit("executed"))
                  .when((cmd == "record_result") & outcome.isin("retryable_failure", "permanent_failure"),
                        F.lit("failed")))
    elif status == "failed":
        claim = F.lit("executing") if attempts < config.MAX_ACTION_ATTEMPTS else none
        target = F.when(cmd == "claim", claim).when((cmd == "cancel") & has_reason, F.lit("cancelled"))
    elif status == "execution_unknown":
        target = (F.when((cmd == "reconcile") & outcome.isin("executed", "failed") & has_evidence, outcome)
                  .when((cmd == "cancel") & has_reason, F.lit("cancelled")))
    elif status == "executed":
        noop = cmd == "claim"
    return target, F.coalesce(noop, F.lit(False))


def _action_rejection(c: dict[str, Column], target: Column, noop: Column) -> Column:
    cmd = c["command"]
    return (F.when(~F.coalesce(cmd.isin(*ACTION_COMMANDS), F.lit(False)), F.lit("unknown_command"))
            .when(_blank(c["actor"]), F.lit("missing_actor"))
            .when(noop, F.lit(None))
            .when(cmd.isin("reject", "cancel") & _blank(c["reason"]) & target.isNull(), F.lit("reason_required"))
            .when(target.isNull(), F.lit("transition_not_allowed")))


def _state_index(status_index: int, bucket: int) -> int:
    return status_index * _BUCKETS + bucket


def _action_arguments() -> dict[str, Column]:
    """The columns that decide what an action command does, and the list of statuses."""
    return {k: F.col(k) for k in ("command", "actor", "reason", "outcome", "evidence")} | {"statuses": F.array(*[F.lit(s) for s in ACTION_STATES])}


def _action_judged(status: str | None, bucket: int, c: dict[str, Column]) -> tuple[Column, Column, Column]:
    """(status it leads to, whether the command is accepted, whether it is a no-op) of a command meeting a state."""
    target, noop = _action_move(status, bucket, c)
    rejected = _action_rejection(c, target, noop)
    return target, rejected.isNull() & ~noop, rejected.isNull() & noop


def _action_reached(status: str | None, bucket: int, target: Column, c: dict[str, Column]) -> Column:
    """The state reached by an accepted command; a claim uses up an attempt."""
    attempts = min(bucket + 1, _BUCKETS - 1) if status in ("approved", "failed") else bucket
    return ((F.array_position(c["statuses"], target) - 1) * _BUCKETS + attempts).cast("int")


STATES_A_STATUS = _BUCKETS


def review_start() -> Column:
    """The state of a stored review: its status."""
    return _index_of(F.col("status"), REVIEW_STATES)


def action_start() -> Column:
    """The state of a stored action: its status and the attempts it has used."""
    used = F.least(F.greatest(F.col("attempt_count"), F.lit(0)), F.lit(_BUCKETS - 1))
    return _index_of(F.col("status"), ACTION_STATES) * _BUCKETS + used


def verdicts(kind: str) -> Column:
    """What a command does in every state it can meet, one number a state: the state reached if it is accepted, -1 if
    it changes nothing, else -2 minus the refusal's place in ``events.REFUSALS``."""
    from revenue_signals.operators import events

    refusals = F.array(*[F.lit(r) for r in events.REFUSALS])

    def refused(reason: Column) -> Column:
        return (-1 - F.array_position(refusals, reason)).cast("int")

    found = []
    if kind == "review":
        for s, status in enumerate([*REVIEW_STATES, None]):
            target = _review_target(s, F.col("command"))
            accepted = _review_rejection(F.col("command"), F.col("actor"), F.col("resolution"), target).isNull()
            found.append(F.when(accepted, target).otherwise(refused(events.review_refusal(F.lit(status)))))
        return F.array(*found)
    c = _action_arguments()
    for status in [*ACTION_STATES, None]:
        number, judged = refused(events.action_refusal(F.lit(status))), {}
        for attempts in range(_BUCKETS):
            spent = status == "failed" and attempts >= config.MAX_ACTION_ATTEMPTS
            if spent not in judged:  # attempts decide nothing else
                judged[spent] = _action_judged(status, attempts, c)
            target, accepted, noop = judged[spent]
            found.append(F.when(accepted, _action_reached(status, attempts, target, c)).when(noop, F.lit(-1)).otherwise(number))
    return F.array(*found)


def action_log(actions: DataFrame, commands: DataFrame) -> DataFrame:
    """Every command on a stored action with its outcome (accepted, refused
    with a reason, or a no-op). Retry budgets count against the stored
    attempt count plus accepted claims."""
    statuses = list(ACTION_STATES) + [None]
    c = _action_arguments()
    vector = []
    for si, status in enumerate(statuses):
        for b in range(_BUCKETS):
            target, ok, _ = _action_judged(status, b, c)
            vector.append(F.when(ok, _action_reached(status, b, target, c)).otherwise(F.lit(_state_index(si, b))))
    start = actions.select("action_id", action_start().alias("_s0"), F.col("status").alias("_stored"))
    cmds = commands.join(start, "action_id")
    folded = prefix_states(cmds.withColumn("_t", F.array(*vector)), "action_id", F.col("_s0"))
    before = F.col("_before")
    status_before = F.floor(before / _BUCKETS).cast("int")
    bucket_before = (before % _BUCKETS).cast("int")
    target, noop = F.lit(None).cast("string"), F.lit(False)
    for si, status in enumerate(statuses):
        for b in range(_BUCKETS):
            t, n = _action_move(status, b, c)
            here = (status_before == si) & (bucket_before == b)
            target = F.when(here, t).otherwise(target)
            noop = F.when(here, n).otherwise(noop)
    folded = folded.withColumns({"_target": target, "_noop": noop})
    reason = _action_rejection(c, F.col("_target"), F.col("_noop"))
    accepted = reason.isNull() & ~F.col("_noop")
    from_status = _name_of(status_before, ACTION_STATES, F.col("_stored"))
    return folded.select(
        "action_id", "command_id", "command", "actor", "issued_at", F.col("reason").alias("given_reason"), "outcome",
        "evidence", "_i",
        from_status.alias("from_status"),
        F.when(accepted, F.col("_target")).otherwise(from_status).alias("to_status"),
        accepted.alias("accepted"), F.col("_noop").alias("noop"), reason.alias("reason"),
    )


ACTION_STATE_COLUMNS = ["action_id", "status", "attempt_count", "authorized_by", "authorized_at", "last_claimed_at",
                        "accepted_commands", "refused_commands", "successes"]


def action_states(actions: DataFrame, log: DataFrame) -> DataFrame:
    """Final action states from the stored rows and the command log."""
    order = F.struct("issued_at", "command_id")
    acc = F.col("accepted")
    # A success is an executor's accepted success result; settling an unknown
    # outcome by reconciliation changes the status but records no attempt.
    success = acc & (F.col("command") == "record_result") & (F.col("to_status") == "executed")
    agg = log.groupBy("action_id").agg(
        F.count_if(acc).cast("int").alias("_accepted"),
        F.count_if(F.col("reason").isNotNull()).cast("int").alias("_refused"),
        F.max_by("to_status", F.when(acc, order)).alias("_status"),
        F.count_if(acc & (F.col("command") == "claim")).cast("int").alias("_claims"),
        F.max_by(F.struct("actor", "issued_at"), F.when(acc & (F.col("command") == "authorize"), order)).alias("_auth"),
        F.max(F.when(acc & (F.col("command") == "claim"), F.col("issued_at"))).alias("_claimed"),
        F.max(F.when(acc, F.col("issued_at"))).alias("_updated"),
        F.count_if(success).cast("int").alias("_successes"),
        F.max(F.when(success, F.col("issued_at"))).alias("success_at"),
    )
    df = actions.join(agg, "action_id", "left")
    return df.select(
        "action_id", "review_id", "calendar_date", "decision_version", "severity", "action_type",
        F.coalesce("_status", "status").alias("status"),
        (F.col("attempt_count") + F.coalesce("_claims", F.lit(0))).cast("int").alias("attempt_count"),
        F.coalesce("_auth.actor", "authorized_by").alias("authorized_by"),
        F.coalesce("_auth.issued_at", "authorized_at").alias("authorized_at"),
        F.coalesce("_claimed", "last_claimed_at").alias("last_claimed_at"),
        F.coalesce("_updated", "updated_at").alias("updated_at"),
        F.coalesce("_accepted", F.lit(0)).alias("accepted_commands"),
        F.coalesce("_refused", F.lit(0)).alias("refused_commands"),
        F.coalesce("_successes", F.lit(0)).alias("successes"),
        "success_at",
    )


def action_fold(actions: DataFrame, commands: DataFrame) -> DataFrame:
    """Action states after applying their commands in order."""
    return action_states(actions, action_log(actions, commands))
