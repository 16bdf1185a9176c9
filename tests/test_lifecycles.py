"""Review and action state machines, and webhook delivery state."""

from __future__ import annotations

import datetime as dt

from revenue_signals.operators import delivery as DL
from revenue_signals.operators import lifecycle as L

T = dt.datetime(2026, 7, 1, 9, 0, 0)
ITEM_SCHEMA = ("review_id bigint, calendar_date date, decision_version string, severity string, status string, "
               "assigned_to string, claimed_at timestamp, resolution string, created_at timestamp, "
               "updated_at timestamp")
CMD_SCHEMA = ("command_id bigint, review_id bigint, command string, actor string, resolution string, note string, "
              "issued_at timestamp")


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


def review(rid, status="pending", assigned=None):
    return (rid, dt.date(2026, 6, 30), "decision-v1", "major", status, assigned, None, None, T, T)


def test_review_transitions(spark):
    items = spark.createDataFrame([review(1), review(2), review(3, "in_review", "ann"), review(4)], ITEM_SCHEMA)
    cmds = spark.createDataFrame([
        (10, 1, "claim", "bob", None, None, at(1)),
        (11, 1, "approve", "bob", "false_positive", None, at(2)),  # approval needs confirmed or follow-up
        (12, 1, "approve", "bob", "confirmed", "x" * 5000, at(3)),
        (13, 1, "release", "bob", None, None, at(4)),  # end state: refused
        (20, 2, "resolve", "amy", "confirmed", None, at(1)),  # pending cannot resolve
        (21, 2, "dismiss", " ", "false_positive", None, at(2)),  # blank actor
        (22, 2, "dismiss", "amy", "nonsense", None, at(3)),  # resolution outside the vocabulary
        (23, 2, "escalate", "amy", None, None, at(4)),  # unknown word
        (30, 3, "release", "ann", None, None, at(1)),
        (31, 3, "claim", "cat", None, None, at(1)),  # same time: command id breaks the tie
        (40, 99, "claim", "dan", None, None, at(1)),  # names no review
    ], CMD_SCHEMA)
    folded = {r.review_id: r for r in L.review_fold(items, cmds).collect()}
    assert (folded[1].status, folded[1].resolution, folded[1].accepted_commands, folded[1].refused_commands) == \
        ("approved", "confirmed", 2, 2)
    assert folded[1].updated_at == at(3) and folded[1].assigned_to == "bob"
    assert (folded[2].status, folded[2].accepted_commands, folded[2].refused_commands) == ("pending", 0, 4)
    assert (folded[3].status, folded[3].assigned_to, folded[3].claimed_at) == ("in_review", "cat", at(1))
    assert (folded[4].status, folded[4].updated_at) == ("pending", T)
    assert set(folded) == {1, 2, 3, 4}
    log = L.review_log(items, cmds).filter("review_id = 2").orderBy("issued_at", "command_id").collect()
    assert [r.reason for r in log] == ["transition_not_allowed", "missing_actor", "resolution_required",
                                       "unknown_command"]


ACTION_SCHEMA = ("action_id bigint, review_id bigint, calendar_date date, decision_version string, severity string, "
                 "action_type string, status string, attempt_count int, proposed_by string, proposed_at timestamp, "
                 "authorized_by string, authorized_at timestamp, last_claimed_at timestamp, updated_at timestamp")
ACMD_SCHEMA = ("command_id bigint, action_id bigint, command string, actor string, reason string, outcome string, "
               "evidence string, issued_at timestamp")


def action(aid, status="proposed", attempts=0):
    return (aid, 1, dt.date(2026, 6, 30), "decision-v1", "major", "create_investigation", status, attempts, "p", T,
            None, None, None, T)


def test_long_command_log_matches_step_by_step(spark):
    # One entity with many commands: the doubling fold must agree with a plain
    # step-by-step replay of the same machine.
    rows, state, expect_accepted = [], "pending", 0
    moves = {("pending", "claim"): "in_review", ("in_review", "release"): "pending"}
    for i in range(1, 301):
        cmd = ["claim", "release", "claim", "claim", "release"][i % 5]
        rows.append((i, 1, cmd, "ann", None, None, at(i)))
        if (state, cmd) in moves:
            state = moves[(state, cmd)]
            expect_accepted += 1
    items = spark.createDataFrame([review(1)], ITEM_SCHEMA)
    out = L.review_fold(items, spark.createDataFrame(rows, CMD_SCHEMA)).collect()[0]
    assert (out.status, out.accepted_commands, out.refused_commands) == (state, expect_accepted, 300 - expect_accepted)


ATTEMPT_SCHEMA = ("attempt_id bigint, calendar_date date, decision_version string, channel string, recipient string, "
                  "attempted_at timestamp, status_code int, error_kind string, error_message string")


def test_delivery_state(spark):
    d = dt.date(2026, 6, 30)

    def att(aid, who, minute, code, kind=None, msg=None):
        return (aid, d, "decision-v1", "webhook", who, at(minute), code, kind, msg)

    attempts = spark.createDataFrame([
        att(1, "a", 1, 503, None, "busy"), att(2, "a", 2, 200),
        att(3, "b", 1, None, "timeout", "t1"), att(4, "b", 2, 429, None, "slow"),
        att(5, "c", 1, None, "timeout", "t"), att(6, "c", 2, 500, None, "e"), att(7, "c", 3, 502, None, "last"),
        att(8, "d", 1, 404, None, "gone"),
        att(9, "e", 1, 200), att(10, "e", 2, None, None, "resend failed"),
        att(11, "f", 1, 500, None, "x"), att(12, "f", 1, 200),  # same time: id orders them
    ], ATTEMPT_SCHEMA)
    got = {r.recipient: (r.status, r.attempts, r.sent_at, r.last_error) for r in DL.delivery_state(attempts).collect()}
    assert got["a"] == ("sent", 2, at(2), "busy")
    assert got["b"] == ("failed", 2, None, "slow")
    assert got["c"] == ("abandoned", 3, None, "last")
    assert got["d"] == ("abandoned", 1, None, "gone")
    assert got["e"] == ("abandoned", 2, None, "resend failed")
    assert got["f"][0] == "sent"


def test_action_proposal_refusals(spark):
    from revenue_signals.operators import actions as A

    d = dt.date(2026, 6, 30)

    def item(rid, status, sev, assigned):
        return (rid, d, "decision-v1", sev, status, assigned, None, "confirmed", T, T)

    items = spark.createDataFrame([item(1, "approved", "major", "ann"), item(2, "pending", "major", "ann"),
                                   item(3, "approved", "critical", None), item(4, "approved", "minor", "ann"),
                                   item(5, "approved", "critical", "bo")], ITEM_SCHEMA)
    cmds = spark.createDataFrame([], CMD_SCHEMA)
    log = L.review_log(items, cmds)
    states = L.review_states(items, log)
    decisions = spark.createDataFrame([(d, "decision-v1", "major")],
                                      "calendar_date date, decision_version string, severity string")
    existing = spark.createDataFrame([(9, 1, d, "decision-v1", "major", "create_investigation", "proposed", 0, "p", T,
                                       None, None, None, T)], ACTION_SCHEMA)
    out = {(r.review_id, r.action_type): (r.outcome, r.reason)
           for r in A.propose_actions(spark, states, log, decisions, existing).collect()}
    assert out[(1, "create_investigation")] == ("refused", "exists")
    assert out[(1, "request_operations_review")] == ("proposed", None)
    assert out[(1, "request_refund_review")] == ("refused", "not_allowed")
    assert out[(2, "create_investigation")] == ("refused", "not_approved")
    assert out[(3, "create_investigation")] == ("refused", "no_approver")
    assert out[(4, "create_investigation")] == ("refused", "snapshot_mismatch")
    assert out[(5, "request_refund_review")] == ("refused", "snapshot_mismatch")


def test_notification_outbox_due_rules(spark):
    d = dt.date(2026, 6, 30)
    decisions = spark.createDataFrame([(d, "decision-v1", "minor", "auto_notify"),
                                       (dt.date(2026, 7, 1), "decision-v1", "major", "human_review")],
                                      "calendar_date date, decision_version string, severity string, routing string")
    state = spark.createDataFrame([(d, "decision-v1", "webhook", "ops-alerts", "failed", 2),
                                   (d, "decision-v1", "webhook", "finance-desk", "sent", 1),
                                   (d, "decision-v1", "webhook", "regional-leads", "abandoned", 3)],
                                  "calendar_date date, decision_version string, channel string, recipient string, "
                                  "status string, attempts int")
    hyps = spark.createDataFrame([(d, "decision-v1")], "calendar_date date, decision_version string")
    due = {r.recipient: (r.reason, r.attempts_so_far, r.hypothesis_available)
           for r in DL.notification_outbox(decisions, state, hyps).collect()}
    assert due == {"ops-alerts": ("retry", 2, True), "exec-digest": ("new", 0, True)}
    resend = {r.recipient for r in DL.notification_outbox(decisions, state, hyps, resend=True).collect()}
    assert resend == {"ops-alerts", "exec-digest", "finance-desk", "regional-leads"}
