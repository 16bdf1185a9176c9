"""Strict validation of model responses and the evidence they may cite."""

from __future__ import annotations

import datetime as dt
import json

from revenue_signals.operators import evidence as E

D = dt.date(2026, 6, 10)
T = dt.datetime(2026, 6, 11, 9, 0)


def response(**changes):
    # A made-up model reply for the test, not real model output.
    doc = {
        "summary": "Revenue fell on fewer orders.",
        "confidence": "medium",
        "primary_hypothesis": "A checkout outage reduced order volume.",
        "supporting_evidence": [{"metric": "orders_count", "observation": "down 40%", "relevance": "volume"}],
        "alternative_hypotheses": [{"hypothesis": "Holiday", "why_plausible": "calendar",
                                    "what_would_confirm": "prior years"}],
        "missing_evidence": ["traffic", "  "],
        "recommended_checks": ["check payment logs", ""],
    }
    for k, v in changes.items():
        if v is ...:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


def test_response_checks(spark):
    packages = spark.createDataFrame(
        [(D, "decision-v1", [("orders_count", 52.0), ("net_revenue_usd", 4000.0)])],
        "calendar_date date, decision_version string, metrics array<struct<metric:string,value:double>>")
    bodies = [
        (1, D, response()),
        (2, D, "```json\n" + response() + "\n```"),  # fenced
        (3, D, response(extra="x")),
        (4, D, response(supporting_evidence=[{"metric": "orders_count", "observation": "x", "relevance": "y",
                                              "note": "z"}])),
        (5, D, response(summary="   ")),
        (6, D, response(confidence="Medium")),
        (7, D, response(supporting_evidence=[])),
        (8, D, response(supporting_evidence=[{"metric": "orders_count", "observation": "", "relevance": "y"}])),
        (9, D, response(supporting_evidence=[{"metric": "weather", "observation": "x", "relevance": "y"}])),
        (10, D, response(alternative_hypotheses=[{"hypothesis": "h", "why_plausible": "w"}])),
        (11, dt.date(2026, 6, 11), response()),  # no decision for that date
        (12, D, response(missing_evidence=..., recommended_checks=...)),
        (13, D, response(supporting_evidence=[{"metric": "business_impact_tier", "observation": "x",
                                               "relevance": "y"}])),
        (14, D, response()[:-5]),  # truncated
    ]
    rows = [(i, d, "decision-v1", "prompt-4", "textgen-large-2", T, b) for i, d, b in bodies]
    responses = spark.createDataFrame(rows, "response_id bigint, calendar_date date, decision_version string, "
                                            "prompt_version string, model_name string, received_at timestamp, "
                                            "body string")
    out = {r.response_id: r for r in E.validate_hypotheses(responses, packages).collect()}
    reasons = {i: out[i].reason for i in out}
    assert reasons == {1: None, 2: "invalid_json", 3: "unknown_key", 4: "unknown_key", 5: "blank_field",
                       6: "bad_confidence", 7: "no_supporting_evidence", 8: "no_supporting_evidence",
                       9: "unknown_metric", 10: "bad_alternative", 11: "no_decision", 12: None, 13: None,
                       14: "invalid_json"}
    assert out[1].missing_evidence == ["traffic"] and out[1].recommended_checks == ["check payment logs"]
    assert out[1].supporting_metrics == ["orders_count"]
    assert out[12].missing_evidence == [] and out[12].recommended_checks == []


def test_digest_is_stable_and_sensitive(spark):
    schema = ("calendar_date date, decision_version string, baseline_status string, severity string, "
              "business_impact_tier string, primary_reason_code string, reason_codes array<string>, "
              "metrics array<struct<metric:string,value:double>>, "
              "same_weekday array<struct<calendar_date:date,net_revenue_usd:decimal(18,4),orders_count:bigint,"
              "average_order_value_usd:decimal(18,4),refund_rate:decimal(9,6)>>, "
              "recent array<struct<calendar_date:date,net_revenue_usd:decimal(18,4),orders_count:bigint,"
              "average_order_value_usd:decimal(18,4),refund_rate:decimal(9,6)>>")
    base = (D, "decision-v1", "scored", "major", "material", "HIGH_REVENUE_IMPACT", ["B", "A"],
            [("orders_count", 52.0)], [], [])
    changed = (D, "decision-v1", "scored", "major", "material", "HIGH_REVENUE_IMPACT", ["B", "A"],
               [("orders_count", 53.0)], [], [])
    df = spark.createDataFrame([base, changed], schema)
    digests = [r.evidence_digest for r in E.evidence_digest(df).collect()]
    again = [r.evidence_digest for r in E.evidence_digest(df.repartition(3)).orderBy("evidence_digest").collect()]
    assert len(set(digests)) == 2 and sorted(digests) == again
    assert all(len(d) == 64 for d in digests)
