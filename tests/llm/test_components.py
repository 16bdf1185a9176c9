"""Components of stars, long chains and odd links."""

from __future__ import annotations

from revenue_signals.llm.components import components


def test_components_take_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)] + [(7, 600)]
    links = spark.createDataFrame([*chain, *star, (3, 3), (None, 4), (5, None), (9, 8), (8, 9)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(500, 700)]} | {8: 8, 9: 8}
    assert got == want
    assert components(links.where("false")).count() == 0
