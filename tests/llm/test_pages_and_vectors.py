"""Page rendering on hand-made pages, and vector search against all inner products."""

from __future__ import annotations

import time

import numpy as np
import pytest

from revenue_signals.llm import hamming, render

PAGE = """<head><title>no</title></head><h1>Head</h1><p>one <b>two</b>three<p>second<br>line
<ul><li>a<li>b<ol><li>x</li><li>y</ol></ul><table><tr><th>Name<th>N<tr><td>long name</td><td>1<tr><td>\u6f22<td>22</table>
<div hidden>no</div><div style="display: none">no</div>tail &amp; end<pre>
 a
   b</pre><script>"</p>"</script>"""

TEXT = """Head

one twothree

second
line

- a
- b
  1. x
  2. y

Name       N
long name  1
\u6f22         22

tail & end

 a
   b"""


def test_layout_of_a_page():
    assert render.rendered(PAGE) == TEXT


def test_content_ends_an_open_head():
    assert render.rendered("<head><title>T</title>\n<p>Hello") == "Hello"
    assert render.rendered("<html><head><meta charset=utf-8><style>p {}</style> Hello <b>you</b>") == "Hello you"


def test_all_visible_text_of_tables_and_controls():
    shown = {
        "<table><tr><form><td>x</td></form><td>y</td></tr></table>": "x  y",
        "<form><table><tr><td>x</td></form><td>y</table>z</form>": "x  y\n\nz",
        "<table><tbody><td>x<td>y<tr><td>z</table>": "x  y\nz",
        "<table><tr>one <b>two</b><td>x</table>": "one two\n\nx",
        "<table><tr><i>a<td>x</table>": "a\n\nx",
        "<table><caption>c<colgroup><col><tr><td>x<table><td>in</table>y</table>z": "c\nx\n\nin\n\ny\n\nz",
        "<svg><title>no</title><desc>no</desc><text>a</text></svg> <math><mi>b</mi></math> <textarea>c &lt; <d></textarea>": "a b c < <d>",
        "<select><option>a<option>b</select>": "a\nb",
    }
    assert {page: render.rendered(page) for page in shown} == shown


def test_any_string_renders(spark):
    odd = [None, "", "<", "<a", "</", "</p></p>", "<table><td>x", "<div>" * 3000 + "x", "a<b>c</i>d", "<!-- x", "<p x=\'>\'>y"]
    rows = render.with_text(spark.createDataFrame([(x,) for x in odd], "html string")).collect()
    assert [r.text for r in rows][:2] == [None, ""] and [r.text for r in rows][6:9] == ["x", "x", "acd"]


def test_nearest_vectors_reach_the_recall_and_order(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 32)).astype(np.float32)
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 32), (9040, [float("nan")] * 32), (9060, [None] * 32), (9080, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict = {}
    for r in hamming.nearest(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 2000, 20):
        scores = (exact * exact[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len({i for i, _ in found[q]} & set(np.argsort(-scores, kind="stable")[:20].tolist()))
        assert found[q] == sorted(found[q], key=lambda x: (-x[1], x[0])) and len(found[q]) == 20
        assert all(s == scores[i] for i, s in found[q])
    assert hits >= 0.9 * 20 * 100 and set(found) == set(range(0, 2000, 20))
    assert [i for i, _ in found[100]] == list(range(101, 121))
    few = df.where("vec_id < 5")
    assert hamming.nearest(few, few).count() == 20
    assert hamming.nearest(df.where("false"), df).count() == 0


@pytest.mark.parametrize("around", ["b", "div"])
def test_layout_is_the_same_at_any_depth(around):
    part = "<p>one</p><p>two</p><ul><li>a<li>b</ul><table><tr><td>x<td>yy<tr><td>zzz<td>w</table>"
    shallow, deep = (render.rendered(f"<{around}>" * n + part) for n in (5, 500))
    assert shallow == deep == "one\n\ntwo\n\n- a\n- b\n\nx    yy\nzzz  w"


def test_unclosed_elements_take_linear_time():
    started = time.process_time()
    assert render.rendered("<b>" * 100_000 + "x") == "x"
    assert render.rendered("<div>a" * 50_000) == "\n".join("a" * 50_000)
    assert render.rendered("<table><tr><td>a" * 10_000).count("a") == 10_000
    assert time.process_time() - started < 60
