"""Whitening, hard negatives and token counts against plain restatements, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revenue_signals.llm.bidiagonal import leading_directions
from revenue_signals.llm.hard_negatives import hard_negatives
from revenue_signals.llm.token_counts import TOKENIZER_FILE, TokenCounter, token_counts
from revenue_signals.llm.whitening import whitened

VECTORS = "vec_id long, embedding array<float>, label int, v string, row string, component string"
TEXTS = "doc_id long, text string, n_tokens string"


def made_up(count: int = 90, width: int = 6, spread: float = 0.4) -> list[tuple]:
    rng = np.random.default_rng(4)
    found = [(i, (rng.normal(size=width) * spread).astype(np.float32).tolist(), int(rng.integers(3)), "a", "b", "c") for i in range(count)]
    found += [(200 + i, found[3][1], found[3][2], None, None, None) for i in range(4)]  # equal vectors: ties
    found += [found[7], (10, found[8][1], 1, "a", "b", "c")]  # a repeated row, a repeated key
    odd = [None, [], [None] * width, [float("nan")] + [0.1] * (width - 1), [float("inf")] * width, [0.5], [0.0] * width]
    return found + [(300 + i, v, 1, None, None, None) for i, v in enumerate(odd)] + [(400, found[0][1], None, None, None, None)]


def usable(rows: list[tuple], width: int = 6) -> list[tuple]:
    return [(r[0], np.floor(256 * np.array(r[1], float)).astype(int), r[2]) for r in rows if r[1] and len(r[1]) == width and None not in r[1] and np.isfinite(r[1]).all()]


@pytest.mark.parametrize("spread", [0.4, 1e6])
def test_hard_negatives_equal_all_pairs(spark, spread):
    given = made_up(spread=spread)
    rows = [(i, [int(x) for x in v], name) for i, v, name in usable(given) if name is not None]
    wanted = []
    for own, anchor, name in rows:
        if own % 10:
            continue
        scored = [(-sum(a * b for a, b in zip(anchor, v, strict=True)), i, other) for i, v, other in rows if i != own]
        for score, positive, _ in sorted(s for s in scored if s[2] == name)[:3]:
            fit = [s for s in sorted(scored) if s[2] != name and 30 * -score <= 100 * -s[0] <= 90 * -score][:4]
            wanted += [(own, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    docs = spark.createDataFrame(given, VECTORS).repartition(3)
    got = hard_negatives(docs, lambda rows: rows.where("vec_id % 10 = 0"), positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
    assert len(wanted) > 20


def test_hard_negatives_of_nothing(spark):
    nothing = spark.createDataFrame([], VECTORS)
    assert hard_negatives(nothing, lambda rows: rows).collect() == []
    alone = spark.createDataFrame(made_up()[:1], VECTORS)
    assert hard_negatives(alone, lambda rows: rows).collect() == []


def test_whitening_equals_eigenvectors(spark):
    given = made_up()
    got = whitened(spark.createDataFrame(given, VECTORS).repartition(3)).collect()
    rows = usable(given)
    assert len(got) == 4 * len(rows)
    distinct = np.unique([v for _, v, _ in rows], axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    for c in range(1, 5):
        mine = sorted((r.vec_id, r.deviation, round(abs(r.whitened), 9)) for r in got if r.component == c)
        assert mine == sorted((i, int(((n * v - total) ** 2).sum()), round(abs((v - total / n) @ axes[:, c - 1]) / variances[c - 1] ** 0.5, 9)) for i, v, _ in rows)
    assert {(r.n, r.component, round(r.explained, 9)) for r in got} == {(n, c, round(variances[c - 1] / variances.sum(), 9)) for c in range(1, 5)}
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9


def test_whitening_without_variance(spark):
    assert whitened(spark.createDataFrame([], VECTORS)).collect() == []
    same = [(None, [0.5, 0.25], 1, "", "", "")] * 3
    got = whitened(spark.createDataFrame(same, VECTORS)).collect()
    assert [tuple(r) for r in got] == [(None, c, 1, 0, None, None, None) for c in (1, 2)] * 3
    line = whitened(spark.createDataFrame([*same, (1, [0.75, 0.25], 1, "", "", "")], VECTORS)).where("vec_id = 1").collect()
    assert [(r.component, r.deviation, None if r.whitened is None else round(abs(r.whitened), 9), r.explained and round(r.explained, 9)) for r in sorted(line)] == [(1, 4096, 1.0, 1.0), (2, 4096, None, None)]


@pytest.mark.parametrize("values", [[3, 2, 1], [5, 5, 5, 5 + 1e-9, 1, 1, 0], [1, 1e-4, 1e-8, 1e-12], [2] * 8, [0, 0]])
def test_directions_also_for_equal_values(values):
    rng = np.random.default_rng(len(values))
    turn = lambda: np.linalg.qr(rng.normal(size=(len(values),) * 2))[0]
    matrix = turn() @ np.diag(np.array(values, float)) @ turn()
    squares, directions = leading_directions(matrix, len(values))
    assert np.allclose(squares, sorted((v * v for v in values if v), reverse=True), rtol=1e-3 if min(values) == 1e-12 else 1e-11, atol=0)
    assert np.allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-12)
    assert np.allclose(matrix.T @ matrix @ directions, directions * squares, atol=1e-12 * max(1, max(values)) ** 2)


def test_spliced_counts_equal_whole_ones():
    """Texts of all kinds of joints, cut into far smaller chunks than in use."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    counter, rng = TokenCounter(definition), random.Random(8)
    joints = [" ", "  ", "\n", "\n\n", "   \t", "a", "word", "don't", "'re", "<|endoftext|>", "<|endof", "text|>", "漢字", "é", "\u2009", "\u3000 ", "\x85", "12", "!!", "x" * 40, "　", "\U0001f600", "'"]
    for _ in range(1500):
        kinds = rng.sample(joints, rng.randint(2, len(joints)))
        text = "".join(rng.choice(kinds) for _ in range(rng.choice([30, 120])))
        counter.chunk, counter.overlap = rng.choice([20, 37, 64, 150, 9_999]), rng.choice([1, 8, 32, 50])
        texts = pa.array([text, text[:15], ""])
        assert counter.count(texts).tolist() == [len(counter.tokenizer.encode(t.as_py(), add_special_tokens=False).ids) for t in texts], text


def test_token_counts_of_whole_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    texts = [None, "", " ", "one two", "one two", "<|endoftext|>", "漢 " * 70_000, "x" * 150_000, "word " * 512, "word" + " word" * 511]
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(texts)]
    got = token_counts(spark.createDataFrame(rows, TEXTS).repartition(3), path).collect()
    counts = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    wanted = [(i, len((t or "").encode()), n, n > 512) for (i, t, _), n in zip(rows, counts, strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert token_counts(spark.createDataFrame([], TEXTS), path).count() == 0
