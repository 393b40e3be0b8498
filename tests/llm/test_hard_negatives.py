"""Hard negatives against a comparison of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from twinlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor string, v int"


def plain(rows, is_anchor, k):
    kept = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in filter(is_anchor, kept):
        scored = sorted((-sum(x * y for x, y in zip(kept[a][0], v)), i, label) for i, (v, label) in kept.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == kept[a][1]][:k]:
            fit = [(s, i) for s, i, label in scored if label != kept[a][1] and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fit[:k], 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    """Random vectors in clusters, with copies, odd ones and a label that only two rows have."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 13)) * np.linspace(0.05, 0.6, 13)
    rows = []
    for i in range(400):
        v = np.float32(centres[draw.integers(6)] + draw.normal(size=13) * 0.15)
        label = 9 if i in (30, 31) else int(draw.integers(4))
        rows.append([i, v.tolist(), label, "x", None, i])
    for i in range(100, 130):
        rows[i][1] = rows[40][1]
    rows[50][1], rows[60][1], rows[70][1], rows[80][2] = None, [None] * 13, [math.nan] * 13, None
    rows[90][1], rows[10][1], rows[20][1], rows[92][1] = [math.inf] * 13, [0.0] * 13, rows[20][1][:5], []
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("at_once", [hard_negatives.ANCHORS_AT_ONCE, 9])
def test_hard_negatives(spark, vectors, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(hard_negatives, "BLOCK", 70)
    rows = spark.createDataFrame(vectors, SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine(rows, F.col("vec_id") % 10 == 0).collect()]
    expected = plain(vectors, lambda i: i % 10 == 0, 5)
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 300
    if at_once != 9:
        assert hard_negatives.mine(rows.where("false"), F.col("vec_id") % 10 == 0).count() == 0
        assert hard_negatives.mine(rows, F.lit(None).cast("boolean")).count() == 0


def test_every_pair_from_the_threshold_on_is_reached():
    draw = np.random.default_rng(8)
    x = np.floor(draw.normal(size=(300, 30)) * np.linspace(1, 90, 30))
    a = x[:40]
    for share in (0.9, 0.5, 0.1, -1):
        least = share * np.linalg.norm(a, axis=1) * 100
        found = hard_negatives.reach(a, least, x)
        exact = a @ x.T
        assert {(i, j, s) for i, j, s in zip(*map(np.ndarray.tolist, found))} == {
            (i, j, exact[i, j]) for i, j in zip(*np.nonzero(exact >= least[:, None]))}
