"""Correlations of column pairs and nearest rows, against plain versions."""

import math

import numpy as np
import pytest
from twinlake.operators import synth as S


@pytest.fixture(scope="module")
def measured(spark):
    """Random columns with gaps, one far from 0, one constant where another is present, one constant."""
    draw = np.random.default_rng(2)
    rows = []
    for i in range(500):
        a = float(draw.normal())
        row = [a, 1e9 + a * 0.5 + float(draw.normal()), a if i % 3 else None, 7.1 if i % 2 else float(i), a if i % 2 else None, 0.3, None]
        rows.append((*[None if draw.random() < 0.1 else v for v in row], "ab"[i % 2] if i % 5 else None))
    return rows


def plain(rows, i, j):
    both = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
    x, y = (np.array(v) for v in zip(*both)) if both else (np.zeros(0),) * 2
    fixed = len(both) < 2 or len(set(x)) < 2 or len(set(y)) < 2
    return len(both), None if fixed else float(np.corrcoef(x - x.mean(), y - y.mean())[0, 1])


def test_dependence_is_that_of_normal_scores(spark, measured):
    from statistics import NormalDist

    df = spark.createDataFrame([r[:5] for r in measured], ", ".join(f"c{i} double" for i in range(5)))
    _, columns = S.split_kinds(df)
    scored = []
    for c in range(5):
        values = sorted(r[c] for r in measured if r[c] is not None)
        scores = {v: NormalDist().inv_cdf((np.searchsorted(values, v) + np.searchsorted(values, v, "right")) / 2 / len(values)) for v in set(values)}
        scored.append([scores.get(r[c]) for r in measured])
    found = {(r.column_a, r.column_b): (r.pair_rows, r.correlation) for r in S.fit_dependence(df, columns).collect()}
    assert len(found) == math.comb(len(columns), 2) > 5
    for (a, b), (n, value) in found.items():
        rows, expected = plain(list(zip(*scored)), int(a[1]), int(b[1]))
        assert rows == n and (value is None) == (expected is None) and (value is None or value == pytest.approx(expected, abs=1e-9))
