"""Sampling from a fitted generator stays small to plan, whatever the number of strata."""

import contextlib
import io

import numpy as np
from pyspark.sql import types as T

from twinlake.operators import synth as S

SCHEMA = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("t", T.StringType()), T.StructField("g", T.StringType())])


def drawn(spark, strata: int, n: int = 400):
    """Rows of a generator in whose i-th stratum x lies between i and i + 1 and t is one of i-0 to i-99."""
    names = [None, *[str(i) for i in range(1, strata)]]
    categories = spark.createDataFrame([(g, "t", f"{i}-{k}", k / 100, (k + 1) / 100) for i, g in enumerate(names) for k in range(100)],
                                       "stratum string, column_name string, value string, cum_low double, cum_high double")
    model = S.Model(SCHEMA, ["t"], ["x"], "g", categories, {(g, "t"): 100 for g in names}, [(g, 1 / strata) for g in names],
                    {(g, "x"): [i + k / 100 for k in range(101)] for i, g in enumerate(names)}, {(g, "x"): 0.0 for g in names},
                    {g: np.eye(1) for g in names})
    return S.sample_rows(model, n, 7)


def test_the_plan_does_not_grow_with_the_strata(spark):
    sizes = []
    for strata in (2, 40):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            drawn(spark, strata).explain(True)
        sizes.append(len(plan.getvalue()))
    assert sizes[1] < 1.1 * sizes[0]


def test_every_row_is_drawn_within_its_stratum(spark):
    rows = drawn(spark, 5).collect()
    assert len(rows) == 400 and {r.g for r in rows} == {None, "1", "2", "3", "4"}
    for r in rows:
        place = int(r.g or 0)
        assert place <= r.x <= place + 1 and r.t.startswith(f"{place}-")
