"""Jobs go through a table once, and through rows that took joins to make not at all."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_match, spark_rows
from twinlake.functions.kinds import profiled_columns
from twinlake.operators import compare as C
from twinlake.operators import profile as P
from twinlake.operators import synth as S
from twinlake.streaming import profile_stream


@pytest.fixture(scope="module")
def visits(spark, scratch):
    path = f"{scratch}/single_passes/visits.parquet"
    i = F.col("id")
    (spark.range(600).select(i, (i % 7 / 2).alias("dose"), F.when(i % 5 > 0, i * 1.5).alias("cost"), F.concat(F.lit("w"), i % 4).alias("ward"),
                             F.concat(F.lit("n"), i % 90).alias("note"), (i % 3 == 0).alias("late"), (i % 2).alias("seen"))
     .repartition(3).write.parquet(path))
    return spark.read.parquet(path)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_profile_counts_its_table_once(visits):
    for profile in (P.profile_table(visits, "visits"), P.profile_tables({"visits": visits})):
        assert not any("visits.parquet" in f for f in profile.inputFiles())
        assert {r.column_name: r.distinct_count for r in profile.collect()} == {
            "id": 600, "dose": 7, "cost": 480, "ward": 4, "note": 90, "late": 2, "seen": 2}


def test_a_streamed_profile_keeps_counts_but_no_state(spark, scratch, visits):
    root = f"{scratch}/single_passes/stream"
    halves = visits.where("id < 250"), visits.where("id >= 250")
    for half in halves:      # the second run goes on where the first stopped
        half.write.mode("append").parquet(f"{root}/in")
        found = profile_stream.run(spark, f"{root}/in", None, visits.schema, "visits", f"{root}/out", f"{root}/checkpoint", files_per_batch=2)
    assert_match(spark_rows(found), spark_rows(P.profile_table(visits, "visits")), key=["column_name"])
    assert not os.path.exists(f"{root}/checkpoint/state")


def test_two_valued_numbers_are_found_without_counting(spark):
    rows = spark.createDataFrame(
        [(1, 1.0, None, 0.0, 5, 1.0, None), (2, float("nan"), 3, -0.0, 5, 2.0, None), (2, 1.0, 3, 1.0, 5, None, None), (1, 1.0, None, 1.0, 5, 2.0, None)],
        "two int, nan double, nulls int, zeros double, one int, three double, none double")
    by_rule = {r.column_name for r in S.discrete_columns(rows).collect() if r.discrete}
    assert {c[0] for c in S.split_kinds(rows)[0]} == by_rule == {"two", "nan", "nulls", "zeros"}


def test_scores_are_looked_up_alike_for_few_and_many_values(visits, monkeypatch):
    cols = [c for c in profiled_columns(visits) if c[0] in ("id", "dose", "cost")]
    few = spark_rows(S.fit_dependence(visits, cols))
    monkeypatch.setattr(S, "BROADCAST_CATEGORIES", 100)
    mixed = S.fit_dependence(visits, cols)
    assert not any("visits.parquet" in f for f in mixed.inputFiles())
    assert_match(spark_rows(mixed), few)


def test_associations_gather_no_pair_of_columns_in_one_task(visits):
    found = C.associations(visits)
    assert "Window" not in plan(found)
    value = {(r.column_a, r.column_b): r.value for r in found.collect()}
    assert value["seen", "note"] == pytest.approx(1.0)      # even and odd notes
    assert value["ward", "seen"] == pytest.approx(0.5) and value["seen", "ward"] == pytest.approx(1.0)


def test_copies_are_counted_with_missing_values_equal(spark):
    kinds = "a double, b string"
    real = spark.createDataFrame([(1.0, "x"), (1.0, "x"), (None, None), (float("nan"), "y")], kinds)
    copy = spark.createDataFrame([(1.0, "x"), (None, None), (None, None), (float("nan"), "y"), (2.0, "x")], kinds)
    assert {r.metric: r.value for r in C.copied_rows(real, copy).collect()} == {
        "real_rows": 4, "synthetic_rows": 5, "real_duplicates": 1, "synthetic_duplicates": 1, "synthetic_in_real": 4, "real_copied": 3}
