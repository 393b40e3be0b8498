"""Hand-computed answers on small inputs built in the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from twinlake.operators import compare as C
from twinlake.operators import profile as P
from twinlake.operators import synth as S
from twinlake.sources import text as X


def _row(df, **where):
    rows = [r.asDict() for r in df.collect()]
    return [r for r in rows if all(r[k] == v for k, v in where.items())][0]


def test_numeric_profile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (20.0,), (None,)], "x double")
    r = _row(P.profile_table(df, "t"), column_name="x")
    assert (r["row_count"], r["missing_count"], r["distinct_count"]) == (6, 1, 5)
    assert r["mean"] == pytest.approx(7.2)
    assert r["stddev"] == pytest.approx(7.791020, abs=1e-6)
    assert r["skewness"] == pytest.approx(0.999603, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(-0.526142, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == (2.0, 4.0, 9.0)


def test_profile_changes(spark):
    day = dt.datetime(2024, 1, 2)
    schema = "x int, s string, t timestamp_ntz, b boolean"
    old = spark.createDataFrame([(1, "a", day, True), (3, "a", None, None)], schema)
    new = spark.createDataFrame([(5, "b", day + dt.timedelta(seconds=1.5), False)], schema)
    rows = {(r.column_name, r.statistic): tuple(r)[3:]
            for r in P.profile_changes(P.profile_tables({"old": old, "new": new}), "old", "new").collect()}
    assert len(rows) == 12 + 5 + 5 + 5
    assert rows["x", "mean"] == (2.0, 5.0, 3.0, None, None)
    assert rows["x", "stddev"][1:3] == (None, None)
    assert rows["s", "mode_value"] == (None, None, None, "a", "b")
    assert rows["t", "max_time"] == (1704153600.0, 1704153601.5, 1.5, None, None)
    assert rows["b", "true_count"] == (1.0, 0.0, -1.0, None, None)
    gone = P.profile_changes(P.profile_tables({"old": old, "new": new.limit(0)}), "old", "new")
    assert gone.where("statistic = 'row_count' and new_value = 0").count() == 4


def test_even_count_and_constant(spark):
    q = _row(P.quartiles(spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")), column_name="x")
    assert (q["q25"], q["q50"], q["q75"]) == (1.0, 2.0, 3.0)
    c = _row(P.profile_table(spark.createDataFrame([(1.0,), (1.0,)], "x double"), "t"), column_name="x")
    assert c["stddev"] == 0.0 and c["skewness"] is None and c["kurtosis"] is None


def test_large_integers_stay_apart(spark):
    df = spark.createDataFrame([(2 ** 53,), (2 ** 53 + 1,)], "x bigint")
    assert _row(P.distinct_counts(df), column_name="x")["distinct_count"] == 2


def test_strings_blank_and_ties(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (" a",), ("",), ("  ",), (None,)], "s string")
    r = _row(P.profile_table(df, "t"), column_name="s")
    assert (r["row_count"], r["missing_count"], r["distinct_count"]) == (8, 3, 3)
    assert (r["mode_value"], r["mode_count"]) == ("a", 2)
    empty = _row(P.profile_table(spark.createDataFrame([("",), (None,)], "s string"), "t"), column_name="s")
    assert (empty["missing_count"], empty["distinct_count"], empty["mode_value"], empty["mode_count"]) == (2, 0, None, 0)


def test_tab_is_content(spark):
    df = spark.createDataFrame([("\t",), (" ",), (" ",)], "s string")
    assert _row(P.missing_counts(df), column_name="s")["missing_count"] == 1


def test_boolean_and_timestamp(spark):
    b = _row(P.profile_table(spark.createDataFrame([(True,), (True,), (False,), (None,)], "b boolean"), "t"),
             column_name="b")
    assert (b["true_count"], b["false_count"], b["missing_count"], b["distinct_count"]) == (2, 1, 1, 2)
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 1),),
                                (dt.datetime(2024, 3, 1),), (None,)], "t timestamp_ntz")
    r = _row(P.profile_table(ts, "t"), column_name="t")
    assert (r["distinct_count"], r["missing_count"]) == (2, 1)
    assert (r["min_time"], r["max_time"]) == (dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1))


def test_empty_table_gives_rows(spark):
    df = spark.createDataFrame([], "x double, s string")
    rows = P.profile_table(df, "t").collect()
    assert len(rows) == 2 and all(r["row_count"] == 0 for r in rows)


def test_two_valued_rule(spark):
    df = spark.createDataFrame([(0, 7, 0), (1, None, 1), (0, 7, None)], "a int, b int, c int")
    flags = {r["column_name"]: r["discrete"] for r in S.discrete_columns(df).collect()}
    assert flags == {"a": True, "b": True, "c": False}


def test_csv_round_trip(spark, scratch):
    # made-up texts for the round trip: spaces, blank, NULL, newline, quote, comma, marker
    values = [(" a ",), ("",), (None,), ("x\ny",), ('say "hi"',), ("a,b",), ("\\N",), ("é",)]
    df = spark.createDataFrame(values, "s string")
    X.write_csv(df, f"{scratch}/csv")
    back = X.read_csv(spark, f"{scratch}/csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_text_conversion(spark):
    df = spark.createDataFrame([("63",), ("63.0",), (" 7 ",), ("n/a",), ("1.5",), (None,)], "v string")
    out = X.convert_to_schema(df, spark.createDataFrame([], "v bigint").schema).collect()
    assert [r["v"] for r in out] == [63, 63, 7, None, None, None]
    assert [r["invalid_columns"] for r in out] == [[], [], [], ["v"], ["v"], []]


def test_comparison_of_a_table_with_itself(spark, sf001):
    df = spark.read.parquet(f"{sf001}/patients.parquet").drop("tags")
    ks = [r["ks_statistic"] for r in C.cdf_distance(df, df).collect()]
    assert all(k == 0 for k in ks)
    js = [r["js_distance"] for r in C.js_distance(C.histograms(df, df)).collect()]
    assert all(abs(j) < 1e-12 for j in js)
    diffs = [r["difference"] for r in C.compare_correlations(df, df).collect() if r["difference"] is not None]
    assert all(abs(d) < 1e-12 for d in diffs)
    pca = {(r["side"], r["component"]): r for r in C.compare_pca(df, df).collect()}
    assert pca[("real", 1)]["explained_variance_ratio"] == pytest.approx(pca[("synthetic", 1)]["explained_variance_ratio"])


def test_nearest_distance_matches_brute_force(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    real = rng.normal(size=(300, 3))
    syn = np.vstack([rng.normal(size=(80, 3)), real[:5]])
    r = spark.createDataFrame([tuple(map(float, x)) for x in real], "a double, b double, c double")
    s = spark.createDataFrame([tuple(map(float, x)) for x in syn], "a double, b double, c double")
    out = C.nearest_real_distance(r, s).first()
    mu, sd = real.mean(0), real.std(0)
    zr, zs = (real - mu) / sd, (syn - mu) / sd
    d = np.sqrt(((zs[:, None, :] - zr[None, :, :]) ** 2).sum(-1)).min(1)
    assert out["synthetic_rows"] == len(syn)
    assert out["mean_distance"] == pytest.approx(d.mean(), rel=1e-9)
    assert out["exact_matches"] == 5
    assert math.isclose(out["min_distance"], 0.0, abs_tol=1e-12)
