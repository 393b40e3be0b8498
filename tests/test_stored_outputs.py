"""Stored outputs outlive reruns, and measures of odd columns."""

import json

import pytest
from pyspark.sql import functions as F

from twinlake.operators import compare as C
from twinlake.operators import profile as P
from twinlake.plans import datasets
from twinlake.sources.text import read_lines, write_lines


def small_lake(spark, folder, rows):
    """An invented catalog folder with one registered table."""
    spark.range(rows).select(F.col("id").alias("visit_id")).write.parquet(f"{folder}/visits.parquet")
    spark.createDataFrame([("visits", "rerun_db", True), ("gone", "rerun_db", True)],
                          "dataset_name string, target_database string, enabled boolean").write.parquet(
        f"{folder}/dataset_registry.parquet")
    return folder


def test_a_rerun_from_another_folder_replaces_the_table(spark, scratch):
    for run, rows in (("a", 50), ("b", 20)):
        folder = small_lake(spark, f"{scratch}/lake_{run}", rows)
        report = {r.dataset_name: r for r in datasets.ingest_sources(spark, folder, f"{scratch}/out_{run}").collect()}
        assert (report["visits"].rows_read, report["visits"].rows_written, report["visits"].rows_rejected) == (rows, rows, 0)
        assert report["gone"].status == "missing_source"
        assert spark.table("rerun_db.visits").count() == rows


def test_reports_of_other_tables_stay(spark, scratch):
    path = f"{scratch}/reports"
    for table, text in (("one", "old"), ("two", "kept"), ("one", "new")):
        write_lines(spark.createDataFrame([(table, 1, text)], "table_name string, line_no int, line string"), path)
    assert {(r.table_name, r.line) for r in read_lines(spark, path).collect()} == {("one", "new"), ("two", "kept")}


def test_every_copy_is_found(spark, scratch):
    folder = f"{scratch}/copies"
    for name in ("visits", "visits_synth", "other_synth"):
        spark.range(3).write.parquet(f"{folder}/{name}.parquet")
    found = {(r.dataset_name, r.real_exists) for r in datasets.scan_datasets(spark, folder).collect()}
    assert found == {("visits_synth", True), ("other_synth", False)}


def test_an_empty_side_and_a_constant(spark):
    real = spark.createDataFrame([(float(i), "ab"[i % 2], 0.1) for i in range(9)], "x double, kind string, flat double")
    none = real.withColumn("x", F.lit(None).cast("double"))
    assert {r.column_name: r.ks_statistic for r in C.cdf_distance(real, none).collect()} == {"x": None, "flat": 0.0}
    ratio = {r.column_b: r.value for r in C.associations(real).where("measure = 'correlation_ratio'").collect()}
    assert ratio["flat"] is None and ratio["x"] == pytest.approx(0.0, abs=1e-9)


def test_values_are_counted_without_sorting(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n int")
    plan = P.value_counts(rows, P.profiled_columns(rows))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_a_dataset_with_failing_texts_is_flagged(spark, scratch):
    folder = f"{scratch}/flags"
    spark.createDataFrame([(1, "a")], "n long, t string").write.parquet(f"{folder}/real.parquet")
    for name, value in (("good", "2"), ("bad", "two")):
        spark.createDataFrame([(value, "x")], "n string, t string").write.parquet(f"{folder}/{name}.parquet")
        datasets.conversion_report(spark, folder, "real", name, out=f"{scratch}/flagged")
    assert {tuple(r[:2]) + (tuple(r[2]),) for r in datasets.flagged_datasets(spark, f"{scratch}/flagged").collect()} == {
        ("good", False, ()), ("bad", True, ("n",))}


def test_the_mode_of_a_sparse_column_is_found(spark):
    value = F.when(F.col("id") % 1000 == 0, F.when(F.col("id") % 4000 == 0, F.concat(F.lit("a"), "id")).otherwise("often"))
    df = spark.range(200_000).select(value.alias("sparse"), F.lit("x").alias("full"))
    assert {r.column_name: (r.mode_value, r.mode_count_estimate) for r in P.approx_modes(df).collect()} == {
        "sparse": ("often", 150), "full": ("x", 200_000)}
