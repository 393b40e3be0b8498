"""Comparison jobs: a real table against its stored synthetic copy (converted to the
real types)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.kinds import kind_of
from twinlake.functions.runtime import materialize, stored
from twinlake.operators import compare as C
from twinlake.operators.profile import profile_table as profile_of
from twinlake.plans.datasets import converted_synthetic, synthetic_pairs, work_dir
from twinlake.plans.lakehouse import CLINIC
from twinlake.plans.profiling import union_all
from twinlake.sources.catalog import read_table
from twinlake.sources.store import store_profile

STATISTICS = ["mean", "stddev", "min_value", "max_value", "q25", "q50", "q75"]


def pair(spark: SparkSession, folder: str, table: str = CLINIC):
    """(real, converted synthetic) with the same profiled columns."""
    real = read_table(spark, folder, table)
    synth = converted_synthetic(spark, folder, table)
    keep = [f.name for f in real.schema.fields if kind_of(f.dataType) is not None]
    return real.select(*keep), synth


def profile_synthetic(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Profiles of every stored synthetic copy, read with its real table's schema,
    tagged with the real table's name and side 'synthetic'; each is also stored."""
    frames = []
    path = store or f"{work_dir(spark, 'profiles')}/synthetic"
    for real_name, _ in synthetic_pairs(spark, folder):
        prof = profile_of(converted_synthetic(spark, folder, real_name), real_name)
        store_profile(prof, path)
        frames.append(prof.withColumn("side", F.lit("synthetic")))
    if not frames:
        return spark.createDataFrame([], "table_name string, side string")
    out = union_all(frames)
    return out.select("table_name", "side", *[c for c in out.columns if c not in ("table_name", "side")])


def compare_profiles(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    real, synth = pair(spark, folder, table)
    return compare_profile_frames(profile_of(real, table), profile_of(synth, table))


def compare_profile_frames(real_prof: DataFrame, synth_prof: DataFrame) -> DataFrame:
    """Numeric statistics of two profiles side by side with their difference."""
    def long(p, name):
        return p.where(F.col("kind") == "numeric").select(
            "table_name", "column_name",
            F.inline(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias(name))
                               for s in STATISTICS])))
    joined = long(real_prof, "real_value").join(
        long(synth_prof, "synthetic_value"), ["table_name", "column_name", "statistic"], "full")
    return joined.select("table_name", "column_name", "statistic", "real_value", "synthetic_value",
                         (F.col("synthetic_value") - F.col("real_value")).alias("difference"))


def correlation_matrix(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return C.correlation_matrix(read_table(spark, folder, table))


def compare_correlations(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return C.compare_correlations(*pair(spark, folder, table))


def histograms(spark: SparkSession, folder: str, table: str = CLINIC, bins: int = 20) -> DataFrame:
    return C.histograms(*pair(spark, folder, table), bins=bins)


def js_distance(spark: SparkSession, folder: str, table: str = CLINIC, bins: int = 20) -> DataFrame:
    return C.js_distance(C.histograms(*pair(spark, folder, table), bins=bins))


def box_stats(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return C.box_stats(*pair(spark, folder, table))


def scatter_density(spark: SparkSession, folder: str, table: str = CLINIC, x: str = "bmi",
                    y: str = "y", bins: int = 20) -> DataFrame:
    return C.scatter_density(*pair(spark, folder, table), x=x, y=y, bins=bins)


def cdf_distance(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return C.cdf_distance(*pair(spark, folder, table))


def associations(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return C.associations(read_table(spark, folder, table))


def marginal_similarity(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return C.marginal_similarity(*pair(spark, folder, table))


def compare_pca(spark: SparkSession, folder: str, table: str = CLINIC, k: int = 2) -> DataFrame:
    return C.compare_pca(*pair(spark, folder, table), k=k)


def copied_rows(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return C.copied_rows(*pair(spark, folder, table))


def nearest_real_distance(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return C.nearest_real_distance(*pair(spark, folder, table))


def approx_nearest_real_distance(spark: SparkSession, folder: str, table: str = CLINIC,
                                 sample_rows: int = 10000, seed: int = 7) -> DataFrame:
    return C.nearest_real_distance(*pair(spark, folder, table), sample_rows=sample_rows, seed=seed)


def similarity_rows(real: DataFrame, synth: DataFrame, table: str, bins: int = 20) -> DataFrame:
    """Every deterministic similarity measure as (table_name, metric, column_name,
    value) rows, with the overall score."""
    spark = real.sparkSession
    ks = C.cdf_distance(real, synth).select(F.lit("ks_statistic").alias("metric"), "column_name",
                                            F.col("ks_statistic").alias("value"))
    js = C.js_distance(C.histograms(real, synth, bins)).select(
        F.lit("js_distance").alias("metric"), "column_name", F.col("js_distance").alias("value"))
    cc = C.compare_correlations(real, synth)
    corr_stats = cc.agg(
        F.avg(F.abs("difference")).alias("mae"), F.sqrt(F.avg(F.col("difference") ** 2)).alias("rmse"),
        F.covar_pop(F.when(F.col("synthetic_corr").isNotNull(), F.col("real_corr")),
                    F.when(F.col("real_corr").isNotNull(), F.col("synthetic_corr"))).alias("c"),
        F.stddev_pop(F.when(F.col("synthetic_corr").isNotNull(), F.col("real_corr"))).alias("a"),
        F.stddev_pop(F.when(F.col("real_corr").isNotNull(), F.col("synthetic_corr"))).alias("b"),
        F.count("difference").alias("n"))
    corr_rows = corr_stats.select(F.inline(F.array(
        F.struct(F.lit("correlation_mae").alias("metric"), F.col("mae").alias("value")),
        F.struct(F.lit("correlation_rmse").alias("metric"), F.col("rmse").alias("value")),
        F.struct(F.lit("correlation_of_correlations").alias("metric"),
                 F.when((F.col("n") >= 2) & (F.col("a") > 0) & (F.col("b") > 0),
                        F.col("c") / (F.col("a") * F.col("b"))).alias("value"))))).select(
        "metric", F.lit(None).cast("string").alias("column_name"), "value")
    marg = C.marginal_similarity(real, synth).select(F.col("measure").alias("metric"), "column_name", "value")
    copies = C.copied_rows(real, synth).where(F.col("metric").isin(
        "real_duplicates", "synthetic_duplicates", "synthetic_in_real")).select(
        "metric", F.lit(None).cast("string").alias("column_name"), F.col("value").cast("double"))
    near = C.nearest_real_distance(real, synth).select(
        F.lit("mean_nearest_distance").alias("metric"), F.lit(None).cast("string").alias("column_name"),
        F.col("mean_distance").alias("value"))
    rows = union_all([ks, js, corr_rows, marg, copies, near])
    rows = materialize(rows)
    parts = rows.where(F.col("metric").isin("correlation_of_correlations", "statistics_spearman")
                       & F.col("value").isNotNull()).select("value")
    qmean = rows.where((F.col("metric") == "quantile_correlation") & F.col("value").isNotNull()).agg(
        F.avg("value").alias("value"))
    overall = parts.unionByName(qmean.where(F.col("value").isNotNull())).agg(F.avg("value").alias("value"))
    overall = overall.select(F.lit("overall_score").alias("metric"),
                             F.lit(None).cast("string").alias("column_name"), "value")
    del spark
    return rows.unionByName(overall).select(F.lit(table).alias("table_name"), "metric",
                                            "column_name", F.col("value").cast("double").alias("value"))


def similarity_report(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    real, synth = pair(spark, folder, table)
    # Every measure reads the copy, whose texts are dear to convert.
    return similarity_rows(real, stored(synth), table)


def privacy_risk_report(spark: SparkSession, folder: str, table: str = CLINIC,
                        near: float = 0.1) -> DataFrame:
    """How much real data the synthetic copy exposes: exact copies, near copies
    (nearest real row within ``near`` standardized units) and reused real text."""
    real, synth = pair(spark, folder, table)
    n_syn = synth.count()
    copies = C.copied_rows(real, synth).where(F.col("metric") == "synthetic_in_real").first()["value"]
    shares = []
    d, _, _ = C.nearest_distance_table(real, synth)
    near_share = (d.agg(F.avg((F.col("d") <= near).cast("double"))).first()[0]
                  if d is not None else None)
    rows = [("synthetic_rows", None, float(n_syn)), ("exact_copies", None, float(copies)),
            ("copy_share", None, (copies / n_syn) if n_syn else None),
            ("near_share", None, near_share)]
    base = spark.createDataFrame(rows, "metric string, column_name string, value double")
    text_cols = [f.name for f in real.schema.fields if kind_of(f.dataType) == "string"]
    if text_cols:
        def present(df, side):
            return df.select(F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"),
                         F.when(F.trim(F.col(f"`{c}`")) != "", F.col(f"`{c}`")).alias("v"))
                for c in text_cols]))).where(F.col("v").isNotNull())
        real_vals = present(real, "real").distinct()
        syn = present(synth, "synthetic")
        hit = syn.join(real_vals.withColumn("_hit", F.lit(1)), ["column_name", "v"], "left")
        reused = hit.groupBy("column_name").agg(
            F.avg(F.coalesce(F.col("_hit"), F.lit(0)).cast("double")).alias("value"))
        grid = spark.createDataFrame([(c,) for c in text_cols], "column_name string")
        shares.append(grid.join(reused, "column_name", "left").select(
            F.lit("reused_value_share").alias("metric"), "column_name", "value"))
    return union_all([base] + shares)
