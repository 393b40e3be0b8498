"""Modelling jobs: routing prediction targets, splitting, fitting and scoring
depth-5 trees, and model usefulness of a synthetic copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.kinds import kind_of, quoted
from twinlake.functions.runtime import materialize, stored
from twinlake.operators import models as M
from twinlake.operators.profile import distinct_counts as distinct_counts_of
from twinlake.plans.datasets import converted_synthetic, synthetic_pairs, work_dir
from twinlake.plans.lakehouse import CLINIC, REQUESTS
from twinlake.plans.profiling import enabled_tables, union_all
from twinlake.sources.catalog import read_table
from twinlake.sources.text import write_lines

SEED = 42


def split_rows(spark: SparkSession, folder: str, table: str = CLINIC, test_size: float = 0.3,
               seed: int = SEED) -> DataFrame:
    return M.split_rows(read_table(spark, folder, table), test_size, seed)


def features_and_label(spark: SparkSession, folder: str, table: str = CLINIC,
                       label: str = "y") -> DataFrame:
    return M.features_and_label(read_table(spark, folder, table), label)


def _fit_on_split(spark, folder, table, label, task, seed):
    split = stored(M.split_rows(read_table(spark, folder, table), 0.3, seed))
    train = M.features_and_label(split.where(F.col("split") == "train").drop("split"), label)
    tree = M.fit_tree(train, task, seed=seed)
    return split, train, tree


def fit_classifier(spark: SparkSession, folder: str, table: str = CLINIC,
                   label: str = "risk_band", seed: int = SEED) -> DataFrame:
    """Describe a depth-5 Gini tree fitted to the training rows."""
    _, train, tree = _fit_on_split(spark, folder, table, label, "classification", seed)
    scored = M.predict(tree, train, keep=["label"])
    acc = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("label").cast("string") == F.col("prediction")).cast("double")).alias("a")).first()
    return spark.createDataFrame(
        [(int(acc["n"]), len(tree.classes), tree.depth, tree.leaves, float(acc["a"]))],
        "train_rows bigint, classes bigint, depth int, leaves int, train_accuracy double")


def fit_regressor(spark: SparkSession, folder: str, table: str = CLINIC, label: str = "y",
                  seed: int = SEED) -> DataFrame:
    """Describe a depth-5 variance tree fitted to the training rows."""
    _, train, tree = _fit_on_split(spark, folder, table, label, "regression", seed)
    scored = M.predict(tree, train, keep=["label"])
    r2 = M.regression_metrics(scored).where(F.col("metric") == "r2_score").first()["value"]
    n = train.count()
    return spark.createDataFrame([(int(n), tree.depth, tree.leaves, float(r2))],
                                 "train_rows bigint, depth int, leaves int, train_r2 double")


def feature_importances(spark: SparkSession, folder: str, table: str = CLINIC,
                        label: str = "risk_band", seed: int = SEED) -> DataFrame:
    _, _, tree = _fit_on_split(spark, folder, table, label, "classification", seed)
    return spark.createDataFrame(M.feature_importances(tree),
                                 "position int, feature string, importance double")


def predict(spark: SparkSession, folder: str, table: str = CLINIC, label: str = "risk_band",
            key: str = "record_id", seed: int = SEED) -> DataFrame:
    """Predictions for every test row (NULL labels included)."""
    split, _, tree = _fit_on_split(spark, folder, table, label, "classification", seed)
    test = split.where(F.col("split") == "test").drop("split")
    out = M.predict(tree, test, keep=[key, label])
    return out.select(quoted(key), quoted(label).cast("string").alias("label"), "prediction")


def _cut_prediction(y):
    return F.when(y < 100, F.lit("low")).when(y < 200, F.lit("medium")).otherwise(F.lit("high"))


def scored_classes(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    """risk_band against a fixed rule on y: the labelled rows scored without a model."""
    df = read_table(spark, folder, table)
    return df.select(F.col("risk_band").alias("label"), _cut_prediction(F.col("y")).alias("prediction"))


def classification_metrics(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return M.classification_metrics(scored_classes(spark, folder, table))


def confusion_matrix(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return M.confusion_matrix(scored_classes(spark, folder, table))


def regression_metrics(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    """y against the fixed rule 150 + 10 (bmi - 26); rows without bmi are dropped."""
    df = read_table(spark, folder, table)
    bmi = F.col("bmi")
    pred = F.when(bmi.isNotNull() & ~F.isnan(bmi), F.lit(150.0) + F.lit(10.0) * (bmi - F.lit(26.0)))
    return M.regression_metrics(df.select(F.col("y").alias("label"), pred.alias("prediction")))


def route_targets(spark: SparkSession, folder: str, tables=None) -> DataFrame:
    """Each label request resolved against the real tables (names match ignoring case
    and surrounding spaces) with its task, or the first error."""
    real = tables or enabled_tables(spark, folder)
    by_key = {t.strip().lower(): t for t in real}
    requests = read_table(spark, folder, REQUESTS).select(
        "request_id", "dataset_name", "label_column").collect()
    needed: dict[str, set] = {}
    resolved = []
    for r in requests:
        table = by_key.get((r["dataset_name"] or "").strip().lower())
        raw = r["label_column"]
        if table is None:
            resolved.append((r["request_id"], None, None, "unknown_table"))
            continue
        if raw is None or raw.strip(" ") == "":
            resolved.append((r["request_id"], table, None, "missing_label"))
            continue
        schema = read_table(spark, folder, table).schema
        cols = {f.name.strip().lower(): f.name for f in schema.fields}
        label = cols.get(raw.strip().lower())
        if label is None:
            resolved.append((r["request_id"], table, None, "unknown_label"))
            continue
        needed.setdefault(table, set()).add(label)
        resolved.append((r["request_id"], table, label, None))
    counts = {}
    for table, labels in needed.items():
        df = read_table(spark, folder, table).select(*[quoted(c) for c in sorted(labels)])
        for row in distinct_counts_of(df).collect():
            counts[(table, row["column_name"])] = row["distinct_count"]
    rows = []
    for rid, table, label, error in resolved:
        if error:
            rows.append((rid, table, label, None, None, error))
            continue
        dtype = read_table(spark, folder, table).schema[label].dataType
        n = counts.get((table, label))
        rows.append((rid, table, label, n, M.choose_task(dtype, n), None))
    return spark.createDataFrame(rows, "request_id bigint, table_name string, label string, "
                                       "distinct_count bigint, task string, error string")


def _score(tree: M.Tree, test: DataFrame) -> DataFrame:
    scored = M.predict(tree, test, keep=["label"])
    if tree.task == "classification":
        scored = scored.withColumn("label", F.col("label").cast("string"))
        return M.classification_metrics(scored)
    return M.regression_metrics(scored)


def target_scores(df: DataFrame, label: str, task: str, seed: int) -> DataFrame:
    """(metric, feature, value): test metrics, then importances, of a tree fitted to 70% of the rows
    and scored on the others."""
    data = stored(M.split_rows(M.features_and_label(df, label), 0.3, seed))
    tree = M.fit_tree(data.where(F.col("split") == "train").drop("split"), task, seed=seed)
    metrics = _score(tree, data.where(F.col("split") == "test").drop("split"))
    imps = df.sparkSession.createDataFrame([("importance", f, v) for _, f, v in M.feature_importances(tree)],
                                           "metric string, feature string, value double")
    return materialize(metrics.select("metric", F.lit(None).cast("string").alias("feature"), "value").unionByName(imps))


def request_rows(route, scores: DataFrame) -> DataFrame:
    """A routed request's scores with the request that they answer."""
    return scores.select(F.lit(route["request_id"]).cast("long").alias("request_id"),
                         F.lit(route["table_name"]).alias("table_name"), F.lit(route["label"]).alias("label"),
                         F.lit(route["task"]).alias("task"), "metric", "feature", "value")


def evaluate_targets(spark: SparkSession, folder: str, seed: int = SEED,
                     reports: str | None = None) -> DataFrame:
    """For each routed target whose table has a stored synthetic copy: split the
    converted copy, fit the routed tree on 70%, score it on 30%; metrics then
    importances. Requests for the same target share one tree. One report per request is
    written as text."""
    routes = route_targets(spark, folder).where(F.col("error").isNull()).collect()
    copies = dict(synthetic_pairs(spark, folder))
    out_dir = reports or work_dir(spark, "model_reports")
    frames, scores = [], {}
    for r in routes:
        if r["table_name"] not in copies:
            continue
        target = (r["table_name"], r["label"])
        if target not in scores:
            scores[target] = target_scores(converted_synthetic(spark, folder, r["table_name"]), r["label"], r["task"], seed)
        rows = request_rows(r, scores[target])
        report = rows.select(
            F.concat_ws("/", "table_name", "label").alias("target"),
            F.monotonically_increasing_id().alias("line_no"),
            F.concat_ws(" ", F.col("metric"), F.coalesce("feature", F.lit("")),
                        F.col("value").cast("string")).alias("line"))
        write_lines(report.withColumn("target", F.lit(f"{r['table_name']}__{r['label']}__{r['request_id']}")),
                    out_dir, by="target")
        frames.append(rows)
    if not frames:
        return spark.createDataFrame([], "request_id bigint, table_name string, label string, task string, "
                                         "metric string, feature string, value double")
    return union_all(frames)


def efficacy_rows(real: DataFrame, synth: DataFrame, label: str, task: str, seed: int) -> DataFrame:
    """metric, real_trained, synthetic_trained, relative_gap: one tree fitted on the
    real training rows and one on all synthetic rows, both scored on the real test
    rows."""
    data = stored(M.split_rows(M.features_and_label(real, label), 0.3, seed))
    train = data.where(F.col("split") == "train").drop("split")
    test = data.where(F.col("split") == "test").drop("split")
    syn = M.features_and_label(synth, label)
    real_tree = M.fit_tree(train, task, seed=seed)
    syn_tree = M.fit_tree(syn, task, seed=seed)
    a = _score(real_tree, test).withColumnRenamed("value", "real_trained")
    b = _score(syn_tree, test).withColumnRenamed("value", "synthetic_trained")
    gap = F.when(F.col("real_trained") != 0,
                 F.abs(F.col("real_trained") - F.col("synthetic_trained")) / F.abs(F.col("real_trained")))
    return a.join(b, "metric").select("metric", "real_trained", "synthetic_trained", gap.alias("relative_gap"))


def model_efficacy(spark: SparkSession, folder: str, table: str = CLINIC, label: str | None = None,
                   seed: int = SEED) -> DataFrame:
    real = read_table(spark, folder, table)
    label = label or real.columns[-1]
    synth = converted_synthetic(spark, folder, table)
    n = distinct_counts_of(real.select(quoted(label))).first()["distinct_count"]
    task = M.choose_task(real.schema[label].dataType, n)
    keep = [f.name for f in real.schema.fields if kind_of(f.dataType) is not None]
    return efficacy_rows(real.select(*[quoted(c) for c in keep]), synth, label, task, seed)
