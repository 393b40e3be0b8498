"""Column profiling: counts, distinct values, moments, quartiles, modes, extremes.

The scan count of a profile does not depend on the number of columns: one pass
unpivots every row into (column, exact value) entries and counts them, missing values
included. Those value counts (a map-side combined aggregate) give every field: row
and missing counts, distinct counts, modes, moments (taken about the mean in a second
pass over the counts), extremes, true/false counts and exact quartiles. A streaming
profile keeps the same counts as state and reuses the same code.

Quartiles are read off running totals of the value counts (see
:mod:`twinlake.functions.ranks`), so no column is ever gathered into a single task.
The approximate profile estimates distinct counts (HyperLogLog++) and quartiles
(Greenwald-Khanna) in a single row-level pass instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinlake.functions.kinds import (as_double, as_ntz, exact_key, is_missing,
                                      kind_of, profiled_columns, quoted)
from twinlake.functions.ranks import at_ranks, ceil_share, running_totals
from twinlake.functions.runtime import stored

PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("missing_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("skewness", T.DoubleType()),
    T.StructField("kurtosis", T.DoubleType()),
    T.StructField("q25", T.DoubleType()),
    T.StructField("q50", T.DoubleType()),
    T.StructField("q75", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("min_time", T.TimestampNTZType()),
    T.StructField("max_time", T.TimestampNTZType()),
    T.StructField("mode_value", T.StringType()),
    T.StructField("mode_count", T.LongType()),
    T.StructField("true_count", T.LongType()),
    T.StructField("false_count", T.LongType()),
])
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]



def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def _columns_frame(df: DataFrame, cols) -> DataFrame:
    """A small driver-built table of (column_name, kind, ordinal): one row per
    profiled column, built from the schema only."""
    spark = df.sparkSession
    return spark.createDataFrame(
        [(name, kind, ordinal) for name, kind, _, ordinal in cols],
        "column_name string, kind string, ordinal int")


def _select(df: DataFrame, kinds=None, columns=None):
    cols = profiled_columns(df)
    if kinds is not None:
        cols = [c for c in cols if c[1] in kinds]
    if columns is not None:
        cols = [c for c in cols if c[0] in columns]
    return cols


# --------------------------------------------------------------------------- pass 1

def column_stats(df: DataFrame, cols) -> DataFrame:
    """Per column: row_count, missing_count, n (non-NULL numeric values), mean,
    stddev, skewness, kurtosis, min_value, max_value, min_time, max_time,
    true_count, false_count. One scan, one row per column that has rows."""
    entries = []
    for name, kind, dtype, _ in cols:
        c = quoted(name)
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            is_missing(c, dtype).alias("missing"),
            (c.cast("double") if kind == "numeric" else _null("double")).alias("x"),
            (as_ntz(c, dtype) if kind == "timestamp" else _null("timestamp_ntz")).alias("t"),
            (c if kind == "boolean" else _null("boolean")).alias("b"),
        ))
    long = df.select(F.inline(F.array(*entries)))
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("missing")).alias("missing_count"),
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.skewness("x").alias("skewness"),
        F.kurtosis("x").alias("kurtosis"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
        F.min("t").alias("min_time"),
        F.max("t").alias("max_time"),
        F.count_if(F.col("b")).alias("true_count"),
        F.count_if(~F.col("b")).alias("false_count"),
    )


# --------------------------------------------------------------------------- pass 2

def value_counts(df: DataFrame, cols, keep_missing: bool = False) -> DataFrame:
    """(column_name, key, num, text, t, b, cnt): one row per column and distinct
    present value. ``key`` is the exact value (see :func:`exact_key`), ``num`` the
    value widened to double (numeric columns), ``text`` the value of a string column,
    ``t`` a timestamp-kind value as timestamp_ntz and ``b`` a boolean. With
    ``keep_missing`` every column also gets one row with a NULL key counting its
    missing values (NULL, blank text); otherwise they are left out before the
    shuffle."""
    entries = []
    for name, kind, dtype, _ in cols:
        c = quoted(name)
        present = ~is_missing(c, dtype)
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            present.alias("present"),
            F.when(present, exact_key(c, dtype)).alias("key"),
            F.when(present, c.cast("double") if kind == "numeric" else _null("double")).alias("num"),
            F.lit(kind == "string").alias("is_text"),
            F.when(present, as_ntz(c, dtype) if kind == "timestamp" else _null("timestamp_ntz")).alias("t"),
            F.when(present, c if kind == "boolean" else _null("boolean")).alias("b"),
        ))
    arr = F.array(*entries)
    if not keep_missing:
        arr = F.filter(arr, lambda e: e["present"])
    long = df.select(F.inline(arr))
    # num, t and b are functions of the key; min keeps the plan deterministic and works as
    # streaming state as well. A text is taken from its key: a minimum of texts would make
    # Spark sort every cell instead of hashing it.
    counted = long.groupBy("column_name", "key").agg(
        F.min("num").alias("num"), F.max("is_text").alias("is_text"), F.min("t").alias("t"),
        F.min("b").alias("b"), F.count(F.lit(1)).alias("cnt"))
    return counted.select("column_name", "key", "num", F.when(F.col("is_text"), F.col("key")["s"]).alias("text"),
                          "t", "b", "cnt")


def stats_from_counts(vc: DataFrame, keys=("column_name",)) -> DataFrame:
    """Per column from value counts with missing rows: row_count, missing_count,
    distinct_count, n, mean, stddev (sample), skewness, kurtosis (population,
    excess), min/max value and time, true/false counts. Central moments are taken
    about the mean in a second pass over the counts, which keeps them accurate."""
    present = F.col("key").isNotNull()
    keys = list(keys)
    first = vc.groupBy(*keys).agg(
        F.sum("cnt").alias("row_count"),
        F.sum(F.when(~present, F.col("cnt")).otherwise(0)).alias("missing_count"),
        F.count_if(present).alias("distinct_count"),
        F.sum(F.when(F.col("num").isNotNull(), F.col("cnt")).otherwise(0)).alias("n"),
        F.sum(F.col("num") * F.col("cnt")).alias("_s1"),
        F.min("num").alias("min_value"), F.max("num").alias("max_value"),
        F.min("t").alias("min_time"), F.max("t").alias("max_time"),
        F.sum(F.when(F.col("b"), F.col("cnt")).otherwise(0)).alias("true_count"),
        F.sum(F.when(~F.col("b"), F.col("cnt")).otherwise(0)).alias("false_count"))
    first = first.withColumn("mean", F.when(F.col("n") > 0, F.col("_s1") / F.col("n"))).drop("_s1")
    d = F.col("num") - F.col("mean")
    central = (vc.where(F.col("num").isNotNull())
               .join(F.broadcast(first.select(*keys, "mean")), keys)
               .groupBy(*keys).agg(
                   F.sum(F.col("cnt") * d * d).alias("_c2"),
                   F.sum(F.col("cnt") * d * d * d).alias("_c3"),
                   F.sum(F.col("cnt") * d * d * d * d).alias("_c4")))
    out = first.join(central, keys, "left")
    n = F.col("n")
    m2, m3, m4 = F.col("_c2") / n, F.col("_c3") / n, F.col("_c4") / n
    # The mean of equal values is a rounded sum, so equality is read off the extremes.
    flat = (F.col("min_value") == F.col("max_value")) & ~F.isnan("min_value")
    return out.select(
        *keys, "row_count", "missing_count", "distinct_count", "n",
        F.when(flat, F.col("min_value")).otherwise(F.col("mean")).alias("mean"),
        F.when(n >= 2, F.when(flat, F.lit(0.0)).otherwise(F.sqrt(F.col("_c2") / (n - 1)))).alias("stddev"),
        F.when((n > 0) & ~flat, m3 / F.pow(m2, 1.5)).alias("skewness"),
        F.when((n > 0) & ~flat, m4 / (m2 * m2) - 3).alias("kurtosis"),
        "min_value", "max_value", "min_time", "max_time", "true_count", "false_count")


def distinct_from_counts(vc: DataFrame) -> DataFrame:
    return vc.groupBy("column_name").agg(F.count_if(F.col("key").isNotNull()).alias("distinct_count"))


def modes_from_counts(vc: DataFrame, keys=("column_name",)) -> DataFrame:
    """Most rows wins; ties go to the smallest value in code-point order."""
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("text").alias("text")))
    return (vc.where(F.col("text").isNotNull()).groupBy(*keys).agg(best.alias("m"))
            .select(*keys, F.col("m.text").alias("mode_value"),
                    (-F.col("m.neg")).alias("mode_count")))


def quartiles_from_counts(vc: DataFrame, keys=("column_name",)) -> DataFrame:
    """Values at 1-based ranks ceil(n/4), ceil(n/2), ceil(3n/4) of each numeric
    column, NaN sorting above every number."""
    keys = list(keys)
    nums = vc.where(F.col("num").isNotNull()).select(*keys, "num", "cnt")
    cum = running_totals(nums, keys, [F.col("num").asc()], ["cnt"])
    n = F.col("total_cnt")
    return at_ranks(cum, keys, "num", "cnt", {
        "q25": ceil_share(n, 1, 4), "q50": ceil_share(n, 1, 2), "q75": ceil_share(n, 3, 4)})


# --------------------------------------------------------------------------- public

def missing_counts(df: DataFrame) -> DataFrame:
    """NULLs per column, every column; for text also values blank after trimming
    spaces. NaN and empty lists are values."""
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        is_missing(quoted(f.name), f.dataType).alias("missing"))
               for f in df.schema.fields]
    return (df.select(F.inline(F.array(*entries))).groupBy("column_name")
            .agg(F.count_if(F.col("missing")).alias("missing_count")))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct present values per profiled column."""
    cols = _select(df)
    counted = distinct_from_counts(value_counts(df, cols))
    return (_columns_frame(df, cols).join(counted, "column_name", "left")
            .select("column_name", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")))


def numeric_moments(df: DataFrame) -> DataFrame:
    cols = _select(df, kinds=("numeric",))
    stats = column_stats(df, cols)
    return (_columns_frame(df, cols).join(stats, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "stddev",
                    "min_value", "max_value", "skewness", "kurtosis"))


def quartiles(df: DataFrame) -> DataFrame:
    cols = _select(df, kinds=("numeric",))
    q = quartiles_from_counts(value_counts(df, cols))
    return (_columns_frame(df, cols).join(q, "column_name", "left")
            .select("column_name", "q25", "q50", "q75"))


def modes(df: DataFrame) -> DataFrame:
    cols = _select(df, kinds=("string",))
    m = modes_from_counts(value_counts(df, cols))
    return (_columns_frame(df, cols).join(m, "column_name", "left")
            .select("column_name", "mode_value",
                    F.coalesce("mode_count", F.lit(0)).cast("long").alias("mode_count")))


def profile_table(df: DataFrame, table_name: str, kinds=None,
                  approximate: bool = False) -> DataFrame:
    """One fixed-schema profile row per profiled column (see ``PROFILE_SCHEMA``).

    Fields that do not apply to a column's kind are NULL. An empty table still gives
    one row per column with counts 0. With ``approximate`` the distinct counts come
    from HyperLogLog++ and quartiles from a Greenwald-Khanna summary, both computed in
    the first pass; every other field stays exact.
    """
    cols = _select(df, kinds=kinds)
    if approximate:
        base = _columns_frame(df, cols)
        stats = column_stats(df, cols)
        approx = approx_column_stats(df, cols)
        parts = [stats, approx]
        string_cols = [c for c in cols if c[1] == "string"]
        if string_cols:
            parts.append(modes_from_counts(value_counts(df, string_cols)))
    else:
        return profile_from_counts(value_counts(df, cols, keep_missing=True), cols, table_name,
                                   df.sparkSession)
    out = base
    for p in parts:
        out = out.join(p, "column_name", "left")
    return _assemble(out, table_name)


def profile_from_counts(vc: DataFrame, cols, table_name: str, spark) -> DataFrame:
    """The fixed-schema profile from value counts that include missing rows: one
    scan of the table (or a stream's running counts) gives every field. The counts are
    stored, so that the table isn't counted anew for each group of fields."""
    vc = stored(vc)
    base = spark.createDataFrame([(n, k, o) for n, k, _, o in cols],
                                 "column_name string, kind string, ordinal int")
    out = base.join(stats_from_counts(vc), "column_name", "left").join(
        modes_from_counts(vc), "column_name", "left")
    if any(c[1] == "numeric" for c in cols):
        out = out.join(quartiles_from_counts(vc), "column_name", "left")
    return _assemble(out, table_name)


def profile_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables from one union of their value counts, so the
    exact-rank pass (and its checkpoint) runs once for all of them. Each table is
    still counted on its own, and only once."""
    spark = next(iter(frames.values())).sparkSession
    counts, base_rows, numeric = [], [], False
    for name, df in frames.items():
        cols = _select(df)
        numeric = numeric or any(c[1] == "numeric" for c in cols)
        base_rows += [(name, n, k, o) for n, k, _, o in cols]
        counts.append(value_counts(df, cols, keep_missing=True).withColumn("table_name", F.lit(name)))
    vc = counts[0]
    for c in counts[1:]:
        vc = vc.unionByName(c)
    vc = stored(vc)
    keys = ["table_name", "column_name"]
    base = spark.createDataFrame(base_rows, "table_name string, column_name string, kind string, ordinal int")
    out = base.join(stats_from_counts(vc, keys), keys, "left").join(modes_from_counts(vc, keys), keys, "left")
    if numeric:
        out = out.join(quartiles_from_counts(vc, keys), keys, "left")
    return _assemble(out, None)


def _assemble(out: DataFrame, table_name: str | None) -> DataFrame:
    have = set(out.columns)

    def field(name, kinds_ok, default=None):
        col = F.col(name) if name in have else F.lit(default)
        return F.when(F.col("kind").isin(*kinds_ok), col)

    num = ("numeric",)
    return out.select(
        (F.col("table_name") if table_name is None else F.lit(table_name)).cast("string").alias("table_name"),
        F.col("kind"), F.col("ordinal").cast("int").alias("ordinal"), F.col("column_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("missing_count"), F.lit(0)).cast("long").alias("missing_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        *[field(c, num).cast("double").alias(c)
          for c in ("mean", "stddev", "skewness", "kurtosis", "q25", "q50", "q75",
                    "min_value", "max_value")],
        field("min_time", ("timestamp",)).cast("timestamp_ntz").alias("min_time"),
        field("max_time", ("timestamp",)).cast("timestamp_ntz").alias("max_time"),
        field("mode_value", ("string",)).cast("string").alias("mode_value"),
        F.when(F.col("kind") == "string", F.coalesce(F.col("mode_count"), F.lit(0)))
        .cast("long").alias("mode_count"),
        F.when(F.col("kind") == "boolean", F.coalesce(F.col("true_count"), F.lit(0)))
        .cast("long").alias("true_count"),
        F.when(F.col("kind") == "boolean", F.coalesce(F.col("false_count"), F.lit(0)))
        .cast("long").alias("false_count"),
    )


def profile_changes(profiles: DataFrame, old: str, new: str) -> DataFrame:
    """(column_name, kind, statistic, old_value, new_value, change, old_text, new_text): each
    field of the profile whose table_name is ``old`` against that of ``new``, for the fields
    that apply to the column's kind. Times are seconds since 1970; the mode is text."""
    applies = {
        "numeric": ("mean", "stddev", "skewness", "kurtosis", "q25", "q50", "q75", "min_value", "max_value"),
        "timestamp": ("min_time", "max_time"), "string": ("mode_value", "mode_count"),
        "boolean": ("true_count", "false_count")}

    def entry(name):
        number, text = F.col(name), F.lit(None)
        if name == "mode_value":
            number, text = text, number
        elif name in applies["timestamp"]:
            number = as_double(number, T.TimestampNTZType()) / 1e6
        return F.struct(F.lit(name).alias("statistic"), number.cast("double").alias("value"),
                        text.cast("string").alias("text"))

    entries = [entry(c) for c in ("row_count", "missing_count", "distinct_count")]
    entries += [F.when(F.col("kind") == kind, entry(c)) for kind, names in applies.items() for c in names]
    fields = profiles.select("table_name", "column_name", "kind",
                             F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))

    def of(side, column):
        return F.max(F.when(F.col("table_name") == side, F.col(column)))

    return (fields.groupBy("column_name", "kind", "statistic")
            .agg(of(old, "value").alias("old_value"), of(new, "value").alias("new_value"),
                 of(old, "text").alias("old_text"), of(new, "text").alias("new_text"))
            .select("column_name", "kind", "statistic", "old_value", "new_value",
                    (F.col("new_value") - F.col("old_value")).alias("change"), "old_text", "new_text"))


def profile_kind(df: DataFrame, kind: str, table_name: str = "") -> DataFrame:
    """Profile restricted to one kind of column."""
    return profile_table(df, table_name, kinds=(kind,))


def profile_numeric(df: DataFrame) -> DataFrame:
    return profile_kind(df, "numeric").select(
        "column_name", "row_count", "missing_count", "distinct_count", "mean", "stddev",
        "skewness", "kurtosis", "q25", "q50", "q75", "min_value", "max_value")


def profile_strings(df: DataFrame) -> DataFrame:
    return profile_kind(df, "string").select(
        "column_name", "row_count", "missing_count", "distinct_count", "mode_value",
        "mode_count")


def profile_timestamps(df: DataFrame, table_name: str) -> DataFrame:
    return profile_kind(df, "timestamp", table_name).select(
        "table_name", "column_name", "row_count", "missing_count", "distinct_count",
        "min_time", "max_time")


def profile_booleans(df: DataFrame, table_name: str) -> DataFrame:
    return profile_kind(df, "boolean", table_name).select(
        "table_name", "column_name", "row_count", "missing_count", "distinct_count",
        "true_count", "false_count")


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, n_columns, n_rows); n_columns counts every column."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(len(df.columns)).cast("long").alias("n_columns"), "n_rows")


# --------------------------------------------------------------------------- approx

def approx_column_stats(df: DataFrame, cols, rsd: float = 0.01,
                        accuracy: int = 10000) -> DataFrame:
    """Per column, from one pass: distinct_count estimated by HyperLogLog++ over the
    exact value key, and q25/q50/q75 from a Greenwald-Khanna summary with relative
    rank error 1/accuracy (NaN left out)."""
    entries = []
    for name, kind, dtype, _ in cols:
        c = quoted(name)
        num = c.cast("double") if kind == "numeric" else _null("double")
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.when(~is_missing(c, dtype), exact_key(c, dtype)).alias("key"),
            F.when(~F.isnan(num), num).alias("num"),
        ))
    long = df.select(F.inline(F.array(*entries)))
    q = F.percentile_approx("num", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("column_name").agg(
        F.approx_count_distinct(F.to_json(F.col("key")), rsd).alias("distinct_count"),
        q.alias("_q")).select(
        "column_name", "distinct_count", F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    cols = _select(df)
    est = approx_column_stats(df, cols, rsd=rsd).select("column_name", "distinct_count")
    return (_columns_frame(df, cols).join(est, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_estimate")))


def approx_quartiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    cols = _select(df, kinds=("numeric",))
    est = approx_column_stats(df, cols, accuracy=accuracy).select("column_name", "q25", "q50", "q75")
    return _columns_frame(df, cols).join(est, "column_name", "left").select(
        "column_name", "q25", "q50", "q75")


def approx_modes(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-hitter modes without counting every value.

    A frequent-items summary (Karp-Schenker-Papadimitriou counters, bounded memory
    per partition) proposes every value that may hold more than ``share`` of a
    column's present values; only those candidates (a bounded number per column) are
    then counted exactly, by a broadcast semi-join and a map-side combined aggregate.
    If no candidate exists, every value holds at most ``share`` of the present values,
    so the smallest present value with estimate 0 is within the allowed error.
    """
    cols = _select(df, kinds=("string",))
    base = _columns_frame(df, cols)
    if not cols:
        return base.select("column_name", F.lit(None).cast("string").alias("mode_value"),
                           F.lit(0).cast("long").alias("mode_count_estimate"))
    names = [n for n, *_ in cols]
    present = df.select(*[F.when(~is_missing(quoted(n), t), quoted(n)).alias(n)
                          for n, _, t, _ in cols])
    # Each column is read on its own, so the share is that of its present values however few.
    found = [present.select(quoted(n).alias("text")).where("text is not null").freqItems(["text"], support=share / 2)
             .select(F.lit(n).alias("column_name"), F.explode("text_freqItems").alias("text")) for n in names]
    cand_rows = reduce(DataFrame.union, found)
    entries = [F.struct(F.lit(n).alias("column_name"), quoted(n).alias("text")) for n in names]
    long = present.select(F.inline(F.array(*entries))).where(F.col("text").isNotNull())
    counted = (long.join(F.broadcast(cand_rows), ["column_name", "text"], "left_semi")
               .groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("cnt")))
    best = modes_from_counts(counted)
    fallback = long.groupBy("column_name").agg(F.min("text").alias("min_text"))
    return (base.join(best, "column_name", "left").join(fallback, "column_name", "left")
            .select("column_name",
                    F.coalesce("mode_value", "min_text").alias("mode_value"),
                    F.coalesce("mode_count", F.lit(0)).cast("long").alias("mode_count_estimate")))
