"""Real-versus-synthetic comparison.

Both sides are typed DataFrames with the real table's columns. Every measure is an
aggregate over both sides (value counts, running totals, contingency tables), so no
side is collected; only per-column summaries (a few numbers per column, or a
columns-by-columns matrix) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinlake.functions.gram import pair_correlations
from twinlake.functions.kinds import as_text, kind_of, profiled_columns, quoted
from twinlake.functions.ranks import at_ranks, ceil_share, join_on, running_totals
from twinlake.functions.runtime import stored
from twinlake.operators.nearest import nearest_distances
from twinlake.operators.synth import split_kinds, fit_continuous

REAL, SYNTH = "real", "synthetic"


def _numeric(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == "numeric"]


def _present_num(c: Column) -> Column:
    x = c.cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x), x)


def _long_numeric(df: DataFrame, cols: list[str], side: str) -> DataFrame:
    """(side, column_name, x) for present (not NULL, not NaN) numeric values."""
    if not cols:
        return df.sparkSession.createDataFrame([], "side string, column_name string, x double")
    entries = [F.struct(F.lit(c).alias("column_name"), _present_num(quoted(c)).alias("x"))
               for c in cols]
    return (df.select(F.lit(side).alias("side"), F.inline(F.array(*entries)))
            .where(F.col("x").isNotNull()))


def _both_numeric(real: DataFrame, synth: DataFrame, cols: list[str]) -> DataFrame:
    return _long_numeric(real, cols, REAL).unionByName(_long_numeric(synth, cols, SYNTH))


# --------------------------------------------------------------------------- C2/C3

def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_a, column_b, pair_rows, correlation) for every ordered pair of numeric
    columns, diagonal included; rows count where both are present (not NULL/NaN)."""
    cols = cols if cols is not None else _numeric(df)
    half = pair_correlations(df, {c: _present_num(quoted(c)) for c in cols}).drop("stratum")
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for i, a in enumerate(cols) for b in cols[i:]],
                                 "column_a string, column_b string")
    half = grid.join(half, ["column_a", "column_b"], "left").select(
        "column_a", "column_b", F.coalesce("pair_rows", F.lit(0)).alias("pair_rows"),
        "correlation")
    mirror = half.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"),
        "pair_rows", "correlation")
    return half.unionByName(mirror)


def compare_correlations(real: DataFrame, synth: DataFrame) -> DataFrame:
    """Unordered pairs of distinct numeric columns (real schema order) with both
    sides' correlations and their difference."""
    cols = _numeric(real)
    order = {c: i for i, c in enumerate(cols)}
    r = correlation_matrix(real, cols).select("column_a", "column_b", F.col("correlation").alias("real_corr"))
    s = correlation_matrix(synth, cols).select("column_a", "column_b",
                                                F.col("correlation").alias("synthetic_corr"))
    keep = F.col("column_a") != F.col("column_b")
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    keep = keep & (pos[F.col("column_a")] < pos[F.col("column_b")])
    joined = r.where(keep).join(s.where(keep), ["column_a", "column_b"], "full")
    nan_null = lambda c: F.when(~F.isnan(c), c)
    return joined.select(
        "column_a", "column_b", nan_null(F.col("real_corr")).alias("real_corr"),
        nan_null(F.col("synthetic_corr")).alias("synthetic_corr"),
        (nan_null(F.col("synthetic_corr")) - nan_null(F.col("real_corr"))).alias("difference"))


# --------------------------------------------------------------------------- C4/C8

def _categorical_columns(df: DataFrame) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in df.schema.fields
            if kind_of(f.dataType) in ("string", "boolean")]


def histograms(real: DataFrame, synth: DataFrame, bins: int = 20) -> DataFrame:
    """Counts and shares per shared equal-width bin (numeric columns) or per category
    (text and boolean columns) for both sides."""
    spark = real.sparkSession
    nums = _numeric(real)
    long = _both_numeric(real, synth, nums)
    ranges = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = F.col("hi") - F.col("lo")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor(F.lit(bins) * (F.col("x") - F.col("lo")) / width).cast("int") + 1))
    counted = (long.join(F.broadcast(ranges), "column_name").withColumn("bin", b.cast("int"))
               .groupBy("column_name", "bin").agg(
                   F.count_if(F.col("side") == REAL).alias("real_count"),
                   F.count_if(F.col("side") == SYNTH).alias("synthetic_count")))
    grid = ranges.select("column_name", "lo", "hi",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    numeric = grid.join(counted, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"), F.lit(None).cast("string").alias("category"),
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("bin_low"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("bin_high"),
        F.coalesce("real_count", F.lit(0)).alias("real_count"),
        F.coalesce("synthetic_count", F.lit(0)).alias("synthetic_count"))

    cats = _categorical_columns(real)
    parts = [numeric]
    if cats:
        def long_cat(df, side):
            entries = []
            for name, dtype in cats:
                c = quoted(name)
                present = c.isNotNull() & (F.trim(c) != "") if kind_of(dtype) == "string" else c.isNotNull()
                entries.append(F.struct(F.lit(name).alias("column_name"),
                                        F.when(present, as_text(c, dtype)).alias("category")))
            return (df.select(F.lit(side).alias("side"), F.inline(F.array(*entries)))
                    .where(F.col("category").isNotNull()))
        cl = long_cat(real, REAL).unionByName(long_cat(synth, SYNTH))
        parts.append(cl.groupBy("column_name", "category").agg(
            F.count_if(F.col("side") == REAL).alias("real_count"),
            F.count_if(F.col("side") == SYNTH).alias("synthetic_count")).select(
            "column_name", F.lit(None).cast("int").alias("bin"), "category",
            F.lit(None).cast("double").alias("bin_low"), F.lit(None).cast("double").alias("bin_high"),
            "real_count", "synthetic_count"))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    totals = rows.groupBy("column_name").agg(F.sum("real_count").alias("rt"),
                                            F.sum("synthetic_count").alias("st"))
    del spark
    return rows.join(totals, "column_name").select(
        "column_name", "bin", "category", "bin_low", "bin_high",
        F.col("real_count").cast("long").alias("real_count"),
        F.col("synthetic_count").cast("long").alias("synthetic_count"),
        F.when(F.col("rt") > 0, F.col("real_count") / F.col("rt")).alias("real_share"),
        F.when(F.col("st") > 0, F.col("synthetic_count") / F.col("st")).alias("synthetic_share"))


def js_distance(hist: DataFrame) -> DataFrame:
    """Jensen-Shannon distance (base 2) per column over the histogram shares."""
    p, q = F.col("real_share"), F.col("synthetic_share")
    m = (p + q) / 2

    def term(s):
        return F.when(s > 0, s * F.log2(s / m)).otherwise(F.lit(0.0))

    agg = hist.groupBy("column_name").agg(
        F.sum(F.lit(0.5) * term(p) + F.lit(0.5) * term(q)).alias("js"),
        F.max(p.isNull().cast("int")).alias("p_empty"),
        F.max(q.isNull().cast("int")).alias("q_empty"))
    return agg.select("column_name", F.when(
        (F.col("p_empty") == 0) & (F.col("q_empty") == 0),
        F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("js"))))).alias("js_distance"))


# --------------------------------------------------------------------------- C5

def box_stats(real: DataFrame, synth: DataFrame) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per numeric column and
    side."""
    spark = real.sparkSession
    nums = _numeric(real)
    vc = (_both_numeric(real, synth, nums).groupBy("side", "column_name", "x")
          .agg(F.count(F.lit(1)).alias("cnt")))
    cum = running_totals(vc, ["side", "column_name"], [F.col("x").asc()], ["cnt"])
    n = F.col("total_cnt")
    q = at_ranks(cum, ["side", "column_name"], "x", "cnt", {
        "q1": ceil_share(n, 1, 4), "median": ceil_share(n, 1, 2), "q3": ceil_share(n, 3, 4)})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "lo_fence", F.col("q1") - F.lit(1.5) * F.col("iqr")).withColumn(
        "hi_fence", F.col("q3") + F.lit(1.5) * F.col("iqr"))
    figures = cum.join(F.broadcast(q), ["side", "column_name"]).groupBy("side", "column_name").agg(
        F.sum("cnt").alias("n"),
        F.min(F.when(F.col("x") >= F.col("lo_fence"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("hi_fence"), F.col("x"))).alias("upper_whisker"),
        F.sum(F.when(F.col("x") < F.col("lo_fence"), F.col("cnt")).otherwise(0)).alias("outliers_low"),
        F.sum(F.when(F.col("x") > F.col("hi_fence"), F.col("cnt")).otherwise(0)).alias("outliers_high"))
    grid = spark.createDataFrame([(c, s) for c in nums for s in (REAL, SYNTH)],
                                 "column_name string, side string")
    return (grid.join(q, ["side", "column_name"], "left").join(figures, ["side", "column_name"], "left")
            .select("column_name", "side", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                    F.coalesce("outliers_low", F.lit(0)).cast("long").alias("outliers_low"),
                    F.coalesce("outliers_high", F.lit(0)).cast("long").alias("outliers_high")))


# --------------------------------------------------------------------------- C6

def scatter_density(real: DataFrame, synth: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Row counts per side on a shared grid of two numeric columns."""
    def side(df, name):
        return df.select(F.lit(name).alias("side"), _present_num(quoted(x)).alias("x"),
                         _present_num(quoted(y)).alias("y")).where(
            F.col("x").isNotNull() & F.col("y").isNotNull())
    pts = side(real, REAL).unionByName(side(synth, SYNTH))
    xlo, xhi, ylo, yhi = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if xlo is None:
        return pts.sparkSession.createDataFrame(
            [], "x_bin int, y_bin int, x_low double, y_low double, real_count bigint, synthetic_count bigint")

    def bin_of(v, lo, hi):
        if hi == lo:
            return F.lit(1)
        return F.least(F.lit(bins), F.floor(F.lit(bins) * (v - F.lit(lo)) / F.lit(hi - lo)).cast("int") + 1)

    def low_edge(b, lo, hi):
        return F.lit(lo) + (b - 1) * F.lit(hi - lo) / F.lit(bins)

    cells = pts.select("side", bin_of(F.col("x"), xlo, xhi).cast("int").alias("x_bin"),
                       bin_of(F.col("y"), ylo, yhi).cast("int").alias("y_bin"))
    return cells.groupBy("x_bin", "y_bin").agg(
        F.count_if(F.col("side") == REAL).alias("real_count"),
        F.count_if(F.col("side") == SYNTH).alias("synthetic_count")).select(
        "x_bin", "y_bin", low_edge(F.col("x_bin"), xlo, xhi).alias("x_low"),
        low_edge(F.col("y_bin"), ylo, yhi).alias("y_low"),
        F.col("real_count").cast("long"), F.col("synthetic_count").cast("long"))


# --------------------------------------------------------------------------- C7

def cdf_distance(real: DataFrame, synth: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov statistic per numeric column over every value present on
    either side."""
    spark = real.sparkSession
    nums = _numeric(real)
    vc = _both_numeric(real, synth, nums).groupBy("column_name", "x").agg(
        F.count_if(F.col("side") == REAL).alias("rc"), F.count_if(F.col("side") == SYNTH).alias("sc"))
    cum = running_totals(vc, ["column_name"], [F.col("x").asc()], ["rc", "sc"])
    gap = F.abs(F.try_divide("cum_rc", "total_rc") - F.try_divide("cum_sc", "total_sc"))
    ks = cum.groupBy("column_name").agg(
        F.first("total_rc").alias("real_n"), F.first("total_sc").alias("synthetic_n"),
        F.max(gap).alias("ks"))
    base = spark.createDataFrame([(c,) for c in nums], "column_name string")
    return base.join(ks, "column_name", "left").select(
        "column_name", F.coalesce("real_n", F.lit(0)).cast("long").alias("real_n"),
        F.coalesce("synthetic_n", F.lit(0)).cast("long").alias("synthetic_n"),
        F.when((F.col("real_n") > 0) & (F.col("synthetic_n") > 0), F.col("ks")).alias("ks_statistic"))


# --------------------------------------------------------------------------- C9

def categorical_split(df: DataFrame):
    """(categorical, continuous) column names: text, boolean and two-valued numeric
    columns are categorical; other numeric columns continuous."""
    disc, cont = split_kinds(df)
    cat = [c[0] for c in disc if c[1] in ("string", "boolean", "numeric")]
    return cat, [c[0] for c in cont]


def associations(df: DataFrame) -> DataFrame:
    """Theil's U between categorical columns and the correlation ratio of each
    categorical against each continuous column, over rows where both are present."""
    spark = df.sparkSession
    cat, cont = categorical_split(df)
    types = {f.name: f.dataType for f in df.schema.fields}

    def cat_value(name):
        c, t = quoted(name), types[name]
        if kind_of(t) == "string":
            return F.when(c.isNotNull() & (F.trim(c) != ""), c)
        if kind_of(t) == "numeric":
            return F.when(~F.isnan(c.cast("double")), as_text(c, t))
        return as_text(c, t)

    pair_entries = []
    for i, a in enumerate(cat):
        for b in cat[i + 1:]:
            va, vb = cat_value(a), cat_value(b)
            pair_entries.append(F.when(va.isNotNull() & vb.isNotNull(), F.struct(
                F.lit(a).alias("a"), F.lit(b).alias("b"), va.alias("va"), vb.alias("vb"))))
    parts = []
    if pair_entries:
        cc = stored(df.select(F.inline(F.filter(F.array(*pair_entries), lambda p: p.isNotNull())))
                    .groupBy("a", "b", "va", "vb").agg(F.count(F.lit(1)).alias("n")))

        def entropy(counts, name):
            """Entropy (nats) of each unordered pair's counts; a single value has none."""
            total = F.sum("n")
            return counts.groupBy("a", "b").agg(total.alias(f"tot_{name}"), F.when(F.count(F.lit(1)) > 1, F.log(total) - F.sum(
                F.col("n") * F.log("n")) / total).otherwise(0.0).alias(f"h_{name}"))

        # A pair's counts are added up value by value, so they never meet in one task.
        ha, hb = (entropy(cc.groupBy("a", "b", v).agg(F.sum("n").alias("n")), name) for v, name in (("va", "a"), ("vb", "b")))
        h = entropy(cc, "ab").withColumnRenamed("tot_ab", "tot").join(ha, ["a", "b"]).join(hb, ["a", "b"])
        # U(a|b) = (H(a) - H(a|b)) / H(a), H(a|b) = H(a,b) - H(b).
        u_ab = h.select(F.col("a").alias("column_a"), F.col("b").alias("column_b"),
                        F.lit("theils_u").alias("measure"), F.col("tot").alias("pair_rows"),
                        F.when(F.col("h_a") > 0, (F.col("h_a") - (F.col("h_ab") - F.col("h_b"))) / F.col("h_a")).alias("value"))
        u_ba = h.select(F.col("b").alias("column_a"), F.col("a").alias("column_b"),
                        F.lit("theils_u").alias("measure"), F.col("tot").alias("pair_rows"),
                        F.when(F.col("h_b") > 0, (F.col("h_b") - (F.col("h_ab") - F.col("h_a"))) / F.col("h_b")).alias("value"))
        parts += [u_ab, u_ba]
    num_entries = []
    for a in cat:
        for b in cont:
            va, xb = cat_value(a), _present_num(quoted(b))
            num_entries.append(F.when(va.isNotNull() & xb.isNotNull(), F.struct(
                F.lit(a).alias("a"), F.lit(b).alias("b"), va.alias("va"), xb.alias("x"))))
    if num_entries:
        groups = stored(df.select(F.inline(F.filter(F.array(*num_entries), lambda p: p.isNotNull())))
                        .groupBy("a", "b", "va").agg(F.count(F.lit(1)).alias("ng"), F.avg("x").alias("mg"),
                                                     F.var_pop("x").alias("vg"), F.min("x").alias("low"),
                                                     F.max("x").alias("high")))
        means = groups.groupBy("a", "b").agg(F.sum("ng").alias("tot"), (F.sum(F.col("ng") * F.col("mg")) / F.sum("ng")).alias("mean"))
        g = groups.join(F.broadcast(means), ["a", "b"])
        eta = g.groupBy("a", "b").agg(
            F.first("tot").alias("tot"),
            F.sum(F.col("ng") * (F.col("mg") - F.col("mean")) ** 2).alias("between"),
            F.sum(F.col("ng") * F.col("vg")).alias("within"),
            (F.max("high") > F.min("low")).alias("varies"))
        total = F.col("between") + F.col("within")
        parts.append(eta.select(
            F.col("a").alias("column_a"), F.col("b").alias("column_b"),
            F.lit("correlation_ratio").alias("measure"), F.col("tot").alias("pair_rows"),
            F.when(F.col("varies"), F.sqrt(F.least(F.lit(1.0), F.col("between") / total))).alias("value")))
    grid = ([(a, b, "theils_u") for a in cat for b in cat if a != b]
            + [(a, b, "correlation_ratio") for a in cat for b in cont])
    base = spark.createDataFrame(grid, "column_a string, column_b string, measure string")
    if not parts:
        return base.select("*", F.lit(0).cast("long").alias("pair_rows"),
                           F.lit(None).cast("double").alias("value"))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    return base.join(found, ["column_a", "column_b", "measure"], "left").select(
        "column_a", "column_b", "measure",
        F.coalesce("pair_rows", F.lit(0)).cast("long").alias("pair_rows"),
        F.when(F.col("value").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("value")))).alias("value"))


# --------------------------------------------------------------------------- C10

def _spearman(pairs: DataFrame) -> DataFrame:
    """Spearman correlation with average ranks of columns r and s of a small table
    (one row per matched statistic, bounded by twice the column count)."""
    w_r, w_s = Window.orderBy("r"), Window.orderBy("s")
    ranked = pairs.select(
        "r", "s",
        ((F.rank().over(w_r) + F.rank().over(w_r) + F.count("r").over(Window.partitionBy("r")) - 1) / 2)
        .alias("rr"),
        ((F.rank().over(w_s) + F.rank().over(w_s) + F.count("s").over(Window.partitionBy("s")) - 1) / 2)
        .alias("rs"))
    agg = ranked.agg(F.count(F.lit(1)).alias("n"), F.covar_pop("rr", "rs").alias("c"),
                     F.stddev_pop("rr").alias("a"), F.stddev_pop("rs").alias("b"))
    return agg.select(F.when((F.col("n") >= 2) & (F.col("a") > 0) & (F.col("b") > 0),
                             F.col("c") / (F.col("a") * F.col("b"))).alias("value"))


def marginal_similarity(real: DataFrame, synth: DataFrame) -> DataFrame:
    """statistics_spearman over (mean, stddev) of every numeric column, and the
    Pearson correlation of real and synthetic quantile grids per continuous column."""
    spark = real.sparkSession
    nums = _numeric(real)

    def stats(df):
        # NaN says as little as NULL and would make the whole column's figures NaN.
        entries = [F.struct(F.lit(c).alias("column_name"),
                            F.nanvl(quoted(c).cast("double"), F.lit(None).cast("double")).alias("x"))
                   for c in nums]
        return df.select(F.inline(F.array(*entries))).groupBy("column_name").agg(
            F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"))

    def long_stats(df):
        s = stats(df)
        return s.select("column_name", F.inline(F.array(
            F.struct(F.lit("mean").alias("statistic"), F.col("mean").alias("v")),
            F.struct(F.lit("stddev").alias("statistic"), F.col("stddev").alias("v")))))

    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    pairs = (long_stats(real).withColumnRenamed("v", "r")
             .join(long_stats(synth).withColumnRenamed("v", "s"), ["column_name", "statistic"])
             .where(finite(F.col("r")) & finite(F.col("s"))))
    spear = _spearman(pairs).select(F.lit("statistics_spearman").alias("measure"),
                                    F.lit(None).cast("string").alias("column_name"), "value")

    _, cont = split_kinds(real)
    cont_cols = [c for c in profiled_columns(real) if c[0] in {x[0] for x in cont}]
    grid_r = fit_continuous(real, cont_cols).select("column_name", "knot", F.col("value").alias("r"))
    syn_cols = [c for c in profiled_columns(synth) if c[0] in {x[0] for x in cont}]
    grid_s = fit_continuous(synth, syn_cols).select("column_name", "knot", F.col("value").alias("s"))
    g = grid_r.join(grid_s, ["column_name", "knot"], "left")
    qc = g.groupBy("column_name").agg(
        F.count("r").alias("nr"), F.count("s").alias("ns"),
        F.covar_pop("r", "s").alias("c"), F.stddev_pop("r").alias("a"), F.stddev_pop("s").alias("b"))
    quant = qc.select(F.lit("quantile_correlation").alias("measure"), "column_name",
                      F.when((F.col("nr") > 1) & (F.col("ns") > 1) & (F.col("a") > 0) & (F.col("b") > 0),
                             F.col("c") / (F.col("a") * F.col("b"))).alias("value"))
    base = spark.createDataFrame([(c[0],) for c in cont_cols], "column_name string")
    quant = base.join(quant, "column_name", "left").select(
        F.lit("quantile_correlation").alias("measure"), "column_name", "value")
    return spear.unionByName(quant)


# --------------------------------------------------------------------------- C11

def pca_columns(real: DataFrame, exclude: tuple = ("record_id",)) -> list[str]:
    """Continuous columns except identifiers, less any with zero real standard
    deviation."""
    _, cont = split_kinds(real)
    names = [c[0] for c in cont if c[0] not in exclude]
    if not names:
        return []
    sds = real.agg(*[F.stddev_pop(_present_num(quoted(c))).alias(c) for c in names]).first()
    return [c for c in names if sds[c] is not None and sds[c] > 0 and not math.isnan(sds[c])]


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    x = df.select(*[_present_num(quoted(c)).alias(c) for c in cols])
    return x.dropna(how="any")


def _moments(df: DataFrame, cols: list[str], mu, sd):
    """Row count, mean vector and population covariance of standardized values,
    from one aggregate."""
    z = [((F.col(c) - F.lit(mu[i])) / F.lit(sd[i])) for i, c in enumerate(cols)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(zc).alias(f"m{i}") for i, zc in enumerate(z)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(z[i], z[j]).alias(f"c{i}_{j}"))
    r = df.agg(*aggs).first()
    k = len(cols)
    mean = np.array([r[f"m{i}"] or 0.0 for i in range(k)])
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
    return r["n"], mean, cov


def real_standardization(real: DataFrame, cols: list[str]):
    kept = _complete(real, cols)
    r = kept.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return [r[f"m_{c}"] for c in cols], [r[f"s_{c}"] for c in cols]


def compare_pca(real: DataFrame, synth: DataFrame, k: int = 2) -> DataFrame:
    """Explained variance ratios of each side and both sides projected on the real
    principal components (standardized with the real means and deviations)."""
    spark = real.sparkSession
    cols = pca_columns(real)
    mu, sd = real_standardization(real, cols)
    n_r, m_r, c_r = _moments(_complete(real, cols), cols, mu, sd)
    n_s, m_s, c_s = _moments(_complete(synth, cols), cols, mu, sd)
    vals, vecs = np.linalg.eigh(c_r)
    order = np.argsort(vals)[::-1]
    vecs = vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    rows = []
    for side, n, m, c in ((REAL, n_r, m_r, c_r), (SYNTH, n_s, m_s, c_s)):
        own = np.sort(np.linalg.eigvalsh(c))[::-1] if n else np.zeros(len(cols))
        total = float(np.trace(c))
        for comp in range(1, min(k, len(cols)) + 1):
            v = vecs[:, comp - 1]
            ratio = float(own[comp - 1] / total) if n and total > 0 else None
            pm = float(m @ v) if n else None
            ps = float(math.sqrt(max(v @ c @ v, 0.0))) if n else None
            rows.append((side, comp, int(n), ratio, pm, ps))
    return spark.createDataFrame(rows, "side string, component int, kept_rows bigint, "
                                       "explained_variance_ratio double, projected_mean double, "
                                       "projected_stddev double")


# --------------------------------------------------------------------------- C12

def copied_rows(real: DataFrame, synth: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Repeated rows within each side and synthetic rows equal to a real row, NULL
    equal to NULL and NaN equal to NaN."""
    spark = real.sparkSession
    cols = cols or [f.name for f in real.schema.fields if kind_of(f.dataType) is not None]
    r = real.select(*[quoted(c) for c in cols])
    s = synth.select(*[quoted(c).cast(real.schema[c].dataType) for c in cols])
    # Grouping treats NULLs and NaNs as equal, so both sides' equal rows meet in one group.
    both = r.withColumn("_real", F.lit(1)).unionByName(s.withColumn("_real", F.lit(0)))
    groups = both.groupBy(*[quoted(c) for c in cols]).agg(F.sum("_real").alias("_r"), F.sum(1 - F.col("_real")).alias("_s"))
    shared = (F.col("_r") > 0) & (F.col("_s") > 0)
    m = groups.agg(F.sum("_r").alias("rr"), F.sum("_s").alias("sr"), F.count_if(F.col("_r") > 0).alias("rg"),
                   F.count_if(F.col("_s") > 0).alias("sg"), F.sum(F.when(shared, F.col("_s"))).alias("in_real"),
                   F.count_if(shared).alias("copied")).first()
    vals = [("real_rows", m["rr"] or 0), ("synthetic_rows", m["sr"] or 0), ("real_duplicates", (m["rr"] or 0) - m["rg"]),
            ("synthetic_duplicates", (m["sr"] or 0) - m["sg"]), ("synthetic_in_real", m["in_real"] or 0),
            ("real_copied", m["copied"])]
    return spark.createDataFrame([(k, int(v)) for k, v in vals], "metric string, value bigint")


# --------------------------------------------------------------------------- C13

def _standardized(df: DataFrame, cols: list[str], mu, sd) -> DataFrame:
    kept = _complete(df, cols)
    return kept.select(*[((F.col(c) - F.lit(mu[i])) / F.lit(sd[i])).alias(f"z{i}")
                         for i, c in enumerate(cols)])


def nearest_distance_table(real: DataFrame, synth: DataFrame, sample_rows: int | None = None,
                           seed: int = 0):
    """(distances, kept real rows, kept synthetic rows): distances holds (sid, d), one
    row per measured synthetic row; None when there is nothing to measure."""
    cols = pca_columns(real)
    k = len(cols)
    if k == 0:
        return None, 0, 0
    mu, sd = real_standardization(real, cols)
    real_z = _standardized(real, cols, mu, sd)
    synth_z = _standardized(synth, cols, mu, sd)
    if sample_rows is not None:
        key = F.xxhash64(F.lit(seed), *[F.col(f"z{i}") for i in range(k)])
        synth_z = synth_z.withColumn("_h", key).orderBy("_h", *[f"z{i}" for i in range(k)]) \
            .limit(sample_rows).drop("_h")
    synth_z = stored(synth_z.withColumn("sid", F.monotonically_increasing_id()))
    real_z = stored(real_z)
    n_real, n_syn = real_z.count(), synth_z.count()
    if n_real == 0 or n_syn == 0:
        return None, n_real, n_syn
    return nearest_distances(real_z, synth_z, [f"z{i}" for i in range(k)]), n_real, n_syn


def nearest_real_distance(real: DataFrame, synth: DataFrame, sample_rows: int | None = None,
                          seed: int = 0) -> DataFrame:
    """Summary of each synthetic row's distance to its nearest real row on
    standardized continuous columns: real_rows, synthetic_rows, mean_distance,
    stddev_distance (population), min_distance, exact_matches.

    With ``sample_rows`` only a seeded sample of that many synthetic rows (or all,
    when fewer) is measured."""
    spark = real.sparkSession
    d, n_real, n_syn = nearest_distance_table(real, synth, sample_rows, seed)
    if d is None:
        return spark.createDataFrame(
            [(int(n_real), int(n_syn), None, None, None, 0)],
            "real_rows bigint, synthetic_rows bigint, mean_distance double, "
            "stddev_distance double, min_distance double, exact_matches bigint")
    return d.agg(F.lit(int(n_real)).cast("long").alias("real_rows"),
                 F.count(F.lit(1)).alias("synthetic_rows"), F.avg("d").alias("mean_distance"),
                 F.stddev_pop("d").alias("stddev_distance"), F.min("d").alias("min_distance"),
                 F.count_if(F.col("d") == 0).alias("exact_matches"))
