"""Synthetic data: a Gaussian copula over empirical marginals, fitted and sampled
with Spark.

Fitting is aggregation:

* discrete columns (text, times, booleans and two-valued numbers) get their category
  distribution with cumulative intervals (:func:`fit_discrete`);
* continuous columns get an exact quantile grid and a missing rate
  (:func:`fit_continuous`);
* dependence between continuous columns is the correlation of their normal scores
  (:func:`fit_dependence`).

Sampling is projection: ``spark.range(n)``, hashed uniforms, correlated normals via
the Cholesky factor, the normal CDF and the inverse empirical CDF, plus a join on a
probability bucket for categories. Optionally everything is fitted per stratum of one
discrete column (:func:`fit_model` with ``by``). Only bounded parameters (quantile
grids, a columns-by-columns matrix) reach the driver; category tables stay DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinlake.functions.kinds import (as_double, as_text, exact_key, is_fractional, kind_of, profiled_columns,
                                      quoted)
from twinlake.functions.gram import pair_correlations
from twinlake.functions.ranks import int_div, join_on, running_totals
from twinlake.functions.stats import normal_cdf, normal_quantile, std_normal, uniform
from twinlake.functions.runtime import materialize, stored

KNOTS = 101
BROADCAST_CATEGORIES = 20_000      # a column with more categories is looked up by a shuffled join


def _is_bad_number(x: Column) -> Column:
    """NULL, NaN or infinite."""
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


# --------------------------------------------------------------------------- G1

def category_counts(df: DataFrame, cols, by: str | None = None) -> DataFrame:
    """(stratum, column_name, is_null, key, num, text, cnt) over every value of each
    column, NULL and NaN together forming one NULL category; blanks are values."""
    entries = []
    stratum = quoted(by).cast("string") if by else F.lit(None).cast("string")
    for name, kind, dtype, _ in cols:
        c = quoted(name)
        null = c.isNull()
        if kind == "numeric" and isinstance(dtype, (T.FloatType, T.DoubleType)):
            null = null | F.isnan(c)
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            null.alias("is_null"),
            F.when(~null, exact_key(c, dtype)).alias("key"),
            F.when(~null, as_double(c, dtype) if kind != "string" else F.lit(None).cast("double"))
            .alias("num"),
            # Adding 0.0 turns -0.0 into 0.0, as in the key.
            F.when(~null, as_text((c + F.lit(0.0)).cast(dtype) if is_fractional(dtype) else c, dtype)).alias("text"),
        ))
    long = df.select(stratum.alias("stratum"), F.inline(F.array(*entries)))
    # The text follows from the key; grouping by it as well lets Spark hash instead of sort.
    return long.groupBy("stratum", "column_name", "is_null", "key", "text").agg(
        F.first("num").alias("num"), F.count(F.lit(1)).alias("cnt"))


def discrete_columns(df: DataFrame, cols=None) -> DataFrame:
    """(column_name, kind, n_values, discrete) for each profiled column.

    n_values counts distinct values with NULL and NaN together as one value. Text,
    timestamp, date and boolean columns are discrete, and so are numeric columns with
    exactly two values."""
    cols = cols or profiled_columns(df)
    spark = df.sparkSession
    base = spark.createDataFrame([(n, k, o) for n, k, _, o in cols],
                                 "column_name string, kind string, ordinal int")
    n_values = category_counts(df, cols).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_values"))
    return (base.join(n_values, "column_name", "left").select(
        "column_name", "kind", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        ((F.col("kind") != "numeric") | (F.coalesce("n_values", F.lit(0)) == 2)).alias("discrete"),
        "ordinal").orderBy("ordinal").drop("ordinal"))


def _two_valued(df: DataFrame, cols) -> set[str]:
    """The numeric columns with exactly two values, NULL and NaN together being one. Extremes
    tell them, so no value has to be counted."""
    if not cols:
        return set()

    def value(name, dtype):
        return F.when(~F.isnan(quoted(name)), quoted(name)) if is_fractional(dtype) else quoted(name)

    values = {name: value(name, dtype) for name, _, dtype, _ in cols}
    seen = df.agg(*[f for v in values.values() for f in (F.min(v), F.max(v), F.count_if(v.isNull()))]).first()
    ends = {name: seen[3 * i:3 * i + 3] for i, name in enumerate(values)}
    two = {name for name, (low, high, missing) in ends.items() if low is not None and low == high and missing}
    open_ = [name for name, (low, high, missing) in ends.items() if low is not None and low != high and not missing]
    if open_:
        between = df.agg(*[F.max((values[c] > F.lit(ends[c][0])) & (values[c] < F.lit(ends[c][1]))) for c in open_]).first()
        two |= {name for name, more in zip(open_, between) if not more}
    return two


def split_kinds(df: DataFrame, discrete_override=(), continuous_override=()):
    """(discrete columns, continuous columns) as profiled-column tuples, by the rule of
    :func:`discrete_columns`."""
    cols = profiled_columns(df)
    two = _two_valued(df, [c for c in cols if c[1] == "numeric"])
    disc, cont = [], []
    for c in cols:
        is_disc = c[1] != "numeric" or c[0] in two
        if c[0] in continuous_override:
            is_disc = False
        if c[0] in discrete_override:
            is_disc = True
        (disc if is_disc else cont).append(c)
    return disc, cont


# --------------------------------------------------------------------------- G2

def fit_discrete(df: DataFrame, cols, by: str | None = None) -> DataFrame:
    """(stratum, column_name, value, count, probability, cum_low, cum_high): the
    category distribution of each column (per stratum), NULL first then ascending by
    the column's own order."""
    counts = category_counts(df, cols, by)
    order = [F.col("is_null").desc(), F.col("num").asc_nulls_first(),
             F.col("text").asc_nulls_first()]
    cum = running_totals(counts, ["stratum", "column_name"], order, ["cnt"])
    rows = F.col("total_cnt").cast("double")
    return cum.select(
        "stratum", "column_name", F.col("text").alias("value"), F.col("cnt").alias("count"),
        (F.col("cnt") / rows).alias("probability"),
        ((F.col("cum_cnt") - F.col("cnt")) / rows).alias("cum_low"),
        (F.col("cum_cnt") / rows).alias("cum_high"))


# --------------------------------------------------------------------------- G3

def finite_counts(df: DataFrame, cols, by: str | None = None) -> DataFrame:
    """(stratum, column_name, num, cnt) for finite values, plus per column the row
    count and finite count: (stratum, column_name, rows, n)."""
    stratum = quoted(by).cast("string") if by else F.lit(None).cast("string")
    entries = [F.struct(F.lit(name).alias("column_name"),
                        as_double(quoted(name), dtype).alias("x")) for name, _, dtype, _ in cols]
    long = df.select(stratum.alias("stratum"), F.inline(F.array(*entries)))
    long = long.withColumn("x", F.when(~_is_bad_number(F.col("x")), F.col("x")))
    return long


def value_ranks(df: DataFrame, cols, by: str | None = None) -> DataFrame:
    """(stratum, column_name, x, cnt, cum_cnt, total_cnt): each column's distinct finite values
    in order with their running totals."""
    vc = (finite_counts(df, cols, by).where(F.col("x").isNotNull()).groupBy("stratum", "column_name", "x")
          .agg(F.count(F.lit(1)).alias("cnt")))
    return running_totals(vc, ["stratum", "column_name"], [F.col("x").asc()], ["cnt"])


def fit_continuous(df: DataFrame, cols, knots: int = KNOTS, by: str | None = None,
                   ranks: DataFrame | None = None) -> DataFrame:
    """(stratum, column_name, knot, value, null_rate): value at 1-based rank
    max(1, ceil(k n / (knots - 1))) of the n finite values, exactly; NULL when n = 0.
    null_rate = (rows - n) / rows. ``ranks`` are those of :func:`value_ranks`, if at hand."""
    long = finite_counts(df, cols, by)
    sizes = long.groupBy("stratum", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("x").alias("n"))
    cum = value_ranks(df, cols, by) if ranks is None else ranks
    m = knots - 1
    lo = F.col("cum_cnt") - F.col("cnt")
    n = F.col("total_cnt")
    k_lo = F.when(lo == 0, F.lit(0)).otherwise(int_div(lo * m, n) + 1)
    k_hi = F.least(int_div(F.col("cum_cnt") * m, n), F.lit(m))
    owned = cum.where(k_lo <= k_hi).select(
        "stratum", "column_name", F.explode(F.sequence(k_lo.cast("int"), k_hi.cast("int"))).alias("knot"),
        F.col("x").alias("value"))
    grid = sizes.select("stratum", "column_name", "rows", "n",
                        F.explode(F.sequence(F.lit(0), F.lit(m))).alias("knot"))
    return (join_on(grid, owned, ["stratum", "column_name", "knot"], "left").select(
        "stratum", "column_name", F.col("knot").cast("int").alias("knot"), "value",
        ((F.col("rows") - F.col("n")) / F.col("rows")).alias("null_rate")))


# --------------------------------------------------------------------------- G4

def normal_scores(df: DataFrame, cols, by: str | None = None, ranks: DataFrame | None = None) -> DataFrame:
    """(stratum, column_name, x, z): for each finite value x of each column, its
    mid-rank share u = (values below + half the values equal) / m and the normal
    score z = Phi^-1(u)."""
    cum = value_ranks(df, cols, by) if ranks is None else ranks
    u = ((F.col("cum_cnt") - F.col("cnt")) + F.col("cnt") / F.lit(2.0)) / F.col("total_cnt")
    return cum.select("stratum", "column_name", "x", normal_quantile(u).alias("z"))


def fit_dependence(df: DataFrame, cols, by: str | None = None, ranks: DataFrame | None = None) -> DataFrame:
    """(stratum, column_a, column_b, pair_rows, correlation) for every unordered pair
    of continuous columns in schema order; Pearson correlation of the normal scores
    over rows where both are present, NULL when fewer than 2 rows or a constant
    score.

    Columns with few different values are looked up where the rows lie. The values of all
    others are looked up by one join, and a row's scores brought together again."""
    order = {f.name: i for i, f in enumerate(df.schema.fields)}
    names = [c[0] for c in sorted(cols, key=lambda c: order[c[0]])]
    kinds = {c[0]: c[2] for c in cols}
    if len(names) < 2:
        return df.sparkSession.createDataFrame(
            [], "stratum string, column_a string, column_b string, pair_rows bigint, correlation double")
    scores = stored(normal_scores(df, cols, by, ranks))
    sizes = {r["column_name"]: r["count"] for r in scores.groupBy("column_name").count().collect()}
    many = [c for c in names if sizes.get(c, 0) > BROADCAST_CATEGORIES]
    values = {c: as_double(quoted(c), kinds[c]) for c in names}
    # Rows are numbered once, before they are unfolded.
    scored = stored(df.select(F.monotonically_increasing_id().alias("row"),
                              (quoted(by) if by else F.lit(None)).cast("string").alias("stratum"),
                              *[F.when(~_is_bad_number(v), v).alias(f"x{i}") for i, v in enumerate(values.values())]))
    if many:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"x{names.index(c)}").alias("x")) for c in many])
        long = scored.select("row", "stratum", F.inline(cells)).where(F.col("x").isNotNull())
        found = (join_on(long, scores.where(F.col("column_name").isin(many)), ["stratum", "column_name", "x"]).groupBy("row")
                 .agg(*[F.max(F.when(F.col("column_name") == c, F.col("z"))).alias(f"z{names.index(c)}") for c in many]))
        scored = scored.drop(*[f"x{names.index(c)}" for c in many]).join(found, "row", "left")
    for i, c in enumerate(names):
        if c not in many:
            table = scores.where(F.col("column_name") == c).select(F.col("stratum").alias("_of"), F.col("x").alias("_x"), F.col("z").alias(f"z{i}"))
            scored = scored.join(F.broadcast(table), F.col("stratum").eqNullSafe(F.col("_of")) & (F.col(f"x{i}") == F.col("_x")), "left").drop("_of", "_x", f"x{i}")
    pairs = pair_correlations(scored, {c: F.col(f"z{i}") for i, c in enumerate(names)}, F.col("stratum"), centred=True)
    return pairs.where(F.col("column_a") != F.col("column_b"))


# --------------------------------------------------------------------------- model

@dataclass
class Model:
    """A fitted generator: everything sampling needs."""

    schema: T.StructType                      # output columns and types, in order
    discrete: list[str]
    continuous: list[str]
    by: str | None
    categories: DataFrame                     # fit_discrete rows
    category_sizes: dict                      # (stratum, column) -> number of categories
    strata: list[tuple[str | None, float]]    # (stratum, probability), by only
    knots: dict                               # (stratum, column) -> list of knot values
    null_rates: dict                          # (stratum, column) -> float
    cholesky: dict                            # stratum -> lower-triangular matrix
    surrogates: dict = field(default_factory=dict)   # column -> (start, step) for fresh ids
    times_as_numbers: tuple = ()


def _repair_correlation(mat: np.ndarray) -> np.ndarray:
    """Nearest positive definite correlation matrix by eigenvalue clipping."""
    sym = (mat + mat.T) / 2
    vals, vecs = np.linalg.eigh(sym)
    vals = np.clip(vals, 1e-6, None)
    fixed = vecs @ np.diag(vals) @ vecs.T
    d = np.sqrt(np.diag(fixed))
    return fixed / np.outer(d, d)


def fit_model(df: DataFrame, by: str | None = None, knots: int = KNOTS,
              identifiers: tuple = (), continuous_times: tuple = ()) -> Model:
    """Fit the generator to ``df`` (optionally per stratum of ``by``).

    ``identifiers`` get fresh surrogate values instead of copies of real keys;
    ``continuous_times`` are timestamp columns drawn as continuous quantities. Columns
    that profiling skips (arrays, maps, structs) are dropped.
    """
    cols = profiled_columns(df)
    by_cols = [c for c in cols if c[0] == by]
    disc, cont = split_kinds(df, discrete_override=(by,) if by else (),
                             continuous_override=continuous_times)
    disc = [c for c in disc if c[0] not in identifiers and c[0] != by]
    cont = [c for c in cont if c[0] not in identifiers]
    keep = [f for f in df.schema.fields if kind_of(f.dataType) is not None]
    schema = T.StructType(keep)

    categories = stored(fit_discrete(df, disc + by_cols, by=by)) if (disc or by_cols) else None
    sizes = {}
    strata = []
    if categories is not None:
        sizes = {(r["stratum"], r["column_name"]): r["n"] for r in categories.groupBy("stratum", "column_name").agg(
            F.count(F.lit(1)).alias("n")).collect()}
    if by:
        whole = fit_discrete(df, by_cols)
        strata = [(r["value"], r["probability"]) for r in
                  whole.orderBy("cum_low").select("value", "probability").collect()]

    ranks = value_ranks(df, cont, by) if cont else None
    grid = fit_continuous(df, cont, knots=knots, by=by, ranks=ranks) if cont else None
    knot_map, null_map = {}, {}
    if grid is not None:
        for r in (grid.groupBy("stratum", "column_name")
                  .agg(F.sort_array(F.collect_list(F.struct("knot", "value"))).alias("g"),
                       F.first("null_rate").alias("null_rate")).collect()):
            knot_map[(r["stratum"], r["column_name"])] = [g["value"] for g in r["g"]]
            null_map[(r["stratum"], r["column_name"])] = r["null_rate"]

    chol = {}
    if cont:
        names = [c[0] for c in cont]
        idx = {n: i for i, n in enumerate(names)}
        mats = {}
        for r in fit_dependence(df, cont, by=by, ranks=ranks).collect():
            mat = mats.setdefault(r["stratum"], np.eye(len(names)))
            v = r["correlation"] if r["correlation"] is not None else 0.0
            a, b = idx[r["column_a"]], idx[r["column_b"]]
            mat[a, b] = mat[b, a] = v
        keys = [s for s, _ in strata] if by else [None]
        for s in keys:
            chol[s] = np.linalg.cholesky(_repair_correlation(mats.get(s, np.eye(len(names)))))

    surrogates = {}
    for name in identifiers:
        dtype = df.schema[name].dataType
        if kind_of(dtype) == "numeric":
            lo, hi = df.agg(F.min(quoted(name)).cast("long"), F.max(quoted(name)).cast("long")).first()
            surrogates[name] = ("number", (lo if lo is not None else 0, hi if hi is not None else 0))
        else:
            surrogates[name] = ("text", None)
    return Model(schema, [c[0] for c in disc], [c[0] for c in cont], by, categories, sizes,
                 strata, knot_map, null_map, chol, surrogates, tuple(continuous_times))


# --------------------------------------------------------------------------- G5

def _from_number(x: Column, dtype: T.DataType) -> Column:
    """A sampled double back in the column's type."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.round(x).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.round(x, dtype.scale).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_add("MICROSECOND", F.round(x).cast("long"),
                               F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(F.round(x).cast("long"))
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(F.round(x).cast("int"))
    return x.cast(dtype)


def _buckets(model: Model, stratum: str | None, name: str) -> int:
    """Into how many equal intervals a stratum's draws for a discrete column are dealt: as many
    as it has categories, so that a draw meets about two of them."""
    return min(max(model.category_sizes.get((stratum, name), 1), 16), 1 << 22)


def _parameters(spark: SparkSession, model: Model) -> DataFrame:
    """One row for each stratum: the interval of uniform draws that choose it, and for the i-th
    continuous column its row of the Cholesky factor, its quantile grid and its missing rate;
    for the i-th discrete column its number of buckets.

    As a table they leave the plan equally small for any number of strata and knots."""
    places = range(len(model.continuous))
    made, low = [], 0.0
    strata = model.strata or [(None, 1.0)]
    for at, (s, p) in enumerate(strata):
        high = low + p if at < len(strata) - 1 else float("inf")
        factor = model.cholesky.get(s, np.eye(len(places)))
        grids = [model.knots.get((s, c)) for c in model.continuous]
        made.append((s, low, high, *[[float(v) for v in factor[i, :i + 1]] for i in places],
                     *[None if g is None or None in g else [float(v) for v in g] for g in grids],
                     *[float(model.null_rates.get((s, c), 1.0)) for c in model.continuous],
                     *[_buckets(model, s, c) for c in model.discrete]))
        low = high
    kinds = [f"_{part}{i} {kind}" for part, kind in (("factor", "array<double>"), ("grid", "array<double>"), ("missing", "double")) for i in places]
    kinds += [f"_buckets{i} long" for i in range(len(model.discrete))]
    return spark.createDataFrame(made, ", ".join(["_stratum string", "_low double", "_high double", *kinds]))


def sample_rows(model: Model, n: int, seed: int, rows_per_partition: int = 500_000) -> DataFrame:
    """Exactly ``n`` rows drawn from ``model``; the same model, n and seed give the
    same rows under any partitioning."""
    spark = SparkSession.getActiveSession()
    parts = max(1, -(-n // rows_per_partition))
    return sample_for(spark.range(0, n, 1, parts).withColumnRenamed("id", "_row"), model, n, seed)


def sample_for(rows: DataFrame, model: Model, n: int, seed: int) -> DataFrame:
    """A draw from ``model`` for each of ``rows``, whose other columns come first. ``_row``
    numbers the rows and alone decides, with the seed, what is drawn; ``n`` is greater than
    every number."""
    given = [c for c in rows.columns if c != "_row"]
    rid = F.col("_row")
    names = [f.name for f in model.schema.fields]
    stream = {name: 16 * (i + 1) for i, name in enumerate(names)}

    # Stratum first: every other column is drawn within it.
    parameters = F.broadcast(_parameters(rows.sparkSession, model))
    rows = rows.withColumn("_s", uniform(seed, 1, rid))
    rows = rows.join(parameters, (F.col("_s") >= F.col("_low")) & (F.col("_s") < F.col("_high"))).drop("_s", "_low", "_high")

    # Continuous columns: correlated normals -> uniforms -> inverse empirical CDF.
    cont = model.continuous
    if cont:
        places = range(len(cont))
        last = len(next(iter(model.knots.values()))) - 1 if model.knots else 1
        rows = rows.select("*", *[std_normal(seed, 1000 + i, rid).alias(f"_g{i}") for i in places])
        rows = rows.select("*", *[reduce(add, [F.col(f"_factor{i}")[j] * F.col(f"_g{j}") for j in range(i + 1)]).alias(f"_z{i}") for i in places])
        rows = rows.select("*", *[(normal_cdf(F.col(f"_z{i}")) * F.lit(float(last))).alias(f"_pos{i}") for i in places])
        rows = rows.select("*", *[F.least(F.floor(f"_pos{i}").cast("int"), F.lit(last - 1)).alias(f"_knot{i}") for i in places])
        drawn = []
        for i, name in enumerate(cont):
            grid, knot = F.col(f"_grid{i}"), F.col(f"_knot{i}")
            x = grid[knot] + (F.col(f"_pos{i}") - knot) * (grid[knot + 1] - grid[knot])
            missing = uniform(seed, stream[name] + 1, rid) < F.col(f"_missing{i}")
            drawn.append(F.when(~missing, _from_number(x, model.schema[name].dataType)).alias(name))
        rows = rows.select(*given, "_row", "_stratum", *[f"_buckets{i}" for i in range(len(model.discrete))], *drawn)
    stratum = F.col("_stratum")

    # Discrete columns: join on a bucket of the cumulative probability.
    if model.discrete:
        buckets = rows.sparkSession.createDataFrame(
            [(s, c, _buckets(model, s, c)) for s, c in model.category_sizes], "stratum string, column_name string, buckets long")
        categories = join_on(model.categories, F.broadcast(buckets), ["stratum", "column_name"])
    for i, name in enumerate(model.discrete):
        dtype = model.schema[name].dataType
        rows = (rows.withColumn("_u", uniform(seed, stream[name], rid))
                .withColumn("_b", F.floor(F.col("_u") * F.col(f"_buckets{i}")).cast("long")))
        table = (categories.where(F.col("column_name") == name)
                 .select(F.col("stratum").alias("_cs"), "value", "cum_low", "cum_high",
                         F.explode(F.sequence(
                             F.floor(F.col("cum_low") * F.col("buckets")).cast("long"),
                             F.least(F.floor(F.col("cum_high") * F.col("buckets")).cast("long"), F.col("buckets") - 1))).alias("_b")))
        if sum(n for (_, c), n in model.category_sizes.items() if c == name) <= BROADCAST_CATEGORIES:
            table = F.broadcast(table)
        cond = ((rows["_b"] == table["_b"]) & rows["_stratum"].eqNullSafe(table["_cs"])
                & (rows["_u"] >= table["cum_low"]) & (rows["_u"] < table["cum_high"]))
        picked = rows.join(table, cond, "left").drop(table["_b"]).drop("_cs", "cum_low", "cum_high")
        from twinlake.sources.text import convert_text
        rows = picked.withColumn(name, convert_text(F.col("value"), dtype)[0].cast(dtype)) \
            .drop("value", "_u", "_b", f"_buckets{i}")

    # The stratum column itself.
    if model.by:
        dtype = model.schema[model.by].dataType
        from twinlake.sources.text import convert_text
        rows = rows.withColumn(model.by, convert_text(stratum, dtype)[0].cast(dtype))

    # Fresh surrogate identifiers: above every real key, unique per row.
    for name, (kind, bounds) in model.surrogates.items():
        dtype = model.schema[name].dataType
        if kind == "number":
            lo, hi = bounds
            if hi <= (1 << 63) - 2 - n:
                fresh = F.lit(hi).cast("long") + rid + 1     # above every real key
            elif lo >= -(1 << 63) + 1 + n:
                fresh = F.lit(lo).cast("long") - rid - 1     # below every real key
            else:
                raise ValueError(f"no room for {n} fresh values of {name} outside the real keys")
            rows = rows.withColumn(name, fresh.cast(dtype))
        else:
            rows = rows.withColumn(name, F.concat(F.lit(f"syn-{seed}-"), rid.cast("string")))

    return rows.select(*given, *[quoted(n).cast(model.schema[n].dataType).alias(n) for n in names])


# --------------------------------------------------------------------------- linked tables

def children_per_parent(parents: DataFrame, parent_key: str, children: DataFrame, child_key: str, foreign_key: str) -> DataFrame:
    """(children): for each distinct parent its number of distinct children, as text, so that
    a generator keeps the numbers as they are."""
    ids = parents.select(quoted(parent_key).alias("parent")).where("parent is not null").distinct()
    counted = (children.select(quoted(foreign_key).alias("of"), quoted(child_key).alias("child"))
               .where("of is not null and child is not null").distinct().groupBy("of").agg(F.count(F.lit(1)).alias("n")))
    return ids.join(counted, F.col("parent") == F.col("of"), "left").select(F.coalesce("n", F.lit(0)).cast("string").alias("children"))


def sample_linked(parents: DataFrame, parent_key: str, children: DataFrame, child_key: str, foreign_key: str,
                  new_parents: DataFrame, seed: int) -> DataFrame:
    """Synthetic rows of ``children`` that belong to ``new_parents``.

    Every new parent (each distinct key) gets a number of children drawn from the real
    numbers of children per parent, 0 included; rows without a parent are added in the
    real share. The child keys are fresh. Rows are numbered along the sorted parents, so the
    same inputs and seed give the same rows under any partitioning.
    """
    spark = children.sparkSession
    per_parent = fit_model(children_per_parent(parents, parent_key, children, child_key, foreign_key))
    ids = new_parents.select(quoted(parent_key).cast("long").alias("_row")).where("_row is not null").distinct()
    drawn = sample_for(ids.withColumn("parent", F.col("_row")), per_parent, 0, seed + 1).select("parent", F.col("children").cast("long").alias("n"))
    placed = materialize(running_totals(drawn.where("n > 0"), [], [F.col("parent").asc()], ["n"]).select("parent", "n", "cum_n"))
    linked = placed.agg(F.max("cum_n")).first()[0] or 0
    total, orphans = children.agg(F.count(F.lit(1)), F.count_if(quoted(foreign_key).isNull())).first()
    extra = round(linked * orphans / (total - orphans)) if total > orphans else 0
    numbered = (placed.select("parent", F.explode(F.sequence(F.col("cum_n") - F.col("n"), F.col("cum_n") - 1)).alias("_row"))
                .union(spark.range(linked, linked + extra).select(F.lit(None).cast("long").alias("parent"), "id")))
    model = fit_model(children.drop(foreign_key), identifiers=(child_key,))
    kind = children.schema[foreign_key].dataType
    return (sample_for(numbered, model, linked + extra, seed).withColumn(foreign_key, F.col("parent").cast(kind))
            .select(*[quoted(f.name) for f in children.schema.fields if kind_of(f.dataType) is not None]))
