"""What of a synthetic copy may be shared, and what it gives away."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinlake.functions.kinds import is_present, kind_of, quoted


def with_copies(synthetic: DataFrame, real: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """``synthetic`` and ``is_copy``: whether a row of ``real`` equals it in every column but
    those of ``ignore`` and those without a scalar type, with NULL equal to NULL and NaN to NaN."""
    compared = [f.name for f in real.schema.fields if f.name not in ignore and kind_of(f.dataType) is not None]
    known = real.select(*[quoted(c).alias(f"real_{i}") for i, c in enumerate(compared)]).distinct().withColumn("is_real", F.lit(True))
    same = reduce(Column.__and__, [quoted(c).eqNullSafe(F.col(f"real_{i}")) for i, c in enumerate(compared)])
    return synthetic.join(known, same, "left").select(*[quoted(c) for c in synthetic.columns], F.col("is_real").isNotNull().alias("is_copy"))


def with_reason(synthetic: DataFrame, real: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """``synthetic`` (converted, with ``invalid_columns``) and ``reason``: why a row must be
    held back, or NULL.

    ``not_converted``: some field doesn't have its column's type. ``real_copy``: a real row
    equals it, as :func:`with_copies` compares them.
    """
    reason = F.when(F.size("invalid_columns") > 0, "not_converted").when(F.col("is_copy"), "real_copy")
    return with_copies(synthetic, real, ignore).withColumn("reason", reason).drop("is_copy")


def disclosure_risk(real: DataFrame, synthetic: DataFrame, known: Sequence[str], secret: str, person: str) -> DataFrame:
    """(metric, value): how well ``secret`` of a real person can be guessed from the synthetic
    rows that have the person's ``known`` values.

    Only rows with all these values present count, and a person once. The guess is the most
    frequent secret of the matching rows, ties going to the smallest; the baseline is the most
    frequent one of all synthetic rows. ``unique_persons`` share their known values with nobody,
    and ``singled_out`` ones also meet exactly one synthetic row.
    """
    known = list(known)

    def usable(df: DataFrame) -> DataFrame:
        return df.where(reduce(Column.__and__, [is_present(quoted(c), df.schema[c].dataType) for c in [*known, secret]]))

    def best(n: str) -> Column:
        return F.min(F.struct((-F.col(n)).alias("n"), F.col("secret")))["secret"]

    facts = [quoted(c).alias(f"k{i}") for i, c in enumerate(known)]
    keys = [f"k{i}" for i in range(len(known))]
    counted = usable(synthetic).groupBy(*facts, quoted(secret).alias("secret")).agg(F.count(F.lit(1)).alias("rows"))
    guesses = counted.groupBy(*keys).agg(best("rows").alias("guess"), F.sum("rows").alias("synthetic_rows"))
    overall = counted.groupBy("secret").agg(F.sum("rows").alias("rows")).agg(best("rows").alias("baseline"))
    # People with the same facts and secret are counted before they are looked up.
    people = (usable(real).where(quoted(person).isNotNull()).dropDuplicates([person])
              .groupBy(*facts, quoted(secret).alias("secret")).agg(F.count(F.lit(1)).alias("people")))
    alike = people.groupBy(*keys).agg(F.sum("people").alias("alike"))
    baseline = overall.first()["baseline"]
    n, matched = F.col("people"), F.col("guess").isNotNull()
    unique = F.col("alike") == 1

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, n)), F.lit(0)).cast("double")

    sums = people.join(alike, keys).join(guesses, keys, "left").agg(
        total(F.lit(True)).alias("persons"), total(matched).alias("matched"),
        total(F.col("secret") == F.col("guess")).alias("guessed_right"),
        total(matched & (F.col("secret") == F.lit(baseline))).alias("baseline_right"),
        total(unique).alias("unique_persons"), total(unique & (F.col("synthetic_rows") == 1)).alias("singled_out"))
    sums = sums.withColumn("advantage", F.try_divide(F.col("guessed_right") - F.col("baseline_right"), F.col("matched")))
    names = ["persons", "matched", "guessed_right", "baseline_right", "advantage", "unique_persons", "singled_out"]
    return sums.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in names])))
