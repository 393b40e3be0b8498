"""Columns that refer to another table's key, found from the values alone.

Every distinct value is brought together once with all columns that hold it, instead of
joining each column with each key. What is then counted per pair of columns is bounded by
the number of columns, not by the number of values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinlake.functions.kinds import is_integral, is_present, quoted
from twinlake.functions.runtime import materialize

MIN_SHARE = 0.75


def column_values(df: DataFrame, table: str) -> DataFrame:
    """(table, column, number, text, rows, repeated): each distinct present value of the
    integer and text columns, with its rows and whether they differ from one another."""
    cells = []
    for f in df.schema.fields:
        if is_integral(f.dataType) or isinstance(f.dataType, T.StringType):
            c, text = quoted(f.name), isinstance(f.dataType, T.StringType)
            cells.append(F.struct(
                F.lit(f.name).alias("column"), F.lit(None).cast("long").alias("number") if text else c.cast("long").alias("number"),
                (c if text else F.lit(None)).cast("string").alias("text"), is_present(c, f.dataType).alias("present")))
    if not cells:
        return df.sparkSession.createDataFrame([], "table string, column string, number long, text string, rows long, repeated boolean")
    # Two hashes tell rows apart. A hash skips NULLs, so which columns are NULL is hashed too.
    every = [quoted(c) for c in df.columns]
    row = F.struct(F.xxhash64(*every, *[c.isNull() for c in every]).alias("a"), F.hash(*every[::-1], *[c.isNull() for c in every]).alias("b"))
    return (df.select(row.alias("row"), F.array(*cells).alias("cells")).select("row", F.inline("cells")).where("present")
            .groupBy("column", "number", "text")
            .agg(F.count(F.lit(1)).alias("rows"), (F.min("row") != F.max("row")).alias("repeated"))
            .select(F.lit(table).alias("table"), "column", "number", "text", "rows", "repeated"))


def find_links(tables: dict[str, DataFrame], min_share: float = MIN_SHARE) -> DataFrame:
    """(child_table, child_column, key_table, key_column, child_values, matched_values,
    orphan_rows, share): pairs where at least ``min_share`` of the child column's distinct
    values occur in a key column of another table.

    A key column has no value in two different rows; exact repeats of a row count as one.
    Integers compare by value whatever their width, text exactly, and neither matches the
    other. NULL and blank text are no values. ``orphan_rows`` have a value that isn't a key.
    """
    spark = next(iter(tables.values())).sparkSession
    values = materialize(reduce(DataFrame.union, [column_values(df, name) for name, df in tables.items()]))
    # One row per column of the schemas.
    columns = values.groupBy("table", "column").agg(
        F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows"), (~F.max("repeated")).alias("is_key")).collect()
    if not columns:
        return spark.createDataFrame([], "child_table string, child_column string, key_table string, key_column string, "
                                         "child_values bigint, matched_values bigint, orphan_rows bigint, share double")
    known = F.broadcast(spark.createDataFrame(columns, "table string, column string, values long, total long, is_key boolean"))
    holders = (values.join(known, ["table", "column"])
               .groupBy("number", "text")
               .agg(F.collect_list(F.struct("table", "column", "rows", "values", "total", "is_key")).alias("held")))
    pairs = (holders.where((F.size("held") > 1) & F.exists("held", lambda h: h["is_key"]))
             .select("held", F.explode("held").alias("child"))
             .select("child", F.explode(F.filter("held", lambda h: h["is_key"])).alias("key"))
             .where(F.col("child.table") != F.col("key.table")))
    return (pairs.groupBy(F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
                          F.col("key.table").alias("key_table"), F.col("key.column").alias("key_column"),
                          F.col("child.values").alias("child_values"), F.col("child.total").alias("total"))
            .agg(F.count(F.lit(1)).alias("matched_values"), F.sum("child.rows").alias("matched_rows"))
            .withColumn("share", F.col("matched_values") / F.col("child_values")).where(F.col("share") >= min_share)
            .select("child_table", "child_column", "key_table", "key_column", "child_values", "matched_values",
                    (F.col("total") - F.col("matched_rows")).alias("orphan_rows"), "share"))
