"""Joins on a key that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000            # keys that are sent to every executor


def look_up(rows: DataFrame, table: DataFrame, key: str, count: str, spread: Column) -> DataFrame:
    """``rows`` whose ``key`` is in ``table``, with the table's other columns.

    ``table`` has one row for each key, and in ``count`` how many rows have it. The
    FREQUENT keys with the most rows are looked up in a broadcast table of that length.
    Their rows then go through the shuffle that joins all others under ``spread``, a value
    of the key's type that differs from row to row, so that no key fills a task.
    """
    values = F.struct(*[c for c in table.columns if c not in (key, count)])
    first = table.orderBy(F.desc(count)).limit(FREQUENT).select(F.col(key).alias("first_key"), values.alias("first_found"))
    others = table.select(F.col(key).alias("other_key"), values.alias("other_found"))
    dealt = (rows.join(F.broadcast(first), F.col(key) == F.col("first_key"), "left")
             .withColumn("dealt", F.when(F.col("first_found").isNull(), F.col(key)).otherwise(spread)))
    return (dealt.join(others, F.col("dealt") == F.col("other_key"), "left")
            .select(*rows.columns, F.coalesce("first_found", "other_found").alias("found"))
            .where("found is not null").select(*rows.columns, "found.*"))
