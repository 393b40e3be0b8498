"""Profiling jobs over a catalog folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.kinds import is_missing, kind_of, profiled_columns, quoted
from twinlake.functions.runtime import materialize
from twinlake.operators import profile as P
from twinlake.plans.lakehouse import CALENDAR, CLAIMS, CLINIC, CLINIC_SNAPSHOTS, REGISTRY
from twinlake.sources.catalog import folder_tables, read_table
from twinlake.sources.store import store_profile, store_rows

PROFILED_TABLES = [CLINIC, CALENDAR, CLAIMS]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def enabled_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of enabled registry datasets that exist as tables of the folder, sorted.

    The registry and the folder listing are both small (one row per dataset)."""
    wanted = {r["dataset_name"] for r in read_table(spark, folder, REGISTRY)
              .where(F.col("enabled")).select("dataset_name").collect()}
    present = {r["table_name"] for r in folder_tables(spark, folder).collect()}
    return sorted(wanted & present)


def select_kind(spark: SparkSession, folder: str, tables=None) -> DataFrame:
    """(table_name, column_name, position, data_type, kind) from the schemas only."""
    rows = []
    for t in tables or PROFILED_TABLES:
        for i, f in enumerate(read_table(spark, folder, t).schema.fields):
            rows.append((t, f.name, i + 1, f.dataType.simpleString(), kind_of(f.dataType)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, kind string")


def drop_missing(spark: SparkSession, folder: str, table: str = CLINIC,
                 column: str = "clinic_code") -> DataFrame:
    """Rows whose ``column`` is present: not NULL and, for text, not blank."""
    df = read_table(spark, folder, table)
    return df.where(~is_missing(quoted(column), df.schema[column].dataType))


def missing_counts(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return P.missing_counts(read_table(spark, folder, table))


def distinct_counts(spark: SparkSession, folder: str, table: str = CLAIMS) -> DataFrame:
    return P.distinct_counts(read_table(spark, folder, table))


def numeric_moments(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return P.numeric_moments(read_table(spark, folder, table))


def quartiles(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return P.quartiles(read_table(spark, folder, table))


def modes(spark: SparkSession, folder: str, table: str = CLAIMS) -> DataFrame:
    return P.modes(read_table(spark, folder, table))


def profile_numeric(spark: SparkSession, folder: str, table: str = CALENDAR) -> DataFrame:
    return P.profile_numeric(read_table(spark, folder, table))


def profile_strings(spark: SparkSession, folder: str, table: str = CALENDAR) -> DataFrame:
    return P.profile_strings(read_table(spark, folder, table))


def profile_timestamps(spark: SparkSession, folder: str, tables=(CLINIC, CLAIMS)) -> DataFrame:
    return union_all([P.profile_timestamps(read_table(spark, folder, t), t) for t in tables])


def profile_booleans(spark: SparkSession, folder: str,
                     tables=(CLINIC, CALENDAR, CLAIMS)) -> DataFrame:
    return union_all([P.profile_booleans(read_table(spark, folder, t), t) for t in tables])


def profile_table(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return P.profile_table(read_table(spark, folder, table), table)


def profile_drift(spark: SparkSession, folder: str, table: str = CLINIC_SNAPSHOTS, date_column: str = "snapshot_on",
                  from_date: str = "2023-12-31", to_date: str = "2024-12-31") -> DataFrame:
    """How a table's profile changed between two of the dates on which it was stored whole.
    A date without rows has a profile of zero counts."""
    df = read_table(spark, folder, table)
    stored = {side: df.where(quoted(date_column) == F.lit(day).cast("date")).drop(date_column)
              for side, day in (("old", from_date), ("new", to_date))}
    return P.profile_changes(P.profile_tables(stored), "old", "new")


def table_shapes(spark: SparkSession, folder: str, tables=(CLINIC, CALENDAR, CLAIMS)) -> DataFrame:
    return union_all([P.table_shape(read_table(spark, folder, t), t) for t in tables])


def profile_catalog(spark: SparkSession, folder: str, approximate: bool = False) -> DataFrame:
    """Profiles of every enabled registry table, tagged by table name. Each table is
    profiled on its own."""
    names = enabled_tables(spark, folder)
    if not approximate:
        return P.profile_tables({t: read_table(spark, folder, t) for t in names})
    return union_all([P.profile_table(read_table(spark, folder, t), t, approximate=True)
                      for t in names])


def profile_database(spark: SparkSession, database: str, out: str) -> DataFrame:
    """Profile every permanent table that a catalog database holds now, views left out.

    The profiles are stored below ``out``/profiles and the tables' column and row counts
    below ``out``/shapes, one partition for each table; neither is a catalog table, so the
    next run doesn't profile them."""
    names = sorted(t.name for t in spark.catalog.listTables(database) if t.tableType in ("MANAGED", "EXTERNAL"))
    if not names:
        return spark.createDataFrame([], P.PROFILE_SCHEMA)
    frames = {t: spark.table(f"`{database}`.`{t}`") for t in names}
    store_rows(union_all([P.table_shape(df, t) for t, df in frames.items()]), f"{out}/shapes")
    frames = {t: df for t, df in frames.items() if profiled_columns(df)}
    if not frames:
        return spark.createDataFrame([], P.PROFILE_SCHEMA)
    profile = materialize(P.profile_tables(frames).select(*P.PROFILE_COLUMNS))
    store_profile(profile, f"{out}/profiles")
    return profile


def approx_profile_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return profile_catalog(spark, folder, approximate=True)


def approx_distinct_counts(spark: SparkSession, folder: str, table: str = CLAIMS) -> DataFrame:
    return P.approx_distinct_counts(read_table(spark, folder, table))


def approx_quartiles(spark: SparkSession, folder: str, table: str = CLINIC) -> DataFrame:
    return P.approx_quartiles(read_table(spark, folder, table))


def approx_modes(spark: SparkSession, folder: str, table: str = CLAIMS) -> DataFrame:
    return P.approx_modes(read_table(spark, folder, table))
