"""Catalog and dataset jobs: listing, scanning, stored synthetic text, CSV round
trips and ingestion into catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.runtime import materialize, shared_dir
from twinlake.plans.lakehouse import (CLAIMS, CLINIC, CLINIC_SYNTHETIC, LAKE_TABLES,
                                      REGISTRY, SOURCE_DATABASE, SYNTHETIC_SUFFIX)
from twinlake.plans.profiling import union_all
from twinlake.sources import catalog as C
from twinlake.sources import text as X
from twinlake.sources.imports import import_datasets
from twinlake.sources.store import store_rows


def work_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for a job's outputs below the shared checkpoint folder; with
    ``fresh`` a new one for this run."""
    base = f"{shared_dir(spark)}/twinlake/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def list_tables(spark: SparkSession, folder: str, database: str = SOURCE_DATABASE) -> DataFrame:
    """Permanent tables of the lakehouse database, after attaching the folder's
    lakehouse tables to it."""
    C.attach(spark, folder, database, tables=LAKE_TABLES)
    return C.list_tables(spark, database)


def scan_table(spark: SparkSession, folder: str, table: str = CLAIMS) -> DataFrame:
    return C.read_table(spark, folder, table)


def scan_datasets(spark: SparkSession, folder: str, suffix: str = SYNTHETIC_SUFFIX) -> DataFrame:
    """Stored datasets whose name ends in ``suffix`` (case-sensitive, longer than the
    suffix), each with the real table it copies, its row and column counts."""
    names = set(r["table_name"] for r in C.folder_tables(spark, folder).collect())
    found = sorted(n for n in names if n.endswith(suffix) and len(n) > len(suffix))
    if not found:
        return spark.createDataFrame([], "dataset_name string, base_name string, "
                                         "real_exists boolean, row_count bigint, column_count bigint")
    parts = []
    for name in found:
        df = C.read_table(spark, folder, name)
        base = name[: -len(suffix)]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset_name"), F.lit(base).alias("base_name"),
            F.lit(base in names).alias("real_exists"), "row_count",
            F.lit(len(df.columns)).cast("long").alias("column_count")))
    return union_all(parts)


def synthetic_pairs(spark: SparkSession, folder: str,
                    suffix: str = SYNTHETIC_SUFFIX) -> list[tuple[str, str]]:
    """(real table, stored synthetic dataset) for every stored copy whose real table
    exists. A real table whose name merely ends in the suffix is not a copy unless
    the shorter name exists too."""
    names = set(r["table_name"] for r in C.folder_tables(spark, folder).collect())
    return sorted((n[: -len(suffix)], n) for n in names
                  if n.endswith(suffix) and len(n) > len(suffix) and n[: -len(suffix)] in names)


def converted_synthetic(spark: SparkSession, folder: str, table: str = CLINIC,
                        synthetic: str | None = None) -> DataFrame:
    """The stored synthetic copy of ``table`` converted to the real types (profiled
    columns only; fields that do not convert are NULL)."""
    real = C.read_table(spark, folder, table)
    text = C.read_table(spark, folder, synthetic or table + SYNTHETIC_SUFFIX)
    return X.typed_view(text, real.schema)


def scan_synthetic_csv(spark: SparkSession, folder: str, table: str = CLINIC,
                       synthetic: str = CLINIC_SYNTHETIC) -> DataFrame:
    real = C.read_table(spark, folder, table)
    text = C.read_table(spark, folder, synthetic)
    return X.convert_to_schema(text, real.schema)


def conversion_report(spark: SparkSession, folder: str, table: str = CLINIC,
                      synthetic: str = CLINIC_SYNTHETIC, out: str | None = None) -> DataFrame:
    """Per real column how many of the copy's texts convert. The dataset's flag, whether any
    fails and in which columns, is stored below ``out`` (see :func:`flagged_datasets`)."""
    real = C.read_table(spark, folder, table)
    text = C.read_table(spark, folder, synthetic)
    report = materialize(X.conversion_report(text, real.schema))
    failing = F.sort_array(F.collect_list(F.when(F.col("failed") > 0, F.col("column_name"))))
    store_rows(report.agg(failing.alias("failed_columns")).select(
        F.lit(synthetic).alias("dataset_name"), (F.size("failed_columns") > 0).alias("flagged"), "failed_columns"),
        out or work_dir(spark, "conversion_flags"), by="dataset_name")
    return report


def flagged_datasets(spark: SparkSession, out: str | None = None) -> DataFrame:
    """(dataset_name, flagged, failed_columns) of every dataset whose conversion was reported."""
    return spark.read.schema("flagged boolean, failed_columns array<string>, dataset_name string").parquet(
        out or work_dir(spark, "conversion_flags")).select("dataset_name", "flagged", "failed_columns")


def write_synthetic_csv(spark: SparkSession, folder: str, table: str = CLINIC_SYNTHETIC,
                        out: str | None = None) -> DataFrame:
    """Write a synthetic dataset as header CSV and return the rows read back."""
    df = C.read_table(spark, folder, table)
    path = out or f"{work_dir(spark, 'synthetic_csv', fresh=True)}/{table}"
    X.write_csv(df, path)
    return X.read_csv(spark, path, columns=df.columns)


def ingest_sources(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Copy every enabled registry dataset from its source (the table of that name in
    ``folder``) into ``<target_database>.<dataset_name>``, replacing the target whole.

    Rows are copied as they are, into a new folder, and only then does the table point
    there: readers see the old copy or the new one, also after a stop or from a session
    that found the table registered elsewhere.
    """
    registry = C.read_table(spark, folder, REGISTRY).where(F.col("enabled")).select(
        "dataset_name", "target_database").collect()
    present = set(r["table_name"] for r in C.folder_tables(spark, folder).collect())
    root = warehouse or work_dir(spark, "warehouse")
    results = []
    for r in sorted(registry, key=lambda r: r["dataset_name"]):
        name, db = r["dataset_name"], r["target_database"]
        target = f"{db}.{name}"
        if name not in present:
            results.append((name, target, 0, 0, 0, "missing_source"))
            continue
        source = C.read_table(spark, folder, name)
        location = f"{root}/{db}.db/{name}/{uuid.uuid4().hex}"
        source.write.parquet(location)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
        C.point_table(spark, db, name, location)
        read = source.count()
        written = spark.table(f"`{db}`.`{name}`").count()
        results.append((name, target, read, written, read - written, "loaded"))
    return spark.createDataFrame(
        results, "dataset_name string, target_table string, rows_read bigint, "
                 "rows_written bigint, rows_rejected bigint, status string")


def import_files(spark: SparkSession, folder: str, root: str, schemas: dict, warehouse: str | None = None) -> DataFrame:
    """Import every registered dataset, enabled or not, from its registered path below
    ``root`` under the declared schema of its name, and count the rows that don't fit."""
    return import_datasets(spark, C.read_table(spark, folder, REGISTRY), root, schemas, warehouse or work_dir(spark, "imported"))
