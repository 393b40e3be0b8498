"""A catalog is a folder of Parquet tables, optionally registered as a Spark database.

``<folder>/<name>.parquet`` is table ``name``; it may be a single file or a folder of
part files. The registry table ``dataset_registry`` names the datasets to process.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY = "dataset_registry"
REQUESTS = "label_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Every row and column of a table, unchanged."""
    return spark.read.parquet(table_path(folder, name))


def _without_scheme(folder: str) -> str:
    path = folder.split("://", 1)[-1] if "://" in folder else folder.split(":", 1)[-1] \
        if folder[:5] == "file:" else folder
    return "/" + path.strip("/") + "/"


def folder_tables(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, files, bytes): one row per ``<name>.parquet`` dataset directly in
    the folder.

    The listing is done by Spark's file index (binary-file source with only path and
    length selected, so no file is opened), which works the same on local disks and
    object stores; a dataset stored as a folder of part files counts once.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(folder).select("path", "length"))
    root = re.escape(_without_scheme(folder))
    entry = F.regexp_extract(F.col("path"), root + r"([^/]+)\.parquet(/|$)", 1)
    return (files.withColumn("table_name", entry).where(F.col("table_name") != "")
            .groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def point_table(spark: SparkSession, database: str, name: str, location: str) -> None:
    """Make an external Parquet table of the catalog read from ``location``; files that it
    read before stay where they are. A managed table, whose files the catalog would delete,
    is left alone and raises an error."""
    table = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is not an external table")
        if spark.table(table).schema == spark.read.parquet(location).schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {table}")
            return
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


def attach(spark: SparkSession, folder: str, database: str,
           tables: list[str] | None = None) -> list[str]:
    """Register the tables of a folder (all, or those of ``tables`` that exist) as
    external tables of ``database``. Returns the table names. Tables that the database
    has from another folder under the same names are pointed to this one."""
    names = sorted(r["table_name"] for r in folder_tables(spark, folder).collect())
    if tables is not None:
        names = [n for n in names if n in set(tables)]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        point_table(spark, database, name, table_path(folder, name))
    return names


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Permanent tables of a catalog database; temporary views are left out."""
    return (spark.sql(f"SHOW TABLES IN `{database}`")
            .where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name")))


def enabled_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled rows of the registry."""
    return read_table(spark, folder, REGISTRY).where(F.col("enabled"))
