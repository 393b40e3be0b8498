"""Import of files under a declared schema: rows that don't fit are set aside, not lost.

Parquet files have types of their own, header CSV has text, and JSON lines have few types;
each format's reader gives the typed rows, the rows as they came and whether they fit.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinlake.functions.kinds import is_integral, kind_of, quoted
from twinlake.sources.catalog import point_table
from twinlake.sources.text import convert_to_schema, read_csv_rows

_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def _parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    found = spark.read.parquet(path)
    values, fits = [], F.lit(True)
    for f in schema.fields:
        if f.name not in found.columns:
            values.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = quoted(f.name)
        value = c if found.schema[f.name].dataType == f.dataType else c.try_cast(f.dataType)
        if value is not c:
            fits = fits & (c.isNull() | value.isNotNull())
        values.append(value.alias(f.name))
    return found.select(F.struct(*values).alias("row"), F.struct(*[quoted(c) for c in found.columns]).alias("source"), fits.alias("fits"))


def _csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    found = read_csv_rows(spark, path)
    typed = convert_to_schema(found, schema, carry=found.columns)
    source = F.struct(*[F.col("carried")[c].alias(c) for c in found.columns])
    return typed.select(F.struct(*[quoted(f.name) for f in schema.fields]).alias("row"), source.alias("source"),
                        ((F.size("invalid_columns") == 0) & F.col("carried")["_malformed"].isNull()).alias("fits"))


def json_field(line: Column, name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, fits) of a field of a JSON object. It fits if it is absent, null or a token of
    the declared type: text for strings, YYYY-MM-DDTHH:MM:SSZ for timestamps."""
    path = f"$['{name}']"
    token = F.schema_of_variant(F.try_variant_get(line, path, "variant"))
    text = F.try_variant_get(line, path, "string")
    if is_integral(dtype):
        right, value = token == "BIGINT", text.try_cast(dtype)
    elif kind_of(dtype) == "numeric":
        right, value = token.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), text.try_cast(dtype)
    elif isinstance(dtype, T.BooleanType):
        right, value = token == "BOOLEAN", text.try_cast(dtype)
    elif kind_of(dtype) == "timestamp":
        form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$" if isinstance(dtype, T.DateType) else _INSTANT
        right, value = (token == "STRING") & text.rlike(form), text.try_cast(dtype)
    else:
        right, value = token == "STRING", text
    return F.when(right, value), text.isNull() | (right & value.isNotNull())


def _jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    lines = spark.read.text(path).select("value", F.try_parse_json("value").alias("line"))
    fields = [json_field(F.col("line"), f.name, f.dataType) for f in schema.fields]
    fits = F.coalesce(F.schema_of_variant("line").startswith("OBJECT"), F.lit(False))
    for _, right in fields:
        fits = fits & right
    return lines.select(F.struct(*[v.alias(f.name) for (v, _), f in zip(fields, schema.fields)]).alias("row"),
                        F.struct("value").alias("source"), fits.alias("fits"))


READERS = {"parquet": _parquet, "csv": _csv, "jsonl": _jsonl}


def import_dataset(spark: SparkSession, path: str, source_format: str, schema: T.StructType, database: str, name: str,
                   warehouse: str) -> tuple[int, int, int, str]:
    """Read ``path`` and replace ``database.name`` by the rows that fit ``schema``. The others are
    kept as they came in ``<database>_rejected.<name>``. Returns the rows read, written and
    rejected, and ``loaded``, or ``missing_source`` if there is nothing at ``path``.

    Rows go to a new folder, and only then do the tables point there, so a stopped run leaves
    the earlier tables whole.
    """
    try:
        found = READERS[source_format](spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, 0, 0, "missing_source"
    found = found.withColumn("fits", F.coalesce("fits", F.lit(False)))
    made = f"{warehouse}/{database}/{name}/{uuid.uuid4().hex}"
    found.where("fits").select("row.*").write.parquet(f"{made}/rows")
    found.where("not fits").select("source.*").write.parquet(f"{made}/rejected")
    counts = []
    for place, into in (("rows", database), ("rejected", f"{database}_rejected")):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{into}`")
        point_table(spark, into, name, f"{made}/{place}")
        counts.append(spark.table(f"`{into}`.`{name}`").count())
    return found.count(), *counts, "loaded"


def import_datasets(spark: SparkSession, registry: DataFrame, root: str, schemas: dict[str, T.StructType], warehouse: str) -> DataFrame:
    """Import every dataset of ``registry`` from its registered path below ``root``, in its
    registered format; one row of counts for each. A dataset without a declared schema has
    no source that could be read."""
    results = []
    for r in registry.orderBy("dataset_name").collect():
        name, database = r["dataset_name"], r["target_database"]
        counts = (import_dataset(spark, f"{root}/{r['source_path']}", r["source_format"], schemas[name], database, name, warehouse)
                  if name in schemas else (0, 0, 0, "missing_source"))
        results.append((name, r["source_format"], f"{database}.{name}", *counts))
    return spark.createDataFrame(results, "dataset_name string, source_format string, target_table string, rows_read bigint, "
                                          "rows_written bigint, rows_rejected bigint, status string")
