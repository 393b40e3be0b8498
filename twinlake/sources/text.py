"""Text data: header CSV datasets, synthetic datasets stored as text, report text.

Synthetic copies are kept as header CSV without an index, so every field reads back as
text. :func:`convert_to_schema` turns such text into the real table's types, field by
field, and records which fields fail instead of dropping rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinlake.functions.kinds import epoch_ntz, kind_of, quoted

# CSV dialect for synthetic datasets. NULL is written as \N; a text that starts with a
# backslash gets one more backslash, so that every text, "\N" included, reads back
# unchanged and an empty string stays apart from NULL.
NULL_MARK = "\\N"
_WRITE_OPTIONS = dict(header=True, nullValue=NULL_MARK, escape='"', quoteAll=True,
                      ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                      emptyValue='""', encoding="UTF-8")
_READ_OPTIONS = dict(header=True, nullValue=NULL_MARK, escape='"', multiLine=True,
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     emptyValue="", encoding="UTF-8", mode="FAILFAST")


def _protect(c: Column) -> Column:
    return F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)


def _unprotect(c: Column) -> Column:
    return F.when(c.startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(c)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV (no index column), replacing what ``path`` held.

    Non-text columns are written in their text form; complex columns as JSON.
    """
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif kind_of(f.dataType) != "string":
            c = c.cast("string")
        out.append(_protect(c).alias(f.name))
    df.select(*out).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a dataset written by :func:`write_csv`; every column is text."""
    if columns is None:
        header = spark.read.options(**_READ_OPTIONS).csv(path)
        columns = header.columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)
    return df.select(*[_unprotect(quoted(c)).alias(c) for c in columns])


def read_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_csv`, for files of unknown quality: a row with too few or too many
    fields has its text in ``_malformed`` instead of ending the job."""
    columns = spark.read.options(**_READ_OPTIONS).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "_malformed"]])
    options = _READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}
    df = spark.read.options(**options).schema(schema).csv(path)
    return df.select(*[_unprotect(quoted(c)).alias(c) for c in columns], "_malformed")


# --------------------------------------------------------------------------- convert

_INT = r"^[+-]?[0-9]+(\.0+)?$"
_FLOAT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn])$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]{0,%d})?|\.[0-9]{1,%d})$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def convert_text(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, failed) for a text field converted to ``dtype``.

    Text columns keep their text exactly. Other texts are trimmed of surrounding
    spaces and convert only when they denote a value of the type exactly: integers as
    optional sign and digits, optionally followed by a fraction of zeros; float and
    double in decimal or scientific notation, or NaN; decimals with at most their scale
    of fraction digits; booleans as true/false in any case; timestamps as
    'YYYY-MM-DD HH:MM:SS[.ffffff]'; dates as 'YYYY-MM-DD'. ``failed`` is true for a
    non-NULL text that does not convert.
    """
    k = kind_of(dtype)
    if k == "string" or k is None:
        return text, F.lit(False)
    t = F.trim(text)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        whole = F.regexp_replace(t, r"\.0+$", "")
        value = F.when(t.rlike(_INT), whole.try_cast(dtype))
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        value = F.when(t.rlike(_FLOAT), t.try_cast(dtype))
    elif isinstance(dtype, T.DecimalType):
        pattern = _DECIMAL % (dtype.scale, max(dtype.scale, 1))
        value = F.when(t.rlike(pattern), t.try_cast(dtype))
    elif isinstance(dtype, T.BooleanType):
        low = F.lower(t)
        value = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    elif isinstance(dtype, T.TimestampNTZType):
        value = F.when(t.rlike(_TS), t.try_cast("timestamp_ntz"))
    elif isinstance(dtype, T.TimestampType):
        # The text is the UTC wall clock of the instant.
        micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), t.try_cast("timestamp_ntz"))
        value = F.when(t.rlike(_TS), F.timestamp_micros(micros))
    elif isinstance(dtype, T.DateType):
        value = F.when(t.rlike(_DATE), t.try_cast("date"))
    else:
        return text, F.lit(False)
    return value, text.isNotNull() & value.isNull()


def _match_columns(text_df: DataFrame, schema: T.StructType) -> dict[str, str | None]:
    by_lower = {c.lower(): c for c in text_df.columns}
    return {f.name: by_lower.get(f.name.lower()) for f in schema.fields}


def convert_to_schema(text_df: DataFrame, schema: T.StructType,
                      keep_text: tuple[str, ...] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Convert a text dataset to ``schema`` (names matched ignoring case).

    Columns whose type has no text form (arrays, maps, structs) stay text, as do the
    names in ``keep_text``. Adds ``invalid_columns``: the names, in schema order, of the
    fields whose non-NULL text did not convert (they become NULL). No row is dropped.
    The columns of ``carry`` come along unchanged in a struct ``carried``.
    """
    match = _match_columns(text_df, schema)
    values, flags = [], []
    for f in schema.fields:
        src = match[f.name]
        text = quoted(src) if src else F.lit(None).cast("string")
        if (keep_text and f.name in keep_text) or kind_of(f.dataType) is None:
            values.append(text.alias(f.name))
            continue
        value, failed = convert_text(text, f.dataType)
        values.append(value.cast(f.dataType).alias(f.name))
        flags.append(F.when(failed, F.lit(f.name)))
    invalid = (F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags
               else F.array().cast("array<string>"))
    carried = [F.struct(*[quoted(c) for c in carry]).alias("carried")] if carry else []
    return text_df.select(*values, invalid.alias("invalid_columns"), *carried)


def typed_view(text_df: DataFrame, schema: T.StructType) -> DataFrame:
    """The converted dataset with only the real table's profiled columns, typed."""
    conv = convert_to_schema(text_df, schema)
    keep = [f.name for f in schema.fields if kind_of(f.dataType) is not None]
    return conv.select(*[quoted(c) for c in keep])


def conversion_report(text_df: DataFrame, schema: T.StructType) -> DataFrame:
    """Per real column, in schema order: whether the text dataset has it, the target
    type, how many non-NULL texts there are, how many fail and the smallest failing
    text (code-point order)."""
    spark = text_df.sparkSession
    match = _match_columns(text_df, schema)
    entries = []
    for f in schema.fields:
        src = match[f.name]
        if src is None:
            continue
        text = quoted(src)
        if kind_of(f.dataType) is None:
            failed = F.lit(False)
        else:
            failed = convert_text(text, f.dataType)[1]
        entries.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("text"),
                                failed.alias("failed")))
    meta = spark.createDataFrame(
        [(f.name, i + 1, match[f.name] is not None, f.dataType.simpleString())
         for i, f in enumerate(schema.fields)],
        "column_name string, position int, in_synthetic boolean, target_type string")
    if not entries:
        return meta.select("*", F.lit(0).cast("long").alias("texts"),
                           F.lit(0).cast("long").alias("failed"),
                           F.lit(None).cast("string").alias("example_failure"))
    counts = (text_df.select(F.inline(F.array(*entries))).groupBy("column_name").agg(
        F.count("text").alias("texts"), F.count_if(F.col("failed")).alias("failed"),
        F.min(F.when(F.col("failed"), F.col("text"))).alias("example_failure")))
    return (meta.join(counts, "column_name", "left").select(
        "column_name", "position", "in_synthetic", "target_type",
        F.coalesce("texts", F.lit(0)).cast("long").alias("texts"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        "example_failure").orderBy("position"))


# --------------------------------------------------------------------------- reports

def write_lines(lines: DataFrame, path: str, by: str = "table_name",
                order: str = "line_no", text: str = "line") -> None:
    """Write each ``by`` group's lines, in ``order``, as one text document under
    ``path/<by>=<value>/``. A report is bounded by its table's column count, so one
    task per document is enough. Documents of the same name are replaced; others under
    ``path`` stay."""
    (lines.select(by, order, text).repartition(by).sortWithinPartitions(by, order)
     .select(by, F.coalesce(F.col(text), F.lit("")).alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).text(path))


def read_lines(spark: SparkSession, path: str, by: str = "table_name") -> DataFrame:
    """(by, position, line) for every line of every document under ``path``."""
    docs = (spark.read.schema(f"value string, `{by}` string")
            .text(path, wholetext=True).select(by, "value"))
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return docs.select(by, F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        by, (F.col("pos") + 1).cast("int").alias("position"), "line")
