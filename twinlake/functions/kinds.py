"""Column kinds, missing-value rules and exact value keys.

Every profiled column has one of four kinds:

* ``numeric``   - tinyint, smallint, int, bigint, float, double, decimal
* ``string``    - string
* ``timestamp`` - timestamp (with time zone), timestamp_ntz, date
* ``boolean``   - boolean

Other types (arrays, maps, structs, binary, intervals) have no kind and are skipped
by profiling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("numeric", "string", "timestamp", "boolean")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)



def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def kind_of(dtype: T.DataType) -> str | None:
    """The profiling kind of a Spark data type, or None when profiling skips it."""
    if isinstance(dtype, _INTEGRAL + _FRACTIONAL + (T.DecimalType,)):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "string"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "timestamp"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return None


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, _INTEGRAL)


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FRACTIONAL)


def quoted(name: str) -> Column:
    """A column reference that tolerates dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def profiled_columns(df: DataFrame) -> list[tuple[str, str, T.DataType, int]]:
    """(name, kind, type, ordinal) for each profiled column.

    Ordinal numbers numeric columns first, then string, timestamp and boolean ones,
    each group in schema order, starting at 1.
    """
    fields = [(f.name, kind_of(f.dataType), f.dataType) for f in df.schema.fields]
    ordered = []
    for kind in KINDS:
        ordered += [(n, k, t) for n, k, t in fields if k == kind]
    return [(n, k, t, i + 1) for i, (n, k, t) in enumerate(ordered)]


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == kind]


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """NULL, or for text empty once surrounding U+0020 spaces are removed.

    Tabs and no-break spaces are content; NaN is a value.
    """
    if kind_of(dtype) == "string":
        return c.isNull() | (F.trim(c) == "")
    return c.isNull()


def is_present(c: Column, dtype: T.DataType) -> Column:
    return ~is_missing(c, dtype)


def as_double(c: Column, dtype: T.DataType) -> Column:
    """Numeric value widened to double; timestamps as microseconds since the epoch
    (UTC wall clock), dates as days; booleans as 0/1."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", epoch_ntz(), c).cast("double")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("double")
    return c.cast("double")


def as_long(c: Column, dtype: T.DataType) -> Column:
    """Exact bigint for a timestamp-kind value: microseconds since the epoch (UTC
    wall clock for timestamp_ntz), or days for a date."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", epoch_ntz(), c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    return F.unix_date(c).cast("long")


def as_ntz(c: Column, dtype: T.DataType) -> Column:
    """A timestamp-kind value as timestamp_ntz: UTC wall-clock time for instants,
    midnight for dates."""
    if isinstance(dtype, T.TimestampType):
        # Micros since the epoch added to the NTZ epoch give the UTC wall clock,
        # whatever the session time zone.
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch_ntz())
    return c.cast("timestamp_ntz")


def exact_key(c: Column, dtype: T.DataType) -> Column:
    """A struct that equals for two values exactly when the values are equal.

    Integers, booleans, dates, timestamps and decimals of up to 18 digits become a
    bigint; float and double become a double with -0.0 folded into 0.0 (NaN equals
    NaN in grouping); text and wide decimals stay text.
    """
    lng = dbl = txt = None
    if is_integral(dtype):
        lng = c.cast("long")
    elif is_fractional(dtype):
        dbl = c.cast("double") + F.lit(0.0)
    elif isinstance(dtype, T.DecimalType):
        if dtype.precision <= 18:
            lng = (c * F.lit(10 ** dtype.scale)).cast("long")
        else:
            txt = c.cast("string")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        lng = as_long(c, dtype)
    elif isinstance(dtype, T.BooleanType):
        lng = c.cast("long")
    else:
        txt = c.cast("string")
    return F.struct(
        (lng if lng is not None else F.lit(None)).cast("long").alias("l"),
        (dbl if dbl is not None else F.lit(None)).cast("double").alias("d"),
        (txt if txt is not None else F.lit(None)).cast("string").alias("s"),
    )


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: strings unchanged, booleans 'true'/'false', integers in
    decimal digits, timestamps 'YYYY-MM-DD HH:MM:SS' with six fraction digits only
    when non-zero (UTC wall clock for instants), dates 'YYYY-MM-DD'."""
    k = kind_of(dtype)
    if k == "string":
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(as_ntz(c, dtype))
    return c.cast("string")


def timestamp_text(ts_ntz: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' only when the fraction is non-zero."""
    whole = F.date_format(ts_ntz, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(ts_ntz, "SSSSSS")
    return F.when(ts_ntz.isNull(), F.lit(None)).when(
        frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))
