"""Column expressions shared by operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order times before this instant are sentinels (for example 1900-01-01), not real orders.
FIRST_VALID_TIME = "1901-01-01 00:00:00"


def col(c: str | Column) -> Column:
    """A Column for a name, or the Column itself."""
    return F.col(c) if isinstance(c, str) else c


def valid_time(c: str | Column) -> Column:
    """True for a non-null time on or after 1901-01-01."""
    c = col(c)
    return c.isNotNull() & (c >= F.lit(FIRST_VALID_TIME).cast("timestamp_ntz"))


def month_label(c: str | Column) -> Column:
    """'yyyy-MM' of a time."""
    return F.date_format(col(c), "yyyy-MM")


def add_months_label(period: str | Column, months: str | Column | int) -> Column:
    """'yyyy-MM' label ``months`` after the 'yyyy-MM' label ``period``."""
    n = F.lit(months) if isinstance(months, int) else col(months)
    first = F.to_date(F.concat(col(period), F.lit("-01")))
    return F.date_format(F.add_months(first, n.cast("int")), "yyyy-MM")


def norm(c: str | Column) -> Column:
    """Trimmed (spaces) and lower-cased text."""
    return F.lower(F.trim(col(c)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null."""
    d = col(den)
    return col(num) / F.when(d != 0, d)


def finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, non-infinite number."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, True))


def is_numeric_type(dt: T.DataType) -> bool:
    """True for integer and floating types."""
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                           T.FloatType, T.DoubleType))


def is_temporal_type(dt: T.DataType) -> bool:
    """True for date and timestamp types."""
    return isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType))


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer and floating columns, in schema order."""
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def long_rows(df: DataFrame, key: str, names: list[str], values: list[Column],
              value_name: str = "value") -> DataFrame:
    """Unpivot one wide row per group into one row per name.

    ``values`` are Column expressions already aggregated (one per name); the
    result has ``key`` and ``value_name`` columns.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias(key), v.alias(value_name))
                      for n, v in zip(names, values)])
    return df.select(F.inline(pairs))


def one_row(df: DataFrame) -> dict[str, Column]:
    """The values of a one-row aggregate as typed literal Columns, keyed by column name.

    The aggregate runs once, as a distributed job whose result is a single
    row; its values are then inlined as constants, so a second pass that
    compares every row with them is plain generated code with no join and no
    repeated subquery. An empty input gives null literals.
    """
    row = df.first()
    return {f.name: _literal(None if row is None else row[f.name], f.dataType) for f in df.schema.fields}


def _literal(value, dt: T.DataType) -> Column:
    """A typed literal for a collected value; structs are rebuilt field by field."""
    if isinstance(dt, T.StructType):
        if value is None:
            return F.lit(None).cast(dt)
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in dt.fields])
    return F.lit(value).cast(dt)

