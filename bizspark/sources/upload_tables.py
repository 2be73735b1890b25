"""Typed tables of uploaded files, whatever their headers.

Uploads have as many schemas as headers, and Spark writes one schema at a time. So all
uploads are stored in one layout: a folder per file, in which each record holds its values in
arrays by type, at the position of their column. One job writes any number of files, and
``open_upload`` gives a file's table back with its own column names and types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.functions.columns import count_if
from bizspark.functions.joins import bounded_broadcast

TYPES = {"text": "string", "number": "double", "date": "date"}
# Forecast tools name their two columns so.
RENAMES = {"ds": "date", "y": "value"}
DATE_PARTS = ["year", "month", "quarter", "year_month"]


def cleaned(value: Column) -> Column:
    """A value without white space around it; null when nothing is left."""
    return F.nullif(F.regexp_replace(value, r"(?U)\A\s+|\s+\z", ""), F.lit(""))


def as_number(value: Column) -> Column:
    """A signed decimal number of ASCII digits, else null."""
    return F.when(value.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), value.try_cast("double"))


def as_whole_number(value: Column) -> Column:
    """A signed whole number of ASCII digits, else null."""
    return F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast("bigint"))


def as_date(value: Column) -> Column:
    """A real day written yyyy-MM-dd, else null."""
    return F.when(value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), value.try_cast("date"))


def column_types(records: DataFrame) -> DataFrame:
    """Type and fill of every column of every file, from one aggregate over all values.

    ``records`` are those of ``uploads.parse_records``. A column is a number or date column if
    more than half of its values read so, so a bad value never decides. Returns ``file_id,
    position`` (from 1), ``column_name, column_type, loaded_values, missing_values, bad_values``.
    """
    cells = (records.where(F.col("problem").isNull())
             .select("file_id", "is_header", F.posexplode("fields").alias("place", "raw"))
             .select("file_id", "is_header", "place", cleaned(F.col("raw")).alias("value")))
    data, value = ~F.col("is_header"), F.col("value")
    counted = cells.groupBy("file_id", "place").agg(
        F.coalesce(F.max(F.when(F.col("is_header"), value)), F.lit("")).alias("column_name"),
        count_if(data & value.isNull()).alias("missing_values"), count_if(data & value.isNotNull()).alias("text"),
        count_if(data & as_number(value).isNotNull()).alias("number"), count_if(data & as_date(value).isNotNull()).alias("date"))
    kind = F.when(2 * F.col("number") > F.col("text"), "number").when(2 * F.col("date") > F.col("text"), "date").otherwise("text")
    fitting = F.when(kind == "number", F.col("number")).when(kind == "date", F.col("date")).otherwise(F.col("text"))
    return counted.select("file_id", (F.col("place") + 1).alias("position"), "column_name", kind.alias("column_type"),
                          fitting.alias("loaded_values"), "missing_values", (F.col("text") - fitting).alias("bad_values"))


def write_uploads(records: DataFrame, columns: DataFrame, path: str) -> None:
    """Writes the table of every file in one job, in a folder of its own under ``path``.

    Record 0 of each file holds the column names, so a file without records has its folder too.
    Values that don't fit their column's type become null. The parts of each record's first
    date column are added.
    """
    types = columns.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("position", "column_type"))).alias("t"))
    typed = (records.where(F.col("problem").isNull())
             .join(bounded_broadcast(types.select("file_id", F.col("t.column_type").alias("types"))), "file_id")
             .withColumn("cells", F.zip_with("fields", "types", lambda v, t: F.struct(cleaned(v).alias("v"), t.alias("t")))))

    def of_type(kind: str, read: Column) -> Column:
        return F.transform("cells", lambda c: F.when((c["t"] == kind) & ~F.col("is_header"), read(c["v"])))

    texts = F.when(F.col("is_header"), F.col("cells.v")).otherwise(of_type("text", lambda v: v))
    out = typed.select("file_id", "record_no", texts.alias("text"), of_type("number", as_number).alias("number"),
                       of_type("date", as_date).alias("date"), F.array_position("types", "date").alias("dated"))
    day = F.when(F.col("dated") > 0, F.get("date", (F.col("dated") - 1).cast("int")))
    out.select("file_id", "record_no", *TYPES, F.year(day).alias("year"), F.month(day).alias("month"), F.quarter(day).alias("quarter"),
               F.date_format(day, "yyyy-MM").alias("year_month")).write.mode("overwrite").partitionBy("file_id").parquet(path)


def unique_names(names: list[str]) -> list[str]:
    """Column names that differ in any case: blank ones are numbered, repeated ones get the next free number."""
    out: list[str] = []
    for place, name in enumerate(names, 1):
        name = base = name or f"column_{place}"
        count, taken = 1, {n.lower() for n in out}
        while name.lower() in taken:
            count += 1
            name = f"{base}_{count}"
        out.append(name)
    return out


def open_upload(spark: SparkSession, path: str, columns: DataFrame, file_id: int) -> DataFrame:
    """The table of one file under ``path``: its own columns, typed, and the parts of its first date column.

    ``columns`` is the result of ``column_types``. Columns ``ds`` and ``y`` are named ``date``
    and ``value``; a column named like a date part takes precedence over it.
    """
    own = columns.where(F.col("file_id") == file_id).orderBy("position").collect()
    names = unique_names([RENAMES.get(c["column_name"], c["column_name"]) for c in own])
    parts = [p for p in DATE_PARTS if p not in {n.lower() for n in names}] if any(c["column_type"] == "date" for c in own) else []
    rows = spark.read.parquet(path).where((F.col("file_id") == file_id) & (F.col("record_no") > 0))
    return rows.select(*[F.get(c["column_type"], F.lit(k)).alias(n) for k, (c, n) in enumerate(zip(own, names))], *parts)
