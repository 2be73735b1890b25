"""Uploads that bring their own types or structure: Parquet files and JSON, by line or as one array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_array(spark: SparkSession, path: str) -> bool:
    """Whether a JSON file holds one array instead of an object per line."""
    first = spark.read.text(path).select(F.substring(F.ltrim("value"), 1, 1).alias("c")).where("c != ''").first()
    return first is not None and first["c"] == "["


def read_upload(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """An upload as a DataFrame; the ending of its name tells the format.

    With ``schema``, columns are given these types, whatever the format, and missing ones are
    null. Without it, types are the file's own or found from the values. A JSON array is parsed
    by one task, as nothing in it can be skipped; the other formats are read in parallel.
    Raises ValueError for other formats, and a Spark error for JSON that can't be read.
    """
    ending = path.rsplit("/", 1)[-1].rpartition(".")[2].lower()
    if ending == "parquet":
        df = spark.read.parquet(path)
        return df if schema is None else df.select(*[
            (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    if ending not in ("json", "jsonl", "ndjson"):
        raise ValueError(f"{path}: uploads are Parquet or JSON files, not '{ending}'")
    reader = spark.read.option("mode", "FAILFAST").option("multiLine", _is_array(spark, path))
    return (reader.schema(schema) if schema is not None else reader).json(path)


def load_upload(spark: SparkSession, path: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Writes an upload as the Parquet table ``table`` and returns what was written."""
    read_upload(spark, path, schema).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
