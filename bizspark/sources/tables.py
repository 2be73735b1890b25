"""Reading tables of a workspace folder.

A workspace folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_TABLES = [
    "retail_txns", "product_catalog", "store_directory", "security_log", "audit_trail",
    "chat_history", "sql_history", "kpi_history", "forecast_runs", "upload_files",
]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a workspace folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy read of one table of a workspace folder."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Lazy reads of several tables, by name."""
    return {n: read_table(spark, folder, n) for n in names}


def preview(df: DataFrame, *, where: str | None = None, order_by: list[str] | None = None,
            limit: int = 10, offset: int = 0) -> DataFrame:
    """First ``limit`` rows (after ``offset``) matching a SQL filter, in a stated order."""
    out = df.where(where) if where else df
    cols = order_by or [df.columns[0]]
    out = out.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return (out.offset(offset) if offset else out).limit(limit)
