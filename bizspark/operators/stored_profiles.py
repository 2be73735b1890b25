"""Column profiles that are kept, and brought up to date from changed files only.

Each file of a table is profiled once: rows, filled values and a sketch of the distinct ones per
column. Counts add up and sketches merge, so the profile of the table comes from the stored rows of
its present files, whatever has been added, rewritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizspark.functions.columns import ratio
from bizspark.operators.profile import type_class
from bizspark.session import path_exists

# A file is known by its name, size and time of change.
FILE = ["file_name", "file_size", "changed_at"]
# Sketches of 2^14 registers estimate distinct counts within about 1 percent.
SKETCH_BITS = 14


def _file_profiles(df: DataFrame) -> DataFrame:
    """One row per file and column: ``FILE``, ``row_count, column_name, filled, sketch``."""
    direct = (T.StringType, T.IntegerType, T.LongType, T.BinaryType)
    rows = df.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("file_size"),
                     F.col("_metadata.file_modification_time").alias("changed_at"),
                     *[(F.col(f"`{f.name}`") if isinstance(f.dataType, direct) else F.col(f"`{f.name}`").cast("string")).alias(f"c{k}")
                       for k, f in enumerate(df.schema)])
    parts = [F.struct(F.lit(f.name).alias("column_name"), F.count(f"c{k}").alias("filled"), F.hll_sketch_agg(f"c{k}", SKETCH_BITS).alias("sketch"))
             for k, f in enumerate(df.schema)]
    return (rows.groupBy(*FILE).agg(F.count(F.lit(1)).alias("row_count"), F.array(*parts).alias("columns"))
            .select(*FILE, "row_count", F.inline("columns")))


def stored_profile(spark: SparkSession, path: str, store: str) -> DataFrame:
    """``column_name, data_type, type_class, row_count, null_pct, distinct_count`` of the table at ``path``.

    File profiles are kept in ``store``. If no file has changed since the last call, the table isn't
    read. Distinct counts are estimates. A table without rows has no profile.
    """
    table = spark.read.parquet(path)
    # Only names, sizes and times are asked for, so the files aren't opened.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select(
        "path", F.substring_index("path", "/", -1).alias("file_name"), F.col("length").alias("file_size"), F.col("modificationTime").alias("changed_at"))
    changed = files.join(spark.read.parquet(store), FILE, "left_anti") if path_exists(spark, store) else files
    paths = [r["path"] for r in changed.select("path").collect()]
    if paths:
        _file_profiles(spark.read.schema(table.schema).parquet(*paths)).write.mode("append").parquet(store)
    types = spark.createDataFrame([(f.name, f.dataType.simpleString(), type_class(f.dataType)) for f in table.schema],
                                  "column_name string, data_type string, type_class string")
    merged = (spark.read.parquet(store).join(files.select(*FILE), FILE).groupBy("column_name")
              .agg(F.sum("row_count").alias("row_count"), F.sum("filled").alias("filled"),
                   F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_count")))
    return types.join(merged, "column_name").select(
        *types.columns, "row_count", (100 - ratio(100.0 * F.col("filled"), "row_count")).alias("null_pct"), "distinct_count")
