"""The curated retail table: one row per line id, cleaned text, parsed dates, month partitions.

Full load: pick the surviving version of every line id (latest ``ingested_at``;
on equal times the status first in byte order, nulls last) with a window
partitioned by line id, add clean and date columns, and overwrite the table
partitioned by ``year_month``. Rerunning overwrites, so a restart never
appends twice.

Incremental merge: each batch is merged by line id into the stored table.
Only the month partitions that change are rewritten (dynamic partition
overwrite). The merged lines are logged after the write, so a later run takes
exactly the lines that are new, and an interrupted batch is simply merged again.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizspark.functions.columns import valid_time
from bizspark.functions.joins import bounded_broadcast
from bizspark.session import output_root, path_exists

KEY = "txn_line_id"
ADDED = ["status_clean", "category_clean", "ship_dt", "order_date", "year", "month", "quarter",
         "year_month"]


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (composed accents), nulls kept."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_category(c: Column) -> Column:
    """Trimmed NFC category with case kept; blank and 'n/a' become null."""
    t = nfc(F.trim(c))
    return F.when((t == "") | (F.lower(t) == "n/a"), None).otherwise(t)


def parse_ship_date(c: Column) -> Column:
    """yyyy-MM-dd, dd/MM/yyyy or the date part of yyyy-MM-ddTHH:mm:ss; anything else null."""
    return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "dd/MM/yyyy"),
                      F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss"))))


def enrich(df: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean and date columns added; the Unicode helper runs once per distinct category text of ``raw``.

    ``raw`` is what ``df`` was selected from; its category column alone is cheaper to read again.
    """
    ok = valid_time("order_ts")
    ts = F.col("order_ts")
    cats = (raw.select(F.col("category").alias("__raw")).where(F.col("__raw").isNotNull()).distinct()
            .withColumn("category_clean", clean_category(F.col("__raw"))))
    df = (df.join(bounded_broadcast(cats), df["category"] == cats["__raw"], "left").drop("__raw"))
    return df.withColumns({
        "status_clean": F.lower(F.trim(F.col("status"))),
        "ship_dt": parse_ship_date(F.col("ship_date")),
        "order_date": F.when(ok, F.to_date(ts)),
        "year": F.when(ok, F.year(ts)),
        "month": F.when(ok, F.month(ts)),
        "quarter": F.when(ok, F.quarter(ts)),
        "year_month": F.when(ok, F.date_format(ts, "yyyy-MM")),
    })


def survivor_order(columns: list[str]) -> list[Column]:
    """Latest ingestion first, then status in byte order (nulls last), then the rest as a tie-break."""
    rest = [c for c in columns if c not in (KEY, "ingested_at", "status")]
    return [F.col("ingested_at").desc_nulls_last(), F.col("status").asc_nulls_last(),
            F.struct(*rest).asc_nulls_last()]


def latest_versions(df: DataFrame) -> DataFrame:
    """One row per line id: the surviving version."""
    w = Window.partitionBy(KEY).orderBy(*survivor_order(df.columns))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def curate(raw: DataFrame) -> DataFrame:
    """Surviving versions with the clean and date columns added."""
    return enrich(latest_versions(raw), raw)


def write_curated(curated: DataFrame, path: str) -> None:
    """Overwrite the curated table, partitioned by year_month."""
    curated.write.mode("overwrite").partitionBy("year_month").parquet(path)


def read_curated(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The stored curated table with its columns in the given order.

    A month that lost its last line holds one row without a line id, which is left out.
    """
    return spark.read.parquet(path).where(F.col(KEY).isNotNull()).select(*columns)


def unmerged(spark: SparkSession, raw: DataFrame, log_path: str) -> DataFrame:
    """Raw lines that no committed batch has brought in, whenever they were ingested."""
    lines = raw.withColumn("line_hash", F.xxhash64(*raw.columns))
    if path_exists(spark, log_path):
        lines = lines.join(spark.read.parquet(log_path).select(KEY, "line_hash"), [KEY, "line_hash"], "left_anti")
    return lines.drop("line_hash").select(*raw.columns)


def _staged(df: DataFrame, path: str) -> DataFrame:
    """The rows as kept in a Parquet table, which takes a fraction of a checkpoint's space."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: str, table_path: str, log_path: str) -> None:
    """Upserts a batch of raw lines into the curated table, then logs its lines as merged.

    Only months that gain, lose or change a line are rewritten. A stop before the log entry
    does no harm, since merging the same lines again changes nothing. The lines in progress are
    kept beside the table, in ``<table_path>_changed`` and ``<table_path>_rewritten``.
    """
    output_root(spark)
    columns = batch.columns + ADDED
    if path_exists(spark, table_path):
        stored = read_curated(spark, table_path, columns)
        both = (stored.join(batch.select(KEY), KEY, "left_semi").select(*batch.columns).withColumn("zz_new", F.lit(False))
                .unionByName(batch.withColumn("zz_new", F.lit(True))))
        changed = _staged(enrich(latest_versions(both).where("zz_new"), batch).select(*columns), f"{table_path}_changed")
        months = (changed.select("year_month").union(stored.join(changed.select(KEY), KEY, "left_semi").select("year_month"))
                  .distinct().checkpoint())
        kept = (stored.join(F.broadcast(months.withColumnRenamed("year_month", "m")), F.col("year_month").eqNullSafe(F.col("m")), "left_semi")
                .join(changed.select(KEY), KEY, "left_anti"))
        # A job can't overwrite the files it reads, so the new months are kept elsewhere first.
        rewritten = _staged(kept.select(*columns).unionByName(changed), f"{table_path}_rewritten")
        left = rewritten.select(F.col("year_month").alias("m")).distinct()
        emptied = months.join(left, F.col("year_month").eqNullSafe(F.col("m")), "left_anti")
        (rewritten.unionByName(emptied, allowMissingColumns=True).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(table_path))
    else:
        write_curated(curate(batch).select(*columns), table_path)
    (batch.select(KEY, F.xxhash64(*batch.columns).alias("line_hash")).distinct()
     .withColumns({"batch_id": F.lit(batch_id), "committed_at": F.current_timestamp()}).write.mode("append").parquet(log_path))
