"""A workspace's own records: the context for its next answer, and their removal."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark.session import output_path
from bizspark.sources.tables import read_table, table_path

# Per kind of record: table, id, time, text of the record, what its newest are kept by, and how many.
CONTEXT_KINDS = {
    "conversation": ("chat_history", "message_id", "sent_at", "content", ["workspace_id", "session_id"], 10),
    "sql": ("sql_history", "sql_id", "created_at", "sql_query", ["workspace_id"], 50),
    "forecast": ("forecast_runs", "forecast_id", "made_at", "to_json(predictions)", ["workspace_id"], 5),
    "kpi": ("kpi_history", "snapshot_id", "captured_at", "to_json(kpis)", ["workspace_id"], 5),
}


def workspace_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest chat turns, generated SQL, forecasts and KPI snapshots of every workspace.

    ``position`` is 1 for the newest. Each task keeps only its own newest records of a group
    before the shuffle, so a busy workspace costs no more than a quiet one.
    """
    parts = []
    for kind, (table, key, time, text, group, most) in CONTEXT_KINDS.items():
        newest = Window.partitionBy(*group).orderBy(F.col(time).desc(), F.col(key).desc())
        session = F.col("session_id") if "session_id" in group else F.lit(None).cast("string")
        parts.append(read_table(spark, data_dir, table).withColumn("position", F.row_number().over(newest))
                     .where(F.col("position") <= most).select(
                         F.lit(kind).alias("kind"), F.col(key).alias("record_id"), "workspace_id", session.alias("session_id"),
                         "position", F.col(time).alias("recorded_at"), F.expr(text).alias("detail")))
    return reduce(DataFrame.union, parts)


RECORD_TABLES = ["audit_trail", "chat_history", "sql_history", "kpi_history", "forecast_runs", "upload_files"]


def erased_folder(spark: SparkSession, data_dir: str, workspace_id: str) -> str:
    """Where ``workspace_erasure`` writes the tables; it reads like any workspace folder."""
    return output_path(spark, data_dir, f"without-{hashlib.sha256(workspace_id.encode()).hexdigest()[:16]}")


def workspace_erasure(spark: SparkSession, data_dir: str, workspace_id: str = "ws-shared-demo") -> DataFrame:
    """Writes every table with workspace records again without those of one workspace.

    Returns ``table_name, rows_before, rows_removed, rows_after``, the last counted in what was
    written. Records without a workspace stay. A rerun replaces its own tables, so one that
    was stopped ends the same. Raises an error if a written table still holds the workspace.
    """
    folder, report = erased_folder(spark, data_dir, workspace_id), []
    theirs = F.col("workspace_id").eqNullSafe(workspace_id)
    for name in RECORD_TABLES:
        table = read_table(spark, data_dir, name)
        table.where(~theirs).write.mode("overwrite").parquet(table_path(folder, name))
        before = table.agg(F.count("*").alias("n"), F.count_if(theirs).alias("theirs")).first()
        after = read_table(spark, folder, name).agg(F.count("*").alias("n"), F.count_if(theirs).alias("theirs")).first()
        if after["theirs"] or before["n"] - before["theirs"] != after["n"]:
            raise RuntimeError(f"{name} was not written as it should be: {after['theirs']} records of the workspace are left")
        report.append((name, before["n"], before["theirs"], after["n"]))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_after long")
