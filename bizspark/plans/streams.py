"""Streaming jobs over the tables of a workspace folder.

Each job streams its table file from the folder (new files named
``<table>-*.parquet`` dropped into the folder are picked up by later runs),
keeps its checkpoint and sink under the session's output folder, and returns
the current result once all available input is processed. Running a job again
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.session import output_path
from bizspark.sources.tables import read_table
from bizspark.streaming import jobs

# Version of the checkpoint and sink layout; a new version starts fresh state folders.
STATE_VERSION = "v3"


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, data_dir, f"{name}_{STATE_VERSION}")


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return jobs.stream_table(spark, data_dir, name, schema)


def security_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly counts per normalised action, rows over an hour late left out."""
    return jobs.security_window_counts(spark, _source(spark, data_dir, "security_log"),
                                      _out(spark, data_dir, "stream_security_windows"))


SECURITY_WINDOW_COUNTS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT ON (log_id) * FROM security_log
           WHERE NOT (received_at - event_time > INTERVAL 1 HOUR))
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       lower(trim(action)) AS action_norm, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE lower(severity) IN ('critical', 'high', 'error', 'fatal', 'severe')) AS critical_events
FROM d WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""


def audit_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming audit sessions per user with a 30-minute inactivity gap."""
    return jobs.audit_sessions(spark, _source(spark, data_dir, "audit_trail"),
                               _out(spark, data_dir, "stream_audit_sessions"))


def kpi_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest KPI snapshot of the retail stream (one snapshot is appended per micro-batch)."""
    snaps = jobs.kpi_snapshots(spark, _source(spark, data_dir, "retail_txns"),
                               _out(spark, data_dir, "stream_kpi_snapshots"))
    return snaps.orderBy(F.col("batch_id").desc()).limit(1).select(*jobs.SNAPSHOT_COLUMNS)


KPI_SNAPSHOT_STREAM_SQL = """
SELECT COUNT(*) AS rows_seen, SUM(revenue) AS total_revenue, AVG(revenue) AS avg_transaction_value,
       COUNT(DISTINCT order_ref) AS orders, SUM(revenue) / NULLIF(COUNT(DISTINCT order_ref), 0) AS avg_order_value
FROM retail_txns
"""

STREAM_LOAD_COLUMNS = ["log_id", "event_time", "received_at", "src_ip", "action_norm", "severity_norm",
                       "event_day"]


def security_log_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously load the security log without copies, partitioned by event day."""
    root = _out(spark, data_dir, "stream_security_load")
    table = jobs.security_stream_load(spark, _source(spark, data_dir, "security_log"),
                                      f"{root}/table", f"{root}/checkpoint")
    return table.select(*STREAM_LOAD_COLUMNS)


SECURITY_LOG_STREAM_LOAD_SQL = """
SELECT DISTINCT ON (log_id) log_id, event_time, received_at, src_ip, lower(trim(action)) AS action_norm,
       lower(trim(severity)) AS severity_norm, CAST(event_time AS DATE) AS event_day
FROM security_log
"""
