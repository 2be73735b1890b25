"""Structured Streaming jobs over append-only sources.

Every job reads a Parquet source as a stream (``readStream``) and keeps its progress and its
state in a checkpoint folder, so a restart goes on where the last run stopped.

Windows and sessions are appended to a table once, when they are closed. Those still open
when a run ends are in the checkpointed state; a result reads them from there and adds them
to the closed ones, without touching the table. Sinks other than files are idempotent: a
batch writes only under its own batch id, so replaying it changes nothing.

The watermark needs zone-aware timestamps; zone-less event times are cast to
``timestamp`` in the session time zone (UTC in sessions built by
``bizspark.session.build_session``) and cast back on output.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizspark.functions.columns import count_if
from bizspark.functions.vocab import AUDIT_FAILURE_STATUSES, CRITICAL_SEVERITIES
from bizspark.session import path_exists


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int = 64) -> DataFrame:
    """Stream a table of ``folder``: ``name``.parquet, as a file or a folder of part files, and ``name``-*.parquet."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder}/{name}{{,-*}}.parquet"))


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _versioned_writer(path: str):
    """foreachBatch function writing each batch's rows under batch_id=<id>, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return write


def _append(rows: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Appends the rows of a stream to a Parquet table, each exactly once."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path)
    _run(writer.partitionBy(*partition_by) if partition_by else writer, checkpoint)


def open_state(spark: SparkSession, checkpoint: str, operator: str) -> DataFrame:
    """``key, value`` of what a stateful operator of a stopped stream still holds."""
    known = spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName") == operator)
    return spark.read.format("statestore").option("operatorId", known.first()["operatorId"]).load(checkpoint)


# ----------------------------------------------------------------- windowed security counts

def security_window_counts(spark: SparkSession, source: DataFrame, out_dir: str,
                           late_after: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Hourly event and critical counts per normalised action from a security-log stream.

    Rows received more than ``late_after`` after their event time are never
    counted; their number per batch goes to a ``late_rows`` side table. Copies
    of a log id are dropped with a watermark-bounded de-duplication; the
    watermark delay exceeds the lateness limit, so no counted row is ever
    behind the watermark when the stream arrives in receive order.
    """
    late = (F.col("received_at").cast("timestamp") - F.col("event_time").cast("timestamp")) \
        > F.expr(f"INTERVAL {late_after}")
    events = source.withColumn("et", F.col("event_time").cast("timestamp"))
    counted = (events.where(~F.coalesce(late, F.lit(False)))
               .withWatermark("et", delay).dropDuplicates(["log_id", "et"]))
    windows = (counted.groupBy(F.window("et", "1 hour").alias("w"),
                               F.lower(F.trim(F.col("action"))).alias("action_norm"))
               .agg(F.count(F.lit(1)).alias("events"),
                    count_if(F.lower(F.col("severity")).isin(CRITICAL_SEVERITIES)).alias("critical_events")))

    def shaped(df: DataFrame) -> DataFrame:
        return df.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("w.end").cast("timestamp_ntz").alias("window_end"), "action_norm", "events", "critical_events")

    sink, checkpoint = os.path.join(out_dir, "window_counts"), os.path.join(out_dir, "checkpoint_windows")
    closed = shaped(windows)
    _append(closed, sink, checkpoint)
    still_open = open_state(spark, checkpoint, "stateStoreSave").select(
        F.col("key").cast("struct<w:struct<start:timestamp,end:timestamp>,action_norm:string>").alias("k"),
        F.col("value").cast("struct<events:bigint,critical_events:bigint>").alias("v")).select("k.*", "v.*")
    late_rows = events.where(F.coalesce(late, F.lit(False))).groupBy().agg(
        F.count(F.lit(1)).alias("late_rows"))
    _run(late_rows.writeStream.outputMode("complete")
         .foreachBatch(_versioned_writer(os.path.join(out_dir, "late_rows"))),
         os.path.join(out_dir, "checkpoint_late"))
    return spark.read.schema(closed.schema).parquet(sink).union(shaped(still_open))


# ----------------------------------------------------------------- audit sessions

_SESSION_OUT = ("user string, start_us long, last_us long, entries long, failures long, "
                "distinct_actions long")
_SESSION_STATE = "start_us long, last_us long, entries long, failures long, actions string"
_SEP = "\x1f"


def _session_pieces(gap_us: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Reduces the events of a task to runs without a longer gap, one row per user and run."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows.sort_values(["user", "us"], kind="stable")
            begins = (rows["user"] != rows["user"].shift()) | (rows["us"].diff() > gap_us)
            runs = rows.groupby(begins.cumsum().to_numpy(), sort=False)
            yield pd.DataFrame({
                "user": runs["user"].first(), "start_us": runs["us"].min(), "last_us": runs["us"].max(), "entries": runs.size(),
                "failures": runs["failed"].sum(), "actions": runs["action"].agg(lambda a: _SEP.join(sorted(set(a.dropna()))))})
    return reduce


def _session_updates(gap_us: int):
    """Per-user state function: stitches pieces to the open session, or closes it and starts a new one."""
    def update(key, batches, state):
        pieces = pd.concat(list(batches)).sort_values("start_us", kind="stable")
        rows = pieces[["start_us", "last_us", "entries", "failures", "actions"]].itertuples(index=False, name=None)
        session, out = state.get if state.exists else next(rows), []
        start, last, entries, failures, actions = (*session[:4], set(filter(None, session[4].split(_SEP))))
        for begin, end, more, failed, names in rows:
            if begin - last > gap_us:
                out.append((key[0], start, last, entries, failures, len(actions)))
                start, last, entries, failures, actions = begin, end, 0, 0, set()
            start, last, entries, failures = min(start, begin), max(last, end), entries + more, failures + failed
            actions.update(filter(None, names.split(_SEP)))
        state.update((int(start), int(last), int(entries), int(failures), _SEP.join(sorted(actions))))
        yield pd.DataFrame(out, columns=["user", "start_us", "last_us", "entries", "failures", "distinct_actions"])

    return update


def audit_sessions(spark: SparkSession, source: DataFrame, out_dir: str,
                   gap_minutes: int = 30) -> DataFrame:
    """Per-user sessions (lower-cased e-mail) split by more than ``gap_minutes`` of inactivity.

    Every task first reduces its events to pieces of sessions, so a user with very many events
    is spread over all tasks and only the pieces meet. Each user's open session is the state of ``applyInPandasWithState`` (one
    small record per user, whatever the number of events). A session is appended when the
    user's next one begins; until then the result reads it from the state. The stream is
    expected in event-time order.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    events = source.select(F.lower(F.col("user_email")).alias("user"),
                           F.unix_micros(F.col("event_ts").cast("timestamp")).alias("us"),
                           "action", F.coalesce(F.col("status").isin(AUDIT_FAILURE_STATUSES), F.lit(False)).cast("long").alias("failed"))
    pieces = events.mapInPandas(_session_pieces(gap_us), f"user string, {_SESSION_STATE}")
    sessions = pieces.groupBy("user").applyInPandasWithState(
        _session_updates(gap_us), _SESSION_OUT, _SESSION_STATE, "append", "NoTimeout")

    def shaped(df: DataFrame) -> DataFrame:
        return df.select(
            "user", F.timestamp_micros("start_us").cast("timestamp_ntz").alias("session_start"),
            (F.timestamp_micros("last_us") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).cast("timestamp_ntz")
            .alias("session_end"), "entries", "failures", "distinct_actions")

    sink, checkpoint = os.path.join(out_dir, "sessions"), os.path.join(out_dir, "checkpoint")
    closed = shaped(sessions)
    _append(closed, sink, checkpoint)
    still_open = open_state(spark, checkpoint, "applyInPandasWithState").select("key.user", "value.groupState.*").withColumn(
        "distinct_actions", F.when(F.col("actions") == "", 0).otherwise(F.size(F.split("actions", _SEP))).cast("long"))
    return spark.read.schema(closed.schema).parquet(sink).union(shaped(still_open))


# ----------------------------------------------------------------- KPI snapshots

SNAPSHOT_COLUMNS = ["rows_seen", "total_revenue", "avg_transaction_value", "orders", "avg_order_value"]


def kpi_snapshots(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Append one KPI snapshot over all rows seen so far after every micro-batch.

    The order refs seen so far are checkpointed state, which lets through each order once. So a
    batch is reduced to four sums and added to the snapshot before it, and costs the same however many
    orders came earlier. A snapshot is written under its batch id, so replaying a batch rewrites it.
    """
    snaps = os.path.join(out_dir, "snapshots")
    none = F.lit(0).cast("long")
    revenue = F.col("revenue").cast("double")
    rows = source.select(F.lit(1).cast("long").alias("rows_seen"), F.coalesce(revenue, F.lit(0.0)).alias("revenue_sum"),
                         revenue.isNotNull().cast("long").alias("revenue_count"), none.alias("orders"))
    orders = (source.where(F.col("order_ref").isNotNull()).select("order_ref").dropDuplicates(["order_ref"])
              .select(none, F.lit(0.0), none, F.lit(1).cast("long")))

    def write(batch: DataFrame, batch_id: int) -> None:
        s, parts = batch.sparkSession, rows.columns
        if batch_id and path_exists(s, snaps):
            batch = batch.union(s.read.parquet(snaps).where(F.col("batch_id") == batch_id - 1).select(*parts))
        (batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in parts])
         .withColumn("batch_id", F.lit(batch_id)).withColumn("captured_at", F.current_timestamp())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(snaps))

    _run(rows.union(orders).writeStream.foreachBatch(write), os.path.join(out_dir, "checkpoint"))
    return snapshot_table(spark, snaps)


def snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """All snapshots with the KPI columns, oldest first."""
    s = spark.read.parquet(path)
    total = F.when(F.col("revenue_count") > 0, F.col("revenue_sum"))
    return s.orderBy("batch_id").select(
        "batch_id", "rows_seen", total.alias("total_revenue"),
        (total / F.when(F.col("revenue_count") > 0, F.col("revenue_count"))).alias("avg_transaction_value"),
        "orders", (total / F.when(F.col("orders") > 0, F.col("orders"))).alias("avg_order_value"))


# ----------------------------------------------------------------- security log load

def security_stream_load(spark: SparkSession, source: DataFrame, table_path: str,
                         checkpoint: str) -> DataFrame:
    """Continuously load the security log into a table partitioned by event day.

    The log ids seen so far are checkpointed state, for a copy may arrive in any later batch.
    They are kept for good: a limit would let a late copy in, or drop a late row. Keep them on
    the executors' disks with the RocksDB state store, as ``build_session`` does.
    """
    rows = (source.dropDuplicates(["log_id"])
            .withColumn("action_norm", F.lower(F.trim(F.col("action"))))
            .withColumn("severity_norm", F.lower(F.trim(F.col("severity"))))
            .withColumn("event_day", F.to_date(F.col("event_time"))))
    _append(rows, table_path, checkpoint, ["event_day"])
    return spark.read.schema(rows.schema).parquet(table_path)
