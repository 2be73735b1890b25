"""Streaming jobs: final results equal their batch twins, across several files and restarts."""

import os

from pyspark.sql import functions as F

from bizspark.plans import security, streams
from bizspark.sources.tables import read_table
from bizspark.streaming import jobs
from compare import assert_same_rows


def test_window_counts_match_sql(spark, sf_dir):
    got = streams.security_window_counts_stream(spark, sf_dir)
    assert_same_rows(got, sf_dir, streams.SECURITY_WINDOW_COUNTS_STREAM_SQL)


def test_stream_load_matches_sql(spark, sf_dir):
    got = streams.security_log_stream_load(spark, sf_dir)
    assert_same_rows(got, sf_dir, streams.SECURITY_LOG_STREAM_LOAD_SQL)


def test_kpi_snapshot_matches_sql(spark, sf_dir):
    assert_same_rows(streams.kpi_snapshot_stream(spark, sf_dir), sf_dir, streams.KPI_SNAPSHOT_STREAM_SQL)


def test_audit_sessions_equal_batch(spark, sf_dir):
    got = streams.audit_session_stream(spark, sf_dir)
    want = security.user_activity_sessions(spark, sf_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _land(df, folder, name, order_col, parts):
    """Split a table into ``parts`` files in ``order_col`` order, as a stream of arrivals."""
    ranked = df.withColumn("__b", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for b in range(1, parts + 1):
        tmp = os.path.join(folder, f"_tmp_{name}_{b}")
        ranked.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        dst = os.path.join(folder, f"{name}-{b:03d}.parquet")
        paths.append((os.path.join(tmp, f), dst))
    return paths


def test_restart_over_several_arrivals(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "security_log")
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    arrivals = _land(log, scratch, "security_log", "received_at", 4)
    out = os.path.join(scratch, "out")
    kpi_out = os.path.join(scratch, "kpi")
    for i, (src, dst) in enumerate(arrivals):
        os.link(src, os.path.join(land, os.path.basename(dst)))
        source = jobs.stream_table(spark, land, "security_log", log.schema, files_per_batch=1)
        windows = jobs.security_window_counts(spark, source, out)
        loaded = jobs.security_stream_load(spark, jobs.stream_table(spark, land, "security_log", log.schema, 1),
                                           os.path.join(scratch, "load"), os.path.join(scratch, "load_ck"))
    assert_same_rows(windows, odd_dir, streams.SECURITY_WINDOW_COUNTS_STREAM_SQL)
    assert loaded.count() == log.select("log_id").distinct().count()
    retail = read_table(spark, odd_dir, "retail_txns")
    rland = os.path.join(scratch, "rlanding")
    os.makedirs(rland)
    for src, dst in _land(retail, scratch, "retail_txns", "ingested_at", 3):
        os.link(src, os.path.join(rland, os.path.basename(dst)))
    snaps = jobs.kpi_snapshots(spark, jobs.stream_table(spark, rland, "retail_txns", retail.schema, 1), kpi_out)
    rows = snaps.collect()
    assert len(rows) == 3 and [r.rows_seen for r in rows] == sorted(r.rows_seen for r in rows)
    last = snaps.orderBy(F.col("batch_id").desc()).limit(1).select(*jobs.SNAPSHOT_COLUMNS)
    assert_same_rows(last, odd_dir, streams.KPI_SNAPSHOT_STREAM_SQL)


def test_streams_read_tables_of_part_files_and_later_arrivals(spark, odd_dir, scratch):
    from bizspark.sources.tables import read_table
    from bizspark.streaming import jobs

    folder, rows = os.path.join(scratch, "ws"), read_table(spark, odd_dir, "security_log").limit(90)
    path = os.path.join(folder, "security_log.parquet")

    def taken():
        stream = jobs.stream_table(spark, folder, "security_log", rows.schema, files_per_batch=2)
        query = (stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "c"))
                 .trigger(availableNow=True).start(os.path.join(scratch, "out")))
        query.awaitTermination()
        return spark.read.parquet(os.path.join(scratch, "out")).count()

    rows.repartition(5).write.parquet(path)
    assert taken() == 90
    rows.repartition(2).write.mode("append").parquet(path)
    assert taken() == 180


def test_sessions_are_appended_once_when_closed(spark, odd_dir, scratch):
    trail = read_table(spark, odd_dir, "audit_trail").where("user_email IS NOT NULL")
    land, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(land)
    closed = []
    for src, dst in _land(trail, scratch, "audit_trail", "event_ts", 3):
        os.link(src, os.path.join(land, os.path.basename(dst)))
        got = jobs.audit_sessions(spark, jobs.stream_table(spark, land, "audit_trail", trail.schema, 1), out)
        closed.append(spark.read.parquet(os.path.join(out, "sessions")))
    want = security.user_activity_sessions(spark, odd_dir)
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()
    counts = [df.count() for df in closed]
    assert 0 < counts[-1] < want.count()
    assert closed[-1].select("user", "session_start").distinct().count() == counts[-1]


def test_pieces_of_a_busy_user_make_the_same_sessions(spark, scratch):
    """One user has most events, dealt over many files in any order."""
    events = spark.range(6000).select(
        F.when(F.col("id") % 5 > 0, "Busy@Example.com").otherwise(F.concat(F.lit("u"), F.col("id") % 40)).alias("user_email"),
        F.timestamp_micros(F.lit(1_700_000_000_000_000) + (F.pmod(F.xxhash64("id"), F.lit(4000)) * 19 * 60_000_000)).cast("timestamp_ntz").alias("event_ts"),
        F.element_at(F.array(F.lit("LOGIN"), F.lit("ASK"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("action"),
        F.when(F.col("id") % 7 == 0, "DENIED").when(F.col("id") % 7 > 1, "SUCCESS").alias("status"))
    events.repartition(12).write.parquet(os.path.join(scratch, "audit_trail.parquet"))
    trail = spark.read.parquet(os.path.join(scratch, "audit_trail.parquet"))
    got = jobs.audit_sessions(spark, jobs.stream_table(spark, scratch, "audit_trail", trail.schema), os.path.join(scratch, "out"))
    want = security.user_activity_sessions(spark, scratch)
    assert want.count() > 100
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
