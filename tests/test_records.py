"""Workspace context and removal, and typed uploads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizspark.plans import records
from bizspark.sources.tables import read_table
from bizspark.sources.typed_uploads import load_upload, read_upload

from compare import assert_same_rows

NEWEST_SQL = """
SELECT 'conversation' AS kind, message_id AS record_id, workspace_id, session_id, position, sent_at AS recorded_at, content AS detail
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY workspace_id, session_id ORDER BY sent_at DESC, message_id DESC) AS position FROM chat_history)
WHERE position <= 10
UNION ALL SELECT 'sql', sql_id, workspace_id, NULL, position, created_at, sql_query
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY workspace_id ORDER BY created_at DESC, sql_id DESC) AS position FROM sql_history) WHERE position <= 50
UNION ALL SELECT 'forecast', forecast_id, workspace_id, NULL, position, made_at, NULL
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY workspace_id ORDER BY made_at DESC, forecast_id DESC) AS position FROM forecast_runs) WHERE position <= 5
UNION ALL SELECT 'kpi', snapshot_id, workspace_id, NULL, position, captured_at, NULL
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY workspace_id ORDER BY captured_at DESC, snapshot_id DESC) AS position FROM kpi_history) WHERE position <= 5
"""


def test_context_holds_the_newest_records(spark, odd_dir):
    context = records.workspace_context(spark, odd_dir)
    assert_same_rows(context.withColumn("detail", F.when(F.col("kind").isin("conversation", "sql"), F.col("detail"))), odd_dir, NEWEST_SQL)
    structured = context.where("kind IN ('forecast', 'kpi')")
    assert structured.where("detail LIKE '[{%'").count() == structured.count() > 0


def test_erasure_removes_one_workspace_for_good(spark, odd_dir):
    first = records.workspace_erasure(spark, odd_dir).collect()
    folder = records.erased_folder(spark, odd_dir, "ws-shared-demo")
    assert any(r.rows_removed for r in first) and all(r.rows_before == r.rows_removed + r.rows_after for r in first)
    for r in first:
        kept = read_table(spark, odd_dir, r.table_name).where("workspace_id IS NULL OR workspace_id <> 'ws-shared-demo'")
        written = read_table(spark, folder, r.table_name)
        assert written.schema == kept.schema and written.exceptAll(kept).count() == 0 and written.count() == kept.count()
    again = records.workspace_erasure(spark, folder).collect()
    assert [(r.rows_before, r.rows_removed) for r in again] == [(r.rows_after, 0) for r in first]
    assert records.workspace_erasure(spark, odd_dir, "WS-shared-demo ").agg(F.sum("rows_removed")).first()[0] == 0
    assert records.workspace_erasure(spark, odd_dir).collect() == first


def test_typed_uploads_give_the_same_table(spark, scratch):
    rows = [(1, "a\nb", 0.1, dt.date(2024, 2, 29), True), (2, "", None, None, False), (3, None, -1e-9, dt.date(1999, 1, 1), None)]
    df = spark.createDataFrame(rows, "id long, name string, price double, day date, active boolean")
    df.write.parquet(f"{scratch}/up.parquet")
    lines = [r.v for r in df.orderBy("id").select(F.to_json(F.struct("*")).alias("v")).collect()]
    with open(f"{scratch}/up.jsonl", "w") as f:
        f.write("\n".join(lines))
    with open(f"{scratch}/up.json", "w") as f:
        f.write("\n [" + ",\n".join(lines) + "]\n")
    for name in ["up.parquet", "up.jsonl", "up.json"]:
        loaded = load_upload(spark, f"{scratch}/{name}", f"{scratch}/tables/{name}", df.schema)
        assert loaded.dtypes == df.dtypes and [tuple(r) for r in loaded.orderBy("id").collect()] == rows
        assert read_upload(spark, f"{scratch}/{name}").count() == 3
    with pytest.raises(ValueError, match="up.xlsx"):
        read_upload(spark, f"{scratch}/up.xlsx")
