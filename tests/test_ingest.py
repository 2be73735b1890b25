"""Upload checks, CSV loading, the curated retail table and its incremental merge."""

import datetime as dt
import hashlib
import os
import re

import pandas as pd
import pytest
from bizspark.sources import curated
from bizspark.sources.csv_records import parse_file
from bizspark.sources.tables import preview
from pyspark.sql import functions as F


def _files(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "upload_files.parquet"))


def _expected_status(raw: bytes):
    if len(raw) == 0:
        return "empty", None
    ok = False
    for e in range(4096, min(len(raw), 4099) + 1) if len(raw) > 4096 else [len(raw)]:
        try:
            raw[:e].decode("utf-8")
            ok = True
            break
        except UnicodeDecodeError:
            pass
    if not ok:
        return "not_utf8", None
    text = raw.decode("utf-8", errors="replace")
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    nonblank = sum(1 for ln in lines if ln.strip() != "")
    if text.strip() == "":
        return "whitespace_only", nonblank
    return ("header_only" if nonblank == 1 else "ok"), nonblank


def test_record_splitting_rules():
    # Small made-up CSV texts covering quotes, blank lines, bad widths and an open quote.
    parsed = lambda text, delimiter: (lambda header, records: (header, list(records)))(*parse_file(text, delimiter))
    header, recs = parsed('id,name,revenue\r\n1,"Alice, Jr.",10\n\n  \n2,"Bob ""B""",20\n3,x\n', ",")
    assert header == ["id", "name", "revenue"]
    assert [(ln, f, p is None) for ln, f, p in recs] == [
        (2, ["1", "Alice, Jr.", "10"], True), (5, ["2", 'Bob "B"', "20"], True), (6, ["3", "x"], False)]
    header, recs = parsed('a;b\n1;"multi\nline"\n2;"open\n', ";")
    assert recs[0] == (2, ["1", "multi\nline"], None)
    assert recs[1][0] == 4 and recs[1][2] == "unclosed_quote"
    header, recs = parsed("﻿a|b\n", "|")
    assert header == ["a", "b"] and recs == []


# Made-up uploads: bad values, forecast names, repeated and blank headers, no records, an open quote.
MADE_UP_FILES = {
    1: ("a.csv", "ds,y\n2024-01-31,5\n2024-02-30,x\n2024-03-01,-2.5\n,7\n"),
    2: ("b.csv", " qty ;Qty;;note\n 1 ; 1;2;\n+2;x;;=1+1\nthree;y;4;\n4;5;6;\"a;b\"\n9;9\n"),
    3: ("c.csv", "order_id,order_date,revenue\n"),
    4: ("d.csv", "REVENUE|order_id|Order_Date|region|revenue\n1.5|A|2024-05-06| n |9\nx|B|2024-5-6||9\n\"|C"),
    5: ("e.csv", "REVENUE|order_id|Order_Date|region|revenue\n1.5|A|2024-05-06| n |9\nx|B|2024-5-6||9\n\"|C"),
    6: ("f.csv", ""),
}


@pytest.fixture(scope="module")
def made_up_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    rows = [(k, "w", name, bytearray(text.encode()), dt.datetime(2024, 1, 9 - k), "a@example.com") for k, (name, text) in MADE_UP_FILES.items()]
    spark.createDataFrame(rows, "file_id long, workspace_id string, file_name string, content binary, uploaded_at timestamp_ntz, "
                                "uploader_email string").write.parquet(f"{folder}/upload_files.parquet")
    return folder


def test_merge_takes_late_lines_and_moves_lines_between_months(spark, odd_dir, scratch):
    from bizspark.sources.tables import read_table

    raw = read_table(spark, odd_dir, "retail_txns").where("ingested_at IS NOT NULL").limit(400).cache()
    table, log = os.path.join(scratch, "table"), os.path.join(scratch, "log")
    sent = lambda rows: curated.merge_batch(spark, curated.unmerged(spark, rows, log).checkpoint(), "b", table, log)
    current = lambda: curated.read_curated(spark, table, raw.columns + curated.ADDED)
    early = raw.where("txn_line_id % 3 > 0")
    sent(early)
    sent(raw)  # the rest has the same ingestion years
    # Made up: every line of one month moves to another month, in a later version.
    month = min(r.year_month for r in current().select("year_month").distinct().collect() if r.year_month)
    ids = [r.txn_line_id for r in current().where(F.col("year_month") == month).collect()]
    moved = (raw.where(F.col("txn_line_id").isin(ids))
             .withColumn("order_ts", F.expr("timestamp_ntz'2031-05-01 00:00:00'"))
             .withColumn("ingested_at", F.expr("timestamp_ntz'2031-05-02 00:00:00'")))
    everything = raw.unionByName(moved).cache()
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    before = files()
    sent(everything)
    full = curated.curate(everything).select(*current().columns)
    assert current().exceptAll(full).count() == 0 and full.exceptAll(current()).count() == 0
    assert current().where(F.col("year_month") == month).count() == 0
    assert {os.path.dirname(f).rpartition("=")[2] for f in before ^ files()} == {month, "2031-05"}
    before = files()
    sent(everything)
    assert files() == before


def test_preview(spark):
    df = spark.createDataFrame([(2, "a"), (1, "b"), (3, "c"), (None, "d")], "k int, tag string")
    assert [r.tag for r in preview(df, where="tag <> 'b'", limit=2).collect()] == ["a", "c"]
    assert [r.tag for r in preview(df, order_by=["tag"], limit=2, offset=1).collect()] == ["b", "c"]
