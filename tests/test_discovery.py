"""Analysis of tables with unknown columns."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from bizspark.operators import stored_profiles
from bizspark.plans import discovery

from compare import assert_same_rows, duckdb_rows


def test_roles_come_from_types_names_and_values(spark):
    rows = [(k, f"text {k}", "a" if k % 2 else None, k % 3, k * 1.5, True, dt.date(2024, 1 + k % 2, 1), k * k, [k], k) for k in range(40)]
    df = spark.createDataFrame(rows, "Row_ID long, title string, label string, level int, amount double, flag boolean, day date, "
                                     "squares long, list array<long>, value long")
    assert discovery.analysis_roles(df) == {
        "time": ["day"], "identifier": ["Row_ID", "title"], "dimension": ["label", "level", "flag"],
        "measure": ["amount", "squares", "value"]}
    got = {(r.measure, r.group_column, r.label): r.value for r in discovery.analyse(df).collect()}
    assert len(got) == 3 * (1 + 3 + 1 + 2)
    assert got["value", "label", "a"] == sum(range(1, 40, 2)) and got["amount", "level", "2"] == 1.5 * sum(range(2, 40, 3))
    assert got["squares", "flag", "true"] == sum(k * k for k in range(40)) and got["value", "day", "2024-02"] == sum(range(1, 40, 2))


def test_only_the_ten_largest_labels_and_real_months(spark):
    rows = [(f"l{k % 12:02d}", None if k % 12 == 3 else float(-(k % 12)), dt.datetime(1900 if k % 12 == 5 else 2024, 1, 1)) for k in range(120)]
    got = discovery.analyse(spark.createDataFrame(rows, "label string, value double, at timestamp_ntz")).collect()
    assert {r.label for r in got if r.kind == "breakdown"} == {f"l{k:02d}" for k in range(12)} - {"l03", "l11"}
    assert [(r.label, r.value) for r in got if r.kind == "trend"] == [("2024-01", -10.0 * (66 - 3 - 5))]


def test_no_measures_or_rows_give_no_result(spark):
    assert discovery.analyse(spark.createDataFrame([("a",)], "label string")).count() == 0
    assert discovery.analyse(spark.createDataFrame([], "label string, value double")).count() == 0


def test_workspace_tables_match_sql(spark, odd_dir):
    got = discovery.any_table_analysis(spark, odd_dir)
    for table, measure, group in [("retail_txns", "revenue", "status"), ("security_log", "bytes_out", "username")]:
        _, want = duckdb_rows(odd_dir, f"""SELECT {group}, ROUND(SUM({measure}), 4) AS v FROM {table} WHERE {group} IS NOT NULL
                                           GROUP BY 1 ORDER BY v DESC NULLS LAST, 1 LIMIT 10""")
        rows = got.where((F.col("table_name") == table) & (F.col("measure") == measure) & (F.col("group_column") == group)).collect()
        assert {r.label: round(r.value, 2) for r in rows} == {label: round(float(v), 2) for label, v in want}


def test_transaction_column_is_found_whatever_the_order(spark):
    rows = [(k, k // 3, f"INV-{k // 3}", "x") for k in range(9)]
    df = spark.createDataFrame(rows, "order_line_id long, sort_no long, invoice_no string, order_note string")
    for columns in [df.columns, df.columns[::-1]]:
        assert discovery.transaction_column(df.select(*columns)).first() == ("invoice_no", 3, 3 / 9)
    assert discovery.transaction_column(df.drop("invoice_no")).first() == (None, None, None)
    assert discovery.transaction_column(df.limit(0)).first() == ("invoice_no", 0, None)


def test_findings_of_a_small_table(spark):
    rows = [("2024-01-05", "x", 100.0, 1.0), ("2024-01-09", "y", 50.0, 2.0), ("2024-02-01", "x", 30.0, 3.0), ("2024-02-02", None, 129.0, None),
            ("2024-03-01", "y", 160.0, 5.0), ("1900-01-01", "x", 31.0, None)]
    df = spark.createDataFrame(rows, "at string, tag string, amount double, extra double").withColumn("at", F.col("at").cast("timestamp_ntz"))
    roles = discovery.analysis_roles(df)
    got = {(r.kind, r.measure, r.other_column, r.label): round(r.value, 4) for r in discovery.findings(df, roles, discovery.group_sums(df, roles)).collect()}
    assert got == {
        ("driver", "amount", "tag", "y"): 42.0, ("driver", "extra", "tag", "y"): round(700 / 11, 4),
        # January 150, February 159, March 160: only February changed by over 5 percent.
        ("growth", "amount", "at", "2024-02"): 6.0, ("growth", "extra", "at", "2024-03"): 66.67,
        ("correlation", "amount", "extra", None): round(float(np.corrcoef([100, 50, 30, 160], [1, 2, 3, 5])[0, 1]), 4)}


def test_findings_of_the_workspace_match_sql(spark, odd_dir):
    """Leading categories and notable months of revenue, stated in SQL."""
    got = discovery.any_table_findings(spark, odd_dir).where("table_name = 'retail_txns' AND measure = 'revenue' AND other_column IN ('category', 'order_ts')")
    assert_same_rows(got, odd_dir, """
        WITH m AS (SELECT strftime(order_ts, '%Y-%m') AS label, SUM(revenue) AS v FROM retail_txns WHERE order_ts >= TIMESTAMP '1901-01-01' GROUP BY 1),
        c AS (SELECT label, ROUND(100 * (v - b) / b, 2) AS value FROM (SELECT *, LAG(v) OVER (ORDER BY label) AS b FROM m) WHERE b <> 0),
        d AS (SELECT category AS label, SUM(revenue) AS v FROM retail_txns WHERE category IS NOT NULL GROUP BY 1)
        SELECT 'retail_txns' AS table_name, CASE WHEN value > 0 THEN 'growth' ELSE 'decline' END AS kind, 'revenue' AS measure,
               'order_ts' AS other_column, label, value FROM c WHERE abs(value) > 5
        UNION ALL SELECT * FROM (SELECT 'retail_txns', 'driver', 'revenue', 'category', label, 100 * v / (SELECT SUM(revenue) FROM retail_txns)
                                 FROM d WHERE v IS NOT NULL ORDER BY v DESC, label LIMIT 1)""")


def test_stored_profiles_read_only_changed_files(spark, scratch, monkeypatch):
    path, store = f"{scratch}/t.parquet", f"{scratch}/store"
    rows = lambda a, b: spark.range(a, b).select("id", F.when(F.col("id") % 4 > 0, F.col("id") % 10).cast("double").alias("part"))
    rows(0, 100).repartition(2).write.parquet(path)
    read = []
    profiled = stored_profiles._file_profiles
    monkeypatch.setattr(stored_profiles, "_file_profiles", lambda df: read.append(len(df.inputFiles())) or profiled(df))

    def found():
        return {r.column_name: (r.data_type, r.row_count, r.null_pct, r.distinct_count) for r in stored_profiles.stored_profile(spark, path, store).collect()}

    assert found() == found() == {"id": ("bigint", 100, 0.0, 100), "part": ("double", 100, 25.0, 10)}
    rows(50, 150).coalesce(1).write.mode("append").parquet(path)
    assert found() == {"id": ("bigint", 200, 0.0, 150), "part": ("double", 200, 25.0, 10)} and read == [2, 1]
    rows(0, 10).coalesce(1).write.mode("overwrite").parquet(path)
    assert found()["id"] == ("bigint", 10, 0.0, 10) and read == [2, 1, 1]
