"""Operators on small frames built in the test, including edge rows (nulls, constants, repeats)."""

import datetime as dt
import math

from bizspark.operators import kpis, metrics, profile, quality, timeseries
from bizspark.sources.csv_records import parse_file


def test_tiny_breakdown_concentration(spark):
    df = spark.createDataFrame([(100, "A"), (200, "B"), (300, "C")], "sales long, category string")
    rows = metrics.driver_attribution(df, "category", "sales", 5).collect()
    assert [r.label for r in rows] == ["C", "B", "A"]
    assert rows[0].share_pct == 50.0 and all(r.concentrated for r in rows)
    assert math.isclose(rows[-1].cumulative_pct, 100.0)


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1, float(m), 0.9, "S1") for m in (55, 62, 71, 80, 93)],
                               "student_id long, marks double, attendance double, semester string")
    r = metrics.measure_correlations(df, ["marks", "attendance"]).first()
    assert r.n == 5 and r.r is None and r.strength is None
    flags = {x.column_name: x.flag for x in quality.cardinality_flags(profile.column_profile(df)).collect()}
    assert flags["semester"] is None and flags["marks"] == "near_unique"


def test_repeated_rows(spark):
    rows = [(i, float(i) * 1.5, f"L{i}") for i in range(5)] * 10
    df = spark.createDataFrame(rows, "record_id long, metric double, label string")
    d = quality.duplicate_rows(df).first()
    assert (d.row_count, d.distinct_rows, d.duplicate_rows) == (50, 5, 45)
    ids = {r.record_id: (r.n_rows, r.conflicting) for r in quality.duplicate_identifiers(df, "record_id").collect()}
    assert ids == {i: (10, False) for i in range(5)}


def test_missing_value_tiers(spark):
    rows = [(f"ID{i}", None if 5 <= i <= 10 else float(i), None if i % 5 == 0 else "c") for i in range(30)]
    df = spark.createDataFrame(rows, "id string, value double, category string")
    tiers = {r.column_name: (r.null_count, r.tier) for r in quality.missing_tiers(df).collect()}
    # exactly 20 % missing is still 'low': the tiers start strictly above 20 % and 50 %
    assert tiers == {"id": (0, "low"), "value": (6, "low"), "category": (6, "low")}


def test_zscore_needs_five_values_and_spread(spark):
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, i + 1), 10.0) for i in range(8)],
                               "id long, ts timestamp_ntz, revenue double")
    assert timeseries.zscore_anomalies(df, measure="revenue", time="ts", key="id").count() == 0
    df2 = spark.createDataFrame([(i, dt.datetime(2024, 1, i + 1), 10.0 if i else 1000.0) for i in range(8)],
                                "id long, ts timestamp_ntz, revenue double")
    top = timeseries.zscore_anomalies(df2, measure="revenue", time="ts", key="id").collect()
    assert top[0].id == 0 and top[0].kind == "SPIKE"


def test_repeat_customers_and_kpis(spark):
    rows = [(f"ORD-{i}", float(10 * i), f"CUST-{i % 10}") for i in range(50)]
    df = spark.createDataFrame(rows, "order_id string, sales double, customer_id string")
    rep = kpis.repeat_customers(df, "customer_id", "order_id").first()
    assert rep.repeat_customers == 10


def test_csv_delimiters_and_bad_rows():
    # Made-up upload texts: the same rows with four delimiters, a bad number and an open quote.
    for delim in [",", ";", "\t", "|"]:
        text = delim.join(["id", "name", "revenue"]) + "\n" + "\n".join(
            delim.join([str(i), f"n{i}", str(i * 10)]) for i in range(3)) + "\n"
        header, recs = parse_file(text, delim)
        assert header == ["id", "name", "revenue"] and len(list(recs)) == 3
    recs = list(parse_file('id,revenue\n1,not_a_number\n2,"Unclosed quote\n', ",")[1])
    assert recs[0][2] is None and recs[1][2] == "unclosed_quote"
    header, recs = parse_file("id,name\n", ",")
    assert header == ["id", "name"] and list(recs) == []


def test_rollup_levels(spark):
    facts = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 7.0), (3, None), (9, 1.0)],
                                  "store_id long, revenue double")
    dims = spark.createDataFrame([(1, "EMEA", "DE"), (2, "EMEA", "FR"), (3, "APAC", "JP")],
                                 "store_id long, region string, country string")
    rows = {(r.level, r.region, r.country, r.store_id): (r.revenue, r.line_count) for r in
            metrics.hierarchy_rollup(facts, dims, key="store_id", levels=["region", "country", "store_id"],
                                     measure="revenue").collect()}
    assert rows[(3, None, None, None)] == (22.0, 4)
    assert rows[(2, "APAC", None, None)] == (None, 1)
    assert rows[(0, "EMEA", "DE", 1)] == (15.0, 2)


def test_scale_settings_size_partitions():
    from bizspark.session import scale_settings

    conf = scale_settings(100 * 2 ** 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    small = scale_settings(10 * 2 ** 20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24


def test_bounded_broadcast_falls_back_above_the_bound(spark):
    import contextlib
    import io

    from bizspark.functions.joins import bounded_broadcast

    small = spark.createDataFrame([(i, f"s{i}") for i in range(3)], "k long, v string")
    assert bounded_broadcast(small, max_rows=1) is small
    hinted = bounded_broadcast(small, max_rows=10)
    assert hinted is not small
    big = spark.range(1000).withColumnRenamed("id", "k")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        big.join(hinted, "k").explain()
    assert "BroadcastHashJoin" in buf.getvalue()
