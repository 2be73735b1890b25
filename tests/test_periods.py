"""Calendar trends, store targets and metric families."""

from bizspark.plans import periods

from compare import assert_same_rows


def test_calendar_trend_matches_sql(spark, odd_dir):
    assert_same_rows(periods.calendar_grain_trend(spark, odd_dir), odd_dir, periods.CALENDAR_GRAIN_TREND_SQL)


def test_store_targets_match_sql(spark, odd_dir):
    assert_same_rows(periods.store_month_targets(spark, odd_dir), odd_dir, periods.STORE_MONTH_TARGETS_SQL)


def test_metric_families_of_the_workspace_tables(spark, sf_dir):
    got = {(r.table_name, r.column_name): r.family for r in periods.metric_families(spark, sf_dir).collect()}
    assert got == {
        ("retail_txns", "revenue"): "Revenue", ("retail_txns", "profit"): "Profit", ("retail_txns", "cost"): "Cost",
        ("retail_txns", "freight"): "Cost", ("retail_txns", "quantity"): "Quantity", ("retail_txns", "unit_price"): "Price",
        ("retail_txns", "rating"): "Score", ("retail_txns", "discount"): "Unknown", ("product_catalog", "list_price"): "Price",
        ("product_catalog", "unit_cost"): "Cost", ("store_directory", "floor_area_m2"): "Unknown",
        ("security_log", "risk_score"): "Score", ("security_log", "flow_duration_ms"): "Duration",
        ("security_log", "bytes_out"): "Quantity", ("audit_trail", "duration_ms"): "Duration"}
