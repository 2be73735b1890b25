"""Retail aggregates, KPIs and time series against their SQL statements."""

import pytest

from bizspark.plans import retail
from compare import assert_same_rows

CASES = [
    (retail.summary_kpis, retail.SUMMARY_KPIS_SQL),
    (retail.dimension_breakdown, retail.DIMENSION_BREAKDOWN_SQL),
    (retail.distribution_shares, retail.DISTRIBUTION_SHARES_SQL),
    (retail.driver_attribution, retail.DRIVER_ATTRIBUTION_SQL),
    (retail.root_causes_two_dims, retail.ROOT_CAUSES_TWO_DIMS_SQL),
    (retail.segment_comparison, retail.SEGMENT_COMPARISON_SQL),
    (retail.measure_correlations, retail.MEASURE_CORRELATIONS_SQL),
    (retail.derived_metrics, retail.DERIVED_METRICS_SQL),
    (retail.first_last_growth, retail.FIRST_LAST_GROWTH_SQL),
    (retail.hierarchy_rollup, retail.HIERARCHY_ROLLUP_SQL),
    (retail.top_bottom_category, retail.TOP_BOTTOM_CATEGORY_SQL),
    (retail.distinct_entity_counts, retail.DISTINCT_ENTITY_COUNTS_SQL),
    (retail.retail_kpi_pack, retail.RETAIL_KPI_PACK_SQL),
    (retail.latest_month_revenue, retail.LATEST_MONTH_REVENUE_SQL),
    (retail.latest_day_orders, retail.LATEST_DAY_ORDERS_SQL),
    (retail.top_category_and_product, retail.TOP_CATEGORY_AND_PRODUCT_SQL),
    (retail.month_over_month_growth, retail.MONTH_OVER_MONTH_GROWTH_SQL),
    (retail.retail_ratio_kpis, retail.RETAIL_RATIO_KPIS_SQL),
    (retail.revenue_by_store_month, retail.REVENUE_BY_STORE_MONTH_SQL),
    (retail.regional_runner_up, retail.REGIONAL_RUNNER_UP_SQL),
    (retail.repeat_purchase_rate, retail.REPEAT_PURCHASE_RATE_SQL),
    (retail.baseline_totals, retail.BASELINE_TOTALS_SQL),
    (retail.monthly_trend, retail.MONTHLY_TREND_SQL),
    (retail.raw_time_trend, retail.RAW_TIME_TREND_SQL),
    (retail.period_change, retail.PERIOD_CHANGE_SQL),
    (retail.growth_decline_periods, retail.GROWTH_DECLINE_PERIODS_SQL),
    (retail.trend_summary, retail.TREND_SUMMARY_SQL),
    (retail.rolling_day_windows, retail.ROLLING_DAY_WINDOWS_SQL),
    (retail.trailing_three_mean, retail.TRAILING_THREE_MEAN_SQL),
    (retail.zscore_anomalies, retail.ZSCORE_ANOMALIES_SQL),
    (retail.monthly_anomalies, retail.MONTHLY_ANOMALIES_SQL),
    (retail.anomaly_thresholds, retail.ANOMALY_THRESHOLDS_SQL),
    (retail.value_histogram, retail.VALUE_HISTOGRAM_SQL),
    (retail.anomaly_rate_outlook, retail.ANOMALY_RATE_OUTLOOK_SQL),
    (retail.series_cleaning, retail.SERIES_CLEANING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_price_keying_errors_match_sql(spark, odd_dir):
    assert_same_rows(retail.price_keying_errors(spark, odd_dir), odd_dir, retail.PRICE_KEYING_ERRORS_SQL)


def test_ingestion_lag_counts_match_sql(spark, sf_dir):
    got = retail.ingestion_lag_profile(spark, sf_dir).select("period", "lines", "late_lines", "max_lag_days")
    assert_same_rows(got, sf_dir, retail.INGESTION_LAG_COUNTS_SQL)
    rows = retail.ingestion_lag_profile(spark, sf_dir).collect()
    assert all(r.median_lag_days <= r.p90_lag_days <= r.max_lag_days for r in rows)


EXTRA = [
    (retail.dimension_impact, retail.DIMENSION_IMPACT_SQL),
    (retail.distribution_summary, retail.DISTRIBUTION_SUMMARY_SQL),
    (retail.measure_defaults, retail.MEASURE_DEFAULTS_SQL),
]


@pytest.mark.parametrize("query,sql", EXTRA, ids=[q.__name__ for q, _ in EXTRA])
def test_more_summaries_match_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_driver_scores_and_ratios(spark, sf_dir):
    rows = retail.driver_scores(spark, sf_dir).collect()
    assert all(r.impact_score == min(100.0, 2 * r.share_pct) for r in rows)
    ratios = {(r.numerator, r.denominator): r.ratio for r in retail.average_ratios(spark, sf_dir).collect()}
    assert len(ratios) == 42


def test_harmonisation_maps_every_line(spark, odd_dir):
    import unicodedata

    total = spark.read.parquet(f"{odd_dir}/retail_txns.parquet").count()
    st = retail.status_harmonisation(spark, odd_dir).collect()
    assert sum(r.lines for r in st) == total
    canon = {r.raw_status: r.canonical_status for r in st if r.raw_status is not None}
    assert all(v == "cancelled" for k, v in canon.items() if k.strip().lower() in ("canceled", "cancelled"))
    cat = retail.category_harmonisation(spark, odd_dir).collect()
    assert sum(r.lines for r in cat) == total
    cafe = {r.canonical_category for r in cat
            if r.raw_category and unicodedata.normalize("NFC", r.raw_category.strip()).lower().startswith("café")}
    assert len(cafe) == 1
    assert all(r.canonical_category is None for r in cat
               if r.raw_category is None or r.raw_category.strip() in ("", "N/A"))


def test_store_month_yoy_matches_sql(spark, odd_dir):
    assert_same_rows(retail.store_month_yoy(spark, odd_dir), odd_dir, retail.STORE_MONTH_YOY_SQL)


@pytest.mark.parametrize("query,sql", [(retail.customer_cohort_retention, retail.CUSTOMER_COHORT_RETENTION_SQL),
                                       (retail.returns_by_category, retail.RETURNS_BY_CATEGORY_SQL)],
                         ids=["cohorts", "returns"])
def test_cohorts_and_returns_match_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_store_type_performance_matches_sql(spark, odd_dir):
    assert_same_rows(retail.store_type_performance(spark, odd_dir), odd_dir, retail.STORE_TYPE_PERFORMANCE_SQL)
