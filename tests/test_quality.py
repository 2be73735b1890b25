"""Profiles and data-quality checks against their SQL statements and exact counterparts."""


import pytest
from pyspark.sql import functions as F

from bizspark.plans import quality
from bizspark.sources.tables import read_table
from compare import assert_same_rows, duckdb_rows

CASES = [
    (quality.workspace_column_profile, quality.WORKSPACE_COLUMN_PROFILE_SQL),
    (quality.numeric_summary, quality.NUMERIC_SUMMARY_SQL),
    (quality.categorical_top_values, quality.CATEGORICAL_TOP_VALUES_SQL),
    (quality.missing_value_tiers, quality.MISSING_VALUE_TIERS_SQL),
    (quality.duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    (quality.duplicate_identifiers, quality.DUPLICATE_IDENTIFIERS_SQL),
    (quality.negative_values, quality.NEGATIVE_VALUES_SQL),
    (quality.extreme_values, quality.EXTREME_VALUES_SQL),
    (quality.null_keys, quality.NULL_KEYS_SQL),
    (quality.blank_strings, quality.BLANK_STRINGS_SQL),
    (quality.formula_injection_scan, quality.FORMULA_INJECTION_SCAN_SQL),
    (quality.cardinality_flags, quality.CARDINALITY_FLAGS_SQL),
    (quality.iqr_outliers, quality.IQR_OUTLIERS_SQL),
    (quality.health_score_v1, quality.HEALTH_SCORE_V1_SQL),
    (quality.quality_score_v3, quality.QUALITY_SCORE_V3_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_within_bound(spark, sf_dir):
    got = {r.column_name: r for r in quality.approx_distinct_profile(spark, sf_dir).collect()}
    log = read_table(spark, sf_dir, "security_log")
    exact = log.agg(*[F.count_distinct(c).alias(c) for c in log.columns]).first().asDict()
    nulls = log.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in log.columns]).first()
    for c in log.columns:
        assert abs(got[c].approx_distinct - exact[c]) <= 0.05 * exact[c] + 1, c
        assert got[c].null_count == nulls[c]


def test_approx_quartiles_within_rank_error(spark, sf_dir):
    got = {r.column_name: r for r in quality.approx_quartiles(spark, sf_dir).collect()}
    for c in quality.SECURITY_NUMERIC:
        _, vals = duckdb_rows(sf_dir, f"SELECT {c}::DOUBLE FROM security_log WHERE {c} IS NOT NULL ORDER BY 1")
        xs = [v[0] for v in vals]
        n = len(xs)
        assert got[c].n == n
        for p, q in [(0.25, got[c].q1), (0.5, got[c].median), (0.75, got[c].q3)]:
            assert q in xs
            lo = sum(1 for x in xs if x < q)
            hi = sum(1 for x in xs if x <= q)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, p)


def test_best_analysis_table_picks_one(spark, sf_dir):
    rows = quality.best_analysis_table(spark, sf_dir).collect()
    assert len(rows) == 10 and sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: (r.score, [-ord(ch) for ch in r.table_name]))
    assert best.chosen
    retail = next(r for r in rows if r.table_name == "retail_txns")
    assert retail.has_time == 1 and retail.numeric_columns == 11


def test_column_roles_and_scores_run(spark, sf_dir):
    roles = {r.column_name: r.role for r in quality.column_roles(spark, sf_dir).collect()}
    expected = {
        "identifier": ["txn_line_id", "order_ref", "customer_ref", "product_ref", "store_id"],
        "temporal": ["order_ts", "ship_date", "ingested_at"],
        "measure": ["quantity", "unit_price", "discount", "freight", "revenue", "cost", "profit", "rating"],
        "dimension": ["line_no", "category", "country", "status", "payment_method", "notes"]}
    assert roles == {c: role for role, columns in expected.items() for c in columns}


def test_sampled_profile_labels_sample(spark, sf_dir):
    rows = quality.sampled_profile(spark, sf_dir).collect()
    assert rows and all(r.sampled is False and r.sample_fraction == 1.0 for r in rows)


def test_minimum_rows_gate(spark, odd_dir):
    gate = {r.table_name: r.passes for r in quality.minimum_rows_gate(spark, odd_dir).collect()}
    assert gate["retail_txns"]
