"""Scores of the retail table, against figures worked out by hand on small tables."""

import datetime as dt

import pytest

from bizspark.plans import scores
from bizspark.plans.quality import RETAIL_SCHEMA

LINE = {"txn_line_id": 1, "order_ref": "SO-1", "line_no": 1, "customer_ref": "CU-1", "product_ref": "P-1", "category": "Toys",
        "store_id": 1, "country": "Chile", "order_ts": dt.datetime(2024, 5, 1), "ship_date": "2024-05-03", "quantity": 2,
        "unit_price": 10.0, "discount": 0.0, "freight": 2.0, "revenue": 20.0, "cost": 12.0, "profit": 6.0, "status": "shipped",
        "payment_method": "card", "rating": 5, "notes": "fine", "ingested_at": dt.datetime(2024, 5, 4)}


@pytest.fixture
def retail(spark, scratch):
    def write(*changes):
        schema = ", ".join(f"{c} {t}" for c, t in RETAIL_SCHEMA)
        rows = [tuple((LINE | {"txn_line_id": k} | change)[c] for c, _ in RETAIL_SCHEMA) for k, change in enumerate(changes)]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch}/retail_txns.parquet")
        return scratch
    return write


def test_faultless_lines_score_full_marks(spark, retail):
    folder = retail({}, {})
    dims = scores.quality_dimensions(spark, folder).first()
    assert (dims.completeness, dims.uniqueness, dims.consistency, dims.validity, dims.accuracy, dims.overall) == (100,) * 6
    trust = scores.quality_score_v2(spark, folder).first()
    assert (trust.quality_score, trust.trust) == (100, "high")
    assert scores.retail_health(spark, folder).first().health_score == 100
    ready = scores.analysis_readiness(spark, retail(*[{"order_ref": f"SO-{k}"} for k in range(20)])).first()
    assert (ready.financial_column, ready.entity_column, ready.location_column) == ("unit_price", "txn_line_id", "country")


def test_each_fault_lowers_its_own_dimension(spark, retail):
    folder = retail({}, {"txn_line_id": 0, "category": "TOYS", "rating": 9, "revenue": 35.0}, {"notes": " "}, {"ship_date": "not recorded"})
    dims = scores.quality_dimensions(spark, folder).first()
    assert dims.completeness == round(100 * 87 / 88, 2)
    assert dims.uniqueness == 75 and dims.accuracy == 75
    assert dims.consistency == round(100 * 15 / 16, 2)
    assert dims.validity == round(100 * (1 + 0.75 + 1 + 0.75 + 1) / 5, 2)


def test_trust_loses_points_by_share_of_lines(spark, retail):
    lines = [{}] * 19 + [{"customer_ref": None}]
    trust = scores.quality_score_v2(spark, retail(*lines)).first()
    assert trust.quality_score == 85 and trust.trust == "fair" and trust.missing_reference_share == 0.05
    trust = scores.quality_score_v2(spark, retail({"customer_ref": None, "quantity": None, "order_ts": None, "unit_price": 0.0})).first()
    assert trust.quality_score == 15 and trust.trust == "low"


def test_health_counts_usable_lines(spark, retail):
    health = scores.retail_health(spark, retail({}, {"revenue": None}, {"ship_date": "31/12/2024"}, {"quantity": -1})).first()
    assert (health.revenue_trend_pct, health.baskets_pct, health.customers_pct) == (75, 75, 100)
    assert (health.margins_pct, health.stores_pct, health.deliveries_pct, health.health_score) == (75, 75, 100, round(500 / 6, 2))


def test_business_grade_figures(spark, retail):
    year_before = {"order_ts": dt.datetime(2023, 4, 1), "order_ref": "SO-0", "revenue": 10.0, "profit": 0.0}
    got = scores.business_health_grade(spark, retail({}, year_before, {"customer_ref": "CU-2", "category": " toys", "quantity": -1})).first()
    assert got.growth == 3 and got.growth_score == 100
    assert got.profit_margin == round(12 / 50, 4) and got.profit_margin_score == 80
    assert got.repeat_customers == 0.5 and got.returned_lines == round(1 / 3, 4) and got.returned_lines_score == 0
    assert got.largest_customer == 0.6 and got.largest_category == 1 and got.satisfaction == 5
    assert got.grade in "AB"


@pytest.mark.parametrize("job", [scores.quality_dimensions, scores.quality_score_v2, scores.retail_health,
                                 scores.analysis_readiness, scores.business_health_grade])
def test_scores_of_an_empty_and_an_odd_table(spark, retail, odd_dir, job):
    assert len(job(spark, retail()).collect()) == 1
    row = job(spark, odd_dir).first().asDict()
    score = next(row[c] for c in ["overall", "quality_score", "health_score", "readiness_score", "overall_score"] if c in row)
    assert 0 < score < 100
