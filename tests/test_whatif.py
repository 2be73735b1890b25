"""What-if and alert jobs against SQL statements, plus checks of the lever model."""

import pytest

from bizspark.plans import whatif
from compare import assert_same_rows

CASES = [
    (whatif.price_elasticity, whatif.PRICE_ELASTICITY_SQL),
    (whatif.lever_screen, whatif.LEVER_SCREEN_SQL),
    (whatif.propagated_change, whatif.PROPAGATED_CHANGE_SQL),
    (whatif.concentration_alerts, whatif.CONCENTRATION_ALERTS_SQL),
    (whatif.kpi_threshold_alerts, whatif.KPI_THRESHOLD_ALERTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_lever_model_signs(spark, sf_dir):
    rows = {(r.segment, r.scenario): r for r in whatif.what_if_levers(spark, sf_dir).collect()}
    allp = rows[("ALL", "price_plus_10")]
    assert allp.volume_delta * allp.orders_delta >= 0
    assert rows[("ALL", "returns_plus_10")].revenue_delta < 0
    assert rows[("ALL", "marketing_plus_10")].volume_delta > 0
    grid = {r.scenario for r in whatif.scenario_grid(spark, sf_dir).collect()}
    assert grid == {"optimistic", "base", "cautious"}


def test_alert_digest_runs(spark, sf_dir):
    anomalies = whatif.anomaly_alerts(spark, sf_dir).collect()
    assert all(a.severity in ("HIGH", "CRITICAL") for a in anomalies)
    digest = whatif.findings_digest(spark, sf_dir).collect()
    assert all(d.position <= 5 for d in digest)


def test_lever_model_on_figures_worked_out_by_hand(spark):
    from bizspark.operators import whatif as ops
    from pyspark.sql import functions as F

    base = spark.createDataFrame([(1000.0, 100.0, 50, 20, 200.0, 40.0), (None, None, None, None, None, None)],
                                 "revenue double, volume double, orders long, customers long, profit double, shipping double")
    rows = ops.simulate(base, [("dearer", {"price": 10}), ("more ads", {"marketing": 10}), ("nothing", {})], F.lit(-2.0)).collect()
    got = {r.scenario: [round(x, 6) for x in (r.revenue_delta, r.volume_delta, r.orders_delta, r.customers_delta, r.profit_delta)]
           for r in rows if r.revenue}
    # Ten percent dearer: a fifth fewer units; 80 units at 11 bring 880 and cost 640.
    assert got["dearer"] == [-120.0, -20.0, -10.0, -2.0, 40.0]
    # A tenth more marketing: one percent more units, for 5 more spent.
    assert got["more ads"] == [10.0, 1.0, 0.5, 0.1, -3.0]
    assert got["nothing"] == [0.0] * 5 and len(rows) == 6
