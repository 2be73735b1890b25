"""Forecast jobs against SQL statements and a plain-Python smoothing fit."""

import math

import pytest
from bizspark.plans import forecasts
from compare import assert_same_rows

CASES = [
    (forecasts.ar1_forecast, forecasts.AR1_FORECAST_SQL),
    (forecasts.moving_average_forecast, forecasts.MOVING_AVERAGE_FORECAST_SQL),
    (forecasts.forecastability_gate, forecasts.FORECASTABILITY_GATE_SQL),
    (forecasts.forecast_accuracy, forecasts.FORECAST_ACCURACY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_linear_matches_sql(spark, sf_dir):
    got = forecasts.linear_trend_forecast(spark, sf_dir).drop("lower", "upper")
    assert_same_rows(got, sf_dir, forecasts.LINEAR_TREND_FIT_SQL)


def test_ladder_and_outlooks_run(spark, sf_dir):
    rows = forecasts.forecast_ladder(spark, sf_dir).collect()
    assert rows and {r.method for r in rows} <= {"ar1", "exp_smoothing", "moving_average", "linear_trend"}
    assert all(r.forecast >= 0 for r in rows)
    out = forecasts.segment_concentration_outlook(spark, sf_dir).collect()
    assert len(out) == 1 and out[0].risk in ("high", "medium", "low")
    forecasts.correlation_forecast(spark, sf_dir).collect()
