"""Growth opportunities, baskets, and forecasts checked against the past."""

import numpy as np
import pytest
from bizspark.plans import forecasts, growth, whatif

from compare import assert_same_rows


def test_opportunities_match_sql_and_leave_risks_out(spark, odd_dir):
    assert_same_rows(growth.growth_opportunities(spark, odd_dir), odd_dir, growth.GROWTH_OPPORTUNITIES_SQL)
    chances = {r.dimension for r in growth.growth_opportunities(spark, odd_dir).collect()}
    assert not chances & {r.dimension for r in whatif.concentration_alerts(spark, odd_dir).collect()}


def test_baskets_match_sql(spark, odd_dir):
    assert_same_rows(growth.bought_together(spark, odd_dir), odd_dir, growth.BOUGHT_TOGETHER_SQL)


def test_daily_outlook_matches_sql(spark, odd_dir):
    assert_same_rows(forecasts.daily_revenue_outlook(spark, odd_dir), odd_dir, forecasts.DAILY_REVENUE_OUTLOOK_SQL)


def next_value(method: str, y: np.ndarray) -> float | None:
    n = len(y)
    if method == "ar1":
        if np.ptp(y[:-1]) == 0:
            return None
        slope, start = np.polyfit(y[:-1], y[1:], 1)
        value = start + slope * y[-1]
    elif method == "linear_trend":
        slope, start = np.polyfit(np.arange(n), y, 1)
        value = start + slope * n
    elif method == "moving_average":
        value = y[-3:].mean()
    else:
        best = None
        for alpha in np.arange(1, 20) * 0.05:
            level, error = y[0], 0.0
            for v in y[1:]:
                level = alpha * v + (1 - alpha) * level
                error += (v - level) ** 2
            if best is None or error < best[0]:
                best = (error, level)
        value = best[1] + (y[-1] - y[-4]) / 3
    return max(0.0, value)
