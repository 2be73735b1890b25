"""Exact quantiles by bracket narrowing against numpy's linear interpolation."""

import numpy as np

from bizspark.operators.quantiles import exact_quantiles


def test_matches_numpy_with_small_collect_limit(spark):
    rng = np.random.default_rng(7)
    # Made-up measures: continuous values, heavy repeats, a constant column and NaN gaps.
    cont = rng.lognormal(3, 1, 5000)
    reps = rng.integers(0, 4, 5000).astype(float)
    rows = [(float(a), float(b), 5.0, float("nan") if i % 7 == 0 else float(a)) for i, (a, b) in
            enumerate(zip(cont, reps))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["a", "b", "c", "d"], probs, accuracy=100, collect_limit=50)
    cols = {"a": cont, "b": reps, "c": np.full(5000, 5.0),
            "d": np.array([x for i, x in enumerate(cont) if i % 7 != 0])}
    for name, arr in cols.items():
        assert got[name]["n"] == len(arr)
        for p in probs:
            assert np.isclose(got[name][p], np.quantile(arr, p), rtol=1e-12, atol=1e-12), (name, p)


def test_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    got = exact_quantiles(df, ["x"], [0.5])
    assert got["x"]["n"] == 0 and got["x"][0.5] is None
