"""Forecasting jobs: per-store monthly revenue series, forecasts, readiness and accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark.functions.columns import count_if, month_label, one_row, ratio, valid_time
from bizspark.functions.vocab import RETAIL_MEASURES
from bizspark.operators import forecast, metrics, timeseries
from bizspark.session import output_path, output_root
from bizspark.sources.tables import read_table


def store_series(spark: SparkSession, data_dir: str, measure: str = "revenue") -> DataFrame:
    """Monthly sum of ``measure`` per non-null store over rows with a valid order time."""
    df = read_table(spark, data_dir, "retail_txns").where(F.col("store_id").isNotNull())
    return timeseries.monthly_series(df, "order_ts", measure, keys=["store_id"]).select(
        "store_id", "period", "value")


STORE_SERIES_SQL = """
SELECT store_id, strftime(order_ts, '%Y-%m') AS period, SUM(revenue)::DOUBLE AS value
FROM retail_txns WHERE store_id IS NOT NULL AND order_ts >= TIMESTAMP '1901-01-01' GROUP BY 1, 2
"""


def _next_period(col: str, h: str) -> str:
    return f"strftime(CAST(strptime({col} || '-01', '%Y-%m-%d') AS DATE) + INTERVAL ({h}) MONTH, '%Y-%m')"


def ar1_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store AR(1) forecast one to three months ahead with a 95 % band."""
    return forecast.ar1(store_series(spark, data_dir), "store_id")


AR1_FORECAST_SQL = f"""
WITH s AS ({STORE_SERIES_SQL}),
p AS (SELECT *, LAG(value) OVER (PARTITION BY store_id ORDER BY period) AS prev,
             COUNT(*) OVER (PARTITION BY store_id) AS n FROM s),
f AS (SELECT store_id, regr_slope(value, prev) AS phi, regr_intercept(value, prev) AS c, MAX(n) AS n,
             MAX(period) AS last_period, first(value ORDER BY period DESC) AS y
      FROM p GROUP BY store_id
      HAVING MAX(n) >= 5 AND var_pop(CASE WHEN value IS NOT NULL THEN prev END) > 0),
e AS (SELECT p.store_id, SUM(POW(value - c - phi * prev, 2)) AS sse FROM p JOIN f USING (store_id)
      GROUP BY p.store_id),
h AS (SELECT f.*, e.sse, g.h,
             CASE g.h WHEN 1 THEN c + phi * y WHEN 2 THEN c + phi * (c + phi * y)
                      ELSE c + phi * (c + phi * (c + phi * y)) END AS fh
      FROM f JOIN e USING (store_id), (SELECT unnest([1, 2, 3]) AS h) g)
SELECT store_id, CAST(h AS INTEGER) AS h, {_next_period('last_period', 'h')} AS period, n AS n_points,
       fc AS forecast, CASE WHEN fc IS NOT NULL THEN GREATEST(0, fc - m) END AS lower, fc + m AS upper
FROM (SELECT *, CASE WHEN fh IS NOT NULL THEN GREATEST(0, fh) END AS fc,
             1.96 * SQRT(sse / GREATEST(n - 2, 1)) * SQRT(1 + 1.0 / n) AS m FROM h)
"""


def exp_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store exponential smoothing with grid-searched alpha and a short trend term."""
    return forecast.exp_smoothing(store_series(spark, data_dir), "store_id")


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store three-point moving average decaying to the series mean."""
    return forecast.moving_average(store_series(spark, data_dir), "store_id")


MOVING_AVERAGE_FORECAST_SQL = f"""
WITH s AS ({STORE_SERIES_SQL}),
p AS (SELECT *, AVG(value) OVER (PARTITION BY store_id ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
                  AS trail,
             ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY period DESC) AS rn FROM s),
a AS (SELECT store_id, AVG(CASE WHEN rn <= 3 THEN value END) AS base, AVG(value) AS overall, COUNT(*) AS n,
             MAX(period) AS last_period, SUM(POW(value - trail, 2)) AS sse FROM p GROUP BY store_id),
h AS (SELECT a.*, g.h, GREATEST(0, 1 - (g.h - 1) * 0.08) AS d FROM a, (SELECT unnest([1, 2, 3]) AS h) g),
f AS (SELECT *, CASE WHEN base * d + overall * (1 - d) IS NOT NULL THEN GREATEST(0, base * d + overall * (1 - d)) END AS fc,
             1.96 * SQRT(sse / GREATEST(n - 1, 1)) * SQRT(1 + 1.0 / n) AS m FROM h)
SELECT store_id, CAST(h AS INTEGER) AS h, {_next_period('last_period', 'h')} AS period, n AS n_points,
       fc AS forecast, CASE WHEN fc IS NOT NULL THEN GREATEST(0, fc - m) END AS lower, fc + m AS upper
FROM f
"""


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store least-squares trend extended one to three months ahead."""
    return forecast.linear_trend(store_series(spark, data_dir), "store_id")


LINEAR_TREND_FIT_SQL = f"""
WITH s AS ({STORE_SERIES_SQL}),
p AS (SELECT *, (ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY period) - 1)::DOUBLE AS x FROM s),
f AS (SELECT store_id, regr_slope(value, x) AS slope, regr_intercept(value, x) AS intercept, COUNT(*) AS n,
             MAX(period) AS last_period FROM p GROUP BY store_id HAVING COUNT(*) >= 3),
h AS (SELECT f.*, g.h FROM f, (SELECT unnest([1, 2, 3]) AS h) g)
SELECT store_id, CAST(h AS INTEGER) AS h, {_next_period('last_period', 'h')} AS period, n AS n_points,
       slope, intercept, CASE WHEN slope IS NOT NULL THEN GREATEST(0, slope * (n - 1 + h) + intercept) END AS forecast
FROM h
"""


def forecast_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and horizon the first working method with change, risk and outlook labels."""
    return forecast.ladder(store_series(spark, data_dir), "store_id")


def forecastability_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each store's monthly revenue series has enough points and rows to forecast."""
    df = read_table(spark, data_dir, "retail_txns").where(F.col("store_id").isNotNull())
    ok = valid_time("order_ts") & F.col("revenue").isNotNull()
    out = df.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"), count_if(ok).alias("valid_rows"),
        F.count_distinct(F.when(ok, month_label("order_ts"))).alias("points"))
    ready = (F.col("points") >= 3) & (F.col("valid_rows") >= 30)
    reason = (F.when(ready, None).when(F.col("points") < 3, "too_few_points")
              .otherwise("too_few_rows"))
    return out.select("store_id", "rows", "valid_rows", "points", ready.alias("ready"),
                      reason.alias("reason"))


FORECASTABILITY_GATE_SQL = """
WITH t AS (SELECT store_id, revenue IS NOT NULL AND order_ts >= TIMESTAMP '1901-01-01' AS ok,
                  strftime(order_ts, '%Y-%m') AS m FROM retail_txns WHERE store_id IS NOT NULL),
a AS (SELECT store_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ok) AS valid_rows,
             COUNT(DISTINCT CASE WHEN ok THEN m END) AS points FROM t GROUP BY store_id)
SELECT *, points >= 3 AND valid_rows >= 30 AS ready,
       CASE WHEN points >= 3 AND valid_rows >= 30 THEN NULL WHEN points < 3 THEN 'too_few_points'
            ELSE 'too_few_rows' END AS reason
FROM a
"""


def _actuals(retail: DataFrame) -> DataFrame:
    """Monthly revenue and quantity per store and for all stores (store_id null)."""
    v = retail.where(valid_time("order_ts")).select("store_id", month_label("order_ts").alias("period"),
                                                    "revenue", "quantity")
    per_store = (v.where(F.col("store_id").isNotNull()).groupBy("store_id", "period")
                 .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("double").alias("quantity"),
                      F.lit(True).alias("has_rows")))
    overall = (v.groupBy("period").agg(F.sum("revenue").alias("revenue"),
                                       F.sum("quantity").cast("double").alias("quantity"),
                                       F.lit(True).alias("has_rows"))
               .withColumn("store_id", F.lit(None).cast("long")))
    return per_store.unionByName(overall)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts scored against actual months; rows appended to an accuracy log."""
    runs = read_table(spark, data_dir, "forecast_runs")
    preds = runs.select("forecast_id", "model_type", "metric", "store_id",
                        F.explode("predictions").alias("p")).select(
        "forecast_id", "model_type", "metric", "store_id", F.col("p.period").alias("period"),
        F.col("p.forecast").alias("forecast"))
    act = _actuals(read_table(spark, data_dir, "retail_txns"))
    m = preds.join(act, (preds.period == act.period) & preds.store_id.eqNullSafe(act.store_id)) \
        .select(preds.forecast_id, preds.model_type, preds.period, preds.forecast,
                F.when(preds.metric == "revenue", act.revenue).when(preds.metric == "quantity", act.quantity)
                .alias("actual"))
    w = Window.partitionBy("forecast_id").orderBy("period")
    steps = (m.withColumn("pf", F.lag("forecast").over(w)).withColumn("pa", F.lag("actual").over(w)))
    same = F.signum(F.col("forecast") - F.col("pf")) == F.signum(F.col("actual") - F.col("pa"))
    err = F.abs(F.col("forecast") - F.col("actual"))
    out = steps.groupBy("forecast_id", "model_type").agg(
        F.count(F.lit(1)).alias("n_matched"), F.avg(err).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("actual"), 2))).alias("rmse"),
        F.avg(F.when(F.col("actual") != 0, 100.0 * err / F.abs(F.col("actual")))).alias("mean_error_pct"),
        count_if(F.col("pf").isNotNull() & same).alias("hits"),
        count_if(F.col("pf").isNotNull()).alias("comparisons"))
    result = out.select("forecast_id", "model_type", "n_matched", "mae", "rmse", "mean_error_pct",
                        ratio(F.col("hits").cast("double"), "comparisons").alias("direction_hit_rate"))
    path = output_path(spark, data_dir, "forecast_accuracy_log")
    result.withColumn("scored_at", F.current_timestamp()).write.mode("append").parquet(path)
    return result


FORECAST_ACCURACY_SQL = """
WITH v AS (SELECT store_id, strftime(order_ts, '%Y-%m') AS period, revenue, quantity FROM retail_txns
           WHERE order_ts >= TIMESTAMP '1901-01-01'),
a AS (SELECT store_id, period, SUM(revenue) AS revenue, SUM(quantity)::DOUBLE AS quantity FROM v
      WHERE store_id IS NOT NULL GROUP BY 1, 2
      UNION ALL SELECT NULL, period, SUM(revenue), SUM(quantity)::DOUBLE FROM v GROUP BY period),
p AS (SELECT forecast_id, model_type, metric, store_id, u.p.period AS period, u.p.forecast AS forecast
      FROM (SELECT *, unnest(predictions) AS p FROM forecast_runs) u),
m AS (SELECT p.forecast_id, p.model_type, p.period, p.forecast,
             CASE WHEN p.metric = 'revenue' THEN a.revenue WHEN p.metric = 'quantity' THEN a.quantity END AS actual
      FROM p JOIN a ON p.period = a.period AND p.store_id IS NOT DISTINCT FROM a.store_id),
s AS (SELECT *, LAG(forecast) OVER w AS pf, LAG(actual) OVER w AS pa FROM m
      WINDOW w AS (PARTITION BY forecast_id ORDER BY period))
SELECT forecast_id, model_type, COUNT(*) AS n_matched, AVG(ABS(forecast - actual)) AS mae,
       SQRT(AVG(POW(forecast - actual, 2))) AS rmse,
       AVG(CASE WHEN actual <> 0 THEN 100.0 * ABS(forecast - actual) / ABS(actual) END) AS mean_error_pct,
       COUNT(*) FILTER (WHERE pf IS NOT NULL AND sign(forecast - pf) = sign(actual - pa))::DOUBLE
         / NULLIF(COUNT(*) FILTER (WHERE pf IS NOT NULL), 0) AS direction_hit_rate
FROM s GROUP BY forecast_id, model_type
"""


def correlation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measure most strongly correlated with revenue (|r| >= 0.6) as a leading indicator."""
    corr = metrics.measure_correlations(read_table(spark, data_dir, "retail_txns"), RETAIL_MEASURES)
    pairs = corr.where((F.col("measure_a") == "revenue") | (F.col("measure_b") == "revenue")).select(
        F.when(F.col("measure_a") == "revenue", F.col("measure_b")).otherwise(F.col("measure_a"))
        .alias("driver"), "r").where(F.abs(F.col("r")) >= 0.6)
    return (pairs.orderBy(F.abs(F.col("r")).desc(), F.col("driver").asc()).limit(1)
            .select("driver", "r", F.when(F.col("r") > 0, "same").otherwise("opposite").alias("direction")))


def segment_concentration_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk from how much revenue the leading category holds."""
    top = metrics.driver_attribution(read_table(spark, data_dir, "retail_txns"), "category", "revenue", 5)
    s = F.col("share_pct")
    return top.where(F.col("rank") == 1).select(
        "label", "share_pct", F.when(s > 50, "high").when(s > 30, "medium").otherwise("low").alias("risk"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four forecast methods tested on every store's own past, with the best one marked."""
    output_root(spark)
    series = store_series(spark, data_dir).where("value IS NOT NULL").checkpoint()
    return forecast.backtest(series, "store_id")


OUTLOOK_DAYS = [7, 30, 90, 180, 365]


def daily_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecast for the day a week to a year ahead, with a 95 % band, and the total until then.

    Each day's revenue is fitted to that of the day before. There are no rows for fewer than
    five days or for days that are all alike.
    """
    days = (read_table(spark, data_dir, "retail_txns").where(valid_time("order_ts") & F.col("revenue").isNotNull())
            .groupBy(F.to_date("order_ts").alias("day")).agg(F.sum("revenue").alias("y")))
    pairs = days.withColumn("x", F.lag("y").over(Window.orderBy("day")))
    fit = pairs.agg(F.count("*").alias("n"), F.max("day").alias("last"), F.max_by("y", "day").alias("newest"),
                    F.regr_slope("y", "x").alias("phi"), F.regr_intercept("y", "x").alias("c"),
                    (F.min("x") < F.max("x")).alias("varies")).where("n >= 5 AND varies")
    f = one_row(fit)
    squares = one_row(pairs.agg(F.sum(F.pow(F.col("y") - f["c"] - f["phi"] * F.col("x"), 2)).alias("sse")))["sse"]
    margin = 1.96 * F.sqrt(squares / (F.col("n") - 2)) * F.sqrt(1 + 1 / F.col("n"))

    def step(a: Column, _: Column) -> Column:
        value = F.col("c") + F.col("phi") * a["f"]
        return F.struct(value.alias("f"), (a["total"] + F.greatest(F.lit(0.0), value)).alias("total"))

    start = F.struct(F.col("newest").alias("f"), F.lit(0.0).alias("total"))
    ahead = fit.select("*", F.explode(F.lit(OUTLOOK_DAYS)).alias("horizon_days")).withColumn(
        "end", F.aggregate(F.sequence(F.lit(1), F.col("horizon_days")), start, step))
    forecast_ = F.greatest(F.lit(0.0), F.col("end.f"))
    return ahead.select("horizon_days", F.date_add("last", F.col("horizon_days")).alias("target_day"), forecast_.alias("day_forecast"),
                        F.greatest(F.lit(0.0), forecast_ - margin).alias("lower"), (forecast_ + margin).alias("upper"),
                        F.col("end.total").alias("total_forecast"))


DAILY_REVENUE_OUTLOOK_SQL = """
WITH RECURSIVE d AS (SELECT CAST(order_ts AS DATE) AS day, SUM(revenue) AS y FROM retail_txns
                     WHERE order_ts >= TIMESTAMP '1901-01-01' AND revenue IS NOT NULL GROUP BY 1),
p AS (SELECT *, LAG(y) OVER (ORDER BY day) AS x FROM d),
f AS (SELECT COUNT(*) AS n, MAX(day) AS last, arg_max(y, day) AS newest, regr_slope(y, x) AS phi, regr_intercept(y, x) AS c
      FROM p HAVING COUNT(*) >= 5 AND MIN(x) < MAX(x)),
e AS (SELECT 1.96 * SQRT(SUM(POW(y - c - phi * x, 2)) / (MAX(n) - 2)) * SQRT(1 + 1.0 / MAX(n)) AS m FROM p, f),
s(k, v, total) AS (SELECT 0, newest, 0.0::DOUBLE FROM f
                   UNION ALL SELECT k + 1, c + phi * v, total + GREATEST(0, c + phi * v) FROM s, f WHERE k < 365)
SELECT k AS horizon_days, CAST(last + k AS DATE) AS target_day, GREATEST(0, v) AS day_forecast,
       GREATEST(0, GREATEST(0, v) - m) AS lower, GREATEST(0, v) + m AS upper, total AS total_forecast
FROM s, f, e WHERE k IN (7, 30, 90, 180, 365)
"""
