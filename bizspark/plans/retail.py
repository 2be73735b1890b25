"""Retail analytics jobs over the ``retail_txns`` table of a workspace folder.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The column
roles of the retail table are fixed here: revenue is the net line revenue,
``order_ref`` the order, ``customer_ref`` the customer and ``order_ts`` the
order time (sentinel times before 1901 are ignored). Constants ending in
``_SQL`` state the same result in plain SQL over views named like the tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark.functions.columns import add_months_label, month_label, one_row, ratio, valid_time
from bizspark.functions.joins import bounded_broadcast
from bizspark.functions.vocab import LABEL_PLACEHOLDERS, RETAIL_MEASURES
from bizspark.operators import kpis, metrics, timeseries
from bizspark.session import output_path
from bizspark.sources.tables import read_table

SUMMARY_MEASURES = ["quantity", "unit_price", "revenue", "cost", "profit"]
ENTITY_COLUMNS = ["order_ref", "customer_ref", "product_ref", "category", "country", "store_id"]


def retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retail order-line table of the folder."""
    return read_table(spark, data_dir, "retail_txns")


# ---------------------------------------------------------------- aggregates

def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, average, min, max and count of the main measures, one scan."""
    return metrics.summary_stats(retail(spark, data_dir), SUMMARY_MEASURES)


SUMMARY_KPIS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, SUM({m})::DOUBLE AS total, AVG({m})::DOUBLE AS average, "
    f"MIN({m})::DOUBLE AS minimum, MAX({m})::DOUBLE AS maximum, COUNT({m}) AS value_count "
    f"FROM retail_txns" for m in SUMMARY_MEASURES)


def dimension_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 categories by summed revenue."""
    return metrics.breakdown(retail(spark, data_dir), "category", "revenue", "SUM", 10)


DIMENSION_BREAKDOWN_SQL = """
SELECT label, value, row_count,
       CAST(ROW_NUMBER() OVER (ORDER BY value DESC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT category AS label, SUM(revenue) AS value, COUNT(*) AS row_count
      FROM retail_txns GROUP BY category)
ORDER BY value DESC NULLS LAST, label ASC NULLS LAST LIMIT 10
"""


def distribution_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 categories with each one's percent of the shown rows."""
    return metrics.distribution_shares(retail(spark, data_dir), "category", "revenue", 10)


DISTRIBUTION_SHARES_SQL = f"""
WITH top AS ({DIMENSION_BREAKDOWN_SQL})
SELECT label, value, ROUND(100.0 * value / NULLIF(SUM(value) OVER (), 0), 2) AS pct, rank FROM top
"""


def driver_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 revenue drivers by category with shares of the grand total."""
    return metrics.driver_attribution(retail(spark, data_dir), "category", "revenue", 5)


def _driver_sql(dim: str) -> str:
    return f"""
    WITH g AS (SELECT {dim} AS label, SUM(revenue) AS value FROM retail_txns GROUP BY {dim}),
    t AS (SELECT SUM(value) AS total FROM g),
    r AS (SELECT label, value,
                 ROW_NUMBER() OVER (ORDER BY value DESC NULLS LAST, label ASC NULLS LAST) AS rank
          FROM g),
    k AS (SELECT CAST(rank AS INTEGER) AS rank, label, value,
                 100.0 * value / NULLIF((SELECT total FROM t), 0) AS share_pct
          FROM r WHERE rank <= 5)
    SELECT rank, label, value, share_pct,
           SUM(share_pct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS cumulative_pct,
           COALESCE((SELECT share_pct FROM k WHERE rank = 1) >= 40, FALSE) AS concentrated
    FROM k"""


DRIVER_ATTRIBUTION_SQL = _driver_sql("category")


def root_causes_two_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver attribution for category and payment method, stacked."""
    return metrics.driver_attribution_many(retail(spark, data_dir),
                                           ["category", "payment_method"], "revenue", 5)


ROOT_CAUSES_TWO_DIMS_SQL = (
    f"SELECT 'category' AS dimension, * FROM ({_driver_sql('category')}) UNION ALL "
    f"SELECT 'payment_method' AS dimension, * FROM ({_driver_sql('payment_method')})")


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring ranked categories compared pairwise."""
    return metrics.segment_comparison(retail(spark, data_dir), "category", "revenue", 10)


SEGMENT_COMPARISON_SQL = f"""
WITH top AS ({DIMENSION_BREAKDOWN_SQL})
SELECT CAST((a.rank + 1) / 2 AS INTEGER) AS pair, a.label AS segment_a, b.label AS segment_b,
       a.value AS value_a, b.value AS value_b,
       CASE WHEN b.value = 0 THEN 0.0 ELSE ROUND((a.value - b.value) / b.value * 100, 2) END
         AS difference_pct,
       CASE WHEN a.value >= b.value THEN 'a' ELSE 'b' END AS winner
FROM top a JOIN top b ON b.rank = a.rank + 1 WHERE a.rank % 2 = 1
"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the seven measures, one scan."""
    return metrics.measure_correlations(retail(spark, data_dir), RETAIL_MEASURES)


def _pairs(ms: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(ms) for b in ms[i + 1:]]


MEASURE_CORRELATIONS_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS measure_a, '{b}' AS measure_b, n, r,
       CASE WHEN r IS NULL THEN NULL WHEN ABS(r) >= 0.6 THEN 'strong'
            WHEN ABS(r) >= 0.3 THEN 'moderate' ELSE 'weak' END AS strength
FROM (SELECT COUNT(*) AS n,
             CASE WHEN COUNT(*) >= 2 AND STDDEV_POP(x) > 0 AND STDDEV_POP(y) > 0
                  THEN COVAR_POP(x, y) / (STDDEV_POP(x) * STDDEV_POP(y)) END AS r
      FROM (SELECT {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM retail_txns
            WHERE {a} IS NOT NULL AND {b} IS NOT NULL
              AND NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE)))""" for a, b in _pairs(RETAIL_MEASURES))


def derived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level derived metrics of the retail lines."""
    return metrics.derived_metrics(retail(spark, data_dir), price="unit_price",
                                   quantity="quantity", revenue="revenue", cost="cost",
                                   order="order_ref")


DERIVED_METRICS_SQL = """
SELECT SUM(CASE WHEN unit_price IS NOT NULL AND quantity IS NOT NULL THEN unit_price * quantity END)::DOUBLE
         AS price_x_quantity,
       SUM(CASE WHEN revenue IS NOT NULL AND cost IS NOT NULL THEN revenue - cost END) AS revenue_minus_cost,
       AVG(CASE WHEN quantity <> 0 THEN revenue / quantity END) AS avg_unit_revenue,
       SUM(revenue) / NULLIF(COUNT(order_ref), 0) AS revenue_per_order_ref,
       AVG(revenue) / NULLIF(AVG(cost), 0) AS avg_ratio
FROM retail_txns
"""


def first_last_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of monthly revenue from the first to the last month."""
    series = timeseries.monthly_series(retail(spark, data_dir), "order_ts", "revenue")
    return metrics.first_last_growth(series)


MONTHLY_SQL = """
SELECT strftime(order_ts, '%Y-%m') AS period, SUM(revenue)::DOUBLE AS value, COUNT(*) AS line_count
FROM retail_txns WHERE order_ts IS NOT NULL AND order_ts >= TIMESTAMP '1901-01-01'
GROUP BY 1
"""

FIRST_LAST_GROWTH_SQL = f"""
WITH s AS ({MONTHLY_SQL})
SELECT MIN(period) AS first_period, MAX(period) AS last_period,
       arg_min(value, period) AS first_value, arg_max(value, period) AS last_value,
       (arg_max(value, period) - arg_min(value, period)) / NULLIF(arg_min(value, period), 0) * 100
         AS growth_pct,
       COUNT(*) AS n_periods
FROM s
"""


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue subtotals along region > country > store with a grand total."""
    stores = read_table(spark, data_dir, "store_directory")
    return metrics.hierarchy_rollup(retail(spark, data_dir), stores, key="store_id",
                                    levels=["region", "country", "store_id"], measure="revenue")


HIERARCHY_ROLLUP_SQL = """
SELECT CAST(CASE GROUPING(s.region, s.country, s.store_id) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2
            ELSE 3 END AS INTEGER) AS level,
       s.region, s.country, s.store_id, SUM(t.revenue) AS revenue, COUNT(*) AS line_count
FROM retail_txns t JOIN store_directory s ON t.store_id = s.store_id
GROUP BY ROLLUP (s.region, s.country, s.store_id)
"""


def top_bottom_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst label by revenue for category, payment method, country, status."""
    return metrics.top_bottom(retail(spark, data_dir),
                              ["category", "payment_method", "country", "status"], "revenue")


TOP_BOTTOM_CATEGORY_SQL = " UNION ALL ".join(f"""
SELECT * FROM (WITH g AS (SELECT {d} AS label, SUM(revenue) AS v FROM retail_txns
                          WHERE {d} IS NOT NULL GROUP BY {d} HAVING SUM(revenue) IS NOT NULL)
  SELECT '{d}' AS dimension,
         (SELECT label FROM g ORDER BY v DESC, label LIMIT 1) AS top_label,
         (SELECT v FROM g ORDER BY v DESC, label LIMIT 1) AS top_value,
         (SELECT label FROM g ORDER BY v ASC, label LIMIT 1) AS bottom_label,
         (SELECT v FROM g ORDER BY v ASC, label LIMIT 1) AS bottom_value,
         (SELECT COUNT(*) FROM g) AS n_labels)""" for d in ["category", "payment_method", "country", "status"])


def distinct_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders, customers, products, categories, countries and stores."""
    return metrics.distinct_counts(retail(spark, data_dir), ENTITY_COLUMNS)


DISTINCT_ENTITY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_count FROM retail_txns"
    for c in ENTITY_COLUMNS)


# ---------------------------------------------------------------- KPI pack

def retail_kpi_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline retail KPIs in one row."""
    return kpis.kpi_pack(retail(spark, data_dir), revenue="revenue", price="unit_price",
                         quantity="quantity", order="order_ref", customer="customer_ref",
                         product="product_ref", category="category", country="country",
                         profit="profit")


RETAIL_KPI_PACK_SQL = """
SELECT SUM(revenue) AS total_revenue, AVG(revenue) AS avg_transaction_value,
       MIN(revenue) AS min_revenue, MAX(revenue) AS max_revenue,
       SUM(unit_price * quantity)::DOUBLE AS computed_revenue,
       COUNT(DISTINCT order_ref) AS orders, COUNT(DISTINCT customer_ref) AS customers,
       COUNT(DISTINCT product_ref) AS products, COUNT(DISTINCT category) AS categories,
       COUNT(DISTINCT country) AS countries,
       SUM(revenue) / NULLIF(COUNT(DISTINCT order_ref), 0) AS avg_order_value,
       SUM(quantity)::DOUBLE / NULLIF(COUNT(DISTINCT order_ref), 0) AS avg_basket_size,
       AVG(unit_price) AS avg_unit_price,
       (SELECT COUNT(*) FROM (SELECT customer_ref FROM retail_txns
          WHERE customer_ref IS NOT NULL AND order_ref IS NOT NULL
          GROUP BY customer_ref HAVING COUNT(DISTINCT order_ref) > 1)) AS repeat_customers,
       SUM(profit)::DOUBLE AS total_profit,
       SUM(CASE WHEN revenue >= 0 THEN revenue END) AS gross_sales
FROM retail_txns
"""


def latest_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the newest calendar month."""
    return kpis.latest_month(retail(spark, data_dir), time="order_ts", revenue="revenue")


LATEST_MONTH_REVENUE_SQL = """
SELECT strftime(order_ts, '%Y-%m') AS period, SUM(revenue) AS revenue, COUNT(*) AS line_count
FROM retail_txns WHERE order_ts >= TIMESTAMP '1901-01-01'
GROUP BY 1 ORDER BY 1 DESC LIMIT 1
"""


def latest_day_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and revenue of the newest day."""
    return kpis.latest_day_orders(retail(spark, data_dir), time="order_ts", order="order_ref",
                                  revenue="revenue")


LATEST_DAY_ORDERS_SQL = """
SELECT CAST(order_ts AS DATE) AS day, COUNT(DISTINCT order_ref) AS orders, SUM(revenue) AS revenue
FROM retail_txns WHERE order_ts >= TIMESTAMP '1901-01-01'
GROUP BY 1 ORDER BY 1 DESC LIMIT 1
"""


def top_category_and_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category and the product with the highest revenue."""
    df = retail(spark, data_dir)
    return (kpis.top_label(df, "category", "category", "revenue")
            .unionByName(kpis.top_label(df, "product", "product_ref", "revenue")))


TOP_CATEGORY_AND_PRODUCT_SQL = """
SELECT * FROM (SELECT 'category' AS kind, category AS label, SUM(revenue) AS value FROM retail_txns
               WHERE category IS NOT NULL GROUP BY category
               ORDER BY value DESC NULLS LAST, label LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'product' AS kind, product_ref AS label, SUM(revenue) AS value FROM retail_txns
               WHERE product_ref IS NOT NULL GROUP BY product_ref
               ORDER BY value DESC NULLS LAST, label LIMIT 1)
"""


def month_over_month_growth(spark: SparkSession, data_dir: str,
                            as_of: str | None = None) -> DataFrame:
    """As-of month revenue against the previous month."""
    return kpis.month_over_month(retail(spark, data_dir), time="order_ts", revenue="revenue",
                                 as_of=as_of)


MONTH_OVER_MONTH_GROWTH_SQL = """
WITH v AS (SELECT * FROM retail_txns WHERE order_ts >= TIMESTAMP '1901-01-01'),
a AS (SELECT MAX(order_ts) AS as_of FROM v),
s AS (SELECT
  SUM(CASE WHEN order_ts >= date_trunc('month', a.as_of) AND order_ts <= a.as_of THEN revenue END) AS cur,
  SUM(CASE WHEN order_ts >= date_trunc('month', a.as_of) - INTERVAL 1 MONTH
            AND order_ts < date_trunc('month', a.as_of) THEN revenue END) AS prv
  FROM v, a)
SELECT a.as_of, strftime(a.as_of, '%Y-%m') AS current_month, cur AS current_revenue,
       prv AS previous_revenue, (cur - prv) / NULLIF(prv, 0) * 100 AS growth_pct
FROM s, a
"""


def retail_ratio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight, discount, margin and per-unit ratios plus average rating."""
    return kpis.ratio_kpis(retail(spark, data_dir), revenue="revenue", freight="freight",
                           discount="discount", profit="profit", cost="cost",
                           quantity="quantity", rating="rating")


RETAIL_RATIO_KPIS_SQL = """
SELECT SUM(freight) / NULLIF(SUM(revenue), 0) AS freight_ratio,
       SUM(discount) / NULLIF(SUM(revenue), 0) AS discount_ratio,
       SUM(profit) / NULLIF(SUM(revenue), 0) AS profit_margin,
       (SUM(revenue) - SUM(cost)) / NULLIF(SUM(revenue), 0) AS gross_margin,
       SUM(revenue) / NULLIF(SUM(quantity), 0) AS revenue_per_unit,
       AVG(rating) AS avg_rating
FROM retail_txns
"""


def revenue_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store x month grid of revenue, orders, units and lines, written partitioned by period."""
    grid = kpis.store_month_grid(retail(spark, data_dir), store="store_id", time="order_ts",
                                 revenue="revenue", order="order_ref", quantity="quantity")
    path = output_path(spark, data_dir, "revenue_by_store_month")
    grid.write.mode("overwrite").partitionBy("period").parquet(path)
    return spark.read.parquet(path).select("store_id", "period", "revenue", "orders",
                                           "units", "lines")


REVENUE_BY_STORE_MONTH_SQL = """
SELECT store_id, strftime(order_ts, '%Y-%m') AS period, SUM(revenue) AS revenue,
       COUNT(DISTINCT order_ref) AS orders, SUM(quantity)::BIGINT AS units, COUNT(*) AS lines
FROM retail_txns WHERE order_ts >= TIMESTAMP '1901-01-01' GROUP BY 1, 2
"""


def regional_runner_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second country by revenue and its gap to the leader."""
    return kpis.runner_up(retail(spark, data_dir), dimension="country", revenue="revenue")


REGIONAL_RUNNER_UP_SQL = """
WITH g AS (SELECT country, SUM(revenue) AS value FROM retail_txns WHERE country IS NOT NULL
           GROUP BY country),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY value DESC NULLS LAST, country) AS rk FROM g)
SELECT b.country, b.value, a.country AS leader, (a.value - b.value) / NULLIF(a.value, 0) * 100 AS gap_pct
FROM r a JOIN r b ON a.rk = 1 AND b.rk = 2
"""


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of repeat customers overall and per country."""
    return kpis.repeat_rate_by(retail(spark, data_dir), customer="customer_ref",
                               order="order_ref", scope="country")


REPEAT_PURCHASE_RATE_SQL = """
WITH r AS (SELECT * FROM retail_txns WHERE customer_ref IS NOT NULL AND order_ref IS NOT NULL),
c AS (SELECT country, customer_ref, COUNT(DISTINCT order_ref) AS n FROM r GROUP BY 1, 2),
a AS (SELECT customer_ref, COUNT(DISTINCT order_ref) AS n FROM r GROUP BY 1)
SELECT 'COUNTRY' AS country_scope, country, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE n > 1) AS repeat_customers,
       COUNT(*) FILTER (WHERE n > 1)::DOUBLE / COUNT(*) AS repeat_rate
FROM c GROUP BY country
UNION ALL
SELECT 'ALL', NULL, COUNT(*), COUNT(*) FILTER (WHERE n > 1),
       COUNT(*) FILTER (WHERE n > 1)::DOUBLE / NULLIF(COUNT(*), 0) FROM a
"""


def baseline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country baseline of revenue, orders, customers, return rate, margin, order value."""
    return kpis.segment_baseline(retail(spark, data_dir), segment="country", revenue="revenue",
                                 order="order_ref", customer="customer_ref", status="status",
                                 profit="profit")


BASELINE_TOTALS_SQL = """
SELECT country, SUM(revenue) AS revenue, COUNT(DISTINCT order_ref) AS orders,
       COUNT(DISTINCT customer_ref) AS customers,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'returned')::DOUBLE / COUNT(*) AS return_rate,
       SUM(profit) / NULLIF(SUM(revenue), 0) AS margin,
       SUM(revenue) / NULLIF(COUNT(DISTINCT order_ref), 0) AS order_value
FROM retail_txns GROUP BY country
"""


# ---------------------------------------------------------------- time series

def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue series."""
    return timeseries.monthly_series(retail(spark, data_dir), "order_ts", "revenue")


MONTHLY_TREND_SQL = MONTHLY_SQL


def raw_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per raw ship_date text with placeholders removed."""
    return timeseries.raw_time_trend(retail(spark, data_dir), "ship_date", "revenue")


RAW_TIME_TREND_SQL = """
SELECT ship_date AS time_value, SUM(revenue) AS value, COUNT(*) AS line_count
FROM retail_txns
WHERE ship_date IS NOT NULL AND lower(trim(ship_date)) NOT IN ('', 'none', 'null', 'nan', 'nat')
GROUP BY ship_date
"""


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month percent change of revenue."""
    return timeseries.period_change(monthly_trend(spark, data_dir))


PERIOD_CHANGE_SQL = f"""
WITH s AS ({MONTHLY_SQL})
SELECT period, value,
       ROUND((value - LAG(value) OVER w) / NULLIF(LAG(value) OVER w, 0) * 100, 2) AS change_pct
FROM s WINDOW w AS (ORDER BY period)
"""


def growth_decline_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with more than 5 % growth or decline."""
    return timeseries.growth_decline(period_change(spark, data_dir), 5.0)


GROWTH_DECLINE_PERIODS_SQL = f"""
SELECT period, value, change_pct,
       CASE WHEN change_pct > 5 THEN 'growth' ELSE 'decline' END AS kind
FROM ({PERIOD_CHANGE_SQL}) WHERE change_pct > 5 OR change_pct < -5
"""

TREND_MEASURES = ["revenue", "quantity", "profit"]


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the monthly series of revenue, quantity and profit."""
    return timeseries.trend_summary(retail(spark, data_dir), "order_ts", TREND_MEASURES)


TREND_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS measure, COUNT(*) AS points, arg_max(value, period) AS latest,
       MIN(value) AS min, MAX(value) AS max, AVG(value) AS avg,
       COUNT(*) FILTER (WHERE value > prev) AS up_count,
       COUNT(*) FILTER (WHERE value < prev) AS down_count,
       CASE WHEN COUNT(*) FILTER (WHERE value > prev) > COUNT(*) FILTER (WHERE value < prev) THEN 'up'
            WHEN COUNT(*) FILTER (WHERE value > prev) < COUNT(*) FILTER (WHERE value < prev) THEN 'down'
            ELSE 'flat' END AS direction
FROM (SELECT period, value, LAG(value) OVER (ORDER BY period) AS prev
      FROM (SELECT strftime(order_ts, '%Y-%m') AS period, SUM({m})::DOUBLE AS value
            FROM retail_txns WHERE order_ts >= TIMESTAMP '1901-01-01' GROUP BY 1))"""
    for m in TREND_MEASURES)


def rolling_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with trailing 7, 30, 90 and 365-day sums."""
    daily = timeseries.daily_series(retail(spark, data_dir), "order_ts", "revenue")
    return timeseries.rolling_day_windows(daily)


ROLLING_DAY_WINDOWS_SQL = """
WITH d AS (SELECT CAST(order_ts AS DATE) AS day, COALESCE(SUM(revenue), 0)::DOUBLE AS value
           FROM retail_txns WHERE order_ts >= TIMESTAMP '1901-01-01' GROUP BY 1)
SELECT day, value,
  SUM(value) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS sum_7d,
  SUM(value) OVER (ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS sum_30d,
  SUM(value) OVER (ORDER BY day RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW) AS sum_90d,
  SUM(value) OVER (ORDER BY day RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW) AS sum_365d
FROM d
"""


def trailing_three_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-point mean of monthly revenue."""
    return timeseries.trailing_mean(monthly_trend(spark, data_dir), 3)


TRAILING_THREE_MEAN_SQL = f"""
SELECT period, value, AVG(value) OVER (ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean3
FROM ({MONTHLY_SQL})
"""


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lines whose revenue lies furthest from the mean (|z| >= 2)."""
    return timeseries.zscore_anomalies(retail(spark, data_dir), measure="revenue",
                                       time="order_ts", key="txn_line_id")


ZSCORE_ANOMALIES_SQL = """
WITH v AS (SELECT txn_line_id, order_ts, revenue FROM retail_txns
           WHERE revenue IS NOT NULL AND NOT isnan(revenue) AND NOT isinf(revenue)),
s AS (SELECT COUNT(*) AS n, AVG(revenue) AS mean, STDDEV_POP(revenue) AS sd FROM v),
z AS (SELECT v.*, (revenue - mean) / sd AS z, mean FROM v, s WHERE n >= 5 AND sd > 0),
k AS (SELECT * FROM z WHERE ABS(z) >= 2
      ORDER BY ABS(z) DESC, order_ts ASC NULLS LAST, txn_line_id LIMIT 5)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ABS(z) DESC, order_ts ASC NULLS LAST, txn_line_id) AS INTEGER) AS rank,
       txn_line_id, order_ts, revenue, z,
       CASE WHEN z > 0 THEN 'SPIKE' ELSE 'DIP' END AS kind,
       CASE WHEN ABS(z) >= 3 THEN 'CRITICAL' WHEN ABS(z) >= 2.5 THEN 'HIGH' ELSE 'WARNING' END AS severity,
       (revenue - mean) * 100.0 / NULLIF(mean, 0) AS pct_off_mean,
       LEAST(0.99, GREATEST(0.5, ABS(z) / 4)) AS confidence
FROM k
"""


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months labelled HIGH, LOW or NORMAL against mean +- 2 sample sd."""
    return timeseries.monthly_anomalies(monthly_trend(spark, data_dir), 2.0)


MONTHLY_ANOMALIES_SQL = f"""
WITH s AS ({MONTHLY_SQL}), st AS (SELECT AVG(value) AS mean, STDDEV_SAMP(value) AS sd FROM s)
SELECT period, value, mean, sd,
       CASE WHEN sd IS NULL OR value IS NULL THEN 'NORMAL' WHEN value > mean + 2 * sd THEN 'HIGH'
            WHEN value < mean - 2 * sd THEN 'LOW' ELSE 'NORMAL' END AS label
FROM s, st
"""


def anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample sd and two-sigma bounds per measure."""
    return timeseries.thresholds(retail(spark, data_dir), RETAIL_MEASURES, 2.0)


ANOMALY_THRESHOLDS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, AVG({m}) AS mean, STDDEV_SAMP({m}) AS sd, "
    f"AVG({m}) - 2 * STDDEV_SAMP({m}) AS lower, AVG({m}) + 2 * STDDEV_SAMP({m}) AS upper "
    f"FROM retail_txns" for m in RETAIL_MEASURES)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of line revenue."""
    return timeseries.histogram(retail(spark, data_dir), "revenue", 10)


VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT revenue AS x FROM retail_txns
           WHERE revenue IS NOT NULL AND NOT isnan(revenue) AND NOT isinf(revenue)),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 10 AS w FROM v),
c AS (SELECT CASE WHEN hi = lo THEN 0 ELSE LEAST(CAST(FLOOR((x - lo) / w) AS INTEGER), 9) END AS bin,
             COUNT(*) AS n FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS bin_start, lo + g.bin * w + w AS bin_end,
       COALESCE(n, 0) AS count
FROM range(10) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""


def anomaly_rate_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk level from the share of two-sigma revenue outliers."""
    rate = timeseries.anomaly_rate(retail(spark, data_dir), "revenue", 2.0)
    p = F.col("rate_pct")
    return rate.withColumn("risk", F.when(p > 5, "high").when(p > 2, "medium").otherwise("low"))


ANOMALY_RATE_OUTLOOK_SQL = """
WITH v AS (SELECT revenue AS x FROM retail_txns
           WHERE revenue IS NOT NULL AND NOT isnan(revenue) AND NOT isinf(revenue)),
s AS (SELECT AVG(x) AS m, STDDEV_POP(x) AS sd FROM v),
a AS (SELECT COUNT(*) AS rows,
             COUNT(*) FILTER (WHERE sd > 0 AND ABS((x - m) / sd) >= 2) AS anomalies FROM v, s)
SELECT rows, anomalies, 100.0 * anomalies / NULLIF(rows, 0) AS rate_pct,
       CASE WHEN 100.0 * anomalies / NULLIF(rows, 0) > 5 THEN 'high'
            WHEN 100.0 * anomalies / NULLIF(rows, 0) > 2 THEN 'medium' ELSE 'low' END AS risk
FROM a
"""


def series_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of chart rows kept and dropped for bad labels or non-finite values."""
    df = retail(spark, data_dir)
    label, value = F.col("category"), F.col("revenue")
    stripped = F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))
    bad_label = label.isNull() | stripped.isin(LABEL_PLACEHOLDERS)
    bad_value = value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(~bad_label & ~bad_value, 1)).alias("rows_kept"),
        F.count(F.when(bad_label, 1)).alias("dropped_label"),
        F.count(F.when(~bad_label & bad_value, 1)).alias("dropped_value"))


SERIES_CLEANING_SQL = """
WITH t AS (SELECT category IS NULL OR lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))
                    IN ('', 'undefined', 'null', 'nan') AS bad_label,
                  revenue IS NULL OR isnan(revenue) OR isinf(revenue) AS bad_value
           FROM retail_txns)
SELECT COUNT(*) AS rows_in, COUNT(*) FILTER (WHERE NOT bad_label AND NOT bad_value) AS rows_kept,
       COUNT(*) FILTER (WHERE bad_label) AS dropped_label,
       COUNT(*) FILTER (WHERE NOT bad_label AND bad_value) AS dropped_value
FROM t
"""



# ---------------------------------------------------------------- data-entry checks

PRICE_ERROR_FACTOR = 50.0


def price_keying_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines priced at least 50 times the current catalogue list price of their product.

    Such prices are keying errors (for example cents typed as units); the
    suspected scale is the power of ten nearest to the price ratio. The
    catalogue side is one row per product and is broadcast after a size check.
    """
    from bizspark.functions.joins import bounded_broadcast, one_per_key

    catalog = (read_table(spark, data_dir, "product_catalog").where(F.col("catalog_version") == 2)
               .select("product_ref", "list_price").where(F.col("list_price") > 0))
    lines = retail(spark, data_dir).where(F.col("unit_price").isNotNull() & F.col("product_ref").isNotNull())
    j = lines.join(bounded_broadcast(one_per_key(catalog, "product_ref")), "product_ref")
    factor = F.col("unit_price") / F.col("list_price")
    return (j.where(factor >= PRICE_ERROR_FACTOR)
            .select("txn_line_id", "product_ref", "unit_price", "list_price", factor.alias("factor"),
                    F.pow(F.lit(10.0), F.round(F.log10(factor))).alias("suspected_scale")))


PRICE_KEYING_ERRORS_SQL = """
SELECT t.txn_line_id, t.product_ref, t.unit_price, p.list_price, t.unit_price / p.list_price AS factor,
       POW(10.0, ROUND(LOG10(t.unit_price / p.list_price))) AS suspected_scale
FROM retail_txns t JOIN product_catalog p ON p.catalog_version = 2 AND p.product_ref = t.product_ref
WHERE p.list_price > 0 AND t.unit_price / p.list_price >= 50
"""

LATE_AFTER_DAYS = 7.0


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: lines, lines ingested more than seven days after the order, lag quantiles.

    Lag is ingested_at - order_ts in days. Quantiles are Greenwald-Khanna
    sketches (rank error 1/10000 of the month's lines), so a month with any
    number of lines is summarised in bounded memory.
    """
    df = retail(spark, data_dir).where(valid_time("order_ts"))
    lag = (F.unix_micros(F.col("ingested_at").cast("timestamp"))
           - F.unix_micros(F.col("order_ts").cast("timestamp"))) / 86_400_000_000.0
    return (df.groupBy(month_label("order_ts").alias("period"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(lag > LATE_AFTER_DAYS, 1)).alias("late_lines"),
                 F.percentile_approx(lag, [0.5, 0.9], 10000).alias("q"), F.max(lag).alias("max_lag_days"))
            .select("period", "lines", "late_lines",
                    (F.col("late_lines") / F.col("lines")).alias("late_share"),
                    F.col("q")[0].alias("median_lag_days"), F.col("q")[1].alias("p90_lag_days"),
                    "max_lag_days"))


INGESTION_LAG_COUNTS_SQL = """
SELECT strftime(order_ts, '%Y-%m') AS period, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(order_ts) > 7 * 86400000000) AS late_lines,
       MAX((epoch_us(ingested_at) - epoch_us(order_ts)) / 86400000000.0) AS max_lag_days
FROM retail_txns WHERE order_ts >= TIMESTAMP '1901-01-01' GROUP BY 1
"""


IMPACT_DIMENSIONS = ["category", "payment_method", "country", "status"]


def dimension_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five labels by revenue for each of several dimensions, stacked."""
    df = retail(spark, data_dir)
    parts = [metrics.breakdown(df, d, "revenue", "SUM", 5).select(F.lit(d).alias("dimension"), "*")
             for d in IMPACT_DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def average_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """AVG(a) / AVG(b) for every ordered pair of the retail measures."""
    return metrics.ratio_of_averages(retail(spark, data_dir), RETAIL_MEASURES)


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: number of labels, revenue total, top label share and top-three share (%)."""
    df = retail(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label"))
                      for d in IMPACT_DIMENSIONS])
    sums = (df.select(F.inline(pairs), "revenue").groupBy("dimension", "label")
            .agg(F.sum("revenue").alias("v")))
    w = Window.partitionBy("dimension").orderBy(F.col("v").desc_nulls_last(), F.col("label").asc_nulls_last())
    ranked = sums.withColumn("rk", F.row_number().over(w))
    return ranked.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("categories"), F.sum("v").alias("total"),
        (F.max(F.when(F.col("rk") == 1, F.col("v"))) * 100.0 / F.sum("v")).alias("top_share_pct"),
        (F.sum(F.when(F.col("rk") <= 3, F.col("v"))) * 100.0 / F.sum("v")).alias("concentration_pct"))


def driver_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue drivers by category scored: impact = min(100, 2 x share %), trend by share above 25 %.

    Each driver row also names the measure most strongly correlated with
    revenue and whether it reinforces (r > 0) or offsets revenue.
    """
    df = retail(spark, data_dir)
    drivers = metrics.driver_attribution(df, "category", "revenue", 5)
    corr = metrics.measure_correlations(df, RETAIL_MEASURES).where(
        (F.col("measure_a") == "revenue") | (F.col("measure_b") == "revenue")).select(
        F.when(F.col("measure_a") == "revenue", F.col("measure_b")).otherwise(F.col("measure_a")).alias("m"), "r")
    best = one_row(corr.agg(F.max_by(F.struct("m", "r"), F.abs(F.col("r"))).alias("b")))["b"]
    return drivers.select(
        "rank", "label", "value", "share_pct",
        F.least(F.lit(100.0), 2 * F.col("share_pct")).alias("impact_score"),
        F.when(F.col("share_pct") > 25, "dominant").otherwise("contributing").alias("trend"),
        best["m"].alias("linked_measure"), best["r"].alias("linked_r"),
        F.when(best["r"] > 0, "reinforcing").otherwise("offsetting").alias("relation"))


# Default aggregate and unit of a measure by its name, first match wins.
MEASURE_DEFAULTS = [("price", "AVG", "currency"), ("rating", "AVG", "score"), ("discount", "SUM", "currency"),
                    ("revenue", "SUM", "currency"), ("cost", "SUM", "currency"), ("profit", "SUM", "currency"),
                    ("freight", "SUM", "currency"), ("quantity", "SUM", "units")]


def measure_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default aggregate per measure column by its name, with unit and the aggregated value."""
    df = retail(spark, data_dir)
    cols = [c for c in RETAIL_MEASURES + ["rating"]]
    chosen = []
    for c in cols:
        agg, unit = next(((a, u) for frag, a, u in MEASURE_DEFAULTS if frag in c), ("SUM", None))
        chosen.append((c, agg, unit))
    wide = df.agg(*[(F.avg(c) if a == "AVG" else F.sum(c)).cast("double").alias(c) for c, a, _ in chosen])
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.lit(a).alias("aggregate"),
                              F.lit(u).cast("string").alias("unit"), F.col(c).alias("value")) for c, a, u in chosen])
    return wide.select(F.inline(rows))


DIMENSION_IMPACT_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{d}' AS dimension, label, value, row_count,
       CAST(ROW_NUMBER() OVER (ORDER BY value DESC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {d} AS label, SUM(revenue) AS value, COUNT(*) AS row_count FROM retail_txns GROUP BY {d})
ORDER BY value DESC NULLS LAST, label ASC NULLS LAST LIMIT 5)""" for d in IMPACT_DIMENSIONS)

DISTRIBUTION_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{d}' AS dimension, COUNT(*) AS categories, SUM(v) AS total,
       MAX(CASE WHEN rk = 1 THEN v END) * 100.0 / SUM(v) AS top_share_pct,
       SUM(CASE WHEN rk <= 3 THEN v END) * 100.0 / SUM(v) AS concentration_pct
FROM (SELECT v, ROW_NUMBER() OVER (ORDER BY v DESC NULLS LAST, label ASC NULLS LAST) AS rk
      FROM (SELECT {d} AS label, SUM(revenue) AS v FROM retail_txns GROUP BY {d}))""" for d in IMPACT_DIMENSIONS)

MEASURE_DEFAULTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS measure, '{a}' AS aggregate, {repr(u) if u else 'NULL'} AS unit, "
    f"{'AVG' if a == 'AVG' else 'SUM'}({c})::DOUBLE AS value FROM retail_txns"
    for c, a, u in [(c, *next(((a, u) for frag, a, u in MEASURE_DEFAULTS if frag in c), ("SUM", None)))
                    for c in RETAIL_MEASURES + ["rating"]])


# Status spellings that mean the same status (compared trimmed and lower-cased).
STATUS_SYNONYMS = {"canceled": "cancelled"}


def status_harmonisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored status text with its canonical status and line count.

    Canonical = trimmed, lower-cased, with spelling variants merged; blank
    text maps to null. The mapping is a grouped aggregate on the raw value,
    so its size is the number of distinct spellings, not of lines.
    """
    raw = retail(spark, data_dir).groupBy(F.col("status").alias("raw_status")).agg(
        F.count(F.lit(1)).alias("lines"))
    key = F.lower(F.trim(F.col("raw_status")))
    canon = key
    for variant, name in STATUS_SYNONYMS.items():
        canon = F.when(key == variant, F.lit(name)).otherwise(canon)
    canon = F.when(key == "", None).otherwise(canon)
    out = raw.withColumn("canonical_status", canon)
    return out.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("canonical_status"))) \
        .select("raw_status", "canonical_status", "lines", "variants")


def category_harmonisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored category text with its canonical label and line count.

    Texts are grouped by their trimmed, Unicode-NFC, lower-cased form; the
    canonical label is the group's most frequent trimmed NFC spelling (ties by
    byte order); blank and 'N/A' map to null.
    """
    from bizspark.sources.curated import nfc

    raw = retail(spark, data_dir).groupBy(F.col("category").alias("raw_category")).agg(
        F.count(F.lit(1)).alias("lines"))
    spelled = raw.withColumn("spelling", nfc(F.trim(F.col("raw_category"))))
    spelled = spelled.withColumn("key", F.when((F.col("spelling") == "") | (F.lower("spelling") == "n/a"), None)
                                 .otherwise(F.lower(F.col("spelling"))))
    per_spelling = spelled.groupBy("key", "spelling").agg(F.sum("lines").alias("n"))
    best = per_spelling.where(F.col("key").isNotNull()).groupBy(F.col("key").alias("group_key")).agg(
        F.min(F.struct((-F.col("n")).alias("k"), F.col("spelling").alias("s")))["s"].alias("canonical_category"),
        F.count(F.lit(1)).alias("spellings"))
    return (spelled.join(best, spelled["key"] == best["group_key"], "left")
            .select("raw_category", "canonical_category", "lines",
                    F.coalesce(F.col("spellings"), F.lit(0)).cast("long").alias("spellings")))


def store_month_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store and month against the same month of the previous year.

    The store-month grid is aggregated once and joined to itself shifted by
    twelve months, so the comparison costs a join of the grid, not of the lines.
    """
    grid = (retail(spark, data_dir).where(valid_time("order_ts"))
            .groupBy("store_id", month_label("order_ts").alias("period"))
            .agg(F.sum("revenue").alias("revenue")))
    cur = grid.alias("cur")
    last_year = grid.select(F.col("store_id").alias("ly_store"), add_months_label("period", 12).alias("ly_period"),
                            F.col("revenue").alias("revenue_last_year"))
    j = cur.join(last_year, (F.col("cur.period") == F.col("ly_period"))
                 & F.col("cur.store_id").eqNullSafe(F.col("ly_store")), "left")
    return j.select("cur.store_id", "cur.period", "cur.revenue", "revenue_last_year",
                    (ratio(F.col("cur.revenue") - F.col("revenue_last_year"), "revenue_last_year") * 100.0)
                    .alias("change_pct"))


STORE_MONTH_YOY_SQL = """
WITH g AS (SELECT store_id, strftime(order_ts, '%Y-%m') AS period, SUM(revenue) AS revenue FROM retail_txns
           WHERE order_ts >= TIMESTAMP '1901-01-01' GROUP BY 1, 2)
SELECT a.store_id, a.period, a.revenue, b.revenue AS revenue_last_year,
       (a.revenue - b.revenue) / NULLIF(b.revenue, 0) * 100 AS change_pct
FROM g a LEFT JOIN g b ON a.store_id IS NOT DISTINCT FROM b.store_id
 AND strftime(strptime(a.period || '-01', '%Y-%m-%d') - INTERVAL 12 MONTH, '%Y-%m') = b.period
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by first order month: customers active k months later and the share retained.

    Lines are reduced to distinct (customer, month) pairs first, so a customer
    with a very large share of lines weighs one row per active month; the
    cohort of each customer is the minimum of its months.
    """
    active = (retail(spark, data_dir).where(valid_time("order_ts") & F.col("customer_ref").isNotNull())
              .select("customer_ref", month_label("order_ts").alias("period")).distinct())
    first = active.groupBy("customer_ref").agg(F.min("period").alias("cohort"))
    months = F.months_between(F.to_date(F.concat(F.col("period"), F.lit("-01"))),
                              F.to_date(F.concat(F.col("cohort"), F.lit("-01")))).cast("int")
    counts = (active.join(first, "customer_ref").withColumn("months_since", months)
              .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("customers")))
    size = counts.where(F.col("months_since") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    return counts.join(size, "cohort").select(
        "cohort", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_ref, strftime(order_ts, '%Y-%m') AS period FROM retail_txns
           WHERE order_ts >= TIMESTAMP '1901-01-01' AND customer_ref IS NOT NULL),
f AS (SELECT customer_ref, MIN(period) AS cohort FROM a GROUP BY 1),
c AS (SELECT cohort, CAST(datediff('month', strptime(cohort || '-01', '%Y-%m-%d'),
                                   strptime(period || '-01', '%Y-%m-%d')) AS INTEGER) AS months_since,
             COUNT(*) AS customers FROM a JOIN f USING (customer_ref) GROUP BY 1, 2)
SELECT c.cohort, c.months_since, c.customers, s.customers AS cohort_size, c.customers / s.customers AS retention
FROM c JOIN c s ON s.cohort = c.cohort AND s.months_since = 0
"""


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored category: lines, returned lines (status 'returned' or negative quantity) and return rate."""
    df = retail(spark, data_dir)
    returned = (F.lower(F.trim(F.col("status"))) == "returned") | (F.col("quantity") < 0)
    out = df.groupBy(F.col("category")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(returned, 1)).alias("returned_lines"),
        F.sum(F.when(returned, F.col("revenue"))).alias("returned_revenue"))
    return out.withColumn("return_rate", F.col("returned_lines") / F.col("lines"))


RETURNS_BY_CATEGORY_SQL = """
SELECT category, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'returned' OR quantity < 0) AS returned_lines,
       SUM(CASE WHEN lower(trim(status)) = 'returned' OR quantity < 0 THEN revenue END) AS returned_revenue,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'returned' OR quantity < 0)::DOUBLE / COUNT(*) AS return_rate
FROM retail_txns GROUP BY category
"""


def store_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, lines and average order value per store type and region.

    Lines are aggregated per store first (one row per store), then joined to
    the store directory and rolled up, so the join never sees raw lines.
    """
    per_store = (retail(spark, data_dir).where(F.col("store_id").isNotNull()).groupBy("store_id")
                 .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    orders = (retail(spark, data_dir).where(F.col("store_id").isNotNull() & F.col("order_ref").isNotNull())
              .select("store_id", "order_ref").distinct())
    stores = read_table(spark, data_dir, "store_directory").select("store_id", "store_type", "region")
    typed = per_store.join(bounded_broadcast(stores), "store_id")
    order_counts = (orders.join(bounded_broadcast(stores), "store_id")
                    .select("store_type", "region", "order_ref").distinct()
                    .groupBy("store_type", "region").agg(F.count(F.lit(1)).alias("orders")))
    out = (typed.groupBy("store_type", "region")
           .agg(F.countDistinct("store_id").alias("stores"), F.sum("revenue").alias("revenue"),
                F.sum("lines").alias("lines"))
           .join(order_counts, ["store_type", "region"], "left"))
    return out.select("store_type", "region", "stores", "revenue", "lines",
                      F.coalesce("orders", F.lit(0)).alias("orders"),
                      ratio("revenue", "orders").alias("avg_order_value"))


STORE_TYPE_PERFORMANCE_SQL = """
SELECT s.store_type, s.region, COUNT(DISTINCT t.store_id) AS stores, SUM(t.revenue) AS revenue,
       COUNT(*) AS lines, COUNT(DISTINCT t.order_ref) AS orders,
       SUM(t.revenue) / NULLIF(COUNT(DISTINCT t.order_ref), 0) AS avg_order_value
FROM retail_txns t JOIN store_directory s ON t.store_id = s.store_id
GROUP BY 1, 2
"""
