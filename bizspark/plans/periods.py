"""Revenue by calendar period and against targets, and what kind of metric each column holds.

Constants ending in ``_SQL`` state the same result in plain SQL; the tests compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizspark.functions.columns import month_label, ratio, valid_time
from bizspark.operators.profile import KEY_PARTS, LABEL_PARTS
from bizspark.sources.tables import read_table

GRAINS = ["week", "quarter", "year"]
METRIC_TABLES = ["retail_txns", "product_catalog", "store_directory", "security_log", "audit_trail"]

# Families of metrics by whole words of a column's name, narrow ones first.
METRIC_FAMILIES = {
    "Duration": {"duration", "seconds", "minutes", "hours", "ms", "latency"},
    "Rate": {"rate", "ratio", "percent", "pct", "share"},
    "Score": {"score", "rating", "grade", "index"},
    "Price": {"price"},
    "Profit": {"profit", "margin", "earnings"},
    "Cost": {"cost", "freight", "expense", "fee", "tax"},
    "Revenue": {"revenue", "sales", "turnover"},
    "Count": {"count"},
    "Quantity": {"quantity", "qty", "units", "bytes", "volume"},
    "Value": {"value", "amount", "balance"},
}


def calendar_grain_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per week, quarter and year, with the change against the period before.

    Lines are summed per day once; the grains are sums of days.
    """
    days = (read_table(spark, data_dir, "retail_txns").where(valid_time("order_ts"))
            .groupBy(F.to_date("order_ts").alias("day")).agg(F.sum("revenue").alias("revenue"), F.count("*").alias("line_count")))
    starts = F.array(*[F.struct(F.lit(g).alias("grain"), F.to_date(F.date_trunc(g, "day")).alias("period_start")) for g in GRAINS])
    periods = (days.select(F.inline(starts), "revenue", "line_count").groupBy("grain", "period_start")
               .agg(F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count")))
    before = F.lag("revenue").over(Window.partitionBy("grain").orderBy("period_start"))
    return periods.withColumn("before", before).select(
        "grain", "period_start", "revenue", "line_count",
        (ratio(F.col("revenue") - F.col("before"), "before") * 100.0).alias("change_pct"))


CALENDAR_GRAIN_TREND_SQL = """
WITH v AS (SELECT CAST(order_ts AS DATE) AS d, revenue FROM retail_txns WHERE order_ts >= TIMESTAMP '1901-01-01'),
p AS (SELECT 'week' AS grain, CAST(date_trunc('week', d) AS DATE) AS period_start, revenue FROM v
      UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', d) AS DATE), revenue FROM v
      UNION ALL SELECT 'year', CAST(date_trunc('year', d) AS DATE), revenue FROM v),
s AS (SELECT grain, period_start, SUM(revenue) AS revenue, COUNT(*) AS line_count FROM p GROUP BY 1, 2),
l AS (SELECT *, LAG(revenue) OVER (PARTITION BY grain ORDER BY period_start) AS before FROM s)
SELECT grain, period_start, revenue, line_count, 100 * (revenue - before) / NULLIF(before, 0) AS change_pct FROM l
"""


def store_month_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual revenue per store and month, the target set last, and the gap between them."""
    actual = (read_table(spark, data_dir, "retail_txns").where(valid_time("order_ts"))
              .groupBy("store_id", month_label("order_ts").alias("month"))
              .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("actual_revenue")))
    target = (read_table(spark, data_dir, "store_targets").groupBy("store_id", "month")
              .agg(F.max_by("revenue_target", F.struct("set_at", "target_id")).alias("target_revenue")))
    both = actual.join(target, ["store_id", "month"], "full")
    revenue = F.coalesce("actual_revenue", F.lit(0.0))
    return both.select("store_id", "month", revenue.alias("actual_revenue"), "target_revenue",
                       (revenue - F.col("target_revenue")).alias("gap"))


STORE_MONTH_TARGETS_SQL = """
WITH a AS (SELECT store_id, strftime(order_ts, '%Y-%m') AS month, COALESCE(SUM(revenue), 0) AS revenue FROM retail_txns
           WHERE order_ts >= TIMESTAMP '1901-01-01' GROUP BY 1, 2),
t AS (SELECT store_id, month, revenue_target FROM store_targets
      QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, month ORDER BY set_at DESC, target_id DESC) = 1)
SELECT store_id, month, COALESCE(revenue, 0) AS actual_revenue, revenue_target AS target_revenue,
       COALESCE(revenue, 0) - revenue_target AS gap
FROM a FULL JOIN t USING (store_id, month)
"""


def metric_family(column: str) -> str | None:
    """Family of a numeric column by the words of its name; null for numbers that only name something."""
    words = column.lower().split("_")
    if words[-1] in KEY_PARTS or set(words) & set(LABEL_PARTS):
        return None
    return next((family for family, names in METRIC_FAMILIES.items() if names & set(words)), "Unknown")


def metric_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kind of business metric each numeric column of the workspace tables holds."""
    found = [(table, field.name, metric_family(field.name)) for table in METRIC_TABLES
             for field in read_table(spark, data_dir, table).schema if isinstance(field.dataType, T.NumericType)]
    return spark.createDataFrame([f for f in found if f[2]], "table_name string, column_name string, family string")
