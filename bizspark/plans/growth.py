"""Where retail revenue can grow: opportunities, and products that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.functions.columns import finite, one_row
from bizspark.operators import metrics
from bizspark.plans.retail import GROWTH_DECLINE_PERIODS_SQL, growth_decline_periods
from bizspark.plans.whatif import ALERT_DIMENSIONS
from bizspark.sources.tables import read_table


def growth_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading segments that hold under 40 % of revenue, revenue spikes, and months of growth.

    A segment from 40 % on is a risk and left to the concentration alerts. Spikes are lines two
    standard deviations or more above the mean revenue.
    """
    df = read_table(spark, data_dir, "retail_txns")
    leading = metrics.driver_attribution_many(df, ALERT_DIMENSIONS, "revenue", 1).where("share_pct < 40").select(
        F.lit("leading_segment").alias("kind"), "dimension", "label", "share_pct", F.lit(None).cast("long").alias("occurrences"),
        F.lit("HIGH").alias("priority"))
    values = df.where(finite("revenue"))
    s = one_row(values.agg(F.count("*").alias("n"), F.avg("revenue").alias("mean"), F.stddev_pop("revenue").alias("sd")))
    spikes = values.where((s["n"] >= 5) & (s["sd"] > 0) & ((F.col("revenue") - s["mean"]) / s["sd"] >= 2))

    def counted(rows: DataFrame, kind: str, priority: str) -> DataFrame:
        null = F.lit(None)
        return rows.agg(F.count("*").alias("occurrences")).where("occurrences > 0").select(
            F.lit(kind).alias("kind"), null.cast("string").alias("dimension"), null.cast("string").alias("label"),
            null.cast("double").alias("share_pct"), "occurrences", F.lit(priority).alias("priority"))

    growth = growth_decline_periods(spark, data_dir).where("kind = 'growth'")
    return leading.union(counted(spikes, "spike", "HIGH")).union(counted(growth, "growth", "MEDIUM"))


GROWTH_OPPORTUNITIES_SQL = " UNION ALL ".join([f"""
SELECT 'leading_segment' AS kind, '{d}' AS dimension, label, share_pct, CAST(NULL AS BIGINT) AS occurrences, 'HIGH' AS priority
FROM (SELECT label, 100.0 * value / NULLIF(SUM(value) OVER (), 0) AS share_pct
      FROM (SELECT {d} AS label, SUM(revenue) AS value FROM retail_txns GROUP BY 1)
      ORDER BY value DESC NULLS LAST, label NULLS LAST LIMIT 1) WHERE share_pct < 40""" for d in ALERT_DIMENSIONS] + ["""
SELECT 'spike', NULL, NULL, NULL, COUNT(*), 'HIGH'
FROM retail_txns, (SELECT AVG(revenue) AS mean, STDDEV_POP(revenue) AS sd, COUNT(revenue) AS n FROM retail_txns)
WHERE n >= 5 AND sd > 0 AND (revenue - mean) / sd >= 2 HAVING COUNT(*) > 0""", f"""
SELECT 'growth', NULL, NULL, NULL, COUNT(*), 'MEDIUM' FROM ({GROWTH_DECLINE_PERIODS_SQL}) WHERE kind = 'growth' HAVING COUNT(*) > 0"""])


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in the same order, with support, confidence both ways, and lift.

    Returned lines don't count, and an order holds a product once. Orders of one product are
    set aside before orders are joined with themselves, since they hold no pair.
    """
    held = (read_table(spark, data_dir, "retail_txns").where("order_ref IS NOT NULL AND product_ref IS NOT NULL AND quantity > 0")
            .select("order_ref", "product_ref").distinct())
    orders = held.groupBy("order_ref").agg(F.count("*").alias("products"))
    total = one_row(orders.agg(F.count("*").cast("double").alias("n")))["n"]
    several = held.join(orders.where("products > 1").select("order_ref"), "order_ref")
    a = several.select("order_ref", F.col("product_ref").alias("product_a"))
    b = several.select("order_ref", F.col("product_ref").alias("product_b"))
    pairs = a.join(b, "order_ref").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    sold = held.groupBy("product_ref").agg(F.count("*").alias("n"))
    together = F.col("orders_together")
    return (pairs.join(sold.select(F.col("product_ref").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(sold.select(F.col("product_ref").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "orders_together", (together / total).alias("support"),
                    (together / F.col("n_a")).alias("confidence_ab"), (together / F.col("n_b")).alias("confidence_ba"),
                    (together / F.col("n_a") * total / F.col("n_b")).alias("lift")))


BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_ref, product_ref FROM retail_txns
           WHERE order_ref IS NOT NULL AND product_ref IS NOT NULL AND quantity > 0),
s AS (SELECT product_ref, COUNT(*) AS n FROM h GROUP BY 1), t AS (SELECT COUNT(DISTINCT order_ref) AS total FROM h),
p AS (SELECT a.product_ref AS product_a, b.product_ref AS product_b, COUNT(*) AS k
      FROM h a JOIN h b ON a.order_ref = b.order_ref AND a.product_ref < b.product_ref GROUP BY 1, 2)
SELECT product_a, product_b, k AS orders_together, k / total AS support, k / x.n AS confidence_ab, k / y.n AS confidence_ba,
       k / x.n * total / y.n AS lift
FROM p JOIN s x ON x.product_ref = product_a JOIN s y ON y.product_ref = product_b, t
"""
