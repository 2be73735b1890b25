"""What-if and alert jobs over the retail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark.functions.columns import ratio
from bizspark.operators import kpis, metrics, timeseries, whatif
from bizspark.sources.tables import read_table

LEVER_CANDIDATES = ["quantity", "unit_price", "discount", "freight", "revenue", "cost", "profit", "rating"]
DEFAULT_CHANGES = {"unit_price": 0.05, "discount": 0.10}


def _retail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_txns")


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price elasticity from the correlation of unit price and quantity."""
    return whatif.elasticity(_retail(spark, data_dir), price="unit_price", quantity="quantity")


PRICE_ELASTICITY_SQL = """
WITH s AS (SELECT CASE WHEN COUNT(*) >= 2 AND STDDEV_POP(unit_price) > 0 AND STDDEV_POP(quantity) > 0
                       THEN COVAR_POP(unit_price, quantity) / (STDDEV_POP(unit_price) * STDDEV_POP(quantity)) END AS r
           FROM retail_txns WHERE unit_price IS NOT NULL AND quantity IS NOT NULL)
SELECT r, CASE WHEN r IS NULL THEN -1.25 ELSE LEAST(-0.1, GREATEST(-3.0, -1.5 * r)) END AS elasticity FROM s
"""


def lever_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable levers and the metrics each moves (|r| >= 0.15, top ten per lever)."""
    return whatif.lever_screen(_retail(spark, data_dir), LEVER_CANDIDATES)


def _lever_sql() -> str:
    parts = []
    for a in LEVER_CANDIDATES:
        for b in LEVER_CANDIDATES:
            if a == b:
                continue
            parts.append(f"""
SELECT '{a}' AS lever, '{b}' AS metric,
       (SELECT CASE WHEN COUNT(*) >= 2 AND STDDEV_POP(x) > 0 AND STDDEV_POP(y) > 0
                    THEN COVAR_POP(x, y) / (STDDEV_POP(x) * STDDEV_POP(y)) END
        FROM (SELECT {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM retail_txns
              WHERE {a} IS NOT NULL AND {b} IS NOT NULL)) AS r,
       (SELECT COUNT({a})::DOUBLE / COUNT(*) >= 0.6 AND STDDEV_SAMP({a}::DOUBLE) >= 0.0001 FROM retail_txns) AS ok""")
    body = " UNION ALL ".join(parts)
    return f"""
SELECT lever, metric, r FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY lever ORDER BY ABS(r) DESC, metric) AS k
  FROM ({body}) WHERE ok AND ABS(r) >= 0.15) WHERE k <= 10"""


LEVER_SCREEN_SQL = _lever_sql()


def propagated_change(spark: SparkSession, data_dir: str,
                      changes: dict[str, float] | None = None) -> DataFrame:
    """Expected change of each metric when levers move (default price +5 %, discount +10 %)."""
    df = _retail(spark, data_dir)
    screen = whatif.lever_screen(df, LEVER_CANDIDATES)
    return whatif.propagated_change(df, screen, changes or DEFAULT_CHANGES, LEVER_CANDIDATES)


PROPAGATED_CHANGE_SQL = f"""
WITH s AS ({LEVER_SCREEN_SQL}),
c AS (SELECT * FROM (VALUES ('unit_price', 0.05), ('discount', 0.10)) t(lever, change)),
m AS ({' UNION ALL '.join(f"SELECT '{x}' AS metric, AVG({x}::DOUBLE) AS base FROM retail_txns" for x in LEVER_CANDIDATES)}),
d AS (SELECT s.metric, ANY_VALUE(m.base) AS base, SUM(m.base * c.change * s.r) AS delta
      FROM s JOIN c USING (lever) JOIN m USING (metric) GROUP BY s.metric)
SELECT metric, base, delta, base + delta AS new_value, 100.0 * delta / NULLIF(base, 0) AS change_pct FROM d
"""

SINGLE_LEVER_SCENARIOS = [(f"{lever}_plus_10", {lever: 10.0}) for lever in whatif.LEVERS]
# Preset plans: the percent that each lever moves.
PRESET_SCENARIOS = [
    ("optimistic", {"price": 2, "marketing": 10, "inventory": 5, "returns": -10}),
    ("base", {"price": 1}),
    ("cautious", {"price": -2, "marketing": -10, "discount": 10, "returns": 10}),
]


def _baselines(df: DataFrame) -> DataFrame:
    agg = [F.sum("revenue").alias("revenue"), F.sum("quantity").cast("double").alias("volume"),
           F.count_distinct("order_ref").alias("orders"), F.count_distinct("customer_ref").alias("customers"), F.sum("profit").alias("profit"),
           F.sum("freight").alias("shipping")]
    per_country = df.groupBy(F.col("country").alias("segment")).agg(*agg)
    overall = df.agg(*agg).select(F.lit("ALL").alias("segment"), "*")
    return overall.unionByName(per_country)


def what_if_levers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the six levers moved by +10 %, per country and overall, with risk labels."""
    df = _retail(spark, data_dir)
    e = whatif.elasticity(df, price="unit_price", quantity="quantity").select("elasticity").scalar()
    return whatif.simulate(_baselines(df), SINGLE_LEVER_SCENARIOS, e)


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimistic, base and cautious presets run through the lever model."""
    df = _retail(spark, data_dir)
    e = whatif.elasticity(df, price="unit_price", quantity="quantity").select("elasticity").scalar()
    return whatif.simulate(_baselines(df), PRESET_SCENARIOS, e)


ALERT_DIMENSIONS = ["category", "payment_method", "country"]


def concentration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimensions whose top segment holds at least 40 % of revenue."""
    top = metrics.driver_attribution_many(_retail(spark, data_dir), ALERT_DIMENSIONS, "revenue", 1)
    return top.where(F.col("share_pct") >= 40).select("dimension", "label", "share_pct")


CONCENTRATION_ALERTS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{d}' AS dimension, label, 100.0 * value / NULLIF(SUM(value) OVER (), 0) AS share_pct
  FROM (SELECT {d} AS label, SUM(revenue) AS value FROM retail_txns GROUP BY {d})
  ORDER BY value DESC NULLS LAST, label ASC NULLS LAST LIMIT 1) WHERE share_pct >= 40""" for d in ALERT_DIMENSIONS)


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and critical revenue anomalies."""
    z = timeseries.zscore_anomalies(_retail(spark, data_dir), measure="revenue", time="order_ts",
                                    key="txn_line_id")
    return z.where(F.col("severity").isin("HIGH", "CRITICAL")).select(
        "rank", "txn_line_id", "revenue", "z", "kind", "severity")


def _kpi_values(df: DataFrame) -> DataFrame:
    pack = kpis.kpi_pack(df, revenue="revenue", price="unit_price", quantity="quantity",
                         order="order_ref", customer="customer_ref", product="product_ref",
                         category="category", country="country", profit="profit")
    ratios = kpis.ratio_kpis(df, revenue="revenue", freight="freight", discount="discount",
                             profit="profit", cost="cost", quantity="quantity", rating="rating")
    rr = pack.select(ratio(F.col("repeat_customers").cast("double"), "customers").alias("v")).scalar()
    return ratios.select(rr.alias("repeat_rate"), "freight_ratio", "discount_ratio", "profit_margin")


# Alert rules on retail KPIs: (rule, KPI, comparison, threshold).
KPI_RULES = [("low_repeat_rate", "repeat_rate", "<", 0.30), ("high_freight", "freight_ratio", ">", 0.15),
             ("high_discount", "discount_ratio", ">", 0.10), ("low_margin", "profit_margin", "<", 0.10)]


def kpi_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail KPIs that cross fixed thresholds."""
    vals = _kpi_values(_retail(spark, data_dir))
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(k).alias("value"), F.lit(t).alias("threshold"),
                              (F.col(k) < t if op == "<" else F.col(k) > t).alias("fires"))
                     for rule, k, op, t in KPI_RULES])
    return vals.select(F.inline(rows)).where(F.coalesce(F.col("fires"), F.lit(False))).drop("fires")


def findings_digest(spark: SparkSession, data_dir: str, cap: int = 5) -> DataFrame:
    """Severity-labelled alerts, risks and opportunities, at most ``cap`` per kind, with counts.

    Alerts: concentration (high), revenue anomalies (their severity), KPI
    thresholds (medium). Risks: months of decline beyond 5 %. Opportunities:
    months of growth beyond 5 % and revenue spikes.
    """
    df = _retail(spark, data_dir)
    conc = concentration_alerts(spark, data_dir).select(
        F.lit("alert").alias("kind"), F.lit("high").alias("severity"),
        F.concat_ws(" ", F.lit("concentration in"), "dimension", F.coalesce("label", F.lit("(null)"))).alias("finding"),
        F.col("share_pct").alias("value"))
    z = timeseries.zscore_anomalies(df, measure="revenue", time="order_ts", key="txn_line_id")
    anom = z.select(F.when(F.col("kind") == "SPIKE", "opportunity").otherwise("alert").alias("kind"),
                    F.lower("severity").alias("severity"),
                    F.concat_ws(" ", F.lower("kind"), F.lit("on line"), F.col("txn_line_id").cast("string")).alias("finding"),
                    F.col("revenue").alias("value"))
    kpi = kpi_threshold_alerts(spark, data_dir).select(F.lit("alert").alias("kind"), F.lit("medium").alias("severity"),
                                                       F.col("rule").alias("finding"), "value")
    changes = timeseries.growth_decline(timeseries.period_change(
        timeseries.monthly_series(df, "order_ts", "revenue")), 5.0)
    trend = changes.select(F.when(F.col("kind") == "growth", "opportunity").otherwise("risk").alias("kind"),
                           F.lit("medium").alias("severity"),
                           F.concat_ws(" ", "kind", F.lit("in"), "period").alias("finding"),
                           F.col("change_pct").alias("value"))
    allf = conc.unionByName(anom).unionByName(kpi).unionByName(trend)
    sev_rank = F.when(F.col("severity") == "critical", 0).when(F.col("severity") == "high", 1) \
        .when(F.col("severity") == "medium", 2).otherwise(3)
    w = Window.partitionBy("kind").orderBy(sev_rank, F.abs(F.col("value")).desc_nulls_last(), "finding")
    counted = allf.withColumn("position", F.row_number().over(w)).withColumn(
        "kind_total", F.count(F.lit(1)).over(Window.partitionBy("kind")))
    return counted.where(F.col("position") <= cap).select("kind", "position", "severity", "finding", "value",
                                                          "kind_total")


KPI_THRESHOLD_ALERTS_SQL = """
WITH r AS (SELECT (SELECT COUNT(*) FROM (SELECT customer_ref FROM retail_txns
                    WHERE customer_ref IS NOT NULL AND order_ref IS NOT NULL
                    GROUP BY customer_ref HAVING COUNT(DISTINCT order_ref) > 1))::DOUBLE
                  / NULLIF(COUNT(DISTINCT customer_ref), 0) AS repeat_rate,
                  SUM(freight) / NULLIF(SUM(revenue), 0) AS freight_ratio,
                  SUM(discount) / NULLIF(SUM(revenue), 0) AS discount_ratio,
                  SUM(profit) / NULLIF(SUM(revenue), 0) AS profit_margin FROM retail_txns)
SELECT 'low_repeat_rate' AS rule, repeat_rate AS value, 0.30 AS threshold FROM r WHERE repeat_rate < 0.30
UNION ALL SELECT 'high_freight', freight_ratio, 0.15 FROM r WHERE freight_ratio > 0.15
UNION ALL SELECT 'high_discount', discount_ratio, 0.10 FROM r WHERE discount_ratio > 0.10
UNION ALL SELECT 'low_margin', profit_margin, 0.10 FROM r WHERE profit_margin < 0.10
"""


