"""What-if modelling: elasticity, lever screening, correlation propagation and lever scenarios.

Scenarios are a small list of parameter rows; they are attached to every
segment's baseline row with ``explode`` over an array literal, so the
simulation is column arithmetic on (segments x scenarios) rows with no join.
Baselines and correlations are single aggregates over the fact table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizspark.functions.columns import ratio
from bizspark.operators import metrics


def elasticity(df: DataFrame, *, price: str, quantity: str) -> DataFrame:
    """r of price and quantity and elasticity = clamp(-1.5 r, -3, -0.1), -1.25 when r is undefined."""
    x = F.when(F.col(price).isNotNull() & F.col(quantity).isNotNull(), F.col(price).cast("double"))
    y = F.when(F.col(price).isNotNull() & F.col(quantity).isNotNull(), F.col(quantity).cast("double"))
    r = F.when(F.count(x) >= 2, ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
    out = df.agg(r.alias("r"))
    e = F.when(F.col("r").isNull(), F.lit(-1.25)).otherwise(
        F.least(F.lit(-0.1), F.greatest(F.lit(-3.0), -1.5 * F.col("r"))))
    return out.select("r", e.alias("elasticity"))


def lever_screen(df: DataFrame, candidates: list[str], *, min_filled: float = 0.6,
                 min_sd: float = 1e-4, min_abs_r: float = 0.15, top_n: int = 10) -> DataFrame:
    """(lever, metric, r) for usable levers and the metrics they move.

    A lever is a candidate filled on at least ``min_filled`` of rows with a
    sample sd of at least ``min_sd``; every other candidate is a metric.
    Correlations use rows where both are non-null (pairs as rows, one pass).
    """
    fill = df.agg(F.count(F.lit(1)).alias("rows"), *[x for c in candidates for x in (
        F.count(F.col(c)).alias(f"{c}__n"), F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__sd"))])
    usable = fill.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("lever"),
        ((F.col(f"{c}__n") / F.col("rows") >= min_filled) & (F.col(f"{c}__sd") >= min_sd)).alias("ok"))
        for c in candidates])))
    corr = metrics.pair_correlations(df, list(combinations(candidates, 2)))
    both_ways = (corr.select(F.col("a").alias("lever"), F.col("b").alias("metric"), "r")
                 .unionByName(corr.select(F.col("b").alias("lever"), F.col("a").alias("metric"), "r")))
    kept = (both_ways.join(usable.where(F.col("ok")).select("lever"), "lever")
            .where(F.abs(F.col("r")) >= min_abs_r))
    w = Window.partitionBy("lever").orderBy(F.abs(F.col("r")).desc(), F.col("metric").asc())
    return (kept.withColumn("k", F.row_number().over(w)).where(F.col("k") <= top_n)
            .select("lever", "metric", "r"))


def metric_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean of each column as (metric, base) rows."""
    wide = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("base"))
                                          for c in columns])))


def propagated_change(df: DataFrame, screen: DataFrame, changes: dict[str, float],
                      candidates: list[str]) -> DataFrame:
    """Metric deltas: sum over changed levers paired with the metric of mean x change x r."""
    change = F.lit(None).cast("double")
    for lever, v in changes.items():
        change = F.when(F.col("lever") == lever, F.lit(v)).otherwise(change)
    moved = screen.where(F.col("lever").isin(list(changes))).withColumn("change", change)
    means = metric_means(df, candidates)
    j = moved.join(means, "metric")
    out = j.groupBy("metric").agg(F.first("base").alias("base"),
                                  F.sum(F.col("base") * F.col("change") * F.col("r")).alias("delta"))
    return out.select("metric", "base", "delta", (F.col("base") + F.col("delta")).alias("new_value"),
                      (ratio(F.col("delta"), "base") * 100.0).alias("change_pct"))


LEVERS = ["price", "marketing", "discount", "inventory", "shipping", "returns"]

# Assumptions where the tables have no figures. Percent of units sold per percent of a lever:
UNITS_PER_MARKETING = 0.10
UNITS_PER_INVENTORY = 0.05
UNITS_PER_SHIPPING = -0.05
# and shares of revenue: spent on marketing, on holding stock, given as discount, sent back.
MARKETING_SHARE = 0.05
STOCK_SHARE = 0.02
DISCOUNT_SHARE = 0.05
RETURN_SHARE = 0.05


def scenario_rows(scenarios: list[tuple[str, dict[str, float]]]) -> Column:
    """An array literal of scenario structs (name plus one percent change per lever)."""
    return F.array(*[F.struct(F.lit(name).alias("scenario"),
                              *[F.lit(float(p.get(k, 0.0))).alias(k) for k in LEVERS])
                     for name, p in scenarios])


def simulate(baseline: DataFrame, scenarios: list[tuple[str, dict[str, float]]],
             elasticity_col: Column) -> DataFrame:
    """What changes of six levers, in percent, do to each baseline row.

    ``baseline`` has revenue, volume (units), orders, customers, profit and shipping (cost).
    The levers set two factors. Units follow the price a buyer pays by the elasticity, and
    marketing, stock and shipping charges by fixed rates. Revenue per unit follows price,
    discounts and returns. Orders move with units at the same basket; half of a change in
    units comes from customers won or lost. Profit is revenue less the cost of the units and
    what the levers themselves cost. Null figures count as 0.
    """
    b = baseline.withColumn("s", F.explode(scenario_rows(scenarios)))
    lever = {k: F.col(f"s.{k}") / 100 for k in LEVERS}
    figure = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("revenue", "volume", "orders", "customers", "profit", "shipping")}
    paid = (1 + lever["price"]) * (1 - DISCOUNT_SHARE * lever["discount"]) - 1
    units = F.greatest(F.lit(-1.0), elasticity_col * paid + UNITS_PER_MARKETING * lever["marketing"]
                       + UNITS_PER_INVENTORY * lever["inventory"] + UNITS_PER_SHIPPING * lever["shipping"])
    revenue = figure["revenue"] * ((1 + units) * (1 + paid) * (1 - RETURN_SHARE * lever["returns"]) - 1)
    spent = figure["revenue"] * (MARKETING_SHARE * lever["marketing"] + STOCK_SHARE * lever["inventory"])
    profit = (revenue - (figure["revenue"] - figure["profit"]) * units - spent + figure["shipping"] * lever["shipping"])
    out = b.select(
        "*", F.col("s.scenario").alias("scenario"), revenue.alias("revenue_delta"), (figure["volume"] * units).alias("volume_delta"),
        (figure["orders"] * units).alias("orders_delta"), (figure["customers"] * units / 2).alias("customers_delta"),
        profit.alias("profit_delta"), F.coalesce(ratio(revenue * 100.0, "revenue"), F.lit(0.0)).alias("revenue_change_pct")).drop("s")
    loss = -ratio(F.col("profit_delta"), F.abs("profit"))
    return out.withColumns({
        "projected_revenue": F.col("revenue") + F.col("revenue_delta"),
        "projected_profit": F.col("profit") + F.col("profit_delta"),
        "risk_level": F.when(loss > 0.1, "HIGH").when(loss > 0, "MEDIUM").otherwise("LOW"),
    })
