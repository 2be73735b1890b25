"""Aggregations over one fact table: breakdowns, drivers, shares, correlations.

Every operator aggregates first and ranks afterwards, so the expensive part is a
partial (map-side) aggregate followed by one shuffle keyed on the group, and
the ranking runs on the small aggregated set. Top-n uses ``orderBy().limit()``,
which Spark plans as a per-partition top-n followed by a single merge; grand
totals are one-row scalar subqueries rather than windows over all rows, so no
step ever moves a whole table into one task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizspark.functions.columns import long_rows, ratio

AGGREGATES = {
    "SUM": F.sum, "AVG": F.avg, "MIN": F.min, "MAX": F.max, "COUNT": F.count,
}


def _rank_order(value: str = "value", label: str = "label") -> list[Column]:
    return [F.col(value).desc_nulls_last(), F.col(label).asc_nulls_last()]


def _number_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add 1..n in ``order``; only call on a small, already limited set."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def group_values(df: DataFrame, dimension: str, measure: str | None,
                 aggregate: str = "SUM") -> DataFrame:
    """label, value, row_count per group of ``dimension`` (null is one group)."""
    fn = AGGREGATES[aggregate.upper()]
    value = fn(F.col(measure)).cast("double") if measure else F.count(F.lit(1)).cast("double")
    return df.groupBy(F.col(dimension).alias("label")).agg(
        value.alias("value"), F.count(F.lit(1)).alias("row_count"))


def breakdown(df: DataFrame, dimension: str, measure: str | None,
              aggregate: str = "SUM", top_n: int = 10) -> DataFrame:
    """Top ``top_n`` groups by aggregated value: label, value, row_count, rank."""
    top = group_values(df, dimension, measure, aggregate).orderBy(*_rank_order()).limit(top_n)
    return _number_rows(top, _rank_order()).select("label", "value", "row_count", "rank")


def distribution_shares(df: DataFrame, dimension: str, measure: str,
                        top_n: int = 10) -> DataFrame:
    """Breakdown plus each group's percent of the shown rows only."""
    top = breakdown(df, dimension, measure, "SUM", top_n)
    shown = F.sum("value").over(Window.partitionBy())
    return top.select("label", "value",
                      F.round(ratio(F.col("value") * 100.0, shown), 2).alias("pct"), "rank")


def driver_attribution(df: DataFrame, dimension: str, measure: str,
                       top_n: int = 5, concentration_pct: float = 40.0) -> DataFrame:
    """Top drivers with share of the grand total, running share and a concentration flag.

    The grand total is a one-row scalar subquery over the aggregated groups, so
    the plan reuses the group aggregate instead of scanning twice.
    """
    groups = group_values(df, dimension, measure, "SUM")
    grand = groups.agg(F.sum("value")).scalar()
    top = groups.orderBy(*_rank_order()).limit(top_n)
    ranked = _number_rows(top, _rank_order())
    share = ratio(F.col("value") * 100.0, grand)
    by_rank = Window.orderBy("rank")
    out = (ranked.withColumn("share_pct", share)
           .withColumn("cumulative_pct",
                       F.sum("share_pct").over(by_rank.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("top_share", F.first("share_pct").over(
               by_rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    return out.select(
        F.col("rank").cast("int").alias("rank"), "label", "value", "share_pct", "cumulative_pct",
        F.coalesce(F.col("top_share") >= concentration_pct, F.lit(False)).alias("concentrated"))


def driver_attribution_many(df: DataFrame, dimensions: list[str], measure: str,
                            top_n: int = 5) -> DataFrame:
    """driver_attribution for several dimensions stacked, with a dimension column."""
    parts = [driver_attribution(df, d, measure, top_n)
             .select(F.lit(d).alias("dimension"), "*") for d in dimensions]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_comparison(df: DataFrame, dimension: str, measure: str,
                       top_n: int = 10) -> DataFrame:
    """Neighbouring ranks of the breakdown compared: 1 vs 2, 3 vs 4, ..."""
    top = breakdown(df, dimension, measure, "SUM", top_n)
    a = top.where(F.col("rank") % 2 == 1).select(
        ((F.col("rank") + 1) / 2).cast("int").alias("pair"),
        F.col("label").alias("segment_a"), F.col("value").alias("value_a"))
    b = top.where(F.col("rank") % 2 == 0).select(
        (F.col("rank") / 2).cast("int").alias("pair"),
        F.col("label").alias("segment_b"), F.col("value").alias("value_b"))
    pairs = a.join(b, "pair")
    diff = F.when(F.col("value_b") == 0, F.lit(0.0)).otherwise(
        F.round((F.col("value_a") - F.col("value_b")) / F.col("value_b") * 100.0, 2))
    return pairs.select(
        "pair", "segment_a", "segment_b", "value_a", "value_b", diff.alias("difference_pct"),
        F.when(F.col("value_a") >= F.col("value_b"), "a").otherwise("b").alias("winner"))


def strength(r: Column) -> Column:
    """'strong' from |r| 0.6, 'moderate' from 0.3, else 'weak'; null for null r."""
    return (F.when(r.isNull(), None).when(F.abs(r) >= 0.6, "strong")
            .when(F.abs(r) >= 0.3, "moderate").otherwise("weak"))


def pair_correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(a, b, n, r) for each pair: Pearson r over rows where both are non-null and not NaN.

    Each row is unpivoted into one (pair, x, y) row per pair and the pairs are
    aggregated as groups, so every pair's statistics use a small, code-generated
    aggregation buffer and the partial aggregate leaves one row per pair and task.
    """
    arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                             F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                    for a, b in pairs])
    long = df.select(F.inline(arr))
    both = F.col("x").isNotNull() & ~F.isnan("x") & F.col("y").isNotNull() & ~F.isnan("y")
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    stats = long.groupBy("a", "b").agg(F.count(x).alias("n"), F.covar_pop(x, y).alias("c"),
                                       F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"))
    r = F.when(F.col("n") >= 2, ratio(F.col("c"), F.col("sx") * F.col("sy")))
    return stats.select("a", "b", "n", r.alias("r"))


def measure_correlations(df: DataFrame, measures: list[str]) -> DataFrame:
    """Pearson r of every unordered pair of ``measures`` in a single pass."""
    out = pair_correlations(df, list(combinations(measures, 2)))
    return out.select(F.col("a").alias("measure_a"), F.col("b").alias("measure_b"), "n", "r",
                      strength(F.col("r")).alias("strength"))


def summary_stats(df: DataFrame, measures: list[str]) -> DataFrame:
    """total, average, minimum, maximum and value_count per measure, one pass."""
    aggs = []
    for m in measures:
        c = F.col(m).cast("double")
        aggs += [F.sum(c), F.avg(c), F.min(c), F.max(c), F.count(c)]
    wide = df.agg(*[a.alias(f"a{i}") for i, a in enumerate(aggs)])
    rows = F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(f"a{5*i}").alias("total"),
        F.col(f"a{5*i+1}").alias("average"), F.col(f"a{5*i+2}").alias("minimum"),
        F.col(f"a{5*i+3}").alias("maximum"), F.col(f"a{5*i+4}").alias("value_count"))
        for i, m in enumerate(measures)])
    return wide.select(F.inline(rows))


def derived_metrics(df: DataFrame, *, price: str, quantity: str, revenue: str, cost: str,
                    order: str) -> DataFrame:
    """Row-level derived metrics in one pass (sum of products, not product of sums)."""
    p, q, r, c = F.col(price), F.col(quantity), F.col(revenue), F.col(cost)
    unit = F.when(r.isNotNull() & q.isNotNull() & (q != 0), r / q)
    return df.agg(
        F.sum(F.when(p.isNotNull() & q.isNotNull(), p * q)).cast("double").alias("price_x_quantity"),
        F.sum(F.when(r.isNotNull() & c.isNotNull(), r - c)).alias("revenue_minus_cost"),
        F.avg(unit).alias("avg_unit_revenue"),
        ratio(F.sum(r), F.count(F.col(order))).alias("revenue_per_order_ref"),
        ratio(F.avg(r), F.avg(c)).alias("avg_ratio"),
    )


def ratio_of_averages(df: DataFrame, measures: list[str]) -> DataFrame:
    """AVG(a) / AVG(b) for every ordered pair of measures."""
    avgs = df.agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in measures])
    rows = F.array(*[F.struct(F.lit(a).alias("numerator"), F.lit(b).alias("denominator"),
                              ratio(F.col(a), F.col(b)).alias("ratio"))
                     for a in measures for b in measures if a != b])
    return avgs.select(F.inline(rows))


def top_bottom(df: DataFrame, dimensions: list[str], measure: str) -> DataFrame:
    """Best and worst label by summed measure for each dimension, one scan.

    The dimensions are unpivoted with ``inline`` so a single partial aggregate
    covers all of them; the best and worst labels are picked with ``min`` over
    structs, which orders by value and then by label without any window.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("label"))
                      for d in dimensions])
    long = df.select(F.inline(pairs), F.col(measure).alias("m"))
    sums = (long.where(F.col("label").isNotNull())
            .groupBy("dimension", "label").agg(F.sum("m").alias("v"))
            .where(F.col("v").isNotNull()))
    out = sums.groupBy("dimension").agg(
        F.min(F.struct((-F.col("v")).alias("k"), F.col("label").alias("l"), F.col("v").alias("v"))).alias("top"),
        F.min(F.struct(F.col("v").alias("k"), F.col("label").alias("l"))).alias("bottom"),
        F.count(F.lit(1)).alias("n_labels"))
    return out.select(
        "dimension", F.col("top.l").alias("top_label"), F.col("top.v").alias("top_value"),
        F.col("bottom.l").alias("bottom_label"), F.col("bottom.k").alias("bottom_value"),
        "n_labels")


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct non-null values per column: column_name, distinct_count."""
    wide = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    return long_rows(wide, "column_name", columns, [F.col(c) for c in columns],
                     "distinct_count")


def hierarchy_rollup(facts: DataFrame, dims: DataFrame, *, key: str, levels: list[str],
                     measure: str) -> DataFrame:
    """Subtotals of ``measure`` along ``levels`` (finest last) plus a grand total.

    Facts are aggregated per ``key`` before the join, so the join and the
    rollup's Expand only ever see one row per key, however large the fact
    table. Facts whose key is missing from ``dims`` are left out.
    """
    per_key = facts.groupBy(key).agg(F.sum(measure).alias("revenue"),
                                     F.count(F.lit(1)).alias("line_count"))
    joined = per_key.join(dims.select(*{key, *levels}), key, "inner")
    n = len(levels)
    gid = F.grouping_id(*levels)
    # grouping_id has one bit per level; a level-k subtotal rolls up the k finest levels
    level = F.lit(None).cast("int")
    for k in range(n + 1):
        level = F.when(gid == (1 << k) - 1, F.lit(k)).otherwise(level)
    return (joined.rollup(*levels)
            .agg(F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count"),
                 level.alias("level"))
            .select(F.col("level").cast("int"), *levels, "revenue", "line_count"))


def first_last_growth(series: DataFrame) -> DataFrame:
    """Growth from the first to the last point of a (period, value) series."""
    return series.agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.min_by("value", "period").alias("first_value"),
        F.max_by("value", "period").alias("last_value"),
        F.count(F.lit(1)).alias("n_periods"),
    ).select(
        "first_period", "last_period", "first_value", "last_value",
        (ratio(F.col("last_value") - F.col("first_value"), F.col("first_value")) * 100.0)
        .alias("growth_pct"), "n_periods")


__all__ = [
    "breakdown", "distribution_shares", "driver_attribution", "driver_attribution_many",
    "segment_comparison", "measure_correlations", "summary_stats", "derived_metrics",
    "ratio_of_averages", "top_bottom", "distinct_counts", "hierarchy_rollup",
    "first_last_growth", "group_values", "strength", "pair_correlations",
]
