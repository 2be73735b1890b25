"""Retail KPIs over order lines.

Columns are passed by role (revenue, order, customer, ...), so the same
operators run over any table whose roles are known. Every KPI is an aggregate;
the ones that need a second grouping (repeat customers) are computed as a
grouped aggregate whose single-row result is inlined as a constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizspark.functions.columns import count_if, month_label, one_row, ratio, valid_time


def repeat_customers(df: DataFrame, customer: str, order: str) -> DataFrame:
    """One row: customers with more than one distinct non-null order."""
    per = (df.where(F.col(customer).isNotNull() & F.col(order).isNotNull())
           .groupBy(customer).agg(F.count_distinct(order).alias("n")))
    return per.agg(count_if(F.col("n") > 1).alias("repeat_customers"))


def kpi_pack(df: DataFrame, *, revenue: str, price: str, quantity: str, order: str,
             customer: str, product: str, category: str, country: str,
             profit: str) -> DataFrame:
    """Headline KPIs in one row."""
    r = F.col(revenue)
    repeat = one_row(repeat_customers(df, customer, order))
    base = df.agg(
        F.sum(r).alias("total_revenue"), F.avg(r).alias("avg_transaction_value"),
        F.min(r).alias("min_revenue"), F.max(r).alias("max_revenue"),
        F.sum(F.when(F.col(price).isNotNull() & F.col(quantity).isNotNull(),
                     F.col(price) * F.col(quantity))).cast("double").alias("computed_revenue"),
        F.count_distinct(order).alias("orders"), F.count_distinct(customer).alias("customers"),
        F.count_distinct(product).alias("products"), F.count_distinct(category).alias("categories"),
        F.count_distinct(country).alias("countries"),
        F.sum(F.col(quantity)).cast("double").alias("units"),
        F.avg(F.col(price)).alias("avg_unit_price"),
        F.sum(F.col(profit)).cast("double").alias("total_profit"),
        F.sum(F.when(r >= 0, r)).alias("gross_sales"),
    )
    return base.select(
        "total_revenue", "avg_transaction_value", "min_revenue", "max_revenue", "computed_revenue",
        "orders", "customers", "products", "categories", "countries",
        ratio("total_revenue", "orders").alias("avg_order_value"),
        ratio("units", "orders").alias("avg_basket_size"),
        "avg_unit_price", repeat["repeat_customers"].alias("repeat_customers"),
        "total_profit", "gross_sales")


def ratio_kpis(df: DataFrame, *, revenue: str, freight: str, discount: str, profit: str,
               cost: str, quantity: str, rating: str) -> DataFrame:
    """Freight, discount, margin and per-unit ratios (fractions) plus average rating."""
    s = df.agg(F.sum(revenue).alias("R"), F.sum(freight).alias("fr"),
               F.sum(discount).alias("di"), F.sum(profit).alias("pr"),
               F.sum(cost).alias("co"), F.sum(quantity).cast("double").alias("qu"),
               F.avg(rating).alias("avg_rating"))
    return s.select(
        ratio("fr", "R").alias("freight_ratio"), ratio("di", "R").alias("discount_ratio"),
        ratio("pr", "R").alias("profit_margin"),
        ratio(F.col("R") - F.col("co"), "R").alias("gross_margin"),
        ratio("R", "qu").alias("revenue_per_unit"), "avg_rating")


def latest_month(df: DataFrame, *, time: str, revenue: str) -> DataFrame:
    """Revenue and line count of the newest month with valid times."""
    months = (df.where(valid_time(time)).groupBy(month_label(time).alias("period"))
              .agg(F.sum(revenue).alias("revenue"), F.count(F.lit(1)).alias("line_count")))
    return months.orderBy(F.col("period").desc()).limit(1)


def latest_day_orders(df: DataFrame, *, time: str, order: str, revenue: str) -> DataFrame:
    """Distinct orders and revenue of the newest calendar day.

    The newest day is computed first and inlined as a constant, so the distinct
    count only runs over that day's rows.
    """
    day = one_row(df.where(valid_time(time)).agg(F.max(F.to_date(time)).alias("d")))["d"]
    rows = df.where(valid_time(time) & (F.to_date(time) == day))
    return rows.agg(day.alias("day"), F.count_distinct(order).alias("orders"),
                    F.sum(revenue).alias("revenue"))


def top_label(df: DataFrame, kind: str, label: str, revenue: str) -> DataFrame:
    """The non-null label with the largest summed revenue (ties by label)."""
    sums = (df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label"))
            .agg(F.sum(revenue).alias("value")))
    return (sums.orderBy(F.col("value").desc_nulls_last(), F.col("label").asc()).limit(1)
            .select(F.lit(kind).alias("kind"), "label", "value"))


def month_over_month(df: DataFrame, *, time: str, revenue: str,
                     as_of: str | None = None) -> DataFrame:
    """Revenue of the as-of month (up to as_of) against the whole previous month."""
    ok = df.where(valid_time(time))
    ts = F.col(time)
    asof = (F.lit(as_of).cast("timestamp_ntz") if as_of
            else one_row(ok.agg(F.max(time).alias("t")))["t"])
    start = F.date_trunc("month", asof).cast("timestamp_ntz")
    prev_start = F.add_months(start.cast("date"), -1).cast("timestamp_ntz")
    cur = F.when((ts >= start) & (ts <= asof), F.col(revenue))
    prv = F.when((ts >= prev_start) & (ts < start), F.col(revenue))
    s = ok.where(ts >= prev_start).agg(F.sum(cur).alias("current_revenue"),
                                       F.sum(prv).alias("previous_revenue"))
    return s.select(
        asof.alias("as_of"), month_label(asof).alias("current_month"),
        "current_revenue", "previous_revenue",
        (ratio(F.col("current_revenue") - F.col("previous_revenue"), "previous_revenue") * 100.0)
        .alias("growth_pct"))


def store_month_grid(df: DataFrame, *, store: str, time: str, revenue: str, order: str,
                     quantity: str) -> DataFrame:
    """Revenue, distinct orders, units and lines per (store, month)."""
    return (df.where(valid_time(time))
            .groupBy(F.col(store), month_label(time).alias("period"))
            .agg(F.sum(revenue).alias("revenue"), F.count_distinct(order).alias("orders"),
                 F.sum(quantity).cast("long").alias("units"), F.count(F.lit(1)).alias("lines")))


def runner_up(df: DataFrame, *, dimension: str, revenue: str) -> DataFrame:
    """The rank-2 group with its gap to the leader."""
    sums = (df.where(F.col(dimension).isNotNull()).groupBy(dimension)
            .agg(F.sum(revenue).alias("value")))
    order = [F.col("value").desc_nulls_last(), F.col(dimension).asc()]
    top2 = sums.orderBy(*order).limit(2)
    w = Window.orderBy(*order)
    ranked = top2.select(dimension, "value", F.row_number().over(w).alias("rk"),
                         F.lag(dimension).over(w).alias("leader"),
                         F.lag("value").over(w).alias("leader_value"))
    return ranked.where(F.col("rk") == 2).select(
        dimension, "value", "leader",
        (ratio(F.col("leader_value") - F.col("value"), "leader_value") * 100.0).alias("gap_pct"))


def repeat_rate_by(df: DataFrame, *, customer: str, order: str, scope: str) -> DataFrame:
    """Repeat-customer share overall ('ALL') and per value of ``scope`` ('COUNTRY')."""
    rows = df.where(F.col(customer).isNotNull() & F.col(order).isNotNull())
    per_scope = (rows.groupBy(scope, customer).agg(F.count_distinct(order).alias("n"))
                 .groupBy(scope).agg(F.count(F.lit(1)).alias("customers"),
                                     count_if(F.col("n") > 1).alias("repeat_customers"))
                 .select(F.lit(scope.upper()).alias("country_scope"),
                         F.col(scope).alias(scope), "customers", "repeat_customers"))
    overall = (rows.groupBy(customer).agg(F.count_distinct(order).alias("n"))
               .agg(F.count(F.lit(1)).alias("customers"),
                    count_if(F.col("n") > 1).alias("repeat_customers"))
               .select(F.lit("ALL").alias("country_scope"), F.lit(None).cast("string").alias(scope),
                       "customers", "repeat_customers"))
    return (per_scope.unionByName(overall)
            .withColumn("repeat_rate", ratio(F.col("repeat_customers").cast("double"), "customers")))


def segment_baseline(df: DataFrame, *, segment: str, revenue: str, order: str, customer: str,
                     status: str, profit: str, returned: str = "returned") -> DataFrame:
    """Per-segment baseline for what-if work."""
    is_ret = F.lower(F.trim(F.col(status))) == returned
    s = df.groupBy(segment).agg(
        F.sum(revenue).alias("revenue"), F.count_distinct(order).alias("orders"),
        F.count_distinct(customer).alias("customers"),
        count_if(is_ret).alias("returns"), F.count(F.lit(1)).alias("n"),
        F.sum(profit).alias("profit"))
    return s.select(
        segment, "revenue", "orders", "customers",
        ratio(F.col("returns").cast("double"), "n").alias("return_rate"),
        ratio("profit", "revenue").alias("margin"),
        ratio("revenue", "orders").alias("order_value"))
