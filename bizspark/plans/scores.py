"""Scores of the retail table: its data, what it can be used for, and the business it shows.

Every score comes from shares measured on the lines themselves, and each job returns those
shares beside the score, so a low score says what to mend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.functions.columns import count_if, norm, one_row, ratio, valid_time
from bizspark.operators import profile
from bizspark.plans.periods import metric_family
from bizspark.sources.tables import read_table

LABEL_COLUMNS = ["category", "country", "status", "payment_method"]
# Dates that can be read: 2024-05-31, 2024-05-31T10:00:00 and 31/05/2024.
READABLE_DATE = r"^(?:\d{4}-\d{2}-\d{2}(?:T.*)?|\d{2}/\d{2}/\d{4})$"


def _retail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_txns")


def _share(condition: Column, among: Column | None = None) -> Column:
    """Share of rows that meet a condition, of all rows or of those in ``among``; null counts as no."""
    value = F.coalesce(condition, F.lit(False)).cast("double")
    return F.avg(value if among is None else F.when(among, value))


def _mean(values: list[Column]) -> Column:
    """Mean of the values that aren't null."""
    return F.aggregate(F.filter(F.array(*values), lambda v: v.isNotNull()), F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
                       lambda a, v: F.struct((a["s"] + v).alias("s"), (a["n"] + 1).alias("n")), lambda a: ratio(a["s"], a["n"]))


def spelling_consistency(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row, ``consistency``: share of values in the commonest spelling of their label.

    Spellings that differ in case or surrounding spaces belong to one label.
    """
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])))
    spellings = values.where("value IS NOT NULL").groupBy("name", "value").agg(F.count("*").alias("n"))
    labels = spellings.groupBy("name", norm("value").alias("label")).agg(F.max("n").alias("main"), F.sum("n").alias("n"))
    return labels.agg(ratio(F.sum("main").cast("double"), F.sum("n")).alias("consistency"))


QUALITY_WEIGHTS = {"completeness": 0.3, "validity": 0.25, "accuracy": 0.2, "uniqueness": 0.15, "consistency": 0.1}


def quality_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five dimensions of the retail table's quality, and their weighted mean, from 0 to 100.

    completeness: cells that hold something. validity: values their column allows (real order
    times, readable shipping dates, positive prices, ratings of 1 to 5, notes that are no
    formula), as a mean over these columns. accuracy: lines whose amounts add up to revenue.
    uniqueness: different line ids per line. consistency: labels in their commonest spelling.
    """
    df = _retail(spark, data_dir)
    cells = [_share(F.trim(c) != "" if t == "string" else F.col(c).isNotNull()) for c, t in df.dtypes]
    allowed = {
        "order_ts": valid_time("order_ts"), "ship_date": F.trim("ship_date").rlike(READABLE_DATE),
        "unit_price": F.col("unit_price") > 0, "rating": F.col("rating").between(1, 5), "notes": ~F.col("notes").rlike(r"^\s*[=+@]")}
    owed = F.col("quantity") * F.col("unit_price") - F.coalesce("discount", F.lit(0.0))
    off = F.abs(owed - F.col("revenue"))
    spelling = one_row(spelling_consistency(df, LABEL_COLUMNS))["consistency"]
    lines = one_row(df.agg(F.count_distinct("txn_line_id").alias("n")))["n"]
    measured = df.agg(
        _mean(cells).alias("completeness"), ratio(lines.cast("double"), F.count("*")).alias("uniqueness"),
        _mean([_share(ok, F.col(c).isNotNull()) for c, ok in allowed.items()]).alias("validity"),
        _share(off <= F.greatest(F.lit(0.05), 0.01 * F.abs("revenue")), off.isNotNull()).alias("accuracy"))
    out = measured.withColumn("consistency", spelling).select(
        F.lit("retail_txns").alias("table_name"),
        *[F.round(100 * F.col(c), 2).alias(c) for c in ["completeness", "uniqueness", "consistency", "validity", "accuracy"]])
    return out.withColumn("overall", F.round(_weighted({c: (w, F.col(c)) for c, w in QUALITY_WEIGHTS.items()}), 2))


def _weighted(parts: dict[str, tuple[float, Column]]) -> Column:
    """Weighted mean; a part without a value leaves its weight to the others."""
    total = sum((F.coalesce(w * v, F.lit(0.0)) for w, v in parts.values()), F.lit(0.0))
    return ratio(total, sum((F.when(v.isNotNull(), w).otherwise(0.0) for w, v in parts.values()), F.lit(0.0)))


# Faults of a line and the points the score loses when a tenth of the lines, or more, have them.
LINE_FAULTS = {
    "missing_reference": (30, "order_ref IS NULL OR customer_ref IS NULL OR product_ref IS NULL OR store_id IS NULL"),
    "missing_amount": (25, "quantity IS NULL OR revenue IS NULL"),
    "no_order_time": (15, "order_ts IS NULL OR order_ts < TIMESTAMP_NTZ '1901-01-01'"),
    "free_of_charge": (15, "unit_price <= 0"),
}
REPEAT_POINTS = 15
FULL_LOSS_SHARE = 0.1


def quality_score_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust in the retail lines: 100 less points for each fault, by the share of lines that have it.

    A fault costs all its points from a tenth of the lines on, and proportionally less below.
    Trust is high from 90 points, fair from 70, else low. An empty table has no score.
    """
    df = _retail(spark, data_dir)
    lines = one_row(df.agg(F.count_distinct("txn_line_id").alias("n")))["n"]
    shares = df.agg(F.count("*").alias("rows_evaluated"), *[_share(F.expr(fault)).alias(name) for name, (_, fault) in LINE_FAULTS.items()]
                    ).withColumn("repeated_line", 1 - ratio(lines.cast("double"), "rows_evaluated"))
    points = {name: points for name, (points, _) in LINE_FAULTS.items()} | {"repeated_line": REPEAT_POINTS}
    lost = sum((p * F.least(F.lit(1.0), F.col(name) / FULL_LOSS_SHARE) for name, p in points.items()), F.lit(0.0))
    score = F.when(F.col("rows_evaluated") > 0, F.round(100 - lost, 1))
    return shares.select("rows_evaluated", score.alias("quality_score"),
                         F.when(score >= 90, "high").when(score >= 70, "fair").when(score.isNotNull(), "low").alias("trust"),
                         *[F.round(c, 4).alias(f"{c}_share") for c in points])


# What a line must hold to count in each kind of retail analysis.
ANALYSES = {
    "revenue_trend": "order_ts >= TIMESTAMP_NTZ '1901-01-01' AND revenue IS NOT NULL",
    "baskets": "order_ref IS NOT NULL AND product_ref IS NOT NULL AND quantity > 0",
    "customers": "customer_ref IS NOT NULL AND order_ref IS NOT NULL",
    "margins": "revenue IS NOT NULL AND cost IS NOT NULL",
    "stores": "store_id IS NOT NULL AND revenue IS NOT NULL",
    "deliveries": f"order_ts >= TIMESTAMP_NTZ '1901-01-01' AND trim(ship_date) RLIKE r'{READABLE_DATE}'",
}


def retail_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of the retail lines that each kind of analysis can use, and the mean as health score."""
    used = _retail(spark, data_dir).agg(*[(100 * _share(F.expr(need))).alias(name) for name, need in ANALYSES.items()])
    return used.select(*[F.round(name, 2).alias(f"{name}_pct") for name in ANALYSES],
                       F.round(_mean([F.col(name) for name in ANALYSES]), 2).alias("health_score"))


MONEY_FAMILIES = {"Revenue", "Price", "Profit", "Cost"}
PLACE_PARTS = ["address", "city", "country", "latitude", "longitude", "postcode", "region"]


def analysis_readiness(spark: SparkSession, data_dir: str, profiled: DataFrame | None = None) -> DataFrame:
    """How ready the retail table is for analysis: its best filled column for each of five needs.

    Needs are money, time, things (identifiers), places and groups (labels that repeat). Each
    counts a fifth of the score, by the share of rows its column fills. ``profiled`` is the
    table's column profile, if there is one already.
    """
    df = _retail(spark, data_dir)
    cols = profile.column_roles(profiled or profile.column_profile(df))
    money = [c for c in df.columns if metric_family(c) in MONEY_FAMILIES]
    needs = {
        "financial": (F.col("role") == "measure") & F.col("column_name").isin(money),
        "time": F.col("type_class") == "temporal", "entity": F.col("role") == "identifier",
        "location": profile.name_has(F.col("column_name"), PLACE_PARTS),
        "category": (F.col("role") == "dimension") & (F.col("distinct_count") > 1) & (F.col("uniqueness") < 0.5)}
    filled = F.struct((1 - F.col("null_pct") / 100).alias("share"), F.col("column_name").alias("name"))
    best = cols.agg(*[F.max(F.when(need, filled)).alias(name) for name, need in needs.items()])
    score = F.round(sum((F.coalesce(F.col(name)["share"], F.lit(0.0)) for name in needs), F.lit(0.0)) * 100 / len(needs), 1)
    return best.select(F.lit("retail_txns").alias("table_name"), score.alias("readiness_score"),
                       F.when(score >= 80, "ready").when(score >= 50, "partly ready").otherwise("not ready").alias("readiness_level"),
                       *[F.col(name)["name"].alias(f"{name}_column") for name in needs])


# Parts of the business health: weight, the value that scores 0 and the one that scores 100.
HEALTH_PARTS = {
    "growth": (0.2, -0.2, 0.2),
    "profit_margin": (0.2, 0.0, 0.3),
    "repeat_customers": (0.15, 0.0, 0.6),
    "returned_lines": (0.1, 0.15, 0.0),
    "largest_customer": (0.1, 0.5, 0.05),
    "satisfaction": (0.1, 1.0, 5.0),
    "largest_category": (0.05, 1.0, 0.25),
    "discounts": (0.05, 0.3, 0.0),
    "freight": (0.05, 0.25, 0.0),
}


def business_health_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the retail business: nine figures, their scores from 0 to 100, and a grade A to D.

    growth is the revenue of the newest 365 days against the 365 before. Margin, discounts and
    freight are shares of revenue; the largest customer and category are the shares of revenue
    that hang on one; repeat customers ordered more than once; satisfaction is the mean rating.
    A figure the data can't give has no score and leaves its weight to the others.
    """
    df = _retail(spark, data_dir)
    newest = one_row(df.where(valid_time("order_ts")).agg(F.max(F.to_date("order_ts")).alias("d")))["d"]
    age = F.datediff(newest, F.to_date("order_ts"))
    revenue = F.sum("revenue")
    per_customer = df.where("customer_ref IS NOT NULL").groupBy("customer_ref").agg(
        F.count_distinct("order_ref").alias("orders"), revenue.alias("revenue"))
    customers = one_row(per_customer.agg(_share(F.col("orders") > 1).alias("repeat"), F.max("revenue").alias("top")))
    category = one_row(df.where("category IS NOT NULL").groupBy(norm("category")).agg(revenue.alias("r")).agg(F.max("r").alias("top")))
    known = F.col("revenue").isNotNull()
    last, before = F.sum(F.when(age.between(0, 364), F.col("revenue"))), F.sum(F.when(age.between(365, 729), F.col("revenue")))
    figures = df.agg(
        (ratio(last, before) - 1).alias("growth"),
        ratio(F.sum("profit"), F.sum(F.when(F.col("profit").isNotNull(), F.col("revenue")))).alias("profit_margin"),
        F.first(customers["repeat"]).alias("repeat_customers"),
        ratio(count_if((F.col("quantity") < 0) | (norm("status") == "returned")).cast("double"), F.count("*")).alias("returned_lines"),
        ratio(F.first(customers["top"]), revenue).alias("largest_customer"), F.avg("rating").alias("satisfaction"),
        ratio(F.first(category["top"]), revenue).alias("largest_category"),
        ratio(F.sum(F.when(known, F.col("discount"))), revenue).alias("discounts"),
        ratio(F.sum(F.when(known, F.col("freight"))), revenue).alias("freight"))
    scores = {name: (w, 100 * (F.col(name) - poor) / (good - poor)) for name, (w, poor, good) in HEALTH_PARTS.items()}
    scores = {name: (w, F.when(v.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), v)))) for name, (w, v) in scores.items()}
    out = figures.select(*[F.round(name, 4).alias(name) for name in HEALTH_PARTS],
                         *[F.round(v, 1).alias(f"{name}_score") for name, (_, v) in scores.items()],
                         F.round(_weighted(scores), 1).alias("overall_score"))
    s = F.col("overall_score")
    return out.withColumn("grade", F.when(s >= 80, "A").when(s >= 65, "B").when(s >= 50, "C").when(s.isNotNull(), "D"))
