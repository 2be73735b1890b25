"""Time series built from a fact table: monthly and daily series, changes, anomalies.

A series is aggregated from raw rows first (one partial aggregate and one
shuffle keyed on the period), and the windows run over the aggregated points.
Windows without a partition key are used only on such aggregated series, whose
length is bounded by the time span (months or days), never by the row count.
Row-level anomaly scoring compares every row with a one-row statistics result
inlined as constants, so it stays fully distributed with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizspark.functions.columns import (
    count_if, finite, month_label, norm, one_row, ratio, valid_time,
)
from bizspark.functions.vocab import KEY_PLACEHOLDERS


def monthly_series(df: DataFrame, time: str, measure: str,
                   keys: list[str] | None = None) -> DataFrame:
    """(keys..., period 'yyyy-MM', value, line_count) over rows with a valid time."""
    keys = keys or []
    return (df.where(valid_time(time))
            .groupBy(*keys, month_label(time).alias("period"))
            .agg(F.sum(measure).cast("double").alias("value"),
                 F.count(F.lit(1)).alias("line_count")))


def daily_series(df: DataFrame, time: str, measure: str) -> DataFrame:
    """(day, value) with value 0 when all measures of the day are null."""
    return (df.where(valid_time(time))
            .groupBy(F.to_date(time).alias("day"))
            .agg(F.coalesce(F.sum(measure).cast("double"), F.lit(0.0)).alias("value")))


def raw_time_trend(df: DataFrame, time: str, measure: str) -> DataFrame:
    """Sum per raw time text, with null and placeholder keys removed."""
    t = F.col(time)
    keep = t.isNotNull() & ~norm(t).isin(KEY_PLACEHOLDERS)
    return (df.where(keep).groupBy(t.cast("string").alias("time_value"))
            .agg(F.sum(measure).cast("double").alias("value"),
                 F.count(F.lit(1)).alias("line_count")))


def period_change(series: DataFrame, digits: int = 2) -> DataFrame:
    """Percent change against the preceding point present."""
    prev = F.lag("value").over(Window.orderBy("period"))
    change = F.round(ratio((F.col("value") - prev) * 100.0, prev), digits)
    return series.select("period", "value", change.alias("change_pct"))


def growth_decline(changes: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Points whose change exceeds the threshold either way, labelled growth or decline."""
    c = F.col("change_pct")
    kind = F.when(c > threshold_pct, "growth").when(c < -threshold_pct, "decline")
    return (changes.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("period", "value", "change_pct", "kind"))


def trend_summary(df: DataFrame, time: str, measures: list[str]) -> DataFrame:
    """Summary of each measure's monthly series in one scan and one shuffle."""
    sums = (df.where(valid_time(time)).groupBy(month_label(time).alias("period"))
            .agg(*[F.sum(m).cast("double").alias(m) for m in measures]))
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                      for m in measures])
    long = sums.select("period", F.inline(pairs))
    prev = F.lag("value").over(Window.partitionBy("measure").orderBy("period"))
    steps = long.withColumn("prev", prev)
    up, down = count_if(F.col("value") > F.col("prev")), count_if(F.col("value") < F.col("prev"))
    out = steps.groupBy("measure").agg(
        F.count(F.lit(1)).alias("points"),
        F.max_by("value", "period").alias("latest"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("avg"),
        up.alias("up_count"), down.alias("down_count"))
    direction = (F.when(F.col("up_count") > F.col("down_count"), "up")
                 .when(F.col("up_count") < F.col("down_count"), "down").otherwise("flat"))
    return out.withColumn("direction", direction)


def rolling_day_windows(daily: DataFrame, spans: tuple[int, ...] = (7, 30, 90, 365)) -> DataFrame:
    """Trailing calendar-day sums over a daily series (RANGE frames on the day number)."""
    by_day = Window.orderBy("dnum")
    out = daily.withColumn("dnum", F.unix_date("day"))
    for n in spans:
        out = out.withColumn(f"sum_{n}d",
                             F.sum("value").over(by_day.rangeBetween(-(n - 1), 0)))
    return out.drop("dnum")


def trailing_mean(series: DataFrame, points: int = 3) -> DataFrame:
    """Mean of each point and up to ``points - 1`` preceding points."""
    w = Window.orderBy("period").rowsBetween(-(points - 1), 0)
    return series.select("period", "value", F.avg("value").over(w).alias(f"mean{points}"))


def value_stats(df: DataFrame, measure: str) -> DataFrame:
    """One row: n, mean, population sd of the finite values of ``measure``."""
    v = F.when(finite(measure), F.col(measure).cast("double"))
    return df.agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("sd"))


def zscore_anomalies(df: DataFrame, *, measure: str, time: str, key: str,
                     z_threshold: float = 2.0, top_n: int = 5, min_rows: int = 5) -> DataFrame:
    """Rows furthest from the mean in population-sd units, top ``top_n`` by |z|."""
    stats = one_row(value_stats(df, measure))
    n, mean, sd = stats["n"], stats["mean"], stats["sd"]
    v = F.col(measure).cast("double")
    z = (v - mean) / sd
    scored = (df.where(finite(measure) & (n >= min_rows) & (sd > 0))
              .select(F.col(key), F.col(time), v.alias(measure), z.alias("z"), mean.alias("mean"))
              .where(F.abs(F.col("z")) >= z_threshold))
    order = [F.abs(F.col("z")).desc(), F.col(time).asc_nulls_last(), F.col(key).asc_nulls_last()]
    top = scored.orderBy(*order).limit(top_n)
    az = F.abs(F.col("z"))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(key), F.col(time), F.col(measure), "z",
        F.when(F.col("z") > 0, "SPIKE").otherwise("DIP").alias("kind"),
        F.when(az >= 3, "CRITICAL").when(az >= 2.5, "HIGH").otherwise("WARNING").alias("severity"),
        ratio((F.col(measure) - F.col("mean")) * 100.0, F.col("mean")).alias("pct_off_mean"),
        F.least(F.lit(0.99), F.greatest(F.lit(0.5), az / 4.0)).alias("confidence"))


def anomaly_rate(df: DataFrame, measure: str, z_threshold: float = 2.0) -> DataFrame:
    """rows, anomalies (|z| >= threshold, population sd) and rate_pct in one row."""
    stats = one_row(value_stats(df, measure))
    mean, sd = stats["mean"], stats["sd"]
    v = F.when(finite(measure), F.col(measure).cast("double"))
    hit = F.when(sd > 0, F.abs((v - mean) / sd) >= z_threshold).otherwise(F.lit(False))
    return df.agg(F.count(v).alias("rows"), count_if(v.isNotNull() & hit).alias("anomalies")) \
        .withColumn("rate_pct", ratio(F.col("anomalies") * 100.0, F.col("rows")))


def monthly_anomalies(series: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """HIGH / LOW / NORMAL per point against mean +- sigmas x sample sd of all points."""
    stats = one_row(series.agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")))
    mean, sd = stats["mean"], stats["sd"]
    v = F.col("value")
    label = (F.when(sd.isNull() | v.isNull(), "NORMAL")
             .when(v > mean + sigmas * sd, "HIGH").when(v < mean - sigmas * sd, "LOW")
             .otherwise("NORMAL"))
    return series.select("period", "value", mean.alias("mean"), sd.alias("sd"), label.alias("label"))


def thresholds(df: DataFrame, measures: list[str], sigmas: float = 2.0) -> DataFrame:
    """Per measure: mean, sample sd and mean -+ sigmas x sd, one pass."""
    wide = df.agg(*[x for m in measures for x in (
        F.avg(F.col(m).cast("double")).alias(f"{m}__mean"),
        F.stddev_samp(F.col(m).cast("double")).alias(f"{m}__sd"))])
    rows = F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(f"{m}__mean").alias("mean"), F.col(f"{m}__sd").alias("sd"),
        (F.col(f"{m}__mean") - sigmas * F.col(f"{m}__sd")).alias("lower"),
        (F.col(f"{m}__mean") + sigmas * F.col(f"{m}__sd")).alias("upper")) for m in measures])
    return wide.select(F.inline(rows))


def histogram(df: DataFrame, measure: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram with empty bins included; the max lands in the last bin."""
    v = F.when(finite(measure), F.col(measure).cast("double"))
    bounds = one_row(df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")))
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / bins
    raw = F.when(hi == lo, F.lit(0)).otherwise(F.floor((v - lo) / width).cast("int"))
    b = F.least(raw, F.lit(bins - 1))
    counts = (df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    start = lo + F.col("bin") * width
    return (grid.join(counts, "bin", "left")
            .select("bin", start.alias("bin_start"), (start + width).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))

