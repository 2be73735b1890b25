"""Column profiles: one row per column of a table.

The profile is built from two scans whatever the width of the table: one
aggregate for counts, extremes and moments (no shuffle beyond a one-row
merge), and one for exact distinct counts, where each row becomes one narrow row
per column, de-duplicated map-side before the shuffle. Keeping the distinct
counts apart stops every plain aggregate from being carried through that
expansion. Results are unpivoted with ``inline`` so downstream rules
(roles, quality scores) are joins and ``when`` expressions over a small
DataFrame, never Python loops over collected rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizspark.functions.columns import is_numeric_type, is_temporal_type, one_row, ratio
from bizspark.operators.quantiles import exact_quantiles


def type_class(dt: T.DataType) -> str:
    """'numeric', 'temporal' or 'other' for a Spark type."""
    if is_numeric_type(dt):
        return "numeric"
    if is_temporal_type(dt):
        return "temporal"
    return "other"


def _hashable(c: str, dt: T.DataType) -> Column:
    """A column usable as a grouping key: nested types become their JSON text."""
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(F.col(c))
    return F.col(c)


def distinct_counts(df: DataFrame) -> DataFrame:
    """One row: exact distinct non-null values of every column (``dc<i>`` for column i).

    Columns of one type are turned into (column, value) rows, which are de-duplicated map-side
    before the shuffle. Such rows stay narrow whatever the table's width, and each column is
    read once.
    """
    hashable = df.select(*[_hashable(f"`{f.name}`", f.dataType).alias(str(i)) for i, f in enumerate(df.schema.fields)])
    by_type: dict[str, list[str]] = {}
    for f in hashable.schema:
        by_type.setdefault(f.dataType.json(), []).append(f.name)
    counts = [hashable.select(*names).unpivot([], names, "place", "value").where("value IS NOT NULL").distinct()
              .groupBy("place").agg(F.count("*").alias("n")) for names in by_type.values()]
    return reduce(DataFrame.union, counts).agg(*[
        F.coalesce(F.max(F.when(F.col("place") == i, F.col("n"))), F.lit(0)).cast("long").alias(f"dc{i}") for i in hashable.columns])


def column_profile(df: DataFrame) -> DataFrame:
    """Counts, nulls, distinct values and statistics by type class for every column."""
    fields = df.schema.fields
    plain = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        plain.append(F.count(c).alias(f"nn{i}"))
        if is_numeric_type(f.dataType):
            d = c.cast("double")
            plain += [F.min(d).alias(f"mn{i}"), F.max(d).alias(f"mx{i}"), F.avg(d).alias(f"av{i}"),
                      F.sum(d).alias(f"sm{i}"), F.stddev_samp(d).alias(f"sd{i}")]
        elif is_temporal_type(f.dataType):
            t = c.cast("timestamp_ntz")
            plain += [F.min(t).alias(f"tn{i}"), F.max(t).alias(f"tx{i}")]
    stats = df.agg(*plain)
    distinct = one_row(distinct_counts(df))
    nul_d, nul_t = F.lit(None).cast("double"), F.lit(None).cast("timestamp_ntz")
    rows = []
    for i, f in enumerate(fields):
        num, tmp = is_numeric_type(f.dataType), is_temporal_type(f.dataType)
        nulls = F.col("__rows") - F.col(f"nn{i}")
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(type_class(f.dataType)).alias("type_class"), F.col("__rows").alias("row_count"),
            nulls.alias("null_count"),
            F.round(ratio(nulls * 100.0, F.col("__rows")), 2).alias("null_pct"),
            distinct[f"dc{i}"].alias("distinct_count"),
            (F.col(f"mn{i}") if num else nul_d).alias("num_min"),
            (F.col(f"mx{i}") if num else nul_d).alias("num_max"),
            (F.col(f"av{i}") if num else nul_d).alias("num_mean"),
            (F.col(f"sm{i}") if num else nul_d).alias("num_sum"),
            (F.col(f"sd{i}") if num else nul_d).alias("num_stddev"),
            (F.col(f"tn{i}") if tmp else nul_t).alias("time_min"),
            (F.col(f"tx{i}") if tmp else nul_t).alias("time_max")))
    return stats.select(F.inline(F.array(*rows)))


def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """n, mean, sample sd, min, exact interpolated quartiles and max of numeric columns.

    Moments and extremes come from one aggregate; the quartiles come from
    ``exact_quantiles``, which narrows value intervals with sketches and exact
    counts so no task holds more than a bounded number of values.
    """
    columns = columns or [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])

    def lit(v):
        return F.lit(v).cast("double")

    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
        F.col(f"s{i}").alias("sd"), F.col(f"lo{i}").alias("min"),
        lit(qs[c][0.25]).alias("q1"), lit(qs[c][0.5]).alias("median"),
        lit(qs[c][0.75]).alias("q3"), F.col(f"hi{i}").alias("max")) for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def categorical_top(df: DataFrame, columns: list[str] | None = None, top_n: int = 10) -> DataFrame:
    """Most frequent values of each text column with distinct and null counts.

    Columns are unpivoted into (column, value) pairs and counted in one
    aggregate; ``row_number() <= n`` per column lets Spark keep only the top
    rows of each partition before the final shuffle.
    """
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    long = df.select(F.inline(pairs))
    freq = (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency")))
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    top = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    counts = long.groupBy("column_name").agg(
        F.count_distinct("value").alias("distinct_count"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_count"))
    return (top.join(counts, "column_name")
            .select("column_name", F.col("rank").cast("int"), "value", "frequency",
                    "distinct_count", "null_count"))


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimate per column plus exact null counts, one scan."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs += [F.approx_count_distinct(_hashable(f.name, f.dataType), rsd).alias(f"d{i}"),
                 F.count(F.col(f.name)).alias(f"n{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.col(f"d{i}").alias("approx_distinct"),
                              (F.col("__rows") - F.col(f"n{i}")).alias("null_count"))
                     for i, f in enumerate(fields)])
    return wide.select(F.inline(rows))


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quartiles: each within n / accuracy ranks of the exact one."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                              F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("median"),
                              F.col(f"q{i}")[2].alias("q3")) for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def sampled_profile(df: DataFrame, threshold: int = 100_000, seed: int = 42) -> DataFrame:
    """Column profile of a row sample of about ``threshold`` rows for tables above it.

    The sample fraction is computed from the exact row count, and every output
    row says whether it was sampled and by which fraction; count columns are
    also given scaled back to the whole table.
    """
    rows = df.count()
    fraction = min(1.0, threshold / rows) if rows else 1.0
    sampled = fraction < 1.0
    part = df.sample(fraction=fraction, seed=seed) if sampled else df
    prof = column_profile(part)
    return prof.select(
        "*", F.lit(sampled).alias("sampled"), F.lit(fraction).alias("sample_fraction"),
        F.lit(rows).cast("long").alias("table_rows"),
        F.round(F.col("null_count") / F.lit(fraction)).cast("long").alias("null_count_est"))


# Whole parts of a column's name, cut at underscores.
TIME_PARTS = ["date", "datetime", "day", "month", "time", "timestamp", "ts", "week", "year"]
KEY_PARTS = ["code", "id", "key", "no", "number", "ref", "uuid"]
# Numbers that name something instead of measuring it.
LABEL_PARTS = ["level", "port", "version"]
FEW_VALUES = 12


def name_has(column: Column, words: list[str]) -> Column:
    """Whether a snake_case name holds one of the words as whole parts."""
    padded = F.concat(F.lit("_"), F.lower(column), F.lit("_"))
    return F.exists(F.array(*map(F.lit, words)), lambda w: padded.contains(F.concat(F.lit("_"), w, F.lit("_"))))


def column_roles(profile: DataFrame) -> DataFrame:
    """Role of each profiled column: temporal, identifier, measure or dimension.

    A time type, or a part of the name that names a time, is temporal. A name that ends in a
    key word is an identifier, unless the column has only a few values, which then label
    rows. Other numbers are measures, save those that name something (a port, a version);
    the rest are dimensions.
    """
    name, numeric = F.col("column_name"), F.col("type_class") == "numeric"
    last = F.element_at(F.split(F.lower(name), "_"), -1)
    uniq = ratio(F.col("distinct_count").cast("double"), F.col("row_count"))
    many = (F.col("distinct_count") > FEW_VALUES) | (uniq > 0.5)
    role = (F.when((F.col("type_class") == "temporal") | name_has(name, TIME_PARTS), "temporal")
            .when(last.isin(KEY_PARTS), F.when(many, "identifier").otherwise("dimension"))
            .when(numeric & ~name_has(name, LABEL_PARTS), "measure").otherwise("dimension"))
    return profile.select("column_name", "data_type", "type_class", "row_count", "null_pct", "distinct_count",
                          F.round(uniq, 4).alias("uniqueness"), role.alias("role"))
