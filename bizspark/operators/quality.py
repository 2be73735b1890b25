"""Data-quality checks and scores over one table.

Each check is one aggregate over the table (or two, where a statistic feeds a
threshold: the statistic is a one-row scalar subquery and the count a second
distributed pass). Scores are arithmetic over those one-row results, so a
score job is a handful of scans and never collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizspark.functions.columns import (
    count_if, one_row, ratio, string_columns,
)
from bizspark.operators.quantiles import exact_quantiles

# Spreadsheet formula start: optional white space, a formula sign, optional white space, a letter.
FORMULA_PATTERN = r"^[ \t\r\n\f\x0B]*[=+\-@|][ \t\r\n\f\x0B]*[A-Za-z]"


def _long(wide: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Unpivot ``wide`` columns named ``{field}{i}`` into one row per name."""
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"),
                              *[F.col(f"{p}{i}").alias(out) for out, p in fields.items()])
                     for i, n in enumerate(names)])
    return wide.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """column_name, null_count, row_count for every column (NaN and '' are not null)."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)])
    return _long(wide.withColumns({f"r{i}": F.col("rows") for i in range(len(cols))}), cols,
                 {"null_count": "z", "row_count": "r"})


def missing_tiers(df: DataFrame) -> DataFrame:
    """Null count, percent and tier (critical > 50 %, moderate > 20 %, else low) per column."""
    pct = ratio(F.col("null_count") * 100.0, F.col("row_count"))
    tier = F.when(pct > 50, "critical").when(pct > 20, "moderate").otherwise("low")
    return null_counts(df).select("column_name", "null_count", F.round(pct, 2).alias("null_pct"),
                                  tier.alias("tier"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """All rows, distinct rows (nulls equal) and their difference."""
    distinct = one_row(df.distinct().agg(F.count(F.lit(1)).alias("n")))["n"]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", distinct.alias("distinct_rows"),
        (F.col("row_count") - distinct).alias("duplicate_rows"))


def duplicate_identifiers(df: DataFrame, key: str) -> DataFrame:
    """Keys on more than one row, with the number of distinct row versions."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(key).agg(F.sum("n").alias("n_rows"),
                                        F.count(F.lit(1)).alias("n_versions"))
    return per_key.where(F.col("n_rows") > 1).select(
        key, "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting"))


def negative_values(df: DataFrame, measures: list[str]) -> DataFrame:
    """Values below zero and the minimum of each measure."""
    wide = df.agg(*[x for i, m in enumerate(measures) for x in (
        count_if(F.col(m) < 0).alias(f"c{i}"), F.min(F.col(m)).cast("double").alias(f"m{i}"))])
    return _long(wide, measures, {"negative_count": "c", "min_value": "m"})


def extreme_values(df: DataFrame, measures: list[str], sigmas: float = 3.0) -> DataFrame:
    """Values strictly above mean + sigmas x sample sd, per measure."""
    stats = one_row(df.agg(*[x for i, m in enumerate(measures) for x in (
        F.avg(F.col(m).cast("double")).alias(f"a{i}"),
        F.stddev_samp(F.col(m).cast("double")).alias(f"s{i}"))]))
    thr = {i: stats[f"a{i}"] + sigmas * stats[f"s{i}"] for i in range(len(measures))}
    counts = df.agg(*[count_if(F.col(m) > thr[i]).alias(f"c{i}") for i, m in enumerate(measures)])
    rows = F.array(*[F.struct(F.lit(m).alias("column_name"), stats[f"a{i}"].alias("mean"),
                              stats[f"s{i}"].alias("stddev"), thr[i].alias("threshold"),
                              F.col(f"c{i}").alias("extreme_count"))
                     for i, m in enumerate(measures)])
    return counts.select(F.inline(rows))


def null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Null and blank (text) values of each key column, with the row count."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)

    def blank(c: str) -> Column:
        if isinstance(types[c], T.StringType):
            return count_if(F.trim(F.col(c)) == "")
        return F.lit(0).cast("long")

    wide = df.agg(F.count(F.lit(1)).alias("rows"), *[x for i, c in enumerate(keys) for x in (
        count_if(F.col(c).isNull()).alias(f"n{i}"), blank(c).alias(f"b{i}"))])
    wide = wide.withColumns({f"r{i}": F.col("rows") for i in range(len(keys))})
    return _long(wide, keys, {"null_count": "n", "blank_count": "b", "row_count": "r"})


def blank_strings(df: DataFrame) -> DataFrame:
    """Values empty after trimming spaces (U+0020 only), per string column."""
    cols = string_columns(df)
    wide = df.agg(*[count_if(F.trim(F.col(c)) == "").alias(f"b{i}") for i, c in enumerate(cols)])
    return _long(wide, cols, {"blank_count": "b"})


def formula_cells(df: DataFrame) -> DataFrame:
    """Cells that a spreadsheet would run as a formula, per string column."""
    cols = string_columns(df)
    wide = df.agg(*[count_if(F.col(c).rlike(FORMULA_PATTERN)).alias(f"f{i}")
                    for i, c in enumerate(cols)])
    return _long(wide, cols, {"formula_count": "f"})


def cardinality_flags(profile: DataFrame) -> DataFrame:
    """near_unique above 90 % distinct, near_constant numeric columns below 1 %."""
    r = ratio(F.col("distinct_count").cast("double"), F.col("row_count"))
    flag = (F.when(r > 0.9, "near_unique")
            .when((F.col("type_class") == "numeric") & (r < 0.01), "near_constant"))
    return profile.select("column_name", "distinct_count", r.alias("distinct_ratio"),
                          flag.alias("flag"))


def iqr_outliers(df: DataFrame, measures: list[str], k: float = 1.5) -> DataFrame:
    """Values outside q1 - k IQR .. q3 + k IQR (exact interpolated quartiles, bounded memory)."""
    def v(m: str) -> Column:
        d = F.col(m).cast("double")
        return F.when(~F.isnan(d), d)

    qs = exact_quantiles(df, measures, [0.25, 0.75])
    q1 = {m: F.lit(qs[m][0.25]).cast("double") for m in measures}
    q3 = {m: F.lit(qs[m][0.75]).cast("double") for m in measures}
    lo = {m: q1[m] - k * (q3[m] - q1[m]) for m in measures}
    hi = {m: q3[m] + k * (q3[m] - q1[m]) for m in measures}
    counts = df.agg(*[count_if((v(m) < lo[m]) | (v(m) > hi[m])).alias(f"c{i}")
                      for i, m in enumerate(measures)])
    rows = F.array(*[F.struct(F.lit(m).alias("column_name"), q1[m].alias("q1"), q3[m].alias("q3"),
                              lo[m].alias("lower_fence"), hi[m].alias("upper_fence"),
                              F.col(f"c{i}").alias("outlier_count"))
                     for i, m in enumerate(measures)])
    return counts.select(F.inline(rows))


def _issue_counts(df: DataFrame, measures: list[str]) -> DataFrame:
    """One row: columns by null tier, measures with negatives, string columns with blanks."""
    cols, strs = df.columns, string_columns(df)
    n = F.count(F.lit(1))
    share = {c: count_if(F.col(c).isNull()) / n for c in cols}
    high = sum((F.when(share[c] > 0.5, 1).otherwise(0) for c in cols), F.lit(0))
    moderate = sum((F.when((share[c] > 0.2) & (share[c] <= 0.5), 1).otherwise(0) for c in cols),
                   F.lit(0))
    neg = sum((F.when(count_if(F.col(m) < 0) > 0, 1).otherwise(0) for m in measures), F.lit(0))
    blank = sum((F.when(count_if(F.trim(F.col(c)) == "") > 0, 1).otherwise(0) for c in strs),
                F.lit(0))
    return df.agg(n.alias("row_count"), high.cast("long").alias("n_columns_high_null"),
                  moderate.cast("long").alias("n_columns_moderate_null"),
                  neg.cast("long").alias("n_negative_measures"),
                  blank.cast("long").alias("n_blank_columns"))


def health_score_v1(df: DataFrame, measures: list[str]) -> DataFrame:
    """100 - 15 per mostly-null column - 5 per partly-null - 5 per negative measure - 3 per blank."""
    c = _issue_counts(df, measures)
    raw = (F.lit(100) - 15 * F.col("n_columns_high_null") - 5 * F.col("n_columns_moderate_null")
           - 5 * F.col("n_negative_measures") - 3 * F.col("n_blank_columns"))
    return c.select(F.greatest(F.lit(0), F.least(F.lit(100), raw)).cast("long").alias("health_score"),
                    "row_count", "n_columns_high_null", "n_columns_moderate_null",
                    "n_negative_measures", "n_blank_columns")


def quality_score_v3(df: DataFrame, profile: DataFrame, measures: list[str]) -> DataFrame:
    """Capped deductions for nulls, negatives, blanks, cardinality, duplicates and outliers."""
    base = _issue_counts(df, measures)
    issues = {c: F.col(c) for c in base.columns}
    flags = one_row(cardinality_flags(profile).agg(
        count_if(F.col("flag") == "near_unique").alias("u"),
        count_if(F.col("flag") == "near_constant").alias("k")))
    dups = one_row(duplicate_rows(df))["duplicate_rows"]
    outl = one_row(iqr_outliers(df, measures).agg(count_if(F.col("outlier_count") > 0).alias("o")))
    raw = (F.lit(100.0) - 5 * issues["n_columns_high_null"] - 2 * issues["n_columns_moderate_null"]
           - 2 * issues["n_negative_measures"] - issues["n_blank_columns"]
           - flags["u"] - flags["k"] - 2 * F.least(dups, F.lit(10))
           - F.least(outl["o"], F.lit(10)))
    return base.select(F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw)).cast("double").alias("score"),
                       dups.alias("duplicate_rows"), outl["o"].alias("outlier_columns"))
