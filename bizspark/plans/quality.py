"""Profiling and data-quality jobs over the tables of a workspace folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.functions.columns import count_if, is_numeric_type, is_temporal_type, one_row
from bizspark.functions.vocab import RETAIL_MEASURES
from bizspark.operators import profile, quality
from bizspark.session import output_path
from bizspark.sources.tables import WORKSPACE_TABLES, read_table

# Column names and Spark types of the retail order-line table, in schema order.
RETAIL_SCHEMA = [
    ("txn_line_id", "bigint"), ("order_ref", "string"), ("line_no", "int"),
    ("customer_ref", "string"), ("product_ref", "string"), ("category", "string"),
    ("store_id", "bigint"), ("country", "string"), ("order_ts", "timestamp_ntz"),
    ("ship_date", "string"), ("quantity", "bigint"), ("unit_price", "double"),
    ("discount", "double"), ("freight", "double"), ("revenue", "double"), ("cost", "double"),
    ("profit", "double"), ("status", "string"), ("payment_method", "string"), ("rating", "int"),
    ("notes", "string"), ("ingested_at", "timestamp_ntz"),
]
RETAIL_COLUMNS = [c for c, _ in RETAIL_SCHEMA]
RETAIL_STRINGS = [c for c, t in RETAIL_SCHEMA if t == "string"]
RETAIL_NUMERIC = [c for c, t in RETAIL_SCHEMA if t in ("bigint", "int", "double")]
RETAIL_IDS = ["txn_line_id", "order_ref", "customer_ref", "product_ref", "store_id"]


def _retail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_txns")


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def workspace_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every retail column and write it as the ``column_profile`` table."""
    prof = profile.column_profile(_retail(spark, data_dir))
    path = output_path(spark, data_dir, "column_profile")
    prof.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _profile_sql(c: str, t: str) -> str:
    num = t in ("bigint", "int", "double")
    tmp = t.startswith("timestamp") or t == "date"
    cls = "numeric" if num else "temporal" if tmp else "other"
    d = "NULL::DOUBLE"
    ts = "NULL::TIMESTAMP"
    return (f"SELECT '{c}' AS column_name, '{t}' AS data_type, '{cls}' AS type_class, "
            f"COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count, "
            f"ROUND(100.0 * (COUNT(*) - COUNT({c})) / NULLIF(COUNT(*), 0), 2) AS null_pct, "
            f"COUNT(DISTINCT {c}) AS distinct_count, "
            f"{f'MIN({c})::DOUBLE' if num else d} AS num_min, "
            f"{f'MAX({c})::DOUBLE' if num else d} AS num_max, "
            f"{f'AVG({c})::DOUBLE' if num else d} AS num_mean, "
            f"{f'SUM({c})::DOUBLE' if num else d} AS num_sum, "
            f"{f'STDDEV_SAMP({c})::DOUBLE' if num else d} AS num_stddev, "
            f"{f'MIN({c})::TIMESTAMP' if tmp else ts} AS time_min, "
            f"{f'MAX({c})::TIMESTAMP' if tmp else ts} AS time_max FROM retail_txns")


WORKSPACE_COLUMN_PROFILE_SQL = _union([_profile_sql(c, t) for c, t in RETAIL_SCHEMA])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, extremes and exact quartiles of every numeric retail column."""
    return profile.numeric_summary(_retail(spark, data_dir))


NUMERIC_SUMMARY_SQL = _union([
    f"SELECT '{c}' AS column_name, COUNT(x) AS n, AVG(x) AS mean, STDDEV_SAMP(x) AS sd, "
    f"MIN(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, "
    f"quantile_cont(x, 0.75) AS q3, MAX(x) AS max "
    f"FROM (SELECT {c}::DOUBLE AS x FROM retail_txns WHERE NOT isnan({c}::DOUBLE))"
    for c in RETAIL_NUMERIC])


def categorical_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of every text column with distinct and null counts."""
    return profile.categorical_top(_retail(spark, data_dir), top_n=10)


CATEGORICAL_TOP_VALUES_SQL = _union([f"""
SELECT * FROM (
  WITH f AS (SELECT {c} AS value, COUNT(*) AS frequency FROM retail_txns
             WHERE {c} IS NOT NULL GROUP BY {c}),
  r AS (SELECT value, frequency, CAST(ROW_NUMBER() OVER (ORDER BY frequency DESC, value) AS INTEGER) AS rank
        FROM f)
  SELECT '{c}' AS column_name, rank, value, frequency,
         (SELECT COUNT(DISTINCT {c}) FROM retail_txns) AS distinct_count,
         (SELECT COUNT(*) - COUNT({c}) FROM retail_txns) AS null_count
  FROM r WHERE rank <= 10)""" for c in RETAIL_STRINGS])


def missing_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column with a low / moderate / critical tier."""
    return quality.missing_tiers(_retail(spark, data_dir))


MISSING_VALUE_TIERS_SQL = _union([
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS null_count, "
    f"ROUND(100.0 * (COUNT(*) - COUNT({c})) / COUNT(*), 2) AS null_pct, "
    f"CASE WHEN 100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) > 50 THEN 'critical' "
    f"WHEN 100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) > 20 THEN 'moderate' ELSE 'low' END AS tier "
    f"FROM retail_txns" for c in RETAIL_COLUMNS])


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating another row in every column."""
    return quality.duplicate_rows(_retail(spark, data_dir))


DUPLICATE_ROWS_SQL = """
SELECT COUNT(*) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM retail_txns)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM retail_txns)) AS duplicate_rows
FROM retail_txns
"""


def duplicate_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line ids on more than one row and whether their rows conflict."""
    return quality.duplicate_identifiers(_retail(spark, data_dir), "txn_line_id")


DUPLICATE_IDENTIFIERS_SQL = """
SELECT txn_line_id, SUM(n) AS n_rows, COUNT(*) AS n_versions, COUNT(*) > 1 AS conflicting
FROM (SELECT *, COUNT(*) AS n FROM retail_txns GROUP BY ALL)
GROUP BY txn_line_id HAVING SUM(n) > 1
"""


def negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative values and minimum of each measure."""
    return quality.negative_values(_retail(spark, data_dir), RETAIL_MEASURES)


NEGATIVE_VALUES_SQL = _union([
    f"SELECT '{m}' AS column_name, COUNT(*) FILTER (WHERE {m} < 0) AS negative_count, "
    f"MIN({m})::DOUBLE AS min_value FROM retail_txns" for m in RETAIL_MEASURES])


def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values above mean + 3 sample sd per measure."""
    return quality.extreme_values(_retail(spark, data_dir), RETAIL_MEASURES, 3.0)


EXTREME_VALUES_SQL = _union([f"""
SELECT '{m}' AS column_name, s.mean, s.sd AS stddev, s.mean + 3 * s.sd AS threshold,
       (SELECT COUNT(*) FROM retail_txns WHERE {m} > s.mean + 3 * s.sd) AS extreme_count
FROM (SELECT AVG({m}::DOUBLE) AS mean, STDDEV_SAMP({m}::DOUBLE) AS sd FROM retail_txns) s"""
    for m in RETAIL_MEASURES])


def null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and blank identifier values."""
    return quality.null_keys(_retail(spark, data_dir), RETAIL_IDS)


NULL_KEYS_SQL = _union([
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS null_count, "
    + (f"COUNT(*) FILTER (WHERE trim({c}) = '')" if dict(RETAIL_SCHEMA)[c] == "string" else "0::BIGINT")
    + " AS blank_count, COUNT(*) AS row_count FROM retail_txns" for c in RETAIL_IDS])


def blank_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank values (spaces only) per text column."""
    return quality.blank_strings(_retail(spark, data_dir))


BLANK_STRINGS_SQL = _union([
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE trim({c}) = '') AS blank_count "
    f"FROM retail_txns" for c in RETAIL_STRINGS])


def formula_injection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet-formula cells per text column."""
    return quality.formula_cells(_retail(spark, data_dir))


FORMULA_INJECTION_SCAN_SQL = _union([
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE regexp_matches({c}, "
    f"'^[ \\t\\r\\n\\f\\v]*[=+\\-@|][ \\t\\r\\n\\f\\v]*[A-Za-z]')) AS formula_count FROM retail_txns"
    for c in RETAIL_STRINGS])


def cardinality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-unique and near-constant columns by distinct ratio."""
    return quality.cardinality_flags(profile.column_profile(_retail(spark, data_dir)))


CARDINALITY_FLAGS_SQL = _union([
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_count, "
    f"COUNT(DISTINCT {c})::DOUBLE / NULLIF(COUNT(*), 0) AS distinct_ratio, "
    f"CASE WHEN COUNT(DISTINCT {c})::DOUBLE / NULLIF(COUNT(*), 0) > 0.9 THEN 'near_unique' "
    + (f"WHEN COUNT(DISTINCT {c})::DOUBLE / NULLIF(COUNT(*), 0) < 0.01 THEN 'near_constant' "
       if t in ("bigint", "int", "double") else "")
    + "END AS flag FROM retail_txns" for c, t in RETAIL_SCHEMA])


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the 1.5 IQR fences per measure."""
    return quality.iqr_outliers(_retail(spark, data_dir), RETAIL_MEASURES)


IQR_OUTLIERS_SQL = _union([f"""
SELECT '{m}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT COUNT(*) FROM retail_txns WHERE {m} < q1 - 1.5 * (q3 - q1) OR {m} > q3 + 1.5 * (q3 - q1))
         AS outlier_count
FROM (SELECT quantile_cont({m}::DOUBLE, 0.25) AS q1, quantile_cont({m}::DOUBLE, 0.75) AS q3 FROM retail_txns)"""
    for m in RETAIL_MEASURES])


def health_score_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health from 100 with deductions for missing values, negatives and blanks."""
    return quality.health_score_v1(_retail(spark, data_dir), RETAIL_MEASURES)


def _share(c: str) -> str:
    return f"(COUNT(*) - COUNT({c}))::DOUBLE / COUNT(*)"


_HIGH = " + ".join(f"CASE WHEN {_share(c)} > 0.5 THEN 1 ELSE 0 END" for c in RETAIL_COLUMNS)
_MOD = " + ".join(f"CASE WHEN {_share(c)} > 0.2 AND {_share(c)} <= 0.5 THEN 1 ELSE 0 END"
                  for c in RETAIL_COLUMNS)
_NEG = " + ".join(f"CASE WHEN COUNT(*) FILTER (WHERE {m} < 0) > 0 THEN 1 ELSE 0 END"
                  for m in RETAIL_MEASURES)
_BLANK = " + ".join(f"CASE WHEN COUNT(*) FILTER (WHERE trim({c}) = '') > 0 THEN 1 ELSE 0 END"
                    for c in RETAIL_STRINGS)
ISSUE_COUNTS_SQL = f"""
SELECT COUNT(*) AS row_count, ({_HIGH})::BIGINT AS n_columns_high_null,
       ({_MOD})::BIGINT AS n_columns_moderate_null, ({_NEG})::BIGINT AS n_negative_measures,
       ({_BLANK})::BIGINT AS n_blank_columns
FROM retail_txns
"""

HEALTH_SCORE_V1_SQL = f"""
SELECT GREATEST(0, LEAST(100, 100 - 15 * n_columns_high_null - 5 * n_columns_moderate_null
                         - 5 * n_negative_measures - 3 * n_blank_columns))::BIGINT AS health_score,
       row_count, n_columns_high_null, n_columns_moderate_null, n_negative_measures, n_blank_columns
FROM ({ISSUE_COUNTS_SQL})
"""


def quality_score_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality from 100 with capped deductions, including duplicates and outliers."""
    df = _retail(spark, data_dir)
    return quality.quality_score_v3(df, profile.column_profile(df), RETAIL_MEASURES)


QUALITY_SCORE_V3_SQL = f"""
WITH i AS ({ISSUE_COUNTS_SQL}),
f AS (SELECT COUNT(*) FILTER (WHERE flag = 'near_unique') AS u,
             COUNT(*) FILTER (WHERE flag = 'near_constant') AS k FROM ({CARDINALITY_FLAGS_SQL})),
d AS ({DUPLICATE_ROWS_SQL}),
o AS (SELECT COUNT(*) FILTER (WHERE outlier_count > 0) AS o FROM ({IQR_OUTLIERS_SQL}))
SELECT GREATEST(0.0, LEAST(100.0, 100.0 - 5 * n_columns_high_null - 2 * n_columns_moderate_null
         - 2 * n_negative_measures - n_blank_columns - u - k - 2 * LEAST(duplicate_rows, 10)
         - LEAST(o, 10)))::DOUBLE AS score,
       duplicate_rows, o AS outlier_columns
FROM i, f, d, o
"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct estimates per security-log column with exact null counts."""
    return profile.approx_distinct(read_table(spark, data_dir, "security_log"), rsd=0.01)


SECURITY_NUMERIC = ["dst_port", "risk_score", "flow_duration_ms", "bytes_out"]


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric security-log columns."""
    return profile.approx_quartiles(read_table(spark, data_dir, "security_log"), SECURITY_NUMERIC)


def sampled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile from a row sample when the table exceeds 100,000 rows."""
    return profile.sampled_profile(_retail(spark, data_dir), threshold=100_000, seed=42)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every retail column from name, type and uniqueness."""
    return profile.column_roles(profile.column_profile(_retail(spark, data_dir)))


def best_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each workspace table by time columns, numeric columns and rows; pick the best."""
    parts = []
    for name in WORKSPACE_TABLES:
        df = read_table(spark, data_dir, name)
        has_time = int(any(is_temporal_type(f.dataType) for f in df.schema.fields))
        numeric = sum(1 for f in df.schema.fields
                      if is_numeric_type(f.dataType) or f.dataType.typeName() == "decimal")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(has_time).alias("has_time"),
            F.lit(numeric).alias("numeric_columns"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("score", (F.col("has_time") * 5_000_000 + F.col("numeric_columns") * 10_000
                                   + F.col("rows")).cast("long"))
    best = out.agg(F.min(F.struct((-F.col("score")).alias("s"), F.col("table_name").alias("t")))).scalar()
    return out.select("table_name", "has_time", "numeric_columns", "rows", "score",
                      (F.col("table_name") == best["t"]).alias("chosen"))


def minimum_rows_gate(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Whether each workspace table holds at least ``min_rows`` rows."""
    parts = [read_table(spark, data_dir, n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in WORKSPACE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passes", F.col("rows") >= min_rows).withColumn("min_rows", F.lit(min_rows))
