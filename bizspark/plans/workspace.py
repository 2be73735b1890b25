"""Workspace-level jobs: keys, relationships, the wide analysis table and table/column semantics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.functions.columns import count_if, ratio
from bizspark.operators import keys, profile
from bizspark.session import output_path
from bizspark.sources.tables import WORKSPACE_TABLES, read_table, read_tables


def _retail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_txns")


def _catalog(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog").where(F.col("catalog_version") == version)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ids and product refs of retail lines missing from the masters."""
    retail = _retail(spark, data_dir)
    stores = read_table(spark, data_dir, "store_directory")
    return (keys.orphan_values(retail, "store_id", stores, "store_id", "store_id")
            .unionByName(keys.orphan_values(retail, "product_ref", _catalog(spark, data_dir, 2),
                                            "product_ref", "product_ref")))


ORPHAN_REFERENCES_SQL = """
SELECT 'store_id' AS reference, CAST(store_id AS VARCHAR) AS value, COUNT(*) AS row_count FROM retail_txns
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_directory WHERE store_id IS NOT NULL)
GROUP BY store_id
UNION ALL
SELECT 'product_ref', product_ref, COUNT(*) FROM retail_txns
WHERE product_ref IS NOT NULL AND product_ref NOT IN
      (SELECT product_ref FROM product_catalog WHERE catalog_version = 2 AND product_ref IS NOT NULL)
GROUP BY product_ref
"""


def relationship_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationships of the ten workspace tables through shared column names, written as edges."""
    edges = keys.relationships(read_tables(spark, data_dir, WORKSPACE_TABLES))
    path = output_path(spark, data_dir, "relationships")
    edges.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def primary_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key candidates of the retail table with confidence."""
    return keys.key_candidates(profile.column_profile(_retail(spark, data_dir)), "retail_txns")


WIDE_STORE_COLUMNS = ["store_name", "store_type", "region"]
WIDE_PRODUCT_COLUMNS = ["product_name", "brand", "list_price", "unit_cost"]
WIDE_COLUMNS = ["txn_line_id", "order_ref", "customer_ref", "product_ref", "category", "store_id",
                "country", "order_ts", "quantity", "unit_price", "revenue", "cost", "profit",
                "status", "ingested_at"] + WIDE_STORE_COLUMNS + WIDE_PRODUCT_COLUMNS


def unified_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail lines with store and current product attributes, one row per line, written as Parquet."""
    retail = _retail(spark, data_dir)
    wide = keys.widen(retail, [
        (read_table(spark, data_dir, "store_directory"), "store_id", WIDE_STORE_COLUMNS),
        (_catalog(spark, data_dir, 2), "product_ref", WIDE_PRODUCT_COLUMNS),
    ])
    path = output_path(spark, data_dir, "unified_wide_table")
    wide.select(*retail.columns, *WIDE_STORE_COLUMNS, *WIDE_PRODUCT_COLUMNS) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*WIDE_COLUMNS)


UNIFIED_WIDE_TABLE_SQL = f"""
SELECT {', '.join('t.' + c for c in WIDE_COLUMNS[:15])}, s.store_name, s.store_type, s.region,
       p.product_name, p.brand, p.list_price, p.unit_cost
FROM retail_txns t
LEFT JOIN store_directory s ON t.store_id = s.store_id
LEFT JOIN (SELECT * FROM product_catalog WHERE catalog_version = 2) p ON t.product_ref = p.product_ref
"""

CATALOG_COMPARE = ["product_name", "category", "subcategory", "brand", "list_price", "unit_cost",
                   "launched_on", "is_active", "description"]


def catalog_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products added, removed or changed between catalogue versions 1 and 2."""
    return keys.version_diff(_catalog(spark, data_dir, 1), _catalog(spark, data_dir, 2),
                             "product_ref", CATALOG_COMPARE, "list_price")


CATALOG_VERSION_DIFF_SQL = f"""
WITH o AS (SELECT * FROM product_catalog WHERE catalog_version = 1),
n AS (SELECT * FROM product_catalog WHERE catalog_version = 2),
j AS (SELECT COALESCE(o.product_ref, n.product_ref) AS product_ref, o.product_ref IS NOT NULL AS in_o,
             n.product_ref IS NOT NULL AS in_n,
             list_filter([{', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in CATALOG_COMPARE)}],
                         lambda x: x IS NOT NULL) AS d,
             o.list_price AS old_list_price, n.list_price AS new_list_price
      FROM o FULL OUTER JOIN n ON o.product_ref = n.product_ref)
SELECT product_ref, CASE WHEN NOT in_o THEN 'added' WHEN NOT in_n THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_o AND in_n THEN d ELSE []::VARCHAR[] END AS changed_columns, old_list_price, new_list_price
FROM j WHERE NOT in_o OR NOT in_n OR len(d) > 0
"""

ROLE_TABLES = ["retail_txns", "product_catalog", "store_directory", "security_log", "audit_trail"]


def roles_of_tables(cols: DataFrame) -> DataFrame:
    """Role of each table from what its columns are, and the primary fact table.

    ``cols`` has the ``column_roles`` of every table, with its ``table_name``.

    metadata: it describes tables or columns. fact: its rows happened at a time of day.
    bridge: it holds nothing but two or more keys. lookup: one key and at most two labels.
    dimension: it describes things by measures or dates beside a key. reference: any other.
    The primary fact table has the most measures, then the most rows.
    """
    is_role = lambda role: F.col("role") == role
    per = cols.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"), F.count(F.lit(1)).alias("n_columns"),
        count_if(is_role("identifier")).alias("n_id_columns"), count_if(is_role("measure")).alias("n_measures"),
        count_if(F.col("data_type").startswith("timestamp")).alias("n_times"),
        count_if(is_role("temporal")).alias("n_temporal"),
        count_if(F.col("column_name").isin("table_name", "column_name", "data_type")).alias("n_schema"))
    ids, columns = F.col("n_id_columns"), F.col("n_columns")
    role = (F.when(F.col("n_schema") >= 2, "metadata").when(F.col("n_times") > 0, "fact")
            .when((ids >= 2) & (ids == columns), "bridge").when((ids == 1) & (columns <= 3) & (F.col("n_measures") == 0), "lookup")
            .when((ids > 0) & (F.col("n_measures") + F.col("n_temporal") > 0), "dimension").otherwise("reference"))
    out = per.select("table_name", role.alias("role"), "row_count", "n_columns", "n_id_columns", "n_measures")
    best = out.where(is_role("fact")).agg(F.max(F.struct("n_measures", "row_count", "table_name"))).scalar()
    return out.withColumn("is_primary_fact", F.coalesce(F.col("table_name") == best["table_name"], F.lit(False)))


def table_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every workspace table."""
    parts = [profile.column_roles(profile.column_profile(read_table(spark, data_dir, name)))
             .withColumn("table_name", F.lit(name)) for name in ROLE_TABLES]
    return roles_of_tables(reduce(DataFrame.unionByName, parts))


# Semantic types by whole parts of a column's name, narrow ones first.
SEMANTIC_NAMES = {
    "identifier": ["id", "ref", "uuid", "code", "no"], "email": ["email"], "ip_address": ["ip"], "url": ["url"],
    "user_agent": ["user_agent"], "payment_method": ["payment_method"], "port": ["port"], "duration": ["duration", "ms", "seconds"],
    "byte_size": ["bytes"], "percentage": ["pct", "percent", "rate", "ratio"], "rating": ["rating", "score"],
    "quantity": ["quantity", "count"], "currency": ["revenue", "price", "cost", "profit", "discount", "freight"],
    "country": ["country"], "date": ["date", "datetime"],
    "category": ["category", "type", "status", "severity", "action", "protocol"], "name": ["name", "username"],
}
# The form of a type's values, as text; types not listed take any text with a letter or digit.
SEMANTIC_FORMS = {
    "email": r"^[^@\s]+@[^@\s]+\.[A-Za-z]{2,}$", "ip_address": r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$", "url": r"^https?://",
    "identifier": r"^\S+$", "port": r"^\d{1,5}$", "quantity": r"^-?\d+$", "currency": r"^-?\d+(\.\d+)?(E\d+)?$", "country": r"^[^\d]+$",
    "date": r"^\d{1,4}[-/]\d{1,2}[-/]\d{1,4}", **dict.fromkeys(["duration", "byte_size", "percentage", "rating"], r"^\d+(\.\d+)?(E\d+)?$"),
}
# Types whose values decide, whatever the column's name.
TYPES_BY_VALUE = ["email", "ip_address", "url"]
# Types whose values name groups of rows, so they repeat.
GROUPING_TYPES = ["payment_method", "country", "category"]
SEMANTIC_TABLES = ["retail_txns", "security_log", "audit_trail"]


def semantic_types(df: DataFrame) -> DataFrame:
    """``column_name, data_type, semantic_type, confidence`` of every column of a table.

    Text of which most values look like e-mail addresses, IP addresses or URLs has that type;
    otherwise a date, time or boolean type decides, then the column's name. Confidence is the
    share of rows whose value has the form of the type, so nulls lower it. Where values should
    repeat, it falls with the share of distinct ones.
    """
    def fit(c: str, kind: str) -> Column:
        filled = F.col(f"`{c}`").isNotNull()
        return ratio(count_if(filled & F.col(f"`{c}`").cast("string").rlike(SEMANTIC_FORMS.get(kind, r"[\p{L}\p{N}]"))).cast("double"),
                     F.count(F.lit(1)))

    found = []
    for field in df.schema:
        c, declared = field.name, field.dataType.simpleString()
        named = next((kind for kind, words in SEMANTIC_NAMES.items() if any(f"_{w}_" in f"_{c.lower()}_" for w in words)),
                     "text" if declared == "string" else "number")
        if declared in ("date", "boolean") or declared.startswith("timestamp"):
            named = {"date": "date", "boolean": "boolean"}.get(declared, "datetime")
            shown = F.struct(F.lit(named).alias("kind"), ratio(F.count(f"`{c}`").cast("double"), F.count(F.lit(1))).alias("fit"))
        else:
            shown = F.struct(F.lit(named).alias("kind"), fit(c, named).alias("fit"))
            for kind in TYPES_BY_VALUE if declared == "string" else []:
                most = 2 * fit(c, kind) > ratio(F.count(f"`{c}`").cast("double"), F.count(F.lit(1)))
                shown = F.when(most, F.struct(F.lit(kind).alias("kind"), fit(c, kind).alias("fit"))).otherwise(shown)
        found.append(F.struct(F.lit(c).alias("column_name"), F.lit(declared).alias("data_type"), shown.alias("own")))
    counts = profile.column_profile(df).select("column_name", ratio(F.col("distinct_count").cast("double"), F.col("row_count") - F.col("null_count")).alias("distinct"))
    repeats = F.when(F.col("own.kind").isin(GROUPING_TYPES), 1 - F.coalesce("distinct", F.lit(0.0))).otherwise(1.0)
    return df.agg(F.array(*found).alias("c")).select(F.inline("c")).join(counts, "column_name", "left").select(
        "column_name", "data_type", F.col("own.kind").alias("semantic_type"),
        F.round(F.coalesce("own.fit", F.lit(0.0)) * repeats, 4).alias("confidence"))


def semantic_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic type of every column of the workspace's growing tables, with confidence."""
    parts = [semantic_types(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in SEMANTIC_TABLES]
    return reduce(DataFrame.union, parts)


def target_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction targets of the retail table: binary, multiclass, regression or series.

    Two distinct values make a binary target; 3-20 distinct values of a
    dimension a multiclass target; numeric measures are regression targets,
    and also series targets when the table has a time column. Times, mostly-null
    columns and those named as keys or positions, however few their values, are never
    targets. Confidence is the share of rows that have a value to learn from.
    """
    roles = profile.column_roles(profile.column_profile(_retail(spark, data_dir)))
    has_time = roles.agg(F.max(F.col("role") == "temporal")).scalar()
    d, last_word = F.col("distinct_count"), F.substring_index(F.lower("column_name"), "_", -1)
    kind = (F.when(F.col("role").isin("identifier", "temporal") | (F.col("null_pct") > 50) | last_word.isin(*profile.KEY_PARTS), None)
            .when(d == 2, "binary")
            .when((F.col("role") == "dimension") & d.between(3, 20), "multiclass")
            .when(F.col("role") == "measure", F.when(has_time, "series").otherwise("regression")))
    return (roles.withColumn("target_type", kind).where(F.col("target_type").isNotNull())
            .select("column_name", "target_type", "role", "distinct_count", F.round(1 - F.col("null_pct") / 100, 4).alias("confidence")))


def foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys implied by the relationships: the many side references the unique side."""
    edges = keys.relationships(read_tables(spark, data_dir, WORKSPACE_TABLES))
    a_to_b = edges.where(F.col("cardinality").isin("N:1", "1:1")).select(
        F.col("table_a").alias("fk_table"), F.col("table_b").alias("pk_table"), "column_name", "common_values")
    b_to_a = edges.where(F.col("cardinality") == "1:N").select(
        F.col("table_b").alias("fk_table"), F.col("table_a").alias("pk_table"), "column_name", "common_values")
    return a_to_b.unionByName(b_to_a).select(
        "fk_table", F.col("column_name").alias("fk_column"), "pk_table", F.col("column_name").alias("pk_column"),
        "common_values", F.lit(0.9).alias("confidence"))


ORDER_TABLES = ["customer", "supplier", "part", "orders", "lineitem", "nation", "region"]


def value_matched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys among the order-system tables, whatever their columns are called, stored as an edge table."""
    path = output_path(spark, data_dir, "value_matched_keys")
    keys.value_matched_keys(read_tables(spark, data_dir, ORDER_TABLES)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
