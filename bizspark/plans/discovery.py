"""Analysis of tables whose columns nobody named beforehand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizspark.functions.columns import is_temporal_type, month_label, ratio, valid_time
from bizspark.operators.metrics import measure_correlations
from bizspark.operators.profile import KEY_PARTS, distinct_counts
from bizspark.session import output_path, output_root
from bizspark.sources.tables import read_table

ANALYSED_TABLES = ["retail_txns", "product_catalog", "store_directory", "security_log", "audit_trail"]
# Last words of a name that mark an identifier.
ID_ENDINGS = {"id", "no", "code", "sku", "uuid", "key"}
TOP_LABELS = 10


def analysis_roles(df: DataFrame) -> dict[str, list[str]]:
    """The ``time``, ``identifier``, ``dimension`` and ``measure`` columns of a table, in schema order.

    Types and names decide where they can; counts of distinct values tell labels from
    identifiers (text) and from measures (integers).
    """
    counts, rows = distinct_counts(df).first(), df.count()
    roles: dict[str, list[str]] = {"time": [], "identifier": [], "dimension": [], "measure": []}
    for k, field in enumerate(df.schema.fields):
        kind, distinct = field.dataType, counts[f"dc{k}"]
        text, whole = isinstance(kind, T.StringType), isinstance(kind, T.IntegralType)
        if is_temporal_type(kind):
            roles["time"].append(field.name)
        elif field.name.lower().split("_")[-1] in ID_ENDINGS or (text and distinct > 0.85 * rows):
            roles["identifier"].append(field.name)
        elif text or isinstance(kind, T.BooleanType) or (whole and distinct <= 10):
            roles["dimension"].append(field.name)
        elif isinstance(kind, T.NumericType):
            roles["measure"].append(field.name)
    return roles


def group_sums(df: DataFrame, roles: dict[str, list[str]]) -> DataFrame:
    """``kind, group_column, label, measure, value``: the sum of every measure by every dimension, by month and in total.

    All groups of all measures come from one pass: a row is counted once per grouping column
    and reduced before the shuffle.
    """
    measures = roles["measure"]
    groups = [F.struct(F.lit("total").alias("kind"), F.lit("").alias("group_column"), F.lit("").alias("label"))]
    for c in roles["dimension"]:
        groups.append(F.struct(F.lit("breakdown").alias("kind"), F.lit(c).alias("group_column"), F.col(c).cast("string").alias("label")))
    for c in roles["time"][:1]:
        at = F.col(c).cast("timestamp_ntz")
        groups.append(F.struct(F.lit("trend").alias("kind"), F.lit(c).alias("group_column"),
                               F.when(valid_time(at), month_label(at)).alias("label")))
    if not measures:
        return df.sparkSession.createDataFrame([], "kind string, group_column string, label string, measure string, value double")
    sums = (df.select(F.inline(F.array(*groups)), *[F.col(m).alias(f"m{k}") for k, m in enumerate(measures)])
            .where("label IS NOT NULL").groupBy("kind", "group_column", "label")
            .agg(*[F.sum(f"m{k}").cast("double").alias(f"m{k}") for k in range(len(measures))]))
    return sums.select("kind", "group_column", "label", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"m{k}").alias("value")) for k, m in enumerate(measures)])))


def breakdowns_and_trends(sums: DataFrame) -> DataFrame:
    """``measure, group_column, label, kind, value``: the ten largest labels of every dimension, and every month."""
    values = sums.where("kind != 'total'").withColumn("value", F.round("value", 4))
    largest = Window.partitionBy("kind", "group_column", "measure").orderBy(F.col("value").desc_nulls_last(), "label")
    top = values.where("kind = 'breakdown'").withColumn("n", F.row_number().over(largest)).where(F.col("n") <= TOP_LABELS).drop("n")
    return top.union(values.where("kind = 'trend'")).select("measure", "group_column", "label", "kind", "value")


def analyse(df: DataFrame) -> DataFrame:
    """Every measure of a table by every dimension (its ten largest labels) and by month."""
    return breakdowns_and_trends(group_sums(df, analysis_roles(df)))


# A month counts as growth or decline beyond this change in percent.
NOTABLE_CHANGE = 5


def findings(df: DataFrame, roles: dict[str, list[str]], sums: DataFrame) -> DataFrame:
    """``kind, measure, other_column, label, value``: what stands out in a table, from its ``group_sums``.

    Correlations of all pairs of measures; per measure and dimension the leading label with its
    share of the total, in percent; and the change of months of notable growth or decline.
    """
    def found(rows: DataFrame, kind: Column, other: str, label: Column, value: str) -> DataFrame:
        return rows.select(kind.alias("kind"), "measure", F.col(other).alias("other_column"), label.alias("label"), F.col(value).alias("value"))

    total = sums.where("kind = 'total'").select("measure", F.nullif("value", F.lit(0.0)).alias("total"))
    leading = (sums.where("kind = 'breakdown' AND value IS NOT NULL").groupBy("measure", "group_column")
               .agg(F.min(F.struct((-F.col("value")).alias("v"), "label")).alias("first")).join(F.broadcast(total), "measure")
               .select("measure", "group_column", "first.label", (F.col("first.v") * -100 / F.col("total")).alias("share")).where("share IS NOT NULL"))
    before = F.lag("value").over(Window.partitionBy("measure").orderBy("label"))
    months = (sums.where("kind = 'trend'").withColumn("before", before)
              .withColumn("change", F.round(ratio(100 * (F.col("value") - F.col("before")), "before"), 2))
              .where(F.abs("change") > NOTABLE_CHANGE))
    out = found(leading, F.lit("driver"), "group_column", F.col("label"), "share").union(
        found(months, F.when(F.col("change") > 0, "growth").otherwise("decline"), "group_column", F.col("label"), "change"))
    if len(roles["measure"]) < 2:
        return out
    linked = measure_correlations(df, roles["measure"]).where("r IS NOT NULL AND NOT isnan(r)").withColumnRenamed("measure_a", "measure")
    return out.union(found(linked, F.lit("correlation"), "measure_b", F.lit(None).cast("string"), "r"))


def any_table_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked measures, leading labels and months of growth or decline of the workspace tables, written as one table."""
    output_root(spark)
    parts = []
    for name in ANALYSED_TABLES:
        df = read_table(spark, data_dir, name)
        roles = analysis_roles(df)
        parts.append(findings(df, roles, group_sums(df, roles).checkpoint()).select(F.lit(name).alias("table_name"), "*"))
    path = output_path(spark, data_dir, "findings")
    reduce(DataFrame.union, parts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def any_table_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakdowns and monthly trends of every measure of the workspace tables, found from the tables alone."""
    parts = [analyse(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in ANALYSED_TABLES]
    return reduce(DataFrame.union, parts)


TRANSACTION_TABLES = ["retail_txns", "product_catalog", "store_directory"]
# Words for a business transaction, and for a part of one.
TRANSACTION_WORDS = {"booking", "invoice", "order", "purchase", "receipt", "sale", "ticket", "transaction", "txn"}
PART_WORDS = {"item", "line", "position", "row"}


def transaction_column(df: DataFrame) -> DataFrame:
    """One row, ``column_name, transactions, uniqueness``: the column that identifies a transaction.

    Its name holds a word for a transaction, none for a part of one, and ends in a key word.
    Of several such columns the one with values in most rows is taken, then the one with the
    fewest distinct values, as it groups the most lines. All are null without such a column.
    """
    def fits(field: T.StructField) -> bool:
        words = field.name.lower().split("_")
        return (isinstance(field.dataType, T.StringType | T.IntegralType) and words[-1] in KEY_PARTS
                and bool(TRANSACTION_WORDS & set(words)) and not PART_WORDS & set(words))

    found = [f.name for f in df.schema if fits(f)]
    none = F.struct(F.lit(-1).cast("long").alias("filled"), F.lit(0).cast("long").alias("fewest"),
                    F.lit(None).cast("string").alias("name"), F.lit(None).cast("long").alias("n"))
    stats = [F.struct(F.count(c).alias("filled"), (-F.count_distinct(c)).alias("fewest"), F.lit(c).alias("name"),
                      F.count_distinct(c).alias("n")) for c in found]
    best = df.agg(F.count("*").alias("rows"), F.array_max(F.array(none, *stats)).alias("best"))
    return best.select(F.col("best.name").alias("column_name"), F.col("best.n").alias("transactions"),
                       ratio(F.col("best.n").cast("double"), "rows").alias("uniqueness"))


def transaction_id_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column that identifies a business transaction in each table, with the number of transactions."""
    parts = [transaction_column(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
             for name in TRANSACTION_TABLES]
    return reduce(DataFrame.union, parts)
