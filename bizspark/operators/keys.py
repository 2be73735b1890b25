"""Keys and relationships: orphans, shared-column relationships, key candidates, joins, diffs.

Relationship discovery never joins raw rows: each side is reduced to one row
per distinct value (with its row count) before the join on (column, value),
so a hot value costs one row per table instead of a product of its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizspark.functions.columns import ratio
from bizspark.functions.joins import bounded_broadcast, one_per_key
from bizspark.operators.profile import KEY_PARTS
from bizspark.session import output_root


def orphan_values(facts: DataFrame, fact_key: str, master: DataFrame, master_key: str,
                  reference: str) -> DataFrame:
    """Non-null fact key values absent from the master, with the fact rows carrying each."""
    counts = (facts.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("k"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    keys = master.select(F.col(master_key).alias("k")).where(F.col("k").isNotNull()).distinct()
    return counts.join(keys, "k", "left_anti").select(
        F.lit(reference).alias("reference"), F.col("k").cast("string").alias("value"), "row_count")


def _comparable(dt: T.DataType) -> bool:
    return not isinstance(dt, (T.ArrayType, T.StructType, T.MapType, T.BinaryType))


def relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Relationships through same-named columns of different tables.

    For each table and candidate column the distinct values (as text) and the
    rows per value are computed with one grouped aggregate; the value sets of
    every pair of tables are then joined on (column, value).
    """
    cols: dict[str, list[str]] = {}
    for name, df in tables.items():
        for f in df.schema.fields:
            if _comparable(f.dataType):
                cols.setdefault(f.name, []).append(name)
    shared = {c: ts for c, ts in cols.items() if len(ts) > 1}
    parts = []
    for name, df in tables.items():
        mine = [c for c, ts in shared.items() if name in ts]
        if not mine:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                          for c in mine])
        parts.append(df.select(F.inline(pairs)).where(F.col("value").isNotNull())
                     .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("table_name", F.lit(name)))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    a = values.select(F.col("table_name").alias("table_a"), "column_name", "value", F.col("n").alias("na"))
    b = values.select(F.col("table_name").alias("table_b"), "column_name", "value", F.col("n").alias("nb"))
    edges = (a.join(b, ["column_name", "value"]).where(F.col("table_a") < F.col("table_b"))
             .groupBy("table_a", "table_b", "column_name")
             .agg(F.count(F.lit(1)).alias("common_values"), F.max("na").alias("max_rows_a"),
                  F.max("nb").alias("max_rows_b")))
    card = (F.when((F.col("max_rows_a") <= 1) & (F.col("max_rows_b") <= 1), "1:1")
            .when(F.col("max_rows_a") <= 1, "1:N").when(F.col("max_rows_b") <= 1, "N:1")
            .otherwise("N:M"))
    return edges.select("table_a", "table_b", "column_name", "common_values", "max_rows_a",
                        "max_rows_b", card.alias("cardinality"))


# What a foreign key shares with its target: of its own values, and of the target's.
LEAST_FOUND, LEAST_USED = 0.95, 0.5
# Values in the sketch of a column, and the share of the expected common ones that lets a pair through.
# A true key has 0.95 of hundreds of them, so none is lost at 0.7.
SKETCH_VALUES, SKETCH_SHARE = 1024, 0.7


def sketch_candidates(values: DataFrame, columns: DataFrame) -> DataFrame:
    """The values whose hash is small enough for the sketch of their column, with the column's ``size``.

    Hashes spread evenly, so the sketch lies within its share of their range; four times that share
    is kept, which is a few thousand values of a column, however large. ``columns`` has a row per column.
    """
    most = 4 * SKETCH_VALUES / F.col("size") * 2.0 ** 64 - 2.0 ** 63
    return (values.select("table", "column", F.xxhash64("text", "value").alias("hash"))
            .join(F.broadcast(columns), ["table", "column"]).where(F.col("hash").cast("double") <= most))


def value_matched_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Foreign keys between tables, found from values alone: names play no part.

    A column whose values repeat (the source) refers to a column of another table whose values
    never do (the target), if nearly all its values occur there and they are most of the target's.
    Returns the best target of each source: ``source_table, source_column, target_table,
    target_column, found_share, used_share``. Only integer and text columns are compared, each with
    its own kind.

    Each column is reduced to its distinct values. The values of smallest hash are a sketch of it; only
    pairs of columns of like size, whose sketches overlap, have all their values joined.
    """
    parts = []
    for name, df in tables.items():
        output_root(df.sparkSession)
        own = [F.struct(F.lit(f.name).alias("column"), F.lit(isinstance(f.dataType, T.StringType)).alias("text"),
                        F.col(f"`{f.name}`").cast("string").alias("value"))
               for f in df.schema if isinstance(f.dataType, T.StringType | T.IntegralType)]
        if own:
            parts.append(df.select(F.lit(name).alias("table"), F.inline(F.array(*own))))
    values = (reduce(DataFrame.union, parts).where("value IS NOT NULL").groupBy("table", "column", "text", "value")
              .agg(F.count("*").alias("n")).checkpoint())
    columns = values.groupBy("table", "column").agg(F.count("*").alias("size"), (F.max("n") > 1).alias("repeats"))
    by_hash = Window.partitionBy("table", "column").orderBy("hash")
    sketch = (sketch_candidates(values, columns)
              .withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= SKETCH_VALUES)
              .withColumn("reach", F.max("hash").over(by_hash.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .withColumn("reach", F.when(F.col("size") > SKETCH_VALUES, F.col("reach")).otherwise(2 ** 63 - 1)).checkpoint())
    side = lambda df, prefix: df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in df.columns if c != "hash"], *(["hash"] if "hash" in df.columns else []))
    source, target = side(sketch.where("repeats"), "source"), side(sketch.where("NOT repeats"), "target")
    reach = F.least("source_reach", "target_reach")
    # The share of all hashes that both sketches cover, and so of the source's values.
    expected = F.col("source_size") * (reach.cast("double") / 2.0 ** 64 + 0.5)
    keys = ["source_table", "source_column", "target_table", "target_column"]
    likely = (source.join(target, "hash").where((F.col("source_table") != F.col("target_table")) & (F.col("hash") <= reach)
                                                & (F.col("source_size") >= LEAST_USED * F.col("target_size"))
                                                & (F.col("target_size") >= LEAST_FOUND * F.col("source_size")))
              .groupBy(*keys, "source_size", "target_size").agg(F.count("*").alias("shared"), F.first(expected).alias("expected"))
              .where(F.col("shared") >= SKETCH_SHARE * F.col("expected")).drop("shared", "expected"))
    every = values.select("table", "column", "text", "value")
    common = (side(every, "source").withColumnsRenamed({"source_text": "text", "source_value": "value"}).join(likely, ["source_table", "source_column"])
              .join(side(every, "target").withColumnsRenamed({"target_text": "text", "target_value": "value"}),
                    ["target_table", "target_column", "text", "value"])
              .groupBy(*keys, "source_size", "target_size").agg(F.count("*").cast("double").alias("common")))
    shares = common.select(*keys, (F.col("common") / F.col("source_size")).alias("found_share"), (F.col("common") / F.col("target_size")).alias("used_share"))
    best = Window.partitionBy("source_table", "source_column").orderBy(F.desc("used_share"), F.desc("found_share"), "target_table", "target_column")
    return (shares.where((F.col("found_share") >= LEAST_FOUND) & (F.col("used_share") >= LEAST_USED))
            .withColumn("n", F.row_number().over(best)).where("n = 1").drop("n"))


def key_candidates(profile: DataFrame, table: str) -> DataFrame:
    """Columns that could identify the rows of a table, most likely first by ``confidence``.

    Only columns whose name ends in a key word, and whose type has exact values, are
    candidates. Confidence is the share of rows that the column would identify: distinct
    values over rows. ``key_role`` is what the name says it identifies.
    """
    words = F.split(F.lower("column_name"), "_")
    named = F.element_at(words, -1).isin(KEY_PARTS) & F.col("data_type").isin("int", "bigint", "string")
    subject = F.array_join(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), "_")
    share = lambda c: F.round(ratio(F.col(c).cast("double"), F.col("row_count")), 4)
    return profile.where(named).select(
        F.lit(table).alias("table_name"), "column_name", "data_type", F.when(subject != "", subject).alias("key_role"),
        share("distinct_count").alias("uniqueness_ratio"), share("null_count").alias("null_ratio"),
        F.round(share("distinct_count"), 2).alias("confidence"))


def widen(facts: DataFrame, joins: list[tuple[DataFrame, str, list[str]]]) -> DataFrame:
    """Left-join each (dimension, key, columns) to the facts, one dimension row per key.

    Dimensions are reduced to one row per key first, so the output has exactly
    one row per fact row; each is broadcast when its size is proven small.
    """
    out = facts
    for dim, key, cols in joins:
        side = one_per_key(dim.select(key, *cols).where(F.col(key).isNotNull()), key)
        out = out.join(bounded_broadcast(side), key, "left")
    return out


def version_diff(old: DataFrame, new: DataFrame, key: str, compare: list[str],
                 price: str) -> DataFrame:
    """Added, removed and changed rows between two versions of a keyed table."""
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in compare], F.lit(True).alias("o_present"))
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in compare], F.lit(True).alias("n_present"))
    j = o.join(n, key, "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c))
                               for c in compare]), lambda x: x.isNotNull())
    change = (F.when(F.col("o_present").isNull(), "added").when(F.col("n_present").isNull(), "removed")
              .when(F.size(diffs) > 0, "changed"))
    both = F.col("o_present").isNotNull() & F.col("n_present").isNotNull()
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(key, "change",
                    F.when(both, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                    F.col(f"o_{price}").alias(f"old_{price}"), F.col(f"n_{price}").alias(f"new_{price}")))
