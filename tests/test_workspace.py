"""Keys, relationships, the wide table and table semantics."""

import os

import pandas as pd
import pytest

from bizspark.operators import keys
from bizspark.plans import workspace
from bizspark.sources.tables import WORKSPACE_TABLES
from compare import assert_same_rows
from pyspark.sql import functions as F

CASES = [
    (workspace.orphan_references, workspace.ORPHAN_REFERENCES_SQL),
    (workspace.unified_wide_table, workspace.UNIFIED_WIDE_TABLE_SQL),
    (workspace.catalog_version_diff, workspace.CATALOG_VERSION_DIFF_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def _text(s: pd.Series) -> pd.Series:
    return s.astype(str)


def test_relationships_match_pandas(spark, sf_dir):
    got = {(r.table_a, r.table_b, r.column_name): (r.common_values, r.max_rows_a, r.max_rows_b, r.cardinality)
           for r in workspace.relationship_discovery(spark, sf_dir).collect()}
    frames = {t: pd.read_parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in WORKSPACE_TABLES}
    want = {}
    names = sorted(frames)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            for c in set(frames[a].columns) & set(frames[b].columns):
                if c in ("content", "evidence", "kpis", "predictions", "tables_used", "columns_used"):
                    continue
                if frames[a][c].dtype != frames[b][c].dtype:
                    continue
                va = frames[a][c].dropna().astype(str).value_counts()
                vb = frames[b][c].dropna().astype(str).value_counts()
                common = va.index.intersection(vb.index)
                if len(common) == 0:
                    continue
                ma, mb = int(va[common].max()), int(vb[common].max())
                card = "1:1" if ma <= 1 and mb <= 1 else "1:N" if ma <= 1 else "N:1" if mb <= 1 else "N:M"
                want[(a, b, c)] = (len(common), ma, mb, card)
    for k, v in want.items():
        assert got.get(k) == v, k
    assert ("retail_txns", "store_directory", "store_id") in got


def test_wide_table_keeps_row_count(spark, odd_dir):
    wide = workspace.unified_wide_table(spark, odd_dir)
    n = pd.read_parquet(os.path.join(odd_dir, "retail_txns.parquet")).shape[0]
    assert wide.count() == n


def test_semantics_run(spark, sf_dir):
    pk = {r.column_name: r.confidence for r in workspace.primary_key_candidates(spark, sf_dir).collect()}
    assert "txn_line_id" in pk
    roles = {r.table_name: r for r in workspace.table_roles(spark, sf_dir).collect()}
    assert {name: r.role for name, r in roles.items()} == {
        "retail_txns": "fact", "security_log": "fact", "audit_trail": "fact", "product_catalog": "dimension", "store_directory": "dimension"}
    assert roles["retail_txns"].is_primary_fact
    assert sum(r.is_primary_fact for r in roles.values()) == 1
    sem = {(r.table_name, r.column_name): r.semantic_type
           for r in workspace.semantic_column_types(spark, sf_dir).collect()}
    assert sem[("security_log", "src_ip")] == "ip_address"
    assert sem[("audit_trail", "user_email")] == "email"
    assert sem[("retail_txns", "order_ts")] == "datetime"
    assert sem[("retail_txns", "country")] == "country" and sem[("retail_txns", "product_ref")] == "identifier"
    assert sem[("audit_trail", "duration_ms")] == "duration" and sem[("retail_txns", "unit_price")] == "currency"
    targets = {r.column_name: r.target_type for r in workspace.target_suggestions(spark, sf_dir).collect()}
    assert targets.get("revenue") == "series" and not {"product_ref", "line_no"} & set(targets)


def test_confidence_is_the_share_of_fitting_values(spark):
    # Made-up addresses and labels.
    rows = [("a@example.com", 1.5, "x", "DE", None), ("b@example.com", None, "y z", "DE", None), ("none", 2.0, "v", "FR", None), (None, -1.0, "w", None, None)]
    df = spark.createDataFrame(rows, "contact string, unit_price double, order_ref string, country string, note string")
    got = {r.column_name: (r.semantic_type, r.confidence) for r in workspace.semantic_types(df).collect()}
    # Two of three countries are distinct, which halves nothing but takes two thirds off its three quarters.
    assert got == {"contact": ("email", 0.5), "unit_price": ("currency", 0.75), "order_ref": ("identifier", 0.75), "country": ("country", 0.25),
                   "note": ("text", 0.0)}


def test_foreign_keys_point_at_unique_side(spark, sf_dir):
    fks = {(r.fk_table, r.fk_column, r.pk_table) for r in workspace.foreign_keys(spark, sf_dir).collect()}
    assert ("retail_txns", "store_id", "store_directory") in fks


def plain_keys(tables):
    """Every source column against every target column, by set operations."""
    sets = {}
    for name, df in tables.items():
        for c in df.columns:
            if pd.api.types.is_integer_dtype(df[c]) or all(isinstance(v, str) for v in df[c].dropna()):
                v = df[c].dropna()
                sets[name, c] = set(v), v.duplicated().any()
    best = {}
    for s, (mine, repeats) in sets.items():
        fits = [(-len(mine & other) / len(other), -len(mine & other) / len(mine), *t) for t, (other, again) in sets.items()
                if repeats and not again and s[0] != t[0] and other and len(mine & other) >= 0.95 * len(mine) and len(mine & other) >= 0.5 * len(other)]
        if fits:
            used, found, *t = min(fits)
            best[s] = (*t, -found, -used)
    return best


def test_keys_are_found_whatever_they_are_called(spark, sf_dir):
    tables = {n: pd.read_parquet(os.path.join(sf_dir, f"{n}.parquet")) for n in workspace.ORDER_TABLES}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in workspace.value_matched_keys(spark, sf_dir).collect()}
    want = plain_keys(tables)
    assert set(got) == set(want) and len(want) >= 4
    for k, (*names, found, used) in want.items():
        assert list(got[k][:2]) == names and abs(got[k][2] - found) < 1e-12 and abs(got[k][3] - used) < 1e-12


def test_numbers_and_texts_never_match(spark):
    a = spark.createDataFrame([(1, "1"), (1, "1"), (2, "2"), (None, None)], "x int, y string")
    b = spark.createDataFrame([("1",), ("2",)], "z string")
    c = spark.createDataFrame([(1,), (2,), (3,)], "w long")
    got = {(r.source_column, r.target_column, r.used_share) for r in keys.value_matched_keys({"a": a, "b": b, "c": c}).collect()}
    assert got == {("x", "w", 2 / 3), ("y", "z", 1.0)}


def test_sketch_of_a_large_column_is_chosen_among_few_values(spark):
    values = spark.range(200_000).select(F.lit("t").alias("table"), F.lit("c").alias("column"), F.lit(False).alias("text"),
                                         F.col("id").cast("string").alias("value"))
    columns = spark.createDataFrame([("t", "c", 200_000)], "table string, column string, size long")
    kept = [r.hash for r in keys.sketch_candidates(values, columns).collect()]
    smallest = [r.hash for r in values.select(F.xxhash64("text", "value").alias("hash")).orderBy("hash").limit(keys.SKETCH_VALUES).collect()]
    assert sorted(kept)[:keys.SKETCH_VALUES] == smallest and len(kept) < 5 * keys.SKETCH_VALUES
