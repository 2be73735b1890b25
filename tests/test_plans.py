"""Physical-plan checks: pruning, pushed filters, top-k, broadcast joins and partial window limits."""

import contextlib
import io

from bizspark.plans import quality, retail
from bizspark.operators import keys
from bizspark.plans import workspace
from bizspark.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_breakdown_reads_two_columns_and_uses_top_k(spark, sf_dir):
    p = plan(retail.driver_attribution(spark, sf_dir))
    assert "TakeOrderedAndProject" in p
    assert "ReadSchema: struct<category:string,revenue:double>" in p


def test_newest_day_filter_reaches_the_scan(spark, sf_dir):
    p = plan(retail.latest_day_orders(spark, sf_dir))
    assert "LessThan(order_ts" in p and "GreaterThanOrEqual(order_ts" in p


def test_summary_reads_only_its_measures(spark, sf_dir):
    p = plan(retail.summary_kpis(spark, sf_dir))
    assert "ReadSchema: struct<quantity:bigint,unit_price:double,revenue:double,cost:double,profit:double>" in p


def test_master_joins_are_broadcast(spark, sf_dir):
    r = read_table(spark, sf_dir, "retail_txns")
    wide = keys.widen(r, [(read_table(spark, sf_dir, "store_directory"), "store_id", workspace.WIDE_STORE_COLUMNS),
                          (workspace._catalog(spark, sf_dir, 2), "product_ref", workspace.WIDE_PRODUCT_COLUMNS)])
    p = plan(wide)
    assert p.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in p


def test_top_values_limit_rows_before_the_shuffle(spark, sf_dir):
    p = plan(quality.categorical_top_values(spark, sf_dir))
    assert p.count("WindowGroupLimit") >= 2


def test_rollup_reads_key_and_measure_only(spark, sf_dir):
    p = plan(retail.hierarchy_rollup(spark, sf_dir))
    assert "Expand" in p
    assert "ReadSchema: struct<store_id:bigint,revenue:double>" in p
