"""Catalogue, lineage and evaluation jobs over the workspace inventory.

The inventory is one row per (table, column) of the workspace; for uploaded
files the columns come from each file's header line. Keyword rules are a
small rules table, joined to the inventory on the words of each name, so
matching is a hash join and not a nested loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark.functions.columns import count_if, ratio
from bizspark.functions.joins import bounded_broadcast
from bizspark.operators import profile
from bizspark.operators.stored_profiles import stored_profile
from bizspark.plans.workspace import roles_of_tables
from bizspark.session import output_path, output_root
from bizspark.sources import uploads
from bizspark.sources.tables import read_table, table_path

# Words that say what a column or table is about, per rule set. A word counts where it is a
# whole part of a name.
RULES = {
    "domain": {
        "retail": ["basket", "brand", "category", "customer", "discount", "order", "price", "product", "quantity", "revenue", "store"],
        "security": ["attack", "dst", "firewall", "port", "protocol", "severity", "signature", "src", "threat"],
        "app_usage": ["agent", "audit", "login", "message", "question", "session", "user", "workspace"],
        "accounting": ["account", "balance", "credit", "debit", "invoice", "ledger", "tax", "vat"],
        "logistics": ["carrier", "delivery", "freight", "parcel", "pallet", "ship", "stock", "warehouse"],
        "staff": ["contract", "employee", "manager", "payroll", "salary", "shift", "vacation"],
        "marketing": ["audience", "banner", "campaign", "click", "newsletter", "voucher"],
        "production": ["batch", "defect", "downtime", "machine", "scrap", "sensor"],
    },
    "dataset_type": {
        "transactions": ["invoice", "line", "order", "payment", "quantity", "txn"],
        "master_data": ["brand", "code", "description", "launched", "list", "name", "opened"],
        "event_log": ["action", "event", "log", "received", "severity"],
        "conversation": ["content", "message", "question", "role"],
        "snapshots": ["captured", "forecast", "kpi", "snapshot"],
    },
    "entity": {
        "customer": ["buyer", "client", "customer"],
        "order": ["invoice", "order", "receipt"],
        "product": ["article", "item", "product", "sku"],
        "store": ["branch", "shop", "store"],
        "user": ["email", "user", "username"],
        "workspace": ["workspace"],
        "network_address": ["dst", "ip", "src"],
    },
    "hierarchy": {
        "place": ["city", "country", "region", "store"],
        "product_group": ["brand", "category", "product", "subcategory"],
        "calendar": ["date", "day", "month", "quarter", "ts", "week", "year"],
    },
}


def rules_table(spark: SparkSession) -> DataFrame:
    """The keyword rules as a (rule_set, label, keyword) table."""
    rows = [(rs, label, kw) for rs, labels in RULES.items() for label, kws in labels.items() for kw in kws]
    return spark.createDataFrame(rows, "rule_set string, label string, keyword string")


def match_keywords(inventory: DataFrame, name_col: str, rules: DataFrame) -> DataFrame:
    """(inventory row, rule_set, label, keyword) for every keyword that is a whole word of the name."""
    words = F.array_distinct(F.split(F.lower(F.col(name_col)), "[^a-z0-9]+"))
    return inventory.withColumn("keyword", F.explode(words)).join(bounded_broadcast(rules), "keyword")


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, column_name) for the retail table and the header of every accepted upload."""
    retail_cols = spark.createDataFrame([(c,) for c in read_table(spark, data_dir, "retail_txns").columns],
                                        "column_name string").withColumn("table_name", F.lit("retail_txns"))
    files = read_table(spark, data_dir, "upload_files")
    ok = uploads.preflight(files).where(F.col("status").isin("ok", "header_only")).select("file_id")
    text = F.regexp_replace(F.col("content").cast("string"), "^﻿", "")
    header = F.regexp_replace(F.split(text, "\n")[0], "\r$", "")
    heads = (files.join(ok, "file_id", "left_semi")
             .select(F.concat(uploads.table_name(F.col("file_name")), F.lit("#"), F.col("file_id").cast("string"))
                     .alias("table_name"), header.alias("h"), uploads.sniff_delimiter(text).alias("d")))
    cols = heads.select("table_name", F.explode(F.split("h", F.concat(F.lit("\\Q"), F.col("d"), F.lit("\\E"))))
                        .alias("column_name"))
    cols = cols.select("table_name", F.trim(F.regexp_replace("column_name", '^"|"$', "")).alias("column_name"))
    return retail_cols.select("table_name", "column_name").unionByName(cols.where(F.col("column_name") != ""))


def keyword_domain_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best label per rule set for every table and every column, with score and confidence.

    A table's score for a label is the number of its columns containing a
    keyword of that label; a column's score is the number of keywords it
    contains. The best label per (table or column, rule set) wins by score,
    ties by label name; confidence = min(0.95, 0.5 + 0.1 x score).
    """
    hits = match_keywords(inventory(spark, data_dir), "column_name", rules_table(spark))
    col_scores = hits.groupBy("table_name", "column_name", "rule_set", "label").agg(
        F.count(F.lit(1)).alias("score"))
    tab_scores = (hits.select("table_name", "column_name", "rule_set", "label").distinct()
                  .groupBy("table_name", "rule_set", "label").agg(F.count(F.lit(1)).alias("score"))
                  .withColumn("column_name", F.lit(None).cast("string")))
    both = (col_scores.withColumn("level", F.lit("column"))
            .unionByName(tab_scores.withColumn("level", F.lit("table"))))
    w = Window.partitionBy("level", "table_name", "column_name", "rule_set").orderBy(
        F.col("score").desc(), F.col("label"))
    best = both.withColumn("rk", F.row_number().over(w)).where(F.col("rk") == 1)
    return best.select("level", "table_name", "column_name", "rule_set", "label",
                       F.col("score").cast("long"),
                       F.round(F.least(F.lit(0.95), 0.5 + 0.1 * F.col("score")), 2).alias("confidence"))


CATALOG_TABLES = ["retail_txns", "product_catalog", "store_directory"]


def catalogue_search(spark: SparkSession, data_dir: str, search: str | None = None,
                     domain: str | None = None) -> DataFrame:
    """Catalogue rows per (table, column): null share, distinct count, category, table rows and tags.

    ``search`` keeps rows whose table or column name contains the text (any
    case); ``domain`` keeps tables tagged with that domain. Profiles are stored, so a
    search reads only files that have changed since the last one; distinct counts are estimates.
    """
    parts = [profile.column_roles(stored_profile(spark, table_path(data_dir, name), output_path(spark, data_dir, f"catalogue_profiles/{name}")))
             .withColumn("table_name", F.lit(name)) for name in CATALOG_TABLES]
    cols = reduce(DataFrame.union, parts)
    rules = rules_table(spark).where(F.col("rule_set") == "domain")
    domains = (match_keywords(cols.select("table_name", "column_name"), "column_name", rules)
               .groupBy("table_name", "label").agg(F.count(F.lit(1)).alias("n")))
    tags = domains.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("label").alias("l"))))
        .alias("d"))
    tags = tags.select("table_name", F.transform("d", lambda x: x["l"]).alias("domains"))
    troles = roles_of_tables(cols).select("table_name", F.col("role").alias("table_role"))
    out = (cols.join(tags, "table_name", "left").join(troles, "table_name", "left")
           .select("table_name", "column_name", "data_type", F.col("role").alias("category"), "null_pct",
                   "distinct_count", F.col("row_count").alias("table_rows"),
                   F.array_distinct(F.concat(F.array("table_role"), F.coalesce("domains", F.array()))).alias("tags")))
    if search:
        s = search.lower()
        out = out.where(F.lower("table_name").contains(s) | F.lower("column_name").contains(s))
    if domain:
        out = out.where(F.array_contains("tags", domain))
    return out


# Which KPI reads which column, the report the KPIs appear in and the dashboard showing it.
KPI_COLUMNS = {
    "total_revenue": ["revenue"], "avg_order_value": ["revenue", "order_ref"],
    "gross_margin": ["revenue", "cost"], "profit_margin": ["profit", "revenue"],
    "repeat_customers": ["customer_ref", "order_ref"], "units_sold": ["quantity"],
    "freight_ratio": ["freight", "revenue"], "discount_ratio": ["discount", "revenue"],
    "avg_rating": ["rating"], "monthly_revenue": ["revenue", "order_ts"],
}
REPORT = "executive_report"
DASHBOARD = "workspace_dashboard"


def lineage_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage edges dataset -> table -> column -> relationship / KPI -> report -> dashboard.

    One row per edge with the type and id of both ends; relationships come
    from same-named columns shared by the catalogue tables.
    """
    from bizspark.operators import keys

    tables = {n: read_table(spark, data_dir, n) for n in CATALOG_TABLES}
    cols = None
    for n, df in tables.items():
        c = spark.createDataFrame([(n, x) for x in df.columns], "t string, c string")
        cols = c if cols is None else cols.unionByName(c)

    def edge(src_type, src, dst_type, dst, rel):
        return F.struct(F.lit(src_type).alias("src_type"), src.alias("src_id"), F.lit(dst_type).alias("dst_type"),
                        dst.alias("dst_id"), F.lit(rel).alias("relation"))

    ds = F.lit(f"dataset:{data_dir.rstrip('/').split('/')[-1]}")
    t_id = F.concat(F.lit("table:"), F.col("t"))
    c_id = F.concat(F.lit("column:"), F.col("t"), F.lit("."), F.col("c"))
    table_edges = cols.select("t").distinct().select(F.inline(F.array(edge("dataset", ds, "table", t_id, "contains"))))
    column_edges = cols.select(F.inline(F.array(edge("table", t_id, "column", c_id, "has_column"))))
    rel = keys.relationships(tables)
    r_id = F.concat(F.lit("relationship:"), F.col("table_a"), F.lit("-"), F.col("table_b"), F.lit("."),
                    F.col("column_name"))
    rel_edges = rel.select(F.inline(F.array(
        edge("column", F.concat(F.lit("column:"), F.col("table_a"), F.lit("."), F.col("column_name")),
             "relationship", r_id, "joins"),
        edge("relationship", r_id, "column", F.concat(F.lit("column:"), F.col("table_b"), F.lit("."),
                                                      F.col("column_name")), "joins"))))
    kpis = spark.createDataFrame([(k, c) for k, cs in KPI_COLUMNS.items() for c in cs], "k string, c string")
    kpi_edges = (kpis.join(cols.where(F.col("t") == "retail_txns"), "c")
                 .select(F.inline(F.array(edge("column", c_id, "kpi", F.concat(F.lit("kpi:"), F.col("k")),
                                               "feeds")))))
    report_edges = kpis.select("k").distinct().select(F.inline(F.array(
        edge("kpi", F.concat(F.lit("kpi:"), F.col("k")), "report", F.lit(f"report:{REPORT}"), "appears_in"))))
    dash = report_edges.limit(1).select(F.inline(F.array(
        edge("report", F.lit(f"report:{REPORT}"), "dashboard", F.lit(f"dashboard:{DASHBOARD}"), "shown_on"))))
    out = table_edges
    for p in [column_edges, rel_edges, kpi_edges, report_edges, dash]:
        out = out.unionByName(p)
    return out


def column_impact(spark: SparkSession, data_dir: str, column: str = "revenue",
                  table: str = "retail_txns") -> DataFrame:
    """Upstream origin and downstream impact of one column along the lineage edges.

    Each hop joins the newest nodes with the edges, until no new node appears. The edges are
    computed once and kept in the shared checkpoint folder.
    """
    output_root(spark)
    edges = lineage_graph(spark, data_dir).checkpoint()
    start = f"column:{table}.{column}"
    out = None
    for direction, a, b, t in [("downstream", "src_id", "dst_id", "dst_type"),
                               ("upstream", "dst_id", "src_id", "src_type")]:
        steps = edges.where(~F.col(t).isin("relationship") | F.lit(direction == "downstream")).select(
            F.col(a).alias("from"), F.col(b).alias("node"), F.col(t).alias("node_type"))
        seen = newest = spark.createDataFrame([(start, None, 0)], "node string, node_type string, hops int")
        while newest.take(1):
            newest = (newest.select(F.col("node").alias("from"), (F.col("hops") + 1).alias("hops")).join(steps, "from")
                      .select("node", "node_type", "hops").distinct().join(seen.select("node"), "node", "left_anti").checkpoint())
            seen = seen.unionByName(newest)
        found = seen.where("hops > 0").withColumn("direction", F.lit(direction))
        out = found if out is None else out.unionByName(found)
    return out.select(F.lit(start).alias("column_id"), "direction", F.col("node").alias("node_id"),
                      "node_type", "hops")


# Expected roles of the retail columns, used as the truth for scoring role detection.
EXPECTED_ROLES = {
    "measure": ["quantity", "unit_price", "discount", "freight", "revenue", "cost", "profit"],
    "identifier": ["txn_line_id", "order_ref", "customer_ref", "product_ref", "store_id"],
    "temporal": ["order_ts", "ingested_at"],
    "dimension": ["category", "country", "status", "payment_method"],
}


def label_detection_scores(spark: SparkSession, data_dir: str, profiled: DataFrame | None = None) -> DataFrame:
    """Precision, recall, F1 and coverage of detected column roles against the expected roles.

    ``profiled`` is the retail table's column profile, if there is one already.
    """
    df = read_table(spark, data_dir, "retail_txns")
    detected = profile.column_roles(profiled or profile.column_profile(df)).select(
        "column_name", F.col("role").alias("label"))
    expected = spark.createDataFrame([(c, r) for r, cs in EXPECTED_ROLES.items() for c in cs],
                                     "column_name string, label string")
    j = (detected.withColumn("d", F.lit(True))
         .join(expected.withColumn("e", F.lit(True)), ["column_name", "label"], "full_outer"))
    per = j.groupBy("label").agg(
        count_if(F.col("d") & F.col("e")).alias("true_positives"),
        count_if(F.col("d") & F.col("e").isNull()).alias("false_positives"),
        count_if(F.col("e") & F.col("d").isNull()).alias("false_negatives"))
    present = expected.join(spark.createDataFrame([(c,) for c in df.columns], "column_name string"),
                            "column_name").groupBy("label").agg(F.count(F.lit(1)).alias("present"))
    exp_n = expected.groupBy("label").agg(F.count(F.lit(1)).alias("expected"))
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    p = ratio(tp.cast("double"), tp + fp)
    r = ratio(tp.cast("double"), tp + fn)
    return (per.join(exp_n, "label", "left").join(present, "label", "left")
            .select(F.lit("retail_txns").alias("data_set"), "label", "true_positives", "false_positives",
                    "false_negatives", F.round(p, 4).alias("precision"), F.round(r, 4).alias("recall"),
                    F.round(ratio(2 * p * r, p + r), 4).alias("f1"),
                    F.round(ratio(F.col("present").cast("double"), "expected"), 4).alias("coverage")))


# Weights of the evaluation dimensions.
EVALUATION_WEIGHTS = {"role_detection": 0.30, "data_quality": 0.25, "readiness": 0.15,
                      "health": 0.15, "mapping_coverage": 0.15}


def evaluation_score(spark: SparkSession, data_dir: str, weak_below: float = 0.7) -> DataFrame:
    """Weighted score of the retail data set over five dimensions and the list of weak ones.

    Three of the dimensions read the table's column profile, which is computed once for all.
    """
    from bizspark.plans import analysis, quality, scores

    output_root(spark)
    profiled = profile.column_profile(read_table(spark, data_dir, "retail_txns")).checkpoint()
    f1 = label_detection_scores(spark, data_dir, profiled).agg(F.avg("f1").alias("v"))
    dq = scores.quality_dimensions(spark, data_dir).select((F.col("overall") / 100).alias("v"))
    rd = scores.analysis_readiness(spark, data_dir, profiled).select((F.col("readiness_score") / 100).alias("v"))
    hs = quality.health_score_v1(spark, data_dir).select((F.col("health_score") / 100).alias("v"))
    mc = analysis.retail_column_mapping(spark, data_dir, profiled).agg(
        (count_if(F.col("column_name").isNotNull()) / F.count(F.lit(1))).alias("v"))
    parts = [("role_detection", f1), ("data_quality", dq), ("readiness", rd), ("health", hs),
             ("mapping_coverage", mc)]
    dims = None
    for name, d in parts:
        row = d.select(F.lit(name).alias("dimension"), F.col("v").cast("double").alias("score"),
                       F.lit(EVALUATION_WEIGHTS[name]).alias("weight"))
        dims = row if dims is None else dims.unionByName(row)
    return dims.agg(
        F.lit("retail_txns").alias("data_set"),
        F.round(F.sum(F.col("score") * F.col("weight")) / F.sum("weight"), 4).alias("overall_score"),
        F.sort_array(F.collect_list(F.struct("dimension", F.round("score", 4).alias("score")))).alias("dimensions"),
        F.sort_array(F.collect_list(F.when(F.col("score") < weak_below, F.col("dimension")))).alias("weak_dimensions"))
