"""Composite analysis, catalogue, lineage and evaluation jobs."""

from pyspark.sql import functions as F

from bizspark.plans import catalog


def test_catalog_jobs(spark, sf_dir):
    scores = catalog.keyword_domain_scoring(spark, sf_dir)
    best = {(r.table_name, r.rule_set): r.label for r in scores.where(F.col("level") == "table").collect()}
    assert best[("retail_txns", "domain")] == "retail"
    cat = catalog.catalogue_search(spark, sf_dir, search="price")
    assert {r.column_name for r in cat.collect()} >= {"unit_price", "list_price"}
    edges = catalog.lineage_graph(spark, sf_dir)
    assert edges.where(F.col("relation") == "joins").count() > 0
    impact = {(r.direction, r.node_id) for r in catalog.column_impact(spark, sf_dir).collect()}
    assert ("downstream", "kpi:total_revenue") in impact and ("upstream", "table:retail_txns") in impact
    assert ("downstream", "dashboard:workspace_dashboard") in impact


def test_evaluation_jobs(spark, sf_dir):
    labels = {r.label: r for r in catalog.label_detection_scores(spark, sf_dir).collect()}
    assert labels["measure"].recall == 1.0
    ev = catalog.evaluation_score(spark, sf_dir).first()
    assert 0 <= ev.overall_score <= 1 and len(ev.dimensions) == 5


def test_evaluation_profiles_the_table_once(spark, sf_dir, monkeypatch):
    from bizspark.operators import profile

    calls, whole = [], profile.column_profile
    monkeypatch.setattr(profile, "column_profile", lambda df: calls.append(1) or whole(df))
    assert 0 < catalog.evaluation_score(spark, sf_dir).first().overall_score <= 1
    assert len(calls) == 1
