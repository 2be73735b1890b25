"""Security-log and audit-trail jobs against their SQL statements."""

import os

import pytest

from bizspark.plans import security
from compare import assert_same_rows

CASES = [
    (security.security_log_report, security.SECURITY_LOG_REPORT_SQL),
    (security.security_top_entities, security.SECURITY_TOP_ENTITIES_SQL),
    (security.severity_action_distribution, security.SEVERITY_ACTION_DISTRIBUTION_SQL),
    (security.security_hourly_timeline, security.SECURITY_HOURLY_TIMELINE_SQL),
    (security.security_log_load, security.SECURITY_LOG_LOAD_SQL),
    (security.audit_log_search, security.AUDIT_LOG_SEARCH_SQL),
    (security.audit_action_summary, security.AUDIT_ACTION_SUMMARY_SQL),
    (security.audit_csv_export, security.AUDIT_CSV_EXPORT_SQL),
    (security.user_activity_sessions, security.USER_ACTIVITY_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_audit_search_filters_and_pages(spark, sf_dir):
    sql = """
    WITH m AS (SELECT * FROM audit_trail WHERE action = 'LOGIN' AND
               (contains(lower(user_email), 'a') OR contains(lower(action), 'a')
                OR contains(lower(affected_resource), 'a') OR contains(lower(workspace_id), 'a')))
    SELECT audit_id, event_ts, user_email, action, workspace_id, status, affected_resource,
           (SELECT COUNT(*) FROM m) AS total_matches
    FROM m ORDER BY event_ts DESC, audit_id DESC LIMIT 5 OFFSET 3"""
    got = security.audit_log_search(spark, sf_dir, action="LOGIN", search="A", limit=5, offset=3)
    assert_same_rows(got, sf_dir, sql)


def test_csv_export_has_header_and_all_rows(spark, sf_dir):
    rows = security.audit_csv_export(spark, sf_dir).count()
    from bizspark.session import output_path
    path = output_path(spark, sf_dir, "audit_export_csv")
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    lines = 0
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as fh:
            first = fh.readline()
            assert first.startswith("audit_id,event_ts")
            lines += 1
    assert parts and rows > 0 and lines == len(parts)
    back = spark.read.option("header", True).option("multiLine", True).csv(path)
    assert back.count() == rows


def test_sessions_across_buckets_match_python(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from bizspark.operators import logs

    # Made-up audit events: a long session crossing hour buckets, gaps of exactly 30 and
    # 31 minutes, repeated timestamps, mixed-case e-mails and a second user.
    t0 = dt.datetime(2024, 3, 1, 9, 50)
    offsets = [0, 20, 40, 60, 80, 100, 130, 161, 161, 191, 400, 430]
    rows = [("A@x.io" if i % 2 else "a@x.io", t0 + dt.timedelta(minutes=m), f"act{i % 3}",
             "FAILURE" if i % 4 == 0 else "SUCCESS") for i, m in enumerate(offsets)]
    rows += [("b@x.io", t0 + dt.timedelta(minutes=m), "LOGIN", "SUCCESS") for m in (5, 36, 67)]
    df = spark.createDataFrame(rows, "user_email string, event_ts timestamp_ntz, action string, status string")
    got = sorted(tuple(r) for r in logs.activity_sessions(
        df, user=F.lower(F.col("user_email")), time="event_ts", action="action", status="status").collect())
    want = []
    for u in sorted({r[0].lower() for r in rows}):
        evs = sorted((r for r in rows if r[0].lower() == u), key=lambda r: r[1])
        cur = [evs[0]]
        for e in evs[1:]:
            if e[1] - cur[-1][1] > dt.timedelta(minutes=30):
                want.append(cur)
                cur = [e]
            else:
                cur.append(e)
        want.append(cur)
    want = sorted((s[0][0].lower(), s[0][1], s[-1][1] + dt.timedelta(minutes=30), len(s),
                   sum(e[3] == "FAILURE" for e in s), len({e[2] for e in s})) for s in want)
    assert got == want
    assert len(want) == 6


@pytest.mark.parametrize("query,sql", [(security.failed_login_bursts, security.FAILED_LOGIN_BURSTS_SQL),
                                       (security.late_arrivals_by_source, security.LATE_ARRIVALS_BY_SOURCE_SQL)],
                         ids=["bursts", "late"])
def test_log_health_matches_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
