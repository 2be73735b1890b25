"""Security-log and audit-trail jobs over a workspace folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.operators import logs
from bizspark.session import output_path
from bizspark.sources.tables import read_table

_CRIT = "('critical', 'high', 'error', 'fatal', 'severe')"
_BLOCK = "('block', 'blocked', 'deny', 'denied', 'drop', 'dropped', 'reject')"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "security_log")


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_trail")


def security_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, critical, blocked and failed-login counts with a risk score and threat level."""
    return logs.security_report(_log(spark, data_dir), severity="severity", action="action")


SECURITY_LOG_REPORT_SQL = f"""
WITH s AS (SELECT COUNT(*) AS total_events,
                  COUNT(*) FILTER (WHERE lower(severity) IN {_CRIT}) AS critical_events,
                  COUNT(*) FILTER (WHERE lower(action) IN {_BLOCK}) AS blocked_events,
                  COUNT(*) FILTER (WHERE contains(lower(action), 'fail') OR contains(lower(action), 'deny'))
                    AS failed_logins
           FROM security_log),
r AS (SELECT *, CAST(CASE WHEN total_events = 0 THEN 65
                     ELSE LEAST(99, GREATEST(20, FLOOR(45 + 3 * 100.0 * critical_events / total_events)))
                     END AS INTEGER) AS risk_score FROM s)
SELECT *, CASE WHEN risk_score > 80 THEN 'CRITICAL RISK' WHEN risk_score > 60 THEN 'ELEVATED'
               ELSE 'NORMAL' END AS threat_level FROM r
"""


def security_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten source addresses, target addresses and attack types by events."""
    return logs.top_values(_log(spark, data_dir),
                           {"source": "src_ip", "target": "dst_ip", "attack": "attack_type"}, 10)


SECURITY_TOP_ENTITIES_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (SELECT '{k}' AS kind,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c}) AS INTEGER) AS rank,
       {c} AS value, COUNT(*) AS event_count
FROM security_log WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY event_count DESC, value LIMIT 10)"""
    for k, c in [("source", "src_ip"), ("target", "dst_ip"), ("attack", "attack_type")])


def severity_action_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per stored severity and per stored action."""
    return logs.value_distribution(_log(spark, data_dir), ["severity", "action"])


SEVERITY_ACTION_DISTRIBUTION_SQL = """
SELECT 'severity' AS field, severity AS value, COUNT(*) AS event_count FROM security_log GROUP BY severity
UNION ALL
SELECT 'action', action, COUNT(*) FROM security_log GROUP BY action
"""


def security_hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event, critical and blocked counts by event time."""
    return logs.hourly_timeline(_log(spark, data_dir), time="event_time", severity="severity",
                                action="action")


SECURITY_HOURLY_TIMELINE_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE lower(severity) IN {_CRIT}) AS critical_events,
       COUNT(*) FILTER (WHERE lower(action) IN {_BLOCK}) AS blocked_events
FROM security_log WHERE event_time IS NOT NULL GROUP BY 1
"""


def security_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated, normalised security log written partitioned by event day."""
    clean = logs.normalise_security(_log(spark, data_dir), key="log_id", action="action",
                                    severity="severity", time="event_time")
    path = output_path(spark, data_dir, "security_log_clean")
    clean.write.mode("overwrite").partitionBy("event_day").parquet(path)
    cols = _log(spark, data_dir).columns + ["action_norm", "severity_norm", "event_day"]
    return spark.read.parquet(path).select(*cols)


SECURITY_LOG_LOAD_SQL = """
SELECT DISTINCT ON (log_id) *, lower(trim(action)) AS action_norm, lower(trim(severity)) AS severity_norm,
       CAST(event_time AS DATE) AS event_day
FROM security_log
"""


def audit_log_search(spark: SparkSession, data_dir: str, *, user_email: str | None = None,
                     action: str | None = None, workspace_id: str | None = None,
                     search: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of audit entries matching the filters, newest first, with the total."""
    return logs.audit_page(_audit(spark, data_dir), limit=limit, offset=offset,
                           user_email=user_email, action=action, workspace_id=workspace_id,
                           search=search)


AUDIT_LOG_SEARCH_SQL = """
SELECT audit_id, event_ts, user_email, action, workspace_id, status, affected_resource,
       (SELECT COUNT(*) FROM audit_trail) AS total_matches
FROM audit_trail ORDER BY event_ts DESC, audit_id DESC LIMIT 50
"""


def audit_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, failures and distinct users per action."""
    return logs.audit_summary(_audit(spark, data_dir))


AUDIT_ACTION_SUMMARY_SQL = """
SELECT action, COUNT(*) AS entries, COUNT(*) FILTER (WHERE status IN ('FAILURE', 'DENIED')) AS failures,
       COUNT(DISTINCT lower(user_email)) AS users
FROM audit_trail GROUP BY action
"""


def audit_csv_export(spark: SparkSession, data_dir: str, *, user_email: str | None = None,
                     action: str | None = None, workspace_id: str | None = None,
                     search: str | None = None) -> DataFrame:
    """Matching audit rows, also written as a CSV folder with a header, newest first."""
    rows = logs.audit_filter(_audit(spark, data_dir), user_email=user_email, action=action,
                             workspace_id=workspace_id, search=search)
    path = output_path(spark, data_dir, "audit_export_csv")
    (rows.orderBy(F.col("event_ts").desc(), F.col("audit_id").desc())
     .write.mode("overwrite").option("header", True).csv(path))
    return rows


AUDIT_CSV_EXPORT_SQL = "SELECT * FROM audit_trail"


def user_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user audit sessions split by 30 minutes of inactivity."""
    return logs.activity_sessions(_audit(spark, data_dir), user=F.lower(F.col("user_email")),
                                  time="event_ts", action="action", status="status")


USER_ACTIVITY_SESSIONS_SQL = """
WITH e AS (SELECT lower(user_email) AS "user", event_ts, action, status FROM audit_trail),
g AS (SELECT *, CASE WHEN LAG(event_ts) OVER (PARTITION BY "user" ORDER BY event_ts) IS NULL
                       OR event_ts > LAG(event_ts) OVER (PARTITION BY "user" ORDER BY event_ts)
                                     + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM e),
s AS (SELECT *, SUM(new) OVER (PARTITION BY "user" ORDER BY event_ts
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT "user", MIN(event_ts) AS session_start, MAX(event_ts) + INTERVAL 30 MINUTE AS session_end,
       COUNT(*) AS entries, COUNT(*) FILTER (WHERE status IN ('FAILURE', 'DENIED')) AS failures,
       COUNT(DISTINCT action) AS distinct_actions
FROM s GROUP BY "user", sid
"""


BURST_MIN_EVENTS = 5


def failed_login_bursts(spark: SparkSession, data_dir: str, min_events: int = BURST_MIN_EVENTS) -> DataFrame:
    """Source addresses with at least five failed logins in a ten-minute window of event time.

    Copies of a log id count once. Each (source, window) is one group of a
    partial aggregate, so a source address holding a large share of the log is
    split across its windows.
    """
    log = _log(spark, data_dir).dropDuplicates(["log_id"])
    failed = log.where(logs.is_failed_login("action") & F.col("event_time").isNotNull())
    w = F.window(F.col("event_time").cast("timestamp"), "10 minutes")
    return (failed.groupBy("src_ip", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("failed_logins"),
                 F.count_distinct("username").alias("usernames"),
                 F.count_distinct("dst_ip").alias("targets"))
            .where(F.col("failed_logins") >= min_events)
            .select("src_ip", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                    "failed_logins", "usernames", "targets"))


FAILED_LOGIN_BURSTS_SQL = """
WITH d AS (SELECT DISTINCT ON (log_id) * FROM security_log),
f AS (SELECT src_ip, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, username, dst_ip FROM d
      WHERE event_time IS NOT NULL AND (contains(lower(action), 'fail') OR contains(lower(action), 'deny')))
SELECT src_ip, window_start, window_start + INTERVAL 10 MINUTE AS window_end, COUNT(*) AS failed_logins,
       COUNT(DISTINCT username) AS usernames, COUNT(DISTINCT dst_ip) AS targets
FROM f GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""


def late_arrivals_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source address and event day: events, events received over an hour late, worst delay (hours)."""
    log = _log(spark, data_dir).dropDuplicates(["log_id"])
    delay = (F.unix_micros(F.col("received_at").cast("timestamp"))
             - F.unix_micros(F.col("event_time").cast("timestamp"))) / 3_600_000_000.0
    return (log.where(F.col("event_time").isNotNull())
            .groupBy("src_ip", F.to_date("event_time").alias("event_day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(delay > 1.0, 1)).alias("late_events"),
                 F.max(delay).alias("max_delay_hours")))


LATE_ARRIVALS_BY_SOURCE_SQL = """
SELECT src_ip, CAST(event_time AS DATE) AS event_day, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_events,
       MAX((epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0) AS max_delay_hours
FROM (SELECT DISTINCT ON (log_id) * FROM security_log) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""
