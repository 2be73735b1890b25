"""Event-log analytics: security summaries, top talkers, timelines, audit search and sessions.

All operators are single aggregates or grouped aggregates. A source address
holding a large share of the log is a hot key for ``groupBy(src_ip)``; the
partial aggregate collapses it to one row per map task before the shuffle, so
the hot key never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizspark.functions.columns import count_if
from bizspark.functions.vocab import (
    AUDIT_FAILURE_STATUSES, BLOCK_ACTIONS, CRITICAL_SEVERITIES, FAILED_LOGIN_MARKERS,
)


def is_critical(severity: str) -> Column:
    """Severity, lower-cased, in the critical list."""
    return F.lower(F.col(severity)).isin(CRITICAL_SEVERITIES)


def is_blocked(action: str) -> Column:
    """Action, lower-cased, in the blocked list."""
    return F.lower(F.col(action)).isin(BLOCK_ACTIONS)


def is_failed_login(action: str) -> Column:
    """Action, lower-cased, containing a failed-login marker."""
    a = F.lower(F.col(action))
    out = F.lit(False)
    for m in FAILED_LOGIN_MARKERS:
        out = out | a.contains(m)
    return out


def security_report(df: DataFrame, *, severity: str, action: str) -> DataFrame:
    """One row: events, critical, blocked and failed-login counts, risk score and level."""
    s = df.agg(F.count(F.lit(1)).alias("total_events"),
               count_if(is_critical(severity)).alias("critical_events"),
               count_if(is_blocked(action)).alias("blocked_events"),
               count_if(is_failed_login(action)).alias("failed_logins"))
    raw = F.floor(F.lit(45.0) + 3.0 * 100.0 * F.col("critical_events") / F.col("total_events"))
    score = F.when(F.col("total_events") == 0, F.lit(65)).otherwise(
        F.least(F.lit(99), F.greatest(F.lit(20), raw.cast("int")))).cast("int")
    level = (F.when(F.col("risk_score") > 80, "CRITICAL RISK")
             .when(F.col("risk_score") > 60, "ELEVATED").otherwise("NORMAL"))
    return s.withColumn("risk_score", score).withColumn("threat_level", level)


def top_values(df: DataFrame, kinds: dict[str, str], top_n: int = 10) -> DataFrame:
    """Top ``top_n`` non-null values by row count for each kind -> column, one scan."""
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).cast("string").alias("value"))
                      for k, c in kinds.items()])
    counts = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("kind", "value").agg(F.count(F.lit(1)).alias("event_count")))
    w = Window.partitionBy("kind").orderBy(F.col("event_count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select("kind", F.col("rank").cast("int"), "value", "event_count"))


def value_distribution(df: DataFrame, fields: list[str]) -> DataFrame:
    """Row count per stored value (null included) of each field."""
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                      for c in fields])
    return (df.select(F.inline(pairs)).groupBy("field", "value")
            .agg(F.count(F.lit(1)).alias("event_count")))


def hourly_timeline(df: DataFrame, *, time: str, severity: str, action: str) -> DataFrame:
    """Events, critical and blocked events per hour of event time."""
    return (df.where(F.col(time).isNotNull())
            .groupBy(F.date_trunc("hour", F.col(time)).cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 count_if(is_critical(severity)).alias("critical_events"),
                 count_if(is_blocked(action)).alias("blocked_events")))


def normalise_security(df: DataFrame, *, key: str, action: str, severity: str,
                       time: str) -> DataFrame:
    """One row per key (copies dropped) with normalised action, severity and event day."""
    return (df.dropDuplicates([key])
            .withColumn("action_norm", F.lower(F.trim(F.col(action))))
            .withColumn("severity_norm", F.lower(F.trim(F.col(severity))))
            .withColumn("event_day", F.to_date(F.col(time))))


def audit_filter(df: DataFrame, *, user_email: str | None = None, action: str | None = None,
                 workspace_id: str | None = None, search: str | None = None) -> DataFrame:
    """Audit rows matching the optional equality filters and free-text search."""
    out = df
    if user_email is not None:
        out = out.where(F.col("user_email") == user_email)
    if action is not None:
        out = out.where(F.col("action") == action)
    if workspace_id is not None:
        out = out.where(F.col("workspace_id") == workspace_id)
    if search is not None:
        needle = search.lower()
        hit = F.lit(False)
        for c in ["user_email", "action", "affected_resource", "workspace_id"]:
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        out = out.where(hit)
    return out


def audit_page(df: DataFrame, *, limit: int = 50, offset: int = 0, **filters) -> DataFrame:
    """One page of matching audit rows, newest first, with the total match count."""
    rows = audit_filter(df, **filters)
    total = rows.agg(F.count(F.lit(1))).scalar()
    order = [F.col("event_ts").desc(), F.col("audit_id").desc()]
    page = rows.orderBy(*order).offset(offset).limit(limit) if offset else \
        rows.orderBy(*order).limit(limit)
    return page.select("audit_id", "event_ts", "user_email", "action", "workspace_id", "status",
                       "affected_resource", total.alias("total_matches"))


def audit_summary(df: DataFrame) -> DataFrame:
    """Entries, failures and distinct users (lower-cased) per action."""
    return df.groupBy("action").agg(
        F.count(F.lit(1)).alias("entries"),
        count_if(F.col("status").isin(AUDIT_FAILURE_STATUSES)).alias("failures"),
        F.count_distinct(F.lower(F.col("user_email"))).alias("users"))


def activity_sessions(df: DataFrame, *, user: Column, time: str, action: str, status: str,
                      gap_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Sessions per user split by more than ``gap_minutes`` of inactivity.

    Events are ordered inside (user, time bucket) partitions, so a user with a
    very large share of all events is still spread over many tasks. Each
    bucket is summarised (first and last event, session starts inside it); a
    window over the small per-user list of bucket summaries decides whether a
    bucket's first event starts a session and gives the number of sessions
    started before the bucket. Session ids are that offset plus the running
    count inside the bucket, and sessions are then a plain grouped aggregate.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    ev = (df.select(user.alias("user"), F.col(time).alias("ts"), F.col(action).alias("action"),
                    F.col(status).alias("status"))
          .withColumn("bucket", F.date_trunc(bucket, F.col("ts"))))
    in_bucket = Window.partitionBy("user", "bucket").orderBy("ts")
    ev = (ev.withColumn("prev", F.lag("ts").over(in_bucket))
          .withColumn("inner_new", (F.col("prev").isNotNull() & (F.col("ts") > F.col("prev") + gap)).cast("int")))
    summary = ev.groupBy("user", "bucket").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                               F.sum("inner_new").alias("inner_starts"))
    per_user = Window.partitionBy("user").orderBy("bucket")
    prev_last = F.lag("last_ts").over(per_user)
    summary = summary.withColumn(
        "first_new", (prev_last.isNull() | (F.col("first_ts") > prev_last + gap)).cast("int"))
    summary = summary.withColumn(
        "offset", F.coalesce(F.sum(F.col("inner_starts") + F.col("first_new")).over(
            per_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    flagged = ev.join(summary.select("user", "bucket", "first_new", "offset"), ["user", "bucket"])
    new = F.when(F.col("prev").isNull(), F.col("first_new")).otherwise(F.col("inner_new"))
    # A RANGE frame gives events with equal times the same count, so ties share a session.
    sid = F.col("offset") + F.sum(new).over(in_bucket.rangeBetween(Window.unboundedPreceding, 0))
    sessions = flagged.withColumn("sid", sid)
    return sessions.groupBy("user", "sid").agg(
        F.min("ts").alias("session_start"),
        (F.max("ts") + gap).alias("session_end"),
        F.count(F.lit(1)).alias("entries"),
        count_if(F.col("status").isin(AUDIT_FAILURE_STATUSES)).alias("failures"),
        F.count_distinct("action").alias("distinct_actions"),
    ).drop("sid")
