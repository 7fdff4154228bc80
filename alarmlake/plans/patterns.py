"""Login-attempt sequence jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlake.operators import patterns
from alarmlake.session import state_path
from alarmlake.sources.tables import read_table, stream_table
from alarmlake.streaming import jobs
from alarmlake.streaming.corrections import current_rows


def consecutive_login_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every run of three adjacent failed logins of one user within 5 seconds."""
    hits = patterns.consecutive(read_table(spark, root, "login_events"), within_ms=5_000, carry=())
    return hits


def login_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Three failed logins in a row within 5 minutes, with the third attempt's address."""
    hits = patterns.consecutive(read_table(spark, root, "login_events"), within_ms=300_000)
    return hits.select("user_id", "first_event_seq", "last_event_seq", hits["last_ts"].alias("match_ts"), "ip")


def streamed_login_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on three failed logins in a row while attempts stream in out of order: when each was
    raised, and when a late attempt disproved it."""
    folder = state_path(spark, "login-alerts", uuid.uuid4().hex)
    jobs.wait_all([jobs.login_alert_stream(stream_table(spark, root, "login_feed"), folder)])
    return current_rows(spark, folder + "/alerts").drop("stretch")


def login_failure_timeouts(spark: SparkSession, root: str) -> DataFrame:
    """Partial failure sequences that expire before a third failure within 5 seconds."""
    return patterns.sequence_timeouts(read_table(spark, root, "login_events"), within_ms=5_000)


def guessed_password_logins(spark: SparkSession, root: str, stages: list | None = None) -> DataFrame:
    """Logins that succeed right after three failures in a row, all within 5 minutes."""
    failed, entered = F.col("event_type") == "fail", F.col("event_type") == "success"
    stages = stages or [("first_fail", failed), ("second_fail", failed), ("third_fail", failed), ("entered", entered)]
    return patterns.sequence(read_table(spark, root, "login_events"), stages, within_ms=300_000)


# Equivalent SQL (DuckDB dialect, tables as views).
_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_seq) * FROM login_events),
l AS (SELECT *, lag(event_type, 1) OVER w AS t1, lag(event_type, 2) OVER w AS t2, lag(ts_ms, 2) OVER w AS ts2,
             lag(event_seq, 2) OVER w AS s2, lead(event_type, 1) OVER w AS n1t, lead(ts_ms, 1) OVER w AS n1ts,
             lead(ts_ms, 2) OVER w AS n2ts
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_seq))"""

CONSECUTIVE_LOGIN_FAILURES_SQL = _EVENTS_SQL + """
SELECT user_id, s2 AS first_event_seq, event_seq AS last_event_seq, ts2 AS first_ts, ts_ms AS last_ts FROM l
WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND ts_ms - ts2 < 5000
"""

LOGIN_FAILURE_ALERTS_SQL = _EVENTS_SQL + """
SELECT user_id, s2 AS first_event_seq, event_seq AS last_event_seq, ts_ms AS match_ts, ip FROM l
WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND ts_ms - ts2 < 300000
"""

LOGIN_FAILURE_TIMEOUTS_SQL = _EVENTS_SQL + """
SELECT user_id, event_seq AS first_event_seq, ts_ms AS first_ts, ts_ms + 5000 AS timeout_ts,
       CAST(CASE WHEN n1ts IS NULL OR n1ts >= ts_ms + 5000 THEN 1 ELSE 2 END AS INTEGER) AS matched
FROM l
WHERE event_type = 'fail'
  AND (n1ts IS NULL OR n1ts >= ts_ms + 5000 OR (n1t = 'fail' AND (n2ts IS NULL OR n2ts >= ts_ms + 5000)))
"""

GUESSED_PASSWORD_LOGINS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_seq) * FROM login_events),
l AS (SELECT *, lag(e, 1) OVER w AS c, lag(e, 2) OVER w AS b, lag(e, 3) OVER w AS a
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_seq))
SELECT user_id, event_seq AS last_event_seq, ts_ms AS match_ts, ip,
       [{'stage': 'first_fail', 'event_seq': a.event_seq, 'ts_ms': a.ts_ms, 'ip': a.ip},
        {'stage': 'second_fail', 'event_seq': b.event_seq, 'ts_ms': b.ts_ms, 'ip': b.ip},
        {'stage': 'third_fail', 'event_seq': c.event_seq, 'ts_ms': c.ts_ms, 'ip': c.ip},
        {'stage': 'entered', 'event_seq': event_seq, 'ts_ms': ts_ms, 'ip': ip}] AS matched
FROM l WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND c.event_type = 'fail' AND event_type = 'success'
  AND ts_ms - a.ts_ms < 300000
"""
