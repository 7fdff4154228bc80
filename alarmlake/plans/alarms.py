"""Threshold, escalation, lifecycle and config jobs over a folder of tables."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlake.operators import alarms, config, escalation, incidents
from alarmlake.operators import traffic
from alarmlake.sources import metrics as msg
from alarmlake.session import state_path
from alarmlake.sources.tables import read_table, stream_table
from alarmlake.streaming import jobs
from alarmlake.streaming.corrections import current_rows

ALARM_COLUMNS = ["alarm_seq", "syscode", "groupcode", "first_dim", "alarm_type", "ts_ms"]


def match_service_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Metric windows whose rows reach the service-wide threshold in force at the window end."""
    rules = alarms.service_rules(read_table(spark, root, "threshold_rules"))
    return alarms.match_thresholds(msg.metrics(spark, root, dedupe=False), rules)


def alarmed_details(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows of windows that raised a service-wide threshold alarm."""
    keys = match_service_thresholds(spark, root)
    rows = alarms.alarm_details(msg.metrics(spark, root), keys)
    return rows.select("topic", "log_partition", "log_offset", *alarms.WINDOW_KEY[:3], "sec_dim", "tps",
                       "window_start", "window_end")


def total_driven_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Windows whose TOTAL row reaches the per-code threshold, with their details."""
    rules = alarms.code_rules(read_table(spark, root, "threshold_rules"))
    return alarms.total_driven_alarms(msg.metrics(spark, root), rules)


def threshold_breaches_asof(spark: SparkSession, root: str) -> DataFrame:
    """5-minute traffic sums against the per-code threshold in force at the window end."""
    sums = tumbling_sums(spark, root).dropna(subset=["syscode", "groupcode", "error_code"])
    rules = alarms.code_rules(read_table(spark, root, "threshold_rules"))
    ruled = alarms.rules_as_of(sums.withColumnRenamed("error_code", "first_dim"), rules,
                               ["syscode", "groupcode", "first_dim"], "window_end")
    breach = F.coalesce(F.col("threshold").isNotNull() & (F.col("total_tps") >= F.col("threshold")), F.lit(False))
    return ruled.select("syscode", "groupcode", "trans_code", F.col("first_dim").alias("error_code"),
                        "window_start", "window_end", "total_tps", "rule_id", "threshold", breach.alias("breach"))


def tumbling_sums(spark: SparkSession, root: str) -> DataFrame:
    samples = traffic.with_lateness(read_table(spark, root, "tps_samples"))
    return traffic.tumbling_sum(samples.where(~F.col("late")))


def _alarms(spark: SparkSession, root: str) -> DataFrame:
    return escalation.distinct_alarms(read_table(spark, root, "alarm_events"))


def merge_config_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Whole per-store config hashes from field writes."""
    return config.merge_fields(read_table(spark, root, "config_changes"))


def enrich_alarms_with_config(spark: SparkSession, root: str) -> DataFrame:
    """Owner and channel for each alarm as configured at its time: primary, else standby, else defaults."""
    timeline = config.hash_timeline(read_table(spark, root, "config_changes"))
    rows = _alarms(spark, root).select("alarm_seq", "syscode", "groupcode", "ts_ms")
    return config.with_config_as_of(rows, timeline, "ts_ms")


def attach_fixed_setting(spark: SparkSession, root: str, store: str = "primary",
                         hash_key: str = "cfg:SYS90000001:0001", field: str = "notify_channel",
                         drop_on_miss: bool = False) -> DataFrame:
    """One fixed config value attached to every alarm."""
    setting = config.field_value(read_table(spark, root, "config_changes"), store, hash_key, field)
    rows = _alarms(spark, root).select("alarm_seq", "syscode", "ts_ms")
    return config.attach_setting(rows, setting, hash_key, drop_on_miss)


def route_alarms_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Alarms of services with a 3, 5 or 10-minute escalation branch, tagged with it."""
    routed = config.route_by_rule(_alarms(spark, root).select(*ALARM_COLUMNS),
                                  read_table(spark, root, "config_changes"))
    return routed.select(*ALARM_COLUMNS, "minutes")


def escalate_sustained(spark: SparkSession, root: str) -> DataFrame:
    """One level-1 escalation per run of closely spaced routed alarms."""
    return escalation.escalate_sustained(route_alarms_by_rule(spark, root))


def escalate_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Burst escalations at levels 1 to 3 without overlapping matches."""
    return escalation.escalate_bursts(read_table(spark, root, "alarm_events"))


def escalation_levels(spark: SparkSession, root: str) -> DataFrame:
    """Sustained and burst escalations as one table."""
    return escalation.escalation_levels(escalate_sustained(spark, root), escalate_bursts(spark, root))


def streamed_escalation_levels(spark: SparkSession, root: str) -> DataFrame:
    """The escalations that stand after all alarms have been read as a stream, in whatever order they lie."""
    folder = state_path(spark, "escalations", uuid.uuid4().hex)
    jobs.wait_all([jobs.escalation_stream(stream_table(spark, root, "alarm_events"),
                                          lambda: read_table(spark, root, "config_changes"), folder)])
    return current_rows(spark, folder + "/levels")


def escalated_alarm_notices(spark: SparkSession, root: str) -> DataFrame:
    """Escalations with owner and channel configured for the service at firing time."""
    levels = escalation_levels(spark, root)
    timeline = config.hash_timeline(read_table(spark, root, "config_changes"))
    enriched = config.with_config_as_of(levels, timeline, "fire_ts")
    return enriched.select("kind", *escalation.ALARM_KEY, "level", "fire_seq", "fire_ts",
                           "owner", "notify_channel", "source")


def alarm_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """ALARM from the third alarm of an episode on; RECOVER 10 quiet minutes after it ends."""
    return escalation.alarm_lifecycle(read_table(spark, root, "alarm_events"))


def alarm_notices_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """The same notices by arrival time, as a live job gives them: none is ever taken back."""
    return escalation.notices_by_arrival(read_table(spark, root, "alarm_events"))


def service_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incident report per service: codes, escalation level, owner, and the traffic that failed meanwhile."""
    return incidents.service_incidents(
        read_table(spark, root, "alarm_events"), escalation_levels(spark, root),
        config.hash_timeline(read_table(spark, root, "config_changes")), read_table(spark, root, "tps_samples"))


def silent_services(spark: SparkSession, root: str, quiet_ms: int = 21_600_000) -> DataFrame:
    """Services that reported no metrics for more than six hours, whether or not they came back."""
    return incidents.silences(msg.metrics(spark, root, dedupe=False), quiet_ms)


def error_code_anomalies(spark: SparkSession, root: str, since: str = "2026-03-12 00:00:00") -> DataFrame:
    """Windows from ``since`` (UTC) on with unusually many errors of a code, by its ten days before."""
    start = int(datetime.fromisoformat(since + "+00:00").timestamp() * 1000)
    return incidents.unusual_counts(read_table(spark, root, "window_counts"), start, 10 * 86_400_000)


def threshold_proposals(spark: SparkSession, root: str, since: str = "2026-03-12 00:00:00") -> DataFrame:
    """A threshold for each error code from its ten days before ``since`` (UTC), compared with the present one."""
    start = int(datetime.fromisoformat(since + "+00:00").timestamp() * 1000)
    return incidents.threshold_proposals(read_table(spark, root, "window_counts"), read_table(spark, root, "threshold_rules"),
                                         start, 10 * 86_400_000)


def alarm_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Alarms where the alarm type changes, per service and code."""
    return escalation.state_changes(read_table(spark, root, "alarm_events"))


def consumer_lag(spark: SparkSession, root: str, as_of: str = "2026-03-16 00:00:00") -> DataFrame:
    """Per consumer group, partition lags and their total as of an instant (UTC)."""
    from alarmlake.operators.offsets import consumer_lag as lag
    return lag(read_table(spark, root, "offset_snapshots"), as_of)


# Equivalent SQL (DuckDB dialect, tables as views, session time zone UTC).
_ALARMS_SQL = "a AS (SELECT DISTINCT ON (alarm_seq) * FROM alarm_events)"
_ALARM_KEY_SQL = "syscode, groupcode, first_dim, alarm_type"

ALARM_LIFECYCLE_SQL = f"""
WITH {_ALARMS_SQL},
g AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY {_ALARM_KEY_SQL} ORDER BY ts_ms, alarm_seq) AS gap FROM a),
e AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 600000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY {_ALARM_KEY_SQL} ORDER BY ts_ms, alarm_seq ROWS UNBOUNDED PRECEDING) AS ep FROM g),
p AS (SELECT *, row_number() OVER (PARTITION BY {_ALARM_KEY_SQL}, ep ORDER BY ts_ms, alarm_seq) AS pos,
             min(ts_ms) OVER (PARTITION BY {_ALARM_KEY_SQL}, ep) AS start FROM e)
SELECT {_ALARM_KEY_SQL}, start AS episode_start, 'ALARM' AS status, ts_ms AS at_ts, alarm_seq AS seq,
       CAST(pos AS INTEGER) AS position FROM p WHERE pos >= 3
UNION ALL
SELECT {_ALARM_KEY_SQL}, min(start), 'RECOVER', max(ts_ms) + 600000, NULL, CAST(count(*) AS INTEGER)
FROM p GROUP BY {_ALARM_KEY_SQL}, ep
"""

ALARM_STATE_CHANGES_SQL = f"""
WITH {_ALARMS_SQL},
l AS (SELECT *, row_number() OVER w AS rn, lag(alarm_type) OVER w AS prev FROM a
      WINDOW w AS (PARTITION BY syscode, groupcode, first_dim ORDER BY ts_ms, alarm_seq))
SELECT alarm_seq, syscode, groupcode, first_dim, alarm_type, ts_ms FROM l
WHERE rn = 1 OR alarm_type IS DISTINCT FROM prev
"""

_BRANCHES_SQL = """
c AS (SELECT DISTINCT ON (change_seq) * FROM config_changes),
m AS (SELECT hash_key, value, row_number() OVER (PARTITION BY hash_key ORDER BY change_seq DESC) AS rn
      FROM c WHERE store = 'primary' AND field = 'escalate_minutes'),
b AS (SELECT hash_key, CAST(trim(value) AS INTEGER) AS minutes FROM m WHERE rn = 1 AND trim(value) IN ('3', '5', '10')),
r AS (SELECT a.alarm_seq, a.syscode, a.groupcode, a.first_dim, a.alarm_type, a.ts_ms, b.minutes
      FROM a JOIN b ON b.hash_key = 'cfg:' || a.syscode || ':' || a.groupcode)"""

ROUTE_ALARMS_BY_RULE_SQL = f"WITH {_ALARMS_SQL}, {_BRANCHES_SQL} SELECT * FROM r"

_SUSTAINED_CTE = f"""
g AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY {_ALARM_KEY_SQL} ORDER BY ts_ms, alarm_seq) AS gap FROM r),
e AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap >= minutes * 60000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY {_ALARM_KEY_SQL} ORDER BY ts_ms, alarm_seq ROWS UNBOUNDED PRECEDING) AS run FROM g),
p AS (SELECT *, row_number() OVER (PARTITION BY {_ALARM_KEY_SQL}, run ORDER BY ts_ms, alarm_seq) AS pos,
             min(ts_ms) OVER (PARTITION BY {_ALARM_KEY_SQL}, run) AS run_start,
             CASE minutes WHEN 3 THEN 2 WHEN 5 THEN 4 ELSE 9 END AS times FROM e),
q AS (SELECT *, row_number() OVER (PARTITION BY {_ALARM_KEY_SQL}, run ORDER BY ts_ms, alarm_seq) AS rk
      FROM p WHERE pos >= times + 1 AND ts_ms - run_start >= minutes * 60000),
sustained AS (SELECT {_ALARM_KEY_SQL}, run_start AS run_start_ts, ts_ms AS fire_ts, alarm_seq AS fire_seq, minutes,
                     1 AS level, ts_ms - run_start AS duration_ms
              FROM q WHERE rk = 1)"""

ESCALATE_SUSTAINED_SQL = f"WITH {_ALARMS_SQL}, {_BRANCHES_SQL}, {_SUSTAINED_CTE} SELECT * FROM sustained"

CONSUMER_LAG_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY consumer_group, topic, log_partition
                                        ORDER BY taken_at DESC, snapshot_id DESC) AS rn
           FROM offset_snapshots WHERE taken_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00'),
p AS (SELECT consumer_group, topic, log_partition, taken_at, committed_offset, end_offset,
             end_offset - committed_offset AS lag FROM r WHERE rn = 1)
SELECT * FROM p
UNION ALL
SELECT consumer_group, topic, NULL, max(taken_at), CAST(sum(committed_offset) AS BIGINT),
       CAST(sum(end_offset) AS BIGINT), CAST(sum(lag) AS BIGINT)
FROM p GROUP BY consumer_group, topic
"""

ATTACH_FIXED_SETTING_SQL = f"""
WITH {_ALARMS_SQL},
c AS (SELECT DISTINCT ON (change_seq) * FROM config_changes
      WHERE store = 'primary' AND hash_key = 'cfg:SYS90000001:0001' AND field = 'notify_channel'),
s AS (SELECT value AS setting FROM c ORDER BY change_seq DESC LIMIT 1)
SELECT a.alarm_seq, a.syscode, a.ts_ms, (SELECT setting FROM s) AS setting FROM a
"""

ENRICH_ALARMS_WITH_CONFIG_SQL = f"""
WITH {_ALARMS_SQL},
c AS (SELECT DISTINCT ON (change_seq) * FROM config_changes),
j AS (SELECT a.alarm_seq, c.store, c.field, c.value,
             row_number() OVER (PARTITION BY a.alarm_seq, c.store, c.field ORDER BY c.change_seq DESC) AS rn
      FROM a JOIN c ON c.hash_key = 'cfg:' || a.syscode || ':' || a.groupcode AND epoch_ms(c.set_at) <= a.ts_ms),
s AS (SELECT alarm_seq, store, max(value) FILTER (WHERE field = 'owner') AS owner,
             max(value) FILTER (WHERE field = 'notify_channel') AS channel
      FROM j WHERE rn = 1 AND value IS NOT NULL GROUP BY 1, 2)
SELECT a.alarm_seq, a.syscode, a.groupcode, a.ts_ms,
  CASE WHEN p.alarm_seq IS NOT NULL THEN p.owner WHEN b.alarm_seq IS NOT NULL THEN b.owner ELSE 'unassigned' END
    AS owner,
  CASE WHEN p.alarm_seq IS NOT NULL THEN p.channel WHEN b.alarm_seq IS NOT NULL THEN b.channel ELSE 'mail' END
    AS notify_channel,
  CASE WHEN p.alarm_seq IS NOT NULL THEN 'primary' WHEN b.alarm_seq IS NOT NULL THEN 'standby' ELSE 'default' END
    AS source
FROM a LEFT JOIN s p ON p.alarm_seq = a.alarm_seq AND p.store = 'primary'
       LEFT JOIN s b ON b.alarm_seq = a.alarm_seq AND b.store = 'standby'
"""

_KEY_MATCH = " AND ".join(f"n.{k} IS NOT DISTINCT FROM w.{k}" for k in ("syscode", "groupcode", "first_dim", "alarm_type"))


def _tier_fires(i: int, back: int, span_ms: int) -> str:
    return f"(n.ts{back} IS NOT NULL AND n.ts_ms - n.ts{back} < {span_ms} AND n.i - {back} > w.f{i})"


_BURST_WALK = f"""
nb AS (SELECT *, row_number() OVER w AS i, lag(ts_ms, 2) OVER w AS ts2, lag(ts_ms, 4) OVER w AS ts4,
              lag(ts_ms, 9) OVER w AS ts9
       FROM a WINDOW w AS (PARTITION BY {_ALARM_KEY_SQL} ORDER BY ts_ms, alarm_seq)),
walk AS (
  SELECT {_ALARM_KEY_SQL}, i, ts_ms, alarm_seq, ts2, ts4, ts9, CAST(0 AS BIGINT) AS f1, CAST(0 AS BIGINT) AS f2,
         CAST(0 AS BIGINT) AS f3, false AS h1, false AS h2, false AS h3
  FROM nb WHERE i = 1
  UNION ALL
  SELECT n.syscode, n.groupcode, n.first_dim, n.alarm_type, n.i, n.ts_ms, n.alarm_seq, n.ts2, n.ts4, n.ts9,
    CASE WHEN {_tier_fires(1, 2, 180000)} THEN n.i ELSE w.f1 END,
    CASE WHEN {_tier_fires(2, 4, 300000)} THEN n.i ELSE w.f2 END,
    CASE WHEN {_tier_fires(3, 9, 600000)} THEN n.i ELSE w.f3 END,
    {_tier_fires(1, 2, 180000)}, {_tier_fires(2, 4, 300000)}, {_tier_fires(3, 9, 600000)}
  FROM walk w JOIN nb n ON {_KEY_MATCH} AND n.i = w.i + 1),
bursts AS (
  SELECT {_ALARM_KEY_SQL}, 1 AS level, ts2 AS first_ts, ts_ms AS fire_ts, alarm_seq AS fire_seq, 3 AS count
  FROM walk WHERE h1
  UNION ALL
  SELECT {_ALARM_KEY_SQL}, 2, ts4, ts_ms, alarm_seq, 5 FROM walk WHERE h2
  UNION ALL
  SELECT {_ALARM_KEY_SQL}, 3, ts9, ts_ms, alarm_seq, 10 FROM walk WHERE h3)"""

ESCALATE_BURSTS_SQL = f"WITH RECURSIVE {_ALARMS_SQL}, {_BURST_WALK} SELECT * FROM bursts"

ESCALATION_LEVELS_SQL = f"""
WITH RECURSIVE {_ALARMS_SQL}, {_BRANCHES_SQL}, {_SUSTAINED_CTE}, {_BURST_WALK}
SELECT 'sustained' AS kind, {_ALARM_KEY_SQL}, level, run_start_ts AS first_ts, fire_ts, fire_seq,
       minutes, duration_ms, CAST(NULL AS INTEGER) AS count
FROM sustained
UNION ALL
SELECT 'burst', {_ALARM_KEY_SQL}, level, first_ts, fire_ts, fire_seq, NULL, NULL, count FROM bursts
"""

ESCALATED_ALARM_NOTICES_SQL = f"""
WITH RECURSIVE {_ALARMS_SQL}, {_BRANCHES_SQL}, {_SUSTAINED_CTE}, {_BURST_WALK},
lv AS (SELECT 'sustained' AS kind, {_ALARM_KEY_SQL}, level, fire_ts, fire_seq FROM sustained
       UNION ALL SELECT 'burst', {_ALARM_KEY_SQL}, level, fire_ts, fire_seq FROM bursts),
cj AS (SELECT lv.kind, lv.syscode, lv.groupcode, lv.first_dim, lv.alarm_type, lv.level, lv.fire_seq,
              c.store, c.field, c.value,
              row_number() OVER (PARTITION BY lv.kind, lv.syscode, lv.groupcode, lv.first_dim, lv.alarm_type, lv.level,
                                 lv.fire_seq, c.store, c.field ORDER BY c.change_seq DESC) AS rn
       FROM lv JOIN c ON c.hash_key = 'cfg:' || lv.syscode || ':' || lv.groupcode AND epoch_ms(c.set_at) <= lv.fire_ts),
st AS (SELECT kind, syscode, groupcode, first_dim, alarm_type, level, fire_seq, store,
              max(value) FILTER (WHERE field = 'owner') AS owner,
              max(value) FILTER (WHERE field = 'notify_channel') AS channel
       FROM cj WHERE rn = 1 AND value IS NOT NULL GROUP BY ALL)
SELECT lv.kind, lv.syscode, lv.groupcode, lv.first_dim, lv.alarm_type, lv.level, lv.fire_seq, lv.fire_ts,
  CASE WHEN p.kind IS NOT NULL THEN p.owner WHEN b.kind IS NOT NULL THEN b.owner ELSE 'unassigned' END AS owner,
  CASE WHEN p.kind IS NOT NULL THEN p.channel WHEN b.kind IS NOT NULL THEN b.channel ELSE 'mail' END
    AS notify_channel,
  CASE WHEN p.kind IS NOT NULL THEN 'primary' WHEN b.kind IS NOT NULL THEN 'standby' ELSE 'default' END AS source
FROM lv
LEFT JOIN st p ON p.store = 'primary' AND p.kind = lv.kind AND p.fire_seq = lv.fire_seq AND p.level = lv.level
LEFT JOIN st b ON b.store = 'standby' AND b.kind = lv.kind AND b.fire_seq = lv.fire_seq AND b.level = lv.level
"""

ALARM_NOTICES_BY_ARRIVAL_SQL = f"""
WITH {_ALARMS_SQL},
g AS (SELECT *, arrival_ts - lag(arrival_ts) OVER (PARTITION BY {_ALARM_KEY_SQL} ORDER BY arrival_ts, alarm_seq) AS gap FROM a),
e AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY {_ALARM_KEY_SQL} ORDER BY arrival_ts, alarm_seq) AS episode FROM g),
p AS (SELECT *, min(arrival_ts) OVER (PARTITION BY {_ALARM_KEY_SQL}, episode) AS episode_start,
        row_number() OVER (PARTITION BY {_ALARM_KEY_SQL}, episode ORDER BY arrival_ts, alarm_seq) AS position FROM e)
SELECT {_ALARM_KEY_SQL}, episode_start, 'ALARM' AS status, arrival_ts AS at_ts, alarm_seq, position FROM p WHERE position >= 3
UNION ALL
SELECT {_ALARM_KEY_SQL}, episode_start, 'RECOVER', max(arrival_ts) + INTERVAL 10 MINUTE, NULL, count(*)
FROM p GROUP BY {_ALARM_KEY_SQL}, episode, episode_start
"""

_CODE_LIMITS_SQL = """
WITH v AS (SELECT syscode, groupcode, first_dim, window_start, arg_max_null(tps, count_id) AS value FROM window_counts
           WHERE syscode IS NOT NULL AND groupcode IS NOT NULL AND first_dim IS NOT NULL GROUP BY ALL HAVING value IS NOT NULL),
h AS (SELECT * FROM v WHERE window_start < epoch_ms(TIMESTAMP '2026-03-12') AND window_start >= epoch_ms(TIMESTAMP '2026-03-02')),
m AS (SELECT *, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS sd FROM h
      WINDOW w AS (PARTITION BY syscode, groupcode, first_dim)),
p AS (SELECT syscode, groupcode, first_dim, count(*) AS n, any_value(mean) AS mean, any_value(sd) AS sd, median(value) AS median,
             avg(power((value - mean) / nullif(sd, 0), 3)) AS s, avg(power((value - mean) / nullif(sd, 0), 4)) - 3 AS k,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM m GROUP BY ALL),
l AS (SELECT *, CASE WHEN n < 30 THEN false WHEN sd = 0 THEN true
                     WHEN n < 50 THEN abs(mean - median) / sd < 0.1 AND abs(s) < 0.5 AND abs(k) < 1
                     ELSE n * s * s / 6 + n * k * k / 24 < 5.991 END AS normal FROM p)"""

ERROR_CODE_ANOMALIES_SQL = f"""{_CODE_LIMITS_SQL}
SELECT v.*, normal, CASE WHEN normal THEN mean + 3 * sd ELSE q3 + 1.5 * (q3 - q1) END AS upper_limit
FROM v JOIN l USING (syscode, groupcode, first_dim)
WHERE window_start >= epoch_ms(TIMESTAMP '2026-03-12') AND value > CASE WHEN normal THEN mean + 3 * sd ELSE q3 + 1.5 * (q3 - q1) END
"""

THRESHOLD_PROPOSALS_SQL = f"""{_CODE_LIMITS_SQL},
u AS (SELECT *, CASE WHEN normal THEN mean + 3 * sd ELSE q3 + 1.5 * (q3 - q1) END AS upper_limit FROM l),
t AS (SELECT syscode, groupcode, first_dim, normal, CAST(1 + CASE WHEN abs(upper_limit - round(upper_limit)) <= 1e-9 * abs(upper_limit)
        THEN round(upper_limit) ELSE floor(upper_limit) END AS BIGINT) AS proposed_threshold FROM u),
r AS (SELECT DISTINCT ON (syscode, groupcode, first_dim) syscode, groupcode, first_dim, threshold AS present_threshold
      FROM threshold_rules WHERE received_at <= TIMESTAMPTZ '2026-03-12 00:00:00+00'
      ORDER BY syscode, groupcode, first_dim, received_at DESC, rule_id DESC),
w AS (SELECT * FROM v WHERE window_start >= epoch_ms(TIMESTAMP '2026-03-12'))
SELECT t.*, present_threshold, count(value) AS windows, count(*) FILTER (WHERE value >= proposed_threshold) AS proposed_fires,
  CASE WHEN present_threshold IS NOT NULL THEN count(*) FILTER (WHERE value >= present_threshold) END AS present_fires
FROM t LEFT JOIN r USING (syscode, groupcode, first_dim) LEFT JOIN w USING (syscode, groupcode, first_dim)
GROUP BY t.syscode, t.groupcode, t.first_dim, normal, proposed_threshold, present_threshold
"""
