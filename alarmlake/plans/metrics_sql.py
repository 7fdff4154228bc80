"""Equivalent SQL (DuckDB dialect, tables as views, session time zone UTC) for jobs over parsed
metric messages. ``METRICS_CTE`` states the parsing rules once: one row per record position,
payloads that are JSON objects only, text fields unchanged, integers from JSON integers or
strings of digits."""

from __future__ import annotations


def _text(field: str) -> str:
    return f"CASE WHEN json_type(payload, '$.{field}') = 'VARCHAR' THEN payload->>'$.{field}' " \
           f"WHEN json_type(payload, '$.{field}') = 'NULL' THEN NULL ELSE json_extract(payload, '$.{field}')::VARCHAR END"


def _int(field: str, sql_type: str = "BIGINT") -> str:
    return (f"CASE WHEN json_type(payload, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(payload->>'$.{field}' AS {sql_type}) "
            f"WHEN json_type(payload, '$.{field}') = 'VARCHAR' AND regexp_full_match(payload->>'$.{field}', '[+-]?[0-9]+') "
            f"THEN TRY_CAST(payload->>'$.{field}' AS {sql_type}) END")


METRICS_CTE = f"""
m0 AS (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM metric_messages),
m1 AS (SELECT * FROM m0 WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
metrics AS (
  SELECT topic, log_partition, log_offset, arrival_ts,
    {_text('syscode')} AS syscode, {_text('groupcode')} AS groupcode, {_text('systemcase')} AS systemcase,
    {_text('firstDim')} AS first_dim, {_text('secDim')} AS sec_dim, {_int('tps')} AS tps,
    {_text('kpidate')} AS kpidate, {_int('windowStart')} AS window_start, {_int('windowEnd')} AS window_end,
    {_int('windowSize', 'INTEGER')} AS window_size, {_text('windowInterval')} AS window_interval,
    {_text('metricTimestamp')} AS metric_timestamp, {_text('aggTime')} AS agg_time, payload
  FROM m1)"""

PARSE_METRIC_MESSAGES_SQL = f"WITH {METRICS_CTE} SELECT * EXCLUDE (payload) FROM metrics"

REQUIRE_SERVICE_KEYS_SQL = f"""WITH {METRICS_CTE}
SELECT topic, log_partition, log_offset, syscode, groupcode, systemcase, first_dim, sec_dim, tps FROM metrics
WHERE syscode IS NOT NULL AND groupcode IS NOT NULL AND systemcase IS NOT NULL AND first_dim IS NOT NULL"""

READ_METRIC_TOPIC_SQL = """
SELECT DISTINCT ON (topic, log_partition, log_offset) topic, log_partition, log_offset, arrival_ts, payload AS value
FROM metric_messages"""

KNOWN_CODES_14D_SQL = f"""WITH {METRICS_CTE}
SELECT DISTINCT syscode, groupcode, systemcase, first_dim FROM metrics
WHERE syscode IS NOT NULL AND groupcode IS NOT NULL AND systemcase IS NOT NULL AND first_dim IS NOT NULL
  AND window_start >= 1773014400000 - 14 * 86400000 AND window_start < 1773014400000"""

_ROUTE = """CASE WHEN regexp_full_match(kpidate, '[0-9]{8}') AND try_strptime(kpidate, '%Y%m%d') IS NOT NULL
  THEN 'uops5_index_' || strftime(try_strptime(kpidate, '%Y%m%d'), '%Y.%m.%d') ELSE 'uops5_index_unknown' END"""

DAILY_ROUTES_SQL = f"WITH {METRICS_CTE} SELECT topic, log_partition, log_offset, kpidate, {_ROUTE} AS route FROM metrics"

ROUTE_METRICS_BY_DAY_SQL = f"""WITH {METRICS_CTE}
SELECT {_ROUTE} AS route, topic, log_partition, log_offset, payload FROM metrics"""

COERCE_WINDOW_EPOCHS_SQL = f"""WITH {METRICS_CTE}
SELECT topic, log_partition, log_offset, {_text('windowStart')} AS start_raw, {_text('windowEnd')} AS end_raw,
  window_start, window_end, window_start IS NOT NULL AND window_end IS NOT NULL AS ok
FROM metrics"""

CODE_FAMILY_PREFIX_SQL = f"""WITH {METRICS_CTE},
c AS (SELECT syscode, min(first_dim) AS lo, max(first_dim) AS hi, count(DISTINCT first_dim) AS codes
      FROM metrics WHERE syscode IS NOT NULL AND first_dim IS NOT NULL GROUP BY 1)
SELECT syscode,
  substring(lo, 1, coalesce((SELECT min(i) FROM range(1, least(length(lo), length(hi)) + 1) t(i)
                             WHERE substring(lo, i, 1) <> substring(hi, i, 1)) - 1, least(length(lo), length(hi)))) AS prefix,
  codes
FROM c"""

_SERVICE_RULES = """
r AS (SELECT DISTINCT ON (rule_id) * FROM threshold_rules WHERE first_dim IS NULL),
pk AS (SELECT syscode, groupcode, first_dim, window_start, window_end, max(tps) AS max_tps FROM metrics
       WHERE syscode IS NOT NULL AND groupcode IS NOT NULL AND tps IS NOT NULL AND window_start IS NOT NULL
         AND window_end IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
j AS (SELECT pk.*, r.threshold, row_number() OVER (PARTITION BY pk.syscode, pk.groupcode, pk.first_dim,
             pk.window_start, pk.window_end ORDER BY r.received_at DESC, r.rule_id DESC) AS rn
      FROM pk JOIN r ON r.syscode = pk.syscode AND r.groupcode = pk.groupcode AND epoch_ms(r.received_at) <= pk.window_end),
keys AS (SELECT syscode, groupcode, first_dim, window_start, window_end, threshold, max_tps FROM j
         WHERE rn = 1 AND threshold IS NOT NULL AND max_tps >= threshold)"""

MATCH_SERVICE_THRESHOLDS_SQL = f"WITH {METRICS_CTE}, {_SERVICE_RULES} SELECT * FROM keys"

ALARMED_DETAILS_SQL = f"""WITH {METRICS_CTE}, {_SERVICE_RULES}
SELECT m.topic, m.log_partition, m.log_offset, m.syscode, m.groupcode, m.first_dim, m.sec_dim, m.tps,
       m.window_start, m.window_end
FROM metrics m WHERE m.sec_dim IS DISTINCT FROM 'TOTAL' AND EXISTS (
  SELECT 1 FROM keys k WHERE k.syscode = m.syscode AND k.groupcode = m.groupcode
    AND k.first_dim IS NOT DISTINCT FROM m.first_dim AND k.window_start = m.window_start AND k.window_end = m.window_end)"""

TOTAL_DRIVEN_ALARMS_SQL = f"""WITH {METRICS_CTE},
r AS (SELECT DISTINCT ON (rule_id) * FROM threshold_rules WHERE first_dim IS NOT NULL),
g AS (SELECT syscode, groupcode, first_dim, window_start, window_end,
             max(tps) FILTER (WHERE sec_dim = 'TOTAL') AS top_total,
             list({{'sec_dim': sec_dim, 'tps': tps}} ORDER BY sec_dim NULLS FIRST, tps NULLS FIRST)
               FILTER (WHERE sec_dim IS DISTINCT FROM 'TOTAL') AS details
      FROM metrics WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND first_dim IS NOT NULL
      GROUP BY 1, 2, 3, 4, 5),
j AS (SELECT g.*, r.threshold, row_number() OVER (PARTITION BY g.syscode, g.groupcode, g.first_dim, g.window_start,
             g.window_end ORDER BY r.received_at DESC, r.rule_id DESC) AS rn
      FROM g JOIN r ON r.syscode = g.syscode AND r.groupcode = g.groupcode AND r.first_dim = g.first_dim
                   AND epoch_ms(r.received_at) <= g.window_end)
SELECT syscode, groupcode, first_dim, window_start, window_end, threshold, details AS sec_dim_details FROM j
WHERE rn = 1 AND threshold IS NOT NULL AND top_total >= threshold AND len(details) > 0"""

COMPLETE_TOTALS_DAILY_SQL = f"""WITH {METRICS_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY syscode, groupcode, first_dim, kpidate, window_start
                                   ORDER BY arrival_ts, log_partition, log_offset) AS rn,
             row_number() OVER (PARTITION BY syscode, groupcode, first_dim, kpidate, window_start
                                ORDER BY sec_dim IS DISTINCT FROM 'TOTAL', arrival_ts, log_partition, log_offset) AS trn,
             count(*) FILTER (WHERE sec_dim = 'TOTAL') OVER (PARTITION BY syscode, groupcode, first_dim, kpidate,
                                                             window_start) AS totals,
             CAST(coalesce(sum(tps) OVER (PARTITION BY syscode, groupcode, first_dim, kpidate, window_start), 0) AS BIGINT)
               AS s
      FROM metrics)
SELECT syscode, groupcode, systemcase, first_dim, sec_dim, kpidate, window_start, window_end, window_size,
       window_interval, metric_timestamp, agg_time, tps, true AS supplied, {_ROUTE} AS route
FROM o WHERE totals > 0 AND trn = 1
UNION ALL
SELECT syscode, groupcode, systemcase, first_dim, 'TOTAL', kpidate, window_start, window_end, window_size,
       NULL, metric_timestamp, agg_time, s, false, {_ROUTE}
FROM o WHERE totals = 0 AND rn = 1"""

_RULES_CTE = """
rs AS (SELECT * FROM rule_snapshots WHERE http_status = 200 AND body IS NOT NULL
         AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
re AS (SELECT snapshot_id, shard, fetched_at, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM rs),
rel AS (SELECT snapshot_id, shard, fetched_at, pos, json_extract(body, '$[' || pos || ']') AS elem FROM re),
rob AS (SELECT snapshot_id, shard, fetched_at, pos,
          coalesce(elem->>'$.syscode', '') AS syscode, coalesce(elem->>'$.groupcode', '') AS groupcode,
          coalesce(elem->>'$.systemcase', '') AS systemcase,
          CASE WHEN json_type(elem, '$.alertSpec') IN ('BIGINT', 'UBIGINT')
               THEN TRY_CAST(elem->>'$.alertSpec' AS INTEGER) END AS alert_spec
        FROM rel WHERE json_type(elem) = 'OBJECT'),
rules AS (SELECT snapshot_id, shard, fetched_at, syscode, groupcode, systemcase, alert_spec FROM (
            SELECT *, row_number() OVER (PARTITION BY snapshot_id, syscode, groupcode, systemcase ORDER BY pos DESC) AS rn
            FROM rob) WHERE rn = 1),
rv AS (SELECT snapshot_id, fetched_at AS vf,
              lead(fetched_at) OVER (PARTITION BY shard ORDER BY fetched_at, snapshot_id) AS vt FROM rs)"""

_HISTORY_CTE = """
hs AS (SELECT * FROM code_history_snapshots WHERE http_status = 200 AND body IS NOT NULL
         AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
hk AS (SELECT snapshot_id, shard, fetched_at, body, unnest(json_keys(body)) AS service_key FROM hs),
hv AS (SELECT snapshot_id, shard, fetched_at, service_key,
              json_extract(body, '$."' || replace(service_key, '"', '\\"') || '"') AS v FROM hk),
history AS (SELECT DISTINCT snapshot_id, shard, fetched_at, service_key, code FROM (
              SELECT snapshot_id, shard, fetched_at, service_key, unnest(from_json(v, '["VARCHAR"]')) AS code
              FROM hv WHERE json_type(v) = 'ARRAY') WHERE code IS NOT NULL),
hvv AS (SELECT snapshot_id, fetched_at AS vf,
               lead(fetched_at) OVER (PARTITION BY shard ORDER BY fetched_at, snapshot_id) AS vt FROM hs)"""

LOAD_MUTE_RULES_SQL = f"WITH {_RULES_CTE} SELECT * FROM rules"

LOAD_CODE_HISTORY_SQL = f"WITH {_HISTORY_CTE} SELECT * FROM history"

_METRIC_COLS = "topic, log_partition, log_offset, syscode, groupcode, systemcase, first_dim, sec_dim, tps, window_start"

DROP_MUTED_METRICS_SQL = f"""WITH {METRICS_CTE}, {_RULES_CTE},
latest AS (SELECT r.* FROM rules r JOIN rv USING (snapshot_id) WHERE rv.vt IS NULL)
SELECT {_METRIC_COLS} FROM metrics m WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE l.alert_spec = -1 AND l.syscode = coalesce(m.syscode, '')
    AND l.groupcode = coalesce(m.groupcode, '') AND l.systemcase = coalesce(m.systemcase, ''))"""

DROP_KNOWN_CODES_SQL = f"""WITH {METRICS_CTE}, {_HISTORY_CTE},
latest AS (SELECT h.* FROM history h JOIN hvv USING (snapshot_id) WHERE hvv.vt IS NULL)
SELECT {_METRIC_COLS} FROM metrics m
WHERE m.syscode IS NOT NULL AND m.groupcode IS NOT NULL AND m.systemcase IS NOT NULL AND m.first_dim IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.service_key = m.syscode || '|' || m.groupcode || '|' || m.systemcase
                    AND l.code = m.first_dim)"""

NEW_CODE_ALERTS_SQL = f"""WITH {METRICS_CTE}, {_RULES_CTE}, {_HISTORY_CTE},
muted AS (SELECT r.syscode, r.groupcode, r.systemcase, rv.vf, rv.vt FROM rules r JOIN rv USING (snapshot_id)
          WHERE r.alert_spec = -1),
known AS (SELECT h.service_key, h.code, hvv.vf, hvv.vt FROM history h JOIN hvv USING (snapshot_id)),
kept AS (
  SELECT m.* FROM metrics m
  WHERE m.syscode IS NOT NULL AND m.groupcode IS NOT NULL AND m.systemcase IS NOT NULL AND m.first_dim IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM muted u WHERE u.syscode = m.syscode AND u.groupcode = m.groupcode
                      AND u.systemcase = m.systemcase AND u.vf <= m.arrival_ts AND (u.vt IS NULL OR m.arrival_ts < u.vt))
    AND NOT EXISTS (SELECT 1 FROM known k WHERE k.service_key = m.syscode || '|' || m.groupcode || '|' || m.systemcase
                      AND k.code = m.first_dim AND k.vf <= m.arrival_ts AND (k.vt IS NULL OR m.arrival_ts < k.vt))),
w AS (SELECT *, epoch_ms(arrival_ts) - epoch_ms(arrival_ts) % 300000 AS ws FROM kept)
SELECT syscode, groupcode, systemcase, first_dim, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 300000) * 1000) AS window_end,
       coalesce(list_sort(list(DISTINCT sec_dim) FILTER (WHERE sec_dim IS NOT NULL AND sec_dim <> '')), [])
         AS sec_dims
FROM w GROUP BY syscode, groupcode, systemcase, first_dim, ws"""

QUARANTINED_METRIC_MESSAGES_SQL = """
SELECT topic, log_partition, log_offset, arrival_ts, payload,
  CASE WHEN payload IS NULL THEN 'null payload' WHEN trim(payload) = '' THEN 'empty payload'
       ELSE 'not a JSON object' END AS reason
FROM (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM metric_messages)
WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false)
"""

METRIC_DOCUMENT_IDS_SQL = f"""WITH {METRICS_CTE}
SELECT topic, log_partition, log_offset,
  CASE WHEN json_type(payload, '$.id') NOT IN ('NULL') AND json_type(payload, '$.windowStart') NOT IN ('NULL')
         AND json_type(payload, '$.id') IS NOT NULL AND json_type(payload, '$.windowStart') IS NOT NULL
       THEN {_text('id')} || '_' || coalesce({_text('name')}, '') || '_' || {_text('windowStart')}
       WHEN json_type(payload, '$.esId') IS NOT NULL AND json_type(payload, '$.esId') <> 'NULL' THEN {_text('esId')}
       ELSE sha256(topic || ':' || CAST(log_partition AS VARCHAR) || ':' || CAST(log_offset AS VARCHAR)) END AS doc_id
FROM metrics"""

TOTAL_MISMATCHES_SQL = f"""WITH {METRICS_CTE},
o AS (SELECT DISTINCT ON (payload) * FROM metrics ORDER BY payload, arrival_ts, log_partition, log_offset),
g AS (SELECT syscode, groupcode, first_dim, kpidate, window_start,
        first(tps ORDER BY arrival_ts, log_partition, log_offset) FILTER (WHERE sec_dim = 'TOTAL') AS supplied_tps,
        count(*) FILTER (WHERE sec_dim IS DISTINCT FROM 'TOTAL') AS details,
        CAST(coalesce(sum(tps) FILTER (WHERE sec_dim IS DISTINCT FROM 'TOTAL'), 0) AS BIGINT) AS details_tps
      FROM o GROUP BY ALL)
SELECT *, supplied_tps - details_tps AS difference FROM g WHERE details > 0 AND supplied_tps <> details_tps"""

MUTED_CODE_AUDIT_SQL = f"""WITH {METRICS_CTE}, {_RULES_CTE}, {_HISTORY_CTE}, alerts AS ({NEW_CODE_ALERTS_SQL}),
i AS (SELECT syscode, groupcode, systemcase, vf, coalesce(vt, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS vt
      FROM rules JOIN rv USING (snapshot_id) WHERE alert_spec = -1 AND (vt IS NULL OR vt > vf)),
e AS (SELECT *, max(vt) OVER (PARTITION BY syscode, groupcode, systemcase ORDER BY vf, vt
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM i),
n AS (SELECT *, count(*) FILTER (WHERE reach IS NULL OR reach < vf) OVER (
               PARTITION BY syscode, groupcode, systemcase ORDER BY vf, vt ROWS UNBOUNDED PRECEDING) AS period FROM e),
p AS (SELECT syscode, groupcode, systemcase, min(vf) AS muted_from, max(vt) AS vt FROM n
      GROUP BY syscode, groupcode, systemcase, period),
k AS (SELECT h.service_key, h.code, hvv.vf, hvv.vt FROM history h JOIN hvv USING (snapshot_id)),
u AS (SELECT * FROM metrics m WHERE first_dim IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM k WHERE k.service_key = m.syscode || '|' || m.groupcode || '|' || m.systemcase
          AND k.code = m.first_dim AND k.vf <= m.arrival_ts AND (k.vt IS NULL OR m.arrival_ts < k.vt)))
SELECT p.syscode, p.groupcode, p.systemcase, muted_from,
  CASE WHEN p.vt < TIMESTAMPTZ '9999-01-01 00:00:00+00' THEN p.vt END AS muted_until, count(u.first_dim) AS hidden_rows,
  coalesce(list_sort(list(DISTINCT u.first_dim) FILTER (WHERE u.first_dim IS NOT NULL)), []) AS hidden_codes,
  coalesce(list_sort(list(DISTINCT u.first_dim) FILTER (WHERE u.first_dim IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM alerts a WHERE a.syscode = u.syscode AND a.groupcode = u.groupcode AND a.systemcase = u.systemcase
      AND a.first_dim = u.first_dim))), []) AS never_alerted
FROM p LEFT JOIN u ON u.syscode = p.syscode AND u.groupcode = p.groupcode AND u.systemcase = p.systemcase
  AND u.arrival_ts >= p.muted_from AND u.arrival_ts < p.vt
GROUP BY p.syscode, p.groupcode, p.systemcase, muted_from, p.vt"""
