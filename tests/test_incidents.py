"""Incidents, silences, unusual counts, named sequences and dated collections against plain models."""

import hashlib
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from alarmlake.operators import config, incidents
from alarmlake.operators import patterns as sequences
from alarmlake.plans import alarms, patterns
from alarmlake.sources.tables import read_table
from tests import models
from tests.conftest import assert_same, rows_of
from tests.oracle import run_sql


@pytest.mark.parametrize("job,sql", [
    (patterns.guessed_password_logins, patterns.GUESSED_PASSWORD_LOGINS_SQL),
    (alarms.alarm_notices_by_arrival, alarms.ALARM_NOTICES_BY_ARRIVAL_SQL),
    (alarms.error_code_anomalies, alarms.ERROR_CODE_ANOMALIES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), run_sql(root, sql))


def test_sequence_takes_any_named_stages(spark):
    events = spark.createDataFrame(
        [(1, "a", "x", "fail", 0), (2, "a", "y", "success", 10), (3, "a", "x", None, 20), (4, "a", "x", "fail", 30),
         (5, "b", "x", "success", 40), (6, "a", None, "success", 5_030)],
        "event_seq long, user_id string, ip string, event_type string, ts_ms long")
    stages = [("wrong", F.col("event_type") == "fail"), ("right", F.col("event_type") == "success")]
    found = sequences.sequence(events, stages, within_ms=5_000).collect()
    assert [(r["last_event_seq"], [m["stage"] for m in r["matched"]]) for r in found] == [(2, ["wrong", "right"])]
    assert sequences.sequence(events, stages[1:], within_ms=1).count() == 3


def test_silent_services(spark, root):
    seen = defaultdict(set)
    for m in models.metrics(rows_of(root, "metric_messages")):
        if None not in (m["syscode"], m["groupcode"], m["window_start"]):
            seen[m["syscode"], m["groupcode"]].add(m["window_start"])
    newest, expected = max(max(v) for v in seen.values()), []
    for (s, g), values in seen.items():
        values = sorted(values)
        for a, b in zip(values, [*values[1:], None]):
            if (newest if b is None else b) - a > 21_600_000:
                expected.append({"syscode": s, "groupcode": g, "last_seen": a, "next_seen": b,
                                 "silent_ms": (newest if b is None else b) - a})
    assert_same(alarms.silent_services(spark, root), expected)


def test_service_incidents(spark, root):
    changes = models.distinct_by(rows_of(root, "config_changes"), "change_seq")
    levels = defaultdict(int)
    for r in alarms.escalation_levels(spark, root).collect():  # compared with its own model elsewhere
        levels[r["fire_seq"]] = max(levels[r["fire_seq"]], r["level"])
    samples = defaultdict(list)
    for t in models.distinct_by(rows_of(root, "tps_samples"), "sample_id"):
        samples[t["syscode"], t["groupcode"]].append(t)
    services, expected = defaultdict(list), []
    for a in models.distinct_by(rows_of(root, "alarm_events"), "alarm_seq"):
        services[a["syscode"], a["groupcode"]].append(a)
    for (s, g), rows in services.items():
        rows.sort(key=lambda a: (a["ts_ms"], a["alarm_seq"]))
        found = [[rows[0]]]
        for a, b in zip(rows, rows[1:]):
            if b["ts_ms"] - a["ts_ms"] > 600_000:
                found.append([])
            found[-1].append(b)
        for part in found:
            start, end = part[0]["ts_ms"], part[-1]["ts_ms"] + 600_000
            owner, channel, _ = models.config_at(changes, s, g, start)
            inside = [t for t in samples[s, g] if start <= t["event_ms"] < end and t["tps_60"] is not None]
            failed = [t for t in inside if (t["dimension"] or {}).get("error_code") not in (None, "0000")]
            expected.append({
                "syscode": s, "groupcode": g, "start_ts": start, "end_ts": end, "alarms": len(part),
                "first_dims": sorted({a["first_dim"] for a in part} - {None}),
                "alarm_types": sorted({a["alarm_type"] for a in part} - {None}),
                "level": max(levels.get(a["alarm_seq"], 0) for a in part), "owner": owner, "notify_channel": channel,
                "total_tps": sum(t["tps_60"] for t in inside), "failed_tps": sum(t["tps_60"] for t in failed)})
    assert_same(alarms.service_incidents(spark, root), expected)


def test_incidents_take_samples_and_escalations_of_their_time(spark):
    """Copies count once, also for a service without a name, and each sample is moved to its hour only."""
    key = "syscode string, groupcode string"
    alarm_rows = [(1, None, "g", "c", "t", 3_000_000), (2, None, "g", None, "t", 3_600_000), (3, None, "g", "c", "t", 9_000_000)]
    alarms_ = spark.createDataFrame(alarm_rows + alarm_rows, f"alarm_seq long, {key}, first_dim string, alarm_type string, ts_ms long")
    levels = spark.createDataFrame([(None, "g", 2, 3_600_000, 2), (None, "g", 2, 3_600_000, 1)],
                                   f"{key}, fire_seq long, fire_ts long, level int")
    sample_rows = [(1, None, "g", 3_599_999, 5, ("0000",)), (2, None, "g", 3_600_000, 7, ("E1",)), (3, None, "g", 3_600_000, 7, ("E1",)),
                   (4, None, "g", 4_200_000, 9, ("E1",)), (5, None, "g", 3_700_000, None, ("E1",)), (6, None, "g", 3_700_000, 1, None)]
    samples = spark.createDataFrame(sample_rows + sample_rows, f"sample_id long, {key}, event_ms long, tps_60 long, dimension struct<error_code:string>")
    changes = spark.createDataFrame([], "change_seq long, store string, hash_key string, field string, value string, set_at timestamp")
    found = incidents.service_incidents(alarms_, levels, config.hash_timeline(changes), samples)
    assert "hashpartitioning(sample_id" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["start_ts"], r["end_ts"], r["alarms"], r["level"], r["total_tps"], r["failed_tps"]) for r in found.collect()) == [
        (3_000_000, 4_200_000, 2, 2, 20, 14), (9_000_000, 9_600_000, 1, 0, 0, 0)]


def _whole_number(value):
    text = str(value)
    digits = text[1:] if text[:1] in ("+", "-") else text
    ok = not isinstance(value, (bool, float)) and digits.isascii() and digits.isdigit() and -(2**63) <= int(text) < 2**63
    return int(text) if ok else None


def _dated(rows):
    last = {}
    for r in rows:
        try:
            p = json.loads(r["payload"])
        except (TypeError, ValueError):
            continue
        if not isinstance(p, dict):
            continue
        place = f"{r['topic']}:{r['log_partition']}:{r['log_offset']}"
        if p.get("id") is not None and p.get("windowStart") is not None:
            doc_id = f"{p['id']}_{'' if p.get('name') is None else p['name']}_{p['windowStart']}"
        else:
            doc_id = p["esId"] if p.get("esId") is not None else hashlib.sha256(place.encode()).hexdigest()
        day, ts = p.get("kpidate"), p.get("ts")
        key = "window_index_" + ("unknown" if day is None else str(day)), str(doc_id)
        order = r["arrival_ts"], r["topic"], r["log_partition"], r["log_offset"]
        arrived = round(r["arrival_ts"].timestamp() * 1e6) // 1000 if r["arrival_ts"].tzinfo else None
        if key not in last or order >= last[key][0]:
            last[key] = order, {
                "collection": key[0], "doc_id": key[1], "window_start": _whole_number(p.get("windowStart")),
                "window_end": _whole_number(p.get("windowEnd")), "ts": ts if type(ts) is int else arrived, "payload": r["payload"]}
    return [row for _, row in last.values()]
