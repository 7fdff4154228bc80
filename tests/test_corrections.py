"""Streams that correct themselves: any order of arrival gives the results of the batch jobs."""

import os
import random
import tempfile
from itertools import combinations

from pyspark.sql import functions as F
from alarmlake.plans import alarms, patterns
from alarmlake.sources.tables import read_table
from alarmlake.streaming import jobs
from alarmlake.streaming.corrections import current_rows, keep_current
from tests.conftest import DATA_ROOT, as_bag, rows_of

ROOT = os.path.join(DATA_ROOT, "sf0.01")


def shuffled_runs(spark, name, start, parts=3):
    """Feeds a table in random parts, each to a query that goes on from the last one's checkpoint.

    Rows that arrive last may lie days before those of the first part. The second part comes twice.
    """
    folder = tempfile.mkdtemp(prefix="alarmlake-corrections-")
    table, source = read_table(spark, ROOT, name), os.path.join(folder, "in")
    for part in [*range(parts), 1]:
        table.where(F.pmod(F.xxhash64(*table.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(source)
        jobs.wait_all([start(spark.readStream.schema(table.schema).parquet(source), folder)])
    return folder


def assert_equal(got, want):
    assert as_bag(got.select(*want.columns).collect()) == as_bag(want.collect())


def test_total_driven_alarms_count_every_row(spark):
    folder = shuffled_runs(spark, "metric_messages", lambda s, f: jobs.total_driven_alarm_stream(
        s, lambda: read_table(spark, ROOT, "threshold_rules"), f))
    assert_equal(current_rows(spark, folder + "/alarms"), alarms.total_driven_alarms(spark, ROOT))


def test_late_alarms_correct_escalations(spark):
    folder = shuffled_runs(spark, "alarm_events", lambda s, f: jobs.escalation_stream(
        s, lambda: read_table(spark, ROOT, "config_changes"), f))
    assert_equal(current_rows(spark, folder + "/levels"), alarms.escalation_levels(spark, ROOT))
    log = spark.read.parquet(folder + "/levels")
    assert log.where("change < 0").count() > 0 and log.where("abs(change) > 1").count() == 0


def test_late_events_correct_lifecycles_and_timeouts(spark):
    folder = shuffled_runs(spark, "alarm_events", jobs.alarm_lifecycle_stream, parts=2)
    assert_equal(current_rows(spark, folder + "/lifecycle"), alarms.alarm_lifecycle(spark, ROOT))
    folder = shuffled_runs(spark, "login_events", jobs.login_timeout_stream, parts=2)
    assert_equal(current_rows(spark, folder + "/timeouts"), patterns.login_failure_timeouts(spark, ROOT))


def plain_alert_history(events):
    """Looks at each user's whole line of events anew at every instant of arrival."""
    users, out = {}, []
    for e in {e["event_seq"]: e for e in events}.values():
        users.setdefault(e["user_id"], []).append(e)
    for user, own in users.items():
        open_ = {}
        for instant in sorted({e["arrival_ts"] for e in own}):
            line = sorted((e for e in own if e["arrival_ts"] <= instant), key=lambda e: (e["ts_ms"], e["event_seq"]))
            now = {(a["event_seq"], c["event_seq"]): c for a, b, c in zip(line, line[1:], line[2:])
                   if a["event_type"] == b["event_type"] == c["event_type"] == "fail" and c["ts_ms"] - a["ts_ms"] < 300_000}
            for gone in [k for k in open_ if k not in now]:
                open_.pop(gone)["withdrawn_at"] = instant
            for k, last in now.items():
                if k not in open_:
                    open_[k] = {"user_id": user, "first_event_seq": k[0], "last_event_seq": k[1], "match_ts": last["ts_ms"],
                                "ip": last["ip"], "raised_at": instant, "withdrawn_at": None}
                    out.append(open_[k])
    return out


def test_login_alerts_are_raised_and_withdrawn(spark, root):
    expected = plain_alert_history(rows_of(root, "login_feed"))
    found = patterns.streamed_login_alerts(spark, root)
    assert as_bag(found.collect(), found.columns) == as_bag(expected, found.columns)
    assert any(r["withdrawn_at"] for r in expected) and not all(r["withdrawn_at"] for r in expected)


def test_login_alerts_do_not_depend_on_batches(spark):
    folder = shuffled_runs(spark, "login_feed", jobs.login_alert_stream)
    assert_equal(current_rows(spark, folder + "/alerts").drop("stretch"), patterns.streamed_login_alerts(spark, ROOT))


def test_a_batch_is_not_read_back_from_the_history(spark):
    """Only the rows of earlier batches are read from there."""
    folder, read = tempfile.mkdtemp(prefix="alarmlake-history-"), []

    def count(found):
        read.append({f for f in found.inputFiles() if "/rows/" in f})
        return found.distinct().groupBy("k").count()

    for n in range(2):
        spark.createDataFrame([("a", n), ("b", n), (None, n)], "k string, n int").write.mode("append").parquet(folder + "/in")
        source = spark.readStream.schema("k string, n int").parquet(folder + "/in")
        earlier = set(spark.read.parquet(folder + "/rows").inputFiles()) if n else set()
        jobs.wait_all([keep_current(source, ["k"], count, folder + "/rows", folder + "/out", folder + "/checkpoint")])
        assert read[n] == earlier
    assert {tuple(r) for r in current_rows(spark, folder + "/out").collect()} == {("a", 2), ("b", 2), (None, 2)}


def test_a_repeated_batch_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="alarmlake-repeat-")
    rng = random.Random(2)
    rows = [(k, n) for k, n in combinations("abcdé", 2) for _ in range(rng.randrange(1, 4))] + [(None, "x")]
    spark.createDataFrame(rows, "k string, n string").write.parquet(folder + "/in")

    def run(checkpoint):
        source = spark.readStream.schema("k string, n string").parquet(folder + "/in")
        query = keep_current(source, ["k"], lambda d: d.distinct().groupBy("k").count(), folder + "/rows", folder + "/out",
                             folder + checkpoint)
        jobs.wait_all([query])
    run("/first")
    before = spark.read.parquet(folder + "/out").collect()
    run("/second")  # a new checkpoint reads everything again
    assert sorted(map(str, before)) == sorted(map(str, spark.read.parquet(folder + "/out").collect()))
    assert sorted(map(tuple, current_rows(spark, folder + "/out").collect()), key=str) == sorted(
        {(k, len({n for x, n in rows if x == k})) for k, _ in rows}, key=str)
