from pyspark.sql import functions as F

from alarmlake.operators import escalation
from alarmlake.plans import alarms, patterns
from tests import models
from tests.conftest import assert_same, rows_of


def test_merge_config_hashes(spark, root):
    assert_same(alarms.merge_config_hashes(spark, root), models.merge_config(rows_of(root, "config_changes")))


def test_enrich_alarms_with_config(spark, root):
    expected = models.enrich(rows_of(root, "alarm_events"), rows_of(root, "config_changes"))
    assert_same(alarms.enrich_alarms_with_config(spark, root), expected)


def test_route_alarms_by_rule(spark, root):
    expected = models.route(rows_of(root, "alarm_events"), rows_of(root, "config_changes"))
    assert_same(alarms.route_alarms_by_rule(spark, root), expected)


def test_escalate_sustained(spark, root):
    routed = models.route(rows_of(root, "alarm_events"), rows_of(root, "config_changes"))
    assert_same(alarms.escalate_sustained(spark, root), models.sustained(routed))


def test_escalate_bursts(spark, root):
    assert_same(alarms.escalate_bursts(spark, root), models.bursts(rows_of(root, "alarm_events")))


def test_alarm_lifecycle(spark, root):
    assert_same(alarms.alarm_lifecycle(spark, root), models.lifecycle(rows_of(root, "alarm_events")))


def test_alarm_state_changes(spark, root):
    assert_same(alarms.alarm_state_changes(spark, root), models.state_changes(rows_of(root, "alarm_events")))


def test_consecutive_login_failures(spark, root):
    expected = models.consecutive(rows_of(root, "login_events"), 5_000)
    assert_same(patterns.consecutive_login_failures(spark, root), expected)


def test_login_failure_alerts(spark, root):
    expected = models.consecutive(rows_of(root, "login_events"), 300_000)
    assert_same(patterns.login_failure_alerts(spark, root), expected)


def test_login_failure_timeouts(spark, root):
    assert_same(patterns.login_failure_timeouts(spark, root), models.timeouts(rows_of(root, "login_events")))


def test_notices_and_levels(spark, root):
    al, ch = rows_of(root, "alarm_events"), rows_of(root, "config_changes")
    sus = models.sustained(models.route(al, ch))
    bur = models.bursts(al)
    levels = [{"kind": "sustained", **{k: r[k] for k in models.ALARM_KEY}, "level": 1, "first_ts": r["run_start_ts"],
               "fire_ts": r["fire_ts"], "fire_seq": r["fire_seq"], "minutes": r["minutes"],
               "duration_ms": r["duration_ms"], "count": None} for r in sus]
    levels += [{"kind": "burst", **{k: r[k] for k in models.ALARM_KEY}, "level": r["level"], "first_ts": r["first_ts"],
                "fire_ts": r["fire_ts"], "fire_seq": r["fire_seq"], "minutes": None, "duration_ms": None,
                "count": r["count"]} for r in bur]
    assert_same(alarms.escalation_levels(spark, root), levels)
    chs = models.distinct_by(ch, "change_seq")
    notices = []
    for r in levels:
        o, c, s = models.config_at(chs, r["syscode"], r["groupcode"], r["fire_ts"])
        notices.append({**{k: r[k] for k in ("kind", *models.ALARM_KEY, "level", "fire_seq", "fire_ts")},
                        "owner": o, "notify_channel": c, "source": s})
    assert_same(alarms.escalated_alarm_notices(spark, root), notices)


def test_scans_agree_across_many_small_buckets(spark):
    """Seconds-long buckets force every carry path between buckets."""
    import os
    from alarmlake.operators import escalation, patterns as pat
    from alarmlake.sources.tables import read_table
    from tests.conftest import DATA_ROOT
    root = os.path.join(DATA_ROOT, "sf0.01")
    al = read_table(spark, root, "alarm_events")
    assert_same(escalation.alarm_lifecycle(al, bucket_ms=60_000), models.lifecycle(rows_of(root, "alarm_events")))
    for width in (2, 256):
        assert_same(escalation.escalate_bursts(al, bucket_ms=60_000, width=width), models.bursts(rows_of(root, "alarm_events")))
    assert_same(escalation.state_changes(al, bucket_ms=60_000), models.state_changes(rows_of(root, "alarm_events")))
    ev = read_table(spark, root, "login_events")
    got = pat.consecutive(ev, within_ms=300_000, bucket_ms=3_000)
    assert_same(got, models.consecutive(rows_of(root, "login_events"), 300_000), list(got.columns))
    assert_same(pat.sequence_timeouts(ev, bucket_ms=3_000), models.timeouts(rows_of(root, "login_events")))


def test_copies_of_an_alarm_count_once_in_a_run(spark):
    """Over the change of the hour, and for a service without a name; two alarms may share their time."""
    rows = [(1, None, 3_599_000), (2, None, 3_600_000), (3, None, 3_600_000), (4, None, 9_000_000), (5, "a", 0)]
    found = escalation.runs(spark.createDataFrame(rows + rows[:4], "alarm_seq long, syscode string, ts_ms long"),
                            ["syscode"], F.col("_gap") > 600_000)
    assert {(r["alarm_seq"], r["syscode"], r["_run_start"], r["_pos"]) for r in found.collect()} == {
        (1, None, 3_599_000, 1), (2, None, 3_599_000, 2), (3, None, 3_599_000, 3), (4, None, 9_000_000, 1), (5, "a", 0, 1)}
    assert found.count() == 5


def test_copies_that_lie_together_are_found_without_another_shuffle(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, None)], "alarm_seq long, syscode string")
    found = escalation.distinct_alarms(rows.repartition("syscode"), ("syscode",))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r["alarm_seq"] for r in found.collect()) == [1, 2, 3]
