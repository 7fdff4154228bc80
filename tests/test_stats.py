import json
import statistics

from alarmlake.plans import alarms, traffic
from tests import models
from tests.conftest import assert_same, rows_of


def test_normality_verdicts_follow_profile(spark, root):
    prof = {(r.syscode, r.groupcode): r for r in traffic.series_profile(spark, root).collect()}
    for r in traffic.normality_verdicts(spark, root).collect():
        p = prof[(r.syscode, r.groupcode)]
        stat = p.n * p.skewness ** 2 / 6 + p.n * p.kurtosis ** 2 / 24
        assert abs(r.statistic - stat) < 1e-9 * max(1, abs(stat))
        if p.n < 30:
            want = False
        elif p.sd == 0:
            want = True
        elif p.n < 50:
            want = abs(p.mean - p.median) / p.sd < 0.1 and abs(p.skewness) < 0.5 and abs(p.kurtosis) < 1
        else:
            want = stat < 5.991
        assert r.normal == want


def test_normality_examples(spark):
    """Integers 1..n: false at 29 and 30, true at 50 and 99, false at 100."""
    from alarmlake.operators import stats
    rows = [(n, float(v)) for n in (29, 30, 50, 99, 100) for v in range(1, n + 1)]
    df = spark.createDataFrame(rows, "k int, value double")
    got = {r.k: r.normal for r in stats.normality(stats.profile(df, ["k"]), ["k"]).collect()}
    assert got == {29: False, 30: False, 50: True, 99: True, 100: False}


def test_quartile_jobs(spark, root):
    ser = models.series(rows_of(root, "tps_samples"))
    approx = {(r.syscode, r.groupcode): r for r in traffic.approx_tps_quartiles(spark, root).collect()}
    for k, vals in ser.items():
        v = sorted(x for _, x in vals)
        n = len(v)
        got = approx[k]
        for p, q in ((0.25, got.q1), (0.5, got.q2), (0.75, got.q3)):
            positions = [i for i, x in enumerate(v) if x == q]
            assert positions and any(abs(i - p * n) <= max(1, 0.01 * n) for i in positions)
    base = {}
    for r in traffic.slot_baselines(spark, root).collect():
        base.setdefault((r.syscode, r.groupcode), {})[r.slot] = r
    for r in traffic.quartiles_json(spark, root).collect():
        vals = sorted(b.avg_tps_win for b in base[(r.syscode, r.groupcode)].values())
        got = json.loads(r.quartiles)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert abs(got[name] - models.quantile(vals, p)) <= 1e-9 * max(1, abs(got[name]))
    for r in traffic.slot_baseline_json(spark, root).collect():
        obj = json.loads(r.baseline)
        want = base[(r.syscode, r.groupcode)]
        assert list(obj) == sorted(want)
        for slot, stats_ in obj.items():
            assert stats_["sample_cnt_win"] == want[slot].sample_cnt_win
            assert abs(stats_["avg_tps_win"] - want[slot].avg_tps_win) <= 1e-9 * max(1, abs(want[slot].avg_tps_win))
            assert (stats_["stddev_tps_win"] is None) == (want[slot].stddev_tps_win is None)


def test_worst_excess_run(spark, root):
    ser = models.series(rows_of(root, "tps_samples"))
    for r in traffic.worst_excess_run(spark, root).collect():
        vals = ser[(r.syscode, r.groupcode)]
        mean = statistics.fmean(v for _, v in vals)
        best = models.best_run_sum([v - mean for _, v in vals])
        assert abs(r.best_sum - best) < 1e-6 * max(1, abs(best))
        import datetime as dt
        starts = [dt.datetime.fromtimestamp(ws / 1000, dt.timezone.utc).replace(tzinfo=None) for ws, _ in vals]
        i, j = starts.index(r.run_start), starts.index(r.run_end)
        assert i <= j and abs(sum(v - mean for _, v in vals[i:j + 1]) - best) < 1e-6 * max(1, abs(best))


def test_multi_resolution_tps_sums(spark, root):
    five = models.tumbling(rows_of(root, "tps_samples"))
    fifteen = {}
    for r in five:
        k = (r["syscode"], r["groupcode"], r["trans_code"], r["error_code"], r["window_start"] - r["window_start"] % 900_000)
        fifteen[k] = fifteen.get(k, 0) + r["total_tps"]
    expected = five + [{"syscode": k[0], "groupcode": k[1], "trans_code": k[2], "error_code": k[3], "window_size": 900,
                        "window_start": k[4], "window_end": k[4] + 900_000, "total_tps": v} for k, v in fifteen.items()]
    assert_same(traffic.multi_resolution_tps_sums(spark, root), expected)


def test_consumer_lag(spark, root):
    as_of = models.dt.datetime(2026, 3, 16, tzinfo=models.UTC)
    latest = {}
    for s in rows_of(root, "offset_snapshots"):
        if s["taken_at"] > as_of:
            continue
        k = (s["consumer_group"], s["topic"], s["log_partition"])
        if k not in latest or (s["taken_at"], s["snapshot_id"]) > (latest[k]["taken_at"], latest[k]["snapshot_id"]):
            latest[k] = s
    expected = []
    totals = {}
    for k, s in latest.items():
        lag = None if s["committed_offset"] is None else s["end_offset"] - s["committed_offset"]
        expected.append({"consumer_group": k[0], "topic": k[1], "log_partition": k[2], "lag": lag})
        t = totals.setdefault(k[:2], [])
        if lag is not None:
            t.append(lag)
    expected += [{"consumer_group": k[0], "topic": k[1], "log_partition": None, "lag": sum(v) if v else None}
                 for k, v in totals.items()]
    assert_same(alarms.consumer_lag(spark, root), expected, ["consumer_group", "topic", "log_partition", "lag"])


def test_attach_fixed_setting(spark, root):
    changes = models.distinct_by(rows_of(root, "config_changes"), "change_seq")
    setting = models.merged_hash(changes, "primary", "cfg:SYS90000001:0001").get("notify_channel")
    expected = [{"alarm_seq": a["alarm_seq"], "syscode": a["syscode"], "ts_ms": a["ts_ms"], "setting": setting}
                for a in models.distinct_by(rows_of(root, "alarm_events"), "alarm_seq")]
    assert_same(alarms.attach_fixed_setting(spark, root), expected)
    dropped = alarms.attach_fixed_setting(spark, root, hash_key="cfg:NOPE:0000", drop_on_miss=True)
    assert dropped.count() == 0
