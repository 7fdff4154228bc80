"""Operators on small rows built here, covering cases the generated tables do not reach.

All rows below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from alarmlake.operators import documents, escalation, search, stats
from alarmlake.sources import metrics as msg
from alarmlake.sources import snapshots as snap

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
MSG_SCHEMA = "topic string, log_partition int, log_offset long, arrival_ts timestamp, payload string"


def _messages(spark, payloads):
    return spark.createDataFrame([("t", 0, i, T0, p) for i, p in enumerate(payloads)], MSG_SCHEMA)


def test_parse_accepts_quoted_integers_and_rejects_other_shapes(spark):
    payloads = [
        '{"syscode":"S","tps":"7","windowStart":"-12","windowEnd":1.5,"windowSize":"300"}',
        '{"tps":" 7","windowStart":"N/A","windowEnd":99999999999999999999,"windowSize":3000000000}',
        '{"tps":7.0,"firstDim":"total ","secDim":""}',
        '[{"tps":1}]', '"text"', '12', '', None, '{"tps":', 'null',
        '{\n  "tps": 4,\n  "Syscode": "wrong case"\n}',
    ]
    rows = msg.parse_messages(_messages(spark, payloads)).orderBy("log_offset").collect()
    assert [r.log_offset for r in rows] == [0, 1, 2, 10]
    assert (rows[0].tps, rows[0].window_start, rows[0].window_end, rows[0].window_size) == (7, -12, None, 300)
    assert (rows[1].tps, rows[1].window_start, rows[1].window_end, rows[1].window_size) == (None, None, None, None)
    assert (rows[2].tps, rows[2].first_dim, rows[2].sec_dim) == (None, "total ", "")
    assert (rows[3].tps, rows[3].syscode) == (4, None)
    rejected = msg.rejected_messages(_messages(spark, payloads)).select("log_offset").collect()
    assert sorted(r.log_offset for r in rejected) == [3, 4, 5, 6, 7, 8, 9]


def test_mute_rules_last_entry_wins_and_missing_parts_are_empty(spark):
    body = ('[{"syscode":"A","groupcode":"1","systemcase":"x","alertSpec":0},'
            '{"syscode":"A","groupcode":"1","systemcase":"x","alertSpec":-1},'
            '{"syscode":null,"groupcode":"2","alertSpec":"-1"}, 5, null,'
            '{"syscode":"B","groupcode":"3","systemcase":"y","alertSpec":1.5}]')
    snaps = spark.createDataFrame([(1, "s", T0, 200, body), (2, "s", T0, 500, None), (3, "s", T0, 200, "<html>")],
                                  "snapshot_id long, shard string, fetched_at timestamp, http_status int, body string")
    got = {(r.syscode, r.groupcode, r.systemcase): r.alert_spec for r in snap.mute_rules(snaps).collect()}
    assert got == {("A", "1", "x"): -1, ("", "2", ""): None, ("B", "3", "y"): None}


def test_history_ignores_non_array_values(spark):
    body = '{"A|1|x":["E1","E1",2],"B|2|y":"E3,E4","C|3|z":[]}'
    snaps = spark.createDataFrame([(1, "s", T0, 200, body)],
                                  "snapshot_id long, shard string, fetched_at timestamp, http_status int, body string")
    got = sorted((r.service_key, r.code) for r in snap.code_history(snaps).collect())
    assert got == [("A|1|x", "2"), ("A|1|x", "E1")]


def test_fuzzy_counts_a_swap_as_one_edit(spark):
    docs = spark.createDataFrame([(1, "Smart PHNOE x"), (2, "phones"), (3, "iphone 15"), (4, "earbuds"), (5, "hpoen")],
                                 "id long, title string")
    got = {r.id: r.best_distance for r in search.fuzzy(docs, "id", "title", "phone", 2).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 2}
    assert search.osa_distance("ca", "abc") == 3


def test_highlight_keeps_case_and_skips_partial_words(spark):
    docs = spark.createDataFrame([(1, "Pro MAX pro-max promax 耳机Pro")], "id long, title string")
    row = search.highlight(docs, "title", "pro max 机", "<b>", "</b>").first()
    assert row.highlighted == "<b>Pro</b> <b>MAX</b> <b>pro</b>-<b>max</b> promax 耳<b>机</b><b>Pro</b>"


def test_rounded_average_rounds_halves_up(spark):
    df = spark.createDataFrame([("a", -0.25), ("b", 0.25), ("c", 1.05), ("d", None)], "k string, v double")
    got = {r.k: r.a for r in df.groupBy("k").agg(stats.rounded_avg(F.col("v")).alias("a")).collect()}
    assert got["a"] == -0.2 and got["b"] == 0.3 and got["d"] is None


def test_apply_log_update_after_delete_does_nothing(spark):
    base = spark.createDataFrame([(1, "t", "c", 1.0, "i")], "product_id long, title string, category string, "
                                                          "price double, images string")
    ch = spark.createDataFrame([
        (1, 1, "update", ["price"], None, None, 5.0, None),
        (2, 1, "delete", [], None, None, None, None),
        (3, 1, "update", ["title"], "late", None, None, None),
        (4, 2, "update", ["title"], "ghost", None, None, None),
        (5, 3, "index", ["title", "category", "price", "images"], "new", None, None, None),
        (6, 3, "update", ["price"], None, None, None, None),
    ], "change_seq long, product_id long, op string, supplied array<string>, title string, category string, "
       "price double, images string")
    got = {r.product_id: r for r in documents.apply_log(base, ch).collect()}
    assert set(got) == {3}
    assert (got[3].title, got[3].price, got[3].last_seq) == ("new", None, 6)
    absent = sorted(r.change_seq for r in documents.updates_to_absent(base, ch).collect())
    assert absent == [3, 4]


def test_bursts_do_not_overlap(spark):
    mins = [0, 1, 2, 3, 4, 5, 20, 22, 23, 24]
    df = spark.createDataFrame([("S", "1", "E", "X", i, m * 60_000) for i, m in enumerate(mins)],
                               "syscode string, groupcode string, first_dim string, alarm_type string, "
                               "alarm_seq long, ts_ms long")
    got = sorted((r.level, r.fire_ts // 60_000) for r in escalation.escalate_bursts(df).collect())
    assert got == [(1, 2), (1, 5), (1, 24), (2, 4)]


def test_only_whole_json_objects_and_whole_integers_count(spark):
    from pyspark.sql import functions as F

    from alarmlake.functions.jsonfields import is_json_object, strict_long
    good = ['{"a":1}', ' {"a":"x}"}\n', "{}", '{"a":1,"a":2}']
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":1}]', "[1]", "", "x", '{"a":1', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.select(is_json_object(F.col("t"))).collect()] == [True] * len(good) + [False] * len(bad)
    numbers = spark.createDataFrame([("123",), ("-5",), ("123\n",), ("1.0",)], "t string")
    assert [r[0] for r in numbers.select(strict_long(F.col("t"))).collect()] == [123, -5, None, None]


def test_texts_that_look_like_lists_or_objects_give_no_rules_or_codes(spark):
    from alarmlake.sources.snapshots import code_history, mute_rules
    schema = "snapshot_id long, shard string, fetched_at timestamp, http_status int, body string"
    history = spark.createDataFrame([(1, "s", None, 200, '{"k": "[1,2]", "j": ["a", 1, null], "l": []}')], schema)
    assert sorted((r.service_key, r.code) for r in code_history(history).collect()) == [("j", "1"), ("j", "a")]
    rules = spark.createDataFrame([(1, "s", None, 200, '["{\\"syscode\\":\\"x\\"}", {"syscode": "y", "alertSpec": -1}]')], schema)
    assert [(r.syscode, r.alert_spec) for r in mute_rules(rules).collect()] == [("y", -1)]


def test_malformed_rule_arrays_are_not_usable(spark):
    from alarmlake.functions.jsonfields import is_json_array
    texts = {'[]': True, ' [{"a":1}]\n': True, '[1, "]"]': True, '[1] junk': False, "['a']": False, '[1],[2]': False,
             '{"a":[]}': False, '[1': False, '': False, '[1],"b":[2]': False, '[[1]]': True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_array(F.col("t")).alias("ok")).collect()
    assert {r["t"]: bool(r["ok"]) for r in rows} == texts


def test_changes_apply_from_their_microsecond_on(spark):
    """A rule and a setting made within the millisecond after an event do not apply to it."""
    from alarmlake.operators import alarms, config
    changed = spark.sql("select 1L rule_id, 's' syscode, 'g' groupcode, 5L threshold, timestamp_micros(1000700) received_at")
    at = spark.createDataFrame([("s", "g", 1000), ("s", "g", 1001)], "syscode string, groupcode string, at long")
    ruled = alarms.rules_as_of(at, alarms.rule_validity(changed, ["syscode", "groupcode"]), ["syscode", "groupcode"], "at")
    assert [r["at"] for r in ruled.collect()] == [1001]
    written = spark.sql("select 1L change_seq, 'primary' store, 'cfg:s:g' hash_key, 'owner' field, 'me' value, "
                        "timestamp_micros(1000700) set_at")
    found = config.with_config_as_of(at, config.hash_timeline(written), "at").collect()
    assert {r["at"]: r["owner"] for r in found} == {1000: "unassigned", 1001: "me"}


def test_samples_are_ordered_by_microseconds(spark):
    """The larger event time arrives second within one millisecond, so the first sample is on time."""
    from alarmlake.operators.traffic import with_lateness
    rows = spark.sql("select * from values (2L, 0L, timestamp_micros(1000100)), (1L, 900000L, timestamp_micros(1000200)), "
                     "(3L, 0L, timestamp_micros(1000300)) as t(sample_id, event_ms, arrival_ts)")
    assert {r["sample_id"]: r["late"] for r in with_lateness(rows).collect()} == {1: False, 2: False, 3: True}
