"""Event sequence patterns per key: adjacent matches and timed-out partial matches.

Adjacency is per key: another key's events never interrupt, a non-matching event of the
same key always does. Previous and following events come from the bucketed scans of
:mod:`alarmlake.operators.ordered`.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlake.operators import ordered

# One function below runs in Python workers; ship its code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _ordered_events(events: DataFrame, key: str, ts: str, seq: str, bucket_ms: int) -> DataFrame:
    base = events.dropDuplicates([seq])
    return ordered.with_key_and_bucket(base, [key], ts, bucket_ms)


def consecutive(events: DataFrame, key: str = "user_id", ts: str = "ts_ms", seq: str = "event_seq",
                cond: F.Column | None = None, n: int = 3, within_ms: int = 5_000,
                carry: tuple[str, ...] = ("ip",), bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """Every ``n`` adjacent events of a key that all meet ``cond``, first to last below ``within_ms``.

    Matches overlap (four adjacent failures give two matches of three). Output: key,
    first and last sequence numbers and times, plus the last event's ``carry`` columns.
    """
    cond = F.coalesce(F.col("event_type") == "fail", F.lit(False)) if cond is None else F.coalesce(cond, F.lit(False))
    base = _ordered_events(events, key, ts, seq, bucket_ms).withColumn("_ok", cond)
    prev = ordered.previous_rows(base, [ts, seq], [ts, seq, "_ok"], n - 1, cut=False)
    first = F.try_element_at(F.col("_prev"), F.lit(1))
    all_ok = F.col("_ok") & (F.size("_prev") == n - 1) & F.forall("_prev", lambda r: r["_ok"])
    hit = prev.where(all_ok & (F.col(ts) - first[ts] < within_ms))
    return hit.select(key, first[seq].alias("first_event_seq"), F.col(seq).alias("last_event_seq"),
                      first[ts].alias("first_ts"), F.col(ts).alias("last_ts"), *carry)


def sequence_timeouts(events: DataFrame, key: str = "user_id", ts: str = "ts_ms", seq: str = "event_seq",
                      cond: F.Column | None = None, n: int = 3, within_ms: int = 5_000,
                      bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """Partial matches that run out of time before reaching ``n`` events.

    Each matching event starts a partial match. It takes each next event of the key that
    matches and is earlier than ``start + within_ms``; an earlier non-matching event
    discards it; reaching ``n`` completes it. When the next event is at or after the
    deadline, or there is none, the partial match times out with ``matched`` events.
    """
    cond = F.coalesce(F.col("event_type") == "fail", F.lit(False)) if cond is None else F.coalesce(cond, F.lit(False))
    base = _ordered_events(events, key, ts, seq, bucket_ms).withColumn("_ok", cond)
    # following events: scan the reversed order (negated time and sequence)
    rev = base.withColumn("_nts", -F.col(ts)).withColumn("_nseq", -F.col(seq))
    rev = rev.withColumn(ordered.BUCKET, F.floor(F.col("_nts") / F.lit(bucket_ms)))
    nxt = ordered.previous_rows(rev, ["_nts", "_nseq"], [ts, "_ok"], n - 1, out="_next", cut=False)
    nxt = nxt.where("_ok").withColumn("_next", F.reverse("_next"))  # nearest first
    deadline = F.col(ts) + F.lit(within_ms)

    def step(acc, r):
        # acc: (state, matched) with state 0 = open, 1 = timed out, 2 = discarded/completed
        in_time = r[ts] < deadline
        return F.when(acc["state"] != 0, acc).otherwise(
            F.when(~in_time, F.struct(F.lit(1).alias("state"), acc["matched"].alias("matched")))
             .when(~r["_ok"], F.struct(F.lit(2).alias("state"), acc["matched"].alias("matched")))
             .when(acc["matched"] + 1 >= n, F.struct(F.lit(2).alias("state"), (acc["matched"] + 1).alias("matched")))
             .otherwise(F.struct(F.lit(0).alias("state"), (acc["matched"] + 1).alias("matched"))))

    init = F.struct(F.lit(0).alias("state"), F.lit(1).alias("matched"))
    folded = nxt.withColumn("_res", F.aggregate("_next", init, step))
    # still open after the known next events means no further event: it times out
    out = folded.where(F.col("_res.state") != 2)
    return out.select(key, F.col(seq).alias("first_event_seq"), F.col(ts).alias("first_ts"),
                      deadline.alias("timeout_ts"), F.col("_res.matched").cast("int").alias("matched"))


def sequence(events: DataFrame, stages: list[tuple[str, F.Column]], within_ms: int, key: str = "user_id",
             ts: str = "ts_ms", seq: str = "event_seq", carry: tuple[str, ...] = ("ip",),
             bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """Adjacent events of a key that meet the conditions of named stages, one event per stage in order.

    The first and last event lie less than ``within_ms`` apart. One row per match: the last event's
    number, time and ``carry`` columns, and ``matched``, all events with the name of their stage.
    """
    n = len(stages)
    meets = F.array(*[F.coalesce(condition, F.lit(False)) for _, condition in stages])
    rows = _ordered_events(events, key, ts, seq, bucket_ms).withColumn("_meets", meets)
    cols = [seq, ts, *carry, "_meets"]
    here = F.array(F.struct(*cols))
    if n > 1:
        rows = ordered.previous_rows(rows, [ts, seq], cols, n - 1, cut=False)
        here = F.concat("_prev", here)
    rows = rows.withColumn("_all", here).where(F.size("_all") == n)
    for i in range(n):
        rows = rows.where(F.col("_all")[i]["_meets"][i])
    names = F.array(*[F.lit(name) for name, _ in stages])
    matched = F.transform("_all", lambda e, i: F.struct(F.get(names, i).alias("stage"), *[e[c].alias(c) for c in cols[:-1]]))
    return rows.where(F.col(ts) - F.col("_all")[0][ts] < within_ms).select(
        key, F.col(seq).alias("last_event_seq"), F.col(ts).alias("match_ts"), *carry, matched.alias("matched"))


ALERT_HISTORY = "user_id string, stretch long, first_event_seq long, last_event_seq long, match_ts long, ip string, " \
                "raised long, withdrawn long"


def in_stretches(events: DataFrame, within_ms: int, ts: str = "ts_ms") -> DataFrame:
    """Each event under its stretch of ``within_ms`` and the next one, as ``stretch``.

    A stretch so holds all events that can take part in a match of up to ``within_ms`` that ends in it.
    """
    own = F.floor(F.col(ts) / F.lit(within_ms)).cast("long")
    return events.withColumn("stretch", F.explode(F.array(own, own + 1)))


def alert_history(events: DataFrame, within_ms: int = 300_000, match_type: str = "fail") -> DataFrame:
    """Every alert on three events in a row that stood at some time while a user's events arrived.

    ``events`` comes from :func:`in_stretches`. Events that arrive at one instant count together. Three
    adjacent events of ``match_type``, first to last below ``within_ms``, raise an alert when the last of
    them arrives; any event of the user that later arrives between them ends it.
    """
    def follow(user: str, stretch: int, events_of: list[tuple]) -> list[list]:
        line, details, standing, found = [], {}, {}, []
        for arrived, now in groupby(sorted(events_of, key=lambda e: e[:3]), key=lambda e: e[0]):
            new = []
            for _, ts, seq, *detail in now:
                new.append((ts, seq))
                details[ts, seq] = detail
            for event in new:
                at = bisect_left(line, event)
                for first in (at - 2, at - 1):  # matches that hold both neighbours of the new event
                    alert = standing.pop(tuple(line[first:first + 3]), None) if first >= 0 else None
                    if alert:
                        alert[-1] = arrived
                line.insert(at, event)
            for event in new:
                at = bisect_left(line, event)
                for first in range(max(0, at - 2), at + 1):
                    three = tuple(line[first:first + 3])
                    if (len(three) == 3 and three not in standing and three[2][0] - three[0][0] < within_ms
                            and all(details[e][0] == match_type for e in three)):
                        alert = [user, stretch, three[0][1], three[2][1], three[2][0], details[three[2]][1], arrived, None]
                        standing[three] = alert
                        found.append(alert)
        return [a for a in found if a[4] // within_ms == stretch]

    def follow_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Many stretches at once, as most hold only a few events."""
        for batch in batches:
            lists = batch["events"]
            columns = [c.to_pylist() for c in lists.flatten().flatten()]
            ends = np.cumsum(lists.value_lengths().to_numpy()).tolist()
            found = [alert for user, stretch, start, end in zip(batch["user_id"].to_pylist(), batch["stretch"].to_pylist(), [0, *ends], ends)
                     for alert in follow(user, stretch, list(zip(*[c[start:end] for c in columns])))]
            yield pa.RecordBatch.from_arrays([pa.array([a[i] for a in found], f.type) for i, f in enumerate(schema)], schema=schema)

    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (c.split() for c in ALERT_HISTORY.split(", "))])
    once = events.dropDuplicates(["event_seq", "stretch"])
    arrived = F.unix_micros(F.col("arrival_ts").cast("timestamp")).alias("arrived")
    # most stretches cannot hold a match and need no Python
    stretches = once.groupBy("user_id", "stretch").agg(
        F.collect_list(F.struct(arrived, "ts_ms", "event_seq", "event_type", "ip")).alias("events"),
        F.count_if(F.col("event_type") == match_type).alias("matching")).where("matching >= 3")
    alerts = stretches.select("user_id", "stretch", "events").mapInArrow(follow_all, ALERT_HISTORY)
    return alerts.select("user_id", "stretch", "first_event_seq", "last_event_seq", "match_ts", "ip",
                         F.timestamp_micros("raised").alias("raised_at"), F.timestamp_micros("withdrawn").alias("withdrawn_at"))
