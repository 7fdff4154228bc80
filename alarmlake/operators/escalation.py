"""Alarm escalation and lifecycle over per-key alarm sequences.

All scans run through :mod:`alarmlake.operators.ordered`, so a key that alarms all the
time is still split over many tasks. Keys group nulls as one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmlake.operators import ordered
from alarmlake.operators.ordered import BUCKET, KEY
from alarmlake.session import materialize

ALARM_KEY = ["syscode", "groupcode", "first_dim", "alarm_type"]
ORDER = ["ts_ms", "alarm_seq"]
# Escalation branches: minutes of the branch and the repeat count it needs.
BRANCH_TIMES = {3: 2, 5: 4, 10: 9}
# Burst tiers: (alarms needed, span in minutes, level).
BURST_TIERS = [(3, 3, 1), (5, 5, 2), (10, 10, 3)]


def distinct_alarms(alarms: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Rows repeated under one ``alarm_seq`` are copies and count once.

    Copies are alike in every column. Alarms that already lie together by the columns ``within`` are
    therefore compared there: without another shuffle, and in the order that a scan of them needs next.
    """
    if not within:
        return alarms.dropDuplicates(["alarm_seq"])
    copy = F.row_number().over(Window.partitionBy(*within, "alarm_seq").orderBy("alarm_seq"))
    return alarms.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def _laid_out(alarms: DataFrame, keys: list[str], bucket_ms: int) -> DataFrame:
    """Distinct alarms by key and time bucket, as the ordered scans take them. The key stands in KEY only."""
    keyed = ordered.with_key_and_bucket(alarms, keys, "ts_ms", bucket_ms).drop(*keys)
    return distinct_alarms(keyed.repartition(KEY, BUCKET), (KEY, BUCKET, "ts_ms"))


def runs(df: DataFrame, keys: list[str], breaks: F.Column, bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """Splits each key's sequence into runs; ``breaks`` is true where a new run starts.

    ``breaks`` may read ``_gap`` (ms since the previous alarm of the key, null for the
    first). Adds ``_run_start`` (ts of the run's first alarm), ``_pos`` (1-based place in
    the run) and ``_idx``. Copies of an alarm count once. Two scans: previous alarm and position,
    then run starts.
    """
    prev = ordered.scan(_laid_out(df, keys, bucket_ms), ORDER, ["ts_ms"], 1, specs={"_idx": (F.lit(1), "sum")}, cut=False)
    prev = prev.withColumn("_gap", F.col("ts_ms") - F.get(F.col("_prev"), 0)["ts_ms"]).drop("_prev")
    prev = prev.withColumn("_new", F.col("_gap").isNull() | breaks)
    scanned = ordered.running(prev, ORDER, {
        "_run_start": (F.when(F.col("_new"), F.col("ts_ms")), "max"),
        "_run_idx": (F.when(F.col("_new"), F.col("_idx")), "max"),
    })
    return scanned.withColumn("_pos", F.col("_idx") - F.col("_run_idx") + 1).select("*", f"{KEY}.*")


def escalate_sustained(routed: DataFrame, bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """One level-1 escalation per run of alarms spaced below the branch's ``minutes``.

    A run fires at its first alarm that is at least the ``times + 1``-th of the run and
    at least ``minutes`` after the run's first alarm.
    """
    times = F.element_at(F.create_map(*[x for m, t in BRANCH_TIMES.items() for x in (F.lit(m), F.lit(t))]),
                         F.col("minutes"))
    span = F.col("minutes").cast("long") * 60_000
    found = runs(routed, ALARM_KEY, F.col("_gap") >= span, bucket_ms)
    ready = found.where((F.col("_pos") >= times + 1) & (F.col("ts_ms") - F.col("_run_start") >= span))
    first = ready.groupBy(*ALARM_KEY, "_run_start", "minutes").agg(
        F.min(F.struct("ts_ms", "alarm_seq")).alias("_f"))
    return first.select(
        *ALARM_KEY, F.col("_run_start").alias("run_start_ts"), F.col("_f.ts_ms").alias("fire_ts"),
        F.col("_f.alarm_seq").alias("fire_seq"), F.col("minutes").cast("int").alias("minutes"),
        F.lit(1).alias("level"), (F.col("_f.ts_ms") - F.col("_run_start")).alias("duration_ms"))


def _firings(blocks: Column, n: Column, free: Column) -> Column:
    """Firings over blocks ``(s, e)`` of consecutive candidate positions, none before position ``free``.

    A firing frees the position ``n`` after it, so within a block firings fall every ``n`` positions.
    Returns ``free`` after the last block and, per block that fires, its ``(first, last)`` firing position.
    """
    start = F.struct(free.alias("free"), F.array().cast("array<struct<first:bigint,last:bigint>>").alias("fires"))

    def step(acc, b):
        first = F.greatest(b["s"], acc["free"])
        last = first + F.floor((b["e"] - first) / n).cast("long") * n
        fires = F.array_append(acc["fires"], F.struct(first.alias("first"), last.alias("last")))
        return F.when(first <= b["e"], F.struct((last + n).alias("free"), fires.alias("fires"))).otherwise(acc)

    return F.aggregate(blocks, start, step)


def _exit(table: Column, free: Column) -> Column:
    """The free position after a stretch of time, from the one before it; see :func:`_free_before`."""
    return F.get(table["exits"], F.greatest(free - table["s"], F.lit(0)).cast("int"))


def _free_before(tables: DataFrame, keys: list[str], width: int) -> DataFrame:
    """For each time bucket (``keys``, BUCKET) the first position at which a burst may fire in it.

    ``tables`` says for each bucket what follows from what came before: ``s`` is its first candidate, and
    ``exits[d]`` the free position after it if ``s + d`` is free before it. Such tables can be chained: ``width``
    buckets make one table of the same form, the few tables of a key are followed from its first
    alarm on, and then the buckets within each.
    """
    row = F.struct(BUCKET, "s", "exits")
    wide = tables.groupBy(*keys, F.floor(F.col(BUCKET) / width).alias("_wide")).agg(
        F.array_sort(F.collect_list(row)).alias("_tables"))
    s = F.get("_tables", 0)["s"]
    exits = F.transform(F.get("_tables", 0)["exits"], lambda _, d: F.aggregate("_tables", s + d, lambda free, t: _exit(t, free)))

    def follow(found: Column, free: Column) -> Column:
        """Each table's bucket with the free position before it."""
        start = F.struct(free.alias("free"), F.array().cast(f"array<struct<{BUCKET}:bigint,free:bigint>>").alias("before"))
        return F.aggregate(found, start, lambda acc, t: F.struct(
            _exit(t, acc["free"]).alias("free"),
            F.array_append(acc["before"], F.struct(t[BUCKET].alias(BUCKET), acc["free"].alias("free"))).alias("before")))["before"]

    top = wide.select(*keys, F.struct(F.col("_wide").alias(BUCKET), s.alias("s"), exits.alias("exits")).alias("_t")) \
              .groupBy(*keys).agg(F.array_sort(F.collect_list("_t")).alias("_top"))
    top = top.select(*keys, F.explode(follow(F.col("_top"), F.lit(0).cast("long"))).alias("_w")) \
             .select(*keys, F.col("_w")[BUCKET].alias("_wide"), F.col("_w.free").alias("_free"))
    return wide.join(top, [*keys, "_wide"]).select(*keys, F.explode(follow(F.col("_tables"), F.col("_free"))).alias("_b")) \
               .select(*keys, F.col("_b")[BUCKET].alias(BUCKET), F.col("_b.free").alias("free"))


def escalate_bursts(alarms: DataFrame, tiers=BURST_TIERS, bucket_ms: int = ordered.DEFAULT_BUCKET_MS,
                    width: int = 256) -> DataFrame:
    """Bursts of ``n`` alarms within ``minutes``, per tier, without overlapping matches.

    Candidates (position ``i`` whose window ``i-n+1..i`` spans less than the tier's time) come from one
    distributed scan for all tiers. Which of them fire depends on the firing before, so on the whole past of
    the key. Each time bucket is therefore summed up for every state in which it can begin, these summaries
    are chained (``width`` at a time), and the firings of all buckets then follow independently. No task
    holds more than one bucket's alarms or ``width`` summaries of a key.
    """
    max_n = max(n for n, _, _ in tiers)
    keyed = _laid_out(alarms.select(*ALARM_KEY, "alarm_seq", "ts_ms"), ALARM_KEY, bucket_ms)
    keyed = ordered.scan(keyed, ORDER, ["ts_ms"], max_n - 1, specs={"_idx": (F.lit(1).cast("long"), "sum")}, cut=False)
    tier_rows = F.array(*[F.struct(F.lit(n).cast("long").alias("n"), F.lit(m * 60_000).cast("long").alias("span"),
                                   F.lit(level).alias("level")) for n, m, level in tiers])
    cands = keyed.select(KEY, BUCKET, "alarm_seq", "ts_ms", "_idx", "_prev", F.explode(tier_rows).alias("_t"))
    start_ts = F.try_element_at(F.col("_prev"), (F.lit(1) - F.col("_t.n")).cast("int"))["ts_ms"]
    cands = cands.where((F.size("_prev") >= F.col("_t.n") - 1) & (F.col("ts_ms") - start_ts < F.col("_t.span")))
    cands = materialize(cands.select(KEY, BUCKET, "alarm_seq", "ts_ms", "_idx", "_t.n", "_t.level", start_ts.alias("first_ts")))

    tier, n = [KEY, "level", "n"], F.col("n")
    place = F.row_number().over(Window.partitionBy(*tier, BUCKET).orderBy("_idx"))
    blocks = cands.select(*tier, BUCKET, "_idx", (F.col("_idx") - place).alias("_block")) \
                  .groupBy(*tier, BUCKET, "_block").agg(F.min("_idx").alias("s"), F.max("_idx").alias("e"))
    buckets = blocks.groupBy(*tier, BUCKET).agg(F.array_sort(F.collect_list(F.struct("s", "e"))).alias("_blocks"),
                                                F.min("s").alias("s"))
    exits = F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda d: _firings(F.col("_blocks"), n, F.col("s") + d)["free"])
    buckets = materialize(buckets.withColumn("exits", exits))
    fires = _firings(F.col("_blocks"), n, F.col("free"))["fires"]
    fires = buckets.join(_free_before(buckets, tier, width), [*tier, BUCKET]).select(*tier, BUCKET, F.explode(fires).alias("_f")) \
                   .select(*tier, BUCKET, F.explode(F.sequence("_f.first", "_f.last", n)).alias("_idx"))
    fired = cands.join(fires, [*tier, BUCKET, "_idx"], "left_semi")
    return fired.select(f"{KEY}.*", "level", "first_ts", F.col("ts_ms").alias("fire_ts"),
                        F.col("alarm_seq").alias("fire_seq"), n.cast("int").alias("count"))


def escalation_levels(sustained: DataFrame, bursts: DataFrame) -> DataFrame:
    """Sustained and burst escalations as one table, tagged by ``kind``."""
    s = sustained.select(F.lit("sustained").alias("kind"), *ALARM_KEY, "level",
                         F.col("run_start_ts").alias("first_ts"), "fire_ts", "fire_seq", "minutes",
                         "duration_ms", F.lit(None).cast("int").alias("count"))
    b = bursts.select(F.lit("burst").alias("kind"), *ALARM_KEY, "level", "first_ts", "fire_ts", "fire_seq",
                      F.lit(None).cast("int").alias("minutes"), F.lit(None).cast("long").alias("duration_ms"),
                      F.col("count").cast("int"))
    return s.unionByName(b)


def alarm_lifecycle(alarms: DataFrame, quiet_ms: int = 600_000, raise_at: int = 3,
                    bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """``ALARM`` for every alarm from the ``raise_at``-th of an episode on; one ``RECOVER`` per episode.

    An episode ends when the next alarm is more than ``quiet_ms`` later (exactly
    ``quiet_ms`` continues it). ``RECOVER`` is stamped ``quiet_ms`` after the last alarm.
    """
    base = alarms.select(*ALARM_KEY, "alarm_seq", "ts_ms")
    episodes = runs(base, ALARM_KEY, F.col("_gap") > quiet_ms, bucket_ms)
    raised = episodes.where(F.col("_pos") >= raise_at).select(
        *ALARM_KEY, F.col("_run_start").alias("episode_start"), F.lit("ALARM").alias("status"),
        F.col("ts_ms").alias("at_ts"), F.col("alarm_seq").alias("seq"), F.col("_pos").cast("int").alias("position"))
    recover = episodes.groupBy(*ALARM_KEY, "_run_start").agg(F.max("ts_ms").alias("_last"), F.count("*").alias("_n")) \
        .select(*ALARM_KEY, F.col("_run_start").alias("episode_start"), F.lit("RECOVER").alias("status"),
                (F.col("_last") + quiet_ms).alias("at_ts"), F.lit(None).cast("long").alias("seq"),
                F.col("_n").cast("int").alias("position"))
    return raised.unionByName(recover)


def state_changes(alarms: DataFrame, keys: list[str] = ("syscode", "groupcode", "first_dim"),
                  col: str = "alarm_type", bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """Keeps the first alarm per key and every alarm whose ``col`` differs from the previous one."""
    keys = list(keys)
    base = distinct_alarms(alarms).select("alarm_seq", *keys, col, "ts_ms")
    keyed = ordered.with_key_and_bucket(base, keys, "ts_ms", bucket_ms)
    prev = ordered.previous_rows(keyed, ORDER, [col], 1, cut=False)
    first = F.size("_prev") == 0
    changed = ~F.col(col).eqNullSafe(F.get(F.col("_prev"), 0)[col])
    return prev.where(first | changed).select("alarm_seq", *keys, col, "ts_ms")


def notices_by_arrival(alarms: DataFrame, quiet_ms: int = 600_000) -> DataFrame:
    """The lifecycle by the clock of arrival: an alarm counts when it arrives, whenever it happened.

    A notice once given therefore never has to be taken back.
    """
    # an alarm delivered twice may have arrived at two times
    arrived = distinct_alarms(alarms).select(*ALARM_KEY, "alarm_seq", F.unix_micros(F.col("arrival_ts").cast("timestamp")).alias("ts_ms"))
    found = alarm_lifecycle(arrived, quiet_ms * 1000, bucket_ms=ordered.DEFAULT_BUCKET_MS * 1000)
    return found.select(*ALARM_KEY, F.timestamp_micros("episode_start").alias("episode_start"), "status",
                        F.timestamp_micros("at_ts").alias("at_ts"), F.col("seq").alias("alarm_seq"), "position")
