"""Streaming forms of the jobs: file or topic sources, watermarks, checkpoints, exactly-once sinks.

Every runner takes the source as a streaming DataFrame (a topic via
:func:`alarmlake.sources.metrics.read_topic`, or a table replayed with
:func:`alarmlake.sources.tables.stream_table`), output paths and a checkpoint folder, and
returns the started ``StreamingQuery``. Restarting with the same checkpoint resumes at
the next unread input.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alarmlake.operators import alarms, config, escalation, ingest, novelty, patterns, traffic
from alarmlake.functions.jsonfields import strict_long
from alarmlake.session import materialize
from alarmlake.sources import metrics as msg
from alarmlake.streaming.corrections import keep_current
from alarmlake.streaming.sinks import with_record
from alarmlake.streaming.stateful import live_notices


def _start(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, fmt: str = "parquet",
           partition_by: list[str] | None = None, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def parse_stream(messages: DataFrame, parsed_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Typed rows to ``parsed_path``; records that are not JSON objects, with position and raw
    payload, to ``quarantine_path``. Two queries over the same source, each checkpointed.

    Every record is written, however late; :func:`read_once` leaves out those delivered twice."""
    parsed = msg.parse_messages(messages)
    rejected = msg.rejected_messages(messages)
    return (_start(parsed, parsed_path, checkpoint + "/parsed", trigger),
            _start(rejected, quarantine_path, checkpoint + "/quarantine", trigger))


def read_once(spark: SparkSession, path: str) -> DataFrame:
    """Rows that a stream has written, one per record position."""
    return msg.dedupe_positions(spark.read.parquet(path))


def new_code_alert_stream(messages: DataFrame, rule_snapshots: Callable[[], DataFrame],
                          history_snapshots: Callable[[], DataFrame], folder: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """New-code alerts per 5-minute arrival window, each with its topic record, in ``<folder>/alerts``.

    Every micro-batch reads rules and history anew, so new snapshots take effect while the query runs.
    A late detail replaces the alert of its window; see :mod:`alarmlake.streaming.corrections`.
    """
    rows = novelty.require(msg.parse_messages(messages)).select(*novelty.KEYS, "sec_dim", "arrival_ts")
    rows = rows.withColumn("window_start", F.window("arrival_ts", "5 minutes")["start"])

    def alerts(found: DataFrame) -> DataFrame:
        return with_record(novelty.new_code_alerts(found, novelty.mute_intervals(rule_snapshots()),
                                                   novelty.known_code_intervals(history_snapshots())))

    return keep_current(rows, [*novelty.KEYS, "window_start"], alerts, folder + "/rows", folder + "/alerts",
                        folder + "/checkpoint", trigger)


def run_with_refresh(start: Callable[[], StreamingQuery | list[StreamingQuery]], every_s: float,
                     rounds: int | None = None) -> None:
    """Runs queries, restarting them every ``every_s`` seconds so static sides (rule and
    history snapshots) are read again; checkpoints carry state and positions across restarts."""
    n = 0
    while rounds is None or n < rounds:
        started = start()
        queries = started if isinstance(started, (list, tuple)) else [started]
        deadline = time.monotonic() + every_s
        for q in queries:
            if not q.awaitTermination(max(0.001, deadline - time.monotonic())):
                q.stop()
        for q in queries:
            if q.isActive:
                q.stop()
        n += 1


def total_driven_alarm_stream(messages: DataFrame, threshold_rules: Callable[[], DataFrame], folder: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """TOTAL-driven alarms in ``<folder>/alarms``. Every row counts, however late; every micro-batch
    reads the rules anew."""
    rows = msg.parse_messages(messages).dropna(subset=["window_start", "window_end", "first_dim"])
    rows = rows.select(*msg.POSITION, *alarms.WINDOW_KEY, "sec_dim", "tps")
    return keep_current(
        rows, alarms.WINDOW_KEY,
        lambda found: alarms.total_driven_alarms(msg.dedupe_positions(found), alarms.code_rules(threshold_rules())),
        folder + "/rows", folder + "/alarms", folder + "/checkpoint", trigger)


def escalation_stream(events: DataFrame, config_changes: Callable[[], DataFrame], folder: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Sustained and burst escalations of all alarms in ``<folder>/levels``. A late alarm takes its place
    among its key's alarms: escalations that no longer hold are withdrawn, and new ones added."""
    def levels(found: DataFrame) -> DataFrame:
        routed = config.route_by_rule(found, config_changes())
        return escalation.escalation_levels(escalation.escalate_sustained(routed), escalation.escalate_bursts(found))

    rows = events.select(*escalation.ALARM_KEY, "alarm_seq", "ts_ms")
    return keep_current(rows, escalation.ALARM_KEY, levels, folder + "/rows", folder + "/levels",
                        folder + "/checkpoint", trigger)


def alarm_lifecycle_stream(events: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Alarm and recovery of all episodes by the time of the alarms, in ``<folder>/lifecycle``.

    A late alarm may join two episodes or change positions, which withdraws what no longer holds. Notices
    that must stay once they are given come from :func:`alarm_notice_stream`."""
    rows = events.select(*escalation.ALARM_KEY, "alarm_seq", "ts_ms")
    return keep_current(rows, escalation.ALARM_KEY, escalation.alarm_lifecycle, folder + "/rows", folder + "/lifecycle",
                        folder + "/checkpoint", trigger)


def alarm_notice_stream(events: DataFrame, clock: DataFrame, out_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Live notices by the clock of arrival; see :func:`alarmlake.streaming.stateful.live_notices`."""
    found = live_notices(events, clock)
    times = {c: F.timestamp_micros(c) for c in ("episode_start", "at_ts")}
    return _start(found.withColumns(times), out_path, checkpoint, trigger)


def login_timeout_stream(events: DataFrame, folder: str, trigger: dict | None = None, within_ms: int = 5_000) -> StreamingQuery:
    """Series of failed logins that ran out of time, in ``<folder>/timeouts``."""
    rows = events.select("user_id", "event_seq", "event_type", "ts_ms")
    return keep_current(rows, ["user_id"], lambda found: patterns.sequence_timeouts(found, within_ms=within_ms),
                        folder + "/rows", folder + "/timeouts", folder + "/checkpoint", trigger)


def login_alert_stream(events: DataFrame, folder: str, trigger: dict | None = None, within_ms: int = 300_000) -> StreamingQuery:
    """Alerts on three failed logins in a row in ``<folder>/alerts``, with the times at which each was
    raised and, if a late attempt disproved it, withdrawn."""
    rows = patterns.in_stretches(events.select("user_id", "event_seq", "event_type", "ip", "ts_ms", "arrival_ts"), within_ms)
    return keep_current(rows, ["user_id", "stretch"], lambda found: patterns.alert_history(found, within_ms),
                        folder + "/rows", folder + "/alerts", folder + "/checkpoint", trigger)


def tumbling_stream(samples: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                    delay: str = "10 seconds") -> StreamingQuery:
    """5-minute event-time traffic sums written as JSON topic values; late samples dropped
    by the watermark (``numRowsDroppedByWatermark`` in the query progress counts them)."""
    rows = traffic.with_codes(samples).withColumn("_event_ts", F.timestamp_millis("event_ms")) \
        .withWatermark("_event_ts", delay)
    sums = rows.groupBy(*traffic.SERVICE, *traffic.CODES, F.window("_event_ts", "5 minutes").alias("w")).agg(
        F.coalesce(F.sum("tps_60"), F.lit(0)).cast("long").alias("total_tps"))
    out = sums.select(*traffic.SERVICE, *traffic.CODES, F.unix_millis("w.start").alias("window_start"),
                      F.unix_millis("w.end").alias("window_end"), "total_tps", F.lit(300).alias("window_size"))
    value = F.to_json(F.struct(*out.columns), {"ignoreNullFields": "false"})
    records = out.select(F.sha2(value, 256).alias("key"), value.alias("value"), *out.columns)
    return _start(records, out_path, checkpoint, trigger)


def trimmed_sliding_stream(samples: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                           disorder: str = "10 seconds") -> StreamingQuery:
    """Sliding arrival windows that keep only samples of their settled first minute; see ``traffic.trimmed_sliding``.

    Windows follow the clock of arrival and close ``disorder`` after their end; which samples count in them is
    decided by record time."""
    return _start(traffic.trimmed_sliding(samples.withWatermark("arrival_ts", disorder)), out_path, checkpoint, trigger)


def coarser_stream(five_minute: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                   delay: str = "10 seconds") -> StreamingQuery:
    """15-minute sums from the stream of 5-minute rows, so the samples are read once."""
    rows = five_minute.withColumn("_ws", F.timestamp_millis("window_start")).withWatermark("_ws", delay)
    sums = rows.groupBy(*traffic.SERVICE, *traffic.CODES, F.window("_ws", "15 minutes").alias("w")).agg(
        F.sum("total_tps").cast("long").alias("total_tps"))
    out = sums.select(*traffic.SERVICE, *traffic.CODES, F.unix_millis("w.start").alias("window_start"),
                      F.unix_millis("w.end").alias("window_end"), "total_tps", F.lit(900).alias("window_size"))
    return _start(out, out_path, checkpoint, trigger)


def route_by_day_stream(messages: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                        prefix: str = "uops5_index") -> StreamingQuery:
    """Parsed records with their raw payload into one folder per day route (file sink).

    Every record is written, however late; :func:`read_once` leaves out those delivered twice."""
    rows = ingest.with_route(msg.parse_messages(messages, keep=("payload",)), prefix)
    return _start(rows.select("route", *msg.POSITION, "payload"), out_path, checkpoint, trigger,
                  partition_by=["route"])


def document_ingest_stream(messages: DataFrame, changes_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Metric documents under deterministic ids, in 5-second micro-batches.

    Each batch appends its documents (with their ordering position) to a change folder
    through the exactly-once file sink; :func:`keyed_collection` resolves the collection,
    where a repeated id overwrites, so replayed batches leave it unchanged. Empty
    batches write nothing.
    """
    rows = ingest.with_id_fields(msg.parse_messages(messages, dedupe=False, keep=("payload",)))
    ids = F.col("_ids")
    ws = strict_long(ids["windowStart"])
    docs = rows.select(
        ingest.document_id().alias("doc_id"), "syscode", "groupcode", "systemcase", "first_dim", "sec_dim", "tps",
        ws.alias("window_start"), strict_long(ids["windowEnd"]).alias("window_end"),
        F.when(ws.isNull(), ids["windowStart"]).alias("window_start_raw"),
        F.coalesce(strict_long(ids["ts"]), F.unix_millis(F.col("arrival_ts").cast("timestamp"))).alias("ts"),
        "arrival_ts", "log_partition", "log_offset")
    return _start(docs, changes_path, checkpoint, trigger or {"processingTime": "5 seconds"})


def dated_ingest_stream(messages: DataFrame, changes_path: str, rejected_path: str, checkpoint: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Documents of dated collections, and the records set aside, each appended to a folder.

    ``ingest.last_documents`` reads the collections from the first folder; replays leave them unchanged.
    """
    return [_start(ingest.dated_documents(messages), changes_path, checkpoint + "/documents", trigger),
            _start(msg.rejected_messages(messages, dedupe=False), rejected_path, checkpoint + "/rejected", trigger)]


def keyed_collection(spark: SparkSession, changes_path: str) -> DataFrame:
    """The document collection: per ``doc_id`` the change last in (arrival_ts, partition, offset)."""
    changes = spark.read.parquet(changes_path)
    order = F.struct("arrival_ts", "log_partition", "log_offset")
    cols = [c for c in changes.columns if c not in ("doc_id", "arrival_ts", "log_partition", "log_offset")]
    latest = changes.groupBy("doc_id").agg(F.max_by(F.struct(*cols), order).alias("_d"))
    return latest.select("doc_id", "_d.*")


def lines_stream(lines: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Text lines ``id data`` into a keyed document change folder."""
    docs = ingest.lines_to_documents(lines).withColumn("_at", F.current_timestamp())
    return _start(docs, changes_path, checkpoint, trigger)


def complete_totals_stream(messages: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """TOTAL rows as JSON documents (``doc``) in ``<folder>/documents``, in one folder per day route.

    A late row replaces its group's document. Groups without a window start are kept like all others.
    """
    def documents(found: DataFrame) -> DataFrame:
        totals = ingest.complete_totals(msg.dedupe_positions(found))
        return totals.select(*ingest.TOTAL_KEY, F.to_json(F.struct(*[c for c in totals.columns if c != "route"])).alias("doc"), "route")

    return keep_current(msg.parse_messages(messages), ingest.TOTAL_KEY, documents, folder + "/rows", folder + "/documents",
                        folder + "/checkpoint", trigger, folders=("route",))


def total_correction_stream(messages: DataFrame, folder: str, trigger: dict | None = None,
                            delay_ms: int = 600_000) -> StreamingQuery:
    """Corrections of published window totals in ``<folder>/corrections``; see ``ingest.total_corrections``."""
    def corrections(found: DataFrame) -> DataFrame:
        late = ingest.windows_with_late_rows(found, delay_ms)
        return ingest.total_corrections(materialize(msg.dedupe_positions(late)), delay_ms)

    rows = msg.parse_messages(messages).select(*msg.POSITION, "arrival_ts", *ingest.TOTAL_KEY, "sec_dim", "tps")
    return keep_current(rows, ingest.TOTAL_KEY, corrections, folder + "/rows", folder + "/corrections",
                        folder + "/checkpoint", trigger)


def wait_all(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def progress_rows_dropped(query: StreamingQuery) -> int:
    """Rows dropped by the watermark over the query's recent progress reports."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators:
            total += (op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark)
    return total

