"""Service incidents from alarms, silences between messages, and unusual counts per error code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlake.operators import config, escalation, ordered, stats
from alarmlake.session import materialize

SERVICE = ["syscode", "groupcode"]
CODE = ["syscode", "groupcode", "first_dim"]
QUIET_MS = 600_000
HOUR_MS = 3_600_000


def service_incidents(alarms: DataFrame, levels: DataFrame, timeline: DataFrame, samples: DataFrame,
                      quiet_ms: int = QUIET_MS) -> DataFrame:
    """One row per incident: a service's alarms without a gap above ``quiet_ms``, whatever their code.

    ``levels`` are the escalations of these alarms, ``timeline`` the config hashes over time. Traffic is summed
    from an incident's start until ``quiet_ms`` after its last alarm; incidents without traffic have zeros.
    Samples and escalations meet incidents by service and hour, where few incidents fit, so a busy service is
    spread. No two incidents of a service overlap, so an escalation's time tells its incident. Samples repeated
    under one ``sample_id`` are copies, alike in every column, and are found within their hour.
    """
    base = alarms.select(*CODE, "alarm_type", "alarm_seq", "ts_ms")
    alarmed = escalation.runs(base, SERVICE, F.col("_gap") > quiet_ms)
    found = materialize(alarmed.groupBy(*SERVICE, F.col("_run_start").alias("start_ts")).agg(
        (F.max("ts_ms") + quiet_ms).alias("end_ts"), F.count("*").alias("alarms"),
        F.array_sort(F.collect_set("first_dim")).alias("first_dims"),
        F.array_sort(F.collect_set("alarm_type")).alias("alarm_types")))

    service = F.struct(*SERVICE).alias("service")
    hours = found.select(service, "start_ts", "end_ts", F.explode(F.sequence(
        F.floor(F.col("start_ts") / HOUR_MS), F.floor((F.col("end_ts") - 1) / HOUR_MS))).alias("hour"))

    hour = F.floor(F.col("event_ms") / HOUR_MS).alias("hour")
    traffic = samples.where("tps_60 is not null").select(
        service, "event_ms", hour, "sample_id", "tps_60", F.col("dimension.error_code").alias("code"))
    fired = levels.withColumnRenamed("fire_ts", "event_ms").select(service, "event_ms", hour, "fire_seq", "level")
    events = traffic.unionByName(fired, allowMissingColumns=True).repartition("service", "hour") \
                    .dropDuplicates(["service", "hour", "sample_id", "fire_seq", "level"])
    sums = (events.join(hours, ["service", "hour"]).where("start_ts <= event_ms and event_ms < end_ts")
            .groupBy("service", "start_ts").agg(
                F.sum("tps_60").alias("total_tps"), F.sum(F.when(F.col("code") != "0000", F.col("tps_60"))).alias("failed_tps"),
                F.max("level").alias("level")))
    whole = found.withColumn("service", service).join(sums, ["service", "start_ts"], "left")
    return config.with_config_as_of(whole, timeline, "start_ts").select(
        *SERVICE, "start_ts", "end_ts", "alarms", "first_dims", "alarm_types",
        F.coalesce("level", F.lit(0)).alias("level"), "owner", "notify_channel",
        F.coalesce("total_tps", F.lit(0)).cast("long").alias("total_tps"),
        F.coalesce("failed_tps", F.lit(0)).cast("long").alias("failed_tps"))


def silences(metrics: DataFrame, quiet_ms: int) -> DataFrame:
    """Stretches of more than ``quiet_ms`` in which a service reported no window.

    ``next_seen`` is null for a service still silent at the newest window of all services.
    """
    seen = materialize(metrics.select(*SERVICE, "window_start").dropna().distinct())
    newest = seen.agg(F.max("window_start")).first()[0]
    keyed = ordered.with_key_and_bucket(seen, SERVICE, "window_start", 24 * HOUR_MS)
    before = F.get(F.col("_prev"), 0)["window_start"]
    between = (ordered.previous_rows(keyed, ["window_start"], ["window_start"], 1, cut=False)
               .select(*SERVICE, before.alias("last_seen"), F.col("window_start").alias("next_seen")))
    still = seen.groupBy(*SERVICE).agg(F.max("window_start").alias("last_seen")).withColumn("next_seen", F.lit(None).cast("long"))
    silent = F.coalesce("next_seen", F.lit(newest).cast("long")) - F.col("last_seen")
    return between.union(still).withColumn("silent_ms", silent).where(F.col("silent_ms") > quiet_ms)


def code_limits(counts: DataFrame, since_ms: int, history_ms: int) -> tuple[DataFrame, DataFrame]:
    """The counts per code and window, and per code the ``upper_limit`` of counts usual before ``since_ms``.

    The limit is three deviations above the mean where the history looks normal, else one and a half
    quartile distances above the third quartile. Of a window stored again the last count holds.
    """
    values = (counts.where(F.col("window_start") >= since_ms - history_ms).dropna(subset=CODE)
              .groupBy(*CODE, "window_start").agg(F.max_by("tps", "count_id").alias("value")).where("value is not null"))
    values = materialize(values)
    history = values.where(F.col("window_start") < since_ms)
    profile = stats.profile(history, CODE)
    return values, (profile.join(stats.normality(profile, CODE).select(*CODE, "normal"), CODE)
              .join(stats.quartiles(history, CODE), CODE)
              .select(*CODE, "normal", F.when(F.col("normal"), F.col("mean") + 3 * F.col("sd"))
                      .otherwise(F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_limit")))


def unusual_counts(counts: DataFrame, since_ms: int, history_ms: int) -> DataFrame:
    """Windows from ``since_ms`` on whose count exceeds what the code's history before allows."""
    values, limits = code_limits(counts, since_ms, history_ms)
    return (values.where(F.col("window_start") >= since_ms).join(limits, CODE).where(F.col("value") > F.col("upper_limit"))
            .select(*CODE, "window_start", "value", "normal", "upper_limit"))


def threshold_proposals(counts: DataFrame, rules: DataFrame, since_ms: int, history_ms: int) -> DataFrame:
    """An alarm threshold per code just above its usual counts, and how often it and the one in force at
    ``since_ms`` would have fired since. Codes without later counts stay, with zeros."""
    values, limits = code_limits(counts, since_ms, history_ms)
    limit, whole = F.col("upper_limit"), F.round("upper_limit")
    # a limit that only rounding errors part from a whole number is that number
    below = F.when(F.abs(limit - whole) <= 1e-9 * F.abs(limit), whole).otherwise(F.floor(limit))
    present = rules.where(F.unix_micros(F.col("received_at").cast("timestamp")) <= since_ms * 1000).groupBy(*CODE).agg(
        F.max_by(F.struct("threshold"), F.struct("received_at", "rule_id"))["threshold"].alias("present_threshold"))
    codes = limits.withColumn("proposed_threshold", (below + 1).cast("long")).join(present, CODE, "left")
    later = values.where(F.col("window_start") >= since_ms).select(*CODE, "value")
    fires = F.count_if(F.col("value") >= F.col("present_threshold"))
    return codes.join(later, CODE, "left").groupBy(*CODE, "normal", "proposed_threshold", "present_threshold").agg(
        F.count("value").alias("windows"), F.count_if(F.col("value") >= F.col("proposed_threshold")).alias("proposed_fires"),
        F.when(F.col("present_threshold").isNotNull(), fires).alias("present_fires"))
