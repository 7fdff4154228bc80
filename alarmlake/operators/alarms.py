"""Threshold alarms: rules in force as of a time, service-wide and per-code checks, details."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmlake.functions.timefmt import millis_from

WINDOW_KEY = ["syscode", "groupcode", "first_dim", "window_start", "window_end"]


def rule_validity(rules: DataFrame, keys: list[str]) -> DataFrame:
    """Validity ``[from_ms, to_ms)`` in epoch ms of every threshold rule version per key.

    Rows repeated under one ``rule_id`` count once. A version is in force from its
    ``received_at`` until the next version of its key (ties in time go to the larger
    ``rule_id``); ``to_ms`` is null for the latest version.
    """
    distinct = rules.dropDuplicates(["rule_id"])
    w = Window.partitionBy(*keys).orderBy("received_at", "rule_id")
    return distinct.select(
        *keys, "rule_id", "threshold",
        millis_from(F.col("received_at")).alias("from_ms"),
        millis_from(F.lead("received_at").over(w)).alias("to_ms"))


def rules_as_of(df: DataFrame, validity: DataFrame, on: list[str], ts_ms: str, how: str = "inner") -> DataFrame:
    """Attaches ``rule_id`` and ``threshold`` of the rule version in force at ``ts_ms``.

    An as-of join: an equi-join on ``on`` plus the range condition, against a rule table
    broadcast after its size is checked.
    """
    right = (validity.select(
        *[F.col(k).alias("_r_" + k) for k in on], "rule_id", "threshold", "from_ms", "to_ms"))
    cond = [F.col(k) == F.col("_r_" + k) for k in on]
    cond.append((F.col("from_ms") <= F.col(ts_ms)) & (F.col("to_ms").isNull() | (F.col(ts_ms) < F.col("to_ms"))))
    out = df.join(right, cond, how)
    return out.drop(*["_r_" + k for k in on], "from_ms", "to_ms")


def service_rules(threshold_rules: DataFrame) -> DataFrame:
    """Service-wide rules (null ``first_dim``) keyed by system and group."""
    return rule_validity(threshold_rules.where(F.col("first_dim").isNull()), ["syscode", "groupcode"])


def code_rules(threshold_rules: DataFrame) -> DataFrame:
    """Per-code rules keyed by system, group and code."""
    return rule_validity(threshold_rules.where(F.col("first_dim").isNotNull()),
                         ["syscode", "groupcode", "first_dim"])


def match_thresholds(metrics: DataFrame, validity: DataFrame) -> DataFrame:
    """Alarm keys of metric windows whose rows reach the service-wide threshold in force.

    The rule depends only on the service and ``window_end``, so rows are first reduced
    to the largest ``tps`` per window key and only those aggregates meet the rule table.
    """
    rows = metrics.dropna(subset=["syscode", "groupcode", "tps", "window_start", "window_end"])
    peaks = rows.groupBy(*WINDOW_KEY).agg(F.max("tps").alias("max_tps"))
    ruled = rules_as_of(peaks, validity, ["syscode", "groupcode"], "window_end")
    hit = ruled.where(F.col("threshold").isNotNull() & (F.col("max_tps") >= F.col("threshold")))
    return hit.select(*WINDOW_KEY, "threshold", "max_tps")


def alarm_details(metrics: DataFrame, alarm_keys: DataFrame) -> DataFrame:
    """Detail rows (``sec_dim`` not exactly ``TOTAL``) whose window key has alarmed."""
    details = metrics.where(F.col("sec_dim").isNull() | (F.col("sec_dim") != "TOTAL"))
    keys = alarm_keys.select(*[F.col(k).alias("_a_" + k) for k in WINDOW_KEY]).distinct()
    cond = [F.col(k).eqNullSafe(F.col("_a_" + k)) for k in WINDOW_KEY]
    return details.join(keys, cond, "left_semi")


def total_driven_alarms(metrics: DataFrame, validity: DataFrame) -> DataFrame:
    """Windows whose ``TOTAL`` row reaches the code's threshold, with their detail rows.

    Two passes keep detail lists off windows that never fire: first the largest supplied
    total per window key meets the per-code rule in force at ``window_end``; then only
    rows of firing windows are collected into details (sorted by ``sec_dim`` then
    ``tps``, nulls first). A window alarms when one ``TOTAL`` row reaches the threshold
    and at least one detail exists; totals are not summed.
    """
    rows = metrics.dropna(subset=["window_start", "window_end", "first_dim"])
    is_total = F.coalesce(F.col("sec_dim") == "TOTAL", F.lit(False))
    tops = rows.where(is_total).groupBy(*WINDOW_KEY).agg(F.max("tps").alias("_top_total"))
    ruled = rules_as_of(tops, validity, ["syscode", "groupcode", "first_dim"], "window_end")
    fired = ruled.where(F.col("threshold").isNotNull() & (F.col("_top_total") >= F.col("threshold")))
    fired = fired.select(*[F.col(k).alias("_f_" + k) for k in WINDOW_KEY], "threshold")
    details = rows.where(~is_total).join(fired, [F.col(k) == F.col("_f_" + k) for k in WINDOW_KEY])
    return details.groupBy(*WINDOW_KEY, "threshold").agg(
        F.sort_array(F.collect_list(F.struct(F.col("sec_dim"), F.col("tps")))).alias("sec_dim_details"))
