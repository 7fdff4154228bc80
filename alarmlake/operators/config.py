"""Per-service configuration hashes built from field writes, and lookups into them.

A hash is addressed by ``(store, hash_key)``; each write sets one field, the write with
the largest ``change_seq`` wins, and a winning null removes the field. Lookups "as of" a
time use a timeline of each hash: one row per instant at which it changed, valid until
the next instant, so attaching config to events is an equi-join plus a range condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmlake.functions.timefmt import millis_from
from alarmlake.operators.escalation import BRANCH_TIMES

HASH = ["store", "hash_key"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(["change_seq"])


def merge_fields(changes: DataFrame) -> DataFrame:
    """Whole hashes: ``fields`` map of the remaining fields and ``last_seq`` per hash."""
    writes = distinct_changes(changes)
    last_seq = writes.groupBy(*HASH).agg(F.max("change_seq").alias("last_seq"))
    winners = writes.groupBy(*HASH, "field").agg(F.max_by("value", "change_seq").alias("value"))
    hashes = winners.where(F.col("value").isNotNull()).groupBy(*HASH).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))
    return hashes.join(last_seq, HASH).select(*HASH, "fields", "last_seq")


def field_value(changes: DataFrame, store: str, hash_key: str, field: str) -> DataFrame:
    """One row (or none) with the merged value of one field of one hash."""
    writes = distinct_changes(changes).where(
        (F.col("store") == store) & (F.col("hash_key") == hash_key) & (F.col("field") == field))
    merged = writes.groupBy("hash_key").agg(F.max_by("value", "change_seq").alias("setting"))
    return merged.where(F.col("setting").isNotNull())


def hash_timeline(changes: DataFrame, fields: tuple[str, ...] = ("owner", "notify_channel")) -> DataFrame:
    """State of every hash at each instant it changed, valid until the next one.

    Columns: store, hash_key, from_ms, to_ms (null: still valid), present (number of
    fields with a value) and one column per name in ``fields`` (null when absent). At an
    instant t, each field holds the value of its largest-``change_seq`` write with
    ``set_at <= t``, whatever order times and sequence numbers come in.
    """
    writes = distinct_changes(changes).withColumn("t", millis_from(F.col("set_at")))
    upto = Window.partitionBy(*HASH, "field").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    states = writes.select(*HASH, "field", "t",
                           F.max_by(F.struct("value"), "change_seq").over(upto).alias("state")).distinct()
    states = states.withColumn("has", F.col("state.value").isNotNull().cast("int"))
    prev = Window.partitionBy(*HASH, "field").orderBy("t")
    states = states.withColumn("delta", F.col("has") - F.coalesce(F.lag("has").over(prev), F.lit(0)))
    upto_hash = Window.partitionBy(*HASH).orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    cols = [F.sum("delta").over(upto_hash).alias("present")]
    for name in fields:
        cols.append(F.last(F.when(F.col("field") == name, F.col("state")), ignorenulls=True)
                    .over(upto_hash)["value"].alias(name))
    per_instant = states.select(*HASH, "t", *cols).dropDuplicates([*HASH, "t"])
    nxt = Window.partitionBy(*HASH).orderBy("t")
    return per_instant.select(*HASH, F.col("t").alias("from_ms"), F.lead("t").over(nxt).alias("to_ms"),
                              "present", *fields)


def hash_key_of(prefix: str = "cfg:") -> F.Column:
    return F.concat(F.lit(prefix), F.col("syscode"), F.lit(":"), F.col("groupcode"))


def with_config_as_of(df: DataFrame, timeline: DataFrame, ts_ms: str,
                      default_owner: str = "unassigned", default_channel: str = "mail") -> DataFrame:
    """Adds owner, notify_channel and source from the primary hash, else standby, else defaults.

    A store counts when its hash has any field at ``ts_ms``; then both values come from
    it even if one is absent. Never drops a row.
    """
    out = df.withColumn("_hk", hash_key_of())
    for store in ("primary", "standby"):
        side = (timeline.where(F.col("store") == store).select(
            F.col("hash_key").alias(f"_{store}_hk"), F.col("from_ms").alias(f"_{store}_from"),
            F.col("to_ms").alias(f"_{store}_to"), F.col("present").alias(f"_{store}_present"),
            F.col("owner").alias(f"_{store}_owner"), F.col("notify_channel").alias(f"_{store}_channel")))
        cond = [(F.col("_hk") == F.col(f"_{store}_hk")),
                (F.col(f"_{store}_from") <= F.col(ts_ms)),
                (F.col(f"_{store}_to").isNull() | (F.col(ts_ms) < F.col(f"_{store}_to")))]
        out = out.join(side, cond, "left")
    p_ok = F.coalesce(F.col("_primary_present") > 0, F.lit(False))
    s_ok = F.coalesce(F.col("_standby_present") > 0, F.lit(False))
    out = out.select(
        *df.columns,
        F.when(p_ok, F.col("_primary_owner")).when(s_ok, F.col("_standby_owner"))
         .otherwise(F.lit(default_owner)).alias("owner"),
        F.when(p_ok, F.col("_primary_channel")).when(s_ok, F.col("_standby_channel"))
         .otherwise(F.lit(default_channel)).alias("notify_channel"),
        F.when(p_ok, "primary").when(s_ok, "standby").otherwise("default").alias("source"))
    return out


def attach_setting(df: DataFrame, setting: DataFrame, hash_key: str, drop_on_miss: bool = False) -> DataFrame:
    """Adds the one-row ``setting`` (from :func:`field_value`) to every row.

    An equi-join on the fixed key against a table of at most one row.
    """
    joined = df.withColumn("_hk", F.lit(hash_key)).join(F.broadcast(setting.withColumnRenamed("hash_key", "_hk")),
                                                        "_hk", "inner" if drop_on_miss else "left")
    return joined.drop("_hk")


def route_by_rule(alarms: DataFrame, changes: DataFrame, store: str = "primary",
                  field: str = "escalate_minutes") -> DataFrame:
    """Adds ``minutes`` (3, 5 or 10) from each service's merged config; other alarms are dropped."""
    writes = distinct_changes(changes).where((F.col("store") == store) & (F.col("field") == field))
    merged = writes.groupBy("hash_key").agg(F.max_by("value", "change_seq").alias("_raw"))
    branches = merged.select(F.col("hash_key").alias("_hk"),
                             F.when(F.trim("_raw").isin(*[str(m) for m in BRANCH_TIMES]),
                                    F.trim("_raw").cast("int")).alias("minutes")) \
                     .where(F.col("minutes").isNotNull())
    routed = alarms.withColumn("_hk", hash_key_of()).join(branches, "_hk")
    return routed.drop("_hk")
