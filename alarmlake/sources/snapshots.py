"""Responses of the mute-rule and error-code history services, polled per shard.

Each usable response replaces the previous one of its shard from its ``fetched_at`` on.
Besides per-snapshot tables, this module turns the snapshot sequence into validity
intervals ``[valid_from, valid_to)`` so that "the value in force at time t" becomes an
equi-join plus a range condition, and merges consecutive snapshots that agree so the
interval tables stay proportional to changes, not to polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmlake.functions.jsonfields import is_json_array, is_json_object

SERVICE = ["syscode", "groupcode", "systemcase"]


def _usable(snapshots: DataFrame, shape_check) -> DataFrame:
    return snapshots.where((F.col("http_status") == 200) & F.coalesce(shape_check(F.col("body")), F.lit(False)))


def mute_rules(rule_snapshots: DataFrame) -> DataFrame:
    """One row per usable snapshot and service key; the later entry of a repeated key wins.

    Usable: status 200 and a JSON array body. Object elements give the three key parts
    (null or missing parts become ``""``) and ``alert_spec`` when ``alertSpec`` is a JSON
    integer; other elements are skipped.
    """
    usable = _usable(rule_snapshots, is_json_array)
    elems = usable.select(
        "snapshot_id", "shard", "fetched_at",
        F.posexplode(F.from_json("body", "array<variant>")).alias("pos", "elem"))
    elems = elems.where(F.schema_of_variant("elem").startswith("OBJECT"))
    spec_is_int = F.expr("schema_of_variant(try_variant_get(elem, '$.alertSpec', 'variant'))") \
        .isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    rules = elems.select(
        "snapshot_id", "shard", "fetched_at", "pos",
        *[F.coalesce(F.try_variant_get(F.col("elem"), f"$.{c}", "string"), F.lit("")).alias(c) for c in SERVICE],
        F.when(spec_is_int, F.expr("try_variant_get(elem, '$.alertSpec', 'int')")).alias("alert_spec"),
    )
    last = rules.groupBy("snapshot_id", "shard", "fetched_at", *SERVICE).agg(
        F.max_by("alert_spec", "pos").alias("alert_spec"))
    return last.select("snapshot_id", "shard", "fetched_at", *SERVICE, "alert_spec")


def code_history(history_snapshots: DataFrame) -> DataFrame:
    """One row per usable snapshot, service key and distinct code.

    Usable: status 200 and a JSON object body. A key whose value is not a JSON array
    gives no codes; array elements give their text.
    """
    usable = _usable(history_snapshots, is_json_object)
    entries = usable.select(
        "snapshot_id", "shard", "fetched_at",
        F.explode(F.from_json("body", "map<string,variant>")).alias("service_key", "raw"))
    codes = entries.where(F.schema_of_variant("raw").startswith("ARRAY")).select(
        "snapshot_id", "shard", "fetched_at", "service_key",
        F.explode(F.try_variant_get(F.col("raw"), "$", "array<string>")).alias("code"))
    return codes.where(F.col("code").isNotNull()).distinct()


def snapshot_validity(snapshots: DataFrame, usable: DataFrame) -> DataFrame:
    """Validity interval of every usable snapshot: from its fetch to the next usable one of its shard.

    Ties in ``fetched_at`` go to the larger ``snapshot_id`` (the smaller gets an empty
    interval). ``valid_to`` is null for the latest snapshot of a shard. ``ordinal`` numbers
    the usable snapshots of a shard.
    """
    ids = usable.select("snapshot_id").distinct()
    snaps = snapshots.join(ids, "snapshot_id", "left_semi").select("snapshot_id", "shard", "fetched_at")
    w = Window.partitionBy("shard").orderBy("fetched_at", "snapshot_id")
    return snaps.select(
        "snapshot_id", "shard", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        F.row_number().over(w).alias("ordinal"))


def usable_rule_snapshots(rule_snapshots: DataFrame) -> DataFrame:
    return _usable(rule_snapshots, is_json_array).select("snapshot_id")


def usable_history_snapshots(history_snapshots: DataFrame) -> DataFrame:
    return _usable(history_snapshots, is_json_object).select("snapshot_id")


def merged_intervals(rows: DataFrame, validity: DataFrame, keys: list[str]) -> DataFrame:
    """Intervals during which ``keys`` is present in the snapshot in force, per shard.

    ``rows`` carries ``snapshot_id`` and ``keys``; runs of consecutive snapshots of a shard
    that all contain the key collapse into one interval (gaps and islands on ``ordinal``).
    """
    joined = rows.select("snapshot_id", *keys).join(validity, "snapshot_id")
    w = Window.partitionBy("shard", *keys).orderBy("ordinal")
    island = joined.withColumn("_island", F.col("ordinal") - F.row_number().over(w))
    return island.groupBy("shard", *keys, "_island").agg(
        F.min("valid_from").alias("valid_from"),
        # a null end (still in force) wins over any finite end
        F.when(F.count("*") == F.count("valid_to"), F.max("valid_to")).alias("valid_to"),
    ).drop("_island").where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def latest_usable(validity: DataFrame) -> DataFrame:
    """Snapshot ids in force at the end of the data: the last usable one per shard."""
    return validity.where(F.col("valid_to").isNull()).select("snapshot_id")


def in_force_at(validity: DataFrame, at) -> DataFrame:
    """Snapshot ids in force at one instant ``at`` (a timestamp Column or literal)."""
    cond = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return validity.where(cond).select("snapshot_id")
