"""Sinks: topic records, outbox tables, keyed and per-route writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_record(alerts: DataFrame) -> DataFrame:
    """New-code alerts with the ``key`` and ``value`` of their topic record.

    ``value`` is JSON with fields syscode, groupcode, systemcase, firstDim, secDims and
    windowTime (window start, epoch ms), nulls written out; ``key`` is the SHA-256 of the
    value, so equal payloads share a key and consumers can drop repeats.
    """
    payload = F.struct(
        F.col("syscode"), F.col("groupcode"), F.col("systemcase"),
        F.col("first_dim").alias("firstDim"), F.col("sec_dims").alias("secDims"),
        F.unix_millis(F.col("window_start")).alias("windowTime"))
    valued = alerts.select("*", F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))
    return valued.withColumn("key", F.sha2(F.col("value"), 256))


def alerts_as_records(alerts: DataFrame) -> DataFrame:
    """New-code alerts as ``(key, value)`` topic records."""
    return with_record(alerts).select("key", "value")


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Append ``(key, value)`` records to a Kafka topic (needs the Kafka connector)."""
    if records.isStreaming:
        return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).outputMode("append").start())
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
