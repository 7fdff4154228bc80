"""Metric messages: topic records carrying one JSON payload each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlake.functions.jsonfields import is_json_object, json_object, strict_int, strict_long

POSITION = ["topic", "log_partition", "log_offset"]

# Payload fields read as text; numeric ones are narrowed afterwards so that quoted
# integers are accepted and anything else becomes null instead of failing the row.
PAYLOAD_SCHEMA = (
    "syscode string, groupcode string, systemcase string, firstDim string, secDim string, "
    "tps string, kpidate string, windowStart string, windowEnd string, windowSize string, "
    "windowInterval string, metricTimestamp string, aggTime string"
)

PARSED_COLUMNS = [
    "topic", "log_partition", "log_offset", "arrival_ts", "syscode", "groupcode", "systemcase",
    "first_dim", "sec_dim", "tps", "kpidate", "window_start", "window_end", "window_size",
    "window_interval", "metric_timestamp", "agg_time",
]


def read_topic(spark: SparkSession, servers: str, topics: str, starting: str = "latest") -> DataFrame:
    """Stream of one or more Kafka topics as text values with their positions.

    Needs the Kafka connector on the classpath; ``starting`` is ``earliest`` or ``latest``
    and a restarted query continues from its checkpoint instead.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics)
           .option("startingOffsets", starting)
           .load())
    return raw.select(
        "topic", F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))


def topic_values(messages: DataFrame) -> DataFrame:
    """Records of a metric-message table as topic values, one per position."""
    out = messages.select(*POSITION, "arrival_ts", F.col("payload").alias("value"))
    return dedupe_positions(out)


def spread(df: DataFrame) -> DataFrame:
    """Round-robins rows over the cluster's cores when a scan yields fewer splits than cores.

    JSON parsing is CPU-bound; a small or single-row-group file would otherwise be parsed
    by one task. Large inputs already have more splits than cores and are left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def dedupe_positions(df: DataFrame) -> DataFrame:
    """One row per record position; a record delivered twice is an identical copy.

    A stream keeps every copy: telling late copies apart would need all positions ever seen, or would
    lose records behind a watermark. Whoever reads the stream's output resolves them.
    """
    if df.isStreaming:
        return df
    return df.dropDuplicates(POSITION)


def with_payload(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``_ok`` (payload is a JSON object) and ``_p`` (its fields as text).

    Both come out of a one-row generator: the optimizer cannot push later filters below
    it, so each payload is parsed once instead of once per field a filter mentions.
    """
    parsed = F.struct(json_object(F.col(payload), PAYLOAD_SCHEMA).alias("_p"))
    return messages.select("*", F.inline(F.array(parsed))).withColumn("_ok", F.col("_p").isNotNull())


def typed_columns() -> list:
    p = F.col("_p")
    return [
        p["syscode"].alias("syscode"), p["groupcode"].alias("groupcode"),
        p["systemcase"].alias("systemcase"), p["firstDim"].alias("first_dim"),
        p["secDim"].alias("sec_dim"), strict_long(p["tps"]).alias("tps"),
        p["kpidate"].alias("kpidate"), strict_long(p["windowStart"]).alias("window_start"),
        strict_long(p["windowEnd"]).alias("window_end"), strict_int(p["windowSize"]).alias("window_size"),
        p["windowInterval"].alias("window_interval"), p["metricTimestamp"].alias("metric_timestamp"),
        p["aggTime"].alias("agg_time"),
    ]


def parse_messages(messages: DataFrame, dedupe: bool = True, keep: tuple = ()) -> DataFrame:
    """Typed metric rows from raw records, one per position; records whose payload is not a
    JSON object are absent.

    ``keep`` names extra input columns to carry along (for example ``payload``).
    """
    parsed = with_payload(spread(messages)).where("_ok")
    rows = parsed.select(*POSITION, "arrival_ts", *typed_columns(), *keep)
    # Copies of a record parse alike, so de-duplicating after parsing gives the same rows
    # while the shuffle carries only the typed columns a job keeps, not the raw payload.
    return dedupe_positions(rows) if dedupe else rows


def rejected_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records set aside by :func:`parse_messages`, with their position and raw payload."""
    src = dedupe_positions(messages) if dedupe else messages
    flagged = src.withColumn("_ok", F.coalesce(is_json_object(F.col("payload")), F.lit(False)))
    return flagged.where(~F.col("_ok")).select(
        *POSITION, "arrival_ts", "payload",
        F.when(F.col("payload").isNull(), "null payload")
         .when(F.trim(F.col("payload")) == "", "empty payload")
         .otherwise("not a JSON object").alias("reason"))


def metrics(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    """Parsed rows of ``<root>/metric_messages.parquet``."""
    from alarmlake.sources.tables import read_table
    return parse_messages(read_table(spark, root, "metric_messages"), dedupe=dedupe)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files with an inferred schema: malformed lines dropped, decimals preferred."""
    return spark.read.option("mode", "DROPMALFORMED").option("prefersDecimal", "true").json(path)
