"""Small streaming building blocks: sources, watermarks, triggers and previews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_lines(spark: SparkSession, path: str | None = None, host: str | None = None, port: int | None = None) -> DataFrame:
    """A stream of text lines (column ``value``) from files in a folder, or from a socket."""
    if path is not None:
        return spark.readStream.text(path)
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def replay(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A bounded set of Parquet files as a stream, for tests and backfills."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def with_lateness(df: DataFrame, ts: str, delay: str = "10 seconds", ms: bool = False) -> DataFrame:
    """Watermark at the latest event time minus ``delay``; ``ms`` marks an epoch-millisecond column."""
    if ms:
        df = df.withColumn(ts + "_ts", F.timestamp_millis(ts))
        ts = ts + "_ts"
    return df.withWatermark(ts, delay)


def start(df: DataFrame, path: str, checkpoint: str, every: str | None = None, fmt: str = "parquet",
          mode: str = "append") -> StreamingQuery:
    """A restartable query with a batch interval (``every``, e.g. ``"1 minute"``); without one
    it processes what is available and stops."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
            .outputMode(mode).trigger(**trigger).start())


def preview(df: DataFrame, n: int = 20) -> StreamingQuery:
    """Prints the first ``n`` rows of each micro-batch."""
    return df.writeStream.format("console").option("numRows", n).option("truncate", False).start()


def dedupe_alerts(df: DataFrame, keys: list[str], ts: str | None = None) -> DataFrame:
    """At most one alert per key (and window start); on a stream, within the watermark."""
    if df.isStreaming and ts:
        return df.dropDuplicatesWithinWatermark(keys)
    return df.dropDuplicates(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Concatenates streams or result sets by column name, keeping duplicates."""
    dfs = list(dfs)
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
