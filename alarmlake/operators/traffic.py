"""Traffic samples: event-time lateness, tumbling and sliding sums, per-service series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmlake.functions.timefmt import epoch_floor, local_compact_to_utc, local_display
from alarmlake.session import materialize

SERVICE = ["syscode", "groupcode"]
CODES = ["trans_code", "error_code"]


def with_lateness(samples: DataFrame, delay_ms: int = 10_000, size_ms: int = 300_000) -> DataFrame:
    """Adds ``watermark_ms``, ``window_end`` and ``late`` to every sample.

    Samples are taken in ``(arrival_ts, sample_id)`` order; a sample's watermark is the
    largest ``event_ms`` of all samples strictly before it, minus ``delay_ms``. It is late
    when its ``size_ms`` window has already ended at that watermark. The order is cut into
    ranges of about equally many samples, so a busy instant is spread over tasks too; each
    range gets the largest time of those before it.
    """
    order = ["arrival_ts", "sample_id"]
    ranges = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = materialize(samples.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    # one row for each range
    before = laid.groupBy("_range").agg(F.max("event_ms").alias("_top")).select(
        "_range", F.max("_top").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    inside = F.max("event_ms").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    seen = laid.withColumn("_inside", inside).join(F.broadcast(before), "_range")
    out = seen.withColumn("watermark_ms", F.greatest("_inside", "_before") - F.lit(delay_ms)) \
              .withColumn("window_end", epoch_floor(F.col("event_ms"), size_ms) + F.lit(size_ms))
    out = out.withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark_ms"), F.lit(False)))
    return out.drop("_range", "_inside", "_before")


def with_codes(samples: DataFrame) -> DataFrame:
    return samples.withColumn("trans_code", F.col("dimension.trans_code")) \
                  .withColumn("error_code", F.col("dimension.error_code"))


def tumbling_sum(samples: DataFrame, size_ms: int = 300_000, keys: list[str] = SERVICE + CODES) -> DataFrame:
    """Sum of ``tps_60`` per key and epoch-aligned ``size_ms`` window of ``event_ms``."""
    start = epoch_floor(F.col("event_ms"), size_ms)
    sums = with_codes(samples).groupBy(*keys, start.alias("window_start")).agg(
        F.coalesce(F.sum("tps_60"), F.lit(0)).cast("long").alias("total_tps"))
    return sums.select(*keys, "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                       "total_tps", F.lit(size_ms // 1000).alias("window_size"))


def coarser(sums: DataFrame, size_ms: int, keys: list[str] = SERVICE + CODES) -> DataFrame:
    """Re-aggregates window sums to a larger epoch-aligned window (a multiple of the smaller)."""
    start = epoch_floor(F.col("window_start"), size_ms)
    out = sums.groupBy(*keys, start.alias("window_start")).agg(F.sum("total_tps").cast("long").alias("total_tps"))
    return out.select(*keys, "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "total_tps", F.lit(size_ms // 1000).alias("window_size"))


def sliding(samples: DataFrame, ts: str = "arrival_ts", size: str = "150 seconds", slide: str = "60 seconds",
            keys: list[str] = SERVICE) -> DataFrame:
    """Count and ``tps_60`` sum per key in sliding windows of ``ts``."""
    agg = samples.groupBy(*keys, F.window(ts, size, slide).alias("w")).agg(
        F.count("*").alias("samples"), F.coalesce(F.sum("tps_60"), F.lit(0)).cast("long").alias("tps_sum"))
    return agg.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "samples", "tps_sum")


def trimmed_sliding(samples: DataFrame, ts: str = "arrival_ts", size_s: int = 150, slide_s: int = 60,
                    delay_s: int = 90, keys: list[str] = SERVICE) -> DataFrame:
    """Sliding windows by arrival that keep rows whose record time lies in ``[start, end - delay)``.

    The record time is ``dctime`` (local ``yyyyMMddHHmmss``); rows without a valid one
    are dropped. Each window holds the settled first ``size - delay`` seconds.
    """
    rows = samples.withColumn("_record", local_compact_to_utc(F.col("dctime"))).where(F.col("_record").isNotNull())
    rows = rows.withColumn("w", F.window(ts, f"{size_s} seconds", f"{slide_s} seconds"))
    kept = rows.where((F.col("_record") >= F.col("w.start"))
                      & (F.col("_record") < F.col("w.end") - F.expr(f"INTERVAL {delay_s} SECONDS")))
    agg = kept.groupBy(*keys, "w").agg(F.count("*").alias("samples"),
                                       F.coalesce(F.sum("tps_60"), F.lit(0)).cast("long").alias("tps_sum"))
    return agg.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "samples", "tps_sum")


def event_times(samples: DataFrame) -> DataFrame:
    """Record time parsed from local ``dctime``, its local display form, and skew against ``event_ms``."""
    rows = samples.dropDuplicates(["sample_id"])
    record = local_compact_to_utc(F.col("dctime"))
    return rows.select(
        "sample_id", "dctime", record.alias("record_ts"), local_display(record).alias("record_local"),
        F.timestamp_millis("event_ms").alias("event_ts"),
        (F.col("event_ms") - F.unix_millis(record)).alias("skew_ms"))


def error_counts(samples: DataFrame, keys: list[str] = SERVICE, ok_code: str = "0000") -> DataFrame:
    """Processed rows and rows with an error code other than ``ok_code``, per key."""
    is_error = F.col("dimension.error_code").isNotNull() & (F.col("dimension.error_code") != ok_code)
    agg = samples.groupBy(*keys).agg(F.count("*").alias("processed"), F.count_if(is_error).alias("errors"))
    return agg.withColumn("error_share", F.col("errors") / F.col("processed"))


def traffic_series(samples: DataFrame, size_ms: int = 300_000, keys: list[str] = SERVICE) -> DataFrame:
    """Per key, one value per ``size_ms`` window of ``event_ms`` with samples: the ``tps_60`` sum."""
    start = epoch_floor(F.col("event_ms"), size_ms)
    agg = samples.groupBy(*keys, start.alias("_ws")).agg(
        F.coalesce(F.sum("tps_60"), F.lit(0)).cast("double").alias("value"))
    return agg.select(*keys, F.timestamp_millis("_ws").alias("window_start"), "value")
