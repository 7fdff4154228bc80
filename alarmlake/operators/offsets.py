"""Consumer lag from snapshots of committed and end offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlake.functions.timefmt import utc_instant

PARTITION = ["consumer_group", "topic", "log_partition"]


def consumer_lag(snapshots: DataFrame, as_of) -> DataFrame:
    """Lag per partition from its latest snapshot at or before ``as_of``, plus a total per group and topic.

    Lag is end minus committed offset (null without a commit; negative values kept).
    Total rows have a null ``log_partition``, the sum of non-null lags (null if none),
    summed offsets and the latest snapshot time.
    """
    at = as_of if isinstance(as_of, F.Column) else utc_instant(as_of)
    latest = snapshots.where(F.col("taken_at") <= at).groupBy(*PARTITION).agg(
        F.max_by(F.struct("taken_at", "committed_offset", "end_offset"), F.struct("taken_at", "snapshot_id")).alias("s"))
    per = latest.select(*PARTITION, "s.taken_at", "s.committed_offset", "s.end_offset",
                        (F.col("s.end_offset") - F.col("s.committed_offset")).alias("lag"))
    totals = per.groupBy("consumer_group", "topic").agg(
        F.max("taken_at").alias("taken_at"), F.sum("committed_offset").alias("committed_offset"),
        F.sum("end_offset").alias("end_offset"), F.sum("lag").alias("lag"))
    totals = totals.select("consumer_group", "topic", F.lit(None).cast("int").alias("log_partition"), "taken_at",
                           "committed_offset", "end_offset", "lag")
    return per.unionByName(totals)
