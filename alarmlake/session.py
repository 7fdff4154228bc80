"""Session setup and plan helpers shared by every job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock (all epoch and window maths is UTC),
# adaptive execution with skew splitting (hot services hold a large share of rows),
# and last-wins map keys (JSON objects with a repeated key must not fail a task).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "alarmlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's settings and no web UI."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings already fixed by the cluster stay as they are
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir`` (or already set on the
    SparkContext).

    A cluster must name a shared folder there. Only a local session without one gets a fresh
    private folder, recorded so that later calls agree.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="alarmlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for stream checkpoints and staged tables."""
    return os.path.join(checkpoint_dir(spark), *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns it with lineage cut.

    Used where one intermediate feeds several branches of a plan, so it is computed once
    and a lost executor does not force recomputing the whole upstream plan.
    """
    if df.isStreaming:
        return df
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
