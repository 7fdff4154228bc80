"""Parquet tables addressed by name below a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table replayed as a file stream with its stored schema.

    Stands in for a topic: files added to the folder later are read by the next batch.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # streams read folders and patterns, but a table may be a single file
    return reader.parquet(table_path(root, f"{{{name}}}"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def table_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions (folders ``v=<n>`` with ``_SUCCESS``) of a versioned table, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def write_new_version(df: DataFrame, root: str) -> str:
    """Writes ``df`` as the next version of a versioned table and returns its folder.

    Earlier versions, including one being read to compute ``df``, are never touched.
    """
    spark = df.sparkSession
    fs, p = _fs(spark, root)
    # an interrupted write leaves a folder without a commit mark; its number is not used again
    taken = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    number = 1 + max([int(n[2:]) for n in taken if n.startswith("v=") and n[2:].isdigit()], default=0)
    target = os.path.join(root, f"v={number}")
    df.write.mode("errorifexists").parquet(target)
    return target


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    versions = table_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(os.path.join(root, f"v={versions[-1]}"))
