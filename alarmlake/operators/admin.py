"""Collection administration: create if absent, describe, drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def ensure_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Creates a Parquet table at ``location`` unless one of that name exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({cols}) USING parquet LOCATION '{location}'")


def load_table(spark: SparkSession, name: str, df: DataFrame) -> int:
    """Appends ``df`` to a table by name and returns the table's row count."""
    df.write.insertInto(name)
    return spark.table(name).count()


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names and types of a table."""
    rows = spark.sql(f"DESCRIBE TABLE `{name}`").collect()
    return spark.createDataFrame([(r.col_name, r.data_type) for r in rows if r.col_name and not r.col_name.startswith("#")],
                                 "col_name string, data_type string")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drops a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
