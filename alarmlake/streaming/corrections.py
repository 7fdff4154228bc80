"""Stream results that stay right however late a row arrives.

A watermark drops late rows, and rows held in a query's state must be kept for as long as others can
still join them. Here each micro-batch is appended to a history table instead, the keys it touches are
computed anew from their whole history by an ordinary batch operator, and only the difference to the
results that stand so far is appended to a table of changes. A late row so corrects what was published,
and the final results depend neither on the order of arrival nor on the division into micro-batches.

A batch that is repeated after a failure finds its results in place and changes nothing; the operator
must count rows delivered twice once. Both tables are plain Parquet, divided by a hash of the key, so that
a batch reads only the parts it touches.

Each micro-batch reads the history of its keys again. What has piled up is therefore best read as one
micro-batch, without a limit on its files: the work then grows with the rows, not with rows times batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructType

from alarmlake.sources.tables import path_exists

PARTS = 64


def keep_current(rows: DataFrame, keys: list[str], compute: Callable[[DataFrame], DataFrame], history: str,
                 changes: str, checkpoint: str, trigger: dict | None = None, folders: tuple[str, ...] = ()) -> StreamingQuery:
    """Keeps ``compute`` of all rows up to date in the table ``changes``; :func:`current_rows` reads it.

    ``compute`` gets all rows so far of some values of ``keys`` and returns results that carry these
    columns; no result may depend on other keys. It is called for each micro-batch, so tables it reads
    itself are read afresh. ``folders`` names result columns by which the changes are also divided.
    """
    stored = StructType(rows.schema.fields).add("part", IntegerType())

    def update(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")).persist()
        try:
            parts = [r["part"] for r in batch.select("part").distinct().collect()]
            if not parts:
                return
            touched = batch.select(F.struct(*keys).alias("_key")).distinct()

            def of_touched(table: DataFrame) -> DataFrame:
                return table.where(F.col("part").isin(parts)).join(touched, F.struct(*keys) == F.col("_key"), "left_semi")

            found = batch
            if path_exists(spark, history):
                # lists the files of earlier batches, before this one adds its own
                found = batch.unionByName(of_touched(spark.read.schema(stored).parquet(history)))
            batch.hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(history)

            now = compute(found.drop("part"))
            results = now.columns
            both = now.withColumns({"part": F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int"), "change": F.lit(1).cast("long")})
            if path_exists(spark, changes):
                schema = StructType(now.schema.fields).add("part", IntegerType()).add("change", LongType())
                before = of_touched(spark.read.schema(schema).parquet(changes))
                both = both.unionByName(before.withColumn("change", -F.col("change")))
            differing = both.groupBy("part", *results).agg(F.sum("change").alias("change")).where("change != 0")
            differing.write.mode("append").partitionBy(*folders, "part").parquet(changes)
        finally:
            batch.unpersist()

    return (rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_rows(spark: SparkSession, changes: str) -> DataFrame:
    """The results that stand: published, and not withdrawn since. ``change`` is 1 or -1 for each in the table."""
    log = spark.read.parquet(changes)
    results = [c for c in log.columns if c not in ("part", "change")]
    return log.groupBy("part", *results).agg(F.sum("change").alias("change")).where("change > 0").select(*results)
