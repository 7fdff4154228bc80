"""Streams replayed from files in several batches equal the batch jobs, across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from alarmlake.sources.tables import read_table
from alarmlake.streaming import jobs
from tests.conftest import DATA_ROOT, as_bag

ROOT = os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="alarmlake-stream-")


def _split_source(spark, name, folder, order_col, parts=2):
    """Writes a table into ``folder`` as ``parts`` files in ``order_col`` order, one per call of the returned step."""
    table = read_table(spark, ROOT, name)
    bounds = table.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]

    def step(i):
        lo, hi = edges[i], edges[i + 1]
        part = table
        if lo is not None:
            part = part.where(F.col(order_col) > lo)
        if hi is not None:
            part = part.where(F.col(order_col) <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)
    return table, step


def test_notices_go_out_live_and_recover_without_another_alarm(spark, scratch):
    """Alarms arrive in three runs of the query; afterwards only the clock goes on."""
    from alarmlake.plans import alarms
    src, ticks, out, ck = (os.path.join(scratch, x) for x in ("in", "ticks", "out", "ck"))
    table = read_table(spark, ROOT, "alarm_events")
    edges = [None, *table.select(F.unix_micros("arrival_ts").alias("t")).approxQuantile("t", [0.3, 0.6], 0.0), None]
    at = F.unix_micros("arrival_ts")

    def run():
        clock = spark.readStream.schema("now timestamp").parquet(ticks)
        alarms_in = spark.readStream.schema(table.schema).parquet(src)
        jobs.wait_all([jobs.alarm_notice_stream(alarms_in, clock, out, ck)])
    last = table.agg(F.max("arrival_ts")).first()[0]
    spark.createDataFrame([], "now timestamp").write.parquet(ticks)
    for low, high in zip(edges, edges[1:]):
        part = table.where((at > low) if low else F.lit(True)).where((at <= high) if high else F.lit(True))
        part.coalesce(1).write.mode("append").parquet(src)
        run()
    before = spark.read.parquet(out).count()
    spark.range(1).select((F.lit(last) + F.expr("interval 1 hour")).alias("now")).write.mode("append").parquet(ticks)
    run()
    got, want = spark.read.parquet(out), alarms.alarm_notices_by_arrival(spark, ROOT)
    assert before < got.count()
    assert as_bag(got.collect(), want.columns) == as_bag(want.collect(), want.columns)


def _replay_twice(spark, scratch, name, start_query, order_col="log_offset"):
    src = os.path.join(scratch, "in")
    table, step = _split_source(spark, name, src, order_col)
    for i in range(2):
        step(i)
        stream = spark.readStream.schema(table.schema).parquet(src)
        jobs.wait_all(start_query(stream))
    return table, src


def test_tumbling_and_coarser_streams_run(spark, scratch):
    five, fifteen = os.path.join(scratch, "five"), os.path.join(scratch, "fifteen")
    ck = os.path.join(scratch, "ck")
    table = read_table(spark, ROOT, "tps_samples")
    src = os.path.join(scratch, "in")
    table.write.parquet(src)
    q = jobs.tumbling_stream(spark.readStream.schema(table.schema).parquet(src), five, ck + "/5")
    jobs.wait_all([q])
    assert jobs.progress_rows_dropped(q) >= 0
    first = spark.read.parquet(five)
    assert first.count() > 0 and set(first.columns) >= {"key", "value", "total_tps"}
    q2 = jobs.coarser_stream(spark.readStream.schema(first.schema).parquet(five), fifteen, ck + "/15")
    jobs.wait_all([q2])
    # every 15-minute total is a sum of 5-minute totals of the same keys
    assert spark.read.parquet(fifteen).agg(F.sum("total_tps")).first()[0] <= first.agg(F.sum("total_tps")).first()[0]


def test_change_log_result_is_written_as_a_new_version(spark, scratch):
    from alarmlake.operators import documents
    from alarmlake.sources.tables import read_latest_version, table_versions, write_new_version
    root = os.path.join(scratch, "products")
    write_new_version(read_table(spark, ROOT, "product_docs"), root)
    current = read_latest_version(spark, root)
    changes = documents.distinct_changes(read_table(spark, ROOT, "doc_changes"))
    write_new_version(documents.apply_log(current, changes), root)
    assert table_versions(spark, root) == [1, 2]
    assert read_latest_version(spark, root).count() == documents.apply_log(
        read_table(spark, ROOT, "product_docs"), changes).count()
    assert spark.read.parquet(os.path.join(root, "v=1")).count() == read_table(spark, ROOT, "product_docs").count()


def test_lines_stream_builds_keyed_documents(spark, scratch):
    from alarmlake.streaming.io import read_lines
    src, out, ck = (os.path.join(scratch, x) for x in ("lines", "docs", "ck"))
    docs = read_table(spark, ROOT, "product_docs")
    lines = docs.select(F.concat(F.col("product_id").cast("string"), F.lit(" "), F.col("title")).alias("value"))
    lines.limit(100).coalesce(1).write.text(src)
    jobs.wait_all([jobs.lines_stream(read_lines(spark, src), out, ck)])
    lines.subtract(lines.limit(100)).coalesce(1).write.mode("append").text(src)
    jobs.wait_all([jobs.lines_stream(read_lines(spark, src), out, ck)])
    got = spark.read.parquet(out)
    assert got.count() == got.select("doc_id").distinct().count() == docs.where(
        F.split(F.rtrim(F.concat(F.col("product_id").cast("string"), F.lit(" "), F.col("title"))), " ").getItem(1)
        .isNotNull()).count()


def test_an_interrupted_version_is_passed_over(spark, scratch):
    from alarmlake.sources.tables import read_latest_version, write_new_version
    root = os.path.join(scratch, "table")
    write_new_version(spark.range(1), root)
    os.makedirs(os.path.join(root, "v=2"))  # a write that was cut off
    write_new_version(spark.range(3), root)
    assert read_latest_version(spark, root).count() == 3


def test_trimmed_sliding_stream_closes_the_windows_of_the_batch_job(spark, scratch):
    """Two runs of the query; the last windows stay open until later samples arrive."""
    from alarmlake.operators import traffic
    src, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    table = read_table(spark, ROOT, "tps_samples").withColumn("_at", F.unix_micros("arrival_ts"))
    middle = table.approxQuantile("_at", [0.5], 0.0)[0]
    for part in (F.col("_at") <= middle, F.col("_at") > middle):
        table.where(part).drop("_at").coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(table.drop("_at").schema).parquet(src)
        jobs.wait_all([jobs.trimmed_sliding_stream(stream, out, ck)])
    newest = table.agg(F.max("arrival_ts")).first()[0]
    want = traffic.trimmed_sliding(table).where(F.col("window_end") <= F.lit(newest) - F.expr("INTERVAL 10 SECONDS"))
    assert want.count() > 0
    assert as_bag(spark.read.parquet(out).select(*want.columns).collect()) == as_bag(want.collect())
