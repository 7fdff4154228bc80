"""Order-dependent scans per key that stay distributed when one key is very large.

``Window.partitionBy(key).orderBy(ts)`` puts a whole key into one task. Here each key's
timeline is cut into time buckets: rows are scanned inside ``(key, bucket)`` partitions,
and what a bucket needs from earlier buckets (previous rows, running totals) comes from a
per-bucket summary table that holds one row per key and bucket. The result equals the
single-partition window, and the largest task holds one bucket of one key.

Keys are packed into one struct column so that null key parts group and join as one
value, as ``GROUP BY`` treats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmlake.session import materialize

KEY = "_key"
BUCKET = "_bucket"
DEFAULT_BUCKET_MS = 3_600_000


def with_key_and_bucket(df: DataFrame, keys: list[str], ts: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Adds the packed key and the time bucket of ``ts`` (epoch milliseconds)."""
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    return df.withColumn(KEY, key).withColumn(BUCKET, F.floor(F.col(ts) / F.lit(bucket_ms)))


def _within(order: list[str]) -> Window:
    return Window.partitionBy(KEY, BUCKET).orderBy(*order)


def _across() -> Window:
    return Window.partitionBy(KEY).orderBy(BUCKET)


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def scan(df: DataFrame, order: list[str], prev_cols: list[str] = (), n: int = 0,
         specs: dict[str, tuple[Column, str]] | None = None, inclusive: bool = True,
         out: str = "_prev", cut: bool = True) -> DataFrame:
    """One distributed pass over each key's rows in ``order``.

    Adds ``out`` (when ``n > 0``): the up to ``n`` previous rows of the key as structs of
    ``prev_cols``, oldest first; and for each ``specs`` entry ``name: (expression, kind)``
    with kind ``sum``, ``max`` or ``min``, the running aggregate over the key's rows before
    the current one, and the current one too when ``inclusive`` (nulls ignored as in SQL).

    ``df`` must carry the key and bucket of :func:`with_key_and_bucket`; ``order`` must
    sort rows uniquely and agree with the bucket order. Rows are partitioned once by
    ``(key, bucket)``; the per-bucket summary (last ``n`` rows, bucket totals) is built
    from the same partitions, carried forward over earlier buckets, and joined back.
    With ``cut`` the partitioned input is checkpointed first, so nested scans do not
    multiply the upstream plan; a scan straight over a table read can skip it.
    """
    specs = specs or {}
    funcs = {"sum": F.sum, "max": F.max, "min": F.min}
    # every branch below reads the same materialized, (key, bucket)-partitioned rows
    part = df.repartition(KEY, BUCKET)
    if cut:
        part = materialize(part)
    w = _within(order)
    cols = []
    if n:
        row = F.struct(*[F.col(c) for c in prev_cols])
        cols.append(F.collect_list(row).over(w.rowsBetween(-n, -1)).alias("_inside"))
        cols.append(F.row_number().over(Window.partitionBy(KEY, BUCKET).orderBy(*[F.col(c).desc() for c in order]))
                    .alias("_rdesc"))
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    for name, (expr, kind) in specs.items():
        cols.append(funcs[kind](expr).over(frame).alias(f"_in_{name}"))
    windowed = part.select("*", *cols)

    aggs = []
    if n:
        tail_row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            F.struct(*[F.col(c) for c in prev_cols]).alias("_row"))
        aggs.append(F.sort_array(F.collect_list(F.when(F.col("_rdesc") <= n, tail_row))).alias("_tail"))
    for name, (expr, kind) in specs.items():
        aggs.append(funcs[kind](expr).alias(f"_b_{name}"))
    summary = windowed.groupBy(KEY, BUCKET).agg(*aggs)
    carry_cols = []
    if n:
        tails = F.transform("_tail", lambda x: x["_row"])
        carry_cols.append(_last_n(F.flatten(F.collect_list(tails).over(_across().rowsBetween(-n, -1))), n)
                          .alias("_carry"))
    before = _across().rowsBetween(Window.unboundedPreceding, -1)
    for name, (expr, kind) in specs.items():
        carry_cols.append(funcs[kind](F.col(f"_b_{name}")).over(before).alias(f"_c_{name}"))
    carried = summary.select(KEY, BUCKET, *carry_cols)

    result = windowed.join(carried, [KEY, BUCKET], "left")
    drops = []
    if n:
        merged = F.when(F.col("_carry").isNull(), F.col("_inside")) \
                  .otherwise(F.concat(F.col("_carry"), F.col("_inside")))
        result = result.withColumn(out, _last_n(merged, n))
        drops += ["_inside", "_carry", "_rdesc"]
    for name, (_, kind) in specs.items():
        inside, carry = F.col(f"_in_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            value = F.when(inside.isNull(), carry).when(carry.isNull(), inside).otherwise(inside + carry)
        elif kind == "max":
            value = F.greatest(inside, carry)
        else:
            value = F.least(inside, carry)
        result = result.withColumn(name, value)
        drops += [f"_in_{name}", f"_c_{name}"]
    return result.drop(*drops)


def previous_rows(df: DataFrame, order: list[str], cols: list[str], n: int, out: str = "_prev",
                  cut: bool = True) -> DataFrame:
    """Adds ``out``: the up to ``n`` previous rows of the key (``cols`` as structs), oldest first."""
    return scan(df, order, cols, n, out=out, cut=cut)


def running(df: DataFrame, order: list[str], specs: dict[str, tuple[Column, str]],
            inclusive: bool = True, cut: bool = True) -> DataFrame:
    """Adds running aggregates (see :func:`scan`)."""
    return scan(df, order, specs=specs, inclusive=inclusive, cut=cut)


def global_positions(df: DataFrame, order: list[Column], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Numbers all rows 1, 2, ... in a total ``order`` without moving them to one task.

    Rows are range-partitioned and sorted on ``order``, the layout is frozen with a
    checkpoint in the shared checkpoint folder, and each row's position is its place in
    its partition plus the row count of all earlier partitions (a table with one row per
    partition). ``order`` must be a total order (end with a unique column).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    laid = laid.withColumn("_part", F.spark_partition_id()) \
               .withColumn("_in_part", F.monotonically_increasing_id())
    laid = materialize(laid)
    counts = laid.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_in_part").alias("_base"))
    offsets = counts.select("_part", "_base", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    numbered = laid.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, F.col("_off") + F.col("_in_part") - F.col("_base") + 1) \
                   .drop("_part", "_in_part", "_base", "_off")
