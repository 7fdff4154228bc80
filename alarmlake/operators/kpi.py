"""Per-minute KPI documents: slices, minute keys, sums, traffic weighting and top minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["tps_60", "avg_time", "sys_succrate_60"]


def minute_key(col: str = "dctime") -> F.Column:
    """First 12 characters of the time text (``yyyyMMddHHmm``); shorter values and nulls pass."""
    return F.substring(F.col(col), 1, 12)


def series(df: DataFrame, syscode: str, groupcode: str, dimcont: str) -> DataFrame:
    """One slice by three exact filters: id, time text and the three measures as doubles."""
    rows = df.where((F.col("syscode") == syscode) & (F.col("groupcode") == groupcode) & (F.col("dimcont") == dimcont))
    return rows.select("doc_id", "dctime", *[F.col(m).cast("double").alias(m) for m in MEASURES])


def slices_union(df: DataFrame, slices: list[tuple[str, str, str]]) -> DataFrame:
    """Rows of all slices combined, a row repeated once per slice it belongs to.

    One scan with the slice predicates ORed (pushed to the file scan) replaces one scan
    per slice.
    """
    matches = [(F.col("syscode") == s) & (F.col("groupcode") == g) & (F.col("dimcont") == d) for s, g, d in slices]
    rows = df.where(_any(matches))
    copies = F.filter(F.array(*[F.when(m, F.lit(i)) for i, m in enumerate(matches)]), lambda x: x.isNotNull())
    rows = rows.withColumn("_slice", F.explode(copies))
    return rows.select("doc_id", "dctime", *[F.col(m).cast("double").alias(m) for m in MEASURES])


def _any(preds):
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def sums_by_minute(rows: DataFrame) -> DataFrame:
    """Sum of each measure per minute key, null counted as 0."""
    return rows.groupBy(minute_key().alias("minute_key")).agg(
        F.sum(F.coalesce("tps_60", F.lit(0.0))).alias("sum_tps_60"),
        F.sum(F.coalesce("avg_time", F.lit(0.0))).alias("sum_avg_time"),
        F.sum(F.coalesce("sys_succrate_60", F.lit(0.0))).alias("sum_succrate_60"))


def _weighted(measure: str, weight: F.Column, total: F.Column) -> F.Column:
    """Weighted mean with null measure as 0 and weight still counted; 0 when total <= 0."""
    num = F.sum(weight * F.coalesce(F.col(measure), F.lit(0.0)))
    return F.when(total > 0, num / total).otherwise(F.lit(0.0))


def weighted_by_minute(rows: DataFrame, keys: list = ()) -> DataFrame:
    """Traffic-weighted latency and success rate per minute key (and ``keys``)."""
    w = F.coalesce(F.col("tps_60"), F.lit(0.0))
    total = F.sum(w)
    return rows.groupBy(*keys, minute_key().alias("minute_key")).agg(
        total.alias("total_tps"), _weighted("avg_time", w, total).alias("avg_time_w"),
        _weighted("sys_succrate_60", w, total).alias("succrate_w"))


def top_per_measure(df: DataFrame, measures: list[str], k: int = 3, key: str = "minute_key") -> DataFrame:
    """A separate top ``k`` per measure: value descending, ties by ``key`` ascending with null last.

    ``row_number() <= k`` lets the planner cut each partition to its local top ``k``
    before the shuffle.
    """
    long = df.unpivot([key], measures, "measure", "value")
    w = Window.partitionBy("measure").orderBy(F.col("value").desc(), F.col(key).asc_nulls_last())
    ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("measure", F.col("rank").cast("int").alias("rank"), key, "value")


def channel_kpis(df: DataFrame) -> DataFrame:
    """Per channel and minute over all services: docs, total and peak traffic, peak latency, weighted means."""
    rows = df.where((F.col("dimcode") == "channelCode") & (F.col("dimension.pro_cod") == "TOTAL")
                    & (F.col("dimension.trans_code") == "TOTAL") & F.col("dimension.channel_code").isNotNull()
                    & (F.col("dimension.channel_code") != "TOTAL"))
    w = F.coalesce(F.col("tps_60").cast("double"), F.lit(0.0))
    total = F.sum(w)
    return rows.groupBy(F.col("dimension.channel_code").alias("channel_code"), minute_key().alias("minute_key")).agg(
        F.count("*").alias("docs"), total.alias("total_tps"), F.max(F.col("tps_60").cast("double")).alias("max_tps"),
        F.max(F.col("avg_time").cast("double")).alias("max_avg_time"),
        _weighted("avg_time", w, total).alias("avg_time_w"), _weighted("sys_succrate_60", w, total).alias("succrate_w"))


def drill_down(df: DataFrame, syscode: str, by: str, rolled_up: str) -> DataFrame:
    """Documents of a service where dimension ``rolled_up`` is ``TOTAL`` and ``by`` is not."""
    dim = F.col("dimension")
    return df.where((F.col("syscode") == syscode) & (dim[rolled_up] == "TOTAL")
                    & ~F.coalesce(dim[by] == "TOTAL", F.lit(False)))


def dimension_slice(df: DataFrame, syscode: str, dim: str, value: str,
                    other: str | None = None, other_value: str | None = None) -> DataFrame:
    """Documents of a service filtered on dimensions named at run time; the second is optional."""
    cond = (F.col("syscode") == syscode) & (F.col("dimension")[dim] == value)
    if other is not None:
        cond = cond & (F.col("dimension")[other] == other_value)
    return df.where(cond)


def dimension_values(df: DataFrame, syscode: str, slice_: dict[str, str], dim: str) -> DataFrame:
    """Distinct non-null values of one dimension within a slice, with document counts."""
    cond = F.col("syscode") == syscode
    for name, v in slice_.items():
        cond = cond & (F.col("dimension")[name] == v)
    vals = df.where(cond & F.col("dimension")[dim].isNotNull())
    return vals.groupBy(F.col("dimension")[dim].alias("value")).agg(F.count("*").alias("docs"))


def count_by(df: DataFrame, keys: list[str], out: str = "docs") -> DataFrame:
    """Rows per key, duplicates included."""
    return df.groupBy(*keys).agg(F.count("*").alias(out))
