"""Statistics over per-key value series: profiles, normality, baselines, quantiles, runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmlake.functions.timefmt import local_hour_slot

# Critical value of the chi-squared distribution with 2 degrees of freedom at 5%.
JB_CRITICAL = 5.991


def profile(series: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Count, mean, exact median, population deviation, skewness and excess kurtosis per key.

    Moments are population moments; a constant series has deviation, skewness and
    kurtosis 0 (Spark's aggregates give null there).
    """
    v = F.col(value)
    agg = series.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.median(v).alias("median"),
        F.stddev_pop(v).alias("sd"), F.skewness(v).alias("_skew"), F.kurtosis(v).alias("_kurt"))
    flat = F.coalesce(F.col("sd") == 0, F.lit(True))
    return agg.select(*keys, "n", "mean", "median", F.coalesce(F.col("sd"), F.lit(0.0)).alias("sd"),
                      F.when(flat, F.lit(0.0)).otherwise(F.col("_skew")).alias("skewness"),
                      F.when(flat, F.lit(0.0)).otherwise(F.col("_kurt")).alias("kurtosis"))


def normality(profiled: DataFrame, keys: list[str]) -> DataFrame:
    """Normality verdict per key, chosen by sample size.

    Below 30 values: false. 30 to 49: true if constant, else mean-median gap under 0.1
    deviations, |skewness| < 0.5 and |kurtosis| < 1. 50 or more: true if constant, else
    the Jarque-Bera statistic ``n S^2/6 + n K^2/24`` below 5.991.
    """
    n, sd = F.col("n"), F.col("sd")
    stat = n * F.pow(F.col("skewness"), 2) / 6 + n * F.pow(F.col("kurtosis"), 2) / 24
    small = (F.abs(F.col("mean") - F.col("median")) / sd < 0.1) & (F.abs(F.col("skewness")) < 0.5) \
        & (F.abs(F.col("kurtosis")) < 1)
    verdict = (F.when(n < 30, F.lit(False))
               .when(sd == 0, F.lit(True))
               .when(n < 50, small)
               .otherwise(stat < JB_CRITICAL))
    return profiled.select(*keys, "n", stat.cast("double").alias("statistic"), verdict.alias("normal"))


def slot_baselines(series: DataFrame, keys: list[str], ts: str = "window_start", value: str = "value") -> DataFrame:
    """Mean, sample deviation and count per key and local hour-of-day slot."""
    slotted = series.withColumn("slot", local_hour_slot(F.col(ts)))
    return slotted.groupBy(*keys, "slot").agg(
        F.avg(value).alias("avg_tps_win"), F.stddev_samp(value).alias("stddev_tps_win"),
        F.count(value).alias("sample_cnt_win"))


def baseline_json(baselines: DataFrame, keys: list[str]) -> DataFrame:
    """One JSON object per key: slot to its three statistics, slots ascending, nulls written."""
    entry = F.struct(F.col("slot"), F.struct("avg_tps_win", "stddev_tps_win", "sample_cnt_win").alias("stats"))
    agg = baselines.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    return agg.select(*keys, F.to_json(F.map_from_entries("_entries"), {"ignoreNullFields": "false"})
                      .alias("baseline"))


def quartiles(series: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Exact quartiles per key, interpolating linearly at position ``p * (n - 1)``."""
    agg = series.groupBy(*keys).agg(F.percentile(value, [0.25, 0.5, 0.75]).alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])


def approx_quartiles(series: DataFrame, keys: list[str], value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Quartiles per key from a mergeable sketch: memory per key is bounded by ``accuracy``
    and each answer's rank is within ``n / accuracy`` of the target."""
    agg = series.groupBy(*keys).agg(F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].cast("double").alias(f"q{i + 1}") for i in range(3)])


def quartiles_json(df: DataFrame, keys: list[str], map_col: str) -> DataFrame:
    """Exact quartiles of a map column's values, as JSON ``{"q1":..,"q2":..,"q3":..}``; empty map gives null."""
    values = df.select(*keys, F.explode_outer(F.map_values(map_col)).alias("_v"))
    q = values.groupBy(*keys).agg(F.percentile("_v", [0.25, 0.5, 0.75]).alias("_q"))
    return q.select(*keys, F.when(F.col("_q").isNotNull(), F.to_json(F.struct(
        *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)]))).alias("quartiles"))


def rounded_avg(col: F.Column) -> F.Column:
    """Mean rounded to one decimal with halves toward positive infinity (-0.25 gives -0.2)."""
    return F.floor(F.avg(col) * 10 + 0.5) / 10.0


def peak_rows(series: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Every row whose value equals its key's maximum."""
    w = Window.partitionBy(*keys)
    return series.withColumn("peak", F.max(value).over(w)).where(F.col(value) == F.col("peak"))


def best_run(series: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Largest sum of a non-empty run of adjacent values per key, with the run's first and last ``order``.

    With prefix sums P (P_0 = 0), the best run ending at j is P_j minus the least earlier
    prefix; the least prefix is tracked with the order value where the run would start.
    Series here are one value per 5-minute window, so a key's series fits one task.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    run = series.withColumn("_p", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run = run.withColumn("_next", F.lead(order).over(w))
    run = run.withColumn("_first", F.first(order).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    start_opt = F.struct(F.col("_p").alias("p"), F.col("_next").alias("start"))
    run = run.withColumn("_minprev", F.min(start_opt).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    zero = F.struct(F.lit(0.0).alias("p"), F.col("_first").alias("start"))
    best_start = F.when(F.col("_minprev").isNull() | (F.col("_minprev.p") > 0), zero).otherwise(F.col("_minprev"))
    run = run.withColumn("_bs", best_start)
    run = run.withColumn("_gain", F.col("_p") - F.col("_bs.p"))
    agg = run.groupBy(*keys).agg(F.max_by(F.struct(F.col("_gain").alias("best_sum"),
                                                   F.col("_bs.start").alias("run_start"),
                                                   F.col(order).alias("run_end")), "_gain").alias("_b"))
    return agg.select(*keys, "_b.best_sum", "_b.run_start", "_b.run_end")


def common_prefix(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Longest common prefix of the distinct values of ``col`` per key, and their count.

    The common prefix of a set equals that of its least and greatest members in
    code-point order, so only ``min`` and ``max`` are needed.
    """
    agg = df.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"),
                                F.count_distinct(col).alias("codes"))
    lo, hi = F.col("_lo"), F.col("_hi")
    n = F.least(F.length(lo), F.length(hi))
    same = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                    lambda i: (i <= n) & (lo.substr(i, F.lit(1)) != hi.substr(i, F.lit(1))))
    first_diff = F.coalesce(F.try_element_at(same, F.lit(1)), n + 1)
    return agg.select(*keys, lo.substr(F.lit(1), first_diff - 1).alias("prefix"), "codes")
