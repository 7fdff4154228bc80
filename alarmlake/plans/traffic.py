"""Traffic-sample jobs: lateness, window sums, series statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmlake.functions.timefmt import local_hour_slot, utc_instant
from alarmlake.operators import stats, traffic
from alarmlake.plans.alarms import tumbling_sums
from alarmlake.sources.tables import read_table

SERVICE = ["syscode", "groupcode"]
SUM_KEYS = ["syscode", "groupcode", "trans_code", "error_code"]


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tps_samples")


def late_tps_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples arriving behind a 10-second event-time watermark, after their window closed."""
    flagged = traffic.with_lateness(_samples(spark, root))
    return flagged.where("late").select("sample_id", "event_ms", "arrival_ts", "watermark_ms", "window_end")


def tumbling_tps_sums(spark: SparkSession, root: str) -> DataFrame:
    """Traffic sums per system, group, transaction and error code in 5-minute event-time windows."""
    return tumbling_sums(spark, root)


def multi_resolution_tps_sums(spark: SparkSession, root: str) -> DataFrame:
    """The same traffic sums at 5 and 15 minutes, the coarse ones built from the fine ones."""
    five = tumbling_sums(spark, root)
    fifteen = traffic.coarser(five, 900_000)
    cols = [*SUM_KEYS, F.col("window_size").cast("int").alias("window_size"), "window_start", "window_end",
            "total_tps"]
    return five.select(*cols).unionByName(fifteen.select(*cols))


def sliding_tps(spark: SparkSession, root: str) -> DataFrame:
    """Count and traffic sum per service in 150-second arrival windows every 60 seconds."""
    return traffic.sliding(_samples(spark, root))


def trimmed_sliding_tps(spark: SparkSession, root: str) -> DataFrame:
    """Sliding arrival windows keeping samples whose record time is in the settled first minute."""
    return traffic.trimmed_sliding(_samples(spark, root))


def event_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Record times parsed from local text, with display form and skew against event time."""
    return traffic.event_times(_samples(spark, root))


def error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Processed and failed sample counts per service."""
    return traffic.error_counts(_samples(spark, root))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_series(_samples(spark, root))


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median, deviation, skewness and kurtosis of each service's 5-minute series."""
    return stats.profile(_series(spark, root), SERVICE)


def normality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each service's 5-minute series looks normal, by sample size."""
    return stats.normality(series_profile(spark, root), SERVICE)


def slot_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample deviation and count per service and local hour."""
    return stats.slot_baselines(_series(spark, root), SERVICE)


def slot_baseline_json(spark: SparkSession, root: str) -> DataFrame:
    """Each service's hourly baselines as one JSON object keyed by slot."""
    return stats.baseline_json(slot_baselines(spark, root), SERVICE)


def tps_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of each service's 5-minute series."""
    return stats.quartiles(_series(spark, root), SERVICE)


def quartiles_json(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of each service's slot-to-mean map, as JSON."""
    base = slot_baselines(spark, root).groupBy(*SERVICE).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "avg_tps_win"))).alias("slot_means"))
    return stats.quartiles_json(base, SERVICE, "slot_means")


def approx_tps_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles of each service's series with bounded rank error."""
    return stats.approx_quartiles(_series(spark, root), SERVICE)


def peak_tps_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each service's peak 5-minute traffic and every window reaching it."""
    peaks = stats.peak_rows(_series(spark, root), SERVICE)
    return peaks.select(*SERVICE, "window_start", "peak")


def worst_excess_run(spark: SparkSession, root: str) -> DataFrame:
    """Per service, the run of adjacent windows with the largest traffic above the service mean."""
    series = _series(spark, root)
    excess = series.withColumn("excess", F.col("value") - F.avg("value").over(Window.partitionBy(*SERVICE)))
    return stats.best_run(excess, SERVICE, "window_start", "excess")


def baseline_deviation_windows(spark: SparkSession, root: str, split: str = "2026-03-09 00:00:00") -> DataFrame:
    """Second-week windows above their first-week hourly baseline by three deviations."""
    series = _series(spark, root)
    cut = utc_instant(split)
    base = stats.slot_baselines(series.where(F.col("window_start") < cut), SERVICE)
    later = series.where(F.col("window_start") >= cut).withColumn("slot", local_hour_slot(F.col("window_start")))
    joined = later.join(base, [*SERVICE, "slot"])
    kept = joined.where((F.col("stddev_tps_win") > 0)
                        & (F.col("value") > F.col("avg_tps_win") + 3 * F.col("stddev_tps_win")))
    return kept.select(*SERVICE, "window_start", "slot", "value", F.col("avg_tps_win").alias("mean"),
                       F.col("stddev_tps_win").alias("deviation"),
                       ((F.col("value") - F.col("avg_tps_win")) / F.col("stddev_tps_win")).alias("z"))


# Equivalent SQL (DuckDB dialect, tables as views, session time zone UTC).
_SERIES_SQL = """
WITH series AS (
  SELECT syscode, groupcode, make_timestamp((event_ms - event_ms % 300000) * 1000) AS window_start,
         CAST(coalesce(sum(tps_60), 0) AS DOUBLE) AS value
  FROM tps_samples GROUP BY 1, 2, 3
)"""

ERROR_COUNTS_SQL = """
SELECT syscode, groupcode, count(*) AS processed,
  count(*) FILTER (WHERE dimension.error_code IS NOT NULL AND dimension.error_code <> '0000') AS errors,
  (count(*) FILTER (WHERE dimension.error_code IS NOT NULL AND dimension.error_code <> '0000'))::DOUBLE / count(*)
    AS error_share
FROM tps_samples GROUP BY 1, 2
"""

SLIDING_TPS_SQL = """
WITH a AS (SELECT *, epoch_ms(arrival_ts) AS t FROM tps_samples),
w AS (SELECT a.*, (t - t % 60000) - k * 60000 AS s FROM a, unnest([0, 1, 2]) AS u(k))
SELECT syscode, groupcode, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 150000) * 1000) AS window_end,
       count(*) AS samples, coalesce(sum(tps_60), 0) AS tps_sum
FROM w WHERE t >= s AND t < s + 150000 GROUP BY 1, 2, 3, 4
"""

TRIMMED_SLIDING_TPS_SQL = """
WITH a AS (
  SELECT *, epoch_ms(arrival_ts) AS t,
    epoch_ms(try_strptime(dctime, '%Y%m%d%H%M%S')) - 8 * 3600000 AS rec
  FROM tps_samples WHERE regexp_full_match(dctime, '[0-9]{14}')),
w AS (SELECT a.*, (t - t % 60000) - k * 60000 AS s FROM a, unnest([0, 1, 2]) AS u(k))
SELECT syscode, groupcode, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 150000) * 1000) AS window_end,
       count(*) AS samples, coalesce(sum(tps_60), 0) AS tps_sum
FROM w WHERE rec IS NOT NULL AND t >= s AND t < s + 150000 AND rec >= s AND rec < s + 60000
GROUP BY 1, 2, 3, 4
"""

EVENT_TIME_PARSE_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM tps_samples),
p AS (SELECT *, CASE WHEN regexp_full_match(dctime, '[0-9]{14}')
                     THEN try_strptime(dctime, '%Y%m%d%H%M%S') - INTERVAL 8 HOUR END AS rec FROM d)
SELECT sample_id, dctime, rec AS record_ts, strftime(rec + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS record_local,
       make_timestamp(event_ms * 1000) AS event_ts, event_ms - epoch_ms(rec) AS skew_ms
FROM p
"""

_PROFILE_SQL = _SERIES_SQL + """,
m AS (SELECT syscode, groupcode, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median
      FROM series GROUP BY 1, 2),
c AS (SELECT s.syscode, s.groupcode, avg(power(value - mean, 2)) AS m2, avg(power(value - mean, 3)) AS m3,
             avg(power(value - mean, 4)) AS m4
      FROM series s JOIN m USING (syscode, groupcode) GROUP BY 1, 2),
profile AS (SELECT syscode, groupcode, n, mean, median, sqrt(m2) AS sd,
  CASE WHEN m2 = 0 THEN 0 ELSE m3 / power(m2, 1.5) END AS skewness,
  CASE WHEN m2 = 0 THEN 0 ELSE m4 / power(m2, 2) - 3 END AS kurtosis
  FROM m JOIN c USING (syscode, groupcode))"""

SERIES_PROFILE_SQL = _PROFILE_SQL + " SELECT * FROM profile"

NORMALITY_VERDICTS_SQL = _PROFILE_SQL + """
SELECT syscode, groupcode, n, n * power(skewness, 2) / 6 + n * power(kurtosis, 2) / 24 AS statistic,
  CASE WHEN n < 30 THEN false WHEN sd = 0 THEN true
       WHEN n < 50 THEN abs(mean - median) / sd < 0.1 AND abs(skewness) < 0.5 AND abs(kurtosis) < 1
       ELSE n * power(skewness, 2) / 6 + n * power(kurtosis, 2) / 24 < 5.991 END AS normal
FROM profile
"""

SLOT_BASELINES_SQL = _SERIES_SQL + """
SELECT syscode, groupcode, strftime(window_start + INTERVAL 8 HOUR, '%H') AS slot, avg(value) AS avg_tps_win,
       stddev_samp(value) AS stddev_tps_win, count(value) AS sample_cnt_win
FROM series GROUP BY 1, 2, 3
"""

TPS_QUARTILES_SQL = _SERIES_SQL + """
SELECT syscode, groupcode, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
       quantile_cont(value, 0.75) AS q3
FROM series GROUP BY 1, 2
"""

PEAK_TPS_WINDOWS_SQL = _SERIES_SQL + """
SELECT syscode, groupcode, window_start, value AS peak FROM (
  SELECT *, max(value) OVER (PARTITION BY syscode, groupcode) AS mx FROM series) WHERE value = mx
"""

BASELINE_DEVIATION_WINDOWS_SQL = _SERIES_SQL + """,
b AS (SELECT syscode, groupcode, strftime(window_start + INTERVAL 8 HOUR, '%H') AS slot, avg(value) AS mean,
             stddev_samp(value) AS deviation
      FROM series WHERE window_start < TIMESTAMP '2026-03-09 00:00:00' GROUP BY 1, 2, 3)
SELECT s.syscode, s.groupcode, s.window_start, b.slot, s.value, b.mean, b.deviation,
       (s.value - b.mean) / b.deviation AS z
FROM series s JOIN b ON s.syscode = b.syscode AND s.groupcode = b.groupcode
  AND strftime(s.window_start + INTERVAL 8 HOUR, '%H') = b.slot
WHERE s.window_start >= TIMESTAMP '2026-03-09 00:00:00' AND b.deviation > 0 AND s.value > b.mean + 3 * b.deviation
"""

_LATENESS_SQL = """
g AS (SELECT arrival_ts, sample_id, max(event_ms) AS e FROM tps_samples GROUP BY 1, 2),
w AS (SELECT arrival_ts, sample_id,
             max(e) OVER (ORDER BY arrival_ts, sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000
               AS watermark_ms FROM g),
f AS (SELECT s.*, w.watermark_ms, s.event_ms - s.event_ms % 300000 + 300000 AS window_end
      FROM tps_samples s JOIN w USING (arrival_ts, sample_id))"""

LATE_TPS_SAMPLES_SQL = f"""
WITH {_LATENESS_SQL}
SELECT sample_id, event_ms, arrival_ts, watermark_ms, window_end FROM f WHERE window_end <= watermark_ms
"""

_TUMBLING_SQL = f"""
WITH {_LATENESS_SQL},
five AS (SELECT syscode, groupcode, dimension.trans_code AS trans_code, dimension.error_code AS error_code,
                window_end - 300000 AS window_start, window_end, CAST(coalesce(sum(tps_60), 0) AS BIGINT) AS total_tps,
                300 AS window_size
         FROM f WHERE watermark_ms IS NULL OR window_end > watermark_ms GROUP BY 1, 2, 3, 4, 5, 6)"""

TUMBLING_TPS_SUMS_SQL = _TUMBLING_SQL + " SELECT * FROM five"

MULTI_RESOLUTION_TPS_SUMS_SQL = _TUMBLING_SQL + """
SELECT syscode, groupcode, trans_code, error_code, window_size, window_start, window_end, total_tps FROM five
UNION ALL
SELECT syscode, groupcode, trans_code, error_code, 900, window_start - window_start % 900000,
       window_start - window_start % 900000 + 900000, CAST(sum(total_tps) AS BIGINT)
FROM five GROUP BY 1, 2, 3, 4, 6, 7
"""

THRESHOLD_BREACHES_ASOF_SQL = _TUMBLING_SQL + """,
t AS (SELECT * FROM five WHERE syscode IS NOT NULL AND groupcode IS NOT NULL AND error_code IS NOT NULL),
r AS (SELECT DISTINCT ON (rule_id) * FROM threshold_rules WHERE first_dim IS NOT NULL),
j AS (SELECT t.*, r.rule_id, r.threshold,
             row_number() OVER (PARTITION BY t.syscode, t.groupcode, t.trans_code, t.error_code, t.window_start
                                ORDER BY r.received_at DESC, r.rule_id DESC) AS rn
      FROM t JOIN r ON r.syscode = t.syscode AND r.groupcode = t.groupcode AND r.first_dim = t.error_code
                   AND epoch_ms(r.received_at) <= t.window_end)
SELECT syscode, groupcode, trans_code, error_code, window_start, window_end, total_tps, rule_id, threshold,
       coalesce(threshold IS NOT NULL AND total_tps >= threshold, false) AS breach
FROM j WHERE rn = 1
"""

