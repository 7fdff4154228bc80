"""KPI document jobs: slices, per-minute sums and weighted means, top minutes, drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlake.operators import kpi, search
from alarmlake.sources.tables import read_table

DEFAULT_SLICES = [("SYS90000001", "0001", "TOTAL"), ("SYS90000001", "0003", "TOTAL")]


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kpi_records")


def kpi_series(spark: SparkSession, root: str, syscode: str = "SYS90000001", groupcode: str = "0001",
               dimcont: str = "TOTAL") -> DataFrame:
    """One service slice's per-minute KPI series, every matching document."""
    return kpi.series(_records(spark, root), syscode, groupcode, dimcont)


def minute_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each document's 12-character minute key."""
    return _records(spark, root).select("doc_id", "dctime", kpi.minute_key().alias("minute_key"))


def kpi_sums_by_minute(spark: SparkSession, root: str, slices=DEFAULT_SLICES) -> DataFrame:
    """Per-minute sums of the three measures over several slices combined."""
    return kpi.sums_by_minute(kpi.slices_union(_records(spark, root), slices))


def weighted_kpis_by_minute(spark: SparkSession, root: str, slices=DEFAULT_SLICES) -> DataFrame:
    """Per-minute traffic-weighted latency and success rate over several slices combined."""
    return kpi.weighted_by_minute(kpi.slices_union(_records(spark, root), slices))


def kpi_top3_summed(spark: SparkSession, root: str) -> DataFrame:
    """The three top minutes for each summed measure."""
    return kpi.top_per_measure(kpi_sums_by_minute(spark, root), ["sum_tps_60", "sum_avg_time", "sum_succrate_60"])


def kpi_top3_weighted(spark: SparkSession, root: str) -> DataFrame:
    """The KPI report: slices merged, weighted by traffic, top 3 minutes per measure."""
    return kpi.top_per_measure(weighted_kpis_by_minute(spark, root), ["total_tps", "avg_time_w", "succrate_w"])


def channel_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and minute: totals, peaks and traffic-weighted means across services."""
    return kpi.channel_kpis(_records(spark, root))


def drill_down_kpis(spark: SparkSession, root: str, syscode: str = "SYS90000001", by: str = "channel_code",
                    rolled_up: str = "pro_cod") -> DataFrame:
    """One service's documents broken down by one dimension with another rolled up."""
    rows = kpi.drill_down(_records(spark, root), syscode, by, rolled_up)
    return rows.select("doc_id", "syscode", "groupcode", "dimension.channel_code", "dimension.pro_cod",
                       "dimension.trans_code", "dctime", F.col("tps_60").cast("double"))


def dimension_slice_kpis(spark: SparkSession, root: str, syscode: str = "SYS90000001", dim: str = "channel_code",
                         value: str = "MB01", other: str | None = "pro_cod", other_value: str | None = "TOTAL") -> DataFrame:
    """One service's documents filtered on run-time dimensions."""
    rows = kpi.dimension_slice(_records(spark, root), syscode, dim, value, other, other_value)
    return rows.select("doc_id", "groupcode", "dimension.channel_code", "dimension.pro_cod", "dimension.trans_code",
                       "dctime", *[F.col(m).cast("double") for m in kpi.MEASURES])


def dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct transaction codes within a rolled-up slice of one service, with counts."""
    return kpi.dimension_values(_records(spark, root), "SYS90000001",
                                {"channel_code": "TOTAL", "pro_cod": "TOTAL"}, "trans_code")


def term_filter_kpis(spark: SparkSession, root: str, field: str = "dimension.channel_code",
                     value: str = "MB01") -> DataFrame:
    """Exact match on a nested dimension field."""
    rows = search.term(_records(spark, root), field, value)
    return rows.select("doc_id", "syscode", "groupcode", "dimension.channel_code", "dctime")


def terms_filter_kpis(spark: SparkSession, root: str, field: str = "dimension.pro_cod",
                      values=("P110", "P310", "TOTAL")) -> DataFrame:
    """Membership of a nested dimension field in a list of values."""
    rows = search.terms(_records(spark, root), field, list(values))
    return rows.select("doc_id", "syscode", "dimension.pro_cod", "dctime")


def count_by_service(spark: SparkSession, root: str) -> DataFrame:
    """KPI documents per system and group."""
    return kpi.count_by(_records(spark, root), ["syscode", "groupcode"])


# Equivalent SQL (DuckDB dialect, tables as views) stating what the jobs above return.
KPI_SERIES_SQL = """
SELECT doc_id, dctime, CAST(tps_60 AS DOUBLE) AS tps_60, CAST(avg_time AS DOUBLE) AS avg_time,
       CAST(sys_succrate_60 AS DOUBLE) AS sys_succrate_60
FROM kpi_records WHERE syscode = 'SYS90000001' AND groupcode = '0001' AND dimcont = 'TOTAL'
"""

MINUTE_KEYS_SQL = "SELECT doc_id, dctime, substring(dctime, 1, 12) AS minute_key FROM kpi_records"

_SLICES_SQL = """
WITH s AS (
  SELECT * FROM kpi_records WHERE syscode = 'SYS90000001' AND groupcode = '0001' AND dimcont = 'TOTAL'
  UNION ALL
  SELECT * FROM kpi_records WHERE syscode = 'SYS90000001' AND groupcode = '0003' AND dimcont = 'TOTAL'
)"""

KPI_SUMS_BY_MINUTE_SQL = _SLICES_SQL + """
SELECT substring(dctime, 1, 12) AS minute_key, sum(coalesce(tps_60, 0)) AS sum_tps_60,
       sum(coalesce(avg_time, 0)) AS sum_avg_time, sum(coalesce(sys_succrate_60, 0)) AS sum_succrate_60
FROM s GROUP BY 1
"""

WEIGHTED_KPIS_BY_MINUTE_SQL = _SLICES_SQL + """
SELECT substring(dctime, 1, 12) AS minute_key, sum(coalesce(tps_60, 0)) AS total_tps,
  CASE WHEN sum(coalesce(tps_60, 0)) > 0
       THEN sum(coalesce(tps_60, 0) * coalesce(avg_time, 0)) / sum(coalesce(tps_60, 0)) ELSE 0 END AS avg_time_w,
  CASE WHEN sum(coalesce(tps_60, 0)) > 0
       THEN sum(coalesce(tps_60, 0) * coalesce(sys_succrate_60, 0)) / sum(coalesce(tps_60, 0)) ELSE 0 END AS succrate_w
FROM s GROUP BY 1
"""


def _top3_sql(base: str, measures: list[str]) -> str:
    longs = " UNION ALL ".join(f"SELECT '{m}' AS measure, minute_key, {m} AS value FROM b" for m in measures)
    return f"""
WITH b AS ({base}), l AS ({longs}),
r AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC, minute_key ASC NULLS LAST) AS rank FROM l)
SELECT measure, CAST(rank AS INTEGER) AS rank, minute_key, value FROM r WHERE rank <= 3
"""


KPI_TOP3_SUMMED_SQL = _top3_sql(KPI_SUMS_BY_MINUTE_SQL, ["sum_tps_60", "sum_avg_time", "sum_succrate_60"])
KPI_TOP3_WEIGHTED_SQL = _top3_sql(WEIGHTED_KPIS_BY_MINUTE_SQL, ["total_tps", "avg_time_w", "succrate_w"])

CHANNEL_KPIS_SQL = """
SELECT dimension.channel_code AS channel_code, substring(dctime, 1, 12) AS minute_key, count(*) AS docs,
  sum(coalesce(tps_60, 0)) AS total_tps, max(tps_60) AS max_tps, max(avg_time) AS max_avg_time,
  CASE WHEN sum(coalesce(tps_60, 0)) > 0
       THEN sum(coalesce(tps_60, 0) * coalesce(avg_time, 0)) / sum(coalesce(tps_60, 0)) ELSE 0 END AS avg_time_w,
  CASE WHEN sum(coalesce(tps_60, 0)) > 0
       THEN sum(coalesce(tps_60, 0) * coalesce(sys_succrate_60, 0)) / sum(coalesce(tps_60, 0)) ELSE 0 END AS succrate_w
FROM kpi_records
WHERE dimcode = 'channelCode' AND dimension.pro_cod = 'TOTAL' AND dimension.trans_code = 'TOTAL'
  AND dimension.channel_code IS NOT NULL AND dimension.channel_code <> 'TOTAL'
GROUP BY 1, 2
"""

DRILL_DOWN_KPIS_SQL = """
SELECT doc_id, syscode, groupcode, dimension.channel_code AS channel_code, dimension.pro_cod AS pro_cod,
       dimension.trans_code AS trans_code, dctime, CAST(tps_60 AS DOUBLE) AS tps_60
FROM kpi_records
WHERE syscode = 'SYS90000001' AND dimension.pro_cod = 'TOTAL' AND dimension.channel_code IS DISTINCT FROM 'TOTAL'
"""

DIMENSION_SLICE_KPIS_SQL = """
SELECT doc_id, groupcode, dimension.channel_code AS channel_code, dimension.pro_cod AS pro_cod,
       dimension.trans_code AS trans_code, dctime, CAST(tps_60 AS DOUBLE) AS tps_60,
       CAST(avg_time AS DOUBLE) AS avg_time, CAST(sys_succrate_60 AS DOUBLE) AS sys_succrate_60
FROM kpi_records
WHERE syscode = 'SYS90000001' AND dimension.channel_code = 'MB01' AND dimension.pro_cod = 'TOTAL'
"""

DIMENSION_VALUES_SQL = """
SELECT dimension.trans_code AS value, count(*) AS docs FROM kpi_records
WHERE syscode = 'SYS90000001' AND dimension.channel_code = 'TOTAL' AND dimension.pro_cod = 'TOTAL'
  AND dimension.trans_code IS NOT NULL
GROUP BY 1
"""

TERM_FILTER_KPIS_SQL = """
SELECT doc_id, syscode, groupcode, dimension.channel_code AS channel_code, dctime
FROM kpi_records WHERE dimension.channel_code = 'MB01'
"""

TERMS_FILTER_KPIS_SQL = """
SELECT doc_id, syscode, dimension.pro_cod AS pro_cod, dctime
FROM kpi_records WHERE dimension.pro_cod IN ('P110', 'P310', 'TOTAL')
"""

COUNT_BY_SERVICE_SQL = "SELECT syscode, groupcode, count(*) AS docs FROM kpi_records GROUP BY 1, 2"
