"""Jobs compared with their equivalent SQL run in DuckDB."""

import pytest

from alarmlake.plans import alarms, kpi, patterns, products, traffic
from tests.conftest import assert_same
from tests.oracle import run_sql

CASES = [
    (kpi.kpi_series, kpi.KPI_SERIES_SQL),
    (kpi.minute_keys, kpi.MINUTE_KEYS_SQL),
    (kpi.kpi_sums_by_minute, kpi.KPI_SUMS_BY_MINUTE_SQL),
    (kpi.weighted_kpis_by_minute, kpi.WEIGHTED_KPIS_BY_MINUTE_SQL),
    (kpi.kpi_top3_summed, kpi.KPI_TOP3_SUMMED_SQL),
    (kpi.kpi_top3_weighted, kpi.KPI_TOP3_WEIGHTED_SQL),
    (kpi.channel_kpis, kpi.CHANNEL_KPIS_SQL),
    (kpi.drill_down_kpis, kpi.DRILL_DOWN_KPIS_SQL),
    (kpi.dimension_slice_kpis, kpi.DIMENSION_SLICE_KPIS_SQL),
    (kpi.dimension_values, kpi.DIMENSION_VALUES_SQL),
    (kpi.term_filter_kpis, kpi.TERM_FILTER_KPIS_SQL),
    (kpi.terms_filter_kpis, kpi.TERMS_FILTER_KPIS_SQL),
    (kpi.count_by_service, kpi.COUNT_BY_SERVICE_SQL),
    (products.match_all_products, products.MATCH_ALL_PRODUCTS_SQL),
    (products.get_products_by_id, products.GET_PRODUCTS_BY_ID_SQL),
    (products.max_product_price, products.MAX_PRODUCT_PRICE_SQL),
    (products.sort_products_by_price, products.SORT_PRODUCTS_BY_PRICE_SQL),
    (products.page_products, products.PAGE_PRODUCTS_SQL),
    (products.price_range_products, products.PRICE_RANGE_PRODUCTS_SQL),
    (products.top_categories, products.TOP_CATEGORIES_SQL),
    (products.rounded_average_sql, products.ROUNDED_AVERAGE_ORACLE_SQL),
    (products.delete_products, products.DELETE_PRODUCTS_SQL),
    (products.delete_matching_products, products.DELETE_MATCHING_PRODUCTS_SQL),
    (products.upsert_products, products.UPSERT_PRODUCTS_SQL),
    (products.patch_products, products.PATCH_PRODUCTS_SQL),
    (traffic.error_counts, traffic.ERROR_COUNTS_SQL),
    (traffic.sliding_tps, traffic.SLIDING_TPS_SQL),
    (traffic.trimmed_sliding_tps, traffic.TRIMMED_SLIDING_TPS_SQL),
    (traffic.event_time_parse, traffic.EVENT_TIME_PARSE_SQL),
    (traffic.series_profile, traffic.SERIES_PROFILE_SQL),
    (traffic.slot_baselines, traffic.SLOT_BASELINES_SQL),
    (traffic.tps_quartiles, traffic.TPS_QUARTILES_SQL),
    (traffic.peak_tps_windows, traffic.PEAK_TPS_WINDOWS_SQL),
    (traffic.baseline_deviation_windows, traffic.BASELINE_DEVIATION_WINDOWS_SQL),
    (traffic.late_tps_samples, traffic.LATE_TPS_SAMPLES_SQL),
    (traffic.tumbling_tps_sums, traffic.TUMBLING_TPS_SUMS_SQL),
    (traffic.multi_resolution_tps_sums, traffic.MULTI_RESOLUTION_TPS_SUMS_SQL),
    (alarms.threshold_breaches_asof, traffic.THRESHOLD_BREACHES_ASOF_SQL),
    (alarms.alarm_lifecycle, alarms.ALARM_LIFECYCLE_SQL),
    (alarms.alarm_state_changes, alarms.ALARM_STATE_CHANGES_SQL),
    (alarms.route_alarms_by_rule, alarms.ROUTE_ALARMS_BY_RULE_SQL),
    (alarms.escalate_sustained, alarms.ESCALATE_SUSTAINED_SQL),
    (alarms.consumer_lag, alarms.CONSUMER_LAG_SQL),
    (patterns.consecutive_login_failures, patterns.CONSECUTIVE_LOGIN_FAILURES_SQL),
    (patterns.login_failure_alerts, patterns.LOGIN_FAILURE_ALERTS_SQL),
    (patterns.login_failure_timeouts, patterns.LOGIN_FAILURE_TIMEOUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    df = job(spark, root)
    assert_same(df, run_sql(root, sql), df.columns)
