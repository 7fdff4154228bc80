from alarmlake.plans import alarms, traffic
from tests import models
from tests.conftest import assert_same, rows_of


def test_match_service_thresholds(spark, root):
    expected = models.match_service_thresholds(rows_of(root, "metric_messages"), rows_of(root, "threshold_rules"))
    assert_same(alarms.match_service_thresholds(spark, root), expected)


def test_alarmed_details(spark, root):
    expected = models.alarmed_details(rows_of(root, "metric_messages"), rows_of(root, "threshold_rules"))
    assert_same(alarms.alarmed_details(spark, root), expected)


def test_total_driven_alarms(spark, root):
    expected = models.total_driven_alarms(rows_of(root, "metric_messages"), rows_of(root, "threshold_rules"))
    assert_same(alarms.total_driven_alarms(spark, root), expected)


def test_late_tps_samples(spark, root):
    flags = models.late_flags(rows_of(root, "tps_samples"))
    expected = [{"sample_id": s["sample_id"], "event_ms": s["event_ms"], "watermark_ms": wm, "window_end": we}
                for s, wm, we, late in flags if late]
    assert_same(traffic.late_tps_samples(spark, root), expected, ["sample_id", "event_ms", "watermark_ms", "window_end"])


def test_tumbling_tps_sums(spark, root):
    assert_same(traffic.tumbling_tps_sums(spark, root), models.tumbling(rows_of(root, "tps_samples")))


def test_threshold_breaches_asof(spark, root):
    expected = models.threshold_breaches(rows_of(root, "tps_samples"), rows_of(root, "threshold_rules"))
    assert_same(alarms.threshold_breaches_asof(spark, root), expected)
