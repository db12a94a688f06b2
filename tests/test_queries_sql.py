"""Every job with reference SQL is compared with DuckDB running that SQL over the same tables:
the small scale factor and the copy of the tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from oracle import assert_same
from sluice.plans import cdc, messages, orders, revenue, security, sensors, streams, text, traffic, violations, visits

CASES = [
    (orders, "order_decode", "ORDER_DECODE_SQL"),
    (orders, "order_tumble_totals", "ORDER_TUMBLE_SQL"),
    (orders, "order_late_updates", "ORDER_LATE_UPDATES_SQL"),
    (orders, "order_late_split", "ORDER_LATE_SPLIT_SQL"),
    (orders, "order_window_report", "ORDER_WINDOW_REPORT_SQL"),
    (orders, "order_hop_totals", "ORDER_HOP_SQL"),
    (streams, "order_keyed_sum", "KEYED_SUM_SQL"),
    (streams, "order_timer_totals_stream", "TIMER_TOTALS_SQL"),
    (streams, "sensor_expiring_sum_stream", "EXPIRING_STREAM_SQL"),
    (streams, "sensor_latest_table", "LATEST_SQL"),
    (streams, "order_late_split_stream", "LATE_SPLIT_STREAM_SQL"),
    (streams, "order_late_updates_stream", "LATE_UPDATES_STREAM_SQL"),
    (orders, "order_timer_totals", "ORDER_TIMER_SQL"),
    (orders, "order_json_encode", "ORDER_JSON_SQL"),
    (orders, "order_pay_union", "ORDER_PAY_UNION_SQL"),
    (streams, "order_exactly_once_copy", "ORDER_COPY_SQL"),
    (security, "pay_decode", "PAY_DECODE_SQL"),
    (security, "order_pay_matches", "ORDER_PAY_MATCHES_SQL"),
    (security, "unpaid_order_timeouts", "UNPAID_TIMEOUTS_SQL"),
    (security, "pay_messages_forward", "PAY_FORWARD_SQL"),
    (security, "failed_login_triples", "FAILED_LOGIN_TRIPLES_SQL"),
    (security, "failed_login_spans", "FAILED_LOGIN_SPANS_SQL"),
    (security, "login_fail_spans_any", "LOGIN_FAIL_SPANS_SQL"),
    (security, "login_fail_longest_spans", "LOGIN_FAIL_LONGEST_SQL"),
    (security, "card_location_change", "CARD_LOCATION_CHANGE_SQL"),
    (security, "daily_alert_summary", "DAILY_ALERT_SUMMARY_SQL"),
    (security, "login_breach_suspects", "LOGIN_BREACHES_SQL"),
    (security, "payment_funnel_daily", "PAYMENT_FUNNEL_SQL"),
    (messages, "message_quality_daily", "MESSAGE_QUALITY_SQL"),
    (sensors, "sensor_alarm_episodes", "ALARM_EPISODES_SQL"),
    (revenue, "order_revenue_daily", "REVENUE_SQL"),
    (violations, "car_violation_record", "CAR_RECORD_SQL"),
    (cdc, "cdc_row_history", "CDC_HISTORY_SQL"),
    (text, "access_page_traffic", "PAGE_TRAFFIC_SQL"),
    (visits, "rule_matches", "RULE_MATCHES_SQL"),
    (visits, "visit_profile_final", "VISIT_PROFILE_SQL"),
    (visits, "visit_history_chunks", "HISTORY_CHUNKS_SQL"),
    (visits, "visit_running_counts", "RUNNING_COUNTS_SQL"),
    (streams, "page_success_copy", "PAGE_SUCCESS_SQL"),
    (sensors, "sensor_layers_job", "REPORT_SQL"),
    (sensors, "sensor_bronze_append", "LOAD_ROWS_SQL"),
    (sensors, "sensor_silver_clean", "SILVER_SQL"),
    (sensors, "sensor_gold_buckets", "GOLD_BUCKETS_SQL"),
    (sensors, "sensor_report", "REPORT_SQL"),
    (sensors, "sensor_alerts", "ALERTS_SQL"),
    (sensors, "sensor_high_with_max", "HIGH_WITH_MAX_SQL"),
    (sensors, "layer_row_counts", "LAYER_COUNTS_SQL"),
    (sensors, "bronze_as_of", "AS_OF_SQL"),
    (sensors, "bronze_pruned_scan", "PRUNED_SCAN_SQL"),
    (sensors, "sensor_profile", "PROFILE_SQL"),
    (sensors, "sensor_running_sum", "RUNNING_SUM_SQL"),
    (sensors, "sensor_previous_max", "PREVIOUS_MAX_SQL"),
    (sensors, "sensor_count_window_sum", "COUNT_WINDOW_SUM_SQL"),
    (sensors, "sensor_count_window_avg", "COUNT_WINDOW_AVG_SQL"),
    (sensors, "sensor_sum_changelog", "SUM_CHANGELOG_SQL"),
    (sensors, "sensor_event_sessions", "EVENT_SESSIONS_SQL"),
    (sensors, "sensor_ingest_sessions", "INGEST_SESSIONS_SQL"),
    (sensors, "sensor_ingest_tumble", "INGEST_TUMBLE_SQL"),
    (sensors, "sensor_ingest_hop", "INGEST_HOP_SQL"),
    (sensors, "sensor_expiring_sum", "EXPIRING_SUM_SQL"),
    (sensors, "sensor_route_even_odd", "ROUTE_SQL"),
    (streams, "sensor_resumable_totals", "RESUMABLE_TOTALS_SQL"),
    (streams, "sensor_hourly_files", "HOURLY_FILES_SQL"),
    (text, "word_count", "WORD_COUNT_SQL"),
    (text, "word_count_blocked", "WORD_COUNT_BLOCKED_SQL"),
    (text, "owner_item_pairs", "OWNER_ITEM_SQL"),
    (text, "access_log_parse", "ACCESS_LOG_SQL"),
    (text, "ip_hit_counts", "IP_HITS_SQL"),
    (text, "text_line_files", "TEXT_LINES_SQL"),
    (cdc, "cdc_feed_select", "CDC_FEED_SELECT_SQL"),
    (cdc, "cdc_retract_rows", "CDC_RETRACT_SQL"),
    (cdc, "cdc_current_rows", "CDC_CURRENT_SQL"),
    (streams, "cdc_mirror_upsert", "CDC_MIRROR_SQL"),
    (traffic, "sighting_decode", "SIGHTING_DECODE_SQL"),
    (traffic, "cloned_plate_violations", "CLONED_PLATES_SQL"),
    (traffic, "speeding_violations", "SPEEDING_SQL"),
    (traffic, "checkpoint_average_speed", "AVERAGE_SPEED_SQL"),
    (traffic, "sighting_enrich_static", "ENRICH_STATIC_SQL"),
    (streams, "sighting_enrich_fresh", "ENRICH_SQL"),
    (streams, "sighting_enrich_cached", "ENRICH_SQL"),
    (traffic, "road_area_counts", "ROAD_AREA_SQL"),
    (traffic, "speed_extremes", "SPEED_EXTREMES_SQL"),
    (traffic, "plate_hit_counts", "PLATE_HITS_SQL"),
    (traffic, "monitor_distinct_cars", "DISTINCT_CARS_SQL"),
    (traffic, "top_speed_sightings", "TOP_SPEED_SQL"),
    (traffic, "sighting_window_all", "WINDOW_ALL_SQL"),
    (traffic, "traffic_daily_violation_summary", "DAILY_VIOLATIONS_SQL"),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, module, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(module, job)(spark, data_dir), getattr(module, sql), data_dir)


@pytest.mark.parametrize("module,job,sql", [
    (sensors, "sensor_event_sessions", "EVENT_SESSIONS_SQL"),
    (sensors, "sensor_expiring_sum", "EXPIRING_SUM_SQL"),
    (sensors, "sensor_alarm_episodes", "ALARM_EPISODES_SQL"),
    (orders, "order_timer_totals", "ORDER_TIMER_SQL"),
    (security, "failed_login_triples", "FAILED_LOGIN_TRIPLES_SQL"),
    (security, "login_fail_spans_any", "LOGIN_FAIL_SPANS_SQL"),
    (visits, "visit_history_chunks", "HISTORY_CHUNKS_SQL"),
    (security, "order_pay_matches", "ORDER_PAY_MATCHES_SQL"),
    (security, "login_breach_suspects", "LOGIN_BREACHES_SQL"),
    (cdc, "cdc_row_history", "CDC_HISTORY_SQL"),
])
def test_keys_may_span_blocks(spark, data_root, module, job, sql):
    """Small inputs fit in one block; without merging of small partitions their keys are cut by several."""
    data_dir = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same(getattr(module, job)(spark, data_dir), getattr(module, sql), data_dir)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
