"""Each job whose result SQL can state is compared with its reference statement in DuckDB."""

import pytest

from streamrelay.plans import archive, checkpoints, delivery, live, metrics, offsets, planning, relay, utilization
from tests.compare import diff, duck_rows, rows_of

CASES = [
    (relay.commit_group_offsets, relay.COMMIT_GROUP_OFFSETS_SQL),
    (archive.archive_dedup, archive.ARCHIVE_DEDUP_SQL),
    (archive.size_guard_split, archive.SIZE_GUARD_SQL),
    (archive.value_quality_report, archive.VALUE_QUALITY_SQL),
    (archive.repeated_payloads, archive.REPEATED_PAYLOADS_SQL),
    (archive.retention_filter, archive.RETENTION_FILTER_SQL),
    (archive.retention_expiry_report, archive.RETENTION_EXPIRY_SQL),
    (archive.timestamp_anomalies, archive.TIMESTAMP_ANOMALIES_SQL),
    (archive.late_records_report, archive.LATE_RECORDS_SQL),
    (archive.traffic_gaps, archive.TRAFFIC_GAPS_SQL),
    (archive.daily_topic_summary, archive.DAILY_TOPIC_SUMMARY_SQL),
    (archive.hot_keys_topk, archive.HOT_KEYS_SQL),
    (archive.partition_skew_report, archive.PARTITION_SKEW_SQL),
    (archive.message_size_histogram, archive.SIZE_HISTOGRAM_SQL),
    (archive.throughput_windows, archive.THROUGHPUT_WINDOWS_SQL),
    (archive.throughput_sliding_windows, archive.THROUGHPUT_SLIDING_SQL),
    (archive.throughput_anomalies, archive.THROUGHPUT_ANOMALIES_SQL),
    (offsets.consumer_lag, offsets.CONSUMER_LAG_SQL),
    (live.consumer_lag_stream, offsets.CONSUMER_LAG_SQL),
    (offsets.starting_positions, offsets.STARTING_POSITIONS_SQL),
    (offsets.catch_up_requirement, offsets.CATCH_UP_SQL),
    (offsets.lag_over_time, offsets.LAG_OVER_TIME_SQL),
    (offsets.stalled_consumers, offsets.STALLED_SQL),
    (offsets.offset_commit_regressions, offsets.REGRESSIONS_SQL),
    (offsets.commit_validity_audit, offsets.COMMIT_VALIDITY_SQL),
    (offsets.positions_as_of, offsets.POSITIONS_AS_OF_SQL),
    (offsets.merge_group_offsets, offsets.MERGE_GROUP_OFFSETS_SQL),
    (offsets.relay_job_lag, offsets.RELAY_JOB_LAG_SQL),
    (checkpoints.checkpoint_health, checkpoints.CHECKPOINT_HEALTH_SQL),
    (checkpoints.checkpoint_failure_streaks, checkpoints.FAILURE_STREAKS_SQL),
    (checkpoints.checkpoint_timing_audit, checkpoints.TIMING_AUDIT_SQL),
    (checkpoints.checkpoint_size_trend, checkpoints.SIZE_TREND_SQL),
    (checkpoints.checkpoint_duration_model, checkpoints.DURATION_MODEL_SQL),
    (checkpoints.failure_reason_summary, checkpoints.FAILURE_REASONS_SQL),
    (checkpoints.restore_point_as_of, checkpoints.RESTORE_POINT_SQL),
    (checkpoints.restart_exposure, checkpoints.RESTART_EXPOSURE_SQL),
    (live.keyed_state_table, live.KEYED_STATE_SQL),
    (live.load_run_report, live.LOAD_RUN_SQL),
    (live.stalled_group_alarms, live.STALLED_GROUP_SQL),
    (planning.job_capacity_plan, planning.JOB_CAPACITY_SQL),
    (planning.partition_rebalance_plan, planning.PARTITION_REBALANCE_SQL),
    (planning.topic_storage_plan, planning.TOPIC_STORAGE_SQL),
    (planning.restore_topics, planning.RESTORE_TOPICS_SQL),
    (metrics.metric_rollup_5m, metrics.ROLLUP_SQL),
    (metrics.counter_rates, metrics.COUNTER_RATES_SQL),
    (metrics.latest_metric_values, metrics.LATEST_VALUES_SQL),
    (metrics.metric_series_cardinality, metrics.CARDINALITY_SQL),
    (metrics.restart_count_from_uptime, metrics.RESTARTS_SQL),
    (utilization.utilization_bands, utilization.UTILIZATION_BANDS_SQL),
    (live.utilization_bands_stream, utilization.UTILIZATION_BANDS_SQL),
    (utilization.scaling_recommendation, utilization.SCALING_SQL),
    (utilization.true_processing_rate, utilization.TRUE_RATE_SQL),
    (utilization.backpressure_report, utilization.BACKPRESSURE_SQL),
    (utilization.job_health_summary, utilization.JOB_HEALTH_SQL),
    (delivery.delivery_report, delivery.DELIVERY_REPORT_SQL),
    (live.delivery_report_stream, delivery.DELIVERY_REPORT_SQL),
    (delivery.lost_after_ack, delivery.LOST_AFTER_ACK_SQL),
    (delivery.ambiguous_deliveries, delivery.AMBIGUOUS_SQL),
    (delivery.producer_error_summary, delivery.ERROR_SUMMARY_SQL),
    (delivery.producer_retry_chains, delivery.RETRY_CHAINS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    got = rows_of(job(spark, folder))
    want = duck_rows(folder, sql)
    assert got == want, diff(got, want)
