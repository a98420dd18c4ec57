"""Every named job, by name: a function of (session, folder holding the tables)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from thermohub.plans import classifier, devices, flows, streams, telemetry

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # message log reports
    "message_count": telemetry.message_count,
    "hourly_device_stats": telemetry.hourly_device_stats,
    "daily_fleet_summary": telemetry.daily_fleet_summary,
    "alert_rate_by_device_day": telemetry.alert_rate_by_device_day,
    "alert_episodes": telemetry.alert_episodes,
    "redelivered_messages": telemetry.redelivered_messages,
    "quarantine_reason_summary": telemetry.quarantine_reason_summary,
    "clock_skew_by_device": telemetry.clock_skew_by_device,
    "partition_load_profile": telemetry.partition_load_profile,
    "series_points": telemetry.series_points,
    "device_series": telemetry.device_series,
    "last_n_per_device": telemetry.last_n_per_device,
    "last_n_global": telemetry.last_n_global,
    "device_latest_reading": telemetry.device_latest_reading,
    "device_offline_gaps": telemetry.device_offline_gaps,
    "payload_parse": telemetry.payload_parse,
    "bad_record_quarantine": telemetry.bad_record_quarantine,
    "ttl_expiry": telemetry.ttl_expiry,
    "edge_message_routing": telemetry.edge_message_routing,
    "route_volume_by_destination": telemetry.route_volume_by_destination,
    "temperature_alert": telemetry.temperature_alert,
    "approx_distinct_devices_hourly": telemetry.approx_distinct_devices_hourly,
    "approx_temperature_quantiles": telemetry.approx_temperature_quantiles,
    "delivery_latency_quantiles": telemetry.delivery_latency_quantiles,
    "device_send_rate_check": telemetry.device_send_rate_check,
    "dialect_mix_by_device": telemetry.dialect_mix_by_device,
    "message_id_gaps": telemetry.message_id_gaps,
    "expired_message_summary": telemetry.expired_message_summary,
    "sensor_fault_readings": telemetry.sensor_fault_readings,
    "alert_property_mismatch": telemetry.alert_property_mismatch,
    "sensor_level_shifts": telemetry.sensor_level_shifts,
    # device logs
    "start_stop_gate": devices.start_stop_gate,
    "message_sequence": devices.message_sequence,
    "command_state_intervals": devices.command_state_intervals,
    "stop_command_check": devices.stop_command_check,
    "sensor_read_failure_rate": devices.sensor_read_failure_rate,
    "reading_replay_encode": devices.reading_replay_encode,
    # classifier
    "training_set_stage": classifier.training_set_stage,
    "model_version_comparison": classifier.model_version_comparison,
    "latest_model_lookup": classifier.latest_model_lookup,
    "score_with_latest_model": classifier.score_with_latest_model,
    "anomaly_rate_by_device_hour": classifier.anomaly_rate_by_device_hour,
    "edge_prediction_agreement": classifier.edge_prediction_agreement,
    "anomaly_model_training": classifier.anomaly_model_training,
    "continuous_training": classifier.continuous_training,
    "train_test_split": classifier.train_test_split,
    "logistic_fit": classifier.logistic_fit,
    "anomaly_predict": classifier.anomaly_predict,
    "model_accuracy": classifier.model_accuracy,
    "confusion_counts": classifier.confusion_counts,
    "per_class_report": classifier.per_class_report,
    "report_averages": classifier.report_averages,
    "evaluation_report": classifier.evaluation_report,
    "model_publish": classifier.model_publish,
    "maintenance_forecast": classifier.maintenance_forecast,
    "feature_drift_report": classifier.feature_drift_report,
    # streams
    "stream_message_count": streams.stream_message_count,
    "monitor_last_points_stream": streams.monitor_last_points_stream,
    "scored_telemetry_ingest": streams.scored_telemetry_ingest,
    "stream_anomaly_feed": streams.stream_anomaly_feed,
    "hub_to_curated_ingest": streams.hub_to_curated_ingest,
    "curated_partition_backfill": streams.curated_partition_backfill,
    "raw_message_archive": streams.raw_message_archive,
    "stream_start_position": streams.stream_start_position,
    "raw_message_tail": streams.raw_message_tail,
    "stream_dedup_messages": streams.stream_dedup_messages,
    "edge_scoring_stream": streams.edge_scoring_stream,
    "stream_window_averages": streams.stream_window_averages,
    "stream_alert_counts": streams.stream_alert_counts,
    "stream_device_last_seen": streams.stream_device_last_seen,
    "stream_offline_alerts": streams.stream_offline_alerts,
    "live_telemetry_service": streams.live_telemetry_service,
    "live_start_stop_gate": streams.live_start_stop_gate,
    # end to end
    "score_and_monitor_flow": flows.score_and_monitor_flow,
}
