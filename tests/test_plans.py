"""Plan properties: batch jobs run without Python UDFs; table reads prune columns and partitions."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from thermohub.operators.readings import curated_telemetry
from thermohub.plans import classifier, devices, telemetry
from thermohub.sources import sinks, tables

BATCH_JOBS = [getattr(telemetry, n) for n in (
    "message_count", "hourly_device_stats", "daily_fleet_summary", "alert_rate_by_device_day", "alert_episodes",
    "redelivered_messages", "quarantine_reason_summary", "clock_skew_by_device", "partition_load_profile",
    "series_points", "last_n_per_device", "last_n_global", "device_latest_reading", "device_offline_gaps",
    "payload_parse", "bad_record_quarantine", "ttl_expiry", "edge_message_routing", "route_volume_by_destination",
    "temperature_alert", "approx_distinct_devices_hourly", "approx_temperature_quantiles", "delivery_latency_quantiles",
    "device_send_rate_check", "dialect_mix_by_device", "message_id_gaps", "expired_message_summary",
)] + [devices.start_stop_gate, devices.message_sequence, devices.command_state_intervals,
      devices.sensor_read_failure_rate, devices.reading_replay_encode,
      classifier.anomaly_predict, classifier.model_accuracy, classifier.model_version_comparison,
      classifier.anomaly_rate_by_device_hour, classifier.edge_prediction_agreement]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_batch_plans(spark, job):
    plan = _plan(job(spark, str(data_root() / "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(telemetry.message_count(spark, str(data_root() / "sf0.01")))
    assert "ReadSchema: struct<input_name:string,system_properties:map<string,string>>" in plan or (
        "body" not in plan.split("ReadSchema")[1].split("\n")[0]
    )


def test_curated_table_reads_prune_partitions(spark):
    path = f"{tempfile.mkdtemp(prefix='prune-')}/curated"
    hub = tables.hub_messages(spark, str(data_root() / "sf0.001"))
    sinks.replace_partitions(curated_telemetry(hub), path, sinks.CURATED_PARTITIONS)
    q = spark.read.parquet(path).where((F.col("date_enqueued") == "2026-03-05") & (F.col("hour_enqueued") == 3))
    plan = _plan(q)
    assert "PartitionFilters: [" in plan and "date_enqueued" in plan.split("PartitionFilters: [")[1].split("]")[0]
