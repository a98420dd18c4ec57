"""Jobs that meet new input, odd clocks and other jobs on the same table. All rows are made up."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelope, envelopes
from thermohub.functions.clock import parse_device_clock
from thermohub.functions.scoring import prediction
from thermohub.plans import streams, telemetry


def land(spark, folder: Path, rows) -> None:
    """Add rows to the log, which is a folder of files."""
    envelopes(spark, rows).coalesce(1).write.mode("append").parquet(str(folder / "hub_messages.parquet"))


def reading(offset, day, hour=0, **more):
    body = json.dumps({"messageId": offset, "deviceId": "pi-th-1", "temperature": 20.0, "humidity": 40.0})
    return envelope(body, offset=offset, enqueued=dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc), **more)


def test_a_backfill_and_the_ingest_share_a_table(spark, tmp_path):
    work = str(tmp_path / "work")
    ids = lambda df: sorted(r.message_id for r in df.collect())
    land(spark, tmp_path, [reading(1, 4), reading(2, 5, 1), reading(3, 5, 2), reading(4, 6)])
    streams.hub_to_curated_ingest(spark, str(tmp_path), work_dir=work)

    # the log no longer has the second hour of the fifth
    shorter = tmp_path / "shorter"
    land(spark, shorter, [reading(1, 4), reading(2, 5, 1), reading(4, 6)])
    for _ in range(2):
        rebuilt = streams.curated_partition_backfill(spark, str(shorter), "2026-03-05", "2026-03-05", f"{work}/curated")
        assert ids(rebuilt) == [2]
    assert ids(spark.read.parquet(f"{work}/curated")) == [1, 2, 4]

    land(spark, tmp_path, [reading(5, 5, 3), reading(6, 7)])
    assert ids(streams.hub_to_curated_ingest(spark, str(tmp_path), work_dir=work)) == [1, 2, 4, 5, 6]


def test_a_start_at_the_end_survives_a_restart(spark, tmp_path):
    work = str(tmp_path / "work")
    start = lambda: streams.stream_start_position(spark, str(tmp_path), "latest", work_dir=work)
    land(spark, tmp_path, [reading(1, 4), reading(2, 4)])
    assert start().count() == 0
    land(spark, tmp_path, [reading(3, 4), reading(4, 4)])
    assert sorted(r.offset for r in start().collect()) == [3, 4]


@pytest.mark.parametrize("year", ["0001", "2999", "9999"])
def test_chart_buffers_take_any_clock(spark, tmp_path, year):
    body = json.dumps({"messageCount": 1, "humidity": 40.0, "temperature": 20.0, "timestamp": f"{year}-01-01\n00:00:00"})
    land(spark, tmp_path, [envelope(body, offset=1)])
    clock = lambda df: [r[0] for r in df.select(F.col("point_time").cast("string")).collect()]
    streamed = clock(streams.monitor_last_points_stream(spark, str(tmp_path)))
    assert streamed == clock(telemetry.last_n_per_device(spark, str(tmp_path))) == [f"{year}-01-01 00:00:00"]


def test_copies_in_different_batches_count_once(spark, tmp_path):
    work = str(tmp_path / "work")
    for offset in (2, 1, 3):
        land(spark, tmp_path, [reading(offset, 4, offset, message_id="m-1")])
        rows = streams.stream_dedup_messages(spark, str(tmp_path), work_dir=work).collect()
        assert [r.offset for r in rows] == [min(2, offset) if offset != 3 else 1]


def test_an_hour_is_written_to_few_files(spark, tmp_path):
    land(spark, tmp_path, [reading(i, 4) for i in range(500)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        streams.hub_to_curated_ingest(spark, str(tmp_path), work_dir=str(tmp_path / "work"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(list((tmp_path / "work" / "curated").rglob("part-*.parquet"))) <= 4


def test_clock_text_ends_where_it_ends(spark):
    row = spark.range(1).select(parse_device_clock(F.lit("2026-03-04\n13:07:09\n"))).first()
    assert row[0] is None


def test_a_margin_that_is_no_number_is_no_anomaly(spark):
    assert spark.range(1).select(prediction(F.lit(float("nan")))).first()[0] == 0


def test_late_messages_withdraw_and_move_alerts(spark, tmp_path):
    work = str(tmp_path / "work")
    noon = dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc)
    at = lambda offset, minute, device="a": envelope(None, offset=offset, enqueued=noon + dt.timedelta(minutes=minute), device=device)

    def alerts():
        rows = streams.stream_offline_alerts(spark, str(tmp_path), work_dir=work)
        minute = (F.unix_timestamp("last_seen") - int(noon.timestamp())) / 60
        return sorted(tuple(r) for r in rows.select("device_id", minute.cast("int")).collect())

    land(spark, tmp_path, [at(1, 0), at(2, 10)])
    assert alerts() == []
    # a message without a device moves the clock, and neither device has to return
    land(spark, tmp_path, [at(3, 5, "b"), at(4, 31, None)])
    assert alerts() == [("a", 10), ("b", 5)]
    land(spark, tmp_path, [at(5, 20), at(6, 15, "b")])
    assert alerts() == [("a", 20), ("b", 15)]
    assert alerts() == [("a", 20), ("b", 15)]
    land(spark, tmp_path, [at(7, 25), at(8, 60)])
    assert alerts() == [("a", 25), ("b", 15)]


def test_the_telemetry_service_goes_on_where_it_stopped(spark, tmp_path):
    work = str(tmp_path / "work")
    old = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    counts = lambda: [tuple(r)[1:] for r in streams.live_telemetry_service(spark, str(tmp_path), work_dir=work).collect()]
    land(spark, tmp_path, [reading(1, 4), reading(1, 4), reading(2, 4, created=old)])
    assert counts() == [(3, 1, 0, 2)]
    land(spark, tmp_path, [envelope("no json", offset=3, enqueued=dt.datetime(2026, 3, 4, 5, tzinfo=dt.timezone.utc))])
    assert counts() == counts() == [(4, 1, 1, 2)]
    stored = spark.read.parquet(f"{work}/messages")
    assert [r.reason for r in stored.where("outcome = 'rejected'").collect()] == ["malformed"]
