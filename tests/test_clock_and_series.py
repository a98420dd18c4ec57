"""Device clock parsing and chart buffers on made-up messages."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import T0, envelope, envelopes
from thermohub.functions.clock import format_device_clock, parse_device_clock
from thermohub.operators.series import last_n_global, last_n_per_device


def test_parse_device_clock(spark):
    texts = ["2022-05-04\n13:07:09", "2022-05-04 13:07:09", "2022-5-4\n3:7:9", "2022-02-30\n00:00:00",
             "2022-05-04", "2022-05-04T13:07:09", "2022-05-04\t\n 25:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_device_clock(F.col("t")).alias("p")).collect()]
    want = [dt.datetime(2022, 5, 4, 13, 7, 9), dt.datetime(2022, 5, 4, 13, 7, 9), dt.datetime(2022, 5, 4, 3, 7, 9),
            None, None, None, None, None]
    assert got == want


def test_format_device_clock_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert df.select(format_device_clock(F.col("ts")).alias("c")).first().c == "2026-03-01\n23:59:59"


def _point(i, device, minutes):
    body = f'{{"timestamp": "2026-03-01\\n{i % 24}:00:00", "temperature": {20 + i}, "humidity": 40}}'
    return envelope(body, partition=i % 2, offset=i, enqueued=T0 + dt.timedelta(minutes=minutes), device=device)


def test_last_n_per_device_by_arrival_not_clock(spark):
    rows = [_point(i, "a", 100 - i) for i in range(12)] + [_point(50 + i, "b", i) for i in range(3)]
    rows.append(rows[0])  # an exported copy counts once
    df = envelopes(spark, rows)
    out = last_n_per_device(df, n=10).collect()
    a = sorted((r.rank, r.offset) for r in out if r.device_id == "a")
    assert [o for _, o in a] == list(range(10))
    assert len([r for r in out if r.device_id == "b"]) == 3


def test_last_n_global(spark):
    rows = [_point(i, f"d{i % 3}", i) for i in range(15)]
    out = last_n_global(envelopes(spark, rows), n=10).orderBy("rank").collect()
    assert [r.offset for r in out] == list(range(14, 4, -1))
