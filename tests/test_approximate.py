"""Approximate jobs stay within their stated error of the exact answer on the real tables."""

import math
from collections import defaultdict

from tests.conftest import data_root
from thermohub.operators.messages import _lags
from thermohub.operators.readings import readings
from thermohub.plans import telemetry
from thermohub.sources import tables
from thermohub.functions.envelope import utc_date


def _check_quantile(values, q, got):
    values = sorted(values)
    n = len(values)
    if n <= 100:
        assert got == values[math.ceil(q * n) - 1], (n, q, got)
        return
    lo = max(0, math.floor(q * n - 0.01 * n) - 1)
    hi = min(n - 1, math.ceil(q * n + 0.01 * n))
    assert values[lo] <= got <= values[hi], (n, q, got, values[lo], values[hi])


def test_temperature_quantiles(spark):
    data_dir = str(data_root() / "sf0.01")
    got = {r.device_id: r for r in telemetry.approx_temperature_quantiles(spark, data_dir).collect()}
    exact = defaultdict(list)
    for r in readings(tables.hub_messages(spark, data_dir)).select("device_id", "temperature").collect():
        exact[r.device_id].append(r.temperature)
    assert set(got) == set(exact)
    for dev, vals in exact.items():
        assert got[dev].n_readings == len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            _check_quantile(vals, q, got[dev][col])


def test_latency_quantiles(spark):
    data_dir = str(data_root() / "sf0.01")
    got = {(r.device_id, r.day): r for r in telemetry.delivery_latency_quantiles(spark, data_dir).collect()}
    exact = defaultdict(list)
    lags = _lags(tables.hub_messages(spark, data_dir)).withColumn("day", utc_date("enqueued_time"))
    for r in lags.select("device_id", "day", "lag").collect():
        exact[(r.device_id, r.day)].append(r.lag)
    assert set(got) == set(exact)
    for key, vals in exact.items():
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            _check_quantile(vals, q, got[key][col])


def test_distinct_devices(spark):
    data_dir = str(data_root() / "sf0.01")
    got = {r.hour_start: r for r in telemetry.approx_distinct_devices_hourly(spark, data_dir).collect()}
    exact_devices, exact_rows = defaultdict(set), defaultdict(int)
    hub = tables.hub_messages(spark, data_dir)
    from thermohub.functions.envelope import device_id, hour_start

    for r in hub.select(hour_start("enqueued_time").alias("h"), device_id().alias("d")).where("d is not null").collect():
        exact_devices[r.h].add(r.d)
        exact_rows[r.h] += 1
    assert set(got) == set(exact_devices)
    for h, devs in exact_devices.items():
        n = len(devs)
        assert abs(got[h].n_devices - n) <= max(1, 0.05 * n)
        assert got[h].n_rows == exact_rows[h]
