"""Property tests on generated (made-up) sample logs."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermohub.functions.clock import parse_device_clock
from thermohub.functions.payload import parse_fields
from thermohub.operators import model as clf
from thermohub.operators.encode import reading_replay_encode

S = "sample_id long, device_id string, sampled_at timestamp, temperature double, humidity double, sensor string"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

values = st.one_of(st.none(), st.floats(min_value=-40, max_value=85, allow_nan=False).map(lambda x: round(x, 2)))
sample = st.tuples(st.sampled_from(["pi-th-a", "pi-th-b", "edge-gw-c"]), st.integers(0, 3 * 86400), values, values)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(sample, min_size=1, max_size=40))
def test_encode_then_parse_is_identity(spark, samples):
    rows = [(i, d, T0 + dt.timedelta(seconds=s), t, h, None) for i, (d, s, t, h) in enumerate(samples)]
    df = spark.createDataFrame(rows, S)
    enc = reading_replay_encode(df)
    p = parse_fields(F.col("body"), {"messageId": "int", "messageCount": "int", "deviceId": "string",
                                      "temperature": "double", "humidity": "double", "timestamp": "string"})
    got = enc.select("sample_id", "device_id", "message_number", "temperature", "humidity", "sampled_at",
                     p.alias("p"), parse_device_clock(p.getField("timestamp")).alias("clock")).collect()
    ok = [r for r in rows if r[3] is not None and r[4] is not None]
    assert len(got) == len(ok)
    for r in got:
        assert not r.p.malformed
        assert r.p.temperature == r.temperature and r.p.humidity == r.humidity
        if r.device_id.startswith("pi-th-"):
            assert r.p.messageId == r.message_number and r.p.deviceId == r.device_id and r.p.timestamp is None
        else:
            assert r.p.messageCount == r.message_number
            assert r.clock == r.sampled_at.replace(microsecond=0)
    # numbering: attempts of a device in time order, failed reads use up a number
    by_dev = {}
    for i, d, ts, t, h, _ in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        start = 1 if d.startswith("pi-th-") else 0
        by_dev.setdefault(d, []).append((i, start + len(by_dev.get(d, []))))
    want = {i: n for lst in by_dev.values() for i, n in lst}
    assert all(want[r.sample_id] == r.message_number for r in got)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(1, 3000), st.sampled_from([0.1, 0.25, 0.5]), st.integers(0, 5))
def test_split_exact_and_disjoint(spark, n, test_size, seed):
    df = spark.range(n).select(F.col("id").alias("row_id"))
    rows = clf.train_test_split(df, "row_id", test_size, seed).collect()
    ids = [r.row_id for r in rows]
    assert len(ids) == len(set(ids)) == n
    assert sum(r.split == "test" for r in rows) == math.ceil(test_size * n)
