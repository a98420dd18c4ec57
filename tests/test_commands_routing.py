"""Gate, numbering, state intervals, routing and expiry on made-up rows."""

import datetime as dt

from tests.helpers import T0, envelope, envelopes
from thermohub.operators.commands import command_state_intervals, message_sequence, start_stop_gate
from thermohub.operators.messages import device_offline_gaps, ttl_expiry
from thermohub.operators.routing import route_messages

S = "sample_id long, device_id string, sampled_at timestamp, temperature double, humidity double"
C = "command_id long, device_id string, command_time timestamp, command string"


def t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_gate_reading_stop_reading_start_reading(spark):
    samples = spark.createDataFrame([(1, "d", t(0), 1.0, 1.0), (2, "d", t(20), 1.0, 1.0), (3, "d", t(40), 1.0, 1.0)], S)
    cmds = spark.createDataFrame([(10, "d", t(10), "stop"), (11, "d", t(30), "start")], C)
    assert sorted(r.sample_id for r in start_stop_gate(samples, cmds).collect()) == [1, 3]


def test_gate_ties_and_ignored_commands(spark):
    # a command at the same instant as a sample comes first; higher id wins at one instant
    samples = spark.createDataFrame([(1, "d", t(10), 1.0, 1.0), (2, "d", t(20), None, None)], S)
    cmds = spark.createDataFrame(
        [(5, "d", t(10), "start"), (6, "d", t(10), "stop"), (7, "d", t(15), "Start"), (8, "d", t(15), None)], C
    )
    assert start_stop_gate(samples, cmds).count() == 0


def test_gate_spans_buckets_and_devices(spark):
    samples = spark.createDataFrame(
        [(1, "d", t(0), 1.0, 1.0), (2, "d", t(3 * 3600), 1.0, 1.0), (3, "e", t(3 * 3600), 1.0, 1.0)], S
    )
    cmds = spark.createDataFrame([(10, "d", t(60), "stop")], C)
    assert sorted(r.sample_id for r in start_stop_gate(samples, cmds).collect()) == [1, 3]


def test_message_sequence_numbers_failed_reads(spark):
    samples = spark.createDataFrame(
        [(1, "edge-1", t(0), 1.0, 1.0), (2, "edge-1", t(1), None, 1.0), (3, "edge-1", t(7200), 1.0, 1.0),
         (4, "pi-th-1", t(0), 1.0, 1.0), (5, "pi-th-1", t(0), 1.0, 1.0)], S
    )
    cmds = spark.createDataFrame([], C)
    rows = {r.sample_id: (r.message_number, r.failed) for r in message_sequence(samples, cmds).collect()}
    assert rows == {1: (0, False), 2: (1, True), 3: (2, False), 4: (1, False), 5: (2, False)}


def test_command_state_intervals(spark):
    cmds = spark.createDataFrame(
        [(1, "d", t(10), "start"), (2, "d", t(20), "stop"), (3, "d", t(30), "stop"), (4, "d", t(40), "start"),
         (5, "d", t(40), "stop"), (6, "d", t(9000), "start"), (7, "x", t(5), "reboot")], C
    )
    rows = sorted(
        ((r.state, r.valid_from, r.valid_to) for r in command_state_intervals(cmds).collect()),
        key=lambda x: (x[1] is not None, x[1]),
    )
    def naive(x):
        return None if x is None else x.replace(tzinfo=None)

    want = [("on", None, t(20)), ("off", t(20), t(9000)), ("on", t(9000), None)]
    assert rows == [(s, naive(a), naive(b)) for s, a, b in want]


def test_routes_exact_wildcard_and_none(spark):
    routes = spark.createDataFrame(
        [("wild", "/messages/modules/a/outputs/*", "scorer"), ("exact", "/messages/modules/a/outputs/x", "archive"),
         ("all", "/messages/*", "archive")],
        "name string, source_pattern string, destination string",
    )
    env = envelopes(spark, [envelope("{}", offset=1, source="/messages/modules/a/outputs/x"),
                            envelope("{}", offset=2, source="/messages/modules/b/outputs/y"),
                            envelope("{}", offset=3, source="/other"), envelope("{}", offset=4, source=None)])
    got = sorted((r.offset, r.route_name) for r in route_messages(env, routes).collect())
    assert got == [(1, "all"), (1, "exact"), (1, "wild"), (2, "all")]
    assert "NestedLoop" not in route_messages(env, routes)._jdf.queryExecution().toString()


def test_ttl_boundary(spark):
    rows = [envelope("{}", offset=i, enqueued=t(age), created=t(0)) for i, age in enumerate((7199, 7200, 7201, -5))]
    rows.append(envelope("{}", offset=9, created=None))
    got = {r.offset: r.expired for r in ttl_expiry(envelopes(spark, rows)).collect()}
    assert got == {0: False, 1: False, 2: True, 3: False, 9: False}


def test_offline_gaps_across_hours(spark):
    rows = [envelope("{}", offset=i, enqueued=t(s)) for i, s in enumerate((0, 100, 5000, 5000, 20000))]
    gaps = sorted((r.gap_seconds for r in device_offline_gaps(envelopes(spark, rows), 600).collect()))
    assert gaps == [4900.0, 15000.0]
