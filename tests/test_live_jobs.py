"""Jobs that carry on across a seam: from archive to log, to a newer model, to a late command. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, envelope, envelopes
from tests.test_restarts import land, reading
from thermohub.functions.scoring import LinearModel
from thermohub.operators.commands import start_stop_gate, stop_command_check
from thermohub.operators.level_shifts import level_shifts, measured_values
from thermohub.operators.model import registry_row
from thermohub.plans import streams
from thermohub.sources import partitions, sinks, tables
from thermohub.streaming import live_scoring, silences


def archive(spark, folder, rows):
    envelopes(spark, rows).write.mode("append").format(sinks.AVRO_FORMAT).save(str(folder))


def origins(df):
    return sorted((r.message_id, r.origin) for r in df.collect())


def test_archive_and_log_meet_without_loss_or_doubles(spark, tmp_path):
    other = reading(1, 9)
    other = (other[0], 7, *other[2:])  # a hub partition that is only in the log
    archive(spark, tmp_path / "archive", [reading(1, 4), reading(2, 4), reading(2, 4)])
    land(spark, tmp_path, [reading(2, 4), reading(2, 4), reading(3, 5), other])
    run = lambda: streams.archive_then_live_ingest(
        spark, str(tmp_path / "archive"), str(tmp_path / "hub_messages.parquet"), work_dir=str(tmp_path / "work")
    )
    expected = [(1, "archive"), (1, "log"), (2, "archive"), (2, "archive"), (3, "log")]
    assert origins(run()) == expected
    # the archive goes on growing beside the log
    archive(spark, tmp_path / "archive", [reading(3, 5), reading(4, 5)])
    land(spark, tmp_path, [reading(4, 5)])
    for _ in range(2):
        assert origins(run()) == [*expected, (4, "log")]


def test_a_stop_while_the_archive_is_read(spark, tmp_path, monkeypatch):
    archive(spark, tmp_path / "archive", [reading(1, 4), reading(2, 4)])
    land(spark, tmp_path, [reading(2, 4), reading(3, 5)])
    run = lambda: streams.archive_then_live_ingest(
        spark, str(tmp_path / "archive"), str(tmp_path / "hub_messages.parquet"), work_dir=str(tmp_path / "work")
    )
    append = partitions.append_batch

    def cut_off(*args):
        append(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as stop:
        stop.setattr(partitions, "append_batch", cut_off)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert origins(run()) == [(1, "archive"), (2, "archive"), (3, "log")]


def test_an_empty_archive(spark, tmp_path):
    archive(spark, tmp_path / "archive", [])
    land(spark, tmp_path, [reading(1, 4)])
    log = str(tmp_path / "hub_messages.parquet")
    assert origins(streams.archive_then_live_ingest(spark, str(tmp_path / "archive"), log)) == [(1, "log")]


def publish(spark, path, version, since, weight):
    model = LinearModel("m", version, ("ambient_temperature",), (weight,), 0.0)
    registry_row(spark, tables.MODEL_REGISTRY, model, None, since).write.mode("append").parquet(path)


def test_a_running_stream_takes_up_a_new_model(spark, tmp_path):
    source, registry, out, rejects, ckpt = (str(tmp_path / name) for name in ("hub_messages.parquet", "models", "out", "bad", "ck"))
    scored_in = {"input_name": "telemetryInput"}
    bad = envelope('{"temperature": "hot", "humidity": 1}', offset=9, **scored_in)
    land(spark, tmp_path, [reading(1, 4, **scored_in), reading(2, 6, **scored_in), reading(3, 6), bad])
    day = lambda n: dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)
    publish(spark, registry, 1, day(5), 1.0)
    publish(spark, registry, 3, day(7), -1.0)
    publish(spark, registry, 2, day(8), 1.0)  # an older version that is registered late never counts
    start = lambda **how: live_scoring.score_with_upgrades(spark, source, registry, out, rejects, ckpt, "m", **how)
    query = start(processing_time="0 seconds")
    try:
        query.processAllAvailable()
        publish(spark, registry, 4, day(10), 0.5)
        land(spark, tmp_path, [reading(4, 9, **scored_in), reading(5, 10, **scored_in), reading(5, 10, **scored_in)])
        query.processAllAvailable()
    finally:
        query.stop()
    for _ in range(2):
        found = sorted((r.offset, r.model_version or 0, r.prediction) for r in spark.read.parquet(out).collect())
        assert found == [(1, 0, None), (2, 1, 1), (4, 3, 0), (5, 4, 1), (5, 4, 1)]
        assert [(r.offset, r.reason) for r in spark.read.parquet(rejects).collect()] == [(9, "malformed")]
        sinks.run_to_end(start())
    with pytest.raises(LookupError):
        live_scoring.score_with_upgrades(spark, source, registry, out, rejects, f"{ckpt}2", "unknown")


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_late_commands_and_samples_correct_the_live_gate(spark, tmp_path):
    day = 24 * 60
    samples = [(i, dev, at(m), 20.0, None, None) for i, (dev, m) in enumerate([("a", 0), ("a", day), ("a", 3 * day), ("b", 0), ("b", day)])]
    commands = [(1, "a", at(day), "stop"), (2, "a", at(2 * day), "start"), (3, "b", at(0), "stop"), (4, "b", at(0), "start"),
                (5, "b", at(-5 * day), "stop"), (6, "b", at(9 * day), "stop"), (7, "a", at(0), "Stop"), (8, "a", at(0), None)]
    steps = [([0, 2, 3], []), ([], [5]), ([1], [0, 4, 6, 7]), ([4], [2, 3]), ([], [1])]
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    seen, told = [], []
    for new_samples, new_commands in steps:
        for name, rows, picked, schema, kept in (
            ("sensor_samples", samples, new_samples, tables.SENSOR_SAMPLES, seen),
            ("device_commands", commands, new_commands, tables.DEVICE_COMMANDS, told),
        ):
            kept += [rows[i] for i in picked]
            make([rows[i] for i in picked], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
        live = streams.live_start_stop_gate(spark, str(tmp_path), work_dir=str(tmp_path / "work"))
        batch = start_stop_gate(make(seen, tables.SENSOR_SAMPLES), make(told, tables.DEVICE_COMMANDS))
        ids = lambda df: sorted(r.sample_id for r in df.collect())
        assert ids(live) == ids(batch)
    assert ids(live) == [0, 2, 3, 4]


def test_messages_sent_after_a_stop(spark):
    commands = [(1, "dev-1", at(10), "stop"), (2, "dev-1", at(12), "stop"), (3, "dev-1", at(20), "start"), (4, "dev-1", at(30), "stop"),
                (5, "quiet", at(0), "stop"), (6, "dev-1", at(30), "STOP")]
    sent = [envelope(None, offset=i, enqueued=at(m), created=c) for i, (m, c) in enumerate(
        [(5, None), (10, None), (15, None), (15, at(9)), (20, None), (40, None)])]
    rows = stop_command_check(
        envelopes(spark, [*sent, sent[2], envelope(None, offset=99, enqueued=at(11), device=None)]),
        spark.createDataFrame(commands, tables.DEVICE_COMMANDS),
    )
    minute = lambda t: None if t is None else round((t.replace(tzinfo=None) - utc0).total_seconds() / 60)
    utc0 = spark.createDataFrame([(T0,)], "t timestamp").first().t.replace(tzinfo=None)
    assert sorted((r.device_id, minute(r.stopped_at), minute(r.restarted_at), r.n_messages, minute(r.last_sent)) for r in rows.collect()) == [
        ("dev-1", 10, 20, 2, 15), ("dev-1", 30, None, 1, 40), ("quiet", 0, None, 0, None),
    ]


def test_level_shift_by_hand(spark):
    values = {1: [20.0, 21.0], 2: [20.0], 3: [30.0, 31.0], 5: [30.0]}
    rows = [envelope(f'{{"temperature": {v}, "humidity": 50}}', offset=10 * day + i, enqueued=T0 + dt.timedelta(days=day))
            for day, found in values.items() for i, v in enumerate(found)]
    rows += [rows[0], envelope('{"temperature": 99}', offset=500, device="once"), envelope('{"temperature": NaN}', offset=501)]
    found = {r.measure: r for r in level_shifts(measured_values(envelopes(spark, rows))).collect()}
    t, h = found["temperature"], found["humidity"]
    assert ((t.shift_date - T0.date()).days, t.n_before, t.n_after) == (3, 3, 3)
    assert t.mean_before == pytest.approx(61 / 3) and t.mean_after == pytest.approx(91 / 3)
    assert t.explained == pytest.approx(150 / (150 + 4 / 3))
    # a level that never changes is split at the first chance
    assert ((h.shift_date - T0.date()).days, h.explained) == (2, 0.0)


def test_silences_do_not_depend_on_the_order_of_messages(spark, tmp_path):
    rng = random.Random(4)
    minutes = [(rng.choice("ab"), rng.randrange(5 * 24 * 60)) for _ in range(60)] + [(None, 5 * 24 * 60)]
    rng.shuffle(minutes)
    limit, clock, expected = 300, max(m for _, m in minutes), []
    for device, minute in set(minutes):
        followed = any(d == device and minute < m <= minute + limit for d, m in minutes)
        if device and not followed and minute + limit < clock:
            expected.append((device, minute))
    source, out, ckpt = (str(tmp_path / name) for name in ("hub_messages.parquet", "out", "ck"))
    for start in range(0, len(minutes), 21):
        land(spark, tmp_path, [envelope(None, offset=i, enqueued=at(m), device=d) for i, (d, m) in enumerate(minutes[start : start + 21])])
    sinks.run_to_end(silences.offline_alerts(spark, source, out, ckpt, limit * 60, max_files_per_trigger=1))
    seen = F.unix_timestamp("last_seen") - int(T0.timestamp())
    found = silences.standing_alerts(spark, out).select("device_id", (seen / 60).cast("int"))
    assert len(expected) > 10 and sorted(tuple(r) for r in found.collect()) == sorted(expected)
