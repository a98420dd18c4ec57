"""Body decoding on made-up message bodies, including broken ones."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelope, envelopes
from thermohub.functions.payload import KIND_FIELDS, KNOWN_FIELDS, parse_fields, payload_kind, reading_fields, reject_reason
from thermohub.operators.readings import bad_record_quarantine, payload_parse, temperature_alert

# Made up for the test, broken bodies included. Each case: body, (messageId, temperature, humidity), malformed
CASES = [
    ('{"messageId":1,"deviceId":"x","temperature":21.5,"humidity":40.25}', (1, 21.5, 40.25), False),
    ('{"messageCount":0,"humidity":41,"temperature":22}', (None, 22.0, 41.0), False),
    ('{"messageId":2,"temperature":"hot","humidity":40}', (2, None, 40.0), True),
    ('{"messageId":3,"temperature":"21.5","humidity":40}', (3, None, 40.0), True),
    ('{"messageId":3,"temperature":"NaN","humidity":40}', (3, None, 40.0), True),
    ('{"messageId":3000000000,"temperature":1,"humidity":2}', (None, 1.0, 2.0), True),
    ('{"messageId":4,"temperature":null,"humidity":null}', (4, None, None), False),
    ('{"messageId":5,"temperature":NaN,"humidity":1}', (5, math.nan, 1.0), False),
    ('{"MessageId":8,"Temperature":1,"humidity":3}', (None, None, 3.0), False),
    ('{"messageId":6,"temperature":2', (None, None, None), True),
    ("not json", (None, None, None), True),
    ('[{"messageId":7}]', (None, None, None), True),
    ("﻿" + '{"messageId":9,"temperature":1,"humidity":2}', (None, None, None), True),
    ('{\n  "messageId": 11,\n  "temperature": 1.5,\n  "humidity": 2}', (11, 1.5, 2.0), False),
    ("{}", (None, None, None), False),
    ("", (None, None, None), False),
    (None, (None, None, None), False),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_parse_cases(spark):
    df = envelopes(spark, [envelope(b, offset=i) for i, (b, _, _) in enumerate(CASES)])
    out = payload_parse(df).orderBy("offset").collect()
    for row, (body, (mid, t, h), bad) in zip(out, CASES):
        got = (row["message_id"], row["temperature"], row["humidity"])
        assert all(_same(x, y) for x, y in zip(got, (mid, t, h))), (body, got)
        assert row["malformed"] is bad, (body, row["malformed"])


def test_string_fields_reject_other_types(spark):
    df = spark.createDataFrame(
        [('{"timestamp": 5, "deviceId": {"a": 1}}',), ('{"timestamp": "2026-03-01\\n1:2:3", "deviceId": "d"}',)], "t string"
    )
    p = parse_fields(F.col("t"), {"timestamp": "string", "deviceId": "string"})
    rows = df.select(p.alias("p")).collect()
    assert rows[0].p.timestamp is None and rows[0].p.deviceId is None and rows[0].p.malformed
    assert rows[1].p.timestamp == "2026-03-01\n1:2:3" and rows[1].p.deviceId == "d" and not rows[1].p.malformed


@pytest.mark.parametrize(
    "body,reason",
    [
        (None, "empty_body"),
        ("", "empty_body"),
        ("not json", "malformed"),
        ('{"temperature":"21.5","humidity":1}', "malformed"),
        ('{"temperature":1}', "missing_field"),
        ('{"temperature":null,"humidity":1}', "missing_field"),
        ('{"temperature":NaN,"humidity":1}', "not_a_number"),
        ('{"temperature":1,"humidity":2,"messageId":3000000000}', None),
    ],
)
def test_reject_reason(spark, body, reason):
    df = spark.createDataFrame([(body,)], "t string")
    got = df.select(reject_reason(F.col("t"), parse_fields(F.col("t"), reading_fields())).alias("r")).first().r
    assert got == reason


def test_quarantine_law(spark):
    df = envelopes(spark, [envelope(b, offset=i) for i, (b, _, _) in enumerate(CASES)])
    flagged = bad_record_quarantine(df)
    valid = flagged.where("valid").count()
    rejected = flagged.where("not valid").count()
    assert valid + rejected == len(CASES)
    assert flagged.where("valid and reason is not null").count() == 0


def test_alert_boundary(spark):
    bodies = [f'{{"temperature":{t},"humidity":1}}' for t in ("29.99", "30", "30.01", "null", "NaN")]
    df = envelopes(spark, [envelope(b, offset=i) for i, b in enumerate(bodies)])
    flags = [r.temperature_alert for r in temperature_alert(df).orderBy("offset").collect()]
    assert flags == [False, False, True, False, False]


def test_payload_kind(spark):
    bodies = ['{"prediction":null}', '{"messageId":1}', '{"messageCount":0}', '{"status":"ok"}', '{"x":1}',
              "[1]", "bad", '{"messageId":2,"temperature":NaN}']
    df = spark.createDataFrame([(b,) for b in bodies], "t string")
    kinds = [r.k for r in df.select(payload_kind(F.col("t"), parse_fields(F.col("t"), KIND_FIELDS)).alias("k")).collect()]
    assert kinds == ["scored", "direct", "edge", "status", "other", "unreadable", "unreadable", "direct"]


def test_known_fields_cover_dialects():
    assert set(KNOWN_FIELDS) == {"messageId", "messageCount", "deviceId", "temperature", "humidity", "timestamp", "prediction", "probability"}


def test_int_or_absent_and_lenient(spark):
    bodies = ['{"prediction": 1}', '{"prediction": null}', '{"x": 1}', '{"prediction": "1"}', '{"prediction": 3000000000}',
              '{"prediction": 1.0}', '{"temperature": 1, "humidity": 2, "timestamp": 5}']
    df = spark.createDataFrame([(b,) for b in bodies], "t string")
    p = parse_fields(F.col("t"), {"prediction": "int_or_absent", "timestamp": "string", "temperature": "double", "humidity": "double"},
                     lenient=("timestamp",))
    rows = [r.p for r in df.select(p.alias("p")).collect()]
    assert [(r.prediction, r.prediction_present, r.malformed) for r in rows] == [
        (1, True, False), (None, True, False), (None, False, False), (None, True, True), (None, True, True),
        (None, True, True), (None, False, False),
    ]
    assert rows[-1].timestamp is None


def test_curated_sql_view_equals_dataframe_form(spark):
    from thermohub.operators.readings import curated_telemetry, curated_telemetry_sql

    df = envelopes(spark, [envelope(b, offset=i) for i, (b, _, _) in enumerate(CASES)])
    a = sorted(map(repr, curated_telemetry(df).collect()))
    b = sorted(map(repr, curated_telemetry_sql(df, "cases_view").collect()))
    assert a == b


# Deliberately broken bodies, made up for the test.
BROKEN = [
    '{"temperature": 1, "humidity": 2} x',
    '{"temperature": 1, "humidity": 2}{"a": 3}',
    '{"temperature": 1, "humidity": 2},{"a": 3}',
    '{"temperature": 1, "humidity": 2}]',
    "{'temperature': 1, 'humidity': 2}",
    b'{"temperature": 1, "humidity": 2, "name": "\xff"}',
    '{"temperature": Infinity, "humidity": 2}',
    '{"temperature": +INF, "humidity": 2}',
    '{"temper\\u0061ture": "NaN", "humidity": 2}',
]


@pytest.mark.parametrize("body", BROKEN)
def test_bodies_that_are_no_json_object(spark, body):
    row = bad_record_quarantine(envelopes(spark, [envelope(body)])).first()
    assert (row.valid, row.reason) == (False, "malformed")


def test_a_bare_nan_beside_a_nested_string_of_the_same_name(spark):
    body = '{"temperature": NaN, "humidity": 2, "x": {"temperature": "a"}}'
    assert bad_record_quarantine(envelopes(spark, [envelope(body)])).first().reason == "not_a_number"


def test_broken_bodies_leave_no_value_behind(spark):
    from thermohub.operators.readings import curated_telemetry, payload_parse, readings, temperature_alert
    from thermohub.operators.series import series_points

    bodies = [b for b in BROKEN if b"Infinity" not in (raw := b if isinstance(b, bytes) else b.encode()) and b"INF" not in raw and b"NaN" not in raw]
    hot = [b.replace(b"1,", b"99,") if isinstance(b, bytes) else b.replace("1,", "99,") for b in bodies]
    rows = envelopes(spark, [envelope(b, offset=i) for i, b in enumerate(hot)])
    assert len(hot) == 6
    assert {(r.temperature, r.humidity, r.malformed) for r in payload_parse(rows).collect()} == {(None, None, True)}
    assert {(r.message_id, r.temperature, r.humidity) for r in curated_telemetry(rows).collect()} == {(None, None, None)}
    assert {(r.temperature, r.temperature_alert) for r in temperature_alert(rows).collect()} == {(None, False)}
    assert readings(rows).count() == 0
    assert series_points(rows).where("temperature is not null or humidity is not null").count() == 0
