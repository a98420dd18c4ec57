"""Sources: broker records as envelopes, start-position predicates, table schemas."""

import datetime as dt

from thermohub.sources.hub import broker_envelopes, from_position, start_position_filter
from thermohub.sources.tables import ENVELOPE, SCHEMAS

RECORDS = "value binary, partition int, offset long, timestamp timestamp, headers array<struct<key:string,value:binary>>"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_broker_records_become_envelopes(spark):
    # made-up broker records for the test
    rows = [
        (b'{"temperature": 1, "humidity": 2}', 3, 10, T0,
         [("iothub-connection-device-id", b"dev-1"), ("message-id", b"m-1"), ("temperatureAlert", b"false")]),
        (None, 0, 11, T0, None),
    ]
    env = broker_envelopes(spark.createDataFrame(rows, RECORDS))
    assert env.schema.simpleString() == ENVELOPE.simpleString()
    first, second = sorted(env.collect(), key=lambda r: r.offset)
    assert first.system_properties == {"iothub-connection-device-id": "dev-1", "message-id": "m-1"}
    assert first.properties == {"temperatureAlert": "false"}
    assert second.system_properties == {} and second.body is None


def test_start_positions_are_inclusive_and_per_partition(spark):
    rows = [(None, p, o, T0, None, None, None, {}, {}) for p in (0, 1) for o in range(5)]
    env = spark.createDataFrame(rows, ENVELOPE)
    assert start_position_filter("earliest") is None
    got = sorted((r.partition, r.offset) for r in from_position(env, "earliest", {0: 3}).collect())
    assert got == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]
    latest = from_position(env, "latest", None, {0: 4, 1: 4})
    assert latest.count() == 0
    mixed = sorted((r.partition, r.offset) for r in from_position(env, "latest", {1: 2}, {0: 4, 1: 4}).collect())
    assert mixed == [(1, 2), (1, 3), (1, 4)]


def test_declared_schemas_match_the_tables(spark):
    import os
    from pathlib import Path

    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    for name, schema in SCHEMAS.items():
        stored = spark.read.parquet(str(data_dir / f"{name}.parquet")).schema
        assert [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in schema], name
