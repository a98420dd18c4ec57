"""Results do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_root
from thermohub.plans import devices, streams, telemetry


def _portable(df):
    """Instants as epoch microseconds, dates and zone-less times as text, so rows compare across zones."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, (T.DateType, T.TimestampNTZType)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted(map(repr, df.select(*cols).collect()))


@pytest.mark.parametrize(
    "job",
    [telemetry.hourly_device_stats, telemetry.daily_fleet_summary, telemetry.series_points, telemetry.alert_episodes,
     devices.reading_replay_encode, devices.command_state_intervals, streams.hub_to_curated_ingest],
    ids=lambda j: j.__name__,
)
def test_same_result_in_any_session_zone(spark, job):
    data_dir = str(data_root() / "sf0.001")
    utc = _portable(job(spark, data_dir).drop("message_id") if job is devices.reading_replay_encode else job(spark, data_dir))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = job(spark, data_dir)
        other = _portable(other.drop("message_id") if job is devices.reading_replay_encode else other)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
