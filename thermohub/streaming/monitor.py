"""Live chart buffers: each device's newest points, kept up to date from the message stream.

The buffer is per-device state of at most ``n`` points, merged with each
micro-batch's new points inside ``applyInPandasWithState``. New points are
streamed through in Arrow batches and only the running top ``n`` is retained,
so a device with a very busy micro-batch never holds more than ``n`` points in
memory. Rows arrive in any order; ordering is by (enqueued_time, partition,
offset), and a position already in the buffer is ignored.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The pandas functions below run on executors, which need not have this package
# installed: ship them (and the module constants they use) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHART_POINTS = 10

# Device clocks travel as text: pandas timestamps end in the year 2262, a device's clock may not.
CLOCK_TEXT = "cast(point_time as string) as point_time"
CLOCK = "cast(point_time as timestamp_ntz) as point_time"

STATE_SCHEMA = "buffer string"
SNAPSHOT_SCHEMA = (
    "device_id string, rank int, partition int, offset bigint, enqueued_us bigint, "
    "point_time string, temperature double, humidity double, temperature_nan boolean, humidity_nan boolean"
)

_COLS = ["enqueued_us", "partition", "offset", "point_time", "temperature", "humidity"]


def _buffer_updater(n: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        device = key[0]
        kept = pd.DataFrame(json.loads(state.get[0]) if state.exists else [], columns=_COLS)
        for pdf in batches:
            fresh = pd.DataFrame(
                {
                    "enqueued_us": pdf["enqueued_us"].astype("int64"),
                    "partition": pdf["partition"].astype("int64"),
                    "offset": pdf["offset"].astype("int64"),
                    "point_time": pdf["point_time"],
                    "temperature": pdf["temperature"].astype("float64"),
                    "humidity": pdf["humidity"].astype("float64"),
                }
            )
            both = pd.concat([kept, fresh], ignore_index=True) if len(kept) else fresh
            both = both.drop_duplicates(subset=["partition", "offset"], keep="first")
            kept = both.sort_values(["enqueued_us", "partition", "offset"], ascending=False).head(n)
        kept = kept.reset_index(drop=True)
        rows = [
            [int(e), int(p), int(o), t, float(tc), float(h)]
            for e, p, o, t, tc, h in kept[_COLS].itertuples(index=False)
        ]
        state.update((json.dumps(rows),))
        yield pd.DataFrame(
            {
                "device_id": [device] * len(kept),
                "rank": list(range(1, len(kept) + 1)),
                "partition": kept["partition"].astype("int32"),
                "offset": kept["offset"].astype("int64"),
                "enqueued_us": kept["enqueued_us"].astype("int64"),
                "point_time": kept["point_time"],
                "temperature": kept["temperature"].astype("float64"),
                "humidity": kept["humidity"].astype("float64"),
                # Arrow turns pandas NaN into null, so NaN readings travel as flags
                "temperature_nan": kept["temperature"].isna(),
                "humidity_nan": kept["humidity"].isna(),
            }
        )

    return update


PARTIAL_SCHEMA = (
    "device_id string, partition int, offset bigint, enqueued_us bigint, point_time string, "
    "temperature double, humidity double, temperature_nan boolean, humidity_nan boolean"
)
_ORDER = ["enqueued_us", "partition", "offset"]


def _partial_top(n: int):
    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for pdf in batches:
            both = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
            both = both.drop_duplicates(subset=["device_id", "partition", "offset"])
            kept = both.sort_values(_ORDER, ascending=False).groupby("device_id", sort=False).head(n)
        if kept is not None and len(kept):
            yield kept

    return top


def partial_top_points(points: DataFrame, n: int = CHART_POINTS) -> DataFrame:
    """Map-side combine for the chart buffers: each input partition keeps only its newest
    ``n`` distinct points per device, so the shuffle into the per-device state carries at
    most ``n`` rows per device and partition, however busy the device is."""
    prepared = points.select(
        "device_id", "partition", "offset", F.unix_micros("enqueued_time").alias("enqueued_us"), F.expr(CLOCK_TEXT),
        "temperature", "humidity",
        F.isnan("temperature").alias("temperature_nan"), F.isnan("humidity").alias("humidity_nan"),
    )
    nan = F.lit(float("nan"))
    return prepared.mapInPandas(_partial_top(n), PARTIAL_SCHEMA).select(
        "device_id", "partition", "offset", F.timestamp_micros("enqueued_us").alias("enqueued_time"), F.expr(CLOCK),
        # Arrow turns pandas NaN into null, so NaN readings travel as flags
        F.when(F.col("temperature_nan"), nan).otherwise(F.col("temperature")).alias("temperature"),
        F.when(F.col("humidity_nan"), nan).otherwise(F.col("humidity")).alias("humidity"),
    )


def rolling_buffers(points: DataFrame, n: int = CHART_POINTS) -> DataFrame:
    """Per-device snapshots of the newest ``n`` points, one snapshot per changed device per batch.

    ``points`` is a stream of chart points (device_id, partition, offset,
    enqueued_time, point_time, temperature, humidity) with non-null device ids.
    """
    prepared = points.select(
        "device_id", "partition", "offset", F.unix_micros("enqueued_time").alias("enqueued_us"),
        F.expr(CLOCK_TEXT), "temperature", "humidity",
    )
    snapshots = prepared.groupBy("device_id").applyInPandasWithState(
        _buffer_updater(n), SNAPSHOT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    nan = F.lit(float("nan"))
    return snapshots.select(
        "device_id", "rank", "partition", "offset", F.timestamp_micros("enqueued_us").alias("enqueued_time"),
        F.expr(CLOCK),
        F.when(F.col("temperature_nan"), nan).otherwise(F.col("temperature")).alias("temperature"),
        F.when(F.col("humidity_nan"), nan).otherwise(F.col("humidity")).alias("humidity"),
    )
