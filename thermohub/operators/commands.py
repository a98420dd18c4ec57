"""Start/stop commands: the on/off gate, device message numbering and state intervals.

All three are as-of computations per device. They run on (device, time bucket)
segments (see ``segments``), so a device with a large share of samples or
commands never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermohub.functions.envelope import device_id
from thermohub.operators.messages import DIRECT_DEVICE_PREFIX
from thermohub.operators.segments import segmented

# The only command values that change a device's state (exact, case-sensitive).
START, STOP = "start", "stop"


def counting_commands(commands: DataFrame) -> DataFrame:
    """Commands exactly 'start' or 'stop' (case-sensitive, untrimmed); others are ignored."""
    return commands.where(F.col("command").isin(START, STOP))


def start_stop_gate(samples: DataFrame, commands: DataFrame, materialize: bool = True) -> DataFrame:
    """Samples taken while the device's latest command at or before them is not 'stop'.

    Commands come before samples at the same instant; among commands at one
    instant the higher command_id is later. No command yet means the device is on.
    The input is read twice; turn ``materialize`` off where it is a stored table.
    """
    cmds = counting_commands(commands).select(
        "device_id",
        F.col("command_time").alias("t"),
        F.lit(0).alias("kind"),
        F.col("command_id").alias("id"),
        F.col("command").alias("state"),
    )
    smp = samples.select(
        "device_id",
        F.col("sampled_at").alias("t"),
        F.lit(1).alias("kind"),
        F.col("sample_id").alias("id"),
        F.lit(None).cast("string").alias("state"),
        F.struct(*samples.columns).alias("sample"),
    )
    events = cmds.withColumn("sample", F.lit(None).cast(smp.schema["sample"].dataType)).unionByName(smp)
    governed = segmented(
        events, ["device_id"], "t", ["t", "kind", "id"], [("last", "state", "governing")], materialize=materialize
    )
    return (
        governed.where((F.col("kind") == 1) & (F.col("governing").isNull() | (F.col("governing") == START)))
        .select("sample.*")
    )


def first_message_number(device: Column) -> Column:
    """Direct devices count messages from 1, gateways from 0."""
    return F.when(device.startswith(DIRECT_DEVICE_PREFIX), F.lit(1)).otherwise(F.lit(0))


def number_attempts(samples: DataFrame) -> DataFrame:
    """Number each device's read attempts in (sampled_at, sample_id) order, as the device would."""
    numbered = segmented(samples, ["device_id"], "sampled_at", ["sampled_at", "sample_id"], [("number", None, "_pos")])
    return numbered.withColumn(
        "message_number", (F.col("_pos") - 1 + first_message_number(F.col("device_id"))).cast("bigint")
    ).drop("_pos")


def failed_read(temperature: str = "temperature", humidity: str = "humidity") -> Column:
    return F.col(temperature).isNull() | F.col(humidity).isNull()


def message_sequence(samples: DataFrame, commands: DataFrame) -> DataFrame:
    """Gate samples, then number the kept read attempts; failed reads take a number too."""
    kept = start_stop_gate(samples, commands)
    return number_attempts(kept).select(
        "sample_id", "device_id", "sampled_at", "message_number", failed_read().alias("failed")
    )


def command_state_intervals(commands: DataFrame) -> DataFrame:
    """Maximal on/off runs per device from its start/stop commands.

    The run before the first command is 'on' with an open start; a first 'start'
    merges into it. Repeated commands of the current state change nothing.
    """
    cmds = counting_commands(commands)
    # one effective command per device and instant: the highest command_id
    per_instant = cmds.groupBy("device_id", "command_time").agg(
        F.max_by("command", "command_id").alias("command")
    ).withColumn("state", F.when(F.col("command") == START, F.lit("on")).otherwise(F.lit("off")))
    with_prev = segmented(
        per_instant, ["device_id"], "command_time", ["command_time"], [("prev", "state", "prev_state")]
    )
    changes = with_prev.where(F.col("state") != F.coalesce(F.col("prev_state"), F.lit("on"))).select(
        "device_id", "state", F.col("command_time").alias("valid_from")
    )
    changes = segmented(
        changes.withColumn("_t", F.col("valid_from")), ["device_id"], "valid_from", ["valid_from"],
        [("next", "_t", "valid_to")],
    ).drop("_t")
    first_change = changes.groupBy("device_id").agg(F.min("valid_from").alias("valid_to"))
    initial = (
        per_instant.select("device_id").distinct()
        .join(first_change, "device_id", "left")
        .select("device_id", F.lit("on").alias("state"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    )
    return initial.unionByName(changes.select("device_id", "state", "valid_from", "valid_to"))


def stop_command_check(envelopes: DataFrame, commands: DataFrame) -> DataFrame:
    """Every period in which a device was told to be off, and the messages that it sent all the same.

    A message's time is when it was created, or when it arrived if that is unknown. Rows of one
    position in the log count once; those without a device are left out.
    """
    changes = command_state_intervals(commands).where(F.col("valid_from").isNotNull())
    periods = changes.where("state = 'off'").select(
        "device_id", F.col("valid_from").alias("stopped_at"), F.col("valid_to").alias("restarted_at")
    )
    told = changes.select(
        "device_id", F.col("valid_from").alias("t"), F.lit(0).alias("kind"), F.struct("state", "valid_from").alias("told")
    )
    sent = (
        envelopes.select("partition", "offset", device_id().alias("device_id"), F.coalesce("created_time", "enqueued_time").alias("t"))
        .where(F.col("device_id").isNotNull())
        .distinct()
        .join(periods.select("device_id").distinct(), "device_id", "left_semi")
        .select("device_id", "t", F.lit(1).alias("kind"))
    )
    events = told.unionByName(sent, allowMissingColumns=True)
    governed = segmented(events, ["device_id"], "t", ["t", "kind"], [("last", "told", "standing")])
    counts = (
        governed.where("kind = 1 and standing.state = 'off'")
        .groupBy("device_id", F.col("standing.valid_from").alias("stopped_at"))
        .agg(F.count(F.lit(1)).alias("n_messages"), F.max("t").alias("last_sent"))
    )
    return periods.join(counts, ["device_id", "stopped_at"], "left").select(
        "device_id", "stopped_at", "restarted_at", F.coalesce("n_messages", F.lit(0)).alias("n_messages"), "last_sent"
    )
