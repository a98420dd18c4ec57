"""The start/stop gate while samples and commands both arrive as streams, in any order.

A command can come after the samples that it governs. What has arrived is therefore kept, and each
micro-batch works out anew the days that it touches: those of its samples, and those from each of
its commands to the device's next one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermohub.functions.envelope import utc_date
from thermohub.operators.commands import counting_commands, start_stop_gate
from thermohub.operators.segments import segmented
from thermohub.sources import partitions, sinks
from thermohub.sources.hub import file_stream
from thermohub.sources.tables import DEVICE_COMMANDS, SENSOR_SAMPLES

DAY = "day"


def _of_batch(name: str) -> Column:
    return F.col(partitions.BATCH) == F.lit(name)


def days_governed(commands: DataFrame, name: str, last_day: date) -> DataFrame:
    """The days, up to ``last_day``, that the commands of one micro-batch reach before the device's next command."""
    timed = commands.withColumn("following", F.col("command_time"))
    order = ["command_time", "command_id"]
    known = segmented(timed, ["device_id"], order[0], order, [("next", "following", "until")], materialize=False)
    end = F.least(utc_date("until"), F.lit(last_day))  # the least of those that are not null
    return known.where(_of_batch(name) & (F.col(DAY) <= end)).select(F.explode(F.sequence(F.col(DAY), end)).alias(DAY))


def gate_samples(
    spark: SparkSession,
    samples: str,
    commands: str,
    out_path: str,
    arrived_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Keep a table of the samples that pass the gate, right for all that has arrived so far.

    ``out_path`` is partitioned by the sample's UTC date, and only the dates that a micro-batch touches
    are read and rewritten. ``arrived_path`` keeps all samples and commands. All commands are read
    each time, as the one that governs a day may be much older.
    """
    sampled = file_stream(spark, samples, SENSOR_SAMPLES, max_files_per_trigger=max_files_per_trigger)
    told = counting_commands(file_stream(spark, commands, DEVICE_COMMANDS, max_files_per_trigger=max_files_per_trigger))
    both = sampled.select(F.struct(*SENSOR_SAMPLES.names).alias("sample")).unionByName(
        told.select(F.struct(*DEVICE_COMMANDS.names).alias("command")), allowMissingColumns=True
    )

    def keep(batch: DataFrame, kind: str, time: str, name: str, again: bool) -> DataFrame:
        """Store the batch's rows of one kind and return all that have arrived."""
        rows = batch.where(F.col(kind).isNotNull()).select(f"{kind}.*").withColumn(DAY, utc_date(time))
        partitions.append_batch(rows, name, again, f"{arrived_path}/{kind}", [DAY])
        schema = rows.withColumn(partitions.BATCH, F.lit(name)).schema
        return sinks.scan_table(batch.sparkSession, f"{arrived_path}/{kind}", schema=schema)

    def write(batch: DataFrame, name: str, again: bool) -> None:
        session = batch.sparkSession
        if again:
            partitions.finish_interrupted(session, out_path)
        batch.persist()
        seen = keep(batch, "sample", "sampled_at", name, again)
        orders = keep(batch, "command", "command_time", name, again)
        batch.unpersist()
        last_day = seen.agg(F.max(DAY)).first()[0]
        if last_day is None:
            return
        touched = seen.where(_of_batch(name)).select(DAY).unionByName(days_governed(orders, name, last_day)).distinct()
        days = touched.collect()  # at most one row per date
        if days:
            governed = seen.where(F.col(DAY).isin([row[DAY] for row in days])).select(*SENSOR_SAMPLES.names)
            passing = start_stop_gate(governed, orders, materialize=False).withColumn(DAY, utc_date("sampled_at"))
            partitions.replace(passing, out_path, [DAY], scope=session.createDataFrame(days, touched.schema))

    return partitions.batch_sink(both, checkpoint, write, **trigger)
