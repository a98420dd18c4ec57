"""Alerts for devices that fell silent, kept right while messages arrive late and out of order.

A device's messages form runs without a long silence inside. Runs merge in any order to the same
result, so they are all that has to be remembered. Runs and alerts are stored by UTC date. A
micro-batch reads and rewrites the dates of its messages and those that the clock has just passed,
however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermohub.functions.envelope import MICROS_PER_DAY, MICROS_PER_SECOND, device_id, utc_date
from thermohub.sources import partitions, sinks
from thermohub.sources.hub import hub_stream

DAY = "day"
RUNS = f"device_id string, first long, last long, {DAY} date"
ALERTS = f"device_id string, last_seen timestamp, alert_time timestamp, {DAY} date"


def message_spans(envelopes: DataFrame, threshold: int) -> DataFrame:
    """First and last arrival of each device in each stretch of ``threshold`` microseconds within a date."""
    arrival = F.unix_micros("enqueued_time")
    return (
        envelopes.groupBy(device_id().alias("device_id"), utc_date("enqueued_time").alias(DAY), F.floor(arrival / max(threshold, 1)).alias("stretch"))
        .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
        .select("device_id", "first", "last", DAY)
    )


def merged_runs(spans: DataFrame, threshold: int) -> DataFrame:
    """Join the spans of each device and date that lie at most ``threshold`` microseconds apart."""
    in_order = Window.partitionBy("device_id", DAY).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= reached + threshold, 0).otherwise(1)
    return (
        spans.withColumn("starts", starts)
        .withColumn("run", F.sum("starts").over(in_order))
        .groupBy("device_id", DAY, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("device_id", "first", "last", DAY)
    )


def silences(runs: DataFrame, threshold: int, clock: int) -> DataFrame:
    """Ends of runs that no message follows within the threshold, once the clock has passed it."""
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    ends = runs.where(F.col("device_id").isNotNull()).withColumn("following", following)
    until = F.col("last") + threshold
    silent = ends.where((until < F.lit(clock)) & (F.col("following").isNull() | (F.col("following") > until)))
    return silent.select("device_id", F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros(until).alias("alert_time"), DAY)


def _day(micros) -> Column:
    return utc_date(F.timestamp_micros(micros))


def offline_alerts(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    threshold_seconds: float = 600,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Keep a table of the silences longer than the threshold: raise each in time, withdraw those that late messages disprove.

    Messages without a device move the clock, which is the newest arrival of all. The alerts are
    under ``out_path/alerts``, the runs under ``out_path/runs``.
    """
    threshold = round(threshold_seconds * MICROS_PER_SECOND)
    alerts_path, runs_path = f"{out_path}/alerts", f"{out_path}/runs"

    def write(batch: DataFrame, name: str, again: bool) -> None:
        session = batch.sparkSession
        if again:
            for path in (alerts_path, runs_path):
                partitions.finish_interrupted(session, path)
        spans = message_spans(batch, threshold).persist()
        newest = spans.agg(F.max("last")).first()[0]
        if newest is None:
            return
        known = session.createDataFrame([], RUNS)
        if sinks.path_exists(session, runs_path):
            known = sinks.scan_table(session, runs_path, schema=RUNS)
        before = known.where(F.col(DAY) == F.lit(known.agg(F.max(DAY)).first()[0])).agg(F.max("last")).first()[0]
        clock = max(newest, newest if before is None else before)

        # a message bears on the alerts up to one threshold before it, the clock on those that it passes
        reach = F.sequence(_day(F.col("first") - threshold), F.col(DAY))
        touched = spans.select(F.explode(reach).alias(DAY))
        if before is not None:
            passed = F.col(DAY).between(_day(F.lit(before - threshold)), _day(F.lit(clock - threshold)))
            touched = touched.unionByName(known.where(passed).select(DAY))
        touched = touched.distinct()
        days = touched.collect()  # at most one row per date
        next_days = F.sequence(F.col(DAY), F.date_add(DAY, 1 + threshold // MICROS_PER_DAY))
        needed = [row[0] for row in session.createDataFrame(days, touched.schema).select(F.explode(next_days)).distinct().collect()]
        runs = merged_runs(known.where(F.col(DAY).isin(needed)).unionByName(spans), threshold)

        # alerts first: if the job stops here, the runs still tell where the clock was
        of_touched = F.col(DAY).isin([row[DAY] for row in days])
        partitions.replace(silences(runs, threshold, clock).where(of_touched), alerts_path, [DAY], session.createDataFrame(days, touched.schema))
        partitions.replace(runs.join(spans.select(DAY).distinct(), DAY, "left_semi"), runs_path, [DAY])
        spans.unpersist()

    stream = hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return partitions.batch_sink(stream.select("enqueued_time", "system_properties"), checkpoint, write, **trigger)


def standing_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts raised and not withdrawn."""
    return sinks.scan_table(spark, f"{out_path}/alerts", schema=ALERTS).drop(DAY)
