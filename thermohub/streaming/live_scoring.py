"""Score the message stream with the classifier version in force when each message arrived."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermohub.functions.envelope import body_text, device_id, utc_date
from thermohub.functions.payload import reading_fields, reject_reason, with_payload
from thermohub.functions.scoring import TELEMETRY_FEATURES, LinearModel, confidence, prediction
from thermohub.operators.messages import TELEMETRY_INPUT, input_filter
from thermohub.operators.model import MODEL_NAME, versions_in_force
from thermohub.sources import partitions, sinks
from thermohub.sources.hub import hub_stream
from thermohub.sources.tables import MODEL_REGISTRY

BY_DATE = ("date_enqueued",)


def score_as_of(versions: Sequence[tuple[int, LinearModel]], time: str, columns: Mapping[str, str]) -> Column:
    """Version and margin of the newest of ``versions`` at ``time``; null before the first one."""
    found = F.lit(None).cast("struct<version: int, margin: double>")
    for since, model in versions:
        score = F.struct(F.lit(model.version).alias("version"), model.margin(columns).alias("margin"))
        found = F.when(F.unix_micros(time) >= F.lit(since), score).otherwise(found)
    return found


def score_with_upgrades(
    spark: SparkSession,
    source: str,
    registry_path: str,
    out_path: str,
    rejects_path: str,
    checkpoint: str,
    name: str = MODEL_NAME,
    input_name: str = TELEMETRY_INPUT,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Score the readings addressed to the scorer; set the others aside with a reason.

    The registry is read anew for every micro-batch, so a version counts as soon as it is registered.
    A message keeps to the versions registered before it arrived, whenever it is processed.
    """

    def registered() -> list[tuple[int, LinearModel]]:
        return versions_in_force(sinks.scan_table(spark, registry_path, schema=MODEL_REGISTRY), name)

    registered()  # an unknown name fails before the stream starts
    text = body_text()
    messages = input_filter(hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger), input_name)
    parsed = with_payload(messages, text, reading_fields()).select(
        "partition", "offset", "enqueued_time", device_id().alias("device_id"),
        F.col("p.temperature").alias("temperature"), F.col("p.humidity").alias("humidity"),
        reject_reason(text, F.col("p")).alias("reason"), utc_date("enqueued_time").alias(BY_DATE[0]),
    )

    def write(batch: DataFrame, batch_name: str, again: bool) -> None:
        batch.persist()
        scored = batch.where("reason is null").withColumn("score", score_as_of(registered(), "enqueued_time", TELEMETRY_FEATURES))
        scored = scored.select(
            "partition", "offset", "enqueued_time", "device_id", "temperature", "humidity",
            F.col("score.version").alias("model_version"),
            prediction(F.col("score.margin")).alias("prediction"),
            confidence(F.col("score.margin")).alias("probability"),
            *BY_DATE,
        )
        rejects = batch.where("reason is not null").select("partition", "offset", "enqueued_time", "device_id", "reason", *BY_DATE)
        partitions.append_batch(scored, batch_name, again, out_path, BY_DATE)
        partitions.append_batch(rejects, batch_name, again, rejects_path, BY_DATE)
        batch.unpersist()

    return partitions.batch_sink(parsed, checkpoint, write, **trigger)
