"""End-to-end edge flow as one batch job.

Logged readings are replayed as the messages the gateways would send, routed to the scorer by the
gateway's route table, scored with the newest registered model and routed on to the hub. The link
to the hub was down at the end of the log: what waited longer than the offline limit is set aside,
the rest fills the chart buffers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermohub.functions.clock import utc_wall_clock
from thermohub.functions.envelope import MICROS_PER_SECOND, body_text, device_id, seconds_between
from thermohub.functions.payload import is_reading, reading_fields, with_payload
from thermohub.functions.scoring import confidence, prediction
from thermohub.operators import encode
from thermohub.operators import model as clf
from thermohub.operators.messages import OFFLINE_LIMIT_SECONDS, TELEMETRY_INPUT
from thermohub.operators.routing import route_messages
from thermohub.sources import sinks, tables
from thermohub.sources.workspace import run_folder

SCORER_SOURCE = "/messages/modules/anomaly_scorer/outputs/upstream"
HUB = "$upstream"
OUTAGE_SECONDS = 21_600


def score_and_monitor_flow(
    spark: SparkSession,
    data_dir: str,
    name: str = clf.MODEL_NAME,
    n: int = 10,
    ttl_seconds: int = OFFLINE_LIMIT_SECONDS,
    outage_seconds: int = OUTAGE_SECONDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay, route, score, expire and buffer: each gateway's newest ``n`` scored points.

    Messages sent in the last ``outage_seconds`` of the log reach the hub at its end. All scored
    messages are stored under ``expired=false`` and ``expired=true``.
    """
    model = clf.resolve_model(tables.model_registry(spark, data_dir), name)
    samples, routes = tables.sensor_samples(spark, data_dir), tables.message_routes(spark, data_dir)
    sent = encode.as_envelopes(encode.reading_replay_encode(samples)).where("source is not null")
    to_scorer = route_messages(sent, routes.where(F.col("destination").contains(TELEMETRY_INPUT)))
    parsed = with_payload(to_scorer, body_text(), reading_fields()).select(
        F.col("offset").alias("sample_id"), "created_time", device_id().alias("device_id"), "p"
    ).where(is_reading(F.col("p")))
    margin = model.margin({"ambient_temperature": "p.temperature", "ambient_humidity": "p.humidity"})
    scored = parsed.select(
        "device_id",
        "sample_id",
        "created_time",
        F.col("p.temperature").alias("temperature"),
        F.col("p.humidity").alias("humidity"),
        prediction(margin).alias("prediction"),
        confidence(margin).alias("probability"),
        F.lit(SCORER_SOURCE).alias("source"),
    )
    # several routes may lead a message to the scorer or on to the hub, which gets it once
    upstream = route_messages(scored, routes.where(F.col("destination") == HUB)).drop("route_name", "destination", "source")
    at_hub = upstream.dropDuplicates(["sample_id"]).withColumn("enqueued_time", _arrival(samples, outage_seconds))
    expired = seconds_between("enqueued_time", "created_time") > ttl_seconds
    stored = sinks.split_table(at_hub.withColumn("expired", expired), "expired", out_dir or run_folder(spark, "edge-flow"))
    newest_first = Window.partitionBy("device_id").orderBy(F.desc("created_time"), F.desc("sample_id"))
    return (
        stored.where("not expired")
        .withColumn("rank", F.row_number().over(newest_first))
        .where(F.col("rank") <= n)
        .withColumn("point_time", utc_wall_clock(F.col("created_time")))
        .select("device_id", "rank", "sample_id", "point_time", "temperature", "humidity", "prediction", "probability")
    )


def _arrival(samples: DataFrame, outage_seconds: int):
    """When a message sent at ``created_time`` reaches the hub: at once, or when the link is back."""
    back = samples.agg(F.max(F.unix_micros("sampled_at"))).first()[0]
    down = F.unix_micros("created_time") > F.lit(back) - outage_seconds * MICROS_PER_SECOND
    return F.when(down, F.timestamp_micros(F.lit(back))).otherwise(F.col("created_time"))
