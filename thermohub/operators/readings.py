"""Operators on parsed readings: curated rows, alerts, statistics and quality.

A reading is a message whose body is one JSON object with numeric, non-NaN
``temperature`` and ``humidity``, in any dialect. Bodies are parsed once per
job into only the fields it needs; the projection then drops the body, so the
deduplicating shuffle on (partition, offset) carries a few narrow columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermohub.functions.envelope import body_text, device_id, hour_start, utc_date, utc_hour
from thermohub.functions.payload import KNOWN_FIELDS, is_reading, reading_fields, reject_reason, with_payload
from thermohub.operators.messages import distinct_positions
from thermohub.operators.segments import segmented

ALERT_THRESHOLD = 30.0
CURATED_FIELDS = {"messageId": "int", "temperature": "double", "humidity": "double"}

# Columns of the older ingest, which kept no message ids, and what they are called now.
OLDER_COLUMNS = {
    "Date_Enqueued": "date_enqueued", "Hour_Enqueued": "hour_enqueued", "Enqueued_Time": "enqueued_time",
    "Device_ID": "device_id", "Temperature": "temperature", "Humidity": "humidity",
}


def readings(envelopes: DataFrame, dedup: bool = True, keep_without_device: bool = False) -> DataFrame:
    """Usable readings with their arrival position and device.

    Columns: partition, offset, enqueued_time, device_id, temperature, humidity.
    """
    rows = (
        with_payload(envelopes, body_text(), reading_fields())
        .select("partition", "offset", "enqueued_time", device_id().alias("device_id"), "p")
        .where(is_reading(F.col("p")))
        .select(
            "partition", "offset", "enqueued_time", "device_id",
            F.col("p.temperature").alias("temperature"), F.col("p.humidity").alias("humidity"),
        )
    )
    if not keep_without_device:
        rows = rows.where(F.col("device_id").isNotNull())
    return distinct_positions(rows) if dedup else rows


def alert_flag(temperature: Column, threshold: float = ALERT_THRESHOLD) -> Column:
    """True when the temperature is strictly above the threshold; null and NaN give false."""
    return F.coalesce((temperature > F.lit(float(threshold))) & ~F.isnan(temperature), F.lit(False))


def temperature_alert(envelopes: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Every message with its parsed temperature and alert flag."""
    t = F.col("p.temperature")
    return with_payload(envelopes, body_text(), {"temperature": "double"}).select(
        "partition", "offset", device_id().alias("device_id"), t.alias("temperature"),
        alert_flag(t, threshold).alias("temperature_alert"),
    )


def alert_property(flag: Column) -> Column:
    """The flag as the direct dialect's ``temperatureAlert`` property text."""
    return F.when(flag, F.lit("true")).otherwise(F.lit("false"))


def alert_rate_by_device_day(envelopes: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    r = readings(envelopes)
    return (
        r.groupBy("device_id", utc_date("enqueued_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(F.when(F.col("temperature") > F.lit(float(threshold)), 1)).alias("n_alerts"),
        )
        .withColumn("alert_rate", F.col("n_alerts") / F.col("n_readings"))
    )


def hourly_device_stats(envelopes: DataFrame) -> DataFrame:
    r = readings(envelopes, keep_without_device=True)
    return r.groupBy("device_id", hour_start("enqueued_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    )


def daily_fleet_summary(envelopes: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    p = F.col("p")
    rows = distinct_positions(
        with_payload(envelopes, body_text(), reading_fields()).select(
            "partition", "offset", "enqueued_time", device_id().alias("device_id"),
            F.when(is_reading(p), p.getField("temperature")).alias("t"),
            is_reading(p).alias("ok"),
        )
    )
    # Aggregate per (day, device) first: map-side combine leaves one small row per
    # device and day, and the distinct device count needs no row expansion.
    per_device = rows.groupBy(utc_date("enqueued_time").alias("day"), "device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("ok"), 1)).alias("ok"),
        F.sum("t").alias("t_sum"),
        F.count("t").alias("t_n"),
        F.count(F.when(F.col("t") > F.lit(float(threshold)), 1)).alias("alerts"),
    )
    return per_device.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("n_messages"),
        F.count("device_id").alias("n_devices"),
        F.sum("ok").cast("bigint").alias("n_readings"),
        (F.sum("n") - F.sum("ok")).cast("bigint").alias("n_unusable"),
        F.try_divide(F.sum("t_sum"), F.sum("t_n")).alias("avg_temperature"),
        F.sum("alerts").cast("bigint").alias("n_alerts"),
    )


def approx_temperature_quantiles(envelopes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 temperature per device (mergeable quantile sketch)."""
    q = F.percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy)
    return (
        readings(envelopes)
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("q"))
        .select("device_id", "n_readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def device_latest_reading(envelopes: DataFrame) -> DataFrame:
    """Each device's most recent usable reading by arrival, and its reading count."""
    r = readings(envelopes)
    latest = F.max_by(
        F.struct("enqueued_time", "partition", "offset", "temperature", "humidity"),
        F.struct("enqueued_time", "partition", "offset"),
    )
    return r.groupBy("device_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("n_readings")).select(
        "device_id", "l.enqueued_time", "l.partition", "l.offset", "l.temperature", "l.humidity", "n_readings"
    )


def alert_episodes(envelopes: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Runs of consecutive over-threshold readings per device, by arrival order.

    Each hot reading is labelled with the arrival position of the last reading
    at or below the threshold before it; hot readings sharing that label form one
    episode, aggregated with partial aggregation.
    """
    r = readings(envelopes).withColumn("hot", F.col("temperature") > F.lit(float(threshold)))
    r = r.withColumn("cold_mark", F.when(~F.col("hot"), F.struct("enqueued_time", "partition", "offset")))
    labelled = segmented(
        r, ["device_id"], "enqueued_time", ["enqueued_time", "partition", "offset"],
        [("last", "cold_mark", "episode_after")],
    )
    return (
        labelled.where("hot")
        .groupBy("device_id", "episode_after")
        .agg(
            F.min("enqueued_time").alias("episode_start"),
            F.max("enqueued_time").alias("episode_end"),
            F.count(F.lit(1)).alias("n_readings"),
            F.max("temperature").alias("max_temperature"),
        )
        .drop("episode_after")
    )


def curated_telemetry(envelopes: DataFrame, with_message_id: bool = True) -> DataFrame:
    """The curated telemetry row of every message, repeats kept, none dropped.

    Without message ids the rows have the layout of the older ingest, ``OLDER_COLUMNS``.
    """
    p = F.col("p")
    rows = with_payload(envelopes, body_text(), CURATED_FIELDS).select(
        p.getField("messageId").alias("message_id"),
        utc_date("enqueued_time").alias("date_enqueued"),
        utc_hour("enqueued_time").alias("hour_enqueued"),
        "enqueued_time",
        device_id().alias("device_id"),
        p.getField("temperature").alias("temperature"),
        p.getField("humidity").alias("humidity"),
    )
    return rows if with_message_id else rows.select(*[F.col(new).alias(old) for old, new in OLDER_COLUMNS.items()])


# The curated projection as SQL over a view of decoded envelopes: arrival date and hour added.
CURATED_VIEW_SQL = """
SELECT message_id,
       date_from_unix_date(CAST(floor(unix_micros(enqueued_time) / 86400000000) AS INT)) AS date_enqueued,
       CAST(pmod(floor(unix_micros(enqueued_time) / 3600000000), 24) AS INT) AS hour_enqueued,
       enqueued_time, device_id, temperature, humidity
FROM {view}
"""


def curated_telemetry_sql(envelopes: DataFrame, view: str = "hub_decoded") -> DataFrame:
    """The curated rows through SQL: decoded envelopes are registered as a temporary view
    and the arrival date and hour are added in a query, which works on a stream as well."""
    p = F.col("p")
    with_payload(envelopes, body_text(), CURATED_FIELDS).select(
        p.getField("messageId").alias("message_id"), "enqueued_time", device_id().alias("device_id"),
        p.getField("temperature").alias("temperature"), p.getField("humidity").alias("humidity"),
    ).createOrReplaceTempView(view)
    return envelopes.sparkSession.sql(CURATED_VIEW_SQL.format(view=view))


def scored_telemetry(envelopes: DataFrame) -> DataFrame:
    """Curated rows of the gateways' scored messages, keeping prediction, confidence and device clock."""
    p = F.col("p")
    fields = {
        "prediction": "int_or_absent", "probability": "double", "temperature": "double",
        "humidity": "double", "timestamp": "string",
    }
    return with_payload(envelopes, body_text(), fields).where(p.getField("prediction_present")).select(
        utc_date("enqueued_time").alias("date_enqueued"),
        utc_hour("enqueued_time").alias("hour_enqueued"),
        "enqueued_time",
        device_id().alias("device_id"),
        p.getField("timestamp").alias("device_clock"),
        p.getField("temperature").alias("temperature"),
        p.getField("humidity").alias("humidity"),
        p.getField("prediction").alias("prediction"),
        p.getField("probability").alias("probability"),
    )


def payload_parse(envelopes: DataFrame) -> DataFrame:
    """Every body parsed into the union of the known payload fields, with a malformed flag."""
    p = F.col("p")
    return with_payload(envelopes, body_text(), KNOWN_FIELDS).select(
        "partition",
        "offset",
        p.getField("messageId").alias("message_id"),
        p.getField("messageCount").alias("message_count"),
        p.getField("deviceId").alias("device_name"),
        p.getField("temperature").alias("temperature"),
        p.getField("humidity").alias("humidity"),
        p.getField("timestamp").alias("device_clock"),
        p.getField("prediction").alias("prediction"),
        p.getField("probability").alias("probability"),
        p.getField("malformed").alias("malformed"),
    )


def bad_record_quarantine(envelopes: DataFrame) -> DataFrame:
    """Every message with its parsed reading, ``valid`` and the first reject reason."""
    text = body_text()
    p = F.col("p")
    reason = reject_reason(text, p)
    return with_payload(envelopes, text, reading_fields()).select(
        "partition",
        "offset",
        device_id().alias("device_id"),
        p.getField("temperature").alias("temperature"),
        p.getField("humidity").alias("humidity"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def quarantine_reason_summary(envelopes: DataFrame) -> DataFrame:
    text = body_text()
    rows = distinct_positions(
        with_payload(envelopes, text, reading_fields()).select(
            "partition", "offset", "enqueued_time", device_id().alias("device_id"), reject_reason(text, F.col("p")).alias("reason")
        ).where(F.col("reason").isNotNull())
    )
    per_device = rows.groupBy(utc_date("enqueued_time").alias("day"), "reason", "device_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_device.groupBy("day", "reason").agg(
        F.sum("n").cast("bigint").alias("n_messages"), F.count("device_id").alias("n_devices")
    )


def message_id_gaps(envelopes: DataFrame) -> DataFrame:
    """Estimate lost readings of direct devices from gaps in their message numbers."""
    numbered = with_payload(envelopes, body_text(), {"messageId": "int"})
    rows = numbered.select(device_id().alias("device_id"), F.col("p.messageId").alias("mid")).where(
        F.col("device_id").isNotNull() & F.col("mid").isNotNull()
    )
    per_id = rows.groupBy("device_id", "mid").agg(F.count(F.lit(1)).alias("n"))
    out = per_id.groupBy("device_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),
        F.min("mid").alias("min_id"),
        F.max("mid").alias("max_id"),
    )
    return out.withColumn(
        "n_missing", (F.col("max_id").cast("bigint") - F.col("min_id").cast("bigint") + 1 - F.col("n_ids")).cast("bigint")
    )


def sensor_read_failure_rate(samples: DataFrame) -> DataFrame:
    """Share of failed sensor reads per device and UTC day, with the day's usual sensor."""
    failed = (
        F.col("temperature").isNull() | F.col("humidity").isNull()
        | F.isnan("temperature") | F.isnan("humidity")
    )
    day = utc_date("sampled_at")
    per_sensor = samples.select("device_id", day.alias("day"), "sensor", failed.alias("failed")).groupBy(
        "device_id", "day", "sensor"
    ).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("failed"), 1)).alias("nf"))
    # most frequent non-null sensor; ties go to the alphabetically first
    pick = F.min_by(F.col("sensor"), F.when(F.col("sensor").isNotNull(), F.struct(-F.col("n"), F.col("sensor"))))
    return per_sensor.groupBy("device_id", "day").agg(
        F.sum("n").cast("bigint").alias("n_attempts"),
        F.sum("nf").cast("bigint").alias("n_failed"),
        pick.alias("sensor"),
    ).select(
        "device_id", "day", "sensor", "n_attempts", "n_failed", (F.col("n_failed") / F.col("n_attempts")).alias("failure_rate")
    )


# Values failing sensors report instead of a reading (temperatures of exactly
# 85.0 and -40.0 degrees), and the humidity ceiling above which a reading is impossible.
FAULT_TEMPERATURES = (85.0, -40.0)
MAX_HUMIDITY = 100.0


def sensor_fault_readings(envelopes: DataFrame) -> DataFrame:
    """Per device and UTC day, usable readings that carry a sensor fault value."""
    r = readings(envelopes)
    t, h = F.col("temperature"), F.col("humidity")
    return (
        r.groupBy("device_id", utc_date("enqueued_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(F.when(t == F.lit(FAULT_TEMPERATURES[0]), 1)).alias("n_temperature_85"),
            F.count(F.when(t == F.lit(FAULT_TEMPERATURES[1]), 1)).alias("n_temperature_minus_40"),
            F.count(F.when(h > F.lit(MAX_HUMIDITY), 1)).alias("n_humidity_over_100"),
            F.count(F.when(t.isin(*FAULT_TEMPERATURES) | (h > F.lit(MAX_HUMIDITY)), 1)).alias("n_faulty"),
        )
        .withColumn("fault_share", F.col("n_faulty") / F.col("n_readings"))
    )


def alert_property_mismatch(envelopes: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Per device, readings whose own ``temperatureAlert`` property disagrees with the alert rule.

    Direct devices compute the flag themselves; a mismatch points at firmware
    with another threshold or comparison. Only readings carrying the property count.
    """
    rows = distinct_positions(
        with_payload(envelopes, body_text(), reading_fields()).select(
            "partition", "offset", device_id().alias("device_id"),
            F.col("properties").getItem("temperatureAlert").alias("sent"),
            "p",
        ).where(is_reading(F.col("p")) & F.col("sent").isNotNull())
        .select("partition", "offset", "device_id", "sent", alert_property(alert_flag(F.col("p.temperature"), threshold)).alias("rule"))
    )
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_flagged_readings"),
        F.count(F.when(F.col("sent") != F.col("rule"), 1)).alias("n_mismatches"),
        F.count(F.when((F.col("sent") == "true") & (F.col("rule") == "false"), 1)).alias("n_false_alerts"),
        F.count(F.when((F.col("sent") == "false") & (F.col("rule") == "true"), 1)).alias("n_missed_alerts"),
    )
