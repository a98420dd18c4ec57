"""When a sensor's level changed most: the date that best splits its values into two levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermohub.functions.envelope import body_text, device_id, utc_date
from thermohub.functions.payload import reading_fields, with_payload
from thermohub.operators.messages import distinct_positions

MEASURES = ("temperature", "humidity")
#: Splits this close to the best one, as a share of the unsplit error, tie with it.
TIE = 1e-9


def measured_values(envelopes: DataFrame) -> DataFrame:
    """Each device's temperatures and humidities by arrival date, one row per value, no NaN.

    A message may hold only one of the two.
    """
    rows = with_payload(envelopes, body_text(), reading_fields()).select(
        "partition", "offset", device_id().alias("device_id"), utc_date("enqueued_time").alias("day"),
        *[F.col(f"p.{name}").alias(name) for name in MEASURES],
    )
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in MEASURES]))
    return (
        distinct_positions(rows.where(F.col("device_id").isNotNull()))
        .select("device_id", "day", each.alias("m"))
        .select("device_id", "day", "m.*")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def level_shifts(values: DataFrame) -> DataFrame:
    """The date that splits each device's values of a measure with the smallest squared error around two means.

    Values are first reduced to one row per device, measure and day. Splitting N values into n and m
    lowers their squared error by ``n * m / N`` times the squared difference of the two means, so daily
    counts and means are enough to find the best date. Sensors with values on one day only are left out.
    """
    daily = values.groupBy("device_id", "measure", "day").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    )
    sensor = Window.partitionBy("device_id", "measure")
    earlier = sensor.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = sensor.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def mean(side) -> Column:
        return F.sum(F.col("n") * F.col("mean")).over(side) / F.sum("n").over(side)

    splits = daily.select(
        "device_id", "measure", F.col("day").alias("shift_date"),
        F.sum("n").over(earlier).alias("n_before"), F.sum("n").over(later).alias("n_after"),
        mean(earlier).alias("mean_before"), mean(later).alias("mean_after"),
        (F.col("n") * (F.col("variance") + F.pow(F.col("mean") - mean(sensor), F.lit(2)))).alias("error"),
        (F.min("low").over(sensor) == F.max("high").over(sensor)).alias("constant"),
    )
    lowered = F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after")) * F.pow(
        F.col("mean_after") - F.col("mean_before"), F.lit(2)
    )
    rated = splits.withColumn("error", F.sum("error").over(sensor)).withColumn("lowered", F.when(F.col("constant"), 0.0).otherwise(lowered))
    close = F.col("lowered") >= F.max("lowered").over(sensor) - F.when(F.col("constant"), 0.0).otherwise(TIE * F.col("error"))
    best = rated.withColumn("close", close).where("close and n_before is not null")
    found = F.struct(
        "shift_date", "n_before", "n_after", "mean_before", "mean_after",
        F.when(F.col("constant"), 0.0).otherwise(F.col("lowered") / F.col("error")).alias("explained"),
    )
    return best.groupBy("device_id", "measure").agg(F.min_by(found, "shift_date").alias("found")).select("device_id", "measure", "found.*")
