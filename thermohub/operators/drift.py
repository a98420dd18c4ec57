"""How far live readings have moved from the readings a classifier was trained on.

The measure is the largest difference between the two cumulative distributions, from all values.
Values are counted first. Running totals are taken within narrow ranges of values and added to the
totals of the ranges below, so no task sorts the values of a whole day or of the training table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermohub.sources.workspace import shared_root

#: Ranges of values per unit (degree or per cent).
RANGES_PER_UNIT = 100


def feature_drift(live: DataFrame, training: DataFrame) -> DataFrame:
    """Compare each day's values with the training values, feature by feature.

    ``live`` has the columns day, feature and value, ``training`` has feature and value; neither
    holds nulls or NaN. Without training values, mean_training and distance are null.
    """
    rows = live.select("day", "feature", "value").unionByName(
        training.select(F.lit(None).cast("date").alias("day"), "feature", "value")
    )
    shared_root(live.sparkSession)
    counts = rows.groupBy("feature", "day", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = counts.withColumn("range", F.rint(F.col("value") * RANGES_PER_UNIT))

    trained = F.when(F.col("day").isNull(), F.col("n"))
    here = (Window.currentRow, Window.currentRow)
    up_to = (Window.unboundedPreceding, Window.currentRow)
    feature, daily = Window.partitionBy("feature"), Window.partitionBy("feature", "day")
    by_range = feature.orderBy("range")
    below = (
        counts.groupBy("feature", "day", "range")
        .agg(F.sum("n").alias("n"), F.sum(F.col("value") * F.col("n")).alias("total"))
        .select(
            "feature", "day", "range",
            F.sum("n").over(daily).alias("n_live"),
            F.sum("total").over(daily).alias("sum_live"),
            F.coalesce(F.sum(trained).over(feature), F.lit(0)).alias("n_training"),
            F.sum(F.when(F.col("day").isNull(), F.col("total"))).over(feature).alias("sum_training"),
            (F.sum("n").over(daily.orderBy("range")) - F.col("n")).alias("live_below"),
            (_total(trained, by_range.rangeBetween(*up_to)) - _total(trained, by_range.rangeBetween(*here))).alias("training_below"),
        )
        .where("day is not null")
    )

    by_value = Window.partitionBy("feature", "range").orderBy("value")
    running = counts.select(
        "feature", "day", "range", "n",
        F.sum("n").over(Window.partitionBy("feature", "range", "day").orderBy("value")).alias("live_here"),
        _total(trained, by_value.rangeBetween(*up_to)).alias("training_here"),
        _total(trained, by_value.rangeBetween(*here)).alias("training_equal"),
    ).where("day is not null")

    # the difference is largest at a live value or just below one
    live_share = (F.col("live_below") + F.col("live_here")) / F.col("n_live")
    live_share_below = (F.col("live_below") + F.col("live_here") - F.col("n")) / F.col("n_live")
    training_up_to = F.col("training_below") + F.col("training_here")
    at = F.abs(live_share - F.try_divide(training_up_to, "n_training"))
    just_below = F.abs(live_share_below - F.try_divide(training_up_to - F.col("training_equal"), "n_training"))
    totals = ["n_live", "n_training", "sum_live", "sum_training"]
    return (
        running.join(below, ["feature", "day", "range"])
        .groupBy("day", "feature", *totals)
        .agg(F.max(F.greatest(at, just_below)).alias("distance"))
        .select(
            "day", "feature", "n_live", "n_training",
            (F.col("sum_live") / F.col("n_live")).alias("mean_live"),
            F.try_divide("sum_training", "n_training").alias("mean_training"),
            "distance",
        )
    )


def _total(n, window):
    return F.coalesce(F.sum(n).over(window), F.lit(0))
