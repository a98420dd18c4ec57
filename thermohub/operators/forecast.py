"""When a device's share of anomalous readings will reach a limit, by a straight line through its past."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermohub.sources.workspace import shared_root

HORIZON_DAYS = 365
#: The line counts as at the limit from this little below it.
TOLERANCE = 1e-9


def maintenance_forecast(scored: DataFrame, limit: float = 0.5, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per device from scored readings (device_id, day, prediction).

    The least-squares line runs through all readings of a device. ``level`` is its value on the
    newest day of all devices, ``due_date`` the first day from then on, within the horizon, on which
    the line is at the limit. A device seen on one day only has no line.
    """
    shared_root(scored.sparkSession)
    daily = (
        scored.groupBy("device_id", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("prediction").alias("k"))
        .checkpoint()
    )
    newest = daily.agg(F.max("day")).first()[0]
    today = F.lit(newest).cast("date")
    # days are counted from the newest one, so the sums stay small and exact
    x = F.datediff("day", today).cast("long")
    sums = daily.groupBy("device_id").agg(
        F.sum("n").alias("n_readings"),
        *[F.sum(value).cast("decimal(19,0)").alias(name) for name, value in {
            "n": F.col("n"), "x": x * F.col("n"), "y": F.col("k"), "xx": x * x * F.col("n"), "xy": x * F.col("k"),
        }.items()],
    )
    spread = F.expr("n * xx - x * x").cast("double")
    lines = sums.select(
        "device_id", "n_readings",
        F.try_divide(F.expr("n * xy - x * y").cast("double"), spread).alias("slope"),
        F.try_divide(F.expr("xx * y - x * xy").cast("double"), spread).alias("level"),
    )
    missing = F.lit(limit - TOLERANCE) - F.col("level")
    days = F.when(missing <= 0, F.lit(0.0)).when(F.col("slope") > 0, F.ceil(F.try_divide(missing, "slope")).cast("double"))
    return lines.withColumn("due_date", F.when(days <= horizon_days, F.date_add(today, days.cast("int"))))
