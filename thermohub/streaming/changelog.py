"""A durable sink for running aggregates.

Update-mode streams emit the changed groups of every micro-batch. Each batch is
written to its own ``batch_id=<n>`` folder with overwrite, so a replayed batch
replaces its own output instead of adding to it (exactly once). The current
value of a group is its row from the highest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


def _writer(path: str, fmt: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COL}={batch_id}")

    return write


def changelog_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's updated rows to ``path`` under its batch id."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_writer(path, fmt))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_changelog(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def current_state(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Latest row of every group: the one from the highest batch id."""
    value_cols = [c for c in changes.columns if c not in keys and c != BATCH_COL]
    latest = F.max_by(F.struct(*value_cols), F.col(BATCH_COL))
    return changes.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def current_snapshots(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of every group's latest snapshot (a snapshot may hold several rows)."""
    newest = changes.groupBy(*keys).agg(F.max(BATCH_COL).alias("_latest"))
    joined = changes.join(newest, [*keys], "inner")
    return joined.where(F.col(BATCH_COL) == F.col("_latest")).drop("_latest", BATCH_COL)
