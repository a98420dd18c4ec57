"""Fill a new curated table from the raw archive, then carry on from the live log."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermohub.operators.readings import curated_telemetry
from thermohub.sources import partitions, sinks
from thermohub.sources.hub import first_seen_end, hub_stream, start_position_filter


def archive_then_live(
    spark: SparkSession,
    archive: str,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Read the Avro archive to its end, then start the ingest from the log right after it.

    The archive's last offset in each hub partition is stored on the first start. Messages up to it
    come from the archive, all others from the log, so neither an overlap nor an archive that keeps
    growing doubles a row. A restart goes on in the phase that was cut off. ``origin`` names the
    phase that a row came with.
    """
    end = first_seen_end(spark, archive, f"{checkpoint}/archive-end", sinks.AVRO_FORMAT)
    after_archive = F.lit(True) if not end else start_position_filter("latest", current_latest=end)

    def curated(path: str, fmt: str, part: Column, origin: str, **how) -> StreamingQuery:
        messages = hub_stream(spark, path, fmt, max_files_per_trigger).where(part)
        rows = curated_telemetry(messages).withColumn("origin", F.lit(origin))
        return partitions.append_stream(rows, table_path, f"{checkpoint}/{origin}", sinks.CURATED_PARTITIONS, **how)

    sinks.run_to_end(curated(archive, sinks.AVRO_FORMAT, ~after_archive, "archive"))
    return curated(source, "parquet", after_archive, "log", **trigger)
