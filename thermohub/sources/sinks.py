"""Sinks: partitioned tables, the raw archive, outgoing messages and staged tables.

Every streaming sink takes its own checkpoint folder, so each consumer tracks
its own progress and resumes from it; file sinks commit through their metadata
log, so a restart never writes a batch twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermohub.sources.tables import ENVELOPE

# Spark's built-in Avro data source, addressed by class name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

CURATED_PARTITIONS = ("date_enqueued", "hour_enqueued")


def by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of each table partition together before a write.

    Spark merges small partitions and splits large ones to the size the session asks for
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), so an hour gets as many files as its
    rows need, whatever the shuffle parallelism.
    """
    return df.hint("rebalance", *partition_by)


def triggered(writer, available_now: bool, processing_time: str | None):
    """Set how a stream's writer runs: over what there is, at intervals, or without pause."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def partitioned_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = CURATED_PARTITIONS,
    table_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a table partitioned by ``partition_by``.

    ``fmt`` is a parameter so a lakehouse format can be used where installed.
    With ``table_name`` the table is registered in the catalog at ``path``.
    """
    stream = by_partition(stream, partition_by)
    writer = (
        stream.writeStream.outputMode("append")
        .format(fmt)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = triggered(writer, available_now, processing_time)
    if table_name:
        return writer.option("path", path).toTable(table_name)
    return writer.start(path)


def memory_view(stream: DataFrame, name: str, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Debug sink: rows go to an in-memory view queryable as ``spark.table(name)``."""
    return (
        stream.writeStream.format("memory")
        .queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def table_append(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append a stream to a plain parquet table."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return triggered(writer, available_now, processing_time).start(path)


def split_table(df: DataFrame, flag: str, path: str) -> DataFrame:
    """Write the rows to two outputs under ``path``, one for each value of a boolean, and read both back."""
    df.write.partitionBy(flag).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def avro_archive(
    envelopes: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Store every envelope, unparsed and unfiltered, as Avro files under ``path``."""
    writer = (
        envelopes.select(*[F.col(f.name) for f in ENVELOPE.fields])
        .writeStream.format(AVRO_FORMAT)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return triggered(writer, available_now, processing_time).start(path)


def read_avro_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro archive back with the envelope schema (committed files only)."""
    return spark.read.format(AVRO_FORMAT).schema(ENVELOPE).load(path)


def encode_message(payload: Column, output: str) -> list[Column]:
    """Outgoing message columns: JSON body (nulls kept), a fresh UUID and the output name."""
    return [
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("body"),
        F.expr("uuid()").alias("message_id"),
        F.lit(output).alias("output"),
    ]


def message_files(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "json",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish outgoing messages as files, partitioned by output name."""
    writer = (
        messages.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("output")
    )
    return triggered(writer, available_now, processing_time).start(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder (or file) exists, on any Hadoop-compatible file system."""
    return file_kind(spark, path) is not None


def file_kind(spark: SparkSession, path: str) -> str | None:
    """'file', 'dir', or None when ``path`` does not exist; checked on the session's Hadoop file
    system, or locally when the session has no JVM gateway (a remote client session)."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        local = path.removeprefix("file:")
        return ("file" if os.path.isfile(local) else "dir") if os.path.exists(local) else None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return None
    return "file" if fs.getFileStatus(hpath).isFile() else "dir"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def stage_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a stored table with ``df`` (the previous copy is overwritten)."""
    df.write.mode("overwrite").format(fmt).save(path)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a staged table."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a stored table."""
    df.write.mode("append").format(fmt).save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; all others stay untouched."""
    (
        by_partition(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(path)
    )


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
