"""Changing stored tables one partition at a time, so that any reader sees plain files.

Replacing a partition deletes its old files just before the new ones take their place. The new rows
are therefore stored beside the table first. If a job stops half-way, the next writer finds them
there and finishes its work, so nothing is lost or doubled. Only one job may write to a table at a
time; any number may read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermohub.sources import sinks

#: Names the micro-batch that a row came with.
BATCH = "ingest_batch"
TARGET_BYTES = 128 * 1024 * 1024
CHANGE = "run string, partition_by array<string>, emptied array<string>, target_bytes long, applied boolean"


def replace(
    rows: DataFrame, path: str, partition_by: Sequence[str], scope: DataFrame | None = None, fmt: str = "parquet",
    target_bytes: int = TARGET_BYTES,
) -> None:
    """Put ``rows`` in place of the partitions they belong to, in files of about ``target_bytes``.

    The rows may be read from the table itself. Partitions of ``scope`` (a DataFrame of their values)
    that get no rows are emptied.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    staged = f"{path}_changes/{run}"
    rows.write.format(fmt).save(staged)
    emptied = []
    if scope is not None:
        names = F.concat_ws("/", *[F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in partition_by])
        filled = spark.read.format(fmt).schema(rows.schema).load(staged).select(*partition_by)
        left = scope.select(*partition_by).distinct().join(filled, list(partition_by), "left_anti")
        emptied = [row.name for row in left.select(names.alias("name")).collect()]
    change = (run, list(partition_by), emptied, target_bytes)
    _note(spark, path, change, False)
    _apply(spark, path, change, fmt)
    sinks.remove_own(spark, staged)


def _note(spark: SparkSession, path: str, change: tuple, applied: bool) -> None:
    sinks.append_table(spark.createDataFrame([(*change, applied)], CHANGE).coalesce(1), f"{path}_changes/journal")


def _dealt_out(staged: DataFrame, partition_by: Sequence[str], row_bytes: float, target_bytes: int) -> DataFrame:
    """The rows of each partition together; those of a partition beyond the target size in several files."""
    sizes = staged.groupBy(*partition_by).agg(F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) * row_bytes / target_bytes)).alias("_files"))
    # one row per partition, so the staged rows are shuffled once only
    dealt = staged.join(F.broadcast(sizes), list(partition_by)).withColumn("_file", F.floor(F.rand(1) * F.col("_files")))
    return dealt.repartition(*partition_by, "_file").select(*staged.columns)


def _apply(spark: SparkSession, path: str, change: tuple, fmt: str) -> None:
    run, partition_by, emptied, target_bytes = change
    staged = spark.read.format(fmt).load(f"{path}_changes/{run}")
    files = staged.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size"))
    row_bytes = (files.first()[0] or 0) / max(1, staged.count())
    (
        _dealt_out(staged, partition_by, row_bytes, target_bytes)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(path)
    )
    nothing = staged.drop(*partition_by).limit(0)
    for name in emptied:
        nothing.write.mode("overwrite").format(fmt).save(f"{path}/{name}")
    _note(spark, path, change, True)


def finish_interrupted(spark: SparkSession, path: str, fmt: str = "parquet") -> None:
    """Finish the replacement that a stopped job left half done, if there is one."""
    journal = f"{path}_changes/journal"
    if sinks.path_exists(spark, journal):
        changes = spark.read.schema(CHANGE).parquet(journal)
        for change in changes.groupBy(*changes.columns[:-1]).agg(F.max("applied").alias("applied")).where("not applied").collect():
            _apply(spark, path, tuple(change)[:-1], fmt)


def batch_sink(
    stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, str, bool], None], output_mode: str = "append",
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch to ``write`` with its name, and whether it may have been written before.

    Only the first batch of a run may: it is the one that a stop can have cut off.
    """
    first = [True]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(batch, f"{checkpoint}#{batch_id}", first[0])
        first[0] = False

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return sinks.triggered(writer, available_now, processing_time).start()


def append_batch(
    rows: DataFrame, name: str, again: bool, path: str, partition_by: Sequence[str], fmt: str = "parquet"
) -> None:
    """Append the rows of micro-batch ``name``, in place of what a stopped run left of that batch."""
    spark, rows = rows.sparkSession, rows.withColumn(BATCH, F.lit(name))
    if again and sinks.path_exists(spark, path):
        finish_interrupted(spark, path, fmt)
        table = spark.read.schema(rows.schema).format(fmt).load(path)
        cut_off = table.where(F.col(BATCH) == name).select(*partition_by).distinct()
        if not cut_off.isEmpty():
            others = table.join(cut_off, list(partition_by), "left_semi").where(~F.col(BATCH).eqNullSafe(F.lit(name)))
            replace(others, path, partition_by, cut_off, fmt)
    sinks.by_partition(rows, partition_by).write.mode("append").format(fmt).partitionBy(*partition_by).save(path)


def append_stream(
    stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str], fmt: str = "parquet", **trigger
) -> StreamingQuery:
    """Append a stream to a partitioned table that other jobs may rewrite between its runs."""

    def write(batch: DataFrame, name: str, again: bool) -> None:
        append_batch(batch, name, again, path, partition_by, fmt)

    return batch_sink(stream, checkpoint, write, **trigger)


def upsert_stream(
    stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str], partition_by: Sequence[str], fmt: str = "parquet", **trigger
) -> StreamingQuery:
    """Keep one row per key from a stream of changed rows: a new row takes the place of the old one.

    A key must always fall into the same partition. Only partitions with changes are rewritten.
    """

    def write(batch: DataFrame, name: str, again: bool) -> None:
        spark = batch.sparkSession
        batch.persist()
        rows = batch
        if sinks.path_exists(spark, path):
            if again:
                finish_interrupted(spark, path, fmt)
            table = spark.read.schema(batch.schema).format(fmt).load(path)
            touched = table.join(batch.select(*partition_by).distinct(), list(partition_by), "left_semi")
            rows = batch.unionByName(touched.join(batch.select(*keys), list(keys), "left_anti"))
        replace(rows, path, partition_by, fmt=fmt)
        batch.unpersist()

    return batch_sink(stream, checkpoint, write, output_mode="update", **trigger)


def file_counts(table: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows, files and bytes of each partition of a stored table."""
    files = table.groupBy(*partition_by, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(*partition_by).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"), F.sum("file_size").alias("bytes")
    )


def compact(
    spark: SparkSession, path: str, partition_by: Sequence[str], target_bytes: int = TARGET_BYTES, fmt: str = "parquet"
) -> DataFrame:
    """Rewrite the partitions that have more files than their size calls for.

    Returns n_rows, n_files_before and n_files_after of every partition.
    """
    finish_interrupted(spark, path, fmt)
    table = spark.read.format(fmt).load(path)
    counts = file_counts(table, partition_by)
    before = spark.createDataFrame(counts.collect(), counts.schema)  # one row per partition, as it is now
    crowded = before.where(F.col("n_files") > F.ceil(F.col("bytes") / target_bytes)).select(*partition_by)
    if not crowded.isEmpty():
        replace(table.join(F.broadcast(crowded), list(partition_by), "left_semi"), path, partition_by, fmt=fmt, target_bytes=target_bytes)
    after = file_counts(spark.read.format(fmt).load(path), partition_by)
    return after.select(*partition_by, "n_rows", F.col("n_files").alias("n_files_after")).join(
        before.select(*partition_by, F.col("n_files").alias("n_files_before")), list(partition_by)
    ).select(*partition_by, "n_rows", "n_files_before", "n_files_after")
