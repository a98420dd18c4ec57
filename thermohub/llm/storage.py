"""Reading the input tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

import ctypes
import weakref

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from thermohub.sources.workspace import run_folder

#: The folders of the intermediate tables that this process has written.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a fresh shared folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation, and it gives the planner the
    true size: a side that turns out small is broadcast, a large one is shuffled.
    """
    folder = run_folder(df.sparkSession, label)
    (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(folder)
    back = df.sparkSession.read.schema(df.schema).parquet(folder)
    _folders[back] = folder
    return back


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more. Others are left alone."""
    for df in tables:
        folder = _folders.pop(df, None)
        if folder is not None:
            context = df.sparkSession.sparkContext
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def release_memory() -> None:
    """Give back what a Python function of a task no longer needs, since its worker lives on for other jobs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
