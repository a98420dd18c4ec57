"""Counting the tokens of each document in flat token files that have no index.

Such a file is one run of fixed-width token ids, in which an end-of-document id closes every
document. It is scanned in blocks for that id; a prefix scan over the blocks then gives each of them
its place in the file and the start of the document that reaches into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermohub.llm.storage import stored

BLOCK_TOKENS = 1_000_000
WIDTH = 2


def scan_blocks(
    spark: SparkSession, path: str, separator: int, width: int = WIDTH, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per block of each file: path, block, tokens (its length) and ends (where it has the separator)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                data = np.frombuffer(content.as_buffer() or b"", f"<u{width}")
                for block, start in enumerate(range(0, len(data), block_tokens)):
                    part = data[start : start + block_tokens]
                    ends = np.flatnonzero(part == separator)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()]), pa.array([block]), pa.array([len(part)]), pa.array([ends], pa.list_(pa.int64()))],
                        names=["path", "block", "tokens", "ends"],
                    )

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(scan, "path string, block long, tokens long, ends array<long>")


def count_tokens(
    spark: SparkSession, path: str, separator: int, width: int = WIDTH, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document: path, place (from 0 in its file), start (its first token) and n_tokens.

    ``path`` is a folder of token files with little-endian unsigned ids of ``width`` bytes. The
    separator is not counted; two in a row enclose an empty document. Tokens after the last
    separator are a document that is not closed, and count as one; a file that ends in a separator
    has none such. An empty file has no documents. A file whose size is no multiple of ``width`` is
    an error. Files are read whole, one at a time: keep them below 1 GB.
    """
    blocks = stored(scan_blocks(spark, path, separator, width, block_tokens), "token-blocks")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        blocks.select("path", "block", "tokens", F.size("ends").alias("closed"), F.get("ends", F.size("ends") - 1).alias("last"))
        .withColumn("offset", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .withColumn("place", F.coalesce(F.sum("closed").over(before), F.lit(0)))
        .withColumn("open", F.coalesce(F.max(F.col("offset") + F.col("last") + 1).over(before), F.lit(0)))
    )
    spans = blocks.select("path", "block", "ends").join(placed.select("path", "block", "offset", "place", "open"), ["path", "block"])
    # a document starts after the separator before it, which may lie in an earlier block
    end = F.col("offset") + F.col("end")
    start = F.coalesce(F.col("offset") + F.get("ends", F.col("number") - 1) + 1, "open")
    closed = spans.select("path", "offset", "place", "open", "ends", F.posexplode("ends").alias("number", "end")).select(
        "path", (F.col("place") + F.col("number")).alias("place"), start.alias("start"), (end - start).alias("n_tokens")
    )
    files = placed.groupBy("path").agg(
        F.sum("closed").alias("place"),
        F.coalesce(F.max(F.col("offset") + F.col("last") + 1), F.lit(0)).alias("start"),
        F.sum("tokens").alias("tokens"),
    )
    rest = files.where("tokens > start").select("path", "place", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"))
    return closed.union(rest)
