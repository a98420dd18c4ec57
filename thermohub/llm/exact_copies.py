"""Exact deduplication by sorting the texts themselves.

Sampled splitters range-partition the normalised texts, an external sort brings equal texts
together, and comparing each text in full with its neighbour finds the copies. The copy with the
smallest id stays.

A text that occurs very often would fill one partition. Such texts are counted first and sorted
in several slices; the slices of one text are then joined by its SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermohub.llm.storage import stored, table

SLICE_ROWS = 512
#: Characters of a text that the sampled splitters see; a hash of the whole text breaks ties.
SPLITTER_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_copies(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per document: which copy of its text stays, and how many there are.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (hex digest of the normalised text).
    Null and empty texts are equal to each other. A doc_id that occurs in several rows counts each
    of them, and all rows with the id that stays are marked kept; rows with a null id keep a null
    id only if no copy has one. Other columns are ignored. An empty table gives an empty result.

    ``slice_rows`` is the number of copies above which a text is sorted in several slices.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("norm")).withColumn("norm_hash", F.xxhash64("norm"))
    frequent = stored(
        texts.groupBy("norm_hash")
        .count()
        .where(F.col("count") > slice_rows)
        .select("norm_hash", F.ceil(F.col("count") / slice_rows).alias("slices")),
        "frequent-texts",
    )
    sliced = (
        texts.join(frequent, "norm_hash", "left")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")))
        .withColumn("head", F.substring("norm", 1, SPLITTER_CHARS))
        .repartitionByRange("head", "norm_hash", "slice")
    )
    # the range partitioning already brings equal texts of a slice together: no further shuffle
    equal = Window.partitionBy("head", "norm_hash", "slice", "norm").orderBy(F.col("doc_id").asc_nulls_last())
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = stored(
        sliced.select(
            "doc_id",
            "slices",
            "slice",
            F.first("doc_id").over(equal).alias("first_id"),
            F.count(F.lit(1)).over(whole).alias("run_rows"),
            F.row_number().over(equal).alias("place"),
            F.sha2(F.encode("norm", "UTF-8"), 256).alias("text_sha256"),
        ),
        "text-runs",
    )
    merged = stored(
        runs.where((F.col("slices") > 1) & (F.col("place") == 1))
        .groupBy("text_sha256")
        .agg(F.min("first_id").alias("all_first"), F.sum("run_rows").alias("all_rows")),
        "sliced-texts",
    )
    keep_id = F.when(F.col("slices") > 1, F.col("all_first")).otherwise(F.col("first_id"))
    return runs.join(merged, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("all_rows", "run_rows").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(table(spark, data_dir, "documents"))
