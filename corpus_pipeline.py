"""From raw documents to tokens for training a language model.

Each stage takes what the stage before it kept and returns a table of its own; all but the last
return the columns of the documents. Stages take stored tables, in which rows may repeat and columns
may be null or have any further names; an empty table stays empty. A stage's result is written before the next one starts, so a
lost executor or a stopped driver repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermohub.llm.byte_bpe import encode, rank_file
from thermohub.llm.exact_copies import exact_copies
from thermohub.llm.quality_classifier import THRESHOLD, fit_quality, score_quality
from thermohub.llm.shingle_join import near_copies
from thermohub.llm.source_mixing import mix_sources
from thermohub.llm.storage import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. A null text is judged as an empty one."""
    model = fit_quality(docs, table(spark, sf_dir, "labels"))
    score = unused_name(docs, "quality_score")
    return score_quality(docs, model, score).where(F.col(score) >= THRESHOLD).select(*docs.columns)


def unused_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def keep_one(docs: DataFrame, find_groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Of each group of documents, keep the row with the smallest id.

    Ids may be missing or repeat, so rows are told apart by their place in the stored table as well.
    """
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_metadata.file_name", "_metadata.row_index")
    row = unused_name(docs, "row")
    placed = docs.select("*", place.alias(row))
    groups = find_groups(placed.select(F.col(row).alias("doc_id"), "text"))
    dropped = groups.where("not kept").select(F.col("doc_id").alias(row))
    return placed.join(dropped, row, "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep one. Null and empty texts are equal."""
    return keep_one(docs, exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of nearly equal documents, keep one. Texts without words are like no other."""
    return keep_one(docs, near_copies)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share. Those without words are left out."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text as ``token_ids``; a null text has none."""
    return encode(docs, rank_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
