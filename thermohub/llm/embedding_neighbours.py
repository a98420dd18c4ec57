"""Near-duplicate embeddings through balanced binary codes.

Iterative quantisation learns a rotation that turns directions into balanced bits. Several tables,
each keyed by its own few bits of the code, bring vectors within a small Hamming distance together,
and the original vectors then decide by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermohub.llm.buckets import cells, compare_cells, components, matrix
from thermohub.llm.storage import stored, table

COSINE = 0.98
#: Most vectors that the rotation is learned from.
FIT_ROWS = 10_000
FIT_STEPS = 30
TABLES = 24
#: Most bits of the code that key one table, and the largest share of the code that they may be:
#: tables with nearly the same bits would all lose the same links.
KEY_BITS = 16
KEY_SHARE = 0.25


def usable(vector: Column, label: Column) -> Column:
    """Whether a vector can link at all: a label, finite components, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, in double precision; scaled first, so that no square overflows."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, steps: int = FIT_STEPS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation whose signs lose as little as possible of the vectors."""
    centre = vectors.mean(0)
    rows = vectors - centre
    _, _, axes = np.linalg.svd(rows.T @ rows)
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))
    projected = rows @ axes.T
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return centre, axes.T @ turn


def table_keys(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """For each vector and table, the table's bits of the code as a number."""
    code = ((vectors - centre) @ rotation >= 0).astype(np.int64)
    pick = np.random.default_rng(1)
    width = max(1, min(bits, int(code.shape[1] * KEY_SHARE)))
    chosen = np.stack([pick.permutation(code.shape[1])[:width] for _ in range(tables)])
    return (code[:, chosen] << np.arange(width)).sum(2)


def near_vectors(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES, bits: int = KEY_BITS) -> DataFrame:
    """Links between vectors of one label with at least the given cosine.

    Takes vec_id, embedding and label; returns vec_id, n_links, component_id and kept for every row.
    Vectors that are null, zero or hold null or non-finite components, and those without a label,
    link with nothing. Equal vectors are compared once and count as links of each other. Vectors of
    different lengths never link. An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "embedding", "label", usable(F.col("embedding"), F.col("label")).alias("usable"))
    alike = (
        rows.where("usable")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    alike = stored(alike.withColumn("width", F.size("embedding")), "vectors")
    models = {}
    for (width,) in alike.select("width").distinct().collect():
        sample = alike.where(F.col("width") == width).orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("embedding")
        models[width] = learn_rotation(unit(matrix(sample.toArrow()["embedding"])))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column(2).to_numpy(zero_copy_only=False)
            for w in np.unique(width):
                own = batch.filter(pa.array(width == w))
                keys = table_keys(unit(matrix(own.column(1))), *models[w], tables, bits)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([own.column(0), lists], names=["id", "keys"])

    placed = alike.select("id", "embedding", "width").mapInArrow(place, "id long, keys array<long>")
    payload = stored(alike.join(placed, "id"), "coded-vectors")
    members = payload.select("id", "label", "width", F.posexplode("keys").alias("table", "key")).select(
        F.xxhash64("label", "width", "table", "key").alias("bucket"), "id", "table"
    )

    def compare(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        near = unit(matrix(cell["embedding"]))
        return np.nonzero(np.triu(near @ near.T >= cosine, 1))

    found = stored(compare_cells(cells(members), payload.select("id", "embedding", "keys", "copies"), compare), "links")
    groups = found.groupBy("id").agg(F.sum("links").alias("links")).join(components(found), "id", "left")
    classes = alike.join(groups, "id", "left").select(
        "label",
        "embedding",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = rows.where("usable").join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links among all embeddings."""
    return near_vectors(table(spark, data_dir, "embeddings"))
