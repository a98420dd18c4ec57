"""Mixing the sources of a corpus to target weights.

The documents of each source are dealt out to permuted blocks of about equal size, and every source
has an exact quota of blocks to give. A splitting tree shares these quotas among the output shards:
each node draws the part of its left half from the multivariate hypergeometric distribution, so
every shard is a fair sample of the mix. A node's draw depends only on its place in the tree, so any
task can follow a block down to its shard without a table of all quotas.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermohub.llm.storage import table

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Most times that a document may be taken.
MOST_COPIES = 3
#: A block holds about so many words, or fewer if these are so many rows or bytes of text.
BLOCK_WORDS = 250_000
BLOCK_ROWS = 20_000
BLOCK_BYTES = 16_000_000
SHARD_BLOCKS = 16
SEED = 7


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_COPIES) -> list[float]:
    """Share the sum of the sizes by weight; what exceeds ``most`` times a size goes to the others."""
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


class SplittingTree:
    """Shares quotas of blocks among shards; the same seed always gives the same shares."""

    def __init__(self, quotas: Sequence[int], shards: int, seed: int = SEED):
        self.quotas, self.shards, self.seed = np.array(quotas, np.int64), shards, seed
        self.drawn: dict[tuple[int, int], tuple[int, ...]] = {}

    def split(self, first: int, count: int, quotas: tuple[int, ...]) -> tuple[int, ...]:
        """What the left half of the ``count`` shards from ``first`` on gets of each source."""
        if (first, count) not in self.drawn:
            wanted = sum(quotas) * (count // 2) // count
            draw = np.random.default_rng([self.seed, first, count])
            self.drawn[first, count] = tuple(draw.multivariate_hypergeometric(quotas, wanted, method="marginals").tolist())
        return self.drawn[first, count]

    def shard(self, source: int, place: int) -> int:
        """The shard that gets the block at this place of the source's permuted blocks."""
        first, count, quotas = 0, self.shards, tuple(self.quotas.tolist())
        while count > 1:
            left = self.split(first, count, quotas)
            if place < left[source]:
                count, quotas = count // 2, left
            else:
                place -= left[source]
                first, count = first + count // 2, count - count // 2
                quotas = tuple(q - part for q, part in zip(quotas, left, strict=True))
        return first


def part_of_block(sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Which documents of a block, in their order, make up the wanted number of words."""
    taken = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes.tolist()):
        if 0 < size <= wanted:
            taken[i] = True
            wanted -= size
    others = np.where(taken | (sizes == 0), np.iinfo(np.int64).max, sizes)
    if len(sizes) and others.min() < 2 * wanted:
        taken[others.argmin()] = True
    return taken


def draw_mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS, columns: Sequence[str] | None = None
) -> DataFrame:
    """What the mix takes of each document.

    Takes doc_id, text and source. Returns document (a struct of the given columns, or of all), size
    (words, as ASCII white space separates them), source_size, target (words that the mix wants from
    the source) and shards (the output shard of each copy taken; empty if the document is left out).
    Sources weigh by the order of their names, null last. A null text has size 0. Rows that repeat
    count each. An empty table gives an empty result.

    The driver holds one row per source, as it does the weights: a corpus has a bounded list of them.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select(
        F.struct(*(columns or docs.columns)).alias("document"), F.col("source").alias("origin"), words.alias("size"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"), F.xxhash64("doc_id", "text", F.lit(SEED)).alias("order"),
    )
    totals = sized.groupBy(F.col("origin").alias("source")).agg(
        F.sum("size").alias("size"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")
    ).collect()
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    blocks = [max(1, round(max(r["size"] / block_words, r["rows"] / BLOCK_ROWS, r["bytes"] / BLOCK_BYTES))) for r in totals]
    rates = [target / size if size else 0.0 for target, size in zip(targets, sizes, strict=True)]
    quotas = [count * math.ceil(rate) for count, rate in zip(blocks, rates, strict=True)]
    tree = SplittingTree(quotas, max(1, sum(quotas) // SHARD_BLOCKS))

    plan = docs.sparkSession.createDataFrame(
        [(row["source"], i, blocks[i], sizes[i], targets[i]) for i, row in enumerate(totals)],
        "name string, source_no int, blocks long, source_size long, target double",
    )
    dealt = sized.join(F.broadcast(plan), F.col("origin").eqNullSafe(F.col("name")))
    dealt = dealt.withColumn("block", F.pmod("order", "blocks")).drop("name", "blocks", "origin", "bytes")

    def take(key: tuple, block: pa.Table) -> pa.Table:
        source, number = key[0].as_py(), key[1].as_py()
        block = block.sort_by([("order", "ascending"), ("size", "ascending")])
        size = block["size"].to_numpy()
        whole = math.floor(rates[source])
        part = part_of_block(size, (rates[source] - whole) * size.sum())
        count, quota = blocks[source], quotas[source]
        stride = next(s for s in range(int(quota * 0.618) + 1, 2 * quota + 2) if math.gcd(s, quota) == 1) if quota else 1
        shards = [tree.shard(source, (turn * count + number) * stride % quota) for turn in range(math.ceil(rates[source]))]
        lists = pa.array([shards[: whole + int(more)] for more in part], pa.list_(pa.int32()))
        return block.select(["document", "size", "source_size", "target"]).append_column("shards", lists)

    fields = [dealt.schema[c] for c in ("document", "size", "source_size", "target")]
    schema = T.StructType([*fields, T.StructField("shards", T.ArrayType(T.IntegerType()))])
    return dealt.groupBy("source_no", "block").applyInArrow(take, schema)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row per copy taken, each shard shuffled.

    Takes doc_id, text and source. Nulls and repeated rows count as in ``draw_mix``; documents without
    words are left out. An empty table gives an empty result.
    """
    copies = draw_mix(docs, weights).select("document", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("document.doc_id", "copy", F.lit(SEED))
    return copies.repartition("shard").sortWithinPartitions("shard", order).select("document.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    drawn = draw_mix(table(spark, data_dir, "documents"), columns=["doc_id"])
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return drawn.select("document.doc_id", "size", "source_size", "target", taken, "shards")
