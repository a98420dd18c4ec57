"""Near-duplicate documents: a Jaccard join on word shingles along chosen paths.

Every document is the set of its runs of five words. In each run of the join, the sets are split by
a shared token that they sample; groups that are still large are split again by a further token,
and groups that are small, or at the end of the path, are compared in full. A pair survives a split
with a probability equal to its similarity, so enough independent runs find any given share of the
similar pairs. The tokens that two sets sample alike also tell how similar the sets may be, so only
sets with a likely partner are brought together to be compared in full.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermohub.llm.buckets import cells, compare_cells, components
from thermohub.llm.storage import discard, release_memory, stored, table

WORDS = 5
SIMILARITY = 0.8
#: Share of the pairs at the very threshold that are found; more similar pairs are missed less.
RECALL = 0.9999
#: Share of the missed pairs that may be missed because too few of their sampled tokens agree.
UNLIKELY = 0.1
#: Tokens on the longest path, and the size up to which a group is compared without another split.
DEPTH = 3
SMALL = 1000
#: Shingles that a task compares at once, on average.
PACK_SHINGLES = 2_000_000
BLOCK = 4096
FACTOR = 0x9E3779B97F4A7C15


def runs_for(recall: float, similarity: float, depth: int = DEPTH) -> int:
    """Runs after which a pair of that similarity has met with the probability asked for."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def least_agreeing(samples: int, similarity: float, missed: float) -> int:
    """How many of the sampled tokens agree at least, in all but the share ``missed`` of the pairs of that similarity."""
    below = 0.0
    for count in range(samples):
        below += math.comb(samples, count) * similarity**count * (1 - similarity) ** (samples - count)
        if below > missed:
            return count
    return samples


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(FACTOR)
    return values ^ (values >> np.uint64(29))


def powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Hashes of each run of ``words`` words in their order; of all words if there are fewer.

    Words are what ASCII white space separates. A text without words has no shingles.
    """
    raw = np.frombuffer((text or "").encode(), np.uint8)
    visible = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]])
    starts, ends = np.flatnonzero(np.diff(visible.astype(np.int8))).reshape(-1, 2).T
    if not len(starts):
        return np.empty(0, np.uint64)
    # a polynomial in the bytes: the difference of two prefixes, moved to the start of the text
    prefix = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * powers(FACTOR, len(raw)), dtype=np.uint64)])
    hashes = mixed((prefix[ends] - prefix[starts]) * powers(pow(FACTOR, -1, 2**64), len(raw))[starts])
    width = min(words, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = mixed(total + hashes[k : k + len(total)])
    return total


def sampled_tokens(tokens: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` random orders, the first token: two sets agree with their Jaccard similarity."""
    salts = np.random.default_rng(5).integers(0, 2**63, count, np.uint64)
    least = np.full(count, 2**64 - 1, np.uint64)
    for start in range(0, len(tokens), BLOCK):
        least = np.minimum(least, mixed(tokens[start : start + BLOCK, None] ^ salts).min(0))
    return least.view(np.int64)


def shingle_sets(docs: DataFrame, runs: int, depth: int) -> DataFrame:
    """doc_id, set_key (null without words), the set as 32-bit hashes, the tokens of each run's path, and their last bytes."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets, paths = [], [], []
            for text in batch.column(1):
                found = np.unique(shingles(text.as_py()))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                sets.append(np.unique(found.astype(np.uint32)).view(np.int32))
                paths.append(sampled_tokens(found, runs * depth))
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            steps = np.arange(0, len(paths) * runs * depth + 1, runs * depth, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(bounds, np.concatenate(sets)),
                    pa.ListArray.from_arrays(steps, np.concatenate(paths)),
                    pa.array([path.astype(np.uint8).tobytes() for path in paths], pa.binary()),
                ],
                names=["doc_id", "set_key", "shingles", "tokens", "sketch"],
            )
            release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, set_key binary, shingles array<int>, tokens array<long>, sketch binary"
    return docs.select("doc_id", "text").mapInArrow(extract, schema)


def chosen_paths(sets: DataFrame, runs: int, depth: int, small: int) -> DataFrame:
    """Follow each set (id, tokens) along its path in every run: id, table (the run) and bucket, where it ends."""
    paths = sets.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("table"))
    step = lambda level: F.get("tokens", F.col("table") * depth + level)
    paths = paths.select("id", "table", F.array(*[step(k) for k in range(depth)]).alias("path"))
    paths = paths.withColumn("bucket", F.xxhash64("table", F.get("path", F.lit(0))))
    for level in range(1, depth):
        large = stored(paths.groupBy("bucket").count().where(F.col("count") > small), "large-groups")
        further = F.when(F.col("count").isNotNull(), F.xxhash64("bucket", F.get("path", F.lit(level))))
        paths = paths.join(large, "bucket", "left").select("id", "table", "path", F.coalesce(further, "bucket").alias("bucket"))
    return paths.drop("path")


def likely_pairs(cell: pa.Table, least: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a cell's sets of whose sampled tokens at least that many agree."""
    sketches = np.frombuffer(b"".join(cell["sketch"].to_pylist()), np.uint8).reshape(len(cell), -1)
    agreeing = np.zeros((len(cell), len(cell)), np.uint16)
    for tokens in np.ascontiguousarray(sketches.T):
        agreeing += tokens[:, None] == tokens
    return np.nonzero(np.triu(agreeing >= least, 1))


def similar_sets(cell: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a cell's sets with at least that Jaccard similarity."""
    sets = cell["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    _, token, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    token, row = (np.cumsum(count > 1) - 1)[token[shared]], np.repeat(np.arange(len(sizes)), sizes)[shared]
    order = np.argsort(token, kind="stable")
    token, row = token[order], row[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, (token[-1] + 1) if len(token) else 0, BLOCK):
        low, high = np.searchsorted(token, [start, start + BLOCK])
        block = np.zeros((len(sizes), token[high - 1] - start + 1), np.float32)
        block[row[low:high], token[low:high] - start] = 1
        common += block @ block.T
    union = sizes[:, None] + sizes - common
    return np.nonzero(np.triu(common >= similarity * union - 1e-3, 1))


def near_copies(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH, small: int = SMALL
) -> DataFrame:
    """One row per document: how many others are similar, and the group that such links connect.

    Returns doc_id, n_links, component_id (the smallest doc_id of the group) and kept (whether that
    is the document itself). Documents with the same shingles are compared once and count as links
    of each other. A text that is null or has no words links with nothing. Rows with a null id take
    part; a group of nothing else has a null component_id, and its rows are kept. Rows that repeat
    a doc_id count each. Other columns are ignored. An empty table gives an empty result.
    """
    missed = 1 - recall
    runs = runs_for(1 - (1 - UNLIKELY) * missed, similarity, depth)
    agreeing = least_agreeing(runs * depth, similarity, UNLIKELY * missed)
    rows = stored(shingle_sets(docs, runs, depth).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    one = F.min("row").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")
    classes = stored(rows.where("set_key is not null").groupBy("set_key").agg(*one), "equal-sets")
    members = stored(chosen_paths(classes.select("id", "tokens"), runs, depth, small), "paths")
    keys = members.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("table", "bucket")))["bucket"].alias("keys"))
    keys = stored(keys, "keys")
    dealt = stored(cells(members).join(classes.select("id", "copies"), "id"), "meetings")
    sketches = classes.select("id", "sketch").join(keys, "id")
    likely = stored(compare_cells(dealt, sketches, lambda cell: likely_pairs(cell, agreeing)), "likely")
    close = dealt.join(likely.select("cell", "id"), ["cell", "id"], "left_semi").join(keys, "id")
    mean = rows.agg(F.avg(F.size("shingles"))).first()[0] or 1
    found = stored(
        compare_cells(
            close,
            rows.select(F.col("row").alias("id"), "shingles"),
            lambda cell: similar_sets(cell, similarity),
            pack_rows=max(1, int(PACK_SHINGLES / max(1, mean))),
        ),
        "links",
    )
    groups = found.groupBy("id").agg(F.sum("links").alias("links")).join(components(found), "id", "left")
    discard(members, keys, dealt, likely)
    linked = classes.join(groups, "id", "left").select(
        "set_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    placed = stored(
        rows.select("doc_id", "set_key", "row")
        .join(linked, "set_key", "left")
        .select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component")),
        "placed",
    )
    discard(rows, classes, found)
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component").select(
        "doc_id", "n_links", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(table(spark, data_dir, "documents"))
