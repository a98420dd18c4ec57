"""Comparing the members of many buckets in full, with bounded work per task.

A bucket holds the ids that share some key and may hold a third of all rows. Large buckets are cut
into parts and every two parts meet in a cell of their own, so no pair is lost, no task holds more
than two parts, and no list of pairs is ever written: a cell hands back one row per member.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermohub.llm.storage import release_memory, stored

#: Rows of a bucket's part, and rows that a task takes at once.
PART_ROWS = 1024
PACK_ROWS = 16_384


def cells(members: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Deal the members of each bucket out to cells in which every two of them meet exactly once.

    ``members`` has bucket, id and table: each id is in one bucket of each table. Buckets with one
    member vanish, and of buckets with the same members only that of the first table stays. Adds
    cell, part and crossing: in a crossing cell only members of different parts are to be compared.
    """
    same = F.count(F.lit(1)).alias("count"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("mixed")
    sizes = (
        members.groupBy("table", "bucket")
        .agg(*same)
        .where("count > 1")
        .groupBy("count", "least", "mixed")
        .agg(F.min_by("bucket", "table").alias("bucket"))
        .select("bucket", "count")
    )
    parts = F.ceil(F.col("count") / part_rows)
    dealt = (
        members.join(sizes, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts.cast("int") - 1)))
    )
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return dealt.select(
        F.xxhash64("bucket", low, high).alias("cell"),
        (F.col("part") != F.col("other")).alias("crossing"),
        *[c for c in dealt.columns if c not in ("bucket", "count", "other")],
    )


def compare_cells(
    dealt: DataFrame, payload: DataFrame, compare: Callable[[pa.Table], tuple], pack_rows: int = PACK_ROWS
) -> DataFrame:
    """Run ``compare`` on each cell and add up what it says about each member.

    ``payload`` has one row per id with what the comparison needs; ``copies``, how many rows the id
    stands for; and ``keys``, its bucket in each table. ``compare`` takes a cell's rows and returns
    two arrays of row numbers, the linked pairs. Two ids that meet in several tables count in the
    first. Returns cell, id, links (copies on the other end of its links) and root, the smallest id of
    its linked group within the cell; one row per id and cell.
    """
    dealt = stored(dealt, "cells")
    packs = max(1, -(-dealt.count() // pack_rows))
    schema = pa.schema([("cell", pa.int64()), ("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def compare_pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cell = table["cell"].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        found = [np.empty((4, 0), np.int64)]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start > 1:
                rows = table.slice(start, end - start)
                left, right = first_meetings(rows, *compare(rows))
                if len(left):
                    linked = summed(rows["id"].to_numpy(), rows["copies"].to_numpy(), left, right)
                    found.append(np.vstack([np.full(linked.shape[1], cell[start]), linked]))
        release_memory()
        return pa.table(list(np.concatenate(found, axis=1)), schema=schema)

    rows = dealt.join(payload, "id").withColumn("pack", F.pmod("cell", F.lit(packs)))
    return rows.groupBy("pack").applyInArrow(compare_pack, "cell long, id long, links long, root long")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The lists of a column, all of one length, as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def first_meetings(cell: pa.Table, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the linked pairs of a cell, those that no earlier table or other cell of the bucket has."""
    keys, part = matrix(cell["keys"]), cell["part"].to_numpy()
    first = (keys[left] == keys[right]).argmax(1) == cell["table"][0].as_py()
    if cell["crossing"][0].as_py():
        first &= part[left] != part[right]
    return left[first], right[first]


def summed(ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Id, links and smallest reachable id of each linked member."""
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    while True:
        least = rank.copy()
        np.minimum.at(least, left, rank[right])
        np.minimum.at(least, right, rank[left])
        least = least[order[least]]
        if (least == rank).all():
            break
        rank = least
    linked = np.flatnonzero(links)
    return np.stack([ids[linked], links[linked].astype(np.int64), ids[order[rank[linked]]]])


def components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Connected components of edges (id, root): id and component, its smallest member.

    Alternates large-star and small-star steps, which hang every node under the smallest of its
    neighbourhood, until nothing changes. Ids without an edge to another id have no row.
    """
    oriented = lambda e: e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stored(oriented(edges.select(F.col("id").alias("a"), F.col("root").alias("b"))), "edges")
    state = None
    for _ in range(most_rounds):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = oriented(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(oriented(small), "edges")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    raise RuntimeError(f"components have not settled after {most_rounds} rounds")
