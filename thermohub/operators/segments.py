"""Ordered per-key computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(device)`` sends all of a device's rows to one task;
one gateway may carry a third of the fleet's traffic. Instead, rows are split
into (key, time bucket) segments:

1. window functions run inside each segment (bounded by the bucket width);
2. a per-segment summary (one row per key and bucket) is aggregated;
3. a window over the summaries carries values across bucket boundaries
   (bounded by the number of buckets, not by data volume);
4. the carried values are joined back on (key, bucket).

Supported specs, each over the key's rows in ``order``:

* ``("last", col, out)``: last non-null ``col`` at or before the row;
* ``("prev", col, out)``: last non-null ``col`` strictly before the row;
* ``("next", col, out)``: first non-null ``col`` strictly after the row;
* ``("number", None, out)``: 1-based position of the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermohub.functions.envelope import MICROS_PER_HOUR
from thermohub.sources.workspace import shared_root

BUCKET = "_segment"
DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR


def bucket_of(ts: Column | str, width_micros: int = DEFAULT_BUCKET_MICROS) -> Column:
    """Epoch-aligned bucket number of an instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(width_micros))


def segmented(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    specs: Sequence[tuple[str, str | None, str]],
    width_micros: int = DEFAULT_BUCKET_MICROS,
    materialize: bool = True,
) -> DataFrame:
    """Add the ``specs`` columns to ``df``; ``order`` must start with ``time_col``.

    Rows whose key has nulls are kept; nulls form their own key like any value.
    ``df`` is read twice (segment windows and segment summaries); with
    ``materialize`` it is first checkpointed to the session's shared
    checkpoint folder, so an expensive input (parsing, deduplication) is
    computed once and a lost executor does not recompute it.
    """
    if not order or order[0] != time_col:
        raise ValueError("order must start with the bucketing time column")
    keys = list(keys)
    if materialize:
        shared_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    df = df.withColumn(BUCKET, bucket_of(time_col, width_micros))
    seg = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    ord_struct = F.struct(*[F.col(c) for c in order])

    inner: dict[str, Column] = {}
    summary: list[Column] = []
    for kind, col, out in specs:
        tmp_in, tmp_sum = f"_in_{out}", f"_sum_{out}"
        if kind == "last":
            inner[tmp_in] = F.last(col, ignorenulls=True).over(seg.rowsBetween(Window.unboundedPreceding, 0))
            summary.append(F.max_by(F.col(col), F.when(F.col(col).isNotNull(), ord_struct)).alias(tmp_sum))
        elif kind == "prev":
            inner[tmp_in] = F.last(col, ignorenulls=True).over(seg.rowsBetween(Window.unboundedPreceding, -1))
            summary.append(F.max_by(F.col(col), F.when(F.col(col).isNotNull(), ord_struct)).alias(tmp_sum))
        elif kind == "next":
            inner[tmp_in] = F.first(col, ignorenulls=True).over(seg.rowsBetween(1, Window.unboundedFollowing))
            summary.append(F.min_by(F.col(col), F.when(F.col(col).isNotNull(), ord_struct)).alias(tmp_sum))
        elif kind == "number":
            inner[tmp_in] = F.row_number().over(seg)
            summary.append(F.count(F.lit(1)).alias(tmp_sum))
        else:
            raise ValueError(f"unknown segment spec {kind!r}")

    df = df.withColumns(inner)

    across = Window.partitionBy(*keys).orderBy(BUCKET)
    carried: list[Column] = []
    for kind, _col, out in specs:
        tmp_sum, tmp_carry = f"_sum_{out}", f"_carry_{out}"
        if kind in ("last", "prev"):
            c = F.last(tmp_sum, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
        elif kind == "next":
            c = F.first(tmp_sum, ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing))
        else:
            c = F.coalesce(F.sum(tmp_sum).over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        carried.append(c.alias(tmp_carry))
    # Summaries come from the same rows, so every segment has one summary row.
    summaries = (
        df.groupBy(*keys, BUCKET)
        .agg(*summary)
        .select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col(BUCKET).alias("_key_b"), *carried)
    )
    join_cond = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]
    join_cond.append(F.col(BUCKET) == F.col("_key_b"))
    joined = df.join(summaries, join_cond, "inner").drop(*[f"_key_{i}" for i in range(len(keys))], "_key_b")
    outs: dict[str, Column] = {}
    for kind, _col, out in specs:
        tmp_in, tmp_carry = f"_in_{out}", f"_carry_{out}"
        if kind == "number":
            outs[out] = (F.col(tmp_carry) + F.col(tmp_in)).cast("bigint")
        else:
            outs[out] = F.coalesce(F.col(tmp_in), F.col(tmp_carry))
    drop = [BUCKET] + [f"_in_{o}" for _k, _c, o in specs] + [f"_carry_{o}" for _k, _c, o in specs]
    return joined.withColumns(outs).drop(*drop)
