"""Message routing: deliver each message to every route whose source pattern matches.

A pattern matches a source exactly, or, ending in ``*``, as a prefix of it.
Each message looks its routes up by its whole source and by the source's
prefixes of the lengths that wildcard patterns have: one equi-join, however many
routes there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermohub.functions.envelope import body_bytes, hour_start
from thermohub.operators.messages import distinct_positions


def _route_parts(routes: DataFrame) -> DataFrame:
    wildcard = F.col("source_pattern").endswith("*")
    return routes.select(
        F.col("name").alias("route_name"),
        "destination",
        wildcard.alias("wildcard"),
        F.when(wildcard, F.expr("substring(source_pattern, 1, length(source_pattern) - 1)"))
        .otherwise(F.col("source_pattern"))
        .alias("match_text"),
    )


def route_messages(envelopes: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per (message, matching route): envelope columns plus route_name and destination.

    Works on a stream as well as a table (stream-static join).
    """
    parts = _route_parts(routes)
    # only the prefix lengths that wildcard routes use, bounded by the longest pattern
    lengths = sorted(r[0] for r in parts.where("wildcard").select(F.length("match_text")).distinct().collect())
    prefixes = [F.when(F.length("source") >= n, _match_key(F.lit(True), F.substring("source", 1, n))) for n in lengths]
    keys = F.array_compact(F.array(_match_key(F.lit(False), F.col("source")), *prefixes))
    keyed = parts.select("route_name", "destination", _match_key(F.col("wildcard"), F.col("match_text")).alias("_match"))
    return envelopes.withColumn("_match", F.explode(keys)).join(keyed, "_match").drop("_match")


def _match_key(wildcard: Column, text: Column) -> Column:
    return F.concat(F.when(wildcard, "*").otherwise("="), text)


def edge_message_routing(envelopes: DataFrame, routes: DataFrame) -> DataFrame:
    return route_messages(envelopes, routes).select("partition", "offset", "source", "route_name", "destination")


def route_volume_by_destination(envelopes: DataFrame, routes: DataFrame) -> DataFrame:
    """Deliveries, distinct messages and bytes per destination and hour."""
    msgs = distinct_positions(envelopes.select("partition", "offset", "enqueued_time", "source", body_bytes().alias("b")))
    delivered = route_messages(msgs, routes)
    per_message = delivered.groupBy(
        "destination", hour_start("enqueued_time").alias("hour_start"), "partition", "offset"
    ).agg(F.count(F.lit(1)).alias("d"), F.sum("b").alias("b"))
    return per_message.groupBy("destination", "hour_start").agg(
        F.sum("d").cast("bigint").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("b").cast("bigint").alias("bytes"),
    )
