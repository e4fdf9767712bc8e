"""Equi-joins that spread hot keys over several tasks.

A join on a key held by ``m`` left and ``n`` right rows produces ``m * n`` pairs
in the task that owns the key.  ``hot_key_join`` cuts the rows of such a key into
parts on both sides and joins each left part with each right part on its own, so
the pairs of a task stay bounded however common a key is, and each pair is still
produced exactly once.  Other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import materialize

# The rows of one key that a part holds on either side, so a task gets about
# 25 million pairs of a key at most.
HOT_KEY_ROWS = 5000
# A longer table of hot keys is joined by a shuffle.
_BROADCAST_KEYS = 1_000_000


def hot_keys(left: DataFrame, right: DataFrame, key: str, max_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(key, _left_parts, _right_parts)`` for the keys that both sides hold and
    that have more than ``max_rows`` rows on one of them."""
    def parts(rows: str) -> Column:
        return F.ceil(F.col(rows) / F.lit(max_rows)).cast("int")

    lefts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_left_rows"))
    rights = right.groupBy(key).agg(F.count(F.lit(1)).alias("_right_rows"))
    return (
        lefts.join(rights, key).where(F.greatest("_left_rows", "_right_rows") > max_rows)
        .select(key, parts("_left_rows").alias("_left_parts"), parts("_right_rows").alias("_right_parts"))
    )


def hot_key_join(left: DataFrame, right: DataFrame, key: str, max_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``key``, hot keys spread out.

    A hash of the whole row picks its part, so equal rows share one.
    """
    hot = materialize(hot_keys(left, right, key, max_rows))
    n_hot = hot.count()
    if n_hot == 0:
        return left.join(right, key)
    if n_hot <= _BROADCAST_KEYS:
        hot = F.broadcast(hot)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part, once for each part of the other side."""
        part = F.pmod(F.xxhash64(*df.columns), F.coalesce(f"_{own}_parts", F.lit(1))).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.coalesce(f"_{other}_parts", F.lit(1)) - 1))
        return df.join(hot, key, "left").select(*df.columns, part.alias(f"_{own}"), copies.alias(f"_{other}"))

    cell = ["_left", "_right"]
    return dealt(left, "left", "right").join(dealt(right, "right", "left"), [key, *cell]).drop(*cell)
