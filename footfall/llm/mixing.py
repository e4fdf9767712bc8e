"""Mixing sources to target weights, in words.

The mix is cut into equal blocks of words.  Sainte-Laguë apportionment gives the
blocks to sources by the highest quotients ``target / (2k + 1)``, and each source's
blocks to its shards in the same way by their size.  Within a shard the documents
lie in a seeded order, which the mix reads from the start, over and over if its
quota is larger than the shard.  So a target is met to within a block, no task sorts
more than one shard, and the same seed always gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import read_table, store
from footfall.llm.words import slices, split_words

BLOCKS = 100_000
MAX_REPEATS = 3
DOCUMENTS_PER_SHARD = 50_000


def count_words(documents: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: the number of words of each text, 0 if it is null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes = np.diff(split_words(part.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), pa.array(sizes)], ["doc_id", "source", "size"])

    return documents.select("doc_id", "source", "text").mapInArrow(count, "doc_id long, source string, size long")


def source_targets(sizes: Sequence[float], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> np.ndarray:
    """Share the total size by weight, with no source above ``max_repeats`` times its own size.

    What a source cannot take is shared again among the others, by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    limits, targets, open_ = sizes * max_repeats, np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        share = (sizes.sum() - targets[~open_].sum()) * weights / weights[open_].sum()
        over = open_ & (share > limits)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = limits[over]
        open_ &= ~over
    return targets


def apportion(votes: Sequence[float], seats: int, limits: Sequence[int] | None = None) -> np.ndarray:
    """Seats by the highest quotients ``votes / 1, votes / 3, votes / 5, ...``; ties go to the first.

    No one gets more than its limit.  Fewer seats are given if the limits allow no more.
    """
    votes = np.asarray(votes, float)
    limits = np.full(len(votes), seats) if limits is None else np.minimum(np.asarray(limits, np.int64), seats)
    limits = np.where(votes > 0, limits, 0)
    if limits.sum() <= seats:
        return limits
    # The seats whose quotient is above q, for a q that gives not quite all of them.
    given = lambda q: np.minimum(np.floor((votes / q + 1) / 2), limits).astype(np.int64)
    low, high = votes[votes > 0].min() / (2 * seats + 1) / 2, 2 * votes.max()
    for _ in range(200):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    result = given(high)
    while result.sum() < seats:
        quotients = np.where(result < limits, votes / (2 * result + 1), -1)
        result[quotients.argmax()] += 1
    return result


def mix_sources(documents: DataFrame, weights: Sequence[float], seed: int = 0, blocks: int = BLOCKS,
                max_repeats: int = MAX_REPEATS, documents_per_shard: int = DOCUMENTS_PER_SHARD) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every document.

    The sources, in code point order and null last, get the ``weights``, which repeat if
    there are more sources.  ``taken`` is the number of words that the mix takes from the
    document: a whole number of readings, and a part of it where the last block ends.
    One row per source and per shard is held on the driver.
    """
    spark = documents.sparkSession
    sized = store(count_words(documents), "sizes")
    sources = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()]
    sources.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size, _ in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], max_repeats)
    block = max(1, sum(sizes) // blocks)
    quotas = apportion(targets, round(targets.sum() / block), [-(-s * max_repeats // block) for s in sizes])
    plan = pd.DataFrame({
        "place": range(len(sources)), "source": [s for s, _, _ in sources], "source_size": sizes, "target": targets,
        "shards": [-(-n // documents_per_shard) for _, _, n in sources]})
    if plan.empty:
        return sized.selectExpr("doc_id", "source", "size", "0L as source_size", "0D as target", "0L as taken")
    plan_rows = spark.createDataFrame(
        plan.astype({"source": object}), "place long, source string, source_size long, target double, shards long")
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = (
        sized.withColumnRenamed("source", "own_source")
        .join(F.broadcast(plan_rows), F.col("own_source").eqNullSafe(F.col("source"))).drop("own_source")
        .withColumns({"order": order, "shard": F.pmod(F.xxhash64(order), F.col("shards"))})
    )
    shards = placed.groupBy("place", "shard").agg(F.sum("size").alias("shard_size")).toPandas()
    shards = shards.sort_values(["place", "shard"], ignore_index=True)
    shards["quota"] = 0
    for place, group in shards.groupby("place"):
        limits = [-(-s * max_repeats // block) for s in group["shard_size"]]
        shards.loc[group.index, "quota"] = np.minimum(
            apportion(group["shard_size"], int(quotas[place]), limits) * block, group["shard_size"] * max_repeats)
    shards = spark.createDataFrame(shards, "place long, shard long, shard_size long, quota long")
    before = F.sum("size").over(Window.partitionBy("place", "shard").orderBy("order", "doc_id")) - F.col("size")
    rest = F.when(F.col("shard_size") > 0, F.col("quota") % F.col("shard_size")).otherwise(0)
    readings = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    return (
        placed.join(F.broadcast(shards), ["place", "shard"]).withColumn("before", before)
        .select("doc_id", "source", "size", "source_size", "target",
                (readings * F.col("size") + F.least(F.greatest(rest - F.col("before"), F.lit(0)), F.col("size")))
                .cast("long").alias("taken"))
    )


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """A mix of all documents in which the sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    return mix_sources(read_table(spark, data_dir, "documents"), [1, 2, 3])
