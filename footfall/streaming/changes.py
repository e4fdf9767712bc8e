"""What each micro-batch of a stream changed, kept as plain Parquet.

A streaming aggregate in update mode emits, per micro-batch, the groups whose totals
changed.  They are written as they are to a folder of that batch, ``batch=<id>``, and
nothing written before is read or touched.  The current result is the newest row of each
group.  A stopped query replays its last batch on restart; the replay rewrites the same
folder, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The folder that is there before the first batch, so that a stream without input has a result too.
_START = -1


def start_changes(spark: SparkSession, path: str, schema: str) -> None:
    """Make the table at ``path``, unless it exists."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch={_START}")


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows that batch ``batch_id`` changed."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written so far, with their ``batch``."""
    return spark.read.schema(schema).parquet(path)


def latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key; null is a key like any other."""
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    return changes.groupBy(*keys).agg(*[F.max_by(c, "batch").alias(c) for c in values])


def latest_groups(changes: DataFrame, key: str) -> DataFrame:
    """For each value of ``key``, all the rows of the newest batch that has any."""
    newest = changes.groupBy(key).agg(F.max("batch").alias("batch"))
    return changes.join(newest, [key, "batch"]).drop("batch")
