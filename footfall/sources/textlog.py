"""Raw daily log files as an ``access_lines`` table.

Each text file is one day of requests.  The reader tags every line with its
file's base name and the byte position at which it starts, so a line keeps its
key whatever other files are read with it and however Spark splits the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text log files into ``(source_file, offset, line)``.

    ``offset`` is the byte position of the line's start, 0 for the first line.
    A line ends at a line feed, a carriage return, or the two together.  Blank
    lines are kept.  The text between two line feeds is read by one task, so a
    large file should not do without them.

    Spark reads a large file in splits.  A line starts where the lines of the
    earlier splits and the earlier lines of its own split end; so lines are put
    in order within one split only, never within a whole file.
    """
    lines = (
        spark.read.option("lineSep", "\n").text(paths)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            (F.octet_length("value") + 1).cast("long").alias("bytes"),
            F.col("value"),
        )
    )

    def start(keys: list[str], order: str):
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("bytes").over(before), F.lit(0))

    splits = (
        lines.groupBy("file", "split").agg(F.sum("bytes").alias("bytes"))
        .select("file", "split", start(["file"], "split").alias("split_start"))
    )
    records = (
        lines.withColumn("start", start(["file", "split"], "place")).join(splits, ["file", "split"])
        .select("source_file", (F.col("split_start") + F.col("start")).alias("offset"), "value")
    )
    # What lies between two line feeds is nearly always one line.  Carriage returns inside it end lines too.
    ended = F.regexp_replace("value", r"\r\z", "")
    parts = F.when(F.contains("value", F.lit("\r")), F.split(ended, "\r", -1)).otherwise(F.array("value"))
    pieces = F.transform(parts, lambda line, i: F.struct(
        F.aggregate(F.slice(parts, 1, i), F.lit(0).cast("long"), lambda n, part: n + F.octet_length(part) + 1).alias("before"),
        line.alias("line")))
    return (
        records.select("source_file", "offset", F.inline(pieces))
        .select("source_file", (F.col("offset") + F.col("before")).alias("offset"), "line")
    )
