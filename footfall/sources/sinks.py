"""Result sinks: day-partitioned tables, per-app folders and header-less TSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder exists, in whatever store ``path`` names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the complete tables in a folder, none if it does not exist."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.listStatus(where)] if fs.exists(where) else []
    return [folder.getName() for folder in found if fs.exists(folder.suffix("/_SUCCESS"))]


def write_by_file(df: DataFrame, path: str, *above: str) -> None:
    """Write Parquet partitioned by ``file_day`` and ``source_file``, replacing only the files present.

    The columns ``above`` partition the table before the day does.

    Dynamic partition overwrite makes the write idempotent per log file: running it
    again, or after a stopped run, leaves each file's lines stored once, and files
    not in ``df`` are untouched, whatever their names.  The rebalance hint lets adaptive
    execution size the output: a large file is split over many tasks and small
    ones are coalesced, so the parts come out near the advisory partition size and
    no log file lands in a single task.
    """
    keys = [*above, "file_day", "source_file"]
    df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def write_by_app(df: DataFrame, path: str) -> None:
    """Write one Parquet folder per app; the escaped app value names the folder.

    An underscore goes before the value, since an empty folder value would read back as
    NULL; ``app_of_folder`` takes it off.  Rebalanced like ``write_by_file``, so a large app
    is split over many tasks.
    """
    df = df.withColumn("app", F.concat(F.lit("_"), "app"))
    df.hint("rebalance", "app").write.mode("overwrite").partitionBy("app").parquet(path)


def app_of_folder(value: Column) -> Column:
    """The app value that ``write_by_app`` put into a folder name."""
    return F.substring(value, 2, 1 << 30)


def tsv_line(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row as one tab-joined line, ``NULL`` for a missing value."""
    return df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])
                     .alias("value"))


def write_tsv(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write header-less tab-separated text ordered by ``keys``.

    Each key sorts by its UTF-8 byte length and then its bytes, which is
    numeric order for plain digit ids.  The global sort range-partitions the
    rows, so the part files, taken in name order, hold the lines in key order.
    """
    order = []
    for key in keys:
        order += [F.octet_length(F.col(key)).asc_nulls_first(), F.col(key).asc_nulls_first()]
    ordered = df.orderBy(*order)
    tsv_line(ordered, df.columns).write.mode("overwrite").text(path)


def read_tsv(spark, path: str, schema, min_fields: int | None = None) -> DataFrame:
    """Read header-less tab-separated text written by ``write_tsv`` or by hand.

    Every field is read as text; the empty string and ``NULL`` in any letter
    case become NULL, and each column is then cast to its type in ``schema``
    (a value that does not convert becomes NULL).  Lines with fewer than
    ``min_fields`` fields (default: all of them) are skipped.
    """
    from footfall.functions.text import null_if_marker, split_keep_inner

    names = [f.name for f in schema.fields]
    need = len(names) if min_fields is None else min_fields
    lines = spark.read.text(path).select(split_keep_inner(F.col("value"), "\t").alias("_f"))
    fields = [null_if_marker(F.get("_f", i)) for i in range(len(names))]
    return (
        lines.where(F.size("_f") >= need)
        .select(*[col.try_cast(field.dataType).alias(field.name) if field.dataType.simpleString() != "string"
                  else col.alias(field.name) for col, field in zip(fields, schema.fields)])
    )
