"""The input tables, read as Parquet with fixed schemas.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``.  Fixed schemas keep every job independent of schema
inference and let Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per physical line of a daily log file: the file's base name, the
# byte position of the line start and the line text without its line break.
ACCESS_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

CORP_SUBSCRIPTIONS_SCHEMA = T.StructType([
    T.StructField("corp_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("subscribed_at", T.TimestampType()),
])

COMPANY_NAMES_SCHEMA = T.StructType([
    T.StructField("name_id", T.LongType()),
    T.StructField("corp_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("name", T.StringType()),
])

KEYWORD_BOARD_SCHEMA = T.StructType([
    T.StructField("prefix", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("searches", T.LongType()),
])

TYPED_INPUTS_SCHEMA = T.StructType([
    T.StructField("input_id", T.LongType()),
    T.StructField("corp_id", T.StringType()),
    T.StructField("typed", T.StringType()),
    T.StructField("typed_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


# At most so many splits, 4 GB by Spark's default split size, are worth a shuffle before parsing.
SPREAD_SPLITS = 32


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large log arrives as many files and row groups and scans in parallel as
    it is; a single file with one row group would scan, and be parsed, in one
    task.  Only then are the raw rows dealt out round-robin, a cheap shuffle of
    a small input, so parsing uses every core.  More than ``SPREAD_SPLITS`` splits
    are left as they are, however many cores there are.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(target, SPREAD_SPLITS + 1):
        return df
    return df.repartition(target)


def read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_read(spark, data_dir, "access_lines", ACCESS_LINES_SCHEMA))


def read_corp_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "corp_subscriptions", CORP_SUBSCRIPTIONS_SCHEMA)


def read_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "company_names", COMPANY_NAMES_SCHEMA)


def read_keyword_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "keyword_board", KEYWORD_BOARD_SCHEMA)


def read_typed_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "typed_inputs", TYPED_INPUTS_SCHEMA)
