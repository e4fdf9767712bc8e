"""Incremental reports over a stream of access-log files.

Log files are read with Structured Streaming from a folder (or glob) as they
arrive.  Copies of a physical line are removed with the stream's own
de-duplication state on ``(source_file, offset)``, so a line counts once
whatever the arrival order, and aggregates keep their totals in the state
store.  The checkpoint folder under the output folder records progress and
state: a stopped query restarts where it stopped, and a replayed micro-batch
rewrites its own folder, so nothing is lost or counted twice.

Each micro-batch writes only the groups that it changed (see ``changes``).  ``trigger`` defaults to processing everything available and
stopping, the shape of a scheduled incremental run; pass a processing-time
trigger to keep the query running.  ``files_per_batch`` bounds the log files that
a micro-batch takes in.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.timefmt import file_day
from footfall.operators import activity, interest, search
from footfall.operators.logs import FILE_DAY_SQL, PARSED_LINES_CTE, parse_lines, unique_lines
from footfall.session import scratch_path
from footfall.sources.tables import (
    ACCESS_LINES_SCHEMA,
    read_corp_subscriptions,
    read_keyword_board,
    table_path,
)
from footfall.streaming.changes import latest_groups, latest_rows, read_changes, start_changes, write_changes

LATENESS_LIMIT_HOURS = 48
FILES_PER_BATCH = 1000


def line_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    """Access-log lines from the files of ``source``, at most ``files_per_batch`` at a time."""
    return (
        spark.readStream.schema(ACCESS_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch).parquet(source)
    )


def table_stream_source(data_dir: str) -> str:
    """A stream source path for the ``access_lines`` table of a folder; a glob,
    since the stream source lists folders."""
    path = table_path(data_dir, "access_lines")
    return path[:-1] + "[" + path[-1] + "]"


def _run(stream: DataFrame, output_dir: str, on_batch, trigger: dict | None) -> None:
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(output_dir, "_checkpoint"))
        .foreachBatch(on_batch)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if trigger is None or "availableNow" in trigger:
        query.awaitTermination()


def _keep_latest(stream: DataFrame, output_dir: str, name: str, schema: str, keys: list[str],
                 trigger: dict | None) -> DataFrame:
    """Run an aggregate whose changed groups are stored under ``name``; returns the current groups."""
    spark, path = stream.sparkSession, os.path.join(output_dir, name)
    start_changes(spark, path, schema)
    _run(stream, output_dir, lambda batch, batch_id: write_changes(batch, path, batch_id), trigger)
    return latest_rows(read_changes(spark, path, schema), keys)


def run_hits_by_hour_stream(spark: SparkSession, source: str, output_dir: str,
                            trigger: dict | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hits per hour of day of general lines with a valid time."""
    counted = (
        parse_lines(line_stream(spark, source, files_per_batch))
        .where(F.col("is_general") & F.col("ts").isNotNull())
        .select("source_file", "offset", F.hour("ts").cast("int").alias("hour"))
    )
    hits = unique_lines(counted).groupBy("hour").agg(F.count(F.lit(1)).alias("hits"))
    return _keep_latest(hits, output_dir, "hits_by_hour", "hour int, hits bigint", ["hour"], trigger)


def run_hourly_hits_by_app_stream(spark: SparkSession, source: str, output_dir: str,
                                  lateness_hours: int = LATENESS_LIMIT_HOURS,
                                  trigger: dict | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Event-time hourly hits per app.

    A line counts when its time is not earlier than ``lateness_hours`` before
    the start of its file's day; the limit is a property of the line, so the
    result does not depend on when lines arrive.
    """
    day_start = file_day(F.col("source_file")).cast("timestamp_ntz")
    hour_start = F.try_make_timestamp_ntz(F.year("ts"), F.month("ts"), F.dayofmonth("ts"), F.hour("ts"),
                                          F.lit(0), F.lit(0))
    counted = (
        parse_lines(line_stream(spark, source, files_per_batch))
        .where(F.col("is_general") & F.col("ts").isNotNull()
               & (F.col("ts") >= day_start - F.expr(f"INTERVAL {int(lateness_hours)} HOURS")))
        .select("source_file", "offset", "app", hour_start.alias("window_start"))
    )
    hits = unique_lines(counted).groupBy("app", "window_start").agg(F.count(F.lit(1)).alias("hits"))
    return _keep_latest(hits, output_dir, "hourly_hits_by_app", "app string, window_start timestamp_ntz, hits bigint",
                        ["app", "window_start"], trigger)


def run_group_interest_stream(spark: SparkSession, source: str, output_dir: str,
                              trigger: dict | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Searches per customer and group."""
    counts = search.group_interest(search.search_requests(line_stream(spark, source, files_per_batch)))
    return _keep_latest(counts, output_dir, "group_interest", "corp_id string, group_id string, searches bigint",
                        ["corp_id", "group_id"], trigger)


def run_hot_keyword_board_stream(spark: SparkSession, source: str, board: DataFrame, output_dir: str,
                                 as_of: dt.datetime = search.DEFAULT_AS_OF,
                                 trigger: dict | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The starting ``board`` plus the prefix scores of all searches so far.

    Each micro-batch publishes the whole board, which is small, as ``board/batch=<id>``,
    so the search box can load it as it is.
    """
    scores = search.hot_keywords(search.search_requests(line_stream(spark, source, files_per_batch)), as_of)
    schema = "prefix string, score double, searches bigint"
    totals, boards = (os.path.join(output_dir, name) for name in ("totals", "board"))
    start_changes(spark, totals, schema)

    def current_board() -> DataFrame:
        return search.merge_hot_scores(board, latest_rows(read_changes(spark, totals, schema), ["prefix"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, totals, batch_id)
        write_changes(current_board(), boards, batch_id)

    _run(scores, output_dir, publish, trigger)
    return current_board()


def run_interest_scores_stream(spark: SparkSession, source: str, subscriptions: DataFrame, output_dir: str,
                               direct_weight: int = 5, trigger: dict | None = None,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Interest scores kept current against a static subscription table.

    Click counts are streaming state.  Each micro-batch scores anew the customers whose
    counts changed, and only them.  One of them who has no score gets a row without a
    product, which takes the place of earlier scores.
    """
    counts = interest.click_counts_from_log(line_stream(spark, source, files_per_batch))
    subs = interest.normalized_subscriptions(subscriptions)
    count_schema = "corp_id string, product_id string, parent_id string, clicks bigint"
    score_schema = "corp_id string, product_id string, score bigint"
    count_path, score_path = (os.path.join(output_dir, name) for name in ("click_counts", "scores"))
    start_changes(spark, count_path, count_schema)
    start_changes(spark, score_path, score_schema)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, count_path, batch_id)
        changes = read_changes(spark, count_path, count_schema)
        touched = changes.where(F.col("batch") == batch_id).select("corp_id").distinct()
        mine = latest_rows(changes.join(touched, "corp_id", "left_semi"), ["corp_id", "product_id", "parent_id"])
        scores = interest.combine_scores(interest.score_clicks(interest.attach_subscriptions(mine, subs), direct_weight))
        write_changes(touched.join(scores, "corp_id", "left"), score_path, batch_id)

    _run(counts, output_dir, publish, trigger)
    return latest_groups(read_changes(spark, score_path, score_schema), "corp_id").where("product_id is not null")


def run_inactive_customers_stream(spark: SparkSession, source: str, output_dir: str, min_per_period: int = 3,
                                  multi_hour_min: int = 3, single_hour_min: int = 6,
                                  trigger: dict | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The inactive-customer list, with F the number of distinct files seen.

    One streaming aggregate holds both the files seen (header-only files
    included) and the hourly histogram of loose lines.  Every new file moves the
    limit for all customers, so the rule is applied to the histogram on reading.
    """
    lines = line_stream(spark, source, files_per_batch)
    none = F.lit(None).cast("string")
    files = lines.select(F.lit("file").alias("kind"), "source_file", none.alias("app"), none.alias("corp_id"),
                         none.alias("day"), none.alias("hour"))
    loose = activity.loose_lines(lines)
    hours = (
        loose.select(F.lit("hist").alias("kind"), none.alias("source_file"), "app", "corp_id",
                     activity.day_of("ts_text").alias("day"), activity.hour_of("ts_text").alias("hour"))
    )
    keys = ["kind", "source_file", "app", "corp_id", "day", "hour"]
    state = files.unionByName(hours).groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"))
    table = _keep_latest(state, output_dir, "histogram", "".join(f"{k} string, " for k in keys) + "clicks bigint", keys, trigger)
    periods = table.where(F.col("kind") == "file").select(F.count(F.lit(1))).scalar()
    hist = table.where(F.col("kind") == "hist").select("app", "corp_id", "day", "hour", "clicks")
    return activity.classify_customers(hist, periods, min_per_period, multi_hour_min, single_hour_min)


# ------------------------------------------- the same over a folder of tables


def hits_by_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hits_by_hour_stream(spark, table_stream_source(data_dir), scratch_path(spark, "hits-stream"))


def hourly_hits_by_app_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hourly_hits_by_app_stream(spark, table_stream_source(data_dir), scratch_path(spark, "hourly-stream"))


def group_interest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_group_interest_stream(spark, table_stream_source(data_dir), scratch_path(spark, "group-stream"))


def hot_keyword_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hot_keyword_board_stream(spark, table_stream_source(data_dir), read_keyword_board(spark, data_dir),
                                        scratch_path(spark, "board-stream"))


def interest_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_interest_scores_stream(spark, table_stream_source(data_dir), read_corp_subscriptions(spark, data_dir),
                                      scratch_path(spark, "interest-stream"))


def inactive_customers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_inactive_customers_stream(spark, table_stream_source(data_dir), scratch_path(spark, "inactive-stream"))


# DuckDB statement of the event-time hourly counts, over ``access_lines``.
HOURLY_HITS_BY_APP_SQL = PARSED_LINES_CTE + f"""
SELECT app, date_trunc('hour', ts) AS window_start, count(*) AS hits
FROM parsed
WHERE is_general AND ts IS NOT NULL
  AND ts >= CAST({FILE_DAY_SQL} AS TIMESTAMP) - INTERVAL {LATENESS_LIMIT_HOURS} HOUR
GROUP BY ALL
"""
