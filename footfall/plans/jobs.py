"""Runnable jobs: each takes an input folder of tables and an output folder.

Every ``run_*`` function reads the tables it needs from ``input_dir``, writes
its results under ``output_dir`` and returns the main result read back from
what it wrote.  Writes are idempotent: a job overwrites its own outputs
(per file day where the output is partitioned by day), so re-running it, or
resuming it after a stop, stores every line once.

The ``*_job(spark, data_dir)`` functions run a job on a folder of tables with a
fresh output folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.timefmt import file_day
from footfall.operators import activity, interest, logs, recommend, search, similarity, traffic
from footfall.operators.logs import parse_lines, unique_raw_lines
from footfall.session import materialize, scratch_path
from footfall.sources import sinks
from footfall.sources.tables import (
    ACCESS_LINES_SCHEMA,
    read_access_lines,
    read_company_names,
    read_corp_subscriptions,
    read_keyword_board,
    table_path,
)
from footfall.sources.textlog import read_log_files

# ------------------------------------------------------------------- ingest

REPORT_COLUMNS = ["source_file", "lines", "general", "strict", "loose", "quarantined", "null_ts", "off_day"]


LINES_SCHEMA = T.StructType([
    *[field for field in ACCESS_LINES_SCHEMA if field.name != "source_file"],
    T.StructField("fields", T.IntegerType()),
    *[T.StructField(name, T.StringType()) for name in ("app", "corp_id", "path", "args", "ts_text")],
    T.StructField("ts", T.TimestampNTZType()),
    *[T.StructField(name, T.BooleanType()) for name in ("is_general", "is_strict", "is_loose")],
])
LINES_PARTITIONS = T.StructType([T.StructField("status", T.StringType()), T.StructField("file_day", T.DateType()),
                                 T.StructField("source_file", T.StringType())])


def run_access_log_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Ingest the ``access_lines`` table of ``input_dir``; see ``ingest_lines``."""
    return ingest_lines(read_access_lines(spark, input_dir), output_dir)


def run_log_file_ingest(spark: SparkSession, log_files: str, output_dir: str) -> DataFrame:
    """Ingest raw text logs, given as a folder or a glob; see ``ingest_lines``."""
    return ingest_lines(read_log_files(spark, log_files), output_dir)


def read_stored_lines(spark: SparkSession, output_dir: str, status: str) -> DataFrame:
    """The ``typed`` or the ``quarantine`` lines that ingests stored under ``output_dir``."""
    return _stored(spark, output_dir).where(F.col("status") == status).drop("status")


def _stored(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = T.StructType([*LINES_SCHEMA, *LINES_PARTITIONS])
    return spark.read.schema(schema).parquet(os.path.join(output_dir, "lines")).where(F.col("offset").isNotNull())


def _parts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The stored partitions of ``files``, with the path of each of their data files."""
    return lines.select(F.col("_metadata.file_path").alias("path"), *LINES_PARTITIONS.names).join(
        F.broadcast(files.select("source_file")), "source_file", "left_semi").distinct()


def ingest_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate and type every log line, store them by log file, quarantine
    the unusable ones and report per file.

    Writes ``lines/``, partitioned by status, ``file_day`` and ``source_file``: ``typed`` for
    usable lines, ``quarantine`` for those that pass no rule, with their
    offset.  ``report/`` has one row per file, header-only files included, and
    keeps the files of earlier runs.  The files of a run are replaced whole, so a
    re-run or a resumed run stores each line once.  Returns the report on this
    run's files.
    """
    spark, path = lines.sparkSession, os.path.join(output_dir, "lines")
    files = materialize(lines.select("source_file", file_day(F.col("source_file")).alias("file_day")).distinct())
    days = [row.file_day for row in files.select("file_day").distinct().collect()]
    of_days = F.when(F.col("file_day").isNull(), None in days).otherwise(F.col("file_day").isin([d for d in days if d]))
    schema = T.StructType([*LINES_SCHEMA, *LINES_PARTITIONS])

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(path).where(of_days)

    before = materialize(_parts(stored(), files)) if sinks.path_exists(spark, path) else None
    usable = F.col("is_general") | F.col("is_strict") | F.col("is_loose")
    parsed = parse_lines(unique_raw_lines(lines)).withColumns({
        "fields": F.col("n_fields").cast("int"),
        "status": F.when(usable, "typed").otherwise("quarantine"),
        "file_day": file_day(F.col("source_file"))})
    sinks.write_by_file(parsed.select(*LINES_SCHEMA.names, *LINES_PARTITIONS.names), path, "status")
    if before is not None:
        # The write replaced the partitions that it had rows for.  A repaired file may have no bad line left, or no
        # line at all: what is still there of it is emptied, down to one row of nulls.
        stale = materialize(_parts(stored(), files).join(before.select("path"), "path", "left_semi").drop("path").distinct())
        nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in LINES_SCHEMA]
        sinks.write_by_file(stale.select(*nulls, *LINES_PARTITIONS.names), path, "status")

    counts = _stored(spark, output_dir).where(of_days).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_general")).alias("general"),
        F.count_if(F.col("is_strict")).alias("strict"), F.count_if(F.col("is_loose")).alias("loose"),
        F.count_if(F.col("status") == "quarantine").alias("quarantined"), F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.to_date("ts") != F.col("file_day")).alias("off_day"))
    report = files.join(counts, "source_file", "left").fillna(0, REPORT_COLUMNS[1:])
    sinks.write_by_file(report, os.path.join(output_dir, "report"))
    return read_ingest_report(spark, output_dir).join(
        F.broadcast(files.select("source_file")), "source_file", "left_semi").select(*REPORT_COLUMNS)


def read_ingest_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per file ever ingested under ``output_dir``, with its ``file_day``."""
    schema = T.StructType([*[T.StructField(c, T.LongType()) for c in REPORT_COLUMNS[1:]], *LINES_PARTITIONS[1:]])
    return spark.read.schema(schema).parquet(os.path.join(output_dir, "report"))


def access_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_access_log_ingest(spark, data_dir, scratch_path(spark, "ingest"))


def run_text_log_load(spark: SparkSession, log_files: str, output_dir: str) -> DataFrame:
    """Load text log files, given as a folder or a glob, into the line table that the other jobs read.

    Writes ``access_lines.parquet/`` under ``output_dir``, partitioned by the day in the file's name and by file,
    with every line as it is, header and blank lines included.  Loading a file again replaces its lines
    and those of no other file; a file that has become empty keeps the lines of its last load.
    Returns the lines of the files of this run.
    """
    lines = read_log_files(spark, log_files).withColumn("file_day", file_day(F.col("source_file")))
    path = table_path(output_dir, "access_lines")
    sinks.write_by_file(lines, path)
    names = spark.read.format("binaryFile").load(log_files).select(F.col("_metadata.file_name").alias("source_file"))
    return spark.read.schema(ACCESS_LINES_SCHEMA).parquet(path).join(
        F.broadcast(names.distinct()), "source_file", "left_semi").select(*ACCESS_LINES_SCHEMA.names)


def run_quarantined_lines(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the lines that no job can use, with file, offset and field count,
    as the table ``quarantined/``; usable lines are left out."""
    quarantined = logs.quarantined_lines(read_access_lines(spark, input_dir))
    return write_table(quarantined, os.path.join(output_dir, "quarantined"))


def quarantined_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_quarantined_lines(spark, data_dir, scratch_path(spark, "quarantined"))

# ------------------------------------------------------------------ traffic


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in place of what is at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_hits_by_app(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Requests per app over the daily files, written as a table."""
    return write_table(traffic.hits_by_app(read_access_lines(spark, input_dir)), os.path.join(output_dir, "hits_by_app"))


def hits_by_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hits_by_app(spark, data_dir, scratch_path(spark, "hits-by-app"))


def run_hits_by_hour(spark: SparkSession, input_dir: str, output_dir: str, patterns=(".*",)) -> DataFrame:
    """Requests per hour of day for paths matching ``patterns``, written as a table."""
    return write_table(traffic.hits_by_hour(read_access_lines(spark, input_dir), patterns),
                        os.path.join(output_dir, "hits_by_hour"))


def hits_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hits_by_hour(spark, data_dir, scratch_path(spark, "hits-by-hour"))

# ----------------------------------------------------------------- interest


def run_click_counts(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Clicks per customer and product or category.

    Writes ``click_counts/`` as Parquet and ``click_counts_tsv/`` as header-less
    tab-separated text in key order, with ``NULL`` for a missing id.
    """
    counts = interest.click_counts_from_log(read_access_lines(spark, input_dir))
    table = write_table(counts, os.path.join(output_dir, "click_counts"))
    sinks.write_tsv(table, os.path.join(output_dir, "click_counts_tsv"), ["corp_id", "product_id", "parent_id"])
    return table


def click_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_click_counts(spark, data_dir, scratch_path(spark, "click-counts"))


def run_interest_scores(spark: SparkSession, input_dir: str, output_dir: str, direct_weight: int = 5) -> DataFrame:
    """From log lines and subscriptions to interest scores.

    Writes ``click_counts/``, ``attached/`` (counts with subscriptions of
    clicked categories) and ``scores/``.  Subscribed products whose category
    the customer never clicked add nothing.
    """
    counts = interest.click_counts_from_log(read_access_lines(spark, input_dir))
    counts = write_table(counts, os.path.join(output_dir, "click_counts"))
    subs = interest.normalized_subscriptions(read_corp_subscriptions(spark, input_dir))
    attached = write_table(interest.attach_subscriptions(counts, subs), os.path.join(output_dir, "attached"))
    scores = interest.combine_scores(interest.score_clicks(attached, direct_weight))
    return write_table(scores, os.path.join(output_dir, "scores"))


def interest_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_interest_scores(spark, data_dir, scratch_path(spark, "interest"))


def run_scores_tsv_export(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Interest scores as header-less ``corp_id<TAB>product_id<TAB>score`` lines
    in key order (each id by byte length, then bytes); returns the written
    lines read back."""
    scores = run_interest_scores(spark, input_dir, os.path.join(output_dir, "interest"))
    path = os.path.join(output_dir, "scores_tsv")
    sinks.write_tsv(scores, path, ["corp_id", "product_id"])
    return spark.read.text(path).select(F.col("value").alias("line"))


def scores_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_scores_tsv_export(spark, data_dir, scratch_path(spark, "scores-tsv"))


def run_group_interest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Searches per customer and community group, written as a table."""
    searches = search.search_requests(read_access_lines(spark, input_dir))
    return write_table(search.group_interest(searches), os.path.join(output_dir, "group_interest"))


def group_interest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_group_interest(spark, data_dir, scratch_path(spark, "group-interest"))

# ----------------------------------------------------------------- activity

INACTIVE_SCHEMA = T.StructType([
    T.StructField("corp_id", T.StringType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("timestamps", T.ArrayType(T.StringType())),
    T.StructField("app", T.StringType()),
])


def run_inactive_customers(spark: SparkSession, input_dir: str, output_dir: str, **rule) -> DataFrame:
    """Inactive customers, written to one folder per app under ``inactive/``.

    The folder name carries the app value (escaped, so ``/quotehub`` becomes
    ``app=_%2Fquotehub``) and reads back unchanged.
    """
    inactive = activity.inactive_customers(read_access_lines(spark, input_dir), **rule)
    path = os.path.join(output_dir, "inactive")
    sinks.write_by_app(inactive, path)
    return read_inactive(spark, path)


def read_inactive(spark: SparkSession, path: str) -> DataFrame:
    """The per-app inactive-customer folders, with ``app`` as text."""
    return (
        spark.read.schema(INACTIVE_SCHEMA).option("basePath", path).parquet(path)
        .select(sinks.app_of_folder(F.col("app")).alias("app"), "corp_id", "clicks", "reason", "timestamps")
    )


def inactive_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_inactive_customers(spark, data_dir, scratch_path(spark, "inactive"))


def run_inactive_count_by_app(spark: SparkSession, inactive_dir: str, output_dir: str) -> DataFrame:
    """Count inactive customers per app from the per-app folders that
    ``run_inactive_customers`` wrote under ``inactive_dir``."""
    counts = activity.inactive_count_by_app(read_inactive(spark, os.path.join(inactive_dir, "inactive")))
    return write_table(counts, os.path.join(output_dir, "inactive_count_by_app"))


def inactive_count_by_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = scratch_path(spark, "inactive")
    run_inactive_customers(spark, data_dir, folder, with_timestamps=False)
    return run_inactive_count_by_app(spark, folder, folder)

# ----------------------------------------------------------- recommendation


def run_recommendation(spark: SparkSession, input_dir: str, output_dir: str, direct_weight: int = 5,
                       max_distance: float = 0.5) -> DataFrame:
    """From log lines and subscriptions to written product recommendations.

    Recomputes everything on each run and overwrites ``interest/`` and
    ``recommendations/``.
    """
    scores = run_interest_scores(spark, input_dir, os.path.join(output_dir, "interest"), direct_weight)
    weights = materialize(recommend.product_weights(scores))
    similar = materialize(recommend.similar_customers(scores, weights, max_distance))
    recs = recommend.recommend_products(similar, recommend.customer_profiles(scores, weights))
    return write_table(recs, os.path.join(output_dir, "recommendations"))


def recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_recommendation(spark, data_dir, scratch_path(spark, "recommendation"))

# ------------------------------------------------------------ keyword board


def snapshot_path(output_dir: str, as_of: dt.datetime) -> str:
    return os.path.join(output_dir, "board", f"as_of={as_of:%Y%m%dT%H%M%S}")


def run_hot_keyword_board(spark: SparkSession, input_dir: str, output_dir: str,
                          as_of: dt.datetime = search.DEFAULT_AS_OF, board_path: str | None = None) -> DataFrame:
    """Score the searches up to ``as_of`` and fold them into a new board snapshot.

    The stored board is read from ``board_path`` (default: the input folder's
    ``keyword_board``).  The snapshot goes to ``board/as_of=<time>/`` under
    ``output_dir``; earlier snapshots are left unchanged, and re-running with
    the same input and ``as_of`` rewrites the same snapshot, so scores are
    added once.
    """
    board = read_keyword_board(spark, input_dir) if board_path is None else spark.read.parquet(board_path)
    batch = search.hot_keywords(search.search_requests(read_access_lines(spark, input_dir)), as_of)
    return write_table(search.merge_hot_scores(board, batch), snapshot_path(output_dir, as_of))


def hot_keyword_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hot_keyword_board(spark, data_dir, scratch_path(spark, "keyword-board"))

# ------------------------------------------------------------ company names


def run_company_name_linkage(spark: SparkSession, input_dir: str, output_dir: str,
                             max_distance: float = 0.3) -> DataFrame:
    """Link each signup name to its closest registry name and write the links.

    Token weights come from all non-null names.  Ties on distance go to the
    smallest registry id.
    """
    names = read_company_names(spark, input_dir)
    weights = materialize(similarity.token_weights(names))
    signup = names.where(F.col("source") == "signup")
    registry = names.where(F.col("source") == "registry")
    pairs = similarity.weighted_dice_join(signup, registry, max_distance=max_distance, weights=weights)
    links = similarity.best_matches(pairs, "signup_id", "registry_id")
    return write_table(links, os.path.join(output_dir, "name_links"))


def company_name_linkage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_company_name_linkage(spark, data_dir, scratch_path(spark, "name-linkage"))
