"""The nightly refresh: one scheduled job for a new day's log file.

It ingests the day into the typed, day-partitioned line store, then refreshes
every report: traffic, inactive customers, interest scores, recommendations and
the keyword board.  What the reports need of a log file is counted once, when the file
comes in, and kept as that file's summary.  The reports add up the summaries, so a night
reads the lines of its own day only.  Re-running a night replaces that day's lines and
summary and rewrites the reports, so the outputs are the same, and nights run one by one
give what one run over all their files gives.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.timefmt import file_day
from footfall.operators import activity, interest, recommend, search
from footfall.operators.logs import select_lines
from footfall.plans import jobs
from footfall.session import materialize, scratch_path
from footfall.sources import sinks
from footfall.sources.tables import read_access_lines, read_corp_subscriptions, read_keyword_board


SUMMARY_SCHEMA = ("kind string, app string, corp_id string, product_id string, parent_id string, keyword string, "
                  "ts timestamp_ntz, ts_text string, n long, file_day date, source_file string")


def summarize_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """What the reports need of each log file, as rows of five kinds.

    ``hits`` counts general lines per app, ``times`` loose lines per customer and time text and
    ``clicks`` product and category clicks per customer.  ``search`` has one row per search, since
    its score depends on when the board is made.  Every file has one row ``file``, one without
    lines too, so the summary of a file always replaces its older one.
    """
    def counted(kind: str, rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("source_file", *columns).agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(kind))

    searches = search.search_requests(lines).where("keyword is not null and ts is not null")
    parts = [
        counted("file", files),
        counted("hits", select_lines(lines, "is_general", "app"), "app"),
        counted("times", activity.loose_lines(lines), "app", "corp_id", "ts_text"),
        counted("clicks", interest.click_events(lines), "corp_id", "product_id", "parent_id"),
        searches.select("source_file", "keyword", "ts", F.lit(1).alias("n"), F.lit("search").alias("kind")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.withColumn("file_day", file_day(F.col("source_file")))


def run_daily_refresh(spark: SparkSession, input_dir: str, output_dir: str, day: dt.date | None = None,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Ingest ``day`` (default: every file in the input) and refresh all reports.

    The reports cover every day ingested so far.  ``as_of`` for the keyword
    board defaults to midnight after the latest of them.  Returns one row per
    written output with its row count.
    """
    new = F.lit(True) if day is None else F.col("source_file") == f"access_{day:%Y%m%d}.log"
    ingest_dir, summary_dir = (os.path.join(output_dir, name) for name in ("ingest", "summaries"))
    jobs.ingest_lines(read_access_lines(spark, input_dir).where(new), ingest_dir)
    sinks.write_by_file(summarize_files(jobs.read_stored_lines(spark, ingest_dir, "typed").where(new),
                                        jobs.read_ingest_report(spark, ingest_dir).where(new)), summary_dir)

    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(summary_dir)

    def total(kind: str, *columns: str, name: str = "n") -> DataFrame:
        return summaries.where(F.col("kind") == kind).groupBy(*columns).agg(F.sum("n").alias(name))

    files, last = summaries.where("kind = 'file'").agg(F.count(F.lit(1)), F.max("file_day")).first()
    if as_of is None:
        as_of = dt.datetime.combine(last + dt.timedelta(days=1), dt.time()) if last else search.DEFAULT_AS_OF

    outputs: dict[str, str] = {}

    def save(name: str, df: DataFrame) -> None:
        path = os.path.join(output_dir, name)
        df.write.mode("overwrite").parquet(path)
        outputs[name] = path

    save("hits_by_app", total("hits", "app", name="hits"))
    save("daily_hits_by_app", total("hits", "file_day", "app", name="hits"))
    inactive = activity.inactive_with_times(total("times", "app", "corp_id", "ts_text"), F.lit(files))
    sinks.write_by_app(inactive, os.path.join(output_dir, "inactive"))
    outputs["inactive"] = os.path.join(output_dir, "inactive")

    scores = materialize(interest.scores_from_counts(
        total("clicks", "corp_id", "product_id", "parent_id", name="clicks"), read_corp_subscriptions(spark, input_dir)))
    save("scores", scores)
    weights = materialize(recommend.product_weights(scores))
    similar = materialize(recommend.similar_customers(scores, weights))
    save("recommendations", recommend.recommend_products(similar, recommend.customer_profiles(scores, weights)))
    board = search.merge_hot_scores(read_keyword_board(spark, input_dir),
                                    search.hot_keywords(summaries.where("kind = 'search'"), as_of))
    save(f"board/as_of={as_of:%Y%m%dT%H%M%S}", board)

    counts = [spark.read.parquet(path).select(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"))
              for name, path in outputs.items()]
    return reduce(DataFrame.unionByName, counts)


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_daily_refresh(spark, data_dir, scratch_path(spark, "daily"))
