"""Jobs on how customers behave: visits, searches that lead to products, products viewed together,
the nightly watch for customers who fall silent, a test of the recommendations on later clicks, and
an overview of each customer.

Like the jobs in ``jobs.py``, each takes an input folder of tables and an output folder, writes
its results and returns the main one read back; ``*_job(spark, data_dir)`` uses a fresh output folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.timefmt import file_day
from footfall.functions.text import null_if_marker
from footfall.operators import activity, interest, recommend, retention, search, subscriptions, traffic, visits
from footfall.operators.logs import FILE_DAY_SQL, PARSED_LINES_CTE
from footfall.plans.jobs import write_table
from footfall.session import materialize, scratch_path
from footfall.sources import sinks
from footfall.sources.tables import (
    read_access_lines,
    read_company_names,
    read_corp_subscriptions,
    read_keyword_board,
    read_typed_inputs,
)


def run_customer_sessions(spark: SparkSession, input_dir: str, output_dir: str,
                          gap_minutes: int = visits.GAP_MINUTES) -> DataFrame:
    """The visits of each customer, written as ``sessions/``."""
    return write_table(visits.customer_sessions(read_access_lines(spark, input_dir), gap_minutes),
                       os.path.join(output_dir, "sessions"))


def customer_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_customer_sessions(spark, data_dir, scratch_path(spark, "sessions"))


def run_visit_flow(spark: SparkSession, input_dir: str, output_dir: str, gap_minutes: int = visits.GAP_MINUTES) -> DataFrame:
    """Which screen follows which within a visit, written as ``visit_flow/``."""
    return write_table(visits.visit_flow(read_access_lines(spark, input_dir), gap_minutes), os.path.join(output_dir, "visit_flow"))


def visit_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_visit_flow(spark, data_dir, scratch_path(spark, "visit-flow"))


def run_usage_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Weekly requests and customers by app and path with all subtotals, written as ``usage/``."""
    return write_table(traffic.usage_report(read_access_lines(spark, input_dir)), os.path.join(output_dir, "usage"))


def usage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_usage_report(spark, data_dir, scratch_path(spark, "usage"))


def run_subscription_use(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Clicks on subscribed and other products per customer, written as ``subscription_use/``."""
    return write_table(subscriptions.subscription_use(read_access_lines(spark, input_dir), read_corp_subscriptions(spark, input_dir)),
                       os.path.join(output_dir, "subscription_use"))


def subscription_use_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_subscription_use(spark, data_dir, scratch_path(spark, "subscription-use"))


def run_category_demand(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Weekly views and customers of each product category, written as ``category_demand/``."""
    return write_table(subscriptions.category_demand(read_access_lines(spark, input_dir), read_corp_subscriptions(spark, input_dir)),
                       os.path.join(output_dir, "category_demand"))


def category_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_category_demand(spark, data_dir, scratch_path(spark, "category-demand"))


def subscription_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category's subscriptions whose product was clicked later on."""
    return subscriptions.subscription_conversion(read_access_lines(spark, data_dir), read_corp_subscriptions(spark, data_dir))


def typed_input_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many search-box inputs a day get a hint."""
    return search.typed_input_funnel(read_keyword_board(spark, data_dir), read_typed_inputs(spark, data_dir))


def run_search_to_product(spark: SparkSession, input_dir: str, output_dir: str,
                          window_minutes: int = visits.WINDOW_MINUTES) -> DataFrame:
    """The products opened after searching each keyword, written as ``search_to_product/``."""
    return write_table(visits.products_after_search(read_access_lines(spark, input_dir), window_minutes),
                       os.path.join(output_dir, "search_to_product"))


def search_to_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_search_to_product(spark, data_dir, scratch_path(spark, "search-to-product"))


def run_also_viewed_products(spark: SparkSession, input_dir: str, output_dir: str, k: int = 10,
                             min_customers: int = 2) -> DataFrame:
    """What the viewers of each product also viewed, written as ``also_viewed/``."""
    clicks = interest.product_click_events(read_access_lines(spark, input_dir))
    return write_table(recommend.also_viewed(clicks, k, min_customers), os.path.join(output_dir, "also_viewed"))


def also_viewed_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_also_viewed_products(spark, data_dir, scratch_path(spark, "also-viewed"))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of the customers who started in the same week, per app."""
    return retention.retention_cohorts(read_access_lines(spark, data_dir))


def customer_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clicks per customer and app with their rolling seven-day mean."""
    return retention.activity_trend(read_access_lines(spark, data_dir))


def run_nightly_activity(spark: SparkSession, input_dir: str, output_dir: str, day: dt.date) -> DataFrame:
    """Take in the log file of ``day`` and report how many customers per app are inactive, lapsed or back.

    Reads this day's lines and the state that the night before left under ``state/``, a row per app and
    customer; earlier days' lines stay unread.  Writes the new state and the night's report, each in a
    folder of its own, so repeating a night gives the same result.  Nights are run in order of
    their days; after a repeated night, those after it have to be repeated too.
    """
    folders = os.path.join(output_dir, "state")
    nights = sorted(name for name in sinks.list_folders(spark, folders) if name < f"night={day:%Y%m%d}")
    state = (spark.read.schema(retention.ACTIVITY_STATE).parquet(os.path.join(folders, nights[-1])) if nights
             else spark.createDataFrame([], retention.ACTIVITY_STATE))
    # In a large log one day's lines lie side by side in a few splits, so they are dealt out before they are parsed.
    lines = read_access_lines(spark, input_dir).where(F.col("source_file") == f"access_{day:%Y%m%d}.log").repartition(
        spark.sparkContext.defaultParallelism, "offset")
    new_state = write_table(retention.activity_after(state, lines, len(nights) + 1),
                            os.path.join(folders, f"night={day:%Y%m%d}"))
    write_table(retention.activity_changes(new_state), os.path.join(output_dir, "report", f"file_day={day}"))
    return read_nightly_activity(spark, output_dir).where(F.col("file_day") == day)


def read_nightly_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """The reports of all nights so far."""
    schema = "app string, customers long, inactive long, lapsed long, returned long, file_day date"
    return spark.read.schema(schema).parquet(os.path.join(output_dir, "report")).select(
        "file_day", "app", "customers", "inactive", "lapsed", "returned")


def nightly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run a night for every log file of the table, in order of their days."""
    folder = scratch_path(spark, "nightly-activity")
    files = read_access_lines(spark, data_dir).select("source_file").distinct()
    for night in sorted(r.day for r in files.select(file_day(F.col("source_file")).alias("day")).dropna().distinct().collect()):
        run_nightly_activity(spark, data_dir, folder, night)
    return read_nightly_activity(spark, folder)


def run_recommendation_backtest(spark: SparkSession, input_dir: str, output_dir: str, test_days: int = 7) -> DataFrame:
    """How often customers later click what they would have been recommended.

    The last ``test_days`` calendar days of log files are for testing; scores, weights and similar customers come from the
    earlier files and from subscriptions made before the first test day, or at an unknown time.  Writes
    ``outcomes/``, each recommendation with whether it was clicked, and ``hit_rates/``, their share for each rank.
    """
    lines = read_access_lines(spark, input_dir)
    day = file_day(F.col("source_file"))
    last = lines.select(F.max(day)).head()[0]
    # Without any dated file there is nothing to test on.
    first = last - dt.timedelta(days=test_days - 1) if last else dt.date.max
    known = F.col("subscribed_at").isNull() | (F.col("subscribed_at") < F.lit(dt.datetime.combine(first, dt.time())))
    scores = materialize(interest.interest_scores(lines.where(day < F.lit(first)),
                                                  read_corp_subscriptions(spark, input_dir).where(known)))
    weights = materialize(recommend.product_weights(scores))
    similar = materialize(recommend.similar_customers(scores, weights))
    offers = recommend.recommend_products(similar, recommend.customer_profiles(scores, weights))
    clicked = interest.product_click_events(lines.where(day >= F.lit(first))).select(
        "corp_id", "product_id", F.lit(True).alias("clicked")).distinct()
    outcomes = write_table(
        recommend.rank_recommendations(offers, similar).join(clicked, ["corp_id", "product_id"], "left").fillna(False, ["clicked"]),
        os.path.join(output_dir, "outcomes"))
    hits = F.count_if("clicked")
    return write_table(outcomes.groupBy("rank").agg(
        F.count(F.lit(1)).alias("recommended"), hits.alias("clicked"), (hits / F.count(F.lit(1))).alias("hit_rate")),
        os.path.join(output_dir, "hit_rates"))


def recommendation_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_recommendation_backtest(spark, data_dir, scratch_path(spark, "backtest"))


def run_customer_overview(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """One row for every customer that the log, the subscriptions or the company names know, as ``overview/``.

    The name comes from the registry if it has one.  Each source is brought to one row a customer, and
    these rows are put together in a single aggregate, so no source's customers are lost and none is joined.
    """
    lines = read_access_lines(spark, input_dir)
    subscribed = interest.normalized_subscriptions(read_corp_subscriptions(spark, input_dir))
    # The parsed log as clicks per hour: all that the rule for inactive customers and the counts need.
    hours = materialize(activity.select_lines(
        lines, "is_loose", "app", "corp_id", activity.day_of("ts_text").alias("day"), activity.hour_of("ts_text").alias("hour"))
        .groupBy("app", "corp_id", "day", "hour", file_day(F.col("source_file")).alias("file_day"))
        .agg(F.count(F.lit(1)).alias("clicks")))
    per_hour = hours.groupBy("app", "corp_id", "day", "hour").agg(F.sum("clicks").alias("clicks"))
    named = read_company_names(spark, input_dir).withColumn("corp_id", null_if_marker(F.col("corp_id"))).where("corp_id is not null")
    usable = F.when(F.col("name") != "", F.struct(
        (~F.coalesce(F.col("source") == "registry", F.lit(False))).alias("other"), "name_id", "name"))
    sources = [
        hours.groupBy("corp_id", "app").agg(F.sum("clicks").alias("requests"), F.max("file_day").alias("last_day"))
        .groupBy("corp_id").agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("apps"), F.max("last_day").alias("last_day")),
        activity.classify_customers(per_hour, activity.file_count(lines)).groupBy("corp_id").agg(F.count(F.lit(1)).alias("inactive_apps")),
        search.search_requests(lines).groupBy("corp_id").agg(F.count(F.lit(1)).alias("searches")),
        subscribed.select("corp_id", "product_id").distinct().groupBy("corp_id").agg(F.count(F.lit(1)).alias("subscriptions")),
        interest.interest_scores(lines, read_corp_subscriptions(spark, input_dir)).groupBy("corp_id").agg(
            F.min_by("product_id", F.struct(-F.col("score"), "product_id")).alias("top_product")),
        named.groupBy("corp_id").agg(F.min(usable)["name"].alias("name")),
    ]
    rows = sources[0]
    for more in sources[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    counts = {c: F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("requests", "apps", "inactive_apps", "searches", "subscriptions")}
    overview = rows.groupBy("corp_id").agg(
        F.max("name").alias("name"), counts["requests"], counts["apps"], F.max("last_day").alias("last_day"), counts["inactive_apps"],
        counts["searches"], counts["subscriptions"], F.max("top_product").alias("top_product"))
    return write_table(overview, os.path.join(output_dir, "overview"))


def customer_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_customer_overview(spark, data_dir, scratch_path(spark, "overview"))


CUSTOMER_OVERVIEW_SQL = activity.LOOSE_CTE + interest.INTEREST_CTE.removeprefix(PARSED_LINES_CTE) + search.SEARCH_CTE.removeprefix(
    PARSED_LINES_CTE) + f""", names AS (
  SELECT * FROM company_names WHERE corp_id <> '' AND lower(corp_id) <> 'null'
), ids AS (
  SELECT corp_id FROM loose UNION SELECT corp_id FROM normalized UNION SELECT corp_id FROM names
)
SELECT i.corp_id,
       (SELECT first(n.name ORDER BY coalesce(n.source = 'registry', false) DESC, n.name_id) FROM names n
        WHERE n.corp_id = i.corp_id AND n.name <> '') AS name,
       (SELECT count(*) FROM loose l WHERE l.corp_id = i.corp_id) AS requests,
       (SELECT count(DISTINCT app) FROM loose l WHERE l.corp_id = i.corp_id) AS apps,
       (SELECT max({FILE_DAY_SQL}) FROM parsed p WHERE p.is_loose AND p.corp_id = i.corp_id) AS last_day,
       (SELECT count(*) FROM inactive_rows r WHERE r.corp_id = i.corp_id) AS inactive_apps,
       (SELECT count(*) FROM search_requests s WHERE s.corp_id = i.corp_id) AS searches,
       (SELECT count(DISTINCT product_id) FROM normalized s WHERE s.corp_id = i.corp_id) AS subscriptions,
       (SELECT first(product_id ORDER BY score DESC, product_id) FROM interest_scores s WHERE s.corp_id = i.corp_id) AS top_product
FROM ids i
"""
