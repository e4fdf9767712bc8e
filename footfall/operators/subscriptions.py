"""What customers do with the products they subscribed to, and which categories they look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import null_if_marker
from footfall.functions.timefmt import file_day
from footfall.operators.interest import (
    INTEREST_CTE,
    click_events,
    clicked_products,
    normalized_subscriptions,
    product_click_events,
)
from footfall.operators.logs import FILE_DAY_SQL, PRODUCT_PATH, select_lines


def subscription_use(access_lines: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Clicks of each customer on each product that it clicked or subscribed to.

    A click counts on the day in its file's name.  Clicks are counted per day first; these counts and
    the subscriptions then meet in one aggregate, so neither side loses a product.
    """
    clicks = (
        product_click_events(access_lines)
        .groupBy("corp_id", "product_id", file_day(F.col("source_file")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    )
    subscribed = normalized_subscriptions(subscriptions).select("corp_id", "product_id", F.lit(True).alias("subscribed"))
    return clicks.unionByName(subscribed, allowMissingColumns=True).groupBy("corp_id", "product_id").agg(
        F.coalesce(F.bool_or("subscribed"), F.lit(False)).alias("subscribed"), F.coalesce(F.sum("n"), F.lit(0)).alias("clicks"),
        F.count("day").alias("click_days"), F.max("day").alias("last_day"))


def subscription_conversion(access_lines: DataFrame, subscriptions: DataFrame, product_path: str = PRODUCT_PATH) -> DataFrame:
    """Share of subscriptions in each category whose product the customer clicked later on.

    A subscription starts at its earliest known time; without one it is left out.  Its customer's
    latest click on the product tells whether any click came later.
    """
    started = (
        subscriptions.select(*[null_if_marker(F.col(c)).alias(c) for c in ("corp_id", "product_id", "parent_id")],
                             F.col("subscribed_at").cast("timestamp_ntz").alias("start"))
        .where("corp_id is not null and product_id is not null and start is not null")
        .groupBy("corp_id", "product_id", "parent_id").agg(F.min("start").alias("start"))
    )
    requests = select_lines(access_lines, F.col("is_strict") & (F.col("path") == product_path) & F.col("ts").isNotNull(),
                            "corp_id", "args", "ts")
    latest = (
        requests.select("corp_id", "ts", F.explode(clicked_products("args")).alias("product_id"))
        .groupBy("corp_id", "product_id").agg(F.max("ts").alias("clicked"))
    )
    converted = F.count_if(F.col("clicked") > F.col("start"))
    return started.join(latest, ["corp_id", "product_id"], "left").groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("subscriptions"), converted.alias("converted"), (converted / F.count(F.lit(1))).alias("share"))


def category_demand(access_lines: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Views and customers of each product category per week, with the customers of the week before.

    A product belongs to the category that most of its subscribers give it, or to none (null).  Weeks
    start on Monday and go by the file's day.  The week of the first log file has no week before (null).
    """
    categories = (
        normalized_subscriptions(subscriptions).where("parent_id is not null")
        .groupBy("product_id", "parent_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("product_id").agg(F.min_by("parent_id", F.struct(-F.col("n"), "parent_id")).alias("of_product"))
    )
    day = file_day(F.col("source_file"))
    week = F.date_sub(day, F.weekday(day))
    clicks = click_events(access_lines).groupBy(week.alias("week"), "corp_id", "product_id", "parent_id").agg(
        F.count(F.lit(1)).alias("n"))
    of_product = F.col("product_id").isNotNull()
    demand = (
        clicks.join(categories, "product_id", "left")
        .groupBy("week", F.when(of_product, F.col("of_product")).otherwise(F.col("parent_id")).alias("category"), "corp_id").agg(
            F.sum(F.when(of_product, F.col("n")).otherwise(0)).alias("product_clicks"),
            F.sum(F.when(of_product, 0).otherwise(F.col("n"))).alias("category_clicks"))
        .groupBy("week", "category").agg(
            F.sum("product_clicks").alias("product_clicks"), F.sum("category_clicks").alias("category_clicks"),
            F.count(F.lit(1)).alias("customers"))
    )
    by_week = Window.partitionBy("category").orderBy("week")
    before = F.when(F.lag("week").over(by_week) == F.date_sub("week", 7), F.lag("customers").over(by_week)).otherwise(0)
    first_week = access_lines.select(F.min(week)).scalar()
    return demand.withColumn("customers_before", F.when(F.col("week") > first_week, before))


# DuckDB statements of the reports, over ``access_lines`` and ``corp_subscriptions``.
SUBSCRIPTION_USE_SQL = INTEREST_CTE + f""", pairs AS (
  SELECT corp_id, product_id FROM product_events UNION SELECT corp_id, product_id FROM normalized
), clicks AS (
  SELECT corp_id, product_id, count(*) AS clicks, count(DISTINCT {FILE_DAY_SQL}) AS click_days, max({FILE_DAY_SQL}) AS last_day
  FROM product_events GROUP BY ALL
)
SELECT corp_id, product_id, (corp_id, product_id) IN (SELECT (corp_id, product_id) FROM normalized) AS subscribed,
       coalesce(clicks, 0) AS clicks, coalesce(click_days, 0) AS click_days, last_day
FROM pairs LEFT JOIN clicks USING (corp_id, product_id)
"""

SUBSCRIPTION_CONVERSION_SQL = INTEREST_CTE + """, marked AS (
  SELECT corp_id, product_id, subscribed_at,
         CASE WHEN parent_id <> '' AND lower(parent_id) <> 'null' THEN parent_id END AS parent_id
  FROM corp_subscriptions
), started AS (
  SELECT n.corp_id, n.product_id, n.parent_id, min(m.subscribed_at) AS start
  FROM normalized n JOIN marked m ON n.corp_id = m.corp_id AND n.product_id = m.product_id
                                  AND n.parent_id IS NOT DISTINCT FROM m.parent_id
  GROUP BY ALL HAVING start IS NOT NULL
), judged AS (
  SELECT parent_id, EXISTS (SELECT 1 FROM product_events e JOIN parsed p USING (source_file, "offset")
                            WHERE e.corp_id = s.corp_id AND e.product_id = s.product_id AND p.ts > s.start) AS converted
  FROM started s
)
SELECT parent_id, count(*) AS subscriptions, count(*) FILTER (converted) AS converted,
       count(*) FILTER (converted) / count(*) AS share
FROM judged GROUP BY parent_id
"""

CATEGORY_DEMAND_SQL = INTEREST_CTE + f""", categories AS (
  SELECT product_id, first(parent_id ORDER BY n DESC, parent_id) AS category
  FROM (SELECT product_id, parent_id, count(DISTINCT corp_id) AS n FROM normalized WHERE parent_id IS NOT NULL GROUP BY ALL)
  GROUP BY product_id
), views AS (
  SELECT source_file, corp_id, category, 1 AS product_click FROM product_events LEFT JOIN categories USING (product_id)
  UNION ALL SELECT source_file, corp_id, parent_id, 0 FROM category_events
), weekly AS (
  SELECT CAST(date_trunc('week', {FILE_DAY_SQL}) AS DATE) AS week, category, sum(product_click)::BIGINT AS product_clicks,
         sum(1 - product_click)::BIGINT AS category_clicks, count(DISTINCT corp_id) AS customers
  FROM views GROUP BY 1, 2
)
SELECT w.*, CASE WHEN w.week > (SELECT date_trunc('week', min({FILE_DAY_SQL})) FROM access_lines)
                 THEN coalesce(b.customers, 0) END AS customers_before
FROM weekly w LEFT JOIN weekly b ON b.week = w.week - 7 AND b.category IS NOT DISTINCT FROM w.category
"""
