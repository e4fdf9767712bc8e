"""Inactive ("zombie") customers per app.

Inactivity is judged per (app, customer) from *loose* lines, with F the number
of daily files in the log:

1. fewer than ``min_per_period * F`` clicks in total: inactive, ``low_volume``;
2. otherwise active when any one day has two or more distinct hours with one
   of them reaching ``multi_hour_min`` clicks, or exactly one hour reaching
   ``single_hour_min`` clicks;
3. otherwise inactive, ``no_active_day``.

Day and hour are cut from the time text as written, so a late line counts on
the day it states.  The plan aggregates lines into an hourly histogram first
(map-side partial aggregation shrinks a hot customer to at most 24 rows per
day) and decides on that compact table.  When the inactive customers' click
times are wanted, the lines are counted per time text once, and both the
histogram and the times come from those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.logs import PARSED_LINES_CTE, parse_lines, select_lines
from footfall.operators.traffic import hits_by_app
from footfall.session import materialize

_DAY_HOUR = r"^([^ ]*) ([^:]*):"


def loose_lines(access_lines: DataFrame) -> DataFrame:
    """Physical loose lines with app, customer and time text, each once."""
    return select_lines(access_lines, "is_loose", "app", "corp_id", "ts_text")


def day_of(ts_text: str) -> Column:
    """The time text up to its first space, NULL without a later ':'."""
    return F.when(F.col(ts_text).rlike(_DAY_HOUR), F.regexp_extract(ts_text, _DAY_HOUR, 1))


def hour_of(ts_text: str) -> Column:
    """The time text between its first space and the next ':'."""
    return F.when(F.col(ts_text).rlike(_DAY_HOUR), F.regexp_extract(ts_text, _DAY_HOUR, 2))


def hourly_clicks(loose: DataFrame, clicks: Column | None = None) -> DataFrame:
    """Clicks per (app, customer, day, hour); lines without a day and hour
    form one group with NULL day and hour.  A row of ``loose`` stands for
    ``clicks`` lines, by default one."""
    return (
        loose.select("app", "corp_id", day_of("ts_text").alias("day"), hour_of("ts_text").alias("hour"),
                     (F.lit(1) if clicks is None else clicks).cast("long").alias("n"))
        .groupBy("app", "corp_id", "day", "hour").agg(F.sum("n").alias("clicks"))
    )


def activity_profile(access_lines: DataFrame) -> DataFrame:
    """Hourly click histogram per app, customer and day."""
    return hourly_clicks(loose_lines(access_lines)).where(F.col("day").isNotNull())


def file_count(access_lines: DataFrame) -> Column:
    """Distinct daily files in the log, header-only files included, as a
    scalar subquery that Spark evaluates once."""
    return access_lines.select(F.count_distinct("source_file")).scalar()


def inactive_customers(access_lines: DataFrame, n_periods: int | None = None, min_per_period: int = 3,
                       multi_hour_min: int = 3, single_hour_min: int = 6,
                       with_timestamps: bool = True) -> DataFrame:
    """Inactive (app, customer) pairs with their clicks, reason and click times.

    ``n_periods`` overrides F, the number of distinct files.  ``timestamps``
    lists the time text of every loose line of the customer, sorted, repeats
    kept; it is gathered only for inactive customers.
    """
    loose = loose_lines(access_lines)
    periods = F.lit(n_periods) if n_periods is not None else file_count(access_lines)
    limits = (periods, min_per_period, multi_hour_min, single_hour_min)
    if not with_timestamps:
        return classify_customers(hourly_clicks(loose), *limits)
    return inactive_with_times(loose.groupBy("app", "corp_id", "ts_text").agg(F.count(F.lit(1)).alias("n")), *limits)


def inactive_with_times(per_second: DataFrame, *limits: Column | int) -> DataFrame:
    """Inactive customers and their click times from ``(app, corp_id, ts_text, n)``, loose lines per time text.

    ``limits`` are those of ``classify_customers``.
    """
    # The log is parsed and freed of copies once, for this table.  In it any
    # customer, the hottest included, has at most one row per distinct second of
    # the log span; repeats are restored with array_repeat.
    per_second = materialize(per_second.withColumn("n", F.col("n").cast("int")))
    inactive = classify_customers(hourly_clicks(per_second, F.col("n")), *limits)
    stamps = (
        per_second.join(inactive.select("app", "corp_id"), ["app", "corp_id"], "left_semi")
        .groupBy("app", "corp_id")
        .agg(F.sort_array(F.flatten(F.collect_list(F.array_repeat("ts_text", F.col("n"))))).alias("timestamps"))
    )
    return inactive.join(stamps, ["app", "corp_id"], "left").select(
        "app", "corp_id", "clicks", "reason", "timestamps")


def is_active_day(multi_hour_min: int = 3, single_hour_min: int = 6) -> Column:
    """Whether a day with ``hours`` distinct hours, the busiest with ``top`` clicks, makes a customer active."""
    return F.col("day").isNotNull() & (((F.col("hours") >= 2) & (F.col("top") >= multi_hour_min))
                                       | ((F.col("hours") == 1) & (F.col("top") >= single_hour_min)))


def classify_customers(hourly: DataFrame, periods: Column, min_per_period: int = 3, multi_hour_min: int = 3,
                       single_hour_min: int = 6) -> DataFrame:
    """Apply the inactivity rule to an hourly histogram.

    ``hourly`` holds ``(app, corp_id, day, hour, clicks)``, with NULL day and
    hour for lines that state none; ``periods`` is F.  Returns the inactive
    ``(app, corp_id, clicks, reason)`` rows.
    """
    # One chain of aggregates, hour -> day -> customer, so the histogram is
    # computed once; the NULL-day group carries clicks without a stated day.
    days = (
        hourly.groupBy("app", "corp_id", "day")
        .agg(F.count(F.lit(1)).alias("hours"), F.max("clicks").alias("top"), F.sum("clicks").alias("clicks"))
    )
    customers = days.groupBy("app", "corp_id").agg(
        F.sum("clicks").cast("long").alias("clicks"), F.bool_or(is_active_day(multi_hour_min, single_hour_min)).alias("active"))
    reason = (
        F.when(F.col("clicks") < F.lit(min_per_period) * periods, F.lit("low_volume"))
        .when(F.col("active"), F.lit(None).cast("string"))
        .otherwise(F.lit("no_active_day"))
    )
    return (
        customers.select("app", "corp_id", "clicks", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def inactive_count_by_app(inactive: DataFrame) -> DataFrame:
    """Inactive rows with a customer id, per app."""
    return (
        inactive.where(F.col("corp_id").isNotNull())
        .groupBy("app").agg(F.count(F.lit(1)).alias("inactive"))
    )


def inactive_ratio_by_app(access_lines: DataFrame, inactive: DataFrame, denominator: str = "customers") -> DataFrame:
    """Inactive customers per app divided by a per-app total.

    ``customers``: distinct customers among the app's loose lines, the share of
    the app's customers that are inactive.  ``hits``: the app's general lines,
    the request-volume ratio of older reports.
    """
    counts = inactive_count_by_app(inactive)
    if denominator == "customers":
        # Distinct customers do not change when a line is delivered twice, so
        # this total needs no copy removal.
        total = (
            parse_lines(access_lines).where("is_loose").select("app", "corp_id").distinct()
            .groupBy("app").agg(F.count(F.lit(1)).alias("total"))
        )
        name = "total"
    elif denominator == "hits":
        total, name = hits_by_app(access_lines), "hits"
    else:
        raise ValueError("denominator must be 'customers' or 'hits'")
    return (
        total.join(counts, "app", "left")
        .select("app", F.coalesce("inactive", F.lit(0)).cast("long").alias("inactive"), name,
                (F.coalesce("inactive", F.lit(0)) / F.col(name)).cast("double").alias("ratio"))
    )


def customer_click_quantiles(access_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of loose-line counts per
    customer, for each app, with the exact customer count.

    ``percentile_approx`` keeps a bounded quantile summary per task and merges
    them; its rank error is at most ``1 / accuracy`` of the customers.
    """
    per_customer = loose_lines(access_lines).groupBy("app", "corp_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        per_customer.groupBy("app").agg(F.count(F.lit(1)).alias("customers"), q.alias("q"))
        .select("app", "customers", F.col("q")[0].cast("long").alias("p50"),
                F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))
    )


LOOSE_CTE = PARSED_LINES_CTE + """, loose AS (
  SELECT app, corp_id, ts_text,
         CASE WHEN regexp_matches(ts_text, '^[^ ]* [^:]*:') THEN regexp_extract(ts_text, '^([^ ]*) ([^:]*):', 1) END AS day,
         CASE WHEN regexp_matches(ts_text, '^[^ ]* [^:]*:') THEN regexp_extract(ts_text, '^([^ ]*) ([^:]*):', 2) END AS hour
  FROM parsed WHERE is_loose
), hourly AS (
  SELECT app, corp_id, day, hour, count(*) AS clicks FROM loose GROUP BY ALL
), inactive AS (
  SELECT t.app, t.corp_id, t.clicks,
         CASE WHEN t.clicks < 3 * (SELECT count(DISTINCT source_file) FROM access_lines) THEN 'low_volume'
              WHEN coalesce(a.active, false) THEN NULL ELSE 'no_active_day' END AS reason
  FROM (SELECT app, corp_id, sum(clicks) AS clicks FROM hourly GROUP BY ALL) t
  LEFT JOIN (
    SELECT app, corp_id, bool_or((hours >= 2 AND top >= 3) OR (hours = 1 AND top >= 6)) AS active
    FROM (SELECT app, corp_id, day, count(*) AS hours, max(clicks) AS top
          FROM hourly WHERE day IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
  ) a ON t.app = a.app AND t.corp_id = a.corp_id
), inactive_rows AS (
  SELECT * FROM inactive WHERE reason IS NOT NULL
)
"""

ACTIVITY_PROFILE_SQL = LOOSE_CTE + "SELECT app, corp_id, day, hour, clicks FROM hourly WHERE day IS NOT NULL"

INACTIVE_CUSTOMERS_SQL = LOOSE_CTE + """
SELECT i.app, i.corp_id, CAST(i.clicks AS BIGINT) AS clicks, i.reason,
       (SELECT list(l.ts_text ORDER BY l.ts_text) FROM loose l
        WHERE l.app = i.app AND l.corp_id = i.corp_id) AS timestamps
FROM inactive_rows i
"""

INACTIVE_COUNT_BY_APP_SQL = LOOSE_CTE + """
SELECT app, count(*) AS inactive FROM inactive_rows WHERE corp_id IS NOT NULL GROUP BY app
"""

INACTIVE_RATIO_BY_APP_SQL = LOOSE_CTE + """
SELECT t.app, coalesce(c.inactive, 0) AS inactive, t.total,
       CAST(coalesce(c.inactive, 0) AS DOUBLE) / t.total AS ratio
FROM (SELECT app, count(DISTINCT corp_id) AS total FROM loose GROUP BY app) t
LEFT JOIN (SELECT app, count(*) AS inactive FROM inactive_rows GROUP BY app) c ON t.app = c.app
"""

INACTIVE_RATIO_BY_APP_HITS_SQL = LOOSE_CTE + """
SELECT t.app, coalesce(c.inactive, 0) AS inactive, t.hits,
       CAST(coalesce(c.inactive, 0) AS DOUBLE) / t.hits AS ratio
FROM (SELECT app, count(*) AS hits FROM parsed WHERE is_general GROUP BY app) t
LEFT JOIN (SELECT app, count(*) AS inactive FROM inactive_rows GROUP BY app) c ON t.app = c.app
"""

INACTIVE_CUSTOMERS_STREAM_SQL = LOOSE_CTE + """
SELECT app, corp_id, CAST(clicks AS BIGINT) AS clicks, reason FROM inactive_rows
"""
