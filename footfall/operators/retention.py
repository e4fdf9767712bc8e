"""How customers stay with an app over days, weeks and nights.

A line counts on the day in its file's name, whatever its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timefmt import file_day
from footfall.operators.activity import hourly_clicks, is_active_day, loose_lines
from footfall.operators.logs import FILE_DAY_SQL, PARSED_LINES_CTE, select_lines

TREND_DAYS = 7


def daily_clicks(access_lines: DataFrame) -> DataFrame:
    """Loose lines per app, customer and file day."""
    return select_lines(access_lines, "is_loose", "app", "corp_id", file_day(F.col("source_file")).alias("file_day")).groupBy(
        "app", "corp_id", "file_day").agg(F.count(F.lit(1)).alias("clicks"))


def _file_days(access_lines: DataFrame) -> DataFrame:
    return access_lines.select("source_file").distinct().select(file_day(F.col("source_file")).alias("file_day")).where(
        "file_day is not null").distinct()


def retention_cohorts(access_lines: DataFrame) -> DataFrame:
    """Of the customers who started in an app in the same week, how many are active in each later week.

    Weeks start on Monday.  Every cohort has a row for each week up to that of the latest log
    file, weeks in which none of its customers came back included.
    """
    def week(day: str | Column) -> Column:
        return F.date_sub(day, F.weekday(day))

    weeks = daily_clicks(access_lines).where("file_day is not null").select(
        "app", "corp_id", week("file_day").alias("week")).distinct()
    # A customer has one row a week, so its array is short.
    customers = weeks.groupBy("app", "corp_id").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    seen = (
        customers.select("app", "cohort_week", F.explode("weeks").alias("week"))
        .groupBy("app", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    last_week = _file_days(access_lines).select(week(F.max("file_day"))).scalar()
    grid = seen.where("weeks_later = 0").select(
        "app", "cohort_week", F.col("active").alias("customers"),
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, "cohort_week") / 7).cast("int"))).alias("weeks_later"))
    active = F.coalesce("active", F.lit(0))
    return grid.join(seen, ["app", "cohort_week", "weeks_later"], "left").select(
        "app", "cohort_week", "weeks_later", "customers", active.cast("long").alias("active"),
        (active / F.col("customers")).alias("retention"))


def activity_trend(access_lines: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Clicks per app, customer and file day from the customer's first day on, with the mean of the last ``days`` rows.

    Days with a log file but no click of the customer have a row with 0 clicks; dates without a file have none.
    """
    # A log has one row a day in this array.
    calendar = _file_days(access_lines).select(F.sort_array(F.collect_list("file_day"))).scalar()
    clicks = daily_clicks(access_lines).where("file_day is not null")
    customers = clicks.groupBy("app", "corp_id").agg(
        F.map_from_entries(F.collect_list(F.struct("file_day", "clicks"))).alias("clicks"), F.min("file_day").alias("first"))
    rows = customers.select(
        "app", "corp_id", "clicks", "first", F.explode(calendar).alias("file_day")).where("file_day >= first")
    last = Window.partitionBy("app", "corp_id").orderBy("file_day").rowsBetween(1 - days, 0)
    return (
        rows.withColumn("clicks", F.coalesce(F.try_element_at("clicks", "file_day"), F.lit(0)).cast("long"))
        .select("app", "corp_id", "file_day", "clicks", F.avg("clicks").over(last).alias(f"mean_{days}d"))
    )


# What a night hands on to the next one, a row per app and customer.  Once a customer has had an active day it stays
# above that part of the rule, so its hours are no longer needed; a customer without one has only a few clicks a day.
# An hour with lines in several files has an entry for each of them.
_HOURS = "array<struct<day: string, hour: string, n: bigint>>"
ACTIVITY_STATE = ("app string, corp_id string, clicks long, active boolean, inactive boolean, inactive_before boolean, "
                  f"hours {_HOURS}")


def _has_active_day(days: Column, hours: Column, multi_hour_min: int, single_hour_min: int) -> Column:
    """Whether one of ``days`` makes a customer active, going by all its ``hours``."""
    def clicks_per_hour(day: Column) -> Column:
        entries = F.filter(hours, lambda h: h["day"] == day)
        return F.transform(F.array_distinct(F.transform(entries, lambda h: h["hour"])), lambda hour: F.aggregate(
            F.filter(entries, lambda h: h["hour"] == hour), F.lit(0).cast("long"), lambda total, h: total + h["n"]))

    per_day = F.transform(days, clicks_per_hour)
    return F.exists(per_day, lambda clicks: F.array_max(clicks) >= F.when(
        F.size(clicks) >= 2, F.lit(multi_hour_min)).otherwise(F.lit(single_hour_min)))


def activity_after(state: DataFrame, new_lines: DataFrame, n_files: int, min_per_period: int = 3, multi_hour_min: int = 3,
                   single_hour_min: int = 6) -> DataFrame:
    """The state of every customer after one more log file, from the state before it and the file's lines.

    ``n_files`` counts the files so far, this one included.  The rule is that of ``inactive_customers``.
    Only the days that the file has lines of are judged anew, so a customer without any costs next to nothing.
    """
    customer = ["app", "corp_id"]
    days = hourly_clicks(loose_lines(new_lines)).groupBy(*customer, "day").agg(
        F.count(F.lit(1)).alias("hours"), F.max("clicks").alias("top"), F.sum("clicks").alias("clicks"),
        F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "hour", F.col("clicks").alias("n")))).alias("entries"))
    new = days.groupBy(*customer).agg(
        F.sum("clicks").alias("new_clicks"), F.bool_or(is_active_day(multi_hour_min, single_hour_min)).alias("new_active"),
        F.collect_list("day").alias("new_days"), F.flatten(F.collect_list("entries")).alias("new_hours"))
    old = state.select(*customer, F.col("clicks").alias("old_clicks"), F.col("active").alias("old_active"),
                       F.col("inactive").alias("inactive_before"), F.col("hours").alias("old_hours"))
    no_hours = F.array().cast(_HOURS)
    hours = F.concat(F.coalesce("old_hours", no_hours), F.coalesce("new_hours", no_hours))
    # Lines of one day may come in several files, so a day can become active by their sum.
    active = (
        F.when(F.coalesce("old_active", F.lit(False)) | F.coalesce("new_active", F.lit(False)), F.lit(True))
        .when(F.col("new_days").isNull() | F.col("old_hours").isNull(), F.lit(False))
        .otherwise(_has_active_day(F.col("new_days"), F.col("hours"), multi_hour_min, single_hour_min))
    )
    customers = (
        old.join(new, customer, "full")
        .withColumn("hours", hours)
        # A generator keeps the verdict from being computed anew for each use.
        .select("*", F.explode(F.array(active)).alias("active"))
        .withColumn("clicks", F.coalesce("old_clicks", F.lit(0)) + F.coalesce("new_clicks", F.lit(0)))
    )
    inactive = (F.col("clicks") < min_per_period * n_files) | ~F.col("active")
    return customers.select(
        *customer, "clicks", "active", inactive.alias("inactive"), "inactive_before",
        F.when(F.col("active"), no_hours).otherwise(F.col("hours")).alias("hours"))


def activity_changes(state: DataFrame) -> DataFrame:
    """Customers per app after a night: all, inactive, newly inactive and back."""
    return state.groupBy("app").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("inactive").alias("inactive"),
        F.count_if(F.col("inactive") & ~F.col("inactive_before")).alias("lapsed"),
        F.count_if(~F.col("inactive") & F.col("inactive_before")).alias("returned"))


# DuckDB statements of the reports, over ``access_lines``.
_DAYS_CTE = PARSED_LINES_CTE + f""", file_days AS (
  SELECT DISTINCT {FILE_DAY_SQL} AS file_day FROM access_lines
), clicks AS (
  SELECT app, corp_id, {FILE_DAY_SQL} AS file_day, count(*) AS clicks FROM parsed WHERE is_loose GROUP BY ALL
)"""

RETENTION_COHORTS_SQL = _DAYS_CTE + """, weeks AS (
  SELECT DISTINCT app, corp_id, date_trunc('week', file_day)::DATE AS week FROM clicks
), members AS (
  SELECT app, corp_id, min(week) AS cohort_week FROM weeks GROUP BY ALL
), cohorts AS (
  SELECT app, cohort_week, count(*) AS customers FROM members GROUP BY app, cohort_week
), grid AS (
  SELECT c.*, unnest(generate_series(0, date_diff('day', cohort_week, last) // 7)) AS weeks_later
  FROM cohorts c, (SELECT date_trunc('week', max(file_day))::DATE AS last FROM file_days)
)
SELECT g.app, g.cohort_week, CAST(g.weeks_later AS INTEGER) AS weeks_later, g.customers, count(w.corp_id) AS active,
       count(w.corp_id) / any_value(g.customers) AS retention
FROM grid g LEFT JOIN (SELECT * FROM weeks JOIN members USING (app, corp_id)) w
  ON w.app = g.app AND w.cohort_week = g.cohort_week AND w.week = g.cohort_week + CAST(7 * g.weeks_later AS INTEGER)
GROUP BY ALL
"""

ACTIVITY_TREND_SQL = _DAYS_CTE + """
SELECT f.app, f.corp_id, d.file_day, coalesce(c.clicks, 0) AS clicks,
       avg(coalesce(c.clicks, 0)) OVER (PARTITION BY f.app, f.corp_id ORDER BY d.file_day
                                        ROWS 6 PRECEDING) AS mean_7d
FROM (SELECT app, corp_id, min(file_day) AS first FROM clicks GROUP BY ALL) f
JOIN file_days d ON d.file_day >= f.first
LEFT JOIN clicks c ON c.app = f.app AND c.corp_id = f.corp_id AND c.file_day = d.file_day
"""
