"""Traffic reports: requests per app, per hour of day and per file day.

All of them count *general* lines.  Each report projects the one or two columns
it groups by before copies are removed, so the copy-removing shuffle is narrow,
and the final count runs with map-side partial aggregation, which absorbs hot
apps and hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.timefmt import file_day
from footfall.operators.logs import FILE_DAY_SQL, PARSED_LINES_CTE, any_full_match, select_lines


def hits_by_app(access_lines: DataFrame) -> DataFrame:
    """General lines per app, anonymous ones and ones without a valid time included."""
    return select_lines(access_lines, "is_general", "app").groupBy("app").agg(F.count(F.lit(1)).alias("hits"))


def hits_by_hour(access_lines: DataFrame, patterns: Sequence[str] = (".*",),
                 noon_as_zero: bool = False) -> DataFrame:
    """General lines with a valid time per hour of day, pooled over dates and apps.

    Only lines whose whole path matches one of ``patterns`` count, each once.
    ``noon_as_zero`` reproduces the legacy 12-hour clock, on which noon hits
    land in hour 0.  Hours without hits have no row.
    """
    hour = F.hour("ts")
    if noon_as_zero:
        hour = F.when(hour == 12, F.lit(0)).otherwise(hour)
    timed = F.col("is_general") & F.col("ts").isNotNull() & any_full_match(F.col("path"), patterns)
    counted = select_lines(access_lines, timed, hour.cast("int").alias("hour"))
    return counted.groupBy("hour").agg(F.count(F.lit(1)).alias("hits"))


def daily_hits_by_app(access_lines: DataFrame) -> DataFrame:
    """General lines per (file day, app); a line counts on its file's day."""
    general = select_lines(access_lines, "is_general", file_day(F.col("source_file")).alias("file_day"), "app")
    return general.groupBy("file_day", "app").agg(F.count(F.lit(1)).alias("hits"))


def usage_report(access_lines: DataFrame) -> DataFrame:
    """Requests and distinct customers per week, app and path, with every subtotal.

    A dimension that a subtotal spans is null.  Weeks start on Monday and go by the file's day; a
    file without a day counts in the totals over all weeks only.  Lines are first counted per
    customer, so each subtotal is taken over these counts instead of the log.
    """
    day = file_day(F.col("source_file"))
    counts = (
        select_lines(access_lines, "is_general", F.date_sub(day, F.weekday(day)).alias("week"), "app", "path", "corp_id")
        .groupBy("week", "app", "path", "corp_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.cube("week", "app", "path")
        .agg(F.sum("n").alias("requests"), F.count_distinct("corp_id").alias("customers"), F.grouping("week").alias("all_weeks"))
        .where("all_weeks = 1 OR week IS NOT NULL").drop("all_weeks")
    )


HITS_BY_APP_SQL = PARSED_LINES_CTE + """
SELECT app, count(*) AS hits FROM parsed WHERE is_general GROUP BY app
"""

HITS_BY_HOUR_SQL = PARSED_LINES_CTE + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS hits
FROM parsed WHERE is_general AND ts IS NOT NULL
GROUP BY 1
"""

HITS_BY_HOUR_REFERENCE_CLOCK_SQL = PARSED_LINES_CTE + """
SELECT CAST(CASE WHEN hour(ts) = 12 THEN 0 ELSE hour(ts) END AS INTEGER) AS hour, count(*) AS hits
FROM parsed WHERE is_general AND ts IS NOT NULL
GROUP BY 1
"""

DAILY_HITS_BY_APP_SQL = PARSED_LINES_CTE + f"""
SELECT {FILE_DAY_SQL} AS file_day, app, count(*) AS hits
FROM parsed WHERE is_general
GROUP BY 1, 2
"""

USAGE_REPORT_SQL = PARSED_LINES_CTE + f"""
SELECT CAST(date_trunc('week', {FILE_DAY_SQL}) AS DATE) AS week, app, path, count(*) AS requests,
       count(DISTINCT corp_id) AS customers
FROM parsed WHERE is_general
GROUP BY CUBE (week, app, path)
"""
