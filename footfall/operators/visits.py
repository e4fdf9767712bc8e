"""What customers do in one go: visits, and the products they open after a search.

Both need each customer's requests in order of time.  One customer may send a large part of
all traffic, so no customer is ever ordered as a whole: its requests are cut into stretches
of time, each ordered on its own, and what crosses a border is settled afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.interest import INTEREST_CTE, clicked_products
from footfall.operators.logs import PARSED_LINES_CTE, PRODUCT_PATH, SEARCH_PATH, select_lines
from footfall.operators.search import SEARCH_CTE, search_requests

GAP_MINUTES = 30
WINDOW_MINUTES = 30


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} MINUTES")


def customer_sessions(access_lines: DataFrame, gap_minutes: int = GAP_MINUTES, product_path: str = PRODUCT_PATH,
                      search_path: str = SEARCH_PATH) -> DataFrame:
    """The visits of each customer to each app.

    A visit ends where the next loose line with a valid time comes more than ``gap_minutes``
    later.  Lines are ordered by time, then file and position, over all files.

    Visits are first built within each hour.  A customer has few of them in an hour, however
    many requests it sends, and only these are then joined over the borders.
    """
    customer = ["app", "corp_id"]
    lines = select_lines(access_lines, F.col("is_loose") & F.col("ts").isNotNull(), *customer, "path", "ts", "is_strict")
    hour = Window.partitionBy(*customer, F.to_date("ts"), F.hour("ts")).orderBy("ts", "source_file", "offset")
    new = F.coalesce(F.col("ts") > F.lag("ts").over(hour) + _minutes(gap_minutes), F.lit(False))
    parts = (
        lines.withColumn("new", new.cast("int")).withColumn("part", F.sum("new").over(hour))
        .groupBy(*customer, F.to_date("ts"), F.hour("ts"), "part").agg(
            F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("is_strict") & (F.col("path") == product_path)).alias("product_views"),
            F.count_if(F.col("is_strict") & (F.col("path") == search_path)).alias("searches"),
            F.min_by("path", F.struct("ts", "source_file", "offset")).alias("first_path"),
            F.max_by("path", F.struct("ts", "source_file", "offset")).alias("last_path"))
    )
    in_order = Window.partitionBy(*customer).orderBy("start")
    new = F.coalesce(F.col("start") > F.lag("end").over(in_order) + _minutes(gap_minutes), F.lit(False))
    return (
        parts.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(in_order))
        .groupBy(*customer, "session").agg(
            F.min("start").alias("session_start"), F.max("end").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("requests", "product_views", "searches")],
            F.min_by("first_path", "start").alias("first_path"), F.max_by("last_path", "start").alias("last_path"))
        .drop("session")
    )


def visit_flow(access_lines: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Which path follows each path within a visit, and how often.

    Visits are those of ``customer_sessions``; ``next_path`` is null where one ends.  ``share`` is a
    step's part of all steps from its path in the app.  Each hour of a customer is ordered on its own; its last
    line then looks for the first one of the customer's next hour.
    """
    customer = ["app", "corp_id"]
    lines = select_lines(access_lines, F.col("is_loose") & F.col("ts").isNotNull(), *customer, "path", "ts")
    hour = Window.partitionBy(*customer, F.to_date("ts"), F.hour("ts")).orderBy("ts", "source_file", "offset")
    line = F.struct("ts", "path")
    in_hours = lines.select(*customer, "path", "ts", F.lead(line).over(hour).alias("next"), F.first(line).over(hour).alias("opening"))
    last = in_hours.where("next is null").withColumn(
        "next", F.lead("opening").over(Window.partitionBy(*customer).orderBy("ts")))
    same_visit = F.col("next.ts") <= F.col("ts") + _minutes(gap_minutes)
    steps = (
        in_hours.where("next is not null").unionByName(last)
        .groupBy("app", "path", F.when(same_visit, F.col("next.path")).alias("next_path")).agg(F.count(F.lit(1)).alias("steps"))
    )
    return steps.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("app", "path")))


def products_after_search(access_lines: DataFrame, window_minutes: int = WINDOW_MINUTES,
                          product_path: str = PRODUCT_PATH) -> DataFrame:
    """The products that customers opened after searching each keyword.

    Each product click counts for the customer's latest search that is at most
    ``window_minutes`` old; of searches at the same time, for the last one in the log.
    ``searches`` counts the searches that led to the product and ``share`` is their part of
    all searches for the keyword.

    Time is cut into stretches as long as the window, so a click finds its search in its own
    stretch or the one before: each search is put into both, and each stretch is read in order once.
    """
    found = search_requests(access_lines).where("keyword is not null and ts is not null")
    clicks = select_lines(access_lines, F.col("is_strict") & (F.col("path") == product_path) & F.col("ts").isNotNull(),
                          "corp_id", "args", "ts")
    minute = F.unix_date(F.to_date("ts")) * 1440 + F.hour("ts") * 60 + F.minute("ts")
    stretch = F.floor(minute / window_minutes)
    search = F.struct("keyword", "ts", "source_file", "offset")
    events = (
        found.select("corp_id", "ts", "source_file", "offset", F.lit(0).alias("is_click"), search.alias("search"),
                     F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
        .unionByName(clicks.select("corp_id", "ts", "source_file", "offset", F.lit(1).alias("is_click"),
                                   clicked_products("args").alias("products"), stretch.alias("stretch")),
                     allowMissingColumns=True)
    )
    so_far = Window.partitionBy("corp_id", "stretch").orderBy("ts", "is_click", "source_file", "offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    credited = (
        events.withColumn("search", F.last("search", ignorenulls=True).over(so_far))
        .where((F.col("is_click") == 1) & (F.col("ts") <= F.col("search.ts") + _minutes(window_minutes)))
        .select("search.*", F.explode("products").alias("product_id"))
        .groupBy("keyword", "product_id", "source_file", "offset").agg(F.count(F.lit(1)).alias("clicks"))
        .groupBy("keyword", "product_id").agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("searches"))
    )
    totals = found.groupBy("keyword").agg(F.count(F.lit(1)).alias("total"))
    return credited.join(totals, "keyword").select(
        "keyword", "product_id", "clicks", "searches", (F.col("searches") / F.col("total")).alias("share"))


# DuckDB statements of the two reports, over ``access_lines``.
CUSTOMER_SESSIONS_SQL = PARSED_LINES_CTE + f""", timed AS (
  SELECT *, CASE WHEN ts > lag(ts) OVER w + INTERVAL {GAP_MINUTES} MINUTE THEN 1 ELSE 0 END AS new
  FROM parsed WHERE is_loose AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY app, corp_id ORDER BY ts, source_file, "offset")
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY app, corp_id ORDER BY ts, source_file, "offset"
                           ROWS UNBOUNDED PRECEDING) AS session FROM timed
)
SELECT app, corp_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(*) FILTER (is_strict AND path = '{PRODUCT_PATH}') AS product_views,
       count(*) FILTER (is_strict AND path = '{SEARCH_PATH}') AS searches,
       first(path ORDER BY ts, source_file, "offset") AS first_path,
       last(path ORDER BY ts, source_file, "offset") AS last_path
FROM numbered GROUP BY app, corp_id, session
"""

VISIT_FLOW_SQL = PARSED_LINES_CTE + f""", steps AS (
  SELECT app, path, CASE WHEN lead(ts) OVER w <= ts + INTERVAL {GAP_MINUTES} MINUTE THEN lead(path) OVER w END AS next_path
  FROM parsed WHERE is_loose AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY app, corp_id ORDER BY ts, source_file, "offset")
)
SELECT app, path, next_path, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY app, path) AS share
FROM steps GROUP BY app, path, next_path
"""

PRODUCTS_AFTER_SEARCH_SQL = INTEREST_CTE + SEARCH_CTE.removeprefix(PARSED_LINES_CTE) + f""", found AS (
  SELECT * FROM search_requests WHERE keyword IS NOT NULL AND ts IS NOT NULL
), clicks AS (
  SELECT e.*, p.ts FROM product_events e JOIN parsed p USING (source_file, "offset") WHERE p.ts IS NOT NULL
), credited AS (
  SELECT c.product_id, s.keyword, s.source_file, s."offset",
         row_number() OVER (PARTITION BY c.source_file, c."offset", c.n
                            ORDER BY s.ts DESC, s.source_file DESC, s."offset" DESC) AS place
  FROM (SELECT *, row_number() OVER () AS n FROM clicks) c JOIN found s
    ON c.corp_id = s.corp_id AND s.ts <= c.ts AND s.ts >= c.ts - INTERVAL {WINDOW_MINUTES} MINUTE
)
SELECT keyword, product_id, count(*) AS clicks, count(DISTINCT (source_file, "offset")) AS searches,
       count(DISTINCT (source_file, "offset")) / any_value(total) AS share
FROM credited JOIN (SELECT keyword, count(*) AS total FROM found GROUP BY keyword) USING (keyword)
WHERE place = 1 GROUP BY keyword, product_id
"""
