"""Search requests, group interest and the hot-keyword board.

A search request names the customer, a community group and a keyword.  Group
searches per customer feed group recommendation.  Keywords feed a board of
prefix scores for search-box hints: each search adds ``1 / age`` (age in whole
hours before ``as_of``) to every prefix of its keyword, so recent searches weigh
most.  The board is merged run by run and read back as ranked hints.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.functions.text import is_null_marker, java_trim, null_if_marker
from footfall.operators.logs import PARSED_LINES_CTE, SEARCH_PATH, select_lines

DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)


def search_requests(access_lines: DataFrame, search_path: str = SEARCH_PATH) -> DataFrame:
    """Customer, group, keyword and time of each strict search request.

    The arguments are split on commas, counting from 0: the group is token 1
    as written; the keyword is token 3 without double quotes and trimmed of
    characters up to U+0020.  Either is NULL when missing, empty or ``null``.
    """
    requests = select_lines(access_lines, F.col("is_strict") & (F.col("path") == search_path),
                            "corp_id", "args", "ts")
    tokens = F.split(F.expr("substring(args, 2, length(args) - 2)"), ",", -1)
    keyword = java_trim(F.translate(F.get(tokens, 3), '"', ""))
    return requests.select(
        "source_file", "offset", "corp_id",
        null_if_marker(F.get(tokens, 1)).alias("group_id"),
        F.when(~is_null_marker(keyword), keyword).alias("keyword"),
        "ts",
    )


def group_interest(searches: DataFrame) -> DataFrame:
    """Searches per (customer, group) among searches that name a group."""
    return (
        searches.where(F.col("group_id").isNotNull())
        .groupBy("corp_id", "group_id").agg(F.count(F.lit(1)).alias("searches"))
    )


def _prefixes(col: str):
    """Every prefix of the text, lengths 1 to its length (code points)."""
    return F.expr(f"transform(sequence(1, length({col})), i -> substring({col}, 1, i))")


def hot_keywords(searches: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, max_prefix: int = 5,
                 min_age_hours: int = 1, noon_as_zero: bool = False) -> DataFrame:
    """Recency scores per keyword prefix.

    Searches with a keyword and a time not after ``as_of`` count.  The keyword
    is cut to ``max_prefix`` characters and each of its prefixes receives
    ``1 / age``, age being whole hours to ``as_of``, at least ``min_age_hours``.
    ``noon_as_zero`` reproduces the legacy 12-hour clock, on which a search at
    12:xx is taken to be at 00:xx of the same day.  ``searches`` counts the
    searches that gave a prefix.
    """
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    ts = F.col("ts")
    if noon_as_zero:
        ts = F.when(F.hour("ts") == 12, F.col("ts") - F.expr("INTERVAL 12 HOURS")).otherwise(F.col("ts"))
    age = F.greatest(F.timestamp_diff("HOUR", ts, as_of_lit), F.lit(min_age_hours))
    scored = (
        searches.where(F.col("keyword").isNotNull() & F.col("ts").isNotNull() & (F.col("ts") <= as_of_lit))
        .select(F.substring("keyword", 1, max_prefix).alias("cut"), (F.lit(1.0) / age).alias("gain"))
    )
    return (
        scored.select(F.explode(_prefixes("cut")).alias("prefix"), "gain")
        .groupBy("prefix")
        .agg(F.sum("gain").alias("score"), F.count(F.lit(1)).alias("searches"))
    )


def merge_hot_scores(board: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a run's prefix scores to a stored board.

    Scores add, a missing side counting 0.  ``searches`` adds the known
    counters and stays NULL when neither side kept one.  Nothing decays.
    """
    cols = ["prefix", F.col("score").cast("double").alias("score"), F.col("searches").cast("long").alias("searches")]
    return (
        board.select(*cols).unionByName(batch.select(*cols))
        .groupBy("prefix").agg(F.sum("score").alias("score"), F.sum("searches").alias("searches"))
    )


def keyword_suggestions(board: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-empty prefixes with the highest score, ties by prefix."""
    top = board.where(F.col("prefix") != "").orderBy(F.desc("score"), F.asc("prefix")).limit(k)
    order = Window.orderBy(F.desc("score"), F.asc("prefix"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "prefix", "score")


def typed_keyword_suggestions(board: DataFrame, typed_inputs: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` board prefixes starting with each distinct typed text.

    Each board prefix is expanded into its own leading stubs, so finding the
    prefixes that start with a typed text is an equi-join on the stub.  The
    per-text ranking is a window limited to ``k`` rows, which Spark applies
    before and after the shuffle.
    """
    stubs = (
        board.where(F.col("prefix") != "")
        .select("prefix", "score", F.explode(_prefixes("prefix")).alias("typed"))
    )
    typed = typed_inputs.where(F.col("typed").isNotNull() & (F.col("typed") != "")).select("typed").distinct()
    order = Window.partitionBy("typed").orderBy(F.desc("score"), F.asc("prefix"))
    return (
        typed.join(stubs, "typed")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("typed", "rank", "prefix", "score")
    )


def typed_input_funnel(board: DataFrame, typed_inputs: DataFrame) -> DataFrame:
    """How many search-box inputs a day hold text, and how many of those get a hint.

    Equal texts of a day are counted together before the board's prefixes are looked up.
    """
    day = F.to_date(F.col("typed_at").cast("timestamp_ntz"))
    typed = typed_inputs.groupBy(day.alias("day"), "typed").agg(F.count(F.lit(1)).alias("n"))
    stubs = board.where("prefix != ''").select(F.explode(_prefixes("prefix")).alias("typed"), F.lit(True).alias("hint")).distinct()

    def inputs(rule: Column) -> Column:
        return F.sum(F.when(rule, F.col("n")).otherwise(0))

    with_text, hinted = inputs(F.col("typed") != ""), inputs(F.col("hint"))
    return typed.join(stubs, "typed", "left").groupBy("day").agg(
        F.sum("n").alias("inputs"), with_text.alias("with_text"), hinted.alias("hinted"), F.try_divide(hinted, with_text).alias("share"))


TYPED_INPUT_FUNNEL_SQL = """
SELECT CAST(typed_at AS DATE) AS day, count(*) AS inputs, count(*) FILTER (typed <> '') AS with_text,
       count(*) FILTER (hint) AS hinted, count(*) FILTER (hint) / nullif(count(*) FILTER (typed <> ''), 0) AS share
FROM (SELECT *, typed <> '' AND EXISTS (SELECT 1 FROM keyword_board b WHERE starts_with(b.prefix, t.typed)) AS hint
      FROM typed_inputs t)
GROUP BY 1
"""

SEARCH_CTE = PARSED_LINES_CTE + r""", search_raw AS (
  SELECT source_file, "offset", corp_id, ts,
         string_split(substr(args, 2, length(args) - 2), ',') AS tok
  FROM parsed WHERE is_strict AND path = '/m/circle/search'
), search_clean AS (
  SELECT source_file, "offset", corp_id, ts, tok[2] AS group_raw,
         regexp_replace(replace(tok[4], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS keyword_raw
  FROM search_raw
), search_requests AS (
  SELECT source_file, "offset", corp_id,
         CASE WHEN group_raw = '' OR lower(group_raw) = 'null' THEN NULL ELSE group_raw END AS group_id,
         CASE WHEN keyword_raw = '' OR lower(keyword_raw) = 'null' THEN NULL ELSE keyword_raw END AS keyword,
         ts
  FROM search_clean
)
"""

SEARCH_REQUESTS_SQL = SEARCH_CTE + "SELECT source_file, \"offset\", corp_id, group_id, keyword, ts FROM search_requests"

GROUP_INTEREST_SQL = SEARCH_CTE + """
SELECT corp_id, group_id, count(*) AS searches FROM search_requests
WHERE group_id IS NOT NULL GROUP BY ALL
"""

_HOT_KEYWORDS_TEMPLATE = SEARCH_CTE + """, aged AS (
  SELECT substr(keyword, 1, 5) AS cut,
         greatest(floor(epoch(TIMESTAMP '2025-07-01 00:00:00' - (TS_EXPR)) / 3600), 1) AS age
  FROM search_requests
  WHERE keyword IS NOT NULL AND ts IS NOT NULL AND ts <= TIMESTAMP '2025-07-01 00:00:00'
), prefixed AS (
  SELECT substr(cut, 1, n) AS prefix, 1.0 / age AS gain
  FROM aged, LATERAL (SELECT unnest(range(1, length(cut) + 1)) AS n)
)
SELECT prefix, sum(gain)::DOUBLE AS score, count(*) AS searches FROM prefixed GROUP BY prefix
"""

HOT_KEYWORDS_SQL = _HOT_KEYWORDS_TEMPLATE.replace("TS_EXPR", "ts")
HOT_KEYWORDS_REFERENCE_CLOCK_SQL = _HOT_KEYWORDS_TEMPLATE.replace(
    "TS_EXPR", "CASE WHEN hour(ts) = 12 THEN ts - INTERVAL 12 HOUR ELSE ts END")

MERGE_HOT_SCORES_SQL = "WITH batch AS (" + HOT_KEYWORDS_SQL.strip() + """)
SELECT prefix, sum(score)::DOUBLE AS score, sum(searches)::BIGINT AS searches FROM (
  SELECT prefix, score, searches FROM keyword_board
  UNION ALL
  SELECT prefix, score, searches FROM batch
) GROUP BY prefix
"""

KEYWORD_SUGGESTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC, prefix) AS INTEGER) AS rank, prefix, score
FROM keyword_board WHERE prefix <> ''
ORDER BY score DESC, prefix LIMIT 10
"""

TYPED_KEYWORD_SUGGESTIONS_SQL = """
WITH typed AS (
  SELECT DISTINCT typed FROM typed_inputs WHERE typed IS NOT NULL AND typed <> ''
), ranked AS (
  SELECT t.typed, b.prefix, b.score,
         row_number() OVER (PARTITION BY t.typed ORDER BY b.score DESC, b.prefix) AS rank
  FROM typed t JOIN keyword_board b ON b.prefix <> '' AND starts_with(b.prefix, t.typed)
)
SELECT typed, CAST(rank AS INTEGER) AS rank, prefix, score FROM ranked WHERE rank <= 10
"""
