"""Product interest: click events, click counts, subscriptions and scores.

A product request names product ids; a category request names one category.
Customers are scored per product: direct clicks weigh ``direct_weight``; a
subscribed product whose category the customer clicked inherits those category
clicks.  The chain is

    log -> product / category click events -> click counts
        -> counts with subscriptions attached -> scored rows -> interest scores

Every join here is on ``(corp_id, parent_id)`` against category counts that are
already aggregated, so a customer's join group is bounded by the number of
categories, whatever its traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import is_null_marker, null_if_marker
from footfall.operators.logs import CATEGORY_PATH, PARSED_LINES_CTE, PRODUCT_PATH, select_lines

CLICK_COUNT_COLUMNS = ["corp_id", "product_id", "parent_id", "clicks"]


def _inner_args():
    """The request arguments without their outer brackets."""
    return F.expr("substring(args, 2, length(args) - 2)")


def _strict_requests(access_lines: DataFrame, path: str, *columns: str) -> DataFrame:
    return select_lines(access_lines, F.col("is_strict") & (F.col("path") == path), *columns)


def clicked_products(args: str) -> Column:
    """The product ids in the arguments of a product request, as an array.

    Quotes are removed and the list is split on commas; tokens are kept as
    written (no trimming, no de-duplication) except empty and ``null`` ones.
    """
    inner = F.expr(f"substring({args}, 2, length({args}) - 2)")
    return F.filter(F.split(F.translate(inner, '"', ""), ",", -1), lambda token: ~is_null_marker(token))


def product_click_events(access_lines: DataFrame, product_path: str = PRODUCT_PATH) -> DataFrame:
    """One row per product id named in a strict product request.

    Quotes are removed and the list is split on commas; tokens are kept as
    written (no trimming, no de-duplication) except empty and ``null`` ones.
    """
    requests = _strict_requests(access_lines, product_path, "corp_id", "args")
    tokens = F.split(F.translate(_inner_args(), '"', ""), ",", -1)
    return (
        requests.select("source_file", "offset", "corp_id", F.explode(tokens).alias("product_id"))
        .where(~is_null_marker(F.col("product_id")))
    )


def category_click_events(access_lines: DataFrame, category_path: str = CATEGORY_PATH) -> DataFrame:
    """The clicked category of each strict category request.

    The id is the text between the first ``:`` and the next ``,`` of the
    arguments, as written: the key name is not checked and quotes are kept.
    """
    requests = _strict_requests(access_lines, category_path, "corp_id", "args")
    parent = F.regexp_extract(_inner_args(), r"^[^:]*:([^,]*),", 1)
    return (
        requests.select("source_file", "offset", "corp_id", parent.alias("parent_id"))
        .where(~is_null_marker(F.col("parent_id")))
    )


def click_events(access_lines: DataFrame, product_path: str = PRODUCT_PATH,
                 category_path: str = CATEGORY_PATH) -> DataFrame:
    """Product and category clicks from one scan: ``(source_file, corp_id, product_id, parent_id)``
    with exactly one of the two ids set.

    Both kinds of request are parsed and freed of copies together, then each
    line yields its tokens (product ids) or its one category id.
    """
    clicks = F.col("is_strict") & F.col("path").isin(product_path, category_path)
    requests = select_lines(access_lines, clicks, "corp_id", "path", "args")
    is_product = F.col("path") == product_path
    ids = F.when(is_product, F.split(F.translate(_inner_args(), '"', ""), ",", -1)).otherwise(
        F.array(F.regexp_extract(_inner_args(), r"^[^:]*:([^,]*),", 1)))
    return (
        requests.select("source_file", "corp_id", is_product.alias("is_product"), F.explode(ids).alias("id"))
        .where(~is_null_marker(F.col("id")))
        .select("source_file", "corp_id", F.when(F.col("is_product"), F.col("id")).alias("product_id"),
                F.when(~F.col("is_product"), F.col("id")).alias("parent_id"))
    )


def click_counts_from_log(access_lines: DataFrame, product_path: str = PRODUCT_PATH,
                          category_path: str = CATEGORY_PATH) -> DataFrame:
    """Clicks per (customer, product) and per (customer, category) from the log."""
    return (
        click_events(access_lines, product_path, category_path)
        .groupBy("corp_id", "product_id", "parent_id").agg(F.count(F.lit(1)).alias("clicks"))
    )


def normalized_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Distinct (customer, product, category) rows with null markers resolved."""
    return (
        subscriptions.select(*(null_if_marker(F.col(c)).alias(c) for c in ("corp_id", "product_id", "parent_id")))
        .where(F.col("corp_id").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
    )


def _category_rows(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("product_id").isNull() & F.col("parent_id").isNotNull())


def attach_subscriptions(counts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Click counts plus a row with NULL clicks per subscribed product whose
    category the customer clicked."""
    clicked = _category_rows(counts).select("corp_id", "parent_id")
    subscribed = (
        subscriptions.where(F.col("parent_id").isNotNull())
        .join(clicked, ["corp_id", "parent_id"], "left_semi")
        .select("corp_id", "product_id", "parent_id", F.lit(None).cast("long").alias("clicks"))
    )
    return counts.select(*CLICK_COUNT_COLUMNS).unionByName(subscribed)


def score_clicks(attached: DataFrame, direct_weight: int = 5) -> DataFrame:
    """Score rows: ``direct_weight`` per direct click, and, for a subscribed
    product, the customer's clicks on its category.  Category rows score
    nothing; a pair may appear twice, once direct and once inherited."""
    direct = (
        attached.where(F.col("product_id").isNotNull() & F.col("clicks").isNotNull())
        .select("corp_id", "product_id", (F.col("clicks") * F.lit(direct_weight)).cast("long").alias("score"))
    )
    category_clicks = (
        _category_rows(attached).groupBy("corp_id", "parent_id").agg(F.sum("clicks").alias("score"))
    )
    inherited = (
        attached.where(F.col("product_id").isNotNull() & F.col("parent_id").isNotNull() & F.col("clicks").isNull())
        .join(category_clicks, ["corp_id", "parent_id"])
        .select("corp_id", "product_id", F.col("score").cast("long").alias("score"))
    )
    return direct.unionByName(inherited)


def combine_scores(scored: DataFrame) -> DataFrame:
    """One interest score per (customer, product): the sum of its scored rows."""
    return scored.groupBy("corp_id", "product_id").agg(F.sum("score").cast("long").alias("score"))


def interest_scores(access_lines: DataFrame, subscriptions: DataFrame, direct_weight: int = 5,
                    product_path: str = PRODUCT_PATH, category_path: str = CATEGORY_PATH) -> DataFrame:
    """From raw log lines and the subscription table to interest scores."""
    return scores_from_counts(click_counts_from_log(access_lines, product_path, category_path), subscriptions, direct_weight)


def scores_from_counts(counts: DataFrame, subscriptions: DataFrame, direct_weight: int = 5) -> DataFrame:
    """From click counts and the subscription table to interest scores.

    The same result as attaching subscriptions, scoring and combining, in one
    plan: direct rows come from the product counts, and inherited rows from an
    inner join of the subscriptions with the category counts, which also keeps
    only subscriptions whose category was clicked.
    """
    direct = (
        counts.where(F.col("product_id").isNotNull())
        .select("corp_id", "product_id", (F.col("clicks") * F.lit(direct_weight)).cast("long").alias("score"))
    )
    inherited = (
        normalized_subscriptions(subscriptions).where(F.col("parent_id").isNotNull())
        .join(_category_rows(counts).select("corp_id", "parent_id", F.col("clicks").alias("score")),
              ["corp_id", "parent_id"])
        .select("corp_id", "product_id", "score")
    )
    return combine_scores(direct.unionByName(inherited))


# DuckDB statements of the same rules, over ``access_lines`` and
# ``corp_subscriptions``.
INTEREST_CTE = PARSED_LINES_CTE + r""", product_tokens AS (
  SELECT source_file, "offset", corp_id,
         unnest(string_split(replace(substr(args, 2, length(args) - 2), '"', ''), ',')) AS product_id
  FROM parsed WHERE is_strict AND path = '/m/quote/articles'
), product_events AS (
  SELECT * FROM product_tokens WHERE product_id <> '' AND lower(product_id) <> 'null'
), category_raw AS (
  SELECT source_file, "offset", corp_id,
         regexp_extract(substr(args, 2, length(args) - 2), '^[^:]*:([^,]*),', 1) AS parent_id
  FROM parsed WHERE is_strict AND path = '/m/subscribe/category'
), category_events AS (
  SELECT * FROM category_raw WHERE parent_id <> '' AND lower(parent_id) <> 'null'
), click_counts AS (
  SELECT corp_id, product_id, parent_id, count(*) AS clicks FROM (
    SELECT corp_id, product_id, NULL::VARCHAR AS parent_id FROM product_events
    UNION ALL
    SELECT corp_id, NULL::VARCHAR AS product_id, parent_id FROM category_events
  ) GROUP BY ALL
), subs AS (
  SELECT DISTINCT
    CASE WHEN corp_id = '' OR lower(corp_id) = 'null' THEN NULL ELSE corp_id END AS corp_id,
    CASE WHEN product_id = '' OR lower(product_id) = 'null' THEN NULL ELSE product_id END AS product_id,
    CASE WHEN parent_id = '' OR lower(parent_id) = 'null' THEN NULL ELSE parent_id END AS parent_id
  FROM corp_subscriptions
), normalized AS (
  SELECT * FROM subs WHERE corp_id IS NOT NULL AND product_id IS NOT NULL
), attached AS (
  SELECT corp_id, product_id, parent_id, clicks FROM click_counts
  UNION ALL
  SELECT s.corp_id, s.product_id, s.parent_id, NULL::BIGINT AS clicks
  FROM normalized s
  WHERE s.parent_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM click_counts c
    WHERE c.product_id IS NULL AND c.corp_id = s.corp_id AND c.parent_id = s.parent_id)
), scored AS (
  SELECT corp_id, product_id, 5 * clicks AS score FROM attached
  WHERE product_id IS NOT NULL AND clicks IS NOT NULL
  UNION ALL
  SELECT a.corp_id, a.product_id, c.s AS score
  FROM attached a JOIN (
    SELECT corp_id, parent_id, sum(clicks) AS s FROM attached
    WHERE product_id IS NULL AND parent_id IS NOT NULL GROUP BY ALL) c
    ON a.corp_id = c.corp_id AND a.parent_id = c.parent_id
  WHERE a.product_id IS NOT NULL AND a.clicks IS NULL
), interest_scores AS (
  SELECT corp_id, product_id, CAST(sum(score) AS BIGINT) AS score FROM scored GROUP BY ALL
)
"""

PRODUCT_CLICK_EVENTS_SQL = INTEREST_CTE + "SELECT source_file, \"offset\", corp_id, product_id FROM product_events"
CATEGORY_CLICK_EVENTS_SQL = INTEREST_CTE + "SELECT source_file, \"offset\", corp_id, parent_id FROM category_events"
CLICK_COUNTS_SQL = INTEREST_CTE + "SELECT corp_id, product_id, parent_id, clicks FROM click_counts"
NORMALIZED_SUBSCRIPTIONS_SQL = INTEREST_CTE + "SELECT corp_id, product_id, parent_id FROM normalized"
ATTACH_SUBSCRIPTIONS_SQL = INTEREST_CTE + "SELECT corp_id, product_id, parent_id, clicks FROM attached"
SCORE_CLICKS_SQL = INTEREST_CTE + "SELECT corp_id, product_id, CAST(score AS BIGINT) AS score FROM scored"
INTEREST_SCORES_SQL = INTEREST_CTE + "SELECT corp_id, product_id, score FROM interest_scores"
SCORES_TSV_EXPORT_SQL = INTEREST_CTE + """
SELECT corp_id || chr(9) || product_id || chr(9) || CAST(score AS VARCHAR) AS line FROM interest_scores
"""
