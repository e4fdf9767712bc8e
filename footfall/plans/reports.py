"""Named reports over a folder of input tables.

Each report takes a Spark session and the folder holding the tables
(``access_lines.parquet``, ``corp_subscriptions.parquet``,
``company_names.parquet``, ``keyword_board.parquet``, ``typed_inputs.parquet``)
and returns a DataFrame.  Reports that reuse an expensive intermediate several
times (interest scores, similar customers) materialize it once with a reliable
checkpoint in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import activity, interest, logs, recommend, search, similarity, sketches, traffic
from footfall.operators.graph import connected_components
from footfall.session import materialize
from footfall.sources.tables import (
    read_access_lines,
    read_company_names,
    read_corp_subscriptions,
    read_keyword_board,
    read_typed_inputs,
)

# ---------------------------------------------------------------- log lines


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows flagged by the general, strict and loose rules."""
    return logs.parse_access_lines(read_access_lines(spark, data_dir))


def request_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per request shape: identified or anonymous, with or without args, or malformed."""
    return logs.request_shapes(read_access_lines(spark, data_dir))


def requests_matching_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """General requests on the quote and subscription endpoints."""
    return logs.requests_matching_paths(read_access_lines(spark, data_dir))


def quarantined_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines no job can use, with file, offset and field count."""
    return logs.quarantined_lines(read_access_lines(spark, data_dir))


def late_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stamped on another day than their file's day."""
    return logs.late_lines(read_access_lines(spark, data_dir))

# ------------------------------------------------------------------ traffic


def daily_hits_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """General requests per file day and app."""
    return traffic.daily_hits_by_app(read_access_lines(spark, data_dir))


def hits_by_hour_reference_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour of day on the legacy 12-hour clock (noon in hour 0)."""
    return traffic.hits_by_hour(read_access_lines(spark, data_dir), noon_as_zero=True)


def approx_distinct_customers_by_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per file day and app."""
    return sketches.distinct_customers_by_app_day(read_access_lines(spark, data_dir))

# ----------------------------------------------------------------- activity


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly click histogram per app, customer and stated day."""
    return activity.activity_profile(read_access_lines(spark, data_dir))


def inactive_ratio_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each app's customers that are inactive."""
    lines = read_access_lines(spark, data_dir)
    inactive = materialize(activity.inactive_customers(lines, with_timestamps=False))
    return activity.inactive_ratio_by_app(lines, inactive, "customers")


def inactive_ratio_by_app_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactive customers per app relative to the app's general requests."""
    lines = read_access_lines(spark, data_dir)
    inactive = materialize(activity.inactive_customers(lines, with_timestamps=False))
    return activity.inactive_ratio_by_app(lines, inactive, "hits")


def approx_customer_click_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of loose lines per customer, per app."""
    return activity.customer_click_quantiles(read_access_lines(spark, data_dir))

# ----------------------------------------------------------------- interest


def product_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product id named in a product request."""
    return interest.product_click_events(read_access_lines(spark, data_dir))


def category_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clicked category of each category request."""
    return interest.category_click_events(read_access_lines(spark, data_dir))


def normalized_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed subscription rows with null markers resolved."""
    return interest.normalized_subscriptions(read_corp_subscriptions(spark, data_dir))


def _attached(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = interest.click_counts_from_log(read_access_lines(spark, data_dir))
    subs = interest.normalized_subscriptions(read_corp_subscriptions(spark, data_dir))
    return interest.attach_subscriptions(counts, subs)


def attach_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click counts plus subscribed products of clicked categories."""
    return _attached(spark, data_dir)


def score_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and inherited score rows."""
    return interest.score_clicks(_attached(spark, data_dir))


def interest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One interest score per customer and product."""
    return interest.interest_scores(read_access_lines(spark, data_dir), read_corp_subscriptions(spark, data_dir))

# ----------------------------------------------------------- recommendation


def _scores_and_weights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    scores = materialize(interest_scores(spark, data_dir))
    return scores, materialize(recommend.product_weights(scores))


def product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-popularity weight of each product."""
    return recommend.product_weights(interest_scores(spark, data_dir))


def top_products_by_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the highest total interest."""
    return recommend.top_products(product_weights(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's products and their total weight."""
    scores, weights = _scores_and_weights(spark, data_dir)
    return recommend.customer_profiles(scores, weights)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer pairs within weighted Dice distance 0.5."""
    scores, weights = _scores_and_weights(spark, data_dir)
    return recommend.similar_customers(scores, weights)


def _similar_and_profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    scores, weights = _scores_and_weights(spark, data_dir)
    similar = materialize(recommend.similar_customers(scores, weights))
    return similar, recommend.customer_profiles(scores, weights)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products each similar customer holds and the customer lacks."""
    similar, profiles = _similar_and_profiles(spark, data_dir)
    return recommend.recommend_products(similar, profiles)


def recommended_products_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's recommendations merged over neighbours and ranked."""
    similar, profiles = _similar_and_profiles(spark, data_dir)
    return recommend.rank_recommendations(recommend.recommend_products(similar, profiles), similar)


def customer_similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of similar customers, labelled by their smallest id."""
    similar, _ = _similar_and_profiles(spark, data_dir)
    edges = similar.select(F.col("corp_id").alias("u"), F.col("similar_corp_id").alias("v"))
    return connected_components(edges).select(
        F.col("node").alias("corp_id"), F.col("component").alias("cluster_id"), "size")


def group_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups searched by similar customers, scored by closeness and searches."""
    lines = read_access_lines(spark, data_dir)
    similar, _ = _similar_and_profiles(spark, data_dir)
    return recommend.group_recommendations(similar, search.group_interest(search.search_requests(lines)))


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely similar customer pairs from MinHash signatures of product sets."""
    scores = materialize(interest_scores(spark, data_dir))
    return sketches.minhash_pairs(
        scores.select(F.col("corp_id").alias("id"), F.col("product_id").alias("token")))


def interest_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the categories a customer knows, and those that similar customers
    hold, ranked by latent-factor predicted interest, top 10 per customer."""
    counts = materialize(interest.click_counts_from_log(read_access_lines(spark, data_dir)))
    subs = interest.normalized_subscriptions(read_corp_subscriptions(spark, data_dir))
    scores = materialize(interest.combine_scores(interest.score_clicks(interest.attach_subscriptions(counts, subs))))
    weights = materialize(recommend.product_weights(scores))
    similar = materialize(recommend.similar_customers(scores, weights))
    offers = recommend.recommend_products(similar, recommend.customer_profiles(scores, weights))
    candidates = offers.select("corp_id", F.explode("products").alias("product_id")).unionByName(
        recommend.category_products(counts, subs))
    return sketches.factor_recommendations(scores, candidates)

# ------------------------------------------------------------------- search


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, group, keyword and time of each search request."""
    return search.search_requests(read_access_lines(spark, data_dir))


def hot_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-scored keyword prefixes as of 2025-07-01."""
    return search.hot_keywords(search_requests(spark, data_dir))


def hot_keywords_reference_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword prefix scores on the legacy 12-hour clock."""
    return search.hot_keywords(search_requests(spark, data_dir), noon_as_zero=True)


def merge_hot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored keyword board plus this run's prefix scores."""
    return search.merge_hot_scores(read_keyword_board(spark, data_dir), hot_keywords(spark, data_dir))


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall top 10 search hints of the board."""
    return search.keyword_suggestions(read_keyword_board(spark, data_dir))


def typed_keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 board hints for each distinct typed text."""
    return search.typed_keyword_suggestions(read_keyword_board(spark, data_dir), read_typed_inputs(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords reaching about 1% of all keyword searches."""
    return sketches.heavy_keywords(search_requests(spark, data_dir))

# ------------------------------------------------------------ company names


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_company_names(spark, data_dir)


def token_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of company names sharing a token, with the shared tokens."""
    return similarity.token_overlap(_names(spark, data_dir))


def jaccard_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pairs within Jaccard distance 0.3, repeated tokens counted."""
    return similarity.jaccard_join(_names(spark, data_dir), max_distance=0.3)


def jaccard_name_join_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pairs within set Jaccard distance 0.3."""
    return similarity.jaccard_join(_names(spark, data_dir), max_distance=0.3, distinct=True)


def dice_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pairs within Dice distance 0.3."""
    return similarity.dice_join(_names(spark, data_dir), max_distance=0.3)


def token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency weight of each name token."""
    return similarity.token_weights(_names(spark, data_dir))


def weighted_dice_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pairs within rarity-weighted Dice distance 0.3."""
    return similarity.weighted_dice_join(_names(spark, data_dir), max_distance=0.3)


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names chained by weighted Dice distance at most 0.2 into clusters."""
    names = _names(spark, data_dir)
    pairs = materialize(similarity.weighted_dice_join(names, max_distance=0.2))
    nodes = names.where(F.col("name").isNotNull()).select(F.col("name_id").alias("node"))
    edges = pairs.select(F.col("left_id").alias("u"), F.col("right_id").alias("v"))
    return connected_components(edges, nodes).select(
        F.col("node").alias("name_id"), F.col("component").alias("cluster_id"), "size")


def approx_name_matches_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate duplicate names from MinHash signatures of their token sets."""
    tokens = similarity.name_tokens(_names(spark, data_dir))
    return sketches.minhash_pairs(tokens.select("id", F.explode(F.array_distinct("tokens")).alias("token")))
