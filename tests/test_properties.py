"""Properties: results do not depend on partitioning, and board merges compose."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_root, rows_of
from footfall.operators import search
from footfall.sources.tables import read_access_lines


def test_two_halves_merge_to_one_run(spark):
    small = os.path.join(data_root(), "sf0.001")
    searches = search.search_requests(read_access_lines(spark, small))
    as_of = dt.datetime(2025, 7, 1)
    first = searches.where(F.col("source_file") < "access_20250615.log")
    second = searches.where(F.col("source_file") >= "access_20250615.log")
    merged = search.merge_hot_scores(search.hot_keywords(first, as_of), search.hot_keywords(second, as_of))
    assert rows_of(merged.collect()) == rows_of(search.hot_keywords(searches, as_of).collect())
