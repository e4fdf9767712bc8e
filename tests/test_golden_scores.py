"""Interest scoring and recommendations on small hand-built tables."""

import pytest

from footfall.operators import interest

COUNTS = "corp_id string, product_id string, parent_id string, clicks bigint"


def test_attach_and_score(spark):
    counts = spark.createDataFrame([("11", "2", None, 3), ("11", "23", None, 1), ("11", None, "1", 2)], COUNTS)
    subs = spark.createDataFrame([("11", "2", "1"), ("12", "5", "9"), ("11", "7", "3")],
                                 "corp_id string, product_id string, parent_id string")
    attached = interest.attach_subscriptions(counts, subs)
    assert sorted(map(tuple, attached.collect()), key=str) == sorted(
        [("11", "2", None, 3), ("11", "23", None, 1), ("11", None, "1", 2), ("11", "2", "1", None)], key=str)
    scored = sorted(map(tuple, interest.score_clicks(attached).collect()))
    assert scored == [("11", "2", 2), ("11", "2", 15), ("11", "23", 5)]
    assert sorted(map(tuple, interest.combine_scores(interest.score_clicks(attached)).collect())) == [
        ("11", "2", 17), ("11", "23", 5)]
    assert sorted(map(tuple, interest.combine_scores(interest.score_clicks(attached, 1)).collect())) == [
        ("11", "2", 5), ("11", "23", 1)]


def test_subscription_markers(spark):
    raw = spark.createDataFrame(
        [("1", "a", "NULL", None), ("1", "a", "NULL", None), ("1", "", "x", None), ("null", "b", "y", None),
         ("2", " b", "", None)],
        "corp_id string, product_id string, parent_id string, subscribed_at timestamp")
    got = sorted(map(tuple, interest.normalized_subscriptions(raw).collect()), key=str)
    assert got == [("1", "a", None), ("2", " b", None)]


@pytest.fixture()
def scores(spark):
    rows = [("1", "a", 2), ("1", "b", 2), ("2", "a", 1), ("2", "c", 4), ("3", "a", 1), ("3", "b", 2),
            ("3", "d", 4), ("4", "e", 4)]
    return spark.createDataFrame(rows, "corp_id string, product_id string, score bigint")
