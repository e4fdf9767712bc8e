"""Stored changes of micro-batches, and scan spreading."""

import os

from conftest import rows_of
from footfall.sources.tables import spread
from footfall.streaming.changes import latest_groups, latest_rows, read_changes, start_changes, write_changes


def test_replayed_batch_changes_nothing(spark, tmp_dir):
    schema, path = "k string, v bigint", os.path.join(tmp_dir, "t")

    def current():
        return rows_of(latest_rows(read_changes(spark, path, schema), ["k"]).collect())

    start_changes(spark, path, schema)
    assert current() == []
    write_changes(spark.createDataFrame([("a", 1), ("b", 2)], schema), path, 0)
    first_files = sorted(os.listdir(os.path.join(path, "batch=0")))
    update = spark.createDataFrame([("b", 5), (None, 7)], schema)
    write_changes(update, path, 1)
    once = current()
    write_changes(update, path, 1)
    start_changes(spark, path, schema)
    assert once == current() == rows_of([("a", 1), ("b", 5), (None, 7)])
    write_changes(spark.createDataFrame([(None, 9)], schema), path, 10)
    assert current() == rows_of([("a", 1), ("b", 5), (None, 9)])
    assert sorted(os.listdir(os.path.join(path, "batch=0"))) == first_files


def test_a_newer_group_replaces_all_rows_of_the_older_one(spark, tmp_dir):
    schema, path = "k string, v bigint", os.path.join(tmp_dir, "t")
    write_changes(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], schema), path, 0)
    write_changes(spark.createDataFrame([("a", 2)], schema), path, 1)
    got = latest_groups(read_changes(spark, path, schema), "k")
    assert rows_of(got.collect()) == rows_of([("a", 2), ("b", 3)])


def test_spread_only_widens_narrow_scans(spark):
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(8)
    assert spread(wide, 4).rdd.getNumPartitions() == 8
    large = spark.range(100).repartition(40)
    assert spread(large, 64).rdd.getNumPartitions() == 40
