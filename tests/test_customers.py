"""Visits, searches that lead to products, products viewed together and nightly activity, on small made-up logs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import log_table

from footfall.operators import activity, retention, subscriptions, traffic, visits
from footfall.plans import customers


def line(time, corp="7", path="/m/home", args="[1]", day="2025-06-01"):
    return f"/a\t{corp}\t{path}\t{args}\t{day} {time}"


def at(time, day=1):
    return dt.datetime.fromisoformat(f"2025-06-0{day} {time}")


def test_visits_cross_hours_midnight_and_files(spark):
    lines = log_table(spark, {
        "access_20250601.log": ["#", line("10:50:00"), line("11:20:00", path="/m/circle/search"), line("11:50:01"),
                                line("23:45:00", path="/m/quote/articles"), line("bad")],
        "access_20250602.log": ["#", line("00:10:00", day="2025-06-02"), line("11:50:01", path="/late"), line("12:00:00", corp="NULL")]})
    got = sorted(map(tuple, visits.customer_sessions(lines).drop("app", "corp_id").collect()))
    assert got == [(at("10:50:00"), at("11:20:00"), 2, 0, 1, "/m/home", "/m/circle/search"),
                   (at("11:50:01"), at("11:50:01"), 2, 0, 0, "/m/home", "/late"),
                   (at("23:45:00"), at("00:10:00", 2), 2, 1, 0, "/m/quote/articles", "/m/home")]


def test_steps_of_visits_cross_hours_and_end_at_gaps(spark):
    lines = log_table(spark, {"access_20250601.log": [
        "#", line("10:50:00", path="/a"), line("11:20:00", path="/b"), line("11:20:00", path="/b"), line("11:50:01", path="/a"),
        line("11:51:00", path="/b"), line("14:00:00", path="/a"), line("14:00:00", corp="8", path=""), line("bad", path="/b")]})
    got = sorted(map(tuple, visits.visit_flow(lines).drop("app").collect()), key=str)
    assert got == sorted([("", None, 1, 1.0), ("/a", "/b", 2, 2 / 3), ("/a", None, 1, 1 / 3), ("/b", "/b", 1, 1 / 3),
                          ("/b", None, 2, 2 / 3)], key=str)


def test_subtotals_count_each_customer_once(spark):
    lines = log_table(spark, {"access_20250601.log": ["#", line("10:00:00", path="/x"), line("10:00:01", corp="", path="/x")],
                              "access_20250602.log": ["#", line("10:00:00", path="/x"), line("10:00:00", path="/y")]})
    got = {tuple(r)[:3]: tuple(r)[3:] for r in traffic.usage_report(lines).where("app is null").collect()}
    first, second = dt.date(2025, 5, 26), dt.date(2025, 6, 2)
    assert got == {(None, None, None): (4, 1), (first, None, None): (2, 1), (second, None, None): (2, 1), (None, None, "/x"): (3, 1),
                   (None, None, "/y"): (1, 1), (first, None, "/x"): (2, 1), (second, None, "/x"): (1, 1), (second, None, "/y"): (1, 1)}


def test_subscriptions_used_and_converted(spark):
    view = lambda time, ids: line(time, path="/m/quote/articles", args=f"[{ids}]")
    lines = log_table(spark, {"access_20250601.log": ["#", view("10:00:00", "1,1,2"), view("12:00:00", "2")]})
    rows = [("7", "1", "c", at("10:00:00")), ("7", "2", "c", at("11:00:00")), ("7", "2", "c", None), ("7", "3", "NULL", at("09:00:00")),
            ("7", "4", "d", None)]
    subscribed = spark.createDataFrame(rows, "corp_id string, product_id string, parent_id string, subscribed_at timestamp_ntz")
    got = sorted(tuple(r)[1:] for r in subscriptions.subscription_use(lines, subscribed.where("product_id != '1'")).collect())
    day = dt.date(2025, 6, 1)
    assert got == [("1", False, 2, 1, day), ("2", True, 2, 1, day), ("3", True, 0, 0, None), ("4", True, 0, 0, None)]
    got = {tuple(r) for r in subscriptions.subscription_conversion(lines, subscribed).collect()}
    assert got == {("c", 2, 1, 0.5), (None, 1, 0, 0.0)}


def test_category_demand_compares_with_the_calendar_week_before(spark):
    view = lambda corp, ids: line("10:00:00", corp=corp, path="/m/quote/articles", args=f"[{ids}]")
    category = lambda corp: line("10:00:00", corp=corp, path="/m/subscribe/category", args='[{"parentID":c,"time":"x"}]')
    lines = log_table(spark, {"access_20250601.log": ["#", view("7", "1,1,9")], "access_20250602.log": ["#", view("7", "1"), category("8")],
                              "access_20250616.log": ["#", category("8")]})
    rows = [("7", "1", "d", None), ("8", "1", "c", None), ("9", "1", "c", None), ("9", "9", "null", None)]
    subscribed = spark.createDataFrame(rows, "corp_id string, product_id string, parent_id string, subscribed_at timestamp_ntz")
    got = {tuple(r) for r in subscriptions.category_demand(lines, subscribed).collect()}
    assert got == {(dt.date(2025, 5, 26), "c", 2, 0, 1, None), (dt.date(2025, 5, 26), None, 1, 0, 1, None),
                   (dt.date(2025, 6, 2), "c", 1, 1, 2, 1), (dt.date(2025, 6, 16), "c", 0, 1, 1, 0)}


def test_a_click_counts_for_the_latest_search_within_the_window(spark):
    search = lambda time, word: line(time, path="/m/circle/search", args=f'[7,null,"message","{word}",null,2,20]')
    click = lambda time, *ids: line(time, path="/m/quote/articles", args="[" + ",".join(f'"{i}"' for i in ids) + "]")
    lines = log_table(spark, {"access_20250601.log": [
        "#", click("09:59:59", 1), search("10:00:00", "zinc"), search("10:00:00", "tin"), click("10:00:00", 1, 1, 2),
        click("10:30:00", 1), click("10:30:01", 1), search("11:00:00", "tin"), search("11:01:00", "zinc"), click("11:29:00", 3)]})
    got = sorted(map(tuple, visits.products_after_search(lines).collect()))
    assert got == [("tin", "1", 3, 1, 0.5), ("tin", "2", 1, 1, 0.5), ("zinc", "3", 1, 1, 0.5)]


def test_each_night_equals_a_run_over_all_files_so_far(spark, sf001, tmp_dir):
    table = spark.read.parquet(os.path.join(sf001, "access_lines.parquet"))
    names = [r[0] for r in table.select("source_file").distinct().orderBy("source_file").limit(4).collect()]
    table.where(F.col("source_file").isin(names)).write.parquet(os.path.join(tmp_dir, "access_lines.parquet"))
    before = None
    for n, name in enumerate([*names[:3], names[2], names[3]]):
        day = dt.datetime.strptime(name[7:15], "%Y%m%d").date()
        got = customers.run_nightly_activity(spark, tmp_dir, tmp_dir, day).drop("file_day")
        so_far = table.where(F.col("source_file") <= name)
        everyone = activity.loose_lines(so_far).select("app", "corp_id").distinct()
        inactive = activity.inactive_customers(so_far, with_timestamps=False).select("app", "corp_id", F.lit(True).alias("now"))
        status = everyone.join(inactive, ["app", "corp_id"], "left").fillna(False)
        status = {(r.app, r.corp_id): r.now for r in status.collect()}
        if n != 3:  # the third night runs twice
            before, last = status, before or {}
        want = {}
        for (app, corp), now in status.items():
            row = want.setdefault(app, [0, 0, 0, 0])
            was = last.get((app, corp))
            for i, counts in enumerate((True, now, now and was is False, not now and was is True)):
                row[i] += counts
        assert {r.app: list(r[1:]) for r in got.collect()} == want
    assert customers.read_nightly_activity(spark, tmp_dir).select("file_day").distinct().count() == 4


def test_a_night_reads_the_state_once_and_adds_up_late_lines(spark, capsys):
    files = [log_table(spark, {name: ["#", *[line(time) for time in times]]}) for name, times in {
        "access_20250601.log": ["10:00:00", "10:01:00", "10:02:00", "10:03:00"],
        "access_20250602.log": ["10:04:00"],
        "access_20250603.log": ["11:00:00"]}.items()]
    state, seen = spark.createDataFrame([], retention.ACTIVITY_STATE), []
    for n, lines in enumerate(files):
        after = retention.activity_after(state, lines, n + 1, min_per_period=1)
        seen.append([tuple(r) for r in after.select("clicks", "active", "inactive_before").collect()])
        state = spark.createDataFrame(after.collect(), retention.ACTIVITY_STATE)
    # All lines state the same day: five clicks in one hour are too few, with a second hour they are enough.
    assert seen == [[(4, False, None)], [(5, False, True)], [(6, True, True)]]
    # The table of lines and the state are read once each.
    capsys.readouterr()
    retention.activity_after(state, files[0], 4).explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 2


def test_backtest_keeps_test_days_out(spark, tmp_dir):
    view = lambda corp, *ids: f'/a\t{corp}\t/m/quote/articles\t[{",".join(map(str, ids))}]\t2025-06-01 10:00:00'
    # Customers 1 and 2 are alike on the first day; on the test day 1 clicks what 2 had, and 3 only then looks like them.
    lines = log_table(spark, {"access_20250601.log": ["#", view(1, 10, 11, 12), view(2, 10, 11, 12, 13), view(3, 90)],
                              "access_20250602.log": ["#", view(1, 13, 14), view(3, 10, 11, 12)], "access_20250603.log": ["#"]})
    lines.write.parquet(os.path.join(tmp_dir, "access_lines.parquet"))
    subscriptions = [("1", "15", "c", at("00:00:00", 2)), ("9", "10", "c", None)]
    spark.createDataFrame(subscriptions, "corp_id string, product_id string, parent_id string, subscribed_at timestamp"
                          ).write.parquet(os.path.join(tmp_dir, "corp_subscriptions.parquet"))
    rates = customers.run_recommendation_backtest(spark, tmp_dir, os.path.join(tmp_dir, "out"), test_days=2)
    assert [tuple(r) for r in rates.collect()] == [(1, 1, 1, 1.0)]
    [outcome] = spark.read.parquet(os.path.join(tmp_dir, "out", "outcomes")).collect()
    assert (outcome.corp_id, outcome.product_id, outcome.clicked) == ("1", "13", True)
