"""Hand-built logs with odd rows; expected values derived by hand."""

import datetime as dt

import pytest

from footfall.operators import activity, interest, logs, search, traffic
from helpers import log_table

T = "\t"
# Two made-up daily files.  The second has no comment line, so its first
# request is taken as the header and dropped.
DAY1 = [
    "#app\tcorp_id\tpath\targs\ttime",
    '/app1\t11\t/m/quote/articles\t["2","23"]\t2025-06-02 08:10:00',
    '/app1\t11\t/m/quote/articles\t["2"]\t2025-06-02 12:30:00',
    '/app2\t11\t/m/quote/articles\t["2",]\t2025-06-02 13:05:00',
    '/app1\t11\t/m/subscribe/category\t[{"parentID":1,"time":"2025-06-02 08:11:00.8"}]\t2025-06-02 08:11:00',
    '/app1\t\t/m/quote/articles\t["9"]\t2025-06-02 08:12:00',
    "/app1\t12\t/m/home\t\t2025-06-02 00:15:00",
    "/app1\t\t/m/home\t\t2025-06-02 23:59:59",
    "garbage",
]
DAY2 = [
    "/app1\t99\t/m/home\t\t2025-06-03 01:00:00",
    '/app2\t12\t/m/circle/search\t[12,7,"message","steel bar",null,2,20]\t2025-06-03 08:00:00',
    '/app2\t12\t/m/circle/search\t[12,7,"message"," ste ",null,2,20]\t2025-06-03 05:30:00',
    '/app2\t13\t/m/circle/search\t[13,null,"message","螺纹钢",null,2,20]\t2025-06-03 09:30:00',
    '/app2\t13\t/m/circle/search\t[13,NULL,"message",null,null,2,20]\t2025-06-03 09:40:00',
    "/app2\t13\t/m/circle/search\t[13]\t2025-06-03 09:45:00",
    '/app2\t13\t/m/subscribe/category\t[{"parentID":4}]\tbad-time',
]


@pytest.fixture(scope="module")
def lines(spark):
    table = log_table(spark, {"access_20250602.log": DAY1, "access_20250603.log": DAY2})
    # Deliver one line twice, as a real feed sometimes does.
    return table.unionByName(table.where("offset > 0 AND source_file = 'access_20250602.log'").limit(1))


def test_rule_counts(lines):
    parsed = logs.parse_access_lines(lines).collect()
    assert len(parsed) == 14
    assert sum(r.is_general for r in parsed) == 13
    assert sum(r.is_strict for r in parsed) == 10
    assert sum(r.is_loose for r in parsed) == 11


def test_fields(spark):
    table = log_table(spark, {"access_20250601.log": [
        "header", "/a\t007\t/p\t[x\ty]\t2025-06-01 10:00:00.5\t\t", "/a\tNuLL\t/p\t[1]\t2025-06-01 24:00:00",
        "/a\t1\t/p\t2025-06-01 10:00:00", ""]})
    rows = {r.offset: r for r in logs.parse_access_lines(table).collect()}
    first, second, short, empty = (rows[k] for k in sorted(rows))
    assert (first.corp_id, first.args, first.ts) == ("007", "[x\ty]", dt.datetime(2025, 6, 1, 10, 0, 0))
    assert first.is_strict and not first.is_general
    assert second.corp_id is None and second.ts is None and second.is_general and not second.is_loose
    assert short.args is None and short.is_loose and not short.is_strict
    assert (empty.app, empty.ts_text, empty.is_loose) == ("", "", False)


def test_shapes(lines):
    got = {r.shape: r.lines for r in logs.request_shapes(lines).collect()}
    assert got == {"identified_with_args": 10, "identified_no_args": 1, "anonymous_with_args": 1,
                   "anonymous_no_args": 1, "malformed": 1}


def test_traffic(lines):
    assert {r.app: r.hits for r in traffic.hits_by_app(lines).collect()} == {"/app1": 6, "/app2": 7}
    hours = {r.hour: r.hits for r in traffic.hits_by_hour(lines).collect()}
    assert hours == {0: 1, 5: 1, 8: 4, 9: 3, 12: 1, 13: 1, 23: 1}
    legacy = {r.hour: r.hits for r in traffic.hits_by_hour(lines, noon_as_zero=True).collect()}
    assert legacy[0] == 2 and 12 not in legacy
    quotes = {r.hour: r.hits for r in traffic.hits_by_hour(lines, ["/m/quote/.*"]).collect()}
    assert quotes == {8: 2, 12: 1, 13: 1}


def test_click_counts(lines):
    got = {(r.corp_id, r.product_id, r.parent_id): r.clicks for r in interest.click_counts_from_log(lines).collect()}
    assert got == {("11", "2", None): 3, ("11", "23", None): 1, ("11", None, "1"): 1}


def test_search(lines):
    searches = search.search_requests(lines)
    assert [tuple(r) for r in search.group_interest(searches).collect()] == [("12", "7", 2)]
    scores = {r.prefix: (round(r.score, 6), r.searches)
              for r in search.hot_keywords(searches, dt.datetime(2025, 6, 3, 10)).collect()}
    assert scores == {"s": (0.75, 2), "st": (0.75, 2), "ste": (0.75, 2), "stee": (0.5, 1), "steel": (0.5, 1),
                      "螺": (1.0, 1), "螺纹": (1.0, 1), "螺纹钢": (1.0, 1)}


def test_board_merge_and_suggestions(spark, lines):
    batch = search.hot_keywords(search.search_requests(lines), dt.datetime(2025, 6, 3, 10))
    doubled = {r.prefix: r.score for r in search.merge_hot_scores(batch, batch).collect()}
    assert round(doubled["s"], 6) == 1.5 and round(doubled["steel"], 6) == 1.0
    typed = spark.createDataFrame([(1, "ste"), (2, "ste"), (3, ""), (4, None)], "input_id bigint, typed string")
    hints = search.typed_keyword_suggestions(batch, typed, k=2).orderBy("rank").collect()
    assert [(r.prefix, r.rank) for r in hints] == [("ste", 1), ("stee", 2)]


def _expand(day: str, cells: dict[int, int], corp: str) -> list[str]:
    return [f"/app\t{corp}\t/m/home\t\t{day} {hour:02d}:{minute:02d}:00"
            for hour, n in cells.items() for minute in range(n)]


def test_inactive_rule(spark):
    # Two files, so the volume threshold is 3 x 2 = 6 clicks.
    day1, day2 = ["header"], ["header"]
    plan = {"1": ({8: 3, 9: 2}, {}), "2": ({8: 6}, {}), "3": ({8: 5}, {9: 1}), "4": ({8: 3, 9: 1}, {10: 2}),
            "5": ({8: 2, 9: 2, 10: 2}, {})}
    for corp, (first, second) in plan.items():
        day1 += _expand("2025-06-01", first, corp)
        day2 += _expand("2025-06-02", second, corp)
    table = log_table(spark, {"access_20250601.log": day1, "access_20250602.log": day2})
    inactive = activity.inactive_customers(table)
    got = {r.corp_id: (r.reason, r.clicks, len(r.timestamps)) for r in inactive.collect()}
    assert got == {"1": ("low_volume", 5, 5), "3": ("no_active_day", 6, 6), "5": ("no_active_day", 6, 6)}
    ratio = activity.inactive_ratio_by_app(table, inactive).collect()[0]
    assert (ratio.inactive, ratio.total, ratio.ratio) == (3, 5, 0.6)


def test_overlapping_patterns_count_once(lines):
    both = {r.hour: r.hits for r in traffic.hits_by_hour(lines, ["/m/quote/.*", "/m/.*quote.*"]).collect()}
    assert both == {8: 2, 12: 1, 13: 1}
    rows = logs.requests_matching_paths(lines, ["/m/quote/.*", "/m/quote/articles"]).collect()
    assert len(rows) == 4


def test_typed_text_longer_than_prefixes(spark, lines):
    batch = search.hot_keywords(search.search_requests(lines), dt.datetime(2025, 6, 3, 10))
    typed = spark.createDataFrame([(1, "steel bar"), (2, " ste"), (3, "螺纹")], "input_id bigint, typed string")
    hints = {(r.typed, r.rank): r.prefix for r in search.typed_keyword_suggestions(batch, typed).collect()}
    assert hints == {("螺纹", 1): "螺纹", ("螺纹", 2): "螺纹钢"}
