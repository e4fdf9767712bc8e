"""Streams over out-of-order files with redelivered lines, stopped and restarted."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import data_root, rows_of
from footfall.operators import activity, interest, search, traffic
from footfall.sources.tables import read_access_lines, read_corp_subscriptions, read_keyword_board
from footfall.streaming import streams


def _write_files(table, folder, names, tag, per_file=7):
    """One Parquet file per group of ``per_file`` daily log files."""
    for start in range(0, len(names), per_file):
        group = names[start:start + per_file]
        part = table.filter(pc.is_in(table["source_file"], value_set=pa.array(group)))
        pq.write_table(part, os.path.join(folder, f"{tag}-{start:03d}.parquet"))


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def arrivals(small, tmp_dir):
    """A source folder filled in two rounds: later days first, then the rest
    together with a second delivery of the first day."""
    table = pq.read_table(os.path.join(small, "access_lines.parquet"))
    names = sorted(set(table["source_file"].to_pylist()), reverse=True)
    source = os.path.join(tmp_dir, "source")
    os.makedirs(source)
    half = len(names) // 2
    first_round, second_round = names[:half], names[half:]

    def second():
        _write_files(table, source, second_round, "b")
        _write_files(table, source, names[:1], "again")

    _write_files(table, source, first_round, "a")
    return source, second


def test_hits_by_hour_stream_restart(spark, small, tmp_dir, arrivals):
    source, second = arrivals
    out = os.path.join(tmp_dir, "out")
    streams.run_hits_by_hour_stream(spark, source, out)
    second()
    got = streams.run_hits_by_hour_stream(spark, source, out)
    want = traffic.hits_by_hour(read_access_lines(spark, small))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_inactive_stream_restart(spark, small, tmp_dir, arrivals):
    source, second = arrivals
    out = os.path.join(tmp_dir, "out")
    streams.run_inactive_customers_stream(spark, source, out)
    second()
    got = streams.run_inactive_customers_stream(spark, source, out)
    want = activity.inactive_customers(read_access_lines(spark, small), with_timestamps=False)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_interest_and_board_streams_restart(spark, small, tmp_dir, arrivals):
    source, second = arrivals
    subs = read_corp_subscriptions(spark, small)
    board = read_keyword_board(spark, small)
    scores_out, board_out, groups_out = (os.path.join(tmp_dir, n) for n in ("scores", "board", "groups"))
    streams.run_interest_scores_stream(spark, source, subs, scores_out)
    streams.run_hot_keyword_board_stream(spark, source, board, board_out)
    streams.run_group_interest_stream(spark, source, groups_out)
    second()
    lines = read_access_lines(spark, small)
    got = streams.run_interest_scores_stream(spark, source, subs, scores_out)
    assert rows_of(got.collect()) == rows_of(interest.interest_scores(lines, subs).collect())
    got = streams.run_hot_keyword_board_stream(spark, source, board, board_out)
    want = search.merge_hot_scores(board, search.hot_keywords(search.search_requests(lines)))
    assert rows_of(got.collect()) == rows_of(want.collect())
    got = streams.run_group_interest_stream(spark, source, groups_out)
    assert rows_of(got.collect()) == rows_of(search.group_interest(search.search_requests(lines)).collect())


def test_rerun_adds_nothing(spark, small, tmp_dir, arrivals):
    source, second = arrivals
    second()
    out = os.path.join(tmp_dir, "out")
    first = rows_of(streams.run_hourly_hits_by_app_stream(spark, source, out).collect())
    again = rows_of(streams.run_hourly_hits_by_app_stream(spark, source, out).collect())
    assert first == again and first


def test_stream_without_files_has_empty_results(spark, small, tmp_dir):
    source = os.path.join(tmp_dir, "source")
    os.makedirs(source)
    board = read_keyword_board(spark, small)
    assert streams.run_hits_by_hour_stream(spark, source, os.path.join(tmp_dir, "hits")).count() == 0
    assert streams.run_inactive_customers_stream(spark, source, os.path.join(tmp_dir, "inactive")).count() == 0
    assert streams.run_interest_scores_stream(spark, source, read_corp_subscriptions(spark, small),
                                              os.path.join(tmp_dir, "scores")).count() == 0
    got = streams.run_hot_keyword_board_stream(spark, source, board, os.path.join(tmp_dir, "board"))
    assert got.count() == board.count()
