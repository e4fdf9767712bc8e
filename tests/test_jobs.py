"""Jobs: written outputs, round trips and re-runs."""

import datetime as dt
import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_root, rows_of
from helpers import log_table

from footfall.sources import sinks
from footfall.plans import daily, jobs
from footfall.sources.tables import read_access_lines
from footfall.sources.textlog import read_log_files


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_ingest_rerun_stores_each_line_once(spark, small, tmp_dir):
    first = rows_of(jobs.run_access_log_ingest(spark, small, tmp_dir).collect())
    again = rows_of(jobs.run_access_log_ingest(spark, small, tmp_dir).collect())
    assert first == again
    typed = jobs.read_stored_lines(spark, tmp_dir, "typed")
    quarantined = jobs.read_stored_lines(spark, tmp_dir, "quarantine")
    assert typed.count() == typed.select("source_file", "offset").distinct().count()
    report = spark.read.parquet(os.path.join(tmp_dir, "report"))
    total = report.agg(F.sum("lines"), F.sum("quarantined")).first()
    assert total[0] == typed.count() + quarantined.count() and total[1] == quarantined.count()
    files = spark.read.parquet(os.path.join(small, "access_lines.parquet")).select("source_file").distinct().count()
    assert report.count() == files


def test_tsv_export_is_ordered(spark, small, tmp_dir):
    lines = [r.line for r in jobs.run_scores_tsv_export(spark, small, tmp_dir).collect()]
    written = []
    for part in sorted(glob.glob(os.path.join(tmp_dir, "scores_tsv", "part-*"))):
        with open(part, encoding="utf-8") as handle:
            written += handle.read().splitlines()
    assert sorted(written) == sorted(lines) and written
    keys = [(len(c.encode()), c.encode(), len(p.encode()), p.encode()) for c, p, _ in (w.split("\t") for w in written)]
    assert keys == sorted(keys)


def test_inactive_folders_keep_app(spark, small, tmp_dir):
    result = jobs.run_inactive_customers(spark, small, tmp_dir)
    apps = {r.app for r in result.select("app").distinct().collect()}
    folders = {os.path.basename(p) for p in glob.glob(os.path.join(tmp_dir, "inactive", "app=*"))}
    assert len(folders) == len(apps) and any("%2F" in f for f in folders)
    assert all(a.startswith("/") or a for a in apps)
    counts = jobs.run_inactive_count_by_app(spark, tmp_dir, tmp_dir)
    assert counts.agg(F.sum("inactive")).first()[0] == result.where("corp_id IS NOT NULL").count()


def test_board_snapshot_rerun(spark, small, tmp_dir):
    as_of = dt.datetime(2025, 7, 1)
    first = rows_of(jobs.run_hot_keyword_board(spark, small, tmp_dir, as_of).collect())
    second = rows_of(jobs.run_hot_keyword_board(spark, small, tmp_dir, as_of).collect())
    other = jobs.run_hot_keyword_board(spark, small, tmp_dir, dt.datetime(2025, 7, 2))
    assert first == second
    assert os.path.isdir(jobs.snapshot_path(tmp_dir, as_of)) and other.count() > 0
    assert rows_of(spark.read.parquet(jobs.snapshot_path(tmp_dir, as_of)).collect()) == first


def test_daily_refresh(spark, small, tmp_dir):
    summary = {r.output: r.rows for r in daily.run_daily_refresh(spark, small, tmp_dir).collect()}
    assert summary["hits_by_app"] > 0 and summary["scores"] > 0
    again = {r.output: r.rows for r in daily.run_daily_refresh(spark, small, tmp_dir).collect()}
    assert again == summary


def test_read_log_files(spark, tmp_dir):
    # Two made-up text log files; the first line of each is its header.
    for name, body in (("access_20250601.log", "#header\n/a\t1\t/p\t\t2025-06-01 01:00:00\n\n"),
                       ("access_20250602.log", "/a\t2\t/p\t\t2025-06-02 01:00:00\nrow two\n")):
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as handle:
            handle.write(body)
    rows = read_log_files(spark, os.path.join(tmp_dir, "*.log")).collect()
    headers = sorted(r.line for r in rows if r.offset == 0)
    assert headers == ["#header", "/a\t2\t/p\t\t2025-06-02 01:00:00"]
    assert len(rows) == 5 and len({(r.source_file, r.offset) for r in rows}) == 5


def test_log_lines_are_keyed_by_byte_position(spark, tmp_dir):
    # Made-up lines of uneven length, some with characters of several bytes.
    lines = ["#header"] + ["螺" * (i % 5) + "x" * (i % 37) for i in range(3000)]
    want, position = {}, 0
    for line in lines:
        want[position] = line
        position += len(line.encode()) + 1
    path = os.path.join(tmp_dir, "access_20250602.log")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines) + "\n")
    assert {r.offset: r.line for r in read_log_files(spark, path).collect()} == want
    with open(os.path.join(tmp_dir, "access_20250601.log"), "w", encoding="utf-8", newline="") as handle:
        handle.write("#header\r\n/a\t1\t/p\t\t2025-06-01 01:00:00\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        rows = read_log_files(spark, os.path.join(tmp_dir, "*.log")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.offset: r.line for r in rows if r.source_file == "access_20250602.log"} == want
    assert {r.offset: r.line for r in rows if r.source_file == "access_20250601.log"} == {
        0: "#header", 9: "/a\t1\t/p\t\t2025-06-01 01:00:00"}
    report = jobs.run_log_file_ingest(spark, os.path.join(tmp_dir, "*.log"), os.path.join(tmp_dir, "out"))
    assert {r.source_file: (r.lines, r.general) for r in report.collect()} == {
        "access_20250601.log": (1, 1), "access_20250602.log": (3000, 0)}


def test_lines_end_at_line_feeds_and_carriage_returns(spark, tmp_dir):
    # Made-up log with all kinds of line ends, also several in a row and none at the end.
    body = "#h\r\na\rbé\r\r\n\n\nc\r\r\nd\r"
    want, position = {}, 0
    for text, end in re.findall(r"([^\r\n]*)(\r\n|\r|\n)", body):
        want[position] = text
        position += len((text + end).encode())
    with open(os.path.join(tmp_dir, "x.log"), "w", encoding="utf-8", newline="") as handle:
        handle.write(body)
    assert {r.offset: r.line for r in read_log_files(spark, tmp_dir).collect()} == want


def test_loading_files_of_any_name_changes_no_other_file(spark, tmp_dir):
    line = "/a\t1\t/p\t\t2025-06-01 01:00:00"
    names = ["host1-20250601.log", "host2-20250602.log", "access_20250603.log"]
    for name in names:
        os.mkdir(os.path.join(tmp_dir, name))
        with open(os.path.join(tmp_dir, name, name), "w") as handle:
            handle.write(f"#{name}\n{line}\n\n")
    for name in [*names, names[0]]:
        source = os.path.join(tmp_dir, name)
        loaded = jobs.run_text_log_load(spark, source, os.path.join(tmp_dir, "tables"))
        assert sorted(loaded.collect()) == [(name, 0, f"#{name}"), (name, len(name) + 2, line),
                                            (name, len(name) + len(line) + 3, "")]
        [report] = jobs.run_log_file_ingest(spark, source, os.path.join(tmp_dir, "ingest")).collect()
        assert (report.source_file, report.lines, report.general) == (name, 2, 1)
    assert read_access_lines(spark, os.path.join(tmp_dir, "tables")).count() == 9
    assert jobs.read_stored_lines(spark, os.path.join(tmp_dir, "ingest"), "typed").count() == 3
    assert {r.source_file for r in jobs.read_ingest_report(spark, os.path.join(tmp_dir, "ingest")).collect()} == set(names)


def test_click_counts_tsv_round_trip(spark, small, tmp_dir):
    from pyspark.sql import types as T

    from footfall.sources.sinks import read_tsv
    counts = jobs.run_click_counts(spark, small, tmp_dir)
    schema = T.StructType([T.StructField("corp_id", T.StringType()), T.StructField("product_id", T.StringType()),
                           T.StructField("parent_id", T.StringType()), T.StructField("clicks", T.LongType())])
    back = read_tsv(spark, os.path.join(tmp_dir, "click_counts_tsv"), schema)
    assert rows_of(back.collect()) == rows_of(counts.collect())


def test_read_tsv_markers_and_short_lines(spark, tmp_dir):
    from pyspark.sql import types as T

    from footfall.sources.sinks import read_tsv
    path = os.path.join(tmp_dir, "clicks.tsv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("11\t2\tNULL\t3\t2025-06-01\n11\tnull\t1\tx\t2025-06-01\n12\t5\n")
    schema = T.StructType([T.StructField("corp_id", T.StringType()), T.StructField("product_id", T.StringType()),
                           T.StructField("parent_id", T.StringType()), T.StructField("clicks", T.LongType()),
                           T.StructField("click_date", T.DateType())])
    got = sorted(map(tuple, read_tsv(spark, path, schema).collect()), key=str)
    assert got == [("11", "2", None, 3, dt.date(2025, 6, 1)), ("11", None, "1", None, dt.date(2025, 6, 1))]


def test_ingest_of_a_file_with_only_its_header(spark, tmp_dir):
    lines = log_table(spark, {"access_20250601.log": ["# header"]})
    assert [tuple(r) for r in jobs.ingest_lines(lines, tmp_dir).collect()] == [("access_20250601.log", *[0] * 7)]


def test_a_repaired_file_replaces_its_day(spark, tmp_dir):
    good = "/a\t1\t/p\t\t2025-06-01 01:00:00"
    other = {"access_20250602.log": ["# header", "bad"]}
    for day, lines, quarantined in ((["# header", good, "bad"], 2, 1), (["# header", good], 1, 0), (["# header"], 0, 0)):
        report = jobs.ingest_lines(log_table(spark, {"access_20250601.log": day}), tmp_dir).collect()
        assert [(r.source_file, r.lines, r.quarantined) for r in report] == [("access_20250601.log", lines, quarantined)]
        assert jobs.read_stored_lines(spark, tmp_dir, "quarantine").where("line = 'bad'").count() == quarantined
    jobs.ingest_lines(log_table(spark, other), tmp_dir)
    assert jobs.read_ingest_report(spark, tmp_dir).count() == 2


def test_nights_one_by_one_equal_one_run(spark, small, tmp_dir):
    # Four days of the log; made-up outage: the third file holds only its header.
    table = spark.read.parquet(os.path.join(small, "access_lines.parquet"))
    days = [r[0] for r in table.select("source_file").distinct().orderBy("source_file").limit(4).collect()]
    some = os.path.join(tmp_dir, "tables")
    table.where(F.col("source_file").isin(days) & ((F.col("source_file") != days[2]) | (F.col("offset") == 0))
                ).write.parquet(os.path.join(some, "access_lines.parquet"))
    for name in ("corp_subscriptions", "keyword_board"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(os.path.join(some, f"{name}.parquet"))
    once, nightly = os.path.join(tmp_dir, "once"), os.path.join(tmp_dir, "nightly")
    daily.run_daily_refresh(spark, some, once)
    for name in days:
        daily.run_daily_refresh(spark, some, nightly, dt.datetime.strptime(name[7:15], "%Y%m%d").date())
    last = os.path.basename(glob.glob(os.path.join(once, "board", "*"))[0])
    for output in ("hits_by_app", "daily_hits_by_app", "scores", "recommendations", f"board/{last}"):
        assert rows_of(spark.read.parquet(os.path.join(nightly, output)).collect()) == rows_of(
            spark.read.parquet(os.path.join(once, output)).collect()), output
    inactive = [rows_of(jobs.read_inactive(spark, os.path.join(d, "inactive")).collect()) for d in (nightly, once)]
    assert inactive[0] == inactive[1] and inactive[0]


def test_a_night_reads_its_own_lines_and_replaces_its_summary(spark, small, tmp_dir):
    # Made-up logs of two days; the first file is later delivered again with only its header.
    view = "/a\t1\t/m/quote/articles\t[7]\t2025-06-0{} 10:00:00"
    for name in ("corp_subscriptions", "keyword_board"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).limit(0).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))

    def night(day, lines):
        table = log_table(spark, {f"access_2025060{day}.log": ["# header", *lines]})
        table.write.mode("overwrite").parquet(os.path.join(tmp_dir, "access_lines.parquet"))
        daily.run_daily_refresh(spark, tmp_dir, tmp_dir, dt.date(2025, 6, day))
        [hits] = spark.read.parquet(os.path.join(tmp_dir, "hits_by_app")).collect() or [None]
        return hits and hits.hits, [r.score for r in spark.read.parquet(os.path.join(tmp_dir, "scores")).collect()]

    assert night(1, [view.format(1)] * 2) == (2, [10])
    # The lines of the first day are no longer in the input.
    assert night(2, [view.format(2)]) == (3, [15])
    assert night(1, []) == (1, [5])


def test_app_values_survive_folder_names(spark, tmp_dir):
    apps = ["", "/a b", "%2F", "007", None]
    rows = [(app, "1", 2, "low_volume", ["t"]) for app in apps]
    inactive = spark.createDataFrame(rows, "app string, corp_id string, clicks long, reason string, timestamps array<string>")
    sinks.write_by_app(inactive, tmp_dir)
    assert {r.app for r in jobs.read_inactive(spark, tmp_dir).collect()} == set(apps)
