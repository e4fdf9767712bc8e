"""Command-line entry point for the jobs.

    python -m footfall <job> <input_dir> <output_dir> [--master local[8]]

Each job reads its tables from ``input_dir`` and writes under ``output_dir``
(see ``footfall.plans.jobs`` and ``footfall.plans.daily``).  For ``ingest-text`` and
``load-text`` the input is a folder or glob of text log files.  Under
``spark-submit`` the session comes from the submit configuration; the master
option is for local runs.
"""

from __future__ import annotations

import argparse
import datetime as dt

from footfall.plans import customers, daily, jobs
from footfall.session import build_session

JOBS = {
    "ingest": jobs.run_access_log_ingest,
    "ingest-text": jobs.run_log_file_ingest,
    "load-text": jobs.run_text_log_load,
    "quarantine": jobs.run_quarantined_lines,
    "hits-by-app": jobs.run_hits_by_app,
    "hits-by-hour": jobs.run_hits_by_hour,
    "click-counts": jobs.run_click_counts,
    "interest-scores": jobs.run_interest_scores,
    "scores-tsv": jobs.run_scores_tsv_export,
    "group-interest": jobs.run_group_interest,
    "inactive-customers": jobs.run_inactive_customers,
    "recommendation": jobs.run_recommendation,
    "keyword-board": jobs.run_hot_keyword_board,
    "name-linkage": jobs.run_company_name_linkage,
    "daily-refresh": daily.run_daily_refresh,
    "sessions": customers.run_customer_sessions,
    "visit-flow": customers.run_visit_flow,
    "usage": customers.run_usage_report,
    "subscription-use": customers.run_subscription_use,
    "category-demand": customers.run_category_demand,
    "search-to-product": customers.run_search_to_product,
    "also-viewed": customers.run_also_viewed_products,
    "backtest": customers.run_recommendation_backtest,
    "overview": customers.run_customer_overview,
    "nightly-activity": customers.run_nightly_activity,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="footfall", description="Run a footfall job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat,
                        help="keyword-board, daily-refresh: score searches up to this time, e.g. 2025-07-01T00:00:00")
    parser.add_argument("--day", type=dt.date.fromisoformat,
                        help="daily-refresh, nightly-activity: take in this day's file, e.g. 2025-06-30")
    args = parser.parse_args(argv)
    options = {name: value for name in ("as_of", "day") if (value := getattr(args, name)) is not None}
    if args.as_of and args.job not in ("keyword-board", "daily-refresh"):
        parser.error("--as-of is an option of keyword-board and daily-refresh")
    if args.day and args.job not in ("daily-refresh", "nightly-activity"):
        parser.error("--day is an option of daily-refresh and nightly-activity")
    if args.job == "nightly-activity" and not args.day:
        parser.error("nightly-activity needs --day")
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"footfall-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.input_dir, args.output_dir, **options)
    print(f"{args.job}: {result.count()} rows written under {args.output_dir}")
