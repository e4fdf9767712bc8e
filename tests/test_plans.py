"""Plan checks: no Python UDFs, no cartesian products, filters reach the scan."""

import contextlib
import io

import pytest

from footfall.plans import reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("report", [
    reports.parse_access_lines, reports.interest_scores, reports.similar_customers, reports.weighted_dice_name_join,
    reports.hot_keywords, reports.typed_keyword_suggestions, reports.activity_profile,
])
def test_no_python_or_cartesian(spark, sf001, report):
    plan = plan_of(report(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_header_filter_and_pruning_reach_scan(spark, sf001):
    plan = plan_of(reports.daily_hits_by_app(spark, sf001))
    assert "PushedFilters: [IsNotNull(offset), Not(EqualTo(offset,0))]" in plan
    plan = plan_of(reports.normalized_subscriptions(spark, sf001))
    assert "ReadSchema: struct<corp_id:string,product_id:string,parent_id:string>" in plan


def test_tasks_that_read_do_not_hold_their_lines(spark, sf001):
    plan = plan_of(reports.activity_profile(spark, sf001)).split("\n\n")[0]
    dealt = [i for i, line in enumerate(plan.splitlines()) if "Exchange" in line]
    aggregates = [i for i, line in enumerate(plan.splitlines()) if "Aggregate" in line]
    assert max(aggregates) < max(dealt)
    assert len([i for i in dealt if i > max(aggregates)]) == 2  # the small test table is also dealt out before parsing
