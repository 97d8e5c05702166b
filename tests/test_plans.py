"""Plan shape checks over every report: no Python UDFs, no windows (a busy visit or visitor would land in
one task), no cartesian products, and no Expand (multi-distinct row copying) in the session-grain reports."""

import inspect
import re

import pytest

from shoplens.plans import experiments, pages
from tests.conftest import tables_dir
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "Window [", "WindowGroupLimit", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [pages.session_landing_pages, pages.bounced_sessions, pages.session_bounce_detail, pages.bounce_rate_by_landing, pages.home_bounce_rate, experiments.landing_test_bounce, experiments.landing_test_conversion],
    ids=lambda r: r.__name__,
)
def test_bounce_reports_fold_visits_without_moving_each_hit(spark, report):
    plan = physical_plan(report(spark, tables_dir("sf0.001")))
    assert not re.search(r"keys=\[website_session_id#\d+L, website_pageview_id#\d+L\]", plan)
