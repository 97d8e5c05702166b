"""No report keeps the raw hits of one visit together in a join that adaptive execution cannot split.

A join's partitions can be split unless something above it relies on how they are laid out. Hits may therefore meet
a join only after they were folded, or if an exchange follows.
"""

import pytest

from shoplens.plans import clickflow
from tests.conftest import tables_dir


def children(node):
    return [node.children().apply(i) for i in range(node.children().size())]


def holds_raw_hits(node) -> bool:
    name = node.nodeName()
    if "Scan" in name:
        return "website_pageview_id" in node.output().toString() or "website_pageviews" in node.toString()
    return "Aggregate" not in name and any(holds_raw_hits(c) for c in children(node))


def unsplit_joins(node, laid_out=False) -> list[str]:
    """Joins with raw hits whose output must stay as it is laid out, because ``laid_out`` says so."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return unsplit_joins(node.initialPlan())
    found = [node.simpleString(20)] if laid_out and "Join" in node.nodeName() and any(map(holds_raw_hits, children(node))) else []
    for i, child in enumerate(children(node)):
        needs = "Unspecified" not in node.requiredChildDistribution().apply(i).toString()
        found += unsplit_joins(child, "Exchange" not in node.nodeName() and (needs or laid_out))
    return found


@pytest.fixture
def without_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("report", [clickflow.page_transitions])
def test_long_visits_can_be_split(without_broadcasts, report):
    plan = report(without_broadcasts, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan()
    assert unsplit_joins(plan) == []


def test_an_unsplit_join_is_noticed(without_broadcasts):
    hits = without_broadcasts.read.parquet(f"{tables_dir('sf0.001')}/website_pageviews.parquet")
    visits = hits.select("website_session_id").distinct()
    joined = hits.join(visits, "website_session_id").groupBy("website_session_id").count()
    assert unsplit_joins(joined._jdf.queryExecution().executedPlan())
