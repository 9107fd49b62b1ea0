"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from amberline.catalog import JOBS
from amberline.operators import quality, scoring
from amberline.plans.book import RiskBook

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_scoring_scans_and_shuffles_each_fact_table_once(spark, small_dir, plan_of):
    book = RiskBook(spark, small_dir)
    plan = plan_of(scoring.compute_risk_scores(book.kris, book.scorecard))
    assert (count(plan, "Scan"), count(plan, "Exchange")) == (2, 2)
    assert "LessThanOrEqual(event_date,2025-12-31)" in plan
    assert "root_cause" not in plan and "event_id" not in plan


def test_all_quality_rules_share_one_scan(spark, small_dir, plan_of):
    assert (
        count(plan_of(quality.summary(RiskBook(spark, small_dir).raw_events)), "Scan")
        == 1
    )


@pytest.mark.parametrize(
    "job", ["riskiest_slices", "exception_worklist", "feed_lateness"]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of, job
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[job](spark, small_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        "open_snapshot",
        "backlog_daily",
        "backlog_rollforward",
        "exceptions_history",
        "incident_rate_rolling",
        "volume_completeness",
        "score_threshold_history",
        "root_cause_pareto",
        "risk_drilldown",
    ],
)
def test_no_nested_loop_single_partition_or_python_worker(
    spark, small_dir, plan_of, job
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python",
        plan_of(JOBS[job](spark, small_dir)),
    )


def test_dimension_over_size_threshold_is_not_broadcast(spark, small_dir, plan_of):
    assert "Broadcast" not in plan_of(JOBS["dimension_lookup"](spark, small_dir))
