"""Plan shape: built-in expressions only, pruned scans, no single-partition work on log rows."""

import pytest

from table_folders import sf_dir
from modelyard.plans import (
    classifier_quality, embeddings, log_reports, rating_quality, serving)

SF = "sf0.01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _row_level_single_partition(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not a partial aggregate (one row per task)."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in child and "HashAggregate" not in child:
                bad.append(line.strip() + " <- " + child.strip())
    return bad


@pytest.mark.parametrize("job", [
    log_reports.latest_ratings_per_user, log_reports.user_stats, log_reports.enrich_ratings,
    rating_quality.regression_summary, classifier_quality.classifier_metrics_by_model,
    
])
def test_no_python_and_no_single_partition_exchange(spark, job):
    plan = _plan(job(spark, sf_dir(SF)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not _row_level_single_partition(plan)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(log_reports.dataset_summary(spark, sf_dir(SF)))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan


def test_per_user_limit_is_applied_before_the_shuffle(spark):
    plan = _plan(log_reports.latest_ratings_per_user(spark, sf_dir(SF)))
    assert "WindowGroupLimit" in plan


def test_validity_filter_reaches_the_scan(spark):
    plan = _plan(log_reports.user_stats(spark, sf_dir(SF)))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)]" in plan


@pytest.mark.parametrize("job", [
    serving.explain_recommendations,
    embeddings.cosine_neighbors,
])
def test_vectors_reach_all_blocks_without_copies(spark, job):
    plan = job(spark, sf_dir(SF))._jdf.queryExecution().optimizedPlan().toString()
    assert "CartesianProduct" in plan or "shuffle_replicate_nl" in plan
    assert "Generate explode(sequence" not in plan
