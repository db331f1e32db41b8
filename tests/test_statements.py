"""Tests that every job with a reference SQL statement matches its result in DuckDB."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fleetgauge.jobs import JOBS
from fleetgauge.operators.groups import MAX_GROUP_ROWS_SETTING
from fleetgauge.runtime import materialize
from fleetgauge.statements import load_job_sql, get_sql_path
from tests.comparison import assert_matches_sql, assert_rows
from tests.parallel import side_by_side

SQL_JOBS = [name for name, job in JOBS.items() if get_sql_path(job).exists()]

UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# For jobs that sort within groups: row limits that trigger skew handling on the edge-case tables.
GROUP_LIMITS = {
    "instance_history": 2,
    "cpu_percentiles": 60,
    "memory_by_type_in_force": 2,
    "rightsizing_candidates": 1,
    "reserved_capacity_plan": 2,
    "snapshot_retention_plan": 1,
    "ec2_cpu_datapoints_report": 30,
}

CASES = [
    *((name, variant) for name in SQL_JOBS for variant in ("sample", "awkward")),
    *((name, "crowded") for name in GROUP_LIMITS),
]


def assert_plan_scales(df):
    """Assert the plan has no cross joins or Python UDFs, and deduplicates before shuffling."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plan]
    for window_child in re.findall(r"Window \[row_number.* AS place#.*\n(.*)", plan):
        assert "WindowGroupLimit" in window_child


@pytest.fixture(scope="module")
def guarded_plans():
    """Validate every checkpointed or written plan, since a job's final plan omits these."""

    def with_plan_check(action):
        def wrapper(df):
            assert_plan_scales(df)
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, guarded_plans, sample_dir, awkward_dir):
    def compare(name, variant):
        session = spark.newSession()
        if variant == "awkward":
            session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        if variant == "crowded":
            session.conf.set(MAX_GROUP_ROWS_SETTING, GROUP_LIMITS[name])
        data_dir = sample_dir if variant == "sample" else awkward_dir
        result = JOBS[name](session, data_dir)
        assert_plan_scales(result)
        return assert_matches_sql(result, load_job_sql(JOBS[name]), data_dir)

    with side_by_side(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("name, variant", CASES)
def test_job_matches_reference_sql(comparisons, name, variant):
    rows_compared = comparisons[name, variant].result()
    assert rows_compared > 0


@pytest.mark.parametrize("store", [materialize, lambda df: df.write])
def test_plan_check_runs_before_checkpoint_or_write(spark, guarded_plans, store):
    with pytest.raises(AssertionError):
        store(spark.range(2).crossJoin(spark.range(2)))


@pytest.mark.parametrize(
    "wrong",
    [[], [(1, 0.5, None)] * 2, [(2, 0.5, None)], [(1, 0.500001, None)], [(1, 0.5, "")]],
)
def test_assert_rows_detects_mismatches(spark, wrong):
    with pytest.raises(AssertionError):
        assert_rows(spark.sql("SELECT 1, 0.5D, CAST(NULL AS STRING)"), wrong)
