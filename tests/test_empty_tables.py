"""Tests that every job handles empty source tables."""

import pytest

from cohortlens.jobs import JOBS
from tests.support import RULES, computed_ahead

# These jobs emit rows per section, column, rule or day, so their output is never empty.
EMPTY_INPUT_ROW_COUNTS = {
    "refresh_marts": 7,
    "source_profile": 26,
    "rule_coverage": len(RULES),
    "daily_volume_alerts": 2 * 415,
}


@pytest.fixture(scope="module")
def result(request, spark, empty):
    with computed_ahead(
        request, lambda name: JOBS[name](spark, empty).collect()
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(result, name):
    assert len(result(name=name)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
