"""Fixtures for the LLM training data tests."""

import pytest

from cohortlens.operators import skew


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with default thresholds, then with low ones that force the large-table join paths."""
    if request.param == "shuffled":
        thresholds = {
            "MAX_BROADCAST_ROWS": 2,
            "PROBE_FRACTION": 1.0,
            "HOT_KEY_ROWS": 30,
        }
        for name, value in thresholds.items():
            monkeypatch.setattr(skew, name, value)
