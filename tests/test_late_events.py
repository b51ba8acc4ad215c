"""Tests for updating the stored channel marts with late-arriving events."""

from datetime import datetime

import pytest

from cohortlens.plans import late_events
from cohortlens.plans.marts import (
    CHANNEL_BY_PAIR,
    POLICY_BY_CHANNEL,
    mart_table,
    replace_cohorts,
)
from cohortlens.plans.publish import read_marts
from cohortlens.plans.refresh import store_marts
from cohortlens.plans.revisions import revise_marts
from tests.support import account, make_event, make_revision, values, write_source

MAY = datetime(2026, 5, 25)
JUNE = datetime(2026, 6, 1)


def test_update_is_incremental_and_recovers_from_partial_failure(
    spark, tmp_path, monkeypatch
):
    source = write_source(
        tmp_path / "source",
        accounts=[account(1), account(2, "2025-05-05"), account(3, "2025-06-06")],
        channel_log=[
            make_event(1, "2025-04-10", "09:00", "app"),
            make_event(2, "2025-05-05", "09:00", "app"),
        ],
        late_channel_events=[
            (1, MAY, *make_event(1, "2025-04-10", "10:00", "web")),
            (2, MAY, *make_event(9, "2025-06-06", "10:00", "never converts")),
            (3, JUNE, *make_event(2, "2025-05-05", "08:00", "too early")),
        ],
    )
    location = str(tmp_path / "marts")
    store_marts(spark, source, location, by_cohort=True)
    table = mart_table(spark, location, POLICY_BY_CHANNEL)
    unaffected_partition = table.current().parts["2025-06"]

    def fail_on_last_mart(df, folder, mart, *args, **kwargs):
        if mart is CHANNEL_BY_PAIR:
            raise OSError("stopped on purpose")
        replace_cohorts(df, folder, mart, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(late_events, "replace_cohorts", fail_on_last_mart)
        late_events.apply_late_events(spark, source, location, JUNE)
    rebuilt_cohorts = [
        late_events.apply_late_events(spark, source, location, cutoff)
        for cutoff in (JUNE, None, None)
    ]
    assert rebuilt_cohorts == [["2025-04"], ["2025-05"], []]
    assert table.current().parts["2025-06"] == unaffected_partition
    for mart in late_events.CHANNEL_MARTS:
        channels = read_marts(spark, location)[mart].select("safra", "canal").distinct()
        assert values(channels) == [
            ("2025-04", "web"),
            ("2025-05", "app"),
            ("2025-06", "N/D"),
        ]


def test_revisions_and_late_events_do_not_overwrite_each_other(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        accounts=[account(1)],
        account_revisions=[make_revision(1, "2026-06-01", account(2))],
        late_channel_events=[(1, MAY, *make_event(2, "2025-04-10", "10:00", "web"))],
    )
    table = mart_table(spark, str(tmp_path), POLICY_BY_CHANNEL)
    revise_marts(spark, source, str(tmp_path), late_events.CHANNEL_MARTS)
    late_events.apply_late_events(spark, source, str(tmp_path))
    assert values(table.read(), "canal", "cl") == [("N/D", 1), ("web", 1)]
    revise_marts(spark, source, str(tmp_path), late_events.CHANNEL_MARTS)
    assert values(table.read(), "canal", "cl") == [("N/D", 1), ("web", 1)]
