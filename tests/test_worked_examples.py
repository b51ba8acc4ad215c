"""Test analysis and audit jobs on small inputs with hand-calculated expected results.

The inputs cover each job's edge cases: ties, nulls, missing months and both window boundaries.
Rows default to customer 1, date 2025-04-10, label ``BAU-`` and a limit of 100.
"""

from datetime import date
from math import log
from typing import NamedTuple

import pytest

from cohortlens.jobs import JOBS
from tests.support import (
    account,
    computed_ahead,
    make_event,
    make_revision,
    values,
    write_source,
)

DAY = "2025-04-10"


class Example(NamedTuple):
    tables: dict
    columns: str
    expected: list
    where: str = "true"


def make_account_with_debt(debt, overdue, *account_args, **columns):
    return account(*account_args, deuda_mob3=debt, deuda_over30_mob3=overdue, **columns)


def make_account_tables(*account_rows, **other_tables):
    return {"accounts": account_rows, **other_tables}


EXAMPLES = {
    "latest_channel_event": Example(
        {
            "channel_log": [
                *(
                    make_event(1, DAY, "09:00", channel)
                    for channel in ("web", "Web", "web")
                ),
                make_event(1, DAY, None, "App"),
                make_event(2, DAY, "10:00", None),
                make_event(2, DAY, "09:00", "App"),
                make_event(None, None, None, "app"),
            ]
        },
        "cus_cust_id canal event_count",
        [(None, "app", 1), (1, "Web", 4), (2, "N/D", 2)],
    ),
    "attribution_coverage": Example(
        make_account_tables(
            *map(account, (None, 1, 2, 3, 4, 5, 5, 5)),
            channel_log=[
                make_event(2, None, None, "app"),
                *(make_event(3, DAY, None, channel) for channel in ("app", "web")),
                *(make_event(4, DAY, "09:00", channel) for channel in (None, "N/D")),
                make_event(5, DAY, "09:00", "web"),
                make_event(5, DAY, None, "app"),
            ],
        ),
        "outcome share",
        [
            ("attributed", 37.5),
            ("never_logged", 12.5),
            ("no_customer", 12.5),
            ("other_day_only", 12.5),
            ("tied", 12.5),
            ("unnamed_channel", 12.5),
        ],
    ),
    "lookback_attribution": Example(
        make_account_tables(
            *map(account, (1, 2, 3)),
            channel_log=[
                make_event(1, "2025-04-03", None, "week"),
                make_event(2, "2025-04-02", None, "too early"),
                make_event(2, "2025-04-11", None, "too late"),
                make_event(3, DAY, None, "today"),
                make_event(3, "2025-04-09", "2025-04-12 09:00", "newer time"),
            ],
        ),
        "cus_cust_id canal lag_days",
        [(1, "week", 7), (2, "N/D", None), (3, "today", 0)],
    ),
    "attribution_model_comparison": Example(
        make_account_tables(
            *map(account, (1, 1, None)),
            channel_log=[
                make_event(1, "2025-03-10", None, "too early"),
                make_event(1, "2025-03-11", None, "ad"),
                *(
                    make_event(1, day, None, "web")
                    for day in ("2025-04-01", "2025-04-02", DAY)
                ),
            ],
        ),
        "canal first_touch last_touch shared_credit",
        [("N/D", 1, 1, 1.0), ("ad", 2, 0, 0.5), ("web", 0, 2, 1.5)],
    ),
    "channel_conversion_rate": Example(
        make_account_tables(
            account(1, limit=0),
            account(2, None),
            channel_log=[
                *(
                    make_event(1, f"2025-04-{day:02}", None, "web")
                    for day in (2, 3, 10, 10)
                ),
                *(make_event(customer, DAY, None, "web") for customer in (2, 3, None)),
            ],
        ),
        "customer_days same_day within_7_days never_converted conversion_pct",
        [(5, 1, 2, 1, 40.0)],
    ),
    "time_to_conversion": Example(
        make_account_tables(
            *(
                account(customer, f"2026-05-{day:02}")
                for customer, day in ((1, 10), (2, 15), (3, 21), (5, 9))
            ),
            channel_log=[
                *(
                    make_event(customer, "2026-05-10", None, "web")
                    for customer in (1, 2, 3, 5)
                ),
                make_event(2, "2026-05-11", "09:00", "app"),
                make_event(4, "2026-05-16", None, "web"),
            ],
        ),
        "canal wait_days at_risk conversions converted_pct",
        [("web", 0, 4, 1, 25.0), ("web", 5, 2, 1, 62.5)],
    ),
    "portfolio_rollup": Example(
        make_account_tables(
            account(tpv_d30=80), account(label="MTC", tpv_d30=20), account(None)
        ),
        "politica cl customers d30 u30",
        [
            (None, 3, 1, 50.0, 100 / 3),
            ("(none)", 1, 1, 20.0, 0.0),
            ("BAU-", 2, 1, 80.0, 50.0),
        ],
        "coalesce(safra, segmento, canal) IS NULL",
    ),
    "attribute_cube": Example(
        make_account_tables(
            make_account_with_debt(10, 1),
            make_account_with_debt(30, None, rating_tc="S/R"),
            make_account_with_debt(0, 1, rating_tc=""),
        ),
        "rating_tc depth cl over30",
        [(None, 0, 3, 5.0), ("", 1, 1, None), ("S/R", 1, 2, 2.5)],
        "coalesce(range_bureau, flag_app_ativo, flag_sellers, nise_tag) IS NULL",
    ),
    "utilization_curve": Example(
        make_account_tables(
            *(account(tpv_d0=spend) for spend in (-10, 0, 100, None)),
            account(limit=50, tpv_d0=85),
        ),
        "horizon_days observed mean_pct median_pct weighted_pct active_pct over_limit_pct",
        [(0, 4, 65.0, 50.0, 50.0, 50.0, 25.0), (3, 0, *[None] * 5)],
        "horizon_days <= 3",
    ),
    "time_to_heavy_use": Example(
        make_account_tables(
            account(limit=101, tpv_d3="80.80", tpv_d30=0),
            account(tpv_d14="79.99"),
            *[account(tpv_d30="79.99")] * 2,
        ),
        "reached_at share",
        [("d3", 25.0), ("never", 50.0), ("unknown", 25.0)],
    ),
    "limit_deciles": Example(
        make_account_tables(
            *(account(limit=limit) for limit in (1, 2, *[5] * 16, 8, 9))
        ),
        "decile min_limit max_limit cl",
        [(1, 1, 2, 2), (2, 5, 5, 16), (10, 8, 9, 2)],
    ),
    "early_use_risk_grid": Example(
        make_account_tables(
            *(
                account(tpv_d0=spend, tpv_pix_d0=pix_spend)
                for spend, pix_spend in (
                    (80, 40),
                    (80, "39.99"),
                    (0, 5),
                    (1, None),
                    (None, 5),
                )
            )
        ),
        "use_band pix_band",
        [
            ("heavy", "mostly"),
            ("heavy", "some"),
            ("none", "none"),
            ("some", "unknown"),
            ("unknown", "unknown"),
        ],
    ),
    "early_use_ranking_power": Example(
        make_account_tables(
            *(
                make_account_with_debt(1, overdue, tpv_d0=spend)
                for overdue, spend in ((0, 10), (0, 20), (1, 20), (1, 30), (1, None))
            )
        ),
        "horizon_days goods bads auc ks",
        [(0, 2, 2, 0.875, 0.5), (3, 0, 0, None, None)],
        "horizon_days <= 3",
    ),
    "vintage_curves": Example(
        make_account_tables(
            make_account_with_debt(50, 10),
            make_account_with_debt(-10, 0),
            make_account_with_debt(99, None),
            make_account_with_debt(7, 7, label="no rule"),
        ),
        "mob cl matured debt_total value_pct account_pct",
        [
            (1, 3, 0, None, None, None),
            (2, 3, 0, None, None, None),
            (3, 3, 2, 40, 25.0, 50.0),
        ],
    ),
    "delinquency_roll_rates": Example(
        make_account_tables(
            *(
                make_account_with_debt(
                    *mob3_balances, deuda_mob2=5, deuda_over15_mob2=0
                )
                for mob3_balances in [(0, 1), (0, 0)] * 2
            ),
            make_account_with_debt(5, None, deuda_mob2=5, deuda_over15_mob2=0),
        ),
        "from_state to_state debt_total roll_pct",
        [
            ("current", "no_debt", 10, 40.0),
            ("current", "overdue", 10, 40.0),
            ("current", "unknown", 5, 20.0),
        ],
        "from_mob = 2",
    ),
    "riskiest_pair_cells": Example(
        make_account_tables(
            make_account_with_debt(1, "0.01", rating_tc="G"),
            make_account_with_debt(1, 0, rating_tc="A"),
            make_account_with_debt(0, 9),
        ),
        "cell_rank dim1 dim2 excess*100",
        [
            (1, "RANGE_BUREAU", "RATING_TC", 1),
            (2, "RATING_TC", "FLAG_APP_ATIVO", 1),
            (3, "RATING_TC", "FLAG_SELLERS", 1),
            (4, "RATING_TC", "NISE_TAG", 1),
        ],
    ),
    "attribute_information_value": Example(
        make_account_tables(
            make_account_with_debt(1, 0, rating_tc="A"),
            make_account_with_debt(1, 1),
            make_account_with_debt(1, None, rating_tc="B"),
        ),
        "dim_val goods bads woe information_value",
        [("A", 1, 0, log(3), log(3)), ("S/R", 0, 1, -log(3), log(3))],
        "dim_nome = 'RATING_TC'",
    ),
    "policy_excess_delinquency": Example(
        make_account_tables(
            make_account_with_debt(30, 0),
            make_account_with_debt(10, 4, label="MTC"),
            make_account_with_debt(10, 1, 1, "2025-05-01"),
        ),
        "politica overdue_total expected_overdue excess_ratio",
        [("(none)", 4, 1.0, 4.0), ("BAU-", 1, 4.0, 0.25)],
    ),
    "overdue_concentration": Example(
        make_account_tables(
            *(
                make_account_with_debt(9, overdue, customer)
                for customer, overdue in (
                    (1, 3),
                    (1, 3),
                    (2, 2),
                    (3, 2),
                    (4, 0),
                    (None, 9),
                )
            )
        ),
        "debtors overdue_total top1_pct top10_pct gini",
        [(3, 10, 60.0, 60.0, 8 / 30)],
    ),
    "immature_cohort_projection": Example(
        make_account_tables(
            make_account_with_debt(20, 6, deuda_mob1=10, deuda_over6_mob1=2),
            make_account_with_debt(
                99, None, 1, "2025-05-01", deuda_mob1=30, deuda_over6_mob1=1
            ),
            make_account_with_debt(99, 99, deuda_mob1=1),
            account(label="OPEN", day="2025-06-01", deuda_mob1=1, deuda_over6_mob1=1),
        ),
        "safra matured pending debt_factor overdue_factor projected_over30",
        [
            ("2025-04", 1, 0, 2.0, 3.0, 30.0),
            ("2025-05", 0, 1, 2.0, 3.0, 5.0),
            ("2025-06", 0, 1, None, None, None),
        ],
    ),
    "credit_cutoff_backtest": Example(
        make_account_tables(
            *(
                make_account_with_debt(debt, overdue, 1, "2025-11-30", rating_tc=rating)
                for debt, overdue, rating in ((6, 2, "C"), (3, 1, "B"))
            ),
            make_account_with_debt(10, 1, 1, "2025-12-01", rating_tc="C", tpv_d30=7),
            make_account_with_debt(10, 5, 1, "2025-12-01", rating_tc="A"),
        ),
        "cutoff_rank rating_tc approved_pct approved_spend approved_over30 declined_over30",
        [
            (1, "B", 0.0, 0, None, 30.0),
            (2, "C", 50.0, 7, 10.0, 50.0),
            (3, "A", 100.0, 7, 30.0, None),
        ],
    ),
    "cohort_trend": Example(
        make_account_tables(
            *(
                make_account_with_debt(10, overdue, 1, day)
                for overdue, day in ((1, "2025-11-30"), (2, "2025-12-01"))
            ),
            make_account_with_debt(10, 6, 1, "2026-02-01"),
        ),
        "safra prev_cl cumulative_cl over30_3m",
        [
            ("2025-11", None, 1, 10.0),
            ("2025-12", 1, 2, 15.0),
            ("2026-02", None, 3, 40.0),
        ],
    ),
    "repeat_conversions": Example(
        make_account_tables(
            account(day="2025-03-31"),
            account(limit=200),
            account(label="OPEN"),
            *(account(day="2025-04-15", label=label) for label in ("BAU-", "OPEN")),
            account(day="2025-04-16"),
        ),
        "conversion_no prev_limit_amt gap_days upgraded",
        [(2, 200, 5, True), (3, 100, 1, False)],
    ),
    "daily_volume_alerts": Example(
        make_account_tables(
            *(
                account(day=f"2025-{day}")
                for day, row_count in {
                    "04-01": 20,
                    "04-02": 20,
                    "04-03": 20,
                    "04-04": 19,
                }.items()
                for _ in range(row_count)
            ),
            *[account(day="2025-04-29")] * 10,
            *[account(day="2025-04-30")] * 11,
        ),
        "dayofyear(conversion_day) cl baseline alert",
        [
            (118, 0, None, "unknown"),
            (119, 10, 5.0, "normal"),
            (120, 11, 5.0, "spike"),
            (121, 0, 5.0, "drop"),
            (122, 0, 4.75, "unknown"),
        ],
        "segmento = 'micro_tc' AND conversion_day BETWEEN '2025-04-28' AND '2025-05-02'",
    ),
    "mix_rate_decomposition": Example(
        make_account_tables(
            make_account_with_debt(10, 1),
            make_account_with_debt(10, 2, 1, "2025-05-01"),
            make_account_with_debt(10, 4, 1, "2025-05-01", "OPEN"),
            make_account_with_debt(10, 9, 1, "2025-07-01"),
        ),
        "safra politica prev_rate mix_effect rate_effect",
        [("2025-05", "BAU-", 10.0, -7.5, 7.5), ("2025-05", "OPEN", 40.0, 20.0, 0.0)],
    ),
    "population_stability": Example(
        make_account_tables(
            account(day="2025-06-30", rating_tc="A"), account(day="2025-07-01")
        ),
        "safra dim_nome value_count psi",
        [("2025-07", "NISE_TAG", 1, 0.0), ("2025-07", "RATING_TC", 2, log(3))],
        "dim_nome IN ('NISE_TAG', 'RATING_TC')",
    ),
    "eligibility_funnel": Example(
        make_account_tables(
            account(None, None, limit=None),
            account(day="2025-03-31", limit=0),
            *(account(label=None, limit=limit) for limit in (-5, None, 1)),
            account(day="2025-04-01"),
        ),
        "safra outcome row_count customers limit_total",
        [
            ("2025-03", "before_cutoff", 1, 1, 0),
            ("2025-04", "classified", 1, 1, 100),
            ("2025-04", "no_limit", 2, 1, -5),
            ("2025-04", "no_policy", 1, 1, 1),
            ("N/D", "no_date", 1, 0, None),
        ],
    ),
    "source_profile": Example(
        make_account_tables(
            *(
                account(rating_tc=rating)
                for rating in (None, "", "a", "A", "💳💳", "💳💳")
            )
        ),
        "column_name null_count distinct_count top_count max_length",
        [
            ("fecha_conversao", 0, 1, 6, None),
            ("nise_tag", 6, 0, 0, None),
            ("rating_tc", 1, 4, 2, 2),
        ],
        "column_name IN ('fecha_conversao', 'nise_tag', 'rating_tc')",
    ),
    "rule_coverage": Example(
        make_account_tables(
            *[account(label="OPEN 8A")] * 2, account(day="2025-04-02", label="OPEN")
        ),
        "rule_id matched_rows matched_labels won_rows lost_to_other_policy last_won",
        [
            (1, 0, 0, 0, 0, None),
            (2, 2, 1, 2, 0, date(2025, 4, 10)),
            (3, 3, 2, 1, 2, date(2025, 4, 2)),
        ],
    ),
    "rule_change_impact": Example(
        make_account_tables(
            *(account(label=label) for label in (None, "OPEN", "OPEN 1", "OPEN 2")),
            draft_rules=[(1, "equals", "OPEN", "OPEN")],
        ),
        "live_policy draft_policy moved label_count limit_total",
        [
            ("(none)", "(none)", False, 0, 100),
            ("OPEN", "(none)", True, 2, 200),
            ("OPEN", "OPEN", False, 1, 100),
        ],
    ),
    "monotone_risk_curve": Example(
        make_account_tables(
            *(
                make_account_with_debt(1, overdue, tpv_d7=spend)
                for overdue, spend in (
                    (0, -5),
                    (1, "28.99"),
                    (0, 29),
                    (0, 29),
                    (1, 300),
                )
            )
        ),
        "use_pct cl fitted_rate",
        [(0, 1, 0.0), (28, 1, 1 / 3), (29, 2, 1 / 3), (100, 1, 1.0)],
    ),
    "restatement_diff": Example(
        make_account_tables(
            account(1),
            account(2, label="OPEN"),
            account(3, "2025-05-01"),
            account_revisions=[
                make_revision(1, "2026-06-01", account(1, tpv_d3=0, tpv_d14=0)),
                make_revision(2, "2026-06-01", account(2, label="8A")),
                make_revision(3, "2026-06-01", account(3, "2025-05-01", limit=500)),
            ],
        ),
        "pol change changed_measures cl_before cl_after",
        [
            ("BAU-", "changed", "d14,d3", 1, 1),
            ("OPEN", "removed", None, 1, None),
            ("SELLERS", "added", None, None, 1),
        ],
    ),
    "late_revision_report": Example(
        make_account_tables(
            account(1, "2025-12-31"),
            account_revisions=[
                *[make_revision(1, "2026-01-14 23:59", account(1, "2025-12-31"))] * 2,
                make_revision(2, "2026-01-15", account(2, "2025-12-31"), deleted=True),
                make_revision(3, "2025-11-30", account(2, "2025-12-31")),
                make_revision(4, "2026-01-15", account(None, "2025-12-31")),
            ],
        ),
        "parcial revisions deletions revised_keys new_keys max_lag_days",
        [(False, 2, 1, 1, 1, 15), (True, 1, 0, 1, 0, 14)],
    ),
}


@pytest.fixture(scope="module")
def result(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("examples")

    def run_example(name):
        tables, columns, _, condition = EXAMPLES[name]
        result_df = JOBS[name](spark, write_source(folder / name, **tables))
        return values(result_df.filter(condition).selectExpr(*columns.split()))

    with computed_ahead(request, run_example) as results:
        yield results


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_result(result, name):
    assert result(name=name) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXAMPLES[name].expected
    ]
