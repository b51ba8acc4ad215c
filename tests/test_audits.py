"""Tests for the accounts table audits, using handcrafted rows."""

from cohortlens.audits.accounts import account_quality_checks, duplicate_conversions
from cohortlens.sources.store import Table
from tests.support import account, values, write_source


def test_invalid_rows_are_stored_with_failed_checks(spark, tmp_path):
    accounts = [
        account(1, tpv_d0=5, tpv_d30=5, deuda_mob1=3, deuda_over6_mob1=3),
        account(2, tpv_d0=5, tpv_d14=4, deuda_mob2=1),
        account(None, None, limit=-1),
    ]
    source = write_source(tmp_path / "source", accounts=accounts)
    counts_df = account_quality_checks(spark, source, str(tmp_path))
    review_df = Table(spark, f"{tmp_path}/accounts_to_review").read()
    assert values(review_df, "cus_cust_id", "failed_checks") == [
        (None, ["null_customer", "bad_limit", "negative_amount"]),
        (2, ["spend_decreases", "one_sided_debt"]),
    ]
    assert values(
        counts_df.filter("check_name = 'bad_limit'"), "safra", "checked", "failed"
    ) == [
        ("2025-04", 2, 0),
        ("N/D", 1, 1),
    ]


def test_distinguishes_exact_duplicates_from_conflicts(spark, tmp_path):
    accounts = [
        *[account(1), account(2), account(None)] * 2,
        account(2, label="bau-", tpv_d3=0),
        account(3),
    ]
    duplicates_df = duplicate_conversions(
        spark, write_source(tmp_path, accounts=accounts)
    )
    assert values(duplicates_df.drop("fecha_conversao")) == [
        (1, 2, 1, ""),
        (2, 3, 2, "grupo_especial,tpv_d3"),
    ]
