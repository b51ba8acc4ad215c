"""Tests for mart metrics against hand-computed values, and for mart reads and writes."""

import pytest
from pyspark.sql.functions import expr, lit

from cohortlens.plans import marts, steps
from cohortlens.sources.readers import read_accounts
from cohortlens.sources.schemas import SchemaError
from tests.support import (
    account,
    assert_same_rows,
    make_event,
    collect_records,
    values,
    write_source,
)

AMOUNTS = ("tpv_d0", "tpv_d30", "tpv_pix_d0", "deuda_mob3", "deuda_over30_mob3")
ACCOUNTS = [
    account(*row[:4], **dict(zip(AMOUNTS, row[4:], strict=True)))
    for row in [
        (1, "2025-04-01", "BAU-", 100, 80, 100, 40, 200, 50),
        (2, "2025-04-15", "BAU-", 200, 20, 300, 0, 100, 0),
        (3, "2025-04-30", "BAU-", 100, None, 50, 10, None, None),
        (4, "2025-04-10", None, 1000, 0, 500, 0, 0, 0),
        (5, "2025-04-10", "X 8A", 500, 0, 400, 0, 400, None),
        (6, "2025-03-31", "BAU-", 100, 100, 100, 0, 100, 100),
        (7, "2025-04-02", "BAU-", 0, 100, 100, 0, 100, 100),
    ]
]
LOG = [
    make_event(1, "2025-04-01", "09:00", "app"),
    make_event(1, "2025-04-01", "10:00", "web"),
    make_event(2, "2025-04-15", "09:00", "app"),
    make_event(2, "2025-04-15", "10:00", None),
    make_event(3, "2025-04-29", "09:00", "app"),
    make_event(4, "2025-04-10", "09:00", "web"),
    make_event(4, "2025-04-10", "09:00", "app"),
    make_event(4, "2025-04-10", None, "ad"),
    make_event(5, "2025-04-10", None, "app"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("source"), accounts=ACCOUNTS, channel_log=LOG
    )


def test_segment_summary_includes_accounts_without_policy(spark, source):
    mart = marts.segment_summary(spark, source)
    assert values(
        mart, "segmento", "cl", "d0", "d3", "d30", "u80d0", "u80d30", "over30"
    ) == [
        ("micro_tc", 3, 45.0, None, 100.0, 33.3, 66.7, 16.67),
        ("tc_full", 2, 0.0, None, 65.0, 0.0, 50.0, 0.0),
    ]


def test_policy_summary_excludes_accounts_without_policy(spark, source):
    mart = marts.policy_summary(spark, source)
    assert values(
        mart, "seg", "pol", "cl", "d0", "d30", "u0", "u30", "pix0", "over30"
    ) == [
        ("micro_tc", "BAU-", 3, 45.0, 100.0, 33.3, 66.7, 50.0, 16.67),
        ("tc_full", "SELLERS", 1, 0.0, 80.0, 0.0, 100.0, None, None),
    ]


def test_channel_comes_from_latest_event_on_conversion_day(spark, source):
    channels = dict(
        values(steps.account_channels(spark, source), "cus_cust_id", "canal")
    )
    assert channels == {
        1: "web",
        2: "N/D",
        3: "N/D",
        4: "app",
        5: "app",
        6: "N/D",
        7: "N/D",
    }


def test_mart_is_sorted_by_key_and_fully_overwritten(spark, messy, source, tmp_path):
    initial_rows = collect_records(
        marts.policy_by_dimension(spark, messy, str(tmp_path))
    )
    keys = [
        [row[key] for key in marts.POLICY_BY_DIMENSION.keys] for row in initial_rows
    ]
    assert keys == sorted(keys)

    marts.policy_by_dimension(spark, source, str(tmp_path))
    assert (
        marts.read_mart(spark, str(tmp_path), marts.POLICY_BY_DIMENSION).count() == 10
    )


def test_missing_or_mistyped_column_fails_before_any_write(spark, source, tmp_path):
    invalid_df = (
        read_accounts(spark, source).drop("nise_tag").withColumn("tpv_d3", lit("1"))
    )
    with pytest.raises(SchemaError, match="tpv_d3 is string.*nise_tag is missing"):
        marts.segment_summary(spark, {"accounts": invalid_df}, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_reader_ignores_column_case_and_casts_compatible_types(spark, source):
    accounts_df = read_accounts(spark, source)
    compatible_df = accounts_df.withColumns(
        {
            "fecha_conversao": expr(
                "to_timestamp_ntz(fecha_conversao) + INTERVAL 23 HOURS"
            ),
            "tpv_d0": expr("double(tpv_d0)"),
            "unused": lit(1),
        }
    )
    uppercase_df = compatible_df.toDF(*map(str.upper, compatible_df.columns))
    assert_same_rows(read_accounts(spark, {"accounts": uppercase_df}), accounts_df)


def test_reads_source_from_catalog_database(spark, source):
    spark.sql("CREATE DATABASE portfolio")
    read_accounts(spark, source).write.saveAsTable("portfolio.accounts", format="orc")
    from_catalog = marts.segment_summary(spark, "catalog:portfolio")
    assert_same_rows(from_catalog, marts.segment_summary(spark, source))
