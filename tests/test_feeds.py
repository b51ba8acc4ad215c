"""Tests for the strict feed parsers and their ingestion jobs. Malformed records are synthetic."""

import json
from datetime import datetime
from itertools import product

import pytest

from cohortlens.plans.ingest import ingest_account_lines, raw_feeds_to_channel_mart
from cohortlens.sources.readers import create_literal_df
from cohortlens.sources.schemas import ACCOUNTS
from cohortlens.sources.store import Table
from tests.support import collect_records, values, write_source

SENT_AT = datetime(2026, 1, 1)


def make_line(**fields):
    return ";".join(fields.get(name, "") for name in ACCOUNTS.names)


VALID_LINE = make_line(
    cus_cust_id="007",
    fecha_conversao="2028-02-29",
    grupo_especial=' "8A" ',
    ccard_global_limit_amt_lc="9999999999999999.9",
    tpv_d0="-0.05",
)

LINES = {
    "ok": [
        VALID_LINE,
        make_line(),
        make_line(cus_cust_id="9" * 18),
        make_line(nise_tag="1,5"),
    ],
    "header": ["cus_cust_id", "CUS_Cust_ID;x", make_line(cus_cust_id="cus_cust_id")],
    "bad_field_count": ["", ";", make_line() + ";", "cus_cust_id ", "cuſ_cust_id"],
    "bad_customer": [
        make_line(cus_cust_id=text, fecha_conversao="x")
        for text in ("-1", " 1", "1\n", "9" * 19, "١")
    ],
    "bad_date": [
        make_line(fecha_conversao=text, tpv_d0="x")
        for text in (
            "2025-02-29",
            "2025-4-01",
            "01/04/2025",
            "2025-04-01 ",
            "0000-01-01",
        )
    ],
    "bad_amount": [
        make_line(**{column: text})
        for column in ("ccard_global_limit_amt_lc", "deuda_over30_mob3")
        for text in (
            "1,5",
            "NaN",
            " 1",
            "1.234",
            "1.",
            ".5",
            "+1",
            "1e3",
            "9" * 17,
            "1\n",
            "-",
        )
    ],
}

PAYLOADS = {
    "ok": [
        "{}",
        ' {"cus_cust_id": null} ',
        '{"CUS_CUST_ID": "x", "extra": {"cus_cust_id": []}}',
    ],
    "bad_json": [
        None,
        "",
        "null",
        "1",
        '"text"',
        "[{}]",
        '{"cus_cust_id": 1',
        "{} trailing",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"cus_cust_id":"1"}]',
        "{'cus_cust_id': 1}",
        '{"cus_cust_id": NaN}',
        '{"cus_cust_id": 01}',
    ],
    "bad_customer": [
        f'{{"data_aquisicao": 1, "cus_cust_id": {value}}}'
        for value in ("-1", "-0", "1.0", "1e2", '""', '"1 "', "true", "[1]", "9" * 19)
    ],
    "bad_date": [
        f'{{"dt_congrats": 1, "data_aquisicao": {value}}}'
        for value in ('"2025-04-31"', '"2025-04"', "20250401", '""', '["2025-04-01"]')
    ],
    "bad_time": [
        f'{{"dt_congrats": "2025-04-01{time}"}}'
        for time in (
            "",
            " 09:00:00",
            "T24:00:00",
            "T09:00:60",
            "T09:00:00Z",
            "T09:00:00.1234567",
        )
    ],
}


def parse_cases(spark, parse, column, cases):
    rows = [(status, text) for status, texts in cases.items() for text in texts]
    return collect_records(
        parse(create_literal_df(spark, f"expected string, {column} string", rows))
    )


def test_reingestion_appends_only_new_lines(spark, tmp_path):
    lines = [(1, "a.txt", VALID_LINE), (2, "a.txt", "cut"), (3, "b.txt", VALID_LINE)]
    target = str(tmp_path / "target")
    ingest_account_lines(
        spark, write_source(tmp_path / "a", account_lines=lines[:2]), target
    )
    loaded = ingest_account_lines(
        spark, write_source(tmp_path / "b", account_lines=lines), target
    )
    assert values(loaded, "line_id", "cus_cust_id") == [(1, 7), (2, None), (3, 7)]
    quarantine = Table(spark, f"{target}/rejected_lines").read()
    assert values(quarantine) == [(2, "a.txt", "cut", "bad_field_count")]


def test_rejected_feed_records_are_quarantined_and_excluded_from_mart(spark, tmp_path):
    payload = '{"cus_cust_id": 7, "data_aquisicao": "2028-02-29", "dt_congrats": 5}'
    source = write_source(
        tmp_path / "source",
        account_lines=[
            (1, "a.txt", VALID_LINE),
            (2, "a.txt", VALID_LINE),
            (3, "a.txt", ""),
        ],
        channel_messages=[(1, SENT_AT, payload)] * 2,
    )
    mart = raw_feeds_to_channel_mart(spark, source, str(tmp_path))
    assert values(mart, "politica", "canal", "cl") == [("SELLERS", "N/D", 2)]
    rejects = {
        n: Table(spark, f"{tmp_path}/rejected_{n}").read()
        for n in ("lines", "messages")
    }
    assert values(rejects["lines"]) == [(3, "a.txt", "", "bad_field_count")]
    assert values(rejects["messages"]) == [(1, SENT_AT, payload, "bad_time")]
