"""A small synthetic test portfolio in which nearly every row is an edge case.

Values are sampled from short lists, so nulls, ties, duplicate keys and boundary values are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

from cohortlens.portfolio import AMOUNTS, ATTRIBUTES
from cohortlens.sources.schemas import ACCOUNTS, CHANNEL_LOG
from tests.support import (
    RULES,
    Record,
    account,
    make_event,
    make_revision,
    write_source,
)

CUSTOMERS = [None, 0, *[7] * 12, *range(10, 32)]
DAYS = [
    None,
    "1970-01-01",
    "2025-03-02",
    "2025-03-25",
    "2025-03-31",
    "2025-04-01",
    "2025-04-08",
    "2025-04-09",
    "2025-05-01",
    "2025-07-31",
    "2025-11-30",
    "2025-12-31",
    "2026-01-01",
    "2026-05-20",
    "2026-05-21",
    "2062-03-15",
]
LABELS = [
    None,
    "",
    "BAU-",
    "BAU-",
    "bau-",
    "X 8A",
    "É8A",
    "X_8A",
    "OPEN",
    "OPEN mtc",
    "OPEN\n8A",
    "OPEM",
    "a\\b",
    "piloto 💳",
]
LIMITS = [None, 0, -5, "0.01", 100, 100, 101, 400, 2000, "99999999999.99"]
MONEY = [
    None,
    None,
    0,
    0,
    "-0.05",
    -30,
    "0.01",
    "0.25",
    40,
    80,
    "80.80",
    320,
    "123456789012.34",
]
ATTRIBUTE_VALUES = [None, "", "N/D", "S/R", "a", "A", "a\x00", 'ç "q" \\', "x||y"]
CHANNELS = [None, "", "N/D", "app", "web", "web ", "web||promo", "anúncio", "start"]
TIMES = [None, "1970-01-01 00:00", "2025-04-01 09:00", "2025-04-01 09:59:59.999999"]
REVISED_AT = [
    "2026-01-14 23:59",
    "2026-01-15 00:00",
    "2026-06-10 00:00",
    "2026-06-15 08:00",
]
DRAFT_RULES = [
    (9, "like", "OPE_", "OPEN"),
    (4, "upper_like", "PILOTO _", "PILOTS"),
    (5, "like", "%\\%", "BACKSLASH"),
    (6, "regex", ".*", "NEVER"),
    (7, "word", "mtc", "MICRO"),
]


def write_messy_source(folder: Path, size: int = 500, seed: int = 0) -> str:
    """Write all source tables, with about ``size`` accounts."""
    choice = random.Random(seed).choice

    def random_account() -> Record:
        columns = {name: choice(MONEY) for name in AMOUNTS[1:]}
        columns |= {name: choice(ATTRIBUTE_VALUES) for name in ATTRIBUTES}
        return account(
            choice(CUSTOMERS), choice(DAYS), choice(LABELS), choice(LIMITS), **columns
        )

    def random_event() -> tuple:
        return make_event(
            choice([*CUSTOMERS[:-3], 98, 99]),
            choice(DAYS),
            choice(TIMES),
            choice(CHANNELS),
        )

    def maybe_corrupt(text: str) -> str:
        return choice([text] * 8 + [text[:25], text.replace("-0", "-9")])

    def random_line(line_id: int) -> tuple:
        fields = map(random_account().get, ACCOUNTS.names)
        text = ";".join("" if field is None else str(field) for field in fields)
        return line_id, "export.txt", maybe_corrupt(text)

    def random_message(message_id: int) -> tuple:
        fields = dict(zip(CHANNEL_LOG.names, random_event(), strict=True))
        payload = json.dumps(fields, default=lambda value: value.isoformat())
        return message_id, datetime(2026, 1, 1), maybe_corrupt(payload)

    def with_duplicates(rows: list) -> list:
        return rows + rows[::7]

    return write_source(
        folder,
        accounts=with_duplicates([random_account() for _ in range(size)]),
        channel_log=with_duplicates([random_event() for _ in range(size)]),
        account_revisions=with_duplicates(
            [
                make_revision(i, choice(REVISED_AT), random_account(), i % 4 == 0)
                for i in range(size // 4)
            ]
        ),
        account_lines=[random_line(i) for i in range(size)],
        channel_messages=with_duplicates([random_message(i) for i in range(size)]),
        late_channel_events=with_duplicates(
            [
                (i, datetime(2026, 5 + i % 9 // 8, 1), *random_event())
                for i in range(size // 20)
            ]
        ),
        policy_rules=RULES[::-1],
        draft_rules=DRAFT_RULES,
    )
