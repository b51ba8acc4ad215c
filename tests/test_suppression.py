"""Test small-cell suppression against a pure-Python reference implementation."""

from collections import defaultdict
from itertools import count

import pytest

from cohortlens.plans.suppression import suppress_small_cells
from tests.support import collect_records, run_sql, values


def reference_suppression(cells, min_count):
    groups = defaultdict(list)
    for key in cells:
        groups[1, *key[:6]].append(key)
        groups[2, *key[:4], *key[5:]].append(key)
    suppression_rounds = {
        key: 0 for key, measures in cells.items() if measures[0] < min_count
    }
    for round_number in count(1):
        complementary_keys = {
            min(
                (key for key in group if key not in suppression_rounds),
                key=lambda key: (cells[key][0], key),
            )
            for group in groups.values()
            if len(group) > 1 and sum(key in suppression_rounds for key in group) == 1
        }
        if not complementary_keys:
            return suppression_rounds
        suppression_rounds |= dict.fromkeys(complementary_keys, round_number)


@pytest.mark.parametrize(("tables", "minimum"), [("sample", 5), ("messy", 2)])
def test_complementary_suppression_matches_reference(spark, request, tables, minimum):
    source = request.getfixturevalue(tables)
    rows = (
        tuple(row.values())
        for row in collect_records(run_sql(source, "{{policy_by_pair}}"))
    )
    cells = {row[:7]: row[7:] for row in rows}
    suppression_rounds = reference_suppression(cells, minimum)
    assert max(suppression_rounds.values()) >= 2
    assert values(suppress_small_cells(spark, source, minimum=minimum)) == [
        (
            *key,
            suppression_rounds.get(key),
            *([None] * 9 if key in suppression_rounds else cells[key]),
        )
        for key in sorted(cells)
    ]
