"""Rule-based classification of free-text group labels into card segments and credit policies."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, upper, when

from cohortlens.portfolio import FULL_CARD, MICRO_CARD

# A micro card's label either equals MICRO_LABEL or contains MICRO_MARKER (marker ignores case).
MICRO_LABEL = "BAU-"
MICRO_MARKER = "MTC"


class PolicyRule(NamedTuple):
    """A pattern that maps labels to a policy. If several rules match, the lowest id wins."""

    rule_id: int
    match_kind: str
    match_text: str
    politica: str


def classify_segment(label: Column) -> Column:
    """Return the card segment for a label; null labels default to the full card segment."""
    is_micro = (label == MICRO_LABEL) | upper(label).contains(MICRO_MARKER)
    return when(is_micro, MICRO_CARD).otherwise(FULL_CARD)


def matches_rule(label: Column, rule: PolicyRule) -> Column:
    """Return whether a label matches a rule. Rules with an unknown match kind never match.

    ``equals`` is an exact match. ``like`` and ``upper_like`` treat ``%`` and ``_`` as wildcards
    and have no escape character. ``word`` matches the text when it is not adjacent to an ASCII
    letter, digit or ``_``.
    """
    match rule.match_kind:
        case "equals":
            return label == rule.match_text
        case "like":
            return _matches_pattern(label, rule.match_text)
        case "upper_like":
            return _matches_pattern(upper(label), rule.match_text)
        case "word":
            return _contains_word(label, rule.match_text)
        case _:
            return lit(False)


def classify_policy(label: Column, rules: Iterable[PolicyRule]) -> Column:
    """Return the policy of the matching rule with the lowest id, or null if no rule matches."""
    return _first_match(label, rules, lambda rule: rule.politica).cast("string")


def winning_rule_id(label: Column, rules: Iterable[PolicyRule]) -> Column:
    """Return the lowest id among the matching rules, or null if no rule matches."""
    return _first_match(label, rules, lambda rule: rule.rule_id).cast("bigint")


def _first_match(
    label: Column,
    rules: Iterable[PolicyRule],
    get_value: Callable[[PolicyRule], object],
) -> Column:
    case_expr = None
    for rule in sorted(rules):
        add_branch = when if case_expr is None else case_expr.when
        case_expr = add_branch(matches_rule(label, rule), get_value(rule))
    return lit(None) if case_expr is None else case_expr


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Match a LIKE pattern, checking the prefix first so most rows skip the wildcard regex."""
    prefix = re.split("[%_]", pattern, maxsplit=1)[0]
    if pattern == f"{prefix}%":
        return text.startswith(prefix)
    return text.startswith(prefix) & text.like(pattern.replace("\\", "\\\\"))


def _contains_word(text: Column, word: str) -> Column:
    """Match a whole word.

    Uses lookarounds because Java's word boundary treats accented letters as word characters.
    """
    return text.contains(word) & text.rlike(rf"(?<!\w){re.escape(word)}(?!\w)")
