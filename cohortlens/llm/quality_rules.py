"""Line-level cleaning and document-level quality rules, using only native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cohortlens.llm.columns import (
    let,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Sentence terminators, closing punctuation that may follow them, and menu item separators.
SENTENCE_TERMINATORS = ".!?…。！？؟।"
CLOSING_PUNCTUATION = "\"'”’»)"
MENU_SEPARATORS = "|»›•·>"

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)

# Prefixes of common link and button labels.
NAVIGATION_PHRASES = (
    "skip to",
    "back to top",
    "read more",
    "click here",
    "sign in",
    "sign up",
    "log in",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the line-level and document-level rules."""

    short_line_chars: int = 40
    notice_chars: int = 200
    max_symbol_share: float = 0.1
    max_separator_share: float = 0.04
    max_lost_share: float = 0.5
    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation: tuple[str, ...] = NAVIGATION_PHRASES


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Remove each document's failing lines and flag whether the document should be kept.

    Adds the fields of :func:`text_statistics` and :func:`clean_lines`, plus:

    * ``base_failed``: the full text has too few words, or too many in repeated n-grams;
    * ``kept``: ``base_failed`` is false and cleaning removed at most ``max_lost_share`` of the text.

    A null or empty text has no words and fails. Texts are never truncated, and every row is
    evaluated independently, including duplicates. Existing columns with the same names as the new
    ones are replaced. No shuffle is required.
    """
    temp_col = unique_column_name(docs, "_measured")
    metrics = let(
        sanitize_text(text),
        lambda sanitized: struct(
            text_statistics(sanitized, rules.window_words).alias("statistics"),
            clean_lines(sanitized, rules).alias("cleaning"),
        ),
    )
    # The generator blocks predicate pushdown, so later filters do not recompute the metrics.
    with_metrics = docs.withColumn(temp_col, explode_outer(array(metrics)))
    for field in ("statistics", "cleaning"):
        with_metrics = with_struct_fields(with_metrics, col(temp_col)[field])
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return with_metrics.drop(temp_col).withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line fails, or null.

    * ``navigation``: items delimited by menu separators, or a short link label;
    * ``boilerplate``: a line of at most ``notice_chars`` that contains a boilerplate phrase;
    * ``punctuation``: too many symbols, or no sentence ending. A short line must end with one. A
      longer line only has to contain one, so that a trailing fragment does not drop a paragraph.
    """
    length = F.length(line)
    is_short = length <= rules.short_line_chars
    n_separators = _count_chars(line, MENU_SEPARATORS)
    is_menu = n_separators > greatest(lit(1), rules.max_separator_share * length)
    is_label = is_short & line.rlike(
        rf"(?i)^\W*+{_build_alternation(rules.navigation)}\b"
    )
    is_notice = (length <= rules.notice_chars) & lower(line).rlike(
        _build_alternation(rules.boilerplate)
    )
    n_symbols = _count_chars(line, SYMBOLS + "!")
    is_noisy = n_symbols > greatest(lit(1), rules.max_symbol_share * length)
    sentence_end = f"[{SENTENCE_TERMINATORS}][{CLOSING_PUNCTUATION}]*+"
    has_sentence = when(is_short, line.rlike(rf"(?:{sentence_end}|:)\s*+\z")).otherwise(
        line.rlike(rf"{sentence_end}(?![A-Za-z0-9])|:\s*+\z")
    )
    return (
        when(is_menu | is_label, "navigation")
        .when(is_notice, "boilerplate")
        .when(is_noisy | ~has_sentence, "punctuation")
    )


def clean_lines(text: Column, rules: QualityRules) -> Column:
    """Return a struct of ``clean_text``, the removed line count per rule, and ``lost_share``.

    ``lost_share`` is the fraction of characters removed. Blank lines never fail a rule, so
    paragraph breaks are preserved.
    """

    def evaluate_line(line: Column) -> Column:
        failed_rule = when(line.rlike(WORD_PATTERN), first_failed_rule(line, rules))
        return struct(line.alias("line"), failed_rule.alias("fault"))

    def total_length(lines: Column) -> Column:
        return aggregate(lines, lit(0), lambda acc, x: acc + F.length(x["line"]))

    def summarize(lines: Column) -> Column:
        def count_removed(rule: str) -> Column:
            count = size(F.filter(lines, lambda x: x["fault"] == rule))
            return count.cast("long").alias(f"n_{rule}_lines")

        valid_lines = F.filter(lines, lambda x: x["fault"].isNull())
        removed_chars = total_length(F.filter(lines, lambda x: x["fault"].isNotNull()))
        return struct(
            array_join(valid_lines["line"], "\n").alias("clean_text"),
            *map(count_removed, ("punctuation", "navigation", "boilerplate")),
            (removed_chars / greatest(total_length(lines), lit(1))).alias("lost_share"),
        )

    return let(transform(split(text, "\n"), evaluate_line), summarize)


def text_statistics(text: Column, window_words: int = 5) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    * ``n_symbols``: characters among ``#*$%&|<>``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words inside any n-gram of ``window_words`` that occurs more than once.
    """

    def compute_counts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": _count_chars(text, SYMBOLS),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, window_words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_counts)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words in repeated n-grams, in ``O(n log n)`` by sorting equal n-grams together."""

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", *(words[start + offset] for offset in range(ngram_size)))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            previous, following = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (ngram["window"] == previous) | (ngram["window"] == following)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda s, i: least(s - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(indexed), find_repeat_starts), count_covered_words
        )
        return when(_count_duplicates(ngrams) > 0, n_repeated).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - ngram_size), build_ngram)
    return when(size(words) > ngram_size, let(ngrams, count_repeats)).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_chars(text: Column, characters: str) -> Column:
    return F.length(regexp_replace(text, f"[^{re.escape(characters)}]+", ""))


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(re.escape(phrase.lower()) for phrase in phrases) or '(?!)'})"
