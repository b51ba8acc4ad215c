"""Detect evaluation benchmark contamination in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cohortlens.llm.batches import expand, make_text_udf
from cohortlens.llm.columns import unique_column_name, sanitize_text, with_struct_fields
from cohortlens.llm.words import Words, split_words
from cohortlens.llm.wu_manber import WuManber
from cohortlens.sources.workspace import checkpointed

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Maximum benchmark text sent to each task per pass. Its lookup tables use about 10x more memory.
MAX_BYTES_PER_PASS = 16 << 20

_RESULT_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "hits array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)

BenchmarkItem = tuple[str, str]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    pass_bytes: int = MAX_BYTES_PER_PASS,
) -> DataFrame:
    """Search each document's full ``text`` for word windows (n-grams) from a benchmark.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is tokenized as described in
    :class:`~cohortlens.llm.words.Words`. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. Adds or replaces these columns:

    * ``n_words`` and ``n_hit``: the total word count and the number covered by a matched window;
    * ``item_ids``: the distinct IDs of items with a matched window, sorted as strings;
    * ``hits``: the matched spans, as word indices and code point offsets with exclusive ends;
    * ``contaminated``: true if ``n_hit`` is positive and at least ``min_hit_percent`` of the words.

    Documents are never shuffled. The benchmark is sent to tasks in chunks of ``pass_bytes``. A
    larger benchmark takes one pass per chunk, with a checkpoint between passes; chunking does not
    affect the result.

    Null and empty texts have no words, and an empty benchmark matches nothing. Rows that share an
    item ID count as one item, and a null ID is treated as the empty string. Duplicate documents
    each get their own result.
    """
    searched_df, result_name = _with_benchmark_hits(
        docs, benchmark, window_words, pass_bytes
    )
    result = col(result_name).withField(
        "contaminated", _is_contaminated(col(result_name), min_hit_percent)
    )
    return with_struct_fields(searched_df, result).drop(result_name)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    pass_bytes: int = MAX_BYTES_PER_PASS,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the columns unchanged."""
    searched_df, result_name = _with_benchmark_hits(
        docs, benchmark, window_words, pass_bytes
    )
    return searched_df.filter(
        ~_is_contaminated(col(result_name), min_hit_percent)
    ).drop(result_name)


def _is_contaminated(result: Column, min_hit_percent: int) -> Column:
    return (result["n_hit"] > 0) & (
        100 * result["n_hit"] >= min_hit_percent * result["n_words"]
    )


def _with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, pass_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark hits and return the DataFrame and that column's name."""
    result_name = unique_column_name(docs, "_found")
    docs = docs.withColumn(result_name, lit(None).cast(f"struct<{_RESULT_SCHEMA}>"))
    for pass_idx, items in enumerate(_blocks(benchmark, pass_bytes)):
        search_udf = make_text_udf(WindowSearch(items, window_words), _RESULT_SCHEMA)
        docs = checkpointed(docs) if pass_idx else docs
        docs = docs.withColumn(
            result_name, search_udf(sanitize_text("text"), col(result_name))
        )
    return docs, result_name


def _blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[list[BenchmarkItem]]:
    """Yield the distinct benchmark items in chunks of up to ``max_bytes``.

    Always yields at least one chunk. Only a single-item chunk can exceed the limit.
    """
    items_df = benchmark.select(
        sanitize_text("item_id"), sanitize_text("text")
    ).distinct()
    chunk, chunk_size = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_size = len(item_id) + len(text.encode())
        if chunk and chunk_size + item_size > max_bytes:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append((item_id, text))
        chunk_size += item_size
    yield chunk


class _WindowIndex:
    """Index of benchmark windows of one length, mapping each distinct window to its items."""

    def __init__(self, words: Words, items: np.ndarray, length: int) -> None:
        item_idx, offsets = expand(words.counts()[items] - length + 1)
        self.matcher = WuManber(
            words, words.word_bounds[items[item_idx]] + offsets, length
        )
        order = np.argsort(self.matcher.pattern_of)
        self._patterns = self.matcher.pattern_of[order]
        self._items = items[item_idx][order]

    def items_of(self, patterns: np.ndarray) -> np.ndarray:
        patterns = np.unique(patterns)
        starts = np.searchsorted(self._patterns, patterns)
        pattern_idx, offsets = expand(
            np.searchsorted(self._patterns, patterns, "right") - starts
        )
        return np.unique(self._items[starts[pattern_idx] + offsets])


class WindowSearch:
    """Search text batches for benchmark windows and merge in the hits from previous passes.

    Each window length has its own index, so a short item does not reduce the Wu-Manber shift
    distance for all other items.
    """

    def __init__(self, items: list[BenchmarkItem], window_words: int) -> None:
        self._ids = [item_id for item_id, _ in items]
        self._texts = pa.array([text for _, text in items], pa.string())
        self._window_words = window_words
        self._tables: list[_WindowIndex] | None = None

    def __call__(self, texts: pa.Array, previous_results: pa.Array) -> tuple:
        words = split_words(texts)
        covered = np.zeros(len(words.starts), bool)
        ids_by_row: dict[int, set[str]] = defaultdict(set)
        for index in self._windows():
            starts, patterns = index.matcher.search(words)
            for offset in range(index.matcher.length):
                covered[starts + offset] = True
            match_rows = np.searchsorted(words.word_bounds, starts, "right") - 1
            for row in np.unique(match_rows).tolist():
                ids_by_row[row].update(
                    self._ids[i] for i in index.items_of(patterns[match_rows == row])
                )
        for row in np.flatnonzero(
            pc.struct_field(previous_results, "n_hit").fill_null(0)
        ).tolist():
            previous = previous_results[row].as_py()
            ids_by_row[row].update(previous["item_ids"])
            for hit in previous["hits"]:
                covered[words.word_bounds[row] :][
                    hit["first_word"] : hit["end_word"]
                ] = True

        rows = range(len(texts))
        hits = [
            _find_covered_spans(words, covered, row) if row in ids_by_row else []
            for row in rows
        ]
        n_hit = [sum(end - start for start, end, _, _ in spans) for spans in hits]
        return (
            words.counts(),
            n_hit,
            [sorted(ids_by_row.get(row, ())) for row in rows],
            hits,
        )

    def _windows(self) -> list[_WindowIndex]:
        if self._tables is None:
            words = split_words(self._texts)
            lengths = np.minimum(words.counts(), self._window_words)
            self._tables = [
                _WindowIndex(words, np.flatnonzero(lengths == length), length)
                for length in np.unique(lengths[lengths > 0]).tolist()
            ]
        return self._tables


def _find_covered_spans(
    words: Words, covered: np.ndarray, row: int
) -> list[tuple[int, int, int, int]]:
    """Return a row's covered spans as (first word, end word, start code point, end code point)."""
    first_word, end_word = words.word_bounds[row : row + 2]
    first_byte, end_byte = words.text_bounds[row : row + 2]
    edges = np.flatnonzero(
        np.diff(covered[first_word:end_word], prepend=False, append=False)
    )
    span_starts, span_ends = edges[::2], edges[1::2]
    char_offsets = (
        np.flatnonzero((words.data[first_byte:end_byte] & 0xC0) != 0x80) + first_byte
    )
    char_starts = np.searchsorted(char_offsets, words.starts[first_word + span_starts])
    char_ends = np.searchsorted(char_offsets, words.ends[first_word + span_ends - 1])
    return list(
        map(
            tuple,
            np.stack([span_starts, span_ends, char_starts, char_ends], axis=1).tolist(),
        )
    )
