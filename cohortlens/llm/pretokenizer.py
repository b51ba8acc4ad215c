r"""Vectorized pre-tokenization: splits texts into the pieces that byte-level BPE encodes.

The pieces are the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a character class, which encodes the limited lookahead that the pattern needs.
Each class defines a transition function of a small finite automaton. Function composition is
associative, so a parallel prefix scan yields the state at every position. That state and the next
class determine whether a new piece starts.
"""

from __future__ import annotations

import unicodedata

import numpy as np

LETTER, NUMBER, OTHER, BLANK, LEADING_SPACE, LAST_BLANK, SHORT_SUFFIX, LONG_SUFFIX = (
    range(8)
)
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)

# The automaton's state after a code point of each class starts a piece.
_START_STATES = (
    LETTERS,
    NUMBERS,
    OTHERS,
    BLANKS,
    AFTER_SPACE,
    CLOSED,
    ONE_MORE,
    TWO_MORE,
)

# Suffixes that form a separate piece together with a preceding apostrophe.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and numbers added in Unicode 16, which are missing from unicodedata before Python 3.14.
_NEW_IN_UNICODE_16 = {
    LETTER: """
        1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
        1138B-1138B 1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0
        13460-143FA 16100-1611D 16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0
    """,
    NUMBER: "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
_UNCLASSIFIED = 255


def _classify_char(character: str) -> int:
    if character in "\t\n\v\f\r\x85":
        return BLANK
    return {"L": LETTER, "N": NUMBER, "Z": BLANK}.get(
        unicodedata.category(character)[0], OTHER
    )


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if state in (ONE_MORE, TWO_MORE) and char_class == LETTER:
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if state in (OTHERS, AFTER_SPACE) and char_class in (
        OTHER,
        SHORT_SUFFIX,
        LONG_SUFFIX,
    ):
        return OTHERS, False
    joins_space = state == AFTER_SPACE and char_class in (LETTER, NUMBER)
    extends_run = (
        char_class in (LETTER, NUMBER, BLANK) and state == _START_STATES[char_class]
    )
    return _START_STATES[char_class], not (joins_space or extends_run)


class PreTokenizer:
    """Splits texts using a character class table and an automaton with indexed transitions."""

    def __init__(self) -> None:
        transitions = np.array(
            [
                [_transition(state, char_class) for state in range(8)]
                for char_class in range(8)
            ]
        )
        self._opens = transitions[:, :, 1].astype(bool).ravel()

        # Start with one function per character class, then compute the closure under composition.
        functions = [tuple(row) for row in transitions[:, :, 0]]
        for first in functions:
            for second in functions[:8]:
                if (
                    composed := tuple(second[state] for state in first)
                ) not in functions:
                    functions.append(composed)
        function_ids = {function: index for index, function in enumerate(functions)}
        self._composed = np.array(
            [
                [function_ids[tuple(g[state] for state in f)] for g in functions]
                for f in functions
            ],
            np.uint16,
        )
        self._is_constant = np.array(
            [len(set(function)) == 1 for function in functions]
        )
        self._from_closed = np.array(
            [function[CLOSED] for function in functions], np.uint8
        )
        self._classes: np.ndarray | None = None

    def piece_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets where pieces start, in UTF-8 texts delimited by ``bounds``."""
        offsets = np.flatnonzero((data & 0xC0) != 0x80)
        if not len(offsets):
            return offsets
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        text_bounds = np.unique(np.searchsorted(offsets, bounds))
        classes = self._classify(code_points, text_bounds)
        prev_states = np.roll(self._scan(classes, text_bounds[:-1]), 1)
        prev_states[text_bounds[:-1]] = CLOSED
        return offsets[self._opens.take(classes * np.uint8(8) + prev_states)]

    def _look_up(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's class without lookahead, from a lazily populated table."""
        if self._classes is None:
            self._classes = np.full(0x110000, _UNCLASSIFIED, np.uint8)
            for char_class, ranges in _NEW_IN_UNICODE_16.items():
                for first, last in (span.split("-") for span in ranges.split()):
                    self._classes[int(first, 16) : int(last, 16) + 1] = char_class
        classes = self._classes.take(code_points)
        unclassified = np.flatnonzero(classes == _UNCLASSIFIED)
        for code_point in np.unique(code_points[unclassified]).tolist():
            self._classes[code_point] = _classify_char(chr(code_point))
        classes[unclassified] = self._classes[code_points[unclassified]]
        return classes

    def _classify(self, code_points: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return each code point's class, with lookahead limited to the end of its text."""
        classes = self._look_up(code_points)
        is_blank = classes == BLANK
        ends_run = is_blank & ~np.roll(is_blank, -1)
        ends_run[text_bounds[1:] - 1] = False
        run_ends = np.flatnonzero(ends_run)
        classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), LEADING_SPACE, LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            text_bounds[np.searchsorted(text_bounds, apostrophes, "right")]
            - apostrophes
            - 1
        )
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes[remaining_chars >= len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = SHORT_SUFFIX if len(suffix) == 1 else LONG_SUFFIX
        return classes

    def _scan(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each code point, doubling until earlier input has no effect."""
        functions = classes.astype(np.uint16)
        # LAST_BLANK maps every state to CLOSED, so prepending it resets the state at each text start.
        functions[text_starts] = self._composed[LAST_BLANK, functions[text_starts]]
        stride = 1
        num_functions = np.uint16(len(self._composed))
        while not self._is_constant.take(functions).all():
            functions[stride:] = self._composed.take(
                functions[:-stride] * num_functions + functions[stride:]
            )
            stride *= 2
        return self._from_closed.take(functions)
