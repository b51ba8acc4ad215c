"""Lexer that extracts constant assignments from source code and configuration.

A single lexer handles all languages, since documents embed snippets without naming the language.
It recognizes:

* ``name = value`` with ``=``, ``:=``, ``=>``, ``:``, ``?=`` or ``+=``, and an optional type;
* quoted names, as in ``"name": value`` and ``settings["name"] = value``;
* ``call("name", "value")``, ``--name value``, ``<name>value</name>`` and ``//user:password@``;
* the directives ``#define``, ``ENV`` and ``setenv``, and setters such as ``setName("value")``;
* records whose ``value`` field follows a ``name`` or ``key`` field, in YAML, JSON or XML;
* any of the above nested inside a value, as in a connection string.

A value is a bare word, a YAML block scalar, or strings and names concatenated with ``+``, ``.``,
``||`` or by adjacency. References to known constants are resolved, including ``$name``, ``${name}``
and ``{name}`` interpolation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

_STRING = r"""
    (?<![\w\\])[rbfuRBFU]{0,2}(?P<quote>\"\"\"|'''|["'`])
    (?P<content>(?<=\"\"\"|''')(?s:.*?)|(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)
"""
_NAME = r"[A-Za-z_][\w.-]*+"

_TOKEN = re.compile(
    rf"""
    {_STRING}
    | ://[^\s/:@]*+:(?P<password>[^\s/@]++)@
    | <(?P<element>{_NAME})>\s*+(?P<inner>[^\s<>]++)\s*+</[\w.-]*+>?
    | (?:--|(?:\#define|ENV|setenv)[ \t]++)(?P<option>{_NAME})[ \t]++(?![-=:])
    | (?P<name>{_NAME})
    """,
    re.VERBOSE,
)
_OPERATOR = re.compile(
    r"\]?[ \t]*+(?::[ ]?[A-Za-z&][\w.<>\[\]]*+[ ]=|(?P<append>[+.]=)|:=|=>|\?=|=(?!=)|:(?![:/]))"
    r"[ \t]*+(?:(?:Basic|Bearer)[ ])?"
)
_SECOND_ARGUMENT = re.compile(r"""[ ]*+,[ ]*+(?=["'])""")
_SETTER = re.compile(r"(?:set|with)[A-Z_]")
_ONLY_ARGUMENT = re.compile(r"""(?=\((?:"[^"\n]*+"|'[^'\n]*+'|[\w.]++)\))""")
_FIELD_SEPARATOR = re.compile(r"[\s,]*+")
_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?[ ]*+\r?\n(?P<indent>[ ]++)(?P<lines>[^\r\n]++(?:\r?\n(?P=indent)[^\r\n]*+)*+)"
)
_TERM = re.compile(
    rf"""{_STRING} | (?P<bare>(?:\$\{{\w++\}}|[^\s,;&"'`<>()\[\]{{}}\\])++)(?![(\[])""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?(?=[\s$"'])|\|\||\\\n)\s*+|[ \t]++(?=["'])"""
)
_BRACKETED_CONCAT_OPERATOR = re.compile(r"""\s*+\+\s*+|\s++(?=[rbf]?["'])""")
_OPEN_PAREN = re.compile(r"\(\s*+")
_REFERENCE = re.compile(r"[$#]?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")

# Recursion limit for assignments nested in values. Keeps lexing linear in the text length.
_MAX_NESTING_DEPTH = 3


@dataclass(frozen=True, eq=False)
class Constant:
    """A literal at ``span``, or the concatenation of ``parts``.

    The value is never materialized, since ``a = a + a`` would double its size on every line.
    """

    length: float
    alphabet: frozenset[str]
    quoted: bool
    span: tuple[int, int] | None = None
    parts: tuple[Constant, ...] = ()

    def literals(self, visited: set[Constant]) -> Iterator[tuple[int, int]]:
        """Yield the literal spans, skipping constants in ``visited`` and updating it in place."""
        stack = [self]
        while stack:
            constant = stack.pop()
            if constant not in visited:
                visited.add(constant)
                stack += constant.parts
                if constant.span:
                    yield constant.span


def find_constant_assignments(
    text: str, ignore_pattern: re.Pattern[str]
) -> list[tuple[str, Constant]]:
    """Return all constant assignments, treating literals that match ``ignore_pattern`` as empty.

    Configuration may contain forward references, which are resolved in a second pass.
    """
    lexer = _Lexer(text, ignore_pattern)
    assignments = list(lexer.assignments(0, len(text), _MAX_NESTING_DEPTH))
    if lexer.unresolved & lexer.constants.keys():
        lexer.constants = {
            n: c for n, c in lexer.constants.items() if n in lexer.unresolved
        }
        assignments = list(lexer.assignments(0, len(text), _MAX_NESTING_DEPTH))
    return assignments


def _concat_constants(parts: Sequence[Constant]) -> Constant:
    if len(parts) == 1:
        return parts[0]
    return Constant(
        sum(part.length for part in parts),
        frozenset().union(*(part.alphabet for part in parts)),
        any(part.quoted for part in parts),
        parts=tuple(parts),
    )


class _Lexer:
    def __init__(self, text: str, ignore_pattern: re.Pattern[str]) -> None:
        self._text, self._ignored = text, ignore_pattern
        self.constants: dict[str, Constant] = {}
        self.unresolved: set[str] = set()

    def assignments(
        self, at: int, end: int, max_depth: int
    ) -> Iterator[tuple[str, Constant]]:
        record_key = ""
        while max_depth and (token := _TOKEN.search(self._text, at, end)):
            in_record = record_key and _FIELD_SEPARATOR.fullmatch(
                self._text, at, token.start()
            )
            name, parts, term_spans, at = self._statement(token, end)
            if in_record and name.lower() == "value":
                name = record_key
            is_key_field = parts and term_spans and name.lower() in ("name", "key")
            record_key = self._text[slice(*term_spans[-1])] if is_key_field else ""
            if parts:
                self.constants[name] = _concat_constants(parts)
                yield name, self.constants[name]
            elif name:
                self.constants.pop(name, None)
            for span in term_spans:
                yield from self.assignments(*span, max_depth - 1)

    def _statement(
        self, token: re.Match[str], end: int
    ) -> tuple[str, list[Constant], list, int]:
        """Parse a statement into its target name, value parts, spans to re-lex and end offset."""
        if token["password"] or token["element"]:
            span = token.span(token.lastgroup)
            value = self._interpolated(*span, quoted=True)
            return token["element"] or "url.password", value, [span], token.end()
        if token["option"]:
            return token["option"], *self._expression(token.end(), end)

        name = token["name"] or token["content"]
        token_spans = [token.span("content")] if token["quote"] else []
        if not (operator := self._operator(token, end)):
            return "", [], token_spans, token.end()
        parts, term_spans, value_end = self._expression(operator.end(), end)
        if operator.groupdict().get("append") and name in self.constants:
            parts.insert(0, self.constants[name])
        return name, parts, token_spans + term_spans, value_end

    def _operator(self, token: re.Match[str], end: int) -> re.Match[str] | None:
        """Match the operator or call syntax that assigns a value to ``token``, if any."""
        if operator := _OPERATOR.match(self._text, token.end(), end):
            return operator
        if token["quote"] and self._text.endswith("(", 0, token.start()):
            return _SECOND_ARGUMENT.match(self._text, token.end(), end)
        if token["name"] and _SETTER.match(token["name"].rpartition(".")[2]):
            return _ONLY_ARGUMENT.match(self._text, token.end(), end)
        return None

    def _expression(self, at: int, end: int) -> tuple[list[Constant], list, int]:
        if block := _BLOCK_SCALAR.match(self._text, at, end):
            block_span = block.span("lines")
            return (
                self._interpolated(*block_span, quoted=True),
                [block_span],
                block.end(),
            )
        open_paren = _OPEN_PAREN.match(self._text, at, end)
        concat_pattern, at = (
            (_BRACKETED_CONCAT_OPERATOR, open_paren.end())
            if open_paren
            else (_CONCAT_OPERATOR, at)
        )
        parts, term_spans = [], []
        while term := _TERM.match(self._text, at, end):
            term_spans.append(term.span("content" if term["quote"] else "bare"))
            if term["bare"] in self.constants:
                parts.append(self.constants[term["bare"]])
            else:
                parts += self._interpolated(*term_spans[-1], bool(term["quote"]))
            concat_match = concat_pattern.match(self._text, at := term.end(), end)
            if not concat_match or (term["bare"] and concat_match[0].isspace()):
                break
            at = concat_match.end()
        return parts, term_spans, at

    def _interpolated(self, start: int, end: int, quoted: bool) -> list[Constant]:
        """Split the text between two offsets into literals and resolved constant references."""
        parts = []
        for reference in _REFERENCE.finditer(self._text, start, end):
            name = reference[1] or reference[2]
            if name not in self.constants:
                self.unresolved.add(name)
                # Treat an unresolved $name as literal text unless it is the entire value.
                if reference[2] and reference.span() != (start, end):
                    continue
            parts += self._literal(start, reference.start(), quoted)
            parts += [self.constants[name]] if name in self.constants else []
            start = reference.end()
        return parts + self._literal(start, end, quoted)

    def _literal(self, start: int, end: int, quoted: bool) -> list[Constant]:
        value = self._text[start:end]
        if not value or self._ignored.search(value):
            return []
        return [Constant(float(len(value)), frozenset(value), quoted, (start, end))]
