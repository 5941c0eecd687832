"""Which trigrams a text must hold for a regular expression to match it."""

from __future__ import annotations

import re
from itertools import product

# Alternatives that a query keeps; beyond them it gets weaker, never wrong.
MOST = 64

Query = frozenset[frozenset[str]]


def _shortest(alternatives: set[frozenset[str]]) -> Query:
    return frozenset(one for one in alternatives if not any(other < one for other in alternatives))


def _of_strings(strings: set[str]) -> Query:
    """Any of ``strings``: all trigrams of one of them."""
    return _shortest({frozenset(text[at:at + 3] for at in range(len(text) - 2)) for text in strings})


def _both(one: Query, other: Query) -> Query:
    joined = _shortest({a | b for a, b in product(one, other)})
    return joined if len(joined) <= MOST else min(one, other, key=len)


ANYTHING: Query = frozenset([frozenset()])


def _examine(nodes) -> tuple[set[str] | None, Query]:
    """The strings that ``nodes`` can match, if they are few, and the query that holds for all matches."""
    query, strings, finite = ANYTHING, {""}, True
    for kind, value in nodes:
        name, found, needed = str(kind), None, ANYTHING
        if name == "LITERAL":
            found = {chr(value).lower()}
        elif name == "SUBPATTERN":
            found, needed = _examine(value[3])
        elif name == "BRANCH":
            parts = [_examine(part) for part in value[1]]
            needed = _shortest({one for _, part in parts for one in part})
            if all(part is not None for part, _ in parts):
                found = set().union(*(part for part, _ in parts))
        elif name == "IN" and all(str(part) == "LITERAL" for part, _ in value):
            found = {chr(code).lower() for _, code in value}
        elif name == "MAX_REPEAT" and value[0] <= 1:
            inner, once = _examine(value[2])
            needed = once if value[0] else ANYTHING
            if value[1] == 1 and inner is not None:
                found = inner | ({""} if value[0] == 0 else set())
        elif name == "MAX_REPEAT":
            needed = _examine(value[2])[1]
        if found is not None and len(found) * len(strings) <= MOST:
            strings = {a + b for a, b in product(strings, found)}
            continue
        query, strings, finite = _both(_both(query, _of_strings(strings)), needed), {""}, False
    return (strings if finite else None), _both(query, _of_strings(strings))


def trigram_query(pattern: str) -> Query:
    """Sets of lower-case trigrams; a text that ``pattern`` matches has all those of at least one set.

    An empty set means that the pattern has no mandatory trigram.
    """
    return _examine(re._parser.parse(pattern))[1]
