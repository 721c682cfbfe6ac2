"""A trigram inverted index over a block of texts, and translation of regexes to index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries both
fold ASCII case, so a query may return false positives but never false negatives.
"""

import itertools
import re
from collections.abc import Iterable
from functools import reduce
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txguard.llm import arrays

_MAX_ALTERNATIVES = 64
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


class Query(NamedTuple):
    """An AND (if ``needs_all``) or an OR of ``parts``, each a trigram or a subquery."""

    needs_all: bool
    parts: tuple["bytes | Query", ...]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *({p} if isinstance(p, bytes) else p.trigrams() for p in self.parts)
        )


FULL_SCAN = Query(True, ())


def regex_to_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches ``pattern`` under ``re.ASCII``."""
    strings, query = _analyze_sequence(_parser.parse(pattern, re.ASCII))
    return query if strings is None else _strings_to_query(strings)


def _and_query(parts: Iterable[bytes | Query]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != FULL_SCAN))
    )


def _or_query(queries: list[Query]) -> Query:
    return FULL_SCAN if FULL_SCAN in queries else Query(False, tuple(queries))


def _strings_to_query(strings: set[bytes]) -> Query:
    return _or_query(
        [_and_query(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)]
    )


def _analyze_sequence(items: Iterable) -> tuple[set[bytes] | None, Query]:
    """Return the set of strings the items can match if it is small, otherwise None and a query."""
    current, required, is_exact = {b""}, [], True
    for opcode, argument in items:
        strings, query = _analyze_item(opcode, argument)
        if strings is not None and len(current) * len(strings) <= _MAX_ALTERNATIVES:
            current = {a + b for a, b in itertools.product(current, strings)}
        else:
            required += [_strings_to_query(current), query]
            current, is_exact = strings or {b""}, False
    return (
        (current, FULL_SCAN)
        if is_exact
        else (None, _and_query([*required, _strings_to_query(current)]))
    )


def _analyze_item(opcode, argument) -> tuple[set[bytes] | None, Query]:
    if opcode is syntax.LITERAL:
        return {chr(argument).encode(errors="surrogatepass").lower()}, FULL_SCAN
    if opcode is syntax.IN and all(kind is syntax.LITERAL for kind, _ in argument):
        return (
            set().union(*(_analyze_item(*member)[0] for member in argument)),
            FULL_SCAN,
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}, FULL_SCAN
    if opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in argument[1]]
        if all(strings is not None for strings, _ in branches):
            return set().union(*(strings for strings, _ in branches)), FULL_SCAN
        return None, _or_query(
            [
                q if strings is None else _strings_to_query(strings)
                for strings, q in branches
            ]
        )
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        strings, query = _analyze_sequence(body)
        if (min_repeats, max_repeats) == (0, 1) and strings is not None:
            return strings | {b""}, FULL_SCAN
        if min_repeats:
            return None, query if strings is None else _strings_to_query(strings)
    return None, FULL_SCAN


class TrigramIndex:
    """Maps each of ``trigrams`` to a sorted posting list of the texts that contain it."""

    def __init__(self, trigrams: set[bytes]) -> None:
        self._numbers = {
            trigram: trigram_id
            for trigram_id, trigram in enumerate(sorted(trigrams), 1)
        }
        self._number_of_code = np.zeros(1 << 24, np.min_scalar_type(len(trigrams)))
        for trigram, trigram_id in self._numbers.items():
            self._number_of_code[int.from_bytes(trigram)] = trigram_id
        self.load(pa.array([], pa.string()))

    def load(self, texts: pa.Array) -> None:
        """Index ``texts``, replacing any existing postings."""
        data, offsets = arrays.get_utf8_bytes(pc.ascii_lower(texts))
        codes = data.astype(np.int32)
        for step in (1, 2):
            codes = codes << 8 | arrays.shift_within_segments(data, offsets, step)
        trigram_ids = self._number_of_code[codes]
        hits = np.flatnonzero(trigram_ids)
        rows = np.searchsorted(offsets, hits, "right") - 1
        self._postings = np.unique(trigram_ids[hits].astype(np.int64) << 32 | rows)
        self._size = len(texts)

    def search(self, query: Query | bytes) -> np.ndarray:
        if isinstance(query, bytes):
            lower_bound = self._numbers[query] << 32
            start, stop = np.searchsorted(
                self._postings, [lower_bound, lower_bound + (1 << 32)]
            )
            return self._postings[start:stop] - lower_bound
        if not query.needs_all:
            return reduce(np.union1d, map(self.search, query.parts))
        rows = np.arange(self._size)
        for part in query.parts:
            if len(rows):
                rows = np.intersect1d(rows, self.search(part), assume_unique=True)
        return rows
