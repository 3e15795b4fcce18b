"""Find credentials in texts with regular expressions behind an index of trigrams."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.columns import Carried

#: Texts that share one index: so many bytes together, or one longer text.
SEGMENT_BYTES = 1 << 20
#: Sets of strings larger than this are not spelled out.
_MOST_STRINGS = 64

#: All of a set of trigrams; one such set at least must occur in a text. Empty: nothing is known.
Query = list[frozenset[bytes]]


def _either(strings: Iterable[str]) -> Query:
    """What a text must hold to contain one of some strings."""
    needs = set()
    for s in strings:
        raw = s.lower().encode()
        if len(raw) < 3:
            return []
        needs.add(frozenset(raw[i : i + 3] for i in range(len(raw) - 2)))
    return [n for n in needs if not any(other < n for other in needs)]


def _strings(items: Sequence, needs: list[Query]) -> set[str] | None:
    """The strings that part of a pattern can match, or None if there are too many.

    Requirements found on the way are added to ``needs``.
    """
    exact, now = True, {""}

    def cut() -> None:
        nonlocal exact, now
        if query := _either(now):
            needs.append(query)
        exact, now = False, {""}

    for kind, value in items:
        found: set[str] | None = None
        if kind is op.LITERAL:
            found = {chr(value)}
        elif kind is op.IN and all(k in (op.LITERAL, op.RANGE) for k, _ in value):
            sizes = sum(1 if k is op.LITERAL else v[1] - v[0] + 1 for k, v in value)
            if sizes <= 8:
                found = {chr(c) for k, v in value for c in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))}
        elif kind is op.SUBPATTERN:
            found = _strings(value[3], needs)
        elif kind is op.BRANCH:
            inner = [([], branch) for branch in value[1]]
            sets = [_strings(branch, own) for own, branch in inner]
            if all(s is not None for s in sets):
                found = set().union(*sets)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, body = value
            own: list[Query] = []
            once = _strings(body, own)
            if least:
                needs += own
            if once is not None and most == 1:
                found = once if least else once | {""}
            elif once is not None and least and len(now) * len(once) <= _MOST_STRINGS:
                # The first copy follows what came before, the last one precedes what comes next.
                now = {a + b for a in now for b in once}
                cut()
                now = once
                continue
        elif kind is op.AT:
            continue
        if found is None or len(now) * len(found) > _MOST_STRINGS:
            cut()
            now = found if found is not None else {""}
        else:
            now = {a + b for a in now for b in found}
    if exact:
        return now
    cut()
    return None


def trigram_query(pattern: re.Pattern) -> list[Query]:
    """The trigrams, in lower case, that every match of a pattern holds: all of the queries must be met.

    Empty if the pattern has no mandatory trigram.
    """
    if pattern.flags & re.IGNORECASE and not pattern.flags & re.ASCII:
        return []  # such a pattern also matches letters that don't lower to ASCII
    needs: list[Query] = []
    strings = _strings(parser.parse(pattern.pattern, pattern.flags), needs)
    if strings is not None and (query := _either(strings)):
        needs.append(query)
    return needs


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    SecretRule("access", re.compile(r"AKIA[A-Z0-9]+", re.ASCII), 0, 16),
    SecretRule("hex", re.compile(r"[0-9a-f]+", re.ASCII), 0, 32),
)
MORE_RULES = (
    SecretRule("github", re.compile(r"gh[oprsu]_[A-Za-z0-9]{36,}", re.ASCII)),
    SecretRule("slack", re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}", re.ASCII)),
    SecretRule("jwt", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", re.ASCII)),
    SecretRule("private_key", re.compile(r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----", re.ASCII)),
)


class Scanner:
    """Scans texts for all rules, a segment at a time."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = [(rule, trigram_query(rule.pattern)) for rule in rules]
        wanted = sorted({gram for _, queries in self._rules for query in queries for needs in query for gram in needs})
        self._number = {gram: i for i, gram in enumerate(wanted)}
        self._slot = np.zeros(1 << 24, np.uint16)
        for gram, i in self._number.items():
            self._slot[int.from_bytes(gram, "little")] = i + 1

    def _postings(self, texts: Sequence[str]) -> list[set[int]]:
        """For each trigram that a rule asks for, the texts that hold it."""
        raw = [t.encode().lower() for t in texts]
        ends = np.cumsum([len(r) + 1 for r in raw])
        joined = np.frombuffer(b"\0".join(raw) + b"\0\0", np.uint8).astype(np.uint32)
        slots = self._slot[joined[:-2] | joined[1:-1] << 8 | joined[2:] << 16]
        at = np.flatnonzero(slots)
        pairs = np.unique(slots[at].astype(np.int64) * len(texts) + np.searchsorted(ends, at, "right"))
        postings: list[set[int]] = [set() for _ in self._number]
        for pair in pairs.tolist():
            postings[pair // len(texts) - 1].add(pair % len(texts))
        return postings

    def segment(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        """The secrets of each text as (kind, start, end), by start, then in the order of the rules."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        postings = self._postings(texts)
        for k, (rule, queries) in enumerate(self._rules):
            candidates = set(range(len(texts)))
            for query in queries:
                candidates &= set().union(*(set.intersection(*(postings[self._number[g]] for g in needs)) for needs in query))
            for i in candidates:
                for match in rule.pattern.finditer(texts[i]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.least:
                        found[i].append((match.start(), k, match.end()))
        return [[(self._rules[k][0].kind, start, end) for start, k, end in sorted(spans)] for spans in found]

    def scan(self, texts: Iterable[str | None]) -> Iterator[list[tuple[str, int, int]]]:
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= SEGMENT_BYTES:
                yield from self.segment(some)
                some, size = [], 0
        if some:
            yield from self.segment(some)


def find_secrets(docs: DataFrame, text_column: str = "text", rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Every input row with ``secrets``: an array of ``kind``, ``start`` and ``end`` (in code points, end exclusive).

    Matches of one rule don't overlap, those of different rules may. Every
    rule's trigram query picks the texts that its expression then searches
    whole; a rule without mandatory trigrams searches all. Null texts are empty.
    An input column ``secrets`` is replaced.
    """
    source = Carried(docs, text_column)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(rules)
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in scanner.scan(texts)], dtype=object)

    return source.restore(source.df.withColumn("secrets", found(F.col(source.at[text_column]))), {"secrets": F.col("secrets")})
