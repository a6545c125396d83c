"""Finding secrets in texts: a trigram index picks the texts that a rule's pattern can match.

Every match of a pattern holds certain trigrams, such as those of ``token`` or
of ``secret``. They are derived from the pattern as a Boolean query. Each task
keeps, for the block of texts at hand, a list of texts for every trigram that
some query names; joining and intersecting these lists gives the candidates,
and only they are searched with the pattern. A pattern without such trigrams is
searched for in all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as parser  # the standard library's own parser, under this name since Python 3.11

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.shingles import chunks
from tickerlake.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern over UTF-8 bytes, and how long its group must be at least."""

    kind: str
    pattern: bytes
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", rb"AKIA[A-Z0-9]+", least=18),
    Rule("hex", rb"[0-9a-f]{16,}"),
)
#: Formats that issuers of keys publish, and logins in addresses.
KEY_RULES = (
    Rule("private_key", rb"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", rb"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", rb"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("login", rb"://[^\s:/@]{1,64}:[^\s:/@]{4,64}@[A-Za-z0-9]"),
)
RULES = BASE_RULES + KEY_RULES

#: Strings that one part of a pattern may stand for before it counts as anything.
MOST_STRINGS = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: All clauses must hold; a clause holds if all trigrams of one of its sets are there.
Query = list[frozenset[frozenset[bytes]]]


def _clause(strings: set[bytes]) -> Query:
    if min(map(len, strings)) < 3:
        return []
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return [frozenset(s for s in sets if not any(other < s for other in sets))]


def _needed(items) -> tuple[set[bytes] | None, Query]:
    """All strings that a parsed pattern matches, if few, in lower case; and what its matches must hold besides."""
    strings, query, whole = {b""}, [], True
    for kind, value in items:
        part, more = _needed_by(kind, value)
        query = query + more
        if part and len(strings) * len(part) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in part}
        else:
            query, strings, whole = query + _clause(strings), part or {b""}, False
    return (strings, query) if whole else (None, query + _clause(strings))


def _needed_by(kind, value) -> tuple[set[bytes] | None, Query]:
    """``_needed`` for one item; whatever is not listed here may match anything."""
    if kind is op.LITERAL:
        return {bytes([value]).lower()}, []
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {b""}, []
    if kind in (op.SUBPATTERN, op.ATOMIC_GROUP):
        return _needed(value[3] if kind is op.SUBPATTERN else value)
    if kind is op.IN and all(k in (op.LITERAL, op.RANGE) for k, _ in value):
        ends = [v if k is op.RANGE else (v, v) for k, v in value]
        chars = {bytes([c]).lower() for first, last in ends for c in range(first, last + 1)}
        return (chars if len(chars) <= MOST_STRINGS else None), []
    if kind is op.BRANCH:
        parts = [_needed(branch) for branch in value[1]]
        if all(strings for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), []
        clauses = [query + _clause(strings or {b""}) for strings, query in parts]
        return None, [frozenset().union(*(c[0] for c in clauses))] if all(clauses) else []
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, part = value
        strings, query = _needed(part)
        if least == 0:
            return ({b""} | strings if strings and most == 1 else None), []
        known, times = {b""}, 0
        while strings and times < least and len(known) * len(strings) <= MOST_STRINGS:
            known, times = {a + b for a in known for b in strings}, times + 1
        return (known, []) if times == most else (None, query + _clause(known))
    return None, []


def trigram_query(pattern: bytes) -> Query:
    """What every text that the pattern matches holds, in lower case; empty if nothing is certain."""
    strings, query = _needed(parser.parse(pattern))
    return query + _clause(strings) if strings else query


class TrigramIndex:
    """For each of the given trigrams, the texts that hold it, whatever the case of A-Z."""

    def __init__(self, trigrams: Sequence[bytes]):
        self.numbers = {t: i for i, t in enumerate(trigrams, 1)}
        self.table = np.zeros(1 << 24, np.uint16)
        for trigram, number in self.numbers.items():
            self.table[int.from_bytes(trigram, "big")] = number

    def fill(self, texts: list[bytes]) -> None:
        data = _LOWER[np.frombuffer(b"\xff\xff".join([*texts, b""]), np.uint8)].astype(np.uint32)  # 0xff is in no text
        found = self.table[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        at = np.flatnonzero(found)
        text = np.searchsorted(np.cumsum([len(t) + 2 for t in texts]), at, "right")
        pairs = np.unique(found[at].astype(np.int64) * len(texts) + text)
        self.postings = np.split(pairs % len(texts), np.searchsorted(pairs, np.arange(1, len(self.numbers) + 1) * len(texts)))[1:]
        self.all = np.arange(len(texts))

    def candidates(self, query: Query) -> np.ndarray:
        """The texts for which the query holds, in order."""

        def holding(trigrams: frozenset[bytes]) -> np.ndarray:
            lists = sorted((self.postings[self.numbers[t] - 1] for t in trigrams), key=len)
            return reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), lists)

        clauses = [reduce(np.union1d, map(holding, clause)) for clause in query]
        return reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), clauses, self.all)


def secret_spans(texts: DataFrame, text: str, keep: list[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Columns ``keep`` of every row in ``record``, and ``spans``, the secrets in its whole text.

    A span has its rule's ``kind``, ``start`` and ``end`` (exclusive), in code
    points. Spans of a kind don't overlap; all are in the order of their start,
    then of ``rules``. Null and empty texts have none. Rows are searched one by
    one, so repeated rows give equal results.
    """
    record = texts.select(F.struct(*keep).alias("record"))
    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long")
    schema = T.StructType([record.schema["record"], T.StructField("spans", T.ArrayType(span))])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(rule.pattern) for rule in rules]
        patterns = [re.compile(rule.pattern) for rule in rules]
        index = TrigramIndex(sorted({t for query in queries for clause in query for tri in clause for t in tri}))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in chunks(batches, 1):
            bodies = [t or b"" for t in batch.column(1).to_pylist()]
            index.fill(bodies)
            found: list[list[tuple]] = [[] for _ in bodies]
            for number, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
                for i in index.candidates(query):
                    for match in pattern.finditer(bodies[i]):
                        if len(match[rule.group]) >= rule.least:
                            found[i].append((match.start(), number, match.end()))
            spans = [_in_code_points(body, sorted(f), rules) if f else [] for body, f in zip(bodies, found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["record", "spans"])

    return texts.select(F.struct(*keep).alias("record"), F.col(text).cast("binary").alias("text")).mapInArrow(scanned, schema)


def _in_code_points(text: bytes, found: list[tuple], rules: Sequence[Rule]) -> list[dict]:
    """Spans of bytes, in order, as spans of characters."""
    spans, at, chars = [], 0, 0
    for start, number, end in found:
        chars, at = chars + len(text[at:start].decode()), start
        spans.append({"kind": rules[number].kind, "start": chars, "end": chars + len(text[start:end].decode())})
    return spans


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in all documents: how many of each base kind, where all lie, and a digest of the base kinds' places."""
    found = secret_spans(read_table(spark, folder, "documents"), "text", ["doc_id"])

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", *(span[c] for c in ("kind", "start", "end")))), ",")

    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.sha2(listed(of_kinds(*kinds)), 256).alias("base_sha256")
    return found.select("record.doc_id", *counts, base, listed(F.col("spans")).alias("spans"))
