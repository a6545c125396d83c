"""URL filters: many wildcard rules at once, by a bit-parallel automaton.

Rules are globs over the canonical URL, host and path in one string. In a glob
``*`` stands for any characters but ``/`` and ``**`` for any characters. Every
character of every glob is one bit in a few 64-bit words; one shift, two masks
and an or advance all globs by one character of the URL (Shift-And), and NumPy
does so for a whole batch of URLs at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickerlake.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> list[str]:
        return [f"{self.host}{self.path}**", f"*.{self.host}{self.path}**"]


SITE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Globs that block a URL which no rule decides: hosts that sell pills, bets or links.
BLOCKED_GLOBS = ("*cheap-pills**", "*casino**", "*free-bets**", "*spam-farm**", "*link-farm**")


#: Rules that a table may hold; they go to every task.
MOST_RULES = 100_000
#: Bytes that the automaton's states may take at once.
STATE_BYTES = 1 << 26


def _listed(table: DataFrame) -> list[Row]:
    rows = table.distinct().limit(MOST_RULES + 1).collect()
    if len(rows) > MOST_RULES:
        raise ValueError(f"over {MOST_RULES} rules")
    return sorted(rows)


def site_rules(table: DataFrame) -> list[Rule]:
    """The rules of a table with ``verdict`` (allow or block), ``host`` and ``path``, by default ``/``; those that allow come first.

    Rows without a host or with another verdict are left out.
    """
    rules = table.where("host is not null and verdict in ('allow', 'block')")
    return [Rule(*row) for row in _listed(rules.select("verdict", "host", F.coalesce("path", F.lit("/"))))]


def blocked_globs(table: DataFrame) -> list[str]:
    """The column ``glob`` of a table of globs to block, without nulls and empty ones."""
    return [row.glob for row in _listed(table.select("glob").where("glob <> ''"))]


class GlobAutomaton:
    """All globs as one automaton over the bytes of a URL.

    State i of a glob stands for its first i characters read. A state before a
    star also stays where it is, on the characters that the star allows.
    """

    def __init__(self, globs: Sequence[str]):
        states: list[tuple[int, int]] = []  # the byte that enters a state (-1: none), and its star (0, 1 or 2)
        first, last = [], []
        for glob in globs:
            first.append(len(states))
            states.append((-1, 0))
            raw, i = glob.encode(), 0
            while i < len(raw):
                if raw[i : i + 1] == b"*":
                    wide = raw[i : i + 2] == b"**"
                    states[-1] = (states[-1][0], max(states[-1][1], 1 + wide))
                    i += 1 + wide
                else:
                    states.append((raw[i], 0))
                    i += 1
            last.append(len(states) - 1)
        self.words = len(states) // 64 + 1
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.final = [(s // 64, np.uint64(s % 64)) for s in last]
        for state in first:
            self.start[state // 64] |= np.uint64(1 << state % 64)
        for state, (byte, star) in enumerate(states):
            bit = np.uint64(1 << state % 64)
            if byte >= 0:
                self.enter[byte, state // 64] |= bit
            if star:
                self.stay[:, state // 64] |= bit
            if star == 1:
                self.stay[ord("/"), state // 64] &= ~bit

    def match(self, urls: list[bytes]) -> np.ndarray:
        """A row for each URL and a column for each glob: does the glob fit the whole URL?"""
        sizes = np.array([len(u) for u in urls], np.int64)
        order = np.argsort(-sizes, kind="stable")
        sizes, starts = sizes[order], (np.cumsum(sizes) - sizes)[order]
        text = np.frombuffer(b"".join(urls), np.uint8)
        active = np.repeat(self.start[None], len(urls), axis=0)
        for i in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(-sizes, -i, "left"))  # URLs longer than i come first
            byte, now = text[starts[:n] + i], active[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:n] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = np.empty((len(urls), len(self.final)), bool)
        for k, (word, bit) in enumerate(self.final):
            found[order, k] = (active[:, word] >> bit) & np.uint64(1)
        return found


@lru_cache(maxsize=8)
def _automaton(globs: tuple[str, ...]) -> GlobAutomaton:
    return GlobAutomaton(globs)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, key: str, url: str, rules: Sequence[Rule] = SITE_RULES, blocked: Sequence[str] = BLOCKED_GLOBS
) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    The longest rule that fits decides, the first of several as long. Without
    one, ``rule`` is null and the URL is blocked if a glob of ``blocked`` fits
    it, else allowed. A null URL or one without ``://`` has an empty host and
    path, which only a glob of stars fits. Other columns are left out; repeated
    rows are judged one by one.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    globs = tuple(g for r in ranked for g in r.globs) + tuple(blocked)
    parts = pages.select(F.col(key).alias(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([r.name for r in ranked] + [None], object)
        verdicts = np.array([r.verdict for r in ranked] + [None], object)
        automaton = _automaton(globs)
        step = max(1, STATE_BYTES // (88 * automaton.words))  # three masks and up to 64 answers for each word
        for batch in (batch.slice(at, step) for batch in batches for at in range(0, batch.num_rows, step)):
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            fits = automaton.match([(h + p).encode() for h, p in zip(hosts, paths, strict=True)])
            by_rule = fits[:, : 2 * len(ranked)].reshape(len(hosts), len(ranked), 2).any(axis=2)
            found = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1) if ranked else 0, len(ranked))
            other = np.where(fits[:, 2 * len(ranked) :].any(axis=1), "block", "allow")
            verdict = np.where(found < len(ranked), verdicts[found], other)
            columns = [*batch.columns, pa.array(names[found], pa.string()), pa.array(verdict, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "host", "path", "rule", "verdict"])

    kind = parts.schema[0].dataType.simpleString()
    return parts.mapInArrow(judged, f"`{key}` {kind}, host string, path string, rule string, verdict string")


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, folder, "pages"), "page_id", "url")
