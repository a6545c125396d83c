"""Stretches of a text that say the same few words over and over.

A suffix automaton holds all stretches of words of a text; its suffix links
form a tree, in which the path from a prefix to the root stands for all that
end there. Going through the text, each word's path is given its own position,
as in a link-cut tree: every segment of it still bears the position where those
words ended last. Where that is no further back than the segment's words are
long, they repeat at this distance, and the first and the last such place bound
a run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.shingles import chunks

#: Words that a run has at least, and how often at least it says its period.
LEAST_WORDS, LEAST_TIMES = 6, 4


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links and longest lengths by state, from 1, and the state of every prefix. 0 is no state."""
    moves, link, longest, ends, last = [{}, {}], [0, 0], [0, 0], [], 1
    for n, word in enumerate(words, 1):
        new = len(moves)
        moves.append({})
        link.append(1)
        longest.append(n)
        state = last
        while state and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state:
            target = moves[state][word]
            if longest[target] > longest[state] + 1:  # split off the words that also end here
                split = len(moves)
                moves.append(moves[target].copy())
                link.append(link[target])
                longest.append(longest[state] + 1)
                link[target] = split
                while state and moves[state].get(word) == target:
                    moves[state][word] = split
                    state = link[state]
                target = split
            link[new] = target
        ends.append(new)
        last = new
    return link, longest, ends


class LastEnds:
    """When each path to the root was last visited, segment by segment: a link-cut tree over the suffix links.

    What was visited together forms a splay tree by depth, whose root alone bears the time.
    """

    def __init__(self, link: list[int]):
        self.up, self.higher, self.deeper, self.seen = link, [0] * len(link), [0] * len(link), [0] * len(link)

    def turn(self, x: int) -> None:
        """Let ``x`` and the node over it in its splay tree change places."""
        up, higher, deeper = self.up, self.higher, self.deeper
        y = up[x]
        z = up[x] = up[y]
        up[y] = x
        if higher[y] == x:
            higher[y] = child = deeper[x]
            deeper[x] = y
        else:
            deeper[y] = child = higher[x]
            higher[x] = y
        if child:
            up[child] = y
        if higher[z] == y:
            higher[z] = x
        elif deeper[z] == y:
            deeper[z] = x
        else:
            self.seen[x] = self.seen[y]

    def lift(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, higher, deeper, turn = self.up, self.higher, self.deeper, self.turn
        while higher[y := up[x]] == x or deeper[y] == x:
            if higher[z := up[y]] == y or deeper[z] == y:
                turn(y if (higher[z] == y) == (higher[y] == x) else x)
            turn(x)

    def visit(self, x: int, now: int) -> Iterator[tuple[int, int]]:
        """Give the path from ``x`` to the root the time ``now``; yields each segment's deepest node and its time before."""
        joined = 0
        while x:
            self.lift(x)
            yield x, self.seen[x]
            self.seen[self.deeper[x]] = self.seen[x]
            self.deeper[x] = joined
            joined, x = x, self.up[x]
        self.seen[joined] = now


def repetitions(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs that say their shortest period at least twice: start, length and period, in order."""
    link, longest, ends = suffix_tree(words)
    paths, last = LastEnds(link), {}
    for now, state in enumerate(ends, 1):
        for node, before in paths.visit(state, now):
            if before and now - before <= longest[node]:
                last[before - longest[node], now - before] = now
    return sorted((start, end - start, period) for (start, period), end in last.items())


def repetitive_parts(words: np.ndarray, text: np.ndarray, least_words: int, least_times: int) -> list[np.ndarray]:
    """The places of ``words``, in stretches, that can lie in a run of so many words and times; ``text`` tells texts apart.

    Every word of such a run occurs in it as often as its period, so rarer words
    cut a text into parts, in which others may be rare in turn.
    """
    at, part, before = np.arange(len(words)), text, len(words) + 1
    while 0 < len(at) < before - before // 50:
        before = len(at)
        _, number, times = np.unique(part * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        often = times[number] >= least_times
        at, part = at[often], part[often]
        part = np.cumsum((np.diff(at, prepend=-2) > 1) | (np.diff(part, prepend=-1) != 0))
        long = np.bincount(part)[part] >= least_words
        at, part = at[long], part[long]
    return np.split(at, np.flatnonzero(np.diff(part)) + 1) if len(at) else []


def periodic_runs(
    texts: DataFrame, text: str, keep: list[str], least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES
) -> DataFrame:
    """Columns ``keep`` of every row in ``record``, the ``runs`` of its whole text, and the text without their repeats.

    A run is a stretch of words that repeats its first ``period`` words, the
    fewest possible, ``least_times`` times or more, the last time perhaps in part, and that can't be
    extended. It has ``start``, the number of its first word from 0, ``length``
    and ``period``; runs are in this order and may overlap. ``collapsed`` holds,
    joined by one space, all words but those that some run repeats. Null texts
    have no words. Rows are treated one by one, whatever they share.
    """
    record = texts.select(F.struct(*keep).alias("record")).schema["record"]
    fields = ("start", "length", "period")
    run = T.StructType([T.StructField(f, T.LongType()) for f in fields])
    schema = T.StructType([record, T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.BinaryType())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(f, pa.int64()) for f in fields]))
        for batch in chunks(batches, 1):
            words = [(t or b"").split() for t in batch.column(1).to_pylist()]
            runs: list[list[tuple]] = [[] for _ in words]
            sizes = np.array([len(w) for w in words])
            starts = np.cumsum(sizes) - sizes
            numbers = defaultdict(count().__next__)
            flat = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
            doc = np.repeat(np.arange(len(words)), sizes)
            for part in repetitive_parts(flat, doc, least_words, least_times):
                i = doc[part[0]]
                for start, length, period in repetitions(flat[part].tolist()):
                    if length >= max(least_words, least_times * period):
                        runs[i].append((int(part[0] - starts[i]) + start, length, period))
            for i in (i for i, r in enumerate(runs) if r):
                kept = np.ones(len(words[i]), bool)
                for start, length, period in runs[i]:
                    kept[start + period : start + length] = False
                words[i] = [w for w, k in zip(words[i], kept.tolist(), strict=True) if k]
            runs = [[dict(zip(fields, r, strict=True)) for r in rs] for rs in runs]
            columns = [batch.column(0), pa.array(runs, kind), pa.array([b" ".join(w) for w in words], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = texts.select(F.struct(*keep).alias("record"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(found, schema).withColumn("collapsed", F.col("collapsed").cast("string"))
