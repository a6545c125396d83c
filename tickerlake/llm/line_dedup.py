"""Removing lines that repeat, exactly or nearly, what an earlier line says.

An exact set-similarity join: a line's tokens are its distinct words, in the
order of their rarity. Two similar lines share one of their first tokens
(prefix filter), are of similar size (length filter), and have enough tokens
left behind the shared one (positional filter). What passes is compared in
full, earliest line first, and one match is enough to remove the later line.

Many lines share a rare word by chance. So that their texts need not be
brought together, each line has a sketch of 128 bits, which tells most lines
apart that differ in too many words, and never two similar ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.shingles import (
    SIMILARITY,
    Rarity,
    chunks,
    count_shingles,
    described_sets,
    first_of_kind,
    likely_members,
    record_batch,
    shingle_sets,
    word_hashes,
)
from tickerlake.llm.store import numbered, saved
from tickerlake.sources.tables import read_table

#: Entries of lines by token that are compared at once, unless one token has more.
ENTRIES = 1 << 20
#: Earlier lines that are noted for each token of a line at first.
PARTNERS = 8


def sketches(tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two words of 64 bits for each set that isn't empty; every token flips one of the bits.

    Two sets differ in at least as many tokens as their sketches do in bits.
    """
    starts = (ends - np.diff(ends, prepend=0))[np.diff(ends, prepend=0) > 0]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = np.uint64(1) << (tokens & np.uint64(63))
    second = (tokens & np.uint64(64)) > 0
    halves = (np.where(second, np.uint64(0), bits), np.where(second, bits, np.uint64(0)))
    low, high = (np.bitwise_xor.reduceat(half, starts).view(np.int64) for half in halves)
    return low, high


def near_pairs(keys: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray | None) -> Iterator[tuple]:
    """Pairs of entries with the same token that size and sketch allow to be similar.

    Gives the later, the earlier, how far apart they are, and whether the later one may have more partners than were given.

    Entries are in the order of ``keys``, as ``line_entries`` makes them; ``order`` tells which line comes first.
    Each entry is paired with some that come before it, ``PARTNERS`` at most, or with all of them if it is ``wanted``.
    """
    tokens, sizes = keys >> 32, (keys & 0xFFFFFFFF) >> 1
    stop = np.searchsorted(tokens, tokens, "right")
    done = np.zeros(len(keys), bool) if wanted is None else ~wanted
    given = np.zeros(len(keys), np.int64)
    left, step = np.flatnonzero(keys & 1 == 0), 0
    while len(left):
        step += 1
        left = left[left + step < stop[left]]
        left = left[SIMILARITY * sizes[left + step] <= 100 * sizes[left]]
        later = np.where(order[left] > order[left + step], left, left + step)
        a, later = left[~done[later]], later[~done[later]]
        b = a + step
        both = sizes[a] + sizes[b]
        most = both - 2 * -(-SIMILARITY * both // (100 + SIMILARITY))
        # Unsigned, as NumPy counts the bits of a negative number's absolute value.
        apart = sum(np.bitwise_count((half[a] ^ half[b]).view(np.uint64)) for half in (low, high))
        close = apart <= most
        if close.any():
            found = later[close]
            if wanted is None:
                np.add.at(given, found, 1)
                done[found] = given[found] >= PARTNERS
            yield found, (a + b - later)[close], apart[close], done[found]


def line_entries(heads: DataFrame) -> DataFrame:
    """One row for each of the first tokens of every line: ``key``, the sketch, and the line.

    ``key`` holds the token, the line's size and, in the last bit, 0 if the
    token is early enough to be the first that the line shares with a larger one.
    """
    heads = heads.where(F.expr(f"{SIMILARITY} * (n + 1) <= 100 * n"))  # a smaller set is similar to equal ones only
    heads = heads.select("*", F.posexplode("tokens").alias("place", "token"))
    late = f"if(place > n - ({2 * SIMILARITY} * n + {99 + SIMILARITY}) div {100 + SIMILARITY}, 1L, 0L)"
    key = F.expr(f"shiftleft(cast(token as long), 32) | shiftleft(n, 1) | {late}")
    return heads.select(key.alias("key"), "low", "high", "doc", "row", "line")


def candidates(entries: DataFrame) -> DataFrame:
    """``later``, ``earlier`` and ``apart`` of lines that may be similar, and ``more``: are some candidates left out?

    If ``entries`` has the column ``wanted``, all candidates of these lines; else a few for each token of every line.
    """
    schema = "later struct<row:long,line:int>, earlier struct<row:long,line:int>, apart int, more boolean"

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows, most = 0, ENTRIES

        def paired(table: pa.Table) -> Iterator[pa.RecordBatch]:
            key, low, high, doc, row, line, *wanted = (c.to_numpy() for c in table.columns)
            order = np.empty(len(key), np.int64)
            order[np.lexsort((line, row, doc))] = np.arange(len(key))
            for later, earlier, apart, more in near_pairs(key, order, low, high, *(wanted or [None])):
                lines = (pa.StructArray.from_arrays([pa.array(row[i]), pa.array(line[i])], ["row", "line"]) for i in (later, earlier))
                yield pa.RecordBatch.from_arrays([*lines, pa.array(apart, pa.int32()), pa.array(more)], ["later", "earlier", "apart", "more"])

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= most:  # the last token may go on in the next batch
                table = pa.Table.from_batches(held)
                token = table.column(0).to_numpy() >> 32
                cut = int(np.searchsorted(token, token[-1]))
                yield from paired(table.slice(0, cut))
                held, rows = table.slice(cut).to_batches(), rows - cut
                most = max(ENTRIES, 2 * rows)
        if held:
            yield from paired(pa.Table.from_batches(held))

    return entries.repartition(F.shiftright("key", 32)).sortWithinPartitions("key").mapInArrow(compared, schema)


def similar_lines(texts: DataFrame, pairs: DataFrame, rarity: Broadcast[Rarity]) -> DataFrame:
    """``row`` and ``line`` of every ``later`` line of ``pairs`` that is similar to an ``earlier`` one of its own."""
    ends = pairs.select(F.col("earlier").alias("pair"), F.lit(True).alias("is_later"), F.col("later").alias("at"))
    ends = ends.unionByName(pairs.select(F.col("earlier").alias("pair"), F.lit(False).alias("is_later"), F.col("earlier").alias("at")).distinct())
    wanted = ends.groupBy(F.col("at.row").alias("row")).agg(F.collect_list(F.struct("at.line", "pair", "is_later")).alias("parts"))
    wanted = saved(wanted, "wanted-lines")
    sent = likely_members(texts, "row", wanted.select("row")).join(wanted, "row").select("row", "text", "parts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 1):
            rows = []
            for row, text, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = text.split(b"\n")
                rows += [(*p["pair"].values(), p["is_later"], row, p["line"], lines[p["line"]]) for p in parts]
            kinds = (pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.binary())
            names = ("to_row", "to_line", "is_later", "row", "line", "text")
            yield record_batch(**{n: (c, t) for n, c, t in zip(names, zip(*rows), kinds, strict=True)})

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.empty(0, np.uint64)
        for batch in chunks(batches, 5):
            words, sizes, _ = word_hashes(batch.column(5))
            flat, ends = shingle_sets(words, sizes, rarity.value, length=1)
            found = np.zeros(batch.num_rows, bool)
            for i, (is_later, line) in enumerate(zip(batch.column(2).to_pylist(), np.split(flat, ends[:-1]), strict=True)):
                if not is_later:
                    first = line
                    continue
                shared = len(np.intersect1d(line, first, assume_unique=True))
                found[i] = 100 * shared >= SIMILARITY * (len(line) + len(first) - shared)
            yield batch.select(["row", "line"]).filter(pa.array(found))

    sent = sent.mapInArrow(cut, "to_row long, to_line int, is_later boolean, row long, line int, text binary")
    sent = sent.repartition("to_row", "to_line").sortWithinPartitions("to_row", "to_line", "is_later")
    return sent.mapInArrow(matched, "row long, line int").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``row`` and ``line`` (from 0) of every line of ``docs`` that repeats an earlier one.

    ``docs`` has ``row``, a long that no two rows share, ``id``, a long, and
    ``text``. Lines are ordered by id, row and place; rows without an id come last. A line goes if the words
    of any earlier line have a Jaccard similarity of 80 % or more with its own,
    whether that line stays or not; order, repeats and the case of A-Z don't count.
    Lines without words stay. Null texts have no lines.
    """
    doc = F.coalesce("id", F.lit(2**63 - 1)).alias("doc")
    texts = docs.where("text is not null").select("row", doc, F.col("text").cast("binary").alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(count_shingles(texts, length=1))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 2):
            words, sizes, unit = word_hashes(batch.column(2), by_line=True)
            place = np.arange(len(unit)) - np.searchsorted(unit, unit)
            tokens, ends = shingle_sets(words, sizes, rarity.value, length=1)
            used, columns = described_sets(tokens, ends)
            columns |= zip(("low", "high"), map(pa.array, sketches(tokens, ends)), strict=True)
            # Half a hash is enough to bring lines together, and takes half the room.
            halves = (columns["tokens"].values.to_numpy() >> 32).astype(np.int32)
            columns["tokens"] = pa.ListArray.from_arrays(columns["tokens"].offsets, pa.array(halves))
            del columns["home"]
            row, doc = (batch.column(i).take(pa.array(unit[used])) for i in range(2))
            line = pa.array(place[used], pa.int32())
            yield pa.RecordBatch.from_arrays([doc, row, line, *columns.values()], ["doc", "row", "line", *columns])

    schema = "doc long, row long, line int, print binary, n long, tokens array<int>, low long, high long"
    lines = saved(texts.mapInArrow(described, schema), "lines")
    firsts = saved(lines.groupBy("print").agg(F.min(F.struct("doc", "row", "line")).alias("first")), "first-lines")
    heads = first_of_kind(lines, firsts.select("print", "first.row", "first.line"), ["print", "row", "line"])
    # The closest candidate settles nearly all lines; only the others are compared with all of theirs.
    pairs = saved(candidates(line_entries(heads)), "line-candidates")
    closest = pairs.groupBy("later").agg(F.min(F.struct("apart", "earlier")).alias("best"), F.max("more").alias("more"))
    closest = saved(closest.select("later", "best.earlier", "more"), "closest-lines")
    near = saved(similar_lines(texts, closest, rarity), "near-lines")
    unsure = saved(closest.join(near.select(F.struct("row", "line").alias("later")), "later", "left_anti"), "unsure-lines")
    pairs = pairs.join(unsure.where("not more").select("later"), "later", "left_semi").select("later", "earlier")
    many = unsure.where("more").select("later.*")
    if not many.isEmpty():
        tokens = lines.join(many, ["row", "line"], "left_semi").select(F.explode("tokens").alias("token")).distinct()
        entries = likely_members(line_entries(heads).withColumn("token", F.shiftright("key", 32).cast("int")), "token", tokens)
        entries = entries.join(many.withColumn("wanted", F.lit(True)), ["row", "line"], "left")
        entries = entries.select("key", "low", "high", "doc", "row", "line", F.coalesce("wanted", F.lit(False)).alias("wanted"))
        pairs = pairs.unionByName(candidates(entries).select("later", "earlier"))
    pairs = saved(pairs.distinct().join(unsure, ["later", "earlier"], "left_anti"), "unsure-pairs")
    near = near.unionByName(similar_lines(texts, pairs, rarity))
    # Copies go with the first of their kind, which itself stays unless an earlier line is similar.
    copies = lines.select("doc", "row", "line", "print").join(firsts, "print")
    copies = copies.where(F.struct("doc", "row", "line") != F.col("first"))
    return copies.select("row", "line").unionByName(near).distinct()


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``record``, with its ``text`` without repeated lines and ``removed_lines``, their places from 0.

    ``record`` is a struct of all columns as they were, whatever their names.
    Every row stays, also one that loses all its lines; null texts stay null.
    Rows may share an id or have none.
    """
    rows = numbered(docs.select(F.struct("*").alias("record")), "numbered-documents")
    key, text = F.col("record")[id_column].cast("long").alias("id"), F.col("record")[text_column]
    removed = repeated_lines(rows.select(F.col("_row").alias("row"), key, text.alias("text")))
    removed = removed.groupBy(F.col("row").alias("_row")).agg(F.sort_array(F.collect_list("line")).alias("removed"))
    rows = rows.join(removed, "_row", "left").withColumn("lines", F.when(F.col("removed").isNotNull(), F.split(text, "\n")))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    left = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    return rows.select(
        "record",
        F.when(F.col("removed").isNull(), text).otherwise(left).alias("text"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The places of the lines of every document that an earlier line has said."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    # Counted in a step of its own: else Spark would carry the texts through the last join.
    removed = without_repeated_lines(docs).select("record.doc_id", "removed_lines")
    return removed.withColumn("n_removed", F.size("removed_lines")).select("doc_id", "n_removed", "removed_lines")
