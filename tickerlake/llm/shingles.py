"""Word shingles as hashes, their rarity, and the blocks in which similar sets of them meet.

The joins on shingle sets rest on one rule: with shingles in a fixed order, two
sets that are similar enough share one of the first few of each. In the order
of rarity, these are shared by few others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.llm.store import saved

WORDS = 5
#: Least Jaccard similarity of partners, in percent.
SIMILARITY = 80
#: For each so many shingles of a set, partners must share one more of the rarest, so that chance brings few together.
SPARE = 50
#: Shingles in one block of an index, about.
BLOCK = 2_000_000
#: Counters of shingles by hash, from which rarity is told: the same number for any corpus.
SLICES, SLICE = 64, 4096
#: Bytes of text that are hashed at once, unless one text is longer.
CHUNK = 1 << 20

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.Generator(np.random.PCG64(5))  # a fixed seed: the same hashes in every task
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE, _WORD = (_random.integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1) for n in (1024, WORDS))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of sums, which differ in few places if their terms do."""
    x = (x ^ (x >> np.uint64(31))) * _WORD[0]
    x = (x ^ (x >> np.uint64(29))) * _WORD[1]
    return x ^ (x >> np.uint64(32))


def chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of bounded size by their binary column."""
    for batch in batches:
        sizes = np.diff(_offsets(batch.column(column)))
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK, prepend=0))
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def word_hashes(texts: pa.Array, by_line: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word of a binary column, A-Z in lower case; the words in each unit; and each unit's row.

    Units are whole texts or, ``by_line``, their lines. Null texts are empty.
    """
    texts = texts.fill_null(b"")
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    row = np.arange(len(texts))
    if by_line:
        breaks = np.flatnonzero(data == 10) + 1
        row = np.concatenate([row, np.searchsorted(offsets, breaks - 1, "right") - 1])
        starts = np.concatenate([offsets[:-1], breaks])
        order = np.lexsort((starts, row))
        row, offsets = row[order], np.append(starts[order], len(data))
    space = _SPACE[data]
    first = np.ones(len(data), bool)  # does a word begin here, if this is no space?
    first[1:] = space[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & ~space)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(row), np.int64), row
    at = np.arange(len(data))
    begin = np.zeros(len(data), np.int64)
    begin[starts] = starts
    codes = _BYTE[data] * _PLACE[(at - np.maximum.accumulate(begin)) & 1023]
    codes[space] = 0
    return _mix(np.add.reduceat(codes, starts)), np.diff(np.searchsorted(starts, offsets)), row


def shingle_hashes(words: np.ndarray, sizes: np.ndarray, length: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``length`` words, five at most, within each unit, and each one's unit.

    A unit of fewer words has one shingle, the whole of it; one without words has none.
    """
    unit = np.repeat(np.arange(len(sizes)), sizes)
    left = np.cumsum(sizes)[unit] - np.arange(len(words))
    sums = np.zeros(len(words), np.uint64)
    for i in range(min(length, len(words))):
        sums[: len(words) - i] += np.where(left[: len(words) - i] > i, words[i:] * _WORD[i], np.uint64(0))
    starts = (left >= length) | (left == sizes[unit])
    return _mix(sums[starts]), unit[starts]


def shingle_sets(words: np.ndarray, sizes: np.ndarray, rarity: Rarity, length: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Every unit's distinct shingles, rarest first, one unit after the other; and where each unit ends."""
    hashes, unit = shingle_hashes(words, sizes, length)
    order = np.argsort((rarity.of(hashes) << np.uint64(54)) | (hashes >> np.uint64(10)))
    order = order[np.argsort(unit[order].astype(np.uint16 if len(sizes) < 65536 else np.int64), kind="stable")]
    hashes, unit = hashes[order], unit[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (unit[1:] != unit[:-1])
    return hashes[new], np.cumsum(np.bincount(unit[new], minlength=len(sizes)))


def described_sets(tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The units that have shingles, and of each: ``print`` (of the whole set), ``n``, ``home`` and ``tokens``.

    ``home`` is the smallest hash; ``tokens`` are the rarest shingles, of which partners share one.
    """
    sizes = np.diff(ends, prepend=0)
    used = np.flatnonzero(sizes)
    sizes, starts = sizes[used], (ends - sizes)[used]
    first = sizes - least_overlap(sizes) + 1 + sizes // SPARE
    offsets = np.concatenate([[0], np.cumsum(first)])
    taken = np.repeat(starts - offsets[:-1], first) + np.arange(offsets[-1])
    prints = [xxhash.xxh3_128_digest(tokens[a:b]) for a, b in zip(starts, starts + sizes, strict=True)]
    home = np.minimum.reduceat(tokens, starts) if len(starts) else tokens[:0]
    return used, {
        "print": pa.array(prints, pa.binary()),
        "n": pa.array(sizes, pa.int64()),
        "home": pa.array(home.view(np.int64)),
        "tokens": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[taken].view(np.int64))),
    }


def least_overlap(size):
    """Shingles that a set of ``size`` shares with any partner, at least."""
    return -(-SIMILARITY * size // 100)


class Rarity:
    """How often shingles occur in a corpus, in 1024 steps, told from counts by hash."""

    def __init__(self, counts: np.ndarray):
        self.steps = np.minimum(1023, np.log2(counts + 1.0) * 24).astype(np.uint64)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self.steps[hashes >> np.uint64(46)]


def count_shingles(texts: DataFrame, by_line: bool = False, length: int = WORDS) -> Rarity:
    """The rarity of shingles over all rows of the binary column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLICES * SLICE, np.int64)
        for batch in chunks(batches, 0):
            words, sizes, _ = word_hashes(batch.column(0), by_line)
            hashes, _ = shingle_hashes(words, sizes, length)
            total += np.bincount(hashes >> np.uint64(46), minlength=len(total))
        parts = total.reshape(SLICES, SLICE)
        used = [i for i, part in enumerate(parts) if part.any()]
        yield record_batch(slice=(used, pa.int32()), counts=([parts[i].tobytes() for i in used], pa.binary()))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(part, np.int64)
        yield record_batch(slice=(list(sums), pa.int32()), counts=([s.tobytes() for s in sums.values()], pa.binary()))

    schema = "slice int, counts binary"
    total = np.zeros(SLICES * SLICE, np.int64)
    for i, part in texts.select("text").mapInArrow(counted, schema).repartition("slice").mapInArrow(added, schema).collect():
        total[i * SLICE : (i + 1) * SLICE] = np.frombuffer(part, np.int64)
    return Rarity(total)


def record_batch(**columns: tuple[Sequence, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def _marked(rows: DataFrame, keys: list[str], members: DataFrame) -> DataFrame:
    """``rows`` with ``_likely``: true if its keys are among the rows of ``members``, and for few others.

    A Bloom filter of 2^24 bits in 2^18 longs, which every task can hold.
    """
    own, bit = (F.pmod(F.xxhash64(*columns), F.lit(1 << 24)) for columns in (keys, members.columns))
    mark = F.expr("shiftleft(1L, cast(_bit & 63 as int))")
    marks = members.select(bit.alias("_bit")).select(F.shiftright("_bit", 6).alias("_slot"), mark.alias("_mark"))
    marks = saved(marks.groupBy("_slot").agg(F.bit_or("_mark").alias("_marks")), "members")
    found = rows.withColumn("_bit", own).join(F.broadcast(marks), F.shiftright("_bit", 6) == F.col("_slot"), "left")
    likely = F.expr("coalesce(shiftrightunsigned(_marks, cast(_bit & 63 as int)) & 1 = 1, false)")
    return found.select(*rows.columns, likely.alias("_likely"))


def likely_members(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """``rows`` without most of those whose key is not in the only column of ``members``, and none of the others.

    This keeps the texts that a join would drop from being shuffled for it.
    """
    return _marked(rows, [key], members).where("_likely").drop("_likely")


def first_of_kind(sets: DataFrame, heads: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``sets`` whose keys are in ``heads``, which names one of each group of equal sets.

    Only rows that may be copies of others are joined with ``heads``, so most
    lists of tokens are not shuffled for it.
    """
    copies = sets.where("print is not null").select(keys).join(heads, keys, "left_anti")
    marked = _marked(sets.where("print is not null"), keys, copies)
    unsure = marked.where("_likely").join(heads, keys, "left_semi")
    return marked.where("not _likely").unionByName(unsure).drop("_likely")


def meeting_blocks(sets: DataFrame) -> DataFrame:
    """Where each set is indexed and where it is searched: ``id``, ``block`` and ``is_query``.

    ``sets`` has ``id``, ``n`` (the set's size), ``home`` (its smallest hash)
    and ``tokens`` (its rarest shingles). Sets that share too few of these with
    others to have a partner are left out. Sets that share one lie in the same block if
    possible, and large groups in several, so every block's index is bounded.
    """
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    alike = Window.partitionBy("token")
    shared = tokens.withColumn("df", F.count(F.lit(1)).over(alike)).where("df > 1")
    # From here on a set's shared shingles stay in one row, which joins by id move as a whole.
    shared = shared.groupBy("id").agg(F.collect_list("token").alias("shared"))
    least = F.expr(f"1 + ({SIMILARITY} * n + 99) div 100 div {SPARE}").alias("least")
    homes = saved(sets.select("id", "home", "n", least).join(shared, "id").where("size(shared) >= least"), "sharing-sets", "zstd")
    shared = homes.select("id", "home", F.explode("shared").alias("token"))
    # Sets that share a shingle move to the smallest home among them, so that groups of copies lie together.
    near = shared.groupBy("token").agg(F.min("home").alias("home"))
    near = shared.drop("home").join(near, "token").groupBy("id").agg(F.min("home").alias("home"))
    members = saved(homes.select("id", "n", "least").join(near, "id"), "homes")
    groups = members.groupBy("home").agg(F.ceil(F.sum("n") / BLOCK).alias("parts"))
    blocks = int((members.agg(F.sum("n")).first()[0] or 0) // BLOCK) + 1
    block = F.pmod(F.xxhash64("home", F.pmod(F.xxhash64("id"), F.col("parts"))), F.lit(blocks)).cast("int")
    members = saved(members.join(groups, "home").select("id", "least", block.alias("block")).distinct(), "blocks")
    shared = homes.select("id", "shared").join(members, "id").select("id", "least", "block", F.explode("shared").alias("token"))
    found_in = shared.select("token", "block").distinct()
    routes = shared.select("token", "id", "least").join(found_in, "token").groupBy("id", "least", "block").count()
    routes = routes.where("count >= least").select("id", "block")
    members = members.select("id", "block").withColumn("is_query", F.lit(False))
    return members.unionByName(routes.withColumn("is_query", F.lit(True)))
