"""Near-duplicate documents: an exact Jaccard join on word shingles.

Partners are found by T-occurrence search. An index holds, for every shingle,
the list of documents with it; a document's partners are those that occur in
enough of its shingles' lists. The short lists are merged and counted, and only
what is frequent enough there is looked up in the long ones by binary search
(DivideSkip). The index is dealt out in blocks, and a document is searched only
in the blocks that share one of its rarest shingles, of which every pair of
partners must have one in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.components import components
from tickerlake.llm.shingles import (
    SIMILARITY,
    Rarity,
    chunks,
    count_shingles,
    described_sets,
    first_of_kind,
    least_overlap,
    likely_members,
    meeting_blocks,
    record_batch,
    shingle_sets,
    word_hashes,
)
from tickerlake.llm.store import saved
from tickerlake.sources.tables import read_table


class ShingleIndex:
    """Inverted lists over a block of documents, given as arrays of distinct shingles."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        tokens = np.concatenate(sets)
        docs = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.tokens, starts = np.unique(tokens[order], return_index=True)
        self.docs = docs[order]
        self.starts = np.append(starts, len(tokens))
        #: List and document of every entry in one number, in ascending order.
        self.entries = np.repeat(np.arange(len(self.tokens)), np.diff(self.starts)) * len(sets) + self.docs
        # Lists that hold over 1/32 of the documents also lie in a table of bytes, no larger than the entries it stands for.
        self.row = np.cumsum(np.diff(self.starts) > max(32, len(sets) // 32))
        self.table = np.zeros((self.row[-1], len(sets)), np.uint8)
        self.row = np.where(np.diff(self.row, prepend=0) > 0, self.row - 1, -1)
        rows = np.repeat(self.row, np.diff(self.starts))
        self.table[rows[rows >= 0], self.docs[rows >= 0]] = 1

    def partners(self, query: np.ndarray) -> np.ndarray:
        """The documents whose sets are similar enough to ``query``."""
        need = least_overlap(len(query))
        lists = np.searchsorted(self.tokens, query)
        lists = lists[self.tokens[np.minimum(lists, len(self.tokens) - 1)] == query]
        if len(lists) < max(1, need):
            return np.empty(0, np.int64)
        sizes = self.starts[lists + 1] - self.starts[lists]
        long = self.row[lists] >= 0
        short, probed = lists[~long], lists[long]
        # Merge the short lists; a partner occurs in all but len(probed) of the needed lists there.
        n = sizes[~long]
        ends = np.cumsum(n)
        merged = self.docs[np.repeat(self.starts[short] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]
        if 16 * len(merged) < len(self.sizes) and len(probed) < need:
            found, shared = np.unique(merged, return_counts=True)
        else:
            found, shared = np.arange(len(self.sizes)), np.bincount(merged, minlength=len(self.sizes))
        enough = shared >= need - len(probed)
        found, shared = found[enough], shared[enough]
        if len(probed) and 16 * len(found) < len(self.sizes):
            wanted = probed[:, None] * len(self.sizes) + found[None]
            at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            shared = shared + (self.entries[at] == wanted).sum(axis=0)
        elif len(probed):
            for at in range(0, len(probed), 255):  # sums of 255 ones still fit a byte
                shared = shared + self.table[self.row[probed[at : at + 255]]].sum(axis=0, dtype=np.uint8)[found]
        return found[100 * shared >= SIMILARITY * (len(query) + self.sizes[found] - shared)]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row of ``docs`` (``id``, a long, and ``text``).

    Two documents are linked if their sets of shingles have a Jaccard
    similarity of 80 % or more; a component is named by its smallest id.
    ``n_links`` counts a document's direct partners, exact copies included.
    Texts that are null or have no words are linked with nothing. Rows with a
    null id belong to the component of their text, if any row with an id has
    it. Ids should be unique; different texts with the same id are linked.
    """
    texts = docs.select(F.col("id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(count_shingles(texts))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 1):
            words, sizes, _ = word_hashes(batch.column(1))
            used, columns = described_sets(*shingle_sets(words, sizes, rarity.value))
            place = np.full(batch.num_rows, -1)
            place[used] = np.arange(len(used))
            place = pa.array(place, mask=place < 0)  # documents without shingles get nulls
            yield pa.RecordBatch.from_arrays([batch.column(0), *(c.take(place) for c in columns.values())], ["id", *columns])

    sets = saved(texts.mapInArrow(described, "id long, print binary, n long, home long, tokens array<long>"), "shingle-sets", "zstd")
    # Documents with equal sets are one class, which its smallest id stands for.
    classes = sets.where("print is not null").groupBy("print").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("copies"))
    classes = saved(classes, "classes")
    heads = classes.where("head is not null").select(F.col("head").alias("id"), "print", "copies")
    parts = meeting_blocks(first_of_kind(sets, heads, ["id", "print"]).select("id", "home", "n", "tokens"))
    parts = saved(parts.join(heads.groupBy("id").agg(F.sum("copies").alias("copies")), "id"), "parts")
    sent = likely_members(texts, "id", parts.select("id")).join(parts, "id")
    sent = sent.select("block", "is_query", "id", "copies", "text").repartition("block").sortWithinPartitions("block", "is_query")
    found = saved(sent.mapInArrow(partial(_search, rarity), "a long, b long, links long"), "found-links")

    stars = components(found.where("b is not null").select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = (
        classes.join(links, F.col("head") == F.col("a"), "left")
        .join(stars, F.col("head") == F.col("node"), "left")
        .select(
            "print",
            F.coalesce("component", "head").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return sets.join(named, "print", "left").select(
        "id",
        F.coalesce("n", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _search(rarity: Broadcast[Rarity], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search blocks one after the other; of each, the documents to index come first.

    Gives every query's number of partners, and just as many links as join
    the partners to one component within the block.
    """
    block, ids, copies, sets, index = None, [], [], [], None
    for batch in chunks(batches, 4):
        out: tuple[list, list, list] = ([], [], [])
        words, sizes, _ = word_hashes(batch.column(4))
        tokens, ends = shingle_sets(words, sizes, rarity.value)
        rows = zip(*(c.to_pylist() for c in batch.columns[:4]), np.split(tokens, ends[:-1]), strict=True)
        for number, is_query, doc, weight, tokens in rows:
            if number != block:
                block, ids, copies, sets, index = number, [], [], [], None
            if not is_query:
                ids.append(doc)
                copies.append(weight)
                sets.append(tokens)
                continue
            if index is None:
                index, names, weights = ShingleIndex(sets), np.array(ids, np.int64), np.array(copies, np.int64)
                group = np.arange(len(ids))
                sets = []
            partners = index.partners(tokens)
            own = names[partners] == doc
            if own.all():
                continue
            groups, first = np.unique(group[partners], return_index=True)
            joined = group[partners[own]]  # of the document's own entry, if it is in this block
            linked = [int(names[partners[i]]) for i in first if group[partners[i]] not in joined]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            for i, other in enumerate(linked or [None]):
                for column, value in zip(out, (doc, other, 0 if i else int(weights[partners[~own]].sum())), strict=True):
                    column.append(value)
        yield record_batch(**{name: (values, pa.int64()) for name, values in zip(("a", "b", "links"), out, strict=True)})


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")
