"""Packing examples into token sequences: vector bin packing by dot products.

A sequence has limits on tokens, on segments and on tokens that bear loss. Of
the examples waiting, the one whose needs best match what the open sequence
has left, by their dot product, goes in next. Documents may be cut, so the
rest of a sequence takes the beginning of another one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.sources.tables import read_table

TOKENS = 2048
#: Limits of a sequence: tokens, segments, tokens that bear loss.
LIMITS = (TOKENS, 256, TOKENS)
END = 1
#: Examples that wait at once in a task; more choice means less padding.
WAITING = 2048
#: Gaps below this are padded rather than filled with a cut example.
LEAST_CUT = 16
#: Words whose ids a task remembers.
REMEMBERED = 1_500_000


class WordIds(dict):
    """Token ids by word, for tokenizers that never join text across white space.

    Maps a word to its number; ``sizes`` and ``starts`` say where its ids lie in
    ``ids``. A word that ends in ASCII marks has the ids of its two parts, as
    marks are tokens apart from letters and digits. Words of ASCII letters
    need no splitting or normalizing and go straight to the tokenizer's model.
    """

    MARKS = re.compile(rb"(.*[a-z0-9])([!-/:-@\[-`{-~]+)", re.DOTALL)

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.starts, self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def _known(self, number: int) -> list[int]:
        return self.ids[self.starts[number] : self.starts[number] + self.sizes[number]].tolist()

    def _learn(self) -> None:
        before, coded, pairs, other, tokenize = len(self.sizes), {}, {}, {}, self.model.tokenize
        for number, word in enumerate(self.new, before):  # grows by the parts of words with marks
            if word.isalpha() and word.islower():
                coded[number] = [token.id for token in tokenize(word.decode())]
            elif b"<|" not in word and (parts := self.MARKS.fullmatch(word)):
                pairs[number] = self[parts[1]], self[parts[2]]
            else:
                other[number] = word.decode()
        encodings = self.tokenizer.encode_batch_fast(list(other.values()), add_special_tokens=False)
        coded.update(zip(other, (e.ids for e in encodings), strict=True))
        for number, parts in pairs.items():
            coded[number] = [i for part in parts for i in (self._known(part) if part < before else coded[part])]
        words = [coded[number] for number in range(before, before + len(self.new))]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(words), np.uint32, int(sizes.sum()))])
        self.new = []

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of each text, with END behind them."""
        if len(self) > REMEMBERED:
            self.forget()
        # Lower case saves words; texts that may hold special tokens stay as they are.
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))
        if self.new:
            self._learn()
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[np.cumsum([len(w) for w in words])] if words else []
        return [np.append(part, np.uint32(END)) for part in np.split(ids, cuts)[:-1]]


class Example(NamedTuple):
    """A document to pack; its first ``unscored`` ids bear no loss."""

    doc: int | None
    ids: np.ndarray
    unscored: int


def needs(example: Example, start: int, length: int) -> tuple[int, int, int]:
    """What a piece takes of each limit: tokens, segments, tokens that bear loss."""
    return length, 1, length - min(max(example.unscored - start, 0), length)


class Packer:
    """Places examples, vectors of needs, into sequences with the given limits."""

    def __init__(self, limits: Sequence[int], waiting: int = WAITING):
        self.limits, self.most = np.array(limits, float), waiting
        self.needs = np.zeros((len(limits), 0))  # a row for each limit
        self.items: list[tuple[Example, int, int]] = []

    def _shares(self, items: list) -> np.ndarray:
        return np.array([needs(*item) for item in items], float).reshape(-1, len(self.limits)).T / self.limits[:, None]

    def add(self, items: list) -> None:
        """Pieces of at most the limits, each (example, start, length)."""
        self.items += items
        self.needs = np.concatenate([self.needs, self._shares(items)], axis=1)

    def sequences(self, last: bool) -> Iterator[list]:
        """Full sequences while more than the wanted number wait; at last, all that are left."""
        while len(self.items) > (0 if last else self.most):
            yield self._sequence()

    def _sequence(self) -> list:
        room, placed, gone = np.ones(len(self.limits)), [], []
        while True:
            match = room @ self.needs
            for need, left in zip(self.needs, room, strict=True):
                match[need > left + 1e-12] = -1
            match[gone] = -1
            best = int(match.argmax())
            if match[best] < 0:
                break
            placed.append(self.items[best])
            gone.append(best)
            room = room - self.needs[:, best]
            if len(gone) == len(self.items):
                break
        gap = int(round(room[0] * self.limits[0]))
        if gap >= LEAST_CUT and len(gone) < len(self.items) and room[1] * self.limits[1] >= 1:
            # Nothing fits as a whole: the longest example gives its beginning and waits on with the rest.
            length = self.needs[0].copy()
            length[gone] = -1
            longest = int(length.argmax())
            example, start, length = self.items[longest]
            beginning, rest = (example, start, gap), (example, start + gap, length - gap)
            if length > gap and (self._shares([beginning])[:, 0] <= room + 1e-12).all():
                placed.append(beginning)
                self.items[longest] = rest
                self.needs[:, longest] = self._shares([rest])[:, 0]
        for i in sorted(gone, reverse=True):
            self.items[i] = self.items[-1]
            self.needs[:, i] = self.needs[:, len(self.items) - 1]
            self.items.pop()
        self.needs = self.needs[:, : len(self.items)]
        return placed


def pack_documents(docs: DataFrame, tokenizer: str, limits: Sequence[int] = LIMITS) -> DataFrame:
    """All texts as pieces in sequences, each id in exactly one piece.

    ``docs`` has ``id`` (a long) and ``text``; ``tokenizer`` is the path of a
    tokenizer file, read on Spark's driver. It must be one that never joins text
    across white space and ignores case. A document is its ids and the id
    END; a null or empty text is END alone. Instruction data may have ``prompt``,
    a text that comes first and bears no loss, so that the third limit counts
    the rest only; a null prompt is empty. Every task packs its own documents,
    so sequence numbers are unique but not gapless. A row has ``id``, ``start``
    (ids of the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``. Repeated
    rows are packed as often as they occur.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema(
        [("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        + [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )
    longest = int(min(limits[0], limits[2]))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = _words(sent.value), Packer(limits)
        number, rows = TaskContext.get().partitionId() << 33, []

        def place(sequence: list) -> None:
            nonlocal number
            offset = 0
            for example, start, length in sequence:
                piece = example.ids[start : start + length].astype("<u4").tobytes()
                rows.append((example.doc, start, length, piece, len(example.ids), number, offset))
                offset += length
            number += 1

        def batch_of_rows() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), schema.types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                docs, texts, *prompts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                before = [ids[:-1] for p in prompts for ids in words.encode([t or b"" for t in p])]
                items = []
                for i, ids in enumerate(words.encode([t or b"" for t in texts])):
                    example = Example(docs[i], np.concatenate([before[i], ids]) if before else ids, len(before[i]) if before else 0)
                    n = len(example.ids)
                    for start in range(0, n - longest + 1, longest):
                        place([(example, start, longest)])
                    if n % longest:
                        items.append((example, n - n % longest, n % longest))
                packer.add(items)
                for sequence in packer.sequences(last=False):
                    place(sequence)
                if len(rows) >= 1000:
                    yield batch_of_rows()
        words.forget()  # the worker may sit idle for long
        for sequence in packer.sequences(last=True):
            place(sequence)
        if rows:
            yield batch_of_rows()

    columns = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    texts = [F.col(c).cast("binary") for c in ("text", "prompt") if c in docs.columns]
    return docs.select(F.col("id").cast("long"), *texts).mapInArrow(packed, columns)


_KNOWN: dict[int, WordIds] = {}


def _words(tokenizer: str) -> WordIds:
    """The worker's tokenizer, with an empty word table; later tasks use it again."""
    if (key := hash(tokenizer)) not in _KNOWN:
        _KNOWN.clear()
        _KNOWN[key] = WordIds(tokenizer)
    return _KNOWN[key]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where every piece of ``docs`` (``doc_id``, ``text``) lies, with a checksum of its ids."""
    pieces = pack_documents(docs.select(F.col("doc_id").alias("id"), "text"), default_tokenizer())
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"))
