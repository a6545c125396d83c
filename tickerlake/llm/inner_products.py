"""Exact top-k search by inner product.

Candidates are read by descending length. A rotation along the candidates'
principal directions gathers most of an inner product in its first terms, and
by Cauchy-Schwarz the rest is at most the product of the two residual lengths.
Pairs whose bound stays below a query's k-th best score so far are dropped
unfinished; the others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.llm.store import saved
from tickerlake.session import job_folder
from tickerlake.sources.tables import read_table

#: Queries searched in one pass over the candidates, and so the most that is sent to every task.
QUERY_BLOCK = 4096
#: Longest candidates, which give each query its first lower bound.
SEEDS = 1024
BATCH = 2048
_LONG = 2**63 - 1


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(column), width))
    out[np.arange(width)[None] < sizes[:, None]] = flat
    return out


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows with whole components; those beyond a long become the nearest long."""
    if np.abs(a).sum(axis=-1).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    sums = (whole(a) * whole(b)).sum(axis=1) if a.shape[1] else np.zeros(len(a), object)
    return np.array([max(-_LONG - 1, min(_LONG, s)) for s in sums], np.int64)


class TopScores:
    """The k best (score, id) of each query; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.n = k, queries
        self.query, self.id, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.bound = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, ~score, query))  # ~ reverses the order and can't overflow
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order], "left")
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.query, self.id, self.score = query[order], ids[order], score[order]
        full = rank == self.k - 1
        self.bound[self.query[full]] = np.maximum(self.bound[self.query[full]], self.score[full])


class Search:
    """One block of queries against batches of candidates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.vectors, self.rotation = ids, vectors, rotation
        self.rotated = vectors @ rotation
        self.head = max(1, vectors.shape[1] // 4)
        self.length = np.linalg.norm(vectors, axis=1)
        self.rest = np.linalg.norm(self.rotated[:, self.head :], axis=1)
        self.best = TopScores(len(ids), k)

    def scan(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score the candidates that can still enter a query's best."""
        longest = np.linalg.norm(vectors, axis=1).max(initial=0)
        slack = 1e-9 * (1 + self.length * longest)
        open_ = np.flatnonzero(self.length * longest + slack >= self.best.bound)
        rotated = vectors @ self.rotation
        for part in np.array_split(open_, max(1, len(open_) // 512)):
            bound = self.rotated[part, : self.head] @ rotated[:, : self.head].T
            bound += np.outer(self.rest[part], np.linalg.norm(rotated[:, self.head :], axis=1))
            q, c = np.nonzero(bound + slack[part, None] >= self.best.bound[part, None])
            q = part[q]
            for piece in np.array_split(np.arange(len(q)), max(1, len(q) // 200_000)):
                a, b = q[piece], c[piece]
                other = self.ids[a] != ids[b]
                a, b = a[other], b[other]
                score = exact_scores(self.vectors[a], vectors[b])
                good = score >= self.best.bound[a]
                self.best.add(a[good], ids[b[good]], score[good])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``id`` (a long) and ``vector`` (whole numbers as doubles).
    A candidate with the query's own id is left out, equal scores go to the
    smaller id, and fewer than k candidates are all returned. Null ids and
    vectors, and vectors with null or non-finite components take no part.
    Vectors of different lengths compare as if the shorter one ended in zeros.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select(F.col("id").cast("long").alias("id"), "vector").where("id is not null").where(~odd)

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    candidates = saved(
        usable(vectors).withColumn("length", length).repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length")),
        "candidates",
    )
    asked = usable(queries)
    n, width = asked.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    known = candidates.agg(F.max(F.size("vector"))).first()[0]
    width = max(width or 0, known or 0, 1)
    blocks = -(-n // QUERY_BLOCK) or 1
    asked = saved(asked.repartition(blocks).withColumn("block", F.spark_partition_id()), "queries")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column(0), width)
            rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    # One matrix of width * width for each task; the rotation only steers the pruning, never the result.
    sums = candidates.select("vector").mapInArrow(products, "sums array<double>")
    entries = sums.select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect()
    gram = np.zeros(width * width)
    for at, x in entries:
        gram[at] = x
    rotation = np.ascontiguousarray(np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1])
    seeds = candidates.orderBy(F.desc("length"), "id").limit(SEEDS).select("id", "vector").toArrow().combine_chunks()

    path = job_folder(spark, "top-scores")
    for block in range(blocks):
        rows = asked.where(F.col("block") == block).select("id", "vector").toArrow().combine_chunks()
        if not rows.num_rows or not seeds.num_rows:
            continue
        ids, asked_for = rows["id"].to_numpy(), matrix(rows["vector"].combine_chunks(), width)
        first = Search(ids, asked_for, rotation, k)
        first.scan(seeds["id"].to_numpy(), matrix(seeds["vector"].combine_chunks(), width))
        sent = spark.sparkContext.broadcast((ids, asked_for, rotation, first.best.bound))

        def searched(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, asked_for, rotation, bound = sent.value
            search = Search(ids, asked_for, rotation, k)
            search.best.bound = bound.copy()
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH):
                    part = batch.slice(at, BATCH)
                    search.scan(part.column(0).to_numpy(), matrix(part.column(1), width))
            best = search.best
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[best.query], best.id, best.score)], ["q", "v", "s"])

        found = candidates.select("id", "vector").mapInArrow(searched, "q long, v long, s long")
        found.write.mode("append").parquet(path)
        sent.unpersist()
    scores = spark.read.schema("q long, v long, s long").parquet(path) if n and seeds.num_rows else None
    if scores is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best_first = Window.partitionBy("q").orderBy(F.desc("s"), "v")
    ranked = scores.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select(F.col("q").alias("query_id"), "rank", F.col("v").alias("vec_id"), F.col("s").alias("score"))


def similar_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth, by the inner product of components in 256ths."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    clean = F.when(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), scaled)
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), clean.alias("vector"))
    return top_inner_products(vectors, vectors.where("id % 50 = 0"), k=5)
