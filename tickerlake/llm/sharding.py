"""Stable sharding: rendezvous hashing of record keys over weighted shards.

Every shard draws a score for every key, and the best score takes the record.
A shard's draws depend on nothing but the key and the shard's number, so a new
shard only takes records (those that it wins) and moves none between others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tickerlake.llm.store import saved
from tickerlake.session import job_folder
from tickerlake.sources.tables import read_table

SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key; shard i gets a share of the keys proportional to ``weights[i]``.

    A null key is a key of its own. Shards of weight 0 or less get nothing.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            top53 = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (top53 + F.lit(0.5)) / F.lit(float(2**53))
            draws.append(F.struct((F.ln(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    if not draws:
        raise ValueError("no shard has a positive weight")
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def write_shards(records: DataFrame, key: str, weights: Sequence[float], path: str) -> DataFrame:
    """Write all records into one folder per shard under ``path`` and return them as read back.

    The result has ``shard``, ``slot`` (the record's place in its shard, gapless
    from 0) and ``record``, a struct of the input's columns, whatever their
    names. Records with the same key share a shard; repeated rows all stay. An
    empty table gives an empty result. Spark splits large shards over many
    tasks and files by their bytes.
    """
    spark = records.sparkSession
    placed = records.select(
        rendezvous_shard(F.col(key), weights).alias("shard"), F.struct(*records.columns).alias("record")
    )
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)
    return read_shards(spark, path, placed.schema["record"].dataType)


def read_shards(spark: SparkSession, path: str, record: T.StructType) -> DataFrame:
    """The records under ``path`` with their shard and slot: files in name order, rows in file order."""
    rows = spark.read.schema(T.StructType([T.StructField("record", record), T.StructField("shard", T.IntegerType())]))
    rows = rows.parquet(path).select(
        "shard", "record", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "file").agg(F.count(F.lit(1)).alias("n"))
    # Saved, so that Spark knows how small it is and leaves the records where they are.
    starts = saved(files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "shard-files")
    return rows.join(starts, "file").select("shard", (F.col("start") + F.col("row")).alias("slot"), "record")


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 equal shards by ``doc_id``, with the shard each would have if one more were added."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    shards = write_shards(docs, "doc_id", [1.0] * SHARDS, job_folder(spark, "document-shards"))
    text = F.col("record.text").cast("binary")
    return shards.select(
        F.col("record.doc_id").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(F.col("record.doc_id"), [1.0] * (SHARDS + 1)).cast("long").alias("grown_shard"),
    )
