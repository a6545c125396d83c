"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept and returns
documents again, with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.line_dedup import without_repeated_lines
from tickerlake.llm.mixing import mix_documents
from tickerlake.llm.near_duplicates import near_duplicates
from tickerlake.llm.packing import packed_pieces
from tickerlake.llm.quality_rules import judge_documents
from tickerlake.llm.store import numbered, saved
from tickerlake.llm.text_stats import first_words, word_count
from tickerlake.sources.tables import read_table


def _with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The documents in ``record`` with another text, and its length where they have one."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[changed.get(c, F.col("record")[c]).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned quality rules accept."""
    judged = judge_documents(docs, read_table(spark, folder, "labels"), ["*"])
    return judged.where("kept").select("record.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines said before; those of which no word is left go."""
    cleaned = without_repeated_lines(docs)
    cleaned = cleaned.where((F.size("removed_lines") == 0) | (word_count(F.col("text")) > 0))
    return _with_text(cleaned, docs.columns, F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, that with the smallest id, and all that are in none.

    Rows may share an id or have none; those without one count as the last of their group.
    """
    rows = numbered(docs.select(F.struct("*").alias("record")), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("id"), "record.text")).where("n_links > 0")
    place = F.struct(F.col("record.doc_id").isNull().alias("no_id"), "record.doc_id", "_row").alias("place")
    members = saved(groups.withColumnRenamed("id", "_row").join(rows.select("_row", place), "_row"), "group-members")
    kept = members.groupBy("component_id").agg(F.min("place").alias("place")).select("place._row")
    gone = members.select("_row").join(kept, "_row", "left_anti")
    return rows.join(gone, "_row", "left_anti").select("record.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture of sources: a document is there once for each time it is taken, at last perhaps only its beginning."""
    mixed = mix_documents(docs, ["*"]).where("taken > 0")
    passes = F.sequence(F.lit(0).cast("long"), F.expr("(taken - 1) div size"))
    rows = mixed.select("record", "taken", "size", F.explode(passes).alias("pass"))
    left, whole = F.col("taken") - F.col("pass") * F.col("size"), F.col("record.text")
    return _with_text(rows, docs.columns, F.when(left < F.col("size"), first_words(whole, left)).otherwise(whole))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
