"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a target number of words. A target above the source's size is
met by complete passes over the source first; what remains is filled by
documents in the order of exponential keys, divided by the documents' quality
weights, until the words are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.llm.store import saved
from tickerlake.llm.text_stats import SYMBOLS, matching_chars, word_count
from tickerlake.sources.tables import read_table

#: Steps per unit of the keys' logarithm. One step holds at most 0.37 / STEPS of a source, whatever the weights.
STEPS = 65536


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words per source, from one row per source with ``source`` and ``source_size``.

    Sources in code point order, null last, have the given weights in turn and
    share ``share`` times all words. No target exceeds ``most`` times its
    source; the excess goes to the others by weight until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    # By ascending cap per weight: the sources that reach their caps come first. From the first source that
    # stays below its cap on, all get the same words per unit of weight.
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    rows = rows.withColumn("place", F.row_number().over(by_cap))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))
    rows = rows.withColumn("level", F.min(fits).over(everything)["level"])
    target = F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("weight")), F.col("cap"))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """Every document with the words that the mixture takes of it.

    ``docs`` has ``record`` (anything to carry along), ``id``, ``source``,
    ``size`` (words) and ``quality`` (a weight); the result has ``record``,
    ``size``, ``source_size``, ``target`` and ``taken``. Of the document at the
    end of a source's target only the words still missing are taken. The draw
    depends on the id and ``seed``, so reruns agree; rows with the same id
    share a draw. Null or negative sizes count as 0, quality is at least 0.001.
    An empty table gives an empty result.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("id"), F.lit(seed)), 11) + 0.5) / float(2**53)
    rows = docs.select(
        "record",
        "id",
        "source",
        F.greatest(F.coalesce(F.col("size"), F.lit(0)), F.lit(0)).cast("long").alias("size"),
        (-F.ln(uniform) / F.greatest(F.coalesce(F.col("quality"), F.lit(0.0)), F.lit(0.001))).alias("key"),
    )
    rows = saved(rows.withColumn("step", F.floor(F.ln("key") * STEPS)), "mix-keys")
    steps = saved(rows.groupBy("source", "step").agg(F.sum("size").alias("words")), "mix-steps")
    targets = saved(
        source_targets(steps.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most),
        "mix-targets",
    )
    # Where each source's fractional pass ends: the step that its missing words fall into.
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes).withColumn(
        "rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size")
    )
    running = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        steps.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .withColumnRenamed("source", "s")
        .join(plan, F.col("s").eqNullSafe(F.col("source")))
        .where("before <= rest and rest < before + words")
        .select("s", F.col("step").alias("last_step"), "before")
    )
    plan = saved(
        plan.join(ends, F.col("s").eqNullSafe(F.col("source")), "left").drop("s").withColumnRenamed("source", "s"),
        "mix-plan",
    )
    rows = rows.join(plan, F.col("s").eqNullSafe(F.col("source")))
    # A source without a last step takes none or all of its documents again, as its rest says.
    inside = F.when(F.col("last_step").isNull(), F.col("rest") > 0).otherwise(F.col("step") < F.col("last_step"))
    at_end = F.coalesce(F.col("step") == F.col("last_step"), F.lit(False))
    order = Window.partitionBy("source").orderBy("key", "id", "size")
    so_far = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    result = ["record", "size", "source_size", "target"]
    whole = F.col("passes") * F.col("size")
    settled = rows.where(~at_end).select(*result, (whole + F.when(inside, F.col("size")).otherwise(0)).alias("taken"))
    left = F.greatest(F.col("rest") - F.col("before") - so_far, F.lit(0))
    cut = rows.where(at_end).select(*result, (whole + F.least(left, F.col("size"))).alias("taken"))
    return settled.unionByName(cut)


def text_quality(text: Column) -> Column:
    """A quality weight from 0 to 1 that falls with the symbols per character."""
    clean = F.coalesce(text, F.lit(""))
    return 1 / (1 + 20 * matching_chars(clean, SYMBOLS) / (F.length(clean) + 1))


def mix_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The library's mixture: sources weigh 5, 2, 1 in turn, and half as many words again, none over twice its source.

    ``record`` of the result holds the columns ``keep`` of each document.
    """
    text = F.col("text")
    rows = docs.select(
        F.struct(*keep).alias("record"),
        F.col("doc_id").alias("id"),
        "source",
        word_count(text).alias("size"),
        text_quality(text).alias("quality"),
    )
    return mix_sources(rows, weights=(5, 2, 1), share=1.5, most=2)


def source_mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixture takes of every document."""
    mixed = mix_documents(read_table(spark, folder, "documents"), ["doc_id"])
    return mixed.select(F.col("record.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")
