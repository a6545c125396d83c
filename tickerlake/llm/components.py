"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every node of ``links``.

    ``links`` has two long columns ``a`` and ``b``; nulls and loops are left
    out, repeated links do no harm. In turn every node hands its larger and its
    smaller neighbours to the smallest of them, until each component is a star.
    The number of links never grows, and each step is written out before the next.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    edges, before = saved(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select(F.col("hi").alias("u"), F.least("hi", "m").alias("m"))
        larger = edges.join(least, F.col("lo") == F.col("u")).select("hi", F.col("m").alias("lo")).distinct()
        larger = saved(larger, "links")
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(least.withColumnRenamed("hi", "u"), F.col("hi") == F.col("u"))
        smaller = smaller.where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = saved(smaller.unionByName(least.withColumnRenamed("m", "lo")).distinct(), "links")
