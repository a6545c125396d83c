"""A Merkle manifest: one hash for a whole dataset, and for every record a proof that it belongs to it.

Records are leaves, in order within their group. A leaf's rank is written in
digits, one column for each level of the tree. Grouping these columns away, the
last digit first, puts the nodes of each run into their parent, until a row
holds the tree of a whole block, whose size is bounded. One transform walks that
tree and explodes it into leaves with their proofs, so leaves are never joined.
Blocks are the leaves of the next, far smaller trees, up to the groups' own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.llm.store import numbered, saved

#: Nodes that become one of the next level.
RUN = 2
#: Levels of the tree in one block; a block has RUN ** LEVELS leaves at most.
LEVELS = 8


def record_digest(*fields: Column) -> Column:
    """The SHA-256 of a record, in hex: each field as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings of a proof, from the leaf to the root, those of a level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``size``, the leaves in their group, and ``rank`` among them, from 0.

    Rows are dealt out by range and numbered where they lie, so a large group spreads over many tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("group", "place", "hash", "_row")]
    rows = numbered(leaves, "manifest-leaves").repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row")
    rows = saved(rows.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("group", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(
        F.col("group").alias("g"), F.col("part").alias("p"), (F.col("first") - before).alias("shift"), F.sum("n").over(group).alias("size")
    )
    found = F.col("group").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p"))
    return rows.join(saved(parts, "manifest-parts"), found).select("group", "size", (F.col("at") - F.col("shift")).alias("rank"), "hash", "record")


def _blocks(nodes: DataFrame) -> DataFrame:
    """The trees of all blocks of ``nodes``: ``group``, ``size``, ``block`` and ``node``, its ``hash`` above its ``kids``."""
    digits = [F.expr(f"rank div {RUN**i} % {RUN}").alias(f"digit{i}") for i in range(LEVELS)]
    block = F.expr(f"rank div {RUN**LEVELS}").alias("block")
    names = [f"digit{i}" for i in reversed(range(LEVELS))]
    rows = nodes.select("group", "size", block, *digits, F.struct("hash", "record").alias("node"))
    # One order serves all levels: each groups by what is left when the last column goes.
    rows = rows.repartition("group", "block").sortWithinPartitions("group", "size", "block", *names)
    for level in range(LEVELS):
        digit = F.col(names.pop())
        kids = [F.first(F.when(digit == i, F.col("node")), ignorenulls=True).alias(f"kid{i}") for i in range(RUN)]
        rows = rows.groupBy("group", "size", "block", *names).agg(*kids)
        kids = F.array_compact(F.array(*[f"kid{i}" for i in range(RUN)]))
        joined = F.concat(*[F.coalesce(F.col(f"kid{i}.hash"), F.lit("")) for i in range(RUN)])
        # A group's last node is its root and is not hashed again.
        parent = F.when(F.col("size") > RUN**level, F.sha2(joined, 256)).otherwise(joined)
        rows = rows.select("group", "size", "block", *names, F.struct(parent.alias("hash"), kids.alias("kids")).alias("node"))
    return rows


def _leaves_of(kids: Column, above: tuple[Column, ...] = ()) -> Column:
    """All leaves under ``kids`` with the siblings on their way up, nearest first."""

    def walk(kid: Column, i: Column) -> Column:
        left, right = F.slice(kids["hash"], F.lit(1), i), F.slice(kids["hash"], i + 2, F.lit(RUN))
        steps = (F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")), *above)
        if len(steps) < LEVELS:
            return _leaves_of(kid["kids"], steps)
        return F.array(F.struct(kid["hash"].alias("leaf"), kid["record"].alias("record"), F.array(*steps).alias("proof")))

    return F.flatten(F.transform(kids, walk))


def _proved(nodes: DataFrame, largest: int) -> DataFrame:
    """``group``, ``rank``, ``leaf``, ``record``, ``proof`` and the group's ``root`` for all ``nodes``."""
    trees = saved(_blocks(nodes), "manifest-blocks", "zstd")
    height = sum((F.when(F.col("size") > RUN**level, 1).otherwise(0) for level in range(LEVELS)), F.lit(0))
    above = F.array().cast("array<struct<left:string,right:string>>")
    if largest > RUN**LEVELS:
        size = F.expr(f"(size + {RUN**LEVELS - 1}) div {RUN**LEVELS}").alias("size")
        tops = trees.select("group", size, F.col("block").alias("rank"), "node.hash", F.struct("block").alias("record"))
        tops = _proved(tops, -(-largest // RUN**LEVELS)).select(
            F.col("group").alias("g"), F.col("record.block").alias("b"), F.col("proof").alias("above"), "root"
        )
        trees = trees.join(saved(tops, "manifest-tops"), F.col("group").eqNullSafe(F.col("g")) & (F.col("block") == F.col("b")))
        above, root = F.col("above"), F.col("root")
    else:
        root = F.col("node.hash").alias("root")
    leaves = trees.select("group", root, above.alias("above"), height.alias("height"), F.explode(_leaves_of(F.col("node.kids"))).alias("x"))
    proof = F.concat(F.slice("x.proof", F.lit(1), F.col("height")), "above").alias("proof")
    return leaves.select("group", "x.leaf", "x.record", proof, "root")


def _tree(leaves: DataFrame) -> DataFrame:
    nodes = _ranked(leaves)
    return _proved(nodes, nodes.agg(F.max("size")).first()[0] or 0)


def merkle_manifest(records: DataFrame, fields: list[str], group: str, order: str, keep: list[str]) -> DataFrame:
    """Every record's columns ``keep`` in ``record``, with ``leaf``, ``proof``, its group's ``subroot`` and the ``root`` of all.

    A leaf is the digest of ``fields``. Leaves of a group are in the order of
    the column ``order``, nulls first and ties by their hash; every two
    consecutive nodes become the hash of both, and the last one, if single, its
    own, while there are more than one. The groups' subroots, nulls first, lead
    to the root likewise. A proof lists for every level the siblings to the
    ``left`` and to the ``right``, joined. Repeated records are leaves of their
    own. Names of columns don't matter, and an empty table gives an empty result.
    """
    leaf = record_digest(*[F.col(f) for f in fields])
    leaves = records.select(
        F.col(group).alias("group"), F.col(order).alias("place"), leaf.alias("hash"), F.struct(*keep).alias("record")
    )
    proved = saved(_tree(leaves), "manifest-proofs", "zstd")
    roots = proved.select("group", F.col("root").alias("hash")).distinct()
    roots = roots.select(F.lit(0).alias("group"), F.col("group").alias("place"), "hash", F.struct("group").alias("record"))
    tops = _tree(roots).select(F.col("record.group").alias("g"), F.col("proof").alias("above"), F.col("root").alias("top"))
    joined = proved.join(saved(tops, "manifest-groups"), F.col("group").eqNullSafe(F.col("g")))
    return joined.select("record", "leaf", F.concat("proof", "above").alias("proof"), F.col("root").alias("subroot"), F.col("top").alias("root"))
