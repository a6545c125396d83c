"""The Merkle manifest against a tree built in plain Python, on made-up records."""

import hashlib

from pyspark.sql import functions as F

from tickerlake.llm import manifest
from tickerlake.llm.manifest import folded_root, merkle_manifest, record_digest

SCHEMA = "id long, kind string, note string, rank int, node string, record string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(leaves):
    """The root, and for each leaf the siblings to its left and right by level."""
    proofs, nodes, under = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes, under = [_hash(*(nodes[i] for i in r)) for r in runs], [sum((under[i] for i in r), []) for r in runs]
    return nodes[0], proofs


def _expected(rows):
    kinds = sorted({r[1] for r in rows}, key=lambda k: (k is not None, (k or "").encode()))
    groups = [sorted((r[0] is not None, r[0] or 0, _leaf(r)) for r in rows if r[1] == k) for k in kinds]
    trees = [_tree([leaf for *_, leaf in g]) for g in groups]
    root, above = _tree([subroot for subroot, _ in trees])
    return sorted(
        (leaf, p + top, subroot, root)
        for g, (subroot, proofs), top in zip(groups, trees, above, strict=True)
        for (*_, leaf), p in zip(g, proofs, strict=True)
    )


def test_proofs(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 3)  # several blocks and levels of blocks with few rows
    rows = [(i, "abc"[i % 7 % 3], "é" * (i % 5), None, "x", None) for i in range(90)]
    rows += [(7, "a", "same", 1, None, "r")] * 3 + [(None, None, None, None, None, None), (5, "alone", "", 0, "", ""), (1, "é", "", 0, "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    proved = merkle_manifest(table, table.columns, "kind", "id", ["id", "rank", "node", "record"])
    folded = proved.withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, [tuple(s) for s in r.proof], r.subroot, r.root) for r in folded) == _expected(rows)
    assert all(r.folded == r.root for r in folded)
    assert {r.record.record for r in folded} == {None, "r", ""}


def test_changed_record_is_found(spark):
    table = spark.createDataFrame([(i, "k", "note") for i in range(5)], "id long, kind string, note string")
    proved = merkle_manifest(table, table.columns, "kind", "id", table.columns)
    changed = record_digest(F.col("record.id"), F.col("record.kind"), F.lit("other"))
    assert proved.where(folded_root(changed, F.col("proof")) == F.col("root")).count() == 0


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert merkle_manifest(table, table.columns, "kind", "id", table.columns).collect() == []
