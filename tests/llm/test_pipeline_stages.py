"""Stages between documents and documents keep every column, whatever its name."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Names that the stages' own steps might use for theirs.
EXTRA = ["_row", "removed_lines", "lines", "removed", "_pass", "pass", "_taken", "taken", "size", "record", "row", "id", "a.b"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
CHANGING = [corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix]


@pytest.mark.parametrize("stage", CHANGING)
def test_stage_keeps_columns(spark, stage):
    text = "\n".join(" ".join(f"w{i}-{j}" for j in range(8)) for i in range(9))
    rows = [(1, "a", "en", len(text), text), (2, "a", "en", None, text + " more"), (3, None, None, 3, "x y"), (None, "b", "en", 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit(name).alias(name) for name in EXTRA])
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    kept = got.collect()
    assert {r.doc_id for r in kept} >= {1, 3}
    assert all(r[name] == name for r in kept for name in EXTRA)
    assert all(r.n_chars in (len(r.text or ""), dict((x[0], x[3]) for x in rows)[r.doc_id], None) for r in kept)
    assert stage(spark, docs.limit(0), "").count() == 0
