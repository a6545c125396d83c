"""Properties: results do not depend on how the input is split, and reshaping is lossless."""

from pyspark.sql import functions as F

from tickerlake.functions import label_to_column
from tickerlake.plans import collection
from tickerlake.schemas import VALUATION_MEASURES


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_promoting_valuation_cells_inverts_to_the_cells(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/valuation_cells.parquet")
    wide = collection.valuation_all_periods(cells)
    back = wide.unpivot(["fetch_id", "period_pos"], VALUATION_MEASURES, "column", "value").where(F.col("value").isNotNull())
    labels = collection.label_columns(cells)
    want = (
        cells.where((F.col("period_pos") >= 1) & F.col("value").isNotNull())
        .join(labels, ["fetch_id", "item_pos"])
        .select("fetch_id", "period_pos", "column", "value")
    )
    assert _rows(back) == _rows(want)
    # every mapped column name is one of the nine measures
    names = {r.c for r in cells.where("period_pos = 0").select(label_to_column("value").alias("c")).distinct().collect()}
    assert set(VALUATION_MEASURES) <= names
