"""Intermediate tables in the shared job folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import job_folder


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of this run and return it as a table of its own."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``_row``, a number of its own for each row, written out so that it stays the same."""
    return saved(df.withColumn("_row", F.monotonically_increasing_id()), name, "zstd")
