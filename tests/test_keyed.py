"""Keyed tables: an upsert gives what merging all rows gives, and leaves untouched buckets alone."""

import glob
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.session import job_folder
from tickerlake.sources.keyed import KeyedTable
from tickerlake.sources.warehouse import Warehouse

SCHEMA = T.StructType().add("ticker", "string").add("day", "integer").add("close", "string")


def newest(rows):
    return rows.groupBy("ticker").agg(F.max(F.struct("day", "close")).alias("last")).select("ticker", "last.day", "last.close")


def table(spark, **options):
    return KeyedTable(Warehouse(spark, job_folder(spark, "keyed-rows")), "prices", SCHEMA, ["ticker"], newest, **options)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def files_read(df):
    return {f.removeprefix("file://") for f in df.inputFiles()}


def test_ten_new_rows_leave_other_buckets_alone(spark):
    prices = table(spark, bucket_rows=50)
    # Prices made up for the test, one of them without a ticker.
    first = [(f"T{i}", 1, str(i)) for i in range(2000)] + [(None, 1, "7")]
    prices.upsert(spark.createDataFrame(first, SCHEMA))
    before = files_read(prices.read())
    assert len(before) > 40  # dealt into enough buckets for 50 rows each, some of which may be empty
    late = [(f"T{i}", i % 2 * 2, "new") for i in range(10)]  # half of them older than what is held
    prices.upsert(spark.createDataFrame(late, SCHEMA))
    after = files_read(prices.read())
    assert 1 <= len(before - after) <= 10 and len(after - before) <= 10
    assert rows_of(prices.read()) == rows_of(newest(spark.createDataFrame(first + late, SCHEMA)))
    assert all(os.path.exists(f) for f in before)  # a reader of the version before can go on


def test_a_growing_table_gets_more_buckets(spark):
    prices, rows = table(spark, bucket_rows=5), []
    for day in range(3):
        batch = [(f"T{i}", day, str(i)) for i in range(day * 50, day * 50 + 100)]
        prices.upsert(spark.createDataFrame(batch, SCHEMA))
        rows += batch
        assert rows_of(prices.read()) == rows_of(newest(spark.createDataFrame(rows, SCHEMA)))
    index = spark.read.parquet(f"{prices.wh.path('prices')}/version=000003/index")
    assert index.select("buckets").distinct().collect() == [(64,)]


def test_repeated_versions_and_empty_batches_change_nothing(spark):
    prices = table(spark)
    assert prices.read().count() == 0
    batch = spark.createDataFrame([("A", 1, "1"), ("A", 1, "1"), ("B", None, None)], SCHEMA)
    prices.upsert(batch, version=1)
    held = rows_of(prices.read())
    prices.upsert(spark.createDataFrame([("A", 2, "2")], SCHEMA), version=1)
    prices.upsert(batch.limit(0), version=2)
    assert rows_of(prices.read()) == held == [("A", 1, "1"), ("B", None, None)]
    assert len(glob.glob(f"{prices.wh.path('prices')}/version=*")) == 2
