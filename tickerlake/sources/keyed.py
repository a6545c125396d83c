"""Tables with one row per key, kept in buckets so that an upsert rewrites only those it touches.

A version of table ``t`` is a folder ``<root>/t/version=<n>/`` with

* ``rows/bucket=<b>/``: the rows of the buckets that this version changed;
* ``index/``: for every bucket of the table, the version that holds it, and its rows.

A version is renamed into place as a whole, so readers see all of an upsert or
nothing of it. Keys are unique and dealt by their hash, so buckets are of even
size; when they grow too large on average, the table is dealt into more of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.sources.warehouse import Warehouse

#: Rows of a bucket, on average and at most; one task writes a bucket.
BUCKET_ROWS = 4_000_000
LEAST_BUCKETS = 16
_INDEX = "bucket int, version int, rows long, buckets int"


class KeyedTable:
    """Table ``name`` of a warehouse, with ``keys`` telling its rows apart.

    ``merge`` makes one row per key of any rows with the table's columns; it
    must not matter whether some of them were merged before.
    """

    def __init__(
        self,
        wh: Warehouse,
        name: str,
        schema: T.StructType,
        keys: list[str],
        merge: Callable[[DataFrame], DataFrame],
        bucket_rows: int = BUCKET_ROWS,
    ):
        self.wh, self.name, self.schema, self.keys, self.merge, self.bucket_rows = wh, name, schema, keys, merge, bucket_rows

    def _folder(self, version: int) -> str:
        return f"{self.wh.path(self.name)}/version={version:06d}"

    def _index(self, version: int | None) -> dict[int, Row]:
        """Where each bucket lies, as of a version; one small row for each."""
        if version is None:
            return {}
        rows = self.wh.spark.read.schema(_INDEX).parquet(f"{self._folder(version)}/index").collect()
        return {row.bucket: row for row in rows}

    def _rows(self, places: list[Row]) -> DataFrame:
        if not places:
            return self.wh.spark.createDataFrame([], self.schema)
        folders = [f"{self._folder(p.version)}/rows/bucket={p.bucket}" for p in places]
        return self.wh.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The rows of the newest version; none before the first upsert."""
        return self._rows(list(self._index((self.wh.versions(self.name) or [None])[-1]).values()))

    def upsert(self, incoming: DataFrame, version: int | None = None) -> None:
        """Merge ``incoming`` into the table as its next version, or as ``version``, unless that is there already."""
        versions = self.wh.versions(self.name)
        if version in versions:
            return
        before = [v for v in versions if version is None or v < version]
        version = version or (before or [0])[-1] + 1
        index = self._index(before[-1] if before else None)

        staging = self.wh.staging(self.name)
        # Merged first, a key that many new rows share is one row when they are dealt out.
        self.merge(incoming.select(*self.schema.fieldNames())).write.parquet(f"{staging}/incoming")
        new = self.wh.spark.read.schema(self.schema).parquet(f"{staging}/incoming")
        held = next((place.buckets for place in index.values()), LEAST_BUCKETS)
        buckets = self._buckets(held, sum(place.rows for place in index.values()) + new.count())
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int").alias("bucket")
        if buckets == held:
            touched = [row.bucket for row in new.select(bucket).distinct().collect()]
            old = [index.pop(b) for b in touched if b in index]
        else:
            old, index = list(index.values()), {}
        merged = self.merge(self._rows(old).unionByName(new)) if old else new
        merged.select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{staging}/rows")

        written = self.wh.spark.read.schema("bucket int").parquet(f"{staging}/rows")
        places = [(row.bucket, version, row["count"], buckets) for row in written.groupBy("bucket").count().collect()]
        places += [tuple(place) for place in index.values()]
        self.wh.spark.createDataFrame(places, _INDEX).coalesce(1).write.parquet(f"{staging}/index")
        self.wh.install(staging, self._folder(version))

    def _buckets(self, held: int, rows: int) -> int:
        while rows > held * self.bucket_rows:
            held *= 2
        return held
