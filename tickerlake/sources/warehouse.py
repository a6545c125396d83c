"""Job-owned table folders: append-only history and versioned snapshots.

A warehouse is one root folder (on a cluster, under the shared
``spark.checkpoint.dir`` or any Hadoop path the jobs own):

* history tables (``stock_prices``, ``stats``, quarantine) are folders of
  loads, ``<root>/<table>/gen=<g>/load=<id>/``; a load is written under a
  hidden staging name and renamed into place, so readers never see half a
  load, and a load id already present is not written again (idempotent
  retries); a rebuild starts a new generation and readers see only the
  newest one;
* snapshot tables (``ticker_summary``) are folders of versions,
  ``<root>/<table>/version=<n>/``; a new version is staged, then renamed, and
  readers take the highest version present. Tables with one row per key have
  versions of their own kind (``tickerlake.sources.keyed``).

Nothing is deleted or overwritten: folders are only created under the root
and renamed from their own staging names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schemas import DATASET_COLUMNS, text_schema

HISTORY_TABLES = ("stock_prices", "stats")
SNAPSHOT_TABLES = ("ticker_summary",)
REBUILT_FILES = "_rebuilt_files"


def table_schema(name: str) -> T.StructType:
    """Text columns of a landed table, its batch_file, and where a record was read (NULL for seeded rows)."""
    base = text_schema([*DATASET_COLUMNS[name], "batch_file", "file_path"])
    return base.add("line_no", T.IntegerType(), True)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, p: str) -> bool:
        return self._fs.exists(self._Path(p))

    def holds(self, folder: str) -> bool:
        """Does this folder, given by its whole path, exist?"""
        return self._exists(folder)

    def _children(self, p: str, prefix: str) -> list[str]:
        if not self._exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(p)) if s.getPath().getName().startswith(prefix)]

    def _publish(self, df: DataFrame, final: str, fmt: str = "parquet", **options) -> bool:
        """Write ``df`` under a hidden staging name, then rename it to ``final``.

        A folder already published under ``final`` is kept as it is (a retried
        load with the same id), so nothing is ever overwritten or deleted.
        """
        if self._exists(final):
            return False
        parent = final.rsplit("/", 1)[0]
        staging = f"{parent}/_staging-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").options(**options)
        getattr(writer, fmt)(staging)
        self._fs.mkdirs(self._Path(parent))
        self.install(staging, final)
        return True

    def staging(self, table: str) -> str:
        """A new hidden folder beside the loads or versions of ``table``."""
        return f"{self.path(table)}/_staging-{uuid.uuid4().hex}"

    def install(self, staging: str, final: str) -> None:
        """Rename a folder that is completely written to the name that readers look for."""
        if not self._fs.rename(self._Path(staging), self._Path(final)):
            raise RuntimeError(f"could not publish {final}")

    # -- history tables
    def generation(self, table: str) -> int:
        gens = [int(n.split("=", 1)[1]) for n in self._children(self.path(table), "gen=")]
        return max(gens) if gens else 1

    def start_generation(self, table: str, df: DataFrame, load_id: str) -> int:
        """Start the table afresh with ``df`` as its only load; readers switch when it is complete.

        The new generation is staged with its load (and, for landed history,
        its batch catalog) and renamed into place in one step, so readers see
        either the old table or the whole new one, never an empty one. A retry
        with a load id that the current generation has changes nothing.
        """
        g = self.generation(table)
        if load_id in self.loads(table):
            return g
        g += 1
        staging = self.staging(table)
        df.write.mode("errorifexists").parquet(f"{staging}/load={load_id}")
        if table in HISTORY_TABLES:
            batches = self.spark.read.parquet(f"{staging}/load={load_id}").select("batch_file").distinct()
            self._publish(batches, f"{self.path('_batches/' + table)}/gen={g}/load={load_id}")
        self.install(staging, f"{self.path(table)}/gen={g}")
        return g

    def loads(self, table: str) -> set[str]:
        """The load ids in a table's current generation."""
        names = self._children(f"{self.path(table)}/gen={self.generation(table)}", "load=")
        return {n.split("=", 1)[1] for n in names}

    def append(self, table: str, df: DataFrame, load_id: str) -> bool:
        """Add a load to a history table; a load id that is already present is not written again.

        For the landed history tables, the batch files of the load are also
        recorded in a small catalog (one row per batch), so checking which
        batches are held never scans the history itself.
        """
        g = self.generation(table)
        wrote = self._publish(df, f"{self.path(table)}/gen={g}/load={load_id}")
        if table in HISTORY_TABLES:
            batches = self.read_load(table, load_id).select("batch_file").distinct()
            self._publish(batches, f"{self.path('_batches/' + table)}/gen={g}/load={load_id}")
        return wrote

    def held_batches(self, table: str) -> DataFrame:
        """Distinct batch_file values held by a table (its current generation or version)."""
        if table not in HISTORY_TABLES:
            return self.read(table).select("batch_file").distinct()
        folder = f"{self.path('_batches/' + table)}/gen={self.generation(table)}"
        if not self._children(folder, "load="):
            return self.spark.createDataFrame([], "batch_file string")
        return self.spark.read.schema("batch_file string").parquet(f"{folder}/load=*").distinct()

    def read_history(self, table: str, schema=None) -> DataFrame:
        schema = schema or table_schema(table)
        folder = f"{self.path(table)}/gen={self.generation(table)}"
        if not self._children(folder, "load="):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{folder}/load=*")

    def read_load(self, table: str, load_id: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(table)}/gen={self.generation(table)}/load={load_id}")

    # -- snapshot tables
    def versions(self, table: str) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in self._children(self.path(table), "version="))

    def replace(self, table: str, df: DataFrame) -> int:
        """Write a new version of a snapshot table; readers switch to it once it is in place."""
        v = (self.versions(table) or [0])[-1] + 1
        self._publish(df, f"{self.path(table)}/version={v:06d}")
        return v

    def write_version(self, table: str, df: DataFrame, version: int) -> bool:
        """Write version ``version`` unless it exists (idempotent for replayed stream batches)."""
        return self._publish(df, f"{self.path(table)}/version={version:06d}")

    def read_snapshot(self, table: str, schema=None) -> DataFrame:
        schema = schema or table_schema(table)
        vs = self.versions(table)
        if not vs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/version={vs[-1]:06d}")

    def rebuilt_files(self) -> DataFrame:
        """``file_path`` of every landed file that the last full rebuild saw; later loads leave them out."""
        return self.read_snapshot(REBUILT_FILES, "file_path string")

    # -- the three landed tables
    def read(self, table: str) -> DataFrame:
        return self.read_snapshot(table) if table in SNAPSHOT_TABLES else self.read_history(table)

    def write_text(self, df: DataFrame, final: str, **options) -> None:
        """Publish CSV text files at ``final`` (staged, then renamed into place)."""
        self._publish(df, final, fmt="csv", **options)



def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the columns of ``table``; columns it lacks (where a record was read) are NULL."""
    return df.select(*[df[f.name].cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in table_schema(table).fields])


def history_columns(table: str) -> list[str]:
    return [*DATASET_COLUMNS[table], "batch_file", "file_path", "line_no"]
