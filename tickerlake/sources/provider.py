"""Run a caller's function for every key on the executors, with bounded retries.

``keyed_collect`` is a lateral table function: for each key (a ticker) it
calls ``fetch(key)``, which returns a pandas DataFrame of cells, and emits
those cells plus one outcome row per key. Keys are spread over partitions
(``partitions`` caps how many fetches run at once); each key gets up to
``1 + retries`` calls and one key's failure never stops the others.

``collect_by_function`` takes functions that return frames of any shape, and
makes one table of them: rows and columns swapped, the first row as header and
only the first value row kept, each if wanted, and columns united by name.

The fetch function must be safe to repeat: a task that is retried after an
executor loss calls it again. Materialize the result once (write it, or
checkpoint it) before splitting cells from outcomes, as ``collect_by_function`` does.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import sanitize_label
from tickerlake.sources.tables import stored

OUTCOME_FIELDS = [
    T.StructField("attempts", T.IntegerType()),
    T.StructField("succeeded", T.BooleanType()),
    T.StructField("last_error", T.StringType()),
]
#: A frame's cell: its place, its row's label, its column's name, and its value as text of a Spark type.
FRAME_CELL = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in ("row", "col")]
    + [T.StructField(c, T.StringType()) for c in ("row_label", "name", "value", "value_type")]
)
#: More columns than this are data that should be rows.
MOST_COLUMNS = 2000


def _pandas_dtype(t: T.DataType):
    if isinstance(t, T.IntegerType):
        return "Int32"
    if isinstance(t, T.LongType):
        return "Int64"
    if isinstance(t, T.BooleanType):
        return "boolean"
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return "float64"
    return "object"


def keyed_collect(
    keys: DataFrame,
    fetch: Callable[..., pd.DataFrame],
    cell_schema: T.StructType,
    retries: int = 3,
    key: str = "ticker",
    partitions: int | None = None,
) -> DataFrame:
    """Cells of every key's response plus its outcome.

    Other columns of ``keys`` are passed to ``fetch`` by name; of repeated keys
    one counts, and NULL is none. Returns ``key``, ``kind`` ('cell' or
    'outcome'), the cell columns (NULL on outcome rows) and attempts /
    succeeded / last_error (NULL on cell rows).
    """
    allowed = 1 + max(retries, 0)
    out_schema = T.StructType(
        [T.StructField(key, T.StringType()), T.StructField("kind", T.StringType()), *cell_schema.fields, *OUTCOME_FIELDS]
    )
    cols = [f.name for f in out_schema.fields]
    cell_cols = [f.name for f in cell_schema.fields]

    dtypes = {f.name: _pandas_dtype(f.dataType) for f in out_schema.fields}

    inputs = [c for c in keys.columns if c != key]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, *given in batch[[key, *inputs]].itertuples(index=False, name=None):
                error, frame, n = None, None, 0
                while n < allowed:
                    n += 1
                    try:
                        frame = fetch(k, **dict(zip(inputs, given, strict=True)))
                        error = None
                        break
                    except Exception as exc:  # one key's failure must not stop the others
                        error = f"{type(exc).__name__}: {exc}"
                records = []
                if frame is not None:
                    for row in frame.reindex(columns=cell_cols).itertuples(index=False, name=None):
                        records.append({key: k, "kind": "cell", **dict(zip(cell_cols, row))})
                records.append({key: k, "kind": "outcome", "attempts": n, "succeeded": error is None, "last_error": error})
                yield pd.DataFrame.from_records(records, columns=cols).astype(dtypes)

    single = keys.withColumn(key, F.col(key).cast("string")).where(F.col(key).isNotNull()).dropDuplicates([key])
    if partitions:
        single = single.repartition(partitions, key)
    return single.mapInPandas(run, out_schema)


def _typed_text(value) -> tuple[str | None, str | None]:
    """A Python value as text, and the Spark type that reads it."""
    if value is None or value is pd.NaT or value is pd.NA or (isinstance(value, (float, np.floating)) and np.isnan(value)):
        return None, None
    if isinstance(value, (bool, np.bool_)):
        return str(bool(value)).lower(), "boolean"
    if isinstance(value, (int, np.integer)):
        return str(int(value)), "bigint"
    if isinstance(value, (float, np.floating)):
        return repr(float(value)), "double"
    if isinstance(value, decimal.Decimal) and value.is_finite():
        return format(value, "f"), f"decimal(38,{max(0, -value.as_tuple().exponent)})"
    if isinstance(value, dt.datetime):
        return value.isoformat(" "), "timestamp"
    if isinstance(value, dt.date):
        return value.isoformat(), "date"
    return str(value), "string"


def frame_cells(frame: pd.DataFrame) -> pd.DataFrame:
    """All cells of a frame, one row each."""
    names, labels = [str(c) for c in frame.columns], [str(i) for i in frame.index]
    columns = [frame.iloc[:, j].astype(object).tolist() for j in range(len(names))]
    cells = [(i, j, labels[i], names[j], *_typed_text(v)) for j, column in enumerate(columns) for i, v in enumerate(column)]
    return pd.DataFrame(cells, columns=FRAME_CELL.fieldNames())


def common_type(types: Iterable[str]) -> str:
    """The Spark type of a column whose values have these types; text if nothing else holds them all."""
    types = set(types)
    if len(types) == 1:
        return types.pop()
    scales = [int(t[len("decimal(38,") : -1]) for t in types if t.startswith("decimal")]
    if types and len(scales) == len(types):
        return f"decimal(38,{max(scales)})"
    return "double" if types and all(t in ("bigint", "double") or t.startswith("decimal") for t in types) else "string"


def united_rows(cells: DataFrame, reserved: Iterable[str]) -> DataFrame:
    """``ticker``, ``row``, ``row_label`` and a column for every name in ``cells``, NULL where a ticker lacks it.

    A column takes the type that all its values have. Names that differ only
    by case are one column; of equal names in a row the leftmost counts, and
    ``reserved`` ones are left out.
    """
    cells = cells.withColumn("folded", F.lower("name")).where(F.col("name").isNotNull() & ~F.lower("name").isin([*reserved]))
    names = cells.groupBy("folded").agg(
        F.min(F.struct("col", "name")).alias("first"), F.array_compact(F.collect_set("value_type")).alias("types")
    )
    found = names.limit(MOST_COLUMNS + 1).collect()
    if len(found) > MOST_COLUMNS:
        raise ValueError(f"the frames have more than {MOST_COLUMNS} different columns")
    found.sort(key=lambda r: (r.first["col"], r.first["name"]))
    leftmost = [
        F.min_by("value", F.when(F.col("folded") == r.folded, F.col("col"))).cast(common_type(r.types)).alias(r.first["name"]) for r in found
    ]
    return cells.groupBy("ticker", "row").agg(F.min("row_label").alias("row_label"), *leftmost)


def collect_by_function(
    spark: SparkSession,
    tickers: DataFrame | Iterable[str] | str,
    fetch: Callable[..., pd.DataFrame],
    retries: int = 3,
    adjust_header: bool = True,
    transpose: bool = True,
    only_take_latest: bool = True,
    at: dt.datetime | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """What ``fetch`` returns for each ticker, as one table, and the tickers that gave no row.

    ``tickers`` is one ticker, several, or a table with a column ``ticker``,
    such as the universe; its other columns are passed to ``fetch`` by name.
    ``fetch`` returns a pandas DataFrame of any shape. ``transpose`` swaps its
    rows and columns; ``adjust_header`` then takes the first row, with
    parentheses, spaces and slashes replaced, as column names;
    ``only_take_latest`` keeps the row at position 1, counted from 0 with the header.
    The table has ``process_date`` (the row's label), the frames' columns
    united by name, ``ticker`` and ``create_date``, the same for all (``at``,
    by default now, in UTC). The other table has ``ticker``, ``attempts`` and ``reason``.
    """
    if not isinstance(tickers, DataFrame):
        listed = [tickers] if isinstance(tickers, str) else tickers
        tickers = spark.createDataFrame([(t,) for t in listed], "ticker string")
    fetched = keyed_collect(tickers, lambda k, **given: frame_cells(fetch(k, **given)), FRAME_CELL, retries, partitions=partitions)
    fetched = stored(fetched, "collected-frames")
    cells = fetched.where("kind = 'cell'").select("ticker", *FRAME_CELL.fieldNames())
    if transpose:
        swapped = {"row": "col", "col": "row", "row_label": "name", "name": "row_label"}
        cells = cells.select("ticker", "value", "value_type", *[F.col(old).alias(new) for new, old in swapped.items()])
    if adjust_header:
        header = cells.where("row = 0").select("ticker", "col", sanitize_label("value").alias("name"))
        cells = cells.where("row > 0").drop("name").join(header, ["ticker", "col"])
    if only_take_latest:
        cells = cells.where("row = 1")
    rows = united_rows(cells, ("ticker", "process_date", "create_date"))
    values = [F.col(f"`{c.replace('`', '``')}`") for c in rows.columns[3:]]
    created = F.lit((at or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=at.tzinfo if at and at.tzinfo else dt.timezone.utc))
    table = rows.select(F.col("row_label").alias("process_date"), *values, "ticker", created.alias("create_date"))
    missing = F.when(F.col("succeeded"), F.lit("no such row")).otherwise(F.col("last_error")).alias("reason")
    failed = fetched.where("kind = 'outcome'").join(rows.select("ticker"), "ticker", "left_anti").select("ticker", "attempts", missing)
    return table, failed
