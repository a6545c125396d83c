"""Company snapshots: batch times, the current company table, per-snapshot dedup.

A snapshot is all ``ticker_summary`` rows of one ``batch_file``; the time in
the file name orders snapshots. Snapshots are small (one row per listed
company), but nothing here collects them: the newest batch time is a scalar
subquery and every other step is a join or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import batch_time, utc_date
from tickerlake.operators.latest import earliest_by
from tickerlake.schemas import COMPANY_ATTRIBUTES


def with_batch_time(df: DataFrame, source: str = "batch_file", name: str = "batch_time") -> DataFrame:
    return df.withColumn(name, batch_time(source))


def one_row_per_symbol(summary: DataFrame, by=("batch_file",)) -> DataFrame:
    """Per snapshot and exact symbol text, the row with the smallest numeric process_date."""
    num = F.col("process_date").try_cast("decimal(38,0)")
    payload = ["process_date", *COMPANY_ATTRIBUTES]
    return earliest_by(summary, [*by, "symbol"], [num.isNull(), num, F.col("process_date")], payload)


def current_companies(summary: DataFrame) -> DataFrame:
    """The current company table: the newest snapshot, one row per symbol.

    Returns ``symbol`` and the eight attributes. The newest batch time is found
    by a scalar subquery, so the filter runs inside the scan stage.
    """
    stamped = with_batch_time(summary.select("process_date", "symbol", *COMPANY_ATTRIBUTES, "batch_file"))
    newest = stamped.select(F.max("batch_time")).scalar()
    snapshot = stamped.where(F.col("batch_time") == newest).drop("batch_time")
    return one_row_per_symbol(snapshot, by=()).select("symbol", *COMPANY_ATTRIBUTES)


def snapshots(summary: DataFrame) -> DataFrame:
    """Every snapshot deduplicated by symbol, with its batch time."""
    dedup = one_row_per_symbol(summary, by=("batch_file",))
    return with_batch_time(dedup)


def snapshot_in_force(rows: DataFrame, summary: DataFrame, at: Column) -> DataFrame:
    """``rows`` with ``batch_file``, the newest company snapshot whose batch time is not after ``at``; NULL before the first.

    An interval join: every snapshot holds until the next one, and is listed
    for each day that it touches, so rows meet it by their day. Only the order
    of the snapshots, one row each, is found in a single task.
    """
    snaps = with_batch_time(summary.select("batch_file").distinct(), name="since").where(F.col("since").isNotNull())
    snaps = snaps.groupBy("since").agg(F.max("batch_file").alias("batch_file"))
    snaps = snaps.withColumn("until", F.lead("since").over(Window.orderBy("since")))
    last = snaps.where(F.col("until").isNull())
    days = snaps.select("*", F.explode(F.sequence(utc_date(F.col("since")), utc_date(F.col("until")))).alias("day"))
    found = (utc_date(at) == F.col("snap.day")) & (at >= F.col("snap.since")) & (at < F.col("snap.until"))
    joined = rows.join(days.select(F.struct("*").alias("snap")), found, "left")
    newest = F.when(at >= last.select("since").scalar(), last.select("batch_file").scalar())
    return joined.select(*[rows[c] for c in rows.columns], F.coalesce("snap.batch_file", newest).alias("batch_file"))


def attach_companies(facts: DataFrame, companies: DataFrame, ticker: str = "ticker") -> DataFrame:
    """Left join the company attributes on exact ticker = symbol; unmatched facts keep NULLs.

    The company table is one row per listed company. Spark broadcasts it when
    its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (AQE
    re-checks at run time) and otherwise plans a shuffle join on the key.
    """
    dim = companies.withColumnRenamed("symbol", "_symbol")
    return facts.join(dim, facts[ticker] == dim["_symbol"], "left").drop("_symbol")


def universe_symbols(summary: DataFrame) -> DataFrame:
    """The default ticker set: the newest snapshot's symbols as listed (page order, repeats kept)."""
    stamped = with_batch_time(summary.select("process_date", "symbol", "batch_file"))
    newest = stamped.select(F.max("batch_time")).scalar()
    return stamped.where(F.col("batch_time") == newest).select("process_date", F.col("symbol").alias("ticker"), "batch_file")


def select_tickers(df: DataFrame, tickers="default", universe: DataFrame | None = None, column: str = "ticker") -> DataFrame:
    """Rows of ``df`` for the chosen tickers.

    ``"default"`` means the universe (a DataFrame with a ``ticker`` column,
    joined as a semi join so the key set stays distributed); a list, tuple,
    set or DataFrame of tickers means those; any other value is one ticker.
    Explicit tickers need not be in the universe; repeats select once.
    """
    if isinstance(tickers, str) and tickers == "default":
        if universe is None:
            raise ValueError("the default ticker set needs a universe")
        keys = universe.select(F.col("ticker").alias(column)).distinct()
        return df.join(keys, column, "left_semi")
    if isinstance(tickers, DataFrame):
        return df.join(tickers.select(F.col(tickers.columns[0]).alias(column)).distinct(), column, "left_semi")
    if isinstance(tickers, (list, tuple, set, frozenset)):
        return df.where(F.col(column).isin(sorted(set(tickers))))
    return df.where(F.col(column) == tickers)
