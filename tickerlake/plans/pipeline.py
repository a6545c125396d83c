"""The scheduled refresh, end to end.

One call reads the company list from the newest constituent page, collects
those companies' latest valuations and price bars for a date range, lands the
three datasets as CSV batches named by the batch time, ingests them into the
warehouse (incrementally, or from scratch), and serves the three views. Every step is a Spark job over the provider feeds; the only
driver-side values are the batch time and the date range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.snapshots import one_row_per_symbol, with_batch_time
from tickerlake.plans import collection, ingest
from tickerlake.schemas import COMPANY_ATTRIBUTES, PRICE_COLUMNS, STATS_COLUMNS
from tickerlake.sources.html import company_list_from_pages, first_tables
from tickerlake.sources.landing import LandingFolder
from tickerlake.sources.tables import stored
from tickerlake.sources.warehouse import Warehouse

TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def batch_label(at: dt.datetime) -> str:
    """The batch time as written in landed names: 'YYYY-MM-DD  HH MM SS' (UTC)."""
    return at.strftime("%Y-%m-%d  %H %M %S")


def _text(c) -> F.Column:
    return F.col(c).cast("string")


def collected_stats(valuation_cells: DataFrame, universe: DataFrame, label: str) -> DataFrame:
    """The universe's latest valuation rows as landed text, stamped with the batch."""
    v = collection.collect_valuation_stats(valuation_cells).join(universe, "ticker", "left_semi")
    return v.select(
        *[c for c in STATS_COLUMNS if c != "create_date"],
        F.date_format(F.to_utc_timestamp("create_date", F.current_timezone()), TIME_TEXT).alias("create_date"),
        F.lit(f"stats {label} .csv").alias("batch_file"),
    )


def collected_prices(spark, daily_bars, summary, at: dt.datetime, start: dt.date, end: dt.date, interval: str, label: str) -> DataFrame:
    """The universe's bars for [start, end] at ``interval`` as landed text, stamped with the batch."""
    request = spark.createDataFrame(
        [(1, at, "prices", None, start.strftime("%m/%d/%Y"), end.strftime("%m/%d/%Y"), interval, 3)],
        "request_id long, requested_at timestamp, dataset string, tickers array<string>, start_date string, "
        "end_date string, interval string, retries int",
    )
    bars = collection.collect_price_history(request, daily_bars, summary)
    stamp = at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return bars.select(
        F.date_format("bar_date", "yyyy-MM-dd").alias("process_date"),
        *[_text(c) for c in ["open", "high", "low", "close", "adjclose", "volume"]],
        "ticker",
        F.lit(stamp).alias("create_date"),
        F.lit(f"stock_prices {label}.csv").alias("batch_file"),
    ).select(*PRICE_COLUMNS, "batch_file")


def listed_companies(pages: DataFrame) -> DataFrame:
    """The companies on the page that was fetched last, of those with a usable table: process_date, symbol and attributes."""
    usable = first_tables(pages).where("status = 'ok'").join(pages.select("page_id", "fetched_at"), "page_id")
    newest = usable.select(F.max_by("page_id", F.struct("fetched_at", "page_id"))).scalar()
    companies = company_list_from_pages(pages.where(F.col("page_id") == newest))
    return companies.where(F.col("symbol").isNotNull()).select("process_date", "symbol", *COMPANY_ATTRIBUTES)


def held_companies(summary: DataFrame) -> DataFrame:
    """The newest company snapshot that the warehouse holds, for a refresh without a usable page."""
    stamped = with_batch_time(summary)
    newest = stamped.select(F.max("batch_time")).scalar()
    snap = one_row_per_symbol(stamped.where(F.col("batch_time") == newest).drop("batch_time"), by=())
    return snap.select("process_date", "symbol", *COMPANY_ATTRIBUTES)


def end_to_end_refresh(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    valuation_cells: DataFrame,
    daily_bars: DataFrame,
    pages: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    interval: str = "1mo",
    at: dt.datetime | None = None,
    start_over: bool = False,
) -> DataFrame:
    """Collect, land, ingest and serve; returns the per-file load report of this batch.

    The newest of the constituent ``pages`` (page_id, fetched_at, html) becomes the
    company table and is the universe of this run; without a usable one the held table stays both.
    ``start`` and ``end`` default to the UTC day of ``at`` (now by default);
    ``start_over`` rebuilds the tables from this batch alone.
    """
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start = start or at.date()
    end = end or at.date()
    label = batch_label(at)
    batch = F.lit(f"tickers_summary {label}.csv").alias("batch_file")
    companies = stored(listed_companies(pages).select("*", batch), "listed-companies")
    if not companies.limit(1).count():
        companies = stored(held_companies(wh.read("ticker_summary")).select("*", batch), "held-companies")
    universe = companies.select(F.col("symbol").alias("ticker"))
    stats = collected_stats(valuation_cells, universe, label)
    prices = collected_prices(spark, daily_bars, companies, at, start, end, interval, label)
    ingest.write_landing_batches(wh, landing, prices, stats, companies)
    if start_over:  # over all that has landed, so that later refreshes leave the older batches out
        return ingest.full_rebuild(spark, wh, LandingFolder(spark, landing))
    return ingest.refresh_incremental(spark, wh, LandingFolder(spark, landing))
