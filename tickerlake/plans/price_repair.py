"""Completing and correcting the landed price history from what the provider reports.

Both jobs compare the history with the provider's daily bars, land what is
missing or wrong as a CSV price batch of its own, and ingest that batch like
any other. Rows held before never change; the newest delivery of a bar counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import batch_time, parse_decimal
from tickerlake.operators.bars import BAR_FIELDS, one_bar_per_day
from tickerlake.operators.latest import latest_by
from tickerlake.plans import sqlparts as S
from tickerlake.plans.ingest import land_batches, refresh_incremental
from tickerlake.schemas import PRICE_COLUMNS
from tickerlake.sources.landing import LandingFolder
from tickerlake.sources.tables import stored
from tickerlake.sources.warehouse import Warehouse

WHITE_SPACE = " \t\n\x0b\f\r"
#: Prices that differ by no more than this are the same.
TOLERANCE = 0.01


def _keyed(df: DataFrame, day: Column) -> DataFrame:
    """``df`` with what identifies a bar on both sides: the ticker without case and padding, and the day as text."""
    return df.withColumns({"bar_ticker": F.upper(F.btrim("ticker", F.lit(WHITE_SPACE))), "bar_day": day})


def _provider_bars(daily_bars: DataFrame) -> DataFrame:
    return _keyed(one_bar_per_day(daily_bars), F.date_format("bar_date", "yyyy-MM-dd"))


def bars_to_backfill(daily_bars: DataFrame, prices: DataFrame) -> DataFrame:
    """The provider's bars, one per ticker and day, of which the history holds no delivery."""
    held = _keyed(prices.select("ticker", "process_date"), F.substring("process_date", 1, 10)).select("bar_ticker", "bar_day").distinct()
    return _provider_bars(daily_bars).join(held, ["bar_ticker", "bar_day"], "left_anti").select("ticker", "bar_date", *BAR_FIELDS)


def bars_to_correct(daily_bars: DataFrame, prices: DataFrame) -> DataFrame:
    """The held bars with a wrong value: ticker, bar_date, ``wrong`` (field, loaded, corrected) and the corrected texts.

    The newest delivery of a bar is compared. A value is wrong if the provider
    has one other than 0 and the loaded text is no number or a different one.
    """
    order = ["process_date", *BAR_FIELDS, "ticker", "batch_file"]
    held = _keyed(prices.select(*PRICE_COLUMNS, "batch_file"), F.substring("process_date", 1, 10))
    newest = [F.col("create_date"), batch_time("batch_file"), *[F.col(c) for c in order]]
    held = latest_by(held, ["bar_ticker", "bar_day"], newest, BAR_FIELDS).select(
        "bar_ticker", "bar_day", F.struct(*BAR_FIELDS).alias("loaded")
    )
    both = _provider_bars(daily_bars).join(held, ["bar_ticker", "bar_day"])
    wrong, texts = [], []
    for field in BAR_FIELDS:
        loaded, reported = F.col(f"loaded.{field}"), F.col(field)
        apart = F.abs(parse_decimal(loaded, 30, 10) - reported) > (0 if field == "volume" else F.lit(TOLERANCE).cast("decimal(3,2)"))
        is_wrong = (reported != 0) & F.coalesce(apart, F.lit(True))
        value = F.struct(F.lit(field).alias("field"), loaded.alias("loaded"), reported.cast("decimal(18,4)").alias("corrected"))
        wrong.append(F.when(is_wrong, value))
        texts.append(F.when(is_wrong, reported.cast("string")).otherwise(loaded).alias(field))
    found = both.select("ticker", "bar_date", F.array_compact(F.array(*wrong)).alias("wrong"), *texts)
    return found.where(F.size("wrong") > 0)


def append_prices(wh: Warehouse, landing: str, bars: DataFrame, at: dt.datetime) -> None:
    """Land ``bars`` as the price batch of the time ``at`` (UTC) and ingest all that has landed."""
    batch = F.lit(f"stock_prices {at:%Y-%m-%d  %H %M %S}.csv").alias("batch_file")
    rows = bars.select(
        F.date_format("bar_date", "yyyy-MM-dd").alias("process_date"), *[F.col(c).cast("string").alias(c) for c in BAR_FIELDS],
        "ticker", F.lit(f"{at:%Y-%m-%d %H:%M:%S.%f}").alias("create_date"), batch,
    )
    if land_batches(wh, landing, "stock_prices", rows):
        refresh_incremental(wh.spark, wh, LandingFolder(wh.spark, landing))


def _repair(wh: Warehouse, landing: str, find, daily_bars: DataFrame, at: dt.datetime | None) -> DataFrame:
    if wh.holds(landing):  # a batch that a stopped run has landed counts as delivered
        refresh_incremental(wh.spark, wh, LandingFolder(wh.spark, landing))
    found = stored(find(daily_bars, wh.read("stock_prices")), "price-repair")
    append_prices(wh, landing, found, at or dt.datetime.now(dt.timezone.utc))
    return found


def backfill_price_history(wh: Warehouse, landing: str, daily_bars: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Append every provider bar that the price history lacks, and return these bars; a second run finds none."""
    return _repair(wh, landing, bars_to_backfill, daily_bars, at)


def correct_price_history(wh: Warehouse, landing: str, daily_bars: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Append a corrected delivery of every held bar with wrong values, and return these values, one per row."""
    found = _repair(wh, landing, bars_to_correct, daily_bars, at)
    return found.select("ticker", "bar_date", F.inline("wrong"))


_KEY = r"upper(trim({0}.ticker, E' \t\n\x0b\f\r'))"

BACKFILL_PRICE_HISTORY_SQL = f"""
WITH {S.DAILY_CTE}
SELECT ticker, bar_date, open, high, low, close, adjclose, volume FROM daily d WHERE NOT EXISTS (
  SELECT 1 FROM stock_prices p WHERE {_KEY.format('p')} = {_KEY.format('d')} AND p.process_date[:10] = strftime(d.bar_date, '%Y-%m-%d'))
"""


def _wrong_sql(field: str) -> str:
    number = S.parse_sql(f"h.{field}", 30, 10)
    return (
        f"SELECT d.ticker, bar_date, '{field}' AS field, h.{field} AS loaded, CAST(d.{field} AS DECIMAL(18,4)) AS corrected FROM daily d JOIN held h "
        f"ON h.t = {_KEY.format('d')} AND h.day = strftime(d.bar_date, '%Y-%m-%d') "
        f"WHERE d.{field} <> 0 AND coalesce(abs({number} - d.{field}) > {0 if field == 'volume' else TOLERANCE}, true)"
    )


CORRECT_PRICE_HISTORY_SQL = f"""
WITH {S.DAILY_CTE},
held AS (
  SELECT *, {_KEY.format('p')} AS t, process_date[:10] AS day FROM stock_prices p
  QUALIFY row_number() OVER (PARTITION BY t, day ORDER BY create_date DESC NULLS LAST, {S.batch_time_sql('batch_file')} DESC NULLS LAST,
    {', '.join(f'{c} DESC NULLS LAST' for c in ['process_date', *BAR_FIELDS, 'p.ticker', 'batch_file'])}) = 1
)
{' UNION ALL '.join(map(_wrong_sql, BAR_FIELDS))}
"""
