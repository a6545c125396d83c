"""Backfills and corrections of a made-up price history, run twice."""

import datetime as dt
from decimal import Decimal

from tickerlake.plans.price_repair import backfill_price_history, correct_price_history
from tickerlake.schemas import PRICE_COLUMNS
from tickerlake.session import job_folder
from tickerlake.sources.warehouse import Warehouse

BARS = "ticker string, bar_date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), adjclose decimal(18,4), volume bigint"
DAY = dt.date(2024, 1, 2)


def _bar(ticker, day, close, volume=10):
    return ticker, DAY + dt.timedelta(day), Decimal(1), Decimal(2), Decimal(1), Decimal(close), None, volume


def _held(ticker, day, close, volume="10.0", stamp="2024-01-09"):
    label = f"stock_prices {stamp}  21 00 00.csv"
    return f"{DAY + dt.timedelta(day)}", "1", "2.00", "1", close, "N/A", volume, ticker, f"{stamp} 21:00:00", label


def test_history_is_completed_and_corrected(spark):
    wh = Warehouse(spark, job_folder(spark, "repair"))
    held = [_held(" aaa\t", 0, "5"), _held("AAA", 1, "bad", "11"), _held("AAA", 2, "9", stamp="2024-01-08"), _held("AAA", 2, "5.01")]
    wh.append("stock_prices", spark.createDataFrame(held, ", ".join(f"{c} string" for c in [*PRICE_COLUMNS, "batch_file"])), "seed")
    before = {tuple(r) for r in wh.read("stock_prices").collect()}
    bars = spark.createDataFrame([_bar("AAA", d, 5) for d in range(4)] + [_bar("AAA", 3, 4), _bar("BBB", 0, 7)], BARS)
    landing = f"{wh.root}/landing"

    added = backfill_price_history(wh, landing, bars, dt.datetime(2024, 1, 10, 21))
    assert {(r.ticker, r.bar_date.day, int(r.close)) for r in added.collect()} == {("AAA", 5, 5), ("BBB", 2, 7)}
    assert backfill_price_history(wh, landing, bars, dt.datetime(2024, 1, 11, 21)).count() == 0
    assert wh.read("stock_prices").count() == 6

    wrong = correct_price_history(wh, landing, bars, dt.datetime(2024, 1, 12, 21))
    assert {(r.bar_date.day, r.field, r.loaded, int(r.corrected)) for r in wrong.collect()} == {(3, "close", "bad", 5), (3, "volume", "11", 10)}
    assert correct_price_history(wh, landing, bars, dt.datetime(2024, 1, 13, 21)).count() == 0
    assert wh.read("stock_prices").count() == 7 and before <= {tuple(r) for r in wh.read("stock_prices").collect()}
