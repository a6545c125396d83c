"""Daily bar series: one bar per ticker and date, growth from the previous bar.

Windows here are partitioned by ticker. Each partition is a deduplicated
daily series, so its size is bounded by the trading calendar (about 250 rows
a year) however often a ticker was delivered or requested; the dedup itself
is an aggregate with a map-side step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.latest import latest_by

BAR_FIELDS = ["open", "high", "low", "close", "adjclose", "volume"]


def one_bar_per_day(bars: DataFrame) -> DataFrame:
    """One bar per ticker and bar_date: the greatest close, then adjclose, then volume (NULL lowest).

    Provider bars hold about one row per ticker and trading day, so a map-side
    combine would save little; instead the bars are hash-partitioned by ticker
    once, which satisfies this aggregate and every later per-ticker window or
    aggregate, so a series job shuffles its input a single time.
    """
    order = [F.col("close"), F.col("adjclose"), F.col("volume"), F.col("open"), F.col("high"), F.col("low")]
    return latest_by(bars.repartition("ticker"), ["ticker", "bar_date"], order, BAR_FIELDS)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when either is NULL or den is zero."""
    n, d = num.cast("double"), den.cast("double")
    return F.when(d != 0, n / d)


def by_ticker(*order) -> Window:
    return Window.partitionBy("ticker").orderBy(*order)


def growth(value: str = "adjclose", window: Window | None = None) -> Column:
    """value over the previous row's value in the window, as double."""
    w = window if window is not None else by_ticker("bar_date")
    return ratio(F.col(value), F.lag(value).over(w))
