"""Prices with the universe as it stood on each day.

Each bar meets the company snapshot that was the newest on its day, whatever
landed later, so a study sees companies that have since left the index, and
doesn't see those that had yet to join it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.bars import one_bar_per_day
from tickerlake.operators.snapshots import one_row_per_symbol, snapshot_in_force
from tickerlake.plans import sqlparts as S
from tickerlake.schemas import COMPANY_ATTRIBUTES
from tickerlake.sources.tables import read_table


def prices_point_in_time(daily_bars: DataFrame, summary: DataFrame) -> DataFrame:
    """One bar per ticker and day, whether the ticker was in the universe then, and its attributes as they were.

    Before the first snapshot, both are unknown (NULL). The bars stay
    partitioned by ticker; only companies move, one row per snapshot and symbol.
    """
    bars = one_bar_per_day(daily_bars).select("ticker", "bar_date", "close", "adjclose", "volume")
    end_of_day = F.timestamp_micros((F.unix_date("bar_date").cast("long") + 1) * 86_400_000_000 - 1)
    bars = snapshot_in_force(bars, summary, end_of_day)
    listed = one_row_per_symbol(summary).select(
        F.col("batch_file").alias("listed_in"), F.col("symbol").alias("listed_as"), *COMPANY_ATTRIBUTES
    )
    joined = bars.join(listed, (F.col("ticker") == F.col("listed_as")) & (F.col("batch_file") == F.col("listed_in")), "left")
    member = F.when(F.col("batch_file").isNotNull(), F.col("listed_as").isNotNull()).alias("in_universe")
    return joined.select("ticker", "bar_date", "close", "adjclose", "volume", member, *COMPANY_ATTRIBUTES)


def prices_point_in_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return prices_point_in_time(read_table(spark, folder, "daily_bars"), read_table(spark, folder, "ticker_summary"))


PRICES_POINT_IN_TIME_SQL = f"""
WITH {S.SNAPSHOTS_CTE}, {S.DAILY_CTE},
dated AS (SELECT CAST(batch_time AS DATE) AS since, arg_max(batch_file, (batch_time, batch_file)) AS batch_file FROM snaps GROUP BY 1),
held AS (SELECT d.*, s.batch_file FROM daily d ASOF LEFT JOIN dated s ON d.bar_date >= s.since)
SELECT h.ticker, h.bar_date, h.close, h.adjclose, h.volume,
       CASE WHEN h.batch_file IS NOT NULL THEN s.symbol IS NOT NULL END AS in_universe, {S.ATTRS}
FROM held h LEFT JOIN snaps s ON s.batch_file = h.batch_file AND s.symbol = h.ticker
"""
