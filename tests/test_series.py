import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_query
from tickerlake.plans import series as s

CASES = [
    (s.weekly_bars_job, s.WEEKLY_BARS_SQL),
    (s.monthly_bars_job, s.MONTHLY_BARS_SQL),
    (s.monthly_growth_job, s.MONTHLY_GROWTH_SQL),
    (s.yearly_returns_job, s.YEARLY_RETURNS_SQL),
    (s.top_movers_daily_job, s.TOP_MOVERS_DAILY_SQL),
    (s.missing_bars_job, s.MISSING_BARS_SQL),
    (s.trading_calendar_coverage_job, s.TRADING_CALENDAR_COVERAGE_SQL),
    (s.gap_filled_daily_prices_job, s.GAP_FILLED_DAILY_PRICES_SQL),
    (s.moving_average_close_job, s.MOVING_AVERAGE_CLOSE_SQL),
    (s.rolling_volatility_job, s.ROLLING_VOLATILITY_SQL),
    (s.max_drawdown_job, s.MAX_DRAWDOWN_SQL),
    (s.ewma_close_job, s.EWMA_CLOSE_SQL),
    (s.beta_to_index_job, s.BETA_TO_INDEX_SQL),
    (s.split_events_job, s.SPLIT_EVENTS_SQL),
    (s.adjusted_bars_job, s.ADJUSTED_BARS_SQL),
    (s.price_outliers_job, s.PRICE_OUTLIERS_SQL),
    (s.sector_daily_index_job, s.SECTOR_DAILY_INDEX_SQL),
    (s.sector_return_correlation_job, s.SECTOR_RETURN_CORRELATION_SQL),
    (s.volume_by_sector_month_job, s.VOLUME_BY_SECTOR_MONTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_job_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duckdb_query(root, sql))


def test_resampling_keeps_total_volume(spark, odd):
    daily = s.one_bar_per_day(spark.read.parquet(f"{odd}/daily_bars.parquet"))
    want = {r.ticker: r.v for r in daily.groupBy("ticker").agg(F.sum("volume").alias("v")).collect()}
    for bars in (s.weekly_bars(spark.read.parquet(f"{odd}/daily_bars.parquet")), s.monthly_bars(spark.read.parquet(f"{odd}/daily_bars.parquet"))):
        got = {r.ticker: r.v for r in bars.groupBy("ticker").agg(F.sum("volume").alias("v")).collect()}
        assert got == want


def test_volume_quantiles_are_members_within_rank_error(spark, sf001):
    bars = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    got = s.approx_volume_quantiles(bars).toPandas().set_index("ticker")
    pdf = bars.where(F.col("volume").isNotNull()).select("ticker", "volume").toPandas()
    for ticker, grp in pdf.groupby("ticker"):
        values = sorted(grp["volume"].tolist())
        n = len(values)
        row = got.loc[ticker]
        assert row["n"] == n
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (ticker, col)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (ticker, col)


def test_running_product_handles_zeros_signs_and_nulls(spark):
    import math

    from pyspark.sql import Window

    values = [1.5, 0.5, None, -2.0, 3.0, -1.0, 0.0, 4.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    w = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    got = [r.p for r in df.select("i", s.running_product(df["x"], w).alias("p")).orderBy("i").collect()]
    want, acc = [], 1.0
    for v in values:
        if v is not None:
            acc *= v
        want.append(acc)
    assert all(math.isclose(g, x, rel_tol=1e-12, abs_tol=1e-15) for g, x in zip(got, want))


def test_ewma_matches_sequential_recursion_on_a_long_series(spark):
    import datetime as dt
    import random

    import pandas as pd

    rnd = random.Random(3)
    day, price, rows = dt.date(1995, 1, 2), 50.0, []
    for _ in range(6000):  # about 24 years of bars, with gaps
        day += dt.timedelta(days=rnd.choice([1, 1, 1, 3, 7]))
        price *= 1 + rnd.uniform(-0.03, 0.03)
        rows.append(("L", day, round(price, 4)))
    df = spark.createDataFrame(
        [(t, d, p, p, p, p, p, 1) for t, d, p in rows],
        "ticker string, bar_date date, open double, high double, low double, close double, adjclose double, volume long",
    ).selectExpr("ticker", "bar_date", *[f"cast({c} as decimal(18,4)) as {c}" for c in ["open", "high", "low", "close", "adjclose"]], "volume")
    got = s.ewma_close(df).orderBy("bar_date").toPandas()
    x = pd.Series([float(f"{p:.4f}") for _, _, p in rows])
    want = x.ewm(alpha=2 / 21, adjust=False).mean()
    rel = ((got["ewma"] - want).abs() / want.abs()).max()
    assert len(got) == len(rows) and rel < 1e-12
