"""Plan shape: the properties that make the jobs scale, checked on the physical plan."""

import pytest

from tickerlake.plans import series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


@pytest.mark.parametrize(
    "job",
    [series.weekly_bars_job, series.monthly_bars_job, series.monthly_growth_job, series.moving_average_close_job,
     series.rolling_volatility_job, series.max_drawdown_job, series.split_events_job, series.adjusted_bars_job,
     series.price_outliers_job, series.yearly_returns_job],
    ids=lambda f: f.__name__,
)
def test_series_jobs_shuffle_their_bars_once(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert _shuffles(plan) == 1, plan


def test_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    plan = _plan(series.weekly_bars(spark.read.parquet(f"{sf001}/daily_bars.parquet").where(F.col("ticker") == "ZXQ")))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,ZXQ)]" in plan
    assert "ReadSchema: struct<ticker:string,bar_date:date,open:decimal(18,4)" in plan
