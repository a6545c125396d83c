"""Results do not depend on the session time zone (timestamps compared as instants)."""

import datetime as dt

import pytest

from tickerlake.plans import collection, history, series


def _instants(df):
    out = []
    for r in df.collect():
        out.append(tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in r))
    return sorted(out, key=str)


@pytest.mark.parametrize(
    "job",
    [collection.request_validation_job, collection.collect_price_history_job, collection.collect_with_retries_job,
     history.delivery_lateness_job, history.company_history_versions_job, history.valuation_history_typed_job,
     series.weekly_bars_job],
    ids=lambda f: f.__name__,
)
def test_same_results_in_another_time_zone(spark, odd, job):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert _instants(job(spark, odd)) == _instants(job(other, odd))
