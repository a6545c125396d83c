"""Prices and requests see the company snapshot of their own time; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tickerlake.plans.collection import universe_snapshot_for
from tickerlake.plans.point_in_time import prices_point_in_time
from tickerlake.schemas import COMPANY_ATTRIBUTES


def _snapshot(day, hour, *symbols):
    batch = f"tickers_summary 2024-01-{day:02d}  {hour:02d} 00 00.csv"
    return [(str(i), s, f"{s} on {day} at {hour}", batch) for i, s in enumerate(symbols)]


def _summary(spark, *snapshots):
    rows = spark.createDataFrame(sum(snapshots, []), "process_date string, symbol string, security string, batch_file string")
    return rows.withColumns({c: F.lit(None).cast("string") for c in COMPANY_ATTRIBUTES if c != "security"})


FIRST, LATER = (_snapshot(3, 9, "AAA"), _snapshot(5, 9, "BBB"), _snapshot(5, 21, "BBB", "CCC")), (_snapshot(7, 0, "AAA"), _snapshot(9, 0, "BBB"))


def test_members_are_those_of_the_day(spark):
    bars = spark.range(1, 11).select(
        F.lit("AAA").alias("ticker"), F.expr("date_add(date'2023-12-31', cast(id as int))").alias("bar_date"),
        *[F.lit(1).cast("decimal(18,4)").alias(c) for c in ("open", "high", "low", "close", "adjclose")], F.lit(1).cast("long").alias("volume"),
    )

    def members(*snapshots):
        rows = prices_point_in_time(bars, _summary(spark, *snapshots)).collect()
        return {r.bar_date.day: (r.in_universe, r.security) for r in rows}

    before, after = members(*FIRST), members(*FIRST, *LATER)
    first, again, out = (True, "AAA on 3 at 9"), (True, "AAA on 7 at 0"), (False, None)
    assert after == {1: (None, None), 2: (None, None), 3: first, 4: first, 5: out, 6: out, 7: again, 8: again, 9: out, 10: out}
    # what lands later changes nothing before it
    assert {day: before[day] for day in range(1, 7)} == {day: after[day] for day in range(1, 7)}
    assert members(_snapshot(4, 0, "AAA"))[10] == (True, "AAA on 4 at 0")


def test_requests_use_the_universe_of_their_time(spark):
    times = {1: (1, 0), 2: (3, 9), 3: (5, 8), 4: (5, 20), 5: (5, 21), 6: (30, 0)}
    asked = spark.createDataFrame([(i, dt.datetime(2024, 1, *t)) for i, t in times.items()], "request_id long, requested_at timestamp")
    found = universe_snapshot_for(asked, _summary(spark, *FIRST)).collect()
    assert {r.request_id: r.batch_file[24:30] for r in found} == {1: "03  09", 2: "03  09", 3: "03  09", 4: "05  09", 5: "05  21", 6: "05  21"}
