"""The company history is the same whatever order its snapshots come in; all rows are made up."""

import random

from pyspark.sql import functions as F

from tickerlake.plans.company_history import SCHEMA, splice_snapshot
from tickerlake.schemas import COMPANY_ATTRIBUTES

DAY = 86_400_000_000


def _versions(snapshots):
    """All runs of equal attributes, found snapshot by snapshot."""
    days, out = sorted(snapshots), []
    for symbol in {s for companies in snapshots.values() for s in companies}:
        since = None
        for i, day in enumerate([*days, None]):
            now = snapshots[day].get(symbol) if day else None
            if since and (day is None or now != snapshots[days[i - 1]].get(symbol)):
                out.append((symbol, snapshots[since][symbol], since, day))
                since = None
            if now and not since:
                since = day
    return sorted(out, key=str)


def test_any_order_gives_the_same_history(spark):
    rng = random.Random(2)
    snapshots = {day: {s: rng.choice("xy") for s in "ABCDEFGH" if rng.random() < 0.7} for day in range(1, 8)} | {4: {}}
    order = rng.sample(sorted(snapshots), len(snapshots))
    history, seen = spark.createDataFrame([], SCHEMA), {}
    for day in [*order, order[2]]:  # one comes again, after it came in part
        part = dict(list(snapshots[day].items())[:2]) if day == order[2] and day not in seen else snapshots[day]
        rows = spark.createDataFrame([("1", s, a) for s, a in part.items()] + [("2", None, "z")], "process_date string, symbol string, security string")
        rows = rows.withColumns({c: F.lit(None).cast("string") for c in COMPANY_ATTRIBUTES if c != "security"})
        before = max((d for d in seen if d < day), default=None)
        after = min((d for d in seen if d > day), default=None)
        seen[day] = part
        times = [t and t * DAY for t in (day, before, after)]
        history = splice_snapshot(history, rows, *times).select("*")
        found = history.select("symbol", "security", *[(F.unix_micros(c) / DAY).cast("int") for c in ("valid_from", "valid_to")], "is_current").collect()
        assert sorted((tuple(r)[:4] for r in found), key=str) == _versions(seen)
        assert all(r.is_current == (r[3] is None) for r in found)
        history = spark.createDataFrame(history.collect(), SCHEMA)
