import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import types as T

from tickerlake.sources.provider import collect_by_function, keyed_collect

CELLS = T.StructType([T.StructField("item", T.StringType()), T.StructField("value", T.DoubleType())])


class Flaky:
    """A deterministic stand-in provider: key k fails (k % 6) times before answering."""

    def __init__(self):
        self.calls = {}

    def __call__(self, key):
        n = int(key[1:])
        seen = self.calls.get(key, 0) + 1
        self.calls[key] = seen
        if seen <= n % 6:
            raise RuntimeError(f"attempt {seen} failed")
        return pd.DataFrame({"item": ["a", "b"], "value": [float(n), None]})


def test_bounded_retries_and_partial_results(spark):
    keys = spark.createDataFrame([(f"K{i}",) for i in range(30)] + [("K1",), (None,)], "ticker string")
    out = keyed_collect(keys, Flaky(), CELLS, retries=3, partitions=4).toPandas()
    outcomes = out[out.kind == "outcome"].set_index("ticker")
    cells = out[out.kind == "cell"]
    assert len(outcomes) == 30  # repeated and NULL keys are not fetched twice or at all
    for i in range(30):
        k = f"K{i}"
        fails = i % 6
        ok = fails <= 3
        assert bool(outcomes.loc[k, "succeeded"]) == ok
        assert outcomes.loc[k, "attempts"] == (fails + 1 if ok else 4)
        got = cells[cells.ticker == k]
        assert len(got) == (2 if ok else 0)
        if ok:
            assert got.value.isna().sum() == 1
        else:
            assert "attempt 4 failed" in outcomes.loc[k, "last_error"]


def test_empty_keys_keep_schema(spark):
    keys = spark.createDataFrame([], "ticker string")
    out = keyed_collect(keys, Flaky(), CELLS)
    assert out.count() == 0
    assert out.columns == ["ticker", "kind", "item", "value", "attempts", "succeeded", "last_error"]


def _matrix(ticker):
    """A made-up response: a column of labels, then one of values for each period; it differs by ticker."""
    if ticker == "DOWN":
        raise ConnectionError("no answer")
    labels = {"A": ["Sales (ttm)", "P/E"], "B": ["P/E", "Founded", "p/e"], "EMPTY": []}[ticker]
    values = {"A": [Decimal("1.5"), 7], "B": [2.5, dt.date(1990, 1, 2), 9.0], "EMPTY": []}[ticker]
    frame = pd.DataFrame({"label": labels, "2024": values, "2023": [None] * len(labels)}, dtype=object)
    return frame if ticker != "EMPTY" else frame[["label"]]


def test_collect_by_function_unites_columns_by_name(spark):
    at = dt.datetime(2024, 3, 1, 12)
    rows, failed = collect_by_function(spark, ["A", "B", "A", "DOWN", "EMPTY"], _matrix, retries=1, at=at)
    assert rows.columns == ["process_date", "P_over_E", "Sales__ttm_", "Founded", "ticker", "create_date"]
    assert [t for _, t in rows.dtypes[1:4]] == ["double", "decimal(38,1)", "date"]
    got = {r.ticker: tuple(r)[:4] for r in rows.collect()}
    assert got == {"A": ("2024", 7.0, Decimal("1.5"), None), "B": ("2024", 2.5, None, dt.date(1990, 1, 2))}
    assert {tuple(r) for r in failed.collect()} == {("DOWN", 2, "ConnectionError: no answer"), ("EMPTY", 1, "no such row")}


def test_collect_by_function_with_all_rows(spark):
    rows, failed = collect_by_function(spark, "A", _matrix, only_take_latest=False)
    assert sorted((r.process_date, r.P_over_E) for r in rows.collect()) == [("2023", None), ("2024", 7)]
    assert failed.count() == 0


def test_collect_by_function_leaves_frames_as_they_are(spark):
    def prices(ticker, days):  # made-up bars, as many as the ticker's own column says
        return pd.DataFrame({"close": [1.0 * i for i in range(days)], "ticker": "wrong"}, index=[f"day {i}" for i in range(days)])

    keys = spark.createDataFrame([("A", 2), ("B", 1), ("C", 0)], "ticker string, days int")
    rows, failed = collect_by_function(spark, keys, prices, transpose=False, adjust_header=False, only_take_latest=False)
    assert sorted(tuple(r)[:3] for r in rows.collect()) == [("day 0", 0.0, "A"), ("day 0", 0.0, "B"), ("day 1", 1.0, "A")]
    assert [r.ticker for r in failed.collect()] == ["C"]
    nothing, _ = collect_by_function(spark, [], _matrix)
    assert nothing.collect() == []
