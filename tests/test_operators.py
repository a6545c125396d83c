import pytest

from tests.compare import assert_same, duckdb_query
from tickerlake.operators.snapshots import select_tickers
from tickerlake.plans import history


def test_universe_matches_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(history.universe_symbols_job(spark, folder), duckdb_query(folder, history.UNIVERSE_SYMBOLS_SQL))


def test_ticker_selection(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), ("Z", 4)], "ticker string, v int")
    universe = spark.createDataFrame([("A",), ("B",), ("B",)], "ticker string")
    assert sorted(r.v for r in select_tickers(df, "default", universe).collect()) == [1, 2, 3]
    # repeats select once; tickers outside the universe are allowed
    assert sorted(r.v for r in select_tickers(df, ["A", "A", "Z"]).collect()) == [1, 2, 4]
    assert sorted(r.v for r in select_tickers(df, "B").collect()) == [3]
    assert sorted(r.v for r in select_tickers(df, universe).collect()) == [1, 2, 3]
    with pytest.raises(ValueError):
        select_tickers(df, "default")
