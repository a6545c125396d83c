"""Hand-made edge cases for the parsing rules and the jobs' semantics (all rows are made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickerlake.functions import expand_amount, label_to_column, parse_decimal, sanitize_label
from tickerlake.plans import collection
from tickerlake.schemas import PRICE_COLUMNS, SUMMARY_COLUMNS


def test_number_parsing_and_amount_expansion(spark):
    cases = {
        "2.5T": (None, Decimal("2500000000000")),
        "450.25B": (None, Decimal("450250000000")),
        "-1.2B": (None, Decimal("-1200000000")),
        "B1": (None, Decimal("1000000000")),
        "950M": (None, None),
        "1.5b": (None, None),
        "1BT": (None, None),
        "123": (Decimal("123"), None),
        "1e3": (Decimal("1000"), None),
        "0.123456785": (Decimal("0.12345679"), None),
        "N/A": (None, None),
        "NaN": (None, None),
        "1,234.5": (None, None),
        "1e31": (None, None),
        "": (None, None),
        " 42 ": (Decimal("42"), None),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r.v: (r.d, r.e) for r in df.select("v", parse_decimal("v").alias("d"), expand_amount("v").alias("e")).collect()}
    for k, (d, e) in cases.items():
        assert got[k][0] == d, k
        assert got[k][1] == e, k
    assert got[None] == (None, None)


def test_labels_sanitize_and_map_to_columns(spark):
    rows = [
        ("Market Cap (intraday) 5", "Market_Cap__intraday__5", "market_cap_intraday_5"),
        ("Trailing P/E", "Trailing_P_over_E", "trailing_p_over_e"),
        ("Price/Sales (ttm)", "Price_over_Sales__ttm_", "price_over_sales_ttm"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "label string")
    got = {r.label: (r.s, r.c) for r in df.select("label", sanitize_label("label").alias("s"), label_to_column("label").alias("c")).collect()}
    for label, s, c in rows:
        assert got[label] == (s, c)


def _prices(spark, rows):
    full = [(*r[:7], "T", r[7], "stock_prices 2024-01-20  21 00 00.csv") for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in [*PRICE_COLUMNS[:7], "ticker", "create_date", "batch_file"]))


def _summary(spark, rows, batch="tickers_summary 2024-01-01  21 00 00.csv"):
    return spark.createDataFrame([(*r, batch) for r in rows], ", ".join(f"{c} string" for c in [*SUMMARY_COLUMNS, "batch_file"]))


def _cells(spark, rows):
    return spark.createDataFrame(
        rows, "fetch_id long, fetched_at timestamp, ticker string, statement string, period string, period_pos int, item string, value string"
    )


def test_statement_row_pick_short_frames_and_sparse_items(spark):
    t = dt.datetime(2024, 5, 1)
    rows = []
    for pos, period in enumerate(["2023-12-31", "2022-12-31", "2021-12-31"]):
        rows.append((1, t, "A", "balance_sheet", period, pos, "x", str(pos)))
        rows.append((1, t, "A", "balance_sheet", period, pos, "y", None))
    rows.append((2, t, "B", "balance_sheet", "2023-12-31", 0, "y", "1"))
    rows.append((2, t, "B", "balance_sheet", "2023-12-31", 0, "z", "2"))
    cells = _cells(spark, rows)
    got = {r.ticker: r for r in collection.collect_balance_sheets(cells).collect()}
    assert set(got) == {"A"} and got["A"].period == "2022-12-31" and got["A"].items == {"x": "1", "y": None}
    first = {r.ticker: r for r in collection.collect_balance_sheets(cells, position=0).collect()}
    assert first["A"].period == "2023-12-31" and first["B"].items == {"y": "1", "z": "2"}
    failed = [r.ticker for r in collection.collect_statement_failures(cells, "balance_sheet").collect()]
    assert failed == ["B"]


def test_label_row_is_never_data(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [
        (7, t, "A", None, 0, 0, "Trailing P/E"),
        (7, t, "A", None, 0, 1, "Unknown thing"),
        (7, t, "A", "Current", 1, 0, "12.5"),
        (7, t, "A", "Current", 1, 1, "x"),
        (7, t, "A", "3/31/2024", 2, 0, "11"),
    ]
    cells = spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp, ticker string, period string, period_pos int, item_pos int, value string")
    out = collection.valuation_all_periods(cells).collect()
    assert sorted((r.period_pos, r.period, r.trailing_p_over_e) for r in out) == [(1, "Current", "12.5"), (2, "3/31/2024", "11")]
    assert all("Trailing P/E" not in [v for v in r if isinstance(v, str)] for r in out)


def test_monthly_price_request_over_a_range(spark):
    start = dt.date(2019, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 800)]
    bars = spark.createDataFrame(
        [("A", d, Decimal("1"), Decimal("2"), Decimal("0.5"), Decimal("1.5"), Decimal("1.4"), 10) for d in days if d.weekday() < 5],
        "ticker string, bar_date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), adjclose decimal(18,4), volume long",
    )
    req = spark.createDataFrame(
        [(1, dt.datetime(2021, 3, 1), "prices", ["A", "A"], "01/1/2019", "02/28/2021", "1mo", 3)],
        "request_id long, requested_at timestamp, dataset string, tickers array<string>, start_date string, end_date string, interval string, retries int",
    )
    summary = _summary(spark, [("0", "A", *[None] * 8)])
    out = collection.collect_price_history(req, bars, summary).collect()
    assert len(out) == 26
    assert {r.bar_date.day for r in out} == {1}
    jan = [r for r in out if r.bar_date == dt.date(2019, 1, 1)][0]
    assert jan.volume == 10 * len([d for d in days if d.weekday() < 5 and d.year == 2019 and d.month == 1])


def test_bounded_retries(spark):
    req = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "stats", ["A", "B", "C", "C"], None, None, None, 3)],
        "request_id long, requested_at timestamp, dataset string, tickers array<string>, start_date string, end_date string, interval string, retries int",
    )
    errs = [("B", "stats", 1, "e1"), ("B", "stats", 2, "e2")] + [("C", "stats", n, f"c{n}") for n in range(1, 11)]
    errors = spark.createDataFrame(errs, "ticker string, dataset string, attempt int, error string")
    summary = _summary(spark, [("0", "A", *[None] * 8)])
    got = {r.ticker: r for r in collection.collect_with_retries(req, errors, summary).collect()}
    assert (got["A"].attempts, got["A"].succeeded, got["A"].last_error) == (1, True, None)
    assert (got["B"].attempts, got["B"].succeeded, got["B"].last_error) == (3, True, None)
    assert (got["C"].attempts, got["C"].succeeded, got["C"].last_error) == (4, False, "c4")


def test_one_batch_time_for_all_tickers(spark, sf001):
    from tickerlake.plans.pipeline import batch_label, collected_prices

    at = dt.datetime(2024, 12, 31, 21, 30)
    bars = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    summary = spark.read.parquet(f"{sf001}/ticker_summary.parquet")
    p = collected_prices(spark, bars, summary, at, dt.date(2024, 12, 1), dt.date(2024, 12, 31), "1mo", batch_label(at))
    assert p.select("create_date").distinct().count() == 1
    assert p.select("ticker").distinct().count() > 1
    assert p.select(F.first("batch_file")).first()[0] == "stock_prices 2024-12-31  21 30 00.csv"


def test_requests_for_the_universe_shuffle_no_pairs_of_request_and_ticker(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    at = dt.datetime(2024, 1, 9, 12)
    requests = [(i, at, "prices", None, "01/02/2024", "01/03/2024", "1d", 3) for i in (1, 2)]
    requests = session.createDataFrame(
        requests,
        "request_id long, requested_at timestamp, dataset string, tickers array<string>, start_date string, end_date string, interval string, retries int",
    )
    summary = session.createDataFrame([("stock_2024-01-01  00 00 00.csv", t) for t in "AB"], "batch_file string, symbol string")
    bars = session.createDataFrame([(t, dt.date(2024, 1, d)) for t in "ABC" for d in (2, 3, 4)], "ticker string, bar_date date")
    prices = {c: F.lit(1).cast("decimal(18,4)") for c in ("open", "high", "low", "close", "adjclose")}
    out = collection.collect_price_history(requests, bars.withColumns(prices | {"volume": F.lit(5).cast("long")}), summary)
    plan = out._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [step for step in plan if "hashpartitioning(" in step and "request_id" in step and "ticker" in step]
    got = sorted((r.request_id, r.ticker, r.bar_date.day) for r in out.collect())
    assert got == [(i, t, d) for i in (1, 2) for t in "AB" for d in (2, 3)]
