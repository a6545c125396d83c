"""Refreshes that are stopped, rebuilt or fed late files load every landed record exactly once.

All landed files here are made up for the tests.
"""

import os

import pytest

from tickerlake.plans import ingest as I
from tickerlake.schemas import DATASET_COLUMNS, DATASET_PREFIX
from tickerlake.session import job_folder
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming import ingest as S

TABLES = ("stock_prices", "stats", "ticker_summary")


def landed(table, day, records, part=0):
    """The path and the lines of one landed file, of the batch of a day in January 2024."""
    name = {"stock_prices": "stock_prices", "stats": "stats", "ticker_summary": "tickers_summary"}[table]
    path = f"{DATASET_PREFIX[table]}/{name} 2024-01-{day:02d}  21 00 00/part-{part}.csv"
    return path, [",".join(DATASET_COLUMNS[table]), *records]


def bar(day, ticker="AAA"):
    return f"2024-01-{day:02d},1,2,0.5,1.5,1.5,10,{ticker},2024-01-{day:02d} 21:00:00.000000"


def company(symbol):
    return f"1,{symbol},{symbol} Inc,,Energy,Oil,Oslo,2001-01-01,0000000001,1990"


def as_lines(spark, *files):
    rows = [(path, i, line) for path, lines in files for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def contents(wh):
    frames = {t: wh.read(t) for t in TABLES} | {"quarantine": I.read_quarantine(wh)}
    return {name: sorted((tuple(r) for r in df.collect()), key=str) for name, df in frames.items()}


FIRST = [
    landed("stock_prices", 2, [bar(2), bar(2, "BBB"), "too,short"]),
    landed("ticker_summary", 2, [company("AAA"), company("BBB")]),
]


def test_a_stopped_refresh_is_completed_by_the_next(spark, monkeypatch):
    lines = as_lines(spark, *FIRST)
    clean = Warehouse(spark, job_folder(spark, "clean"))
    I.refresh_incremental(spark, clean, lines)
    want = contents(clean)
    assert [len(want[t]) for t in (*TABLES, "quarantine")] == [2, 0, 2, 1]

    publish = Warehouse._publish
    for writes in (4, 10):  # between prices and their batch catalog, before the rejects
        wh, done = Warehouse(spark, job_folder(spark, "stopped")), []

        def stopping(self, df, final, *args, **kwargs):
            if len(done) == writes:
                raise InterruptedError(final)
            done.append(final)
            return publish(self, df, final, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Warehouse, "_publish", stopping)
            I.refresh_incremental(spark, wh, lines)
        I.refresh_incremental(spark, wh, lines)
        assert contents(wh) == want, f"stopped after {done}"


def test_refresh_after_a_rebuild_loads_only_what_landed_later(spark):
    wh = Warehouse(spark, job_folder(spark, "rebuilt"))
    files = [landed("stock_prices", day, [bar(day)]) for day in (2, 3, 4)]
    report = I.full_rebuild(spark, wh, as_lines(spark, *files)).collect()
    assert [tuple(r) for r in report] == [("stock_prices", "stock_prices 2024-01-04  21 00 00.csv", 1, 0)]
    again = I.refresh_incremental(spark, wh, as_lines(spark, *files))
    assert {r.action for r in again.collect()} == {"skipped"}
    late = landed("stock_prices", 1, [bar(1)])
    for _ in range(2):
        I.refresh_incremental(spark, wh, as_lines(spark, *files, late))
        assert sorted(r.process_date for r in wh.read("stock_prices").collect()) == ["2024-01-01", "2024-01-04"]


def test_held_files_are_not_parsed_again(spark):
    wh = Warehouse(spark, job_folder(spark, "parsed-once"))
    for _ in range(2):
        I.refresh_incremental(spark, wh, as_lines(spark, *FIRST))
    assert wh.read_history("_jobs/parsed", "file_path string").count() == 5


def test_a_newest_company_batch_without_records_empties_the_table(spark):
    wh = Warehouse(spark, job_folder(spark, "no-companies"))
    I.refresh_incremental(spark, wh, as_lines(spark, *FIRST))
    empty = landed("ticker_summary", 3, [])
    for action in ("replaced", "skipped"):
        report = I.refresh_incremental(spark, wh, as_lines(spark, *FIRST, empty))
        assert report.where("file_path like '%2024-01-03%'").first().action == action
        assert wh.read("ticker_summary").count() == 0


@pytest.fixture
def landing(spark):
    wh = Warehouse(spark, job_folder(spark, "company-stream"))
    folder = f"{wh.root}/landing"

    def land(*files):
        for path, lines in files:
            target = f"{folder.removeprefix('file:')}/{path}"
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "w") as f:
                f.write("\n".join(lines) + "\n")
        query = S.start_company_snapshot(spark, wh, folder)
        query.awaitTermination()
        return {r.symbol for r in wh.read("ticker_summary").collect()}

    return wh, land


def test_company_stream_takes_late_parts_and_keeps_all_rejects(landing):
    wh, land = landing
    assert land(landed("ticker_summary", 3, [company("AAA")])) == {"AAA"}
    assert land(landed("ticker_summary", 3, [company("BBB"), "too,short"], part=1)) == {"AAA", "BBB"}
    # an older batch changes nothing, but its rejects are kept
    assert land(landed("ticker_summary", 2, [company("OLD"), "short"])) == {"AAA", "BBB"}
    assert sorted(r.record for r in I.read_quarantine(wh).collect()) == ["short", "too,short"]
    # the newest batch counts, also without records; nothing older comes back
    assert land(landed("ticker_summary", 4, [])) == set()
    assert land(landed("ticker_summary", 1, [company("OLD")])) == set()
