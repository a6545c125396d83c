import pytest

from tests.compare import assert_same, duckdb_query
from tickerlake.plans import ingest as I
from tickerlake.session import job_folder
from tickerlake.sources.landing import landing_rejects, read_landing_lines
from tickerlake.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (I.merge_bars_upsert_job, I.MERGE_BARS_UPSERT_SQL),
        (I.merge_latest_stats_job, I.MERGE_LATEST_STATS_SQL),
        (I.export_csv_batch_job, I.EXPORT_CSV_BATCH_SQL),
    ],
    ids=["merge_bars_upsert", "merge_latest_stats", "export_csv_batch"],
)
def test_keyed_and_export_jobs_match_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duckdb_query(root, sql))


def _seeded(spark, folder):
    wh = Warehouse(spark, job_folder(spark, "test-warehouse"))
    for t in ("stock_prices", "stats"):
        wh.append(t, spark.read.parquet(f"{folder}/{t}.parquet"), "seed")
    wh.replace("ticker_summary", spark.read.parquet(f"{folder}/ticker_summary.parquet"))
    return wh


def test_refresh_report_loads_and_reruns(spark, odd):
    wh = _seeded(spark, odd)
    lines = spark.read.parquet(f"{odd}/landed_files.parquet")
    before = wh.read("stock_prices").count()
    report = I.refresh_incremental(spark, wh, lines)
    assert_same(report, duckdb_query(odd, I.REFRESH_INCREMENTAL_SQL))
    loaded = report.where("dataset = 'stock_prices'").groupBy().sum("rows_loaded").first()[0]
    assert wh.read("stock_prices").count() == before + loaded
    # the company table is the newest snapshot only
    assert wh.read("ticker_summary").select("batch_file").distinct().count() == 1
    # a rerun loads no batch twice
    again = I.refresh_incremental(spark, wh, lines)
    assert {r.action for r in again.collect()} == {"skipped"}
    assert wh.read("stock_prices").count() == before + loaded
    # the views are served over the new data
    assert spark.sql("select count(*) from stock_prices_view").first()[0] > 0


def test_full_rebuild_keeps_only_newest_batches(spark, sf001):
    wh = _seeded(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/landed_files.parquet")
    report = I.full_rebuild(spark, wh, lines)
    assert_same(report, duckdb_query(sf001, I.FULL_REBUILD_SQL))
    got = {r.dataset: r for r in report.collect()}
    for t in ("stock_prices", "stats", "ticker_summary"):
        assert wh.read(t).count() == got[t].rows_loaded
        assert {r.batch_file for r in wh.read(t).select("batch_file").distinct().collect()} == {got[t].batch_file}


def test_upsert_is_idempotent(spark, odd):
    wh = Warehouse(spark, job_folder(spark, "test-keyed"))
    prices = spark.read.parquet(f"{odd}/stock_prices.parquet").select(*I.KEYED_BARS_SCHEMA.fieldNames())
    bars = I.keyed_bars(wh)
    bars.upsert(prices)
    first = bars.read()
    bars.upsert(prices)
    second = bars.read()
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    assert first.count() == first.select("ticker", "process_date").distinct().count()


def test_exported_batches_read_back_without_loss(spark, odd):
    wh = Warehouse(spark, job_folder(spark, "test-export"))
    t = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in ("stock_prices", "stats", "ticker_summary")}
    landing = f"{wh.root}/landing"
    written = I.write_landing_batches(wh, landing, t["stock_prices"], t["stats"], t["ticker_summary"])
    assert len(written) == 3
    lines = read_landing_lines(spark, landing)
    from tickerlake.sources.landing import accepted_rows, parsed_records
    from tickerlake.schemas import DATASET_COLUMNS

    parsed = parsed_records(lines)
    assert parsed.where("reason is not null").count() == 0
    for name, df in t.items():
        cols = DATASET_COLUMNS[name]
        want = sorted((tuple(r) for r in I.newest_batch(df).select(*cols, "batch_file").collect()), key=str)
        # an empty text reads back as NULL, as the format defines
        want = [tuple(None if v == "" else v for v in r) for r in want]
        got = sorted((tuple(r) for r in accepted_rows(parsed, name).select(*cols, "batch_file").collect()), key=str)
        assert got == want, name


def test_exported_files_hold_the_exported_records(spark):
    # made-up companies for the test: texts that CSV writers treat in special ways
    names = ["#1 Foods", "", None, 'The "Q", Inc.', " padded ", "two\nlines", "plain"]
    cols = I.DATASET_COLUMNS["ticker_summary"]
    batch = "tickers_summary 2024-01-02  21 00 00.csv"
    rows = [(str(i), f"S{i}", name, *[None] * (len(cols) - 3), batch) for i, name in enumerate(names)]
    companies = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*cols, "batch_file"])).coalesce(1)
    none = {t: spark.createDataFrame([], I.text_schema([*I.DATASET_COLUMNS[t], "batch_file"])) for t in ("stock_prices", "stats")}
    wh = Warehouse(spark, job_folder(spark, "test-files"))
    (folder,) = I.write_landing_batches(wh, f"{wh.root}/landing", none["stock_prices"], none["stats"], companies)
    text = "".join(r.value for r in spark.read.text(folder, wholetext=True).collect())
    records = [r.record for r in I.export_csv_batch(none["stock_prices"], none["stats"], companies).collect()]
    assert text == "".join(f"{r}\n" for r in records)
    assert records[1:4] == ["0,S0,#1 Foods" + "," * (len(cols) - 3), '1,S1,""' + "," * (len(cols) - 3), "2,S2," + "," * (len(cols) - 3)]


def test_unknown_prefixes_are_ignored(spark):
    # made-up landed lines for the test: one price file and one file outside the landing prefixes
    lines = spark.createDataFrame(
        [
            ("stock_prices/stock_prices 2024-01-02  21 00 00/part-0.csv", 1, ",".join(I.PRICE_COLUMNS)),
            ("stock_prices/stock_prices 2024-01-02  21 00 00/part-0.csv", 2, "2024-01-02,1,2,0.5,1.5,1.5,10,AAA,2024-01-02 21:00:00.000000"),
            ("misc/other 2024-01-03  21 00 00/part-0.csv", 1, "a,b"),
            ("misc/other 2024-01-03  21 00 00/part-0.csv", 2, "1,2"),
        ],
        "file_path string, line_no int, line string",
    )
    files = I.landed_file_list(lines).collect()
    assert [r.dataset for r in files] == ["stock_prices"]


def test_company_history_advances_snapshot_by_snapshot(spark, odd):
    from pyspark.sql import functions as F

    from tickerlake.functions import batch_time
    from tickerlake.plans.history import HISTORY_COLUMNS, company_history_versions

    summary = spark.read.parquet(f"{odd}/ticker_summary.parquet")
    order = [r.batch_file for r in summary.select("batch_file", batch_time("batch_file").alias("t")).distinct().orderBy("t").collect()]
    wh = Warehouse(spark, job_folder(spark, "test-company-history"))
    for i, bf in enumerate(order):
        snap = summary.where(F.col("batch_file") == bf)
        I.log_company_snapshot(wh, snap, f"s{i:04d}")
        hist = I.refresh_company_history(wh, snap)
    want = company_history_versions(summary).select(*HISTORY_COLUMNS)
    assert sorted(map(tuple, hist.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    # an older snapshot arriving late falls back to the full recomputation
    late = summary.where(F.col("batch_file") == order[0]).withColumn("batch_file", F.lit("tickers_summary 1999-01-01  00 00 00.csv"))
    I.log_company_snapshot(wh, late, "late")
    hist = I.refresh_company_history(wh, late)
    want = company_history_versions(summary.unionByName(late)).select(*HISTORY_COLUMNS)
    assert sorted(map(tuple, hist.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_rebuild_restarts_company_history(spark, odd):
    from tickerlake.plans.ingest import _COMPANY_HISTORY_SCHEMA

    wh = _seeded(spark, odd)
    summary = spark.read.parquet(f"{odd}/ticker_summary.parquet")
    I.log_company_snapshot(wh, summary, "old")
    I.refresh_company_history(wh)
    report = {r.dataset: r for r in I.full_rebuild(spark, wh, spark.read.parquet(f"{odd}/landed_files.parquet")).collect()}
    hist = wh.read_snapshot("company_history", _COMPANY_HISTORY_SCHEMA)
    installed = wh.read("ticker_summary")
    assert hist.count() == installed.select("symbol").distinct().count()
    assert hist.where("is_current").count() == hist.count()
    assert report["ticker_summary"].rows_loaded == installed.count()


def test_quarantine_holds_the_rejected_records(spark, odd):
    wh = _seeded(spark, odd)
    lines = spark.read.parquet(f"{odd}/landed_files.parquet")
    for _ in range(2):
        I.refresh_incremental(spark, wh, lines)
    q = I.read_quarantine(wh)
    assert q.count() == landing_rejects(lines).count() > 0
    assert q.where("reason is null or file_path is null or line_no is null").count() == 0
