import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_query
from tickerlake.plans import history as h
from tickerlake.plans import ingest

CASES = [
    (h.valuation_history_typed_job, h.VALUATION_HISTORY_TYPED_SQL),
    (ingest.compact_price_history_job, h.COMPACT_PRICE_HISTORY_SQL),
    (ingest.bar_quality_check_job, h.BAR_QUALITY_CHECK_SQL),
    (h.restated_bars_job, h.RESTATED_BARS_SQL),
    (h.unmatched_price_tickers_job, h.UNMATCHED_PRICE_TICKERS_SQL),
    (h.sector_market_cap_job, h.SECTOR_MARKET_CAP_SQL),
    (h.pe_rank_in_sector_job, h.PE_RANK_IN_SECTOR_SQL),
    (h.duplicate_symbols_check_job, h.DUPLICATE_SYMBOLS_CHECK_SQL),
    (h.snapshot_changes_job, h.SNAPSHOT_CHANGES_SQL),
    (h.company_history_versions_job, h.COMPANY_HISTORY_VERSIONS_SQL),
    (h.delisted_companies_job, h.DELISTED_COMPANIES_SQL),
    (h.delivery_lateness_job, h.DELIVERY_LATENESS_SQL),
    (h.batch_load_summary_job, h.BATCH_LOAD_SUMMARY_SQL),
    (h.ticker_aliases_job, h.TICKER_ALIASES_SQL),
    (h.price_valuation_asof_job, h.PRICE_VALUATION_ASOF_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_job_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duckdb_query(root, sql))


def test_volumes_with_a_tiny_fraction_are_flagged(spark):
    # made-up price rows for the test: only the volume differs
    rows = [("2024-01-02", "1", "2", "1", "1.5", "1.5", v, "AAA", "2024-01-02 21:00:00", "b.csv")
            for v in ("10", "10.000", "1.5e1", "1.000000001", "0.5", "-3", "x", None)]
    prices = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*h.PRICE_COLUMNS, "batch_file"]))
    flagged = h.bar_quality_check(prices)
    assert {r.volume: r.problems for r in flagged.collect()} == {v: ["bad_volume"] for v in ("1.000000001", "0.5", "-3", "x", None)}
