import pytest

from tests.compare import assert_same, duckdb_query
from tickerlake.plans import collection as c

CASES = [
    (c.valuation_all_periods_job, c.VALUATION_ALL_PERIODS_SQL),
    (c.collect_valuation_stats_job, c.COLLECT_VALUATION_STATS_SQL),
    (c.collect_balance_sheets_job, c.COLLECT_BALANCE_SHEETS_SQL),
    (c.collect_income_statements_job, c.COLLECT_INCOME_STATEMENTS_SQL),
    (c.collect_cash_flows_job, c.COLLECT_CASH_FLOWS_SQL),
    (c.statement_history_job, c.STATEMENT_HISTORY_SQL),
    (c.statement_item_catalog_job, c.STATEMENT_ITEM_CATALOG_SQL),
    (c.label_collisions_job, c.LABEL_COLLISIONS_SQL),
    (c.fundamental_ratios_job, c.FUNDAMENTAL_RATIOS_SQL),
    (c.request_validation_job, c.REQUEST_VALIDATION_SQL),
    (c.collect_with_retries_job, c.COLLECT_WITH_RETRIES_SQL),
    (c.failure_rate_by_dataset_job, c.FAILURE_RATE_BY_DATASET_SQL),
    (c.collect_price_history_job, c.COLLECT_PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_collection_job_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duckdb_query(root, sql))
