"""Valuations and statements as requested: for chosen tickers or the universe of the time.

A request's provider calls may fail; those that succeed are served from the
ticker's latest fetch. Every requested ticker ends up either in the result or
among the failures, which say why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import sanitize_label
from tickerlake.plans import sqlparts as S
from tickerlake.plans.collection import STATEMENTS, collect_with_retries, latest_fetches
from tickerlake.sources.tables import read_table

FUNDAMENTALS = ["stats", *STATEMENTS]


def latest_items(valuation_cells: DataFrame, statement_cells: DataFrame, position: int = 1) -> DataFrame:
    """Per dataset and ticker, the period at ``position`` of its latest fetch, with its values by item name.

    ``items`` is NULL if that fetch lacks the position. Valuation items are
    named by the fetch's labels at position 0, of equal ones by the topmost.
    """
    labels = valuation_cells.where((F.col("period_pos") == 0) & F.col("value").isNotNull())
    labels = labels.select("fetch_id", "item_pos", sanitize_label("value").alias("item"))
    valuations = valuation_cells.where(F.col("period_pos") == position).join(labels, ["fetch_id", "item_pos"], "left")
    cells = valuations.select("fetch_id", F.lit("stats").alias("dataset"), "period", "item", "item_pos", "value").unionByName(
        statement_cells.where(F.col("period_pos") == position).select(
            "fetch_id", F.col("statement").alias("dataset"), "period", "item", F.lit(0).alias("item_pos"), "value"
        )
    )
    items = cells.groupBy("dataset", "fetch_id", "item").agg(
        F.max("period").alias("period"), F.min(F.struct("item_pos", F.col("value").isNull(), "value")).alias("top")
    )
    entry = F.when(F.col("item").isNotNull(), F.struct("item", "top.value"))
    rows = items.groupBy("dataset", "fetch_id").agg(
        F.max("period").alias("process_date"), F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("items")
    )
    fetches = valuation_cells.select("ticker", "fetch_id", "fetched_at", F.lit("stats").alias("dataset")).unionByName(
        statement_cells.select("ticker", "fetch_id", "fetched_at", F.col("statement").alias("dataset"))
    )
    return latest_fetches(fetches, ["dataset", "ticker"]).join(rows, ["dataset", "fetch_id"], "left")


def _answers(requests, provider_errors, summary, valuation_cells, statement_cells) -> DataFrame:
    """Every requested ticker with the outcome of its calls and, if there is one, its latest row of items."""
    asked = requests.where(F.col("dataset").isin(FUNDAMENTALS)).withColumn("tickers", F.array_compact("tickers"))
    outcomes = collect_with_retries(asked, provider_errors, summary)
    outcomes = outcomes.join(asked.select("request_id", "dataset", "requested_at"), "request_id")
    return outcomes.join(latest_items(valuation_cells, statement_cells), ["dataset", "ticker"], "left")


def collect_requested_fundamentals(
    requests: DataFrame, provider_errors: DataFrame, summary: DataFrame, valuation_cells: DataFrame, statement_cells: DataFrame
) -> DataFrame:
    """One row of named items per request and ticker whose calls succeeded, stamped with the request's time.

    A request without a ticker list means the universe at its time. Columns:
    request_id, dataset, ticker, process_date, items, create_date.
    """
    served = _answers(requests, provider_errors, summary, valuation_cells, statement_cells)
    served = served.where(F.col("succeeded") & F.col("items").isNotNull())
    return served.select("request_id", "dataset", "ticker", "process_date", "items", F.col("requested_at").alias("create_date"))


def requested_fundamentals_failures(
    requests: DataFrame, provider_errors: DataFrame, summary: DataFrame, valuation_cells: DataFrame, statement_cells: DataFrame
) -> DataFrame:
    """The requested tickers that gave no row: request_id, dataset, ticker, attempts and the reason.

    The reason is the last call's error, 'never fetched' or 'no such period'.
    """
    failed = _answers(requests, provider_errors, summary, valuation_cells, statement_cells)
    reason = (
        F.when(~F.col("succeeded"), F.col("last_error"))
        .when(F.col("fetch_id").isNull(), F.lit("never fetched"))
        .otherwise(F.lit("no such period"))
    )
    failed = failed.where(~F.col("succeeded") | F.col("items").isNull())
    return failed.select("request_id", "dataset", "ticker", "attempts", reason.alias("reason"))


TABLES = ("collection_requests", "provider_errors", "ticker_summary", "valuation_cells", "statement_cells")


def collect_requested_fundamentals_job(spark: SparkSession, folder: str) -> DataFrame:
    return collect_requested_fundamentals(*(read_table(spark, folder, t) for t in TABLES))


def requested_fundamentals_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    return requested_fundamentals_failures(*(read_table(spark, folder, t) for t in TABLES))


_ANSWERS_CTE = f"""
snaps AS (SELECT DISTINCT batch_file, {S.batch_time_sql('batch_file')} AS bt FROM ticker_summary),
req AS (
  SELECT *, 1 + greatest(coalesce(retries, 3), 0) AS allowed FROM collection_requests
  WHERE dataset IN ('stats', 'balance_sheet', 'income_statement', 'cash_flow')
),
open_req AS (
  SELECT request_id, coalesce((SELECT arg_max(batch_file, (bt, batch_file)) FROM snaps WHERE bt <= requested_at::TIMESTAMP),
                              (SELECT arg_min(batch_file, (bt, batch_file)) FROM snaps)) AS batch_file
  FROM req WHERE tickers IS NULL
),
asked AS (
  SELECT DISTINCT request_id, ticker FROM (SELECT request_id, unnest(tickers) AS ticker FROM req) WHERE ticker IS NOT NULL
  UNION SELECT o.request_id, t.symbol FROM open_req o JOIN ticker_summary t USING (batch_file)
),
outcome AS (
  SELECT a.request_id, a.ticker, r.dataset, r.requested_at, r.allowed,
         (SELECT min(n) FROM range(1, 100) c(n) WHERE NOT EXISTS (
            SELECT 1 FROM provider_errors e WHERE e.ticker = a.ticker AND e.dataset = r.dataset AND e.attempt = n)) AS good
  FROM asked a JOIN req r USING (request_id)
),
fetches AS (
  SELECT DISTINCT 'stats' AS dataset, ticker, fetch_id, fetched_at FROM valuation_cells
  UNION SELECT DISTINCT statement, ticker, fetch_id, fetched_at FROM statement_cells
),
latest AS (SELECT dataset, ticker, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM fetches GROUP BY ALL),
named AS (
  SELECT 'stats' AS dataset, v.fetch_id, v.period, l.item, v.item_pos, v.value
  FROM valuation_cells v LEFT JOIN (
    SELECT fetch_id, item_pos, replace(translate(value, '() ', '___'), '/', '_over_') AS item
    FROM valuation_cells WHERE period_pos = 0 AND value IS NOT NULL) l USING (fetch_id, item_pos)
  WHERE v.period_pos = 1
  UNION ALL SELECT statement, fetch_id, period, item, 0, value FROM statement_cells WHERE period_pos = 1
),
topmost AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, fetch_id, item ORDER BY item_pos, value) AS nth FROM named
),
served AS (
  SELECT dataset, fetch_id, max(period) AS process_date,
         map_from_entries(coalesce(list({{'k': item, 'v': value}} ORDER BY item) FILTER (WHERE nth = 1 AND item IS NOT NULL), [])) AS items
  FROM topmost GROUP BY dataset, fetch_id
),
answers AS (
  SELECT o.*, l.fetch_id, s.process_date, s.items, s.fetch_id IS NOT NULL AS found
  FROM outcome o LEFT JOIN latest l USING (dataset, ticker) LEFT JOIN served s ON s.dataset = o.dataset AND s.fetch_id = l.fetch_id
)"""

COLLECT_REQUESTED_FUNDAMENTALS_SQL = f"""
WITH {_ANSWERS_CTE}
SELECT request_id, dataset, ticker, process_date, items, requested_at AS create_date FROM answers WHERE good <= allowed AND found
"""

REQUESTED_FUNDAMENTALS_FAILURES_SQL = f"""
WITH {_ANSWERS_CTE}
SELECT a.request_id, a.dataset, a.ticker, CAST(least(good, allowed) AS INTEGER) AS attempts,
       CASE WHEN good > allowed THEN e.error WHEN fetch_id IS NULL THEN 'never fetched' ELSE 'no such period' END AS reason
FROM answers a LEFT JOIN provider_errors e ON e.ticker = a.ticker AND e.dataset = a.dataset AND e.attempt = a.allowed AND good > allowed
WHERE good > allowed OR NOT found
"""
