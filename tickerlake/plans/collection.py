"""Collection: provider cells to tables, collection requests, bounded retries.

Provider responses arrive as cells (one row per matrix cell), so reshaping a
response is a join and a conditional aggregation over known column names:
no pivot value discovery, no per-ticker loop and nothing collected to the
driver. Requests are validated and expanded into (request, ticker) keys with
built-in array functions; retry outcomes are computed from the provider's
failure log with a join and an array fold per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import code_list, label_to_column, parse_mdy_date, utc_date
from tickerlake.operators.bars import one_bar_per_day
from tickerlake.operators.latest import latest_by
from tickerlake.operators.snapshots import snapshot_in_force, with_batch_time
from tickerlake.plans import sqlparts as S
from tickerlake.schemas import VALUATION_MEASURES
from tickerlake.sources.tables import read_table

DATASETS = ["stats", "balance_sheet", "income_statement", "cash_flow", "prices"]
INTERVALS = ["1d", "1wk", "1mo"]
STATEMENTS = ["balance_sheet", "income_statement", "cash_flow"]
DEFAULT_RETRIES = 3


# ---------------------------------------------------------------- valuation cells


def latest_fetches(cells: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` key, the fetch with the latest fetched_at, then the greatest fetch_id."""
    fetches = cells.select(*by, "fetch_id", "fetched_at").distinct()
    return latest_by(fetches, by, [F.col("fetched_at"), F.col("fetch_id")], ["fetch_id"])


def label_columns(cells: DataFrame, columns=VALUATION_MEASURES) -> DataFrame:
    """(fetch_id, item_pos, column): the schema column each label row of a fetch fills.

    Labels are the values at period_pos 0; they map to a column after
    sanitizing; unknown labels are dropped and the smaller item_pos wins
    when two labels map to one column.
    """
    labels = cells.where(F.col("period_pos") == 0).select("fetch_id", "item_pos", label_to_column("value").alias("column"))
    labels = labels.where(F.col("column").isin(list(columns)))
    return labels.groupBy("fetch_id", "column").agg(F.min("item_pos").alias("item_pos"))


def valuation_periods(cells: DataFrame, columns=VALUATION_MEASURES) -> DataFrame:
    """One row per fetch and period position >= 1, labels promoted to the schema columns."""
    labels = label_columns(cells, columns)
    values = cells.where(F.col("period_pos") >= 1).join(labels, ["fetch_id", "item_pos"], "left")
    picked = [F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns]
    return values.groupBy("fetch_id", "period_pos").agg(
        F.max("ticker").alias("ticker"), F.max("fetched_at").alias("fetched_at"), F.max("period").alias("period"), *picked
    )


def valuation_all_periods(cells: DataFrame) -> DataFrame:
    v = valuation_periods(cells)
    return v.select("fetch_id", "ticker", "fetched_at", "period_pos", "period", *VALUATION_MEASURES)


def collect_valuation_stats(cells: DataFrame, position: int = 1) -> DataFrame:
    """Per ticker, the value row at ``position`` of its latest fetch, stamped with the fetch time."""
    latest = latest_fetches(cells, ["ticker"]).select("fetch_id")
    mine = cells.join(latest, "fetch_id", "left_semi").where(F.col("period_pos").isin(0, position))
    v = valuation_periods(mine).where(F.col("period_pos") == position)
    return v.select(
        F.col("period").alias("process_date"), *VALUATION_MEASURES, "ticker", F.col("fetched_at").alias("create_date")
    )


def collect_valuation_failures(cells: DataFrame, position: int = 1) -> DataFrame:
    """Tickers whose latest fetch has no value row at ``position``."""
    latest = latest_fetches(cells, ["ticker"])
    have = cells.where(F.col("period_pos") == position).select("fetch_id").distinct()
    return latest.join(have, "fetch_id", "left_anti").select("ticker", "fetch_id", F.lit("no value row").alias("reason"))


# ---------------------------------------------------------------- statement cells


def _items_map(value_col: str = "value") -> Column:
    pairs = F.array_sort(F.collect_set(F.struct(F.col("item"), F.col(value_col))))
    return F.map_from_entries(pairs)


def collect_statement(cells: DataFrame, statement: str, position: int = 1) -> DataFrame:
    """Per ticker, the items of the period at ``position`` of its latest fetch of ``statement``."""
    mine = cells.where(F.col("statement") == statement)
    latest = latest_fetches(mine, ["ticker"]).select("fetch_id")
    rows = mine.join(latest, "fetch_id", "left_semi").where(F.col("period_pos") == position)
    g = rows.groupBy("ticker", "fetch_id").agg(
        F.max("period").alias("period"), _items_map().alias("items"), F.max("fetched_at").alias("create_date")
    )
    return g.select("ticker", "period", "items", "create_date")


def collect_statement_failures(cells: DataFrame, statement: str, position: int = 1) -> DataFrame:
    """Tickers whose latest fetch of ``statement`` lacks the period at ``position``."""
    mine = cells.where(F.col("statement") == statement)
    latest = latest_fetches(mine, ["ticker"])
    have = mine.where(F.col("period_pos") == position).select("fetch_id").distinct()
    return latest.join(have, "fetch_id", "left_anti").select("ticker", "fetch_id", F.lit("no such period").alias("reason"))


def collect_balance_sheets(cells: DataFrame, position: int = 1) -> DataFrame:
    return collect_statement(cells, "balance_sheet", position)


def collect_income_statements(cells: DataFrame, position: int = 1) -> DataFrame:
    return collect_statement(cells, "income_statement", position)


def collect_cash_flows(cells: DataFrame, position: int = 1) -> DataFrame:
    return collect_statement(cells, "cash_flow", position)


def statement_history(cells: DataFrame) -> DataFrame:
    """Every fetch and period of every statement with its items, unioned by item name."""
    g = cells.groupBy("fetch_id", "period_pos").agg(
        F.max("ticker").alias("ticker"),
        F.max("statement").alias("statement"),
        F.max("period").alias("period"),
        F.max("fetched_at").alias("fetched_at"),
        _items_map().alias("items"),
    )
    return g.select("fetch_id", "ticker", "statement", "period", "period_pos", "fetched_at", "items")


def statement_item_catalog(cells: DataFrame) -> DataFrame:
    """Per statement and exact item text: tickers, fetches, cells and empty values reporting it."""
    return cells.groupBy("statement", "item").agg(
        F.countDistinct("ticker").alias("tickers"),
        F.countDistinct("fetch_id").alias("fetches"),
        F.count("*").alias("cells"),
        F.count(F.when(F.col("value").isNull() | (F.col("value") == "NaN"), 1)).alias("empty_values"),
    )


def label_collisions(statement_cells: DataFrame, valuation_cells: DataFrame) -> DataFrame:
    """Labels that differ as text but sanitize to the same column name."""
    labels = statement_cells.select("statement", F.col("item").alias("label")).unionAll(
        valuation_cells.where(F.col("period_pos") == 0).select(F.lit("valuation").alias("statement"), F.col("value").alias("label"))
    )
    labels = labels.where(F.col("label").isNotNull()).distinct()
    g = labels.groupBy("statement", label_to_column("label").alias("sanitized")).agg(
        F.array_sort(F.collect_list("label")).alias("labels")
    )
    return g.where(F.size("labels") > 1)


_MARGIN_ITEMS = {
    "revenue": "total revenue",
    "gross": "gross profit",
    "operating": "operating income (loss)",
    "net": "net income / loss",
}


def fundamental_ratios(cells: DataFrame) -> DataFrame:
    """Gross, operating and net margins per ticker and fiscal period of the income statement."""
    inc = cells.where(F.col("statement") == "income_statement")
    chosen = latest_fetches(inc, ["ticker", "period"])
    rows = inc.join(chosen, ["ticker", "period", "fetch_id"], "left_semi")
    key = F.lower(F.trim(F.col("item")))
    whole = F.trim(F.col("value"))
    amount = F.when(whole.rlike(r"^[+-]?[0-9]+$"), whole.try_cast("decimal(38,0)"))
    g = rows.groupBy("ticker", "period").agg(
        *[F.max(F.when(key == label, amount)).alias(name) for name, label in _MARGIN_ITEMS.items()]
    )

    def margin(c: str) -> Column:
        return F.when(F.col("revenue") != 0, F.col(c).cast("double") / F.col("revenue").cast("double"))

    return g.select(
        "ticker",
        "period",
        "revenue",
        margin("gross").alias("gross_margin"),
        margin("operating").alias("operating_margin"),
        margin("net").alias("net_margin"),
    )


# ---------------------------------------------------------------- requests


def _resolved_dates(requests: DataFrame) -> DataFrame:
    today = utc_date(F.col("requested_at"))
    return requests.select(
        "*",
        F.coalesce(parse_mdy_date("start_date"), F.when(F.col("start_date").isNull(), today)).alias("_start"),
        F.coalesce(parse_mdy_date("end_date"), F.when(F.col("end_date").isNull(), today)).alias("_end"),
    )


def request_validation(requests: DataFrame) -> DataFrame:
    """Each invalid collection request with the sorted list of its reasons."""
    r = _resolved_dates(requests)
    prices = F.col("dataset") == "prices"
    checks = [
        ("bad_dataset", ~F.col("dataset").isin(DATASETS)),
        ("bad_retries", F.col("retries") < 0),
        ("empty_tickers", F.size("tickers") == 0),
        ("bad_interval", prices & (F.col("interval").isNull() | ~F.col("interval").isin(INTERVALS))),
        ("bad_start_date", prices & F.col("start_date").isNotNull() & parse_mdy_date("start_date").isNull()),
        ("bad_end_date", prices & F.col("end_date").isNotNull() & parse_mdy_date("end_date").isNull()),
        ("reversed_range", prices & (F.col("_start") > F.col("_end"))),
    ]
    out = r.select("request_id", code_list(checks).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def universe_snapshot_for(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """(request_id, batch_file): the newest snapshot not after the request, else the earliest one."""
    found = snapshot_in_force(requests.select("request_id", "requested_at"), summary, F.col("requested_at"))
    snaps = with_batch_time(summary.select("batch_file").distinct())
    earliest = snaps.select(F.min_by("batch_file", F.struct("batch_time", "batch_file"))).scalar()
    return found.select("request_id", F.coalesce("batch_file", earliest).alias("batch_file"))


def request_keys(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """(request_id, ticker) for every request: distinct list entries, or the as-of universe for a NULL list."""
    listed = requests.where(F.col("tickers").isNotNull()).select(
        "request_id", F.explode(F.array_distinct("tickers")).alias("ticker")
    )
    open_requests = requests.where(F.col("tickers").isNull())
    chosen = universe_snapshot_for(open_requests, summary)
    symbols = summary.select("batch_file", F.col("symbol").alias("ticker")).distinct()
    universe = chosen.join(symbols, "batch_file").select("request_id", "ticker")
    return listed.unionByName(universe)


def valid_price_requests(requests: DataFrame) -> DataFrame:
    """Price requests with a known interval and a valid, ordered date range (NULL dates mean the request's UTC day)."""
    r = _resolved_dates(requests.where(F.col("dataset") == "prices"))
    ok = F.col("interval").isin(INTERVALS) & F.col("_start").isNotNull() & F.col("_end").isNotNull() & (F.col("_start") <= F.col("_end"))
    return r.where(ok)


def _bucket(interval: Column, day: Column) -> Column:
    return (
        F.when(interval == "1wk", F.date_trunc("week", day).cast("date"))
        .when(interval == "1mo", F.trunc(day, "month"))
        .otherwise(day)
    )


def collect_price_history(requests: DataFrame, daily_bars: DataFrame, summary: DataFrame) -> DataFrame:
    """Bars of each valid price request: its tickers, inclusive range and interval, stamped with the request time.

    Requests for the whole universe want every ticker, so pairs of request and
    ticker outgrow all tables. They are therefore made where a ticker's bars
    are: lists of tickers and bars are dealt out by ticker, and the requests,
    one short row each, go to all of them. Only tables are shuffled, no pairs.
    """
    valid = valid_price_requests(requests)
    terms = valid.select("request_id", "requested_at", "interval", "_start", "_end")
    listed = valid.where(F.col("tickers").isNotNull())
    chosen = universe_snapshot_for(valid.where(F.col("tickers").isNull()), summary)
    sources = listed.select("request_id", F.lit(True).alias("own"), F.col("request_id").cast("string").alias("list")).distinct()
    sources = sources.unionByName(chosen.select("request_id", F.lit(False).alias("own"), F.col("batch_file").alias("list")))
    own = listed.select(F.lit(True).alias("own"), F.col("request_id").cast("string").alias("list"), F.explode(F.array_distinct("tickers")).alias("ticker"))
    snapshots = summary.select(F.lit(False).alias("own"), F.col("batch_file").alias("list"), F.col("symbol").alias("ticker")).distinct()
    lists = own.unionByName(snapshots).repartition("ticker")
    req = lists.join(F.broadcast(sources.join(terms, "request_id")), ["own", "list"])
    j = one_bar_per_day(daily_bars).join(req, "ticker").where(F.col("bar_date").between(F.col("_start"), F.col("_end")))
    j = j.withColumn("bucket", _bucket(F.col("interval"), F.col("bar_date")))
    g = j.groupBy("request_id", "ticker", "bucket").agg(
        F.min_by("open", "bar_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_date").alias("close"),
        F.max_by("adjclose", "bar_date").alias("adjclose"),
        F.sum("volume").alias("volume"),
        F.max("requested_at").alias("create_date"),
    )
    return g.select(
        "request_id", "ticker", F.col("bucket").alias("bar_date"), "open", "high", "low", "close", "adjclose", "volume", "create_date"
    )


def allowed_calls(retries: Column) -> Column:
    """1 + retries; NULL retries count as the default and negative ones as 0."""
    r = F.coalesce(retries, F.lit(DEFAULT_RETRIES))
    return (F.greatest(r, F.lit(0)) + 1).cast("int")


def collect_with_retries(requests: DataFrame, provider_errors: DataFrame, summary: DataFrame) -> DataFrame:
    """Outcome of each (request, ticker) provider call sequence with bounded retries.

    Call n fails when the provider's failure log holds (ticker, dataset, n);
    calls stop at the first success or after 1 + retries calls. The run of
    consecutive failures from call 1 is an array fold over the key's failed
    call numbers (a handful per key), so no call is simulated one by one.
    """
    keys = request_keys(requests, summary).join(
        requests.select("request_id", "dataset", allowed_calls(F.col("retries")).alias("allowed")), "request_id"
    )
    errs = provider_errors.select("ticker", "dataset", "attempt", "error").distinct()
    j = keys.join(errs, ["ticker", "dataset"], "left")
    g = j.groupBy("request_id", "ticker", "allowed").agg(
        F.array_sort(F.collect_set(F.struct(F.col("attempt"), F.col("error")))).alias("fails")
    )
    attempts = F.filter(F.transform("fails", lambda x: x["attempt"]), lambda a: a.isNotNull())
    run = F.aggregate(attempts, F.lit(0), lambda acc, a: F.when(a == acc + 1, acc + 1).otherwise(acc))
    g = g.withColumn("run", run)
    made = F.least(F.col("run") + 1, F.col("allowed"))
    succeeded = F.col("run") < F.col("allowed")
    last_error = F.element_at(F.filter("fails", lambda x: x["attempt"] == F.col("allowed")), 1)["error"]
    return g.select(
        "request_id",
        "ticker",
        made.cast("int").alias("attempts"),
        succeeded.alias("succeeded"),
        F.when(~succeeded, last_error).alias("last_error"),
    )


def failure_rate_by_dataset(requests: DataFrame, provider_errors: DataFrame, summary: DataFrame) -> DataFrame:
    """Per dataset: requests, keys, failed and retried keys, calls and the failure rate after retries."""
    out = collect_with_retries(requests, provider_errors, summary).join(requests.select("request_id", "dataset"), "request_id")
    g = out.groupBy("dataset").agg(
        F.countDistinct("request_id").alias("requests"),
        F.count("*").alias("keys"),
        F.count(F.when(~F.col("succeeded"), 1)).alias("failed_keys"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("retried_keys"),
        F.sum("attempts").cast("bigint").alias("calls"),
    )
    return g.withColumn("failure_rate", (F.col("failed_keys") / F.col("keys")).cast("double"))


# ---------------------------------------------------------------- jobs


def _t(spark, root, name):
    return read_table(spark, root, name)


def collect_valuation_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return collect_valuation_stats(_t(spark, root, "valuation_cells"))


def valuation_all_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return valuation_all_periods(_t(spark, root, "valuation_cells"))


def collect_balance_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return collect_balance_sheets(_t(spark, root, "statement_cells"))


def collect_income_statements_job(spark: SparkSession, root: str) -> DataFrame:
    return collect_income_statements(_t(spark, root, "statement_cells"))


def collect_cash_flows_job(spark: SparkSession, root: str) -> DataFrame:
    return collect_cash_flows(_t(spark, root, "statement_cells"))


def statement_history_job(spark: SparkSession, root: str) -> DataFrame:
    return statement_history(_t(spark, root, "statement_cells"))


def statement_item_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return statement_item_catalog(_t(spark, root, "statement_cells"))


def label_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return label_collisions(_t(spark, root, "statement_cells"), _t(spark, root, "valuation_cells"))


def fundamental_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    return fundamental_ratios(_t(spark, root, "statement_cells"))


def request_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return request_validation(_t(spark, root, "collection_requests"))


def collect_price_history_job(spark: SparkSession, root: str) -> DataFrame:
    return collect_price_history(_t(spark, root, "collection_requests"), _t(spark, root, "daily_bars"), _t(spark, root, "ticker_summary"))


def collect_with_retries_job(spark: SparkSession, root: str) -> DataFrame:
    return collect_with_retries(_t(spark, root, "collection_requests"), _t(spark, root, "provider_errors"), _t(spark, root, "ticker_summary"))


def failure_rate_by_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_rate_by_dataset(_t(spark, root, "collection_requests"), _t(spark, root, "provider_errors"), _t(spark, root, "ticker_summary"))


# ---------------------------------------------------------------- reference SQL

_LABEL_SQL = "lower(regexp_replace(regexp_replace(replace(translate(value, '() ', '___'), '/', '_over_'), '_+', '_', 'g'), '^_|_$', '', 'g'))"
_MEASURES = ", ".join(f"'{c}'" for c in VALUATION_MEASURES)

_VAL_PERIODS = f"""
labels AS (
  SELECT fetch_id, col, min(item_pos) AS item_pos FROM (
    SELECT fetch_id, item_pos, {_LABEL_SQL} AS col FROM valuation_cells WHERE period_pos = 0
  ) WHERE col IN ({_MEASURES}) GROUP BY fetch_id, col
),
vp AS (
  SELECT v.fetch_id, v.period_pos, max(v.ticker) AS ticker, max(v.fetched_at) AS fetched_at, max(v.period) AS period,
         {', '.join(f"max(CASE WHEN l.col = '{c}' THEN v.value END) AS {c}" for c in VALUATION_MEASURES)}
  FROM valuation_cells v LEFT JOIN labels l ON v.fetch_id = l.fetch_id AND v.item_pos = l.item_pos
  WHERE v.period_pos >= 1 GROUP BY v.fetch_id, v.period_pos
)"""

VALUATION_ALL_PERIODS_SQL = f"""
WITH {_VAL_PERIODS}
SELECT fetch_id, ticker, fetched_at, period_pos, period, {', '.join(VALUATION_MEASURES)} FROM vp
"""

COLLECT_VALUATION_STATS_SQL = f"""
WITH {_VAL_PERIODS},
lf AS (SELECT ticker, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM valuation_cells GROUP BY ticker)
SELECT vp.period AS process_date, {', '.join('vp.' + c for c in VALUATION_MEASURES)}, vp.ticker, vp.fetched_at AS create_date
FROM vp JOIN lf ON vp.fetch_id = lf.fetch_id WHERE vp.period_pos = 1
"""


def _statement_sql(statement: str) -> str:
    return f"""
WITH s AS (SELECT DISTINCT * FROM statement_cells WHERE statement = '{statement}'),
lf AS (SELECT ticker, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM s GROUP BY ticker)
SELECT s.ticker, max(s.period) AS period, map_from_entries(list((s.item, s.value) ORDER BY s.item, s.value)) AS items,
       max(s.fetched_at) AS create_date
FROM s JOIN lf ON s.fetch_id = lf.fetch_id WHERE s.period_pos = 1 GROUP BY s.ticker, s.fetch_id
"""


COLLECT_BALANCE_SHEETS_SQL = _statement_sql("balance_sheet")
COLLECT_INCOME_STATEMENTS_SQL = _statement_sql("income_statement")
COLLECT_CASH_FLOWS_SQL = _statement_sql("cash_flow")

STATEMENT_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM statement_cells)
SELECT fetch_id, max(ticker) AS ticker, max(statement) AS statement, max(period) AS period, period_pos,
       max(fetched_at) AS fetched_at, map_from_entries(list((item, value) ORDER BY item, value)) AS items
FROM s GROUP BY fetch_id, period_pos
"""

STATEMENT_ITEM_CATALOG_SQL = """
SELECT statement, item, count(DISTINCT ticker) AS tickers, count(DISTINCT fetch_id) AS fetches, count(*) AS cells,
       count(*) FILTER (WHERE value IS NULL OR value = 'NaN') AS empty_values
FROM statement_cells GROUP BY statement, item
"""

LABEL_COLLISIONS_SQL = f"""
WITH l AS (
  SELECT DISTINCT statement, item AS value FROM statement_cells WHERE item IS NOT NULL
  UNION
  SELECT DISTINCT 'valuation', value FROM valuation_cells WHERE period_pos = 0 AND value IS NOT NULL
)
SELECT statement, {_LABEL_SQL} AS sanitized, list_sort(list(value)) AS labels
FROM l GROUP BY 1, 2 HAVING count(*) > 1
"""

FUNDAMENTAL_RATIOS_SQL = """
WITH inc AS (SELECT * FROM statement_cells WHERE statement = 'income_statement'),
lf AS (SELECT ticker, period, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM inc GROUP BY ticker, period),
r AS (
  SELECT i.ticker, i.period, lower(trim(i.item)) AS k,
         CASE WHEN regexp_full_match(trim(i.value), '[+-]?[0-9]+') THEN TRY_CAST(trim(i.value) AS DECIMAL(38,0)) END AS amount
  FROM inc i JOIN lf ON i.ticker = lf.ticker AND i.period = lf.period AND i.fetch_id = lf.fetch_id
),
g AS (
  SELECT ticker, period,
         max(CASE WHEN k = 'total revenue' THEN amount END) AS revenue,
         max(CASE WHEN k = 'gross profit' THEN amount END) AS gross,
         max(CASE WHEN k = 'operating income (loss)' THEN amount END) AS operating,
         max(CASE WHEN k = 'net income / loss' THEN amount END) AS net
  FROM r GROUP BY ticker, period
)
SELECT ticker, period, revenue,
       CASE WHEN revenue <> 0 THEN CAST(gross AS DOUBLE) / CAST(revenue AS DOUBLE) END AS gross_margin,
       CASE WHEN revenue <> 0 THEN CAST(operating AS DOUBLE) / CAST(revenue AS DOUBLE) END AS operating_margin,
       CASE WHEN revenue <> 0 THEN CAST(net AS DOUBLE) / CAST(revenue AS DOUBLE) END AS net_margin
FROM g
"""

_MDY_SQL = "(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({x}, '%m/%d/%Y')::DATE END)"


def _mdy(x: str) -> str:
    return _MDY_SQL.format(x=x)


_REQ = f"""
req AS (
  SELECT *, coalesce({_mdy('start_date')}, CASE WHEN start_date IS NULL THEN CAST(timezone('UTC', requested_at) AS DATE) END) AS s,
            coalesce({_mdy('end_date')}, CASE WHEN end_date IS NULL THEN CAST(timezone('UTC', requested_at) AS DATE) END) AS e
  FROM collection_requests
)"""

REQUEST_VALIDATION_SQL = f"""
WITH {_REQ},
f AS (
  SELECT request_id, list_sort(list_filter([
    CASE WHEN dataset NOT IN ('stats', 'balance_sheet', 'income_statement', 'cash_flow', 'prices') THEN 'bad_dataset' END,
    CASE WHEN coalesce(retries < 0, false) THEN 'bad_retries' END,
    CASE WHEN coalesce(len(tickers) = 0, false) THEN 'empty_tickers' END,
    CASE WHEN dataset = 'prices' AND (interval IS NULL OR interval NOT IN ('1d', '1wk', '1mo')) THEN 'bad_interval' END,
    CASE WHEN dataset = 'prices' AND start_date IS NOT NULL AND {_mdy('start_date')} IS NULL THEN 'bad_start_date' END,
    CASE WHEN dataset = 'prices' AND end_date IS NOT NULL AND {_mdy('end_date')} IS NULL THEN 'bad_end_date' END,
    CASE WHEN dataset = 'prices' AND coalesce(s > e, false) THEN 'reversed_range' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM req
)
SELECT * FROM f WHERE len(reasons) > 0
"""

_KEYS = f"""
snaps AS (SELECT DISTINCT batch_file, {S.batch_time_sql('batch_file')} AS bt FROM ticker_summary),
pick AS (
  SELECT r.request_id, coalesce(
      (SELECT arg_max(batch_file, (bt, batch_file)) FROM snaps WHERE bt <= timezone('UTC', r.requested_at)),
      (SELECT arg_min(batch_file, (bt, batch_file)) FROM snaps)) AS batch_file
  FROM collection_requests r WHERE r.tickers IS NULL
),
keys AS (
  SELECT DISTINCT request_id, unnest(tickers) AS ticker FROM collection_requests WHERE tickers IS NOT NULL
  UNION ALL
  SELECT DISTINCT p.request_id, t.symbol FROM pick p JOIN ticker_summary t ON t.batch_file = p.batch_file
)"""

COLLECT_WITH_RETRIES_SQL = f"""
WITH {_KEYS},
k AS (
  SELECT keys.request_id, keys.ticker, r.dataset,
         CAST(greatest(coalesce(r.retries, 3), 0) + 1 AS INTEGER) AS allowed
  FROM keys JOIN collection_requests r USING (request_id)
),
runs AS (
  SELECT k.*, (SELECT count(*) FROM range(1, k.allowed + 1) t(n)
               WHERE NOT EXISTS (SELECT 1 FROM range(1, t.n + 1) u(m)
                                 WHERE NOT EXISTS (SELECT 1 FROM provider_errors e
                                                   WHERE e.ticker = k.ticker AND e.dataset = k.dataset AND e.attempt = u.m))) AS run
  FROM k
)
SELECT request_id, ticker, CAST(least(run + 1, allowed) AS INTEGER) AS attempts, run < allowed AS succeeded,
       CASE WHEN run >= allowed THEN (SELECT min(e.error) FROM provider_errors e
             WHERE e.ticker = runs.ticker AND e.dataset = runs.dataset AND e.attempt = runs.allowed) END AS last_error
FROM runs
"""

FAILURE_RATE_BY_DATASET_SQL = f"""
WITH o AS ({COLLECT_WITH_RETRIES_SQL})
SELECT r.dataset, count(DISTINCT o.request_id) AS requests, count(*) AS keys,
       count(*) FILTER (WHERE NOT o.succeeded) AS failed_keys, count(*) FILTER (WHERE o.attempts > 1) AS retried_keys,
       CAST(sum(o.attempts) AS BIGINT) AS calls,
       CAST(count(*) FILTER (WHERE NOT o.succeeded) AS DOUBLE) / count(*) AS failure_rate
FROM o JOIN collection_requests r USING (request_id) GROUP BY r.dataset
"""

COLLECT_PRICE_HISTORY_SQL = f"""
WITH {_REQ}, {_KEYS}, {S.DAILY_CTE},
v AS (SELECT * FROM req WHERE dataset = 'prices' AND interval IN ('1d', '1wk', '1mo') AND s IS NOT NULL AND e IS NOT NULL AND s <= e),
b AS (
  SELECT v.request_id, d.ticker, d.bar_date, d.open, d.high, d.low, d.close, d.adjclose, d.volume, v.requested_at,
         CASE v.interval WHEN '1wk' THEN CAST(date_trunc('week', d.bar_date) AS DATE)
                         WHEN '1mo' THEN CAST(date_trunc('month', d.bar_date) AS DATE) ELSE d.bar_date END AS bucket
  FROM v JOIN keys k ON k.request_id = v.request_id JOIN daily d ON d.ticker = k.ticker AND d.bar_date BETWEEN v.s AND v.e
)
SELECT request_id, ticker, bucket AS bar_date, first(open ORDER BY bar_date) AS open, max(high) AS high, min(low) AS low,
       first(close ORDER BY bar_date DESC) AS close, first(adjclose ORDER BY bar_date DESC) AS adjclose,
       CAST(sum(volume) AS BIGINT) AS volume, max(requested_at) AS create_date
FROM b GROUP BY request_id, ticker, bucket
"""


def statement_collection_failures(cells: DataFrame, position: int = 1) -> DataFrame:
    """Per statement, tickers whose latest fetch lacks the period at ``position``."""
    parts = [collect_statement_failures(cells, s, position).withColumn("statement", F.lit(s)) for s in STATEMENTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("statement", "ticker", "fetch_id", "reason")


def valuation_collection_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return collect_valuation_failures(_t(spark, root, "valuation_cells"))


def statement_collection_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return statement_collection_failures(_t(spark, root, "statement_cells"))


VALUATION_COLLECTION_FAILURES_SQL = """
WITH lf AS (SELECT ticker, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM valuation_cells GROUP BY ticker)
SELECT ticker, fetch_id, 'no value row' AS reason FROM lf
WHERE fetch_id NOT IN (SELECT fetch_id FROM valuation_cells WHERE period_pos = 1)
"""

STATEMENT_COLLECTION_FAILURES_SQL = """
WITH lf AS (
  SELECT statement, ticker, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM statement_cells
  WHERE statement IN ('balance_sheet', 'income_statement', 'cash_flow') GROUP BY statement, ticker
)
SELECT statement, ticker, fetch_id, 'no such period' AS reason FROM lf
WHERE NOT EXISTS (SELECT 1 FROM statement_cells c WHERE c.fetch_id = lf.fetch_id AND c.statement = lf.statement AND c.period_pos = 1)
"""
