"""DuckDB fragments used to state, in plain SQL, what several jobs return.

The reference SQL constants in the job modules are built from these pieces;
tests run them in DuckDB over the same tables and compare with the Spark jobs.
"""

PLAIN_NUMBER_RE = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def parse_sql(x: str, precision: int = 38, scale: int = 8) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '{PLAIN_NUMBER_RE}') "
        f"THEN TRY_CAST(trim({x}) AS DECIMAL({precision},{scale})) END)"
    )


def expand_sql(x: str) -> str:
    b = parse_sql(f"replace({x}, 'B', '')")
    t = parse_sql(f"replace({x}, 'T', '')")
    return (
        f"(CASE WHEN {x} LIKE '%B%' THEN TRY_CAST({b} * 1000000000 AS DECIMAL(38,8)) "
        f"WHEN {x} LIKE '%T%' THEN TRY_CAST({t} * 1000000000000 AS DECIMAL(38,8)) END)"
    )


def batch_time_sql(x: str) -> str:
    return (
        f"try_strptime(regexp_replace(regexp_extract({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} +[0-9]{{2}} [0-9]{{2}} [0-9]{{2}}'), "
        f"' +', ' ', 'g'), '%Y-%m-%d %H %M %S')"
    )


def ratio_sql(num: str, den: str) -> str:
    return f"(CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"


ATTRS = "security, sec_filings, gics_sector, gics_sub_industry, headquarters_location, date_first_added, cik, founded"

# The current company table: newest snapshot, one row per symbol (smallest numeric process_date).
CURRENT_COMPANIES_CTE = f"""
companies AS (
  SELECT symbol, {ATTRS} FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol
        ORDER BY TRY_CAST(process_date AS DECIMAL(38,0)) ASC NULLS LAST, process_date) AS rn
    FROM ticker_summary
    WHERE {batch_time_sql('batch_file')} = (SELECT max({batch_time_sql('batch_file')}) FROM ticker_summary)
  ) WHERE rn = 1
)"""

# Snapshots deduplicated by symbol, with batch time.
SNAPSHOTS_CTE = f"""
snaps AS (
  SELECT batch_file, {batch_time_sql('batch_file')} AS batch_time, symbol, process_date, {ATTRS} FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_file, symbol
        ORDER BY TRY_CAST(process_date AS DECIMAL(38,0)) ASC NULLS LAST, process_date) AS rn
    FROM ticker_summary
  ) WHERE rn = 1
)"""

# daily_bars reduced to one bar per ticker and date.
DAILY_CTE = """
daily AS (
  SELECT ticker, bar_date, open, high, low, close, adjclose, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
        ORDER BY close DESC NULLS LAST, adjclose DESC NULLS LAST, volume DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM daily_bars
  ) WHERE rn = 1
)"""

STATS_REST = (
    "process_date, market_cap_intraday_5, enterprise_value_3, trailing_p_over_e, forward_p_over_e_1, "
    "peg_ratio_5_yr_expected_1, price_over_sales_ttm, price_over_book_mrq, enterprise_value_over_revenue_3, "
    "enterprise_value_over_ebitda_6"
)


def _desc_nulls_last(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


# Latest valuation row per ticker.
LATEST_STATS_CTE = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY create_date DESC NULLS LAST,
        {batch_time_sql('batch_file')} DESC NULLS LAST, {_desc_nulls_last(STATS_REST)}, batch_file DESC NULLS LAST) AS rn
    FROM stats
  ) WHERE rn = 1
)"""

# Landed CSV lines to records (DuckDB reading of the same rules as the Spark parser).
LANDED_RECORDS_CTE = r"""
lf AS (SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS t FROM landed_files),
lq AS (SELECT *, length(t) - length(replace(t, '"', '')) AS q FROM lf),
lc AS (
  SELECT *, coalesce(sum(q) OVER (PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         min(line_no) OVER (PARTITION BY file_path) AS first_line
  FROM lq
),
ls AS (
  SELECT *, max(CASE WHEN before % 2 = 0 THEN line_no END)
             OVER (PARTITION BY file_path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec
  FROM lc
),
lr AS (
  SELECT file_path, CAST(rec AS INTEGER) AS line_no, string_agg(t, chr(10) ORDER BY line_no) AS record,
         sum(q) % 2 = 1 AS unterminated, min(first_line) AS first_line
  FROM ls GROUP BY file_path, rec
),
ld AS (
  SELECT file_path, line_no, record, unterminated,
         regexp_extract(file_path, '(?:^|/)(stock_prices|stat|tickers_summary)/([^/]+)/[^/]+$', 1) AS prefix,
         regexp_extract(file_path, '(?:^|/)(stock_prices|stat|tickers_summary)/([^/]+)/[^/]+$', 2) || '.csv' AS batch_file,
         list_transform(regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*")?[^,]*)', 1),
           lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                                   || regexp_replace(f, '^"(?:[^"]|"")*"', '') ELSE f END, '')) AS fields
  FROM lr WHERE line_no <> first_line AND record <> ''
),
landed AS (
  SELECT *, CASE prefix WHEN 'stock_prices' THEN 'stock_prices' WHEN 'stat' THEN 'stats' WHEN 'tickers_summary' THEN 'ticker_summary' END AS dataset,
         CASE WHEN unterminated THEN 'unterminated_quote'
              WHEN len(fields) > CASE prefix WHEN 'stock_prices' THEN 9 WHEN 'stat' THEN 12 ELSE 10 END THEN 'too_many_fields'
              WHEN len(fields) < CASE prefix WHEN 'stock_prices' THEN 9 WHEN 'stat' THEN 12 ELSE 10 END THEN 'too_few_fields' END AS reason
  FROM ld WHERE prefix <> ''
)"""
