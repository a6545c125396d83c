"""Column orders of the landed tables and derived views.

Landed files load by position, so these orders are part of the data
contract of the landing area.
"""

from pyspark.sql import types as T

# Landed price history: every column is text.
PRICE_COLUMNS = ["process_date", "open", "high", "low", "close", "adjclose", "volume", "ticker", "create_date"]
# The eight columns that identify a delivered bar (everything but create_date).
BAR_IDENTITY = ["process_date", "open", "high", "low", "close", "adjclose", "volume", "ticker"]
PRICE_VALUES = ["open", "high", "low", "close", "adjclose", "volume"]

# Landed valuation history: every column is text.
STATS_COLUMNS = [
    "process_date",
    "market_cap_intraday_5",
    "enterprise_value_3",
    "trailing_p_over_e",
    "forward_p_over_e_1",
    "peg_ratio_5_yr_expected_1",
    "price_over_sales_ttm",
    "price_over_book_mrq",
    "enterprise_value_over_revenue_3",
    "enterprise_value_over_ebitda_6",
    "ticker",
    "create_date",
]
# The nine valuation measures, in table order.
VALUATION_MEASURES = STATS_COLUMNS[1:10]
# The seven ratios that are typed as decimals; the first two measures are abbreviated amounts.
VALUATION_RATIOS = STATS_COLUMNS[3:10]
AMOUNT_COLUMNS = ["market_cap_intraday_5", "enterprise_value_3"]

# Company snapshot: every column is text.
COMPANY_ATTRIBUTES = [
    "security",
    "sec_filings",
    "gics_sector",
    "gics_sub_industry",
    "headquarters_location",
    "date_first_added",
    "cik",
    "founded",
]
SUMMARY_COLUMNS = ["process_date", "symbol", *COMPANY_ATTRIBUTES]

# Landing prefixes, the table each feeds, and the field count of its records.
LANDING_DATASETS = {
    "stock_prices": ("stock_prices", PRICE_COLUMNS),
    "stat": ("stats", STATS_COLUMNS),
    "tickers_summary": ("ticker_summary", SUMMARY_COLUMNS),
}
DATASET_PREFIX = {table: prefix for prefix, (table, _) in LANDING_DATASETS.items()}
DATASET_COLUMNS = {table: cols for _, (table, cols) in LANDING_DATASETS.items()}


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
