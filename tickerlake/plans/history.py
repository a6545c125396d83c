"""Jobs over the landed history tables: stock_prices, stats and ticker_summary.

Quality checks, restatements, delivery monitoring, snapshot comparison and
company attribute history. Grouping is done with aggregates (map-side
combine) and joins; windows are only over per-symbol snapshot sequences or
per-ticker series, whose length is bounded by the number of snapshots or
trading days, and over the list of snapshots itself (one row per snapshot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions import batch_time, code_list, expand_amount, is_whole, parse_decimal, parse_utc_timestamp
from tickerlake.functions.text import FRACTION
from tickerlake.operators.latest import earliest_by
from tickerlake.operators.snapshots import attach_companies, current_companies, snapshots
from tickerlake.plans import sqlparts as S
from tickerlake.plans.views import latest_stats
from tickerlake.schemas import BAR_IDENTITY, COMPANY_ATTRIBUTES, PRICE_COLUMNS, PRICE_VALUES, STATS_COLUMNS, VALUATION_RATIOS
from tickerlake.sources.tables import read_table

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def valuation_history_typed(stats: DataFrame) -> DataFrame:
    """Every distinct valuation load (exact text, batch_file ignored), typed."""
    distinct = stats.select(*STATS_COLUMNS).distinct()
    return distinct.select(
        "ticker",
        "process_date",
        parse_utc_timestamp("create_date").alias("create_date"),
        expand_amount("market_cap_intraday_5").alias("market_cap"),
        expand_amount("enterprise_value_3").alias("enterprise_value"),
        *[parse_decimal(c).alias(c) for c in VALUATION_RATIOS],
    )


def compact_price_history(prices: DataFrame) -> DataFrame:
    """One row per distinct bar text, stamped with its first delivery's create_date and batch_file."""
    bt = batch_time("batch_file")
    order = [F.col("create_date").isNull(), F.col("create_date"), bt.isNull(), bt, F.col("batch_file")]
    first = earliest_by(prices, BAR_IDENTITY, order, ["create_date", "batch_file"])
    return first.select(*PRICE_COLUMNS, "batch_file")


def _is_iso_date(c: Column) -> Column:
    return c.rlike(ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def bar_quality_check(prices: DataFrame) -> DataFrame:
    """Every landed price row with at least one problem, whole, with its sorted problem codes.

    The values are parsed in a generator, above which Spark keeps the filter
    on the codes, so each is parsed once.
    """
    prices_only = ["open", "high", "low", "close", "adjclose"]
    values = F.struct(*[parse_decimal(c).alias(f"_p_{c}") for c in PRICE_VALUES], is_whole("volume").alias("_whole"))
    parsed = prices.select("*", F.inline(F.array(values)))
    p = {c: F.col(f"_p_{c}") for c in PRICE_VALUES}
    checks = [
        ("bad_date", ~F.coalesce(_is_iso_date(F.col("process_date")), F.lit(False))),
        *[(f"bad_{c}", p[c].isNull()) for c in prices_only],
        ("bad_volume", p["volume"].isNull() | ~F.col("_whole") | (p["volume"] < 0)),
        ("nonpositive_price", F.least(*[p[c] for c in prices_only]) <= 0),
        ("high_below_low", p["high"] < p["low"]),
        ("close_outside_range", (p["close"] > p["high"]) | (p["close"] < p["low"])),
        ("bad_ticker", F.col("ticker") != F.upper(F.trim(F.col("ticker")))),
        ("no_create_date", F.col("create_date").isNull()),
    ]
    out = parsed.select(*PRICE_COLUMNS, "batch_file", code_list(checks).alias("problems"))
    return out.where(F.size("problems") > 0)


def restated_bars(prices: DataFrame) -> DataFrame:
    """(ticker, date) groups delivered with more than one distinct set of values."""
    values = F.struct(*PRICE_VALUES)
    g = prices.groupBy("ticker", "process_date").agg(
        F.count_distinct(values).alias("variants"),
        F.count("*").alias("deliveries"),
        F.min("create_date").alias("first_create_date"),
        F.max("create_date").alias("last_create_date"),
    )
    return g.where(F.col("variants") > 1)


def unmatched_price_tickers(prices: DataFrame, summary: DataFrame) -> DataFrame:
    """Price tickers with no row in the current company table, with row count and date extent."""
    per_ticker = prices.groupBy("ticker").agg(
        F.count("*").alias("rows"), F.min("process_date").alias("first_date"), F.max("process_date").alias("last_date")
    )
    listed = current_companies(summary).select(F.col("symbol").alias("ticker"))
    return per_ticker.join(listed, "ticker", "left_anti")


def sector_market_cap(stats: DataFrame, summary: DataFrame) -> DataFrame:
    """Companies and expanded market capitalisation per current sector, from each ticker's latest valuation."""
    latest = latest_stats(stats).select("ticker", expand_amount("market_cap_intraday_5").alias("cap"))
    enriched = attach_companies(latest, current_companies(summary).select("symbol", "gics_sector"))
    return enriched.groupBy("gics_sector").agg(
        F.count("*").alias("tickers"),
        F.count("cap").alias("tickers_with_cap"),
        F.sum("cap").cast("decimal(38,8)").alias("total_market_cap"),
        F.max("cap").alias("max_market_cap"),
    )


def pe_rank_in_sector(stats: DataFrame, summary: DataFrame) -> DataFrame:
    """Rank of each company's positive trailing P/E within its current sector."""
    latest = latest_stats(stats).select("ticker", parse_decimal("trailing_p_over_e").alias("trailing_p_over_e"))
    sectors = current_companies(summary).select("symbol", "gics_sector").where(F.col("gics_sector").isNotNull())
    kept = latest.join(sectors, latest["ticker"] == sectors["symbol"]).where(F.col("trailing_p_over_e") > 0)
    w = Window.partitionBy("gics_sector")
    ranked = kept.select(
        "ticker",
        "gics_sector",
        "trailing_p_over_e",
        F.rank().over(w.orderBy("trailing_p_over_e")).cast("int").alias("rank"),
        F.count("*").over(w).alias("sector_size"),
    )
    pct = F.when(F.col("sector_size") > 1, (F.col("rank") - 1) / (F.col("sector_size") - 1)).otherwise(F.lit(0.0))
    return ranked.withColumn("percentile", pct.cast("double"))


def duplicate_symbols_check(summary: DataFrame) -> DataFrame:
    """Symbols listed more than once in one snapshot, with their process_date texts in numeric order."""
    num = F.col("process_date").try_cast("decimal(38,0)")
    g = summary.groupBy("batch_file", "symbol").agg(
        F.count("*").alias("rows"), F.collect_list(F.struct(num.isNull().alias("n"), num.alias("v"), F.col("process_date"))).alias("pds")
    )
    g = g.where(F.col("rows") > 1)
    return g.select("batch_file", "symbol", "rows", F.array_sort("pds").getField("process_date").alias("process_dates"))


def snapshot_sequence(summary: DataFrame) -> DataFrame:
    """One row per snapshot: batch_file, batch_time, its position and the previous snapshot.

    The window runs over the list of snapshots (one row per company list
    landed), not over company rows.
    """
    snaps = summary.select("batch_file").distinct().withColumn("batch_time", batch_time("batch_file"))
    w = Window.orderBy("batch_time", "batch_file")
    return snaps.select(
        "batch_file",
        "batch_time",
        F.row_number().over(w).alias("pos"),
        F.lag("batch_file").over(w).alias("previous_batch_file"),
        F.lead("batch_time").over(w).alias("next_batch_time"),
    )


def _attrs_differ(a: str, b: str) -> Column:
    return code_list([(c, ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))) for c in COMPANY_ATTRIBUTES])


def snapshot_changes(summary: DataFrame) -> DataFrame:
    """Symbols added, removed or changed in each snapshot against the one before it."""
    seq = snapshot_sequence(summary).where(F.col("previous_batch_file").isNotNull()).select("batch_file", "previous_batch_file")
    snaps = snapshots(summary).select("batch_file", "symbol", F.struct(*COMPANY_ATTRIBUTES).alias("a"))
    cur = snaps.join(seq, "batch_file")
    prev = snaps.withColumnRenamed("batch_file", "previous_batch_file").withColumnRenamed("a", "p").join(seq, "previous_batch_file")
    both = cur.join(prev, ["batch_file", "previous_batch_file", "symbol"], "full_outer")
    change = (
        F.when(F.col("p").isNull(), F.lit("added")).when(F.col("a").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    )
    changed = F.when(F.col("a").isNotNull() & F.col("p").isNotNull(), _attrs_differ("a", "p")).otherwise(
        F.array().cast("array<string>")
    )
    out = both.select("batch_file", "previous_batch_file", "symbol", change.alias("change"), changed.alias("changed_columns"))
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def company_history_versions(summary: DataFrame) -> DataFrame:
    """Type-2 history: each run of consecutive snapshots holding a symbol with the same attributes is one version."""
    seq = snapshot_sequence(summary).select("batch_file", "batch_time", "pos", "next_batch_time")
    snaps = snapshots(summary).select("batch_file", "symbol", *COMPANY_ATTRIBUTES).join(seq, "batch_file")
    w = Window.partitionBy("symbol").orderBy("pos")
    attrs = F.struct(*COMPANY_ATTRIBUTES)
    prev_attrs = F.lag(attrs).over(w)
    starts = (F.lag("pos").over(w).isNull()) | (F.lag("pos").over(w) != F.col("pos") - 1) | ~attrs.eqNullSafe(prev_attrs)
    runs = snaps.withColumn("start", starts.cast("int")).withColumn(
        "run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    v = runs.groupBy("symbol", "run").agg(
        F.min(F.struct("pos", "batch_time", *COMPANY_ATTRIBUTES)).alias("first"),
        F.max(F.struct("pos", "next_batch_time")).alias("last"),
    )
    return v.select(
        "symbol",
        *[F.col(f"first.{c}").alias(c) for c in COMPANY_ATTRIBUTES],
        F.col("first.batch_time").alias("valid_from"),
        F.col("last.next_batch_time").alias("valid_to"),
        F.col("last.next_batch_time").isNull().alias("is_current"),
    )


def delisted_companies(summary: DataFrame, prices: DataFrame) -> DataFrame:
    """Symbols in an earlier snapshot but not the newest, with their last attributes and price row count."""
    snaps = snapshots(summary)
    newest_time = snaps.select(F.max("batch_time")).scalar()
    current = snaps.where(F.col("batch_time") == newest_time).select("symbol")
    last = snaps.groupBy("symbol").agg(F.max(F.struct("batch_time", "security", "gics_sector")).alias("l"))
    gone = last.join(current, "symbol", "left_anti")
    counts = prices.groupBy(F.col("ticker").alias("symbol")).agg(F.count("*").alias("price_rows"))
    out = gone.join(counts, "symbol", "left")
    return out.select(
        "symbol",
        F.col("l.batch_time").alias("last_seen"),
        F.col("l.security").alias("security"),
        F.col("l.gics_sector").alias("gics_sector"),
        F.coalesce("price_rows", F.lit(0)).cast("bigint").alias("price_rows"),
    )


def delivery_lateness(prices: DataFrame) -> DataFrame:
    """Days from each bar's date to its first delivery, per ticker and date text."""
    day = F.substring("process_date", 1, 10)
    valid = F.col("process_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}") & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    counted = prices.where(valid & parse_utc_timestamp("create_date").isNotNull())
    g = counted.groupBy("ticker", "process_date").agg(
        F.min("create_date").alias("first_delivery"), F.count("*").alias("deliveries")
    )
    lag = F.date_diff(F.to_date(F.substring("first_delivery", 1, 10)), F.to_date(F.substring("process_date", 1, 10)))
    return g.select("ticker", "process_date", "first_delivery", lag.cast("int").alias("lag_days"), "deliveries")


def batch_load_summary(prices: DataFrame) -> DataFrame:
    """Per landed price batch: size, tickers, date range and rows repeating bars of earlier batches.

    Rows are first counted per (bar text, batch), an aggregate with a map-side
    step, so even a bar delivered a huge number of times becomes one row per
    batch holding it; the earliest batch of each bar is then a window over
    those few rows.
    """
    stamped = prices.withColumn("batch_time", batch_time("batch_file"))
    per_batch = stamped.groupBy("batch_file", "batch_time").agg(
        F.count("*").alias("rows"),
        F.countDistinct("ticker").alias("tickers"),
        F.min("process_date").alias("min_date"),
        F.max("process_date").alias("max_date"),
    )
    copies = stamped.groupBy(*BAR_IDENTITY, "batch_file", "batch_time").agg(F.count("*").alias("n"))
    first = F.min("batch_time").over(Window.partitionBy(*BAR_IDENTITY))
    repeats = (
        copies.withColumn("first_time", first)
        .where(F.col("batch_time") > F.col("first_time"))
        .groupBy("batch_file")
        .agg(F.sum("n").alias("repeated_rows"))
    )
    out = per_batch.join(repeats, "batch_file", "left")
    return out.select(
        "batch_file", "batch_time", "rows", "tickers", "min_date", "max_date",
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def ticker_aliases(prices: DataFrame, stats: DataFrame, summary: DataFrame) -> DataFrame:
    """Raw ticker spellings that differ from their trimmed upper-case form, with row counts."""
    raw = prices.select("ticker").unionAll(stats.select("ticker"))
    counts = raw.groupBy(F.col("ticker").alias("raw")).agg(F.count("*").alias("rows"))
    counts = counts.withColumn("canonical", F.upper(_strip(F.col("raw")))).where(F.col("raw") != F.col("canonical"))
    symbols = summary.select(F.col("symbol").alias("canonical")).distinct().withColumn("known", F.lit(True))
    out = counts.join(symbols, "canonical", "left")
    return out.select("raw", "canonical", "rows", F.coalesce("known", F.lit(False)).alias("known"))


def price_valuation_asof(daily_bars: DataFrame, stats: DataFrame) -> DataFrame:
    """Each distinct daily bar with the latest valuation collected on or before its date.

    As-of join by union and carry-forward: bars and usable valuations of a
    ticker are merged into one series ordered by day, valuations before bars
    on the same day, and each bar takes the last valuation seen. The window is
    per ticker, over its bars plus its valuation loads.
    """
    bars = daily_bars.distinct()
    vals = stats.where(F.col("create_date").isNotNull()).select(
        "ticker",
        F.substring("create_date", 1, 10).alias("day"),
        F.struct(
            F.col("create_date"),
            batch_time("batch_file").alias("bt"),
            *[F.col(c) for c in STATS_COLUMNS if c not in ("ticker", "create_date")],
            F.col("batch_file"),
        ).alias("v"),
    )
    bar_rows = bars.select(
        "ticker", F.date_format("bar_date", "yyyy-MM-dd").alias("day"), F.lit(None).cast(vals.schema["v"].dataType).alias("v"),
        F.struct(*bars.columns).alias("b"),
    )
    val_rows = vals.select("ticker", "day", "v", F.lit(None).cast(bar_rows.schema["b"].dataType).alias("b"))
    both = bar_rows.unionByName(val_rows)
    w = (
        Window.partitionBy("ticker")
        .orderBy(F.col("day"), F.col("b").isNotNull(), F.col("v"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.select("b", F.last("v", ignorenulls=True).over(w).alias("v")).where(F.col("b").isNotNull())
    return carried.select(
        F.col("b.ticker").alias("ticker"),
        F.col("b.bar_date").alias("bar_date"),
        F.col("b.close").alias("close"),
        parse_decimal("v.trailing_p_over_e").alias("trailing_p_over_e"),
        expand_amount(F.col("v.market_cap_intraday_5")).alias("market_cap"),
        F.col("v.create_date").alias("valuation_date"),
    )


def approx_distinct_tickers_daily(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers per date text (per-partition sketches merged)."""
    return prices.groupBy("process_date").agg(F.approx_count_distinct("ticker", rsd).cast("double").alias("tickers"))


def approx_pe_quantiles_by_sector(stats: DataFrame, summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive trailing P/E per current sector, over all loads."""
    pe = stats.select("ticker", parse_decimal("trailing_p_over_e").cast("double").alias("pe")).where(F.col("pe") > 0)
    sectors = current_companies(summary).select("symbol", "gics_sector").where(F.col("gics_sector").isNotNull())
    j = pe.join(sectors, pe["ticker"] == sectors["symbol"])
    q = j.groupBy("gics_sector").agg(F.count("*").alias("n"), F.percentile_approx("pe", [0.5, 0.9], accuracy).alias("q"))
    return q.select("gics_sector", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_tickers(prices: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``min_share`` of the landed price rows, with their share.

    Counting is an aggregate with a map-side step, so it costs one pass and
    one small shuffle; the total is a scalar subquery.
    """
    counts = prices.groupBy("ticker").agg(F.count("*").alias("n"))
    total = prices.select(F.count("*")).scalar()
    share = counts.select("ticker", (F.col("n") / total).alias("share_estimate"))
    return share.where(F.col("share_estimate") >= min_share)


def sampled_bar_audit(prices: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of landed price rows.

    Each row's fate is a hash of the seed and the row's file and position
    within the file, so the sample does not depend on how the scan is split
    and repeated copies are decided separately. ``prices`` must come straight
    from a file scan (it uses the hidden ``_metadata`` column).
    """
    h = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return prices.where(u < fraction).select(*PRICE_COLUMNS, "batch_file")


def _t(spark, root, name):
    return read_table(spark, root, name)


def valuation_history_typed_job(spark: SparkSession, root: str) -> DataFrame:
    return valuation_history_typed(_t(spark, root, "stats"))


def restated_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return restated_bars(_t(spark, root, "stock_prices"))


def unmatched_price_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_price_tickers(_t(spark, root, "stock_prices"), _t(spark, root, "ticker_summary"))


def sector_market_cap_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_market_cap(_t(spark, root, "stats"), _t(spark, root, "ticker_summary"))


def pe_rank_in_sector_job(spark: SparkSession, root: str) -> DataFrame:
    return pe_rank_in_sector(_t(spark, root, "stats"), _t(spark, root, "ticker_summary"))


def duplicate_symbols_check_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_symbols_check(_t(spark, root, "ticker_summary"))


def snapshot_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_changes(_t(spark, root, "ticker_summary"))


def company_history_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return company_history_versions(_t(spark, root, "ticker_summary"))


def delisted_companies_job(spark: SparkSession, root: str) -> DataFrame:
    return delisted_companies(_t(spark, root, "ticker_summary"), _t(spark, root, "stock_prices"))


def delivery_lateness_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_lateness(_t(spark, root, "stock_prices"))


def batch_load_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_load_summary(_t(spark, root, "stock_prices"))


def ticker_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    return ticker_aliases(_t(spark, root, "stock_prices"), _t(spark, root, "stats"), _t(spark, root, "ticker_summary"))


def price_valuation_asof_job(spark: SparkSession, root: str) -> DataFrame:
    return price_valuation_asof(_t(spark, root, "daily_bars"), _t(spark, root, "stats"))


def approx_distinct_tickers_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_tickers_daily(_t(spark, root, "stock_prices"))


def approx_pe_quantiles_by_sector_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_pe_quantiles_by_sector(_t(spark, root, "stats"), _t(spark, root, "ticker_summary"))


def approx_heavy_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_tickers(_t(spark, root, "stock_prices"))


def sampled_bar_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return sampled_bar_audit(_t(spark, root, "stock_prices"))


_RATIOS_SQL = ", ".join(f"{S.parse_sql(r)} AS {r}" for r in VALUATION_RATIOS)

VALUATION_HISTORY_TYPED_SQL = f"""
WITH d AS (SELECT DISTINCT {', '.join(STATS_COLUMNS)} FROM stats)
SELECT ticker, process_date, try_strptime(create_date, '%Y-%m-%d %H:%M:%S.%f') AS create_date,
       {S.expand_sql('market_cap_intraday_5')} AS market_cap, {S.expand_sql('enterprise_value_3')} AS enterprise_value,
       {_RATIOS_SQL}
FROM d
"""

COMPACT_PRICE_HISTORY_SQL = f"""
SELECT {', '.join(PRICE_COLUMNS)}, batch_file FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(BAR_IDENTITY)}
      ORDER BY create_date ASC NULLS LAST, {S.batch_time_sql('batch_file')} ASC NULLS LAST, batch_file ASC) AS rn
  FROM stock_prices
) WHERE rn = 1
"""

_P = {c: S.parse_sql(c) for c in PRICE_VALUES}
BAR_QUALITY_CHECK_SQL = f"""
WITH f AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(process_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(process_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END,
    {', '.join(f"CASE WHEN {_P[c]} IS NULL THEN 'bad_{c}' END" for c in ['open', 'high', 'low', 'close', 'adjclose'])},
    CASE WHEN {_P['volume']} IS NULL OR {_P['volume']} <> floor({_P['volume']}) OR regexp_matches(trim(volume), '{FRACTION}') OR {_P['volume']} < 0 THEN 'bad_volume' END,
    CASE WHEN {' OR '.join(f"coalesce({_P[c]} <= 0, false)" for c in ['open', 'high', 'low', 'close', 'adjclose'])} THEN 'nonpositive_price' END,
    CASE WHEN coalesce({_P['high']} < {_P['low']}, false) THEN 'high_below_low' END,
    CASE WHEN coalesce({_P['close']} > {_P['high']} OR {_P['close']} < {_P['low']}, false) THEN 'close_outside_range' END,
    CASE WHEN coalesce(ticker <> upper(trim(ticker)), false) THEN 'bad_ticker' END,
    CASE WHEN create_date IS NULL THEN 'no_create_date' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM stock_prices
)
SELECT {', '.join(PRICE_COLUMNS)}, batch_file, problems FROM f WHERE len(problems) > 0
"""

RESTATED_BARS_SQL = """
SELECT ticker, process_date, count(DISTINCT (open, high, low, close, adjclose, volume)) AS variants,
       count(*) AS deliveries, min(create_date) AS first_create_date, max(create_date) AS last_create_date
FROM stock_prices GROUP BY ticker, process_date
HAVING count(DISTINCT (open, high, low, close, adjclose, volume)) > 1
"""

UNMATCHED_PRICE_TICKERS_SQL = f"""
WITH {S.CURRENT_COMPANIES_CTE}
SELECT ticker, count(*) AS rows, min(process_date) AS first_date, max(process_date) AS last_date
FROM stock_prices WHERE ticker NOT IN (SELECT symbol FROM companies WHERE symbol IS NOT NULL)
GROUP BY ticker
"""

SECTOR_MARKET_CAP_SQL = f"""
WITH {S.CURRENT_COMPANIES_CTE}, {S.LATEST_STATS_CTE},
j AS (SELECT c.gics_sector, {S.expand_sql('l.market_cap_intraday_5')} AS cap FROM latest l LEFT JOIN companies c ON l.ticker = c.symbol)
SELECT gics_sector, count(*) AS tickers, count(cap) AS tickers_with_cap,
       CAST(sum(cap) AS DECIMAL(38,8)) AS total_market_cap, max(cap) AS max_market_cap
FROM j GROUP BY gics_sector
"""

PE_RANK_IN_SECTOR_SQL = f"""
WITH {S.CURRENT_COMPANIES_CTE}, {S.LATEST_STATS_CTE},
k AS (
  SELECT l.ticker, c.gics_sector, {S.parse_sql('l.trailing_p_over_e')} AS pe
  FROM latest l JOIN companies c ON l.ticker = c.symbol
  WHERE c.gics_sector IS NOT NULL AND {S.parse_sql('l.trailing_p_over_e')} > 0
)
SELECT ticker, gics_sector, pe AS trailing_p_over_e,
       CAST(rank() OVER (PARTITION BY gics_sector ORDER BY pe) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY gics_sector) AS sector_size,
       CASE WHEN count(*) OVER (PARTITION BY gics_sector) > 1
            THEN (rank() OVER (PARTITION BY gics_sector ORDER BY pe) - 1) / (count(*) OVER (PARTITION BY gics_sector) - 1)
            ELSE 0.0 END AS percentile
FROM k
"""

DUPLICATE_SYMBOLS_CHECK_SQL = """
SELECT batch_file, symbol, count(*) AS rows,
       list(process_date ORDER BY TRY_CAST(process_date AS DECIMAL(38,0)) ASC NULLS LAST, process_date) AS process_dates
FROM ticker_summary GROUP BY batch_file, symbol HAVING count(*) > 1
"""

_SEQ = f"""
seq AS (
  SELECT batch_file, batch_time, row_number() OVER (ORDER BY batch_time, batch_file) AS pos,
         lag(batch_file) OVER (ORDER BY batch_time, batch_file) AS previous_batch_file,
         lead(batch_time) OVER (ORDER BY batch_time, batch_file) AS next_batch_time
  FROM (SELECT DISTINCT batch_file, {S.batch_time_sql('batch_file')} AS batch_time FROM ticker_summary)
)"""

_ATTR_LIST = [a.strip() for a in S.ATTRS.split(",")]

SNAPSHOT_CHANGES_SQL = f"""
WITH {S.SNAPSHOTS_CTE}, {_SEQ},
pairs AS (SELECT batch_file, previous_batch_file FROM seq WHERE previous_batch_file IS NOT NULL),
cur AS (SELECT p.batch_file, p.previous_batch_file, s.* EXCLUDE (batch_file, batch_time, process_date) FROM snaps s JOIN pairs p ON s.batch_file = p.batch_file),
prv AS (SELECT p.batch_file, p.previous_batch_file, s.* EXCLUDE (batch_file, batch_time, process_date) FROM snaps s JOIN pairs p ON s.batch_file = p.previous_batch_file),
j AS (
  SELECT coalesce(c.batch_file, v.batch_file) AS batch_file, coalesce(c.previous_batch_file, v.previous_batch_file) AS previous_batch_file,
         coalesce(c.symbol, v.symbol) AS symbol,
         CASE WHEN v.symbol IS NULL THEN 'added' WHEN c.symbol IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN c.symbol IS NOT NULL AND v.symbol IS NOT NULL THEN list_sort(list_filter([
           {', '.join(f"CASE WHEN c.{a} IS DISTINCT FROM v.{a} THEN '{a}' END" for a in _ATTR_LIST)}
         ], lambda x: x IS NOT NULL)) ELSE []::VARCHAR[] END AS changed_columns
  FROM cur c FULL OUTER JOIN prv v ON c.batch_file = v.batch_file AND c.symbol = v.symbol
)
SELECT * FROM j WHERE change <> 'changed' OR len(changed_columns) > 0
"""

COMPANY_HISTORY_VERSIONS_SQL = f"""
WITH {S.SNAPSHOTS_CTE}, {_SEQ},
s AS (SELECT n.*, q.pos, q.next_batch_time FROM snaps n JOIN seq q USING (batch_file)),
t AS (
  SELECT *, CASE WHEN lag(pos) OVER w IS NULL OR lag(pos) OVER w <> pos - 1
       OR ({', '.join(_ATTR_LIST)}) IS DISTINCT FROM (lag(({', '.join(_ATTR_LIST)})) OVER w) THEN 1 ELSE 0 END AS st
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY pos)
),
r AS (SELECT *, sum(st) OVER (PARTITION BY symbol ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run FROM t),
g AS (SELECT symbol, run, min(pos) AS p0, max(pos) AS p1 FROM r GROUP BY symbol, run)
SELECT g.symbol, {', '.join('a.' + x for x in _ATTR_LIST)}, a.batch_time AS valid_from, b.next_batch_time AS valid_to,
       b.next_batch_time IS NULL AS is_current
FROM g JOIN r a ON a.symbol = g.symbol AND a.pos = g.p0 JOIN r b ON b.symbol = g.symbol AND b.pos = g.p1
"""

DELISTED_COMPANIES_SQL = f"""
WITH {S.SNAPSHOTS_CTE},
newest AS (SELECT symbol FROM snaps WHERE batch_time = (SELECT max(batch_time) FROM snaps)),
last AS (
  SELECT symbol, batch_time, security, gics_sector FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY batch_time DESC, security DESC NULLS LAST, gics_sector DESC NULLS LAST) AS rn FROM snaps
  ) WHERE rn = 1
)
SELECT l.symbol, l.batch_time AS last_seen, l.security, l.gics_sector,
       (SELECT count(*) FROM stock_prices p WHERE p.ticker = l.symbol) AS price_rows
FROM last l WHERE l.symbol NOT IN (SELECT symbol FROM newest)
"""

DELIVERY_LATENESS_SQL = """
WITH c AS (
  SELECT * FROM stock_prices
  WHERE regexp_matches(process_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(substr(process_date, 1, 10), '%Y-%m-%d') IS NOT NULL
    AND try_strptime(create_date, '%Y-%m-%d %H:%M:%S.%f') IS NOT NULL
)
SELECT ticker, process_date, min(create_date) AS first_delivery,
       CAST(date_diff('day', CAST(substr(process_date, 1, 10) AS DATE), CAST(substr(min(create_date), 1, 10) AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS deliveries
FROM c GROUP BY ticker, process_date
"""

BATCH_LOAD_SUMMARY_SQL = f"""
WITH s AS (SELECT *, {S.batch_time_sql('batch_file')} AS bt FROM stock_prices),
f AS (SELECT {', '.join(BAR_IDENTITY)}, min(bt) AS first_time FROM s GROUP BY ALL)
SELECT s.batch_file, s.bt AS batch_time, count(*) AS rows, count(DISTINCT s.ticker) AS tickers,
       min(s.process_date) AS min_date, max(s.process_date) AS max_date,
       count(*) FILTER (WHERE s.bt > f.first_time) AS repeated_rows
FROM s JOIN f ON {' AND '.join(f's.{c} IS NOT DISTINCT FROM f.{c}' for c in BAR_IDENTITY)}
GROUP BY s.batch_file, s.bt
"""

TICKER_ALIASES_SQL = """
WITH raw AS (SELECT ticker FROM stock_prices UNION ALL SELECT ticker FROM stats),
c AS (SELECT ticker AS raw, upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS canonical, count(*) AS rows FROM raw GROUP BY ticker)
SELECT raw, canonical, rows, canonical IN (SELECT symbol FROM ticker_summary WHERE symbol IS NOT NULL) AS known
FROM c WHERE raw <> canonical
"""

PRICE_VALUATION_ASOF_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM daily_bars),
v AS (SELECT *, {S.batch_time_sql('batch_file')} AS bt FROM stats WHERE create_date IS NOT NULL),
m AS (
  SELECT b.ticker, b.bar_date, b.open, b.high, b.low, b.close, b.adjclose, b.volume, v.trailing_p_over_e, v.market_cap_intraday_5, v.create_date,
         row_number() OVER (PARTITION BY b.ticker, b.bar_date, b.open, b.high, b.low, b.close, b.adjclose, b.volume
             ORDER BY v.create_date DESC NULLS LAST, v.bt DESC NULLS LAST, {S._desc_nulls_last(', '.join('v.' + c for c in S.STATS_REST.split(', ')))}, v.batch_file DESC NULLS LAST) AS rn
  FROM b LEFT JOIN v ON v.ticker = b.ticker AND substr(v.create_date, 1, 10) <= strftime(b.bar_date, '%Y-%m-%d')
)
SELECT ticker, bar_date, close, {S.parse_sql('trailing_p_over_e')} AS trailing_p_over_e,
       {S.expand_sql('market_cap_intraday_5')} AS market_cap, create_date AS valuation_date
FROM m WHERE rn = 1
"""


def universe_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    from tickerlake.operators.snapshots import universe_symbols

    return universe_symbols(_t(spark, root, "ticker_summary"))


UNIVERSE_SYMBOLS_SQL = f"""
SELECT process_date, symbol AS ticker, batch_file FROM ticker_summary
WHERE {S.batch_time_sql('batch_file')} = (SELECT max({S.batch_time_sql('batch_file')}) FROM ticker_summary)
"""


HISTORY_COLUMNS = ["symbol", *COMPANY_ATTRIBUTES, "valid_from", "valid_to", "is_current"]


def advance_company_history(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Apply one newer company snapshot (one batch_file) to a type-2 history.

    Open versions whose symbol is missing from the snapshot, or whose
    attributes changed, are closed at the snapshot's batch time; changed and
    new symbols open a version there; everything else is kept. The work is a
    join of the open versions with the snapshot, both one row per company.
    """
    from tickerlake.operators.snapshots import one_row_per_symbol

    t = snapshot.select(F.max(batch_time("batch_file"))).scalar()
    snap = one_row_per_symbol(snapshot, by=()).select("symbol", F.struct(*COMPANY_ATTRIBUTES).alias("n"))
    opened = history.where(F.col("is_current")).select("symbol", F.struct(*COMPANY_ATTRIBUTES).alias("o"), "valid_from")
    closed = history.where(~F.col("is_current")).select(*HISTORY_COLUMNS)
    j = opened.join(snap, "symbol", "full_outer")
    same = F.col("o").isNotNull() & F.col("n").isNotNull() & F.col("o").eqNullSafe(F.col("n"))
    kept = j.where(same).select(
        "symbol", *[F.col(f"o.{c}").alias(c) for c in COMPANY_ATTRIBUTES], "valid_from",
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    ended = j.where(F.col("o").isNotNull() & ~same).select(
        "symbol", *[F.col(f"o.{c}").alias(c) for c in COMPANY_ATTRIBUTES], "valid_from",
        F.lit(t).cast("timestamp").alias("valid_to"), F.lit(False).alias("is_current"),
    )
    started = j.where(F.col("n").isNotNull() & ~same).select(
        "symbol", *[F.col(f"n.{c}").alias(c) for c in COMPANY_ATTRIBUTES], F.lit(t).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    return closed.unionByName(kept).unionByName(ended).unionByName(started)
