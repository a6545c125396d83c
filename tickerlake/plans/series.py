"""Price-series analytics over provider daily bars.

Every job starts from ``one_bar_per_day``, which hash-partitions the bars by
ticker once and leaves one bar per ticker and date; the per-ticker windows
and aggregates that follow reuse that partitioning, so a job shuffles its
bars a single time. Windows are partitioned by ticker (or by date, or by
sector and date, or by ticker and month), so no window partition grows
beyond the trading calendar of one ticker. Calendar spans are generated with
``sequence`` from each bar up to the ticker's next bar and filtered by a semi
join with the trading dates; there is no range join, cross join or
unpartitioned window, and no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.operators.bars import by_ticker, one_bar_per_day, ratio
from tickerlake.operators.snapshots import attach_companies, current_companies
from tickerlake.plans import sqlparts as S
from tickerlake.sources.tables import read_table

INDEX_TICKER = "ZXQ"
TRADING_DAYS_PER_YEAR = 252


def with_growth(daily: DataFrame, name: str = "growth") -> DataFrame:
    """Add adjclose over the ticker's previous bar's adjclose (by bar_date), as double."""
    prev = F.lag("adjclose").over(by_ticker("bar_date"))
    return daily.withColumn(name, ratio(F.col("adjclose"), prev))


def with_log_return(daily: DataFrame, name: str = "r") -> DataFrame:
    """Add ln(adjclose / previous adjclose); NULL when either is NULL or not positive."""
    prev = F.lag("adjclose").over(by_ticker("bar_date"))
    cur = F.col("adjclose")
    return daily.withColumn(name, F.when((cur > 0) & (prev > 0), F.ln(cur.cast("double") / prev.cast("double"))))


def _resample(daily_bars: DataFrame, bucket, label: str) -> DataFrame:
    d = one_bar_per_day(daily_bars)
    return (
        d.groupBy("ticker", bucket.alias(label))
        .agg(
            F.min_by("open", "bar_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "bar_date").alias("close"),
            F.max_by("adjclose", "bar_date").alias("adjclose"),
            F.sum("volume").alias("volume"),
            F.count("*").cast("int").alias("trading_days"),
        )
    )


def weekly_bars(daily_bars: DataFrame) -> DataFrame:
    """Weekly bars per ticker, labelled by the ISO week's Monday."""
    return _resample(daily_bars, F.date_trunc("week", "bar_date").cast("date"), "week_start")


def monthly_bars(daily_bars: DataFrame) -> DataFrame:
    """Monthly bars per ticker, labelled by the month's 1st."""
    return _resample(daily_bars, F.trunc("bar_date", "month"), "month_start")


def monthly_growth(daily_bars: DataFrame) -> DataFrame:
    """Month-end adjclose per ticker and month, with growth from the previous month that has bars."""
    d = one_bar_per_day(daily_bars)
    m = d.groupBy("ticker", F.trunc("bar_date", "month").alias("month_start")).agg(
        F.max_by("adjclose", "bar_date").alias("month_end_adjclose")
    )
    prev = F.lag("month_end_adjclose").over(by_ticker("month_start"))
    return m.withColumn("growth", ratio(F.col("month_end_adjclose"), prev))


def yearly_returns(daily_bars: DataFrame) -> DataFrame:
    """Calendar-year return per ticker from year-end adjclose; NULL when the previous year has no bar."""
    d = one_bar_per_day(daily_bars)
    y = d.groupBy("ticker", F.year("bar_date").alias("year")).agg(
        F.max_by("adjclose", "bar_date").alias("year_end_adjclose")
    )
    w = by_ticker("year")
    prev = F.lag("year_end_adjclose").over(w)
    prev_year = F.lag("year").over(w)
    ret = F.when(prev_year == F.col("year") - 1, ratio(F.col("year_end_adjclose"), prev) - 1)
    return y.withColumn("annual_return", ret)


def top_movers_daily(daily_bars: DataFrame, n: int = 5) -> DataFrame:
    """Per trading day, the n highest ('up') and n lowest ('down') growths, ties by ticker."""
    g = with_growth(one_bar_per_day(daily_bars)).where(F.col("growth").isNotNull()).select("bar_date", "ticker", "growth")
    up = Window.partitionBy("bar_date").orderBy(F.col("growth").desc(), F.col("ticker").asc())
    down = Window.partitionBy("bar_date").orderBy(F.col("growth").asc(), F.col("ticker").asc())
    ranked = g.select(
        "bar_date", "ticker", "growth", F.row_number().over(up).alias("up"), F.row_number().over(down).alias("down")
    )
    sides = F.array(
        F.struct(F.lit("up").alias("direction"), F.col("up").alias("rank")),
        F.struct(F.lit("down").alias("direction"), F.col("down").alias("rank")),
    )
    out = ranked.where((F.col("up") <= n) | (F.col("down") <= n)).select(
        "bar_date", "ticker", "growth", F.explode(sides).alias("s")
    )
    return out.where(F.col("s.rank") <= n).select(
        "bar_date", F.col("s.direction").alias("direction"), F.col("s.rank").cast("int").alias("rank"), "ticker", "growth"
    )


def trading_calendar(daily_bars: DataFrame) -> DataFrame:
    """The distinct bar dates."""
    return daily_bars.select("bar_date").distinct()


def span_grid(daily_bars: DataFrame) -> DataFrame:
    """Every trading day inside each ticker's first-to-last bar span, from one pass over its bars.

    Each deduplicated bar generates the days from its own date up to the day
    before the ticker's next bar (only its own day for the last bar), then the
    trading calendar (one row per day) keeps the trading days. Rows carry
    ``has_bar`` (the bar's own day), the bar's close and the latest non-NULL
    adjclose so far. Everything runs within the ticker partitioning of the
    bars: no join back and no second shuffle of the bars.
    """
    d = one_bar_per_day(daily_bars)
    w = by_ticker("bar_date")
    carried = F.last("adjclose", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.lead("bar_date").over(w)
    d = d.select("ticker", F.col("bar_date").alias("bar_day"), "close", carried.alias("adjclose"), nxt.alias("next_day"))
    until = F.coalesce(F.date_sub("next_day", 1), F.col("bar_day"))
    days = d.select(
        "ticker", "bar_day", "close", "adjclose", F.explode(F.sequence("bar_day", until)).alias("bar_date")
    )
    days = days.withColumn("has_bar", F.col("bar_date") == F.col("bar_day")).drop("bar_day")
    return days.join(trading_calendar(daily_bars), "bar_date", "left_semi")


def missing_bars(daily_bars: DataFrame) -> DataFrame:
    """Trading days inside a ticker's span on which it has no bar."""
    return span_grid(daily_bars).where(~F.col("has_bar")).select("ticker", "bar_date")


def trading_calendar_coverage(daily_bars: DataFrame) -> DataFrame:
    """Per trading day: tickers with a bar, tickers whose span covers the day, and their ratio."""
    g = span_grid(daily_bars)
    out = g.groupBy("bar_date").agg(F.count(F.when(F.col("has_bar"), 1)).alias("tickers"), F.count("*").alias("expected"))
    return out.select("bar_date", "tickers", "expected", (F.col("tickers") / F.col("expected")).alias("coverage"))


def gap_filled_daily_prices(daily_bars: DataFrame) -> DataFrame:
    """Close and adjclose on every trading day of each ticker's span, carried over gaps."""
    g = span_grid(daily_bars)
    return g.select("ticker", "bar_date", "close", "adjclose", (~F.col("has_bar")).alias("filled"))


def moving_average_close(daily_bars: DataFrame, bars: int = 20) -> DataFrame:
    """Mean of the non-NULL adjclose over the current and previous bars-1 bars."""
    d = one_bar_per_day(daily_bars)
    w = by_ticker("bar_date").rowsBetween(-(bars - 1), Window.currentRow)
    seen = F.row_number().over(by_ticker("bar_date"))
    used = F.count("adjclose").over(w)
    mean = F.avg(F.col("adjclose").cast("double")).over(w)
    return d.select(
        "ticker",
        "bar_date",
        "adjclose",
        F.when((seen >= bars) & (used > 0), mean).alias(f"ma{bars}"),
        used.cast("int").alias("values_used"),
    )


def rolling_volatility(daily_bars: DataFrame, bars: int = 20) -> DataFrame:
    """Annualised sample deviation of daily log returns over the current and previous bars-1 bars."""
    r = with_log_return(one_bar_per_day(daily_bars))
    w = by_ticker("bar_date").rowsBetween(-(bars - 1), Window.currentRow)
    vol = F.when(F.count("r").over(w) == bars, F.stddev_samp("r").over(w) * math.sqrt(TRADING_DAYS_PER_YEAR))
    return r.select("ticker", "bar_date", vol.alias(f"vol{bars}"))


def max_drawdown(daily_bars: DataFrame) -> DataFrame:
    """Largest fall from a running peak of adjclose per ticker, with the peak and trough dates."""
    d = one_bar_per_day(daily_bars).where(F.col("adjclose") > 0)
    w = by_ticker("bar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # running peak: highest adjclose so far, earliest date among equal highs
    peak = F.max(F.struct(F.col("adjclose"), F.negative(F.unix_date("bar_date")).alias("neg_day"))).over(w)
    dd = d.select("ticker", "bar_date", "adjclose", peak.alias("peak"))
    dd = dd.select(
        "ticker",
        "bar_date",
        (1 - F.col("adjclose").cast("double") / F.col("peak.adjclose").cast("double")).alias("dd"),
        F.date_from_unix_date(F.negative(F.col("peak.neg_day"))).alias("peak_date"),
    )
    best = dd.groupBy("ticker").agg(
        F.max(F.struct(F.col("dd"), F.negative(F.unix_date("bar_date")).alias("neg_day"), F.col("peak_date"))).alias("m")
    )
    return best.select(
        "ticker",
        F.col("m.dd").alias("max_drawdown"),
        F.col("m.peak_date").alias("peak_date"),
        F.date_from_unix_date(F.negative(F.col("m.neg_day"))).alias("trough_date"),
    )


def ewma_close(daily_bars: DataFrame, span: int = 20) -> DataFrame:
    """Recursive exponentially weighted mean of adjclose, alpha = 2 / (span + 1), bar by bar.

    With r = 1 - alpha, the recursion e(n) = r * e(n-1) + alpha * x(n), started
    at e(0) = x(1), is solved in two levels without Python:

    * within a (ticker, month), e(j) = r^j * (e_prev + R(j)) where
      R(j) = sum over i <= j of alpha * x(i) * r^-i (at most ~23 rows, so the
      powers stay well inside double range);
    * each month is then the affine map e_prev -> r^m * e_prev + r^m * R(m),
      and the months of a ticker (one row each) are composed in order by a
      fold, giving every month's e_prev.
    """
    alpha = 2.0 / (span + 1)
    r = 1.0 - alpha
    d = one_bar_per_day(daily_bars).where(F.col("adjclose").isNotNull())
    d = d.select("ticker", "bar_date", F.col("adjclose").cast("double").alias("x"), F.trunc("bar_date", "month").alias("seg"))
    w = Window.partitionBy("ticker", "seg").orderBy("bar_date")
    d = d.withColumn("j", F.row_number().over(w))
    d = d.withColumn("R", F.sum(alpha * F.col("x") * F.pow(F.lit(r), -F.col("j"))).over(w.rowsBetween(Window.unboundedPreceding, 0)))

    months = d.groupBy("ticker", "seg").agg(
        F.count("*").alias("m"), F.max_by("R", "j").alias("Rm"), F.min_by("x", "bar_date").alias("first_x")
    )
    months = months.select(
        "ticker", "seg", "first_x", F.pow(F.lit(r), F.col("m")).alias("A"), (F.pow(F.lit(r), F.col("m")) * F.col("Rm")).alias("B")
    )
    per_ticker = months.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("seg", "A", "B", "first_x"))).alias("segs"))
    start = F.struct(F.col("segs")[0]["first_x"].alias("e"), F.array().cast("array<double>").alias("out"))
    fold = F.aggregate(
        "segs",
        start,
        lambda acc, s: F.struct((acc["e"] * s["A"] + s["B"]).alias("e"), F.concat(acc["out"], F.array(acc["e"])).alias("out")),
    )
    prev = per_ticker.select("ticker", F.explode(F.arrays_zip(F.col("segs.seg").alias("seg"), fold["out"].alias("e_prev"))).alias("z"))
    prev = prev.select("ticker", F.col("z.seg").alias("seg"), F.col("z.e_prev").alias("e_prev"))
    out = d.join(prev, ["ticker", "seg"])
    return out.select("ticker", "bar_date", (F.pow(F.lit(r), F.col("j")) * (F.col("e_prev") + F.col("R"))).alias("ewma"))


def daily_returns(daily_bars: DataFrame) -> DataFrame:
    """(ticker, bar_date, ret): growth from the previous bar minus one."""
    g = with_growth(one_bar_per_day(daily_bars))
    return g.select("ticker", "bar_date", (F.col("growth") - 1).alias("ret"))


def beta_to_index(daily_bars: DataFrame, index_ticker: str = INDEX_TICKER, min_pairs: int = 30) -> DataFrame:
    """Least-squares beta, alpha and correlation of each ticker's daily returns against the index's."""
    ret = daily_returns(daily_bars).where(F.col("ret").isNotNull())
    index = ret.where(F.col("ticker") == index_ticker).select("bar_date", F.col("ret").alias("x"))
    pairs = ret.where(F.col("ticker") != index_ticker).join(index, "bar_date")
    stats = pairs.groupBy("ticker").agg(
        F.count("*").alias("n"),
        F.covar_samp("ret", "x").alias("cov"),
        F.var_samp("x").alias("var_x"),
        F.var_samp("ret").alias("var_y"),
        F.avg("ret").alias("mean_y"),
        F.avg("x").alias("mean_x"),
        F.corr("ret", "x").alias("correlation"),
    )
    ok = stats.where((F.col("n") >= min_pairs) & (F.col("var_x") > 0) & (F.col("var_y") > 0))
    beta = F.col("cov") / F.col("var_x")
    return ok.select(
        "ticker", "n", beta.alias("beta"), (F.col("mean_y") - beta * F.col("mean_x")).alias("alpha"), "correlation"
    )


def split_events(daily_bars: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Bars where close/adjclose jumps by a factor of at least ``threshold`` either way."""
    d = one_bar_per_day(daily_bars).where((F.col("close") > 0) & (F.col("adjclose") > 0))
    d = d.withColumn("ratio", F.col("close").cast("double") / F.col("adjclose").cast("double"))
    f = d.withColumn("factor", F.lag("ratio").over(by_ticker("bar_date")) / F.col("ratio"))
    return f.where((F.col("factor") >= threshold) | (F.col("factor") <= 1 / threshold)).select("ticker", "bar_date", "factor")


def adjusted_bars(daily_bars: DataFrame) -> DataFrame:
    """Open, high, low and volume rescaled by adjclose / close."""
    d = one_bar_per_day(daily_bars)
    factor = ratio(F.col("adjclose"), F.col("close"))
    d = d.withColumn("factor", factor)
    f = F.col("factor")
    return d.select(
        "ticker",
        "bar_date",
        "factor",
        (F.col("open").cast("double") * f).alias("adj_open"),
        (F.col("high").cast("double") * f).alias("adj_high"),
        (F.col("low").cast("double") * f).alias("adj_low"),
        F.when(f.isNotNull(), F.col("adjclose").cast("double")).alias("adj_close"),
        F.when(f != 0, F.col("volume").cast("double") / f).alias("adj_volume"),
    )


def price_outliers(daily_bars: DataFrame, k: float = 5.0) -> DataFrame:
    """Bars whose log return lies more than k population deviations from the ticker's mean."""
    r = with_log_return(one_bar_per_day(daily_bars))
    whole = Window.partitionBy("ticker")
    r = r.select("ticker", "bar_date", "r", F.avg("r").over(whole).alias("m"), F.stddev_pop("r").over(whole).alias("s"))
    out = r.where((F.col("s") > 0) & (F.abs(F.col("r") - F.col("m")) > k * F.col("s")))
    return out.select("ticker", "bar_date", "r", ((F.col("r") - F.col("m")) / F.col("s")).alias("z"))


def _sector_growth(daily_bars: DataFrame, summary: DataFrame) -> DataFrame:
    g = with_growth(one_bar_per_day(daily_bars)).select("ticker", "bar_date", "growth")
    sectors = current_companies(summary).select("symbol", "gics_sector").where(F.col("gics_sector").isNotNull())
    return g.join(sectors, g["ticker"] == sectors["symbol"]).drop("symbol")


def running_product(x, window: Window):
    """Product of ``x`` over ``window`` without Python: exp of a running sum of logs.

    Zeros and signs are counted separately (a zero so far makes the product
    0; an odd count of negative factors makes it negative); NULLs are skipped.
    """
    zeros = F.sum(F.when(x == 0, 1).otherwise(0)).over(window)
    negatives = F.sum(F.when(x < 0, 1).otherwise(0)).over(window)
    logs = F.coalesce(F.sum(F.when(x != 0, F.ln(F.abs(x)))).over(window), F.lit(0.0))
    sign = F.when(negatives % 2 == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(zeros > 0, F.lit(0.0)).otherwise(sign * F.exp(logs))


def sector_daily_index(daily_bars: DataFrame, summary: DataFrame) -> DataFrame:
    """Equal-weight mean growth per sector and day, and its running product as an index level.

    The running product is a window per sector over its daily rows (one row
    per trading day, bounded by the calendar).
    """
    g = _sector_growth(daily_bars, summary).where(F.col("growth").isNotNull())
    daily = g.groupBy("gics_sector", "bar_date").agg(F.count("*").alias("members"), F.avg("growth").alias("mean_growth"))
    w = Window.partitionBy("gics_sector").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("gics_sector", "bar_date", "members", "mean_growth", running_product(F.col("mean_growth"), w).alias("index_level"))


def sector_return_correlation(daily_bars: DataFrame, summary: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Pearson correlation of each ticker's daily growth with its sector's mean growth."""
    g = _sector_growth(daily_bars, summary).where(F.col("growth").isNotNull())
    mean = g.groupBy("gics_sector", "bar_date").agg(F.avg("growth").alias("sector_growth"))
    pairs = g.join(mean, ["gics_sector", "bar_date"])
    s = pairs.groupBy("ticker", "gics_sector").agg(
        F.count("*").alias("n"),
        F.corr("growth", "sector_growth").alias("correlation"),
        F.var_samp("growth").alias("vy"),
        F.var_samp("sector_growth").alias("vx"),
    )
    return s.where((F.col("n") >= min_pairs) & (F.col("vx") > 0) & (F.col("vy") > 0)).select(
        "ticker", "gics_sector", "n", "correlation"
    )


def volume_by_sector_month(daily_bars: DataFrame, summary: DataFrame) -> DataFrame:
    """Monthly traded volume and active tickers per current sector (unmatched tickers in the NULL sector)."""
    d = one_bar_per_day(daily_bars).select("ticker", "bar_date", "volume")
    d = attach_companies(d, current_companies(summary).select("symbol", "gics_sector"))
    return d.groupBy("gics_sector", F.trunc("bar_date", "month").alias("month_start")).agg(
        F.sum("volume").alias("volume"), F.countDistinct("ticker").alias("tickers")
    )


def approx_volume_quantiles(daily_bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate volume quartiles and 99th percentile per ticker over all bars.

    ``percentile_approx`` merges per-partition sketches, so a hot ticker is
    summarised map-side; rank error is at most n / accuracy.
    """
    v = daily_bars.where(F.col("volume").isNotNull())
    q = v.groupBy("ticker").agg(
        F.count("*").alias("n"), F.percentile_approx("volume", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q")
    )
    return q.select("ticker", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def _bars(spark, root):
    return read_table(spark, root, "daily_bars")


def weekly_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_bars(_bars(spark, root))


def monthly_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_bars(_bars(spark, root))


def monthly_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_growth(_bars(spark, root))


def yearly_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_returns(_bars(spark, root))


def top_movers_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return top_movers_daily(_bars(spark, root))


def missing_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_bars(_bars(spark, root))


def trading_calendar_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return trading_calendar_coverage(_bars(spark, root))


def gap_filled_daily_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return gap_filled_daily_prices(_bars(spark, root))


def moving_average_close_job(spark: SparkSession, root: str) -> DataFrame:
    return moving_average_close(_bars(spark, root))


def rolling_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_volatility(_bars(spark, root))


def max_drawdown_job(spark: SparkSession, root: str) -> DataFrame:
    return max_drawdown(_bars(spark, root))


def ewma_close_job(spark: SparkSession, root: str) -> DataFrame:
    return ewma_close(_bars(spark, root))


def beta_to_index_job(spark: SparkSession, root: str) -> DataFrame:
    return beta_to_index(_bars(spark, root))


def split_events_job(spark: SparkSession, root: str) -> DataFrame:
    return split_events(_bars(spark, root))


def adjusted_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return adjusted_bars(_bars(spark, root))


def price_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return price_outliers(_bars(spark, root))


def sector_daily_index_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_daily_index(_bars(spark, root), read_table(spark, root, "ticker_summary"))


def sector_return_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_return_correlation(_bars(spark, root), read_table(spark, root, "ticker_summary"))


def volume_by_sector_month_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_sector_month(_bars(spark, root), read_table(spark, root, "ticker_summary"))


def approx_volume_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_volume_quantiles(_bars(spark, root))


_GROWTH = f"""
g AS (
  SELECT *, {S.ratio_sql('adjclose', 'lag(adjclose) OVER (PARTITION BY ticker ORDER BY bar_date)')} AS growth FROM daily
)"""


def _resample_sql(bucket: str, label: str) -> str:
    return f"""
WITH {S.DAILY_CTE},
b AS (SELECT *, {bucket} AS {label} FROM daily),
ends AS (
  SELECT ticker, {label},
         first(open ORDER BY bar_date ASC) AS open, first(close ORDER BY bar_date DESC) AS close,
         first(adjclose ORDER BY bar_date DESC) AS adjclose
  FROM b GROUP BY ticker, {label}
)
SELECT b.ticker, b.{label}, any_value(e.open) AS open, max(b.high) AS high, min(b.low) AS low,
       any_value(e.close) AS close, any_value(e.adjclose) AS adjclose, CAST(sum(b.volume) AS BIGINT) AS volume,
       CAST(count(*) AS INTEGER) AS trading_days
FROM b JOIN ends e ON b.ticker = e.ticker AND b.{label} = e.{label}
GROUP BY b.ticker, b.{label}
"""


WEEKLY_BARS_SQL = _resample_sql("CAST(date_trunc('week', bar_date) AS DATE)", "week_start")
MONTHLY_BARS_SQL = _resample_sql("CAST(date_trunc('month', bar_date) AS DATE)", "month_start")

MONTHLY_GROWTH_SQL = f"""
WITH {S.DAILY_CTE},
m AS (
  SELECT ticker, CAST(date_trunc('month', bar_date) AS DATE) AS month_start,
         first(adjclose ORDER BY bar_date DESC) AS month_end_adjclose
  FROM daily GROUP BY 1, 2
)
SELECT ticker, month_start, month_end_adjclose,
       {S.ratio_sql('month_end_adjclose', 'lag(month_end_adjclose) OVER (PARTITION BY ticker ORDER BY month_start)')} AS growth
FROM m
"""

YEARLY_RETURNS_SQL = f"""
WITH {S.DAILY_CTE},
y AS (
  SELECT ticker, CAST(year(bar_date) AS INTEGER) AS year, first(adjclose ORDER BY bar_date DESC) AS year_end_adjclose
  FROM daily GROUP BY 1, 2
)
SELECT a.ticker, a.year, a.year_end_adjclose, {S.ratio_sql('a.year_end_adjclose', 'p.year_end_adjclose')} - 1 AS annual_return
FROM y a LEFT JOIN y p ON a.ticker = p.ticker AND p.year = a.year - 1
"""

TOP_MOVERS_DAILY_SQL = f"""
WITH {S.DAILY_CTE}, {_GROWTH},
r AS (
  SELECT bar_date, ticker, growth,
         row_number() OVER (PARTITION BY bar_date ORDER BY growth DESC, ticker ASC) AS up,
         row_number() OVER (PARTITION BY bar_date ORDER BY growth ASC, ticker ASC) AS down
  FROM g WHERE growth IS NOT NULL
)
SELECT bar_date, 'up' AS direction, CAST(up AS INTEGER) AS rank, ticker, growth FROM r WHERE up <= 5
UNION ALL
SELECT bar_date, 'down', CAST(down AS INTEGER), ticker, growth FROM r WHERE down <= 5
"""

_SPAN_DAYS = """
cal AS (SELECT DISTINCT bar_date FROM daily_bars),
spans AS (SELECT ticker, min(bar_date) AS f, max(bar_date) AS l FROM daily_bars GROUP BY ticker),
grid AS (SELECT s.ticker, c.bar_date FROM spans s JOIN cal c ON c.bar_date BETWEEN s.f AND s.l)"""

MISSING_BARS_SQL = f"""
WITH {_SPAN_DAYS}
SELECT ticker, bar_date FROM grid
EXCEPT
SELECT ticker, bar_date FROM daily_bars
"""

TRADING_CALENDAR_COVERAGE_SQL = f"""
WITH {_SPAN_DAYS},
rep AS (SELECT bar_date, count(DISTINCT ticker) AS tickers FROM daily_bars GROUP BY 1),
exp AS (SELECT bar_date, count(*) AS expected FROM grid GROUP BY 1)
SELECT r.bar_date, r.tickers, e.expected, r.tickers / e.expected AS coverage
FROM rep r JOIN exp e USING (bar_date)
"""

GAP_FILLED_DAILY_PRICES_SQL = f"""
WITH {S.DAILY_CTE}, {_SPAN_DAYS}
SELECT g.ticker, g.bar_date,
       last(d.close IGNORE NULLS) OVER w AS close,
       last(d.adjclose IGNORE NULLS) OVER w AS adjclose,
       d.ticker IS NULL AS filled
FROM grid g LEFT JOIN daily d ON g.ticker = d.ticker AND g.bar_date = d.bar_date
WINDOW w AS (PARTITION BY g.ticker ORDER BY g.bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGE_CLOSE_SQL = f"""
WITH {S.DAILY_CTE}
SELECT ticker, bar_date, adjclose,
       CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY bar_date) >= 20 AND count(adjclose) OVER w > 0
            THEN CAST(avg(adjclose) OVER w AS DOUBLE) END AS ma20,
       CAST(count(adjclose) OVER w AS INTEGER) AS values_used
FROM daily
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

_LOG_RETURN = """
lr AS (
  SELECT *, CASE WHEN adjclose > 0 AND prev > 0 THEN ln(CAST(adjclose AS DOUBLE) / CAST(prev AS DOUBLE)) END AS r
  FROM (SELECT *, lag(adjclose) OVER (PARTITION BY ticker ORDER BY bar_date) AS prev FROM daily)
)"""

ROLLING_VOLATILITY_SQL = f"""
WITH {S.DAILY_CTE}, {_LOG_RETURN}
SELECT ticker, bar_date,
       CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w * sqrt(252) END AS vol20
FROM lr
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

MAX_DRAWDOWN_SQL = f"""
WITH {S.DAILY_CTE},
d AS (SELECT ticker, bar_date, adjclose FROM daily WHERE adjclose > 0),
p AS (SELECT *, max(adjclose) OVER (PARTITION BY ticker ORDER BY bar_date ROWS UNBOUNDED PRECEDING) AS peak FROM d),
dd AS (
  SELECT p.ticker, p.bar_date, 1 - CAST(p.adjclose AS DOUBLE) / CAST(p.peak AS DOUBLE) AS dd,
         (SELECT min(q.bar_date) FROM d q WHERE q.ticker = p.ticker AND q.bar_date <= p.bar_date AND q.adjclose = p.peak) AS peak_date
  FROM p
)
SELECT ticker, dd AS max_drawdown, peak_date, bar_date AS trough_date FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dd DESC, bar_date ASC) AS rn FROM dd
) WHERE rn = 1
"""

EWMA_CLOSE_SQL = f"""
WITH RECURSIVE {S.DAILY_CTE},
s AS (
  SELECT ticker, bar_date, CAST(adjclose AS DOUBLE) AS x, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS n
  FROM daily WHERE adjclose IS NOT NULL
),
e AS (
  SELECT ticker, bar_date, n, x AS ewma FROM s WHERE n = 1
  UNION ALL
  SELECT s.ticker, s.bar_date, s.n, (2.0 / 21) * s.x + (1 - 2.0 / 21) * e.ewma
  FROM e JOIN s ON s.ticker = e.ticker AND s.n = e.n + 1
)
SELECT ticker, bar_date, ewma FROM e
"""

_RETURNS = f"""
ret AS (SELECT ticker, bar_date, growth - 1 AS ret FROM g WHERE growth IS NOT NULL)"""

BETA_TO_INDEX_SQL = f"""
WITH {S.DAILY_CTE}, {_GROWTH}, {_RETURNS},
pairs AS (
  SELECT t.ticker, t.ret AS y, i.ret AS x FROM ret t JOIN ret i ON i.bar_date = t.bar_date AND i.ticker = 'ZXQ'
  WHERE t.ticker <> 'ZXQ'
),
s AS (
  SELECT ticker, count(*) AS n, covar_samp(y, x) AS cov, var_samp(x) AS vx, var_samp(y) AS vy,
         avg(y) AS my, avg(x) AS mx, corr(y, x) AS correlation
  FROM pairs GROUP BY ticker
)
SELECT ticker, n, cov / vx AS beta, my - (cov / vx) * mx AS alpha, correlation
FROM s WHERE n >= 30 AND vx > 0 AND vy > 0
"""

SPLIT_EVENTS_SQL = f"""
WITH {S.DAILY_CTE},
d AS (SELECT ticker, bar_date, CAST(close AS DOUBLE) / CAST(adjclose AS DOUBLE) AS ratio FROM daily WHERE close > 0 AND adjclose > 0),
f AS (SELECT ticker, bar_date, lag(ratio) OVER (PARTITION BY ticker ORDER BY bar_date) / ratio AS factor FROM d)
SELECT ticker, bar_date, factor FROM f WHERE factor >= 1.5 OR factor <= 1 / 1.5
"""

ADJUSTED_BARS_SQL = f"""
WITH {S.DAILY_CTE},
d AS (SELECT *, {S.ratio_sql('adjclose', 'close')} AS factor FROM daily)
SELECT ticker, bar_date, factor,
       CAST(open AS DOUBLE) * factor AS adj_open, CAST(high AS DOUBLE) * factor AS adj_high,
       CAST(low AS DOUBLE) * factor AS adj_low,
       CASE WHEN factor IS NOT NULL THEN CAST(adjclose AS DOUBLE) END AS adj_close,
       CASE WHEN factor <> 0 THEN CAST(volume AS DOUBLE) / factor END AS adj_volume
FROM d
"""

PRICE_OUTLIERS_SQL = f"""
WITH {S.DAILY_CTE}, {_LOG_RETURN},
z AS (SELECT ticker, bar_date, r, avg(r) OVER (PARTITION BY ticker) AS m, stddev_pop(r) OVER (PARTITION BY ticker) AS s FROM lr)
SELECT ticker, bar_date, r, (r - m) / s AS z FROM z WHERE s > 0 AND abs(r - m) > 5 * s
"""

_SECTOR_GROWTH = f"""
sg AS (
  SELECT g.ticker, g.bar_date, g.growth, c.gics_sector
  FROM g JOIN companies c ON g.ticker = c.symbol
  WHERE c.gics_sector IS NOT NULL AND g.growth IS NOT NULL
)"""

SECTOR_DAILY_INDEX_SQL = f"""
WITH {S.CURRENT_COMPANIES_CTE}, {S.DAILY_CTE}, {_GROWTH}, {_SECTOR_GROWTH},
m AS (SELECT gics_sector, bar_date, count(*) AS members, avg(growth) AS mean_growth FROM sg GROUP BY 1, 2)
SELECT gics_sector, bar_date, members, mean_growth,
       product(mean_growth) OVER (PARTITION BY gics_sector ORDER BY bar_date ROWS UNBOUNDED PRECEDING) AS index_level
FROM m
"""

SECTOR_RETURN_CORRELATION_SQL = f"""
WITH {S.CURRENT_COMPANIES_CTE}, {S.DAILY_CTE}, {_GROWTH}, {_SECTOR_GROWTH},
m AS (SELECT gics_sector, bar_date, avg(growth) AS sector_growth FROM sg GROUP BY 1, 2),
p AS (SELECT sg.ticker, sg.gics_sector, sg.growth, m.sector_growth FROM sg JOIN m USING (gics_sector, bar_date)),
s AS (SELECT ticker, gics_sector, count(*) AS n, corr(growth, sector_growth) AS correlation,
             var_samp(growth) AS vy, var_samp(sector_growth) AS vx FROM p GROUP BY 1, 2)
SELECT ticker, gics_sector, n, correlation FROM s WHERE n >= 30 AND vx > 0 AND vy > 0
"""

VOLUME_BY_SECTOR_MONTH_SQL = f"""
WITH {S.CURRENT_COMPANIES_CTE}, {S.DAILY_CTE}
SELECT c.gics_sector, CAST(date_trunc('month', d.bar_date) AS DATE) AS month_start,
       CAST(sum(d.volume) AS BIGINT) AS volume, count(DISTINCT d.ticker) AS tickers
FROM daily d LEFT JOIN companies c ON d.ticker = c.symbol
GROUP BY 1, 2
"""
