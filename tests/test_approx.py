from pyspark.sql import functions as F

from tickerlake.plans import history as h


def test_distinct_tickers_estimate_within_five_percent(spark, sf001):
    prices = spark.read.parquet(f"{sf001}/stock_prices.parquet")
    got = {r.process_date: r.tickers for r in h.approx_distinct_tickers_daily(prices).collect()}
    exact = {r.process_date: r.n for r in prices.groupBy("process_date").agg(F.countDistinct("ticker").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_tickers_cover_every_share_above_one_percent(spark, odd):
    prices = spark.read.parquet(f"{odd}/stock_prices.parquet")
    total = prices.count()
    exact = {r.ticker: r.n / total for r in prices.groupBy("ticker").agg(F.count("*").alias("n")).collect()}
    got = {r.ticker: r.share_estimate for r in h.approx_heavy_tickers(prices).collect()}
    assert {t for t, s in exact.items() if s >= 0.01} <= got.keys()
    assert not {t for t, s in exact.items() if s < 0.005} & got.keys()
    assert all(abs(got[t] - exact[t]) <= 0.05 * exact[t] for t in got)
    assert "ZXQ" in got


def test_pe_quantiles_are_members_within_rank_error(spark, sf001):
    stats = spark.read.parquet(f"{sf001}/stats.parquet")
    summary = spark.read.parquet(f"{sf001}/ticker_summary.parquet")
    got = h.approx_pe_quantiles_by_sector(stats, summary).toPandas()
    assert len(got) > 0
    from tickerlake.functions import parse_decimal
    from tickerlake.operators.snapshots import current_companies

    comp = current_companies(summary).select("symbol", "gics_sector").where("gics_sector is not null")
    vals = (
        stats.select("ticker", parse_decimal("trailing_p_over_e").cast("double").alias("pe"))
        .where("pe > 0")
        .join(comp, F.col("ticker") == F.col("symbol"))
        .toPandas()
    )
    for _, row in got.iterrows():
        v = sorted(vals[vals.gics_sector == row.gics_sector].pe.tolist())
        n = len(v)
        assert row.n == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            ranks = [i + 1 for i, x in enumerate(v) if x == row[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, data_dir):
    prices = spark.read.parquet(f"{data_dir}/sf0.1/stock_prices.parquet")
    a = h.sampled_bar_audit(prices, seed=5)
    b = h.sampled_bar_audit(spark.read.parquet(f"{data_dir}/sf0.1/stock_prices.parquet"), seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n, m = prices.count(), a.count()
    assert abs(m - 0.01 * n) <= 0.1 * 0.01 * n
    other = h.sampled_bar_audit(prices, seed=6)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, a.collect()))
    # never more copies of a row than the input holds
    cols = a.columns
    over = a.groupBy(*cols).count().alias("s").join(prices.groupBy(*cols).count().alias("p"), cols)
    assert over.where(F.col("s.count") > F.col("p.count")).count() == 0
