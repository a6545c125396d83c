"""Standing loads of the landing area with Structured Streaming.

Each stream reads one landing prefix as a file stream of lines, so every landed
file is offered exactly once per checkpoint, and large ones to many tasks.
Parsing a file needs an ordered scan of its lines, which a streaming plan
cannot express, so each micro-batch is parsed in ``foreachBatch`` with the
batch parser. Writes are keyed by the micro-batch id: a replayed batch after
a failure finds its load or state version already published and writes
nothing, so a restart neither loses nor repeats rows.

* ``start_ingest``: append accepted records to a history table, rejects to
  the quarantine table.
* ``start_company_snapshot``: keep the company table equal to the newest
  complete snapshot batch (older batches never replace a newer one), and
  advance the type-2 company history with each installed snapshot.
* ``start_keyed_state``: maintain a keyed result (latest row per key, running
  totals per key): version n+1 is version n with batch n merged into the
  buckets that it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions import batch_time, is_whole, parse_decimal
from tickerlake.functions.text import FRACTION
from tickerlake.operators.latest import latest_by
from tickerlake.plans import sqlparts as _S
from tickerlake.schemas import DATASET_COLUMNS as _COLS
from tickerlake.schemas import DATASET_PREFIX, PRICE_COLUMNS, STATS_COLUMNS
from tickerlake.sources.keyed import KeyedTable
from tickerlake.sources.landing import LandingFolder, accepted_rows, numbered_lines, parsed_records, scanned_lines
from tickerlake.sources.warehouse import REBUILT_FILES, Warehouse, history_columns, table_schema


def landed_file_stream(spark: SparkSession, landing: str, dataset: str, max_files: int | None = None) -> DataFrame:
    """The lines of the landed CSV files of one dataset as a stream, to be numbered in each micro-batch."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return scanned_lines(reader.text(f"{landing.rstrip('/')}/{DATASET_PREFIX[dataset]}/*/*.csv", lineSep="\n"))


def _tag(wh: Warehouse, follow_rebuilds: bool) -> str:
    """Which checkpoint a stream run uses: table loads start a new one after each full rebuild.

    Micro-batch ids restart with a new checkpoint, so every load a stream
    writes is named by this tag and the batch id.
    """
    if not follow_rebuilds:
        return "all"
    versions = wh.versions(REBUILT_FILES)
    return f"progress-{versions[-1] if versions else 0}"


def _parsed(wh: Warehouse, batch: DataFrame, name: str, tag: str, batch_id: int) -> DataFrame:
    parsed = parsed_records(numbered_lines(batch))
    load = f"{tag}-b{batch_id:010d}"
    wh.append(f"_jobs/{name}_parsed", parsed, load)
    return wh.read_load(f"_jobs/{name}_parsed", load)


def run_stream(stream: DataFrame, handler, wh: Warehouse, name: str, tag: str, available_now: bool, interval: str | None) -> StreamingQuery:
    checkpoint = f"{wh.path('_streams')}/{name}/{tag}"
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval or "1 minute")
    return w.start()


def start_ingest(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    dataset: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream every landed file of ``dataset`` once into its history table (with file_path and line_no).

    Files that the last full rebuild saw are left out.
    """
    from tickerlake.plans.ingest import quarantine

    name = f"ingest_{dataset}"
    rebuilt = wh.rebuilt_files()
    tag = _tag(wh, follow_rebuilds=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(wh, batch, name, tag, batch_id)
        load = f"{name}-{tag}-s{batch_id:010d}"
        loaded = parsed.join(rebuilt, "file_path", "left_anti")
        wh.append(dataset, accepted_rows(loaded, dataset).select(*history_columns(dataset)), load)
        quarantine(wh, parsed, load)

    return run_stream(landed_file_stream(spark, landing, dataset, max_files), handle, wh, name, tag, available_now, interval)


def start_company_snapshot(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep ``ticker_summary`` equal to the newest landed company snapshot batch (all its part files).

    The newest batch is known by its folder's name, whatever its files hold.
    When one of its files arrives, the whole folder is read again, so parts
    that land later are added. Rejected records of all batches are quarantined.
    """
    from tickerlake.plans.ingest import landed_file_list, log_company_snapshot, quarantine, refresh_company_history

    name = "ingest_ticker_summary"
    dataset = "ticker_summary"
    tag = _tag(wh, follow_rebuilds=True)
    rebuilt = wh.rebuilt_files()
    source = LandingFolder(spark, landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = f"{name}-{tag}-s{batch_id:010d}"
        lines = numbered_lines(batch).join(rebuilt, "file_path", "left_anti")
        wh.append(f"_jobs/{name}_parsed", parsed_records(lines), load)
        quarantine(wh, wh.read_load(f"_jobs/{name}_parsed", load), load)

        landed = landed_file_list(source.files()).where(F.col("dataset") == dataset)
        newest = landed.where("batch_time is not null").orderBy(F.desc("batch_time"), F.desc("batch_file")).first()
        if newest is None or not landed_file_list(lines).where(F.col("batch_file") == newest.batch_file).limit(1).count():
            return
        current = wh.read_snapshot(dataset).select(F.max(batch_time("batch_file"))).first()[0]
        if current is not None and newest.batch_time < current:
            return
        lines = source.lines(landed.where(F.col("batch_file") == newest.batch_file))
        snapshot = accepted_rows(parsed_records(lines), dataset).select(*history_columns(dataset))
        wh.replace(dataset, snapshot)
        # keep the snapshot log and the type-2 company history current; a batch that has grown changes what it said before
        installed = wh.read_snapshot(dataset)
        log_company_snapshot(wh, installed, load)
        refresh_company_history(wh, None if newest.batch_time == current else installed)

    return run_stream(landed_file_stream(spark, landing, dataset, max_files), handle, wh, name, tag, available_now, interval)


def start_keyed_state(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    dataset: str,
    table: KeyedTable,
    partial: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep ``table`` current: version b+1 has ``partial`` of the accepted rows of batch b merged into the one before."""
    tag = _tag(wh, follow_rebuilds=False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(wh, batch, table.name, tag, batch_id)
        table.upsert(partial(accepted_rows(parsed, dataset)), batch_id + 1)

    # keyed results cover every landed file and number their versions by micro-batch,
    # so they keep one checkpoint across rebuilds
    return run_stream(landed_file_stream(spark, landing, dataset, max_files), handle, wh, table.name, tag, available_now, interval)


# ---------------------------------------------------------------- keyed results

LATEST_PRICE_COLUMNS = [*PRICE_COLUMNS, "batch_file"]
LATEST_PRICE_SCHEMA = T.StructType([f for f in table_schema("stock_prices").fields if f.name in LATEST_PRICE_COLUMNS])


def latest_price(rows: DataFrame) -> DataFrame:
    """Per exact ticker, the record with the greatest process_date text, then create_date, batch time and texts."""
    rest = ["open", "high", "low", "close", "adjclose", "volume"]
    order = [F.col("process_date"), F.col("create_date"), batch_time("batch_file"), *[F.col(c) for c in rest], F.col("batch_file")]
    return latest_by(rows.select(*LATEST_PRICE_COLUMNS), ["ticker"], order, [c for c in LATEST_PRICE_COLUMNS if c != "ticker"]).select(
        *LATEST_PRICE_COLUMNS
    )


DAILY_VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("process_date", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("volume", T.DecimalType(38, 0)),
    ]
)


def daily_volume_partial(rows: DataFrame) -> DataFrame:
    v = parse_decimal("volume")
    counted = F.when(is_whole("volume"), v.cast("decimal(38,0)"))
    return rows.groupBy("process_date").agg(F.count("*").alias("records"), F.sum(counted).cast("decimal(38,0)").alias("volume"))


def daily_volume_merge(state: DataFrame) -> DataFrame:
    return state.groupBy("process_date").agg(
        F.sum("records").cast("bigint").alias("records"), F.sum("volume").cast("decimal(38,0)").alias("volume")
    )


LATEST_STATS_COLUMNS = [*STATS_COLUMNS, "batch_file"]


def latest_valuation(rows: DataFrame) -> DataFrame:
    """Per exact ticker, the newest valuation record (create_date, then batch time, then texts)."""
    rest = [c for c in STATS_COLUMNS if c not in ("ticker", "create_date")]
    order = [F.col("create_date"), batch_time("batch_file"), *[F.col(c) for c in rest], F.col("batch_file")]
    return latest_by(rows.select(*LATEST_STATS_COLUMNS), ["ticker"], order, [c for c in LATEST_STATS_COLUMNS if c != "ticker"]).select(
        *LATEST_STATS_COLUMNS
    )


LATEST_VALUATION_SCHEMA = T.StructType([f for f in table_schema("stats").fields if f.name in LATEST_STATS_COLUMNS])


def latest_price_table(wh: Warehouse) -> KeyedTable:
    return KeyedTable(wh, "latest_price", LATEST_PRICE_SCHEMA, ["ticker"], latest_price)


def daily_volume_table(wh: Warehouse) -> KeyedTable:
    return KeyedTable(wh, "daily_volume", DAILY_VOLUME_SCHEMA, ["process_date"], daily_volume_merge)


def latest_valuation_table(wh: Warehouse) -> KeyedTable:
    return KeyedTable(wh, "latest_valuation", LATEST_VALUATION_SCHEMA, ["ticker"], latest_valuation)


def start_latest_price(spark, wh, landing, **kw) -> StreamingQuery:
    return start_keyed_state(spark, wh, landing, "stock_prices", latest_price_table(wh), latest_price, **kw)


def start_daily_volume(spark, wh, landing, **kw) -> StreamingQuery:
    return start_keyed_state(spark, wh, landing, "stock_prices", daily_volume_table(wh), daily_volume_partial, **kw)


def start_latest_valuation(spark, wh, landing, **kw) -> StreamingQuery:
    return start_keyed_state(spark, wh, landing, "stats", latest_valuation_table(wh), latest_valuation, **kw)


# ---------------------------------------------------------------- reference SQL

def _accepted_sql(dataset: str) -> str:
    fields = ", ".join(f"fields[{i + 1}] AS {c}" for i, c in enumerate(_COLS[dataset]))
    return f"SELECT {fields}, batch_file, file_path, line_no FROM landed WHERE dataset = '{dataset}' AND reason IS NULL"


INGEST_PRICES_STREAM_SQL = f"WITH {_S.LANDED_RECORDS_CTE}\n{_accepted_sql('stock_prices')}"
INGEST_STATS_STREAM_SQL = f"WITH {_S.LANDED_RECORDS_CTE}\n{_accepted_sql('stats')}"
INGEST_SUMMARY_STREAM_SQL = f"""
WITH {_S.LANDED_RECORDS_CTE}, acc AS ({_accepted_sql('ticker_summary')}),
newest AS (
  SELECT DISTINCT regexp_extract(file_path, '(?:^|/)tickers_summary/([^/]+)/[^/]+$', 1) || '.csv' AS batch_file,
         {_S.batch_time_sql("regexp_extract(file_path, '(?:^|/)tickers_summary/([^/]+)/[^/]+$', 1)")} AS bt
  FROM landed_files WHERE regexp_matches(file_path, '(?:^|/)tickers_summary/')
)
SELECT * FROM acc WHERE batch_file = (SELECT arg_max(batch_file, (bt, batch_file)) FROM newest)
"""

STREAM_LATEST_PRICE_SQL = f"""
WITH {_S.LANDED_RECORDS_CTE}, acc AS ({_accepted_sql('stock_prices')})
SELECT {', '.join(PRICE_COLUMNS)}, batch_file FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY process_date DESC NULLS LAST, create_date DESC NULLS LAST,
      {_S.batch_time_sql('batch_file')} DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
      close DESC NULLS LAST, adjclose DESC NULLS LAST, volume DESC NULLS LAST, batch_file DESC NULLS LAST) AS rn
  FROM acc
) WHERE rn = 1
"""

STREAM_DAILY_VOLUME_SQL = f"""
WITH {_S.LANDED_RECORDS_CTE}, acc AS ({_accepted_sql('stock_prices')}),
v AS (SELECT process_date, volume, {_S.parse_sql('volume')} AS x FROM acc)
SELECT process_date, count(*) AS records, CAST(sum(CASE WHEN x = floor(x) AND NOT regexp_matches(trim(volume), '{FRACTION}') THEN x END) AS DECIMAL(38,0)) AS volume
FROM v GROUP BY process_date
"""

STREAM_VALUATION_LATEST_SQL = f"""
WITH {_S.LANDED_RECORDS_CTE}, acc AS ({_accepted_sql('stats')})
SELECT {', '.join(STATS_COLUMNS)}, batch_file FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY create_date DESC NULLS LAST, {_S.batch_time_sql('batch_file')} DESC NULLS LAST,
      {', '.join(f'{c} DESC NULLS LAST' for c in STATS_COLUMNS if c not in ('ticker', 'create_date'))}, batch_file DESC NULLS LAST) AS rn
  FROM acc
) WHERE rn = 1
"""
