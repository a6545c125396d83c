"""Loading landed CSV batches into the warehouse, and writing batches out.

* ``refresh_incremental``: append new price and valuation batches to history,
  install the newest company snapshot, quarantine rejects, report per file.
* ``full_rebuild``: start the three tables afresh from the newest batch of each.
* ``merge_bars_upsert`` / ``merge_latest_stats``: keyed tables (ticker and
  date, or ticker) that keep the newest delivery; an upsert rewrites only the
  buckets of keys that the new records touch.
* ``export_csv_batch``: the newest batch of each table as header-first CSV.

A refresh or rebuild chooses its files by their paths, parses only those, and
writes the parsed records and its report to the warehouse. The report is the
run's commitment: only then do tables change, each load under the run's id.
The next run first completes one that was stopped after its report, so every
batch is loaded exactly once.

Rejected records of all landed files go to one quarantine, also those of
batches that are held already or too old to load. A file is looked through once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import batch_time
from tickerlake.operators.latest import latest_by
from tickerlake.plans import sqlparts as S
from tickerlake.plans import views
from tickerlake.schemas import DATASET_COLUMNS, DATASET_PREFIX, PRICE_COLUMNS, STATS_COLUMNS, text_schema
from tickerlake.session import job_folder
from tickerlake.sources.keyed import KeyedTable
from tickerlake.sources.landing import LANDED_PATH, TABLE_OF_PREFIX, LandingFolder, accepted_rows, landing_source, parsed_records
from tickerlake.sources.tables import read_table
from tickerlake.sources.warehouse import REBUILT_FILES, Warehouse, conform, history_columns, table_schema

TABLES = ("stock_prices", "stats", "ticker_summary")
_COMPANY_HISTORY_SCHEMA = (
    "symbol string, security string, sec_filings string, gics_sector string, gics_sub_industry string, "
    "headquarters_location string, date_first_added string, cik string, founded string, "
    "valid_from timestamp, valid_to timestamp, is_current boolean"
)


def landed_file_list(files: DataFrame) -> DataFrame:
    """(file_path, dataset, batch_file, batch_time) for every landed file of the three datasets in ``file_path``."""
    files = files.select("file_path").distinct()
    prefix = F.regexp_extract("file_path", LANDED_PATH, 1)
    table = F.coalesce(*[F.when(prefix == p, F.lit(t)) for p, t in TABLE_OF_PREFIX.items()])
    bf = F.concat(F.regexp_extract("file_path", LANDED_PATH, 2), F.lit(".csv"))
    # files outside the three landing prefixes belong to no table and are ignored
    out = files.select("file_path", table.alias("dataset"), bf.alias("batch_file")).where(F.col("dataset").isNotNull())
    return out.withColumn("batch_time", batch_time("batch_file"))


def _file_counts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_path").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )


def _materialize(wh: Warehouse, name: str, df: DataFrame, run_id: str) -> DataFrame:
    """Write ``df`` as load ``run_id`` of a job table and read it back (cuts lineage)."""
    wh.append(f"_jobs/{name}", df, run_id)
    return wh.read_load(f"_jobs/{name}", run_id)


def _held_batches(wh: Warehouse) -> DataFrame:
    """(dataset, batch_file, held) of every batch in the tables, and of company batches installed without any record."""
    reports = wh.read_history("_jobs/refresh_incremental_report", REFRESH_REPORT_SCHEMA)
    out = reports.where("action = 'replaced'").select("dataset", "batch_file")
    for t in TABLES:
        out = out.unionByName(wh.held_batches(t).select(F.lit(t).alias("dataset"), "batch_file"))
    return out.distinct().withColumn("held", F.lit(True))


REFRESH_REPORT_SCHEMA = "file_path string, dataset string, batch_file string, action string, rows_loaded bigint, rows_rejected bigint"


def refresh_plan(files: DataFrame, held: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """What to do with each landed file, given the batches already held and the files that a rebuild has dealt with."""
    company = F.col("dataset") == "ticker_summary"
    newest_company = (
        files.where(company).select("batch_time")
        .unionByName(held.where(company).select(batch_time("batch_file").alias("batch_time")))
        .select(F.max("batch_time"))
        .scalar()
    )
    f = files.join(held, ["dataset", "batch_file"], "left")
    f = f.join(rebuilt.distinct().withColumn("rebuilt", F.lit(True)), "file_path", "left")
    action = (
        F.when(F.col("held") | F.col("rebuilt"), F.lit("skipped"))
        .when(~company, F.lit("appended"))
        .when(F.col("batch_time") == newest_company, F.lit("replaced"))
        .otherwise(F.lit("skipped"))
    )
    return f.select("file_path", "dataset", "batch_file", action.alias("action"))


def _with_counts(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """``files`` with the numbers of accepted and rejected records; 0 for files that were not parsed."""
    counted = files.join(_file_counts(parsed), "file_path", "left")
    return counted.select(
        *files.columns,
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


QUARANTINE_SCHEMA = "file_path string, line_no int, reason string, record string, dataset string, batch_file string"
QUARANTINE_COLUMNS = ["file_path", "line_no", "reason", "record", "dataset", "batch_file"]
LOOKED_THROUGH = "_quarantined_files"


def quarantine(wh: Warehouse, parsed: DataFrame, load_id: str) -> None:
    """Add the rejected records of ``parsed`` that the quarantine doesn't hold yet."""
    held = wh.read_history("quarantine", QUARANTINE_SCHEMA).select("file_path", "line_no")
    rejected = parsed.where(F.col("reason").isNotNull()).select(QUARANTINE_COLUMNS)
    wh.append("quarantine", rejected.join(held, ["file_path", "line_no"], "left_anti").select(QUARANTINE_COLUMNS), load_id)


def read_quarantine(wh: Warehouse) -> DataFrame:
    """Every rejected landed record once, with its file, line and reason, whichever loads and streams met it.

    Two jobs that run at the same time may both add a record; it counts once.
    """
    return wh.read_history("quarantine", QUARANTINE_SCHEMA).dropDuplicates(["file_path", "line_no"])


def _accepted(parsed: DataFrame, table: str) -> DataFrame:
    return accepted_rows(parsed, table).select(*history_columns(table))


def refresh_incremental(spark: SparkSession, wh: Warehouse, landed: DataFrame | LandingFolder) -> DataFrame:
    """Ingest newly landed files, in a folder or a table of lines, into the warehouse and return the per-file report."""
    finish_stopped_runs(wh)
    run_id = uuid.uuid4().hex[:12]
    source = landing_source(landed)
    plan = _materialize(wh, "plan", refresh_plan(landed_file_list(source.files()), _held_batches(wh), wh.rebuilt_files()), run_id)
    seen = wh.read_history(LOOKED_THROUGH, "file_path string").distinct().withColumn("seen", F.lit(True))
    unread = plan.join(seen, "file_path", "left").where("action <> 'skipped' or seen is null").select("file_path")
    parsed = _materialize(wh, "parsed", parsed_records(source.lines(unread)), run_id)
    live = plan.where("action <> 'skipped'").select("file_path")
    _materialize(wh, "refresh_incremental_report", _with_counts(plan, parsed.join(live, "file_path", "left_semi")), run_id)
    return _load_refresh(wh, run_id)


def _load_refresh(wh: Warehouse, run_id: str) -> DataFrame:
    """Change the tables as the report of run ``run_id`` says; steps already done are kept."""
    report = wh.read_load("_jobs/refresh_incremental_report", run_id)
    parsed = wh.read_load("_jobs/parsed", run_id)
    live = parsed.join(report.where("action <> 'skipped'").select("file_path"), "file_path", "left_semi")
    for table in ("stock_prices", "stats"):
        wh.append(table, _accepted(live, table), run_id)
    if report.where("action = 'replaced'").limit(1).count():
        snapshot = _accepted(live, "ticker_summary")
        wh.replace("ticker_summary", snapshot)
        log_company_snapshot(wh, snapshot, run_id)
        refresh_company_history(wh, snapshot)
    quarantine(wh, parsed, run_id)
    wh.append(LOOKED_THROUGH, report.select("file_path"), run_id)
    _materialize(wh, "refresh_incremental_done", report.limit(0), run_id)
    register_warehouse_views(wh)
    return report


def full_rebuild(spark: SparkSession, wh: Warehouse, landed: DataFrame | LandingFolder) -> DataFrame:
    """Rebuild the three tables from only the newest landed batch of each; return one row per dataset.

    Later refreshes and streams leave out every file of ``landed`` and load
    what lands afterwards, whatever its batch time.
    """
    finish_stopped_runs(wh)
    run_id = uuid.uuid4().hex[:12]
    source = landing_source(landed)
    files = _materialize(wh, "rebuild_files", landed_file_list(source.files()), run_id)
    newest = latest_by(files.select("dataset", "batch_time", "batch_file").distinct(), ["dataset"], [F.col("batch_time"), F.col("batch_file")], ["batch_file"])
    chosen = files.join(newest, ["dataset", "batch_file"], "left_semi").select("file_path", "dataset", "batch_file")
    parsed = _materialize(wh, "parsed", parsed_records(source.lines(chosen)), run_id)
    report = _with_counts(chosen, parsed).groupBy("dataset", "batch_file").agg(
        F.sum("rows_loaded").alias("rows_loaded"), F.sum("rows_rejected").alias("rows_rejected")
    )
    _materialize(wh, "full_rebuild_report", report, run_id)
    return _load_rebuild(wh, run_id)


def _load_rebuild(wh: Warehouse, run_id: str) -> DataFrame:
    """Start the tables afresh from the parsed records of run ``run_id``; steps already done are kept."""
    report = wh.read_load("_jobs/full_rebuild_report", run_id)
    parsed = wh.read_load("_jobs/parsed", run_id)
    wh.replace(REBUILT_FILES, wh.read_load("_jobs/rebuild_files", run_id).select("file_path"))
    for table in ("stock_prices", "stats"):
        wh.start_generation(table, _accepted(parsed, table), run_id)
    snapshot = _accepted(parsed, "ticker_summary")
    wh.replace("ticker_summary", snapshot)
    # the company history starts over from the installed snapshot
    wh.start_generation("company_snapshots", conform(snapshot, "ticker_summary"), run_id)
    refresh_company_history(wh)
    quarantine(wh, parsed, run_id)
    _materialize(wh, "full_rebuild_done", report.limit(0), run_id)
    register_warehouse_views(wh)
    return report


def finish_stopped_runs(wh: Warehouse) -> None:
    """Complete the refresh or rebuild that was stopped between its report and its last table, if there is one."""
    for job, load in (("refresh_incremental", _load_refresh), ("full_rebuild", _load_rebuild)):
        for run_id in wh.loads(f"_jobs/{job}_report") - wh.loads(f"_jobs/{job}_done"):
            load(wh, run_id)


def register_warehouse_views(wh: Warehouse) -> None:
    """Serve the three views over the warehouse tables as temporary SQL views."""
    views.register_views(wh.read("stock_prices"), wh.read("stats"), wh.read("ticker_summary"))


# ---------------------------------------------------------------- keyed merges


def merge_bars(rows: DataFrame) -> DataFrame:
    """One row per (canonical ticker, date): the newest delivery, values as raw text."""
    keyed = rows.select(
        *PRICE_COLUMNS,
        "batch_file",
        F.upper(F.trim("ticker")).alias("_t"),
        F.substring("process_date", 1, 10).alias("_d"),
    )
    order = [F.col("create_date"), batch_time("batch_file"), *[F.col(c) for c in PRICE_COLUMNS[:8]], F.col("batch_file")]
    win = latest_by(keyed, ["_t", "_d"], order, [c for c in PRICE_COLUMNS if c not in ("process_date", "ticker")] + ["batch_file"])
    return win.select(
        F.col("_d").alias("process_date"), "open", "high", "low", "close", "adjclose", "volume", F.col("_t").alias("ticker"), "create_date", "batch_file"
    )


def merge_stats(rows: DataFrame) -> DataFrame:
    """One row per exact ticker: the newest valuation, whole (NULL fields are not filled from older rows)."""
    rest = [c for c in STATS_COLUMNS if c not in ("ticker", "create_date")]
    order = [F.col("create_date"), batch_time("batch_file"), *[F.col(c) for c in rest], F.col("batch_file")]
    win = latest_by(rows.select(*STATS_COLUMNS, "batch_file"), ["ticker"], order, [*rest, "create_date", "batch_file"])
    return win.select(*STATS_COLUMNS, "batch_file")


def landed_rows(lines: DataFrame, table: str) -> DataFrame:
    return accepted_rows(parsed_records(lines), table)


def bars_to_merge(prices: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivery of a bar, held or just landed."""
    return prices.select(*PRICE_COLUMNS, "batch_file").unionByName(landed_rows(lines, "stock_prices").select(*PRICE_COLUMNS, "batch_file"))


def stats_to_merge(stats: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivery of a valuation, held or just landed."""
    return stats.select(*STATS_COLUMNS, "batch_file").unionByName(landed_rows(lines, "stats").select(*STATS_COLUMNS, "batch_file"))


KEYED_BARS_SCHEMA = text_schema([*PRICE_COLUMNS, "batch_file"])
KEYED_STATS_SCHEMA = text_schema([*STATS_COLUMNS, "batch_file"])


def keyed_bars(wh: Warehouse) -> KeyedTable:
    """The newest delivery of every bar."""
    return KeyedTable(wh, "bars", KEYED_BARS_SCHEMA, ["ticker", "process_date"], merge_bars)


def keyed_stats(wh: Warehouse) -> KeyedTable:
    """The newest valuation of every ticker."""
    return KeyedTable(wh, "latest_stats", KEYED_STATS_SCHEMA, ["ticker"], merge_stats)


# ---------------------------------------------------------------- export


def csv_field(c: Column) -> Column:
    """A value as a CSV field: quoted, inner quotes doubled, exactly when it is empty text or holds a comma, quote, CR or LF.

    NULL is an empty field without quotes.
    """
    needs = (c == "") | c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))


def csv_record(cols: list[str]) -> Column:
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in cols])


def newest_batch(df: DataFrame) -> DataFrame:
    """Rows of the table's newest batch (latest batch time in batch_file)."""
    stamped = df.withColumn("_bt", batch_time("batch_file"))
    newest = stamped.select(F.max("_bt")).scalar()
    return stamped.where(F.col("_bt") == newest).drop("_bt")


def export_csv_batch(prices: DataFrame, stats: DataFrame, summary: DataFrame) -> DataFrame:
    """The header and data records of the newest batch of each table, as written to CSV."""
    out = None
    for table, df in (("stock_prices", prices), ("stats", stats), ("ticker_summary", summary)):
        cols = DATASET_COLUMNS[table]
        rows = newest_batch(df)
        data = rows.select(F.lit(table).alias("dataset"), "batch_file", csv_record(cols).alias("record"))
        header = rows.select(F.lit(table).alias("dataset"), "batch_file").distinct().withColumn("record", F.lit(",".join(cols)))
        part = header.unionByName(data)
        out = part if out is None else out.unionByName(part)
    return out


CSV_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "escapeQuotes": True,
    "quoteAll": False,
    "emptyValue": '""',
    "comment": "\x01",  # the writer also quotes what begins with this, by default '#'
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_landing_batches(wh: Warehouse, landing: str, prices: DataFrame, stats: DataFrame, summary: DataFrame) -> list[str]:
    """Write the newest batch of each table as CSV under <landing>/<prefix>/<batch label>/.

    Each batch folder is written under a staging name and renamed when all
    its part files are complete, so a file stream never sees half a batch.
    """
    tables = (("stock_prices", prices), ("stats", stats), ("ticker_summary", summary))
    return [path for table, df in tables for path in land_batches(wh, landing, table, newest_batch(df))]


def land_batches(wh: Warehouse, landing: str, table: str, rows: DataFrame) -> list[str]:
    """Write each batch of ``rows`` as CSV into a landing folder of its own, and return these folders."""
    written = []
    for bf in [r.batch_file for r in rows.select("batch_file").distinct().collect()]:
        target = f"{landing.rstrip('/')}/{DATASET_PREFIX[table]}/{bf.removesuffix('.csv')}"
        wh.write_text(rows.where(F.col("batch_file") == bf).select(*DATASET_COLUMNS[table]), target, **CSV_WRITE_OPTIONS)
        written.append(target)
    return written


# ---------------------------------------------------------------- jobs over a table folder


def landing_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    from tickerlake.sources.landing import landing_rejects

    return landing_rejects(read_table(spark, root, "landed_files"))


def merge_bars_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge held and landed price records into the keyed table ``bars`` of a new warehouse, and return the table."""
    rows = bars_to_merge(read_table(spark, root, "stock_prices"), read_table(spark, root, "landed_files"))
    table = keyed_bars(Warehouse(spark, job_folder(spark, "keyed")))
    table.upsert(rows)
    return table.read()


def merge_latest_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge held and landed valuations into the keyed table ``latest_stats`` of a new warehouse, and return the table."""
    rows = stats_to_merge(read_table(spark, root, "stats"), read_table(spark, root, "landed_files"))
    table = keyed_stats(Warehouse(spark, job_folder(spark, "keyed")))
    table.upsert(rows)
    return table.read()


def export_csv_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the newest batches as CSV files into the landing folder of a new warehouse, and return their records."""
    tables = [read_table(spark, root, t) for t in TABLES]
    wh = Warehouse(spark, job_folder(spark, "export"))
    write_landing_batches(wh, f"{wh.root}/landing", *tables)
    return export_csv_batch(*tables)


def bar_quality_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Write price rows with problems to the quarantine table of a new warehouse, and return them."""
    return quarantine_bad_bars(Warehouse(spark, job_folder(spark, "quality")), read_table(spark, root, "stock_prices"))


def compact_price_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the price history without re-deliveries as the price table of a new warehouse, and return it."""
    wh = Warehouse(spark, job_folder(spark, "compacted"))
    return compact_price_table(wh, read_table(spark, root, "stock_prices")).select(*PRICE_COLUMNS, "batch_file")


# ---------------------------------------------------------------- reference SQL

def _landed_table_sql(table: str) -> str:
    cols = DATASET_COLUMNS[table]
    fields = ", ".join(f"fields[{i + 1}] AS {c}" for i, c in enumerate(cols))
    return f"SELECT {fields}, batch_file FROM landed WHERE dataset = '{table}' AND reason IS NULL"


def _desc(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


MERGE_BARS_UPSERT_SQL = f"""
WITH {S.LANDED_RECORDS_CTE},
src AS (SELECT {', '.join(PRICE_COLUMNS)}, batch_file FROM stock_prices UNION ALL {_landed_table_sql('stock_prices')}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY upper(trim(ticker)), substr(process_date, 1, 10)
      ORDER BY create_date DESC NULLS LAST, {S.batch_time_sql('batch_file')} DESC NULLS LAST, {_desc(PRICE_COLUMNS[:8])}, batch_file DESC NULLS LAST) AS rn
  FROM src
)
SELECT substr(process_date, 1, 10) AS process_date, open, high, low, close, adjclose, volume, upper(trim(ticker)) AS ticker,
       create_date, batch_file
FROM r WHERE rn = 1
"""

MERGE_LATEST_STATS_SQL = f"""
WITH {S.LANDED_RECORDS_CTE},
src AS (SELECT {', '.join(STATS_COLUMNS)}, batch_file FROM stats UNION ALL {_landed_table_sql('stats')}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker
      ORDER BY create_date DESC NULLS LAST, {S.batch_time_sql('batch_file')} DESC NULLS LAST,
               {_desc([c for c in STATS_COLUMNS if c not in ('ticker', 'create_date')])}, batch_file DESC NULLS LAST) AS rn
  FROM src
)
SELECT {', '.join(STATS_COLUMNS)}, batch_file FROM r WHERE rn = 1
"""


def _field_sql(c: str) -> str:
    return f"""(CASE WHEN {c} = '' OR regexp_matches({c}, '[,"\\r\\n]') THEN '"' || replace({c}, '"', '""') || '"' ELSE coalesce({c}, '') END)"""


def _export_part(table: str) -> str:
    cols = DATASET_COLUMNS[table]
    newest = f"(SELECT max({S.batch_time_sql('batch_file')}) FROM {table})"
    rows = f"SELECT * FROM {table} WHERE {S.batch_time_sql('batch_file')} = {newest}"
    record = " || ',' || ".join(_field_sql(c) for c in cols)
    return (
        f"SELECT DISTINCT '{table}' AS dataset, batch_file, '{','.join(cols)}' AS record FROM ({rows})\n"
        f"UNION ALL SELECT '{table}', batch_file, {record} FROM ({rows})"
    )


EXPORT_CSV_BATCH_SQL = "\nUNION ALL\n".join(_export_part(t) for t in TABLES)

_FILES_SQL = f"""
files AS (
  SELECT DISTINCT file_path,
    CASE regexp_extract(file_path, '(?:^|/)(stock_prices|stat|tickers_summary)/([^/]+)/[^/]+$', 1)
      WHEN 'stock_prices' THEN 'stock_prices' WHEN 'stat' THEN 'stats' WHEN 'tickers_summary' THEN 'ticker_summary' END AS dataset,
    regexp_extract(file_path, '(?:^|/)(stock_prices|stat|tickers_summary)/([^/]+)/[^/]+$', 2) || '.csv' AS batch_file
  FROM landed_files
),
fb AS (SELECT *, {S.batch_time_sql('batch_file')} AS bt FROM files WHERE dataset IS NOT NULL),
counts AS (
  SELECT file_path, count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM landed GROUP BY file_path
)"""

REFRESH_INCREMENTAL_SQL = f"""
WITH {S.LANDED_RECORDS_CTE}, {_FILES_SQL},
held AS (
  SELECT DISTINCT 'stock_prices' AS dataset, batch_file FROM stock_prices
  UNION SELECT DISTINCT 'stats', batch_file FROM stats
  UNION SELECT DISTINCT 'ticker_summary', batch_file FROM ticker_summary
),
newest AS (
  SELECT max(bt) AS bt FROM (
    SELECT bt FROM fb WHERE dataset = 'ticker_summary'
    UNION ALL SELECT {S.batch_time_sql('batch_file')} FROM held WHERE dataset = 'ticker_summary')
),
a AS (
  SELECT fb.*, CASE WHEN h.batch_file IS NOT NULL THEN 'skipped'
                    WHEN fb.dataset IN ('stock_prices', 'stats') THEN 'appended'
                    WHEN fb.bt = (SELECT bt FROM newest) THEN 'replaced' ELSE 'skipped' END AS action
  FROM fb LEFT JOIN held h ON h.dataset = fb.dataset AND h.batch_file = fb.batch_file
)
SELECT a.file_path, a.dataset, a.batch_file, a.action,
       CAST(CASE WHEN a.action <> 'skipped' THEN coalesce(c.accepted, 0) ELSE 0 END AS BIGINT) AS rows_loaded,
       CAST(CASE WHEN a.action <> 'skipped' THEN coalesce(c.rejected, 0) ELSE 0 END AS BIGINT) AS rows_rejected
FROM a LEFT JOIN counts c USING (file_path)
"""

FULL_REBUILD_SQL = f"""
WITH {S.LANDED_RECORDS_CTE}, {_FILES_SQL},
newest AS (SELECT dataset, arg_max(batch_file, (bt, batch_file)) AS batch_file FROM fb GROUP BY dataset)
SELECT fb.dataset, fb.batch_file, CAST(sum(coalesce(c.accepted, 0)) AS BIGINT) AS rows_loaded,
       CAST(sum(coalesce(c.rejected, 0)) AS BIGINT) AS rows_rejected
FROM fb JOIN newest n ON n.dataset = fb.dataset AND n.batch_file = fb.batch_file
LEFT JOIN counts c ON c.file_path = fb.file_path
GROUP BY fb.dataset, fb.batch_file
"""


# ---------------------------------------------------------------- warehouse maintenance


def quarantine_bad_bars(wh: Warehouse, prices: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """Append every price row with a quality problem, with its problem codes, to ``bar_quarantine``.

    The rows are those of ``prices``, by default of the warehouse's price table.
    """
    from tickerlake.plans.history import bar_quality_check

    run_id = run_id or uuid.uuid4().hex[:12]
    wh.append("bar_quarantine", bar_quality_check(wh.read("stock_prices") if prices is None else prices), run_id)
    return wh.read_load("bar_quarantine", run_id)


def compact_price_table(wh: Warehouse, prices: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """Rewrite ``stock_prices``, or ``prices`` in its place, without re-deliveries as a new generation; readers switch to it.

    The compacted rows become the only load of a new generation, published
    in one rename, so readers see either the old or the new table.
    """
    from tickerlake.plans.history import compact_price_history

    run_id = run_id or uuid.uuid4().hex[:12]
    compacted = _materialize(wh, "compacted_prices", compact_price_history(wh.read("stock_prices") if prices is None else prices), run_id)
    wh.start_generation("stock_prices", conform(compacted, "stock_prices"), f"compacted-{run_id}")
    return wh.read("stock_prices")


def refresh_company_history(wh: Warehouse, snapshot: DataFrame | None = None) -> DataFrame:
    """Bring the type-2 company history (``company_history``) up to date, as a new version.

    With a ``snapshot`` newer than every version start, the history advances
    incrementally (one join of the open versions with the snapshot). Without
    one, or when a snapshot arrives out of order, the history is recomputed
    from the snapshot log, which holds one row per company and snapshot.
    """
    from tickerlake.plans.history import HISTORY_COLUMNS, advance_company_history, company_history_versions

    current = wh.read_snapshot("company_history", _COMPANY_HISTORY_SCHEMA)
    if snapshot is not None and wh.versions("company_history"):
        newest_start = current.select(F.max("valid_from")).first()[0]
        t = snapshot.select(F.max(batch_time("batch_file"))).first()[0]
        if newest_start is None or (t is not None and t > newest_start):
            v = wh.replace("company_history", advance_company_history(current, snapshot).select(*HISTORY_COLUMNS))
            return wh.spark.read.parquet(f"{wh.path('company_history')}/version={v:06d}")
    log = wh.read_history("company_snapshots", table_schema("ticker_summary"))
    v = wh.replace("company_history", company_history_versions(log).select(*HISTORY_COLUMNS))
    return wh.spark.read.parquet(f"{wh.path('company_history')}/version={v:06d}")


def log_company_snapshot(wh: Warehouse, snapshot: DataFrame, load_id: str) -> None:
    """Keep every installed company snapshot in the ``company_snapshots`` log (one load per batch)."""
    wh.append("company_snapshots", conform(snapshot, "ticker_summary"), load_id)
