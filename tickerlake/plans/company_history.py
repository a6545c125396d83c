"""The type-2 history of company attributes, kept current as snapshots land in any order.

A snapshot changes the history only around its own time: between the snapshot
before it and the one after it. ``splice_snapshot`` takes the versions that
hold at these two, puts the new snapshot's between them and joins what is
equal. All others stay as they are, so a late snapshot costs no more than a new
one, and the same snapshot may come again, also with more rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions import batch_time
from tickerlake.operators.snapshots import one_row_per_symbol
from tickerlake.plans import sqlparts as S
from tickerlake.plans.history import HISTORY_COLUMNS, company_history_versions
from tickerlake.plans.ingest import landed_file_list, quarantine
from tickerlake.schemas import COMPANY_ATTRIBUTES, DATASET_COLUMNS
from tickerlake.sources.landing import LandingFolder, accepted_rows, numbered_lines, parsed_records
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming.ingest import landed_file_stream, run_stream

TABLE = "company_versions"
TIMES = "company_snapshot_times"
SCHEMA = "symbol string, " + ", ".join(f"{c} string" for c in COMPANY_ATTRIBUTES) + ", valid_from timestamp, valid_to timestamp, is_current boolean"


def _at(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def splice_snapshot(history: DataFrame, snapshot: DataFrame, at: int, before: int | None, after: int | None) -> DataFrame:
    """``history`` with the company snapshot of the time ``at``, which follows that of ``before`` and precedes that of ``after``.

    Times are in microseconds since 1970; None if there is no such snapshot.
    Of a symbol listed twice, the row with the smallest process_date counts;
    rows without a symbol are left out.
    """
    ends = F.coalesce("valid_to", _at(2**53))

    def holds(time: int | None) -> Column:
        return F.coalesce((F.col("valid_from") <= _at(time)) & (ends > _at(time)), F.lit(False))

    state = F.struct(*COMPANY_ATTRIBUTES).alias("state")
    version = F.struct(state, "valid_from", "valid_to")
    touched = holds(before) | holds(after) | (F.col("valid_from") == _at(at))
    near = history.where(touched).select(
        "symbol", F.when(holds(before), version).alias("p"), F.lit(None).cast(history.select(state).schema["state"].dataType).alias("s"),
        F.when(holds(after), version).alias("n"),
    )
    new = one_row_per_symbol(snapshot.where(F.col("symbol").isNotNull()), by=()).select("symbol", state.alias("s"))
    # One row per symbol: the version before, the attributes now, the version after.
    sides = near.unionByName(new, allowMissingColumns=True).groupBy("symbol").agg(*[F.max(c).alias(c) for c in ("p", "s", "n")])
    p, s, n = F.col("p"), F.col("s"), F.col("n")
    stays = p.isNotNull() & s.isNotNull() & p["state"].eqNullSafe(s)
    lasts = n.isNotNull() & s.isNotNull() & n["state"].eqNullSafe(s)
    until = F.when(lasts, n["valid_to"]).otherwise(_at(after))

    def part(found: Column, values: Column, since: Column, to: Column) -> Column:
        return F.when(found, F.struct(values.alias("state"), since.alias("valid_from"), to.alias("valid_to")))

    parts = F.array_compact(F.array(
        part(p.isNotNull(), p["state"], p["valid_from"], F.when(stays, until).otherwise(_at(at))),
        part(s.isNotNull() & ~stays, s, _at(at), until),
        part(n.isNotNull() & ~lasts, n["state"], _at(after), n["valid_to"]),
    ))
    spliced = sides.select("symbol", F.inline(parts)).select(
        "symbol", "state.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )
    return history.where(~touched).select(HISTORY_COLUMNS).unionByName(spliced.select(HISTORY_COLUMNS))


def start_history(wh: Warehouse, summary: DataFrame) -> None:
    """Begin the history with all snapshots of the table ``summary``, unless it has begun."""
    wh.append(TIMES, summary.select(F.unix_micros(batch_time("batch_file")).alias("at")).distinct(), "start")
    wh.write_version(TABLE, company_history_versions(summary).select(HISTORY_COLUMNS), 1)


def read_company_history(wh: Warehouse) -> DataFrame:
    return wh.read_snapshot(TABLE, SCHEMA)


def add_snapshot(wh: Warehouse, snapshot: DataFrame, at: int) -> None:
    """Bring the history up to date with a snapshot, new or late, as a new version of the table."""
    times = {r.at for r in wh.read_history(TIMES, "at long").distinct().collect()} - {at, None}  # one for each snapshot
    before, after = max((t for t in times if t < at), default=None), min((t for t in times if t > at), default=None)
    wh.replace(TABLE, splice_snapshot(read_company_history(wh), snapshot, at, before, after))
    wh.append(TIMES, wh.spark.range(1).select(F.lit(at).cast("long").alias("at")), f"at-{at}")


def start_company_history(
    spark: SparkSession, wh: Warehouse, landing: str, available_now: bool = True, interval: str | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Stream landed company snapshots into the history table; rejected records go to the quarantine.

    When a part of a batch lands, the whole batch is read again. A batch
    without records is a snapshot without companies. A micro-batch that is
    repeated after a stop gives the same history.
    """
    name, source = "company_history", LandingFolder(spark, landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = f"{name}-b{batch_id:010d}"
        wh.append(f"_jobs/{name}_parsed", parsed_records(lines := numbered_lines(batch)), load)
        quarantine(wh, wh.read_load(f"_jobs/{name}_parsed", load), load)
        landed = landed_file_list(lines).where("batch_time is not null")
        for row in landed.select("batch_file", F.unix_micros("batch_time").alias("at")).distinct().orderBy("at").collect():
            files = landed_file_list(source.files()).where((F.col("dataset") == "ticker_summary") & (F.col("batch_file") == row.batch_file))
            snapshot = accepted_rows(parsed_records(source.lines(files)), "ticker_summary")
            add_snapshot(wh, snapshot.select(DATASET_COLUMNS["ticker_summary"]), row.at)

    stream = landed_file_stream(spark, landing, "ticker_summary", max_files)
    return run_stream(stream, handle, wh, name, "all", available_now, interval)


_ATTRS = ", ".join(COMPANY_ATTRIBUTES)
_FIELDS = ", ".join(f"fields[{i + 1}] AS {c}" for i, c in enumerate(DATASET_COLUMNS["ticker_summary"]))
_LABEL = "regexp_extract(file_path, '(?:^|/)tickers_summary/([^/]+)/[^/]+$', 1)"

STREAM_COMPANY_HISTORY_SQL = f"""
WITH {S.LANDED_RECORDS_CTE},
rows AS (
  SELECT process_date, symbol, {_ATTRS}, {S.batch_time_sql('batch_file')} AS bt FROM ticker_summary
  UNION ALL SELECT * EXCLUDE (batch_file), {S.batch_time_sql('batch_file')} FROM (
    SELECT {_FIELDS}, batch_file FROM landed WHERE dataset = 'ticker_summary' AND reason IS NULL)
),
times AS (SELECT bt FROM rows UNION SELECT {S.batch_time_sql(_LABEL)} FROM landed_files WHERE {_LABEL} <> ''),
seq AS (SELECT bt, row_number() OVER (ORDER BY bt) AS pos, lead(bt) OVER (ORDER BY bt) AS next_bt FROM times WHERE bt IS NOT NULL),
s AS (
  SELECT * FROM rows JOIN seq USING (bt) WHERE symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bt, symbol ORDER BY TRY_CAST(process_date AS DECIMAL(38,0)) ASC NULLS LAST, process_date) = 1
),
t AS (
  SELECT *, CASE WHEN lag(pos) OVER w = pos - 1 AND ({_ATTRS}) IS NOT DISTINCT FROM (lag(({_ATTRS})) OVER w) THEN 0 ELSE 1 END AS starts
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY pos)
),
r AS (SELECT *, sum(starts) OVER (PARTITION BY symbol ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run FROM t)
SELECT symbol, {', '.join(f'arg_min({{c: {c}}}, pos).c AS {c}' for c in COMPANY_ATTRIBUTES)}, min(bt) AS valid_from,
       arg_max({{n: next_bt}}, pos).n AS valid_to, valid_to IS NULL AS is_current
FROM r GROUP BY symbol, run
"""
