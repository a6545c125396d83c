"""The CSV landing area: physical lines to records, fields and rejects.

Landed files are header-first CSV (comma separated, double-quote quoting,
doubled quotes inside quotes). A quoted field may hold a newline, so a record
can span lines. The parser works on a table of lines (file_path, line_no,
line), either read from the landing folder, where large files are read in parts
by many tasks, or given as a table:

1. strip one trailing CR from each line and count its quote characters;
2. a line starts a record when the number of quotes before it in the file is
   even; that parity is a running sum per file, computed in blocks of lines
   (a running sum inside each block, then a prefix over the few blocks of a
   file) so no single task has to scan a whole large file;
3. lines are grouped by the line number of their record's first line and
   joined with LF; the record is split into fields with a regular expression.

A record whose quotes never close (odd total) runs to the end of its file and
is rejected as 'unterminated_quote'; one of the wrong width is rejected as
'too_many_fields' or 'too_few_fields'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.plans.sqlparts import LANDED_RECORDS_CTE
from tickerlake.schemas import LANDING_DATASETS
from tickerlake.sources.tables import read_table, stored

# One CSV field after a comma: a quoted part (with doubled quotes), if there is one, and whatever follows up to the
# next comma. The possessive quantifiers never step back, so a field of any length needs no stack.
FIELD = r',((?:"[^"]*+(?:""[^"]*+)*+")?+[^,]*+)'
QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*+)$'
# The landing path: <prefix>/<batch label>/<part file>, possibly under a root folder.
LANDED_PATH = r"(?:^|/)(stock_prices|stat|tickers_summary)/([^/]+)/[^/]+$"
BLOCK_LINES = 1 << 16

EXPECTED_WIDTH = {prefix: len(cols) for prefix, (_, cols) in LANDING_DATASETS.items()}
TABLE_OF_PREFIX = {prefix: table for prefix, (table, _) in LANDING_DATASETS.items()}


def landed_path(path: Column) -> Column:
    """A scanned file's path relative to its landing folder: ``<prefix>/<batch>/<file>``."""
    # paths from a scan are URIs: undo their percent-encoding ('+' stays '+')
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, r"^.*?/((stock_prices|stat|tickers_summary)/[^/]+/[^/]+)$", "$1")


def scanned_lines(files: DataFrame) -> DataFrame:
    """``value``, one line, with its file and the byte at which the scanned part of that file begins.

    ``files`` is a text scan, batch or stream. Spark cuts large files into parts, each for a task of its own.
    """
    return files.select(
        landed_path(F.col("_metadata.file_path")).alias("file_path"), F.col("_metadata.file_block_start").alias("part"), "value"
    )


def numbered_lines(scanned: DataFrame) -> DataFrame:
    """(file_path, line_no, line) of ``scanned_lines``.

    Each part of a file counts its own lines; the parts before it, one row
    each, tell where to go on. The lines are stored first, as a scan that is
    repeated may cut the files elsewhere.
    """
    rows = stored(scanned.withColumn("at", F.monotonically_increasing_id()), "landed-lines")
    parts = rows.groupBy("file_path", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file_path", "part", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("shift"))
    line_no = (F.col("at") - F.col("shift") + 1).cast("int").alias("line_no")
    return rows.join(parts, ["file_path", "part"]).select("file_path", line_no, F.col("value").alias("line"))


class LandingFolder:
    """The CSV files that have landed in a folder, as ``<prefix>/<batch>/<file>``.

    Listing them reads none of their text, and only the batches asked for are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def files(self) -> DataFrame:
        """``file_path`` of every landed file."""
        listed = self.spark.read.format("binaryFile").load(f"{self.folder}/*/*/*.csv")
        return listed.select(landed_path(F.col("path")).alias("file_path"))

    def lines(self, files: DataFrame) -> DataFrame:
        """(file_path, line_no, line) of the files whose ``file_path`` is in ``files``."""
        batches = files.select(F.regexp_extract("file_path", "^(.*)/", 1).alias("batch")).distinct().collect()
        if not batches:
            return self.spark.createDataFrame([], "file_path string, line_no int, line string")
        scan = self.spark.read.text([f"{self.folder}/{b.batch}/*.csv" for b in batches], lineSep="\n")
        return numbered_lines(scanned_lines(scan).join(files.select("file_path"), "file_path", "left_semi"))


class LandedTable:
    """Landed files that are given as a table of lines (file_path, line_no, line)."""

    def __init__(self, lines: DataFrame):
        self.table = lines

    def files(self) -> DataFrame:
        return self.table.select("file_path").distinct()

    def lines(self, files: DataFrame) -> DataFrame:
        return self.table.join(files.select("file_path"), "file_path", "left_semi")


def landing_source(landed: DataFrame | LandingFolder) -> LandedTable | LandingFolder:
    return LandedTable(landed) if isinstance(landed, DataFrame) else landed


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, line_no, line) of every landed CSV file under ``folder``."""
    source = LandingFolder(spark, folder)
    return source.lines(source.files())


def _quotes(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))


def records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Group physical lines into CSV records.

    Returns file_path, line_no (first line of the record), record (lines
    joined with LF), unterminated (quotes never closed) and is_header.

    Lines are cut into blocks of ``block_lines``. Within a block, a running
    sum gives the quotes before each line; per block, one aggregate keeps the
    quote total and the last line that would start a record if the quotes
    before the block were even, and if they were odd. A window over the
    blocks of a file (one row per block) then fixes the real parity and the
    record start carried into each block, so no task scans a whole file.
    """
    l = lines.select(
        "file_path",
        "line_no",
        F.regexp_replace("line", "\r$", "").alias("text"),
    ).withColumn("q", _quotes(F.col("text"))).withColumn("block", F.floor(F.col("line_no") / block_lines))
    w = Window.partitionBy("file_path", "block").orderBy("line_no")
    l = l.withColumn("lb", F.coalesce(F.sum("q").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    blocks = l.groupBy("file_path", "block").agg(
        F.sum("q").alias("bq"),
        F.max(F.when(F.col("lb") % 2 == 0, F.col("line_no"))).alias("last_even"),
        F.max(F.when(F.col("lb") % 2 == 1, F.col("line_no"))).alias("last_odd"),
        F.min("line_no").alias("first_line"),
    )
    wb = Window.partitionBy("file_path").orderBy("block")
    blocks = blocks.select(
        "file_path",
        "block",
        F.coalesce(F.sum("bq").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_block"),
        F.min("first_line").over(Window.partitionBy("file_path")).alias("file_first_line"),
        "last_even",
        "last_odd",
    )
    blocks = blocks.withColumn(
        "last_start", F.when(F.col("before_block") % 2 == 0, F.col("last_even")).otherwise(F.col("last_odd"))
    ).withColumn("carry", F.max("last_start").over(wb.rowsBetween(Window.unboundedPreceding, -1)))

    l = l.join(blocks.select("file_path", "block", "before_block", "file_first_line", "carry"), ["file_path", "block"])
    starts = (F.col("before_block") + F.col("lb")) % 2 == 0
    rec_in_block = F.max(F.when(starts, F.col("line_no"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    l = l.withColumn("rec", F.coalesce(rec_in_block, F.col("carry")))

    g = l.groupBy("file_path", "rec").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
        F.sum("q").alias("rq"),
        F.min("file_first_line").alias("file_first_line"),
    )
    return g.select(
        "file_path",
        F.col("rec").cast("int").alias("line_no"),
        F.array_join(F.col("parts.text"), "\n").alias("record"),
        ((F.col("rq") % 2) == 1).alias("unterminated"),
        (F.col("rec") == F.col("file_first_line")).alias("is_header"),
    )


def unquote(field: Column) -> Column:
    """A raw CSV field to its value: outer quotes removed, doubled quotes undone, text behind them kept, empty as NULL."""
    inner = F.replace(F.regexp_extract(field, QUOTED, 1), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED, 2))).otherwise(field)
    return F.when(value != "", value)


def raw_fields(record: Column) -> Column:
    """The record's fields as written (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)


def split_fields(record: Column) -> Column:
    """The record's fields as array<string>, unquoted."""
    return F.transform(raw_fields(record), unquote)


def parsed_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Data records of every landed file with dataset, batch_file, fields and a reject reason (NULL if accepted)."""
    r = records(lines, block_lines).where(~F.col("is_header") & (F.col("record") != ""))
    prefix = F.regexp_extract("file_path", LANDED_PATH, 1)
    width = F.coalesce(*[F.when(prefix == p, F.lit(n)) for p, n in EXPECTED_WIDTH.items()])
    table = F.coalesce(*[F.when(prefix == p, F.lit(t)) for p, t in TABLE_OF_PREFIX.items()])
    raw = F.when(~F.col("unterminated"), raw_fields(F.col("record")))
    r = r.select(
        "file_path",
        "line_no",
        "record",
        table.alias("dataset"),
        F.concat(F.regexp_extract("file_path", LANDED_PATH, 2), F.lit(".csv")).alias("batch_file"),
        raw.alias("raw_fields"),
        "unterminated",
        width.alias("width"),
    )
    n = F.size("raw_fields")
    reason = (
        F.when(F.col("unterminated"), F.lit("unterminated_quote"))
        .when(n > F.col("width"), F.lit("too_many_fields"))
        .when(n < F.col("width"), F.lit("too_few_fields"))
    )
    # unquoted fields; pruned away by Catalyst wherever only selected fields are used
    fields = F.transform("raw_fields", unquote)
    return r.withColumn("reason", reason).withColumn("fields", fields).where(F.col("dataset").isNotNull())


def landing_rejects(lines: DataFrame) -> DataFrame:
    """Landed records that cannot be loaded, with the reason."""
    p = parsed_records(lines).where(F.col("reason").isNotNull())
    return p.select("file_path", "line_no", "reason", "record")


def accepted_rows(parsed: DataFrame, dataset: str) -> DataFrame:
    """Accepted records of one dataset as its text columns, with batch_file, file_path and line_no."""
    _, cols = next(v for v in LANDING_DATASETS.values() if v[0] == dataset)
    mine = parsed.where((F.col("dataset") == dataset) & F.col("reason").isNull())
    return mine.select(*[unquote(F.col("raw_fields")[i]).alias(c) for i, c in enumerate(cols)], "batch_file", "file_path", "line_no")


def landing_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return landing_rejects(read_table(spark, root, "landed_files"))


LANDING_REJECTS_SQL = f"WITH {LANDED_RECORDS_CTE}\nSELECT file_path, line_no, reason, record FROM landed WHERE reason IS NOT NULL"

QUARANTINE_TABLE_SQL = f"""
WITH {LANDED_RECORDS_CTE}
SELECT dataset, batch_file, file_path, line_no, reason, record FROM landed WHERE reason IS NOT NULL
"""
