"""Typed reads of text columns, written with built-in functions only.

All of these stay inside whole-stage code generation; none calls Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Abbreviated amount suffixes and their multipliers, tested in this order;
# matching is case-sensitive and only the first suffix present applies.
AMOUNT_SUFFIXES = (("B", 10**9), ("T", 10**12))
# A number without exponent that has a digit other than 0 behind its point.
FRACTION = r"^[^eE]*\.[0-9]*[1-9][^eE]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c, precision: int = 38, scale: int = 8) -> Column:
    """Trimmed text as decimal(precision, scale), rounded half up.

    NULL unless the text is a plain number that fits; 'N/A', 'NaN',
    '1,234.5', '-', '' and NULL all give NULL.
    """
    t = F.trim(_col(c))
    # Only ASCII sign, digit, point and exponent characters may appear; the
    # decimal cast itself enforces the number grammar (PLAIN_NUMBER) on them.
    # Checking the character set with translate avoids a regex per value.
    ascii_number = (F.translate(t, "0123456789+-.eE", "") == "") & (t != "")
    return F.when(ascii_number, t.try_cast(f"decimal({precision},{scale})"))


def is_whole(c) -> Column:
    """Is the number in this text whole? Decimals that parse_decimal rounds away count too."""
    value = parse_decimal(c)
    return (value == F.floor(value)) & ~F.trim(_col(c)).rlike(FRACTION)


def expand_amount(c, suffixes=AMOUNT_SUFFIXES) -> Column:
    """Expand an abbreviated amount such as '2.35T' or '450.12B' to decimal(38,8).

    The first suffix contained anywhere in the text wins; every occurrence of it
    is removed and the rest is parsed as a plain number, then scaled. Text
    without any suffix (including '950M' or '123') gives NULL.
    """
    c = _col(c)
    out = None
    for suffix, factor in suffixes:
        scaled = F.try_multiply(
            parse_decimal(F.replace(c, F.lit(suffix), F.lit(""))),
            F.lit(Decimal(factor)).cast(f"decimal({len(str(factor))},0)"),
        ).try_cast("decimal(38,8)")
        cond = c.contains(suffix)
        out = F.when(cond, scaled) if out is None else out.when(cond, scaled)
    return out


def sanitize_label(c) -> Column:
    """Provider label to a column-like name: '(', ')' and space become '_', '/' becomes '_over_'."""
    return F.replace(F.translate(_col(c), "() ", "___"), F.lit("/"), F.lit("_over_"))


def label_to_column(c) -> Column:
    """Provider label to a schema column name.

    Sanitize, collapse runs of '_', trim '_' at both ends and lower-case, so
    'Market Cap (intraday) 5' maps to market_cap_intraday_5.
    """
    collapsed = F.regexp_replace(sanitize_label(c), "_+", "_")
    return F.lower(F.regexp_replace(collapsed, "^_|_$", ""))


_BATCH_TIME = r"\d{4}-\d{2}-\d{2} +\d{2} \d{2} \d{2}"


def batch_time(c) -> Column:
    """The UTC batch time in a landed file name such as 'stock_prices 2024-12-19  21 03 24.csv'."""
    found = F.regexp_extract(_col(c), _BATCH_TIME, 0)
    text = F.regexp_replace(found, " +", " ")
    return F.when(found != "", parse_utc_timestamp(text, "yyyy-MM-dd HH mm ss"))


def code_list(checks) -> Column:
    """array<string> of the codes whose condition holds, sorted; NULL conditions count as false.

    Built with concat_ws and split rather than a lambda, so it stays inside
    generated code together with the conditions.
    """
    ordered = sorted(checks, key=lambda x: x[0])
    joined = F.concat_ws(",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in ordered])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def parse_utc_timestamp(c, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """Text in ``pattern`` read as a UTC instant, whatever the session time zone; NULL if it does not parse."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(pattern + " Z"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def parse_mdy_date(c) -> Column:
    """Month/day/year text with one- or two-digit month and day and a four-digit year; NULL if not a real date."""
    c = _col(c)
    iso = F.format_string(
        "%s-%02d-%02d",
        F.regexp_extract(c, _MDY, 3),
        F.regexp_extract(c, _MDY, 1).cast("int"),
        F.regexp_extract(c, _MDY, 2).cast("int"),
    )
    return F.when(c.rlike(_MDY), F.try_to_date(iso, "yyyy-MM-dd"))
