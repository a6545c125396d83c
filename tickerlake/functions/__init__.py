"""Column expressions shared by the jobs: number parsing, labels, dates, CSV text."""

from tickerlake.functions.text import (
    batch_time,
    code_list,
    expand_amount,
    is_whole,
    label_to_column,
    parse_decimal,
    parse_mdy_date,
    parse_utc_timestamp,
    sanitize_label,
    utc_date,
)

__all__ = [
    "batch_time",
    "code_list",
    "expand_amount",
    "is_whole",
    "label_to_column",
    "parse_decimal",
    "parse_mdy_date",
    "parse_utc_timestamp",
    "sanitize_label",
    "utc_date",
]
