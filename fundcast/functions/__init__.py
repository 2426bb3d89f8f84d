"""Column expressions used across the planner. None of them is a Python UDF."""

from fundcast.functions.dates import (
    coverage_note,
    days_since_epoch,
    format_date,
    funding_day,
    month_edge_flag,
    parse_export_timestamp,
    weekday_number,
)
from fundcast.functions.numbers import clean_number, format_amount, parse_plain_decimal
from fundcast.functions.text import clean_text, section_label, strip_edge_space, unaccented

__all__ = [
    "clean_number",
    "clean_text",
    "coverage_note",
    "days_since_epoch",
    "format_amount",
    "format_date",
    "funding_day",
    "month_edge_flag",
    "parse_export_timestamp",
    "parse_plain_decimal",
    "section_label",
    "strip_edge_space",
    "unaccented",
    "weekday_number",
]
