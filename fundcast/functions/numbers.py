"""Number parsing, rounding and printing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundcast.functions.text import strip_edge_space

# An optionally signed decimal number without grouping or exponent ("-123.45").
PLAIN_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
# The same, also allowing an exponent ("1e3", "-2.5E-2").
DECIMAL_WITH_EXPONENT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_plain_decimal(text: Column) -> Column:
    """Double from a plain signed decimal text; NA, blanks and separators give null.

    The pattern guard matters: a bare cast would also accept ``1d``, ``inf`` or
    ``NaN``.
    """
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def clean_number(text: Column) -> Column:
    """Spreadsheet amount: drop every comma, trim, then read a decimal number.

    Empty or absent cells are null. Accounting forms such as ``$5``, ``(5)`` or
    ``-`` are not numbers and give null; ``1.234,56`` loses its comma and reads
    as 1.23456, as the sheet tool's own export does.
    """
    cleaned = strip_edge_space(F.regexp_replace(text, ",", ""))
    return F.when(cleaned.rlike(DECIMAL_WITH_EXPONENT_PATTERN), cleaned.try_cast("double"))


def format_amount(x: Column, width: int = 15) -> Column:
    """Whole-unit amount with thousands separators, right-aligned to ``width``.

    Rounds half to even; values wider than ``width`` are not cut.
    """
    text = F.format_number(F.bround(x, 0), 0)
    return F.when(x.isNotNull(), F.format_string(f"%{width}s", text))
