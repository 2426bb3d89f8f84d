"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at the edges of spreadsheet cells: ASCII space and controls
# plus the Unicode spaces a browser's trim() removes (NBSP, en/em spaces, BOM, ...).
EDGE_SPACE_CLASS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
EDGE_SPACE_PATTERN = rf"^{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+$"

# Characters a workbook sheet name may not hold: slashes become '-', the rest go.
SHEET_NAME_MAX = 31
SHEET_NAME_FROM = "/\\*?[]"
SHEET_NAME_TO = "--"


def strip_edge_space(text: Column) -> Column:
    """Trim white space at both ends, including tabs, CR and non-breaking spaces."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def clean_text(text: Column) -> Column:
    """Trimmed text, with empty or absent values as null."""
    return F.nullif(strip_edge_space(text), F.lit(""))


def section_label(name: Column) -> Column:
    """Workbook-safe label: cut to 31 characters first, then drop forbidden ones."""
    return F.translate(F.substring(name, 1, SHEET_NAME_MAX), SHEET_NAME_FROM, SHEET_NAME_TO)


def _accented_letters() -> tuple[str, str]:
    """All letters that Unicode composes from a base letter and marks, and those base letters."""
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))) for c in range(0xC0, 0xFFFF) if unicodedata.category(chr(c))[0] == "L"]
    accented = [(c, base[0]) for c, base in pairs if len(base) > 1 and all(unicodedata.category(m) == "Mn" for m in base[1:])]
    return "".join(c for c, _ in accented), "".join(base for _, base in accented)


def unaccented(text: Column) -> Column:
    """Trimmed upper-case text without accents, whether they are composed with their letter or follow it."""
    return F.upper(F.regexp_replace(F.translate(strip_edge_space(text), *_accented_letters()), r"\p{Mn}+", ""))
