"""Funding-sheet exports: split, validate and clean spreadsheet CSV downloads.

An export is one text file: two preamble lines (holiday markers), a header line,
then daily rows. Headers differ between files (order, missing or extra columns),
so each file is read by its own header.

Each file is handled inside its own row with array expressions: the text after
the preamble is split into records by a quote-aware pattern (a quoted field may
hold commas, doubled quotes and line breaks; empty lines are skipped), records
into fields, and the first failing record is found without exploding the file.
Work therefore scales with the number of files and never shuffles for
validation; each file has to fit in one task, which a spreadsheet always does.

Record separators follow the file: CRLF when the file holds one, LF otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.functions import clean_number, clean_text
from fundcast.sources.schemas import SHEET_COLUMNS

# Everything after the first two LF-terminated lines.
PREAMBLE_PATTERN = r"(?s)^[^\n]*\n[^\n]*\n(.*)$"
# A field that begins with a quote ends with the next single one; text after that, and quotes
# elsewhere, are ordinary text. An open quote runs to the end of the file (and is an error).
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# One record: fields up to a line end; empty lines are skipped.
FIELD_LF = rf'(?:{QUOTED}(?:"[^,\n]*+|\z)|(?!")[^,\n]*+)'
RECORD_PATTERN_LF = rf"(?!\n|\z){FIELD_LF}(?:,{FIELD_LF})*+"
PLAIN_CRLF = r"[^,\r\n]*+(?:(?:\r(?!\n)|(?<!\r)\n)[^,\r\n]*+)*+"
FIELD_CRLF = rf'(?:{QUOTED}(?:"{PLAIN_CRLF}|\z)|(?!"){PLAIN_CRLF})'
RECORD_PATTERN_CRLF = rf"(?!\r\n|(?<=\r)\n|\z){FIELD_CRLF}(?:,{FIELD_CRLF})*+"
FIELD_PATTERN = rf'(?<=^|,)(?:{QUOTED}(?:"[^,]*+|\z)|(?!")[^,]*+)'
CLOSED_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"([^,]*+)\z'


def body_text(content: Column) -> Column:
    """The export without its two preamble lines (fewer than two lines: empty)."""
    return F.regexp_extract(content, PREAMBLE_PATTERN, 1)


def split_records(body: Column) -> Column:
    crlf = body.contains("\r\n")
    return F.when(crlf, F.regexp_extract_all(body, F.lit(RECORD_PATTERN_CRLF), 0)).otherwise(
        F.regexp_extract_all(body, F.lit(RECORD_PATTERN_LF), 0)
    )


def split_fields(record: Column) -> Column:
    return F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 0)


def unquote(field: Column) -> Column:
    """Field text with enclosing quotes removed and doubled quotes undone."""
    inner = F.replace(F.regexp_extract(field, CLOSED_PATTERN, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, CLOSED_PATTERN, 2))).otherwise(field)


def has_open_quote(record: Column) -> Column:
    """Whether a field of the record begins with a quote that nothing closes."""
    return F.exists(split_fields(record), lambda f: f.startswith('"') & ~f.rlike(CLOSED_PATTERN))


def parsed_exports(exports: DataFrame) -> DataFrame:
    """Per export: header names, data records, and the first failing record if any."""
    records = split_records(body_text(F.col("content")))
    out = exports.select("file_name", "exported_at", records.alias("_records"))
    out = out.select(
        "file_name",
        "exported_at",
        F.transform(split_fields(F.try_element_at(F.col("_records"), F.lit(1))), unquote).alias("header"),
        F.coalesce(has_open_quote(F.try_element_at(F.col("_records"), F.lit(1))), F.lit(False)).alias("_header_open"),
        F.when(F.size("_records") > 1, F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(1))))
        .otherwise(F.array().cast("array<string>"))
        .alias("records"),
    )
    width = F.size("header")
    checks = F.transform(
        "records",
        lambda r, i: F.struct(
            (i + 1).cast("int").alias("record_no"),
            F.when(has_open_quote(r), F.lit("open_quote"))
            .when(F.size(split_fields(r)) != width, F.lit("field_count"))
            .alias("error"),
        ),
    )
    first = F.try_element_at(F.filter(checks, lambda c: c["error"].isNotNull()), F.lit(1))
    out = out.withColumn("_first", first)
    error = F.when(F.col("_header_open"), F.lit("open_quote")).otherwise(F.col("_first.error"))
    error_record = F.when(F.col("_header_open"), F.lit(0)).otherwise(F.col("_first.record_no"))
    return out.select(
        "file_name",
        "exported_at",
        "header",
        "records",
        error.isNull().alias("valid"),
        error.alias("error"),
        error_record.cast("int").alias("error_record"),
    )


def validation(parsed: DataFrame) -> DataFrame:
    """One row per export: whether it parses and its first error."""
    return parsed.select("file_name", "valid", "error", "error_record")


def records(parsed: DataFrame) -> DataFrame:
    """One row per record of each valid export, cells keyed by that file's header.

    A repeated header name keeps its last field, as a header-keyed parser does.
    """
    valid = parsed.where("valid")
    exploded = valid.select("file_name", "exported_at", "header", F.posexplode("records").alias("_pos", "_record"))
    fields = F.transform(split_fields(F.col("_record")), unquote)
    pairs = F.zip_with("header", fields, lambda h, v: F.struct(h.alias("key"), v.alias("value")))
    last_only = F.filter(
        pairs,
        lambda p, i: ~F.array_contains(F.slice(F.col("header"), i + 2, F.greatest(F.size("header"), F.lit(1))), p["key"]),
    )
    return exploded.select(
        "file_name",
        "exported_at",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        F.map_from_entries(last_only).alias("cells"),
    )


def clean_rows(recs: DataFrame) -> DataFrame:
    """Typed sheet rows: text date and the 26 amounts, looked up by exact header."""
    cells = F.col("cells")
    date_header, date_col = SHEET_COLUMNS[0]
    typed = [clean_text(F.try_element_at(cells, F.lit(date_header))).alias(date_col)]
    typed += [clean_number(F.try_element_at(cells, F.lit(h))).alias(c) for h, c in SHEET_COLUMNS[1:]]
    return recs.select("file_name", "exported_at", "record_no", *typed)


def newest(exports: DataFrame) -> DataFrame:
    """The export with the latest ``exported_at`` (ties: greatest file name)."""
    return exports.orderBy(F.col("exported_at").desc(), F.col("file_name").desc()).limit(1)
