"""Funding-sheet parsing, validation and sync."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fundcast.plans import sheet as sheet_plans
from fundcast.sources import sheets, tables

# Made-up sheet export: preamble of holiday markers, header, padded and quoted
# cells, an empty line, a commas-only line and a comment holding a line break.
SAMPLE = (
    ",,holiday,,\n,,CO,,\nDate/Platform,Total,Bamboo CO,Wise,Comment\n"
    ' 2026-02-02 ,"1,234.50", 1000 ,,ok\n\n2/3/2026,-7,$5,1e3,"two\nlines"\n,,,,\n2026-02-05,"1.234,56",1d,Infinity,\n'
)
EXPECTED = [
    ("2026-02-02", 1234.5, 1000.0, None),
    ("2/3/2026", -7.0, None, 1000.0),
    (None, None, None, None),
    ("2026-02-05", 1.23456, None, None),
]


def exports(spark, named_contents):
    rows = [(name, dt.datetime(2026, 1, 1) + dt.timedelta(hours=i), text) for i, (name, text) in enumerate(named_contents)]
    return spark.createDataFrame(rows, "file_name string, exported_at timestamp, content string")


def brute_force_parse(content: str):
    """Plain character-by-character parser: preamble cut on LF, records on the file's line end."""
    body = "\n".join(content.split("\n")[2:])
    nl = "\r\n" if "\r\n" in body else "\n"
    records, fields, field, i, n = [], [], "", 0, len(body)
    at_field_start, quoted, raw_len = True, False, 0
    open_quote = False
    while i < n:
        if quoted:
            if body[i] == '"':
                if i + 1 < n and body[i + 1] == '"':
                    field += '"'
                    i += 2
                    continue
                quoted = False
                i += 1
                continue
            field += body[i]
            i += 1
            continue
        if at_field_start and body[i] == '"':
            quoted, at_field_start = True, False
            raw_len += 1
            i += 1
            continue
        if body.startswith(nl, i):
            if raw_len or fields:
                fields.append(field)
                records.append((fields, False))
            fields, field, at_field_start, raw_len = [], "", True, 0
            i += len(nl)
            continue
        if body[i] == ",":
            fields.append(field)
            field, at_field_start = "", True
            raw_len += 1
            i += 1
            continue
        field += body[i]
        at_field_start = False
        raw_len += 1
        i += 1
    if quoted:
        open_quote = True
    if raw_len or fields or open_quote:
        fields.append(field)
        records.append((fields, open_quote))
    if not records:
        return True, None, None, [], []
    header = records[0][0]
    for no, (flds, is_open) in enumerate(records[1:], start=1):
        if is_open:
            return False, "open_quote", no, header, []
        if len(flds) != len(header):
            return False, "field_count", no, header, []
    return True, None, None, header, [r[0] for r in records[1:]]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_sample_rows(spark, line_end):
    parsed = sheets.parsed_exports(exports(spark, [("sample.csv", SAMPLE.replace("\n", line_end))]))
    assert sheets.validation(parsed).first()["valid"]
    rows = sheets.clean_rows(sheets.records(parsed)).orderBy("record_no").collect()
    got = [(r["date"], r["total"], r["bamboo_co"], r["wise"]) for r in rows]
    assert got == EXPECTED
    assert all(r["zinli"] is None and r["depayments_pix"] is None for r in rows)


def test_invalid_exports(spark):
    short = SAMPLE.replace(",,,,\n", ",,,\n")
    long = SAMPLE.replace(",,,,\n", ",,,,,,\n")
    unclosed = SAMPLE + '2026-02-06,"5,1,2,3\n'
    parsed = sheets.parsed_exports(exports(spark, [("short", short), ("long", long), ("open", unclosed)]))
    got = {r["file_name"]: (r["valid"], r["error"], r["error_record"]) for r in sheets.validation(parsed).collect()}
    assert got == {"short": (False, "field_count", 3), "long": (False, "field_count", 3), "open": (False, "open_quote", 5)}
    assert sheets.records(parsed).count() == 0


def test_repeated_header_keeps_last(spark):
    text = "a\nb\nTotal,Total,Bamboo CO\n1,2,3\n"
    recs = sheets.records(sheets.parsed_exports(exports(spark, [("dup", text)]))).first()
    assert recs["cells"] == {"Total": "2", "Bamboo CO": "3"}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_brute_force_parser(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = tables.sheet_export(spark, data_dir)
    parsed = sheets.parsed_exports(raw)
    verdicts = {r["file_name"]: (r["valid"], r["error"], r["error_record"]) for r in sheets.validation(parsed).collect()}
    cells = {}
    for r in sheets.records(parsed).collect():
        cells.setdefault(r["file_name"], {})[r["record_no"]] = r["cells"]
    for row in raw.collect():
        valid, error, record, header, records = brute_force_parse(row["content"])
        assert verdicts[row["file_name"]] == (valid, error, record), row["file_name"]
        if valid:
            mine = cells.get(row["file_name"], {})
            assert len(mine) == len(records)
            for no, fields in enumerate(records, start=1):
                assert mine[no] == dict(zip(header, fields))


def test_sync_keeps_target_on_bad_export(spark, tmp_path):
    target = str(tmp_path / "target")
    good = exports(spark, [("good.csv", SAMPLE)])
    result = sheet_plans.sync_sheet(good, target)
    assert result.success and result.inserted == 4
    first = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert [r[0] for r in first] == [1, 2, 3, 4]
    bad = exports(spark, [("good.csv", SAMPLE), ("newer.csv", SAMPLE.replace(",,,,\n", ",,,\n"))])
    result = sheet_plans.sync_sheet(bad, target)
    assert not result.success and result.inserted == 0 and "field_count at record 3" in result.error
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == first


def test_sync_replaces_id_zero_row(spark, tmp_path):
    target = str(tmp_path / "target")
    spark.createDataFrame([(0, "old")], "id bigint, date string").write.parquet(target)
    sheet_plans.sync_sheet(exports(spark, [("good.csv", SAMPLE)]), target)
    assert 0 not in [r["id"] for r in spark.read.parquet(target).collect()]


def test_export_csv_round_trip(spark, sf0001, tmp_path):
    """The CSV reader gives the same typed rows as the stored export table."""
    from fundcast.plans import country
    from fundcast.sources import ledger as ledger_source

    stored = tables.cashout_export(spark, sf0001)
    path = str(tmp_path / "export_csv")
    (stored.write.option("header", True).option("nullValue", "\u0000").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    again = ledger_source.typed_export(ledger_source.read_export_csv(spark, path))
    want = sorted(map(tuple, country.ledger_csv_scan(spark, sf0001).collect()), key=repr)
    got = sorted(map(tuple, again.collect()), key=repr)
    assert got == want


def test_header_only_and_truncated_exports(spark, tmp_path):
    header_only = "a,b\nc,d\nDate/Platform,Total\n"
    truncated = "only one line"
    parsed = sheets.parsed_exports(exports(spark, [("header_only", header_only), ("truncated", truncated)]))
    got = {r["file_name"]: r["valid"] for r in sheets.validation(parsed).collect()}
    assert got == {"header_only": True, "truncated": True}
    assert sheets.records(parsed).count() == 0
    target = str(tmp_path / "target")
    spark.createDataFrame([(1, "2026-01-01")], "id bigint, date string").write.parquet(target)
    result = sheet_plans.sync_sheet(exports(spark, [("header_only", header_only)]), target)
    assert result.success and result.inserted == 0
    assert spark.read.parquet(target).count() == 0


def test_text_around_quotes_stays(spark):
    """Made-up cells: text after a closing quote, a quote inside plain text, and quotes left open."""
    lines = ["x", "y", "a,b", '"Feb 2" revised,5" note', '"say ""hi""","1,2"', '"p\nq",""', "", "u,v"]
    rows = [("plain", "\n".join(lines)), ("crlf", "x\ny\n" + "\r\n".join(lines[2:])), ("open", "x\ny\na,b\n1,2\n\"3,4\n5,6"), ("open2", 'x\ny\na,b\n1,"2""')]
    exports = spark.createDataFrame([(n, None, t) for n, t in rows], "file_name string, exported_at timestamp, content string")
    parsed = sheets.parsed_exports(exports)
    verdicts = {r["file_name"]: (r["valid"], r["error"], r["error_record"]) for r in sheets.validation(parsed).collect()}
    assert verdicts == {"plain": (True, None, None), "crlf": (True, None, None), "open": (False, "open_quote", 2), "open2": (False, "open_quote", 1)}
    for name in ("plain", "crlf"):
        cells = [r["cells"] for r in sheets.records(parsed).where(f"file_name = '{name}'").orderBy("record_no").collect()]
        assert [(c["a"], c["b"]) for c in cells] == [("Feb 2 revised", '5" note'), ('say "hi"', "1,2"), ("p\nq", ""), ("u", "v")]
