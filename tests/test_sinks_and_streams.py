"""Report sink reruns, incremental series merge and the ledger stream."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundcast.plans import funding
from fundcast.sources import schemas
from fundcast.streaming import daily_totals, incremental

REPORT_ROWS = "run_date date, route string, fecha string, dia int, nota string, prediccion double, escenario_alto double"


def report(spark, run_date, routes):
    rows = [(run_date, r, run_date.isoformat(), 0, "", 1.0, 2.0) for r in routes]
    return spark.createDataFrame(rows, REPORT_ROWS)


def test_rerun_replaces_whole_run_date(spark, tmp_path):
    root = str(tmp_path / "reports")
    day1, day2 = dt.date(2026, 2, 16), dt.date(2026, 2, 17)
    funding.publish_report(report(spark, day1, ["a", "b"]), root, day1)
    funding.publish_report(report(spark, day2, ["a"]), root, day2)
    again = funding.publish_report(report(spark, day1, ["c"]), root, day1)
    assert [r["route"] for r in again.collect()] == ["c"]
    assert [p for p in sorted(os.listdir(os.path.join(root, "run_date=2026-02-16"))) if p.startswith("route=")] == ["route=c"]
    assert [r["route"] for r in funding.read_report(spark, root, day2).collect()] == ["a"]


def ledger_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.LEDGER)


def made_up_ledger():
    """Made-up ledger rows: two routes, a late load, a copy and a null amount."""
    t = dt.datetime
    base = [
        # id, wallet, event time, amount, cashout, provider, country, type, flow, currency, memo, loaded
        (1, 10, t(2025, 3, 3, 9), Decimal("-10.00"), "1", "ZAMP", None, "SENT_TO_CRYPTO", None, "USD", None, t(2025, 3, 3, 10)),
        (2, 10, t(2025, 3, 3, 11), Decimal("-5.00"), "1", "ZAMP", None, "SENT_TO_CRYPTO", None, "USD", None, t(2025, 3, 20, 1)),
        (2, 10, t(2025, 3, 3, 11), Decimal("-5.00"), "1", "ZAMP", None, "SENT_TO_CRYPTO", None, "USD", None, t(2025, 3, 20, 1)),
        (3, 11, t(2025, 3, 4, 8), None, "1", "BVNK", None, "SENT_TO_CRYPTO", None, "USD", None, t(2025, 3, 4, 9)),
        (4, 11, t(2025, 3, 4, 8), Decimal("-7.00"), "0", "BVNK", None, "SENT_TO_CRYPTO", None, "USD", None, t(2025, 3, 4, 9)),
        (5, 12, t(2025, 4, 1, 8), Decimal("-2.00"), "1", "BVNK", None, "SENT_TO_CRYPTO", None, "USD", None, t(2025, 4, 1, 9)),
    ]
    return base


def registry(spark):
    return spark.createDataFrame([("zamp", "ZAMP", 1, ["US"]), ("bvnk", "BVNK", 2, ["US", "UK"])], schemas.ROUTE_REGISTRY)


EXPECTED = {
    ("zamp", dt.date(2025, 3, 3)): (Decimal("20.00"), 3),
    ("bvnk", dt.date(2025, 3, 4)): (Decimal("0.00"), 1),
    ("bvnk", dt.date(2025, 4, 1)): (Decimal("2.00"), 1),
}


def test_incremental_merge_is_idempotent(spark, tmp_path):
    ledger = ledger_rows(spark, made_up_ledger())
    table, state = str(tmp_path / "series"), str(tmp_path / "state")
    incremental.build_series_table(spark, ledger, registry(spark), table, state, dt.datetime(2025, 3, 10))
    early = {(r["route"], r["ds"]): r["y"] for r in incremental.read_series_table(spark, table).collect()}
    assert early[("zamp", dt.date(2025, 3, 3))] == Decimal("10.00")
    mark = incremental.merge_new_loads(spark, ledger, registry(spark), table, state)
    assert mark == dt.datetime(2025, 4, 1, 9)
    first = {(r["route"], r["ds"]): r["y"] for r in incremental.read_series_table(spark, table).collect()}
    incremental.merge_new_loads(spark, ledger, registry(spark), table, state)
    second = {(r["route"], r["ds"]): r["y"] for r in incremental.read_series_table(spark, table).collect()}
    assert first == second == {k: v[0] for k, v in EXPECTED.items()}


def test_stream_restart_neither_loses_nor_doubles(spark, tmp_path):
    rows = made_up_ledger()
    landing = tmp_path / "landing"
    checkpoint, totals = str(tmp_path / "ckpt"), str(tmp_path / "totals")
    reg = registry(spark)
    ledger_rows(spark, rows[:3]).write.parquet(str(landing / "part-1"))
    daily_totals.run_daily_totals(spark, str(landing / "*"), reg, checkpoint, totals)
    ledger_rows(spark, rows[3:]).write.parquet(str(landing / "part-2"))
    daily_totals.run_daily_totals(spark, str(landing / "*"), reg, checkpoint, totals)
    daily_totals.run_daily_totals(spark, str(landing / "*"), reg, checkpoint, totals)
    got = {(r["route"], r["ds"]): (r["y"], r["rows"]) for r in daily_totals.read_totals(spark, totals).collect()}
    assert got == EXPECTED


def test_rerun_replaces_the_date_in_sessions_with_dynamic_overwrite(spark, tmp_path):
    root, day = str(tmp_path / "reports"), dt.date(2026, 2, 16)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        funding.publish_report(report(spark, day, ["a", "b"]), root, day)
        again = funding.publish_report(report(spark, day, ["c"]), root, day)
        assert [r["route"] for r in again.collect()] == ["c"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid", "America/Bogota"])
def test_merge_in_any_time_zone_of_the_process(spark, tmp_path, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        times = [("2025-03-03 09:00", "2025-03-09 23:30"), ("2025-03-03 10:00", "2025-03-10 00:00"), ("2025-03-03 11:00", "2025-03-10 00:30")]
        rows = spark.createDataFrame([(i, *t) for i, t in enumerate(times)], "id_transaction long, at string, loaded string")
        made = {"dat_transaction": "timestamp(at)", "dat_loaded": "timestamp(loaded)", "amt_transaction": "cast(-10 as decimal(18,2))", "is_cashout": "'1'", "cod_provider": "'ZAMP'", "des_transaction_type": "'SENT_TO_CRYPTO'"}
        types = {f.name: f.dataType for f in schemas.LEDGER.fields}
        columns = [F.expr(made.get(n, n if n == "id_transaction" else "null")).cast(t).alias(n) for n, t in types.items()]
        ledger, table, state = rows.select(*columns), str(tmp_path / "series"), str(tmp_path / "state")
        incremental.build_series_table(spark, ledger, registry(spark), table, state, dt.datetime(2025, 3, 10))
        assert [r["y"] for r in incremental.read_series_table(spark, table).collect()] == [Decimal("10.00")]
        assert incremental.merge_new_loads(spark, ledger, registry(spark), table, state) == dt.datetime(2025, 3, 10, 0, 30)
        assert [r["y"] for r in incremental.read_series_table(spark, table).collect()] == [Decimal("30.00")]
    finally:
        monkeypatch.undo()
        time.tzset()
