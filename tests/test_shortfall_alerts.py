"""Shortfall alerts against a plain loop over made-up payouts in load order."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from fundcast.sources import schemas
from fundcast.streaming import alerts

FRIDAY = dt.date(2026, 1, 16)
PLAN = [("zamp", FRIDAY, 100.0), ("zamp", dt.date(2026, 1, 17), 0.0), ("zamp", dt.date(2026, 1, 19), 50.0), ("bvnk", FRIDAY, 0.0), ("bvnk", dt.date(2026, 1, 20), 70.0)]
PAYOUTS = "route string, ds date, amount_trx decimal(18,2), dat_loaded timestamp"


def plan(spark):
    return spark.createDataFrame(PLAN, "route string, ds date, funded double")


def expected(rows):
    """One moment after the other, all rows of a moment together."""
    funded = {(r, d): f for r, d, f in PLAN if d.weekday() < 5}
    spent, found = dict.fromkeys(funded, Decimal(0)), {}
    for moment in sorted({r[3] for r in rows}):
        for route, ds, amount, loaded in rows:
            day = ds - dt.timedelta(days=max(0, ds.weekday() - 4))
            if loaded == moment and (route, day) in spent:
                spent[route, day] += amount or 0
        for key, total in spent.items():
            if total > funded[key] and key not in found:
                found[key] = (total, moment)
    return found


def raised(frame):
    return {(r["route"], r["ds"]): (r["spent"], r["alerted_at"]) for r in frame.collect()}


def test_watch_list_matches_a_loop_whatever_the_batches(spark, tmp_path):
    pick = random.Random(5)
    for trial in range(3):
        rows = []
        for _ in range(60):
            ds = FRIDAY + dt.timedelta(days=pick.randrange(-1, 6))
            amount = None if pick.random() < 0.1 else Decimal(pick.randrange(-900, 1500)) / 100
            rows.append((pick.choice(["zamp", "bvnk", "wise"]), ds, amount, dt.datetime(2026, 1, 17) + dt.timedelta(hours=pick.randrange(30))))
        cuts = [dt.datetime(2026, 1, 17) + dt.timedelta(hours=h) for h in sorted(pick.sample(range(30), 2))]
        state = alerts.watch_list(plan(spark))
        for low, high in zip([dt.datetime.min, *cuts], [*cuts, dt.datetime.max]):
            part = [r for r in rows if low <= r[3] < high]
            path = str(tmp_path / f"{trial}" / f"batch={low:%Y%m%d%H}")
            alerts.watched(state, spark.createDataFrame(part, PAYOUTS)).write.parquet(path)
            state = spark.read.parquet(path)
        assert raised(alerts.read_alerts(spark, str(tmp_path / f"{trial}"))) == expected(rows)


def test_rows_without_load_time_count_but_raise_nothing(spark):
    early = [("zamp", FRIDAY, Decimal(150), None)]
    state = alerts.watched(alerts.watch_list(plan(spark)), spark.createDataFrame(early, PAYOUTS))
    assert state.where("alerted_at is not null").count() == 0
    later = dt.datetime(2026, 1, 18, 9)
    state = alerts.watched(state, spark.createDataFrame([("zamp", FRIDAY, Decimal(1), later)], PAYOUTS))
    assert [(r["alerted_spent"], r["alerted_at"]) for r in state.where("alerted_at is not null").collect()] == [(Decimal(151), later)]


def test_stream_alerts_once_over_restarts(spark, tmp_path):
    def land(name, rows):
        made = [{"id_transaction": i, "dat_transaction": at, "amt_transaction": -Decimal(amount), "is_cashout": "1", "cod_provider": "ZAMP",
                 "des_transaction_type": "SENT_TO_CRYPTO", "dat_loaded": loaded} for i, (at, amount, loaded) in enumerate(rows)]
        spark.createDataFrame([tuple(m.get(f.name) for f in schemas.LEDGER.fields) for m in made], schemas.LEDGER).write.parquet(str(tmp_path / "landing" / name))

    def run():
        registry = spark.createDataFrame([("zamp", "ZAMP", 1, ["US"])], schemas.ROUTE_REGISTRY)
        alerts.run_alerts(spark, str(tmp_path / "landing" / "*"), registry, plan(spark), dt.date(2026, 1, 15), str(tmp_path / "checkpoint"), str(tmp_path / "watch"))
        return raised(alerts.read_alerts(spark, str(tmp_path / "watch")))

    friday, sunday = dt.datetime(2026, 1, 16, 10), dt.datetime(2026, 1, 18, 10)
    land("1", [(friday, 60, friday), (friday, 40, friday)])
    assert run() == {}
    land("2", [(sunday, 5, sunday), (friday, 7, sunday + dt.timedelta(days=3))])  # the second loads late
    once = {("zamp", FRIDAY): (Decimal(105), sunday)}
    assert run() == once
    assert run() == once
    land("3", [(friday, 500, sunday + dt.timedelta(days=4)), (friday, -900, sunday + dt.timedelta(days=5))])
    assert run() == once
