"""Late rows, extreme days, new levels and misspelt codes on rows made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.functions import unaccented
from fundcast.operators import breaks, nowcast, outliers, routing
from fundcast.plans import nowcast as nowcast_plans
from fundcast.plans import series_health

D = dt.date(2025, 1, 6)  # a Monday


def test_nowcast_restores_a_steady_delay(spark):
    # Half of each day's ten rows load at once, three a day later and two after three days.
    rows = [("a", D + dt.timedelta(days=i), delay, 19 - i, Decimal(n * 10), n) for i in range(20) for delay, n in ((0, 5), (1, 3), (3, 2)) if delay <= 19 - i]
    rows += [("b", D, 0, 19, Decimal("-4.50"), 1), ("b", D + dt.timedelta(days=19), 0, 0, None, 2)]
    totals = spark.createDataFrame(rows, "route string, ds date, delay int, age int, y decimal(18,2), rows long")
    got = {(r["route"], r["ds"]): (float(r["loaded"]), r["estimated"]) for r in nowcast.nowcast(totals, ["route"]).collect()}
    for i in range(20):
        loaded, estimated = got["a", D + dt.timedelta(days=i)]
        assert loaded == (100 if i < 17 else 80 if i < 19 else 50) and estimated == pytest.approx(100)
        assert i >= 17 or estimated == loaded
    assert got["b", D] == (-4.5, -4.5) and got["b", D + dt.timedelta(days=19)] == (0, 0)


def test_nowcast_beats_the_loaded_total(spark, sf001):
    weeks = nowcast_plans.late_payout_nowcast_accuracy(spark, sf001).collect()
    off = lambda column: sum(abs(w[column] - w["final"]) for w in weeks)
    assert len(weeks) == 30 and off("estimated") < 0.7 * off("loaded")


def test_extreme_days(spark):
    days = [("a", D + dt.timedelta(days=i), Decimal(100 + i % 3 if i % 7 < 5 else 10 + i % 2)) for i in range(42)]
    days[9] = ("a", days[9][1], Decimal(5000))
    days += [("flat", D + dt.timedelta(days=i), Decimal(7 if i else 900)) for i in range(5)] + [("few", D, Decimal(1)), ("few", D + dt.timedelta(days=1), Decimal(9))]
    got = outliers.mark_extremes(spark.createDataFrame(days, "route string, ds date, y decimal(28,2)"), ["route"]).collect()
    assert len(got) == len(days) and [(r["route"], r["ds"], r["y_clean"]) for r in got if r["extreme"]] == [("a", days[9][1], 101.0)]
    assert all(r["y_clean"] == float(r["y"]) for r in got if not r["extreme"])


def best_by_trial(x: np.ndarray, price: float) -> list[int]:
    """The same division found by trying all of them."""
    n, best = len(x), None
    for count in range(n // 2):
        for cuts in itertools.combinations(range(2, n - 1), count):
            parts = [*zip([0, *cuts], [*cuts, n])]
            if any(b - a < 2 for a, b in parts):
                continue
            cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in parts) + price * count
            if best is None or cost < best[0] - 1e-9:
                best = cost, list(cuts)
    return best[1]


def test_levels_equal_an_exhaustive_search():
    random = np.random.default_rng(5)
    for n in [2, 3, 4, 7, 10, 11]:
        for _ in range(12):
            x = random.integers(0, 3, n).astype(float)
            price = float(random.choice([0.0, 0.3, 1.0, 2.5]))
            assert breaks.level_starts(x, price) == best_by_trial(x, price)
    assert breaks.level_starts(np.full(58, math.log1p(123.45)), 0.0) == [] == breaks.level_starts(np.zeros(1), 0.0)


def test_a_stopped_route_is_found(spark, sf001):
    found = series_health.route_level_breaks(spark, sf001).where("stopped").select("route", "week", "level_after").collect()
    assert ("bvnk", dt.date(2026, 2, 2), 0.0) in [tuple(r) for r in found]


def test_spelling_is_cleaned(spark):
    texts = [" perú", "PERÚ\t", " Perú ", "Peru", "P ERU", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in rows.orderBy("i").select(unaccented(F.col("t"))).collect()] == ["PERU"] * 4 + ["P ERU", None, ""]


def test_missed_payouts(spark):
    columns = "cod_provider string, des_dest_ent_country string, des_transaction_type string, des_pay_flow string, cod_dest_acc_currency string, amount_trx decimal(18,2)"
    extract = spark.createDataFrame([
        ("bamboo", "BRAZIL", "SENT_TO_BANK", None, "BRL", Decimal("5.00")), ("bamboo", "BRAZIL", "SENT_TO_BANK", None, "BRL", None),
        ("BAMBOO", "BRAZIL", "SENT_TO_BANK", None, "BRL", Decimal("7.00")), ("MANUAL ", None, "SENT_TO_ZINLI", "wise", None, Decimal("1.00")),
        ("MANUAL", "PERÚ", "SENT_TO_BANK", "DLOCAL", "PEN", None),  # feeds dlocal already, and bamboo_peru_local only when cleaned
    ], columns)
    got = series_health.missed_by_spelling(extract, routing.ROUTE_RULES).collect()
    assert sorted((r["route"], r["cod_provider"], r["rows"], r["total"]) for r in got) == [
        ("bamboo_brasil", "bamboo", 2, Decimal("5.00")), ("bamboo_peru_local", "MANUAL", 1, Decimal("0.00")),
    ]
