"""Supplied routes, and the funding sheet beside ledger and plan."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundcast.operators import routing
from fundcast.plans import funding, new_routes, reconcile
from oracle import assert_matches_sql

@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sheet_against_ledger(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_matches_sql(reconcile.sheet_ledger_reconciliation(spark, path), reconcile.SHEET_LEDGER_RECONCILIATION_SQL, path)


def test_sheet_days(spark):
    days = {"2026-01-05": dt.date(2026, 1, 5), " 1/5/2026 ": dt.date(2026, 1, 5), "01/05/2026": dt.date(2026, 1, 5), "2026-02-30": None, "13/1/2026": None, "Total": None, None: None, "2026-1-5": None}
    rows = spark.createDataFrame([(d,) for d in days], "date string").select("date", reconcile.sheet_day(F.col("date")).alias("ds"))
    assert {r["date"]: r["ds"] for r in rows.collect()} == days


def test_newest_statement_wins(spark, sf0001):
    rows = reconcile.sheet_platform_history(spark, sf0001)
    assert rows.count() == rows.select("ds", "platform").distinct().count() > 0
    assert rows.where("exports < 1 or amount is null or (revised and exports = 1)").count() == 0


def test_plan_beside_sheet(spark, sf0001):
    rows = reconcile.funding_plan_vs_sheet(spark, sf0001).collect()
    assert rows and min(r["fecha"] for r in rows) == "2026-01-15"
    for r in rows:
        assert (r["realised"] is None) == (not r["by_platform"])
        assert r["realised"] is None or r["realised"] == pytest.approx(sum(r["by_platform"].values()))


def test_supplied_routes(spark, sf0001):
    known = new_routes.NewRoute("again", routing.RULES_BY_KEY["zamp"].predicate, ("US",))
    plan = new_routes.plan_routes(spark, sf0001, [known, new_routes.CANDIDATES[0]]).collect()
    old = funding.funding_plan(spark, sf0001).where("route = 'zamp'").collect()
    assert sorted(tuple(r)[2:] for r in plan if r["route"] == "again") == sorted(tuple(r)[1:] for r in old) != []
    assert {r["holiday_country"] for r in plan if r["route"] == "rapyd"} <= {"CO"}
    with pytest.raises(ValueError, match="no rule for route other"):
        new_routes.plan_routes(spark, sf0001, [known, new_routes.NewRoute("other", None)])
