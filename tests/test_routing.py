"""Route predicates and fan-out on rows built here, with nulls and overlaps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundcast.operators import routing, series

COLUMNS = ("id_transaction bigint, ds date, amount_trx decimal(18,2), cod_provider string, "
           "des_dest_ent_country string, des_transaction_type string, des_pay_flow string, cod_dest_acc_currency string")
D = dt.date(2025, 3, 3)


def extract(spark, rows):
    """Extract rows made up for these tests."""
    return spark.createDataFrame(rows, COLUMNS)


def routes_of(spark, row):
    df = extract(spark, [row])
    return df.select(routing.matched_routes().alias("r")).first()["r"]


def test_overlapping_routes(spark):
    assert routes_of(spark, (1, D, Decimal("10"), "MANUAL", "PERU", "SENT_TO_BANK", "DLOCAL", "PEN")) == [
        "bamboo_peru_local", "dlocal"]
    assert routes_of(spark, (2, D, Decimal("10"), "MANUAL", "GUATEMALA", "SENT_TO_ZINLI", "THUNES", "GTQ")) == [
        "zinli", "local_payment", "thunes"]


# Per route: a row that it pays, and rows that differ from it in one code and so belong elsewhere or nowhere.
BANK = "SENT_TO_BANK"
OWN_ROWS = {
    "bamboo_cobre_col_mex": [("BAMBOO", "COLOMBIA", BANK, None, "COP"), ("COBRE", "MEXICO", BANK, "WISE", None)],
    "bamboo_brasil": [("BAMBOO", "BRAZIL", BANK, None, None)],
    "bamboo_peru_uru_usd": [("BAMBOO", "PERU", BANK, None, "USD"), ("BAMBOO", "URUGUAY", BANK, None, "USD")],
    "payoneer": [(None, None, "SENT_TO_PAYONEER", None, None)],
    "astropay_usd": [("ANY", None, "SENT_TO_ASTROPAY", None, "EUR")],
    "wise": [("MANUAL", None, BANK, "WISE", "EUR")],
    "transfermate": [("MANUAL", "SPAIN", BANK, "TRANSFERMATE", None)],
}
OTHER_ROWS = {
    "bamboo_cobre_col_mex": [("MANUAL", "COLOMBIA", BANK, None, "COP"), ("BAMBOO", "COLOMBIA", "SENT_TO_CRYPTO", None, "COP"), ("COBRE", None, BANK, None, "COP")],
    "bamboo_brasil": [("COBRE", "BRAZIL", BANK, None, "BRL"), ("BAMBOO", "BRAZIL", None, None, "BRL"), ("BAMBOO", "BRASIL", BANK, None, "BRL")],
    "bamboo_peru_uru_usd": [("BAMBOO", "PERU", BANK, None, "PEN"), ("MANUAL", "PERU", BANK, None, "USD"), ("BAMBOO", "CHILE", BANK, None, "USD"), ("BAMBOO", "PERU", BANK, None, None)],
    "payoneer": [("PAYONEER", None, BANK, None, None), ("PAYONEER", None, None, None, None)],
    "astropay_usd": [("ASTROPAY", None, BANK, None, "USD")],
    "wise": [("WISE", None, BANK, "WISE", "EUR"), ("MANUAL", None, "SENT_TO_CRYPTO", "WISE", "EUR"), ("MANUAL", None, BANK, None, "EUR")],
    "transfermate": [("MANUAL", "SPAIN", BANK, "WISE", None), ("BAMBOO", "SPAIN", BANK, "TRANSFERMATE", None), ("MANUAL", "SPAIN", "DEPOSIT", "TRANSFERMATE", None)],
}


@pytest.mark.parametrize("route", sorted(OWN_ROWS))
def test_route_takes_its_rows_and_no_others(spark, route):
    rows = [(i, D, Decimal("1"), *codes) for i, codes in enumerate([*OWN_ROWS[route], *OTHER_ROWS[route]])]
    kept = routing.route_rows(extract(spark, rows), route).collect()
    assert sorted(r["id_transaction"] for r in kept) == list(range(len(OWN_ROWS[route])))


def test_null_under_negation_keeps_row(spark):
    assert routes_of(spark, (3, D, Decimal("1"), "MANUAL", None, "SENT_TO_BANK", "DLOCAL", "GTQ")) == ["dlocal"]
    assert routes_of(spark, (4, D, Decimal("1"), "MANUAL", "GUATEMALA", "SENT_TO_BANK", "DLOCAL", None)) == ["dlocal"]
    assert "dlocal" not in routes_of(spark, (5, D, Decimal("1"), "MANUAL", "GUATEMALA", "SENT_TO_BANK", "DLOCAL", "GTQ"))


def test_exact_case_and_padding(spark):
    assert routes_of(spark, (6, D, Decimal("1"), "bamboo", "BRAZIL", "SENT_TO_BANK", None, "BRL")) == []
    assert routes_of(spark, (7, D, Decimal("1"), "BAMBOO ", "BRAZIL", "SENT_TO_BANK", None, "BRL")) == []
    assert routes_of(spark, (8, D, Decimal("1"), None, "MEXICO", "SENT_TO_EXTERNAL_CARD", None, "USD")) == ["paysend"]
    assert routes_of(spark, (9, D, Decimal("1"), None, None, None, None, None)) == []


def test_day_totals_match_row_fanout(spark):
    rows = [
        (1, D, Decimal("10.00"), "MANUAL", "PERU", "SENT_TO_BANK", "DLOCAL", "PEN"),
        (1, D, Decimal("10.00"), "MANUAL", "PERU", "SENT_TO_BANK", "DLOCAL", "PEN"),   # exact copy counts twice
        (2, D, None, "ZAMP", None, "SENT_TO_CRYPTO", None, "USD"),
        (3, D + dt.timedelta(days=1), None, "ZAMP", None, "SENT_TO_CRYPTO", None, "USD"),
        (4, D, Decimal("-2.50"), "ZAMP", None, "SENT_TO_CRYPTO", None, "USD"),
        (5, D, Decimal("3.00"), "OTHER", None, "DEPOSIT", None, "USD"),
    ]
    df = extract(spark, rows)
    by_rows = series.daily_series(routing.fanout(df), with_rows=True)
    by_totals = series.series_from_totals(routing.routed_day_totals(df))
    a = sorted(tuple(r) for r in by_rows.select("route", "ds", "y", "rows", "fin_mes").collect())
    b = sorted(tuple(r) for r in by_totals.select("route", "ds", "y", "rows", "fin_mes").collect())
    assert a == b
    got = {(r["route"], r["ds"]): (r["y"], r["rows"]) for r in by_totals.collect()}
    assert got[("zamp", D + dt.timedelta(days=1))] == (Decimal("0.00"), 1)   # all-null day sums to 0
    assert got[("zamp", D)] == (Decimal("-2.50"), 2)
    assert got[("dlocal", D)] == (Decimal("20.00"), 2)


def test_unrouted_and_multi_route(spark):
    rows = [
        (1, D, Decimal("10.00"), "MANUAL", "PERU", "SENT_TO_BANK", "DLOCAL", "PEN"),
        (1, D, Decimal("10.00"), "MANUAL", "PERU", "SENT_TO_BANK", "DLOCAL", "PEN"),
        (5, D, Decimal("3.00"), "OTHER", None, "DEPOSIT", None, "USD"),
    ]
    df = extract(spark, rows)
    registry = spark.createDataFrame(
        [(r.key, r.key, i + 1, ["US"]) for i, r in enumerate(routing.ROUTE_RULES)],
        "route_key string, route_name string, position int, holiday_countries array<string>",
    )
    multi = routing.multi_route_rows(df, registry).collect()
    assert [(r["id_transaction"], r["routes"], r["n_routes"]) for r in multi] == [(1, ["bamboo_peru_local", "dlocal"], 2)]
    unrouted = routing.unrouted_combinations(df).collect()
    assert [(r["des_transaction_type"], r["rows"]) for r in unrouted] == [("DEPOSIT", 1)]
    assert routing.fanout(df, registry.where(F.col("route_key") != "dlocal")).count() == 2
    with pytest.raises(ValueError, match="no rule for route zamp"):
        routing.fanout(df, registry.where("route_key = 'zamp'"), rules=routing.ROUTE_RULES[:3])


def test_caller_series_must_have_unique_days(spark):
    ok = spark.createDataFrame([("a", D, 1.0), ("a", D + dt.timedelta(days=1), 2.0)], "route string, ds date, y double")
    assert series.require_unique_days(ok) is ok
    clash = ok.unionByName(spark.createDataFrame([("a", D, 3.0)], ok.schema))
    with pytest.raises(ValueError, match="repeated day"):
        series.require_unique_days(clash)


def test_jdbc_day_ranges_tile_the_window():
    from fundcast.sources.ledger import day_ranges

    start, as_of = dt.date(2025, 1, 1), dt.date(2026, 2, 16)
    for slices in (1, 7, 16, 500, 1000):
        ranges = day_ranges(start, as_of, slices)
        assert ranges[0][0] == start and ranges[-1][1] == as_of
        assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
        assert all(lo < hi for lo, hi in ranges) and len(ranges) <= slices
    assert day_ranges(as_of, as_of, 4) == []
