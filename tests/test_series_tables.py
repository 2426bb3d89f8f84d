"""Series and status tables against results worked out by hand."""

from __future__ import annotations

import datetime as dt

from fundcast.operators import series

MON, TUE = dt.date(2025, 3, 31), dt.date(2025, 4, 1)
EXPORT = "ds date, amount_trx double, cod_provider string, des_dest_ent_country string, des_transaction_type string"


def export(spark):
    """Typed export rows made up for these tests."""
    return spark.createDataFrame([
        (MON, -10.0, "BAMBOO", "COLOMBIA", "SENT_TO_BANK"), (MON, -5.5, "BAMBOO", "COLOMBIA", "SENT_TO_CRYPTO"),
        (MON, None, "BAMBOO", "COLOMBIA", "SENT_TO_BANK"), (MON, -7.0, "COBRE", "COLOMBIA", "SENT_TO_BANK"),
        (TUE, -1.0, "MANUAL", "COLOMBIA", "SENT_TO_BANK"), (TUE, -2.0, "DLOCAL", "COLOMBIA", "SENT_TO_BANK"),
        (TUE, -4.0, "BAMBOO", "MEXICO", "SENT_TO_BANK"), (TUE, -8.0, "BAMBOO", None, "DEPOSIT"),
        (None, -3.0, "BAMBOO", "COLOMBIA", "SENT_TO_BANK"), (TUE, -9.0, None, "COLOMBIA", None), (TUE, -9.0, "COBRE", "COLOMBIA", "sent_to_bank"),
    ], EXPORT)


def test_payout_types_are_exact(spark):
    kept = series.payout_type_filter(export(spark)).collect()
    assert sorted(r["amount_trx"] or 0 for r in kept) == [-10.0, -7.0, -5.5, -4.0, -3.0, -2.0, -1.0, 0]


def test_cube_and_country_series(spark):
    cube = series.daily_provider_country(series.payout_type_filter(export(spark)))
    assert {(r["ds"], r["cod_provider"], r["des_dest_ent_country"]): (r["y"], r["n"]) for r in cube.collect()} == {
        (MON, "BAMBOO", "COLOMBIA"): (-15.5, 3), (MON, "COBRE", "COLOMBIA"): (-7.0, 1), (TUE, "MANUAL", "COLOMBIA"): (-1.0, 1),
        (TUE, "DLOCAL", "COLOMBIA"): (-2.0, 1), (TUE, "BAMBOO", "MEXICO"): (-4.0, 1), (None, "BAMBOO", "COLOMBIA"): (-3.0, 1),
    }
    assert sorted(map(tuple, series.country_series(cube).collect())) == [(MON, -22.5, 1), (TUE, -1.0, 1)]


def test_run_summary_counts_days(spark):
    days = [("long", MON + dt.timedelta(days=i)) for i in range(30)] + [("short", MON + dt.timedelta(days=i)) for i in range(29)]
    registry = spark.createDataFrame([("long", "Long", 1), ("short", "Short", 2), ("none", "None", 3)], "route_key string, route_name string, position int")
    rows = series.run_summary(spark.createDataFrame(days, "route string, ds date"), registry).collect()
    assert {tuple(r) for r in rows} == {("long", "Long", 1, 30, "ok"), ("short", "Short", 2, 29, "too_short"), ("none", "None", 3, 0, "no_data")}
