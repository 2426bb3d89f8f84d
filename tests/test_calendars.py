"""Holiday calendars: cleaning, per-route effective calendar, default rules."""

from __future__ import annotations

import datetime as dt
import os
import shutil


from fundcast.operators import holidays
from fundcast.sources import calendars, schemas


def test_clean_calendar_folds_codes_and_names(spark):
    rows = [("GB", dt.date(2025, 12, 26), "Boxing Day"), ("UK", dt.date(2025, 12, 26), "Boxing Day"),
            ("co", dt.date(2025, 12, 8), "Immaculate Conception"), ("CO", dt.date(2025, 12, 25), "Christmas Day "),
            ("CO", dt.date(2025, 12, 25), "Christmas Day"), ("PE", None, "Election Day (pending)")]
    clean = calendars.clean_calendar(spark.createDataFrame(rows, schemas.HOLIDAY_CALENDAR))
    got = sorted(tuple(r) for r in clean.collect())
    assert got == [("CO", dt.date(2025, 12, 8), "Immaculate Conception"), ("CO", dt.date(2025, 12, 25), "Christmas Day"),
                   ("UK", dt.date(2025, 12, 26), "Boxing Day")]


def test_last_versus_all_calendars(spark):
    registry = spark.createDataFrame([("r", "R", 1, ["CO", "gb"])], schemas.ROUTE_REGISTRY)
    cal = spark.createDataFrame(
        [("CO", dt.date(2025, 1, 1), "New Year"), ("UK", dt.date(2025, 1, 1), "New Year"),
         ("CO", dt.date(2025, 1, 6), "Epiphany"), ("UK", dt.date(2025, 12, 26), "Boxing Day")],
        schemas.HOLIDAY_CALENDAR,
    )
    days = spark.createDataFrame([("r", dt.date(2025, 1, 1)), ("r", dt.date(2025, 1, 6)), ("r", dt.date(2025, 1, 7))],
                                 "route string, ds date")
    for mode, want in (("last", {1: ["New Year"], 6: [], 7: []}), ("all", {1: ["New Year"], 6: ["Epiphany"], 7: []})):
        by_key = holidays.key_calendar(holidays.route_countries(registry, mode), cal, ["route"])
        got = {r["ds"].day: r["holidays"] for r in holidays.attach_holidays(days, by_key, ["route"]).collect()}
        assert got == want, mode
    assert holidays.route_countries(registry, "last").first()["country"] == "UK"


def test_default_calendar_rules(spark):
    years = spark.createDataFrame([(2024,), (2025,), (2026,)], "year int")
    cal = {(r["country"], r["holiday"], r["ds"].year): r["ds"] for r in calendars.default_calendar(spark, years).collect()}
    assert cal[("UK", "Good Friday", 2024)] == dt.date(2024, 3, 29)
    assert cal[("UK", "Good Friday", 2025)] == dt.date(2025, 4, 18)
    assert cal[("UK", "Easter Monday", 2026)] == dt.date(2026, 4, 6)
    assert cal[("US", "Thanksgiving", 2025)] == dt.date(2025, 11, 27)
    assert cal[("US", "Labor Day", 2026)] == dt.date(2026, 9, 7)
    assert cal[("US", "Memorial Day", 2025)] == dt.date(2025, 5, 26)
    assert cal[("US", "Independence Day", 2026)] == dt.date(2026, 7, 3)      # Saturday observed on Friday
    assert cal[("UK", "Early May Bank Holiday", 2025)] == dt.date(2025, 5, 5)
    assert cal[("UK", "Boxing Day", 2026)] == dt.date(2026, 12, 28)          # Saturday -> Monday
    assert cal[("CO", "Epiphany", 2025)] == dt.date(2025, 1, 6)              # already a Monday
    assert cal[("CO", "Epiphany", 2026)] == dt.date(2026, 1, 12)             # moved to Monday
    assert cal[("BR", "Carnival Tuesday", 2025)] == dt.date(2025, 3, 4)
    assert cal[("MX", "Constitution Day", 2026)] == dt.date(2026, 2, 2)
    assert ("BR", "Black Consciousness Day", 2024) in cal
    assert ("PE", "Battle of Arica", 2024) in cal
    assert cal[("UK", "Christmas Day", 2027 - 1)] == dt.date(2026, 12, 25)    # a Friday stays


def test_uk_substitute_days_around_christmas(spark):
    years = spark.createDataFrame([(2021,), (2022,)], "year int")
    cal = {(r["holiday"], r["ds"].year): r["ds"] for r in calendars.default_calendar(spark, years).where("country = 'UK'").collect()}
    assert cal[("Christmas Day", 2021)] == dt.date(2021, 12, 27)   # Saturday
    assert cal[("Boxing Day", 2021)] == dt.date(2021, 12, 28)      # Sunday after a Saturday Christmas
    assert cal[("Christmas Day", 2022)] == dt.date(2022, 12, 27)   # Sunday, Monday taken by Boxing Day
    assert cal[("Boxing Day", 2022)] == dt.date(2022, 12, 26)
    assert cal[("New Year", 2022)] == dt.date(2022, 1, 3)          # Saturday


def test_plan_without_holiday_table_uses_rules(spark, sf0001, tmp_path):
    from fundcast.plans import forecast as forecast_plans

    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("wallet_transaction", "route_registry"):
        src = os.path.join(sf0001, f"{name}.parquet")
        copy = shutil.copytree if os.path.isdir(src) else shutil.copy
        copy(src, folder / f"{name}.parquet")
    cal = forecast_plans.clean_calendar(spark, str(folder))
    countries = {r["country"] for r in cal.select("country").distinct().collect()}
    assert countries == {"CO", "MX", "US", "BR", "PE", "UK", "PA"}
    joined = forecast_plans.holiday_join(spark, str(folder))
    assert joined.where("size(holidays) > 0").count() > 0


def test_observed_holidays_keep_their_own_day(spark):
    years = spark.createDataFrame([(2026,)], "year int")
    days = calendars.default_calendar(spark, years).where("country = 'US' and month(ds) = 7").collect()
    assert {r["ds"] for r in days} == {dt.date(2026, 7, 3), dt.date(2026, 7, 4)}


def test_routes_without_calendars_use_the_colombian_one(spark):
    registry = spark.createDataFrame([("a", []), ("b", None), ("c", ["US", "gb"])], "route_key string, holiday_countries array<string>")
    found = {r["route"]: (r["country"], r["countries"]) for r in holidays.route_countries(registry, "all").collect()}
    assert found == {"a": ("CO", ["CO"]), "b": ("CO", ["CO"]), "c": ("UK", ["US", "UK"])}
