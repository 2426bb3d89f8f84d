"""Attach national holidays to series days.

Each route lists holiday calendars. In ``last`` mode only the last listed
calendar takes effect (each added calendar replaces the previous one in the
original planning method); ``all`` mode applies the union of all of them.

The per-key calendar is built from two configuration-sized tables (routes and
calendar rows), so it is small and bounded by configuration, never by ledger
volume; it is broadcast to the series rows, which keeps every day once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.sources.calendars import normalise_country

#: Calendar of a route that lists none.
DEFAULT_COUNTRY = "CO"

def route_countries(registry: DataFrame, mode: str = "last") -> DataFrame:
    """``(route, country, countries)``: the effective calendar and all applied ones."""
    listed = F.transform(F.filter("holiday_countries", lambda c: c.isNotNull()), normalise_country)
    codes = F.when(F.size(listed) > 0, listed).otherwise(F.array(F.lit(DEFAULT_COUNTRY)))
    last = F.element_at(codes, -1)
    if mode == "last":
        countries = F.array(last)
    elif mode == "all":
        countries = F.array_distinct(codes)
    else:
        raise ValueError(f"unknown holiday mode {mode!r}")
    return registry.select(F.col("route_key").alias("route"), last.alias("country"), countries.alias("countries"))


def key_calendar(key_countries: DataFrame, clean_calendar: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., ds, holidays)`` for every holiday day of each key's calendars."""
    exploded = key_countries.select(*keys, F.explode("countries").alias("country"))
    joined = exploded.join(clean_calendar, "country")
    return joined.groupBy(*keys, "ds").agg(F.array_sort(F.collect_set("holiday")).alias("holidays"))


def attach_holidays(frame: DataFrame, calendar_by_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``holidays`` (sorted names, empty when none) to every row of ``frame``."""
    joined = frame.join(F.broadcast(calendar_by_key), [*keys, "ds"], "left")
    return joined.withColumn("holidays", F.coalesce(F.col("holidays"), F.array().cast("array<string>")))


def holiday_join(series: DataFrame, registry: DataFrame, clean_calendar: DataFrame, mode: str = "last") -> DataFrame:
    """Each route-day with its effective country and holiday names."""
    countries = route_countries(registry, mode)
    cal = key_calendar(countries, clean_calendar, ["route"])
    with_country = series.join(F.broadcast(countries.select("route", "country")), "route")
    return attach_holidays(with_country, cal, ["route"]).select("route", "ds", "country", "holidays")
