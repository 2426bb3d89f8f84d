"""National holiday calendars.

A calendar is a table ``(country, ds, holiday)``. Any such table can be supplied;
:func:`clean_calendar` normalises it, and :func:`default_calendar` builds one from
public rules for the seven countries the routes use, for any span of years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.functions import strip_edge_space

# Country codes that name the same calendar, mapped to the code used here.
COUNTRY_ALIASES = {"GB": "UK"}


def normalise_country(code: Column) -> Column:
    """Trimmed, upper-case code with aliases folded (GB and UK are one calendar)."""
    upper = F.upper(F.trim(code))
    out = upper
    for alias, canonical in COUNTRY_ALIASES.items():
        out = F.when(upper == alias, F.lit(canonical)).otherwise(out)
    return out


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """One row per distinct (country, day, name); undated rows dropped."""
    return (
        calendar.where(F.col("ds").isNotNull() & F.col("holiday").isNotNull())
        .select(
            normalise_country(F.col("country")).alias("country"),
            "ds",
            strip_edge_space(F.col("holiday")).alias("holiday"),
        )
        .distinct()
    )


def calendar_by_day(clean: DataFrame) -> DataFrame:
    """One row per (country, day) with its distinct names sorted by code point."""
    return clean.groupBy("country", "ds").agg(F.array_sort(F.collect_set("holiday")).alias("names"))


def calendar_duplicates(clean: DataFrame) -> DataFrame:
    """Days holding two or more holiday names in one country."""
    return (
        calendar_by_day(clean)
        .select("country", "ds", "names", F.size("names").cast("int").alias("n"))
        .where(F.col("n") >= 2)
    )


# ---------------------------------------------------------------------------
# Default calendar from public rules
# ---------------------------------------------------------------------------
# Rule kinds:
#   fixed        month, day                       the date itself
#   monday       month, day                       moved to the next Monday unless it is one
#   nth_weekday  month, weekday (Mon=0), n        n-th such weekday; n = -1 is the last one
#   easter       offset                           days from Western Easter Sunday
#   observed     month, day                       Saturday -> Friday, Sunday -> Monday
#   substitute   month, day, extra                Saturday -> Monday; Sunday -> Monday + extra days
# Names are in English; several rules start in a given year (since).

HOLIDAY_RULES = [
    # Colombia: Emiliani law moves most fixed feasts to the following Monday.
    ("CO", "New Year", "fixed", 1, 1, 0, 0, 0),
    ("CO", "Epiphany", "monday", 1, 6, 0, 0, 0),
    ("CO", "Saint Joseph's Day", "monday", 3, 19, 0, 0, 0),
    ("CO", "Maundy Thursday", "easter", 0, 0, 0, -3, 0),
    ("CO", "Good Friday", "easter", 0, 0, 0, -2, 0),
    ("CO", "Labour Day", "fixed", 5, 1, 0, 0, 0),
    ("CO", "Ascension Day", "easter", 0, 0, 0, 43, 0),
    ("CO", "Corpus Christi", "easter", 0, 0, 0, 64, 0),
    ("CO", "Sacred Heart", "easter", 0, 0, 0, 71, 0),
    ("CO", "Saint Peter and Saint Paul", "monday", 6, 29, 0, 0, 0),
    ("CO", "Independence Day", "fixed", 7, 20, 0, 0, 0),
    ("CO", "Battle of Boyaca", "fixed", 8, 7, 0, 0, 0),
    ("CO", "Assumption Day", "monday", 8, 15, 0, 0, 0),
    ("CO", "Columbus Day", "monday", 10, 12, 0, 0, 0),
    ("CO", "All Saints' Day", "monday", 11, 1, 0, 0, 0),
    ("CO", "Independence of Cartagena", "monday", 11, 11, 0, 0, 0),
    ("CO", "Immaculate Conception", "fixed", 12, 8, 0, 0, 0),
    ("CO", "Christmas Day", "fixed", 12, 25, 0, 0, 0),
    # Mexico: statutory rest days.
    ("MX", "New Year", "fixed", 1, 1, 0, 0, 0),
    ("MX", "Constitution Day", "nth_weekday", 2, 0, 1, 0, 0),
    ("MX", "Benito Juarez's Birthday", "nth_weekday", 3, 0, 3, 0, 0),
    ("MX", "Labour Day", "fixed", 5, 1, 0, 0, 0),
    ("MX", "Independence Day", "fixed", 9, 16, 0, 0, 0),
    ("MX", "Revolution Day", "nth_weekday", 11, 0, 3, 0, 0),
    ("MX", "Christmas Day", "fixed", 12, 25, 0, 0, 0),
    # United States: federal holidays with their observed days.
    ("US", "New Year", "observed", 1, 1, 0, 0, 0),
    ("US", "Martin Luther King Jr. Day", "nth_weekday", 1, 0, 3, 0, 0),
    ("US", "Washington's Birthday", "nth_weekday", 2, 0, 3, 0, 0),
    ("US", "Memorial Day", "nth_weekday", 5, 0, -1, 0, 0),
    ("US", "Juneteenth", "observed", 6, 19, 0, 0, 2021),
    ("US", "Independence Day", "observed", 7, 4, 0, 0, 0),
    ("US", "Labor Day", "nth_weekday", 9, 0, 1, 0, 0),
    ("US", "Columbus Day", "nth_weekday", 10, 0, 2, 0, 0),
    ("US", "Veterans Day", "observed", 11, 11, 0, 0, 0),
    ("US", "Thanksgiving", "nth_weekday", 11, 3, 4, 0, 0),
    ("US", "Christmas Day", "observed", 12, 25, 0, 0, 0),
    # Brazil: national holidays (Black Consciousness Day since 2024).
    ("BR", "New Year", "fixed", 1, 1, 0, 0, 0),
    ("BR", "Carnival Monday", "easter", 0, 0, 0, -48, 0),
    ("BR", "Carnival Tuesday", "easter", 0, 0, 0, -47, 0),
    ("BR", "Good Friday", "easter", 0, 0, 0, -2, 0),
    ("BR", "Tiradentes", "fixed", 4, 21, 0, 0, 0),
    ("BR", "Labour Day", "fixed", 5, 1, 0, 0, 0),
    ("BR", "Corpus Christi", "easter", 0, 0, 0, 60, 0),
    ("BR", "Independence Day", "fixed", 9, 7, 0, 0, 0),
    ("BR", "Our Lady of Aparecida", "fixed", 10, 12, 0, 0, 0),
    ("BR", "All Souls' Day", "fixed", 11, 2, 0, 0, 0),
    ("BR", "Republic Proclamation Day", "fixed", 11, 15, 0, 0, 0),
    ("BR", "Black Consciousness Day", "fixed", 11, 20, 0, 0, 2024),
    ("BR", "Christmas Day", "fixed", 12, 25, 0, 0, 0),
    # Peru: national holidays (several added in 2022 and 2023).
    ("PE", "New Year", "fixed", 1, 1, 0, 0, 0),
    ("PE", "Maundy Thursday", "easter", 0, 0, 0, -3, 0),
    ("PE", "Good Friday", "easter", 0, 0, 0, -2, 0),
    ("PE", "Labour Day", "fixed", 5, 1, 0, 0, 0),
    ("PE", "Battle of Arica", "fixed", 6, 7, 0, 0, 2022),
    ("PE", "Saint Peter and Saint Paul", "fixed", 6, 29, 0, 0, 0),
    ("PE", "Peruvian Air Force Day", "fixed", 7, 23, 0, 0, 2023),
    ("PE", "Independence Day", "fixed", 7, 28, 0, 0, 0),
    ("PE", "Great Military Parade", "fixed", 7, 29, 0, 0, 0),
    ("PE", "Battle of Junin", "fixed", 8, 6, 0, 0, 2022),
    ("PE", "Saint Rose of Lima", "fixed", 8, 30, 0, 0, 0),
    ("PE", "Battle of Angamos", "fixed", 10, 8, 0, 0, 0),
    ("PE", "All Saints' Day", "fixed", 11, 1, 0, 0, 0),
    ("PE", "Immaculate Conception", "fixed", 12, 8, 0, 0, 0),
    ("PE", "Battle of Ayacucho", "fixed", 12, 9, 0, 0, 2022),
    ("PE", "Christmas Day", "fixed", 12, 25, 0, 0, 0),
    # United Kingdom (England and Wales bank holidays) with substitute days.
    ("UK", "New Year", "substitute", 1, 1, 0, 0, 0),
    ("UK", "Good Friday", "easter", 0, 0, 0, -2, 0),
    ("UK", "Easter Monday", "easter", 0, 0, 0, 1, 0),
    ("UK", "Early May Bank Holiday", "nth_weekday", 5, 0, 1, 0, 0),
    ("UK", "Spring Bank Holiday", "nth_weekday", 5, 0, -1, 0, 0),
    ("UK", "Summer Bank Holiday", "nth_weekday", 8, 0, -1, 0, 0),
    ("UK", "Christmas Day", "substitute", 12, 25, 1, 0, 0),
    ("UK", "Boxing Day", "substitute", 12, 26, 1, 0, 0),
    # Panama: national holidays.
    ("PA", "New Year", "fixed", 1, 1, 0, 0, 0),
    ("PA", "Martyrs' Day", "fixed", 1, 9, 0, 0, 0),
    ("PA", "Carnival Monday", "easter", 0, 0, 0, -48, 0),
    ("PA", "Carnival Tuesday", "easter", 0, 0, 0, -47, 0),
    ("PA", "Good Friday", "easter", 0, 0, 0, -2, 0),
    ("PA", "Labour Day", "fixed", 5, 1, 0, 0, 0),
    ("PA", "Separation Day", "fixed", 11, 3, 0, 0, 0),
    ("PA", "Colon Day", "fixed", 11, 5, 0, 0, 0),
    ("PA", "Los Santos Uprising", "fixed", 11, 10, 0, 0, 0),
    ("PA", "Independence Day", "fixed", 11, 28, 0, 0, 0),
    ("PA", "Mothers' Day", "fixed", 12, 8, 0, 0, 0),
    ("PA", "Christmas Day", "fixed", 12, 25, 0, 0, 0),
]

RULE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("holiday", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),   # day of month, or weekday for nth_weekday
        T.StructField("n", T.IntegerType()),     # n-th weekday, or extra days for substitute
        T.StructField("offset", T.IntegerType()),
        T.StructField("since", T.IntegerType()),
    ]
)


def easter_sunday(year: Column) -> Column:
    """Western Easter Sunday of ``year`` (anonymous Gregorian computus)."""
    y = year
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    el = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * el) / 451)
    month = F.floor((h + el - 7 * m + 114) / 31)
    day = (h + el - 7 * m + 114) % 31 + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def _rule_date(year: Column) -> Column:
    month, day, n = F.col("month"), F.col("day"), F.col("n")
    fixed = F.make_date(year, month, day)
    wd = F.weekday(fixed)  # Monday = 0
    first_of_month = F.make_date(year, month, F.lit(1))
    first_match = F.date_add(first_of_month, ((day - F.weekday(first_of_month)) + 7) % 7)
    last_of_month = F.last_day(first_of_month)
    last_match = F.date_sub(last_of_month, ((F.weekday(last_of_month) - day) + 7) % 7)
    nth = F.when(n == -1, last_match).otherwise(F.date_add(first_match, (n - 1) * 7))
    kind = F.col("kind")
    return (
        F.when(kind == "fixed", fixed)
        .when(kind == "monday", F.date_add(fixed, (7 - wd) % 7))
        .when(kind == "nth_weekday", nth)
        .when(kind == "easter", F.date_add(easter_sunday(year), F.col("offset")))
        .when(kind == "observed", F.when(wd == 5, F.date_sub(fixed, 1)).when(wd == 6, F.date_add(fixed, 1)).otherwise(fixed))
        .when(
            kind == "substitute",
            F.when(wd == 5, F.date_add(fixed, 2)).when(wd == 6, F.date_add(fixed, n + 1)).otherwise(fixed),
        )
    )


def default_calendar(spark: SparkSession, years: DataFrame) -> DataFrame:
    """Holiday calendar for CO, MX, US, BR, PE, UK and PA over the given years.

    ``years`` holds one integer column ``year``. A holiday on a weekend that is observed on a
    working day has both days.
    """
    rules = spark.createDataFrame(HOLIDAY_RULES, RULE_SCHEMA)
    joined = years.select(F.col("year").cast("int").alias("year")).join(F.broadcast(rules), F.col("year") >= F.col("since"))
    own = F.when(F.col("kind") == "observed", F.make_date("year", "month", "day"))
    days = F.array_compact(F.array(_rule_date(F.col("year")), own))
    return joined.select("country", F.explode(days).alias("ds"), "holiday").distinct()


def years_between(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """The years from one day to another, in the column ``year``."""
    return spark.range(first.year, last.year + 1).select(F.col("id").cast("int").alias("year"))


def years_covering(frame: DataFrame, date_column: str = "ds", extra_days: int = 60) -> DataFrame:
    """Years from the earliest day of ``frame`` to ``extra_days`` after its latest."""
    span = frame.agg(F.min(date_column).alias("lo"), F.max(date_column).alias("hi"))
    return span.select(
        F.explode(F.sequence(F.year("lo"), F.year(F.date_add("hi", extra_days)))).alias("year")
    )
