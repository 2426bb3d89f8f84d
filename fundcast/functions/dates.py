"""Calendar expressions on date columns; all are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundcast import config

# "yyyy-MM-dd HH:mm:ss" with exactly one space and an optional fractional-second
# suffix, which is dropped (the time is truncated to the second).
EXPORT_TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?\z"


def month_edge_flag(ds: Column) -> Column:
    """1 on the first three and the last three days of a month, else 0."""
    day = F.dayofmonth(ds)
    return ((day <= 3) | (day >= F.dayofmonth(F.last_day(ds)) - 2)).cast("int")


def weekday_number(ds: Column, base: int = 0) -> Column:
    """Weekday with Monday numbered ``base`` (0 or 1); Friday is ``base + 4``."""
    return (F.weekday(ds) + F.lit(base)).cast("int")


def coverage_note(ds: Column) -> Column:
    """Funding note: Fridays carry the weekend, weekend days are covered by Friday."""
    wd = F.weekday(ds)
    return (
        F.when(wd == 4, F.lit(config.NOTE_FRIDAY))
        .when(wd >= 5, F.lit(config.NOTE_WEEKEND))
        .otherwise(F.lit(""))
    )


def parse_export_timestamp(text: Column) -> Column:
    """Text timestamp of the payout export, read as UTC; anything else is null."""
    head = F.regexp_extract(text, EXPORT_TIMESTAMP_PATTERN, 1)
    return F.when(
        text.rlike(EXPORT_TIMESTAMP_PATTERN),
        F.try_to_timestamp(head, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def format_date(ds: Column) -> Column:
    """ISO day text, as printed in the report."""
    return F.date_format(ds, "yyyy-MM-dd")


def days_since_epoch(ds: Column) -> Column:
    return F.datediff(ds, F.lit("1970-01-01").cast("date"))


def funding_day(ds: Column) -> Column:
    """The day whose funding pays for ``ds``: Friday for weekends, else the day itself."""
    return F.date_sub(ds, F.greatest(F.weekday(ds) - 4, F.lit(0)))
