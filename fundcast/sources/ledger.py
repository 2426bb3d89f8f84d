"""Cash-out extracts: the warehouse ledger and the spreadsheet-tool CSV export.

The ledger is the only large input. The extract keeps payouts inside the history
window, flips the amount sign (payouts are stored negative) and derives the UTC
day. Filters are written on the raw columns so they reach the Parquet or JDBC
scan as pushed predicates, and only the needed columns are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config
from fundcast.functions import parse_export_timestamp, parse_plain_decimal
from fundcast.sources import schemas

ROUTING_COLUMNS = [
    "cod_provider",
    "des_dest_ent_country",
    "des_transaction_type",
    "des_pay_flow",
    "cod_dest_acc_currency",
]

EXTRACT_COLUMNS = ["id_transaction", "dat_transaction", "ds", "amount_trx", *ROUTING_COLUMNS]

EXPORT_TEXT_COLUMNS = ["cod_provider", "des_dest_ent_country", "des_transaction_type"]


def day_start(day: dt.date) -> Column:
    """Midnight UTC of ``day`` as a timestamp literal (the session runs in UTC)."""
    return F.lit(day.isoformat()).cast("date").cast("timestamp")


def window_filter(start: dt.date, as_of: dt.date) -> Column:
    """Payout rows with ``start <= dat_transaction < as_of``; the run day is partial."""
    ts = F.col("dat_transaction")
    return (F.col("is_cashout") == F.lit("1")) & (ts >= day_start(start)) & (ts < day_start(as_of))


def cashout_extract(
    ledger: DataFrame,
    start: dt.date = config.DEFAULT_START,
    as_of: dt.date = config.DEFAULT_AS_OF,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """The planner's extract of the ledger, one row per kept ledger row.

    ``amount_trx`` is the negated amount (never its absolute value; null stays
    null); ``ds`` is the UTC calendar day of the transaction.
    """
    return ledger.where(window_filter(start, as_of)).select(
        "id_transaction",
        "dat_transaction",
        F.to_date("dat_transaction").alias("ds"),
        (-F.col("amt_transaction")).alias("amount_trx"),
        *ROUTING_COLUMNS,
        *extra_columns,
    )


def day_ranges(start: dt.date, as_of: dt.date, slices: int) -> list[tuple[dt.date, dt.date]]:
    """Contiguous ``[lo, hi)`` day ranges covering ``[start, as_of)`` in at most ``slices`` parts."""
    span = (as_of - start).days
    if span <= 0:
        return []
    step = max(1, -(-span // max(1, slices)))
    ranges, lo = [], start
    while lo < as_of:
        hi = min(as_of, lo + dt.timedelta(days=step))
        ranges.append((lo, hi))
        lo = hi
    return ranges


def read_ledger_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    start: dt.date = config.DEFAULT_START,
    as_of: dt.date = config.DEFAULT_AS_OF,
    slices: int = 16,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the ledger from a warehouse over JDBC, split into day ranges.

    Each slice is one partition whose filter (window, payout flag) runs in the
    warehouse, so only the extract crosses the network.
    """
    predicates = [
        f"is_cashout = '1' AND dat_transaction >= TIMESTAMP '{lo} 00:00:00' "
        f"AND dat_transaction < TIMESTAMP '{hi} 00:00:00'"
        for lo, hi in day_ranges(start, as_of, slices)
    ]
    frame = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return cashout_extract(frame, start, as_of)


def typed_export(export: DataFrame) -> DataFrame:
    """Type the CSV export: UTC timestamp, day and numeric amount; bad values null.

    The amount in the export is already negated and keeps its sign.
    """
    ts = parse_export_timestamp(F.col("dat_transaction"))
    return export.select(
        ts.alias("dat_transaction"),
        F.to_date(ts).alias("ds"),
        parse_plain_decimal(F.col("amount_trx")).alias("amount_trx"),
        *EXPORT_TEXT_COLUMNS,
    )


def export_bad_rows(export: DataFrame) -> DataFrame:
    """Export rows whose time or amount cannot be read, with the failing fields."""
    bad_ts = parse_export_timestamp(F.col("dat_transaction")).isNull()
    bad_amount = parse_plain_decimal(F.col("amount_trx")).isNull()
    reason = F.concat_ws(
        ",",
        F.when(bad_ts, F.lit("timestamp")),
        F.when(bad_amount, F.lit("amount")),
    )
    return export.where(bad_ts | bad_amount).select(
        "dat_transaction", "amount_trx", *EXPORT_TEXT_COLUMNS, reason.alias("reason")
    )


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV exports as text columns; empty cells stay empty text.

    The result has the layout of ``cashout_export`` and feeds :func:`typed_export`.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schemas.CASHOUT_EXPORT)
        .csv(path)
    )
