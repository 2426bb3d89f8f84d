"""Incremental upkeep of the route daily series table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundcast import session
from fundcast.sources import tables
from fundcast.streaming import incremental

# Load time up to which the table is first built; later loads are merged.
DEFAULT_WATERMARK = dt.datetime(2026, 2, 1)


def route_daily_series_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series table built from early loads, then brought current by merging later loads."""
    session.configure(spark)
    root = session.fresh_work_path(spark, "route_series_incremental")
    table_path, state_path = f"{root}/series", f"{root}/watermark"
    ledger = tables.ledger(spark, data_dir)
    registry = tables.route_registry(spark, data_dir)
    incremental.build_series_table(spark, ledger, registry, table_path, state_path, DEFAULT_WATERMARK)
    incremental.merge_new_loads(spark, ledger, registry, table_path, state_path)
    return incremental.read_series_table(spark, table_path)
