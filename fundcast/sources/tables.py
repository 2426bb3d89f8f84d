"""Readers for the planner's tables stored as Parquet under one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundcast.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallet_transaction")


def cashout_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cashout_export")


def sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_export")


def route_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_registry")


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")


def funding_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funding_sheet")


def route_sheet_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_sheet_column")
