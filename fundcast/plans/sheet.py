"""Funding-sheet jobs: validate exports, sync the newest one, load all of history.

The sync replaces the whole target table with the cleaned rows of the newest
export, but only after that export has parsed without error; a bad export leaves
the target as it was and the failure names the first bad record. The history
load parses every export independently and quarantines the invalid ones.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import session
from fundcast.sources import schemas, sheets, sinks, tables

TARGET_COLUMNS = [f.name for f in schemas.FUNDING_SHEET.fields]


@dataclasses.dataclass
class SyncResult:
    success: bool
    inserted: int
    error: str | None


def target_rows(parsed_export: DataFrame) -> DataFrame:
    """Cleaned target rows of one parsed export, ``id`` numbering records in file order."""
    rows = sheets.clean_rows(sheets.records(parsed_export))
    return rows.select(F.col("record_no").cast("long").alias("id"), *TARGET_COLUMNS[1:])


def sync_sheet(exports: DataFrame, target_path: str) -> SyncResult:
    """Validate the newest export, then overwrite the target table with its rows.

    Only the one-row verdict of the newest export comes back to the driver to
    decide whether to write.
    """
    latest = sheets.parsed_exports(sheets.newest(exports))
    verdict = latest.select("file_name", "valid", "error", "error_record").collect()
    if not verdict:
        return SyncResult(False, 0, "no export to load")
    head = verdict[0]
    if not head["valid"]:
        return SyncResult(False, 0, f"{head['error']} at record {head['error_record']} of {head['file_name']}")
    inserted = sinks.overwrite_table(target_rows(latest), target_path)
    return SyncResult(True, inserted, None)


def target_path(spark: SparkSession, data_dir: str) -> str:
    """The sync target; seeded from the current ``funding_sheet`` table on first use."""
    path = session.run_path(spark, "funding_sheet", data_dir)
    if not session.path_exists(spark, path):
        tables.funding_sheet(spark, data_dir).write.mode("overwrite").parquet(path)
    return path


def run_sync(spark: SparkSession, data_dir: str) -> tuple[SyncResult, str]:
    session.configure(spark)
    path = target_path(spark, data_dir)
    return sync_sheet(tables.sheet_export(spark, data_dir), path), path


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def sheet_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: whether it parses, and its first error."""
    return sheets.validation(sheets.parsed_exports(tables.sheet_export(spark, data_dir)))


def sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-keyed records of every valid export, before typing."""
    recs = sheets.records(sheets.parsed_exports(tables.sheet_export(spark, data_dir)))
    return recs.select("file_name", "record_no", "cells")


def sheet_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target table after syncing the newest export (unchanged if it is invalid)."""
    _, path = run_sync(spark, data_dir)
    return spark.read.schema(schemas.FUNDING_SHEET).parquet(path).select(*TARGET_COLUMNS)


def sheet_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of one sync: success, rows inserted, or the first error."""
    result, _ = run_sync(spark, data_dir)
    return spark.createDataFrame(
        [(result.success, result.inserted, result.error)], "success boolean, inserted bigint, error string"
    )


def sheet_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid export as typed rows; invalid exports go to a quarantine list."""
    session.configure(spark)
    parsed = sheets.parsed_exports(tables.sheet_export(spark, data_dir))
    quarantine = parsed.where(~F.col("valid")).select("file_name", "exported_at", "error", "error_record")
    quarantine.write.mode("overwrite").parquet(session.run_path(spark, "sheet_quarantine", data_dir))
    rows = sheets.clean_rows(sheets.records(parsed)).withColumnRenamed("record_no", "row_no")
    path = session.run_path(spark, "sheet_history", data_dir)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("file_name", "exported_at", "row_no", "date", "total", "bamboo_co")
