"""Publishing results: the partitioned funding report and whole-table refreshes.

The report folder holds one ``run_date=YYYY-MM-DD`` directory per run, split by
``route``. A run writes its own run-date directory in overwrite mode, so a rerun
replaces everything of that date (including routes the rerun skipped) while other
run dates stay untouched. Plain Parquet has no transactions: a reader that lists
the folder during the rewrite may see the date missing. Validation and all
computation happen before the write starts, which keeps that window to the write
itself.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def run_date_path(root: str, run_date: dt.date) -> str:
    return os.path.join(root, f"run_date={run_date.isoformat()}")


def write_run(frame: DataFrame, root: str, run_date: dt.date, partition_by: tuple[str, ...] = ("route",)) -> None:
    """Replace the ``run_date`` directory of ``root`` with ``frame``.

    Rows are clustered by the partition columns first so each route lands in one
    file per run instead of one file per task. All routes of the date are replaced, also
    in sessions that overwrite partitions dynamically.
    """
    body = frame.drop("run_date")
    if partition_by:
        body = body.repartition(*partition_by).sortWithinPartitions(*partition_by)
        writer = body.write.mode("overwrite").partitionBy(*partition_by)
    else:
        writer = body.coalesce(1).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static").parquet(run_date_path(root, run_date))


def overwrite_table(frame: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``frame`` and return the rows written.

    The count comes from an observation on the write itself, so the frame is not
    computed twice.
    """
    seen = Observation("written")
    frame.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def overwrite_jdbc_table(frame: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                         batch_size: int = 10_000) -> int:
    """Replace the rows of a database table (truncate, keep its definition) and count them.

    ``truncate`` keeps the table's grants and constraints; inserts go in batches
    from every partition in parallel.
    """
    seen = Observation("written")
    (
        frame.observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )
    return int(seen.get["rows"])
