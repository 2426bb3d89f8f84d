"""Route-by-day cash-out totals maintained from the ledger as a stream.

New ledger files land in a folder in load order. A Structured Streaming query
reads them, applies the extract window and the route fan-out, and keeps a
running aggregate per (route, day) in its checkpointed state. No watermark is
used: a row loaded weeks after its day must still update that day, and the
state is bounded by routes x calendar days, not by ledger volume.

Each micro-batch emits the full current totals of the (route, day) keys it
touched, and ``foreachBatch`` upserts them into the totals table by key. Because
the emitted rows carry totals rather than increments, replaying a batch after a
failure writes the same values again, so a stop and restart from the checkpoint
neither loses nor double-counts rows.

The totals table is Parquet partitioned by month; an upsert rewrites only the
months its keys fall in (dynamic partition overwrite), after the merged rows are
checkpointed so the rewrite never reads the files it replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundcast import config, session
from fundcast.functions import month_edge_flag
from fundcast.operators import routing
from fundcast.operators.series import MONEY
from fundcast.sources import ledger as ledger_source
from fundcast.sources import schemas

TOTALS_COLUMNS = ["route", "ds", "y", "rows", "fin_mes"]


def month_of(ds: Column) -> Column:
    """Partition value of a day: its month as the integer yyyymm."""
    return F.date_format(ds, "yyyyMM").cast("int")


def upsert_by_key(table_path: str, keys: list[str], partition: str = "month") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing rows of ``table_path`` by ``keys``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = session.materialize(batch.withColumn(partition, month_of(F.col("ds"))))
        if batch.isEmpty():
            return
        touched = batch.select(partition).distinct()
        if session.path_exists(spark, table_path):
            current = spark.read.parquet(table_path)
            kept = current.join(touched, partition, "left_semi").join(
                batch.select(*keys), keys, "left_anti"
            )
            merged = kept.unionByName(batch.select(*current.columns))
        else:
            merged = batch
        merged = session.materialize(merged)
        (
            merged.repartition(partition)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(table_path)
        )

    return apply


def route_day_totals(stream: DataFrame, registry: DataFrame, params: config.PlanParams) -> DataFrame:
    """Running totals per (route, day) of a ledger stream."""
    extract = ledger_source.cashout_extract(stream, params.start, params.as_of)
    routed = routing.fanout(extract, registry)
    return routed.groupBy("route", "ds").agg(
        F.coalesce(F.sum("amount_trx"), F.lit(0).cast(MONEY)).alias("y"),
        F.count(F.lit(1)).alias("rows"),
    )


def run_daily_totals(
    spark: SparkSession,
    source_dir: str,
    registry: DataFrame,
    checkpoint_dir: str,
    totals_path: str,
    params: config.PlanParams = config.PlanParams(),
    files_per_batch: int = 4,
) -> StreamingQuery:
    """Consume every ledger file now in ``source_dir`` and stop (restartable)."""
    session.configure(spark)
    stream = (
        spark.readStream.schema(schemas.LEDGER)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    totals = route_day_totals(stream, registry, params).withColumn("fin_mes", month_edge_flag(F.col("ds")))
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert_by_key(totals_path, ["route", "ds"]))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return spark.read.parquet(totals_path).select(*TOTALS_COLUMNS)
