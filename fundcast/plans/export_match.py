"""The payout CSV export checked against the ledger, payout by payout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import matching, series
from fundcast.plans import country, ledger

KEYS = ["cod_provider", "des_dest_ent_country", "des_transaction_type"]


def matched_payouts(spark: SparkSession, data_dir: str, params: config.PlanParams = config.PlanParams()) -> DataFrame:
    """Bank and crypto payouts of the export (left) and the ledger (right), paired where they can be the same payout.

    ``amount`` has the ledger's sign; the export holds the same amounts negated.
    """
    days = F.col("ds").between(params.start.isoformat(), F.date_sub(F.lit(params.as_of.isoformat()).cast("date"), 1))
    export = series.payout_type_filter(country.typed(spark, data_dir)).where(days).withColumn("amount", -F.col("amount_trx"))
    paid = series.payout_type_filter(ledger.extract(spark, data_dir, params)).withColumnsRenamed({"amount_trx": "amount", "id_transaction": "id"})
    return matching.match(export.withColumnRenamed("dat_transaction", "at"), paid.withColumnRenamed("dat_transaction", "at"), KEYS)


def match_summary(matched: DataFrame) -> DataFrame:
    """Per provider, country and type: rows of each side, pairs, and the amounts that only one side has."""
    exported, paid, amount = F.col("left_at").isNotNull(), F.col("right_at").isNotNull(), F.col("amount")
    return matched.groupBy(*KEYS).agg(
        F.count(F.when(exported, 1)).alias("export_rows"), F.count(F.when(paid, 1)).alias("ledger_rows"),
        F.count(F.when(exported & paid, 1)).alias("pairs"),
        F.coalesce(F.sum(F.when(~paid, 0 - amount)), F.lit(0.0)).alias("export_only"),
        F.coalesce(F.sum(F.when(~exported, amount.cast("decimal(18,2)"))), F.lit(0)).cast(series.MONEY).alias("ledger_only"),
    )


def export_ledger_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the export the ledger confirms, per provider, country and type.

    The pairs and both sides' unpaired rows are written for review under the shared working folder, in a
    new folder for each run.
    """
    path = session.fresh_work_path(spark, "export-ledger-match")
    matched_payouts(spark, data_dir).write.parquet(path)
    return match_summary(spark.read.parquet(path))
