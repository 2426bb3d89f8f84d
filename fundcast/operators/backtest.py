"""Rolling-origin backtest of daily series.

Cutoffs fall every ``step`` days. For cutoff ``c`` a fold trains on the days up to
``c`` (an expanding window) and is scored on the observed days in ``(c, c + h]``.
A fold with no test day or fewer than two training rows is left out. The fold
becomes one more series key, so every fold of every series is fitted in the same
job, and the scored rows of all folds form one table.

A row is assigned to its folds by exploding the short, parameter-sized list of
cutoffs it belongs to; there is no join and no pairing of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast import config


def cutoff_dates(params: config.BacktestParams = config.BacktestParams()) -> Column:
    """Array of cutoffs: every ``step_days`` from the first while not after the last."""
    return F.sequence(
        F.lit(params.first_cutoff.isoformat()).cast("date"),
        F.lit(params.last_cutoff.isoformat()).cast("date"),
        F.expr(f"INTERVAL {params.step_days} DAYS"),
    )


def backtest_split(series: DataFrame, keys: Sequence[str], params: config.BacktestParams = config.BacktestParams()) -> DataFrame:
    """Train and test rows of each (series, cutoff) fold, with a ``role`` column."""
    horizon = params.horizon
    mine = F.filter(cutoff_dates(params), lambda c: F.col("ds") <= F.date_add(c, horizon))
    rows = series.select(*keys, "ds", F.col("y").cast("double").alias("y"), F.explode(mine).alias("cutoff"))
    rows = rows.withColumn("role", F.when(F.col("ds") <= F.col("cutoff"), "train").otherwise("test"))
    fold = Window.partitionBy(*keys, "cutoff")
    rows = rows.withColumn("_train", F.count(F.when(F.col("role") == "train", 1)).over(fold))
    rows = rows.withColumn("_test", F.count(F.when(F.col("role") == "test", 1)).over(fold))
    kept = rows.where((F.col("_test") >= 1) & (F.col("_train") >= params.min_train_rows))
    return kept.select(*keys, "cutoff", "ds", "role", "y")


def scored(test: DataFrame, predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Test days joined to raw predictions; days without a prediction drop out."""
    joined = test.select(*keys, "ds", "y").join(predictions.select(*keys, "ds", "yhat"), [*keys, "ds"])
    return with_errors(joined, keys)


def with_errors(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``error_abs = |y - yhat|``; ``error_pct`` keeps the sign of ``y``, null at ``y = 0``."""
    err = F.abs(F.col("y") - F.col("yhat"))
    pct = F.when(F.col("y") != 0, err / F.col("y") * 100.0)
    return joined.select(*keys, "ds", "y", "yhat", err.alias("error_abs"), pct.alias("error_pct"))


def pooled_metrics(errors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """MAE, MAPE %, RMSE and scored days over all folds pooled, rounded half-even."""
    aggs = [
        F.bround(F.avg("error_abs"), 0).alias("mae"),
        F.bround(F.avg("error_pct"), 1).alias("mape"),
        F.bround(F.sqrt(F.avg(F.pow(F.col("y") - F.col("yhat"), 2))), 0).alias("rmse"),
        F.count(F.lit(1)).alias("days"),
    ]
    if keys:
        return errors.groupBy(*keys).agg(*aggs)
    return errors.agg(*aggs)


def weekday_mean_backtest(split: DataFrame, keys: Sequence[str], horizon: int = config.BACKTEST_HORIZON_DAYS) -> DataFrame:
    """Stand-in backtest: each fold predicts the mean training ``y`` of the weekday.

    Predictions exist for the ``horizon`` days after the fold's last training day.
    """
    fold_keys = [*keys, "cutoff"]
    train = split.where(F.col("role") == "train")
    by_weekday = train.groupBy(*fold_keys, F.weekday("ds").alias("_wd")).agg(F.avg("y").alias("yhat"))
    last_train = train.groupBy(*fold_keys).agg(F.max("ds").alias("_last"))
    test = (
        split.where(F.col("role") == "test")
        .join(last_train, fold_keys)
        .where(F.col("ds") <= F.date_add("_last", horizon))
        .withColumn("_wd", F.weekday("ds"))
        .join(by_weekday, [*fold_keys, "_wd"])
    )
    return with_errors(test.select(*fold_keys, "ds", "y", "yhat"), fold_keys)
