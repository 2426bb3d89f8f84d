"""Forecast and backtest pipelines over any set of keyed daily series.

These compose the feature, fit and prediction operators so that route plans,
single-country plans and rolling backtests share one implementation; only the
series keys and the calendar differ.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import backtest, features, model


def forecast(series: DataFrame, keys: Sequence[str], calendar_by_key: DataFrame, calendar_keys: Sequence[str],
             horizon: int = config.HORIZON_DAYS, model_params: config.ModelParams = config.ModelParams(),
             min_rows: int = 0) -> DataFrame:
    """Fit one model per series key and predict its history plus ``horizon`` days.

    Series with fewer than ``min_rows`` days are left out.

    ``series`` must hold one row per key and day; see ``series.require_unique_days``
    for series supplied from outside.
    """
    frame = features.future_frame(series, keys, horizon, min_rows)
    feats = session.materialize(features.model_features(frame, keys, calendar_by_key, calendar_keys, model_params))
    coef = session.materialize(model.fit(feats, keys, model_params))
    return model.predict(feats, coef, keys, model_params)


def model_backtest(split: DataFrame, keys: Sequence[str], calendar_by_key: DataFrame, calendar_keys: Sequence[str],
                   params: config.BacktestParams = config.BacktestParams()) -> DataFrame:
    """Refit every (series, cutoff) fold on its training rows and score its test rows.

    Predictions are raw (not floored, not rolled up) and cover the ``horizon`` days
    after the fold's last training day; test days beyond that drop out.
    """
    fold_keys = [*keys, "cutoff"]
    train = split.where(F.col("role") == "train").select(*fold_keys, "ds", "y")
    predictions = forecast(train, fold_keys, calendar_by_key, calendar_keys, params.horizon, params.model)
    test = split.where(F.col("role") == "test")
    return backtest.scored(test, predictions.where(F.col("is_future")), fold_keys)


def scale_backtest(split: DataFrame, keys: Sequence[str], calendar_by_key: DataFrame, calendar_keys: Sequence[str],
                   scales: Sequence[float], params: config.BacktestParams = config.BacktestParams()) -> DataFrame:
    """``model_backtest`` at several changepoint prior scales, with a column ``scale``.

    The model inputs don't depend on the scale, so they are built once for all fits.
    """
    fold_keys = [*keys, "cutoff"]
    train = split.where(F.col("role") == "train").select(*fold_keys, "ds", "y")
    frame = features.future_frame(train, fold_keys, params.horizon)
    feats = session.materialize(features.model_features(frame, fold_keys, calendar_by_key, calendar_keys, params.model))
    fits = [
        model.fit(feats, fold_keys, dataclasses.replace(params.model, changepoint_prior_scale=scale)).withColumn("scale", F.lit(scale))
        for scale in scales
    ]
    coef = session.materialize(reduce(DataFrame.unionByName, fits))
    each = F.explode(F.array(*map(F.lit, scales)))
    predictions = model.predict(feats.where("is_future").withColumn("scale", each), coef, [*fold_keys, "scale"], params.model)
    test = split.where(F.col("role") == "test").withColumn("scale", each)
    return backtest.scored(test, predictions, [*fold_keys, "scale"])
