"""Fit and apply the additive forecast model for many series in one job.

* :func:`fit` groups the history rows of the feature table by series key and
  solves each series in a Python worker (``applyInPandas``), one row per
  observed day in, one coefficient row out. All series fit in parallel.
* :func:`predict` joins the coefficient table (one row per series)
  to every feature row and evaluates the mean, its components and the 80% band
  with native array expressions, so prediction stays in the JVM.

The band is ``yhat -/+ z * y_scale * sqrt(sigma^2 + 2 S lambda^2 h^3 / 3)`` with
``lambda = mean|delta|`` and ``h = max(t - 1, 0)``: the observation noise plus the
variance of future trend changes of the same average size as the fitted ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast import config
from fundcast.operators import solver

COEFFICIENT_FIELDS = [
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta_weekly", T.ArrayType(T.DoubleType())),
    T.StructField("beta_holiday", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("beta_fin_mes", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
]

FIT_INPUT = ["y_scale", "t", "hinges", "weekly", "holidays", "fin_mes", "y_scaled"]


def _design(pdf: pd.DataFrame):
    """Design matrix ``[1, t, hinges, weekly, holiday dummies, fin_mes]`` of one series."""
    pdf = pdf.sort_values("ds")
    n = len(pdf)
    t = pdf["t"].to_numpy(dtype=float)
    hinges = np.array([np.asarray(h, dtype=float) for h in pdf["hinges"]]).reshape(n, -1)
    weekly = np.array([np.asarray(w, dtype=float) for w in pdf["weekly"]]).reshape(n, -1)
    names = sorted({name for hs in pdf["holidays"] for name in (hs if hs is not None else [])})
    pos = {name: i for i, name in enumerate(names)}
    hol = np.zeros((n, len(names)))
    for row, hs in enumerate(pdf["holidays"]):
        for name in hs if hs is not None else []:
            hol[row, pos[name]] = 1.0
    fin = pdf["fin_mes"].to_numpy(dtype=float)
    X = np.column_stack([np.ones(n), t, hinges, weekly, hol, fin])
    y = pdf["y_scaled"].to_numpy(dtype=float)
    return X, y, hinges.shape[1], weekly.shape[1], names


def _fit_group(keys: Sequence[str], model: config.ModelParams):
    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        X, y, n_cp, n_weekly, names = _design(pdf)
        pen = solver.build_penalty(
            n_cp,
            n_weekly + len(names) + 1,
            trend_sd=model.trend_prior_sd,
            beta_sd=model.beta_prior_sd,
            laplace_scale=model.changepoint_prior_scale,
            sigma_sd=model.sigma_prior_sd,
            sigma_floor=model.sigma_floor,
        )
        theta, sigma, _ = solver.fit_map(X, y, pen)
        at = 2 + n_cp
        out = {key: [pdf[key].iloc[0]] for key in keys}
        out.update(
            y_scale=[float(pdf["y_scale"].iloc[0])],
            m=[float(theta[0])],
            k=[float(theta[1])],
            delta=[[float(v) for v in theta[2:at]]],
            beta_weekly=[[float(v) for v in theta[at : at + n_weekly]]],
            beta_holiday=[{name: float(theta[at + n_weekly + i]) for i, name in enumerate(names)}],
            beta_fin_mes=[float(theta[-1])],
            sigma=[float(sigma)],
        )
        return pd.DataFrame(out)

    return fit_one


def fit(features: DataFrame, keys: Sequence[str], model: config.ModelParams = config.ModelParams()) -> DataFrame:
    """One coefficient row per series key, fitted on the history rows of ``features``.

    The input is pruned to the model columns before it crosses to Python, and the
    group is one series (one row per observed day), so a group's size is bounded
    by the length of its history, not by the ledger volume. Series are dealt over
    a fixed number of tasks: adaptive execution would merge such small groups into one.
    """
    key_fields = [features.schema[key] for key in keys]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + COEFFICIENT_FIELDS)
    history = features.where(~F.col("is_future")).select(*keys, "ds", *FIT_INPUT)
    tasks = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return history.repartition(tasks, *keys).groupBy(*keys).applyInPandas(_fit_group(list(keys), model), schema)


def _dot(values: str, weights: str) -> Column:
    products = F.zip_with(values, weights, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def predict(features: DataFrame, coefficients: DataFrame, keys: Sequence[str],
            model: config.ModelParams = config.ModelParams()) -> DataFrame:
    """Every feature row with ``yhat``, its band and its additive components.

    Components are in original units: ``trend + weekly + holidays + fin_mes_effect
    = yhat``. A holiday name absent from the series' history adds nothing.
    """
    coef = coefficients.drop("y_scale")
    rows = features.join(coef, list(keys))
    scale = F.col("y_scale")
    trend = F.col("m") + F.col("k") * F.col("t") + _dot("hinges", "delta")
    weekly = _dot("weekly", "beta_weekly")
    holidays = F.aggregate(
        "holidays",
        F.lit(0.0),
        lambda acc, h: acc + F.coalesce(F.try_element_at(F.col("beta_holiday"), h), F.lit(0.0)),
    )
    fin = F.col("beta_fin_mes") * F.col("fin_mes")
    n_cp = F.size("delta")
    lam = F.when(n_cp > 0, F.aggregate("delta", F.lit(0.0), lambda acc, d: acc + F.abs(d)) / n_cp).otherwise(0.0)
    h = F.greatest(F.col("t") - 1.0, F.lit(0.0))
    half = F.lit(model.interval_z) * scale * F.sqrt(
        F.col("sigma") * F.col("sigma") + 2.0 * n_cp * lam * lam * F.pow(h, 3) / 3.0
    )
    out = rows.select(
        *keys,
        "ds",
        "y",
        "is_future",
        (scale * trend).alias("trend"),
        (scale * weekly).alias("weekly"),
        (scale * holidays).alias("holidays"),
        (scale * fin).alias("fin_mes_effect"),
        half.alias("_half"),
    )
    yhat = F.col("trend") + F.col("weekly") + F.col("holidays") + F.col("fin_mes_effect")
    return out.withColumn("yhat", yhat).select(
        *keys,
        "ds",
        "y",
        "is_future",
        "trend",
        "weekly",
        "holidays",
        "fin_mes_effect",
        "yhat",
        (F.col("yhat") - F.col("_half")).alias("yhat_lower"),
        (F.col("yhat") + F.col("_half")).alias("yhat_upper"),
    )


def fixed_coefficients(features: DataFrame, keys: Sequence[str], k: float = 0.1, delta: float = 0.01,
                       beta_weekly: float = 0.05, beta_holiday: float = -0.1, beta_fin_mes: float = 0.02,
                       sigma: float = 0.1) -> DataFrame:
    """A known coefficient set per series, for checking the prediction arithmetic.

    ``m`` is the mean scaled history; every changepoint slope, weekly weight and
    holiday effect (for names seen in history) takes the given constant.
    """
    history = features.where(~F.col("is_future"))
    per_series = history.groupBy(*keys).agg(
        F.avg("y_scaled").alias("m"),
        F.first("y_scale").alias("y_scale"),
        F.max("n_changepoints").alias("_s"),
        F.max(F.size("weekly")).alias("_w"),
        F.array_distinct(F.flatten(F.collect_list("holidays"))).alias("_names"),
    )
    return per_series.select(
        *keys,
        "y_scale",
        F.lit(k).alias("k"),
        "m",
        F.array_repeat(F.lit(delta), F.col("_s")).alias("delta"),
        F.array_repeat(F.lit(beta_weekly), F.col("_w")).alias("beta_weekly"),
        F.map_from_arrays("_names", F.transform("_names", lambda _: F.lit(beta_holiday))).alias("beta_holiday"),
        F.lit(beta_fin_mes).alias("beta_fin_mes"),
        F.lit(sigma).alias("sigma"),
    )
