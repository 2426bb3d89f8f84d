"""Forecasts that add up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fundcast.operators import coherence
from fundcast.plans import coherent


def test_nearest_values_that_add_up():
    day = dt.date(2026, 2, 16)
    rows = [("cell", "A", None, 10.0), ("cell", "A", "X", 5.0), ("cell", None, "X", 1.0), ("provider", "A", None, 18.0), ("provider", None, None, 2.0),
            ("country", None, None, 9.0), ("country", None, "X", 7.0), ("total", None, None, 20.0)]
    got = coherence.added_up(pd.DataFrame([(*r[:3], day, r[3]) for r in rows], columns=["level", "provider", "country", "ds", "yhat"]))["reconciled"].to_numpy()
    sums = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [1, 1, 0], [0, 0, 1], [1, 0, 0], [0, 1, 1], [1, 1, 1]])
    assert got == pytest.approx(sums @ got[:3])
    yhat = np.array([r[3] for r in rows])
    assert sums.T @ (yhat - got) == pytest.approx(np.zeros(3), abs=1e-9)  # no change of the parts comes nearer


def test_levels_add_up_on_the_ledger(spark, sf0001):
    rows = coherent.coherent_forecast(spark, sf0001).toPandas()
    assert rows.groupby("ds").size().nunique() == 1 and rows["ds"].nunique() == 14 and rows["yhat"].notna().all()
    cells = rows[rows["level"] == "cell"]
    for level, by in (("provider", ["provider", "ds"]), ("country", ["country", "ds"]), ("total", ["ds"])):
        own = rows[rows["level"] == level].groupby(by, dropna=False)["reconciled"].sum()
        parts = cells.groupby(by, dropna=False)["reconciled"].sum()
        assert len(own) == len(parts) and own.to_numpy() == pytest.approx(parts.to_numpy(), rel=1e-6, abs=1e-3)
