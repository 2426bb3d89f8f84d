"""Forecasts of parts and of their sums, changed as little as possible so that they add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ["cell", "provider", "country", "total"]


def with_levels(cells: DataFrame) -> DataFrame:
    """(series, level, provider, country, ds, y): the series of all cells, of each provider and country, and of the total.

    ``cells`` has one row per provider, country and day. A null provider or country is a value like others at the levels that have it;
    ``series`` names each series by one text, never null.
    """
    lacks = {"cell": (), "provider": ("country",), "country": ("provider",), "total": ("provider", "country")}
    named = lambda level: F.struct(F.lit(level).alias("level"), *(F.lit(None).cast("string").alias(c) if c in lacks[level] else F.col(c) for c in ("provider", "country")))
    rows = cells.select(F.explode(F.array(*map(named, LEVELS))).alias("of"), "ds", "y").groupBy("of", "ds").agg(F.sum("y").alias("y"))
    return rows.select(F.to_json("of", {"ignoreNullFields": "false"}).alias("series"), "of.*", "ds", "y")


def added_up(rows: pd.DataFrame) -> pd.DataFrame:
    """One day's forecasts ``yhat`` of all series with the nearest values that add up, in squares, as ``reconciled``."""
    rows = rows.reset_index(drop=True)
    names = rows[["provider", "country"]].astype(object).where(rows[["provider", "country"]].notna(), None)
    cells = names[rows["level"] == "cell"]
    own = lambda level, column: (rows["level"] == level).to_numpy()[:, None] & np.array([[a == b for b in cells[column]] for a in names[column]], bool).reshape(len(rows), -1)
    sums = own("provider", "provider") | own("country", "country") | (rows["level"] == "total").to_numpy()[:, None]
    sums = sums | (own("cell", "provider") & own("cell", "country"))
    parts = np.linalg.lstsq(sums.astype(float), rows["yhat"].to_numpy(float), rcond=None)[0]
    return rows.assign(reconciled=sums @ parts)


def reconcile(forecasts: DataFrame) -> DataFrame:
    """``forecasts`` (level, provider, country, ds, yhat) with ``reconciled``. A group is one day: as many rows as there are series."""
    rows = forecasts.select("level", "provider", "country", "ds", "yhat")
    return rows.groupBy("ds").applyInPandas(added_up, "level string, provider string, country string, ds date, yhat double, reconciled double")
