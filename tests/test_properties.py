"""Property checks against plain-Python versions of the same rules, on generated rows."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundcast.functions import clean_number, parse_export_timestamp
from fundcast.operators import operational

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

JS_SPACE = " \t\n\r\x0b\x0c  ﻿"


def plain_clean_number(text):
    if text is None:
        return None
    cleaned = text.replace(",", "").strip(JS_SPACE)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned):
        return None
    return float(cleaned)


def plain_timestamp(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?", text)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


cells = st.one_of(st.none(), st.text(alphabet="0123456789,.-+eE $()" + JS_SPACE, max_size=12))
stamps = st.one_of(
    st.none(),
    st.builds(lambda y, mo, d, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{frac}",
              st.integers(2020, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 60), st.integers(0, 60), st.sampled_from(["", ".5", ".123", "Z", "T", " "])),
    st.text(alphabet="0123456789-: .TZ", max_size=24),
)


@SETTINGS
@given(st.lists(cells, min_size=1, max_size=60))
def test_clean_number_matches_plain_version(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(clean_number(F.col("v"))).collect()]
    assert got == [plain_clean_number(v) for v in values]


@SETTINGS
@given(st.lists(stamps, min_size=1, max_size=60))
def test_export_timestamp_matches_plain_version(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_export_timestamp(F.col("v"))).collect()]
    assert got == [plain_timestamp(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.floats(-50, 500, allow_nan=False))),
                min_size=1, max_size=40))
def test_rollup_matches_positional_loop(spark, steps):
    day, rows = dt.date(2026, 1, 1), []
    for gap, value in steps:
        day += dt.timedelta(days=gap)
        rows.append(("r", day, value, value, value))
    df = spark.createDataFrame(rows, "route string, ds date, yhat double, yhat_lower double, yhat_upper double")
    got = [r["yhat"] for r in operational.friday_rollup(df, ["route"]).orderBy("ds").collect()]
    floored = [None if v is None else max(v, 0.0) for _, _, v, _, _ in rows]
    want = list(floored)
    for i in range(len(rows) - 2):
        if rows[i][1].weekday() == 4:
            parts = floored[i:i + 3]
            want[i] = None if any(p is None for p in parts) else parts[0] + parts[1] + parts[2]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or abs(g - w) <= 1e-9 * max(1.0, abs(w))
