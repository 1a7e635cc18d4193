"""Inputs at the edge of what a feed may hold: late files, infinities, long times, unknown metrics."""

from __future__ import annotations

import datetime as dt
import os


from riskbeam.functions.expressions import parse_event_time
from riskbeam.operators.labels import exact_quantiles


def test_exact_quantiles_with_infinite_and_extreme_values(spark):
    values = [float("-inf"), -1.7e308, 1.7e308, float("inf"), float("inf"), None, float("nan"), *map(float, range(500))]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    found = exact_quantiles(frame, "x", [0.0, 2 / 504, 0.5, 1.0], exact_limit=5)
    assert found == {0.0: float("-inf"), 2 / 504: 0.0, 0.5: 250.0, 1.0: float("inf")}


def test_offset_after_a_long_fraction_counts(spark):
    text = "2026-01-02T03:04:05." + "1" * 60 + "+01:00"
    row = spark.createDataFrame([(text,)], "event_ts string").select(parse_event_time("event_ts").cast("string")).first()
    assert row[0] == "2026-01-02 02:04:05.111111"
