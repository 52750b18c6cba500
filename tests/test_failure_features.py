"""Telemetry features of drilling samples against a plain join in SQL."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from tests.conftest import normalized_rows

from rigflow.operators.windows import totals_before


def test_totals_equal_a_search_of_all_readings(spark):
    """Times on full hours, at the edges of the span and repeated; later readings change nothing."""
    rng, start = random.Random(4), dt.datetime(2025, 4, 1)
    moment = lambda: start + dt.timedelta(minutes=rng.choice([15, 60, 7]) * rng.randint(0, 80))
    readings = [(rng.choice("ab"), moment(), rng.choice([None, 1.5, -2.0, 8.25])) for _ in range(400)]
    asked = [(w, moment()) for w in "abc" for _ in range(60)]
    want = []
    for w, m in set(asked):
        near = [v for well, t, v in readings if well == w and m - dt.timedelta(hours=3) <= t < m]
        known = [v for v in near if v is not None]
        want.append((w, m, len(near), sum(known) / len(known) if known else None, max(known, default=None)))
    table = spark.createDataFrame(readings, "w string, t timestamp, v double")
    got = totals_before(spark.createDataFrame(asked, "w string, m timestamp"), table, ["w"], "m", "t", ["v"], 3)
    as_rows = lambda rows: normalized_rows([(r[0], r[1].replace(tzinfo=None), *r[2:]) for r in rows])
    assert as_rows(got.collect()) == as_rows(want)
    one = spark.createDataFrame([("a", start + dt.timedelta(hours=30))], "w string, m timestamp")
    before = totals_before(one, table, ["w"], "m", "t", ["v"], 24).collect()
    later = table.union(table.withColumn("t", F.col("t") + F.expr("interval 30 hours")))
    assert totals_before(one, later.where("t >= timestamp'2025-04-02 06:00:00'").union(table), ["w"], "m", "t", ["v"], 24).collect() == before
