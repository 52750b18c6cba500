"""Work and memory that must not outgrow the input: forest explanation, forest training, well logs in lots."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from rigflow.plans import welllogs

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    made = [(i, rng.randint(-40, 200), rng.choice([0.5, 1.5, 2.0])) for i in range(400)]
    df = spark.createDataFrame([(i, a, b, int(a * b + rng.gauss(0, 60) > 120)) for i, a, b in made], "id long, a long, b double, y long")
    return df.localCheckpoint()


@pytest.mark.parametrize("job", [welllogs.regular_time_logs, welllogs.curve_value_profile])
def test_log_files_come_in_lots_of_bounded_size(spark, data_root, job, monkeypatch):
    lots = []
    deal = welllogs.in_lots

    def small_lots(df, key, size, most_bytes):
        assert most_bytes <= 16 << 20
        lots.append(deal(df, key, size, 50_000))
        return lots[-1]

    monkeypatch.setattr(welllogs, "in_lots", small_lots)
    assert job(spark, os.path.join(data_root, "sf0.01")).count() > 0
    total = lots[0].agg(F.sum("size_bytes")).first()[0]
    assert lots[0].rdd.getNumPartitions() == max(spark.sparkContext.defaultParallelism, -(-total // 50_000)) > 4
