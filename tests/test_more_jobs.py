"""Remaining jobs against independent statements of their rules."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pytest

from rigflow.plans import retail, sensors, telemetry
from rigflow.operators import telemetry as tel


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assemble_sensor_features(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    src = spark.read.parquet(f"{d}/sensor_readings.parquet").collect()
    want = Counter((r.reading_id, (r.temperature, r.pressure), r.fault) for r in src
                   if r.temperature is not None and r.pressure is not None)
    got = Counter((r.reading_id, tuple(r.features), r.fault)
                  for r in sensors.assemble_sensor_features(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preview_rows_come_from_the_table(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    table = Counter(tuple(r) for r in spark.read.parquet(f"{d}/retail_orders.parquet").collect())
    rows = Counter(tuple(r) for r in retail.preview_retail_rows(spark, d).collect())
    assert sum(rows.values()) == min(5, sum(table.values()))
    assert all(table[k] >= n for k, n in rows.items())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_customers_within_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {r.Country: r.country_count for r in retail.customers_per_country(spark, d).collect()}
    approx = {r.Country: r.country_count for r in retail.approx_customers_per_country(spark, d).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    src = spark.read.parquet(f"{d}/telemetry_records.parquet").collect()
    got = telemetry.decode_telemetry_records(spark, d).collect()
    assert len(got) == len(src)

    def text(b):
        if b is None:
            return None
        try:
            return bytes(b).decode("utf-8")
        except UnicodeDecodeError:
            return "<invalid>"
    want = Counter((text(r.key), text(r.value)) for r in src)
    seen = Counter((k if k is None or "�" not in k else "<invalid>", v if v is None or "�" not in v else "<invalid>")
                   for k, v in ((r.key, r.value) for r in got))
    valid = lambda c: Counter({k: n for k, n in c.items() if "<invalid>" not in k})
    assert valid(seen) == valid(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_readings_match_python_json(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {(r.topic, r.partition, r.offset): r for r in telemetry.parse_telemetry_readings(spark, d).collect()}
    src = tel.records(spark.read.parquet(f"{d}/telemetry_records.parquet")).collect()
    want = {}
    for r in src:
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"),
                             parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict):
            want[(r.topic, r.partition, r.offset)] = obj
    assert set(got) == set(want)
    for k, obj in want.items():
        row = got[k]
        w = obj.get("well")
        assert row.well == (None if w is None else (w if isinstance(w, str) else json.dumps(w)))
        for m in tel.MEASUREMENTS:
            v = obj.get(m)
            expect = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            got_v = getattr(row, m)
            assert (got_v is None) == (expect is None) and (expect is None or math.isclose(got_v, expect))
