"""Telemetry checks, payload parsing and the streaming jobs (restart without loss or repeats)."""

from __future__ import annotations

import bisect
import json
import os

import pytest
from conftest import normalized_rows

from rigflow.operators import telemetry as tel
from rigflow.plans import telemetry
from rigflow.streaming import telemetry as stream


def _python_reason(value):
    if value is None:
        return "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "bad_json"
    return None if isinstance(obj, dict) else "bad_json"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_invalid_payloads_match_python_json(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    recs = tel.records(spark.read.parquet(f"{d}/telemetry_records.parquet")).collect()
    want = sorted((r.topic, r.partition, r.offset, _python_reason(r.value))
                  for r in recs if _python_reason(r.value) is not None)
    got = sorted((r.topic, r.partition, r.offset, r.reason)
                 for r in telemetry.telemetry_invalid_payloads(spark, d).collect())
    assert got == want


def test_reasons_on_made_up_payloads(spark):
    # Made-up payloads for the test: one per rule, plus edge cases of JSON syntax.
    values = [None, b"\xff\xfe{}", b'{"a":1', b"[1,2]", b'"x"', b"{'a':1}", b'{"a":NaN}',
              b'{"a":1} x', b'  {"a":1}\n', b"{}", b'{"a":{"b":[1,2]}}', b'{"a":1} {"b":2}',
              b'{"a":1},{"b":2}', b'{"a":"x\ty"}', b'{"a":1,"a":2}', b'{"a":01}', b'{"a":1,}']
    rows = [(b"k", v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, stream.RECORD_SCHEMA)
    got = {r.offset: r.reason for r in tel.with_reason(df).collect()}
    assert got == {i: _python_reason(v) for i, v in enumerate(values)}


def test_readings_types_and_nulls(spark):
    # Made-up payloads for the test: typed fields, a string where a number belongs, a JSON null.
    payloads = [b'{"well":"W1","ts":"2025-04-01T00:00:42.124Z","depth_m":12.5,"rpm":"fast","wob_kkgf":null}',
                b'{"well":"W2","ts":"bad","depth_m":1e2}']
    rows = [(b"k", v, "t", 0, i, None, 0) for i, v in enumerate(payloads)]
    out = {r.offset: r for r in tel.readings(spark.createDataFrame(rows, stream.RECORD_SCHEMA)).collect()}
    assert out[0].well == "W1" and out[0].depth_m == 12.5 and out[0].rpm is None and out[0].wob_kkgf is None
    assert str(out[0].device_ts) == "2025-04-01 00:00:42.124000"
    assert out[1].device_ts is None and out[1].depth_m == 100.0


def test_max_before_on_a_hot_partition(spark):
    from rigflow.operators.ordered import max_before
    import random
    rnd = random.Random(3)
    offs = sorted(rnd.sample(range(0, 50000), 5000))
    rows = [("t", 0, o, rnd.randint(0, 10**6)) for o in offs]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v long")
    got = {r.offset: r.prev for r in max_before(df, ["topic", "partition"], "offset", "v", "prev", block=97).collect()}
    best = None
    for _t, _p, o, v in rows:
        assert got[o] == best
        best = v if best is None else max(best, v)


def test_decode_stream_restart_adds_nothing(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "decoded")
    first = telemetry.run_decode_stream(spark, d, out)
    n = first.count()
    again = telemetry.run_decode_stream(spark, d, out)
    assert again.count() == n
    batch = telemetry.decode_telemetry_records(spark, d)
    assert batch.exceptAll(again).count() == 0 and again.exceptAll(batch).count() == 0


def test_subscribe_keeps_every_row(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = telemetry.subscribe_telemetry_earliest(spark, d)
    src = spark.read.parquet(f"{d}/telemetry_records.parquet")
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_table_equals_batch_rule(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    out = str(tmp_path / "latest")
    table = telemetry.run_latest_table(spark, d, out)
    want = tel.latest_per_key(spark.read.parquet(f"{d}/telemetry_records.parquet"))
    want = want.where("value IS NOT NULL").selectExpr(
        "key", "topic", "partition", "offset", "timestamp", "CAST(value AS STRING) AS value")
    assert normalized_rows([tuple(r) for r in table.collect()]) == normalized_rows(
        [tuple(r) for r in want.collect()])
    again = telemetry.run_latest_table(spark, d, out)
    assert normalized_rows([tuple(r) for r in again.collect()]) == normalized_rows(
        [tuple(r) for r in table.collect()])


def test_latest_table_merges_batches_and_tombstones(spark, tmp_path):
    table = stream.KeyedTable(str(tmp_path / "t"))
    s = stream.RECORD_SCHEMA
    b0 = [(b"A", b"1", "t", 0, 1, None, 0), (b"B", b"2", "t", 0, 2, None, 0)]
    b1 = [(b"A", None, "t", 0, 3, None, 0), (b"B", b"old", "t", 1, 9, None, 0)]
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    b0 = [r[:5] + (t0 + dt.timedelta(minutes=r[4]),) + r[6:] for r in b0]
    b1 = [r[:5] + ((t0 + dt.timedelta(minutes=r[4])) if r[0] == b"A" else t0,) + r[6:] for r in b1]
    table.merge_batch(spark.createDataFrame(b0, s), 0)
    table.merge_batch(spark.createDataFrame(b1, s), 1)
    got = {r.key: r.value for r in table.read(spark).collect()}
    assert got == {"B": "2"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_lag(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.well: r for r in telemetry.telemetry_ingest_lag(spark, d).collect()}
    rows = tel.readings(spark.read.parquet(f"{d}/telemetry_records.parquet")).collect()
    lags = {}
    for r in rows:
        if r.well is not None and r.device_ts is not None:
            delta = r.record_ts - r.device_ts
            micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
            lags.setdefault(r.well, []).append(micros / 1000.0)
    assert set(got) == set(lags)
    for well, ls in lags.items():
        g = got[well]
        ls.sort()
        assert g.readings == len(ls) and g.clock_ahead == sum(1 for x in ls if x < 0)
        assert abs(g.max_lag_ms - ls[-1]) < 1e-6
        for q, v in ((0.5, g.p50_lag_ms), (0.95, g.p95_lag_ms)):
            lo, hi = bisect.bisect_left(ls, v - 1e-9), bisect.bisect_right(ls, v + 1e-9)
            assert hi > lo
            assert lo - 0.01 * len(ls) - 1 <= q * len(ls) <= hi + 0.01 * len(ls) + 1


def test_stream_anomalies_equal_batch_scoring(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    streamed = telemetry.telemetry_anomaly_detection(spark, d)
    records = spark.read.parquet(f"{d}/telemetry_records.parquet")
    batch = stream.flag_anomalies(records.distinct(), stream.well_baseline(records))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.where("abs(z_score) <= 4").count() == 0
    assert streamed.groupBy("topic", "partition", "offset", "measurement").count().where("count > 1").count() == 0


def test_asof_latest_matches_bisect(spark):
    import bisect
    import datetime as dt
    import random
    from rigflow.operators.ordered import asof_latest
    rnd = random.Random(5)
    t0 = dt.datetime(2025, 1, 1)
    # Made-up readings for the test: one busy key, ties at equal instants, empty keys.
    right = [(rnd.choice(["hot", "hot", "hot", "b", "c"]), t0 + dt.timedelta(seconds=rnd.randint(0, 20000)),
              float(i)) for i in range(3000)]
    left = [(i, rnd.choice(["hot", "b", "c", "d"]),
             None if i % 97 == 0 else t0 + dt.timedelta(seconds=rnd.randint(-100, 20100))) for i in range(2000)]
    left += [(5000 + i, k, t) for i, (k, t, _v) in enumerate(right[:50])]
    ldf = spark.createDataFrame(left, "id long, key string, t timestamp")
    rdf = spark.createDataFrame(right, "key string, rt timestamp, v double")
    got = {r.id: r.m for r in asof_latest(ldf, rdf, ["key"], "t", "rt", ["v"], "m", block_micros=600_000_000).collect()}
    by_key = {}
    for k, t, v in right:
        by_key.setdefault(k, []).append((t, v))
    for k in by_key:
        by_key[k].sort()
    assert set(got) == {i for i, _k, _t in left}
    for i, k, t in left:
        rows = by_key.get(k, [])
        j = bisect.bisect_right([x[0] for x in rows], t) if t is not None else 0
        if t is None or j == 0:
            assert got[i] is None
        else:
            best_t = rows[j - 1][0]
            best_v = max(v for tt, v in rows if tt == best_t)
            assert got[i].rt == best_t and got[i].v == best_v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silent_periods(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = sorted((r.well, r.silent_from, r.silent_to) for r in telemetry.telemetry_silent_periods(spark, d).collect())
    rows = tel.readings(spark.read.parquet(f"{d}/telemetry_records.parquet")).collect()
    times = {}
    for r in rows:
        if r.well is not None and r.device_ts is not None:
            times.setdefault(r.well, set()).add(r.device_ts)
    want = []
    for well, ts in times.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 600:
                want.append((well, a, b))
    assert got == sorted(want)


def test_latest_table_across_batches_and_restart(spark, data_root, tmp_path):
    from pyspark.sql import functions as F
    d = os.path.join(data_root, "odd")
    src = spark.read.parquet(f"{d}/telemetry_records.parquet")
    landing = tmp_path / "landing"
    parts = [src.where(F.col("offset") % 4 == i) for i in range(4)]
    out = str(tmp_path / "latest")
    table = stream.KeyedTable(f"{out}/table")

    def run():
        records = stream.file_records(spark, str(landing / "*"), "*.parquet", max_files_per_trigger=1)
        stream.run_bounded(stream.upsert_latest(records, table, f"{out}/checkpoint"))

    for i in (0, 1):
        parts[i].coalesce(1).write.parquet(str(landing / f"batch{i}"))
    run()
    for i in (2, 3):
        parts[i].coalesce(1).write.parquet(str(landing / f"batch{i}"))
    run()
    commits = spark.read.parquet(f"{out}/table/commits").select("batch_id").distinct().count()
    assert commits >= 4
    want = tel.latest_per_key(src).where("value IS NOT NULL").selectExpr(
        "key", "topic", "partition", "offset", "timestamp", "CAST(value AS STRING) AS value")
    got = table.read(spark)
    assert normalized_rows([tuple(r) for r in got.collect()]) == normalized_rows([tuple(r) for r in want.collect()])
