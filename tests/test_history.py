"""The merged well history against the order of precedence applied row by row."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from tests.conftest import normalized_rows

from rigflow.plans import history, telemetry, welllogs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_takes_each_value_by_precedence(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    modified = {r.path: r.modified_at for r in spark.read.parquet(f"{d}/well_log_files.parquet").select("path", "modified_at").collect()}
    groups = defaultdict(list)
    for r in welllogs.wide_table(spark, d).where("well is not null and TIME is not null").collect():
        groups[r.well, r.TIME].append(((1, modified[r.path], r.path, r.log_no, r.row_no), [r[c] for c in history.SAME]))
    for r in telemetry.parse_telemetry_readings(spark, d).where("well is not null and device_ts is not null").collect():
        groups[r.well, r.device_ts].append(((0, None, r.topic, r.partition, r.offset), [r[f] for f in history.SAME.values()]))
    want = []
    for (well, time), rows in groups.items():
        logs = sorted((r for r in rows if r[0][0]), key=lambda r: r[0][1:], reverse=True)
        feed = sorted((r for r in rows if not r[0][0]), key=lambda r: r[0][2:], reverse=True)
        best = [next((v[i] for _, v in logs + feed if v[i] is not None), None) for i in range(len(history.SAME))]
        want.append((well, time, *best, len(logs), len(feed)))
    got = history.unified_well_history(spark, d)
    assert normalized_rows([tuple(r) for r in got.collect()]) == normalized_rows(want)
    assert got.where("log_rows > 0").count() > 0 and got.where("feed_rows > 0").count() > 0


def test_each_measurement_takes_its_own_best_row(spark):
    """Six rows of one well and time: the last file's log first, then greater numbers, the feed last."""
    day = lambda d: dt.datetime(2025, 4, d)
    rest = [None] * (len(history.SAME) - 3)
    logs = [("W1", day(1), day(9), "a", 1, 1, 1.0, None, None, *rest), ("W1", day(1), day(8), "z", 9, 9, 2.0, 2.0, None, *rest),
            ("W1", day(1), day(8), "z", 9, 8, 3.0, 3.0, None, *rest), (None, day(1), day(8), "z", 9, 7, 3.0, 3.0, None, *rest)]
    feed = [("W1", day(1), "t", 0, 5, 4.0, 4.0, 4.0, *rest), ("W1", day(1), "t", 1, 2, 5.0, 5.0, 5.0, *rest), ("W1", day(1), "t", 1, 3, 6.0, 6.0, None, *rest),
            ("W1", None, "t", 1, 4, 7.0, 7.0, 7.0, *rest), ("W2", day(1), "t", 1, 9, None, 8.0, 8.0, *rest)]
    numbers = lambda names: ", ".join(f"{n} double" for n in names)
    merged = history.merge_history(
        spark.createDataFrame(logs, "well string, TIME timestamp, modified_at timestamp, path string, log_no int, row_no long, " + numbers(history.SAME)),
        spark.createDataFrame(feed, 'well string, device_ts timestamp, topic string, partition int, offset long, ' + numbers(history.SAME.values())))
    got = {r.well: (r.DEPTH, r.HOOKLOAD, r.SPP, r.log_rows, r.feed_rows) for r in merged.collect()}
    assert got == {"W1": (1.0, 2.0, 5.0, 3, 3), "W2": (None, 8.0, 8.0, 0, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_depth_indexed_logs_equal_grouping_all_rows(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    texts, metres = {}, defaultdict(list)
    for r in sorted(spark.read.parquet(f"{d}/well_log_files.parquet").select("xml", "path").collect(), key=lambda r: r.path):
        texts.setdefault(r.xml, r.path)
    kept = set(texts.values())
    for r in welllogs.wide_table(spark, d).where("well is not null and DEPTH is not null").collect():
        if r.path in kept:
            metres[r.well, float(math.floor(r.DEPTH))].append(r)
    names, want = ["HOOKLOAD", "SPP", "ROP", "TORQUE", "RPM", "WOB", "FLOW_IN"], {}
    for key, rows in metres.items():
        values = {c: [r[c] for r in rows if r[c] is not None] for c in (*names, "TIME")}
        want[key] = [len(rows), min(values["TIME"], default=None), max(values["TIME"], default=None),
                     *[pytest.approx(math.fsum(values[c]) / len(values[c]), rel=1e-12) if values[c] else None for c in names]]
    got = welllogs.depth_indexed_logs(spark, d).collect()
    assert {(r.well, r.depth_m): list(r)[2:] for r in got} == want and len(got) == len(want)
