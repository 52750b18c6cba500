"""Well-log profiling jobs against brute-force versions of their rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
import welllog_rules as ref
from test_welllog import DOCS, _expected_logs, _files, _landed

from rigflow.operators import welllog as wl
from rigflow.plans import welllogs


@pytest.fixture(scope="module", params=["handmade", "sf0.01", "odd"])
def folder(request, spark, data_root, tmp_path_factory):
    docs = DOCS if request.param == "handmade" else _landed(data_root, request.param)
    path = tmp_path_factory.mktemp(request.param)
    _files(spark, docs).write.parquet(str(path / "well_log_files.parquet"))
    logs, _bad = _expected_logs(docs)
    return str(path), [g for g in logs if g["status"] == "ok"]


def _bound(ok):
    """(path, log_no, CURVE, value) for every bound, non-null cell, TIME left out."""
    out = []
    for g in ok:
        for line in g["lines"]:
            cells = line.split(",")
            for pos, name in enumerate(g["names"]):
                if pos < len(cells) and name.upper() != "TIME":
                    out.append((g["path"], g["log_no"], name.upper(), cells[pos]))
    return out


def _num(v):
    t = v.strip(ref.WS)
    return float(t) if ref.NUMBER.match(t) else None


def test_curve_catalog(spark, folder):
    path, ok = folder
    got = {r.curve: (r.logs, r.wells) for r in welllogs.curve_catalog(spark, path).collect()}
    logs, wells = defaultdict(set), defaultdict(set)
    for g in ok:
        for n in g["names"]:
            logs[n.upper()].add((g["path"], g["log_no"]))
            if g["well"] is not None:
                wells[n.upper()].add(g["well"])
    assert got == {c: (len(logs[c]), len(wells[c])) for c in logs}


def test_header_variants(spark, folder):
    path, ok = folder
    got = {r.header: (r.logs, r.curves, r.first_path) for r in welllogs.header_variants(spark, path).collect()}
    groups = defaultdict(list)
    for g in ok:
        groups[",".join(g["names"])].append(g)
    assert got == {h: (len(v), len(v[0]["names"]), min(x["path"] for x in v)) for h, v in groups.items()}


def test_curve_value_profile(spark, folder):
    path, ok = folder
    got = {r.curve: r for r in welllogs.curve_value_profile(spark, path).collect()}
    per = defaultdict(list)
    for _p, _n, curve, value in _bound(ok):
        per[curve].append(value)
    assert set(got) == set(per)
    for curve, values in per.items():
        nums = [x for x in (_num(v) for v in values) if x is not None]
        r = got[curve]
        assert (r.cells, r.numeric, r.distinct_values) == (len(values), len(nums), len(set(nums)))
        assert r.min_value == (min(nums) if nums else None) and r.max_value == (max(nums) if nums else None)
        assert r.integral == (all(x == math.floor(x) for x in nums) if nums else None)


def test_constant_curves(spark, folder):
    path, ok = folder
    got = {(r.path, r.log_no, r.curve): (r.value, r.cells) for r in welllogs.constant_curves(spark, path).collect()}
    per = defaultdict(list)
    for p, n, curve, value in _bound(ok):
        x = _num(value)
        if x is not None:
            per[(p, n, curve)].append(x)
    assert got == {k: (v[0], len(v)) for k, v in per.items() if len(set(v)) == 1}


def _wide(ok):
    return [row for g in ok for row in ref.wide_rows(g, wl.WIDE_CURVES)]


def test_well_log_coverage(spark, folder):
    path, ok = folder
    got = {r.well: (r.logs, r.rows, r.first_time, r.last_time)
           for r in welllogs.well_log_coverage(spark, path).collect()}
    logs, rows, times = defaultdict(int), defaultdict(int), defaultdict(list)
    for g in ok:
        logs[g["well"]] += 1
        rows[g["well"]] += len(g["lines"])
        for row in ref.wide_rows(g, wl.WIDE_CURVES):
            if row[4] is not None:
                times[g["well"]].append(row[4])
    want = {w: (logs[w], rows[w], min(times[w]) if times[w] else None, max(times[w]) if times[w] else None)
            for w in logs}
    assert got == want


def test_log_time_order_violations(spark, folder):
    path, ok = folder
    got = sorted((r.path, r.log_no, r.row_no, r.time, r.previous_row_no, r.previous_time)
                 for r in welllogs.log_time_order_violations(spark, path).collect())
    want = []
    for g in ok:
        prev = None
        for row in ref.wide_rows(g, wl.WIDE_CURVES):
            t = row[4]
            if t is None:
                continue
            if prev is not None and t <= prev[1]:
                want.append((g["path"], g["log_no"], row[3], t, prev[0], prev[1]))
            prev = (row[3], t)
    assert got == sorted(want)


def test_approx_curve_quantiles(spark, folder):
    path, ok = folder
    per = defaultdict(list)
    for _p, _n, curve, value in _bound(ok):
        x = _num(value)
        if x is not None:
            per[curve].append(x)
    got = {r.curve: r for r in welllogs.approx_curve_quantiles(spark, path).collect()}
    assert set(got) == set(per)
    for curve, nums in per.items():
        nums.sort()
        r = got[curve]
        assert r.n == len(nums) and nums[0] <= r.p05 <= r.p50 <= r.p95 <= nums[-1]
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in nums if x < v)
            hi = sum(1 for x in nums if x <= v)
            assert lo - 0.01 * len(nums) - 1 <= q * len(nums) <= hi + 0.01 * len(nums) + 1


def test_times_are_instants():
    assert ref.to_instant("2025-01-01T00:00:00.5Z") == dt.datetime(2025, 1, 1, 0, 0, 0, 500000)
