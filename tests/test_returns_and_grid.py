"""Returns matched with purchases against a queue, and logs on a time grid against plain interpolation."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict, deque

import pytest

from rigflow.operators import retail, welllog
from rigflow.plans import retail as retail_jobs
from rigflow.plans import welllogs

RETAIL = "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, CustomerID string"


def queue_matches(lines: list) -> Counter:
    groups = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in lines:
        try:
            at = dt.datetime.strptime(r.InvoiceDate or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if (r.CustomerID or "").strip() and re.match("[0-9]", r.StockCode or "") and re.fullmatch(r"\s*[+-]?[0-9]+\s*", r.Quantity or ""):
            groups[r.CustomerID, r.StockCode][at, r.InvoiceNo][int(r.Quantity) < 0] += abs(int(r.Quantity))
    out = Counter()
    for key, invoices in groups.items():
        open_units, waiting = deque(), deque(sorted((at, no, units[0]) for (at, no), units in invoices.items() if units[0]))
        for (at, no), (_, left) in sorted(invoices.items()):
            while waiting and waiting[0][0] < at:
                open_units.append(list(waiting.popleft()))
            while left and open_units:
                bought_at, bought, units = open_units[0]
                taken = min(left, units)
                out[(*key, no, at, bought, bought_at, taken, (at.date() - bought_at.date()).days)] += 1
                left, open_units[0][2] = left - taken, units - taken
                if not open_units[0][2]:
                    open_units.popleft()
            if left:
                out[(*key, no, at, None, None, left, None)] += 1
    return out


def test_made_up_returns_equal_a_queue(spark):
    import random
    rng = random.Random(4)
    rows = [(f"{rng.choice('5C')}{rng.randint(1, 9)}", rng.choice(["1a", "2", "POST"]), str(rng.randint(-6, 6)),
             f"2011-01-0{rng.randint(1, 9)} 0{rng.randint(8, 9)}:00:00", rng.choice(["7", "8", " ", None])) for _ in range(600)]
    rows += [(None,) * 5, ("51", "2", "x", "2011-01-01 08:00:00", "7"), ("51", "2", "-3", "soon", "7")]
    df = spark.createDataFrame(rows, RETAIL)
    assert Counter(map(tuple, retail.returns_by_purchase(df).collect())) == queue_matches(df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returns_of_sample_tables_equal_a_queue(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = queue_matches(spark.read.parquet(f"{path}/retail_orders.parquet").collect())
    assert Counter(map(tuple, retail_jobs.match_returns_to_purchases(spark, path).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_logs_on_a_time_grid(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    points, want = defaultdict(dict), defaultdict(dict)
    curves = [c for c in welllog.WIDE_CURVES if c != "TIME"]
    for r in sorted(welllogs.wide_table(spark, path).collect(), key=lambda r: r.row_no):
        for c in curves if r.TIME else ():
            if r[c] is not None:
                points[r.path, r.log_no, r.well, c][round(r.TIME.timestamp() * 10**6)] = r[c]
    step = 10 * 10**6
    for (*log, c), found in points.items():
        times = sorted(found)
        for t, after in zip(times, [*times[1:], None], strict=True):
            if t % step == 0:
                want[*log, t][c] = found[t]
            if after and after - t <= 300 * 10**6:
                for g in range((t // step + 1) * step, after, step):
                    want[*log, g][c] = found[t] + (found[after] - found[t]) * (g - t) / (after - t)
    got = welllogs.regular_time_logs(spark, path).collect()
    assert len(got) == len(want) > 0
    for r in got:
        values = want[r.path, r.log_no, r.well, round(r.time.timestamp() * 10**6)]
        assert {c: r[c] for c in curves if r[c] is not None} == pytest.approx(values)
