"""Baskets, customer segments and CSV exports with differing columns."""

from __future__ import annotations

import gzip
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from tests.conftest import assert_same_rows

from rigflow.operators import baskets, retail as lines
from rigflow.plans import retail
from rigflow.sources.retail_csv import RETAIL_COLUMNS, stage_exports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_bought_together_equal_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = retail.products_bought_together(spark, d)
    assert_same_rows(got, retail.PRODUCTS_BOUGHT_TOGETHER_SQL, d, ["retail_orders"])
    assert got.count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_equals_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(retail.customer_retention(spark, d), retail.CUSTOMER_RETENTION_SQL, d, ["retail_orders"])


def test_months_without_customers(spark):
    """Made up: a cohort with a month when nobody bought, and one after a year's end."""
    rows = [order("1", "1")[:4] + ("2023-11-30 10:00:00",) + order("1", "1")[5:], order("1", "2"), order("2", "3"), order("2", "c4")]
    got = lines.retention(spark.createDataFrame([*rows, rows[0]], ", ".join(f"{c} string" for c in RETAIL_COLUMNS))).collect()
    assert sorted((str(r.cohort), r.months_later, r.active, r.retention) for r in got) == [
        ("2023-11-01", 0, 1, 1.0), ("2023-11-01", 1, 0, 0.0), ("2023-11-01", 2, 1, 1.0), ("2024-01-01", 0, 1, 1.0)]


@pytest.mark.parametrize("piece", [3, 200])
def test_pairs_equal_counting_all_of_them(spark, piece):
    """Baskets of up to 40 items, one of them in a tenth of the pairs allowed to a row."""
    rng = random.Random(2)
    held = {b: set(rng.choices("abcdefghijklmnopqrstuvwxyzäöü01234", k=rng.choice([1, 2, 5, 40]))) for b in range(60)}
    pairs = Counter(p for own in held.values() for p in itertools.combinations(sorted(own), 2))
    items = spark.createDataFrame([(b, i) for b, own in held.items() for i in own], "b int, i string")
    got = {(r.a, r.b): r.both for r in baskets.frequent_pairs(items, "b", "i", 0.2, piece).collect()}
    assert got == {p: n for p, n in pairs.items() if n >= 12} and got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_features_equal_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = lines.customer_features(spark.read.parquet(f"{d}/retail_orders.parquet"))
    assert_same_rows(got, retail.CUSTOMER_FEATURES_SQL, d, ["retail_orders"])


def silhouette(x: np.ndarray, label: np.ndarray) -> float:
    d = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    scores = []
    for i in range(len(x)):
        own = label == label[i]
        a = d[i][own].sum() / max(own.sum() - 1, 1)
        b = min(d[i][label == c].mean() for c in set(label) - {label[i]})
        scores.append(0.0 if own.sum() == 1 else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_segments_are_settled_and_best(spark, data_root):
    import glob
    rows = retail.segment_customers(spark, os.path.join(data_root, "sf0.01")).collect()
    x = np.array([[r.recency_days, r.frequency, r.monetary] for r in rows], float)
    x, label = x / x.std(axis=0, ddof=1), np.array([r.segment for r in rows])
    assert sorted(set(label)) == list(range(label.max() + 1))
    means = np.array([x[label == c].mean(axis=0) for c in range(label.max() + 1)])
    d = ((x[:, None] - means[None]) ** 2).sum(axis=2)
    assert d.min(axis=1).sum() > 0.99 * d[np.arange(len(x)), label].sum()
    newest = max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/rigflow/customer_segments/*"), key=os.path.getmtime)
    scores = {r.k: r.silhouette for r in spark.read.parquet(f"{newest}/silhouettes").collect()}
    assert set(scores) == set(range(2, 10))
    assert silhouette(x, label) == pytest.approx(max(scores.values()), rel=1e-6)


def order(customer: str, invoice: str, day: int = 1, price: str = "2.5"):
    return (invoice, "10001", "mug", "2", f"2024-01-{day:02d} 10:00:00", price, customer, "France")


def test_few_or_equal_customers_are_one_segment(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in RETAIL_COLUMNS)
    for rows, want in (([], {}), ([order("1", "1")], {"1": 0}), ([order("1", "1"), order("2", "2", 9, "80")], {"1": 0, "2": 1}), ([order("1", "1"), order("2", "2"), order("3", "c3"), order(" ", "4")], {"1": 0, "2": 0})):
        d = str(tmp_path / str(len(rows)))
        spark.createDataFrame(rows, schema).write.parquet(f"{d}/retail_orders.parquet")
        got = {r.CustomerID: r.segment for r in retail.segment_customers(spark, d).collect()}
        assert got.keys() == want.keys() and sorted(got.values()) == sorted(want.values())


def test_exports_with_differing_columns(spark, tmp_path):
    """Files made up for the test: reordered and further columns, line breaks in cells, a missing column, no records."""
    def export(name: str, text: str) -> None:
        with gzip.open(tmp_path / f"{name}.csv.gz", "wt") as file:
            file.write(text)

    value = {c: f"{c} 1" for c in RETAIL_COLUMNS} | {"Description": 'a "b",\n c ', "InvoiceDate": "2024-02-03 10:00:00", "CustomerID": ""}
    quoted = lambda names: ",".join('"' + value.get(c, "more").replace('"', '""') + '"' if value.get(c, "more") else "" for c in names)
    plain, turned = list(RETAIL_COLUMNS), ["Note", *reversed(RETAIL_COLUMNS)]
    export("a", ",".join(plain) + "\n" + quoted(plain) + "\n" + quoted(plain) + "\n")
    export("b", ",".join(turned) + "\n" + quoted(turned) + "\n")
    export("c", ",".join(plain[1:]) + "\n" + quoted(plain[1:]) + "\n")
    export("d", "")
    export("e", ",".join(plain) + "\n" + "1,2,mug\n")
    got = retail.load_exports(spark, str(tmp_path))
    assert got.columns == ["month", *RETAIL_COLUMNS]
    row = tuple(v or None for v in value.values())
    assert sorted(map(tuple, got.collect()), key=str) == sorted([("2024-02", *row)] * 3 + [("unknown", "1", "2", "mug", *[None] * 5)], key=str)
    out = str(tmp_path / "out")
    stage_exports(spark, str(tmp_path / "*.gz"), out)
    refused = {os.path.basename(r.path): r.missing for r in spark.read.parquet(f"{out}/refused").collect()}
    assert refused == {"c.csv.gz": ["InvoiceNo"], "d.csv.gz": plain}
