"""Gzip CSV round trip and the typed read, with made-up awkward rows."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rigflow.plans import retail
from rigflow.sources.retail_csv import RETAIL_COLUMNS, read_retail_csv, read_retail_csv_typed, write_retail_csv

# Made-up order lines for the test: quotes, commas, a line break, padding, NA, bad numbers.
ROWS = [
    ("536365", "85123A", 'WHITE "HANGING" HEART, T-LIGHT', "6", "2024-12-01 08:26:00", "2.55", "17850", "United Kingdom"),
    ("C536379", "D", "Discount\nline", "-1", "2024-12-01 09:41:00", "27.50", None, "United Kingdom"),
    ("536370", "22728", "ALARM CLOCK  ", " 24 ", " 2024-12-01 08:45:00", "3.75 ", "12583", "France"),
    ("536371", "POST", None, "x", "bad date", "NA", "NA", "Norway"),
    ("536372", "22633", "", "2", "2024-12-01 09:01:00", "1.85", "", "United Kingdom"),
]


def test_round_trip_keeps_every_cell(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "InvoiceNo string, StockCode string, Description string, Quantity string, "
                                     "InvoiceDate string, UnitPrice string, CustomerID string, Country string")
    path = str(tmp_path / "csv")
    write_retail_csv(df, path)
    assert any(f.endswith(".csv.gz") for f in os.listdir(path))
    back = read_retail_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_typed_read(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "InvoiceNo string, StockCode string, Description string, Quantity string, "
                                     "InvoiceDate string, UnitPrice string, CustomerID string, Country string")
    path = str(tmp_path / "csv")
    write_retail_csv(df, path)
    rows = {r.InvoiceNo: r for r in read_retail_csv_typed(spark, path).collect()}
    assert rows["536370"].Quantity == 24 and rows["536370"].UnitPrice == 3.75
    assert rows["536370"].Description == "ALARM CLOCK"
    assert str(rows["536370"].InvoiceDate) == "2024-12-01 08:45:00"
    assert rows["536371"].Quantity is None and rows["536371"].UnitPrice is None
    assert rows["536371"].InvoiceDate is None and rows["536371"].CustomerID is None
    assert rows["536372"].CustomerID is None


def test_table_round_trip(spark, data_root, tmp_path):
    for folder in ["sf0.01", "odd"]:
        src = spark.read.parquet(os.path.join(data_root, folder, "retail_orders.parquet"))
        path = str(tmp_path / folder)
        write_retail_csv(src, path)
        back = read_retail_csv(spark, path)
        assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0
        per_country = retail.profile_orders_csv(spark, path)
        direct = retail.customers_per_country(spark, os.path.join(data_root, folder))
        assert per_country.exceptAll(direct).count() == 0 and direct.exceptAll(per_country).count() == 0


TEXT = st.one_of(st.none(), st.text(alphabet='ab ,"\n\t\r;x1', max_size=8))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(*[TEXT] * 8), min_size=1, max_size=20))
def test_any_text_round_trips(spark, tmp_path_factory, rows):
    schema = ", ".join(f"{c} string" for c in RETAIL_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path_factory.mktemp("csv") / "out")
    write_retail_csv(df, path)
    back = read_retail_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
