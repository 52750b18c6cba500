"""Column helpers on edge cases, against plain-Python statements of the same rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from rigflow.functions.text import count_commas, split_commas, strip_ws, to_instant, to_long, to_number

TEXTS = ["12", " 12 ", "-3.5", "+.5", "5.", "1e5", "1E-03", "-0", "1d", "1f", "NaN", "Infinity", "0x1A",
         "1,5", "", "  ", "\t7\n", "1e", "e5", ".", "--1", "12.0", "9" * 30, None]
NUMBER = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def test_numbers_and_integers(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    rows = df.select("t", to_number("t").alias("n"), to_long("t").alias("l")).collect()
    for r in rows:
        t = None if r.t is None else r.t.strip(" \t\n\r\x0b\x0c")
        want_n = float(t) if t is not None and NUMBER.match(t) else None
        assert r.n == want_n, r.t
        want_l = int(t) if t is not None and re.match(r"^[+-]?[0-9]+$", t) and abs(int(t)) < 2**63 else None
        assert r.l == want_l, r.t


def test_strip_split_and_count(spark):
    texts = [" a,b ,\t", "\n\r\x0b x \x0c", ",,", "", "a"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", strip_ws("t").alias("s"), split_commas("t").alias("parts"), count_commas("t").alias("c")).collect()
    for r in rows:
        assert r.s == r.t.strip(" \t\n\r\x0b\x0c")
        assert list(r.parts) == r.t.split(",")
        assert r.c == r.t.count(",")


@pytest.mark.parametrize("text,ok", [("2025-04-01T00:00:42.124Z", True), (" 2025-04-01T00:00:42Z ", True),
                                     ("2025-04-01 00:00:42", True), ("2025-04-01T00:00:42+02:00", True),
                                     ("2025-04-01T00:00Z", True), ("2025-02-30T00:00:00Z", False),
                                     ("2025-04-01", False), ("1234", False), ("bad", False), ("", False)])
def test_instants(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(to_instant("t").alias("i")).first().i
    assert (got is not None) == ok


def test_instants_are_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        df = spark.createDataFrame([("2025-04-01T00:00:00",), ("2025-04-01T00:00:00Z",)], "t string")
        micros = [r.u for r in df.select(F.unix_micros(to_instant("t")).alias("u")).collect()]
        assert micros[0] == micros[1] == 1743465600 * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_typed_retail_dates_are_utc(spark):
    from rigflow.sources.retail_csv import typed
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        cols = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
        df = spark.createDataFrame([("1", "2", "d", "3", "2024-12-01 08:26:00", "1.5", "7", "UK")], cols)
        got = typed(df).select(F.unix_micros("InvoiceDate").alias("u")).first().u
        assert got == 1733041560 * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
