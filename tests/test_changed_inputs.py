"""Inputs in unusual but valid forms: long XML comments, tables as folders, reordered headers, grown tables."""

from __future__ import annotations

import gzip
import os
import xml.dom.minidom

import numpy as np
from pyspark.sql import functions as F

from rigflow.operators import explain, metrics
from rigflow.plans import telemetry
from rigflow.sources.retail_csv import RETAIL_COLUMNS, read_retail_csv
from rigflow.sources.welllog_xml import parse_documents

LOGS = "<logs><log uid='1'><logData><mnemonicList>A</mnemonicList><data>1</data></logData></log></logs>"


def _well_formed(text: str) -> bool:
    try:
        xml.dom.minidom.parseString(text)
        return True
    except xml.parsers.expat.ExpatError:
        return False


def test_documents_are_judged_whole(spark):
    long = "<!-- " + "x - > " * 1500 + "-->"
    texts = [LOGS, f"<!-- made by <tool> v1 -->{LOGS}", long + LOGS, LOGS + long, f"{LOGS}\n<?end </x> ?>", "<?xml version='1.0'?>\n" + long + LOGS,
             LOGS + "tail", LOGS + "<more/>", long + LOGS + long + "tail", "<logs/>", "<logs/>tail", LOGS[:-3], LOGS + "<!-- </logs> -->"]
    rows = parse_documents(spark.createDataFrame(list(enumerate(texts)), "i int, xml string")).collect()
    assert {r.i: not r.malformed for r in rows} == {i: _well_formed(t) for i, t in enumerate(texts)}
    assert all(len(r.logs) == 1 for r in rows if not r.malformed and r.i != 9)


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    single = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{single}/telemetry_records.parquet").repartition(3).write.parquet(f"{tmp_path}/telemetry_records.parquet")
    for job in (telemetry.decode_telemetry_stream, telemetry.latest_record_per_well, telemetry.telemetry_anomaly_detection):
        first, second = (sorted(map(str, job(spark, str(d)).select(F.xxhash64("*") if job is not telemetry.telemetry_anomaly_detection
                                                                   else F.xxhash64("topic", "partition", "offset", "measurement")).collect()))
                         for d in (single, tmp_path))
        assert first == second and first


def test_small_wells_are_scored_against_all_wells(spark, data_root):
    from rigflow.streaming.telemetry import well_baseline
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "telemetry_records.parquet"))
    baseline = well_baseline(records)
    wells = {r.well for r in telemetry.parse_telemetry_readings(spark, os.path.join(data_root, "sf0.001")).select("well").distinct().collect()}
    assert {r.well for r in baseline.select("well").distinct().collect()} == wells - {None}
    assert baseline.where("not own_baseline").count() > 0


def test_reordered_csv_header(spark, tmp_path):
    names = list(reversed(RETAIL_COLUMNS))
    with gzip.open(tmp_path / "a.csv.gz", "wt") as file:
        file.write(",".join(names) + "\n" + ",".join(f"value of {n}" for n in names) + "\n")
    assert read_retail_csv(spark, str(tmp_path)).first().asDict() == {n: f"value of {n}" for n in RETAIL_COLUMNS}


def test_grid_ends_are_exact_percentiles(spark):
    values = np.random.default_rng(1).integers(0, 5000, 3000)
    grid = explain.feature_grids(spark.createDataFrame([(int(v),) for v in values], "x int"), ["x"])["x"]
    assert np.allclose(grid, np.linspace(*np.percentile(values, [5, 95]), 100))


def test_accuracy_of_no_rows(spark):
    assert tuple(metrics.accuracy(spark.createDataFrame([], "a int, b int"), "a", "b").first()) == (0, 0, None)
