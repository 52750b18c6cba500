"""Rig states and mud alerts against reference SQL, and alerts under late arrival and restarts."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from tests.conftest import assert_same_rows, normalized_rows
from rigflow.operators import rig_feed as feed
from rigflow.plans import rig_feed
from rigflow.streaming import mud_alerts as mud
from rigflow.streaming.telemetry import RECORD_SCHEMA, file_records, run_bounded

TABLES = ["rig_feed_records"]


def rows_of(df):
    return normalized_rows([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rig_states_equal_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = rig_feed.rig_state_per_well(spark, d)
    assert_same_rows(got, rig_feed.RIG_STATE_PER_WELL_SQL, d, TABLES)
    assert {"drilling", "tripping", "idle"} <= {r.state for r in got.select("state").distinct().collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trips_equal_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = rig_feed.trip_sheets(spark, d)
    assert_same_rows(got, rig_feed.TRIP_SHEETS_SQL, d, TABLES)
    assert got.where("readings > 10 and pulled_m > 0").count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mud_alerts_equal_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = rig_feed.mud_gain_loss_alerts(spark, d)
    assert got.count() > 0
    assert_same_rows(got, rig_feed.MUD_GAIN_LOSS_ALERTS_SQL, d, TABLES)


def test_alerts_do_not_depend_on_arrival_or_restarts(spark, data_root, tmp_path):
    """The records in three lots without order: one stream run after each lot, resumed from its checkpoint."""
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "rig_feed_records.parquet"))
    lots, counts = table.withColumn("lot", F.abs(F.xxhash64("offset", "topic")) % 3), []
    for lot in range(3):
        part = lots.where(F.col("lot") == lot).drop("lot").orderBy(F.rand(lot)).coalesce(1)
        part.write.mode("append").parquet(str(tmp_path / "landing"))
        got = rig_feed.run_mud_alerts(file_records(spark, str(tmp_path / "landing")), str(tmp_path / "out"))
        counts.append(rows_of(got))
    assert counts[0] != counts[2]
    assert counts[2] == rows_of(rig_feed.mud_gain_loss_alerts(spark, os.path.join(data_root, "sf0.001")))
    # A batch that runs twice appends its rows twice.
    path = str(tmp_path / "out" / "stretches")
    spark.read.parquet(path).where("batch = 2").write.mode("append").parquet(path)
    assert rows_of(mud.mud_alerts(spark, path)) == counts[2]


def record(t: str, offset: int, **fields):
    """A telemetry record made up for the test."""
    payload = json.dumps({"well": "W1", "ts": f"2025-05-0{t}Z", **fields}).encode()
    return (b"W1", payload, "rigwork.W1", 0, offset, None, 0)


def test_late_readings_correct_alerts(spark, tmp_path):
    pumping = {"flow_in_lpm": 900.0}
    lots = [
        [record("1T23:50:00.000", 1, pit_total_m3=50.0, **pumping), record("1T23:58:00.000", 2, pit_total_m3=52.5, **pumping),
         record("2T00:04:00.000", 3, pit_total_m3=53.0, **pumping)],
        [record("2T00:00:00.000", 9, pit_total_m3=50.5, **pumping)],  # breaks the alert in two
        [record("2T00:00:00.000", 10, pit_total_m3=50.5, flow_in_lpm=0.0)]]  # replaces it, and doesn't count
    found = []
    for lot in lots:
        spark.createDataFrame(lot, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        alerts = rig_feed.run_mud_alerts(file_records(spark, str(tmp_path / "in")), str(tmp_path / "out"))
        found.append(sorted((r.kind, r.readings, r.largest_change) for r in alerts.collect()))
    assert found == [[("gain", 2, 3.0)], [("gain", 1, 2.5), ("gain", 1, 3.0)], [("gain", 2, 3.0)]]


def test_old_state_is_let_go(spark, tmp_path):
    """With a limit on lateness, readings older than that are ignored once the stream has moved on."""
    high = lambda t, offset, pit: record(t, offset, pit_total_m3=pit, flow_in_lpm=900.0)
    for lot in ([high("1T00:00:00.000", 1, 50.0), high("1T00:05:00.000", 2, 53.0)], [high("7T00:00:00.000", 3, 50.0)],
                [high("1T00:02:00.000", 4, 60.0), high("7T00:05:00.000", 5, 47.0)]):
        spark.createDataFrame(lot, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        run_bounded(mud.watch_mud(file_records(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "check"), late_by="1 day"))
    alerts = mud.mud_alerts(spark, str(tmp_path / "out")).collect()
    assert sorted((r.kind, r.largest_change) for r in alerts) == [("gain", 3.0), ("loss", -3.0)]


def test_time_in_a_state_is_cut_at_midnight(spark):
    at = lambda t, **f: record(t, int(t[0] + t[2:10].replace(":", "")), depth_m=900.0, bit_depth_m=900.0, rpm=100.0, wob_kkgf=9.0, **f)
    rows = [at("1T23:55:00.000", flow_in_lpm=900.0), at("2T00:01:00.000", flow_in_lpm=0.0), at("2T00:11:00.000", flow_in_lpm=None),
            at("2T00:21:00.001", flow_in_lpm=900.0)]
    states = feed.classified(feed.feed_readings(spark.createDataFrame([*rows, rows[0]], RECORD_SCHEMA)))
    got = sorted((r.day.day, r.state, r.readings, r.seconds) for r in feed.time_per_state(states).collect())
    assert got == [(1, "drilling", 1, 300.0), (2, "drilling", 1, 60.0), (2, "idle", 1, 600.0), (2, "unknown", 1, 0.0)]
