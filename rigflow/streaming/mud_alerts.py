"""Alerts when a pumping well gains or loses mud, from a live feed whose readings can be late.

The state of the stream is kept for each well and block of six hours: the block's readings
and those of the 15 minutes before it. Whenever readings arrive, however late, the stretches
of gains, losses and steady mud of their blocks are worked out anew and appended to a table
with the number of the micro-batch. The latest version of every block counts, and stretches
that meet at the edge of two blocks are one. So the alerts follow from the readings alone,
not from the order or the batches in which they came, and a batch that runs again after a
restart only repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rigflow.operators.rig_feed import HOUR, PUMPING, SECOND
from rigflow.operators.telemetry import RECORD_KEY, readings

BLOCK = 6 * HOUR
BEFORE = 900 * SECOND  # a change is measured against the earliest reading of so much time
CHANGE = 2.0  # cubic metres that make a gain or a loss

STATE = "t array<bigint>, topic array<string>, partition array<int>, offset array<bigint>, pit array<double>"
STRETCHES = "well string, block bigint, kind string, started bigint, ended bigint, readings bigint, largest_change double"


def pit_levels(records: DataFrame) -> DataFrame:
    """Readings with a well and a time, and the level of the pits where it counts: while pumping.

    Each is given to its own block of time, and to the next one if that needs it.
    """
    rows = readings(records, dedupe=False).where("well is not null and device_ts is not null")
    t = F.unix_micros("device_ts")
    blocks = F.array_distinct(F.array(F.floor(t / F.lit(BLOCK)), F.floor((t + BEFORE) / F.lit(BLOCK))))
    return rows.select("well", "device_ts", F.explode(blocks).alias("block"), t.alias("t"), *RECORD_KEY,
                       F.when(F.col("flow_in_lpm") >= PUMPING, F.col("pit_total_m3")).alias("pit"))


def stretches(t: np.ndarray, pit: np.ndarray, since: int) -> list[tuple[str, int, int, int, float]]:
    """Longest stretches of gains, losses and steady mud among a well's readings from ``since`` on:
    (kind, first time, last time, readings, change furthest from 0). Times are in order."""
    change = np.round(pit - pit[np.searchsorted(t, t - BEFORE)], 6)[t >= since]
    t = t[t >= since]
    kind = np.where(change >= CHANGE, 1, np.where(change <= -CHANGE, -1, 0))
    edges = np.flatnonzero(np.diff(kind, prepend=9, append=9))
    return [({1: "gain", -1: "loss", 0: "steady"}[int(kind[a])], int(t[a]), int(t[b - 1]), int(b - a),
             float(max(change[a:b], key=abs))) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _update_block(key: tuple[Any, ...], frames: Iterator[pd.DataFrame], state: GroupState, expires: bool) -> Iterator[pd.DataFrame]:
    """Add readings to a block's state and return all its stretches; one without readings if nothing counts."""
    if state.hasTimedOut:
        state.remove()
        return
    well, block = key
    held = {t: (*order, pit) for t, *order, pit in zip(*state.get, strict=True)} if state.exists else {}
    for frame in frames:
        pits = frame["pit"].astype(object).where(frame["pit"].notna(), None)
        for t, *order, pit in zip(frame["t"], frame["topic"], frame["partition"], frame["offset"], pits, strict=True):
            if t not in held or held[t][:3] < tuple(order):
                held[t] = (*order, pit)
    times = sorted(held)
    state.update(([int(t) for t in times], *([kind(held[t][i]) for t in times] for i, kind in enumerate((str, int, int))),
                  [held[t][3] for t in times]))
    if expires:
        state.setTimeoutTimestamp(max((int(block) + 2) * BLOCK // 1000, state.getCurrentWatermarkMs() + 1))
    kept = [t for t in times if held[t][3] is not None]
    found = stretches(np.array(kept, np.int64), np.array([held[t][3] for t in kept], float), block * BLOCK)
    rows = [(well, block, *s) for s in found or [("steady", block * BLOCK, block * BLOCK, 0, 0.0)]]
    yield pd.DataFrame(rows, columns=["well", "block", "kind", "started", "ended", "readings", "largest_change"])


def watch_mud(records: DataFrame, path: str, checkpoint: str, late_by: str | None = None,
              available_now: bool = True) -> StreamingQuery:
    """Keep the alerts of a stream of telemetry records under ``path``; read them with :func:`mud_alerts`.

    Started again with the same folders, the stream goes on where it stopped. ``late_by``
    (such as "30 days") lets go of blocks that old, and of readings that come later still;
    without it readings may be late by any time, and the state grows with the feed.
    """
    levels = pit_levels(records)
    if late_by:
        levels = levels.withWatermark("device_ts", late_by)

    def update(key: tuple[Any, ...], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return _update_block(key, frames, state, expires=late_by is not None)

    changed = levels.groupBy("well", "block").applyInPandasWithState(
        update, STRETCHES, STATE, "update", GroupStateTimeout.EventTimeTimeout if late_by else GroupStateTimeout.NoTimeout)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    writer = changed.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def mud_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts as of now: rows (well, kind, started_at, ended_at, readings, largest_change).

    Stretches are few, hours of readings each, so those of a well can be put in order in one task.
    """
    rows = spark.read.schema(f"{STRETCHES}, batch bigint").parquet(path).distinct()  # a batch that ran twice
    latest = F.max("batch").over(Window.partitionBy("well", "block"))
    current = rows.withColumn("latest", latest).where("batch = latest and readings > 0")
    in_order = Window.partitionBy("well").orderBy("started")
    begins = F.coalesce(F.col("kind") != F.lag("kind").over(in_order), F.lit(True)).cast("long")
    runs = current.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
    return runs.where("kind != 'steady'").groupBy("well", "run", "kind").agg(
        F.timestamp_micros(F.min("started")).alias("started_at"), F.timestamp_micros(F.max("ended")).alias("ended_at"),
        F.sum("readings").alias("readings"), F.max_by("largest_change", F.abs("largest_change")).alias("largest_change")).drop("run")
