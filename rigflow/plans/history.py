"""One time series per well from its two sources: delivered XML well logs and the telemetry feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.operators import telemetry as tel
from rigflow.operators import welllog as wl
from rigflow.session import work_dir
from rigflow.sources.tables import read_table, spread
from rigflow.sources.welllog_xml import parse_documents

# Curves of the well logs and the telemetry fields that measure the same, in equal units.
SAME = {"DEPTH": "depth_m", "HOOKLOAD": "hookload_kkgf", "SPP": "spp_kpa", "ROP": "rop_mh", "TORQUE": "torque_knm",
        "RPM": "rpm", "WOB": "wob_kkgf", "FLOW_IN": "flow_in_lpm"}


def merge_history(log_rows: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """One row per well and time found in either source, each measurement by its own best row.

    ``log_rows`` are wide log rows with the file's ``modified_at``, ``feed_rows`` parsed
    readings. A measurement is the first non-null value of: log rows, from the file modified
    last, then by path, log and row number, greatest first; feed rows by topic, partition
    and offset, greatest first. ``log_rows`` and ``feed_rows`` count the rows of each source.
    All in one aggregation, as each value carries its row's place in that order.
    """
    logs = log_rows.where("well is not null and TIME is not null").select(
        "well", F.col("TIME").alias("time"), *SAME,
        F.struct(F.lit(1).alias("source"), "modified_at", F.col("path").alias("name"), F.col("log_no").alias("part"), F.col("row_no").alias("row")).alias("place"))
    feed = feed_rows.where("well is not null and device_ts is not null").select(
        "well", F.col("device_ts").alias("time"), *[F.col(field).alias(curve) for curve, field in SAME.items()],
        F.struct(F.lit(0).alias("source"), F.lit(None).cast("timestamp").alias("modified_at"), F.col("topic").alias("name"),
                 F.col("partition").alias("part"), F.col("offset").alias("row")).alias("place"))
    is_log = F.col("place.source") == 1
    best = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("place"))).alias(c) for c in SAME]
    return logs.unionByName(feed).groupBy("well", "time").agg(
        *best, F.count_if(is_log).alias("log_rows"), F.count_if(~is_log).alias("feed_rows"))


def unified_well_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well logs and telemetry merged into one table per well and time, which is written and returned."""
    docs = parse_documents(spread(read_table(spark, data_dir, "well_log_files")).select("path", "modified_at", "xml"))
    logs = wl.wide(wl.ok_logs(docs, ["modified_at"]), keep=["modified_at"])
    out = work_dir(spark, "well_history")
    merge_history(logs, tel.readings(read_table(spark, data_dir, "telemetry_records"))).write.mode("error").parquet(out)
    return spark.read.parquet(out)
