"""Checks and parsing of Kafka telemetry records (batch form of the topic).

Input columns are those of Spark's Kafka source: ``key`` and ``value`` (binary),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``. A record is
identified by topic, partition and offset; rows sharing them are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigflow.functions.bytes import JSON_STRICT, decode_utf8, is_json_object
from rigflow.functions.text import to_instant
from rigflow.operators.ordered import asof_latest, max_before

RECORD_KEY = ["topic", "partition", "offset"]

# Numeric fields of a drilling telemetry payload, in output order.
MEASUREMENTS = ("depth_m", "bit_depth_m", "hookload_kkgf", "wob_kkgf", "rpm", "torque_knm",
                "spp_kpa", "rop_mh", "flow_in_lpm", "mw_in_gcc", "temp_out_c", "pit_total_m3")

PAYLOAD = T.StructType(
    [T.StructField("well", T.StringType()), T.StructField("ts", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS])

NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
BAD_JSON = "bad_json"


def records(df: DataFrame, cols=None) -> DataFrame:
    """One row per record with the record key and ``cols`` (all columns by default).

    Rows sharing topic, partition and offset are copies, so a ``distinct`` over the
    projected columns keeps exactly one per record: a hash aggregation whose partial
    step folds copies before the shuffle, carrying only the columns a job needs.
    """
    keep = list(df.columns) if cols is None else [*RECORD_KEY, *[c for c in cols if c not in RECORD_KEY]]
    return df.select(*keep).distinct()


def decode(df: DataFrame) -> DataFrame:
    """``key`` and ``value`` as text; nothing else kept, nothing filtered."""
    return df.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def with_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: null_value, invalid_utf8, bad_json (first that applies), or null when valid."""
    text = decode_utf8("value")
    reason = (F.when(F.col("value").isNull(), NULL_VALUE)
               .when(~F.is_valid_utf8(text), INVALID_UTF8)
               .when(~is_json_object(text), BAD_JSON))
    return df.withColumn("reason", reason)


def invalid_payloads(df: DataFrame) -> DataFrame:
    """Records whose payload fails a check, with the reason and the decoded key."""
    bad = with_reason(records(df, ["key", "value"])).where(F.col("reason").isNotNull())
    key_text = decode_utf8("key")
    return bad.select(*RECORD_KEY, F.when(F.is_valid_utf8(key_text), key_text).alias("key"), "reason")


def readings(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed readings from every valid payload, one per record.

    Fields are matched by exact name; a measurement that is missing, JSON null or
    not a number is null. ``device_ts`` is the payload's ISO-8601 time. A stream
    should remove copies itself (within a watermark) and pass ``dedupe=False``.
    """
    valid = with_reason(records(df, ["timestamp", "value"]) if dedupe else df).where(F.col("reason").isNull())
    parsed = valid.select(*RECORD_KEY, F.col("timestamp").alias("record_ts"),
                          F.from_json(decode_utf8("value"), PAYLOAD, JSON_STRICT).alias("p"))
    return parsed.select(*RECORD_KEY, "record_ts", F.col("p.well").alias("well"),
                         to_instant(F.col("p.ts")).alias("device_ts"),
                         *[F.col(f"p.{m}").alias(m) for m in MEASUREMENTS])


def partition_summary(df: DataFrame) -> DataFrame:
    """Per topic partition: records, offset and time ranges, null keys and null values."""
    flagged = df.select(*RECORD_KEY, "timestamp", F.col("key").isNull().alias("_nk"),
                        F.col("value").isNull().alias("_nv"))
    return records(flagged).groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_if("_nk").alias("null_keys"),
        F.count_if("_nv").alias("null_values"))


def offset_gaps(df: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Pairs of consecutive present offsets of a partition with missing offsets between them."""
    offs = df.select("topic", "partition", "offset").distinct()
    prev = max_before(offs, ["topic", "partition"], "offset", "offset", "after_offset", block)
    gaps = prev.where(F.col("offset") > F.col("after_offset") + 1)
    return gaps.select("topic", "partition", "after_offset", F.col("offset").alias("next_offset"),
                       (F.col("offset") - F.col("after_offset") - 1).alias("missing"))


def late_records(df: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Producer-time records stamped earlier than a record written before them in the partition.

    ``lateness_us`` is the greatest earlier timestamp minus the record's, in microseconds.
    """
    producer = records(df.where(F.col("timestampType") == 0), ["timestamp"])
    prev = max_before(producer, ["topic", "partition"], "offset", "timestamp", "_latest", block)
    late = prev.where(F.col("timestamp") < F.col("_latest"))
    return late.select(*RECORD_KEY, "timestamp",
                       (F.unix_micros("_latest") - F.unix_micros("timestamp")).alias("lateness_us"))


def repeated_records(df: DataFrame) -> DataFrame:
    """Records delivered more than once: exact copies, and producer retries under a later offset.

    ``copies`` counts the record's rows; ``retry_of`` is the smallest lower offset of
    the partition whose key (nulls equal) and non-null value are byte-equal. Records
    are grouped by SHA-256 digests of key and value, so only digests are shuffled;
    a group holding many copies is pre-aggregated before the exchange.
    """
    hashed = df.select(*RECORD_KEY, F.coalesce(F.sha2("key", 256), F.lit("null")).alias("_kd"),
                       F.sha2("value", 256).alias("_vd"))
    # Copies of a record share its digests, so grouping by them too is exact and keeps
    # the aggregation hash-based (no ``first`` over text).
    digests = hashed.groupBy(*RECORD_KEY, "_kd", "_vd").agg(F.count("*").alias("copies"))
    firsts = digests.where(F.col("_vd").isNotNull()).groupBy("topic", "partition", "_kd", "_vd").agg(
        F.min("offset").alias("_first"))
    joined = digests.join(firsts, ["topic", "partition", "_kd", "_vd"], "left")
    retry = F.when(F.col("_first") < F.col("offset"), F.col("_first"))
    out = joined.select(*RECORD_KEY, "copies", retry.alias("retry_of"))
    return out.where((F.col("copies") > 1) | F.col("retry_of").isNotNull())


def latest_per_key(df: DataFrame) -> DataFrame:
    """The latest record per decoded key (greatest timestamp, then partition, then offset).

    Keeps tombstones (null values) so that a later merge can still see them; rows
    with a null key are ignored.
    """
    keyed = df.where(F.col("key").isNotNull()).select(  # copies do not change a maximum
        decode_utf8("key").alias("key"),
        F.struct("timestamp", "partition", "offset", "topic", "value").alias("r"))
    best = keyed.groupBy("key").agg(F.max("r").alias("r"))
    return best.select("key", F.col("r.topic").alias("topic"), F.col("r.partition").alias("partition"),
                       F.col("r.offset").alias("offset"), F.col("r.timestamp").alias("timestamp"),
                       F.col("r.value").alias("value"))


def ingest_lag(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Delay from device time to record time per well, in milliseconds.

    One row per well of the valid readings: ``readings``, readings whose record
    time precedes the device time (``clock_ahead``, a device clock running fast),
    the median and 95th percentile of the delay from a ``percentile_approx`` sketch
    (rank error at most ``1 / accuracy``) and the largest delay.
    """
    r = readings(df).where(F.col("device_ts").isNotNull() & F.col("well").isNotNull())
    lag = (F.unix_micros("record_ts") - F.unix_micros("device_ts")) / F.lit(1000.0)
    r = r.select("well", lag.alias("lag_ms"))
    g = r.groupBy("well").agg(
        F.count("*").alias("readings"), F.count_if(F.col("lag_ms") < 0).alias("clock_ahead"),
        F.percentile_approx("lag_ms", [0.5, 0.95], accuracy).alias("_q"), F.max("lag_ms").alias("max_lag_ms"))
    return g.select("well", "readings", "clock_ahead", F.col("_q")[0].alias("p50_lag_ms"),
                    F.col("_q")[1].alias("p95_lag_ms"), "max_lag_ms")


HOUR_MICROS = 3_600_000_000


def silent_periods(df: DataFrame, min_gap_seconds: int = 600) -> DataFrame:
    """Stretches of device time longer than ``min_gap_seconds`` with no reading from a well.

    One row per gap: ``well, silent_from`` (the last reading before the gap),
    ``silent_to`` (the next reading) and ``gap_seconds``. Readings are ordered by
    device time within each well through the block scan of
    ``rigflow.operators.ordered``, so the busiest well is spread over its hours
    instead of landing in one task.
    """
    r = readings(df, dedupe=False).where(F.col("well").isNotNull() & F.col("device_ts").isNotNull())
    r = r.select("well", "device_ts", F.unix_micros("device_ts").alias("_t")).distinct()
    prev = max_before(r, ["well"], "_t", "_t", "_prev", HOUR_MICROS)
    gap = F.col("_t") - F.col("_prev")
    return prev.where(gap > F.lit(min_gap_seconds * 1_000_000)).select(
        "well", F.timestamp_micros("_prev").alias("silent_from"), F.col("device_ts").alias("silent_to"),
        (gap / F.lit(1_000_000.0)).alias("gap_seconds"))


def depth_against_logs(wide: DataFrame, records: DataFrame, max_lag_seconds: int = 900) -> DataFrame:
    """Each well-log row's DEPTH beside the latest telemetry depth of its well at or before its TIME.

    An as-of join without pairing rows (``asof_latest``), which copies of a record do
    not change. A telemetry reading older
    than ``max_lag_seconds`` counts as no reading. Columns: ``path, log_no, row_no,
    well, TIME, DEPTH, telemetry_ts, telemetry_depth_m, depth_diff, lag_seconds``.
    """
    left = wide.select("path", "log_no", "row_no", "well", "TIME", "DEPTH")
    right = readings(records, dedupe=False).where(F.col("well").isNotNull() & F.col("depth_m").isNotNull()).select(
        "well", "device_ts", "depth_m")
    joined = asof_latest(left, right, ["well"], "TIME", "device_ts", ["depth_m"], "_tel")
    lag = (F.unix_micros("TIME") - F.unix_micros("_tel.device_ts")) / F.lit(1_000_000.0)
    fresh = F.col("_tel").isNotNull() & (lag <= F.lit(float(max_lag_seconds)))
    return joined.select(
        "path", "log_no", "row_no", "well", "TIME", "DEPTH",
        F.when(fresh, F.col("_tel.device_ts")).alias("telemetry_ts"),
        F.when(fresh, F.col("_tel.depth_m")).alias("telemetry_depth_m"),
        F.when(fresh, F.col("DEPTH") - F.col("_tel.depth_m")).alias("depth_diff"),
        F.when(fresh, lag).alias("lag_seconds"))
