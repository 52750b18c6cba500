"""Telemetry jobs over ``telemetry_records``, the rows a Kafka source yields for the
per-well topics. Batch checks read the table; the streaming jobs read the same
records as a stream from the earliest one and write durable, checkpointed sinks
under the session's shared folder, then return what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigflow.operators import telemetry as tel
from rigflow.session import table_path, work_dir
from rigflow.sources.tables import is_folder, read_table
from rigflow.streaming import telemetry as stream

TABLE = "telemetry_records"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def record_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of records in ``data_dir``, one file or a folder of files, as a stream."""
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return stream.file_records(spark, path)
    return stream.file_records(spark, data_dir, f"{table}.parquet")


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_stream(spark, data_dir, TABLE)


def decode_telemetry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value of every record as text; nothing else kept or filtered."""
    return tel.decode(_records(spark, data_dir))


def telemetry_invalid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a null, non-UTF-8 or non-JSON-object payload, written to a quarantine table."""
    out = work_dir(spark, "telemetry_quarantine")
    tel.invalid_payloads(_records(spark, data_dir)).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def parse_telemetry_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed drilling readings from every valid payload."""
    return tel.readings(_records(spark, data_dir))


def telemetry_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset and time ranges, null keys and values."""
    return tel.partition_summary(_records(spark, data_dir))


def telemetry_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges inside each partition."""
    return tel.offset_gaps(_records(spark, data_dir))


def telemetry_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact replays and producer retries."""
    return tel.repeated_records(_records(spark, data_dir))


def telemetry_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer-time records stamped earlier than an earlier-written record of their partition."""
    return tel.late_records(_records(spark, data_dir))


def telemetry_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well: how late records reach the topic after the device stamped them."""
    return tel.ingest_lag(_records(spark, data_dir))


def telemetry_silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well, stretches of more than ten minutes of device time without a reading."""
    return tel.silent_periods(_records(spark, data_dir))


def log_depth_vs_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-log depth beside the latest telemetry depth of the same well (within 15 minutes).

    Reads ``well_log_files`` and ``telemetry_records`` from ``data_dir``.
    """
    from rigflow.plans.welllogs import wide_table
    return tel.depth_against_logs(wide_table(spark, data_dir), _records(spark, data_dir))


def subscribe_telemetry_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receive every record from the earliest one, all seven source columns, via a durable sink."""
    out = work_dir(spark, "telemetry_raw")
    return run_to_files(_stream(spark, data_dir), out)


def decode_telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume from the earliest record, decode key and value, append to a checkpointed sink.

    The bounded run stops when the input is drained; running it again with the same
    folder resumes from the checkpoint and adds nothing twice.
    """
    out = work_dir(spark, "telemetry_decoded")
    return run_decode_stream(spark, data_dir, out)


def run_to_files(records: DataFrame, out: str) -> DataFrame:
    """Run (or resume) a bounded stream into files under ``out`` and return the sink's rows."""
    stream.run_bounded(stream.append_to_files(records, f"{out}/data", f"{out}/checkpoint"))
    return records.sparkSession.read.schema(records.schema).parquet(f"{out}/data")


def run_decode_stream(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Run (or resume) the decoding stream into ``out`` and return the sink's rows."""
    return run_to_files(tel.decode(_stream(spark, data_dir)), out)


def decode_kafka_topics(spark: SparkSession, servers: str, pattern: str, out: str) -> None:
    """Subscribe to Kafka topics from the earliest record, decode them and append to ``out`` until stopped."""
    records = stream.kafka_records(spark, servers, pattern=pattern)
    query = stream.append_to_files(tel.decode(records), f"{out}/data", f"{out}/checkpoint", available_now=False)
    query.awaitTermination()


def latest_record_per_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record per well key, upserted from the stream; tombstones delete keys."""
    out = work_dir(spark, "telemetry_latest")
    return run_latest_table(spark, data_dir, out)


def run_latest_table(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Run (or resume) the keyed upsert into ``out`` and return the current table."""
    table = stream.KeyedTable(f"{out}/table")
    q = stream.upsert_latest(_stream(spark, data_dir), table, f"{out}/checkpoint")
    stream.run_bounded(q)
    return table.read(spark)


def telemetry_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings far from their well's normal range in the live stream.

    The baseline (per well and measurement: mean and deviation) is built from the
    record table; the stream, read from the earliest record, is scored against it
    and every flagged reading is appended to a checkpointed sink, which is returned
    without the copies of repeated records.
    """
    out = work_dir(spark, "telemetry_anomalies")
    baseline = stream.well_baseline(_records(spark, data_dir))
    baseline.write.mode("error").parquet(f"{out}/baseline")
    flags = stream.flag_anomalies(_stream(spark, data_dir), spark.read.parquet(f"{out}/baseline"))
    return run_to_files(flags, out).distinct()


# Reference SQL (DuckDB dialect) over a view ``telemetry_records``.

_RECORDS = """
SELECT * FROM telemetry_records
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

TELEMETRY_PARTITION_SUMMARY_SQL = f"""
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM ({_RECORDS}) GROUP BY topic, "partition"
"""

TELEMETRY_OFFSET_GAPS_SQL = """
SELECT topic, "partition", after_offset, next_offset, next_offset - after_offset - 1 AS missing
FROM (SELECT topic, "partition", "offset" AS next_offset,
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS after_offset
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM telemetry_records))
WHERE next_offset > after_offset + 1
"""

TELEMETRY_LATE_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", "timestamp",
       epoch_us(latest) - epoch_us("timestamp") AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM ({_RECORDS}) WHERE "timestampType" = 0)
WHERE "timestamp" < latest
"""

TELEMETRY_REPEATED_RECORDS_SQL = """
WITH counted AS (
  SELECT topic, "partition", "offset", count(*) AS copies, any_value(key) AS key, any_value(value) AS value
  FROM telemetry_records GROUP BY topic, "partition", "offset"),
firsts AS (
  SELECT topic, "partition", key, value, min("offset") AS first_offset
  FROM counted WHERE value IS NOT NULL GROUP BY topic, "partition", key, value)
SELECT c.topic, c."partition", c."offset", c.copies,
       CASE WHEN f.first_offset < c."offset" THEN f.first_offset END AS retry_of
FROM counted c LEFT JOIN firsts f
  ON c.topic = f.topic AND c."partition" = f."partition" AND c.key IS NOT DISTINCT FROM f.key AND c.value = f.value
WHERE c.copies > 1 OR f.first_offset < c."offset"
"""
