"""Structured Streaming over drilling telemetry topics.

Sources: ``kafka_records`` subscribes to Kafka topics (needs the
``spark-sql-kafka-0-10`` package on the classpath); ``file_records`` reads landed
record files with the same columns, which is how the jobs are exercised without
a broker. Both start from the earliest data.

Sinks are durable: every query has a checkpoint folder, so a stopped and
restarted query resumes where it stopped, and the file sink's commit log makes
each micro-batch appear exactly once. ``available_now`` runs process everything
present and then stop, for bounded (batch-like) runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rigflow.operators import telemetry as tel
from rigflow.sources.tables import path_exists

# The record schema of Spark's Kafka source.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def kafka_records(spark: SparkSession, servers: str, topics: Sequence[str] | None = None,
                  pattern: str | None = None, starting_offsets: str = "earliest",
                  **options: str) -> DataFrame:
    """Subscribe to Kafka topics (a list, or a regex ``pattern`` such as ``rigfeed\\..*``).

    ``starting_offsets = "earliest"`` starts every partition at its first available
    offset when the query has no checkpoint yet; afterwards the checkpoint decides.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting_offsets))
    if pattern:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", ",".join(topics or []))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def file_records(spark: SparkSession, folder: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed Kafka-record Parquet files from ``folder`` (oldest first).

    ``folder`` may be a glob such as ``landing/*`` to take files from sub-folders;
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = (spark.readStream.schema(RECORD_SCHEMA).format("parquet")
              .option("pathGlobFilter", glob).option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def append_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    fmt: str = "parquet", query_name: str | None = None) -> StreamingQuery:
    """Append each micro-batch to files under ``path``, with a checkpoint; returns the query."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_bounded(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to drain its input and stop; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class KeyedTable:
    """A table upserted by key from a stream, with tombstones deleting keys.

    Each micro-batch reduces to the latest record per key (greatest timestamp,
    then partition, then offset), is merged with the current version, and is written
    as a new version folder; a one-row entry in the ``commits`` table then names that
    folder with the batch id. Nothing is ever overwritten or deleted. A batch
    replayed after a restart merges the same inputs into an identical version, so
    the table read at the end does not change. Tombstones stay in the versions (a
    late record older than a delete must not revive the key) and are hidden on read.

    Every micro-batch rewrites the whole table, which suits one row per well or
    sensor (thousands to millions of keys); the rewrite is one aggregation, spread
    over the cluster like any other.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _current(self, spark: SparkSession, before: int | None = None) -> str | None:
        if not path_exists(spark, f"{self.path}/commits"):
            return None
        commits = spark.read.schema("batch_id long, version string").parquet(f"{self.path}/commits")
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        row = commits.orderBy(F.desc("batch_id"), F.asc("version")).select("version").first()
        return None if row is None else row["version"]

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = tel.latest_per_key(batch)
        previous = self._current(spark, before=batch_id)
        if previous is not None:
            incoming = incoming.unionByName(spark.read.parquet(previous))
        merged = incoming.groupBy("key").agg(
            F.max(F.struct("timestamp", "partition", "offset", "topic", "value")).alias("r"))
        merged = merged.select("key", "r.topic", "r.partition", "r.offset", "r.timestamp", "r.value")
        version = f"{self.path}/versions/{batch_id:012d}-{uuid.uuid4().hex}"
        merged.write.mode("error").parquet(version)
        spark.createDataFrame([(batch_id, version)], "batch_id long, version string") \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: one row per key whose latest record is not a tombstone."""
        latest = self._current(spark)
        if latest is None:
            schema = "key string, topic string, partition int, offset bigint, timestamp timestamp, value string"
            return spark.createDataFrame([], schema)
        t = spark.read.parquet(latest)
        return t.where(F.col("value").isNotNull()).select(
            "key", "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def upsert_latest(records: DataFrame, table: KeyedTable, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of ``records`` into ``table`` by key."""
    writer = (records.writeStream.foreachBatch(table.merge_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _long_readings(readings: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measurement"), F.col(m).alias("value"))
                      for m in tel.MEASUREMENTS])
    return readings.select(*tel.RECORD_KEY, "well", "device_ts", F.inline(pairs)).where(
        F.col("value").isNotNull())


def well_baseline(history: DataFrame, min_readings: int = 30) -> DataFrame:
    """Per well and measurement: mean, sample deviation and count over past readings.

    A well with fewer than ``min_readings`` readings of a measurement, or without any
    spread in them, gets the values over all wells; ``own_baseline`` is false then.
    """
    long = _long_readings(tel.readings(history).where(F.col("well").isNotNull()))
    summary = [F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")]
    stats = long.groupBy("well", "measurement").agg(*summary)
    overall = long.groupBy("measurement").agg(*[s.alias(f"all_{c}") for s, c in zip(summary, ("n", "mean", "sd"), strict=True)])
    own = (F.col("n") >= min_readings) & (F.col("sd") > 0)
    choose = lambda c: F.when(own, F.col(c)).otherwise(F.col(f"all_{c}")).alias(c)
    return (stats.join(overall, "measurement")
            .select("well", "measurement", *map(choose, ("n", "mean", "sd")), own.alias("own_baseline")).where("sd > 0"))


def flag_anomalies(records: DataFrame, baseline: DataFrame, z: float = 4.0) -> DataFrame:
    """Readings of a (streaming or batch) record table that lie more than ``z``
    deviations from their well's baseline for a measurement.

    The stream is parsed and joined to the static baseline; the join is stateless,
    so the query keeps no state between micro-batches; copies of a record are each flagged.
    Columns: record key, ``well, device_ts, measurement, value, baseline_mean,
    baseline_sd, z_score, own_baseline``.
    """
    live = _long_readings(tel.readings(records.where(F.col("value").isNotNull()), dedupe=False))
    joined = live.join(baseline, ["well", "measurement"])
    score = (F.col("value") - F.col("mean")) / F.col("sd")
    return joined.where(F.abs(score) > F.lit(z)).select(
        *tel.RECORD_KEY, "well", "device_ts", "measurement", "value",
        F.col("mean").alias("baseline_mean"), F.col("sd").alias("baseline_sd"), score.alias("z_score"), "own_baseline")
