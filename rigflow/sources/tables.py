"""Parquet tables by name, and spreading of under-split inputs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``; projections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def _status(spark: SparkSession, path: str):
    """Hadoop's status of a path; None if there is no such path."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(target) if store.exists(target) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def table_version(df: DataFrame) -> int | None:
    """A number that changes when files of a file-based table are added, removed or rewritten."""
    files = df.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file"))
    return files.distinct().agg(F.bit_xor("file")).first()[0]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer splits than cores.

    CPU-heavy steps (XML parsing, model scoring) on an input that arrives as one
    large Parquet row group would otherwise run in one task. A large input already
    has enough splits and is left alone, so this costs no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def in_lots(df: DataFrame, key: str, size: str, most_bytes: int) -> DataFrame:
    """``df`` partitioned by ``key`` into lots of about ``most_bytes`` by its column ``size``, at least one per core.

    What a task holds then stays the same as the table grows, however its files are split.
    Later steps that group by ``key`` and other columns need no further shuffle.
    """
    total = df.agg(F.sum(size)).first()[0] or 0
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(total / most_bytes)), key)
