"""Running "latest earlier row" lookups along an order within groups, without one task per group.

A window partitioned by the group puts a whole group in one task. A Kafka
partition of a busy topic, or the readings of a busy well, can hold a large share
of all rows, which would serialise the job on one core and one disk. Here the
order column is cut into fixed-width blocks: the latest row of each block is an
ordinary partial aggregation, the latest row over earlier blocks is a window over
the (few) block rows of a group, and the latest earlier row inside a block is a
window over one block. Combining the two gives the exact answer over all earlier
rows. "Earlier" means a strictly smaller order value, so rows that tie on the
order never see each other.

The same scan gives an as-of join without pairing rows: put both sides in one
frame, order them so that a right-side row sorts before a left-side row at the
same time, and look up the latest earlier right-side row for every left-side row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(df: DataFrame, keys: Sequence[str], order: str, payload: Column, output: str,
                  block: int, source: Column | None = None) -> DataFrame:
    """Add ``output``: ``struct(o, v)`` of the row with the greatest ``order`` strictly
    below this row's, among rows of the same ``keys`` where ``source`` holds
    (all rows by default); ``o`` is that order value and ``v`` its ``payload``.

    ``order`` must be an integral column; ``block`` is the block width in its units.
    Null when there is no such row.
    """
    keys = list(keys)
    item = F.struct(F.col(order).alias("o"), payload.alias("v"))
    if source is not None:
        item = F.when(source, item)
    tagged = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block))).withColumn("_item", item)
    per_block = tagged.groupBy(*keys, "_blk").agg(F.max("_item").alias("_bmax"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(*keys, "_blk", F.max("_bmax").over(earlier_blocks).alias("_prior"))
    earlier_rows = Window.partitionBy(*keys, "_blk").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_inner", F.max("_item").over(earlier_rows))
    joined = within.join(per_block, [*keys, "_blk"], "left")
    return joined.withColumn(output, F.greatest("_inner", "_prior")).drop("_blk", "_item", "_inner", "_prior")


def max_before(df: DataFrame, keys: Sequence[str], order: str, value: str, output: str,
               block: int = 1 << 16) -> DataFrame:
    """Add ``output``: the greatest ``value`` among rows of the same ``keys`` with a smaller ``order``.

    ``order`` must be an integral column (such as a Kafka offset). Null when no
    earlier row has a value.
    """
    keys = list(keys)
    tagged = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    per_block = tagged.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(*keys, "_blk", F.max("_bmax").over(earlier_blocks).alias("_prior"))
    earlier_rows = Window.partitionBy(*keys, "_blk").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_inner", F.max(value).over(earlier_rows))
    joined = within.join(per_block, [*keys, "_blk"], "left")
    return joined.withColumn(output, F.greatest("_inner", "_prior")).drop("_blk", "_inner", "_prior")


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, output: str, block: float) -> DataFrame:
    """Add ``output``: the sum of ``value`` over the rows of the same ``keys`` whose ``order``, any
    number, is this row's or smaller."""
    keys = list(keys)
    tagged = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = tagged.groupBy(*keys, "_blk").agg(F.sum(value).alias("_sum")).select(
        *keys, "_blk", F.coalesce(F.sum("_sum").over(earlier_blocks), F.lit(0)).alias("_prior"))
    within = tagged.withColumn("_inner", F.sum(value).over(Window.partitionBy(*keys, "_blk").orderBy(order)))
    return within.join(per_block, [*keys, "_blk"]).withColumn(output, F.col("_inner") + F.col("_prior")).drop("_blk", "_inner", "_prior")


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                right_time: str, payload: Sequence[str], output: str,
                block_micros: int = 3_600_000_000) -> DataFrame:
    """For each ``left`` row, the latest ``right`` row of the same ``keys`` at or before its time.

    Adds ``output``: ``struct(<right_time>, <payload columns>)``, null when the keys
    have no earlier right row or the left row has no time. Times are timestamps;
    the scan runs on microseconds, doubled so that a right row sorts before a left
    row at the same instant. Left columns are kept; right rows are not returned. No
    pairs of rows are formed, and a key with most of the rows is still spread over
    its time blocks.
    """
    keys = list(keys)
    lcols = [c for c in left.columns]
    l = left.select(*[F.col(c) for c in lcols],
                    (F.unix_micros(left_time) * 2 + 1).alias("_t"), F.lit(False).alias("_right"),
                    *[F.lit(None).cast(right.schema[c].dataType).alias(f"_r_{c}") for c in [right_time, *payload]])
    r = right.select(*[F.col(k) for k in keys],
                     *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols if c not in keys],
                     (F.unix_micros(right_time) * 2).alias("_t"), F.lit(True).alias("_right"),
                     *[F.col(c).alias(f"_r_{c}") for c in [right_time, *payload]])
    both = l.unionByName(r).where(F.col("_t").isNotNull())
    found = latest_before(both, keys, "_t",
                          F.struct(*[F.col(f"_r_{c}").alias(c) for c in [right_time, *payload]]),
                          "_found", 2 * block_micros, source=F.col("_right"))
    matched = found.where(~F.col("_right")).select(*lcols, F.col("_found.v").alias(output))
    untimed = left.where(F.col(left_time).isNull()).select(
        *lcols, F.lit(None).cast(matched.schema[output].dataType).alias(output))
    return matched.unionByName(untimed)
