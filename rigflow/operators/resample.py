"""Time series brought onto a regular grid by straight lines between neighbouring points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def on_time_grid(rows: DataFrame, keys: Sequence[str], time: str, order: str, values: Sequence[str],
                 step_s: int, longest_gap_s: int, copied: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys`` and instant at a whole multiple of ``step_s`` seconds at which a value exists.

    Each of ``values`` has its own points, its non-null values by ``time``; of several at one
    time, that with the greatest ``order`` counts. A point on the grid is taken as it is.
    Between two points at most ``longest_gap_s`` apart the value lies on the line between them,
    else it is null. ``copied`` columns are the same in all rows of the keys.

    The rows of one series are ordered in one task. Rows that are partitioned by ``keys``, or by
    some of them, aren't shuffled again; the lots they come in bound a task's memory.
    """
    series, second = [*keys, *copied], 1_000_000
    step = F.lit(step_s * second)
    named = F.explode(F.array(*[F.struct(F.lit(v).alias("name"), F.col(v).alias("value")) for v in values])).alias("p")
    points = (rows.where(F.col(time).isNotNull()).select(*series, F.unix_micros(time).alias("t"), order, *values)
              .select(*series, "t", order, named).where("p.value is not null")
              .groupBy(*series, "p.name", "t").agg(F.max_by("p.value", order).alias("value")))
    after = Window.partitionBy(*series, "name").orderBy("t")
    points = points.withColumn("t2", F.lead("t").over(after)).withColumn("value2", F.lead("value").over(after))

    # From each point on, up to the next one if that is near; else the point alone.
    first = F.col("t") + F.pmod(-F.col("t"), step)
    last = F.when(F.col("t2") - F.col("t") <= longest_gap_s * second, F.col("t2") - 1).otherwise(F.col("t"))
    on_grid = points.withColumn("g", F.explode(F.when(first <= last, F.sequence(first, last, step))))
    line = F.col("value") + (F.col("value2") - F.col("value")) * ((F.col("g") - F.col("t")) / (F.col("t2") - F.col("t")))
    within = F.greatest(F.least("value", "value2"), F.least(line, F.greatest("value", "value2")))  # whatever the rounding
    at = on_grid.withColumn("value", F.when(F.col("g") == F.col("t"), F.col("value")).otherwise(within))
    return at.groupBy(*series, "g").agg(*[F.max(F.when(F.col("name") == v, F.col("value"))).alias(v) for v in values]).select(
        *series, F.timestamp_micros("g").alias("time"), *values)
