"""Totals of readings in a fixed time span before given moments, without pairing the two.

A day of readings can hold a reading a second, so joining each moment with its readings
would multiply the rows. Here the span is cut at full hours. Whole hours are totalled once,
and a moving window adds those up. The rest, at both ends of the span, comes from running
totals within one hour of readings, in which the moment has its place. So each moment costs
three lookups whatever the number of readings, and a well with most of them is spread over
its hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def totals_before(moments: DataFrame, readings: DataFrame, keys: Sequence[str], moment: str, time: str,
                  values: Sequence[str], hours: int) -> DataFrame:
    """Distinct ``keys`` and ``moment`` of ``moments`` with what ``readings`` of the same keys hold
    in the ``hours`` before: from that long before the moment on, up to but without it.

    Adds ``readings`` (their number), and ``mean_`` and ``max_`` of each of ``values``, over
    its non-null values (null if there are none). Keys and times of readings must not be null.
    """
    keys = list(keys)
    sums = [f"s_{v}" for v in values]
    counts = ["n", *[f"n_{v}" for v in values]]
    tops = [f"m_{v}" for v in values]

    def total(over: WindowSpec | None = None) -> list[Column]:
        made = {c: F.sum(c) for c in (*counts, *sums)} | {c: F.max(c) for c in tops}
        return [(c if over is None else c.over(over)).alias(name) for name, c in made.items()]

    rows = readings.select(
        *keys, F.unix_micros(time).alias("t"), F.lit(1).alias("side"), F.lit(None).cast("long").alias("of"),
        F.lit(1).cast("long").alias("n"), *[F.col(v).isNotNull().cast("long").alias(f"n_{v}") for v in values],
        *[F.col(v).alias(s) for v, s in zip(values, sums, strict=True)], *[F.col(v).alias(m) for v, m in zip(values, tops, strict=True)])
    asked = moments.select(*keys, F.unix_micros(moment).alias("of")).distinct()
    nothing = [F.lit(0).cast("long").alias(c) for c in counts] + [F.lit(None).cast("double").alias(c) for c in (*sums, *tops)]

    # Side 0 marks a moment; readings at its very time are after it.
    ends = F.explode(F.array(F.col("of"), F.col("of") - hours * HOUR))
    marks = asked.select(*keys, ends.alias("t"), F.lit(0).alias("side"), "of", *nothing)
    hour = F.floor(F.col("t") / F.lit(HOUR)).alias("hour")
    placed = rows.unionByName(marks).select("*", hour)
    within = Window.partitionBy(*keys, "hour")
    earlier = within.orderBy("t", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = within.orderBy(F.desc("t"), F.desc("side")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = lambda window: placed.select(*keys, "of", "t", "side", *total(window)).where("side = 0")
    last = edge(earlier).where("t = of")
    first = edge(later).where("t < of")

    # Each moment is a row of its hour, so that hours without readings have one, too.
    per_hour = rows.select("*", hour).groupBy(*keys, "hour").agg(*total()).withColumn("of", F.lit(None).cast("long"))
    asking = asked.select(*keys, F.floor(F.col("of") / F.lit(HOUR)).alias("hour"), "of", *nothing)
    before = Window.partitionBy(*keys).orderBy("hour").rangeBetween(-(hours - 1), -1)
    whole = per_hour.unionByName(asking).select(*keys, "of", *total(before)).where("of is not null")

    parts = last.drop("t", "side").unionByName(first.drop("t", "side")).unionByName(whole)
    found = parts.groupBy(*keys, "of").agg(*total())
    return found.select(
        *keys, F.timestamp_micros("of").alias(moment), F.coalesce("n", F.lit(0)).alias("readings"),
        *[c for v in values for c in (F.try_divide(f"s_{v}", f"n_{v}").alias(f"mean_{v}"), F.col(f"m_{v}").alias(f"max_{v}"))])
