"""Table profiling: counts, distinct counts, per-group distinct counts, previews.

All of these are single aggregations. Distinct counts shuffle on (group, value)
first, so a dominant group (one country with most of the rows) is spread over many
tasks before its partial counts meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row: the number of rows, repeats included."""
    return df.agg(F.count("*").alias(name))


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the number of distinct values of ``column``, null counting as one value."""
    return df.select(column).distinct().agg(F.count("*").alias(name))


def distinct_by(df: DataFrame, keys: Sequence[str] | str, column: str, name: str) -> DataFrame:
    """Distinct non-null values of ``column`` per group (0 when a group has none)."""
    return df.groupBy(keys).agg(F.count_distinct(column).alias(name))


def approx_distinct_by(df: DataFrame, keys: Sequence[str] | str, column: str, name: str,
                       rsd: float = 0.01) -> DataFrame:
    """Like ``distinct_by`` with a HyperLogLog++ sketch of relative standard deviation ``rsd``.

    Memory per group is fixed by ``rsd`` whatever the number of values, and small
    groups are counted exactly by the sketch's sparse form.
    """
    return df.groupBy(keys).agg(F.approx_count_distinct(column, rsd).alias(name))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the same rows on every run."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-null count, null count and distinct non-null values.

    The columns are unpivoted into ``(column_name, value)`` text pairs, so one
    aggregation covers any number of columns.
    """
    cols = list(columns or df.columns)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    return long.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"))
