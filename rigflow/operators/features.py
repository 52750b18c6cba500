"""Feature preparation: assembling, scaling and seeded splits.

Scaling statistics are one global aggregation; the few numbers it returns are
applied as literals, which is how ``StandardScaler`` works too, without turning
the columns into vectors and back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.functions.sampling import uniform_from_id


def assemble(df: DataFrame, cols: Sequence[str], output: str = "features",
             handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns into one ML vector, in the given order.

    ``handle_invalid`` is VectorAssembler's option: ``error`` (the default) stops on a
    null or NaN, ``skip`` leaves such rows out, ``keep`` packs NaN.
    """
    return VectorAssembler(inputCols=list(cols), outputCol=output,
                           handleInvalid=handle_invalid).transform(df)


def feature_array(df: DataFrame, cols: Sequence[str], output: str = "features",
                  skip_nulls: bool = True) -> DataFrame:
    """Pack columns into an ``array<double>`` (a vector in plain SQL form).

    With ``skip_nulls`` rows holding a null feature are left out; otherwise they are kept
    with a null inside the array.
    """
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    out = df.withColumn(output, arr)
    if skip_nulls:
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        out = out.where(cond)
    return out


def sample_stddevs(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Sample standard deviation (divisor n - 1) of each column's non-null values."""
    row = df.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_std",
                stddevs: dict[str, float | None] | None = None) -> DataFrame:
    """Divide each column by its sample standard deviation, without centring.

    A column whose deviation is 0 or undefined becomes 0; nulls stay null. Columns
    are renamed with ``suffix``; other columns are kept.
    """
    s = stddevs if stddevs is not None else sample_stddevs(df, cols)
    out = df
    for c in cols:
        sd = s[c]
        if sd is None or sd == 0 or math.isnan(sd):
            scaled = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled = F.col(c).cast("double") / F.lit(float(sd))
        out = out.withColumn(c + suffix, scaled)
    return out


def random_split(df: DataFrame, id_col: str, test_fraction: float, seed: int,
                 name: str = "split") -> DataFrame:
    """Tag each row 'test' with probability ``test_fraction``, else 'train'.

    The draw is a hash of the seed and the id, so the split does not depend on
    partitioning and repeated rows of an id fall on the same side.
    """
    u = uniform_from_id(id_col, seed)
    return df.withColumn(name, F.when(u < F.lit(test_fraction), "test").otherwise("train"))


def exact_ranks(ids: DataFrame, id_col: str, seed: int, buckets: int = 1 << 16) -> DataFrame:
    """Distinct ids with their ``rank`` (from 1) in the order of a seeded hash, and their number ``n``.

    A global sort would put every id through one task, so ranking is done in two
    levels: ids are counted per hash bucket (a small table of at most ``buckets``
    rows), each bucket's offset is the running total of the buckets before it, and ids
    are ranked only within their bucket. The result is the same for any partitioning.
    """
    u = uniform_from_id(id_col, seed)
    keyed = ids.select(id_col).distinct().select(
        id_col, u.alias("_u"), F.floor(u * buckets).cast("int").alias("_b"))
    counts = keyed.groupBy("_b").agg(F.count("*").alias("_cnt"))
    running = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_b", (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(whole).alias("n"))
    # ``counts`` and ``offsets`` have at most ``buckets`` rows, so the unpartitioned
    # windows above and the broadcast below are bounded whatever the number of ids.
    within = F.row_number().over(Window.partitionBy("_b").orderBy("_u", id_col))
    return keyed.join(F.broadcast(offsets), "_b").select(id_col, (F.col("_offset") + within).alias("rank"), "n")


def exact_split(ids: DataFrame, id_col: str, test_fraction: float, seed: int,
                name: str = "split", buckets: int = 1 << 16) -> DataFrame:
    """Tag exactly ``ceil(test_fraction * n)`` distinct ids 'test', the rest 'train', by :func:`exact_ranks`."""
    ranked = exact_ranks(ids, id_col, seed, buckets)
    n_test = F.ceil(F.col("n") * F.lit(test_fraction))
    return ranked.select(id_col, F.when(F.col("rank") <= n_test, "test").otherwise("train").alias(name))


def exact_folds(ids: DataFrame, id_col: str, folds: int, seed: int, name: str = "fold") -> DataFrame:
    """Deal distinct ids to folds 1 to ``folds``, whose sizes differ by one at most, by :func:`exact_ranks`."""
    return exact_ranks(ids, id_col, seed).select(id_col, (F.col("rank") % folds + 1).cast("int").alias(name))
