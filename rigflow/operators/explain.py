"""Model explanation: feature grids, individual conditional expectation and partial dependence.

A forest's trees compare each feature with a limited number of cuts, so all values
between two neighbouring cuts get the same score. The space of all features falls into
cells that way, and each cell that a row reaches is scored once, however many rows and grid
points lie in it. With ``b`` intervals per feature there are at most ``b`` to the power of
the number of features, so the model's work stops growing with the rows. The scores
are exactly those of scoring every row at every grid point.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.operators.classify import score_forest

FREE = -1  # in place of an interval: the feature that moves over its grid


def feature_grids(train: DataFrame, features: Sequence[str], grid_size: int = 100,
                  lower: float = 0.05, upper: float = 0.95) -> dict[str, list[float]]:
    """Grid per feature over the training rows.

    A feature with fewer than ``grid_size`` distinct values uses those values; any
    other uses ``grid_size`` evenly spaced values from its ``lower`` to its ``upper``
    percentile, both exact and interpolated. Rows are counted by distinct value for
    them, so memory follows the range of a feature, not the rows. Only the grids, never the rows, reach the Spark driver.
    """
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("x")).select("x.*").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count("*").alias("n"))
    stats = {r["feature"]: r for r in counts.groupBy("feature").agg(
        F.count("*").alias("nd"),
        F.percentile("value", [lower, upper], F.col("n")).alias("q")).collect()}
    small = [f for f in features if f in stats and stats[f]["nd"] < grid_size]
    grids: dict[str, list[float]] = {f: [] for f in features}
    if small:
        for r in long.where(F.col("feature").isin(small)).distinct().collect():
            grids[r["feature"]].append(float(r["value"]))
        for f in small:
            grids[f].sort()
    for f in features:
        if f in stats and f not in small:
            lo, hi = (float(v) for v in stats[f]["q"])
            step = (hi - lo) / (grid_size - 1)
            grids[f] = [lo + i * step for i in range(grid_size)]
    return grids


def forest_cuts(model: PipelineModel, features: Sequence[str]) -> dict[str, list[float]]:
    """Per feature the ascending values with which the forest's trees compare it (``<=`` goes left), and 0."""
    cuts = {f: {0.0} for f in features}
    for i, cut in re.findall(r"If \(feature (\d+) <= (\S+)\)", model.stages[-1].toDebugString):
        cuts[features[int(i)]].add(float(cut))
    return {f: sorted(c) for f, c in cuts.items()}


def _at(feature: str) -> str:
    return f"_at_{feature}"


def _profiles(rows: DataFrame, features: Sequence[str], cuts: dict[str, list[float]], keep: Sequence[str]) -> DataFrame:
    """Each row once per ``feature`` that moves, with the intervals that its other features are in."""
    values = rows.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    # A bucket holds its lower bound, an interval between cuts its upper one.
    bounds = [[-math.inf, *(math.nextafter(c, math.inf) for c in cuts[f]), math.inf] for f in features]
    placed = Bucketizer(splitsArray=bounds, inputCols=list(features), outputCols=[_at(f) for f in features]).transform(values)
    moving = F.explode(F.array(*[F.lit(f) for f in features])).alias("feature")
    return placed.select("*", moving).select(*keep, "feature", *features, *[
        F.when(F.col("feature") == f, FREE).otherwise(F.col(_at(f)).cast("int")).alias(_at(f)) for f in features])


def _tasks(df: DataFrame) -> int:
    """The cluster's shuffle parallelism, given as a number so that adaptive execution doesn't pack
    cells, few bytes but much work each, into a few tasks."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _by_feature(arrays: dict[str, list[Column]]) -> Column:
    return F.coalesce(*[F.when(F.col("feature") == f, F.array(*a)) for f, a in arrays.items() if a])


def _scored_cells(profiles: DataFrame, model: PipelineModel, features: Sequence[str],
                  grids: dict[str, list[float]], cuts: dict[str, list[float]]) -> DataFrame:
    """Every cell that a row reaches as one feature moves over its grid, with its ``probability``.

    One row per cell and moving ``feature``: ``interval`` of that feature, intervals of the others, and
    the number ``n`` of rows that have these.
    """
    reached = {f: {bisect_left(cuts[f], v): v for v in grids[f]} for f in features}
    steps = _by_feature({f: [F.struct(F.lit(i).alias("interval"), F.lit(v).alias("value")) for i, v in reached[f].items()]
                         for f in features})
    at = [_at(f) for f in features]
    groups = profiles.groupBy("feature", *at).agg(F.count("*").alias("n"), *[F.max(f).alias(f) for f in features])
    moved = groups.select("*", F.inline(steps)).select("feature", "n", *[
        F.when(F.col("feature") == f, F.col(new)).otherwise(F.col(old)).alias(old)
        for f in features for new, old in (("interval", _at(f)), ("value", f))])
    # Any values in a cell stand for it; n_<i> is null unless the cell is reached by moving feature i.
    cells = moved.repartition(_tasks(moved), *at).groupBy(*at).agg(
        *[F.max(f).alias(f) for f in features],
        *[F.sum(F.when(F.col("feature") == f, F.col("n"))).alias(f"n_{i}") for i, f in enumerate(features)])
    uses = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n_{i}").alias("n")) for i, f in enumerate(features)]))
    used = score_forest(cells, model).select(*at, "probability", uses).where("n is not null")
    return used.select("feature", "n", "probability", F.coalesce(*[F.when(F.col("feature") == f, F.col(_at(f))) for f in features]).alias("interval"),
                       *[F.when(F.col("feature") == f, FREE).otherwise(F.col(_at(f))).alias(_at(f)) for f in features])


def ice(rows: DataFrame, model: PipelineModel, features: Sequence[str],
        grids: dict[str, list[float]], id_col: str) -> DataFrame:
    """Class-1 probability of every row with one feature set to each of its grid values.

    Columns ``<id_col>, feature, grid_value, probability``.

    Rows whose other features are in the same intervals share a curve. Each row is joined to its
    curves, one per feature, and only then becomes one row per grid point. The curves are the
    hashed side of that join: their number is bounded, and a file's small size hides many rows.
    """
    cuts = forest_cuts(model, features)
    profiles = _profiles(rows, features, cuts, [id_col])
    at = [_at(f) for f in features]
    scores = F.transform(F.array_sort(F.collect_list(F.struct("interval", "probability"))), lambda s: s.probability).alias("scores")
    curves = _scored_cells(profiles, model, features, grids, cuts).groupBy("feature", *at).agg(scores)
    points = {}
    for f in features:
        intervals = [bisect_left(cuts[f], v) for v in grids[f]]
        place = {i: n for n, i in enumerate(sorted(set(intervals)))}
        points[f] = [F.struct(F.lit(float(v)).alias("grid_value"), F.lit(place[i]).alias("place")) for v, i in zip(grids[f], intervals, strict=True)]
    joined = profiles.select(id_col, "feature", *at).join(curves.hint("shuffle_hash"), ["feature", *at])
    return joined.select(id_col, "feature", "scores", F.inline(_by_feature(points))).select(
        id_col, "feature", "grid_value", F.get("scores", F.col("place")).alias("probability"))


def partial_dependence(rows: DataFrame, model: PipelineModel, features: Sequence[str],
                       grids: dict[str, list[float]]) -> DataFrame:
    """Mean class-1 probability per feature and grid value: the mean of the rows' :func:`ice` curves.

    The curves are averaged over cells, weighted by their rows, and never written out per row.
    """
    cuts = forest_cuts(model, features)
    cells = _scored_cells(_profiles(rows, features, cuts, []), model, features, grids, cuts)
    means = cells.groupBy("feature", "interval").agg((F.sum(F.col("n") * F.col("probability")) / F.sum("n")).alias("avg_probability"))
    points = _by_feature({f: [F.struct(F.lit(float(v)).alias("grid_value"), F.lit(bisect_left(cuts[f], v)).alias("at")) for v in grids[f]]
                          for f in features})
    return means.select("*", F.inline(points)).where("at = interval").select("feature", "grid_value", "avg_probability")
