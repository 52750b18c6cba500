"""Classification metrics from a table of labels and predictions.

Everything starts from one aggregation, the confusion counts per (label,
prediction) pair, which has at most classes x classes rows however many rows
were scored. The per-class figures are then sums over that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.operators.ordered import running_total


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``rows``, ``correct`` and ``accuracy``."""
    return df.agg(F.count("*").alias("rows"),
                  F.count_if(F.col(label) == F.col(prediction)).alias("correct")).select(
        "rows", "correct", F.try_divide("correct", "rows").alias("accuracy"))


def confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count("*").alias("n"))


def class_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Precision, recall, F1 and support per class, plus 'macro avg' and 'weighted avg'.

    Classes are the values seen as labels or predictions, as text. A 0/0 ratio is 0.
    The average rows carry the total support.
    """
    conf = confusion(df, label, prediction)
    n = F.col("n")
    both = F.explode(F.array(
        F.struct(F.col("label").cast("string").alias("c"), n.alias("actual"), F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), n).otherwise(0).cast("long").alias("tp")),
        F.struct(F.col("prediction").cast("string").alias("c"), F.lit(0).cast("long").alias("actual"),
                 n.alias("predicted"), F.lit(0).cast("long").alias("tp"))))
    per = conf.select(both.alias("x")).select("x.*").groupBy("c").agg(
        F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    zero = F.lit(0.0)
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), zero)
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("actual")), zero)
    per = per.select(F.col("c").alias("label"), precision.alias("precision"), recall.alias("recall"),
                     F.col("actual").alias("support"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero))
    per = per.select("label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))
    total = F.sum("support")
    macro = per.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                    total.cast("long").alias("support"))
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")), total), zero).alias("precision"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")), total), zero).alias("recall"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), total), zero).alias("f1"),
        total.cast("long").alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def auc(df: DataFrame, probability: str, label: str, groups: Sequence[str], buckets: int = 1 << 12) -> DataFrame:
    """Exact area under the ROC curve per group: the share of pairs of a row with label 1 and
    one with label 0 in which the former has the higher probability; ties count half.

    No pairs are formed and no group is sorted in one task: rows are counted per distinct
    probability, and a running total over buckets of probability gives the negatives below
    each. Columns: ``groups``, ``auc`` (null if either label is missing).
    """
    groups = list(groups)
    values = df.groupBy(*groups, F.col(probability).alias("p")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    ranked = running_total(values, groups, "p", "neg", "upto", 1 / buckets)
    wins = F.col("pos") * (F.col("upto") - F.col("neg") / 2)
    return ranked.groupBy(*groups).agg(
        F.try_divide(F.sum(wins), (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))


def ks_distance(new: DataFrame, known: DataFrame, groups: Sequence[str], feature: str, value: str, width: float = 1.0) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance of each group's new values from all known ones, per feature.

    Both tables have a row for each non-null ``value`` of a ``feature``. The greatest
    difference between the shares at or below a number is found at a new value or just
    before it, so each needs its place among the new values of its group and among the
    known ones: running totals over counts of equal values, in blocks ``width`` wide.
    Columns: ``groups``, ``feature``, ``new_values``, ``known_values``, ``distance`` (null
    without known values).
    """
    groups = list(groups)
    own = new.groupBy(*groups, feature, value).agg(F.count("*").alias("n"))
    asked = own.select(feature, value, F.lit(0).cast("long").alias("k")).distinct()
    counts = known.groupBy(feature, value).agg(F.count("*").alias("k")).unionByName(asked).groupBy(feature, value).agg(F.sum("k").alias("k"))
    placed = running_total(own, [*groups, feature], value, "n", "new_upto", width).join(
        running_total(counts, [feature], value, "k", "known_upto", width), [feature, value])
    n = placed.groupBy(*groups, feature).agg(F.sum("n").alias("new_values"))
    k = counts.groupBy(feature).agg(F.sum("k").alias("known_values"))
    gap = lambda a, b: F.abs(a / F.col("new_values") - F.try_divide(b, F.col("known_values")))
    at, before = gap(F.col("new_upto"), F.col("known_upto")), gap(F.col("new_upto") - F.col("n"), F.col("known_upto") - F.col("k"))
    return placed.join(n, [*groups, feature]).join(k, feature).groupBy(*groups, feature, "new_values", "known_values").agg(
        F.max(F.greatest(at, before)).alias("distance"))
