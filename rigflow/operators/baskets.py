"""Products that are bought together: frequent pairs over invoices.

Pairs grow with the square of a basket, so products that are too rare to be in any frequent
pair leave first. With a support of 1% and baskets of b products on average there are at
most 100 b left. A basket is then an array, and each task makes pairs from it and counts them
before anything is shuffled. Very large baskets are cut, so that several tasks share one.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.operators.retail import is_cancelled

PIECE = 200  # products of a basket whose pairs one row makes


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct invoices and product codes (those starting with a digit), without cancelled invoices."""
    kept = ~is_cancelled(F.col("InvoiceNo")) & F.col("StockCode").rlike("^[0-9]")
    return lines.where(kept).select("InvoiceNo", "StockCode").distinct()


def frequent_pairs(items: DataFrame, basket: str, item: str, min_share: float = 0.01, piece: int = PIECE) -> DataFrame:
    """Pairs of items that at least ``min_share`` of all baskets hold both of.

    ``items`` has a row for each basket and item in it, without repeats; it is read twice, so
    it should be a written table. Rows ``a, b, both, with_a, with_b, total``: the pair, a < b
    by code points, the number of baskets with both, with each, and of all.
    """
    total = items.select(basket).distinct().count()
    enough = F.col("n") >= math.ceil(Fraction(str(min_share)) * total)
    frequent = items.groupBy(item).agg(F.count("*").alias("n")).where(enough)
    full = items.join(frequent, item).groupBy(basket).agg(F.sort_array(F.collect_list(item)).alias("own")).where(F.size("own") > 1)
    pieces = F.ceil(F.size("own") / F.lit(piece)).cast("int")
    small = full.where(pieces == 1).select("own", F.lit(0).alias("piece"))
    large = (full.where(pieces > 1).select(basket, "own", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
             .repartition(basket, "piece").select("own", "piece"))
    firsts = small.unionByName(large).select("own", F.posexplode(F.slice("own", F.col("piece") * piece + 1, F.lit(piece))).alias("at", "a"), "piece")
    seconds = F.slice("own", F.col("piece") * piece + F.col("at") + 2, F.size("own"))
    both = firsts.select("a", F.explode(seconds).alias("b")).groupBy("a", "b").agg(F.count("*").alias("n")).where(enough)
    counts = lambda name: frequent.select(F.col(item).alias(name), F.col("n").alias(f"with_{name}"))
    return (both.withColumnRenamed("n", "both").join(counts("a"), "a").join(counts("b"), "b")
            .withColumn("total", F.lit(total).cast("long")))


def bought_together(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Frequent pairs of products with support, confidence both ways and lift."""
    pairs = frequent_pairs(items, "InvoiceNo", "StockCode", min_share)
    both, total = F.col("both"), F.col("total")
    return pairs.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), both.alias("baskets"), (both / total).alias("support"),
        (both / F.col("with_a")).alias("confidence_ab"), (both / F.col("with_b")).alias("confidence_ba"),
        (both / total / (F.col("with_a") / total * (F.col("with_b") / total))).alias("lift"))
