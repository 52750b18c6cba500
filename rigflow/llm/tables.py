"""Written intermediate tables, joins on keys of any frequency, connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.session import work_dir

HEAVY_SHARE = 1000  # a key with more than 1/1000 of the rows is heavy: fewer than 1000 are


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again: later steps start from the
    files, also when executors are lost."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, table: DataFrame, key: str, weight: str, spread: str) -> DataFrame:
    """Left join of ``table``, which has one row per ``key``, whatever the keys' frequency.

    ``weight`` is a column of ``table``: how many of ``rows`` have the key. The fewer than
    ``HEAVY_SHARE`` heavy keys are broadcast; their rows take part in the shuffle that joins
    the others under keys of their own, spread by the column ``spread``. ``table`` is read
    three times, so it should be a written one.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    fields = F.struct(*[c for c in table.columns if c != key])
    heavy = table.where(F.col(weight) * HEAVY_SHARE > total).select(key, fields.alias("_heavy"))
    none = F.least(F.col(weight), F.lit(0)).cast("int")  # always 0; Spark would take a literal out of the join's keys
    light = (table.where(F.col(weight) * HEAVY_SHARE <= total)
             .select(key, none.alias("_salt"), fields.alias("_light")))
    salt = F.when(F.col("_heavy").isNull() & F.col(key).isNotNull(), 0).otherwise(1 + F.pmod(F.xxhash64(spread), F.lit(65536)))
    joined = (rows.join(F.broadcast(heavy), key, "left").withColumn("_salt", salt.cast("int"))
              .join(light, [key, "_salt"], "left")
              .withColumn("_found", F.coalesce("_heavy", "_light")))
    return joined.select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in table.columns if c != key])


def components(edges: DataFrame, name: str) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b): rows (node, root, size).

    ``root`` is the component's smallest node. Each turn links every node's neighbours to
    the smallest of them (first the larger neighbours, then the smaller ones), so that
    paths shorten by half or more and every component ends as a star. A turn's edges are
    written to the shared folder; their number never grows.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        least = written(pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"),
                                               F.count("*").alias("n")), name)
        return attach(pairs, least, "u", "n", "v")

    edges = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u != v").distinct(), name)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = written(linked(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .where("u != v").distinct(), name)
        small = linked(large)
        after = written(small.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                     F.col("m").alias("v")).where("u != v").distinct(), name)
        same = after.join(edges, ["u", "v"], "left_anti").isEmpty() and edges.join(after, ["u", "v"], "left_anti").isEmpty()
        edges = after
        if same:
            break
    sizes = written(edges.groupBy(F.col("v").alias("root")).agg((F.count("*") + 1).alias("size")), name)
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return attach(nodes, sizes, "root", "size", "node").unionByName(
        sizes.select(F.col("root").alias("node"), "root", "size"))
