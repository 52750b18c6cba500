"""URL filter lists as Bloom filter cascades.

A list of rules is encoded as a Bloom filter, its false positives among all keys of the
corpus as a second one, the false positives of that among the first filter's keys as a
third, and so on until none are left. For every key of the corpus the levels together
answer exactly whether it is listed, from a few bits a rule and without a join. A level has
so many bits that no more false positives than encoded keys are expected, so the levels grow
with the list and hardly with the corpus. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.tables import written
from rigflow.sources.tables import read_table

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/")]
BITS_PER_KEY, HASHES = 12, 6  # fewest bits for a key
FILTER_BITS = 250_000_000  # a level of more bits is split into several filters by a hash of the key


def url_host(url: F.Column) -> F.Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case (A-Z); else ''."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: F.Column) -> F.Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _places(key: F.Column, words: int, level: int) -> list[tuple[F.Column, F.Column]]:
    """Word and bit of each hash function of a level, in a filter of ``words`` 64-bit words."""
    hashes = [F.xxhash64(key, F.lit(level * HASHES + i)) for i in range(HASHES)]
    return [(F.pmod(F.shiftright(h, 6), F.lit(words)).cast("int"), F.pmod(h, F.lit(64)).cast("int")) for h in hashes]


def _filter(keys: DataFrame, words: int, level: int) -> DataFrame:
    """One row with the Bloom filter of ``keys`` as an array of ``words`` 64-bit words."""
    places = F.explode(F.array(*[F.struct(w.alias("word"), b.alias("bit")) for w, b in _places(F.col("key"), words, level)]))
    bits = keys.select(places.alias("p")).select("p.word", F.expr("shiftleft(1L, p.bit)").alias("bits"))
    zero = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    dense = bits.unionByName(zero).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x.bits).alias("filter"))


def bits_per_key(inside: int, outside: int) -> float:
    """Bits a key for which at most ``inside`` of ``outside`` other keys are expected to pass."""
    return max(BITS_PER_KEY, -HASHES / log(1 - (inside / outside) ** (1 / HASHES)) if outside > inside else 0)


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe`` (columns ``key``).

    Every task holds all filters: two bytes for each listed key, and up to some twenty if the
    universe has a billion times as many keys.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = written(listed.where("key is not null").distinct(), "url_filter")
        outside = written(universe.where("key is not null").distinct().join(inside, "key", "left_anti"), "url_filter")
        self.levels: list[tuple[list[DataFrame], int]] = []  # filters and words of each
        while n := inside.count():
            level, bits = len(self.levels), n * bits_per_key(n, outside.count())
            parts = ceil(bits / FILTER_BITS)
            words = 1 + int(bits / parts / 64)
            self.levels.append(([written(_filter(inside.where(self._part(F.col("key"), parts) == part), words, level), "url_filter")
                                 for part in range(parts)], words))
            inside, outside = written(outside.where(self._passes(F.col("key"), level)), "url_filter"), inside

    @staticmethod
    def _part(key: F.Column, parts: int) -> F.Column:
        return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(parts))

    def _passes(self, key: F.Column, level: int) -> F.Column:
        filters, words = self.levels[level]
        bits = filters[0].select("filter").scalar()
        for part, table in enumerate(filters[1:], 1):
            bits = F.when(self._part(key, len(filters)) == part, table.select("filter").scalar()).otherwise(bits)
        tests = [F.getbit(F.get(bits, word), bit) == 1 for word, bit in _places(key, words, level)]
        passed = tests[0]
        for test in tests[1:]:
            passed = passed & test
        return passed

    def has(self, key: F.Column) -> F.Column:
        """Whether a key of the universe is listed; a null key isn't. The first level that a key
        fails decides; a key that passes all is what the last level encodes."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._passes(key, level), answer).otherwise(level % 2 == 1)
        return key.isNotNull() & answer


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict by ``rules`` (verdict allow or block, rule host + path).

    A rule fits its host and all subdomains if the path starts with the rule's. The longest
    fitting rule decides; a url that none fits is allowed, and so is a null one, which has an
    empty host. Of a rule that is listed both ways, block holds. Rules are told apart by their
    number of host labels and length of path, so a url has one candidate key for each such pair
    in the list, however many rules there are. Columns of ``pages`` named host, path, rule or
    verdict are replaced.
    """
    rules = written(rules.select("rule", "verdict").where("rule is not null"), "url_filter")
    start = F.instr("rule", "/")
    shapes = rules.select((F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels")),
                          (F.length("rule") - start + 1).alias("chars")).distinct().collect()
    pages = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    labels = F.size(F.split("host", r"\."))
    keys = [F.when((labels >= s.labels) & (F.length("path") >= s.chars), F.concat(
        F.substring_index("host", ".", -s.labels), F.left("path", F.lit(s.chars)))) for s in sorted(shapes)]
    if not keys:
        return pages.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit("allow"))
    listed = Cascade(rules.select(F.col("rule").alias("key")), pages.select(F.explode(F.array(*keys)).alias("key")))
    blocked = Cascade(rules.where("verdict = 'block'").select(F.col("rule").alias("key")), rules.select(F.col("rule").alias("key")))
    fits = [F.when(listed.has(key), F.struct(F.length(key).alias("n"), key.alias("rule"))) for key in keys]
    longest = F.array_max(F.array(*fits))
    return (pages.withColumn("rule", longest.rule)
            .withColumn("verdict", F.when(blocked.has(F.col("rule")), "block").otherwise("allow")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, "verdict string, rule string")).select(
        "page_id", "host", "path", "rule", "verdict")
