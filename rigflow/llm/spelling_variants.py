"""Spelling variants: rare words one letter away from a frequent one.

Comparing all words with each other grows with the square of the vocabulary. Here a pair is
only compared if it shares a pivot. Each word has two pivots: the pair of bigrams without a
common letter that is rarest in the vocabulary, found by dynamic programming over the word's
rare bigrams (its prefix: the three rarest, and any as rare as the third). One inserted,
deleted or replaced letter breaks one of the pivots at most, so the other is also in the
second word, where it belongs to the prefix unless that word's prefix is rarer; then the
words change roles.

The position of a shared pivot says more: the letter that differs is before it or after it,
so the other side is equal, and half of the side with the difference is equal, too. These
equal letters, with the words' lengths, are the key on which pivots and prefixes are joined.
Few pairs remain, and each of them is checked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.tables import written

LETTERS = 6  # of the shortest words
OCCURRENCES = 5  # of the rarest words
TIMES = 5  # that a word's proper form is more frequent
PREFIX = 3  # bigrams: two, and one for the letter that may differ
HELD = 1 << 18  # distinct words that a task counts before it passes its counts on

# Letters A-Z and a-z, and the characters from U+00C0 to U+00FF, in UTF-8.
RUN = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")


def count_words(docs: DataFrame, text: str = "text", letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """Rows (word, n): the words of ``letters`` letters or more that occur ``occurrences`` times or more in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        table = lambda: pa.record_batch({"word": pa.array(list(counts), pa.binary()).cast(pa.string()),
                                         "n": pa.array(list(counts.values()), pa.int64())})
        for batch in batches:
            for value in batch.column(0):
                counts.update(map(bytes.lower, RUN.findall((value.as_py() or "").encode())))  # of bytes only A-Z change
                if len(counts) >= HELD:
                    yield table()
                    counts.clear()
        yield table()

    return (docs.select(text).mapInArrow(count, "word string, n bigint").where(F.length("word") >= letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences))


def bigram_ranks(words: DataFrame) -> dict[str, int]:
    """Every bigram's place from the rarest to the most frequent. There are 90 letters, so 8,100 bigrams at most."""
    at = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(at, lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    rows = grams.groupBy("gram").count().collect()
    return {r["gram"]: rank for rank, r in enumerate(sorted(rows, key=lambda r: (r["count"], r["gram"])))}


def prefix_and_pivots(word: str, ranks: dict[str, int]) -> tuple[list[tuple[int, int]], list[int]]:
    """The word's rare bigrams as (place, rank), by place, and the places of its two pivots."""
    grams = [(i, ranks[word[i:i + 2]]) for i in range(len(word) - 1)]
    last = sorted(rank for _, rank in grams)[PREFIX - 1]
    prefix = [g for g in grams if g[1] <= last]
    # least: the rarest bigram that ends before the present one begins; best: the rarest pair so far.
    least, waiting, best = None, [], None
    for place, rank in prefix:
        while waiting and waiting[0][1] <= place - 2:
            least = min(least or waiting[0], waiting[0])
            waiting.pop(0)
        if least and (best is None or least[0] + rank < best[0]):
            best = least[0] + rank, [least[1], place]
        waiting.append((rank, place))
    return prefix, best[1]


def index_keys(word: str, place: int) -> list[str]:
    """What a word that differs in one letter, and has the bigram at ``place`` as a pivot, shares with this one."""
    n, after = len(word), place + 2
    left, right = place // 2, after + (n - after) // 2
    return [f"{n} a {word[left:]}", f"{n} b {left} {word[:left]}{word[place:]}",
            f"{n} c {word[:right]}", f"{n} d {n - right} {word[:after]}{word[right:]}"]


def pivot_keys(word: str, place: int) -> list[str]:
    """The keys by which words one letter away from this one are found in the index, if they keep the pivot at ``place``."""
    keys, after = [], place + 2
    for n in (len(word) - 1, len(word), len(word) + 1):
        more = n - len(word)
        if place + more >= 0:  # the letter is before the pivot
            left = (place + more) // 2
            if left - more >= 0:
                keys.append(f"{n} a {word[left - more:]}")
            keys.append(f"{n} b {left} {word[:left]}{word[place:]}")
        if n >= after:  # the letter is after it
            right = after + (n - after) // 2
            keys.append(f"{n} c {word[:right]}")
            keys.append(f"{n} d {n - right} {word[:after]}{word[right - more:]}")
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by one letter: rows (word, near, near_n), each pair both ways."""
    ranks = bigram_ranks(words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, key, pivot, last = [], [], [], []
            for k, word in enumerate(batch.column(0).to_pylist()):
                prefix, pivots = prefix_and_pivots(word, ranks)
                own = [{x for place, _ in prefix for x in index_keys(word, place)}, {x for place in pivots for x in pivot_keys(word, place)}]
                for is_pivot, some in enumerate(own):
                    row += [k] * len(some)
                    key += some
                    pivot += [bool(is_pivot)] * len(some)
                last += [max(rank for _, rank in prefix)] * (len(own[0]) + len(own[1]))
            at = pa.array(row, pa.int32())
            yield pa.record_batch([batch.column(0).take(at), batch.column(1).take(at), pa.array(key, pa.string()),
                                   pa.array(pivot, pa.bool_()), pa.array(last, pa.int32())], ["word", "n", "key", "pivot", "last"])

    keyed = written(words.select("word", "n").mapInArrow(keys, "word string, n bigint, key string, pivot boolean, last int")
                    .withColumn("key", F.xxhash64("key")), "spelling")
    pivots = keyed.where("pivot").select("key", "word", "n", "last")
    index = keyed.where("not pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"))
    pairs = (pivots.join(index, "key").where("last <= near_last and word != near")
             .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned).distinct().select("word", "near", "near_n")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = LETTERS, occurrences: int = OCCURRENCES,
                      times: int = TIMES) -> DataFrame:
    """The frequent words of all texts and which of them are variants: rows (word, form, root, n, n_near, form_n).

    Words are runs of the letters A-Z and U+00C0 to U+00FF; A-Z count as a-z. Those of
    ``letters`` letters (4 or more) and ``occurrences`` occurrences take part. ``form`` is the
    most frequent word one letter away (of equals the first in code-point order) if it is
    ``times`` as frequent, else null; ``root`` is where following the forms ends. ``n_near``
    counts all words one letter away. Null and empty texts have no words; every row counts,
    also a repeated one.
    """
    words = written(count_words(docs, text, letters, occurrences), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))  # binary order is code-point order
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    proper = -F.col("best.n") >= times * F.col("n")
    forms = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(proper, F.col("best.word")).alias("form"),
        F.when(proper, -F.col("best.n")).alias("form_n")), "spelling")
    # Each turn doubles the steps followed. A form is ``times`` as frequent, so there are few.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
