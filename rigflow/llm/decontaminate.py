"""Benchmark decontamination by suffix arrays over the training documents.

Each task sorts the word suffixes of its shard of documents and binary-searches every
suffix of every benchmark text in it, word by word. That gives the verbatim matches of at
least one window with their places; they are as long as they can be extended. Documents
of which enough is covered are contaminated. No document leaves its row, so nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.tables import written
from rigflow.llm.words import text_words
from rigflow.sources.tables import read_table

WINDOW = 13
MIN_SHARE = 0.05
BLOCK_BYTES = 32 << 20  # benchmark text that a task holds at once

MATCHES = "n_words bigint, matches array<struct<item_id string, item_word int, doc_word int, n_words int>>"


class Items(NamedTuple):
    """Benchmark texts: item ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    ids: list[str]
    hashes: np.ndarray
    bounds: np.ndarray


def item_words(ids: list[str], texts: list[str]) -> Items:
    hashes, bounds = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for words in text_words(pa.array(texts, pa.string())):
        bounds.append(words.bounds[1:] + bounds[-1][-1])
        hashes.append(words.hashes)
    return Items(ids, np.concatenate(hashes), np.concatenate(bounds))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``words`` (small integers), sorted by their first ``depth`` words at least.

    ``rank`` is the place of the first suffix of equal ones. Each turn sorts only suffixes
    that still have equals, by the ranks of what follows, which triples the sorted length.
    """
    n = len(words)
    order = np.argsort(words)
    edge = np.append(True, words[order][1:] != words[order][:-1])
    rank = np.zeros(n + 1, dtype=np.int64)  # beyond the end: 0
    rank[order] = np.maximum.accumulate(np.where(edge, np.arange(n), 0)) + 1
    parts = 3 if n < 1 << 20 else 2
    bits = 63 // parts
    known = 1
    while known < depth:
        alone = edge & np.append(edge[1:], True)
        places = np.flatnonzero(~alone)
        if not len(places):
            break
        at = order[places]
        key = rank[at]
        for i in range(1, parts):
            key = key << bits | rank[np.minimum(at + i * known, n)]
        turn = np.argsort(key)
        key, at = key[turn], at[turn]
        order[places] = at  # groups keep their places, as the key starts with their rank
        edge[places] = np.append(True, key[1:] != key[:-1])
        rank[at] = np.maximum.accumulate(np.where(edge[places], places, 0)) + 1
        known *= parts
    return order


def _bisect(values: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """For each interval of ``at``, whose ``values`` ascend, the first place not below (``right``: above) ``wanted``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        found = values[at[np.minimum(middle, len(at) - 1)]]
        after = open_ & ((found <= wanted) if right else (found < wanted))
        low = np.where(after, middle + 1, low)
        high = np.where(open_ & ~after, middle, high)
    return low


def find_windows(words: np.ndarray, order: np.ndarray, items: np.ndarray, bounds: np.ndarray, window: int):
    """Binary-search each item suffix of one window or more: (first place, end, item word) of those that occur."""
    length = np.diff(bounds)
    start = np.arange(len(items))
    left = np.repeat(bounds[1:], length) - start
    need = np.repeat(np.minimum(length, window), length)
    ask = np.flatnonzero((left >= need) & (items > 0))
    low, high = np.zeros(len(ask), np.int64), np.full(len(ask), len(order))
    found = [np.empty((3, 0), np.int64)]
    depth = 0
    following = np.append(words, np.zeros(window, words.dtype))
    while len(ask):
        wanted = items[ask + depth]
        values = following[depth:]
        low, high = (_bisect(values, order, low, high, wanted, right) for right in (False, True))
        depth += 1
        alive = low < high
        done = alive & (need[ask] == depth)
        found.append(np.stack([low[done], high[done], ask[done]]))
        alive &= ~done
        ask, low, high = ask[alive], low[alive], high[alive]
    return np.concatenate(found, axis=1)


def _spans(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the intervals, and which interval each is from."""
    count = high - low
    which = np.repeat(np.arange(len(low)), count)
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which], which


def shard_matches(hashes: np.ndarray, bounds: np.ndarray, items: Items, window: int) -> np.ndarray:
    """Longest matches in a shard: rows (document, item, item word, document word, words), by document."""
    distinct, words = np.unique(np.append(hashes, items.hashes), return_inverse=True)
    n_docs = len(bounds) - 1
    places = np.arange(len(hashes)) + np.repeat(np.arange(n_docs), np.diff(bounds))
    text = np.zeros(len(hashes) + n_docs, dtype=np.int64)  # 0 ends each document
    text[places] = words[:len(hashes)] + 1
    order = suffix_array(text, window)
    low, high, word = find_windows(text, order, words[len(hashes):] + 1, items.bounds, window)
    at, which = _spans(low, high)
    at, word = order[at], word[which]
    item = np.searchsorted(items.bounds, word, side="right") - 1
    doc = np.searchsorted(bounds + np.arange(n_docs + 1), at, side="right") - 1
    at, word = at - bounds[doc] - doc, word - items.bounds[item]
    # Windows that follow each other in both texts are one longer match.
    turn = np.lexsort((at, at - word, item, doc))
    doc, item, word, at = doc[turn], item[turn], word[turn], at[turn]
    follows = np.zeros(len(at), dtype=bool)
    follows[1:] = (np.diff(doc) == 0) & (np.diff(item) == 0) & (np.diff(at) == 1) & (np.diff(word) == 1)
    first = np.flatnonzero(~follows)
    runs = np.diff(np.append(first, len(at)))
    size = np.minimum(np.diff(items.bounds)[item[first]], window) + runs - 1
    return np.stack([doc[first], item[first], word[first], at[first], size])


def _match_column(items: Items, window: int):
    ids = pa.array(items.ids, pa.string())
    kind = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct(
        [("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])))])

    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], kind)]
            for words in text_words(texts):
                doc, item, word, at, size = shard_matches(words.hashes, words.bounds, items, window)
                rows = pa.StructArray.from_arrays(
                    [ids.take(pa.array(item)), *(pa.array(x.astype(np.int32)) for x in (word, at, size))],
                    fields=list(kind.field("matches").type.value_type))
                offsets = np.searchsorted(doc, np.arange(len(words.bounds))).astype(np.int32)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(pa.array(offsets), rows)], fields=list(kind)))
            yield pa.concat_arrays(parts)

    match.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(match, MATCHES)


def find_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the column ``found``: struct (n_words, matches), the document's longest verbatim matches.

    A match is at least ``window`` consecutive words of a benchmark item, or the whole of a
    shorter item. Tasks hold ``block_bytes`` of benchmark text at a time; a larger benchmark
    is searched block by block, with the table written in between. A null or empty text has
    no words and no matches; items without words match nothing; an item without an id
    counts under the id ''. Repeated items give one match each.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("i"),
                             F.coalesce(item_text, F.lit("")).alias("t")).distinct()
    size = items.agg(F.sum(F.octet_length("t") + 16)).first()[0] or 0
    blocks = 1 + size // block_bytes
    for k in range(blocks):
        held = sorted(items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == k).collect())
        column = _match_column(item_words([r.i for r in held], [r.t for r in held]), window)
        if k == 0:
            docs = docs.withColumn("found", column(text))
        else:
            docs = written(docs, "matches").withColumn("_more", column(text)).withColumn(
                "found", F.struct("found.n_words", F.concat("found.matches", "_more.matches").alias("matches"))).drop("_more")
    return docs


def covered_words(matches) -> F.Column:
    """Number of document words inside any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_word.alias("a"), (m.doc_word + m.n_words).alias("b"))))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda s, m: F.struct(
        (s.n + F.greatest(m.b - F.greatest(m.a, s.end), F.lit(0))).alias("n"), F.greatest(s.end, m.b).alias("end")),
        lambda s: s.n)


def judged(found: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``found`` (from :func:`find_matches`) with n_words, n_hit and contaminated: some word is
    inside a match, and at least ``min_share`` of the words are."""
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return (found.withColumn("n_words", F.col("found.n_words"))
            .withColumn("n_hit", covered_words(F.col("found.matches")))
            .withColumn("contaminated", (n_hit > 0) & (n_hit >= F.lit(min_share) * n_words)))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with their columns. Clean documents stay,
    those without words too."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))
    return judged(find_matches(rows, benchmark)).where("not contaminated").select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words inside benchmark passages, and the items they are from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = judged(find_matches(docs, read_table(spark, data_dir, "benchmark")))
    items = F.array_sort(F.array_distinct(F.transform("found.matches", lambda m: m.item_id)))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
        F.array_max(F.transform("found.matches", lambda m: m.n_words)).alias("longest_match"))
