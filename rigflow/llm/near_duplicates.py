"""N-gram Jaccard join: texts whose sets of five-word shingles are similar.

Texts with the same words are one text with copies. MinHash bands link texts that may be
similar; linked texts are compared in blocks of bounded size. There, MinHash values are
compared a few at a time, and a pair is dropped once the posterior probability that its
similarity reaches the threshold falls below the tolerance. The remaining pairs are
verified on their full shingle sets. Pairs never leave their block: what comes out is each
text's number of links and one edge per text, however large a group of copies is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigflow.llm.tables import attach, components, written
from rigflow.llm.words import mix, shingles, text_words
from rigflow.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 48, 7  # misses a pair of similarity 0.8 with probability 1e-5, fewer above
TOLERANCE = 1e-6
STEP = 16  # MinHash values compared at a time
BLOCK_TEXTS, BLOCK_BYTES = 256, 2 << 20  # size of the blocks that a task compares

_seeds = np.random.default_rng(5).integers(0, 1 << 32, (2, BANDS * BAND_ROWS), dtype=np.uint32)
_seeds[0] |= np.uint32(1)


def signature(items: np.ndarray) -> np.ndarray:
    """MinHash values of a set of 64-bit hashes under ``BANDS * BAND_ROWS`` hash functions."""
    items = (items ^ (items >> np.uint64(32))).astype(np.uint32)
    out = np.full(_seeds.shape[1], 0xFFFFFFFF, dtype=np.uint32)
    buffer = np.empty((BANDS, 1024), dtype=np.uint32)  # stays in cache
    for i in range(0, len(items), buffer.shape[1]):
        part = items[i:i + buffer.shape[1]]
        for k in range(0, len(out), BANDS):
            values = np.multiply(part, _seeds[0, k:k + BANDS, None], out=buffer[:, :len(part)])
            values ^= _seeds[1, k:k + BANDS, None]
            np.minimum(out[k:k + BANDS], values.min(axis=1), out=out[k:k + BANDS])
    return out


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature, with the band's number in it."""
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        out = mix(out ^ signatures[:, k::BAND_ROWS])
    return out.view(np.int64)


def _same_words(hashes: np.ndarray) -> bytes | None:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


@F.arrow_udf(T.BinaryType())
def words_key(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """128-bit key of a text's words; texts with the same words share it. Null without words."""
    for texts in batches:
        yield pa.array([_same_words(w.hashes[a:b]) for w in text_words(texts)
                        for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)], pa.binary())


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Keys of a text's MinHash bands; similar texts share at least one."""
    for texts in batches:
        for words in text_words(texts):
            some = np.diff(words.bounds) > 0
            signatures = [signature(shingles(words.hashes[a:b], SHINGLE))
                          for a, b in zip(words.bounds[:-1][some], words.bounds[1:][some], strict=True)]
            keys = _band_keys(np.array(signatures, dtype=np.uint32).reshape(-1, BANDS * BAND_ROWS))
            offsets = np.append(0, np.cumsum(some * BANDS)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))


@lru_cache
def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """For 0, 1, ... compared MinHash values, the fewest equal ones that keep a pair.

    With a uniform prior the similarity's posterior is a beta distribution, whose tail above
    the threshold is a binomial sum.
    """
    out, m = [], 0
    for n in range(BANDS * BAND_ROWS + 1):
        def tail(m: int, n: int = n) -> float:
            terms = [lgamma(n + 2) - lgamma(i + 1) - lgamma(n + 2 - i) + i * log(threshold) + (n + 1 - i) * log(1 - threshold)
                     for i in range(m + 1)]
            return float(np.exp(terms).sum())
        while tail(m) < tolerance:
            m += 1
        out.append(m)
    return out


def surviving_pairs(values: np.ndarray, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) that no prefix of their MinHash values rules out."""
    fewest = fewest_matches(threshold, tolerance)
    equal = np.zeros((len(values), len(values)), dtype=np.int16)
    for k in range(STEP):
        equal += values[:, None, k] == values[None, :, k]
    i, j = np.nonzero(np.triu(equal >= fewest[STEP], 1))
    equal = equal[i, j]
    for k in range(STEP, values.shape[1], STEP):
        equal = equal + (values[i, k:k + STEP] == values[j, k:k + STEP]).sum(axis=1)
        keep = equal >= fewest[min(k + STEP, values.shape[1])]
        i, j, equal = i[keep], j[keep], equal[keep]
    return i, j


def similar_pairs(sets: list[np.ndarray], threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) of sets (sorted arrays) whose Jaccard similarity is ``threshold`` or more."""
    i, j = surviving_pairs(np.stack([signature(s) for s in sets]), threshold, tolerance)
    if not len(i):
        return i, j
    used = np.unique(np.concatenate([i, j]))
    place = np.searchsorted(used, np.arange(len(sets)))
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(used)), size[used])
    _, item, count = np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True, return_counts=True)
    shared = count[item] > 1
    owner, item = owner[shared], (np.cumsum(count > 1) - 1)[item[shared]]
    common = np.zeros((len(used), len(used)), dtype=np.float32)
    n_items = int(item.max(initial=-1)) + 1
    width = min(n_items, max(256, (1 << 20) // len(used)))
    turn = np.argsort(item, kind="stable")
    owner, item = owner[turn], item[turn]
    for first in range(0, n_items, max(width, 1)):
        a, b = np.searchsorted(item, [first, first + width])
        member = np.zeros((len(used), width), dtype=np.float32)
        member[owner[a:b], item[a:b] - first] = 1
        common += member @ member.T
    both = np.rint(common[place[i], place[j]]).astype(np.int64)
    keep = both >= threshold * (size[i] + size[j] - both) - 1e-9
    return i[keep], j[keep]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index that each of n nodes reaches over the pairs."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cell: pa.Table) -> pa.Table:
    """Links between the texts of one cell: for each text its links and the first text it reaches."""
    cell = cell.sort_by([("root", "ascending"), ("node", "ascending")])
    hashes = [np.unique(shingles(w.hashes[a:b], SHINGLE)) for chunk in cell["text"].chunks for w in text_words(chunk)
              for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
    group = cell["root"].combine_chunks().dictionary_encode()
    group = (group.combine_chunks() if isinstance(group, pa.ChunkedArray) else group).indices.to_numpy()
    block, copies = cell["block"].to_numpy(), cell["copies"].to_numpy()
    cross = cell["cross"].to_numpy(zero_copy_only=False)
    links, reached = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        i, j = similar_pairs(hashes[a:b])
        if cross[a]:  # pairs within a block are compared in its own cell
            keep = block[a + i] != block[a + j]
            i, j = i[keep], j[keep]
        np.add.at(links, a + i, copies[a + j])
        np.add.at(links, a + j, copies[a + i])
        reached[a:b] = a + _roots(b - a, i, j)
    return pa.table({"a": cell["node"], "b": cell["node"].take(pa.array(reached)), "links": links})


def text_classes(keyed: DataFrame) -> DataFrame:
    """One row for each distinct text with words: key, copies, class_id, links (see :func:`near_duplicates`).
    ``keyed`` has the columns doc, key (by :func:`words_key`) and text."""
    name = "near_duplicates"
    texts = written(keyed.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("doc").alias("doc"), F.first("text").alias("text"))
        .withColumn("node", F.monotonically_increasing_id()), name)  # fixed from here on, as the table is written
    bands = written(texts.select("node", F.explode(band_keys(F.col("text"))).alias("band")), name)
    buckets = written(bands.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1"), name)
    edges = attach(bands, buckets, "band", "n", "node").where("least is not null and node != least")
    linked = written(components(edges.select(F.col("node").alias("a"), F.col("least").alias("b")), name), name)

    # Small groups share cells; a large one has a cell for each pair of its blocks.
    members = written(texts.select("node", "copies", "text").join(linked.select("node", "root").hint("merge"), "node"), name)
    volume = written(members.groupBy("root").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")), name)
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).cast("int")
    small = volume.where(parts == 1).agg(F.sum("n"), F.sum("bytes")).first()
    shared = 1 + int(max((small[0] or 0) / BLOCK_TEXTS, (small[1] or 0) / BLOCK_BYTES))
    placed = attach(members, volume, "root", "n", "node").withColumn("parts", parts)
    block = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = (placed.withColumn("block", block).withColumn("other", other)
             .withColumn("cross", F.col("block") != F.col("other")))
    cells = cells.withColumn("cell", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(shared)).cast("string")).otherwise(
        F.concat_ws("-", "root", F.least("block", "other"), F.greatest("block", "other"))))
    found = written(cells.select("cell", "node", "root", "text", "copies", "block", "cross").groupBy("cell")
                    .applyInArrow(_compare, "a bigint, b bigint, links bigint"), name)

    joined = components(found.select("a", "b"), name).select("node", "root")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = written(texts.select("key", "node", "copies", "doc").join(joined, "node", "left").join(links, "node", "left").select(
        "key", "node", "copies", "doc", F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), name)
    classes = written(known.groupBy("root").agg(F.min("doc").alias("class_id"), F.count("*").alias("n"),
                                                F.min(F.struct("doc", "node")).alias("first")), name)
    return written(attach(known, classes, "root", "n", "node").select(
        "key", "copies", "class_id", "links", (F.col("first.node") == F.col("node")).alias("stays")), name)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's class and number of links: rows (doc_id, class_id, n_links).

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles
    is 0.8 or more (a text of fewer words is one shingle). Classes are the connected
    components of the links, named by their smallest document id. Documents without words,
    also null texts, are linked to none and are their own class. Repeated rows are copies of
    each other and each give a row.
    """
    key = words_key(F.col(text)).alias("key")
    classes = text_classes(docs.select(F.col(doc_id).alias("doc"), key, F.col(text).alias("text")))
    keyed = docs.select(F.col(doc_id).alias("doc_id"), key)
    return attach(keyed, classes, "key", "copies", "doc_id").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class of :func:`near_duplicates`, that with the smallest id; its columns are kept.
    Documents without words all stay."""
    keyed = written(docs.select(F.struct(*docs.columns).alias("row"), words_key(F.col(text)).alias("key")), "near_duplicates")
    doc = F.col("row")[doc_id]
    classes = text_classes(keyed.select(doc.alias("doc"), "key", F.col("row")[text].alias("text"))).where("stays").select("key")
    first = (keyed.where("key is not null").groupBy("key").agg(F.min_by("row", F.coalesce(doc, F.lit(-1))).alias("row"))
             .join(classes, "key", "left_semi"))
    return first.select("row.*").unionByName(keyed.where("key is null").select("row.*"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
