"""Removal of passages that occur earlier in the corpus, to the word.

A passage is a window of twenty words. Grouping every window of a corpus would shuffle many
times its size, and most windows occur once. So the windows are counted in a count-min
sketch first: each task counts its own in cells, Spark adds the tasks' sketches up by block
of cells, and the cells with two or more make a map of a few MB. A window in a cell counted
once occurs once. The others are grouped exactly, so what the sketch overestimates costs
time but changes no result.

Windows are counted by the least of the ten-word runs inside them: equal windows have the
same one, at the same place, and neighbouring windows mostly share it, so the sketch counts
one in six words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.words import SPACED, Words, mix, shingles, text_words
from rigflow.sources.tables import read_table

WINDOW = 20  # words
ROWS = 2  # of the sketch
BLOCK = 1 << 16  # cells
MAX_CELLS = 1 << 30  # in a row; a larger corpus fills the cells more, which sends more windows to the exact grouping
HELD = 1 << 22  # counted windows that a task holds before it passes its sketch on

_SEEDS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_OTHER = np.uint64(0xA0761D6478BD642F)


def _extreme(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``span`` neighbouring values, by doubling."""
    width, out = 1, values
    while 2 * width <= span:
        out = pick(out[:-width], out[width:])
        width *= 2
    return pick(out[:len(out) - (span - width)], out[span - width:])


class Windows:
    """The windows of consecutive texts. Window ``i`` starts at word ``i``; ``whole`` tells which lie in one text."""

    def __init__(self, words: Words, size: int):
        n, run = len(words.hashes), (size + 1) // 2
        self.words, self.size = words, size
        self.ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
        self.whole = np.arange(max(n - size + 1, 0)) + size <= self.ends[:max(n - size + 1, 0)]
        self._runs = shingles(words.hashes, run)
        self._span = size - run + 1
        self.least = _extreme(self._runs, self._span, np.minimum) if len(self.whole) else self._runs[:0]

    def counted(self) -> np.ndarray:
        """The runs of words that are the least of a window, once for each place."""
        if not len(self.whole):
            return self._runs[:0]
        edge = np.zeros(self._span - 1, dtype=np.uint64)
        least = np.concatenate([edge, np.where(self.whole, self.least, 0), edge])
        return self._runs[_extreme(least, self._span, np.maximum) == self._runs]

    def keys(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes, of 64 and 32 bits, of the windows ``which``."""
        first = shingles(self.words.hashes, self.size)[which].view(np.int64)
        second = shingles(mix(self.words.hashes ^ _OTHER), self.size)[which] >> np.uint64(32)
        return first, second.astype(np.uint32).view(np.int32)


def _cells(runs: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Each run's cell in every row of the sketch."""
    shift = np.uint64(64 - (n_cells.bit_length() - 1))
    return [mix(runs * np.uint64(seed)) >> shift for seed in _SEEDS[:ROWS]]


def _sketch(runs: list[np.ndarray], n_cells: int) -> pa.RecordBatch:
    """A task's sketch: for each block of cells the cells in use, those with two or more windows twice."""
    blocks, counts, places = [], [], []
    for row, cells in enumerate(_cells(np.concatenate(runs), n_cells)):
        cells = np.sort(cells)
        cells = cells[np.append([True, True], cells[2:] != cells[:-2])[:len(cells)]]
        block, n = np.unique(cells // np.uint64(BLOCK), return_counts=True)
        blocks.append(block.astype(np.int32) + row * (n_cells // BLOCK))
        counts.append(n)
        places.append((cells % np.uint64(BLOCK)).astype(np.uint16))
    offsets = np.append(0, np.cumsum(np.concatenate(counts) * 2)).astype(np.int32)
    cells = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(places))])
    return pa.record_batch({"block": pa.array(np.concatenate(blocks)), "cells": cells})


def _repeated_cells(key: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All tasks' sketches of one block, added up: a bit for each cell, set if it has two windows or more."""
    total = np.zeros(BLOCK, dtype=np.int64)
    for batch in sketches:
        for cells in batch.column("cells"):
            total += np.bincount(np.frombuffer(cells.as_buffer(), np.uint16), minlength=BLOCK)
    yield pa.record_batch({"block": pa.array([key[0].as_py()], pa.int32()),
                           "bits": pa.array([np.packbits(total >= 2).tobytes()], pa.binary())})


def sketch_windows(docs: DataFrame, text: str, window: int, n_cells: int) -> np.ndarray:
    """Which cells of the sketch have two windows or more: ``n_cells`` bits for each row.

    This comes to the driver: 256 MB at most, with ``MAX_CELLS``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for words in text_words(batch.column(0), values=SPACED):
                held.append(Windows(words, window).counted())
                n += len(held[-1])
                if n >= HELD:
                    yield _sketch(held, n_cells)
                    held, n = [], 0
        if n:
            yield _sketch(held, n_cells)

    blocks = (docs.select(text).mapInArrow(count, "block int, cells binary")
              .groupBy("block").applyInArrow(_repeated_cells, "block int, bits binary").toArrow())
    bits = np.zeros((ROWS * n_cells // BLOCK, BLOCK // 8), dtype=np.uint8)
    for batch in blocks.to_batches():
        for block, cells in zip(batch.column("block").to_pylist(), batch.column("bits"), strict=True):
            bits[block] = np.frombuffer(cells.as_buffer(), np.uint8)
    return bits.reshape(-1)


def _maybe_repeated(windows: Windows, bits: np.ndarray, n_cells: int) -> np.ndarray:
    """The windows that the sketch counts twice or more in every row."""
    which = np.flatnonzero(windows.whole)
    repeated = np.ones(len(which), dtype=bool)
    for row, cells in enumerate(_cells(windows.least[which], n_cells)):
        at = cells + np.uint64(row * n_cells)
        repeated &= (bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1
    return which[repeated]


def with_kept_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                    max_cells: int = MAX_CELLS) -> DataFrame:
    """``docs`` with the column ``kept``: struct (n_words, n_removed, text), replacing one of that name.

    Words are separated by white space and compared as they are. Each word goes that lies in
    a window of ``window`` words which also starts earlier: in a document with a smaller id,
    or before in the same document. Windows are judged on the texts as given. ``kept.text``
    has the other words, joined by one space. Texts of fewer words, empty and null ones lose
    nothing. Documents without an id count as the last one, and rows that share an id as one
    document, so repeated rows keep the same words.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_cells = min(max(1 << (int(size) // 8).bit_length(), BLOCK), max_cells)
    sketch = spark.sparkContext.broadcast(sketch_windows(docs, text, window, n_cells))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for words in text_words(batch.column(1), values=SPACED):
                windows = Windows(words, window)
                which = _maybe_repeated(windows, sketch.value, n_cells)
                doc = row + np.searchsorted(words.bounds, which, side="right") - 1
                key, check = windows.keys(which)
                yield pa.record_batch([batch.column(0).take(pa.array(doc)), pa.array(key), pa.array(check)], ["doc", "key", "check"])
                row += len(words.bounds) - 1

    kind = docs.select(F.col(doc_id).alias("doc")).schema["doc"].dataType.simpleString()
    first = (docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
             .mapInArrow(candidates, f"doc {kind}, key bigint, check int")
             .groupBy("key", "check").agg(F.min("doc").alias("doc")))
    # A document has no more first occurrences than words, so its list is no longer than its text.
    firsts = first.groupBy("doc").agg(F.collect_list("key").alias("firsts"))
    out = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            row, n_words, n_removed, kept = 0, [], [], []
            for words in text_words(texts, values=SPACED):
                windows = Windows(words, window)
                which = _maybe_repeated(windows, sketch.value, n_cells)
                keys = windows.keys(which)[0]
                places = np.searchsorted(which, words.bounds)
                for k in range(len(words.bounds) - 1):
                    value = (texts[row + k].as_py() or "").encode().split()
                    at, mine = which[places[k]:places[k + 1]] - words.bounds[k], keys[places[k]:places[k + 1]]
                    stays = _uncovered(len(value), at[_later(mine, lists[row + k])], window)
                    n_words.append(len(value))
                    n_removed.append(len(value) - int(stays.sum()))
                    kept.append(b" ".join(value if n_removed[-1] == 0 else [value[i] for i in np.flatnonzero(stays)]))
                row += len(words.bounds) - 1
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], fields=list(out))

    keep.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    column = F.arrow_udf(keep, "struct<n_words: bigint, n_removed: bigint, text: string>")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    joined = rows.join(firsts, F.col("id").eqNullSafe(F.col("doc")), "left")
    return joined.select("row", column("text", "firsts").alias("kept")).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "kept"], "kept")


def _later(keys: np.ndarray, firsts: pa.Scalar) -> np.ndarray:
    """Which windows of a document start earlier, too: all but the first of those that no earlier document has."""
    later = np.ones(len(keys), dtype=bool)
    if len(keys) and firsts.is_valid:
        distinct, place = np.unique(keys, return_index=True)
        later[place[np.isin(distinct, firsts.values.to_numpy(zero_copy_only=False))]] = False
    return later


def _uncovered(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in none of the windows."""
    edges = np.zeros(n_words + window + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return np.cumsum(edges)[:n_words] == 0


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words that :func:`with_kept_words` removes. Texts that lose none stay as
    they are, also null and empty ones; a text that loses all is empty."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = with_kept_words(rows, "id", "text")
    new = F.when(F.col("kept.n_removed") > 0, F.col("kept.text")).otherwise(F.col("row")[text])
    return found.select(*[new.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its words, how many of them repeat an earlier passage, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_kept_words(docs).select("doc_id", F.col("kept.n_words").alias("n_words"), F.col("kept.n_removed").alias("n_removed"),
                                        F.sha2(F.col("kept.text"), 256).alias("kept_sha256"))
