"""Periodic runs in texts: stretches in which the same words come round again and again.

Words are appended to a text one after the other, and repetitions are caught as they end.
For every power of two, each completed block of so many words is a catcher: it waits for
its own words to come again, one to two block lengths after its start. Each appended word
completes one window per power of two, which is compared with the one catcher that can be
waiting for it. What is caught is a square (a stretch and its immediate repetition); it is
widened as far as the words keep agreeing, and it grows while later words agree, too, so
that the squares of one repetition merge into one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.words import mix

MIN_PERIODS = 4  # catchers miss no run of this many periods
MIN_WORDS = 6

_PAIR = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many words agree from the start of both arrays on."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        stop = min(at + step, n)
        differs = a[at:stop] != b[at:stop]
        first = int(differs.argmax())
        if differs[first]:
            return at + first
        at, step = stop, 2 * step
    return n


class Catchers:
    """The runs of a growing sequence of words, given as integers; equal words are equal integers."""

    def __init__(self) -> None:
        self.words = np.empty(0, np.int64)
        self.found: dict[tuple[int, int], int] = {}  # (start, period) of each run: its end so far
        # For blocks of 1, 2, 4, ... words: a position and the hashes of the windows that start there or later.
        self._windows: list[tuple[int, np.ndarray]] = []

    def append(self, words: np.ndarray) -> None:
        """Add words at the end. How they are dealt over calls makes no difference to the runs."""
        old = len(self.words)
        self.words = np.concatenate([self.words, words])
        for (start, period), end in self.found.items():
            if end == old:
                self.found[start, period] = end + _agreement(self.words[end - period:], self.words[end:])
        level = 0
        while 4 << level <= len(self.words):
            size, is_new = 1 << level, level == len(self._windows)
            if is_new:
                self._windows.append((0, np.empty(0, np.uint64)))
            self._add_windows(level)
            self._catch(level, 0 if is_new else old - 2 * size)
            if level:  # later words need only the last windows of the smaller size
                first, hashes = self._windows[level - 1]
                drop = max(len(hashes) - 4 * size, 0)
                self._windows[level - 1] = first + drop, hashes[drop:].copy()
            level += 1

    def _add_windows(self, level: int) -> None:
        """Hash the windows that the new words complete, from the two halves of each."""
        first, hashes = self._windows[level]
        begin, end = first + len(hashes), len(self.words) - (1 << level) + 1
        if level == 0:
            new = mix(self.words[begin:end].astype(np.uint64))
        else:
            half = 1 << (level - 1)
            before, halves = self._windows[level - 1]
            new = mix(halves[begin - before:end - before] * _PAIR + halves[begin + half - before:end + half - before])
        self._windows[level] = first, np.concatenate([hashes, new])

    def _catch(self, level: int, since: int) -> None:
        """Compare the windows that start at ``since`` or later with the blocks waiting for them.

        A run of four periods holds two blocks in a row that come again at the same distance,
        so a pair of them is asked for, and only the first pair of a run is followed up.
        """
        size = 1 << level
        first, hashes = self._windows[level]
        at = np.arange(max(since - size, size), len(self.words) - size + 1)
        block = (at & -size) - size
        same = hashes[at - first] == hashes[block - first]
        pair = same[:-size] & same[size:]
        begins = pair.copy()
        begins[size:] &= ~pair[:-size]
        which = np.flatnonzero(begins)
        if not len(which):
            return
        at, block = at[which], block[which]
        new = ~self._known(block, at + 2 * size, 2 * size)
        for start, period in zip(block[new].tolist(), (at - block)[new].tolist(), strict=True):
            left = _agreement(self.words[:start][::-1], self.words[period:start + period][::-1])
            right = _agreement(self.words[start:], self.words[start + period:])
            if left + right >= period:
                self.found[start - left, period] = start + right + period

    def _known(self, start: np.ndarray, end: np.ndarray, below: int) -> np.ndarray:
        """Whether a run with a period under ``below`` covers each stretch: then the stretch has that period, too."""
        runs = sorted((first, last) for (first, period), last in self.found.items() if period < below)
        if not runs:
            return np.zeros(len(start), dtype=bool)
        runs = np.array(runs)
        place = np.searchsorted(runs[:, 0], start, side="right")
        return np.append(0, np.maximum.accumulate(runs[:, 1]))[place] >= end

    def runs(self, min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> np.ndarray:
        """Rows (start, length, period) by start, then period, of the runs that are long enough."""
        if min_periods < MIN_PERIODS:
            raise ValueError(f"runs of fewer than {MIN_PERIODS} periods can be missed")
        rows = [(start, end - start, period) for (start, period), end in sorted(self.found.items())
                if end - start >= max(min_words, min_periods * period)]
        return np.array(rows, dtype=np.int64).reshape(-1, 3)


def find_runs(words: list[bytes], min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> np.ndarray:
    """Runs of a text's words, see :meth:`Catchers.runs`."""
    numbers: dict[bytes, int] = {}
    catchers = Catchers()
    catchers.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    return catchers.runs(min_periods, min_words)


def first_periods(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay if each run is cut down to its first period."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


def with_runs(docs: DataFrame, text: str = "text", min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the column ``periodic``: struct (n_words, runs, collapsed), replacing one of that name.

    Words are separated by white space and compared as they are. A run is a stretch of
    ``min_words`` words or more and ``min_periods`` periods or more (4 at least) that no
    neighbouring word continues; ``runs`` has its start (a word number from 0), length and
    smallest period, in words. ``collapsed`` is the text with every run cut down to its first
    period, words joined by one space. A null or empty text has no words and no runs, and
    ``collapsed`` is empty. Rows are judged one by one, so repeated rows give equal results.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def periodic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, runs, collapsed = [], [np.empty((0, 3), np.int64)], []
            for value in texts:
                words = (value.as_py() or "").encode().split()
                found = find_runs(words, min_periods, min_words)
                if len(found):
                    stays = first_periods(len(words), found)
                    collapsed.append(b" ".join([w for w, stay in zip(words, stays.tolist(), strict=True) if stay]))
                else:
                    collapsed.append(b" ".join(words))
                counts.append(len(words))
                runs.append(found)
            offsets = np.cumsum([len(r) for r in runs]).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], fields=list(run))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), rows),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], fields=list(kind))

    periodic.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    column = F.arrow_udf(periodic, f"struct<n_words: bigint, runs: {RUNS}, collapsed: string>")
    return docs.withColumn("periodic", column(text))


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every periodic run of the texts cut down to its first period. Texts without runs
    stay as they are, also null and empty ones."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    found = with_runs(rows)
    new = F.when(F.size("periodic.runs") > 0, F.col("periodic.collapsed")).otherwise(F.col("row")[text])
    return found.select(*[new.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def run_report(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = with_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("periodic.runs", lambda r: F.struct(
        r.length, (-r.start).alias("before"), (-r.period).alias("shorter"))))
    line = F.transform("periodic.runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    start, length, period = -F.col("longest.before"), F.col("longest.length"), -F.col("longest.shorter")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("periodic.runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("periodic.collapsed"), 256).alias("collapsed_sha256"), F.col("periodic.n_words").alias("n_words"))
