"""Words of text columns as 64-bit hashes, computed on whole Arrow buffers.

A word is a maximal run of ASCII letters and digits and of any non-ASCII characters;
A-Z count as a-z. In UTF-8 every byte of a non-ASCII character is 0x80 or above, so
words are runs of bytes and numpy finds and hashes them without decoding the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # texts handled at once, to stay in cache; a longer text is a chunk of its own

_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 1 << 64)


def _byte_classes() -> np.ndarray:
    """Value of each byte within a word; 0 for bytes between words."""
    table = np.arange(256, dtype=np.uint64)
    table[:0x80] = 0
    for first, last in (("0", "9"), ("a", "z")):
        table[ord(first):ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


_BYTES = _byte_classes()
SPACED = np.arange(1, 257, dtype=np.uint64)  # for text_words: words between white space, letters unchanged
SPACED[[ord(c) for c in " \t\n\v\f\r"]] = 0
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i < n; kept, and doubled when it is too short."""
    table = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads small differences over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    Word ``k`` is the bytes ``starts[k]:ends[k]`` of these texts together.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray  # for :func:`slice_hashes`


def _words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Words:
    value = values[data]
    inside = value != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends with its text
    first[edge], last[edge - 1] = inside[edge], inside[edge - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(value * _power_table(_RADIX, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, sums)


def slice_hashes(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` bytes of the lower-case texts from each of ``starts``."""
    return mix((words.sums[starts + size] - words.sums[starts]) * _power_table(_INVERSE, len(words.sums))[starts])


def text_words(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, values: np.ndarray = _BYTES) -> Iterator[Words]:
    """Words of all texts, in chunks of whole texts; a null text has no words.

    ``values`` has each byte's value within a word, 0 for bytes between words.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield _words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], values)
        row = end


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; fewer words, but not none, are one run."""
    size = min(size, len(hashes))
    if size == 0:
        return hashes
    out = hashes[:len(hashes) - size + 1].copy()
    for i in range(1, size):
        out = out * np.uint64(_RADIX) + hashes[i:len(hashes) - size + 1 + i]
    return mix(out)
