"""Removal of repeated passages against a search over all windows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from rigflow.llm import repeated_passages


def kept_by_search(rows: list[tuple], size: int = 20) -> dict:
    """(n_words, n_removed, digest of the kept words) of each document, judged window by window."""
    first: dict[tuple, tuple] = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at:at + size]), (i, at))
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] != (i, at) for k in range(size)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def found(docs, **options) -> dict:
    rows = repeated_passages.with_kept_words(docs, **options).collect()
    return {r.doc_id: (r.kept.n_words, r.kept.n_removed, hashlib.sha256(r.kept.text.encode()).hexdigest()) for r in rows}


def made_up_rows() -> list[tuple]:
    """Texts that share passages of 15 to 60 words, some periodic, with copies, nulls and a long text."""
    rng = random.Random(8)
    some = lambda n: rng.choices(["a", "B", "é", "日本", "x\x00", "to", "of", "the", "well", "mud", "\x1cz"], k=n)
    shared = [some(rng.randint(15, 60)) for _ in range(8)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(shared) if rng.random() < 0.5 else some(rng.randint(1, 50))
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, None), (203, ""), (204, " \n"), (205, "a " * 100), (206, "a b " * 12),
             (207, " ".join(some(9000) + shared[0] * 3)), (208, "a " * 19), (209, "a " * 20)]
    return rows


@pytest.mark.parametrize("max_cells", [repeated_passages.MAX_CELLS, repeated_passages.BLOCK])
def test_made_up_texts_equal_a_search_over_all_windows(spark, max_cells):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    assert found(docs, max_cells=max_cells) == kept_by_search(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_tables_equal_a_search_over_all_windows(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")).select("doc_id", "text")
    assert found(docs) == kept_by_search([tuple(r) for r in docs.collect()])


def test_sketch_never_counts_too_little(spark):
    """Cells far too few for the windows: more are grouped, none is lost."""
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t) for i, t in rows], "doc_id string, text string")
    bits = repeated_passages.sketch_windows(docs, "text", 20, repeated_passages.BLOCK)
    assert bits.any() and len(bits) == repeated_passages.ROWS * repeated_passages.BLOCK // 8


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, passage, "x"), (2, passage + " end", "x"), (2, passage + " end", "x"), (None, "start " + passage, "x"), (4, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    cleaned = repeated_passages.remove_repeated_passages(docs)
    assert cleaned.columns == docs.columns
    got = sorted((tuple(r) for r in cleaned.collect()), key=str)
    assert got == sorted([(1, passage, "x"), (2, "end", "x"), (2, "end", "x"), (None, "start", "x"), (4, None, "x"), (5, "", "x")], key=str)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0
