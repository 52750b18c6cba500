"""Periodic runs against a brute-force search over all starts and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from rigflow.llm import periodic_runs


def runs_by_search(words: list) -> list[tuple[int, int, int]]:
    """All runs of at least four periods and six words, by trying every period from the smallest on."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def sequences() -> list[str]:
    rng = random.Random(5)
    fibonacci, before = "ab", "a"
    while len(fibonacci) < 400:
        fibonacci, before = fibonacci + before, fibonacci
    out = ["", "a", "aaaaa", "aaaaaa", "a" * 200, "ab" * 50, "abc" * 3, "abcabcabcab", "aabaab" * 9, fibonacci,
           "x" + "abcd" * 4 + "y", "abcd" * 4 + "abce" + "bcde" * 4, "aaaaaab" * 12 + "aaaaaaab" * 5]
    for _ in range(300):
        text = ""
        while len(text) < rng.randint(1, 300):
            unit = "".join(rng.choices("abc", k=rng.randint(1, 40)))
            text += (unit * rng.randint(1, 7))[:rng.randint(1, 200)]
        out.append(text)
    return out


def test_runs_equal_a_search_over_all_periods():
    for text in sequences():
        found = periodic_runs.find_runs([c.encode() for c in text])
        assert [tuple(r) for r in found.tolist()] == runs_by_search(list(text)), text


def test_appending_in_pieces_gives_the_same_runs():
    rng = random.Random(6)
    for text in sequences()[:120]:
        words, catchers, at = np.array([ord(c) for c in text], np.int64), periodic_runs.Catchers(), 0
        largest = rng.choice([1, 2, 50])
        while at < len(words):
            step = rng.randint(1, largest)
            catchers.append(words[at:at + step])
            at += step
        assert [tuple(r) for r in catchers.runs().tolist()] == runs_by_search(list(text)), text


def test_fewer_periods_than_catchers_can_promise():
    with pytest.raises(ValueError):
        periodic_runs.Catchers().runs(min_periods=3)


def test_report_and_collapsed_texts(spark):
    rows = [(1, "say it again it again it again it again it again now"), (2, None), (3, ""), (4, " \n "),
            (5, "é" + " é\t" * 9), (5, "é" + " é\t" * 9), (None, "a b"), (7, "x y " * 6)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id bigint, text string, periodic string")
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (1, 1, 10, 2, 5000, sha("1,10,2\n"), sha("say it again now"), 12)
    assert tuple(got[2])[1:] == tuple(got[3])[1:] == tuple(got[4])[1:] == (0, None, None, None, None, sha(""), sha(""), 0)
    assert (got[5].length, got[5].collapsed_sha256) == (10, sha("é"))
    assert (got[None].n_runs, got[7].length) == (0, 6)
    kept = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert kept[1].text == "say it again now" and kept[2].text is None and kept[4].text == " \n " and kept[1].periodic == "kept"
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
