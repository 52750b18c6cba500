"""Spelling variants against a comparison of all words by deleting letters."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from rigflow.llm import spelling_variants


def near_by_deletion(words) -> dict[str, set[str]]:
    """Words one letter apart: one is the other without a letter, or both lose a letter at the same place."""
    near, holes = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            shorter = w[:i] + w[i + 1:]
            if shorter in words and shorter != w:
                near[w].add(shorter)
                near[shorter].add(w)
            holes[i, shorter].add(w)
    for group in holes.values():
        for w in group:
            near[w] |= group - {w}
    return near


def variants_by_comparison(texts) -> set[tuple]:
    lower = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near, form = near_by_deletion(counts), {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def made_up_texts() -> list:
    """Words with letters put in, taken out and replaced, again and again, each as frequent as it likes."""
    rng = random.Random(9)
    words = ["aaaaaa", "ababababab", "éèéèéè", "Ünïcode", "drilling", "bitbit", "a" * 60]
    while len(words) < 900:
        w = rng.choice(words[-200:])
        at, letter = rng.randrange(len(w) + 1), rng.choice("abnÉé÷")
        words.append(rng.choice([w[:at] + letter + w[at:], w[:at] + w[at + 1:], w[:at] + letter + w[at + 1:]]))
    texts = [" ".join([w] * rng.choice([1, 4, 5, 6, 25, 30, 200, 1000])) for w in words]
    return [*texts, None, "", "12 ... ß", "Drilling7drilling's"]


def test_made_up_texts_equal_a_comparison_of_all_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(5)
    rows = spelling_variants.spelling_variants(docs).collect()
    assert len(rows) > 300 and len({r.word for r in rows}) == len(rows)
    assert {tuple(r) for r in rows} == variants_by_comparison(texts)
    assert any(r.root != r.form for r in rows if r.form)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_tables_equal_a_comparison_of_all_words(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    rows = spelling_variants.spelling_variants(docs).collect()
    assert {tuple(r) for r in rows} == variants_by_comparison([r.text for r in docs.select("text").collect()])


def test_pivots_are_the_rarest_pair_without_a_common_letter():
    rng = random.Random(10)
    for _ in range(300):
        word = "".join(rng.choices("abcd", k=rng.randint(4, 12)))
        grams = sorted({word[i:i + 2] for i in range(len(word) - 1)})
        ranks = dict(zip(grams, rng.sample(range(99), len(grams)), strict=True))
        prefix, pivots = spelling_variants.prefix_and_pivots(word, ranks)
        places = [p for p, _ in prefix]
        rank = lambda i: ranks[word[i:i + 2]]
        assert rank(pivots[0]) + rank(pivots[1]) == min(rank(i) + rank(j) for i in places for j in places if j >= i + 2)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    assert spelling_variants.spelling_variants(docs).count() == 0
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0
