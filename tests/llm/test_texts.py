"""Operators on documents against brute-force versions, on small rows made up here and on sample tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tests.llm.brute import words_of

from rigflow.llm import decontaminate, near_duplicates, piece_tokens, quality_rules, secrets
from rigflow.llm.tables import attach, components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"
SYLLABLES = ["an", "Er", "tho", "é", "in", "re", "x7"]


def made_up_documents(n: int = 120) -> list[tuple]:
    """Random texts with copies, near copies, nulls, empty ones, a long one and a repeated row."""
    rng = random.Random(3)
    text = lambda size: " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(size))
    texts = [text(rng.randint(1, 80)) for _ in range(n)]
    long = text(6000)
    near = [long.replace(" ", "  ", 1), long + " end", "start " + long]
    texts += [texts[0], texts[0], texts[1].upper(), None, None, "", " \n ", "### !!", long, *near, "one two", "one two", "one, two"]
    rows = [(i, t, "en", "s", len(t or ""), "clash") for i, t in enumerate(texts)]
    return [*rows, rows[2], rows[2], (None, texts[3], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).cache()


def test_decontamination_equals_brute_force(spark, docs):
    rows = docs.collect()
    long = max((r.text or "" for r in rows), key=len).split()
    items = [(1, " ".join(long[100:140])), (2, " ".join(long[130:150])), (2, " ".join(long[130:150])), (3, "one two"), (4, None), (5, "..."), (6, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.judged(decontaminate.find_matches(docs, benchmark, block_bytes=150))
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, sorted({m.item_id for m in r.found.matches}), r.contaminated) for r in found.collect())
    want = []
    for r in rows:
        words, hit, ids = words_of(r.text), set(), set()
        for item, text in items:
            asked = words_of(text)
            size = min(13, len(asked))
            windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(str(item))
        want.append((str(r.doc_id), len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words)))
    assert got == sorted(want)
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not w[4] for w in want)


def similar(docs_rows: list) -> tuple[list, list]:
    sets = []
    for r in docs_rows:
        words = words_of(r.text)
        size = min(5, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    return sets, [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
                  and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.where("doc_id is not null").collect()
    sets, pairs = similar(rows)
    root = list(range(len(rows)))
    for _ in rows:
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
    links = Counter(k for pair in pairs for k in pair)
    least = {}
    for i, r in enumerate(rows):
        least[root[i]] = min(least.get(root[i], r.doc_id), r.doc_id)
    got = near_duplicates.near_duplicates(docs.where("doc_id is not null")).collect()
    assert sorted(map(tuple, got)) == sorted((r.doc_id, least[root[i]], links[i]) for i, r in enumerate(rows))
    kept = near_duplicates.drop_near_duplicates(docs.where("doc_id is not null"))
    assert kept.columns == docs.columns and kept.count() == len(set(root))


def test_large_groups_of_near_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(90)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 89)}


def test_components_and_joins_of_heavy_keys(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = components(spark.createDataFrame(edges, "a bigint, b bigint"), "test").collect()
    assert {(r.node, r.root, r["size"]) for r in got} == {(i, 1, 30) for i in range(1, 31)} | {(i, 100, 40) for i in range(100, 140)}
    rows = spark.createDataFrame([("hot", i) for i in range(3000)] + [("rare", 1), (None, 2), ("none", 3)], "k string, i bigint")
    table = spark.createDataFrame([("hot", 3000, "h"), ("rare", 1, "r"), ("unused", 1, "u")], "k string, n bigint, v string")
    assert Counter(r.v for r in attach(rows, table, "k", "n", "i").collect()) == {"h": 3000, "r": 1, None: 2}


def test_tokens_equal_the_library_and_decode_back(docs):
    path = piece_tokens.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(7)
    parts = ["the", "ing", " ", "  ", "aa", "\n", "▁", "é", "🙂", "日本", "=", "\t", "0", "<s>", "\x00"]
    texts = ["", " ", "a" * 300, "\n\n x", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000))]
    with open(path, "rb") as file:
        model = piece_tokens.PieceModel(path, file.read())
    for text in texts:
        ids = list(model.encode(text))
        assert ids == library.encode(text, add_eos=True)
        assert model.decode(ids) == library.decode(ids)
    rows = piece_tokens.encode_documents(docs, path)
    for r in rows.withColumn("back", piece_tokens.decoded(rows.ids, path)).collect():
        assert r.ids == library.encode(r.text or "", add_eos=True) and r.back == (r.text or "")


def test_secrets_are_scanned_once_and_found_everywhere(spark, tmp_path):
    key = "AKIA" + "EXAMPLE0" * 2  # made up for the test, like all secrets here
    texts = [f"user {key} end", f"user {key} end", "TOKEN = 'abcdefgh1' token=short", "x" + "0123456789abcdef" * 2, None, "", "ſecret=abcdefghij"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars bigint")
    ledger = str(tmp_path / "ledger")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.with_secrets(docs, ledger).collect()}
    assert found == {0: [(5, 25, "access")], 1: [(5, 25, "access")], 2: [(0, 18, "assign")], 3: [(1, 33, "hex")], 4: [], 5: [], 6: []}
    assert secrets.scan_new(docs, ledger) == 0
    more = docs.union(spark.createDataFrame([(9, "new text", 0)], docs.schema))
    assert secrets.scan_new(more, ledger) == 1
    hidden = {r.doc_id: r.text for r in secrets.redact_secrets(docs, ledger).collect()}
    assert hidden[0] == "user [access] end" and hidden[2] == "[assign]' token=short" and hidden[4] is None


@pytest.mark.parametrize("text", ["nothing here", "AKIA" + "EXAMPLE0" * 2])  # made up for the test
def test_rows_of_a_frequent_text_are_spread(spark, tmp_path, text):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, text).otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        rows = secrets.with_secrets(docs, str(tmp_path / "ledger")).where(F.col("text") == text)
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 1334 and max(sizes) < 400


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_base_secrets_equal_plain_patterns(spark, data_root, tmp_path, folder):
    """Also when a second run takes everything from the ledger of the first."""
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    d, want = os.path.join(data_root, folder), {}
    for r in spark.read.parquet(f"{d}/documents.parquet").collect():
        text = r.text or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 8 and m[1].isascii()]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
        want[r.doc_id] = hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)).encode()).hexdigest()
    assert len(set(want.values())) > 5
    for _ in range(2):
        assert {r.doc_id: r.base_sha256 for r in secrets.secret_report(spark, d, str(tmp_path / "ledger")).collect()} == want
    assert len(os.listdir(tmp_path / "ledger")) == 1


def test_changed_rules_scan_again(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([("a",), ("b",)], "text string")
    assert [secrets.scan_new(docs, str(tmp_path / "ledger")) for _ in range(2)] == [2, 0]
    changed = [*secrets.RULES[:-1], (*secrets.RULES[-1][:-1], 41)]
    assert secrets.rules_version(secrets.RULES) == secrets.VERSION != secrets.rules_version(changed)
    monkeypatch.setattr(secrets, "VERSION", secrets.rules_version(changed))
    assert secrets.scan_new(docs, str(tmp_path / "ledger")) == 2


def test_private_keys_are_found_whole():
    body = ["MIIEvExample+/" * 4, "AAAAExample==="]  # made up for the test, like the keys below
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    encrypted = [begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FFEXAMPLE", "", *body]
    for lines in ([begin, *body], encrypted):
        for line_break in ("\n", "\r\n", "\\n", "\\\\n"):
            for key in (line_break.join([*lines, end]), line_break.join(lines)):
                text = f'{{"key": "{key}", "next": "{key}"}} plain words'
                found = [text[start:stop] for start, stop, kind in secrets.find_secrets(text) if kind == "private_key"]
                assert found == [key, key]


def test_many_key_starts_take_linear_time():
    for start in ("-----BEGIN PRIVATE KEY-----\n- - -", "eyJ"):
        assert secrets.find_secrets(start * 50_000) == []


def test_quality_measures(spark):
    texts = ["a b c d e f g h i j k", "a b c d e x a b c d e y a b c d e", "x ## |\n\nx ## |\n x", None, "", "r " * 400]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for r in quality_rules.measures(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(i, i + 5)}
        lines = [x for x in (r.text or "").split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall("[#*$%&|<>]", r.text or ""))


def test_binomial_tail(spark):
    from math import comb, exp
    cases = [(0, 100), (1, 100), (3, 500), (20, 2000), (99, 100)]
    rows = spark.createDataFrame(cases, "k bigint, n bigint").select("k", "n", quality_rules.log_tail(F.col("k"), F.col("n"), 0.02).alias("p"))
    for r in rows.collect():
        exact = sum(comb(r.n, i) * 0.02 ** i * 0.98 ** (r.n - i) for i in range(r.k + 1))
        assert exp(r.p) == pytest.approx(exact if r.k < r.n * 0.02 else 1.0, rel=1e-9)


def test_jobs_give_one_row_for_each_document(spark, data_root):
    folder = os.path.join(data_root, "odd")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    report = piece_tokens.token_report(spark, folder).collect()
    assert len(report) == n
    texts = {(r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {(r.doc_id, r.decoded_sha256) for r in report} == texts
