"""Operators on pages, sharding, toxicity and the pipeline, on small rows made up here and on sample tables."""

from __future__ import annotations

import gzip
import os
import random
import re
import string
import time
import zlib
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from rigflow.llm import main_text, reshard, toxicity, url_filter, warc


def folder_of(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def test_archives_round_trip_and_push_filters(spark, tmp_path):
    pages = [(1, "http://a/é", "same"), (2, "http://b/x\r\ny", "same"), (3, None, None), (4, "", ""), (5, "http://c", "ü" * 50_000)]
    path = warc.store_uri(str(tmp_path / "w"))
    warc.write_warc(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    rows = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        "urn:page:1": ("revisit", "urn:page:2"), "urn:page:2": ("response", None), "urn:page:3": ("revisit", "urn:page:4"),
        "urn:page:4": ("response", None), "urn:page:5": ("response", None)}
    for i, url, html in pages:
        r, payload = rows[f"urn:page:{i}"], (html or "").encode()
        assert r.target_uri == url and r.payload_bytes == len(payload) and r.payload_digest == warc.payload_digest(payload)
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    revisits = warc.read_warc(spark, path).where("record_type = 'revisit'")
    assert revisits.count() == 2


def test_stored_payloads_are_measured(spark, tmp_path):
    path = warc.store_uri(str(tmp_path))
    warc.write_warc(spark.createDataFrame([(1, "http://a", "four")], "page_id bigint, url string, html string"), path)
    archive = next(tmp_path.glob("*.warc"))
    archive.write_bytes(archive.read_bytes().replace(b"X-Payload-Length: 4", b"X-Payload-Length: 9"))  # made wrong for the test
    columns = "payload_bytes bigint, payload_digest string"
    assert warc.read_warc(spark, path, columns).first().payload_bytes == 9
    assert warc.read_warc(spark, path, columns, measured=True).where("payload_bytes = 4").collect() == [(4, warc.payload_digest(b"four"))]
    archive.write_bytes(archive.read_bytes()[:-10])
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_warc(spark, path, columns, measured=True).collect()


def test_archives_of_other_writers(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nX-Crawl-Content-Encoding: gzip\r\n\r\nplain body\r\n\r\nmore"
    packed = gzip.compress(b"packed body")
    chunked = (b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
               + b"5\r\n" + packed[:5] + b"\r\n%x\r\n" % (len(packed) - 5) + packed[5:] + b"\r\n0\r\n\r\n")
    records = [("warcinfo", "application/warc-fields", b"software: made up\r\n\r\nformat: WARC", None), ("response", "application/http; msgtype=response", http, b"plain body\r\n\r\nmore"),
               ("response", "application/http;msgtype=response", chunked, b"packed body"), ("resource", "text/plain", b"one\r\n\r\ntwo", None),
               ("conversion", "text/plain", b"no empty line", None), ("metadata", "application/warc-fields", b"", None)]
    members = []
    for i, (kind, content, block, _) in enumerate(records):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{i}>\r\nWARC-Target-URI: http://a/%zz%20{i}\r\nContent-Type: {content}\r\nContent-Length: {len(block)}"
        members.append(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, members[:4])))
    (tmp_path / "b.warc").write_bytes(b"".join(members[4:]))
    found = warc.read_warc(spark, warc.store_uri(str(tmp_path)))
    assert {r.record_id: (r.record_type, r.target_uri, bytes(r.payload)) for r in found.collect()} == {
        f"urn:x:{i}": (kind, f"http://a/%zz%20{i}", block if payload is None else payload) for i, (kind, _, block, payload) in enumerate(records)}
    assert found.where("record_type = 'resource'").select("record_id").collect() == [("urn:x:3",)]


def test_urls(spark):
    cases = {"http://WWW.Example.com/en/1": "allow", "http://a.example.com/en/1?x": "block", "http://example.com/en": "allow", "http://x.net/es/": "block",
             "http://xnet/es/": "allow", "no url": "allow", None: "allow", "http://com": "allow", "http://net/fr/#": "block"}
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, rule string")
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in cases], "url string"), rules).collect()
    assert {r.url: r.verdict for r in got} == cases


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_urls_equal_a_plain_search(spark, data_root, folder):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def judged(url: str | None) -> tuple:
        after = (url or "").partition("://")[2]
        host = re.split(r"[/?#]", after)[0]
        path = re.split(r"[?#]", after[len(host):])[0]
        host = host.translate(lower)
        fits = [(len(rule), rule, verdict) for verdict, rule in url_filter.RULES
                if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    pages = {r.page_id: r.url for r in spark.read.parquet(f"{folder_of(data_root, folder)}/pages.parquet").collect()}
    got = {r.page_id: tuple(r)[1:] for r in url_filter.url_verdicts(spark, folder_of(data_root, folder)).collect()}
    assert got == {page: judged(url) for page, url in pages.items()}


@pytest.mark.parametrize("filter_bits", [url_filter.FILTER_BITS, 20_000])  # the second splits the first level
def test_cascade_is_exact_for_its_universe(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(url_filter, "FILTER_BITS", filter_bits)
    keys = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"), "id")
    cascade = url_filter.Cascade(keys.where("id % 7 = 0").select("key"), keys.select("key"))
    assert len(cascade.levels) > 1 and (len(cascade.levels[0][0]) > 1) == (filter_bits == 20_000)
    assert keys.where(cascade.has(F.col("key")) != (F.col("id") % 7 == 0)).count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><article><h1>Head &amp; line</h1><p>One  <b>two</b>\nthree.<aside>see also</aside>"
            "<p>Four &lt;five&gt;.</p><div class='comments'>nice</div></article><footer>me</footer><script>var a='<p>';</script></body></html>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain words only")], "page_id int, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert got == {1: "Head & line\n\nOne two three.\n\nFour <five>.", 2: "", 3: "", 4: "plain words only"}


def test_main_text_within_elements_named_like_others():
    text = "<h1>A head line of some more words than tags weigh</h1><p>" + "one two three four five " * 9 + "</p><p>" + "six seven eight nine ten " * 9 + "</p>"
    want = main_text.run_text(main_text.page_tokens(text))
    menu = "<ul class=menu><li><a>Home</a><li><a>News</a></ul>"
    for page in (f"<div class='site has-sidebar'>{menu}<article>{text}</article></div>", f"<form id=aspnetForm>{menu}<div>{text}</div></form>",
                 f"<div id=page class=no-comments>{menu}<main>{text}</main></div>", f"<article><div class='entry share'>{text}</div></article>",
                 f"<article>{text}</article><div class=comments><article class=comment><p>{'nice ' * 300}</p></article></div>"):
        tokens = main_text.page_tokens(f"<html><head><meta charset=utf-8><body>{page}</body></html>")
        assert main_text.run_text(tokens[slice(*main_text.best_run(tokens, main_text.learn_weights([])))]) == want


def test_main_text_after_elements_without_end_tags():
    text = "<p>one two three four</p><p>five six seven eight</p>"
    for aside, left in (("<p class=notice>we use <b>cookies</b>", ""), ("<ul><li class=share>send<li class=share>print</ul>", ""),
                        ("<table><tr><td class=ad>buy<tr><td class=ad>now</table>", ""), ("<div><p class=notice>cookies</div>", ""),
                        ("<div class=share>", ""), ("<select><option class=share>a<option>b</select>", "")):
        tokens = main_text.page_tokens(f"<body><article>{aside}{text}</article><p class=notice>end</body>")
        assert main_text.run_text(tokens) == "one two three four\n\nfive six seven eight" + left, aside


def extracted(page: str, pages: list[str]) -> str:
    tokens = main_text.page_tokens(page)
    return main_text.run_text(tokens[slice(*main_text.best_run(tokens, main_text.learn_weights(pages)))])


def test_main_text_with_lists_tables_and_code_inside():
    """Also in pages without an article element, and learned from pages that have no such tags."""
    prose = lambda n: "<p>" + "some words of prose " * n + "</p>"
    middle = {"list": "<ul>" + "<li>one thing</li>" * 30 + "</ul>", "table": "<table>" + "<tr><td>1</td><td>two</td><td>3.5</td></tr>" * 30 + "</table>",
              "code": "<pre><code>" + "<span>x</span> = <span>1</span>\n" * 40 + "</code></pre>",
              "links": "<p>" + "see <a href='/x'>this</a> and " * 20 + "</p>", "section": f"<section class='related-work menu-planning'>{prose(3)}</section>"}
    menu = "<nav>" + "<a href=/>Home</a>" * 9 + "</nav><ul>" + "<li><a href='/a'>News</a></li>" * 9 + "</ul>"
    page = lambda body: f"<html><head><title>t</title></head><body>{menu}{body}<div class='ad'>buy this now</div><footer>the end</footer></body></html>"
    labelled = [page(f"<article><h1>A head line</h1>{prose(n)}{prose(2 * n)}</article>") for n in range(3, 12)]
    for name, part in middle.items():
        body = prose(15) + part + prose(15)
        want = main_text.run_text(main_text.page_tokens(body))
        for known in (labelled, []):
            assert extracted(page(f"<article>{body}</article>"), known) == want, name
            assert extracted(page(f"<div class=content>{body}</div>"), known) == want, name


def test_best_run_equals_trying_all_runs():
    rng = random.Random(11)
    for _ in range(200):
        html = "".join(rng.choice(["<p>", "</p>", "<li>", "<div>", "</div>", "<article>", "</article>", "<main>", "word ", "two words ", "<b>", "<a>"])
                       for _ in range(rng.randint(0, 25)))
        tokens, weights = main_text.page_tokens(html), main_text.learn_weights([])
        scores = [weights[kind] * n for kind, n in main_text.token_kinds(tokens)]
        a, b = main_text.best_run(tokens, weights)
        assert sum(scores[a:b]) == pytest.approx(max([0.0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))]))


def test_malformed_pages_take_linear_time():
    began = time.perf_counter()
    for part in ("<a ", "<a =\"", "<a ='<b \"", "<!-- ", "<script>", "</p", "<!x ", "<p class=\"", "< ", "<a href='x' "):
        main_text.page_tokens(part * (1_000_000 // len(part)))
    assert time.perf_counter() - began < 15
    assert extracted("one two three <a href='x' four", []) == "one two three <a href='x' four"
    assert extracted("<p class=it's title=\"a > b\">one two three four</p>", []) == "one two three four"


def test_fewest_bytes_move():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randint(1, 50) for _ in range(rng.randint(1, 8))]
        shards, total = rng.randint(1, 6), sum(sizes)
        capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
        parts = reshard.plan_transfers(sizes, capacities)
        arrived = Counter()
        for i, listed in enumerate(parts):
            assert sum(n for _, n in listed) == sizes[i]
            for j, n in listed:
                arrived[j] += n
        assert [arrived[j] for j in range(shards)] == capacities
        stay = sum(n for i, listed in enumerate(parts) for j, n in listed if i == j)
        assert stay == sum(map(min, sizes, capacities))


def test_whole_files_stay_where_they_fit():
    assert all(len(parts) == 1 for parts in reshard.place_files([100] * 32, [200] * 16))
    rng = random.Random(3)
    sizes = [rng.randint(1, 10**9) for _ in range(20_000)]
    for sizes in (sizes, sizes[:40], sizes[:3], []):
        total = sum(sizes)
        capacities = [total * (j + 1) // 16 - total * j // 16 for j in range(16)]
        began = time.perf_counter()
        parts = reshard.place_files(sizes, capacities)
        assert time.perf_counter() - began < 5
        arrived = Counter()
        for size, listed in zip(sizes, parts, strict=True):
            assert sum(n for _, n in listed) == size
            arrived.update(dict(listed))
        assert [arrived[j] for j in range(16)] == capacities
        assert sum(len(listed) > 1 for listed in parts) < 16


def test_equal_files_are_not_written_again(spark, tmp_path):
    table, out = str(tmp_path / "table"), str(tmp_path / "out")
    spark.range(3200).selectExpr("id", "'kept' AS _row", "id AS _file", "null AS _shard", "1 AS slot").repartitionByRange(32, "id").write.parquet(table)
    files = spark.read.parquet(table).groupBy(F.col("_metadata.file_path")).count()
    sizes = {r["count"] for r in files.collect()}
    sharded = reshard.with_slots(reshard.reshard(spark, table, out, F.lit(1).cast("bigint"))).collect()
    assert sorted(r.id for r in sharded) == list(range(3200))
    per_shard = Counter(r._shard for r in sharded)
    assert sorted({(r._shard, r.slot) for r in sharded}) == [(j, k) for j in range(16) for k in range(per_shard[j])]
    assert len(sizes) > 1 or not os.path.exists(out)


def test_shards_of_a_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = reshard.shard_report(spark, folder).collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert Counter((r.doc_id, r.text_crc32) for r in rows) == Counter((d.doc_id, zlib.crc32((d.text or "").encode())) for d in docs)
    size, slots = Counter(), {}
    for r in rows:
        size[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(size) == set(range(16)) and max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_toxicity_on_held_out_texts():
    rng = random.Random(1)
    word = lambda: "".join(rng.choices(["an", "er", "tho", "in", "re", "st"], k=rng.randint(1, 4)))

    def text(toxic: bool) -> str:
        words = [word() for _ in range(rng.randint(20, 300))]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = "zorgh" + word()  # a made-up insult with any ending
        return " ".join(words)

    labels = [i % 3 == 0 for i in range(600)]
    texts = [text(toxic) for toxic in labels]
    network = toxicity.train(texts[:400], [int(x) for x in labels[:400]])
    import numpy as np
    import pyarrow as pa
    scores = np.concatenate([toxicity.score_texts(w, network) for w in toxicity.text_words(pa.array([*texts[400:], "", None]))])
    assert ((scores[:-2] >= toxicity.THRESHOLD) == np.array(labels[400:])).mean() > 0.95
    assert ((scores >= 0) & (scores <= 1)).all()


def test_long_texts_train(spark):
    # "zorgh" is a made-up insult, once in every 40 words of a toxic text.
    docs = spark.range(1600).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 1000), i -> if(id % 3 = 0 and i % 40 = 0, 'zorgh', "
                                       "concat('word', hash(id, i) % 50))), ' ') AS text")
    network = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic"), chars=4_000_000)
    scores = docs.select("doc_id", toxicity.toxicity(F.col("text"), network).alias("score")).where(toxicity.held_out("doc_id")).collect()
    assert len(scores) > 300
    assert sum((r.score >= toxicity.THRESHOLD) == (r.doc_id % 3 == 0) for r in scores) > 0.95 * len(scores)


def test_longest_excerpt():
    assert [toxicity.longest_excerpt(*x) for x in (([5, 1, 9], 20), ([5, 1, 9], 11), ([5, 5], 6), ([], 6), ([9, 9], 1))] == [9, 5, 3, 1, 1]


def test_texts_without_words_stay_with_many_toxic_labels(spark):
    # "zorgh" is a made-up insult. Toxic labels are a sixth of all, but a third of the texts for training.
    docs = spark.range(13_200).selectExpr("id AS doc_id", "concat(if(id % 6 = 0, 'zorgh', 'good'), ' word', id % 7) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 6 = 0) AS toxic")
    wordless = spark.createDataFrame([(-1, None), (-2, ""), (-3, "... !?")], docs.schema)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs.union(wordless), labels).collect()}
    assert {-1, -2, -3} <= kept and 1 in kept and 0 not in kept


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tokens = corpus_pipeline.run(spark, folder)
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.6 * n < tokens.count() < n and tokens.where("size(ids) = 0").count() == 0
