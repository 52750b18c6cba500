"""Well-log jobs against the plain-Python reference, on handmade and landed documents."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
import welllog_rules as ref
from conftest import normalized_rows

from rigflow.operators import welllog as wl
from rigflow.plans import welllogs
from rigflow.sources.log_csv import read_log_csv
from rigflow.sources.welllog_xml import parse_documents

# Made-up documents covering each dirty case: namespaces, missing, empty and blank
# headers, padded and repeated curve names, blank and padded lines, short and long
# lines, two logs in one file, a truncated file, a copy under another path, a
# trailing comment (allowed) and trailing text (not well-formed).
DOCS = [
    ("/t/a.xml", '<?xml version="1.0"?>\n<logs xmlns="urn:x"><log uid="L1" uidWell="W1"><logData>'
     '<mnemonicList> Time, DEPTH,depth ,SPP</mnemonicList><unitList>,m,m,kPa</unitList>'
     '<data>2025-01-01T00:00:00.000Z,1.5,2,1E+03</data><data/><data>  \t\n</data>'
     '<data>\n 2025-01-01T00:00:10.500Z,,x \t</data><data>2025-01-01T00:00:05.000Z,3</data>'
     '</logData></log><log uid="L2" uidWell="W1"><logData><mnemonicList>a,b</mnemonicList>'
     '<data>1,2,3</data></logData></log></logs>'),
    ("/t/b.xml", '<w:logs xmlns:w="urn:x"><w:log uid="L3" uidWell="W2"><w:logData>'
     '<w:mnemonicList>SPP,TIME,Rop</w:mnemonicList><w:data>-4.5,2025-02-01T00:00:00Z,7</w:data>'
     '</w:logData></w:log></w:logs>'),
    ("/t/c.xml", '<logs><log uid="L4"><logData><mnemonicList/><data>1</data></logData></log>'
     '<log uid="L5"><logData><mnemonicList>   </mnemonicList></logData></log>'
     '<log uid="L6"><logData><data>1</data></logData></log>'
     '<log uid="L7" uidWell="W3"><logData><mnemonicList>Time</mnemonicList></logData></log></logs>'),
    ("/t/d.xml", '<logs><log uid="L8"><logData><mnemonicList>T,B</mnemonicList><data>1,2</data><data>3,'),
    ("/t/e.xml", '<logs><log uid="L9" uidWell="W4"><logData><mnemonicList>Time,WOB,wob,WOB</mnemonicList>'
     '<data>2025-03-01T01:02:03.004Z,1,2,3</data></logData></log></logs>'),
]
DOCS.append(("/t/e-copy.xml", DOCS[-1][1]))
DOCS.append(("/t/f.xml", '<logs><log uid="L10"><logData><mnemonicList>A</mnemonicList><data>1</data>'
                         '</logData></log></logs>\n<!-- end of export -->\n'))
DOCS.append(("/t/h.xml", '<logs><log uid="L12" uidWell="W5"><logData><mnemonicList>Time,NOTE,Depth</mnemonicList>'
                         '<data>2025-01-02T00:00:00.000Z,"x\ny,5</data><data>2025-01-02T00:00:01.000Z,say "hi",6</data>'
                         '</logData></log></logs>'))
DOCS.append(("/t/g.xml", '<logs><log uid="L11"><logData><mnemonicList>A</mnemonicList><data>1</data>'
                         '</logData></log></logs> trailing text'))


def _files(spark, docs):
    rows = [(p, dt.datetime(2025, 1, 1), len(x.encode()), x) for p, x in docs]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, size_bytes long, xml string")


def _expected_logs(docs):
    out, bad = [], []
    for p, x in docs:
        logs = ref.logs(p, x)
        if logs is None:
            bad.append(p)
        else:
            out.extend(logs)
    return out, bad


def _landed(data_root, folder):
    import duckdb
    return duckdb.sql(f"SELECT path, xml FROM '{data_root}/{folder}/well_log_files.parquet'").fetchall()


@pytest.fixture(scope="module", params=["handmade", "sf0.01", "odd"])
def case(request, spark, data_root):
    docs = DOCS if request.param == "handmade" else _landed(data_root, request.param)
    return docs, parse_documents(_files(spark, docs))


def test_malformed_documents_are_flagged(case):
    docs, parsed = case
    _logs, bad = _expected_logs(docs)
    got = sorted(r.path for r in parsed.where("malformed").select("path").collect())
    assert got == sorted(bad)


def test_scan_and_status(case):
    docs, parsed = case
    logs, _bad = _expected_logs(docs)
    got = wl.with_status(wl.logs(parsed)).select(
        "path", "log_no", "uid", "well", "header", "status", "curves").collect()
    want = [(g["path"], g["log_no"], g["uid"], g["well"], g["header"], g["status"],
             len(g["raw"]) if g["raw"] else None) for g in logs]
    assert normalized_rows([tuple(r) for r in got]) == normalized_rows(want)


def test_curve_names(case):
    docs, parsed = case
    logs, _bad = _expected_logs(docs)
    got = wl.with_header(wl.logs(parsed)).where("has_text").select("path", "log_no", "names").collect()
    want = [(g["path"], g["log_no"], g["names"]) for g in logs if g["names"] is not None]
    assert sorted((r.path, r.log_no, list(r.names)) for r in got) == sorted(
        (p, n, list(x)) for p, n, x in want)


def test_lines_elements_and_cells(case):
    docs, parsed = case
    logs, _bad = _expected_logs(docs)
    rows = wl.logs(parsed)
    elements = wl.data_elements(rows).collect()
    assert normalized_rows([tuple(r) for r in elements]) == normalized_rows(
        [(g["path"], g["log_no"], i, d.strip(ref.WS)) for g in logs for i, d in enumerate(g["data"], 1)])
    lines = wl.clean_lines(rows)
    assert normalized_rows([tuple(r) for r in lines.collect()]) == normalized_rows(
        [(g["path"], g["log_no"], i, d) for g in logs for i, d in enumerate(g["lines"], 1)])
    cells = wl.cells(lines).collect()
    assert normalized_rows([tuple(r) for r in cells]) == normalized_rows(
        [(g["path"], g["log_no"], i, j, c) for g in logs for i, d in enumerate(g["lines"], 1)
         for j, c in enumerate(d.split(","), 1)])


def test_bind_and_wide(case):
    docs, parsed = case
    logs, _bad = _expected_logs(docs)
    ok = [g for g in logs if g["status"] == "ok"]
    bound = wl.bind(wl.ok_logs(parsed)).collect()
    want = []
    for g in ok:
        for i, line in enumerate(g["lines"], 1):
            cells = line.split(",")
            for j, name in enumerate(g["names"], 1):
                want.append((g["path"], g["log_no"], i, j, name, cells[j - 1] if j <= len(cells) else None))
    assert normalized_rows([tuple(r) for r in bound]) == normalized_rows(want)
    wide = wl.wide(wl.ok_logs(parsed)).collect()
    want = [row for g in ok for row in ref.wide_rows(g, wl.WIDE_CURVES)]
    assert normalized_rows([tuple(r) for r in wide]) == normalized_rows(want)


def test_csv_round_trip_equals_wide(spark, case, tmp_path):
    docs, _parsed = case
    files = _files(spark, docs)
    out = str(tmp_path / "conv")
    manifest = welllogs.convert_logs(files, out)
    back = read_log_csv(spark, out)
    wide = wl.wide(wl.ok_logs(parse_documents(files))).drop("well")
    assert back.exceptAll(wide).count() == 0 and wide.exceptAll(back).count() == 0
    statuses = {(r.path, r.log_no): (r.status, r.rows_written) for r in manifest.collect()}
    logs, _bad = _expected_logs(docs)
    assert statuses == {(g["path"], g["log_no"]): (g["status"], len(g["lines"]) if g["status"] == "ok" else 0)
                        for g in logs}
    quarantined = spark.read.parquet(f"{out}/quarantine").select("path").collect()
    assert sorted(r.path for r in quarantined) == sorted(_expected_logs(docs)[1])


def test_each_csv_file_is_one_log_in_order(spark, tmp_path):
    files = _files(spark, DOCS)
    out = str(tmp_path / "conv")
    welllogs.convert_logs(files, out)
    logs, _bad = _expected_logs(DOCS)
    by_key = {r.log_key: (r.path, r.log_no) for r in spark.read.parquet(f"{out}/manifest").collect()}
    seen = {}
    for d in os.listdir(f"{out}/csv"):
        if not d.startswith("log="):
            continue
        parts = [f for f in os.listdir(f"{out}/csv/{d}") if f.startswith("part-")]
        assert len(parts) == 1
        with open(f"{out}/csv/{d}/{parts[0]}", newline="") as fh:
            seen[by_key[d[4:]]] = list(csv.reader(fh))
    for g in logs:
        if g["status"] != "ok":
            assert (g["path"], g["log_no"]) not in seen
            continue
        rows = seen[(g["path"], g["log_no"])]
        assert rows[0] == g["names"]
        width = len(g["names"])
        assert rows[1:] == [ln.split(",") + [""] * (width - ln.count(",") - 1) for ln in g["lines"]]


def test_dedupe_finds_copies(spark, tmp_path):
    folder = tmp_path / "data"
    folder.mkdir()
    rows = [(p, dt.datetime(2025, 1, 1 + i), len(x), x) for i, (p, x) in enumerate(DOCS)]
    rows.append(("/t/a-late.xml", dt.datetime(2024, 12, 31), len(DOCS[0][1]), DOCS[0][1]))
    spark.createDataFrame(rows, "path string, modified_at timestamp, size_bytes long, xml string") \
        .write.parquet(str(folder / "well_log_files.parquet"))
    got = {r.path: r.original_path for r in welllogs.dedupe_log_files(spark, str(folder)).collect()}
    assert got == {"/t/e-copy.xml": "/t/e.xml", "/t/a.xml": "/t/a-late.xml"}


def test_status_summary(spark, case, tmp_path):
    from collections import defaultdict
    docs, _parsed = case
    folder = tmp_path / "data"
    _files(spark, docs).write.parquet(str(folder / "well_log_files.parquet"))
    got = sorted((r.well or "", r.status, r.logs, r.files)
                 for r in welllogs.log_status_summary(spark, str(folder)).collect())
    agg = defaultdict(lambda: [0, set()])
    for p, x in docs:
        logs = ref.logs(p, x)
        for key in ([("", "malformed")] if logs is None else [(g["well"] or "", g["status"]) for g in logs]):
            agg[key][0] += 1
            agg[key][1].add(p)
    assert got == sorted((k[0], k[1], v[0], len(v[1])) for k, v in agg.items())


def test_depth_progress(spark, case, tmp_path):
    from collections import defaultdict
    docs, _parsed = case
    folder = tmp_path / "data"
    _files(spark, docs).write.parquet(str(folder / "well_log_files.parquet"))
    got = {(r.well, r.hour): r for r in welllogs.well_depth_progress(spark, str(folder)).collect()}
    logs, _bad = _expected_logs(docs)
    groups = defaultdict(list)
    for g in logs:
        if g["status"] == "ok":
            for row in ref.wide_rows(g, wl.WIDE_CURVES):
                if row[4] is not None:
                    groups[(row[2], row[4].replace(minute=0, second=0, microsecond=0))].append(row)
    assert set(got) == set(groups)
    for key, rows in groups.items():
        depths = [r[5] for r in rows if r[5] is not None]
        rops = [r[8] for r in rows if r[8] is not None]
        r = got[key]
        assert r.readings == len(rows)
        assert r.min_depth == (min(depths) if depths else None)
        assert r.max_depth == (max(depths) if depths else None)
        assert (r.mean_rop is None) == (not rops)
        if rops:
            assert abs(r.mean_rop - sum(rops) / len(rops)) <= 1e-9 * max(1.0, abs(r.mean_rop))


def test_scan_job_and_quarantine(spark, case, tmp_path):
    docs, _parsed = case
    folder = tmp_path / "data"
    _files(spark, docs).write.parquet(str(folder / "well_log_files.parquet"))
    got = welllogs.scan_log_documents(spark, str(folder)).collect()
    logs, bad = _expected_logs(docs)
    want = [(g["path"], g["log_no"], g["uid"], g["well"], g["header"] or None, len(g["data"])) for g in logs]
    assert normalized_rows([tuple(r) for r in got]) == normalized_rows(want)
    listed = welllogs.quarantine_malformed_documents(spark, str(folder)).collect()
    assert sorted(r.path for r in listed) == sorted(bad)


def test_reads_xml_files_from_storage(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for p, x in DOCS:
        (folder / p.rsplit("/", 1)[-1]).write_text(x, encoding="utf-8")
    from rigflow.sources.welllog_xml import read_xml_files
    files = read_xml_files(spark, str(folder))
    rows = {r.path.rsplit("/", 1)[-1]: r for r in files.collect()}
    assert set(rows) == {p.rsplit("/", 1)[-1] for p, _x in DOCS}
    for p, x in DOCS:
        r = rows[p.rsplit("/", 1)[-1]]
        assert r.xml == x and r.size_bytes == len(x.encode("utf-8")) and r.modified_at is not None
    parsed = parse_documents(files)
    bad = sorted(r.path.rsplit("/", 1)[-1] for r in parsed.where("malformed").collect())
    assert bad == sorted(p.rsplit("/", 1)[-1] for p in _expected_logs(DOCS)[1])


def test_rejected_tables(spark, tmp_path):
    import glob
    folder = tmp_path / "data"
    _files(spark, DOCS).write.parquet(str(folder / "well_log_files.parquet"))
    logs, _bad = _expected_logs(DOCS)
    want = sorted((g["path"], g["log_no"], g["status"]) for g in logs if g["status"] != "ok")
    status = welllogs.validate_log_headers(spark, str(folder))
    shared = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    runs = sorted(glob.glob(f"{shared}/rigflow/validate_log_headers/*/rejected"), key=os.path.getmtime)
    rejected = spark.read.parquet(runs[-1]).collect()
    assert sorted((r.path, r.log_no, r.status) for r in rejected) == want
    assert status.where("status <> 'ok'").count() == len(want)
    out = str(tmp_path / "conv")
    welllogs.convert_logs(_files(spark, DOCS), out)
    conv_rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert sorted((r.path, r.log_no, r.status) for r in conv_rejected) == want
