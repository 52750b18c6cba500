"""Property test: logs rendered as XML in any namespace form read back to the same cells."""

from __future__ import annotations

import datetime as dt
from xml.sax.saxutils import escape

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rigflow.operators import welllog as wl
from rigflow.sources.welllog_xml import parse_documents

NAME = st.text(alphabet="ABCdefXYZ_0123", min_size=1, max_size=6)
CELL = st.one_of(
    st.just(""),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.text(alphabet="abc xyz&<>'\"", min_size=1, max_size=5).map(str.strip).filter(bool),
)
PAD = st.sampled_from(["", " ", "\t", "\n  ", " \r\n"])


@st.composite
def log(draw):
    names = draw(st.lists(NAME, min_size=1, max_size=6))
    rows = draw(st.lists(st.lists(CELL, min_size=1, max_size=len(names)), max_size=8))
    blanks = draw(st.lists(st.booleans(), min_size=len(rows) + 1, max_size=len(rows) + 1))
    return names, rows, blanks, draw(PAD), draw(PAD)


def render(logs, form: str) -> str:
    p = {"none": "", "default": "", "prefixed": "w:"}[form]
    ns = {"none": "", "default": ' xmlns="urn:t"', "prefixed": ' xmlns:w="urn:t"'}[form]
    parts = [f"<{p}logs{ns}>"]
    for i, (names, rows, blanks, lpad, rpad) in enumerate(logs):
        parts.append(f'<{p}log uid="u{i}"><{p}logData><{p}mnemonicList>{escape(", ".join(names))}</{p}mnemonicList>')
        for j, cells in enumerate(rows):
            if blanks[j]:
                parts.append(f"<{p}data>{lpad}</{p}data>")
            parts.append(f"<{p}data>{escape(lpad + ','.join(cells) + rpad)}</{p}data>")
        if blanks[-1]:
            parts.append(f"<{p}data/>")
        parts.append(f"</{p}logData></{p}log>")
    parts.append(f"</{p}logs>")
    return "".join(parts)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(st.tuples(st.lists(log(), min_size=1, max_size=3),
                               st.sampled_from(["none", "default", "prefixed"])), min_size=1, max_size=6))
def test_cells_round_trip(spark, docs):
    rows = [(f"/r/{i}.xml", dt.datetime(2025, 1, 1), 0, render(logs, form)) for i, (logs, form) in enumerate(docs)]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp, size_bytes long, xml string")
    parsed = parse_documents(files)
    assert parsed.where("malformed").count() == 0
    status = {(r.path, r.log_no): r.status for r in wl.with_status(wl.logs(parsed)).collect()}
    bound = {}
    for r in wl.bind(wl.ok_logs(parsed)).collect():
        bound.setdefault((r.path, r.log_no, r.row_no), {})[r.position] = r.value
    for i, (logs, _form) in enumerate(docs):
        for n, (names, data, _blanks, _l, _r) in enumerate(logs, start=1):
            key = (f"/r/{i}.xml", n)
            kept = [c for c in data if ",".join(c) != ""]
            assert status[key] == "ok"
            for row_no, cells in enumerate(kept, start=1):
                got = bound[(key[0], n, row_no)]
                want = cells
                for pos in range(1, len(names) + 1):
                    assert got[pos] == (want[pos - 1] if pos <= len(want) else None)
            assert (key[0], n, len(kept) + 1) not in bound
