"""A plain-Python statement of the well-log rules, used to check the Spark jobs.

It parses each document with the standard library and applies the rules one log
at a time; it is slow and single-threaded on purpose, so it shares no code with
the jobs under test.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

WS = " \t\n\r\x0b\x0c"
NUMBER = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def child(el, name):
    for c in el:
        if local(c.tag) == name:
            return c
    return None


def children(el, name):
    return [c for c in el if local(c.tag) == name]


def parse(xml: str):
    """Root element, or None when the text is not well-formed."""
    try:
        return ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return None


def unique(names):
    seen = {}
    out = []
    for n in names:
        if n == "":
            out.append(n)
            continue
        k = n.lower()
        seen[k] = seen.get(k, 0) + 1
        out.append(n if seen[k] == 1 else f"{n}_{seen[k]}")
    return out


def logs(path: str, xml: str):
    root = parse(xml)
    if root is None:
        return None
    out = []
    for i, log in enumerate(children(root, "log"), start=1):
        data_el = child(log, "logData")
        header_el = None if data_el is None else child(data_el, "mnemonicList")
        header = None if header_el is None else (header_el.text or "")
        data = [] if data_el is None else [(d.text or "") for d in children(data_el, "data")]
        has_text = header is not None and header.strip(WS) != ""
        raw = [p.strip(WS) for p in header.split(",")] if has_text else None
        lines = [d.strip(WS) for d in data if d.strip(WS) != ""]
        if header is None:
            status = "missing_header"
        elif not has_text:
            status = "empty_header"
        elif any(line.count(",") + 1 > len(raw) for line in lines):
            status = "too_many_cells"
        else:
            status = "ok"
        out.append(dict(path=path, log_no=i, uid=log.get("uid"), well=log.get("uidWell"),
                        header=header, data=data, raw=raw, names=unique(raw) if raw else None,
                        lines=lines, status=status))
    return out


def to_instant(cell):
    if cell is None:
        return None
    t = cell.strip(WS)
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?Z$", t)
    if not m:
        return None
    frac = (m.group(7) or ".0")[1:7].ljust(6, "0")
    return dt.datetime(*[int(m.group(k)) for k in range(1, 7)], int(frac))


def to_number(cell):
    if cell is None:
        return None
    t = cell.strip(WS)
    return float(t) if NUMBER.match(t) else None


def wide_rows(log, curves):
    lowered = [n.lower() for n in log["raw"]]
    idx = [lowered.index(c.lower()) if c.lower() in lowered else -1 for c in curves]
    rows = []
    for r, line in enumerate(log["lines"], start=1):
        cells = line.split(",")
        vals = []
        for c, i in zip(curves, idx):
            cell = cells[i] if 0 <= i < len(cells) else None
            vals.append(to_instant(cell) if c == "TIME" else to_number(cell))
        rows.append((log["path"], log["log_no"], log["well"], r, *vals))
    return rows
