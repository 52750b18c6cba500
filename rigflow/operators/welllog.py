"""Reshape parsed well logs: headers, status, lines, cells and curve binding.

A log stays one Spark row, with its header and data lines as arrays, for as long as
possible. Header cleaning, validation, blank-line removal and row numbering are all
array expressions on that row, so they need no shuffle and no window; rows are only
exploded at the step that asks for one row per line, cell or curve.

Column conventions: ``path`` and ``log_no`` (1-based position of the log in its
document) identify a log; ``row_no`` numbers the non-blank data lines of a log from 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.functions.text import count_commas, split_commas, strip_ws, to_instant, to_number

STATUS_OK = "ok"
STATUS_MISSING = "missing_header"
STATUS_EMPTY = "empty_header"
STATUS_TOO_MANY = "too_many_cells"
STATUS_MALFORMED = "malformed"

# Curves of the wide time-series table, in output order. TIME is read as an
# instant, the others as doubles.
WIDE_CURVES = ("TIME", "DEPTH", "HOOKLOAD", "SPP", "ROP", "TORQUE", "RPM", "WOB", "FLOW_IN")


def logs(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per log element of each well-formed document.

    Columns: ``path, log_no, uid, well, header`` (the mnemonicList text as given,
    null when absent) and ``data`` (the data elements' text, in order; never null).
    Columns of the documents named in ``keep`` (``modified_at``...) follow ``path``.

    A malformed document has an empty ``logs`` array and so gives no rows. The
    outer explode and the filter on its output keep the optimizer from inferring a
    filter on the parse result, which it would push below the projection and so
    parse every document twice.
    """
    return _exploded(docs, F.col("_log").isNotNull(), keep)


def logs_and_malformed(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rows of :func:`logs` and one for each malformed document, whose ``log_no`` is null.

    The columns ``malformed`` and ``keep`` of the documents follow ``path``.
    """
    return _exploded(docs, F.col("malformed") | F.col("_log").isNotNull(), ["malformed", *keep])


def _exploded(docs: DataFrame, kept: Column, keep: Sequence[str] = ()) -> DataFrame:
    exploded = docs.select("path", *keep, F.posexplode_outer("logs").alias("_pos", "_log"))
    return exploded.where(kept).select(
        "path", *keep,
        (F.col("_pos") + 1).cast("int").alias("log_no"),
        F.col("_log._uid").alias("uid"),
        F.col("_log._uidWell").alias("well"),
        F.col("_log.logData.mnemonicList").alias("header"),
        F.transform(F.coalesce(F.col("_log.logData.data"), F.array().cast("array<string>")),
                    lambda x: F.coalesce(x, F.lit(""))).alias("data"),
    )


def _raw_names(header: Column) -> Column:
    return F.transform(split_commas(header), lambda x: strip_ws(x))


def unique_names(raw: Column) -> Column:
    """Make names unique ignoring case: the k-th repeat of a name gets suffix ``_k``.

    Empty names stay empty.
    """
    def rename(x, i):
        seen = F.size(F.filter(F.slice(raw, 1, i + 1), lambda y: F.lower(y) == F.lower(x)))
        return F.when((x == "") | (seen <= 1), x).otherwise(F.concat(x, F.lit("_"), seen.cast("string")))
    return F.transform(raw, rename)


def with_header(df: DataFrame) -> DataFrame:
    """Add ``has_text`` (header present and not blank), ``raw_names`` (trimmed pieces),
    ``names`` (trimmed and made unique) and ``curves`` (their number)."""
    has_text = F.col("header").isNotNull() & (strip_ws("header") != "")
    raw = _raw_names(F.col("header"))
    return (df.withColumn("has_text", has_text)
              .withColumn("raw_names", F.when(has_text, raw))
              .withColumn("names", F.when(has_text, unique_names(raw)))
              .withColumn("curves", F.when(has_text, F.size("raw_names")).cast("int")))


def with_status(df: DataFrame) -> DataFrame:
    """Add ``status``: missing_header, empty_header, too_many_cells or ok (first that applies).

    A line has too many cells when, trimmed and not blank, it splits at commas into
    more cells than the header has names. Short lines and header-only logs are ok.
    """
    if "names" not in df.columns:
        df = with_header(df)
    too_long = F.exists(
        "data",
        lambda line: (strip_ws(line) != "") & (count_commas(line) + 1 > F.col("curves")))
    status = (F.when(F.col("header").isNull(), STATUS_MISSING)
               .when(~F.col("has_text"), STATUS_EMPTY)
               .when(too_long, STATUS_TOO_MANY)
               .otherwise(STATUS_OK))
    return df.withColumn("status", status)


def with_lines(df: DataFrame) -> DataFrame:
    """Add ``lines``: the data lines trimmed of white space, blank ones removed."""
    trimmed = F.transform("data", lambda x: strip_ws(x))
    return df.withColumn("lines", F.filter(trimmed, lambda x: x != ""))


def ok_logs(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Logs with status ok, with header columns and clean ``lines``."""
    return with_lines(with_status(with_header(logs(docs, keep)))).where(F.col("status") == STATUS_OK)


def data_elements(log_rows: DataFrame) -> DataFrame:
    """One row per data element: ``path, log_no, element_no, line`` (trimmed; blank gives '')."""
    ex = log_rows.select("path", "log_no", F.posexplode("data").alias("_pos", "_line"))
    return ex.select("path", "log_no", (F.col("_pos") + 1).cast("long").alias("element_no"),
                     strip_ws("_line").alias("line"))


def clean_lines(log_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-blank data line: ``path, log_no, row_no, line`` plus ``keep`` columns."""
    if "lines" not in log_rows.columns:
        log_rows = with_lines(log_rows)
    ex = log_rows.select("path", "log_no", *keep, F.posexplode("lines").alias("_pos", "line"))
    return ex.select("path", "log_no", *keep,
                     (F.col("_pos") + 1).cast("long").alias("row_no"), "line")


def cells(lines: DataFrame) -> DataFrame:
    """One row per cell of each clean line: ``path, log_no, row_no, cell_no, cell``."""
    ex = lines.select("path", "log_no", "row_no",
                      F.posexplode(split_commas("line")).alias("_pos", "cell"))
    return ex.select("path", "log_no", "row_no", (F.col("_pos") + 1).cast("int").alias("cell_no"), "cell")


def bind(ok: DataFrame) -> DataFrame:
    """Long table of an ok log's values: one row per clean line and curve of its header.

    Columns ``path, log_no, row_no, position, curve, value``; value is the cell at the
    curve's position, null when the line is shorter.
    """
    lines = clean_lines(ok, keep=["names"])
    with_cells = lines.select("path", "log_no", "row_no", "names", split_commas("line").alias("_cells"))
    ex = with_cells.select("path", "log_no", "row_no", "_cells",
                           F.posexplode("names").alias("_pos", "curve"))
    return ex.select("path", "log_no", "row_no",
                     (F.col("_pos") + 1).cast("int").alias("position"), "curve",
                     F.get(F.col("_cells"), F.col("_pos")).alias("value"))


def curve_index(raw_names: Column, curve: str) -> Column:
    """0-based index of the first name equal to ``curve`` ignoring case, or -1."""
    lowered = F.transform(raw_names, lambda x: F.lower(x))
    return F.array_position(lowered, F.lit(curve.lower())).cast("int") - 1


def wide(ok: DataFrame, curves: Sequence[str] = WIDE_CURVES, time_curve: str = "TIME", keep: Sequence[str] = ()) -> DataFrame:
    """Typed wide table: one row per clean line of an ok log, one column per curve.

    Columns ``path, log_no, well, row_no``, those named in ``keep`` and the curves. The time curve is read as
    an ISO-8601 instant and the others as numbers; a missing curve, a short line, an
    empty cell or a non-number gives null.
    """
    idx = [curve_index(F.col("raw_names"), c).alias(f"_i{n}") for n, c in enumerate(curves)]
    per_log = ok.select("path", "log_no", "well", *keep, "lines", *idx)
    ex = per_log.select("path", "log_no", "well", *keep, *[f"_i{n}" for n in range(len(curves))],
                        F.posexplode("lines").alias("_pos", "_line"))
    ex = ex.select("*", split_commas("_line").alias("_cells"))
    cols = []
    for n, c in enumerate(curves):
        cell = F.get(F.col("_cells"), F.col(f"_i{n}"))
        typed = to_instant(cell) if c.upper() == time_curve.upper() else to_number(cell)
        cols.append(typed.alias(c))
    return ex.select("path", "log_no", "well", (F.col("_pos") + 1).cast("long").alias("row_no"), *keep, *cols)


def log_times(ok: DataFrame, time_curve: str = "TIME") -> DataFrame:
    """Per ok log, without exploding: ``rows`` and the first and last non-null time."""
    i = curve_index(F.col("raw_names"), time_curve)
    times = F.transform("lines", lambda line: to_instant(F.get(split_commas(line), i)))
    return ok.select("path", "log_no", "well", F.size("lines").cast("long").alias("rows"),
                     F.array_min(times).alias("first_time"), F.array_max(times).alias("last_time"))


def csv_text(ok: DataFrame) -> DataFrame:
    """The whole CSV text of each ok log: ``path, log_no, text``, the header line first.

    Cells are written as given; a short line is padded with empty cells. A cell is
    quoted only when it holds a quote or a line break (cells never hold commas,
    since lines are split at every comma).
    """
    def special(c):
        return c.contains('"') | c.contains("\n") | c.contains("\r")

    def quote(c):
        return F.when(special(c), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)

    def line(c):
        missing = F.col("curves") - count_commas(c) - 1
        quoted = F.array_join(F.concat(F.transform(split_commas(c), quote), F.array_repeat(F.lit(""), missing)), ",")
        return F.when(special(c), quoted).otherwise(F.concat(c, F.repeat(F.lit(","), missing)))

    header = F.array_join(F.transform("names", quote), ",")
    return ok.select("path", "log_no", F.array_join(
        F.concat(F.array(header), F.transform("lines", line)), "\n").alias("text"))


def log_key(path: Column, log_no: Column) -> Column:
    """A short, stable, file-name-safe key for a log: 16 hex digits of sha256(path), then log_no."""
    return F.concat(F.substring(F.sha2(path, 256), 1, 16), F.lit("-"), log_no.cast("string"))

