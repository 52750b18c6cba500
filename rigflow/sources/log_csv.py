"""Write converted well logs as one CSV file per log, and read them back by header name.

Layout written by ``write_log_csv`` under a folder: ``log=<key>/part-*``, one CSV file
per log holding its header line and then its data lines in order. The folder's
``manifest`` table (written by the conversion job) maps each key to its document
path and log number.

``read_log_csv`` reads the files whole (a log is at most a few MB), finds in each
file's header where every wanted curve sits, and binds the cells by that name, never
by position. Rows that are wider or narrower than their header are rejected or
flagged. A cell holding a quote or a line break is quoted on write (quotes doubled)
and read back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions.text import split_commas, to_instant, to_number
from rigflow.operators.welllog import WIDE_CURVES, curve_index, log_key

# One CSV record: quoted fields (which may hold commas, quotes doubled, and line
# breaks) or runs of other characters, up to a line break outside quotes.
# Possessive quantifiers keep the match linear and free of deep backtracking.
_RECORD = r'((?:"(?:[^"]++|"")*+"|[^"\r\n]++)++)'
# One field of a record: after the start or a comma, a quoted field or a run without
# commas or quotes (possibly empty).
_FIELD = r'(?:^|,)("(?:[^"]++|"")*+"|[^,"]*+)'


def write_log_csv(texts: DataFrame, folder: str) -> None:
    """Write ``path, log_no, text`` rows, each the CSV text of a log, as one file per log under ``folder``.

    A log is one row, so its file is written where the row is read, without a shuffle.
    """
    (texts.select(log_key(F.col("path"), F.col("log_no")).alias("log"), "text")
          .write.mode("error").partitionBy("log").text(folder))


def _cells(line: Column) -> Column:
    """Cells of a CSV record; the quote-aware parse only runs on records holding a quote."""
    def unquote(c):
        inner = F.regexp_extract(c, r'(?s)^"(.*)"$', 1)
        return F.when(c.rlike(r'(?s)^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)
    quoted = F.transform(F.regexp_extract_all(line, F.lit(_FIELD), 1), unquote)
    return F.when(line.contains('"'), quoted).otherwise(split_commas(line))


def _records(text: Column) -> Column:
    """Records of a whole CSV file; a quoted field may span line breaks."""
    plain = F.split(F.regexp_replace(text, r"(\r?\n)$", ""), r"\r?\n")
    return F.when(text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD), 1)).otherwise(plain)


def read_log_csv(spark: SparkSession, folder: str, curves: Sequence[str] = WIDE_CURVES,
                 time_curve: str = "TIME", strict: bool = True) -> DataFrame:
    """Read converted logs back as ``path, log_no, row_no`` plus typed ``curves``.

    Header names compare ignoring case; a curve missing from a file, an empty field
    or a non-number is null; the time curve is read as an ISO-8601 instant and the
    rest as doubles. With ``strict`` a row with more or fewer cells than its file's
    header raises an error; otherwise every row is kept and the last column,
    ``fits_header``, is false for such rows.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select(
        "path", "log_no", F.col("log_key").alias("log"))
    files = spark.read.option("recursiveFileLookup", "true").text(f"{folder}/csv", wholetext=True)
    files = files.select(F.regexp_extract("_metadata.file_path", "/log=([^/]+)/", 1).alias("log"), "value")
    files = files.join(manifest, "log").select("path", "log_no", _records(F.col("value")).alias("_lines"))
    files = files.select("path", "log_no", _cells(F.col("_lines")[0]).alias("_names"),
                         F.slice("_lines", 2, F.size("_lines")).alias("_rows"))
    places = [curve_index(F.col("_names"), c).alias(f"_i{n}") for n, c in enumerate(curves)]
    rows = files.select("path", "log_no", F.size("_names").alias("_width"), *places, "_rows").select(
        "path", "log_no", "_width", *[f"_i{n}" for n in range(len(curves))],
        F.posexplode("_rows").alias("_pos", "_line"))
    rows = rows.select("*", _cells(F.col("_line")).alias("_cells"))
    fits = F.size("_cells") == F.col("_width")
    if strict:
        rows = rows.where(F.when(fits, True).otherwise(F.raise_error(F.concat(
            F.lit("CSV row does not have as many cells as its header in "), F.col("path"))).cast("boolean")))
    cols = []
    for n, c in enumerate(curves):
        cell = F.get(F.col("_cells"), F.col(f"_i{n}"))
        typed = to_instant(cell) if c.upper() == time_curve.upper() else to_number(cell)
        cols.append(typed.alias(c))
    flag = [] if strict else [fits.alias("fits_header")]
    return rows.select("path", "log_no", (F.col("_pos") + 1).cast("long").alias("row_no"), *cols, *flag)
