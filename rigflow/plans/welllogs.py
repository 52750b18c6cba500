"""Well-log jobs: from landed XML documents to checked, typed and exported tables.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds ``well_log_files``
(``path, modified_at, size_bytes, xml``: one XML document per row) and returns a
DataFrame. Jobs that must keep files (quarantine, CSV exports, the wide table)
write them under the session's shared folder (see ``rigflow.session``).

Scale notes: one document is one row, so parsing, header checks and line cleaning
run where the row is read, with no shuffle. The only shuffles are the aggregations
(catalogue, profiles, summaries), which combine partially before the exchange, and the
per-log window of the time-order check. A log is at most a few MB, so no single key can
grow beyond one log's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigflow.functions.text import is_number, to_number
from rigflow.operators import welllog as wl
from rigflow.operators.resample import on_time_grid
from rigflow.session import work_dir
from rigflow.sources.log_csv import read_log_csv, write_log_csv
from rigflow.sources.tables import in_lots, read_table, spread
from rigflow.sources.welllog_xml import parse_documents

TABLE = "well_log_files"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, TABLE))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(_files(spark, data_dir).select("path", "modified_at", "size_bytes", "xml"))


def _ok_in_lots(spark: SparkSession, data_dir: str, most_bytes: int) -> DataFrame:
    """Ok logs for steps whose memory follows the lines of a task: partitioned by path, ``most_bytes`` of XML each."""
    files = in_lots(read_table(spark, data_dir, TABLE).select("path", "modified_at", "size_bytes", "xml"), "path", "size_bytes", most_bytes)
    return wl.ok_logs(parse_documents(files))


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.logs(_docs(spark, data_dir))


def _ok(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.ok_logs(_docs(spark, data_dir))


def scan_log_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log of each well-formed document with its header text and data line count.

    ``header`` is the mnemonicList text as written (null when absent or empty);
    ``data_lines`` counts data elements, blank ones included. Documents are parsed
    once into a staging table; malformed ones are written whole to a quarantine
    table beside it instead of failing the job, and give no rows here.
    """
    out = work_dir(spark, "scan_log_documents")
    stage = stage_logs(_files(spark, data_dir), out, detail=False)
    _quarantine(stage, out)
    logs = stage.where(F.col("status") != wl.STATUS_MALFORMED)
    return logs.select(
        "path", "log_no", "uid", "well",
        F.when(F.length("header") > 0, F.col("header")).alias("header"), "data_lines")


def quarantine_malformed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose XML is not well-formed: written whole to a quarantine table, listed by path."""
    docs = parse_documents(_files(spark, data_dir).select(
        "path", "size_bytes", F.col("xml").alias("_xml_copy"), "xml"))
    bad = docs.where("malformed").select("path", "size_bytes", F.col("_xml_copy").alias("xml"))
    out = work_dir(spark, "quarantine_malformed_documents")
    bad.write.mode("error").parquet(out)
    return spark.read.parquet(out).select("path", "size_bytes")


def log_curve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log's curve names in header order: trimmed, case kept, repeats suffixed _2, _3."""
    logs = wl.with_header(_logs(spark, data_dir)).where("has_text")
    ex = logs.select("path", "log_no", F.posexplode("names").alias("_pos", "curve"))
    return ex.select("path", "log_no", (F.col("_pos") + 1).cast("int").alias("position"), "curve")


def validate_log_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every log: ok, missing_header, empty_header or too_many_cells.

    The statuses are written once; logs that are not ok are also written, with
    their status, to a rejected table next to them.
    """
    out = work_dir(spark, "validate_log_headers")
    status = wl.with_status(_logs(spark, data_dir)).select("path", "log_no", "uid", "status", "curves")
    status.write.mode("error").parquet(f"{out}/status")
    written = spark.read.parquet(f"{out}/status")
    written.where(F.col("status") != wl.STATUS_OK).write.mode("error").parquet(f"{out}/rejected")
    return written


def unnest_log_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data element of every log in document order, trimmed; blanks give ''."""
    return wl.data_elements(_logs(spark, data_dir))


def clean_log_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank data lines of every log, trimmed and numbered from 1 after the skip."""
    return wl.clean_lines(_logs(spark, data_dir))


def split_log_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every clean data line, split at each comma; empty cells kept."""
    return wl.cells(wl.clean_lines(_logs(spark, data_dir)))


def bind_cells_to_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of ok logs: one text value per clean line and header curve."""
    return wl.bind(_ok(spark, data_dir))


def load_well_logs_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed wide time series of the standard curves over all ok logs, written as Parquet."""
    table = wl.wide(_ok(spark, data_dir))
    out = work_dir(spark, "well_logs_wide")
    table.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed wide table as a lazy DataFrame, without writing it."""
    return wl.wide(_ok(spark, data_dir))


def depth_indexed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One depth-indexed log per well: for each metre its rows, time span and mean of every curve.

    Files with the same content count once. Rows are totalled per file and metre first, so
    that neither documents nor rows are shuffled; one of the equal files is then chosen, and
    the metres of all files are added up.
    """
    content = [F.sha2("xml", 256).alias("digest"), F.length("xml").alias("size")]
    docs = parse_documents(_files(spark, data_dir).select("path", *content, "xml"))
    rows = wl.wide(wl.ok_logs(docs, ["digest", "size"]), keep=["digest", "size"]).where("well is not null and DEPTH is not null")
    curves = [c for c in wl.WIDE_CURVES if c not in ("TIME", "DEPTH")]
    metre = ["well", F.floor("DEPTH").cast("double").alias("depth_m")]
    per_file = rows.groupBy("digest", "size", "path", *metre).agg(
        F.count("*").alias("rows"), F.min("TIME").alias("first_time"), F.max("TIME").alias("last_time"),
        *[F.sum(c).alias(f"s_{c}") for c in curves], *[F.count(c).alias(f"n_{c}") for c in curves])
    totals = [c for c in per_file.columns if c not in ("digest", "size", "path", "well", "depth_m")]
    once = per_file.groupBy("digest", "size", "well", "depth_m").agg(F.min_by(F.struct(*totals), "path").alias("t"))
    table = once.select("well", "depth_m", "t.*").groupBy("well", "depth_m").agg(
        F.sum("rows").alias("rows"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        *[F.try_divide(F.sum(f"s_{c}"), F.sum(f"n_{c}")).alias(c) for c in curves])
    out = work_dir(spark, "depth_indexed_logs")
    table.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def regular_time_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log on a ten-second time grid, gaps over five minutes left open; written as Parquet."""
    curves = [c for c in wl.WIDE_CURVES if c != "TIME"]
    table = on_time_grid(wl.wide(_ok_in_lots(spark, data_dir, 4 << 20)), ["path", "log_no"], "TIME", "row_no", curves, 10, 300, copied=["well"])
    out = work_dir(spark, "regular_time_logs")
    table.select("path", "log_no", "well", "time", *curves).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def log_time_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose TIME is not after the nearest earlier line with a TIME in the same log."""
    rows = wide_table(spark, data_dir).select("path", "log_no", "row_no", F.col("TIME").alias("time"))
    w = Window.partitionBy("path", "log_no").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    stamped = F.when(F.col("time").isNotNull(), F.struct(F.col("row_no").alias("r"), F.col("time").alias("t")))
    prev = rows.withColumn("_prev", F.last(stamped, ignorenulls=True).over(w))
    return prev.where(F.col("time").isNotNull() & (F.col("time") <= F.col("_prev.t"))).select(
        "path", "log_no", "row_no", "time",
        F.col("_prev.r").alias("previous_row_no"), F.col("_prev.t").alias("previous_time"))


def well_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well (uidWell; null is a group): ok logs, their data rows and TIME span."""
    per_log = wl.log_times(_ok(spark, data_dir))
    return per_log.groupBy("well").agg(
        F.count("*").alias("logs"), F.sum("rows").cast("long").alias("rows"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))


def curve_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curve name (upper-cased) of ok logs with how many logs and wells carry it."""
    ok = _ok(spark, data_dir)
    names = ok.select("path", "log_no", "well", F.explode("names").alias("curve"))
    return names.groupBy(F.upper("curve").alias("curve")).agg(
        F.count_distinct("path", "log_no").alias("logs"),
        F.count_distinct("well").alias("wells"))


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordered curve lists of ok logs, to plan schema-by-header reads."""
    ok = _ok(spark, data_dir).select("path", F.array_join("names", ",").alias("header"),
                                     F.col("curves"))
    return ok.groupBy("header").agg(
        F.count("*").alias("logs"), F.first("curves").cast("int").alias("curves"),
        F.min("path").alias("first_path"))


def _numeric_values(ok: DataFrame) -> DataFrame:
    bound = wl.bind(ok).where(F.col("value").isNotNull())
    bound = bound.withColumn("curve", F.upper("curve")).where(F.col("curve") != "TIME")
    return bound.select("path", "log_no", "curve", "value",
                        is_number("value").alias("is_num"), to_number("value").alias("num"))


def curve_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curve (TIME left out): bound cells, numeric cells, distinct numbers, range, integrality."""
    v = _numeric_values(_ok_in_lots(spark, data_dir, 16 << 20))
    return v.groupBy("curve").agg(
        F.count("*").alias("cells"),
        F.count("num").alias("numeric"),
        F.count_distinct("num").alias("distinct_values"),
        F.min("num").alias("min_value"),
        F.max("num").alias("max_value"),
        F.bool_and(F.col("num") == F.rint("num")).alias("integral"))


def constant_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves of a log whose numeric cells all hold one number (no signal, zero variance)."""
    v = _numeric_values(_ok(spark, data_dir)).where(F.col("num").isNotNull())
    g = v.groupBy("path", "log_no", "curve").agg(
        F.min("num").alias("value"), F.max("num").alias("_max"), F.count("*").alias("cells"))
    return g.where(F.col("value") == F.col("_max")).drop("_max")


def approx_curve_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """5th, 50th and 95th percentiles of every curve's numbers from a mergeable sketch.

    ``percentile_approx`` has rank error at most ``n / accuracy``; 10,000 keeps it
    within 0.01% of the rank at any scale, with memory independent of the row count.
    """
    v = _numeric_values(_ok(spark, data_dir)).where(F.col("num").isNotNull())
    g = v.groupBy("curve").agg(
        F.count("*").alias("n"),
        F.percentile_approx("num", [0.05, 0.5, 0.95], accuracy).alias("_q"))
    return g.select("curve", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95"))


def log_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs per well and status; a malformed document counts as one 'malformed' log, well null.

    One pass: each document is parsed once and exploded with an outer explode, so a
    malformed document (no logs) still yields its one row.
    """
    docs = _docs(spark, data_dir)
    status = wl.with_status(wl.logs_and_malformed(docs))
    labelled = status.select(
        "path", F.when(~F.col("malformed"), F.col("well")).alias("well"),
        F.when(F.col("malformed"), F.lit(wl.STATUS_MALFORMED)).otherwise(F.col("status")).alias("status"))
    return labelled.groupBy("well", "status").agg(
        F.count("*").alias("logs"), F.count_distinct("path").alias("files"))


def dedupe_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose text repeats an earlier file's; the original is the earliest, then smallest path.

    Files are grouped by SHA-256 digest and length of their text, so only the
    digest travels through the shuffle, never the documents. A group of copies of
    any size is reduced by a partial aggregation before the exchange.
    """
    files = _files(spark, data_dir).select(
        "path", "modified_at",
        F.sha2("xml", 256).alias("_digest"), F.length("xml").alias("_len"))
    originals = files.groupBy("_digest", "_len").agg(
        F.min(F.struct("modified_at", "path")).alias("_first"), F.count("*").alias("_n"))
    originals = originals.where(F.col("_n") > 1).select(
        "_digest", "_len", F.col("_first.path").alias("original_path"))
    return files.join(originals, ["_digest", "_len"]).where(
        F.col("path") != F.col("original_path")).select("path", "modified_at", "original_path")


def stage_logs(files: DataFrame, out: str, detail: bool = True) -> DataFrame:
    """Parse every document once into ``out``: one row per log, one per malformed file.

    Columns: ``path, size_bytes, log_no, uid, well, header, data_lines, status,
    names, lines, bad_xml``. Log rows carry the header as written, the number of
    data elements, the status, and (with ``detail``) the cleaned curve names and the
    clean lines; a malformed file's row has status ``malformed`` and its text in
    ``bad_xml``. The table is written (not cached), so later steps read it instead of
    re-parsing and a lost executor does not send them back to the documents.
    """
    spark = files.sparkSession
    docs = parse_documents(files.select("path", "size_bytes", F.col("xml").alias("_raw"), "xml"))
    bad = F.col("malformed")
    docs = docs.select("path", "logs", "malformed", F.when(bad, F.col("size_bytes")).alias("size_bytes"),
                       F.when(bad, F.col("_raw")).alias("bad_xml"))
    rows = wl.with_lines(wl.with_status(wl.logs_and_malformed(docs, ["size_bytes", "bad_xml"])))
    detailed = ~bad & F.lit(detail)
    rows.select(
        "path", "size_bytes", "log_no", "uid", "well", "header",
        F.when(~bad, F.size("data").cast("long")).alias("data_lines"),
        F.when(bad, wl.STATUS_MALFORMED).otherwise(F.col("status")).alias("status"),
        F.when(detailed, F.col("names")).alias("names"), F.when(detailed, F.col("lines")).alias("lines"),
        "bad_xml").write.mode("error").parquet(f"{out}/stage")
    return spark.read.parquet(f"{out}/stage")


def _quarantine(stage: DataFrame, out: str) -> None:
    stage.where(F.col("status") == wl.STATUS_MALFORMED).select(
        "path", "size_bytes", F.col("bad_xml").alias("xml")).write.mode("error").parquet(f"{out}/quarantine")


def convert_logs(files: DataFrame, out: str) -> DataFrame:
    """Convert every log of ``files`` to CSV under the folder ``out``.

    Each document is parsed once into a staging table (``stage_logs``). From it:

    - ``csv/log=<key>/part-*``: header of the log's curve names, then its lines;
    - ``manifest``: ``path, log_no, uid, status, rows_written, log_key, header`` for
      every log of a well-formed document, tying each CSV folder to its source;
    - ``rejected``: logs that are not ok, with their status;
    - ``quarantine``: malformed documents, whole.

    Returns the written manifest.
    """
    spark = files.sparkSession
    stage = stage_logs(files, out)
    _quarantine(stage, out)
    logs = stage.where(F.col("status") != wl.STATUS_MALFORMED)
    is_ok = F.col("status") == wl.STATUS_OK
    manifest = logs.select(
        "path", "log_no", "uid", "status",
        F.when(is_ok, F.size("lines")).otherwise(0).cast("long").alias("rows_written"),
        wl.log_key(F.col("path"), F.col("log_no")).alias("log_key"),
        F.when(is_ok, F.array_join("names", ",")).alias("header"))
    manifest.write.mode("error").parquet(f"{out}/manifest")
    logs.where(~is_ok).select("path", "log_no", "uid", "status") \
        .write.mode("error").parquet(f"{out}/rejected")
    ok = logs.where(is_ok).withColumn("curves", F.size("names"))
    write_log_csv(wl.csv_text(ok), f"{out}/csv")
    return spark.read.parquet(f"{out}/manifest")


def convert_well_logs_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every XML log to one CSV file per ok log; rejects and malformed files are kept apart.

    Returns one row per log of each well-formed document: ``path, log_no, uid,
    status, rows_written``. See ``convert_logs`` for the files written.
    """
    manifest = convert_logs(_files(spark, data_dir), work_dir(spark, "convert_well_logs_to_csv"))
    return manifest.select("path", "log_no", "uid", "status", "rows_written")


def read_back_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the logs to CSV, then read the files back as one typed time series.

    Columns bind by header name, so files with different curve orders and sets
    read alike; the result equals ``load_well_logs_wide`` without the well column.
    """
    out = work_dir(spark, "read_back_log_csv")
    convert_logs(_files(spark, data_dir), out)
    return read_log_csv(spark, out)


def well_depth_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly drilling progress per well from the wide table of ok logs.

    One row per well and UTC hour of TIME (lines without a TIME are left out):
    ``readings``, the lowest and highest DEPTH, ``depth_gain`` (highest minus lowest),
    the mean ROP and the peak HOOKLOAD and TORQUE of the hour. One aggregation; a
    busy well is combined partially in every task before the shuffle.
    """
    rows = wide_table(spark, data_dir).where(F.col("TIME").isNotNull())
    hour_micros = 3_600_000_000
    utc_hour = F.timestamp_micros(F.floor(F.unix_micros("TIME") / hour_micros) * hour_micros)
    g = rows.groupBy("well", utc_hour.alias("hour")).agg(
        F.count("*").alias("readings"),
        F.min("DEPTH").alias("min_depth"), F.max("DEPTH").alias("max_depth"),
        F.avg("ROP").alias("mean_rop"), F.max("HOOKLOAD").alias("max_hookload"),
        F.max("TORQUE").alias("max_torque"))
    return g.withColumn("depth_gain", F.col("max_depth") - F.col("min_depth")).select(
        "well", "hour", "readings", "min_depth", "max_depth", "depth_gain", "mean_rop",
        "max_hookload", "max_torque")
