"""Retail order lines as gzip CSV: writer and readers (all text, or typed).

The CSV dialect is RFC 4180: a header row, fields holding quotes, commas or line
breaks quoted, inner quotes doubled, and nulls as empty unquoted fields. Leading
and trailing spaces are kept on both write and read (Spark trims on write by
default, and the source data has descriptions that differ only by a trailing space).

A gzip file cannot be split, so one file is read by one task; callers that do heavy
work afterwards should spread the rows (``rigflow.sources.tables.spread``). Order
histories at scale arrive as many files, which read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions.text import INTEGER_PATTERN, strip_ws, to_number

RETAIL_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                  "UnitPrice", "CustomerID", "Country")


_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write text columns as gzip CSV files with a header under ``path``."""
    (df.write.mode("error").options(**_CSV_OPTIONS)
       .option("compression", "gzip").option("nullValue", "").option("emptyValue", '""')
       .csv(path))


def write_retail_csv(df: DataFrame, path: str) -> None:
    """Write the order lines as gzip CSV files with a header under ``path``."""
    write_csv(df.select(*RETAIL_COLUMNS), path)


def read_retail_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, exactly as written; an empty unquoted field reads as null.

    Columns are found by the names in the header, in whatever order; files whose headers
    differ from each other are an error.

    ``multiLine`` lets a quoted field hold a line break. The parser reports an
    unquoted empty field as ``nullValue`` and a quoted one (``""``) as ``emptyValue``;
    a ``nullValue`` that cannot occur in text keeps the two apart, so empty strings
    survive the round trip.
    """
    return (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("enforceSchema", "false").csv(path).select(*RETAIL_COLUMNS))


def stage_exports(spark: SparkSession, path: str, out: str, width: int = 100) -> DataFrame:
    """Order lines of CSV files that each have their own columns, in their own order.

    Each file's first record names its columns. A file that lacks one of the eight, or has
    no record at all, gives no rows and is listed in the table ``refused`` under ``out``
    (``path``, ``missing``: the names). Columns beyond the first ``width`` aren't seen. All
    text is kept as it is, but empty fields are null.

    Files are parsed once, without a header, and written with the order of their records;
    the first record is then found in that table, and its names place the other cells. A
    file is read by one task, as a record may hold line breaks.
    """
    schema = ", ".join(f"_c{i} string" for i in range(width))
    cells = (spark.read.options(**_CSV_OPTIONS | {"header": "false"}).option("multiLine", "true").schema(schema).csv(path)
             .select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("record"),
                     F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("cells")))
    filled = F.array_max(F.transform("cells", lambda c, i: F.when(c.isNotNull(), i + 1).otherwise(0)))
    cells.withColumn("cells", F.slice("cells", F.lit(1), filled)).write.mode("error").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")

    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("path"))  # reads no content
    first = records.groupBy("path").agg(F.min("record").alias("record"))
    headers = records.join(first, ["path", "record"]).select("path", F.col("record").alias("first"), F.col("cells").alias("names"))
    needed = F.array(*[F.lit(c) for c in RETAIL_COLUMNS])
    missing = F.array_except(needed, F.coalesce("names", F.array().cast("array<string>")))
    judged = files.join(headers, "path", "left").withColumn("missing", missing)
    judged.where(F.size("missing") > 0).select("path", "missing").write.mode("error").parquet(f"{out}/refused")

    good = headers.withColumn("missing", missing).where(F.size("missing") == 0)
    placed = good.select("path", "first", *[F.array_position("names", c).cast("int").alias(f"at_{c}") for c in RETAIL_COLUMNS])
    rows = records.join(placed, "path").where(F.col("record") != F.col("first"))
    return rows.select(*[F.nullif(F.get("cells", F.col(f"at_{c}") - 1), F.lit("")).alias(c) for c in RETAIL_COLUMNS])


def _clean(c):
    t = strip_ws(c)
    return F.when((t == "") | (t == "NA"), None).otherwise(t)


def typed(df: DataFrame, time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Type the text columns: trimmed text, ``NA`` and empty as null, integer quantity,
    timestamp date (read as UTC, whatever the session time zone) and double price. A
    cell that does not read as its type is null."""
    q = _clean(F.col("Quantity"))
    utc = F.concat(_clean(F.col("InvoiceDate")), F.lit(" +0000"))
    return df.select(
        _clean(F.col("InvoiceNo")).alias("InvoiceNo"),
        _clean(F.col("StockCode")).alias("StockCode"),
        _clean(F.col("Description")).alias("Description"),
        F.when(q.rlike(INTEGER_PATTERN), q.try_cast("int")).alias("Quantity"),
        F.try_to_timestamp(utc, F.lit(time_format + " Z")).alias("InvoiceDate"),
        to_number(_clean(F.col("UnitPrice"))).alias("UnitPrice"),
        _clean(F.col("CustomerID")).alias("CustomerID"),
        _clean(F.col("Country")).alias("Country"),
    )


def read_retail_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """The CSV with typed columns (see ``typed``)."""
    return typed(read_retail_csv(spark, path))
