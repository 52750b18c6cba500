"""Read XML well-log documents (the WITSML ``logs/log/logData`` layout).

Documents arrive either as a table with one document per row (``path``,
``modified_at``, ``size_bytes``, ``xml``) or as files on storage. Both are parsed by
Spark's built-in XML reader (``from_xml``) with an explicit schema, so the scan never
infers a schema and never reads fields it does not need. Elements match by local
name: a default namespace, a prefixed one (``<w:log>``) or none read alike.

A document that is not well-formed does not fail the job: it comes back with
``malformed = true`` and no logs, so it can be quarantined by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_DATA = T.StructType([
    T.StructField("mnemonicList", T.StringType()),
    T.StructField("unitList", T.StringType()),
    T.StructField("data", T.ArrayType(T.StringType())),
])

LOG = T.StructType([
    T.StructField("_uid", T.StringType()),
    T.StructField("_uidWell", T.StringType()),
    T.StructField("_uidWellbore", T.StringType()),
    T.StructField("nameWell", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("logData", LOG_DATA),
])

# One document: the root element's ``log`` children, plus the raw text of a
# document the parser rejected.
DOCUMENT = T.StructType([
    T.StructField("log", T.ArrayType(LOG)),
    T.StructField("_corrupt_record", T.StringType()),
])

# Text is kept exactly as written (no trimming by the reader), so blank data lines
# and padded headers can be told apart later.
XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


# The name of an element start tag (not ``<?`` or ``<!``).
_ELEMENT = r"[A-Za-z_][A-Za-z0-9_.:-]*"
# Comments, processing instructions and quoted text, whose tags aren't elements.
_NOT_MARKUP = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>"


def ends_with_root(xml: Column) -> Column:
    """True when the text ends with the closing tag of its first element, or that element
    is self-closing and nothing else follows.

    The XML reader stops at the end of the root element and ignores what follows; XML 1.0
    allows only white space, comments and processing instructions there. They may be of any
    length, before the root too, and are removed from the whole text first.
    """
    markup = F.regexp_replace(xml, _NOT_MARKUP, "")
    root = F.regexp_extract(markup, f"<({_ELEMENT})", 1)
    last = F.substring_index(markup, "<", -1)
    closing = F.regexp_extract(last, f"^/({_ELEMENT})\\s*>\\s*$", 1)
    alone = last.rlike(r"/>\s*$") & (F.regexp_count(markup, F.lit("<[A-Za-z_/]")) == 1)
    return (root != "") & ((closing == root) | alone)


def parse_documents(files: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Parse each document; keeps every other column and adds ``logs`` and ``malformed``.

    ``logs`` is the array of log elements in document order (empty for a malformed
    document); ``malformed`` is true when the text is not well-formed XML: the
    reader rejects it, or content follows the root element.
    """
    doc = F.from_xml(F.col(xml_col), DOCUMENT, XML_OPTIONS)
    others = [c for c in files.columns if c != xml_col]
    parsed = files.select(*others, doc.alias("_doc"), ends_with_root(F.col(xml_col)).alias("_whole"))
    malformed = F.col("_doc").isNull() | F.col("_doc._corrupt_record").isNotNull() | ~F.col("_whole")
    return parsed.select(
        *others,
        F.when(malformed, F.array().cast(T.ArrayType(LOG)))
         .otherwise(F.coalesce(F.col("_doc.log"), F.array().cast(T.ArrayType(LOG)))).alias("logs"),
        malformed.alias("malformed"),
    )


def read_xml_files(spark: SparkSession, path: str) -> DataFrame:
    """Read XML files from storage as ``path, modified_at, size_bytes, xml``.

    Each file is read whole (one row per file) with its name, size and modification
    time from the file metadata, giving the same shape as a landed-documents table.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("xml"),
    )
