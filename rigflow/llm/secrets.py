"""Secret scan with an incremental ledger of contents.

Every text is addressed by its SHA-256. The ledger keeps, for each content and version of
the rules, what was found in it. A scan reads only contents that the ledger lacks for the
current rules, adds them, and joins the findings to every document that has the content.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigflow.llm.tables import attach, written
from rigflow.session import work_dir
from rigflow.sources.tables import path_exists, read_table

# Kind, a text that occurs (in lower case) wherever the pattern can match, the pattern, and the
# group with its least length that a match needs to count.
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_KEY_EDGE = r"-----{} (?:[A-Z]+ )?PRIVATE KEY-----"
# A key goes up to its END line, whatever is between. Without one, it is the headers of an encrypted
# key and base64, with line breaks as such or escaped as in JSON.
_PRIVATE_KEY = (_KEY_EDGE.format("BEGIN") + r"(?:[^-]*+(?:(?!" + _KEY_EDGE.format("(?:BEGIN|END)") + r")-[^-]*+)*+" + _KEY_EDGE.format("END")
                + r"|(?:(?:\s|\\+[nr])*(?:Proc-Type|DEK-Info):[A-Za-z0-9,\x20-]+)*(?:[A-Za-z0-9+/=\s]|\\+[nr/])+)")
RULES = [
    ("assign", KEYWORDS, re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    ("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", None, re.compile(r"[0-9a-f]{32,}"), 0, 32),
    ("private_key", ("private key-----",), re.compile(_PRIVATE_KEY), 0, 32),
    ("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[opusr]_[A-Za-z0-9]+"), 0, 40),
    ("slack", ("xox",), re.compile(r"xox[abeoprs]-[A-Za-z0-9-]+"), 0, 20),
    ("web_token", ("eyj",), re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"), 0, 40),
]


def rules_version(rules: list[tuple]) -> int:
    """A number that changes with the rules, so that a ledger never passes off findings of other ones as current."""
    return zlib.crc32(repr([(kind, hints, pattern.pattern, pattern.flags, group, least) for kind, hints, pattern, group, least in rules]).encode()) >> 1


VERSION = rules_version(RULES)
BASE_KINDS = ("assign", "access", "hex")

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("kind", T.StringType())]))


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Secrets in a text as (start, end, kind) in code points, by start, then in the order of the rules."""
    lower = text.lower()
    found = [(*match.span(), kind) for kind, hints, pattern, group, least in RULES
             if hints is None or any(hint in lower for hint in hints)
             for match in pattern.finditer(text) if match.end(group) - match.start(group) >= least]
    return sorted(found, key=lambda span: span[0])


@F.arrow_udf(SPANS)
def secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for texts in batches:
        for i in range(0, max(len(texts), 1), 256):
            rows = [[dict(zip(("start", "end", "kind"), span, strict=True)) for span in find_secrets(text or "")]
                    for text in texts.slice(i, 256).to_pylist()]
            yield pa.array(rows, kind)


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts with each secret replaced by its kind in brackets; overlapping ones by that of the first."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if not found:
            out.append(text)
            continue
        parts, done = [], 0
        for span in found:
            if span["start"] >= done:
                parts += [text[done:span["start"]], f"[{span['kind']}]"]
            done = max(done, span["end"])
        out.append("".join(parts) + text[done:])
    return pa.array(out, pa.string())


def address(text: F.Column) -> F.Column:
    """Content address of a text; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def new_ledger(spark: SparkSession) -> str:
    """Folder of a new ledger. Give the same folder to later scans, and they read only new contents."""
    return work_dir(spark, "secret_ledger")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger's rows (blob, spans) for the current rules; None before its first scan."""
    if not path_exists(spark, ledger):
        return None
    return (spark.read.option("recursiveFileLookup", "true").schema(T.StructType([T.StructField("blob", T.BinaryType()), T.StructField("spans", SPANS),
                                            T.StructField("rules", T.IntegerType())]))
            .parquet(ledger).where(F.col("rules") == VERSION).drop("rules").dropDuplicates(["blob"]))


def scan_new(docs: DataFrame, ledger: str, text: str = "text") -> int:
    """Scan the contents of ``docs`` that the ledger lacks for the current rules; returns their number."""
    blobs = docs.select(address(F.col(text)).alias("blob"), F.col(text).alias("text"))
    known = read_ledger(docs.sparkSession, ledger)
    if known is not None:
        blobs = blobs.join(known.select("blob"), "blob", "left_anti")
    once = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    new = written(once.select("blob", secret_spans("text").alias("spans")), "secrets")
    n = new.count()
    if n or known is None:
        new.withColumn("rules", F.lit(VERSION)).write.parquet(f"{ledger}/{uuid.uuid4().hex}")  # a folder of its own, as scans may run at once
    return n


def _rows_with_secrets(docs: DataFrame, ledger: str, text: str) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``spans``."""
    scan_new(docs, ledger, text)
    found = read_ledger(docs.sparkSession, ledger).where(F.size("spans") > 0)
    rows = docs.select(F.struct(*docs.columns).alias("row"), address(F.col(text)).alias("blob"), F.monotonically_increasing_id().alias("place"))
    uses = written(rows.groupBy("blob").count().join(found, "blob", "left"), "secrets")  # also contents without secrets can be frequent
    return attach(rows, uses, "blob", "count", "place").select("row", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def with_secrets(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``spans``: all secrets in each whole text, found through the ledger.

    A null or empty text has none. Repeated rows and equal texts share one scan. A column
    ``spans`` that ``docs`` has already is replaced.
    """
    found = _rows_with_secrets(docs, ledger, text)
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "spans"], "spans")


def redact_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind, and ``n_chars`` as it is then."""
    found = _rows_with_secrets(docs, ledger, "text").withColumn("hidden", redacted("row.text", "spans"))
    n_chars = F.when(F.size("spans") > 0, F.length("hidden").cast("bigint")).otherwise(F.col("row.n_chars"))
    changed = {"text": F.col("hidden"), "n_chars": n_chars}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def secret_report(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document, counted by kind, with their places. Without a ``ledger`` every text is scanned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs, ledger or new_ledger(spark))
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
