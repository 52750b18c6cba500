"""Quality rules whose cutoffs keep false rejections under a proven limit.

Each rule rejects documents above a cutoff on one measure. For every stratum and rule the
cutoffs are tested on the labelled good documents from the mildest on: a cutoff holds if,
were its true rate of false rejections at the limit, so few rejections would be rarer than
the error level (an exact binomial tail). The last cutoff before the first failure is
used, so testing many of them costs nothing; the error level is split over strata and
rules. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.tables import attach, written
from rigflow.sources.tables import read_table

MAX_FALSE_REJECTION = 0.05  # of a stratum's good documents, over all rules together
ERROR_LEVEL = 0.05  # probability that any stratum exceeds it
SPACES = "[ \\t-\\r]+"
WINDOW = 5

# Measures and their cutoffs, mildest first. They are fixed before any label is seen.
RULES = {
    "symbol_share": [0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01],
    "repeated_line_share": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1],
    "repeated_word_share": [0.19, 0.15, 0.1, 0.05],
    "mean_word_chars": [15.0, 12.0, 10.0, 9.0, 8.0, 7.5, 7.0],
}


def _let(value: F.Column, body) -> F.Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_in_repeats(words: F.Column, window: int = WINDOW) -> F.Column:
    """Number of words inside runs of ``window`` words that occur more than once in the array."""
    runs = F.when(F.size(words) < window, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, window))))

    def places(ordered: F.Column) -> F.Column:
        at = lambda j: F.get(ordered, j).getField("run")
        return F.filter(F.transform(ordered, lambda x, j: F.when(
            F.coalesce(x.run == at(j - 1), F.lit(False)) | F.coalesce(x.run == at(j + 1), F.lit(False)), x.place)), lambda p: p.isNotNull())

    def covered(ordered: F.Column) -> F.Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.array_sort(places(ordered)), start, lambda s, p: F.struct(
            (s.n + p + window - F.greatest(p, s.end)).alias("n"), (p + window).alias("end")), lambda s: s.n)

    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(
        _let(F.array_sort(F.transform(r, lambda x, i: F.struct(x.alias("run"), i.alias("place")))), covered)))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines of each whole text.

    Words are split at ASCII white space; lines count if they have a word. A null text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, SPACES), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.translate(x, " \t\x0b\x0c\r", "") != "")
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), words_in_repeats(w).alias("n_repeat_words")))
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return (docs.withColumn("_words", counts).withColumn("_lines", by_line)
            .withColumn("word_chars", F.length(F.translate(whole, " \t\n\x0b\x0c\r", "")).cast("bigint"))
            .withColumn("n_symbols", (F.length(whole) - F.length(F.translate(whole, "#*$%&|<>", ""))).cast("bigint"))
            .withColumns({c: F.col(f"_words.{c}").cast("bigint") for c in ("n_words", "n_repeat_words")})
            .withColumns({c: F.col(f"_lines.{c}").cast("bigint") for c in ("n_lines", "n_dup_lines")})
            .drop("_words", "_lines"))


def _shares() -> dict[str, F.Column]:
    part = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {"symbol_share": part("n_symbols", "word_chars"), "repeated_line_share": part("n_dup_lines", "n_lines"),
            "repeated_word_share": part("n_repeat_words", "n_words"), "mean_word_chars": part("word_chars", "n_words")}


def log_tail(k: F.Column, n: F.Column, rate: float) -> F.Column:
    """Logarithm of the probability of ``k`` or fewer among ``n`` at ``rate``; 0 from the mean on."""
    first = n * F.log(F.lit(1 - rate))
    start = F.struct(first.alias("term"), first.alias("sum"))

    def add(s: F.Column, i: F.Column) -> F.Column:
        term = s.term + F.log((n - i + 1) / i * (rate / (1 - rate)))
        top = F.greatest(term, s.getField("sum"))
        return F.struct(term.alias("term"), (top + F.log(F.exp(term - top) + F.exp(s.getField("sum") - top))).alias("sum"))

    return F.when(k >= n * rate, 0.0).when(k == 0, first).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.greatest(k, F.lit(1))), start, add, lambda s: s.getField("sum")))


def choose_cutoffs(good: DataFrame, stratum: str, max_false_rejection: float = MAX_FALSE_REJECTION,
                   error_level: float = ERROR_LEVEL) -> DataFrame:
    """For each stratum of the labelled good documents and each rule, the strictest cutoff that is safe.

    Rows (stratum, one column for each rule); a null cutoff rejects nothing, which is what
    strata with too few labels get. ``good`` has the columns of :func:`measures`.
    """
    shares = _shares()
    counts = [F.count_if(shares[rule] > cut).alias(f"{rule}_{i}") for rule, cuts in RULES.items() for i, cut in enumerate(cuts)]
    strata = written(good.groupBy(stratum).agg(F.count("*").alias("n"), *counts), "quality_rules")
    log_level = F.log(F.lit(error_level / len(RULES)) / F.lit(max(1, strata.count())))
    rate = max_false_rejection / len(RULES)

    def last_safe(rule: str, cuts: list[float]) -> F.Column:
        chosen = F.lit(None).cast("double")
        for i in reversed(range(len(cuts))):
            holds = log_tail(F.col(f"{rule}_{i}"), F.col("n"), rate) <= log_level
            chosen = F.when(holds, F.coalesce(chosen, F.lit(cuts[i])))
        return chosen

    return written(strata.select(stratum, *[last_safe(rule, cuts).alias(rule) for rule, cuts in RULES.items()]), "quality_rules")


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """Measures of ``docs`` with base_failed and kept.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); of a document labelled twice one good
    label counts. Under 10 words, or over a fifth of the words in repeats, fails every document;
    others are kept unless a rule of their stratum rejects them. Null strata are one stratum.
    Empty tables give no rows.
    """
    found = written(measures(docs).select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                                          "n_words", "n_lines", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "quality_rules")
    found = found.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    labelled = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = choose_cutoffs(found.where("not base_failed").join(labelled, "doc_id", "left_semi"), "stratum")
    sizes = written(found.groupBy("stratum").agg(F.count("*").alias("n")).join(cutoffs, "stratum", "left"), "quality_rules")
    rejected = F.lit(False)
    for rule, share in _shares().items():
        rejected = rejected | F.coalesce(share > F.col(rule), F.lit(False))
    return attach(found, sizes, "stratum", "n", "doc_id").withColumn("kept", ~F.col("base_failed") & ~rejected)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
