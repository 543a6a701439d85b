"""Quality rules for documents and for the hosts they come from.

Each document is tested against simple rules.  Failures are counted by host, and a
host's failure rate is pulled towards the rate of all hosts by a beta prior fitted
to them: a host with three documents says little, one with three million speaks for
itself.  Documents of hosts that mostly fail are dropped with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: A window of words repeats if it is found twice or more in its text.
WINDOW = 3
#: Bits for the place of a window: texts of up to 67 million words.
PLACE_BITS = 26

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_SYMBOLS = 0.1
MAX_REPEATED_LINES = 0.3
#: A host is dropped when more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.5


def _let(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of WINDOW words found at least twice in `words`.

    Every window becomes one number: a hash of its words above, its place in the
    lowest PLACE_BITS.  Sorted, equal windows are neighbours; the words themselves
    then confirm them.
    """
    places = (1 << PLACE_BITS) - 1
    windows = F.slice(words, F.lit(1), F.size(words) - (WINDOW - 1))

    def coded(word: Column, n: Column) -> Column:
        value = F.xxhash64(word, *[F.get(words, n + k) for k in range(1, WINDOW)])
        return value.bitwiseAND(F.lit(~places)).bitwiseOR(n.cast("long"))

    def repeated(ordered: Column) -> Column:
        def twin(code: Column, other: Column) -> Column:
            a, b = code.bitwiseAND(F.lit(places)).cast("int"), other.bitwiseAND(F.lit(places)).cast("int")
            equal = code.bitwiseXOR(other).between(0, places)
            for k in range(WINDOW):
                equal = equal & (F.get(words, a + k) == F.get(words, b + k))
            return F.coalesce(equal, F.lit(False))

        found = F.filter(ordered, lambda code, n: twin(code, F.get(ordered, n - 1)) | twin(code, F.get(ordered, n + 1)))
        return F.sort_array(F.transform(found, lambda code: code.bitwiseAND(F.lit(places))))

    def covered(spots: Column) -> Column:
        whole = F.lit(WINDOW).cast("long")
        gaps = F.transform(spots, lambda at, n: F.coalesce(F.least(whole, F.get(spots, n + 1) - at), whole))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    codes = F.sort_array(F.transform(windows, coded))
    return F.when(F.size(words) > WINDOW, _let(_let(codes, repeated), covered)).otherwise(F.lit(0).cast("long"))


def document_rules(docs: DataFrame) -> DataFrame:
    """doc_id and source with the measures of each document's whole text, and two verdicts.

    base_failed: too few words, or too many in repeated windows.  rule_failed: that,
    or too many symbols or repeated lines.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = (
        docs.select("doc_id", "source", text.alias("_text"))
        .withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .select(
            "doc_id",
            "source",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("_text", SYMBOLS, "")).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.size("_lines").cast("long").alias("n_lines"),
            _let(F.col("_words"), repeated_words).alias("n_repeat_words"),
        )
    )
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    more = (F.col("n_symbols") > MAX_SYMBOLS * F.col("word_chars")) | (
        F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines")
    )
    return measured.withColumn("base_failed", base).withColumn("rule_failed", base | more)


def host_verdicts(measured: DataFrame) -> DataFrame:
    """For every source: documents, failures, shrunken failure rate and whether the host is kept.

    The beta prior has the mean and the spread of the hosts' own rates, after taking
    off the spread that chance alone gives.  A null source is a host of its own.
    """
    hosts = measured.groupBy("source").agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("rule_failed").cast("long")).alias("host_failures")
    )
    rate = F.col("host_failures") / F.col("host_docs")
    prior = (
        hosts.agg(
            (F.sum("host_failures") / F.sum("host_docs")).alias("mean"),
            F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
            F.avg(1 / F.col("host_docs")).alias("per_doc"),
        )
        .withColumn("chance", F.col("mean") * (1 - F.col("mean")))
        .withColumn("between", F.greatest(F.col("spread") - F.col("chance") * F.col("per_doc"), F.col("chance") / 1000))
        .select("mean", F.coalesce(F.try_divide("chance", "between") - 1, F.lit(1.0)).alias("weight"))
    )
    shrunk = (F.col("host_failures") + F.col("mean") * F.col("weight")) / (F.col("host_docs") + F.col("weight"))
    return (
        hosts.join(F.broadcast(prior))  # one row
        .withColumn("host_failure_rate", shrunk)
        .select(
            "source", "host_docs", "host_failures", "host_failure_rate",
            (F.col("host_failure_rate") <= MAX_HOST_FAILURES).alias("host_kept"),
        )
    )


def apply_rules(docs: DataFrame) -> DataFrame:
    """Measures of every document, base_failed, kept, and the figures of its host.

    A null or empty text has no words and fails.  Repeated rows are judged alike and
    all counted.  An empty table gives an empty result; other columns are ignored.
    """
    measured = stored(document_rules(docs), "document-rules")
    hosts = host_verdicts(measured).withColumnRenamed("source", "_host")
    joined = measured.join(hosts, F.col("source").eqNullSafe(F.col("_host")))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"),
        "source", "rule_failed", "host_docs", "host_failure_rate", "host_kept",
    )
