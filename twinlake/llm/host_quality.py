"""Quality rules with a verdict on each document's host.

Rules on a document's own words and lines decide first. Their failures are then counted
per host; each host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to the hosts themselves, so that a host with three documents isn't judged by
three documents. Documents of a host whose shrunk rate is too high go as well.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.runtime import materialize
from twinlake.sources.catalog import read_table

SPACE = r" \t-\r"          # what separates words
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8                 # words
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_RATE = 0.5
BROADCAST_HOSTS = 10_000   # rows of (host, rate) sent to every executor at most


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """Words covered by windows of ``width`` words that occur twice or more in ``words``."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda s: F.filter(
            s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(width), i - s["last"])).alias("n"), i.alias("last")),
            lambda s: s["n"])

    return F.when(F.size(words) < width, F.lit(0)).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)),
             lambda hashes: _let(windows(hashes), lambda found: F.when(
                 F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found)))))


def document_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """(key, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed) for each row; a NULL text has no words and fails."""
    rows = docs.select(docs[key].alias("key"), docs[host].alias("host"), F.coalesce(docs[text], F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counted = (rows
               .withColumn("words", F.array_remove(F.split("text", f"[{SPACE}]+"), ""))
               .select("key", "host",
                       F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                       _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                       repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def host_rates(checked: DataFrame) -> tuple[DataFrame, int]:
    """(host, host_rate) with the number of hosts: each host's share of failed documents,
    shrunk by a beta prior whose mean and spread are those of the hosts' own rates."""
    hosts = materialize(checked.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")))
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(F.count(F.lit(1)).alias("hosts"), (F.sum("failed") / F.sum("n")).alias("mean"),
                      F.var_samp(rate).alias("spread")).first()
    mean = min(max(prior["mean"] or 0.0, 1e-6), 1 - 1e-6)
    spread = prior["spread"] or 0.0
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return (hosts.select("host", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_rate")),
            prior["hosts"])


def judge(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE, key: str = "doc_id", text: str = "text",
          host: str = "source") -> DataFrame:
    """The columns of :func:`document_rules` with ``host_rate`` and ``kept``: false if the
    document's own rules fail or its host's rate is over ``max_host_rate``.

    Documents without a host count as one host. Repeated rows count each; an empty table
    gives an empty result; other columns don't matter.
    """
    checked = materialize(document_rules(docs, key, text, host))
    rates, hosts = host_rates(checked)
    rates = rates.withColumnRenamed("host", "rated")
    if hosts <= BROADCAST_HOSTS:
        rates = F.broadcast(rates)
    return (checked.join(rates, checked["host"].eqNullSafe(rates["rated"]), "left")
            .select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"),
                    "host_rate"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with its source as host."""
    return judge(read_table(spark, folder, "documents"))
