"""Quality filter by importance resampling.

Two generative models of hashed n-grams are counted: one of the target, texts
labelled as good, and one of all raw texts. A text's log importance is the log ratio of
the two models over its n-grams. Labelled texts show from which log importance on texts
are good, and k texts reach it. So many are then sampled without replacement in proportion
to their importance: Gumbel noise is added to each log importance and the k greatest stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.runtime import materialize
from twinlake.llm.words import slices, split_words, text_buffer, word_hashes
from twinlake.sources.catalog import read_table, table_path

ORDER = 3                  # bytes in an n-gram
BUCKETS = 1 << 16
SAME, OTHER, NONE = BUCKETS, BUCKETS + 1, BUCKETS + 2      # of word pairs; of no gram
PRIOR_COUNT = 16           # grams as frequent as in the raw model that the target's count of each is smoothed with
TARGET_ROWS = 20_000       # labelled rows that the target model, and the cut-off, are learned from at most
# Texts are compared by the log weight of so many grams, because a slight difference of
# language adds up over a long text. SHORT neutral grams are added, which steady short texts.
PER_GRAMS, SHORT = 1000, 300


def gram_buckets(column: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every gram of a column with the row offsets into them.

    The grams of a text are one for each byte, the n-gram that starts there (bucket NONE
    where the text ends within it), and one for each two neighbouring words, which says
    whether they are the same word.
    """
    data, offsets = text_buffer(column)
    padded = np.append(data, np.zeros(order - 1, np.uint8))
    code = padded[:len(data)].astype(np.uint32)
    for k in range(1, order):
        code *= np.uint32(257)
        code += padded[k:k + len(data)]
    code *= np.uint32(2654435761)
    code >>= np.uint32(32 - (BUCKETS.bit_length() - 1))
    for k in range(1, order):
        code[np.maximum(offsets[1:][offsets[1:] > 0] - k, 0)] = NONE
    words = split_words(column)
    names = word_hashes(words)
    pairs = np.where(names[1:] == names[:-1], SAME, OTHER).astype(np.uint32)
    inner = np.ones(len(names), bool)
    inner[words.first[:-1][np.diff(words.first) > 0]] = False     # a text's first word has none before it
    before = np.append(np.uint32(NONE), pairs) if len(names) else np.zeros(0, np.uint32)
    before[~inner] = NONE
    return np.concatenate([code, before]), np.stack([offsets, len(data) + words.first])


def model_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows of column ``text``: a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(NONE + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(gram_buckets(part.column("text"))[0], minlength=NONE + 1)
        some = np.flatnonzero(total[:NONE])
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(NONE)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def bounded_labels(labels: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled rows, the same ones each time, small enough to broadcast."""
    return F.broadcast(labels.orderBy(F.xxhash64(key), key).limit(rows))


def importance(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, log_weight, n_bytes) for each row of ``docs``: the log ratio of the target's
    and the raw model over the text's grams. ``target`` holds texts of the wanted kind
    in column ``text``. A NULL or very short text has no n-grams and log weight 0."""
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    wanted, raw = model_counts(target), model_counts(rows) + 1
    # Counts are compared with those that the raw model expects, and smoothed, so that rare
    # grams that the target lacks for want of rows stay neutral.
    ratio = np.log((wanted + PRIOR_COUNT) / (raw / raw.sum() * wanted.sum() + PRIOR_COUNT))
    shipped = docs.sparkSession.sparkContext.broadcast(np.append(ratio, 0.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = shipped.value
        for batch in batches:
            for part in slices(batch, "text"):
                bucket, offsets = gram_buckets(part.column("text"))
                total = np.append(0.0, np.cumsum(ratio[bucket]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(np.diff(total[offsets], axis=1).sum(0)), pa.array(np.diff(offsets[0]))],
                    ["key", "log_weight", "n_bytes"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, log_weight double, n_bytes long").withColumnRenamed("key", key)


def kth_greatest(rows: DataFrame, value: str, k: int) -> int | None:
    """The k-th greatest of a column of longs, found 16 bits at a time from counts: no row
    is sorted or collected. None if there are fewer than k rows."""
    if k < 1:
        return None
    known = None                       # the leading bits found so far
    for low in (48, 32, 16, 0):
        digit = F.shiftright(value, low)
        part = rows if known is None else rows.where(F.shiftright(value, low + 16) == known)
        counts = sorted(((r["d"], r["n"]) for r in part.groupBy(digit.alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()),
                        reverse=True)
        for known, n in counts:
            if n >= k:
                break
            k -= n
        else:
            return None
    return known


def uniform(key: Column, seed: int) -> Column:
    """A number in (0, 1) fixed by the key and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / F.lit(float(2**53))


def cut_off(weight: np.ndarray, good: np.ndarray) -> float:
    """The weight above which texts are good, with the fewest labelled texts on the wrong
    side: halfway between the two labelled texts next to it."""
    order = np.argsort(weight, kind="stable")
    weight, good = weight[order], good[order]
    wrong = np.append(0, np.cumsum(good)) + np.append(np.cumsum(~good[::-1])[::-1], 0)
    wrong[1:-1][weight[1:] == weight[:-1]] = len(weight) + 1      # no cut parts equal weights
    at = wrong.argmin()
    return -np.inf if at == 0 else float(weight[at - 1:at + 1].mean())


def resample(weighted: DataFrame, labels: DataFrame, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """``weighted`` (of :func:`importance`) with ``score``, the log weight of PER_GRAMS
    grams plus Gumbel noise, and ``selected`` for the greatest scores: as many as there are
    rows above the cut-off that ``labels`` (key, quality) show. Ties at the last place all
    stay, and without labels all rows."""
    noise = -F.log(-F.log(uniform(F.col(key), seed)))
    weight = F.col("log_weight") * PER_GRAMS / (F.col("n_bytes") + SHORT)
    # Scores in thousandths, which the noise makes small, so that they are counted as whole numbers.
    scored = materialize(weighted.withColumn("weight", weight).withColumn("score", F.round(F.col("weight") + noise, 3)))
    known = bounded_labels(labels.where("quality is not null").select(F.col(key).alias("labelled"), "quality"), TARGET_ROWS, "labelled")
    shown = scored.join(known, scored[key] == known["labelled"]).select("weight", (F.col("quality") == 1).alias("good")).toArrow()
    least = cut_off(shown.column("weight").to_numpy(), shown.column("good").to_numpy().astype(bool))
    ranked = scored.withColumn("rank_key", F.round(F.col("score") * 1000).cast("long"))
    last = kth_greatest(ranked, "rank_key", scored.where(F.col("weight") > least).count())
    chosen = F.lit(False) if last is None else F.col("rank_key") >= last
    return ranked.withColumn("selected", chosen).drop("rank_key", "weight")


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TARGET_ROWS) -> DataFrame:
    """Column ``text`` of at most ``rows`` documents that ``labels`` calls good."""
    good = bounded_labels(labels.where("quality = 1").select(F.col("doc_id").alias("labelled")), rows, "labelled")
    return docs.join(good, docs["doc_id"] == good["labelled"], "left_semi").select("text")


def select_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, log_weight, n_bytes, score, selected) for every document. As many are
    selected as are good by the cut-off that the labels show."""
    return resample(importance(docs, labelled_texts(docs, labels)), labels)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents importance resampling selects, learned from the quality labels."""
    return select_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def good_documents(docs: DataFrame, folder: str) -> DataFrame:
    """The selected documents with all their columns."""
    labels = docs.sparkSession.read.parquet(table_path(folder, "labels"))
    chosen = select_quality(docs, labels).where("selected").select(F.col("doc_id").alias("chosen"))
    return docs.join(chosen, docs["doc_id"] == chosen["chosen"], "left_semi")
