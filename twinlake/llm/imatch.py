"""I-Match fingerprints: what is left of a text when only telling terms count.

Terms of too many texts say little and terms of very few are often slips, so only terms
within a band of inverse document frequency count. The distinct terms of a text are
sorted and hashed, once for each of several random subsets of all terms. Texts that
differ in some terms still agree on the subsets that hold none of these. Subsets of
halving density serve texts of any length: the sparse ones tell how alike two long texts
are, the dense ones do so for short texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlake.functions.runtime import shuffle_partitions
from twinlake.llm.words import mix, slices, split_words, word_hashes
from twinlake.sources.catalog import read_table

SLOTS = 1 << 18            # term numbers; a text's terms fall on them by hash
LEVELS = 11                # subsets hold 1, 1/2, 1/4, ... of all terms
REPEATS = 16               # random subsets of each density
MIN_SHARE, MAX_SHARE = 0.001, 0.05     # of all texts, in which a term may occur
FULL = 0.8                 # share of a density's subsets in use, from which it tells little
_DIGITS = 4                # hex digits of each subset's hash


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each row in order, as (row, slot)."""
    words = split_words(column)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    both = np.unique(row * SLOTS + (word_hashes(words) % np.uint64(SLOTS)).astype(np.int64))
    return both // SLOTS, both % SLOTS


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows each term number occurs, and the number of rows: counted over all
    rows of column ``text`` into a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for part in slices(batch, "text"):
                total += np.bincount(_terms(part.column("text"))[1], minlength=SLOTS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1).astype(np.int32)), pa.array(np.append(total[some], rows))],
                                         ["term", "n"])

    found = texts.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    term, n = found.column("term").to_numpy(), found.column("n").to_numpy()
    out = np.zeros(SLOTS, np.int64)
    out[term[term >= 0]] = n[term >= 0]
    return out, int(n[term < 0].sum())


def signatures(column: pa.Array, telling: np.ndarray) -> np.ndarray:
    """One 16-bit hash for each row and subset; 0 where the subset holds none of its terms.
    ``telling`` marks the terms within the band; a text without any counts all its terms."""
    row, term = _terms(column)
    inside = telling[term]
    some = np.zeros(len(column), bool)
    some[row[inside]] = True
    keep = inside | ~some[row]
    row, term = row[keep], term[keep].astype(np.uint64)
    out = np.zeros((len(column), LEVELS * REPEATS), np.uint16)
    for repeat in range(REPEATS):
        name = mix(term * np.uint64(0x9E3779B97F4A7C15) + np.uint64(repeat + 1))
        of, left = row, name
        for level in range(LEVELS):                     # each subset holds half of the one before it
            if level:
                stay = (left >> np.uint64(level - 1)) & np.uint64(1) == 0
                of, left = of[stay], left[stay]
            first = np.flatnonzero(np.diff(of, prepend=-1))
            if not len(first):
                break
            # A sum over sorted distinct terms is the same for the same terms.
            total = mix(np.add.reduceat(left, first))
            out[of[first], level * REPEATS + repeat] = total % np.uint64(65535) + np.uint64(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike two texts' fingerprints are, from 0 to 1: of the subsets in use by either,
    the share on which they agree, over the densities at which some subsets are unused."""
    used, same = (a != 0) | (b != 0), (a == b) & (a != 0)
    used, same = (x.reshape(len(x), LEVELS, REPEATS).sum(2) for x in (used, same))
    sparse = used <= FULL * REPEATS
    sparse[~(sparse & (used > 0)).any(1)] = True
    total = (used * sparse).sum(1)
    return np.where(total == 0, 1.0, (same * sparse).sum(1) / np.maximum(total, 1))


def _hex(signature: np.ndarray) -> pa.Array:
    text = signature.astype(">u2").tobytes().hex()
    size = signature.shape[1] * _DIGITS
    return pa.array([text[i:i + size] for i in range(0, len(text), size)], pa.string())


def fingerprints(rows: DataFrame, texts: list[str], frequencies: tuple[np.ndarray, int]) -> DataFrame:
    """``rows`` with the text columns ``texts`` replaced by their fingerprints, and for the
    second and later ones ``like_<name>``, the likeness to the first."""
    counts, n = frequencies
    shipped = rows.sparkSession.sparkContext.broadcast((counts >= MIN_SHARE * n) & (counts <= MAX_SHARE * n))
    others = [c for c in rows.columns if c not in texts]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = shipped.value
        for batch in batches:
            for part in slices(batch, texts[0]):
                found = [signatures(part.column(c), telling) for c in texts]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in others], *map(_hex, found), *[pa.array(likeness(found[0], x)) for x in found[1:]]],
                    [*others, *texts, *[f"like_{c}" for c in texts[1:]]])

    schema = ", ".join([*[f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others],
                        *[f"`{c}` string" for c in texts], *[f"`like_{c}` double" for c in texts[1:]]])
    return rows.mapInArrow(scan, schema)


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, next_text): each text with that of the next greater key; after the last
    comes the first. Equal keys follow each other in the order of their texts.

    Keys are dealt into ranges, each ordered on its own. The first row of a range is
    copied into the range before it, which is all that ranges need of each other.
    """
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    ranges = 4 * shuffle_partitions(docs.sparkSession)
    cuts = rows.select(F.percentile_approx("key", [i / ranges for i in range(ranges)], 100 * ranges)).first()[0]
    if not cuts:
        return rows.withColumn("next_text", F.col("text"))
    cuts = sorted(set(cuts))

    def range_of(value: Column) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value))

    placed = rows.withColumn("range", range_of(F.col("key")))
    least = {r["range"]: r["least"] for r in placed.groupBy("range").agg(F.min("key").alias("least")).collect()}
    order = sorted(least)
    before = {least[r]: order[i - 1] for i, r in enumerate(order)}      # by first key; the first range follows the last
    copies = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("key")]
    own = F.struct(F.col("range"), F.lit(0).alias("copy"))
    dealt = placed.select("key", "text", F.explode(F.when(copies.isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(copies.alias("range"), F.lit(1).alias("copy"))))).alias("r"))
    window = Window.partitionBy("r.range").orderBy("r.copy", "key", "text")
    return dealt.withColumn("next_text", F.lead("text").over(window)).where("r.copy = 0").select("key", "text", "next_text")


def edited(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by as many characters from the start of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next): how far each text's fingerprint survives an edit of half the text, against
    its likeness to an unrelated text, the next one.

    NULL is an empty text; texts without words have the same fingerprint, of zeros. An
    empty table gives an empty result; other columns don't matter.
    """
    frequencies = document_frequencies(docs.select(docs[text].alias("text")))
    rows = with_next(docs, key, text).withColumn("edited", edited(F.col("text"), F.col("next_text")))
    rows = rows.select("key", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       F.col("text").alias("fingerprint"), F.col("edited").alias("edited_fingerprint"), F.col("next_text").alias("next"))
    found = fingerprints(rows, ["fingerprint", "edited_fingerprint", "next"], frequencies)
    return found.select(F.col("key").alias(key), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        F.col("like_edited_fingerprint").alias("near_edited"), F.col("like_next").alias("near_next"))


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and how it compares with an edited text's."""
    return compare_with_edits(read_table(spark, folder, "documents"))
