"""Removal of long word sequences that also occur elsewhere.

Recompression gives every document a parse that depends on nearby words alone: in each
round, neighbouring equal symbols join into a run, then a pair joins where a coin drawn
from the left symbol's name shows heads and the right one's tails. A symbol's name is a
hash of what it stands for, so equal names arise everywhere without a shared dictionary.
Symbol borders therefore lie alike in equal passages, but for a few words at the rim.

1. Every window of the asked length picks one border inside it, the one whose
   surrounding words have the smallest name. Windows in a row that pick the same border
   form a cell: (name around the border, name of all words of the cell).
2. Names that occur once show that their windows are unique. Where all cells of a shared
   name are equal, all their windows are repeats. Both are settled by counting.
3. The windows of the remaining cells, where passages part ways, are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.runtime import materialize
from twinlake.llm.frequent import look_up
from twinlake.llm.words import mix, ranges_hash, slices, split_words, word_hashes
from twinlake.sources.catalog import read_table

ROUNDS = 2
RIM = 6                    # words on either side that decide on a border: 1 + 1 + 2 + 2
_LAST = np.uint64(2**64 - 1)


def symbol_borders(names: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places p where the parse has a border between words p-1 and p that RIM words on
    either side decide. ``rows`` holds each word's row; borders between rows are left out."""
    start = np.arange(len(names))              # first word of each symbol
    # Reach of the words that decide on each border, to the left and right.
    low, high = start.copy(), start.copy()
    symbol = names
    for _ in range(ROUNDS):
        for joins in ("run", "pair"):
            left, right = symbol[:-1], symbol[1:]
            same_row = rows[start[1:]] == rows[start[:-1]]
            if joins == "run":
                join = (left == right) & same_row
            else:
                heads = (mix(left) >> np.uint64(63)) == 1
                tails = (mix(right) >> np.uint64(63)) == 0
                join = heads & tails & same_row
            # A border stands or falls with the two symbols beside it.
            low[1:] = np.minimum(low[1:], low[:-1])
            end_high = np.append(high[1:], len(names))
            high = np.maximum(high, end_high)
            keep = np.append(True, ~join)
            if joins == "pair":
                merged = symbol.copy()
                at = np.flatnonzero(join)
                merged[at] = mix(symbol[at] * np.uint64(3) + mix(symbol[at + 1]))
                symbol = merged
            symbol, start, low, high = symbol[keep], start[keep], low[keep], high[keep]
            if len(start) < 2:
                return start[:0]
    inside = (start - low <= RIM) & (high - start <= RIM)
    return start[inside]


def cells(words, width: int) -> dict[str, np.ndarray]:
    """The cells of all rows: name around the border, name of the whole cell, row, first
    window's place in the row and number of windows."""
    names = word_hashes(words)
    counts = np.diff(words.first)
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = np.maximum(counts - width + 1, 0)
    first = np.repeat(words.first[:-1], starts)
    window = first + np.arange(len(first)) - np.repeat(np.cumsum(starts) - starts, starts)
    if not len(window):
        return {k: np.zeros(0, np.uint64 if k in ("name", "whole") else np.int64) for k in ("name", "whole", "row", "at", "n")}
    around = np.full(len(names) + 1, _LAST)
    border = symbol_borders(names, rows)
    border = border[(border >= RIM) & (border + RIM <= len(names))]
    around[border] = ranges_hash(names, border - RIM, border + RIM)
    # The least name over the places window+RIM .. window+width-RIM, by doubling; of equal
    # names, as in text that repeats itself, the first place.
    span, reach, least, place = width - 2 * RIM + 1, 1, around, np.arange(len(around))

    def lower(a: slice | np.ndarray, b: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        right = least[b] < least[a]
        return np.where(right, least[b], least[a]), np.where(right, place[b], place[a])

    while 2 * reach <= span:
        least, place = lower(slice(0, len(least) - reach), slice(reach, None))
        reach *= 2
    near = window + RIM
    picked, place = lower(near, near + span - reach)
    alone = picked == _LAST                    # no border inside, as in long runs
    picked[alone] = ranges_hash(names, window[alone], window[alone] + width)
    new = np.ones(len(window), bool)
    new[1:] = (place[1:] != place[:-1]) | (rows[window[1:]] != rows[window[:-1]]) | alone[1:]
    begin = np.flatnonzero(new)
    n = np.diff(begin, append=len(window))
    low = window[begin]
    whole = ranges_hash(mix(names + np.uint64(1)), low, low + n + width - 1) + n.astype(np.uint64)
    return {"name": picked[begin], "whole": whole, "row": rows[low], "at": low - words.first[rows[low]], "n": n}


def _spans_union(at: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a range [at, at + n)."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + n, -1)
    return np.cumsum(edge[:-1]) > 0


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """(key, at, n): ``n`` windows of ``width`` words from place ``at`` on whose words also
    start elsewhere. ``docs`` has columns key (unique) and text."""
    kind = docs.schema["key"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                c = cells(split_words(part.column("text")), width)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(c["row"])), pa.array(c["name"].view(np.int64)),
                     pa.array(c["whole"].view(np.int64)), pa.array(c["at"].astype(np.int32)), pa.array(c["n"].astype(np.int32))],
                    ["key", "name", "whole", "at", "n"])

    found = docs.select("key", "text").mapInArrow(scan, f"key {kind}, name long, whole long, at int, n int")
    shared = (found.groupBy("name").agg(F.count(F.lit(1)).alias("c"), F.min("whole").alias("low"), F.max("whole").alias("high"))
              .where("c > 1").select("name", "c", (F.col("low") == F.col("high")).alias("equal")))
    marked = materialize(look_up(found.select("key", "name", "at", "n"), shared, "name", "c", F.xxhash64("key", "at"))
                         .select("key", "at", "n", "equal"))
    open_cells = (marked.where("not equal").groupBy("key")
                  .agg(F.collect_list(F.struct("at", "n")).alias("cells")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                names = mix(word_hashes(words) + np.uint64(2))
                cell = pc.fill_null(part.column("cells"), [])
                of = np.repeat(np.arange(len(cell)), np.diff(cell.offsets.to_numpy()))
                at, n = (f.to_numpy() for f in cell.flatten().flatten())
                row = np.repeat(of, n)
                place = np.repeat(at - (np.cumsum(n) - n), n) + np.arange(n.sum())
                begin = words.first[row] + place
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(row)), pa.array(ranges_hash(names, begin, begin + width).view(np.int64)),
                     pa.array(place.astype(np.int32))], ["key", "name", "at"])

    # All texts meet the cells here as they do when words are removed, in the same shuffle:
    # Spark writes it once for both.
    single = (docs.join(open_cells, "key", "left").select("key", "text", "cells", "rest")
              .mapInArrow(windows, f"key {kind}, name long, at int"))
    again = single.groupBy("name").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("name", "c", F.lit(1).alias("n"))
    return (marked.where("equal").select("key", "at", "n")
            .union(look_up(single, again, "name", "c", F.xxhash64("key", "at")).select("key", "at", "n")))


def remove_repeats(docs: DataFrame, width: int = 35, key: str = "doc_id", text: str = "text",
                   carry: list[str] | None = None) -> DataFrame:
    """(key, text, n_words, n_removed, *carry): each row's words, joined by one space,
    without those covered by a window of ``width`` words that also starts anywhere else,
    in the same text or another. Windows are judged on the input. Texts that lose nothing
    stay as they are. ``carry`` names further columns to keep.

    A NULL text stays NULL and has no words. ``key`` must be unique; an empty table gives
    an empty result. Widths that leave no room for a border with its surroundings are
    refused.
    """
    if width <= 2 * RIM + 1:
        raise ValueError(f"width must be over {2 * RIM + 1} words")
    carry = carry or []
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.struct(*[docs[c] for c in carry]).alias("rest")
                       if carry else F.lit(None).cast("boolean").alias("rest"))
    repeats = repeated_windows(rows, width).groupBy("key").agg(F.collect_list(F.struct("at", "n")).alias("cells"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, counts, removed = part.column("text").to_pylist(), [], []
                for row, (body, spans) in enumerate(zip(texts, part.column("cells"))):
                    words = (body or "").encode().split()
                    counts.append(len(words))
                    removed.append(0)
                    if spans.is_valid:
                        at, n = (f.to_numpy() for f in spans.values.flatten())
                        gone = _spans_union(at, n + width - 1, len(words))
                        removed[-1] = int(gone.sum())
                        texts[row] = b" ".join([words[i] for i in np.flatnonzero(~gone)]).decode()
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                     pa.array(removed, pa.int64()), part.column("rest")], ["key", "text", "n_words", "n_removed", "rest"])

    joined = rows.join(repeats, "key", "left").select("key", "text", "cells", "rest")
    kinds = {c: joined.schema[c].dataType.simpleString() for c in ("key", "rest")}
    left = joined.mapInArrow(cut, f"key {kinds['key']}, text string, n_words long, n_removed long, rest {kinds['rest']}")
    return left.select(F.col("key").alias(key), "text", "n_words", "n_removed", *[F.col("rest")[c].alias(c) for c in carry])


def joined_words(text):
    """A text column's words joined by one space."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages of 35 words and more."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(joined_words(F.col("text")), 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents with their repeated passages removed, all columns kept, n_chars anew."""
    left = remove_repeats(docs, carry=[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")])
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
