"""Best-fit packing of tokenized documents into training sequences.

A document is cut into pieces no longer than a sequence; full pieces are sequences of
their own. The others are placed, longest first, into the open sequence that fits best
under three capacities at once: tokens, number of pieces and attention cost (the sum of
squared piece lengths). Sequences are filled within blocks of pieces, so a task's work
and memory don't depend on the table's size; a block leaves one sequence part-filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from twinlake.llm import bpe
from twinlake.llm.words import slices
from twinlake.sources.catalog import read_table

BLOCK_PIECES = 32_768
WEIGHTS = (1.0, 0.1, 0.1)  # of tokens, pieces and attention cost, each as a share of its capacity
PIECES = "piece int, start long, length long, ids_crc32 long"


def token_pieces(texts: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids_crc32): the token ids of each text followed by
    ``end_id``, cut into pieces of ``capacity`` ids, of which the first may be shorter.
    NULL is an empty text, whose only id is ``end_id``."""
    shipped = bpe.ship(texts.sparkSession, vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe.loaded(shipped)
        for batch in batches:
            for part in slices(batch, "text"):
                rows: list[tuple[int, int, int, int, int]] = []
                for row, words in enumerate(part.column("text").to_pylist()):
                    ids = tokenizer.ids(words or "").tobytes() + end
                    n = len(ids) >> 2
                    stop = (n - 1) % capacity + 1
                    start = 0
                    for piece in range(-(-n // capacity)):
                        rows.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                        start, stop = stop, stop + capacity
                made = np.array(rows, np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(made[:, 0])), pa.array(made[:, 1].astype(np.int32)),
                     *[pa.array(made[:, i]) for i in (2, 3, 4)]],
                    [key, "piece", "start", "length", "ids_crc32"])

    kind = texts.schema[key].dataType.simpleString()
    return (texts.select(texts[key].alias("key"), texts[text].alias("text"))
            .mapInArrow(cut, f"`{key}` {kind}, {PIECES}"))


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float],
             choose: str = "norm", weights: tuple[float, float, float] = WEIGHTS) -> np.ndarray:
    """The bin of each item. A bin holds at most ``capacity`` = (tokens, items, attention
    cost) in each of the three. Among the bins with room, ``choose`` takes the one with
    the least weighted norm of what is left ("norm") or the greatest weighted dot product
    of item and room ("dot"); on ties always the same one. An item alone in a bin must fit it."""
    lengths = np.asarray(lengths, float)
    need = np.stack([lengths, np.ones(len(lengths)), lengths**2], 1) / np.array(capacity, float)
    if len(need) and need.max() > 1 + 1e-9:
        raise ValueError("an item is larger than an empty bin")
    weight = np.array(weights, float)
    least = need.min(0) if len(need) else need
    room, number = np.empty((len(need), 3)), np.empty(len(need), np.int64)
    bins = np.empty(len(need), np.int64)
    used = made = 0
    for item in np.lexsort((np.arange(len(need)), -lengths)):
        want = need[item]
        fits = np.flatnonzero((room[:used] >= want - 1e-12).all(1))
        if len(fits):
            left = room[fits] - want
            at = fits[np.argmin((left**2) @ weight) if choose == "norm" else np.argmax((room[fits] * want) @ weight)]
        else:
            at, used = used, used + 1
            room[at], number[at] = 1.0, made
            made += 1
        room[at] -= want
        bins[item] = number[at]
        if (room[at] < least - 1e-12).any():  # full: nothing fits any more
            used -= 1
            room[at], number[at] = room[used], number[used]
    return bins


def pack(pieces: DataFrame, capacity: int = 2048, max_pieces: int | None = None,
         max_cost: float | None = None, choose: str = "norm", weights: tuple[float, float, float] = WEIGHTS,
         key: str = "doc_id") -> DataFrame:
    """``pieces`` (of :func:`token_pieces`) with ``sequence_id`` and ``offset``, the place
    in the sequence, gapless from 0.

    ``max_pieces`` and ``max_cost`` bound the pieces of a sequence and the sum of their
    squared lengths; by default only the tokens bind, while what is left of all three
    chooses the sequence (see :func:`best_fit`). Repeated rows are packed each. Pieces are
    sorted first, so that a task that runs again packs them the same way.
    """
    limits = (float(capacity), float(max_pieces or capacity), float(max_cost or capacity**2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36

        def placed(table: pa.Table) -> pa.RecordBatch:
            nonlocal number
            table = table.sort_by([("length", "descending"), (key, "ascending"), ("piece", "ascending")])
            lengths = table.column("length").to_numpy()
            bins = best_fit(lengths, limits, choose, weights)
            order = np.argsort(bins, kind="stable")
            sorted_lengths = lengths[order]
            before = np.cumsum(sorted_lengths) - sorted_lengths
            first = np.flatnonzero(np.diff(bins[order], prepend=-1))
            offset = np.empty(len(bins), np.int64)
            offset[order] = before - np.repeat(before[first], np.diff(first, append=len(bins)))
            out = table.append_column("sequence_id", pa.array(bins + number)).append_column("offset", pa.array(offset))
            number += int(bins.max(initial=-1)) + 1
            return out.combine_chunks().to_batches()[0]

        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_PIECES):
                held.append(batch.slice(at, BLOCK_PIECES))
                if sum(b.num_rows for b in held) >= BLOCK_PIECES:
                    yield placed(pa.Table.from_batches(held))
                    held = []
        if sum(b.num_rows for b in held):
            yield placed(pa.Table.from_batches(held))

    kind = pieces.schema[key].dataType.simpleString()
    # Without a number, Spark joins small partitions: fewer blocks, fewer part-filled sequences.
    return (pieces.select(key, "piece", "start", "length", "ids_crc32").repartition(key)
            .sortWithinPartitions(key, "piece", "length", "ids_crc32")
            .mapInArrow(place, f"`{key}` {kind}, {PIECES}, sequence_id long, `offset` long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_texts(read_table(spark, folder, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Documents as packed pieces of the 50,257-id byte-level vocabulary."""
    return pack(token_pieces(docs, bpe.vocabulary_path("byte_bpe_50k.json")))
