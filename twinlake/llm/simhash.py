"""Near-duplicates by SimHash.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of
its word shingles. Documents whose fingerprints differ in few bits are linked. Equal
fingerprints are one class from the start. Two fingerprints within the radius agree on
two blocks of bits at least, so classes meet under each pair of blocks; there they are
compared exactly, tile against tile, with exclusive-or and bit counts. Tiles are sorted
by population count, and a pair of tiles whose counts differ beyond the radius is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.runtime import materialize
from twinlake.llm.components import connected, local_roots
from twinlake.llm.frequent import look_up
from twinlake.llm.words import slices, text_buffer
from twinlake.sources.catalog import read_table

BITS = 64
SEED = 42
TILE = 1024                # fingerprints in a tile
GROUP = 16 * TILE          # fingerprints that one task compares with each other at most
SMALL = 48                 # groups up to this size are compared side by side
SLICE_BYTES = 1 << 18


def text_fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text, as unsigned 64-bit numbers."""
    data, offsets = text_buffer(column)
    data, hashes, counts = data.tobytes(), [], np.zeros(len(column), np.int64)
    digest = xxhash.xxh64_intdigest
    for row in range(len(column)):
        words = data[offsets[row]:offsets[row + 1]].lower().split()  # of bytes: A-Z, and the six spaces
        if words:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            last = ends[shingle - 1:].tolist() or [len(joined)]
            first = [0, *(ends[:-shingle] + 1).tolist()] if len(words) > shingle else [0]
            hashes += [digest(joined[a:b], SEED) for a, b in zip(first, last)]
            counts[row] = len(last)
    out = np.zeros(len(column), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.cumsum(counts[filled]) - counts[filled]
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        over_half = 2 * ones > counts[filled][:, None]
        out[filled] = np.packbits(over_half, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, print): each row's fingerprint as a long. A text of fewer words than a shingle
    is one shingle; a text without words, or NULL, has fingerprint 0."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = text_fingerprints(part.column("text"), shingle)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found.view(np.int64))], ["key", "print"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(scan, f"key {kind}, print long"))


def close_pairs(prints: np.ndarray, side: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked fingerprints of one group, tile by tile, as a forest: each place
    with the smallest place it is linked to. ``side``: 0 or 1, of which only pairs across
    count, or 2 throughout if all pairs count."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints, side = prints[order], side[order]
    ones = np.bitwise_count(prints).astype(np.int64)
    across = len(side) and side[0] != 2
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a in range(0, len(prints), TILE):
        top = ones[min(a + TILE, len(prints)) - 1]
        for b in range(a, len(prints), TILE):
            if ones[b] - top > radius:
                break  # and so do all later tiles
            near = np.bitwise_count(prints[a:a + TILE, None] ^ prints[None, b:b + TILE]) <= radius
            if across:
                near &= side[a:a + TILE, None] != side[None, b:b + TILE]
            i, j = np.nonzero(near)
            if len(i):  # of the tile pair, keep what connects it
                places = np.concatenate([np.arange(a, min(a + TILE, len(prints))), np.arange(b, min(b + TILE, len(prints)))])
                root = local_roots(len(places), i, j + min(TILE, len(prints) - a))
                left.append(places)
                right.append(places[root])
    return order[np.concatenate(left)], order[np.concatenate(right)]


def _links_within(groups: np.ndarray, prints: np.ndarray, side: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the groups of sorted rows; ``groups`` has the first place of each, and the end."""
    sizes = np.diff(groups)
    group = np.repeat(np.arange(len(sizes)), sizes)
    small = sizes[group] <= SMALL
    a, b = [], []
    for gap in range(1, min(int(sizes.max(initial=1)), SMALL)):
        same = np.flatnonzero((group[gap:] == group[:-gap]) & small[gap:])
        if not len(same):
            break
        near = same[np.bitwise_count(prints[same] ^ prints[same + gap]) <= radius]
        near = near[(side[near] == 2) | (side[near] != side[near + gap])]
        a.append(near)
        b.append(near + gap)
    for g in np.flatnonzero(sizes > SMALL):
        i, j = close_pairs(prints[groups[g]:groups[g + 1]], side[groups[g]:groups[g + 1]], radius)
        a.append(i + groups[g])
        b.append(j + groups[g])
    if not a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    root = local_roots(len(prints), np.concatenate(a), np.concatenate(b))
    moved = np.flatnonzero(root != np.arange(len(root)))
    return moved, root[moved]


def linked_prints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints (column ``print``) within
    ``radius`` bits of each other, directly or through others."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
              for low, high in zip(edges, edges[1:])]
    keys = F.array(*[F.struct(F.lit(n).alias("band"), blocks[i].alias("x"), blocks[j].alias("y"))
                     for n, (i, j) in enumerate(combinations(range(radius + 2), 2))])
    banded = prints.select("print", F.explode(keys).alias("k")).select("print", "k.*")
    # A class alone under its key has no partner there. A large group is dealt in parts,
    # and each two parts meet in a task.
    shared = banded.groupBy("band", "x", "y").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP)
    cells = (banded.join(shared, ["band", "x", "y"])
             .withColumn("own", F.pmod(F.xxhash64("print"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select("band", "x", "y", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "print",
                     F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side")))
    by = ["band", "x", "y", "p", "q"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 7), np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero((np.diff(rows[:, :5], axis=0) != 0).any(1)) + 1
            prints = rows[:, 5].copy()
            i, j = _links_within(np.array([0, *new, len(rows)]), prints.view(np.uint64), rows[:, 6], radius)
            return pa.RecordBatch.from_arrays([pa.array(prints[i]), pa.array(prints[j])], ["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1).astype(np.int64)
            held = np.concatenate([held, rows])
            if not len(held):
                continue
            whole = np.flatnonzero((held[:, :5] != held[-1, :5]).any(1))
            if len(whole):  # all but the last group have ended
                yield found(held[:whole[-1] + 1])
                held = held[whole[-1] + 1:]
        if len(held):
            yield found(held)

    return cells.repartition(*by).sortWithinPartitions(*by).select(*by, "print", "side").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id): the fingerprint in 16 hex digits and the smallest
    key that is reachable over links of at most ``radius`` differing bits.

    Repeated rows stay; texts without words have fingerprint 0 and are linked like others.
    An empty table gives an empty result; other columns don't matter.
    """
    found = materialize(fingerprints(docs, shingle, key, text))
    classes = materialize(found.groupBy("print").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("n")))
    roots = connected(linked_prints(classes, radius))
    linked = classes.join(roots, classes["print"] == roots["node"])
    smallest = linked.groupBy("root").agg(F.min("least").alias("component"))
    joined = linked.select("print", "root").join(smallest, "root").select(F.col("print").alias("node"), "component")
    named = materialize(classes.join(joined, classes["print"] == joined["node"], "left")
                        .select("print", "n", F.coalesce("component", "least").alias("component")))
    return (look_up(found, named, "print", "n", F.xxhash64("key"))
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.col("component").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents with one left of each group of near-duplicates: the smallest doc_id."""
    first = (near_duplicates(docs).where(F.col("doc_id") == F.col("component_id"))
             .select(F.col("doc_id").alias("first_id")).distinct())
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")
