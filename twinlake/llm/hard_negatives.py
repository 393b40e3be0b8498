"""Hard negatives: for an anchor and a positive, the rows of other labels that score nearly
as high as the positive.

Scores are inner products, and only those from a threshold on matter. A row's weakest
dimensions are left out of the index where the norms of what is left out, by the
Cauchy-Schwarz inequality, can only make up a small part of the threshold. The rest is
accumulated; pairs go as soon as the norms of the dimensions still to come can't lift them
to the threshold. Thresholds start high and are lowered for those anchors only whose
windows of scores aren't full yet, so most anchors never meet most rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinlake.functions.runtime import materialize

SCALE = 256                # steps in which components are counted, so that scores are exact
ANCHORS_AT_ONCE = 16_384   # anchors that are sent to every executor at a time
BLOCK = 4096               # rows whose scores are held at a time
SLAB = 4                   # dimensions that are left out or added together
OMITTED = 1 / 3            # share of a threshold that left out dimensions may make up
#: Thresholds, as the way from a window's upper end to its lower one.
FOR_POSITIVES = (0.25, 0.325, 0.4, 0.5, 1.0)
FOR_NEGATIVES = (0.25, 1.0)


def _matrix(vectors: pa.Array, order: np.ndarray) -> np.ndarray:
    """The vectors as rows, dimensions in ``order``; a short one counts as 0 beyond its end."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes != len(order)).any():
        out = np.zeros((len(sizes), len(order)))
        out[np.arange(len(order)) < sizes[:, None]] = flat
        return out[:, order]
    return flat.reshape(-1, len(order))[:, order]


def _norms(x: np.ndarray) -> np.ndarray:
    """For each row, the norm of its first 0, SLAB, 2 * SLAB ... dimensions."""
    upto = np.minimum(np.arange(0, x.shape[1] + SLAB, SLAB), x.shape[1])
    return np.sqrt(np.concatenate([np.zeros((len(x), 1)), np.cumsum(x * x, axis=1)], axis=1)[:, upto])


def reach(anchors: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of every pair whose inner product is ``least[anchor]`` or more.
    Components are whole numbers, the first dimensions the weakest."""
    a_norms, x_norms = _norms(anchors), _norms(rows)
    # The most that left out dimensions can add, in thresholds, is this times the row's norm in them.
    worst = np.max(a_norms / np.maximum(least, 1e-300)[:, None], axis=0, initial=0)
    slabs = np.maximum((x_norms * worst <= OMITTED).sum(axis=1) - 1, 0)
    found = []
    for left_out in np.unique(slabs):
        mine = np.flatnonzero(slabs == left_out)
        first = min(left_out * SLAB, rows.shape[1])
        scores = anchors[:, first:] @ rows[mine, first:].T
        a, x = np.nonzero(scores + a_norms[:, left_out, None] * x_norms[mine, left_out] >= least[:, None] - 1e-3)
        score, x = scores[a, x], mine[x]
        for slab in range(left_out - 1, -1, -1):
            part = slice(slab * SLAB, (slab + 1) * SLAB)
            score = score + np.einsum("ij,ij->i", anchors[a, part], rows[x, part])
            alive = score + a_norms[a, slab] * x_norms[x, slab] >= least[a] - 1e-3
            a, x, score = a[alive], x[alive], score[alive]
        sure = score >= least[a]
        found.append((a[sure], x[sure], score[sure]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _first(k: int, group: np.ndarray, score: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, ties by smaller key."""
    order = np.lexsort((key, -score, group))
    start = np.flatnonzero(np.append(True, group[order][1:] != group[order][:-1])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return order[rank < k]


def _search(rows: DataFrame, asked: list, order: np.ndarray, k: int, same: bool) -> DataFrame:
    """(anchor, slot, id, score): for each window of ``asked`` the first ``k`` of each block."""
    anchors = pa.array([r["v"] for r in asked], pa.list_(pa.float64()))
    slots = max(len(r["windows"]) for r in asked)
    low, high = np.full((2, len(asked), slots), np.inf)
    names = np.zeros((len(asked), slots), np.int32)
    for i, r in enumerate(asked):
        for j, w in enumerate(r["windows"]):
            names[i, j], low[i, j], high[i, j] = w["slot"], w["least"], w["high"]
    sent = rows.sparkSession.sparkContext.broadcast((
        np.array([r["anchor"] for r in asked]), np.array([r["label"] for r in asked]), _matrix(anchors, order), names, low, high))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, labels, vectors, names, low, high = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                ids, of = [part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label")]
                x = _matrix(part.column("v"), order)
                for start in range(0, len(keys), 512):
                    some = slice(start, start + 512)
                    a, row, score = reach(vectors[some], low[some].min(axis=1), x)
                    a = a + start
                    fits = ((labels[a] == of[row]) == same) & (keys[a] != ids[row])
                    a, row, score = a[fits], row[fits], score[fits]
                    for j in range(low.shape[1]):
                        within = np.flatnonzero((low[a, j] <= score) & (score <= high[a, j]))
                        best = within[_first(k, a[within], score[within], ids[row[within]])]
                        yield pa.RecordBatch.from_arrays([pa.array(keys[a[best]]), pa.array(names[a[best], j]), pa.array(ids[row[best]]),
                                                          pa.array(score[best].astype(np.int64))], ["anchor", "slot", "id", "score"])

    return rows.select("id", "label", "v").mapInArrow(work, "anchor long, slot int, id long, score long")


def fill(rows: DataFrame, anchors: DataFrame, windows: DataFrame, order: np.ndarray, k: int, same: bool,
         thresholds: Sequence[float]) -> DataFrame:
    """(anchor, slot, id, score, rank): the first ``k`` rows of each window by score, ties by
    smaller id. ``windows`` has (anchor, slot, low, high), both ends inclusive; ``same`` says
    whether rows must have the anchor's label or another one."""
    batches = -(-windows.select("anchor").distinct().count() // ANCHORS_AT_ONCE)
    first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    done = rows.sparkSession.createDataFrame([], "anchor long, slot int, id long, score long, rank int")
    for threshold in thresholds:
        asked = (windows.withColumn("least", F.ceil(F.col("high") - threshold * (F.col("high") - F.col("low"))))
                 .withColumn("least", F.col("low") if threshold == 1 else F.greatest("least", "low")))
        grouped = (asked.groupBy("anchor").agg(F.collect_list(F.struct("slot", "least", "high")).alias("windows"))
                   .join(anchors, "anchor"))
        found = None
        for batch in range(batches):
            some = grouped.where(F.pmod(F.xxhash64("anchor"), F.lit(batches)) == batch).collect()
            if some:
                hits = _search(rows, some, order, k, same)
                found = hits if found is None else found.union(hits)
        if found is None:
            break
        best = materialize(found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))
        full = (asked.join(best.groupBy("anchor", "slot").count(), ["anchor", "slot"], "left")
                .where((F.coalesce("count", F.lit(0)) == k) | (F.col("least") <= F.col("low"))).select("anchor", "slot"))
        done = done.union(best.join(full, ["anchor", "slot"], "left_semi"))
        windows = materialize(windows.join(full, ["anchor", "slot"], "left_anti"))
    return done


def _strengths(rows: DataFrame) -> tuple[np.ndarray, float]:
    """The dimensions from the weakest to the strongest, and the greatest norm of a row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v")
            sizes = pc.list_value_length(v).to_numpy(zero_copy_only=False)
            squares = pc.list_flatten(v).to_numpy(zero_copy_only=False) ** 2
            of, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(squares)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            sums = np.bincount(at, squares)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(-1, len(sums)), pa.int32()),
                 pa.array(np.append(np.bincount(of, squares, 1).max(), sums))], ["dimension", "square"])

    found = (rows.select("v").mapInArrow(work, "dimension int, square double").groupBy("dimension")
             .agg(F.sum("square").alias("total"), F.max("square").alias("most")).collect())
    total = {r["dimension"]: r["total"] for r in found if r["dimension"] >= 0}
    return (np.array(sorted(total, key=lambda d: (total[d], d)), np.int64),
            max((r["most"] for r in found if r["dimension"] == -1), default=0.0) ** 0.5)


def mine(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Each row for which ``anchor`` holds is compared with all rows. Its positives are the
    first ``positives`` other rows of its label, the negatives of a positive the first
    ``negatives`` rows of other labels whose score is between ``least_percent`` per cent of
    the positive's and the positive's; higher scores come first, ties by smaller key. A
    score is the inner product of the components in steps of 1 / SCALE, rounded down.

    ``key`` and ``label`` are whole numbers. Rows without a key, label or vector, or with a
    component that is NULL or not finite, take no part, and a short vector counts as 0 beyond
    its end. Rows with equal vectors are compared each; keys must be unique. An empty
    table gives an empty result; other columns don't matter.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    chosen = vectors.select(vectors[key].cast("long").alias("id"), vectors[label].cast("long").alias("label"),
                            vectors[vector].cast("array<double>").alias("v"), F.coalesce(anchor, F.lit(False)).alias("is_anchor"))
    rows = (chosen.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & F.forall("v", usable))
            .withColumn("v", F.transform("v", lambda x: F.floor(x * SCALE).cast("double"))))
    anchors = rows.where("is_anchor").select(F.col("id").alias("anchor"), "label", "v")
    order, longest = _strengths(rows)
    # No score is beyond the product of both norms.
    bound = F.ceil(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)) * longest) + 1
    everything = anchors.select("anchor", F.lit(0).alias("slot"), (-bound).alias("low"), bound.alias("high"))
    near = materialize(fill(rows, anchors, everything, order, positives, True, FOR_POSITIVES))
    windows = near.where("score >= 0").select(
        "anchor", F.col("rank").alias("slot"), F.ceil(F.col("score") * least_percent / 100).alias("low"), F.col("score").alias("high"))
    hard = fill(rows, anchors, windows, order, negatives, False, FOR_NEGATIVES)
    of = near.select(F.col("anchor").alias("anchor_id"), F.col("rank").alias("of"), F.col("id").alias("positive_id"),
                     F.col("score").alias("positive_score"))
    return (hard.join(of, (F.col("anchor") == F.col("anchor_id")) & (F.col("slot") == F.col("of")))
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
