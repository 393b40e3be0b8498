"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinlake.functions.runtime import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every number in ``links`` (a, b): the smallest number reachable.

    Each round takes the smallest root among a node's neighbours and then the root of
    that root, so the rounds grow with the logarithm of a component's width. All steps
    are joins and minima that Spark combines before it shuffles; only the count of
    changes reaches the driver.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                        .select("node", F.least("node", "m").alias("root")))
    while True:
        seen = roots.select(F.col("node").alias("b"), F.col("root").alias("near"))
        nearest = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = roots.join(nearest, "node").select("node", "root", F.least("root", "near").alias("low"))
        jump = roots.select(F.col("node").alias("low"), F.col("root").alias("next"))
        moved = materialize(lower.join(jump, "low").select("node", F.col("root").alias("was"), F.least("low", "next").alias("root")))
        roots = moved.select("node", "root")
        if not moved.where("was <> root").limit(1).count():
            return roots


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same within arrays: for each of n places the smallest place it is linked to
    through pairs (a[i], b[i])."""
    root = np.arange(n)
    while len(a):
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    return root
