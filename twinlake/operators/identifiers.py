"""Which few columns together single out most rows of a table.

Rows that are equal in a set of columns are equal in each of its columns. So rows are dealt to
tasks by one column, and a task counts all sets with that column by itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinlake.functions.kinds import is_fractional, kind_of, quoted
from twinlake.functions.runtime import materialize

SETS_AT_ONCE = 48          # grouping sets of one statement; each row is counted once for each
LONG_TEXT = 64
TASK_ROWS = 100_000        # rows that a task gets on average
GROUP_ROWS = 1_000_000     # rows are dealt by a column if every value of it has fewer


def _short(df: DataFrame, name: str) -> Column:
    """Long texts as their hash, which is longer than any text kept as it is. Numbers that
    are equal get the same bits."""
    c, dtype = quoted(name), df.schema[name].dataType
    if is_fractional(dtype):
        return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0)).cast(dtype)
    if kind_of(dtype) != "string":
        return c
    return F.when(F.length(c) > LONG_TEXT, F.concat(F.lit("#"), F.sha2(c, 256))).otherwise(c)


def _count_keys(codes: list[np.ndarray]) -> tuple[int, int]:
    """(different combinations, combinations that occur once) of columns of codes from 0 on."""
    key, size = codes[0], int(codes[0].max()) + 1
    for c in codes[1:]:
        width = int(c.max()) + 1
        if size * width >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
            size = int(key.max()) + 1
        key, size = key * width + c, size * width
    key = np.sort(key)
    edge = np.concatenate([[True], key[1:] != key[:-1], [True]])
    return int(edge[1:].sum()), int((edge[1:] & edge[:-1]).sum())


def _count_dealt(coded: DataFrame, lead: int, sets: list[tuple[int, ...]], tasks: int) -> DataFrame:
    """(at, groups, alone) of ``sets``, which all have the column ``lead``; ``at`` numbers them."""
    used = sorted({i for s in sets for i in s})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [b for b in batches if b.num_rows]
        if kept:
            table = pa.Table.from_batches(kept)
            codes = {}
            for i in used:
                column = table.column(f"c{i}").combine_chunks()
                column = column if isinstance(column, pa.Array) else column.chunk(0)
                codes[i] = column.dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64) + 1
            found = [_count_keys([codes[i] for i in s]) for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sets)), pa.int64()), *[pa.array(c, pa.int64()) for c in zip(*found)]],
                                             ["at", "groups", "alone"])

    return coded.select(*[f"c{i}" for i in used]).repartition(tasks, f"c{lead}").mapInArrow(count, "at long, groups long, alone long")


def _count_all(coded: DataFrame, total: int, sets: list[tuple[int, ...]], largest: dict[int, int]) -> dict[tuple[int, ...], tuple[int, int]]:
    """(different combinations of values, rows alone with theirs) of each set of columns.
    ``largest`` has the rows of each column's commonest value; sets whose columns all have too
    common a value are counted by shuffled groups."""
    dealt, rest = defaultdict(list), []
    for s in sets:
        lead = min(s, key=lambda i: (largest[i], i))
        (dealt[lead] if largest[lead] < GROUP_ROWS else rest).append(s)
    found = {s: counts[:2] for s, counts in _count_sets(coded, rest).items()}
    if dealt:
        counted = reduce(DataFrame.union, [_count_dealt(coded, lead, mine, -(-total // TASK_ROWS)).select(F.lit(lead).alias("lead"), "*")
                                           for lead, mine in dealt.items()])
        for r in counted.groupBy("lead", "at").agg(F.sum("groups").alias("groups"), F.sum("alone").alias("alone")).collect():
            found[dealt[r["lead"]][r["at"]]] = r["groups"], r["alone"]
    return found


def _count_sets(coded: DataFrame, sets: list[tuple[int, ...]]) -> dict[tuple[int, ...], tuple[int, int, int]]:
    """(different combinations of values, rows alone with theirs, rows of the commonest) of each
    set of columns."""
    found = {}
    for at in range(0, len(sets), SETS_AT_ONCE):
        part = sets[at:at + SETS_AT_ONCE]
        used = sorted({i for s in part for i in s})
        # grouping_id has a bit for each column, the first highest, set where the column is left out.
        number = {sum(1 << (len(used) - 1 - p) for p, i in enumerate(used) if i not in s): s for s in part}
        groups = coded.groupingSets([[f"c{i}" for i in s] for s in part], *[f"c{i}" for i in used]).agg(
            F.grouping_id().alias("left_out"), F.count(F.lit(1)).alias("rows"))
        for r in groups.groupBy("left_out").agg(F.count(F.lit(1)).alias("groups"), F.count_if(F.col("rows") == 1).alias("alone"),
                                             F.max("rows").alias("most")).collect():
            found[number[r["left_out"]]] = r["groups"], r["alone"], r["most"]
    return found


def identifying_sets(people: DataFrame, columns: Sequence[str], max_size: int = 3, min_share: float = 0.5) -> DataFrame:
    """(column_set, set_size, singled_out, share): the smallest sets of up to ``max_size``
    columns by whose values at least ``min_share`` of the rows differ from all others. NULL
    equals NULL, NaN equals NaN, and text is compared exactly. An empty table has none.

    Sets grow column by column. A set that singles out enough rows isn't extended, and one
    that can't have enough combinations of values isn't counted.
    """
    coded = materialize(people.select(*[_short(people, c).alias(f"c{i}") for i, c in enumerate(columns)]))
    total = coded.count()
    made, found = [], []
    most: dict[tuple[int, ...], int] = {}      # combinations of values, or a bound of their number
    singles = _count_sets(coded, [(i,) for i in range(len(columns))]) if total else {}
    largest = {s[0]: counts[2] for s, counts in singles.items()}
    for size in range(1, max_size + 1 if total else 0):
        wanted = []
        for s in combinations(range(len(columns)), size):
            if any(set(f) <= set(s) for f in found):
                continue
            if size > 1:
                most[s] = min(most[s[:i] + s[i + 1:]] * most[s[i],] for i in range(size))
            if size == 1 or most[s] >= min_share * total:
                wanted.append(s)
        for s, (groups, alone) in (_count_all(coded, total, wanted, largest) if size > 1 else {s: c[:2] for s, c in singles.items()}).items():
            most[s] = groups
            if alone / total >= min_share:
                found.append(s)
                made.append((", ".join(columns[i] for i in s), size, alone, alone / total))
    return people.sparkSession.createDataFrame(made, "column_set string, set_size int, singled_out long, share double")
