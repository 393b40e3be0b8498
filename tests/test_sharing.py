"""Links between tables, linked copies, releases and imports, on small invented tables."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinlake.operators import profile as P
from twinlake.operators import synth as S
from twinlake.operators.links import find_links
from twinlake.operators.release import disclosure_risk, with_reason
from twinlake.plans import profiling
from twinlake.sources.imports import import_dataset
from twinlake.sources.text import convert_to_schema, write_csv


def test_links_are_those_of_all_pairs_of_columns(spark):
    tables = {
        "person": ("id long, code string, x double", [(1, "a", math.nan), (1, "a", math.nan), (2, "b ", 0.5), (3, " ", 1.0), (4, None, 1.0)]),
        "visit": ("visit_id int, person short, code string, one long",
                  [(10, 1, "a", 7), (11, 1, "a", 7), (12, 9, "b", 7), (13, 2, "b ", 7), (14, 3, "", 7), (15, None, None, 7)]),
        "nulls": ("a long, b long, id string", [(None, 1, "1"), (1, None, "2")]),
        "empty": ("id long", []),
    }
    expected = set()
    columns = {}
    for name, (schema, rows) in tables.items():
        for i, field in enumerate(schema.split(", ")):
            column, kind = field.split()
            if kind in ("double",):
                continue
            cells = [(repr(r), r[i]) for r in rows if r[i] is not None and str(r[i]).strip(" ")]
            columns[name, column] = cells, all(len({r for r, w in cells if w == v}) == 1 for _, v in cells)
    for (child, (cells, _)), (key, (keys, is_key)) in itertools.product(columns.items(), columns.items()):
        values, known = {v for _, v in cells}, {v for _, v in keys}
        if child[0] != key[0] and is_key and values and len(values & known) >= 0.5 * len(values):
            expected.add((*child, *key, len(values), len(values & known), sum(v not in known for _, v in cells)))
    found = find_links({n: spark.createDataFrame(rows, schema) for n, (schema, rows) in tables.items()}, min_share=0.5)
    assert {tuple(r)[:-1] for r in found.collect()} == expected
    assert ("visit", "person", "person", "id", 4, 3, 1) in expected and ("visit", "code", "person", "code", 3, 2, 1) in expected


def test_linked_copies_keep_the_number_of_children(spark):
    parents = spark.range(600).select(F.col("id").alias("pid")).union(spark.range(5))
    children = (parents.distinct().select("pid", F.explode(F.sequence(F.lit(1), F.col("pid") % 4)).alias("k")).where("k <= pid % 4 and pid % 4 > 0")
                .select((F.col("pid") * 10 + F.col("k")).alias("cid"), F.when(F.col("pid") % 20 != 1, F.col("pid")).alias("pid"),
                        (F.col("pid") * 1.5).alias("amount"), F.concat(F.lit("s"), F.col("k")).alias("status")))
    new = spark.range(5000, 5900).select(F.col("id").alias("pid"))
    made = S.sample_linked(parents, "pid", children, "cid", "pid", new, seed=3)
    rows = made.collect()
    assert made.columns == children.columns and len({r.cid for r in rows}) == len(rows)
    assert not {r.cid for r in rows} & {r.cid for r in children.select("cid").collect()}
    per_parent = Counter(r.pid for r in rows)
    orphans = per_parent.pop(None)
    assert set(per_parent) <= set(range(5000, 5900))
    real = Counter(r.pid for r in children.where("pid is not null").collect())
    shares = [Counter(c.get(i, 0) for i in ids) for c, ids in ((real, range(600)), (per_parent, range(5000, 5900)))]
    assert max(shares[1]) <= max(shares[0]) == 3
    below = [[sum(n for k, n in s.items() if k <= at) / sum(s.values()) for at in range(4)] for s in shares]
    assert max(abs(a - b) for a, b in zip(*below)) <= 0.02 + 2 / math.sqrt(900)
    assert abs(orphans / len(rows) - children.where("pid is null").count() / children.count()) < 0.01
    again = S.sample_linked(parents.repartition(5), "pid", children.repartition(3), "cid", "pid", new.repartition(7), seed=3)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


REAL = "id long, age long, score double, tags array<string>, band string"


def test_a_released_copy_has_no_row_of_a_real_person(spark):
    real = spark.createDataFrame([(1, 30, math.nan, ["a"], "low"), (2, None, 0.1, [], None), (3, 40, 1.0, None, "high")], REAL)
    text = [("9", "30", "NaN", "[]", "low"), ("9", None, "0.1", None, None), ("3", "40", "1.0", "x", "High"), ("4", "40", "1.0", "x", "High"),
            ("4", "40", "1.0", "x", "High"), ("5", "n/a", "1.0", "x", "high")]
    copy = spark.createDataFrame(text, "id string, age string, score string, tags string, band string")
    judged = with_reason(convert_to_schema(copy, real.schema), real, ignore=("id",))
    assert Counter(r.reason for r in judged.collect()) == {"real_copy": 2, None: 3, "not_converted": 1}
    released = judged.where("reason is null").drop("reason")
    assert released.count() == 3 and with_reason(released, real, ignore=("id",)).where("reason is not null").count() == 0


def test_guesses_from_a_copy(spark):
    real = [(1, 30, 1.0, None, "low"), (1, 30, 1.0, None, "low"), (2, 30, 1.0, None, "high"), (3, 50, 1.0, None, "low"), (4, 60, 1.0, None, "mid"),
            (5, 70, 1.0, None, " "), (6, None, 1.0, None, "low")]
    copy = [(1, 30, 0.0, None, "low"), (1, 30, 0.0, None, "high"), (2, 50, 0.0, None, "high"), (3, 99, 0.0, None, "high")]
    found = disclosure_risk(spark.createDataFrame(real, REAL), spark.createDataFrame(copy, REAL), ["age"], "band", "id")
    # The copy's secrets for age 30 tie, so the guess is "high"; so is the most frequent one.
    assert dict(found.collect()) == {"persons": 4, "matched": 3, "guessed_right": 1, "baseline_right": 1, "advantage": 0,
                                     "unique_persons": 2, "singled_out": 1}
    none = dict(disclosure_risk(spark.createDataFrame(real, REAL), spark.createDataFrame([], REAL), ["age"], "band", "id").collect())
    assert none["matched"] == 0 and none["advantage"] is None and none["persons"] == 4


def test_rows_that_do_not_fit_are_set_aside(spark, scratch):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("amount", T.DoubleType()),
                           T.StructField("at", T.TimestampType())])
    lines = ['{"n":1,"name":"a","amount":2,"at":"2024-01-01T00:00:00Z"}', '{"n":null,"extra":[1]}', "{}", '{"n":"1"}', '{"n":1.5}', '{"n":99999999999}',
             '{"name":5}', '{"amount":"2"}', '{"amount":2.5e3}', '{"at":"2024-02-30T00:00:00Z"}', '{"at":"2024-02-03"}', "[1]", '{"n":1', "", "7"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/in/lines")
    assert import_dataset(spark, f"{scratch}/in/lines", "jsonl", schema, "imported", "lines", f"{scratch}/w") == (15, 4, 11, "loaded")
    rows = {tuple(r)[:3] for r in spark.table("imported.lines").collect()}
    assert rows == {(1, "a", 2.0), (None, None, None), (None, None, 2500.0)} and spark.table("imported.lines").schema == schema
    assert {r.value for r in spark.table("imported_rejected.lines").collect()} >= {"", "7", '{"n":1'}

    write_csv(spark.createDataFrame([("1", "a", "x"), ("2", None, "3.5"), (None, "", None)], "n string, name string, amount string"), f"{scratch}/in/table")
    with open(f"{scratch}/in/more.csv", "w") as f:
        f.write('"n","name","amount"\n"1","cut"\n"2","ok","1.0"\n"3","too","2.0","many"\n')
    csv = T.StructType(schema.fields[:3])
    assert import_dataset(spark, f"{scratch}/in/table", "csv", csv, "imported", "rows", f"{scratch}/w") == (3, 2, 1, "loaded")
    assert {tuple(r) for r in spark.table("imported.rows").collect()} == {(2, None, 3.5), (None, "", None)}
    assert import_dataset(spark, f"{scratch}/in/more.csv", "csv", csv, "imported", "rows", f"{scratch}/w") == (3, 1, 2, "loaded")
    assert [tuple(r) for r in spark.table("imported.rows").collect()] == [(2, "ok", 1.0)]

    spark.createDataFrame([(1, "a"), (1 << 40, "b")], "n long, name string").write.parquet(f"{scratch}/in/parquet")
    assert import_dataset(spark, f"{scratch}/in/parquet", "parquet", csv, "imported", "wide", f"{scratch}/w") == (2, 1, 1, "loaded")
    assert import_dataset(spark, f"{scratch}/in/none", "parquet", csv, "imported", "none", f"{scratch}/w") == (0, 0, 0, "missing_source")


def test_a_database_is_profiled_as_it_stands(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS as_it_stands")
    for name, rows in (("visits", 4), ("nothing", 0)):
        spark.range(rows).select("id", F.lit("x").alias("t")).write.mode("overwrite").saveAsTable(f"as_it_stands.{name}")
    spark.sql("CREATE OR REPLACE VIEW as_it_stands.seen AS SELECT 1 AS one")
    spark.range(3).createOrReplaceTempView("visits")
    found = profiling.profile_database(spark, "as_it_stands", f"{scratch}/profiles")
    assert {(r.table_name, r.column_name, r.row_count) for r in found.collect()} == {
        ("visits", "id", 4), ("visits", "t", 4), ("nothing", "id", 0), ("nothing", "t", 0)}
    spark.sql("DROP TABLE as_it_stands.nothing")
    assert {r.table_name for r in profiling.profile_database(spark, "as_it_stands", f"{scratch}/profiles").collect()} == {"visits"}
    spark.catalog.dropTempView("visits")
    spark.sql("DROP DATABASE as_it_stands CASCADE")


@pytest.mark.parametrize("value, rows", [(0.1, 6), (2.7, 3)])
def test_equal_values_have_no_skewness(spark, value, rows):
    df = spark.range(rows).select(F.lit(value).alias("x"))
    r = P.profile_table(df, "t").first()
    assert (r.mean, r.stddev, r.skewness, r.kurtosis) == (value, 0.0, None, None)
