"""Masking, recognising and erasing people, on small invented tables. All names are made up."""

import datetime as dt
import hashlib
import hmac
import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from twinlake.operators import identifiers
from twinlake.operators.identifiers import identifying_sets
from twinlake.operators.masking import keyed_hash, mask_people
from twinlake.plans import sharing

CLAIM = "claim_id long, patient_id long, member_name string, member_email string, notes string"
PATIENT = "record_id long, age long, score double, band string, tags array<string>, notes string"
SNAPSHOT = "record_id long, snapshot_on date, age long"


def write(spark, folder, tables):
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_the_keyed_hash_is_hmac(spark):
    found = spark.createDataFrame([("Zoë",), (None,)], "t string").select(keyed_hash(F.col("t"), "s", "name")).collect()
    key = hmac.digest(b"s", b"name", "sha256")
    assert [r[0] for r in found] == [hmac.new(key, "Zoë".encode(), hashlib.sha256).hexdigest(), None]


def test_numbers_are_masked_one_to_one(spark):
    numbers = [0, 1, 2, -1, (1 << 31) - 1, 1 << 31, (1 << 62) - 1, 1 << 62, (1 << 63) - 1, -(1 << 63), None, *range(1000, 3000)]
    df = spark.createDataFrame([(n, n) for n in numbers], "n long, masked long")
    one, again, other = (dict(map(tuple, mask_people(d, s, numbers=("masked",)).collect()))
                         for d, s in ((df, "a"), (df.repartition(5).where("n is null or n >= 0"), "a"), (df, "b")))
    assert one.pop(None) is None and len(set(one.values())) == len(one)
    assert all((v < 0) == (n >= 0) for n, v in one.items())
    assert all(one[n] == v for n, v in again.items() if n is not None)
    assert not any(one[n] == other[n] for n in one)


def test_masked_tables_still_join(spark, scratch):
    claims = [(1, 7, "Ann Lee", "a@x.org", "saw Ann"), (1, 7, "Ann Lee", "a@x.org", "saw Ann"), (2, 7, "ANN LEE", None, None),
              (3, None, "Bo", "", None), (4, 8, "Bo", "b@x.org", None)]
    write(spark, f"{scratch}/mask", {
        "patients": (PATIENT, [(7, 30, 0.1, "low", ["x"], "Ann"), (8, 31, 0.1, "low", [], None)]),
        "patient_snapshots": (SNAPSHOT, [(7, dt.date(2024, 1, 1), 30)]), "claims": (CLAIM, claims)})
    made = sharing.mask_database(spark, f"{scratch}/mask", secret="s", out=f"{scratch}/masked")
    rows = made.collect()
    assert Counter(r.claim_id for r in rows) == Counter(c[0] for c in claims) and made.columns == [c.split()[0] for c in CLAIM.split(", ")]
    by_claim = {r.claim_id: r for r in rows}
    assert by_claim[3].patient_id is None and by_claim[2].member_email is None and all(r.notes is None for r in rows)
    assert len({r.member_name for r in rows}) == 3 and by_claim[3].member_name == by_claim[4].member_name
    assert all(r.member_email is None or [bool(x) for x in r.member_email.split("@")] == [True, True] for r in rows)
    patients = spark.read.parquet(f"{scratch}/masked/patients.parquet")
    assert made.join(patients, made.patient_id == patients.record_id).count() == 4
    assert {(r.age, tuple(r.tags), r.notes) for r in patients.collect()} == {(30, ("x",), None), (31, (), None)}
    assert {r.record_id for r in spark.read.parquet(f"{scratch}/masked/patient_snapshots.parquet").collect()} == {by_claim[1].patient_id}
    with pytest.raises(ValueError):
        mask_people(made, "", names=("member_name",))


@pytest.mark.parametrize("share", [0.3, 0.5, 0.9])
def test_identifying_sets_are_those_of_brute_force(spark, share, monkeypatch):
    monkeypatch.setattr("twinlake.operators.identifiers.SETS_AT_ONCE", 4)
    long = "x" * 80
    rows = [(i % 7, [math.nan, None, 0.5, 1.5][i * i % 4], ["a", "a ", None, "", long, long + "y"][i * 5 % 11 % 6], i * i * 7 % 31, i // 20 == 1)
            for i in range(40)]
    columns = ["a", "b.c", "d", "e", "f"]
    expected, found = {}, []
    for size in (1, 2, 3):
        for s in itertools.combinations(range(5), size):
            if not any(set(f) <= set(s) for f in found):
                alone = sum(n == 1 for n in Counter(tuple(repr(r[i]) for i in s) for r in rows).values())
                if alone / 40 >= share:
                    expected[", ".join(columns[i] for i in s)] = (size, alone, alone / 40)
        found = [tuple(columns.index(c) for c in e.split(", ")) for e in expected]
    df = spark.createDataFrame(rows, "a int, `b.c` double, d string, e long, f boolean")
    assert {r[0]: tuple(r)[1:] for r in identifying_sets(df, columns, min_share=share).collect()} == expected
    assert expected or share == 0.9
    assert not identifying_sets(df.limit(0), columns).count()


def test_sets_are_counted_where_their_rows_lie(spark, monkeypatch):
    rows = [(i % 50, i * i % 47, i * 7 % 41, None if i % 3 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "a long, b long, c long, d long")
    whole = []
    monkeypatch.setattr(identifiers, "_count_sets", lambda coded, sets, f=identifiers._count_sets: (whole.extend(s for s in sets if len(s) > 1), f(coded, sets))[1])
    monkeypatch.setattr(identifiers, "TASK_ROWS", 40)
    found = {tuple(r) for r in identifying_sets(df, df.columns, min_share=0.3).collect()}
    assert found and not whole                        # no row is copied for each larger set
    monkeypatch.setattr(identifiers, "GROUP_ROWS", 8)
    assert {tuple(r) for r in identifying_sets(df, df.columns, min_share=0.3).collect()} == found
    assert whole and all(0 not in s for s in whole)   # only sets in which every column has a common value


def test_people_who_left_are_erased_everywhere(spark, scratch):
    old, new = dt.date(2024, 1, 1), dt.date(2024, 6, 1)
    text = ", ".join(f"{c.split()[0]} string" for c in PATIENT.split(", "))
    write(spark, f"{scratch}/people", {
        "patient_snapshots": (SNAPSHOT, [(1, old, 30), (1, old, 30), (1, new, 30), (2, old, 40), (2, old, 40), (3, new, 50), (9, old, 1)]),
        "patients": (PATIENT, [(1, 30, 0.5, "low", [], None), (2, 40, math.nan, "low", ["x"], None), (2, 40, math.nan, "low", ["x"], None)]),
        "claims": (CLAIM, [(10, 1, "A", None, None), (12, 2, "B", None, None), (12, 2, "B", None, None), (13, None, "C", None, None)]),
        "claim_feed": ("feed_id long, payload string", [
            (1, '{"claim_id": 12, "status": "paid"}'), (2, '{"claim_id" :12'), (3, '{"claim_id": 123}'), (4, '{"claim_id": 12.5}'),
            (5, '{"claim_id": "12"}'), (6, None), (7, '{"seq": 12}'), (8, '{"claim_id": 99999999999999999999}'), (9, '{"claim_id": 10}')]),
        "patients_synth": (text, [("2.0", "1", "1", "x", None, None), ("5", "40", "NaN", "low", "[]", None), ("5", "40.0", "nan", "low", None, None),
                                  ("5", "40", "NaN", "Low", None, None), ("1", "30", "0.5", "low", None, None), ("n/a", "7 ", None, None, None, None)])})
    found = sharing.erase_patients(spark, f"{scratch}/people", out=f"{scratch}/left")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "patient_snapshots": (7, 3, 4), "patients": (3, 2, 1), "claims": (4, 2, 2), "claim_feed": (9, 2, 7), "patients_synth": (6, 3, 3)}
    kept = spark.read.parquet(f"{scratch}/left/patients_synth.parquet")
    assert {tuple(r)[:2] for r in kept.collect()} == {("5", "40"), ("1", "30"), ("n/a", "7 ")} and kept.columns == [c.split()[0] for c in text.split(", ")]
    assert {r.rows_erased for r in sharing.erase_patients(spark, f"{scratch}/left").collect()} == {0}
