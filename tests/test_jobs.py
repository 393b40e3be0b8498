"""Invariants of the generator, the trees, the stores and the streams at sf0.01."""

import pytest

from twinlake.operators import compare as C
from twinlake.operators import synth as S
from twinlake.plans import modelling, profiling


def test_sample_rows_laws_and_repeatability(spark, sf001):
    real = spark.read.parquet(f"{sf001}/patients.parquet")
    model = S.fit_model(real)
    a = S.sample_rows(model, 4000, seed=5)
    b = S.sample_rows(model, 4000, seed=5, rows_per_partition=700)
    assert a.count() == 4000
    assert a.exceptAll(b).count() == 0
    ks = {r["column_name"]: r["ks_statistic"] for r in C.cdf_distance(real.drop("tags"), a).collect()}
    cont = set(model.continuous)
    assert all(ks[c] <= 0.05 for c in cont)


def test_tree_laws(spark, sf001):
    clf = modelling.fit_classifier(spark, sf001).first()
    assert clf["depth"] <= 5 and clf["leaves"] <= 32 and clf["train_accuracy"] >= 0.9
    imps = modelling.feature_importances(spark, sf001).collect()
    assert sum(r["importance"] for r in imps) == pytest.approx(1.0)
    assert max(imps, key=lambda r: r["importance"])["feature"] == "y"


def test_profile_stream_survives_restart(spark, sf001, scratch):
    src = f"{scratch}/claims_parts"
    claims = spark.read.parquet(f"{sf001}/claims.parquet")
    parts = claims.randomSplit([0.3, 0.3, 0.4], seed=1)
    parts[0].write.mode("overwrite").parquet(f"{src}/p0")
    from twinlake.streaming import profile_stream as PS
    out, ckpt = f"{scratch}/ps_out", f"{scratch}/ps_ckpt"
    PS.run(spark, f"{src}/p0", None, claims.schema, "claims", out, ckpt)
    # Later files arrive; the restarted query resumes from its checkpoint.
    for p in parts[1:]:
        p.write.mode("append").parquet(f"{src}/p0")
    got = PS.run(spark, f"{src}/p0", None, claims.schema, "claims", out, ckpt)
    want = profiling.profile_table(spark, sf001, "claims")
    a = {r["column_name"]: r.asDict() for r in got.collect()}
    b = {r["column_name"]: r.asDict() for r in want.collect()}
    assert a.keys() == b.keys()
    for c in a:
        for k, v in b[c].items():
            if isinstance(v, float):
                assert a[c][k] == pytest.approx(v, rel=1e-9, nan_ok=True), (c, k)
            else:
                assert a[c][k] == v, (c, k)
