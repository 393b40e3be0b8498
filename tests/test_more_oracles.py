"""Scan, correlation and scoring jobs against their DuckDB statements at sf0.01."""

import pytest

from tests.support import assert_match, duck_rows, spark_rows
from twinlake.plans import comparison, datasets, modelling
from twinlake.plans.sql import duckdb_statement

CASES = [
    ("scan_table", datasets.scan_table, None, 1e-12),
    ("correlation_matrix", comparison.correlation_matrix, ["column_a", "column_b"], 1e-9),
    ("classification_metrics", modelling.classification_metrics, ["metric"], 1e-12),
    ("confusion_matrix", modelling.confusion_matrix, ["actual", "predicted"], 0),
    ("regression_metrics", modelling.regression_metrics, ["metric"], 1e-9),
]


@pytest.mark.parametrize("name,job,key,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, sf001, name, job, key, tol):
    actual = spark_rows(job(spark, sf001))
    expected = duck_rows(sf001, duckdb_statement(name))
    assert_match(actual, expected, key=key, rel=tol, abs_=tol)
