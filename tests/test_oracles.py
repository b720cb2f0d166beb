"""Every query that has reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

import oracle
from fieldwork.plans import cover, ingest, land_change, raster, similarity, streaming

MODULES = [cover, similarity, ingest, land_change, raster, streaming]
NAMES = sorted(f[: -len(".sql")] for f in os.listdir(oracle.SQL_DIR) if f.endswith(".sql"))


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def con(small):
    return oracle.duck(small)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small, con, name):
    oracle.assert_same(_query(name)(spark, small), con, oracle.sql_text(name))


def test_every_sql_file_has_a_query():
    for name in NAMES:
        assert callable(_query(name))
