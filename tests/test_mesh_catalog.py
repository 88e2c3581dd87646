"""Mesh-table and product-catalog queries against reference SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from stormnest.functions.values import PARENT_MESH_ID
from stormnest.operators import catalog
from stormnest.sources.tables import Tables

ELEMENT = ["mesh_id", "location", "element_id"]


def _readiness(t):
    audit = catalog.audit_products(t.storm_cases, t.product_files)
    return catalog.readiness(t.storm_cases, audit, catalog.audit_summary(audit))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_listed_expected_products_resolve(spark, request, folder):
    """Every expected product whose exact path is listed is among the candidates of its key."""
    t = Tables(spark, request.getfixturevalue(folder))
    names = catalog.product_names(t.storm_cases)
    listed = names.join(t.product_files.select("path"), on="path", how="left_semi")
    res = catalog.resolve_unique(t.storm_cases, t.product_files)
    key = ["case_id", "segment", "domain", "kind", "ts"]
    expected = res.filter(F.col("run").isNull())
    cond = [listed[k].eqNullSafe(expected[k]) for k in key]
    joined = listed.join(expected, on=cond, how="left").select(listed["kind"], "path", "status", "candidates")
    rows = joined.collect()
    assert rows and {r.kind for r in rows} >= {"bc", "ic", "grid"}
    for r in rows:
        assert r.status in (0, 2) and r.path in r.candidates, r
