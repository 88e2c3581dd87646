"""Comparison of run variants against reference SQL."""

from __future__ import annotations

import pytest

from sqlref import assert_same, run_sql
from stormnest.operators.variants import compare_variants
from stormnest.operators.variants_sql import COMPARE_VARIANTS
from stormnest.sources.tables import Tables

KEY = ["case_a", "case_b", "segment_a", "segment_b", "domain", "ts", "variable", "level"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    t = Tables(spark, path)
    expected = run_sql(path, COMPARE_VARIANTS)
    assert len(expected) and (expected.cells > 0).any()
    assert_same(compare_variants(t.grid_values, t.mesh_cells, t.storm_cases, t.variable_attrs), expected, KEY)
