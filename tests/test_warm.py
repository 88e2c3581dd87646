"""Warm-start queries against reference SQL, plus the worked ramp of the blend weights."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from stormnest.operators import blend, fields
from stormnest.sources.tables import SCHEMAS, Tables

NEST_CELL = ["case_id", "segment", "domain", "cell_id"]


def test_blend_weight_ramp(spark):
    """Targets every 0.05 degrees on the equator; the previous mesh covers the first seven,
    the last of them in boundary row 3, so the overlap ends at target 5."""
    def cell(mesh, i, row):
        return (mesh, i, math.radians(0.05 * i), 0.0, 1.0, row, None, [])

    rows = [cell("c-seg01-dom1", i, 0) for i in range(10)]
    rows += [cell("c-seg00-dom1", i, 3 if i == 6 else 0) for i in range(7)]
    cells = spark.createDataFrame(rows, SCHEMAS["mesh_cells"])
    got = {r.cell_id: r.w for r in blend.blend_weights(cells).collect()}
    want = [0, 0, 0, 0.166038, 0.444025, 0.722013, 1, 1, 1, 1]
    assert sorted(got) == list(range(10))
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w, abs=1e-6), (i, got[i], w)


def test_gaps_name_the_input_that_is_left(spark, sf001):
    """Blend inputs made up for the test: one cell for each way to be sound or bad."""
    t = Tables(spark, sf001)
    mesh = t.mesh_cells.where("mesh_id like '%-dom1'").orderBy("mesh_id", "cell_id").select("mesh_id", "cell_id").take(8)
    nan = float("nan")
    cases = [  # background, previous, weight
        (280.0, 281.0, 0.5), (280.0, None, 1.0), (None, 281.0, 0.0), (-999.0, 281.0, 0.5), (-999.0, 281.0, 0.0),
        (nan, None, 0.5), (-999.0, -999.0, 1.0), (280.0, 281.0, None)]
    rows = [(c.mesh_id, c.cell_id, *case) for c, case in zip(mesh, cases)] + [(mesh[0].mesh_id, -5, None, None, None)]
    inputs = spark.createDataFrame(rows, "mesh_id string, element_id long, value double, prev double, w double").selectExpr(
        "'c' AS case_id", "2 AS segment", "1 AS domain", "*", "'temp' AS variable", "3 AS level", "'blend' AS action")
    copied = inputs.withColumn("action", F.lit("copy")).withColumn("variable", F.lit("z_ifc"))
    (found,) = blend.warm_start_gaps(inputs.unionByName(copied), t.mesh_cells, t.variable_attrs).collect()
    assert (found.cells, found.bad, found.from_background, found.from_previous, found.lost) == (8, 6, 2, 2, 2)
