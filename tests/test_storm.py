"""Following the simulated storm through stored states."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sqlref import assert_same, run_sql
from stormnest.operators.storm import follow_storm
from stormnest.operators.storm_sql import FOLLOW_STORM
from stormnest.sources.tables import Tables

KEY = ["case_id", "segment", "run", "ts"]


def _follow(t, grid_values=None):
    return follow_storm(t.grid_values if grid_values is None else grid_values, t.mesh_cells, t.storm_cases, t.track_fixes,
                        t.variable_attrs)


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = run_sql(path, FOLLOW_STORM)
    assert len(expected)
    assert_same(_follow(Tables(spark, path)), expected, KEY)


def test_finest_nest_with_pressure_counts(spark, sf001):
    """States made up for the test: pressure in domains 1 and 2, wind components of which one is absent."""
    t = Tables(spark, sf001)
    case = t.storm_cases.orderBy("case_id").first().case_id
    cells = {d: [r.cell_id for r in t.mesh_cells.where(F.col("mesh_id") == f"{case}-seg01-dom{d}").orderBy("cell_id").take(3)]
             for d in (1, 2)}
    rows = [("pres", 1, 9, 0, 900.0), ("pres", 2, 4, 0, 950.0), ("pres", 2, 5, 2, 990.0), ("pres", 2, 5, 1, 990.0),
            ("pres", 2, 5, 0, -999.0), ("u", 2, 5, 0, 30.0), ("u", 2, 5, 1, 3.0), ("v", 2, 5, 1, 4.0)]
    made = spark.createDataFrame(
        [(f"{case}-seg01-dom{d}", "exp111", v, lev, cells[d][i], x) for v, d, lev, i, x in rows],
        "mesh_id string, run string, variable string, level int, element_id long, value double",
    ).selectExpr("*", "timestamp'1990-01-01' AS ts", "timestamp'1990-01-02' AS written_at")
    (found,) = _follow(t, made).collect()
    assert (found.domain, found.level, found.min_pres, found.max_wind, found.wind_km) == (2, 5, 990.0, 5.0, 0.0)
    assert found.drift_km is None
    assert not _follow(t, made.where("variable <> 'pres'")).collect()
