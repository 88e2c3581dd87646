"""Value-quality and model-value queries against reference SQL, plus the worked profile example."""

from __future__ import annotations

import pytest
from stormnest.operators import fields, quality
from stormnest.operators import fields_sql as F
from stormnest.sources.tables import Tables


def test_profile_worked_example(spark):
    nan, inf = float("nan"), float("inf")
    vals = [1.0, nan, inf, -999.0, -999.005, -999.02]
    gv = spark.createDataFrame(
        [("m", "r", 1, "t", 1, i, v, 1) for i, v in enumerate(vals)],
        "mesh_id string, run string, ts int, variable string, level int, element_id bigint, value double, "
        "written_at int",
    ).selectExpr("mesh_id", "run", "timestamp_seconds(ts) as ts", "variable", "level", "element_id", "value",
                 "timestamp_seconds(written_at) as written_at")
    attrs = spark.createDataFrame(
        [("model_state", "t", 1, ["cell"], "float64", False, -999.0, None, {})],
        "product_kind string, variable string, ordinal int, dims array<string>, dtype string, is_coord boolean, "
        "fill_value double, missing_value double, attrs map<string,string>",
    )
    row = quality.invalid_profile(gv, attrs).first()
    assert (row.total, row.nan, row.inf, row.fill, row.invalid, row.valid) == (6, 1, 1, 2, 4, 2)


def test_numbered_rows_give_back_all_values(spark, sf001):
    """Rows carry one number for their dataset and variable; copies and NULLs stay."""
    values = Tables(spark, sf001).grid_values.limit(500).selectExpr("* except (run)", "if(level = 1, null, run) as run")
    values = values.union(values.limit(50)).localCheckpoint()
    rows, numbers = fields.number_keys(values, ["mesh_id", "run", "ts", "variable"])
    assert set(rows.columns) == {"_slab", "level", "element_id", "value", "written_at"}
    back = rows.join(numbers, on="_slab").select(*values.columns)
    assert back.exceptAll(values).isEmpty() and back.count() == values.count()


def test_positions_join_without_sorting_values(spark, sf001, capsys):
    t = Tables(spark, sf001)
    fields.attach_mesh(t.grid_values, t.variable_attrs, t.mesh_cells, t.mesh_edges).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
