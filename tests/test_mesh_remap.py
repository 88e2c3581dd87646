"""Properties of nest refinement, mesh geometry, boundary rows and conservative remapping."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from stormnest.operators import  remap
from stormnest.sources.tables import Tables


def _python_rows(cells, depth=21):
    sides = defaultdict(int)
    vcells = defaultdict(set)
    for cid, verts in cells:
        ids = [v for v in verts]
        for i in range(3):
            a, b = sorted((ids[i], ids[(i + 1) % 3]))
            sides[(a, b)] += 1
        for v in ids:
            vcells[v].add(cid)
    rim = {v for (a, b), n in sides.items() if n == 1 for v in (a, b)}
    row = {}
    frontier = {c for v in rim for c in vcells[v]}
    for c in frontier:
        row[c] = 1
    n = 1
    while frontier and n < depth:
        n += 1
        touched = {v for cid, verts in cells if cid in frontier for v in verts}
        nxt = {c for v in touched for c in vcells[v] if c not in row}
        for c in nxt:
            row[c] = n
        frontier = nxt
    return {cid: row.get(cid, 0) for cid, _ in cells}


def test_conservative_weights_sum_to_one_and_keep_constants(spark, sf001):
    t = Tables(spark, sf001)
    w = remap.parent_to_nests(t.mesh_cells).cache()
    sums = w.groupBy("dst_mesh_id", "dst_id").agg(F.sum("weight").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)
    parent = t.mesh_cells.filter("mesh_id = 'natl-r03b08-parent'").select(F.col("cell_id").alias("element_id"))
    const = parent.select(F.lit("r").alias("run"), F.current_timestamp().alias("ts"), F.lit("c").alias("variable"),
                          F.lit(1).alias("level"), "element_id", F.lit(7.5).alias("value"), F.lit(True).alias("valid"))
    out = remap.apply_weights(const, w).collect()
    assert out and all(abs(r.value - 7.5) < 1e-9 for r in out)


def test_identical_triangles_weigh_one(spark, sf001):
    cells = Tables(spark, sf001).mesh_cells.filter("mesh_id = 'natl-r03b08-parent'")
    w = remap.conservative_weights(cells, cells.withColumn("mesh_id", F.lit("copy")))
    assert w.filter("src_id = dst_id").filter(F.abs(F.col("weight") - 1) > 1e-9).count() == 0
    assert w.filter("src_id != dst_id").count() == 0


def test_values_are_shuffled_packed_and_sum_up_by_level(spark):
    """Two source cells of which one lacks a level and one has an invalid value."""
    values = spark.createDataFrame(
        [(1, "t", 1, 10.0, True), (2, "t", 1, 20.0, True), (1, "t", 2, 5.0, True), (1, "q", 1, 7.0, False), (2, "q", 1, 9.0, True),
         (1, "z", 0, 1.0, False)], "element_id long, variable string, level int, value double, valid boolean",
    ).select("*", F.lit("r").alias("run"), F.timestamp_seconds(F.lit(0)).alias("ts"))
    weights = spark.createDataFrame([("m", 1, 8, 0.25), ("m", 2, 8, 0.75), ("m", 1, 9, 1.0)],
                                    "dst_mesh_id string, src_id long, dst_id long, weight double")
    out = remap.apply_weights(values, weights)
    got = {(r.dst_id, r.variable, r.level): r.value for r in out.collect()}
    assert got == {(8, "t", 1): 17.5, (8, "t", 2): 5.0, (8, "q", 1): 9.0, (8, "z", 0): None,
                   (9, "t", 1): 10.0, (9, "t", 2): 5.0, (9, "q", 1): None, (9, "z", 0): None}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("Exchange"), "single values must not be shuffled"
