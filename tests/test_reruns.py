"""Jobs that store products: a second run leaves no rows that it no longer produces."""

from __future__ import annotations

from pyspark.sql import functions as F

from stormnest.operators import remap


def test_conservation_with_and_without_gaps(spark):
    """One nest cell under two parent cells of 3 and 1 km2, the second without a value at time 2."""
    overlaps = spark.createDataFrame([("p", "n", 1, 7, 3.0), ("p", "n", 2, 7, 1.0)],
                                     "src_mesh_id string, dst_mesh_id string, src_id long, dst_id long, area double")
    values = spark.createDataFrame(
        [("r", 1, "t", 0, 1, 2.0, True), ("r", 1, "t", 0, 2, 6.0, True), ("r", 2, "t", 0, 1, 2.0, True),
         ("r", 2, "t", 0, 2, None, False), ("r", 2, "q", 0, 1, None, False)],
        "run string, ts int, variable string, level int, element_id long, value double, valid boolean")
    snapshots = spark.createDataFrame([("n", "r", 1), ("n", "r", 2)], "dst_mesh_id string, run string, ts int")
    got = {(r.ts, r.variable): tuple(r)[5:] for r in remap.conservation(values, overlaps, snapshots).collect()}
    assert got == {
        (1, "t"): (4.0, 0.0, 12.0, 12.0, True),
        (2, "t"): (4.0, 1.0, 6.0, 8.0, False),
        (2, "q"): (4.0, 4.0, None, None, False),
    }
