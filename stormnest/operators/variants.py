"""Run variants of one storm compared with each other, where and when both have a state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormnest.functions import sphere as S
from stormnest.functions.geo import EARTH_RADIUS_KM, xyz_from_radians
from stormnest.functions.values import fill_lookup, is_valid
from stormnest.operators.blend import PRODUCTION_RUN, nest_cells, nest_keys
from stormnest.operators.fields import current_values
from stormnest.operators.remap import triangles
from stormnest.operators.spatial import pairs_within
from stormnest.session import cut_lineage, small_lookup

MESHES = ["mesh_a", "mesh_b"]
# How far outside a side, as a triple product of unit vectors, rounding may put a point that lies on it.
ON_SIDE = 1e-15


def _holds(tri: Column, p: S.Vec) -> Column:
    """Whether the triangle (nine coordinates) holds point ``p``, whichever way round its corners go."""
    corner = [tuple(F.get(tri, F.lit(3 * i + j)) for j in range(3)) for i in range(3)]
    sides = [S.dot(S.cross(corner[i], corner[(i + 1) % 3]), p) for i in range(3)]
    return (F.least(*sides) >= -ON_SIDE) | (F.greatest(*sides) <= ON_SIDE)


def cells_in_cells(pairs: DataFrame, mesh_cells: DataFrame) -> DataFrame:
    """For each pair of meshes, the cell of ``mesh_b`` that holds each cell centre of ``mesh_a``.

    Of two cells that share the side it lies on, the lower id counts; centres outside ``mesh_b`` give no row.
    """
    shapes = cut_lineage(triangles(nest_cells(mesh_cells).select(*mesh_cells.columns)))
    reach = shapes.groupBy(F.col("mesh_id").alias("mesh_b")).agg((F.max("radius_km") * 1.000001).alias("reach"))
    pairs = cut_lineage(pairs.select(*MESHES).distinct().join(reach, on="mesh_b", how="inner"))
    centres = mesh_cells.select(F.col("mesh_id").alias("mesh_a"), F.col("cell_id").alias("cell_a"),
                                *xyz_from_radians(F.col("clon"), F.col("clat"))).join(pairs, on="mesh_a")
    around = shapes.select(F.col("mesh_id").alias("mesh_b"), F.col("cell_id").alias("cell_b"), "tri",
                           *[F.col(c).alias(f"r{c}") for c in "xyz"]).join(pairs, on="mesh_b")
    near = pairs_within(centres, around, by=[*MESHES, "reach"], radius_km=F.col("reach"))
    held = near.filter(_holds(F.col("tri"), tuple(F.col(c) / EARTH_RADIUS_KM for c in "xyz")))
    return held.groupBy(*MESHES, "cell_a").agg(F.min("cell_b").alias("cell_b"))


def compare_variants(grid_values: DataFrame, mesh_cells: DataFrame, storm_cases: DataFrame,
                     variable_attrs: DataFrame) -> DataFrame:
    """How far the production states of two cases of one project differ, per variable and level.

    ``cells`` counts cells of the first case's nest with a usable value in both; ``bias`` is the mean of
    second minus first. Fields that both states have keep their row without such a cell, with NULLs.
    """
    on_edges = F.coalesce(F.array_contains("dims", "ncells_2"), F.lit(False))
    meta = small_lookup(fill_lookup(variable_attrs).filter(F.col("product_kind") == "model_state")
                        .select("variable", "fill", on_edges.alias("on_edges")))
    rows = current_values(grid_values.filter(F.col("run") == PRODUCTION_RUN)).select("*", *nest_keys(F.col("mesh_id")))
    rows = rows.filter(F.col("case_id").isNotNull()).join(meta, on="variable", how="left") \
        .filter(~F.coalesce("on_edges", F.lit(False)))
    sound = is_valid(F.col("value"), F.col("fill")) & (F.abs(F.col("value") + 999) > 0.01)
    values = cut_lineage(rows.select("case_id", "segment", "domain", "mesh_id", "ts", "variable", "level", "element_id",
                                     F.when(sound, F.col("value")).alias("value")))

    snapshot, field = ["domain", "ts"], ["variable", "level"]
    fields = values.select("case_id", "segment", "mesh_id", *snapshot, *field).distinct().join(
        storm_cases.select("case_id", "project"), on="case_id", how="inner")
    side = lambda s: fields.withColumnsRenamed({"case_id": f"case_{s}", "segment": f"segment_{s}", "mesh_id": f"mesh_{s}"})
    both = cut_lineage(side("a").join(side("b"), on=["project", *snapshot, *field], how="inner")
                       .filter(F.col("case_a") < F.col("case_b")))

    first, second = (values.select(F.col("mesh_id").alias(f"mesh_{s}"), "ts", *field, F.col("element_id").alias(f"cell_{s}"),
                                   F.col("value").alias(s)).filter(F.col(s).isNotNull()) for s in "ab")
    met = (both.select(*MESHES, "ts", *field).join(first, on=["mesh_a", "ts", *field])
           .join(cut_lineage(cells_in_cells(both, mesh_cells)), on=[*MESHES, "cell_a"])
           .join(second, on=["mesh_b", "ts", *field, "cell_b"]))
    d = F.col("b") - F.col("a")
    sums = met.groupBy(*MESHES, "ts", *field).agg(
        F.count(F.lit(1)).alias("cells"), F.avg(d).alias("bias"), F.sqrt(F.avg(d * d)).alias("rmse"))
    return both.join(sums, on=[*MESHES, "ts", *field], how="left").select(
        "case_a", "case_b", "segment_a", "segment_b", *snapshot, *field, F.coalesce("cells", F.lit(0)).alias("cells"), "bias",
        # Rounding must not put the root mean square below the mean.
        F.when(F.col("rmse").isNotNull(), F.greatest("rmse", F.abs("bias"))).alias("rmse"))
