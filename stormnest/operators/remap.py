"""Remapping fields between meshes.

First-order conservative remapping: the weight of source cell ``s`` for
target cell ``t`` is the area of their overlap over the area of ``t``
covered by any source cell. Candidate pairs come from a bounded equi-join
on 3-D cubes (two triangles can only overlap when their centres are closer
than the sum of their circumradii); only the overlap area of each candidate
pair is computed in Python, inside an Arrow-batched pandas UDF. Applying
weights is a join on the source cell and a grouped sum, with one weight
table serving every snapshot, variable and level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormnest.functions import clip
from stormnest.functions import sphere as S
from stormnest.functions.geo import EARTH_RADIUS_KM
from stormnest.functions.values import PARENT_MESH_ID, is_valid
from stormnest.operators.fields import current_values, with_metadata
from stormnest.operators.spatial import pairs_within
from stormnest.session import cut_lineage

# Overlaps smaller than this share of the target cell are rounding noise
# (two triangles that only share a side).
MIN_OVERLAP_SHARE = 1e-9

# Source values, counted once for each target cell they go to, that one task should sum up.
VALUES_PER_TASK = 2_000_000


def triangles(mesh_cells: DataFrame) -> DataFrame:
    """Cells as unit-vector triangles: ``mesh_id``, ``cell_id``, ``tri`` (9 doubles),
    centre ``x, y, z`` (km) and ``radius_km`` (largest centre-to-corner chord).

    Built in stages so each projection stays small enough for code generation.
    """
    v = F.col("vertices")
    corners = []
    for i, name in enumerate("abc"):
        corners += S.as_struct(S.unit_from_radians(F.get(v, i)["vlon"], F.get(v, i)["vlat"]), f"{name}_")
    t = mesh_cells.select("mesh_id", "cell_id", *corners)

    def vec(name):
        return (F.col(f"{name}_x"), F.col(f"{name}_y"), F.col(f"{name}_z"))

    a, b, c = vec("a"), vec("b"), vec("c")
    t = t.select("*", *S.as_struct(S.add(S.add(a, b), c), "s_"))
    t = t.select("*", S.norm(vec("s")).alias("s_n"))
    u = (F.col("s_x") / F.col("s_n"), F.col("s_y") / F.col("s_n"), F.col("s_z") / F.col("s_n"))
    t = t.select("*", *S.as_struct(u, "u_"))
    u = vec("u")
    r = F.lit(EARTH_RADIUS_KM)

    def chord(p):
        return F.sqrt((p[0] - u[0]) * (p[0] - u[0]) + (p[1] - u[1]) * (p[1] - u[1])
                      + (p[2] - u[2]) * (p[2] - u[2])) * r

    return t.select(
        "mesh_id", "cell_id",
        F.array(*a, *b, *c).alias("tri"),
        (u[0] * r).alias("x"), (u[1] * r).alias("y"), (u[2] * r).alias("z"),
        F.greatest(chord(a), chord(b), chord(c)).alias("radius_km"),
    )


def overlap_areas(src_cells: DataFrame, dst_cells: DataFrame) -> DataFrame:
    """``src_mesh_id``, ``dst_mesh_id``, ``src_id``, ``dst_id`` and ``area`` (km2) of overlapping cells."""
    # Materialised once: the geometry feeds the bucketing, the distance filter
    # and the clipping, and inlining it into all three exceeds code-size limits.
    src = cut_lineage(triangles(src_cells))
    dst = cut_lineage(triangles(dst_cells))
    reach = src.agg(F.max("radius_km")).first()[0]
    reach_dst = dst.agg(F.max("radius_km")).first()[0]
    if reach is None or reach_dst is None:
        return src_cells.sparkSession.createDataFrame(
            [], "src_mesh_id string, dst_mesh_id string, src_id bigint, dst_id bigint, area double")
    radius = float(reach + reach_dst) * 1.000001
    left = dst.select(F.col("mesh_id").alias("dst_mesh_id"), F.col("cell_id").alias("dst_id"),
                      F.col("tri").alias("dst_tri"), "radius_km", "x", "y", "z")
    right = src.select(F.col("mesh_id").alias("src_mesh_id"), F.col("cell_id").alias("src_id"),
                       F.col("tri").alias("src_tri"), F.col("radius_km").alias("src_radius_km"),
                       F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("z").alias("rz"))
    cand = pairs_within(left, right, by=[], radius_km=radius, replicate="left")
    cand = cand.filter(F.col("dist_km") <= F.col("radius_km") + F.col("src_radius_km"))
    areas = cand.select("src_mesh_id", "dst_mesh_id", "src_id", "dst_id",
                        clip.overlap_area_km2(F.col("src_tri"), F.col("dst_tri")).alias("area"),
                        S.triangle_area_km2(*_vec3(F.col("dst_tri"))).alias("dst_area"))
    return areas.filter(F.col("area") > F.col("dst_area") * F.lit(MIN_OVERLAP_SHARE)).drop("dst_area")


def conservative_weights(src_cells: DataFrame, dst_cells: DataFrame) -> DataFrame:
    """Conservative weights from the ``src_cells`` meshes to the ``dst_cells`` meshes.

    Returns ``src_mesh_id``, ``dst_mesh_id``, ``src_id``, ``dst_id``, ``weight``;
    the weights of a covered target cell sum to 1.
    """
    areas = overlap_areas(src_cells, dst_cells)
    covered = areas.groupBy("dst_mesh_id", "dst_id").agg(F.sum("area").alias("covered"))
    return areas.join(covered, on=["dst_mesh_id", "dst_id"], how="inner").select(
        "src_mesh_id", "dst_mesh_id", "src_id", "dst_id", (F.col("area") / F.col("covered")).alias("weight"))


def _vec3(tri: Column):
    return tuple((F.get(tri, 3 * i), F.get(tri, 3 * i + 1), F.get(tri, 3 * i + 2)) for i in range(3))


def parent_to_nests(mesh_cells: DataFrame, parent_mesh_id: str = PARENT_MESH_ID) -> DataFrame:
    """Weights from the parent mesh to every other stored mesh."""
    src = mesh_cells.filter(F.col("mesh_id") == parent_mesh_id)
    dst = mesh_cells.filter(F.col("mesh_id") != parent_mesh_id)
    return conservative_weights(src, dst)


def parent_overlaps(mesh_cells: DataFrame, parent_mesh_id: str = PARENT_MESH_ID) -> DataFrame:
    """Overlap areas of the parent mesh with every other stored mesh."""
    on_parent = F.col("mesh_id") == parent_mesh_id
    return overlap_areas(mesh_cells.filter(on_parent), mesh_cells.filter(~on_parent))


def driving_cell_values(grid_values: DataFrame, variable_attrs: DataFrame,
                        parent_mesh_id: str = PARENT_MESH_ID,
                        spread_by: tuple[str, ...] = ("element_id", "run", "ts")) -> DataFrame:
    """Current parent-mesh values of cell variables with a validity flag.

    ``spread_by`` names the key that the next join uses, so that both share one shuffle.
    """
    cur = current_values(grid_values.filter(F.col("mesh_id") == parent_mesh_id), spread_by=spread_by)
    m = with_metadata(cur, variable_attrs, parent_mesh_id)
    on_edges = F.coalesce(F.array_contains(F.col("dims"), "ncells_2"), F.lit(False))
    return m.filter(~on_edges).select(
        "mesh_id", "run", "ts", "variable", "level", "element_id", "value",
        is_valid(F.col("value"), F.col("fill")).alias("valid"))


def _at_targets(values: DataFrame, pairs: DataFrame, share: str, snapshots: DataFrame | None) -> DataFrame:
    """``values`` at every target cell that ``pairs`` leads to, with the pair's ``share``.

    All values of a source cell's snapshot travel together, so each target cell receives one row per
    source and snapshot. They become rows where the target's sums are made and aren't shuffled again.
    """
    fields = F.sort_array(F.collect_list(F.struct("variable", "level", "value")))
    packed = cut_lineage(values.groupBy("element_id", "run", "ts").agg(fields.alias("_f")).select(
        "element_id", "run", "ts", *[F.col(f"_f.{c}").alias(f"_{c}") for c in ("variable", "level", "value")]))
    w = pairs.select("dst_mesh_id", F.col("src_id").alias("element_id"), "dst_id", share)
    on = ["element_id"]
    if snapshots is not None:
        w = w.join(snapshots, on="dst_mesh_id", how="inner")
        on += ["run", "ts"]
    w = cut_lineage(w)
    fan_out = packed.groupBy(*on).agg(F.sum(F.size("_value")).alias("n")).join(
        w.groupBy(*on).agg(F.count(F.lit(1)).alias("to")), on=on).agg(F.sum(F.col("n") * F.col("to"))).first()[0]
    parts = max(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(fan_out or 0) // VALUES_PER_TASK))
    target = ["dst_mesh_id", "dst_id", "run", "ts"]
    # Sized by hand: rows are few and small next to the work they make, by which Spark can't judge.
    met = packed.repartition(parts, *on).join(w.repartition(parts, *on), on=on, how="inner").repartition(parts, *target)
    rows = F.inline(F.arrays_zip(*[F.col(f"_{c}").alias(c) for c in ("variable", "level", "value")]))
    return met.select(*target, share, rows).toDF(*target, share, "variable", "level", "value")


def apply_weights(values: DataFrame, weights: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """``sum(w * v) / sum(w)`` per target cell over valid sources, NULL when none is valid.

    ``values``: ``run, ts, variable, level, element_id, value, valid`` (source
    cells). ``weights``: ``dst_mesh_id, src_id, dst_id, weight``. ``snapshots``
    (``dst_mesh_id, run, ts``, no repeats) lists which snapshots each target mesh
    wants; without it, every mesh gets all of them. Source values then meet only
    the meshes that want their snapshot, and a source cell under many nests is
    spread over as many tasks as it has snapshots.
    """
    j = _at_targets(values.withColumn("value", F.when(F.col("valid"), F.col("value"))), weights, "weight", snapshots)
    ok = F.col("value").isNotNull()
    agg = j.groupBy("dst_mesh_id", "run", "ts", "variable", "level", "dst_id").agg(
        F.sum(F.when(ok, F.col("weight") * F.col("value"))).alias("_wv"),
        F.sum(F.when(ok, F.col("weight"))).alias("_w"),
    )
    return agg.select("dst_mesh_id", "run", "ts", "variable", "level", "dst_id",
                      F.try_divide(F.col("_wv"), F.col("_w")).alias("value"))


def conservation(values: DataFrame, overlaps: DataFrame, snapshots: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Whether remapping keeps the area integral of each driving field.

    ``driving_integral`` sums overlap area times source value over overlaps with a valid source;
    ``remap_integral`` sums remapped value times covered area over target cells. They differ where
    a target cell is covered in part by sources without a value, whose area is ``missing_km2``.
    ``conserved`` allows ``tolerance`` of the integral of absolute values. Slabs without any valid
    value have NULL integrals and are not conserved. ``snapshots`` is as in ``apply_weights``.
    """
    slab = ["dst_mesh_id", "run", "ts", "variable", "level"]
    usable = values.filter("valid")
    whole = overlaps.groupBy("dst_mesh_id", "dst_id").agg(F.sum("area").alias("cell_km2"))
    j = _at_targets(usable, overlaps, "area", snapshots)
    integral = F.col("area") * F.col("value")
    cells = j.groupBy(*slab, "dst_id").agg(
        F.sum(integral).alias("av"), F.sum(F.abs(integral)).alias("size"), F.sum("area").alias("valid_km2"))
    totals = cells.join(whole, on=["dst_mesh_id", "dst_id"], how="inner").groupBy(*slab).agg(
        F.sum("av").alias("driving_integral"), F.sum("size").alias("size"), F.sum("valid_km2").alias("valid_km2"),
        F.sum(F.col("av") / F.col("valid_km2") * F.col("cell_km2")).alias("remap_integral"),
        F.sum(F.col("cell_km2") - F.col("valid_km2")).alias("gap_km2"), F.sum("cell_km2").alias("touched_km2"))
    # Slabs without a single valid value, and meshes' cells without one, appear here only.
    listed = values.select("run", "ts", "variable", "level").distinct().join(snapshots, on=["run", "ts"], how="inner")
    covered = whole.groupBy("dst_mesh_id").agg(F.sum("cell_km2").alias("covered_km2"))
    out = listed.join(covered, on="dst_mesh_id", how="inner").join(totals, on=slab, how="left")
    # Summed from the gaps of partly filled cells, so that a full slab gives exactly zero or rounding noise.
    bare = F.col("covered_km2") - F.coalesce("touched_km2", F.lit(0.0))
    missing = F.coalesce("gap_km2", F.lit(0.0)) + bare
    missing = F.when(missing > F.col("covered_km2") * F.lit(1e-12), missing).otherwise(F.lit(0.0))
    close = F.abs(F.col("remap_integral") - F.col("driving_integral")) <= F.lit(tolerance) * F.col("size")
    return out.select(*slab, "covered_km2", missing.alias("missing_km2"), "driving_integral", "remap_integral",
                      F.coalesce(close, F.lit(False)).alias("conserved"))
