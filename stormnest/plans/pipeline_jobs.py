"""The whole preprocessing chain of every case and segment in one Spark application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormnest.functions.values import PARENT_MESH_ID
from stormnest.operators import catalog, nests, surface
from stormnest.operators.blend import nest_keys
from stormnest.operators.corridor import KEY, nest_mesh_id
from stormnest.operators.fields import attach_static
from stormnest.plans.nest_jobs import write_masks
from stormnest.plans.remap_jobs import (
    boundary_zone_cells,
    initial_states,
    remap_boundary,
    store_initial,
    with_windows,
)
from stormnest.session import cut_lineage
from stormnest.sources.products import write_product
from stormnest.sources.tables import Tables


def as_mesh_cells(built: DataFrame) -> DataFrame:
    """Built nests in the stored mesh layout (radians, m², boundary row as the row flag)."""
    return built.select(
        nest_mesh_id(F.col("case_id"), F.col("segment"), F.col("domain")).alias("mesh_id"),
        "cell_id", F.radians("lon").alias("clon"), F.radians("lat").alias("clat"),
        (F.col("area_km2") * F.lit(1e6)).alias("cell_area"), F.col("boundary_row").alias("refin_c_ctrl"),
        F.col("parent_cell_id").alias("parent_cell_index"), "vertices")


def run_preprocess_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masks and nests, surface parameters, initial and boundary states, then the product audit.

    Every later step works on the nests built here, so one run turns cases,
    tracks and the parent mesh into all preprocessing products. Returns one
    row per case and segment with what was produced and its gate code.
    """
    t = Tables(spark, data_dir)
    cases, attrs = t.storm_cases, t.variable_attrs
    masks: list[DataFrame] = []
    built = cut_lineage(nests.build_nests(cases, t.track_fixes, t.mesh_cells, masks_out=masks))
    write_product(built, "chain/nests", KEY)
    if masks:
        write_masks(masks, cases, "chain/masks")
    meshes = cut_lineage(as_mesh_cells(built).unionByName(
        t.mesh_cells.filter(F.col("mesh_id") == PARENT_MESH_ID)))

    assigned = cut_lineage(surface.assign_pixels(t.surface_pixels, meshes))
    px = t.surface_pixels
    merged = surface.merge_surface(
        surface.zonal_landuse(assigned, px, t.landuse_classes), surface.zonal_soil(assigned, px),
        surface.zonal_lakes(assigned, px), surface.zonal_terrain(assigned, px), t.landuse_classes, meshes)
    merged = cut_lineage(merged.select("*", *nest_keys(F.col("mesh_id"))))
    write_product(merged, "chain/surface", KEY)

    # The nests come from splitting parent cells, so no overlap has to be computed.
    weights = nests.ancestor_weights(meshes, PARENT_MESH_ID)
    ic, matches = initial_states(cases, t.product_files, t.grid_values, meshes, attrs, weights)
    ic = store_initial(ic, matches, "chain/initial")

    keyed = cut_lineage(with_windows(nests.ancestor_weights(boundary_zone_cells(meshes), PARENT_MESH_ID), cases))
    driving = t.grid_values.filter(F.col("mesh_id") == PARENT_MESH_ID)
    bc = cut_lineage(remap_boundary(attach_static(driving), keyed, attrs, times=driving))
    write_product(bc, "chain/boundary", ["case_id", "segment", "ts"])

    audit = catalog.audit_products(cases, t.product_files)
    gate = cut_lineage(catalog.readiness(cases, audit, catalog.audit_summary(audit)))
    write_product(gate, "chain/readiness", ["case_id"])

    seg = ["case_id", "segment"]
    cells = built.groupBy(*seg).agg(F.count(F.lit(1)).alias("nest_cells"),
                                    F.max("domain").alias("domains_built"))
    sfc = merged.groupBy(*seg).agg(F.count(F.lit(1)).alias("surface_cells"))
    ic_n = ic.groupBy(*seg).agg(F.count(F.lit(1)).alias("initial_values"))
    bc_n = bc.groupBy(*seg).agg(F.count(F.lit(1)).alias("boundary_values"),
                                F.countDistinct("ts").alias("boundary_snapshots"))
    out = gate.select(*seg, "code", "missing_hours")
    for part in (cells, sfc, ic_n, bc_n):
        out = out.join(part, on=seg, how="left")
    counts = ["nest_cells", "domains_built", "surface_cells", "initial_values", "boundary_values",
              "boundary_snapshots"]
    return out.select(*seg, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      F.col("code").alias("gate_code"), "missing_hours")
