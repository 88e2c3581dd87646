"""Warm starts: carry one segment's final state into the next segment's start.

Consecutive segments of a case share a lattice, so their nest meshes
overlap. On the overlap the previous production state is trusted; away from
it the trial-run background is used, with a linear ramp of ``scale_km``
between them. The background weight ``w`` is 1 outside the overlap, falls to
0 inside it, and a blended value is ``background * w + previous * (1 - w)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormnest.functions.geo import xyz_from_radians
from stormnest.functions.values import PARENT_MESH_ID, fill_lookup, is_finite, is_valid
from stormnest.operators.calendar import parse_cases, segments
from stormnest.operators.fields import current_values, send_packed, spread, with_metadata
from stormnest.operators.mesh import interior_flag
from stormnest.operators.spatial import nearest
from stormnest.session import cut_lineage, small_lookup

TRIAL_RUN = "exp110"
PRODUCTION_RUN = "exp111"
NEST = ["case_id", "segment", "domain"]
_NEST_ID = r"^(.+)-seg(\d+)-dom(\d+)$"


def nest_keys(mesh_id: Column) -> list[Column]:
    """(case_id, segment, domain) parsed from a nest mesh id; NULLs for other meshes."""
    ok = mesh_id.rlike(_NEST_ID)
    return [
        F.when(ok, F.regexp_extract(mesh_id, _NEST_ID, 1)).alias("case_id"),
        F.when(ok, F.regexp_extract(mesh_id, _NEST_ID, 2).cast("int")).alias("segment"),
        F.when(ok, F.regexp_extract(mesh_id, _NEST_ID, 3).cast("int")).alias("domain"),
    ]


def nest_cells(mesh_cells: DataFrame) -> DataFrame:
    """Cells of nest meshes keyed by (case_id, segment, domain)."""
    return mesh_cells.select("*", *nest_keys(F.col("mesh_id"))).filter(F.col("case_id").isNotNull())


def blend_policy(variable_attrs: DataFrame) -> DataFrame:
    """Action per model-state variable: drop, copy (from background), skip (zeros) or blend."""
    va = variable_attrs.filter((F.col("product_kind") == "model_state") & ~F.col("is_coord"))
    dims = F.transform("dims", lambda d: F.when(d == "cell", F.lit("ncells")).otherwise(d))
    va = va.select("variable", dims.alias("dims")).dropDuplicates(["variable"])
    return va.withColumn("action", policy_action(F.col("variable"), F.col("dims")))


def _has(dims: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(dims, name), F.lit(False))


def policy_action(variable: Column, dims: Column) -> Column:
    """First matching rule wins; unknown dims fall through to skip."""
    return (
        F.when(variable.isin("vn", "z_mc"), "drop")
         .when((variable == "z_ifc") | variable.contains("bnds"), "copy")
         .when(_has(dims, "vertices") | _has(dims, "vertices_2"), "skip")
         .when(_has(dims, "ncells"), "blend")
         .otherwise("skip")
    )


def segment_pairs_cells(mesh_cells: DataFrame):
    """Destination cells (segment k) and source cells (segment k - 1) re-keyed to k."""
    cells = nest_cells(mesh_cells)
    dst = cells.select(*NEST, "cell_id", "clon", "clat", "refin_c_ctrl")
    src = cells.select("case_id", (F.col("segment") + 1).alias("segment"), "domain",
                       F.col("cell_id").alias("src_cell_id"), "clon", "clat", "refin_c_ctrl")
    src_meshes = src.select(*NEST).distinct()
    dst = dst.join(src_meshes, on=NEST, how="left_semi")
    return dst, src


def mesh_overlap(mesh_cells: DataFrame, max_km: float = 0.5, max_row: int = 8) -> DataFrame:
    """Inner where the previous segment's nearest cell is within ``max_km`` and interior."""
    dst, src = segment_pairs_cells(mesh_cells)
    left = dst.select(*NEST, "cell_id", *xyz_from_radians(F.col("clon"), F.col("clat")))
    right = src.select(*NEST, "src_cell_id", "refin_c_ctrl", *xyz_from_radians(F.col("clon"), F.col("clat")))
    near = nearest(left, right, by=NEST, left_key=["cell_id"], right_key=["src_cell_id"],
                   carry=["refin_c_ctrl"], k=1)
    inner = (F.col("dist_km") <= F.lit(max_km)) & interior_flag(F.col("refin_c_ctrl"), max_row)
    out = dst.select(*NEST, "cell_id").join(near.drop("rank"), on=NEST + ["cell_id"], how="left")
    return out.select(*NEST, "cell_id", "src_cell_id", F.col("dist_km").alias("distance_km"),
                      F.coalesce(inner, F.lit(False)).alias("inner"))


def blend_weights(mesh_cells: DataFrame, overlap: DataFrame | None = None, scale_km: float = 20.0,
                  max_km: float = 0.5, min_weight: float = 0.05) -> DataFrame:
    """Background weight per destination cell: 1 outside the overlap, a ramp inside it."""
    ov = overlap if overlap is not None else mesh_overlap(mesh_cells, max_km=max_km)
    cells = nest_cells(mesh_cells).select(*NEST, "cell_id", *xyz_from_radians(F.col("clon"), F.col("clat")))
    flagged = ov.select(*NEST, "cell_id", "inner").join(cells, on=NEST + ["cell_id"], how="inner")
    inner = flagged.filter(F.col("inner")).select(*NEST, "cell_id", "x", "y", "z")
    outer = flagged.filter(~F.col("inner")).select(*NEST, F.col("cell_id").alias("outer_id"), "x", "y", "z")
    # Beyond scale_km the ramp is below zero, so a bounded search is exact.
    near = nearest(inner, outer, by=NEST, left_key=["cell_id"], right_key=["outer_id"], k=1,
                   max_km=scale_km).select(*NEST, "cell_id", "dist_km")
    w_inner = F.lit(1.0) - F.col("dist_km") / F.lit(scale_km)
    w_inner = F.when(F.col("dist_km").isNull() | (w_inner < F.lit(min_weight)), F.lit(0.0)).otherwise(w_inner)
    out = flagged.select(*NEST, "cell_id", "inner").join(near, on=NEST + ["cell_id"], how="left")
    w = F.when(~F.col("inner"), F.lit(1.0)).otherwise(w_inner)
    return out.select(*NEST, "cell_id", w.cast("float").alias("w"))


def segment_overlap_share(mesh_cells: DataFrame, max_km: float = 0.5) -> DataFrame:
    """Shares of each nest's cells that the previous segment's nest covers and that a warm start can blend.

    ``covered`` cells have a cell of the previous nest within ``max_km``; ``blendable`` ones are
    interior there too. ``previous_share`` is the part of the whole warm start that comes from the
    previous segment. Pairs of nests without any overlap keep their row, with zeros.
    """
    overlap = cut_lineage(mesh_overlap(mesh_cells, max_km=max_km))
    weights = blend_weights(mesh_cells, overlap, max_km=max_km)
    counted = overlap.join(weights, on=NEST + ["cell_id"], how="inner").groupBy(*NEST).agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(F.col("distance_km") <= max_km).alias("covered"),
        F.count_if("inner").alias("blendable"), F.avg(1 - F.col("w").cast("double")).alias("previous_share"))
    return counted.select(*NEST, "cells", "covered", "blendable", (F.col("covered") / F.col("cells")).alias("covered_share"),
                          (F.col("blendable") / F.col("cells")).alias("blendable_share"), "previous_share")


def nest_state(grid_values: DataFrame, storm_cases: DataFrame, run: str, at: str,
               segment_shift: int = 0) -> DataFrame:
    """Current values of ``run`` on nest meshes at the start (``at='start'``) of a segment.

    With ``segment_shift=1`` the state of segment k - 1 is keyed to segment k
    and taken at segment k's start time.
    """
    cal = segments(parse_cases(storm_cases)).select(
        "case_id", F.col("segment").cast("int").alias("segment"),
        F.col("start_ts" if at == "start" else "end_ts").alias("ts"))
    # Only the snapshots taken at the wanted time are de-duplicated: the time
    # is part of the value key, so filtering first changes nothing but the
    # shuffle, which shrinks to one snapshot per segment instead of all of them.
    raw = grid_values.filter(F.col("run") == run)
    keyed = raw.select("*", *nest_keys(F.col("mesh_id"))).filter(F.col("case_id").isNotNull())
    wanted = cal.select("case_id", (F.col("segment") - F.lit(segment_shift)).alias("segment"), "ts")
    raw = keyed.join(wanted, on=["case_id", "segment", "ts"], how="left_semi").select(*raw.columns)
    vals = current_values(spread(raw, ["mesh_id", "element_id"]))
    vals = vals.select("*", *nest_keys(F.col("mesh_id")))
    vals = vals.withColumn("segment", F.col("segment") + F.lit(segment_shift))
    return vals.join(cal, on=["case_id", "segment", "ts"], how="inner")


def blend_values(bg: Column, prev: Column, w: Column) -> Column:
    ok = is_finite(bg) & is_finite(prev)
    return F.when(ok, bg * w + prev * (F.lit(1.0) - w))


def blend_fields(grid_values: DataFrame, mesh_cells: DataFrame, variable_attrs: DataFrame,
                 storm_cases: DataFrame) -> DataFrame:
    """Blend the previous segment's value at the nearest source cell into the background."""
    overlap = mesh_overlap(mesh_cells)
    weights = blend_weights(mesh_cells, overlap)
    policy = small_lookup(blend_policy(variable_attrs).filter(F.col("action") == "blend").select("variable"))
    bg = nest_state(grid_values, storm_cases, TRIAL_RUN, "start").join(policy, on="variable", how="left_semi")
    bg = bg.select(*NEST, "ts", "variable", "level", F.col("element_id").alias("cell_id"),
                   F.col("value").alias("bg"))
    prev = nest_state(grid_values, storm_cases, PRODUCTION_RUN, "start", segment_shift=1).select(
        *NEST, "ts", "variable", "level", F.col("element_id").alias("src_cell_id"), F.col("value").alias("prev"))
    j = bg.join(weights, on=NEST + ["cell_id"], how="inner") \
        .join(overlap.select(*NEST, "cell_id", "src_cell_id"), on=NEST + ["cell_id"], how="inner") \
        .join(prev, on=NEST + ["ts", "variable", "level", "src_cell_id"], how="left")
    w = F.col("w").cast("double")
    return j.select(*NEST, "ts", "variable", "level", "cell_id",
                    blend_values(F.col("bg"), F.col("prev"), w).alias("value"))


def seed_warm_start(grid_values: DataFrame, storm_cases: DataFrame) -> DataFrame:
    """First segment of each case: the trial-run state at its start, unblended."""
    cases = parse_cases(storm_cases).select("case_id", F.col("first_segment").alias("segment"), "nests")
    state = nest_state(grid_values, storm_cases, TRIAL_RUN, "start")
    j = state.join(cases, on=["case_id", "segment"], how="inner") \
        .filter((F.col("domain") >= 1) & (F.col("domain") <= F.col("nests")))
    return j.select(*NEST, "ts", "variable", "level", "element_id", "value")


def idw_mean(value: Column, dist: Column) -> Column:
    """Inverse-distance mean of the values that aren't NULL; those at distance 0 take all weight."""
    near = value.isNotNull() & (dist > 0)
    return F.coalesce(F.avg(F.when(dist == 0, value)),
                      F.try_divide(F.sum(F.when(near, value / dist)), F.sum(F.when(near, F.lit(1.0) / dist))))


def idw(values: DataFrame, group: list[str], dist: str = "dist_km", value: str = "value",
        valid: str = "valid") -> DataFrame:
    """Inverse-distance mean per group over valid sources; a source at distance 0 takes all weight."""
    return values.groupBy(*group).agg(idw_mean(F.when(F.col(valid), F.col(value)), F.col(dist)).alias(value))


def remap_idw(grid_values: DataFrame, mesh_cells: DataFrame, variable_attrs: DataFrame,
              storm_cases: DataFrame, k: int = 4) -> DataFrame:
    """Previous production state remapped cell to cell onto the next segment's mesh."""
    dst, src = segment_pairs_cells(mesh_cells)
    left = dst.select(*NEST, "cell_id", *xyz_from_radians(F.col("clon"), F.col("clat")))
    right = src.select(*NEST, "src_cell_id", *xyz_from_radians(F.col("clon"), F.col("clat")))
    near = nearest(left, right, by=NEST, left_key=["cell_id"], right_key=["src_cell_id"], k=k)
    prev = nest_state(grid_values, storm_cases, PRODUCTION_RUN, "start", segment_shift=1)
    prev = cell_variables(prev, variable_attrs)
    m = with_metadata(prev, variable_attrs)
    prev = m.select(*NEST, "mesh_id", "variable", "level", F.col("element_id").alias("src_cell_id"),
                    F.when(is_valid(F.col("value"), F.col("fill")), F.col("value")).alias("value"))
    met = send_packed(prev, near.select(*NEST, "cell_id", "src_cell_id", "dist_km"), on=[*NEST, "src_cell_id"],
                      apart=["mesh_id"], to=[*NEST, "cell_id"], fields=["variable", "level", "value"])
    return met.groupBy(*NEST, "variable", "level", "cell_id").agg(
        idw_mean(F.col("value"), F.col("dist_km")).alias("value"))


def warm_start_inputs(grid_values: DataFrame, mesh_cells: DataFrame, variable_attrs: DataFrame,
                      storm_cases: DataFrame, nests: DataFrame) -> DataFrame:
    """Every background value of ``nests`` (case, segment, domain) with what a warm start does with it.

    ``value`` is the trial run's, ``prev`` the previous segment's remapped to the same cell, ``w`` the
    background's weight and ``action`` the variable's policy; variables to drop are left out.
    """
    previous = remap_idw(grid_values, mesh_cells, variable_attrs, storm_cases).withColumnsRenamed(
        {"value": "prev", "cell_id": "element_id"})
    weights = blend_weights(mesh_cells).select(*NEST, F.col("cell_id").alias("element_id"), F.col("w").cast("double").alias("w"))
    meta = variable_attrs.filter(F.col("product_kind") == "model_state").select(
        "variable", F.transform("dims", lambda d: F.when(d == "cell", F.lit("ncells")).otherwise(d)).alias("dims"))
    bg = nest_state(grid_values, storm_cases, TRIAL_RUN, "start").join(nests, on=NEST, how="left_semi")
    bg = bg.join(small_lookup(meta), on="variable", how="left").withColumn(
        "action", policy_action(F.col("variable"), F.col("dims"))).filter(F.col("action") != "drop")
    return bg.join(weights, on=NEST + ["element_id"], how="left").join(
        previous, on=NEST + ["variable", "level", "element_id"], how="left")


def warm_start_gaps(inputs: DataFrame, mesh_cells: DataFrame, variable_attrs: DataFrame) -> DataFrame:
    """How many cells of each blended field get no sound value, and which input could fill them.

    A cell is ``bad`` if its blend is NULL, or if a fill value in the background has any weight in it.
    Bad cells are split by the input that is usable there: ``from_background``, else ``from_previous``,
    else ``lost``. Fields without bad cells keep their row. ``inputs`` is from ``warm_start_inputs``.
    """
    fills = fill_lookup(variable_attrs).filter(F.col("product_kind") == "model_state").select("variable", "fill")
    cells = mesh_cells.select("mesh_id", F.col("cell_id").alias("element_id"))
    blended = inputs.filter(F.col("action") == "blend").join(cells, on=["mesh_id", "element_id"], how="left_semi") \
        .join(small_lookup(fills), on="variable", how="left")

    def sound(value: str) -> Column:
        v = F.col(value)
        return is_valid(v, F.col("fill")) & (F.abs(v + 999) > 0.01)

    spoilt = ~F.col("background_ok") & F.coalesce(F.col("w") > 0, F.lit(False))
    judged = blended.select(
        *NEST, "variable", "level", "w", F.coalesce(sound("value"), F.lit(False)).alias("background_ok"),
        F.coalesce(sound("prev"), F.lit(False)).alias("previous_ok"),
        blend_values(F.col("value"), F.col("prev"), F.col("w")).isNull().alias("empty"),
    ).withColumn("is_bad", F.col("empty") | spoilt)
    bad, bg, prev = F.col("is_bad"), F.col("background_ok"), F.col("previous_ok")
    return judged.groupBy(*NEST, "variable", "level").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(bad).alias("bad"), F.count_if(bad & bg).alias("from_background"),
        F.count_if(bad & ~bg & prev).alias("from_previous"), F.count_if(bad & ~bg & ~prev).alias("lost"))


def cell_variables(values: DataFrame, variable_attrs: DataFrame) -> DataFrame:
    """Values of variables that live on cells (anything not on the edge dimension)."""
    edge_vars = small_lookup(variable_attrs.filter(F.array_contains("dims", "ncells_2"))
                            .select("variable").distinct())
    return values.join(edge_vars, on="variable", how="left_anti")


__all__ = ["blend_policy", "mesh_overlap", "blend_weights", "blend_fields", "seed_warm_start",
           "remap_idw", "nest_keys", "idw", "PARENT_MESH_ID"]


def reinit_jump(grid_values: DataFrame, mesh_cells: DataFrame, variable_attrs: DataFrame,
                storm_cases: DataFrame, max_km: float = 0.5) -> DataFrame:
    """How far each segment's new state is from the previous segment's final one, per variable and level.

    Cells are compared where the nests share them: with the nearest earlier cell, at most ``max_km``
    away. Variables on edges are left out, and so are fill values, declared or written as -999.
    """
    level = [*NEST, "ts", "variable", "level"]
    on_edges = F.coalesce(F.array_contains("dims", "ncells_2"), F.lit(False))
    attrs = small_lookup(fill_lookup(variable_attrs).filter(F.col("product_kind") == "model_state")
                         .select("variable", "fill", on_edges.alias("on_edges")))

    def state(run: str, cell: str, name: str, segment_shift: int) -> DataFrame:
        rows = nest_state(grid_values, storm_cases, run, "start", segment_shift=segment_shift).join(attrs, on="variable", how="left")
        sound = is_valid(F.col("value"), F.col("fill")) & (F.abs(F.col("value") + 999) > 0.01)
        return rows.filter(~F.coalesce("on_edges", F.lit(False))).select(
            *level, F.col("element_id").alias(cell), F.when(sound, F.col("value")).alias(name))

    new, old = state(TRIAL_RUN, "cell_id", "new", 0), state(PRODUCTION_RUN, "src_cell_id", "old", 1)
    shared = mesh_overlap(mesh_cells).filter(F.col("distance_km") <= max_km).select(*NEST, "cell_id", "src_cell_id")
    met = (new.join(old.select(*level).distinct(), on=level, how="left_semi")
           .join(shared, on=[*NEST, "cell_id"], how="left").join(old, on=[*level, "src_cell_id"], how="left"))
    jump = F.col("new") - F.col("old")
    return met.groupBy(*level).agg(
        F.count(jump).alias("cells"), F.avg(jump).alias("bias"), F.sqrt(F.avg(jump * jump)).alias("rmse"), F.max(F.abs(jump)).alias("max_abs"))
