"""The simulated storm in stored model states: where it is, and how strong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormnest.functions.geo import chord_km, xyz_from_degrees, xyz_from_radians
from stormnest.functions.values import fill_lookup, is_valid
from stormnest.operators.blend import NEST, PRODUCTION_RUN, TRIAL_RUN, nest_keys
from stormnest.operators.fields import current_values
from stormnest.operators.track import clean_track
from stormnest.session import small_lookup

WRITTEN_FILL = -999.0


def sound_states(grid_values: DataFrame, variable_attrs: DataFrame, variables: list[str]) -> DataFrame:
    """Current, usable values of ``variables`` in the nests' trial and production states.

    Fill values are left out, whether declared or written as -999 all the same.
    """
    raw = grid_values.filter(F.col("run").isin(TRIAL_RUN, PRODUCTION_RUN) & F.col("variable").isin(variables))
    keyed = current_values(raw).select("*", *nest_keys(F.col("mesh_id"))).filter(F.col("case_id").isNotNull())
    fills = fill_lookup(variable_attrs).filter(F.col("product_kind") == "model_state").select("variable", "fill")
    known = keyed.join(small_lookup(fills), on="variable", how="left")
    sound = is_valid(F.col("value"), F.col("fill")) & (F.abs(F.col("value") - WRITTEN_FILL) > 0.01)
    return known.filter(sound).drop("fill", "written_at")


def follow_storm(grid_values: DataFrame, mesh_cells: DataFrame, storm_cases: DataFrame, track_fixes: DataFrame,
                 variable_attrs: DataFrame) -> DataFrame:
    """Centre, lowest pressure, strongest wind and drift off the planned track at every stored state.

    Each state is read in its finest nest that has pressure, at the level nearest the ground. The
    centre is the cell with the lowest pressure; a ``boundary_row`` from 1 to 8 there means that the
    storm has reached the nest's rim. ``max_wind`` and its distance ``wind_km`` from the centre are NULL
    without a cell that has both wind components, ``drift_km`` without a fix of the track at that time.
    """
    state = ["case_id", "segment", "run", "ts"]
    cases = storm_cases.select("case_id", "track_id")
    cells = mesh_cells.select("mesh_id", F.col("cell_id").alias("element_id"), F.col("refin_c_ctrl").cast("int").alias("row"),
                              F.degrees("clon").alias("lon"), F.degrees("clat").alias("lat"),
                              *xyz_from_radians(F.col("clon"), F.col("clat")))
    one = lambda name: F.max(F.when(F.col("variable") == name, F.col("value"))).alias(name)
    columns = sound_states(grid_values, variable_attrs, ["pres", "u", "v"]).join(cases, on="case_id", how="left_semi") \
        .groupBy(*NEST, "run", "ts", "mesh_id", "level", "element_id").agg(one("pres"), one("u"), one("v"))
    placed = columns.join(cells, on=["mesh_id", "element_id"], how="inner")

    # The smallest struct is the lowest pressure (strongest wind); ties go to the lowest cell id.
    centre = F.min(F.when(F.col("pres").isNotNull(), F.struct("pres", "element_id", "lon", "lat", "row", "x", "y", "z")))
    calm = -F.sqrt(F.col("u") * F.col("u") + F.col("v") * F.col("v"))
    wind = F.min(F.when(calm.isNotNull(), F.struct(calm.alias("calm"), "element_id", "x", "y", "z")))
    levels = placed.groupBy(*state, "domain", "level").agg(centre.alias("c"), wind.alias("w")).filter("c IS NOT NULL")
    finest = levels.groupBy(*state).agg(F.max(F.struct("domain", "level", "c", "w")).alias("s")).select(*state, "s.*")

    fixes = clean_track(track_fixes).join(cases, on="track_id", how="inner").select(
        "case_id", "ts", *xyz_from_degrees(F.col("lon"), F.col("lat"), prefix="f"))
    away = chord_km(*(F.col(n) for n in ("c.x", "c.y", "c.z", "fx", "fy", "fz")))
    drift = finest.join(fixes, on=["case_id", "ts"], how="inner").groupBy(*state).agg(F.min(away).alias("drift_km"))
    return finest.join(drift, on=state, how="left").select(
        *state, "domain", "level", "c.lon", "c.lat", F.col("c.pres").alias("min_pres"), F.col("c.row").alias("boundary_row"),
        (-F.col("w.calm")).alias("max_wind"),
        chord_km(*(F.col(n) for n in ("c.x", "c.y", "c.z", "w.x", "w.y", "w.z"))).alias("wind_km"), "drift_km")
