"""Storm tracking from 10 m wind frames.

Relative vorticity by centred differences, a separable Gaussian smoothing,
connected regions above a threshold in every frame, and chains of region
centres across consecutive frames. Every step runs over all frames at once:
neighbour exchanges are equi-joins or grouped shuffles on grid indices, and
the two iterative steps (region labelling and chain heads) are bounded
rounds of such shuffles, checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormnest.functions.geo import EARTH_RADIUS_KM, chord_km, unit_lat_deg, unit_lon_deg, wrap_lon_deg, xyz_from_degrees
from stormnest.functions.timefmt import hours_between
from stormnest.operators.spatial import nearest
from stormnest.operators.track import best_fit_track, clean_track, track_quality
from stormnest.session import cut_lineage, small_lookup

GRID = ["ts", "ix", "iy"]
M_PER_DEG = EARTH_RADIUS_KM * 1000.0 * math.pi / 180.0
DEFAULT_SMOOTH_KM = 100.0
DEFAULT_THRESHOLD = 5e-5  # 1/s, smoothed relative vorticity
DEFAULT_LINK_KM = 500.0


def _gather(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Each grid point with the values and positions of its four neighbours (same ts)."""
    roles = {"c": (0, 0), "w": (1, 0), "e": (-1, 0), "s": (0, 1), "n": (0, -1)}
    sends = F.array(*[F.struct(F.lit(r).alias("role"), (F.col("ix") + dx).alias("tx"), (F.col("iy") + dy).alias("ty"))
                      for r, (dx, dy) in roles.items()])
    sent = df.select("ts", "ix", "iy", "lon", "lat", *value_cols, F.explode(sends).alias("m")).select(
        "ts", F.col("m.tx").alias("ix"), F.col("m.ty").alias("iy"), F.col("m.role").alias("role"),
        "lon", "lat", *value_cols)
    cols = ["lon", "lat", *value_cols]
    g = sent.groupBy(*GRID).agg(
        F.count_if(F.col("role") == "c").alias("_self"),
        *[F.max(F.when(F.col("role") == r, F.col(c))).alias(f"{r}_{c}") for r in roles for c in cols],
        *[F.max(F.when(F.col("role") == r, F.lit(True))).alias(f"has_{r}") for r in roles],
    )
    return g.filter(F.col("_self") > 0)


def vorticity(wind_frames: DataFrame) -> DataFrame:
    """``dv/dx - du/dy`` at every grid point and time.

    NULL where one of the four neighbours is missing or lacks a wind component.
    """
    g = _gather(wind_frames, ["u10", "v10"])
    dx = (F.col("e_lon") - F.col("w_lon")) * F.lit(M_PER_DEG) * F.cos(F.radians(F.col("c_lat")))
    dy = (F.col("n_lat") - F.col("s_lat")) * F.lit(M_PER_DEG)
    vort = F.try_divide(F.col("e_v10") - F.col("w_v10"), dx) - F.try_divide(F.col("n_u10") - F.col("s_u10"), dy)
    whole = reduce(and_, [F.col(f"{side}_{c}").isNotNull() for side in "ewns" for c in ("u10", "v10")])
    return g.select(*GRID, F.col("c_lon").alias("lon"), F.col("c_lat").alias("lat"), F.when(whole, vort).alias("vorticity"))


def _grid_reach(field: DataFrame, sigma_km: float) -> int:
    """Index offsets covering three standard deviations at the grid's finest spacing."""
    s = field.groupBy("ts").agg(
        F.try_divide(F.max("lon") - F.min("lon"), F.max("ix") - F.min("ix")).alias("dlon"),
        F.try_divide(F.max("lat") - F.min("lat"), F.max("iy") - F.min("iy")).alias("dlat"),
        F.max(F.abs("lat")).alias("alat"),
    ).agg(F.min("dlon").alias("dlon"), F.min("dlat").alias("dlat"), F.max("alat").alias("alat")).first()
    steps = []
    if s.dlon:
        steps.append(abs(s.dlon) * M_PER_DEG / 1000.0 * math.cos(math.radians(min(s.alat or 0.0, 89.0))))
    if s.dlat:
        steps.append(abs(s.dlat) * M_PER_DEG / 1000.0)
    step = min(steps) if steps else sigma_km
    return max(1, int(math.ceil(3.0 * sigma_km / max(step, 1e-6))))


def _pass(field: DataFrame, value: str, axis: str, reach: int, sigma_km: float) -> DataFrame:
    """One separable Gaussian pass along ``axis`` (ix or iy), normalised over present neighbours.

    Grid lines are cut into blocks of ``reach`` points. Each value goes to its own block and the two
    beside it, where it meets all points it can reach, so a wider reach shuffles no more rows. The
    sums end in the tasks that made the pairs, since each point belongs to one block.
    """
    block = F.floor(F.col(axis) / F.lit(reach))
    across = "iy" if axis == "ix" else "ix"
    sent = field.filter(F.col(value).isNotNull()).select(
        "ts", across, F.col(axis).alias("_from"), F.col("lon").alias("slon"), F.col("lat").alias("slat"),
        F.col(value).alias("sv"), F.explode(F.array(block - 1, block, block + 1)).alias("_block"))
    recv = field.select(*GRID, "lon", "lat")
    met = recv.withColumn("_block", block).join(sent.hint("merge"), on=["ts", across, "_block"], how="inner").filter(
        F.abs(F.col(axis) - F.col("_from")) <= reach)
    if axis == "ix":
        d_km = (F.col("slon") - F.col("lon")) * F.lit(M_PER_DEG / 1000.0) * F.cos(F.radians(F.col("lat")))
    else:
        d_km = (F.col("slat") - F.col("lat")) * F.lit(M_PER_DEG / 1000.0)
    w = F.exp(-(d_km * d_km) / F.lit(2.0 * sigma_km * sigma_km))
    agg = met.groupBy("ts", across, "_block", axis).agg(F.try_divide(F.sum(w * F.col("sv")), F.sum(w)).alias(value))
    return recv.join(agg.drop("_block").hint("merge"), on=GRID, how="left")


def gaussian_smooth(field: DataFrame, value: str = "vorticity", sigma_km: float = DEFAULT_SMOOTH_KM) -> DataFrame:
    """The field convolved with a Gaussian of standard deviation ``sigma_km`` in each frame."""
    reach = _grid_reach(field, sigma_km)
    once = _pass(field.select(*GRID, "lon", "lat", value), value, "ix", reach, sigma_km)
    return _pass(once, value, "iy", reach, sigma_km)


def detect_features(smoothed: DataFrame, value: str = "vorticity",
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Connected regions (four-neighbour) of points above ``threshold`` in every frame.

    Labels start as each point's own index and repeatedly take the smallest
    label among the point and its neighbours; all frames advance together
    and rounds stop when no label changes. Returns one row per region:
    ``ts``, ``feature_id`` (smallest member index), ``points``, the
    value-weighted centre ``lon``, ``lat`` and the peak value.
    """
    above = smoothed.filter(F.col(value) > F.lit(threshold)).select(*GRID, "lon", "lat", value)
    nodes = cut_lineage(above.select(*GRID, "lon", "lat", value,
                                     (F.col("iy").cast("long") * F.lit(1 << 31) + F.col("ix")).alias("label")))
    labels = nodes.select(*GRID, "label")
    node_id = F.col("iy").cast("long") * F.lit(1 << 31) + F.col("ix")
    while True:
        spread = F.array(*[F.struct((F.col("ix") + dx).alias("tx"), (F.col("iy") + dy).alias("ty"))
                           for dx, dy in ((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1))])
        sent = labels.select("ts", "label", F.explode(spread).alias("m")).select(
            "ts", F.col("m.tx").alias("ix"), F.col("m.ty").alias("iy"), "label")
        best = sent.groupBy(*GRID).agg(F.min("label").alias("new"))
        merged = labels.join(best, on=GRID, how="inner").select(*GRID, "label", "new")
        # Shortcut: a label names a member of the same region, so a point may
        # also take that member's new label; long regions then need far fewer
        # rounds than their diameter.
        jump = merged.select("ts", node_id.alias("new"), F.col("new").alias("_via"))
        merged = merged.join(jump, on=["ts", "new"], how="left").select(
            *GRID, "label", F.least("new", F.coalesce("_via", "new")).alias("new"))
        merged = cut_lineage(merged)
        if merged.filter(F.col("new") < F.col("label")).isEmpty():
            break
        labels = merged.select(*GRID, F.col("new").alias("label"))
    members = nodes.drop("label").join(labels, on=GRID, how="inner")
    xyz = xyz_from_degrees(F.col("lon"), F.col("lat"))
    w = F.col(value)
    feats = members.select("ts", "label", w.alias("w"), *xyz).groupBy("ts", "label").agg(
        F.count(F.lit(1)).alias("points"), F.max("w").alias("peak"),
        F.sum(F.col("w") * F.col("x")).alias("sx"), F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("z")).alias("sz"))
    return feats.select(
        "ts", F.col("label").alias("feature_id"), F.col("points").cast("bigint").alias("points"),
        unit_lon_deg(F.col("sx"), F.col("sy")).alias("lon"),
        unit_lat_deg(F.col("sx"), F.col("sy"), F.col("sz")).alias("lat"), F.col("peak").alias(value))


def link_features(features: DataFrame, max_km: float = DEFAULT_LINK_KM) -> DataFrame:
    """Chains of features across consecutive frames.

    Features of a frame and the next frame are linked when each is the
    other's nearest within ``max_km``. A chain is named by its first feature;
    chain heads are found by pointer jumping (about log2 of the longest chain
    rounds). Returns ``track_id``, ``ts``, ``feature_id``, ``lon``, ``lat``.
    """
    frames = features.select("ts").distinct()
    nxt = frames.withColumn("next_ts", F.lead("ts").over(Window.orderBy("ts")))
    f = features.select("ts", "feature_id", *xyz_from_degrees(F.col("lon"), F.col("lat")), "lon", "lat")
    f = cut_lineage(f.join(nxt, on="ts", how="inner"))
    key = F.struct("ts", "feature_id")
    a = f.select(F.col("next_ts").alias("pair"), key.alias("a"), "x", "y", "z").filter(F.col("pair").isNotNull())
    b = f.select(F.col("ts").alias("pair"), key.alias("b"), "x", "y", "z")
    fwd = nearest(a, b, by=["pair"], left_key=["a"], right_key=["b"], k=1, max_km=max_km)
    bwd = nearest(b, a, by=["pair"], left_key=["b"], right_key=["a"], k=1, max_km=max_km)
    links = fwd.select("a", "b").join(bwd.select("a", "b"), on=["a", "b"], how="inner")
    ptr = f.select(key.alias("node")).join(links.select(F.col("b").alias("node"), F.col("a").alias("ptr")),
                                           on="node", how="left")
    ptr = cut_lineage(ptr.select("node", F.coalesce("ptr", "node").alias("ptr")))
    while True:
        hop = ptr.alias("p").join(ptr.alias("q"), F.col("p.ptr") == F.col("q.node"), "left").select(
            F.col("p.node").alias("node"), F.coalesce(F.col("q.ptr"), F.col("p.ptr")).alias("ptr"),
            (F.col("q.ptr") != F.col("p.ptr")).alias("moved"))
        hop = cut_lineage(hop)
        if hop.filter(F.coalesce("moved", F.lit(False))).isEmpty():
            ptr = hop.select("node", "ptr")
            break
        ptr = hop.select("node", "ptr")
    heads = ptr.select(F.col("node.ts").alias("ts"), F.col("node.feature_id").alias("feature_id"),
                       F.col("ptr").alias("head"))
    named = heads.join(f.select("ts", "feature_id", "lon", "lat"), on=["ts", "feature_id"], how="inner")
    track_id = F.xxhash64(F.col("head.ts"), F.col("head.feature_id"))
    return named.select(track_id.alias("track_id"), "ts", "feature_id", "lon", "lat")


def score_tracks(tracks: DataFrame, observed: DataFrame) -> DataFrame:
    """Mean chord distance of each candidate track from each observed track over common times."""
    o = observed.select(F.col("track_id").alias("observed_track_id"), "ts",
                        *xyz_from_degrees(F.col("lon"), F.col("lat"), prefix="o"))
    m = tracks.select(F.col("track_id").alias("candidate_track_id"), "ts",
                      *xyz_from_degrees(F.col("lon"), F.col("lat"), prefix="m"))
    d = chord_km(F.col("ox"), F.col("oy"), F.col("oz"), F.col("mx"), F.col("my"), F.col("mz"))
    pairs = o.join(m, on="ts", how="inner").withColumn("d", d)
    scored = pairs.groupBy("observed_track_id", "candidate_track_id").agg(
        F.count(F.lit(1)).alias("n_common"), F.avg("d").alias("mean_km"))
    w = Window.partitionBy("observed_track_id").orderBy("mean_km", "candidate_track_id")
    return scored.withColumn("rank", F.row_number().over(w))


def wind_profile(wind_frames: DataFrame, track_fixes: DataFrame, ring_km: float = 25.0, max_km: float = 300.0) -> DataFrame:
    """Mean swirling wind in rings around the centre of each best-fit candidate track.

    The wind counts as positive if it blows anticlockwise. A calm inner ring within a windy one is
    an eye. Frames without a fix at their time, and points without wind or exactly at the centre,
    take no part.
    """
    best = best_fit_track(track_fixes).filter(F.col("rank") == 1).select(F.col("candidate_track_id").alias("track_id"))
    fixes = clean_track(track_fixes).join(best, on="track_id", how="left_semi")
    centres = fixes.groupBy("track_id", "ts").agg(F.min_by(F.struct("lon", "lat"), "point_id").alias("c"))
    centres = centres.select("track_id", "ts", F.col("c.lon").alias("clon"), F.col("c.lat").alias("clat"))

    windy = wind_frames.filter(~F.isnan(F.col("u10") + F.col("v10")) & (F.col("u10") + F.col("v10")).isNotNull())
    near = windy.join(small_lookup(centres), on="ts").withColumn("distance", chord_km(
        *xyz_from_degrees(F.col("lon"), F.col("lat")), *xyz_from_degrees(F.col("clon"), F.col("clat"))))
    dx = wrap_lon_deg(F.col("lon") - F.col("clon")) * F.cos(F.radians(F.col("clat")))
    dy = F.col("lat") - F.col("clat")
    swirl = near.filter(F.col("distance") < max_km).select(
        "track_id", "ts", F.floor(F.col("distance") / ring_km).cast("int").alias("ring"),
        F.try_divide(F.col("v10") * dx - F.col("u10") * dy, F.sqrt(dx * dx + dy * dy)).alias("wind"))
    rings = swirl.filter(F.col("wind").isNotNull()).groupBy("track_id", "ts", "ring").agg(
        F.count(F.lit(1)).alias("points"), F.avg("wind").alias("mean_wind"))
    return rings.select("track_id", "ts", "ring", (ring_km * (F.col("ring") + 1)).alias("outer_km"), "points", "mean_wind")


def _life_cycles(track_fixes: DataFrame) -> DataFrame:
    """Time of each track's lowest pressure, the fall from the highest one before and the rise after.

    Of equal lowest pressures, the earliest counts.
    """
    p = F.col("pressure_hpa")
    fixes = clean_track(track_fixes).filter(p.isNotNull() & ~F.isnan(p)).select("track_id", "ts", "pressure_hpa")
    peaks = fixes.groupBy("track_id").agg(F.min(F.struct("pressure_hpa", "ts")).alias("peak"))
    highest = lambda when: F.max(F.when(when, p - F.col("peak.pressure_hpa")))
    return fixes.join(peaks, on="track_id").groupBy("track_id", F.col("peak.ts").alias("peak_ts")).agg(
        F.coalesce(highest(F.col("ts") < F.col("peak.ts")), F.lit(0.0)).alias("deepening"),
        F.coalesce(highest(F.col("ts") > F.col("peak.ts")), F.lit(0.0)).alias("filling"))


def reference_run_check(wind_frames: DataFrame, track_fixes: DataFrame) -> DataFrame:
    """Whether a driving run holds each observed storm well enough to cut segments from it.

    Per observed track: how close its best candidate comes, how much later that one is deepest,
    how both deepen and fill, and the ring of the candidate's strongest mean wind. ``has_eye`` tells
    whether a weaker ring lies within that one at the same time.
    """
    life = _life_cycles(track_fixes)
    side = lambda name: life.select(F.col("track_id").alias(f"{name}_track_id"), F.col("peak_ts").alias(f"_{name}_peak"),
                                    F.col("deepening").alias(f"_{name}_deepening"), F.col("filling").alias(f"_{name}_filling"))
    inner = Window.partitionBy("track_id", "ts").orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
    weaker = F.coalesce(F.min("mean_wind").over(inner) < F.col("mean_wind"), F.lit(False))
    rings = wind_profile(wind_frames, track_fixes).withColumn("has_eye", weaker)
    walls = rings.groupBy(F.col("track_id").alias("candidate_track_id")).agg(
        F.min_by(F.struct("outer_km", "has_eye"), F.struct(-F.col("mean_wind"), "ts", "ring")).alias("wall"))
    out = (track_quality(track_fixes).join(side("observed"), on="observed_track_id", how="left")
           .join(side("candidate"), on="candidate_track_id", how="left").join(walls, on="candidate_track_id", how="left"))
    return out.select(
        "observed_track_id", "candidate_track_id", "mean_km", "max_dp_hpa", F.col("passes").alias("track_ok"),
        hours_between(F.col("_candidate_peak"), F.col("_observed_peak")).alias("lag_hours"),
        F.col("_observed_deepening").alias("observed_deepening"), F.col("_observed_filling").alias("observed_filling"),
        F.col("_candidate_deepening").alias("model_deepening"), F.col("_candidate_filling").alias("model_filling"),
        F.col("wall.outer_km").alias("eyewall_km"), F.col("wall.has_eye").alias("has_eye"))
