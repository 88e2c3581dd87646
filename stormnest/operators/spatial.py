"""Exact spatial joins on the sphere, written as equi-joins.

Points carry Cartesian coordinates ``x, y, z`` in km. Because chord distance
is Euclidean, two points within ``r`` of each other differ by at most ``r`` in
each coordinate, so bucketing space into cubes of side ``2 r`` and copying one
side into the 8 cubes that its points can reach finds every pair within ``r``
-- at the poles and across the antimeridian too. Spark plans this as a
sort-merge equi-join on ``(group, cube)``; no nested-loop join appears. Both
sides are always shuffled: Spark's size estimate leaves out the copies, so it
would take the copied side for a small table and gather it in the driver.

Nearest-neighbour search without a radius runs the bounded search with a
growing radius: points that already have ``k`` neighbours within ``r`` are
final (nothing outside the cubes can be nearer), the rest go on with a larger
``r``. The first radius follows from how densely each group's points lie, so a
search meets a bounded number of candidates on coarse and fine meshes alike.
Points far from all others only ever find points on the rim of the searched
ones, so rounds with a large radius leave out what lies within. Each round is
stored so plans stay short and lost executors do not replay earlier rounds.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormnest.functions.geo import MAX_CHORD_KM, chord_km
from stormnest.session import cut_lineage

_CUBE = ["_cx", "_cy", "_cz"]

#: Groups with at most this many points per neighbour wanted are compared whole in one round.
SMALL_GROUP = 64
#: Neighbours that the first search radius aims to hold, per neighbour wanted.
AIMED_AT = 8
#: Pairs that a search round may meet before the radius grows in half steps.
WIDE_STEP_PAIRS = 50_000_000
#: Pairs that one task of a search round should meet.
TASK_PAIRS = 2_000_000
#: Points closer than this are taken for one place when a rim is looked for.
SAME_PLACE_KM = 1e-6
#: Side of the cubes that measure how much of a group's bounding box its points occupy.
COARSE_KM = 100.0


def _cube(c: Column, size: Column) -> Column:
    return F.floor(c / size).cast("long")


def _placed(points: DataFrame, xyz: Sequence[str], radius: Column, copies: bool) -> DataFrame:
    """``points`` with the cube they lie in, or once for each cube that may hold a point within ``radius``."""
    # The margin keeps pairs at exactly the radius together in spite of rounding.
    reach = radius * F.lit(1.000001)
    if not copies:
        return points.select("*", *[_cube(F.col(c), 2 * reach).alias(name) for c, name in zip(xyz, _CUBE)])
    first = [_cube(F.col(c) - reach, 2 * reach) for c in xyz]
    cubes = F.array(*[F.struct(*[(f + d).alias(name) for f, d, name in zip(first, step, _CUBE)])
                      for step in itertools.product((0, 1), repeat=3)])
    return points.select("*", F.inline(cubes))


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    radius_km: float | Column,
    replicate: str = "right",
) -> DataFrame:
    """All (left, right) pairs of the same group with chord distance <= radius.

    The radius is one number, or a column of ``by`` so that each group has its own.

    ``left`` has columns ``by`` + its own + ``x, y, z``; ``right`` has ``by`` +
    its own + ``rx, ry, rz``. The result has both sides' columns and ``dist_km``.
    ``replicate`` names the side copied into neighbouring cubes; pick the smaller one.
    """
    by = list(by)
    size = radius_km if isinstance(radius_km, Column) else F.lit(float(radius_km))
    lb = _placed(left, ("x", "y", "z"), size, copies=replicate == "left")
    rb = _placed(right, ("rx", "ry", "rz"), size, copies=replicate == "right")
    joined = lb.join(rb.hint("merge"), on=by + _CUBE, how="inner")
    d = chord_km(F.col("x"), F.col("y"), F.col("z"), F.col("rx"), F.col("ry"), F.col("rz"))
    return joined.withColumn("dist_km", d).filter(F.col("dist_km") <= size).drop(*_CUBE)


def nearest_within(left: DataFrame, right: DataFrame, by: Sequence[str], radius: Column, k: int,
                   keep: Sequence[str], tasks: int = 1) -> DataFrame:
    """The ``k`` nearest right points within ``radius`` of each left point, with ``rank`` and their number ``_found``.

    The right points that matter in a cube are one array there, so each left point meets a single
    row and picks its neighbours from it; the pairs are never rows to sort or shuffle. ``keep`` names
    the right columns to return, which also settle ties. With more than one of ``tasks``, the cubes are
    dealt to so many: rows are small here next to the work they make, by which Spark can't judge.
    """
    by = list(by)
    packed = _placed(right, ("rx", "ry", "rz"), radius, copies=True).groupBy(*by, *_CUBE).agg(
        F.collect_list(F.struct("rx", "ry", "rz", *keep)).alias("_points"))
    placed = _placed(left, ("x", "y", "z"), radius, copies=False)
    if tasks > 1:
        placed = placed.repartition(tasks, *by, *_CUBE)
    met = placed.join(packed.hint("merge"), on=by + _CUBE, how="inner")
    measured = F.transform("_points", lambda p: F.struct(
        chord_km(F.col("x"), F.col("y"), F.col("z"), p["rx"], p["ry"], p["rz"]).alias("dist_km"), *[p[c].alias(c) for c in keep]))
    close = F.filter(measured, lambda p: p["dist_km"] <= radius)
    best = F.array_compact(F.array(F.array_min(close))) if k == 1 else F.slice(F.array_sort(close), 1, k)
    ranked = met.select(*left.columns, best.alias("_best")).select("*", F.posexplode("_best").alias("_place", "_point"))
    return ranked.select(*left.columns, "_point.*", (F.col("_place") + 1).alias("rank"), F.size("_best").alias("_found"))


def rim(points: DataFrame, by: Sequence[str], reach: Column, k: int) -> DataFrame:
    """The points that can be among the ``k`` nearest of a place with fewer than ``k`` points within ``reach``.

    A point with ``k`` others within ``reach`` in each of the eight sectors around it can't: seen from such
    a place, those in the sector towards it are all nearer. ``points`` lie on the sphere and have ``by``,
    which fixes ``reach``, and ``rx, ry, rz``.
    """
    place = [*by, "rx", "ry", "rz"]
    others = _placed(points.select(*by, *[F.col(f"r{c}").alias(f"_o{c}") for c in "xyz"]), ("_ox", "_oy", "_oz"), reach, copies=True)
    places = _placed(points.select(*place).distinct(), ("rx", "ry", "rz"), reach, copies=False)
    x, y, z = (F.col(f"r{c}") for c in "xyz")
    dx, dy, dz = (F.col(f"_o{c}") - F.col(f"r{c}") for c in "xyz")
    met = places.join(others.hint("merge"), on=[*by, *_CUBE], how="inner").select(
        *place, *_CUBE, F.sqrt(dx * dx + dy * dy + dz * dz).alias("_apart"),
        ((x * dy - y * dx) * F.sqrt(x * x + y * y + z * z)).alias("_east"),
        ((x * x + y * y) * dz - z * (x * dx + y * dy)).alias("_north"))
    sector = (F.when(F.col("_east") > 0, 1).otherwise(0) + F.when(F.col("_north") > 0, 2).otherwise(0)
              + F.when(F.abs("_east") > F.abs("_north"), 4).otherwise(0))
    met = met.filter((F.col("_apart") > SAME_PLACE_KM) & (F.col("_apart") <= reach)).select(*place, *_CUBE, sector.alias("_sector"))
    # Each place lies in one cube, so its sectors are counted in the task that made the pairs.
    counted = met.groupBy(*by, *_CUBE, "rx", "ry", "rz").agg(*[F.count_if(F.col("_sector") == i).alias(f"_s{i}") for i in range(8)])
    inner = counted.filter(F.least(*[f"_s{i}" for i in range(8)]) >= k).select(*place)
    return points.join(inner.hint("merge"), on=place, how="left_anti").select(*points.columns)


def first_radius(points: DataFrame, by: Sequence[str], k: int, limit: float) -> DataFrame:
    """Number of points (``_n``) and first search radius (``_r``) of every group of ``points``.

    The radius is that of a disc with ``AIMED_AT * k`` points at the group's mean density. The
    occupied area is the bounding box's or that of the coarse cubes with points, whichever is
    smaller. Small groups start with ``limit``: comparing them whole costs less than a round.
    """
    spans = [F.max(c) - F.min(c) for c in ("rx", "ry", "rz")]
    cube = F.xxhash64(*[_cube(F.col(c), F.lit(COARSE_KM)) for c in ("rx", "ry", "rz")])
    stats = points.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.approx_count_distinct(cube).alias("_cubes"),
                                    *[s.alias(f"_s{i}") for i, s in enumerate(spans)])
    a, b, c = (F.col(f"_s{i}") for i in range(3))
    area = F.least(a * b + b * c + a * c, F.col("_cubes") * F.lit(COARSE_KM**2))
    radius = F.sqrt(F.lit(AIMED_AT * k / math.pi) * area / F.col("_n"))
    small = (F.col("_n") <= SMALL_GROUP * k) | (radius <= 0)
    return stats.select(*by, "_n", F.when(small, F.lit(limit)).otherwise(F.least(radius, F.lit(limit))).alias("_r"))


def nearest(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_key: Sequence[str],
    right_key: Sequence[str],
    k: int = 1,
    growth: float = 4.0,
    max_km: float | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` nearest right points of every left point in the same group.

    ``left``: ``by`` + ``left_key`` + ``x, y, z``. ``right``: ``by`` +
    ``right_key`` + ``carry`` + ``x, y, z``. Returns ``by`` + ``left_key`` +
    ``right_key`` + ``carry`` + ``dist_km`` + ``rank`` (1 = nearest); ties go to
    the smaller right key. Left points whose group has no right point get no
    row (left-join the result to keep them). With ``max_km`` only neighbours
    within that distance count, and fewer than ``k`` rows may come back.

    The side with fewer rows is the one copied into neighbouring cubes.
    """
    by, left_key, right_key, carry = list(by), list(left_key), list(right_key), list(carry)
    limit = float(max_km) if max_km is not None else MAX_CHORD_KM * 1.0001
    group = by or ["_all"]
    r_side = right.select(*by, *right_key, *carry,
                          F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("z").alias("rz"))
    remaining = left.select(*by, *left_key, "x", "y", "z")
    if not by:
        r_side, remaining = (d.withColumn("_all", F.lit(0)) for d in (r_side, remaining))
    r_side = cut_lineage(r_side)
    groups = cut_lineage(first_radius(r_side, group, k, limit))
    n_right, largest = (n or 0 for n in groups.agg(F.sum("_n"), F.max("_n")).first())
    remaining = cut_lineage(remaining.join(groups, on=group, how="inner"))
    point = group + left_key
    out_cols = by + left_key + right_key + carry + ["dist_km", "rank"]
    parts: list[DataFrame] = []
    factor, before = 1.0, 0.0
    r_side = r_side.join(groups.select(*group, "_r"), on=group, how="inner")
    while True:
        n_left = remaining.count()
        if not n_left and parts:
            break
        radius = F.least(F.col("_r") * F.lit(factor), F.lit(limit))
        near = r_side.filter(F.col("_r") * F.lit(before) < limit)
        if n_left >= n_right:
            ranked = nearest_within(remaining, near, group + ["_r"], radius, k, right_key + carry,
                                    tasks=math.ceil(n_left * min(largest, AIMED_AT * k * factor**2) / TASK_PAIRS))
        else:
            cand = pairs_within(remaining, near, group + ["_r"], radius, replicate="left")
            order = Window.partitionBy(*point).orderBy("dist_km", *right_key)
            ranked = cand.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
                .withColumn("_found", F.max("rank").over(Window.partitionBy(*point)))
        ranked = cut_lineage(ranked.select(*dict.fromkeys(point + out_cols), "_n", "_r", "_found"))
        done = ranked.filter((F.col("_found") >= F.least(F.lit(k), F.col("_n"))) | (radius >= limit))
        parts.append(done.select(*out_cols))
        if not n_left:
            break
        found = done.filter(F.col("rank") == 1).select(*point)
        remaining = cut_lineage(remaining.filter(radius < limit).join(found.hint("merge"), on=point, how="left_anti"))
        # A wide step saves rounds; where the right points lie densely, it also meets far more of them.
        pairs = n_left * min(largest, AIMED_AT * k * (factor * growth) ** 2)
        if factor > 1 and pairs > n_right * AIMED_AT * k * factor**2 / 4:
            r_side = cut_lineage(rim(near.filter(radius < limit), group + ["_r"], radius / 2, k))
            n_right, largest = (n or 0 for n in r_side.groupBy(*group).count().agg(F.sum("count"), F.max("count")).first())
            pairs = n_left * min(largest, AIMED_AT * k * (factor * growth) ** 2)
        before, factor = factor, factor * (growth if pairs <= WIDE_STEP_PAIRS else math.sqrt(growth))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
