"""Nearest-neighbour search against brute force, on meshes of very different spacing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stormnest.functions.geo import MAX_CHORD_KM, xyz_from_degrees
from stormnest.operators.spatial import first_radius, nearest, pairs_within, rim


def _points(spark, rows: np.ndarray, group: str, key: str):
    frame = spark.createDataFrame(pd.DataFrame({"g": group, key: np.arange(len(rows)), "lon": rows[:, 0], "lat": rows[:, 1]}))
    return frame.select("g", key, *xyz_from_degrees(F.col("lon"), F.col("lat")))


@pytest.mark.parametrize("k", [1, 4])
def test_equals_brute_force_for_dense_sparse_and_tiny_groups(spark, k):
    rng = np.random.default_rng(5)
    near_pole = np.c_[rng.uniform(-180, 180, 400), rng.uniform(88, 90, 400)]
    groups = {
        "dense": (rng.uniform(0, 1, (300, 2)), rng.uniform(0, 1, (2000, 2))),
        "apart": (rng.uniform(0, 1, (50, 2)), rng.uniform(40, 41, (1000, 2))),
        "pole": (near_pole[:100], near_pole[100:]),
        "tiny": (rng.uniform(-90, 90, (20, 2)), rng.uniform(-90, 90, (3, 2))),
    }
    left, right = None, None
    for name, (a, b) in groups.items():
        a, b = _points(spark, a, name, "a"), _points(spark, b, name, "b")
        left, right = (a, b) if left is None else (left.union(a), right.union(b))
    got = nearest(left, right, by=["g"], left_key=["a"], right_key=["b"], k=k).toPandas()
    found = {key: rows.sort_values("rank").b.tolist() for key, rows in got.groupby(["g", "a"])}
    lp, rp = left.toPandas(), right.toPandas()
    for name in groups:
        a, b = lp[lp.g == name], rp[rp.g == name]
        d = np.linalg.norm(a[["x", "y", "z"]].to_numpy()[:, None] - b[["x", "y", "z"]].to_numpy()[None], axis=2)
        order = np.argsort(d, axis=1, kind="stable")[:, :k]
        for i, key in enumerate(a.a):
            assert found[name, key] == b.b.to_numpy()[order[i]].tolist()


def test_without_groups_and_within_a_distance(spark):
    left = _points(spark, np.array([[0.0, 0.0], [50.0, 0.0]]), "x", "a").drop("g")
    right = _points(spark, np.array([[0.0, 0.1], [0.0, 0.1], [0.0, 1.0]]), "x", "b").drop("g")
    got = nearest(left, right, by=[], left_key=["a"], right_key=["b"], max_km=100.0).collect()
    assert [(r.a, r.b, r["rank"]) for r in got] == [(0, 0, 1)]
    assert nearest(left, right.limit(0), by=[], left_key=["a"], right_key=["b"]).isEmpty()


def test_first_radius_keeps_candidates_few_on_a_fine_mesh(spark):
    """120,000 cells 1 km apart: the first search holds some tens of neighbours, not thousands."""
    cells = spark.range(120_000).select(
        F.lit("fine").alias("g"), (20 + F.floor(F.col("id") / 400) / 111.2).alias("lat"),
        (F.col("id") % 400 / 104.0).alias("lon")).select("g", *xyz_from_degrees(F.col("lon"), F.col("lat")))
    points = cells.select("g", F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("z").alias("rz"))
    radius = first_radius(points, ["g"], 1, MAX_CHORD_KM).first()._r
    assert 1.0 < radius and np.pi * radius**2 < 64


@pytest.mark.parametrize("k", [1, 4])
def test_rim_holds_all_that_far_points_find(spark, k):
    """Of a dense patch with copied points, only its rim is met from afar."""
    rng = np.random.default_rng(7)
    patch = np.r_[np.c_[rng.uniform(10, 12, 6000), rng.uniform(30, 32, 6000)], [[11.0, 31.0]] * 6]
    patch = np.r_[patch, patch[:500]]
    inner = _points(spark, patch, "g", "b").select("g", "b", *[F.col(c).alias(f"r{c}") for c in "xyz"])
    kept = rim(inner, ["g"], F.lit(20.0), k).toPandas()
    assert len(kept) < len(patch) / 4
    away = _points(spark, np.r_[rng.uniform(8, 14, (100, 2)) + [0, 20], np.c_[rng.uniform(-180, 180, 100), rng.uniform(-90, 90, 100)]], "g", "a")
    far = away.toPandas()[["x", "y", "z"]].to_numpy()
    places = inner.toPandas()
    apart = np.linalg.norm(far[:, None] - places[["rx", "ry", "rz"]].to_numpy()[None], axis=2)
    far, apart = far[apart.min(axis=1) > 20.0], apart[apart.min(axis=1) > 20.0]
    left = np.linalg.norm(far[:, None] - kept[["rx", "ry", "rz"]].to_numpy()[None], axis=2)
    assert len(far) > 50
    assert np.array_equal(np.sort(apart, axis=1)[:, :k], np.sort(left, axis=1)[:, :k])


@pytest.mark.parametrize("replicate", ["left", "right"])
def test_copied_points_are_never_broadcast(spark, capsys, replicate):
    """Spark takes the copies for as small as the points they were made from."""
    left = spark.range(10).select(F.lit("g").alias("g"), "id", *[F.rand(i).alias(c) for i, c in enumerate("xyz")])
    right = left.toDF("g", "other", "rx", "ry", "rz")
    pairs = pairs_within(left, right, ["g"], 0.5, replicate=replicate)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    far = F.sqrt((F.col("x") - F.col("rx")) ** 2 + (F.col("y") - F.col("ry")) ** 2 + (F.col("z") - F.col("rz")) ** 2)
    assert pairs.count() == left.join(right, "g").filter(far <= 0.5).count()
