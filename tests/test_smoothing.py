"""Gaussian smoothing of wind frames against the plain sum over neighbours."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stormnest.operators.tracking import M_PER_DEG, gaussian_smooth


def test_equals_plain_sums_and_broadcasts_no_copies(spark, capsys):
    """A made-up field on 30 x 9 points with a gap, smoothed over several blocks of points."""
    km = M_PER_DEG / 1000
    points = {(ix, iy): (ix * 1.0, iy * 1.0, None if (ix, iy) == (4, 4) else math.sin(ix) + iy) for ix in range(30) for iy in range(9)}
    field = spark.createDataFrame([(ix - 15, iy, *rest) for (ix, iy), rest in points.items()],
                                  "ix int, iy int, lon double, lat double, vorticity double").withColumn("ts", F.lit("t"))
    smoothed = gaussian_smooth(field, sigma_km=150.0)
    smoothed.explain()
    assert "Broadcast" not in capsys.readouterr().out

    reach = math.ceil(450 / (km * math.cos(math.radians(8.0))))
    def along(values, at, step, scale):
        near = [(values.get((at[0] + o * step[0], at[1] + o * step[1])), o) for o in range(-reach, reach + 1)]
        weighted = [(math.exp(-(o * scale) ** 2 / (2 * 150.0**2)), v) for v, o in near if v is not None]
        return sum(w * v for w, v in weighted) / sum(w for w, _ in weighted)

    once = {k: along({p: v[2] for p, v in points.items()}, k, (1, 0), km * math.cos(math.radians(k[1]))) for k in points}
    got = {(r.ix + 15, r.iy): r.vorticity for r in smoothed.collect()}
    assert got == pytest.approx({k: along(once, k, (0, 1), km) for k in points})
