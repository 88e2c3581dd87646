"""Vorticity against reference SQL; the storm is recovered from the wind frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from sqlref import assert_same, run_sql
from stormnest.operators import tracking
from stormnest.operators import tracking_sql as Q
from stormnest.operators.track import clean_track
from stormnest.sources.tables import Tables


def test_vorticity_matches_reference(spark, sf001, odd):
    for d in (sf001, odd):
        got = tracking.vorticity(Tables(spark, d).wind_frames)
        assert_same(got, run_sql(d, Q.VORTICITY), ["ts", "ix", "iy"], rel=1e-9, abs_=1e-15)


def test_wind_profile_matches_reference(spark, sf001, odd):
    for d in (sf001, odd):
        t = Tables(spark, d)
        got, expected = tracking.wind_profile(t.wind_frames, t.track_fixes), run_sql(d, Q.WIND_PROFILE)
        assert len(expected)
        assert_same(got, expected, ["track_id", "ts", "ring"], rel=1e-9, abs_=1e-9)


def test_run_check_matches_reference(spark, sf001, odd):
    for d in (sf001, odd):
        t = Tables(spark, d)
        got, expected = tracking.reference_run_check(t.wind_frames, t.track_fixes), run_sql(d, Q.REFERENCE_RUN_CHECK)
        assert len(expected)
        assert_same(got, expected, ["observed_track_id"], rel=1e-9, abs_=1e-9)


def test_smoothing_keeps_a_constant(spark, sf001):
    frames = Tables(spark, sf001).wind_frames.select("ts", "ix", "iy", "lon", "lat", F.lit(2.5).alias("v"))
    out = tracking.gaussian_smooth(frames, value="v", sigma_km=150.0)
    assert out.filter(F.abs(F.col("v") - 2.5) > 1e-12).count() == 0


def test_storm_track_recovered(spark, sf01):
    t = Tables(spark, sf01)
    smoothed = tracking.gaussian_smooth(tracking.vorticity(t.wind_frames))
    tracks = tracking.link_features(tracking.detect_features(smoothed))
    observed = clean_track(t.track_fixes).filter("source = 'observed'")
    best = tracking.score_tracks(tracks, observed).filter("rank = 1").collect()
    assert best and all(r.mean_km < 100 and r.n_common >= 5 for r in best)


def test_long_winding_region_is_one_feature(spark):
    """A serpentine region far longer than any fixed round budget stays one feature.

    Rows 0, 2, ..., 18 are filled across 40 columns and joined at alternating
    ends, giving a 4-connected path of about 420 points; a lone point in a
    second frame and a detached blob in the first are their own features.
    """
    import datetime as dt

    t0, t1 = dt.datetime(2020, 9, 8), dt.datetime(2020, 9, 8, 1)
    pts = set()
    for row in range(10):
        y = 2 * row
        pts.update((x, y) for x in range(40))
        if row < 9:
            pts.add((39 if row % 2 == 0 else 0, y + 1))
    rows = [(t0, x, y, 0.1 * x, 0.1 * y, 1.0) for x, y in sorted(pts)]
    rows += [(t0, 60, 60, 6.0, 6.0, 2.0), (t0, 61, 60, 6.1, 6.0, 2.0), (t1, 5, 5, 0.5, 0.5, 3.0)]
    frames = spark.createDataFrame(rows, "ts timestamp, ix int, iy int, lon double, lat double, vorticity double")
    feats = tracking.detect_features(frames, threshold=0.5).orderBy("ts", "feature_id").collect()
    assert [(r.ts, r.points) for r in feats] == [(t0, len(pts)), (t0, 2), (t1, 1)]
    assert feats[0].feature_id == 0 and feats[2].vorticity == 3.0


def test_vorticity_needs_both_components_of_all_neighbours(spark):
    from stormnest.operators.tracking import vorticity

    points = [(1, 1), (0, 1), (2, 1), (1, 0), (1, 2)]
    rows = [(t, x, y, float(x), float(y), 1.0 * y, None if t == 2 and (x, y) == (1, 2) else 2.0 * x) for t in (1, 2) for x, y in points]
    frames = spark.createDataFrame(rows, "t int, ix int, iy int, lon double, lat double, u10 double, v10 double")
    found = vorticity(frames.selectExpr("timestamp_seconds(t) as ts", "ix", "iy", "lon", "lat", "u10", "v10"))
    centre = {r.t: r.vorticity for r in found.where("ix = 1 and iy = 1").selectExpr("unix_timestamp(ts) as t", "vorticity").collect()}
    assert centre[1] is not None and centre[2] is None
