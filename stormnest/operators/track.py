"""Storm tracks: cleaning fixes, slicing them by segment, scoring candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormnest.functions.geo import chord_km, wrap_lon_deg, xyz_from_degrees
from stormnest.operators.calendar import assign_to_segments, parse_cases


def clean_track(track_fixes: DataFrame) -> DataFrame:
    """One row per fix: resent copies once, longitudes on (-180, 180].

    Late arrivals are kept; arrival time plays no part.
    """
    return track_fixes.dropDuplicates(["point_id"]).select(
        "track_id", "point_id", "source", "ts",
        wrap_lon_deg(F.col("lon")).alias("lon"), "lat", "pressure_hpa",
    )


def segment_track(storm_cases: DataFrame, track_fixes: DataFrame) -> DataFrame:
    """Each case's fixes inside every segment's padded window (both ends closed)."""
    fixes = clean_track(track_fixes).select("track_id", "point_id", "ts", "lon", "lat")
    cases = parse_cases(storm_cases)
    sliced = assign_to_segments(fixes, cases, "track_id", "ts", padded=True)
    return sliced.select("case_id", "segment", "point_id", "ts", "lon", "lat")


def _paired_fixes(track_fixes: DataFrame) -> DataFrame:
    fixes = clean_track(track_fixes)
    obs = fixes.filter(F.col("source") == "observed").select(
        F.col("track_id").alias("observed_track_id"), "ts",
        *xyz_from_degrees(F.col("lon"), F.col("lat"), prefix="o"),
        F.col("pressure_hpa").alias("o_p"),
    )
    mod = fixes.filter(F.col("source") == "model").select(
        F.col("track_id").alias("candidate_track_id"), "ts",
        *xyz_from_degrees(F.col("lon"), F.col("lat"), prefix="m"),
        F.col("pressure_hpa").alias("m_p"),
    )
    return obs.join(mod, on="ts", how="inner").withColumn(
        "dist_km", chord_km(F.col("ox"), F.col("oy"), F.col("oz"), F.col("mx"), F.col("my"), F.col("mz"))
    )


def best_fit_track(track_fixes: DataFrame) -> DataFrame:
    """Candidate model tracks ranked by mean distance from each observed track."""
    pairs = _paired_fixes(track_fixes)
    scored = pairs.groupBy("observed_track_id", "candidate_track_id").agg(
        F.count(F.lit(1)).alias("n_common"), F.avg("dist_km").alias("mean_km")
    )
    w = Window.partitionBy("observed_track_id").orderBy("mean_km", "candidate_track_id")
    return scored.withColumn("rank", F.row_number().over(w))


def track_quality(track_fixes: DataFrame, max_mean_km: float = 200.0, max_dp_hpa: float = 20.0) -> DataFrame:
    """Pass or fail of each observed track's best candidate by distance and pressure."""
    best = best_fit_track(track_fixes).filter(F.col("rank") == 1)
    dp = _paired_fixes(track_fixes).groupBy("observed_track_id", "candidate_track_id").agg(
        F.max(F.abs(F.col("m_p") - F.col("o_p"))).alias("max_dp_hpa")
    )
    out = best.join(dp, on=["observed_track_id", "candidate_track_id"], how="left")
    passes = F.coalesce(
        (F.col("mean_km") < F.lit(max_mean_km)) & (F.col("max_dp_hpa") <= F.lit(max_dp_hpa)), F.lit(False)
    )
    return out.select("observed_track_id", "candidate_track_id", "mean_km", "max_dp_hpa",
                      passes.alias("passes"))
