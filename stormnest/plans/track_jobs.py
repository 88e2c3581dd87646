"""Track derivation jobs: vorticity, smoothing, features, chains and the chosen storm track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormnest.operators import storm, tracking, variants
from stormnest.operators.track import clean_track
from stormnest.session import cut_lineage
from stormnest.sources.products import write_product
from stormnest.sources.tables import Tables


def _smoothed(t: Tables) -> DataFrame:
    return tracking.gaussian_smooth(cut_lineage(tracking.vorticity(t.wind_frames)))


def run_vorticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.vorticity(Tables(spark, data_dir).wind_frames)


def run_gaussian_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _smoothed(Tables(spark, data_dir))


def run_detect_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.detect_features(cut_lineage(_smoothed(Tables(spark, data_dir))))


def run_link_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = run_detect_features(spark, data_dir)
    return tracking.link_features(cut_lineage(feats))


def run_derive_storm_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate tracks from the wind frames, each observed track paired with the closest one.

    Stores every candidate track and returns the points of the chosen
    candidate of each observed track with its mean distance.
    """
    t = Tables(spark, data_dir)
    tracks = cut_lineage(run_link_features(spark, data_dir))
    write_product(tracks.withColumn("day", F.to_date("ts")), "tracks/candidates", ["day"])
    observed = clean_track(t.track_fixes).filter(F.col("source") == "observed")
    best = tracking.score_tracks(tracks, observed).filter(F.col("rank") == 1)
    chosen = best.join(tracks.withColumnRenamed("track_id", "candidate_track_id"),
                       on="candidate_track_id", how="inner")
    return chosen.select("observed_track_id", "candidate_track_id", "n_common", "mean_km", "ts", "lon", "lat")


def run_wind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tracking.wind_profile(t.wind_frames, t.track_fixes)


def run_reference_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tracking.reference_run_check(t.wind_frames, t.track_fixes)


def run_follow_storm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the simulated storm is in every stored state, how strong, and how far off the planned track."""
    t = Tables(spark, data_dir)
    return storm.follow_storm(t.grid_values, t.mesh_cells, t.storm_cases, t.track_fixes, t.variable_attrs)


def run_compare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much corridor width and segment length change a storm: production states of its variants compared."""
    t = Tables(spark, data_dir)
    return variants.compare_variants(t.grid_values, t.mesh_cells, t.storm_cases, t.variable_attrs)
