"""Calendar, track and corridor jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormnest.operators import calendar, cases, corridor, track
from stormnest.session import cut_lineage
from stormnest.sources.products import write_product
from stormnest.sources.tables import Tables


def run_validate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on every case's settings, stored together with them as the product ``cases``.

    A rerun replaces the stored rows of the cases it reads. ``runnable`` keeps faulty cases
    apart: jobs that must not meet one read only the others.
    """
    t = Tables(spark, data_dir)
    report = cut_lineage(cases.validate_cases(t.storm_cases, t.track_fixes))
    write_product(t.storm_cases.join(report, "case_id"), "cases", ["case_id"])
    return report


def run_segment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.segment_calendar(Tables(spark, data_dir).storm_cases)


def run_drop_spinup(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.drop_spinup(Tables(spark, data_dir).storm_cases)


def run_clean_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return track.clean_track(Tables(spark, data_dir).track_fixes)


def run_segment_track(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return track.segment_track(t.storm_cases, t.track_fixes)


def run_best_fit_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return track.best_fit_track(Tables(spark, data_dir).track_fixes)


def run_track_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return track.track_quality(Tables(spark, data_dir).track_fixes)


def run_nearest_track_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return corridor.nearest_track_distance(t.storm_cases, t.track_fixes, t.mesh_cells)


def run_corridor_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return corridor.corridor_mask(t.storm_cases, t.track_fixes, t.mesh_cells)


def run_corridor_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return corridor.corridor_cell_counts(t.storm_cases, t.track_fixes, t.mesh_cells)


def run_cut_mesh(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return corridor.cut_mesh(t.storm_cases, t.track_fixes, t.mesh_cells)


def run_mask_calendar_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return corridor.mask_calendar_shift(t.storm_cases, t.track_fixes, t.mesh_cells)
