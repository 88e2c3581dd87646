"""Mesh table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormnest.functions.values import PARENT_MESH_ID
from stormnest.operators import mesh
from stormnest.sources.tables import Tables


def run_read_mesh(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mesh.read_mesh(t.mesh_cells, t.mesh_edges)


def run_interior_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mesh.interior_mask(t.mesh_cells, t.mesh_edges)


def run_boundary_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mesh.boundary_zone(t.mesh_cells, t.mesh_edges)


def run_region_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return mesh.region_bounds(Tables(spark, data_dir).mesh_cells)


def run_infer_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return mesh.infer_degrees(Tables(spark, data_dir).mesh_cells)


def run_regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = Tables(spark, data_dir).mesh_cells.filter(F.col("mesh_id") != PARENT_MESH_ID)
    return mesh.regular_grid(mesh.region_bounds(cells))
