"""Stream jobs over a data folder: the gate and the boundary states, kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormnest.sources.tables import Tables, table_path
from stormnest.streaming.boundary import stream_boundary
from stormnest.streaming.readiness import stream_readiness


def run_stream_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stream_readiness(spark, table_path(data_dir, "product_files"), t.storm_cases)


def run_stream_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stream_boundary(spark, table_path(data_dir, "grid_values"), t.storm_cases, t.mesh_cells,
                           t.variable_attrs)
