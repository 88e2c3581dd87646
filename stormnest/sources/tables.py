"""Typed readers for the project's input tables.

Every table is read with an explicit schema, so a file that drifts from it
fails at read time instead of deep inside a job. Times stored without a zone
are read as UTC timestamps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormnest.session import expect_packed_files, use_utc

VERTEX = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("vlon", T.DoubleType()),
        T.StructField("vlat", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, str] = {
    "storm_cases": (
        "case_id string, project string, variant string, expname string, track_id bigint, "
        "init_time string, segment_reinit_hours double, segment_length_added double, nests int, "
        "dom_width array<double>, first_segment int, last_segment int, spinup_hours double"
    ),
    "track_fixes": (
        "point_id bigint, track_id bigint, source string, ts timestamp_ntz, lat double, lon double, "
        "pressure_hpa double, received_at timestamp_ntz"
    ),
    "mesh_cells": (
        "mesh_id string, cell_id bigint, clon double, clat double, cell_area double, "
        "refin_c_ctrl int, parent_cell_index bigint, "
        "vertices array<struct<id:bigint,vlon:double,vlat:double>>"
    ),
    "mesh_edges": (
        "mesh_id string, edge_id bigint, elon double, elat double, refin_e_ctrl int, "
        "zonal_normal_primal_edge double, meridional_normal_primal_edge double, "
        "adjacent_cell_1 bigint, adjacent_cell_2 bigint"
    ),
    "grid_values": (
        "mesh_id string, run string, ts timestamp_ntz, variable string, level int, "
        "element_id bigint, value double, written_at timestamp_ntz"
    ),
    "product_files": "path string, size_bytes bigint, modified_at timestamp_ntz, head_hex string",
    "surface_pixels": "dataset string, month int, ix int, iy int, lon double, lat double, value double",
    "wind_frames": "ts timestamp_ntz, ix int, iy int, lon double, lat double, u10 double, v10 double",
    "variable_attrs": (
        "product_kind string, variable string, ordinal int, dims array<string>, dtype string, "
        "is_coord boolean, fill_value double, missing_value double, attrs map<string,string>"
    ),
    "landuse_classes": (
        "class_id int, class_name string, roughness_m double, plant_cover_max double, "
        "lai_max double, root_depth_m double, emissivity double, is_water boolean"
    ),
    "output_streams": (
        "name string, variables array<string>, start_offset_s bigint, end_offset_s bigint, "
        "cadence_s bigint, file_interval_s bigint, include_last boolean, regrid boolean"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def to_utc_timestamps(df: DataFrame) -> DataFrame:
    """Zone-less times become session timestamps (the session runs in UTC)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    expect_packed_files(use_utc(spark))
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return to_utc_timestamps(df)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).mesh_cells``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
