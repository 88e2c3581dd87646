"""Value-quality and field jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormnest.operators import fields, quality
from stormnest.session import cut_lineage
from stormnest.sources.products import write_product
from stormnest.sources.tables import Tables


def run_flag_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.flag_invalid(t.grid_values, t.variable_attrs).select(*quality.FLAG_COLUMNS)


def run_invalid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.invalid_profile(t.grid_values, t.variable_attrs)


def run_rank_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.rank_invalid(quality.invalid_profile(t.grid_values, t.variable_attrs), t.variable_attrs)


def run_invalid_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.invalid_verdict(quality.invalid_profile(t.grid_values, t.variable_attrs))


def run_invalid_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole value scan: store ranked per-variable profiles and one verdict per dataset."""
    t = Tables(spark, data_dir)
    profile = cut_lineage(quality.invalid_profile(t.grid_values, t.variable_attrs))
    ranks = quality.rank_invalid(profile, t.variable_attrs).select(*quality.DATASET, "variable", "rank")
    ranked = profile.join(ranks, on=quality.DATASET + ["variable"], how="inner")
    write_product(ranked.withColumn("day", F.to_date("ts")), "value_audit/profile", ["mesh_id", "day"])
    verdict = cut_lineage(quality.invalid_verdict(profile))
    write_product(verdict.withColumn("day", F.to_date("ts")), "value_audit/verdict", ["mesh_id", "day"])
    return verdict


def run_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.field_summary(t.grid_values, t.variable_attrs)


def run_select_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.select_variables(Tables(spark, data_dir).grid_values)


def run_normalize_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.normalize_dims(Tables(spark, data_dir).variable_attrs)


def run_renumber_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fields.renumber_levels(t.grid_values, t.variable_attrs)


def run_attach_static(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.attach_static(Tables(spark, data_dir).grid_values)


def run_attach_mesh(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fields.attach_mesh(t.grid_values, t.variable_attrs, t.mesh_cells, t.mesh_edges)
