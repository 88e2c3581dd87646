"""Invalid-value audit: flags per value, profiles per dataset and variable, verdicts.

A dataset is one written file: ``(mesh_id, run, ts, written_at)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormnest.functions import values as fv
from stormnest.operators.fields import VALUE_KEY, current_by_number, current_values, number_keys, with_metadata

DATASET = ["mesh_id", "run", "ts", "written_at"]
DEFAULT_THRESHOLD_PERCENT = 0.1


def flag_invalid(grid_values: DataFrame, variable_attrs: DataFrame,
                 parent_mesh_id: str = fv.PARENT_MESH_ID) -> DataFrame:
    """NaN, infinite and fill flags of every value, and the value with invalid ones nulled."""
    m = with_metadata(grid_values, variable_attrs, parent_mesh_id)
    v, fill = F.col("value"), F.col("fill")
    flagged = m.select(
        "mesh_id", "run", "ts", "variable", "level", "element_id", "written_at", "value",
        fv.is_nan(v).alias("is_nan"), fv.is_inf(v).alias("is_inf"), fv.is_fill(v, fill).alias("is_fill"),
        "is_coord", "ordinal",
    )
    invalid = F.col("is_nan") | F.col("is_inf") | F.col("is_fill")
    return flagged.withColumn("invalid", invalid).withColumn(
        "clean_value", F.when(F.col("invalid"), F.lit(None).cast("double")).otherwise(F.col("value")))


FLAG_COLUMNS = ["mesh_id", "run", "ts", "variable", "level", "element_id", "written_at", "value",
                "is_nan", "is_inf", "is_fill", "invalid", "clean_value"]


def invalid_profile(grid_values: DataFrame, variable_attrs: DataFrame,
                    parent_mesh_id: str = fv.PARENT_MESH_ID) -> DataFrame:
    """Per dataset and non-coordinate variable: total, NaN, inf, fill, invalid, valid, percent."""
    numbered = number_keys(grid_values, [*DATASET, "variable"])
    if numbered is None:
        once = grid_values.distinct()
    else:
        rows, numbers = numbered
        once = rows.distinct().join(numbers, on="_slab", how="inner").select(*grid_values.columns)
    flags = flag_invalid(once, variable_attrs, parent_mesh_id)
    flags = flags.filter(~F.coalesce(F.col("is_coord"), F.lit(False)))
    p = flags.groupBy(*DATASET, "variable").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("is_nan").alias("nan"),
        F.count_if("is_inf").alias("inf"),
        F.count_if("is_fill").alias("fill"),
    )
    invalid = F.least(F.col("nan") + F.col("inf") + F.col("fill"), F.col("total"))
    p = p.withColumn("invalid", invalid).withColumn("valid", F.col("total") - F.col("invalid"))
    pct = F.coalesce(F.try_divide(F.lit(100.0) * F.col("invalid"), F.col("total")), F.lit(0.0))
    return p.select(*DATASET, "variable",
                    *[F.col(c).cast("bigint").alias(c) for c in ("total", "nan", "inf", "fill", "invalid", "valid")],
                    pct.alias("percent_invalid"))


def rank_invalid(profile: DataFrame, variable_attrs: DataFrame,
                 parent_mesh_id: str = fv.PARENT_MESH_ID) -> DataFrame:
    """Variables of each dataset ordered worst first; ties by file order, then name."""
    m = with_metadata(profile, variable_attrs, parent_mesh_id)
    w = Window.partitionBy(*DATASET).orderBy(F.desc("percent_invalid"), F.asc_nulls_last("ordinal"),
                                             F.asc("variable"))
    return m.select(*DATASET, "variable", "percent_invalid", F.row_number().over(w).alias("rank"))


def invalid_verdict(profile: DataFrame, threshold_percent: float = DEFAULT_THRESHOLD_PERCENT) -> DataFrame:
    """Per dataset: totals and code 1 when the invalid percentage exceeds the threshold, else 0."""
    t = profile.groupBy(*DATASET).agg(F.sum("total").cast("bigint").alias("total"),
                                      F.sum("invalid").cast("bigint").alias("invalid"))
    pct = F.coalesce(F.try_divide(F.lit(100.0) * F.col("invalid"), F.col("total")), F.lit(0.0))
    t = t.withColumn("percent_invalid", pct)
    return t.withColumn("code", F.when(F.col("percent_invalid") > F.lit(threshold_percent), 1).otherwise(0))


def field_summary(grid_values: DataFrame, variable_attrs: DataFrame,
                  parent_mesh_id: str = fv.PARENT_MESH_ID) -> DataFrame:
    """Count, missing, min, mean and max of current values per mesh, run, time, variable and level."""
    cur = current_by_number(grid_values)
    m = with_metadata(cur, variable_attrs, parent_mesh_id)
    ok = fv.is_valid(F.col("value"), F.col("fill"))
    good = F.when(ok, F.col("value"))
    return m.groupBy("mesh_id", "run", "ts", "variable", "level").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(~ok).alias("missing"),
        F.min(good).alias("min"), F.avg(good).alias("mean"), F.max(good).alias("max"),
    )


__all__ = ["flag_invalid", "invalid_profile", "rank_invalid", "invalid_verdict", "field_summary",
           "VALUE_KEY", "current_values"]
