"""Invalid-value tests for model values.

A value is missing when it is NULL or NaN, infinite when it is plus or minus
infinity, and a fill when it lies within ``1e-8 + 1e-5 * |fill|`` of the
variable's fill value (``_FillValue`` if declared, else ``missing_value``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The shared driving mesh; values on it are described by driving-input metadata.
PARENT_MESH_ID = "natl-r03b08-parent"
FILL_RTOL = 1e-5
FILL_ATOL = 1e-8


def metadata_kind(mesh_id: Column, parent_mesh_id: str = PARENT_MESH_ID) -> Column:
    return F.when(mesh_id == F.lit(parent_mesh_id), F.lit("driving_input")).otherwise(
        F.lit("model_state")
    )


def is_nan(value: Column) -> Column:
    return value.isNull() | F.isnan(value)


def is_inf(value: Column) -> Column:
    return F.coalesce(F.abs(value) == F.lit(float("inf")), F.lit(False))


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def is_fill(value: Column, fill: Column) -> Column:
    close = F.abs(value - fill) <= F.lit(FILL_ATOL) + F.lit(FILL_RTOL) * F.abs(fill)
    return F.coalesce(fill.isNotNull() & is_finite(value) & close, F.lit(False))


def is_valid(value: Column, fill: Column) -> Column:
    return is_finite(value) & ~is_fill(value, fill)


def fill_lookup(variable_attrs: DataFrame) -> DataFrame:
    """(product_kind, variable) -> fill, the declared fill winning over missing_value.

    A handful of rows per product kind; callers broadcast it after a size check.
    """
    return variable_attrs.select(
        "product_kind",
        "variable",
        F.coalesce("fill_value", "missing_value").alias("fill"),
        "dims",
        "ordinal",
        "is_coord",
    ).dropDuplicates(["product_kind", "variable"])
