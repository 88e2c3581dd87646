"""Model values in long form: current values, variable metadata, levels, routing.

A value is keyed by ``(mesh_id, run, ts, variable, level, element_id)``.
The same key can be written more than once (a resent snapshot); the current
value is the one with the latest ``written_at``. Picking it is a hash
aggregate (``max_by``), which Spark splits into a map-side partial step and a
final step, so a resent snapshot never funnels through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormnest.functions.values import PARENT_MESH_ID, fill_lookup, metadata_kind
from stormnest.session import LOOKUP_MAX_ROWS, cut_lineage, small_lookup

VALUE_KEY = ["mesh_id", "run", "ts", "variable", "level", "element_id"]
#: Values that one task should hold at a time.
VALUES_IN_TASK = 1_000_000


def number_keys(values: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame] | None:
    """``values`` with one number ``_slab`` in place of ``keys``, and the keys of every number, to be broadcast.

    Names repeat in millions of rows; shuffled as numbers, these take a fraction of the space. None if
    there are too many different keys to broadcast.
    """
    numbers = cut_lineage(values.select(*keys).distinct().withColumn("_slab", F.monotonically_increasing_id()))
    if numbers.count() > LOOKUP_MAX_ROWS:
        return None
    named = F.broadcast(numbers.select("_slab", *[F.col(c).alias(f"_k_{c}") for c in keys]))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys])
    rest = [c for c in values.columns if c not in keys]
    return values.join(named, on=same, how="inner").select("_slab", *rest), F.broadcast(numbers)


def current_by_number(grid_values: DataFrame) -> DataFrame:
    """``current_values`` of stored values, shuffled with numbers for mesh, run, time and variable.

    Reads those columns once more, so it suits stored tables rather than results of joins.
    """
    numbered = number_keys(grid_values.select(*VALUE_KEY, "value", "written_at"), VALUE_KEY[:4])
    if numbered is None:
        return current_values(grid_values)
    rows, numbers = numbered
    latest = rows.groupBy("_slab", "level", "element_id").agg(
        F.max_by("value", "written_at").alias("value"), F.max("written_at").alias("written_at"))
    return latest.join(numbers, on="_slab", how="inner").select(*VALUE_KEY, "value", "written_at")


def current_values(grid_values: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
    """Latest-written value per key; exact repeats count once.

    With ``spread_by`` (columns of the key), rows are first hash-partitioned
    on those columns into ``spark.sql.shuffle.partitions`` parts. The
    de-duplication and a following join on the same columns then share that
    one shuffle, and the explicit count stops adaptive execution from merging
    partitions ahead of a join that multiplies every row (a remap fans each
    source value out to every target cell it feeds).
    """
    if spread_by:
        parts = int(grid_values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        grid_values = grid_values.repartition(parts, *spread_by)
    return grid_values.groupBy(*VALUE_KEY).agg(
        F.max_by("value", "written_at").alias("value"),
        F.max("written_at").alias("written_at"),
    )


def spread(values: DataFrame, by: Sequence[str], count: int | None = None) -> DataFrame:
    """``values`` dealt to tasks by the columns ``by``, to more tasks the more of them there are.

    So a task's memory doesn't grow with the table. ``count`` is their number, if it is known or packed rows hold several.
    """
    count = values.count() if count is None else count
    least = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return values.repartition(max(least, -(-count // VALUES_IN_TASK)), *by)


def send_packed(values: DataFrame, links: DataFrame, on: Sequence[str], apart: Sequence[str], to: Sequence[str],
                fields: Sequence[str]) -> DataFrame:
    """``values`` at every place that ``links`` leads to from their ``on``, dealt to tasks by the place ``to``.

    Values with the same ``on`` and ``apart`` travel in one row, which holds their ``fields``. They become
    rows again where they arrive, so neither the join nor the shuffle meets them one by one.
    """
    listed = F.sort_array(F.collect_list(F.struct(*fields)))
    packed = cut_lineage(values.groupBy(*on, *apart).agg(listed.alias("_f")).select(
        *on, *apart, *[F.col(f"_f.{c}").alias(f"_{c}") for c in fields]))
    held = packed.groupBy(*on).agg(F.sum(F.size(f"_{fields[0]}")).alias("_held"))
    ways = links.groupBy(*on).agg(F.count(F.lit(1)).alias("_ways"))
    sent = held.join(ways.hint("merge"), on=on).agg(F.sum(F.col("_held") * F.col("_ways"))).first()[0] or 0
    met = spread(packed, on, sent).join(links.hint("merge"), on=on, how="inner")
    rest = [c for c in links.columns if c not in (*on, *to)]
    kept = [*dict.fromkeys([*to, *apart, *rest])]
    rows = F.inline(F.arrays_zip(*[F.col(f"_{c}").alias(c) for c in fields]))
    return spread(met, to, sent).select(*kept, rows).toDF(*kept, *fields)


def with_metadata(values: DataFrame, variable_attrs: DataFrame,
                  parent_mesh_id: str = PARENT_MESH_ID) -> DataFrame:
    """Attach fill value, dims, ordinal and is_coord of each value's variable.

    Metadata is a fixed per-variable lookup (tens of rows), so it is
    broadcast. Variables without metadata get NULLs.
    """
    meta = small_lookup(fill_lookup(variable_attrs))
    v = values.withColumn("product_kind", metadata_kind(F.col("mesh_id"), parent_mesh_id))
    return v.join(meta, on=["product_kind", "variable"], how="left")


def level_kind(dims: Column) -> Column:
    return (F.when(F.array_contains(dims, "height"), "full")
             .when(F.array_contains(dims, "height_2"), "half")
             .otherwise("surface"))


def select_variables(grid_values: DataFrame, keep=None, drop=("vn", "z_mc")) -> DataFrame:
    """Keep (if given) or drop variables by exact name; rows are copied unchanged."""
    out = grid_values
    if keep is not None:
        out = out.filter(F.col("variable").isin(list(keep)))
    if drop:
        out = out.filter(~F.col("variable").isin(list(drop)))
    return out


def normalize_dims(variable_attrs: DataFrame) -> DataFrame:
    """Dimension labels with ``cell`` renamed ``ncells``, order kept."""
    dims = F.transform("dims", lambda d: F.when(d == "cell", F.lit("ncells")).otherwise(d))
    return variable_attrs.select("product_kind", "variable", dims.alias("dims"))


def renumber_levels(grid_values: DataFrame, variable_attrs: DataFrame,
                    parent_mesh_id: str = PARENT_MESH_ID) -> DataFrame:
    """Level labels replaced by their 1-based position per dataset and level kind."""
    m = with_metadata(grid_values.select("mesh_id", "run", "ts", "variable", "level"), variable_attrs,
                      parent_mesh_id).filter(F.col("dims").isNotNull())
    lv = m.select("mesh_id", "run", "ts", level_kind(F.col("dims")).alias("level_kind"), "level").distinct()
    w = Window.partitionBy("mesh_id", "run", "ts", "level_kind").orderBy("level")
    return lv.withColumn("new_level", F.row_number().over(w))


def attach_static(grid_values: DataFrame, parent_mesh_id: str = PARENT_MESH_ID,
                  static_variable: str = "z_ifc") -> DataFrame:
    """Every driving snapshot with the time-invariant heights of its earliest snapshot added."""
    raw = grid_values.filter(F.col("mesh_id") == parent_mesh_id)
    heights = raw.filter(F.col("variable") == static_variable)
    first = heights.groupBy("mesh_id", "run").agg(F.min("ts").alias("ts"))
    static = current_values(heights.join(first, on=["mesh_id", "run", "ts"], how="left_semi")).drop("ts")
    times = raw.select("mesh_id", "run", "ts").distinct()
    stamped = times.join(static, on=["mesh_id", "run"], how="inner").select(*VALUE_KEY, "value")
    others = current_by_number(raw.filter(F.col("variable") != static_variable)).select(*VALUE_KEY, "value")
    return others.unionByName(stamped)


def attach_mesh(grid_values: DataFrame, variable_attrs: DataFrame, mesh_cells: DataFrame,
                mesh_edges: DataFrame) -> DataFrame:
    """Every value with its element's position; ``matched`` reports elements missing from the mesh.

    Tasks keep their share of the elements in a hash table, so the far more numerous values needn't be sorted.
    """
    edge_vars = variable_attrs.filter(F.array_contains("dims", "ncells_2")).select("variable").distinct() \
        .withColumn("_edge", F.lit(True))
    v = grid_values.join(small_lookup(edge_vars), on="variable", how="left").withColumn(
        "location", F.when(F.col("_edge"), "edge").otherwise("cell")).drop("_edge")
    from stormnest.operators.mesh import read_mesh
    geo = read_mesh(mesh_cells, mesh_edges).select(
        "mesh_id", "location", "element_id", "lon", "lat", F.lit(True).alias("matched"))
    j = v.join(geo.hint("shuffle_hash"), on=["mesh_id", "location", "element_id"], how="left")
    return j.select("mesh_id", "run", "ts", "variable", "level", "element_id", "value", "location",
                    "lon", "lat", F.coalesce(F.col("matched"), F.lit(False)).alias("matched"))
