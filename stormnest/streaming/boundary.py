"""Boundary states remapped as driving snapshots arrive.

Each micro-batch of driving values is stored; the snapshots it touches are
then recomputed from every stored value of them (latest written wins) and
their output partitions (case, segment, time) are replaced. A batch that
carries interface heights redoes every snapshot of its run, since the
static heights are stamped on all of them. Remap weights are computed once
per boundary mesh and reused by every batch. Meshes and cases that are new at
a start get their weights then, along with the snapshots stored so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormnest.functions.values import PARENT_MESH_ID
from stormnest.operators.fields import attach_static
from stormnest.plans.remap_jobs import (
    STATIC_VARIABLE,
    boundary_weights,
    boundary_zone_cells,
    mesh_windows,
    remap_boundary,
)
from stormnest.session import cut_lineage
from stormnest.streaming.common import exists, file_stream, state_dir, write_batch

MESH_WINDOW = ["dst_mesh_id", "start_ts", "end_ts", "expname"]
OUTPUT_SCHEMA = ("case_id string, segment int, ts timestamp, variable string, level int, cell_id bigint, "
                 "value double")


def stream_boundary(spark: SparkSession, values_path: str, storm_cases: DataFrame, mesh_cells: DataFrame,
                    variable_attrs: DataFrame, max_files: int | None = None) -> DataFrame:
    """Run the boundary stream over everything that has landed, then return the stored states."""
    root = state_dir(spark, "boundary", values_path)
    raw, out, wpath = (os.path.join(root, n) for n in ("raw", "states", "weights"))

    def store(result: DataFrame) -> None:
        (result.hint("rebalance", "case_id", "segment", "ts").write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic")
               .partitionBy("case_id", "segment", "ts").parquet(out))

    zone = boundary_zone_cells(mesh_cells)
    if exists(spark, wpath):
        # A mesh is known with its window and driving run; a change of either redoes it.
        known = spark.read.parquet(wpath).select(*MESH_WINDOW).distinct()
        new = mesh_windows(zone, storm_cases).join(known, on=MESH_WINDOW, how="left_anti")
        zone = zone.join(new.select(F.col("dst_mesh_id").alias("mesh_id")), on="mesh_id", how="left_semi")
    added = cut_lineage(boundary_weights(mesh_cells, storm_cases, zone))
    if not added.isEmpty() and exists(spark, raw):
        seen = spark.read.parquet(raw).drop("batch")
        store(remap_boundary(attach_static(seen), added, variable_attrs, times=seen))
    # Stored last: after a stop before this line, the next start finds the meshes new again.
    (added.withColumns({"case": F.col("case_id"), "part": F.col("segment")}).write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy("case", "part").parquet(wpath))
    weights = spark.read.schema(added.schema).parquet(wpath)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parent = batch.filter(F.col("mesh_id") == PARENT_MESH_ID)
        write_batch(parent, raw, batch_id)
        stored = session.read.parquet(raw).drop("batch")
        touched = parent.select("run", "ts").distinct()
        restamped = parent.filter(F.col("variable") == STATIC_VARIABLE).select("run").distinct()
        redo = touched.unionByName(
            stored.join(restamped, on="run", how="left_semi").select("run", "ts").distinct()).distinct()
        needed = stored.join(redo, on=["run", "ts"], how="left_semi").unionByName(
            stored.join(redo.select("run").distinct(), on="run", how="left_semi")
                  .filter(F.col("variable") == STATIC_VARIABLE))
        merged = attach_static(needed).join(redo, on=["run", "ts"], how="left_semi")
        store(remap_boundary(merged, weights, variable_attrs, times=redo))

    q = (file_stream(spark, values_path, "grid_values", max_files).writeStream
         .foreachBatch(update).option("checkpointLocation", os.path.join(root, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if not exists(spark, out):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    stored = spark.read.parquet(out)
    return stored.select("case_id", F.col("segment").cast("int").alias("segment"), "ts", "variable",
                         "level", "cell_id", "value")
