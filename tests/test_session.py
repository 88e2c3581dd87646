"""Session helpers: size-checked lookup broadcasts and lineage cuts through stored stages."""

from __future__ import annotations

from pyspark.sql import functions as F

from stormnest.session import FILE_SIZE_FACTOR_KEY, checkpoint_dir, cut_lineage, expect_packed_files, small_lookup


def _logical_plan(df) -> str:
    return df._jdf.queryExecution().logical().toString()


def test_small_lookup_broadcasts_only_under_its_bound(spark):
    df = spark.range(3)
    assert "broadcast" in _logical_plan(small_lookup(df, max_rows=3)).lower()
    assert "broadcast" not in _logical_plan(small_lookup(df, max_rows=2)).lower()


def test_cut_lineage_keeps_rows_and_starts_a_fresh_plan(spark):
    base = spark.range(50).select(F.col("id"), (F.col("id") % 7).alias("k"))
    grown = base
    for _ in range(5):
        other = base.select("id", F.col("k").alias("k2"))
        grown = grown.join(other, "id").select("id", (F.col("k") + F.col("k2")).alias("k"))
    cut = cut_lineage(grown)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, grown.collect()))
    plan = _logical_plan(cut)
    assert "Join" not in plan and "parquet" in plan.lower()
    root = checkpoint_dir(spark).split(":", 1)[-1].rstrip("/")
    assert cut.inputFiles() and all(root in p for p in cut.inputFiles())


def test_a_well_packed_table_is_not_taken_for_a_small_one(spark):
    """300,000 rows fill some 10 MB in memory, but their file is far below Spark's limit for broadcasts."""
    cells = cut_lineage(spark.range(300_000).select("id", F.lit("a nest with a long name").alias("mesh_id")))
    few = cut_lineage(spark.range(10))
    plan = lambda df: df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" not in plan(cells.join(cells.withColumnRenamed("mesh_id", "other"), "id"))
    assert "BroadcastHashJoin" in plan(cells.join(few, "id"))


def test_a_size_factor_of_the_session_is_kept(spark):
    session = spark.newSession()
    session.conf.set(FILE_SIZE_FACTOR_KEY, "3.0")
    assert expect_packed_files(session).conf.get(FILE_SIZE_FACTOR_KEY) == "3.0"
