"""Session settings and shared storage locations.

Jobs that store products or cut lineage need a folder every executor can
reach. It comes from the session: ``stormnest.output.dir`` if set, else a
``stormnest`` folder under ``spark.checkpoint.dir``. Only a local session
(tests, a laptop) may leave both unset; it then gets a fresh folder,
registered as its checkpoint directory. A cluster session without
``spark.checkpoint.dir`` is an error, since a folder on one machine is not
visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "stormnest.output.dir"
STAGE_ROW_GROUP_BYTES = 8 * 1024 * 1024
FILE_SIZE_FACTOR_KEY = "spark.sql.sources.fileCompressionFactor"
#: How many times their size in Parquet files rows may take in memory, as names, times and ids repeat a lot.
UNPACKED_SIZE = "50"


def use_utc(spark: SparkSession) -> SparkSession:
    """All tables carry UTC wall-clock times; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def expect_packed_files(spark: SparkSession) -> SparkSession:
    """Let Spark judge tables by their size in memory when it looks for small ones to broadcast.

    It goes by file sizes, and a few MB of Parquet can hold a million cells, which would then be
    gathered in the driver. A factor that the session sets itself is kept.
    """
    if float(spark.conf.get(FILE_SIZE_FACTOR_KEY)) == 1.0:
        spark.conf.set(FILE_SIZE_FACTOR_KEY, UNPACKED_SIZE)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, created locally only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set: on a cluster it must name a folder every "
                "executor can reach (for example on HDFS or object storage)")
        current = tempfile.mkdtemp(prefix="stormnest-ckpt-")
        sc.setCheckpointDir(current)
        spark.conf.set("spark.checkpoint.dir", current)
    return current


def output_dir(spark: SparkSession) -> str:
    """Root folder for stored products (masks, meshes, states, audits)."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    root = os.path.join(checkpoint_dir(spark), "stormnest")
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as a Parquet stage in the shared checkpoint folder and read it back.

    Used by iterative operators (breadth-first search, radius doubling, label
    propagation) so each round starts from a short plan and a lost executor
    does not recompute earlier rounds. A stored table is used rather than
    ``DataFrame.checkpoint``, whose result keeps the constraints of the plan
    it came from: in loops that join a table to itself those constraints
    multiply every round and planning time grows exponentially.
    """
    spark = expect_packed_files(df.sparkSession)
    path = os.path.join(checkpoint_dir(spark), "stormnest-stages", uuid.uuid4().hex)
    # Small row groups: every writing task buffers one in memory, and stages
    # are read back whole, so large groups buy nothing.
    df.write.option("parquet.block.size", STAGE_ROW_GROUP_BYTES).parquet(path)
    return spark.read.parquet(path)


class Stages:
    """Intermediate tables of one job, in the shared checkpoint folder.

    ``put`` stores a frame as Parquet and reads it back, as ``cut_lineage`` does. ``drop``
    deletes frames that ``put`` returned and no later frame reads any more, so a job with many
    steps keeps only those it still needs on shared storage.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = os.path.join(checkpoint_dir(spark), "stormnest-stages", uuid.uuid4().hex)
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def put(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._paths)}-{uuid.uuid4().hex[:8]}"
        df.write.option("parquet.block.size", STAGE_ROW_GROUP_BYTES).parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = (stored, path)
        return stored

    def drop(self, *frames: DataFrame) -> None:
        for frame in frames:
            _, path = self._paths.pop(id(frame))
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


# Fixed lookups (variable metadata, land-use classes, output streams) hold
# tens to hundreds of rows; anything past this bound is joined by shuffle.
LOOKUP_MAX_ROWS = 100_000


def small_lookup(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is checked first, so a lookup that unexpectedly grows falls
    back to a shuffle join instead of flooding every executor's memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
