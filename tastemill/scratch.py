"""Checkpointing and staging of intermediate results so they survive executor loss.

All data is written under the shared directory configured in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_SETUP_LOCK = threading.Lock()
_SCAN_NODE_PATTERN = re.compile(
    r"\W*(Project|Filter|Union|Relation|LogicalRDD|LocalRelation|Range)\b"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, local sessions fall back to a temporary directory. Cluster sessions must
    configure one, because a temporary directory would not be shared across nodes.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tastemill-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tastemill/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to truncate its lineage, preserving partitions and their order."""
    get_checkpoint_dir(rows.sparkSession)
    # Re-alias the columns to avoid ambiguous references in a later join with the source.
    return rows.toDF(*rows.columns).checkpoint()


def staged(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize `rows` as Parquet and read it back.

    For data the size of the ratings table this is far smaller than a checkpoint, and it allows
    column pruning and row group skipping downstream. `compact` uses slightly slower compression
    that halves the size of long string and binary values.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.options(**(_COMPRESSION_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse, unless its plan only scans already stored data."""
    plan_nodes = rows._jdf.queryExecution().optimizedPlan().treeString().splitlines()
    return rows if all(map(_SCAN_NODE_PATTERN.match, plan_nodes)) else staged(rows)
