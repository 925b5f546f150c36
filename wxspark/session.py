"""Session helpers: where jobs keep intermediate tables, and lineage cuts.

Jobs never invent a machine-local folder.  Scratch tables and reliable
checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``; callers that run without one (unit tests) set it on
the session before calling.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: jobs need a shared folder for scratch tables"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/wxspark/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the session's shared folder."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(shared_dir(spark))


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage and cut its lineage.

    Used by iterative jobs, whose plans would otherwise grow every round, and
    to decode a batch once for several outputs.  The rows are persisted while
    the checkpoint is written, so the plan runs once rather than twice (once
    for the action, once more for the checkpoint files).
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
