"""Session settings the jobs are designed for."""

from __future__ import annotations

import functools
import re
import tempfile

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from runtime sizes:
# small sides become broadcasts only once their real size is known, skewed
# shuffle partitions are split, and tiny ones are coalesced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


@functools.cache
def _own_work_dir() -> str:
    return tempfile.mkdtemp(prefix="pitlane-")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    Iterative jobs write their per-iteration state there to cut lineage; on
    a cluster it must be storage every executor can reach.  A local session without
    the setting gets a new temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = _own_work_dir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    return path.rstrip("/")


def cut_lineage(df):
    """Materialize ``df`` once in the shared checkpoint folder and read it from there.

    Used where one intermediate table feeds two branches of a plan, so its
    whole lineage is not computed twice.
    """
    context = df.sparkSession.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(f"{work_dir(df.sparkSession)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
