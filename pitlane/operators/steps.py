"""Tables that an iterative job keeps between its steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitlane.sinks.writers import clustered
from pitlane.sources.files import delete_path


class StepTables:
    """Intermediate tables of one job, in a folder of its own under the work folder.

    Writing a table again keeps its last version readable, so that a step can
    compare the two, and removes the version before that.
    """

    def __init__(self, spark: SparkSession, work_dir: str, job: str):
        self._spark = spark
        self._folder = f"{work_dir.rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._paths: dict[str, list[str]] = {}

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Store ``df``, which cuts its lineage, and return the stored rows."""
        paths = self._paths.setdefault(name, [])
        path = f"{self._folder}/{name}-{uuid.uuid4().hex}"
        if partition_by:
            clustered(df, partition_by).write.partitionBy(partition_by).parquet(path)
        else:
            df.write.parquet(path)
        paths.append(path)
        while len(paths) > 2:
            delete_path(self._spark, paths.pop(0))
        return self._spark.read.parquet(path)

    def remove(self, name: str) -> None:
        """Remove all versions of a table that nothing reads any more."""
        for path in self._paths.pop(name, []):
            delete_path(self._spark, path)
