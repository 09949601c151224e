"""Output folder of one job run.

A job writes each table it produces below its run folder and continues from
the written copy.  That is the study's stage hand-off (ratings, then
influence, then features) without a driver in between.  It also cuts lineage
where a table is used more than once, so a lost executor never forces a
recomputation of the upstream shuffles.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from sway.session import run_dir
from sway.sources.tables import TableFolder

log = logging.getLogger(__name__)


class Workspace:
    """Inputs from a folder of tables, outputs to a run folder."""

    def __init__(self, spark: SparkSession, base_dir: str, job: str, out_dir: str | None = None):
        self.spark = spark
        self.inputs = TableFolder(spark, base_dir)
        self.out_dir = out_dir or run_dir(spark, job)
        self.job = job

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def table(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet table ``name`` and return the written copy.

        An existing table of that name is never replaced: the write fails
        instead, so a job cannot delete anything it did not write itself.
        """
        path = self.path(name)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        log.info("%s: wrote %s", self.job, path)
        return self.spark.read.parquet(path)
