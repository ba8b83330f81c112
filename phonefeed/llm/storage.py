"""Intermediate tables of one run, stored in the session's shared folder.

A stored table is read more than once without being computed again, ends the lineage of
an iterative job, and survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from phonefeed.session import run_dir


class Workspace:
    """A fresh folder for the intermediate tables of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the stored rows."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
