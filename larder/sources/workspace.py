"""Tables that a job writes between its steps, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources.scratch import new_scratch_path, remove_scratch


class Workspace:
    """Keeps intermediate tables until the job's result is written.

    A kept table cuts the plan: later steps, and tasks run again after an executor is
    lost, read it instead of repeating the work behind it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_scratch_path(spark, label)
        self.tables = 0

    def keep(self, table: DataFrame) -> DataFrame:
        """Write a table and return what reads it."""
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def finish(self, result: DataFrame) -> DataFrame:
        """Write the result beside the workspace, which is then removed."""
        path = f"{self.path}-result"
        result.write.parquet(path)
        remove_scratch(self.spark, self.path)
        return self.spark.read.schema(result.schema).parquet(path)
