"""Tables that cut lineage: written once to the shared checkpoint folder and read back.

A lost executor then costs a reread, not a recomputation, and a table that
several later steps need is computed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logtable.session import checkpoint_root


class Staging:
    """A folder of its own below the session's checkpoint folder."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/stage-{uuid.uuid4().hex}"
        self.made: set[str] = set()

    def write(self, table: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read back."""
        path = f"{self.root}/{name}"
        table.write.parquet(path)
        self.made.add(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote."""
        path = f"{self.root}/{name}"
        if path in self.made:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self.made.remove(path)
