"""Intermediate tables of a job, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quantspark.session import checkpoint_root, join_path


class Scratch:
    """Keeps intermediate results as Parquet tables and removes them when the job ends.

    A kept table cuts the lineage, survives lost executors and tells the
    optimizer its true size. ``result`` writes what outlives the job as a
    Spark checkpoint, which Spark itself can clean up.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = join_path(checkpoint_root(spark), f"scratch-{uuid.uuid4().hex}")
        self.count = 0

    def __enter__(self) -> Scratch:
        return self

    def keep(self, frame: DataFrame) -> DataFrame:
        self.count += 1
        path = join_path(self.folder, str(self.count))
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def result(self, frame: DataFrame) -> DataFrame:
        return frame.checkpoint(eager=True)

    def __exit__(self, *error: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
