"""Intermediate tables on storage that all executors share.

A staged table cuts lineage, so a lost executor never repeats earlier steps,
and Spark knows its size when it plans a join with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.session import work_dir


class Staging:
    """Writes tables under the session's checkpoint folder and reads them back."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder = spark, work_dir(spark, name)
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{len(self._written)}"
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._written.append((table, path))
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables written here that no later step or result reads."""
        context = self._spark.sparkContext
        for table, name in self._written:
            if any(table is unused for unused in tables):
                path = context._jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
