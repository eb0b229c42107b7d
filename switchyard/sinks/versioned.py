"""A replay-safe log of micro-batch outputs.

Each micro-batch writes its rows to ``<folder>/batch_id=<n>``, replacing that
folder. A batch replayed after a restart rewrites the same folder, so the
log never holds a batch twice. Batches log partial sums, which readers add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)
