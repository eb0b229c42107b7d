"""Read a relational table over JDBC, split into parallel range queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read ``table``; zoneless database timestamps stay ``timestamp_ntz``.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries run in parallel (rows outside the
    bounds still land in the first or last range), instead of one task
    reading the whole table through one connection.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    props = dict(properties or {})
    if partition_column is None:
        return reader.jdbc(url, table, properties=props)
    return reader.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                       upperBound=upper_bound, numPartitions=num_partitions or 1,
                       properties=props)
