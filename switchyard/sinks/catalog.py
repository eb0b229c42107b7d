"""Tables of Spark's catalog whose rows can be replaced in one step.

The new rows go to a fresh folder; then the catalog is told where the table is
now. Readers see the old rows or the new ones, and a job that stops halfway
changes nothing. The folders of earlier rows stay for readers that still use
them; the storage's retention policy removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from switchyard.staging import Staging


def catalog_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table's rows; none when the catalog doesn't have it."""
    return spark.table(table) if spark.catalog.tableExists(table) else spark.createDataFrame([], schema)


def location(spark: SparkSession, table: str) -> str:
    """The folder that holds the table's rows."""
    described = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'")
    return described.first()["data_type"]


def replace_rows(df: DataFrame, table: str, storage: str) -> None:
    """Make ``df``'s rows the table's contents, in a new folder under ``storage``; ``df`` may read the table."""
    spark, folder = df.sparkSession, f"{storage.rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)


def add_rows(df: DataFrame, table: str) -> DataFrame:
    """Append ``df``'s rows, which may come from the table itself, and return them as they were added."""
    added = Staging(df.sparkSession, "added").write(df)
    added.write.insertInto(table)
    return added


def replace_partitions(df: DataFrame, table: str, storage: str, by: str, values: list[str]) -> None:
    """Make ``df``'s rows the contents of the table's partitions ``values`` of text column ``by``; others stay.

    Each partition changes in one step, as a whole table does in
    ``replace_rows``. One without new rows is dropped from the table.
    """
    spark, folder = df.sparkSession, f"{storage.rstrip('/')}/rows-{uuid.uuid4().hex}"
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({by}) LOCATION '{storage}/table'")
    df.hint("rebalance", by).write.partitionBy(by).parquet(folder)
    filled = {row[0] for row in spark.read.schema(df.schema).parquet(folder).select(by).distinct().collect()} if values else set()
    for value in values:
        partition = f"PARTITION ({by} = '{value}')"
        if value not in filled:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
            continue
        place = f"'{folder}/{by}={value}'"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION {place}")
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {place}")
