"""Append a DataFrame to a relational table over JDBC in fixed-size transactions.

Spark's JDBC writer runs one transaction per partition and sends inserts in
batches of ``batchsize`` rows. Splitting the rows into partitions of about
``batch_size`` rows (round-robin, so nearly equal in size) therefore
gives one transaction per batch: a failed task rolls back only its own batch,
and a retried task writes its whole batch again. The split is sized by one
count of the input. The table is created on first use with the traffic
table's column types.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from switchyard.schemas import TRAFFIC_SCHEMA

# Column types of the traffic table in the target database.
TRAFFIC_DDL_TYPES = ("timestamp TIMESTAMP, caller_msisdn BIGINT, callee_msisdn BIGINT, "
                     "event_type VARCHAR(8), caller_city VARCHAR(64), callee_city VARCHAR(64), "
                     "duration REAL, volume REAL, cost INTEGER, is_roaming BOOLEAN")


def append_in_batches(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      batch_size: int = 10000) -> int:
    """Append ``df`` to ``table`` with one transaction per ``batch_size`` rows;
    returns the number of rows written."""
    rows = df.count()
    if rows == 0:
        return 0
    parts = max(1, math.ceil(rows / batch_size))
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("isolationLevel", "READ_COMMITTED")
    writer = df.repartition(parts).write
    if df.schema == TRAFFIC_SCHEMA:
        writer = writer.option("createTableColumnTypes", TRAFFIC_DDL_TYPES)
    writer.jdbc(url, table, mode="append", properties=props)
    return rows
