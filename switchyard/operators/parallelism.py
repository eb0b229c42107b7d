"""Keep the cluster busy when an input arrives in few, heavy splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Session setting: over how many partitions raw text is dealt out before it is parsed.
PARSE_PARTITIONS = "switchyard.parse.partitions"


def spread(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deal rows over the number of partitions that the session names, if any.

    Raw text tables can arrive as a few large Parquet row groups, and parsing
    (JSON bodies, CSV lines) would then run in a handful of places. Inputs with
    enough splits are better left as they are, which is the default. ``by``
    names the columns that identify a row, such as file name and line number.
    Streams are never dealt out.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    if df.isStreaming or not partitions:
        return df
    return df.repartition(int(partitions), *[F.col(c) for c in by])
