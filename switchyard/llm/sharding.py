"""Shards of nearly equal byte size from groups that must stay together.

Karmarkar-Karp differencing: a partial partition is a list of one sum per
shard. The two partial partitions with the largest spreads are added in
opposite order, so that the one's heavy shards meet the other's light ones,
until a single partition is left. That balances far more tightly than dealing
out groups one by one.

Groups are dealt into blocks of bounded size by a hash. Every block becomes one
partial partition, the blocks' partitions are differenced in the same way, and
so on upwards, so no task ever sees more than a block.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.staging import Staging

BLOCK_GROUPS = 4_000
#: Rows numbered by one task.
NUMBERED_ROWS = 200_000


def difference(partitions: np.ndarray) -> np.ndarray:
    """Combine partial partitions (a row of shard sums each).

    Returns, for each of them, the final shard that each of its shards joins.
    """
    count, shards = partitions.shape
    sums = list(partitions)
    merges: list[tuple[int, np.ndarray, int, np.ndarray]] = []
    widest = [(float(part.min() - part.max()), number) for number, part in enumerate(sums)]
    heapify(widest)
    while len(widest) > 1:
        (_, a), (_, b) = heappop(widest), heappop(widest)
        heavy_first, light_first = np.argsort(-sums[a], kind="stable"), np.argsort(sums[b], kind="stable")
        joined = sums[a][heavy_first] + sums[b][light_first]
        merges.append((a, heavy_first, b, light_first))
        sums[a] = sums[b] = None
        sums.append(joined)
        heappush(widest, (float(joined.min() - joined.max()), len(sums) - 1))
    goes_to = np.empty((len(sums), shards), np.int64)
    if len(sums):
        goes_to[-1] = np.arange(shards)
    for number in range(len(merges) - 1, -1, -1):
        a, order_a, b, order_b = merges[number]
        goes_to[a, order_a] = goes_to[b, order_b] = goes_to[count + number]
    return goes_to[:count]


def assign_groups(groups: DataFrame, shards: int, staging: Staging) -> DataFrame:
    """(group, shard) for ``groups`` (group, bytes)."""
    blocks = -(-groups.count() // BLOCK_GROUPS) or 1
    parts = groups.select("group", F.pmod(F.xxhash64("group"), F.lit(blocks)).alias("block"),
                          F.array(F.col("bytes"), *[F.lit(0).cast("long")] * (shards - 1)).alias("sums"))

    def combine(block: pd.DataFrame) -> pd.DataFrame:
        goes_to = difference(np.array(block["sums"].tolist(), np.int64).reshape(len(block), shards))
        return block.assign(goes_to=list(goes_to))

    def combined(parts: DataFrame) -> DataFrame:
        kind = parts.schema["group"].dataType.simpleString()
        return staging.write(parts.groupBy("block").applyInPandas(
            combine, f"group {kind}, block long, sums array<long>, goes_to array<int>"))

    level = combined(parts)
    placed = level.select("group", "block", F.col("goes_to")[0].alias("shard"))
    while blocks > 1:
        totals = level.select("block", F.posexplode("sums").alias("slot", "bytes"), "goes_to") \
            .groupBy("block", F.get("goes_to", F.col("slot")).alias("shard")).agg(F.sum("bytes").alias("bytes"))
        sums = F.transform(F.sort_array(F.collect_list(F.struct("shard", "bytes"))), lambda one: one["bytes"])
        blocks = -(-blocks // BLOCK_GROUPS)
        level = combined(totals.groupBy(F.col("block").alias("group")).agg(sums.alias("sums"))
                         .select("group", F.pmod(F.xxhash64("group"), F.lit(blocks)).alias("block"), "sums"))
        above = level.select(F.col("group").alias("block"), F.col("block").alias("above"), "goes_to")
        placed = placed.join(above, "block").select(
            "group", F.col("above").alias("block"), F.get("goes_to", F.col("shard")).alias("shard"))
    return placed.select("group", "shard")


def number_rows(rows: DataFrame, shard: str, by: list[str], slot: str, staging: Staging) -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in as many partitions as they need."""
    parts = -(-rows.count() // NUMBERED_ROWS) or 1
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(parts)))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = staging.write(rows.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_rows"))
                           .select(shard, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_begin")))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*by))
    return (rows.withColumn("_place", place).join(begins, [shard, "_part"])
            .withColumn(slot, F.col("_begin") + F.col("_place") - 1).drop("_part", "_place", "_begin"))


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, size, text_crc32, shard (from 0) and slot, its number in the shard.

    A row's size is its text's UTF-8 bytes plus 8. Equal texts share a shard,
    null counting as empty; sizes are as equal as such groups allow: one larger
    than an even share gets a shard to itself. Null ids and repeated rows are
    numbered like any others. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = staging.write(docs.select(
        F.col(id_column), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("group")))
    groups = staging.write(rows.groupBy("group").agg(F.sum("size").alias("bytes")))
    placed = staging.write(rows.join(assign_groups(groups, shards, staging), "group"))
    return number_rows(placed, "shard", [id_column, "group"], "slot", staging).select(
        id_column, "size", "text_crc32", "shard", "slot")
