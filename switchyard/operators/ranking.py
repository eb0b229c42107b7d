"""Tie-keeping rankings: top-k reports and full ranked lists.

Ranks follow SQL ``RANK``: 1 + the number of rows with a strictly greater
value, a null value counting as greater than every number. Ties share a rank,
so a top-k report keeps every row tied at the cut and may return more than k
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.session import checkpoint_root
from switchyard.staging import Staging


def _order(value: str) -> Column:
    return F.desc_nulls_first(value)


def top_k_with_ties(df: DataFrame, value: str, k: int = 10,
                    partition_by: Sequence[str] = (), rank_col: str = "rank",
                    tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows whose rank by ``value`` (descending, nulls first) is at most ``k``.

    With ``partition_by`` the ranking restarts in every group. The rank filter
    lets the optimizer insert a partial window-group limit before the
    exchange, so each map task forwards only its own top k (plus ties) per
    group: no task ever receives a whole group, even a hot one. ``tie_break``
    columns only order the output rows and never break a tie in the rank.
    The partial limit applies while ``k`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default);
    for a full ranked list use ``rank_all``.
    """
    window = Window.partitionBy(*partition_by).orderBy(_order(value))
    ranked = (df.withColumn(rank_col, F.rank().over(window))
                .where(F.col(rank_col) <= k)
                .withColumn(rank_col, F.col(rank_col).cast("long")))
    return ranked.orderBy(*partition_by, rank_col, *tie_break)


def rank_all(df: DataFrame, value: str, rank_col: str = "rank",
             dense_rank_col: str | None = "dense_rank",
             partitions: int | None = None) -> DataFrame:
    """Add rank (and dense rank) by ``value`` to every row, fully distributed.

    A window without a partition would pull every row into one task. Instead
    the distinct values are counted, range-partitioned in descending order and
    checkpointed (so both passes below see the same split), the per-partition
    totals (one row per partition) give each partition its offset, and a window
    ranks the values of each partition. The value-to-rank table is then joined
    back; the rows are staged for that, so whatever made them runs once. Adaptive execution broadcasts it when it is measured small and
    splits skewed join partitions when one value is very common.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    df = Staging(spark, "ranked").write(df)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
                .repartitionByRange(n_parts, _order(value))
                .withColumn("_part", F.spark_partition_id()))
    counts = counts.checkpoint(eager=True)
    # one row per partition: how many rows and values come before it
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("_part").agg(F.sum("_rows").alias("_n"), F.count(F.lit(1)).alias("_v"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
                       F.coalesce(F.sum("_v").over(before), F.lit(0)).alias("_values_before")))
    within = Window.partitionBy("_part").orderBy(_order(value))
    earlier = F.coalesce(F.sum("_rows").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    value_ranks = counts.join(offsets, "_part").select(
        value, (1 + F.col("_rows_before") + earlier).alias(rank_col),
        (F.col("_values_before") + F.row_number().over(within)).alias("_dense"))
    joined = df.join(value_ranks, df[value].eqNullSafe(value_ranks[value]), "inner") \
               .drop(value_ranks[value])
    if dense_rank_col:
        return joined.withColumnRenamed("_dense", dense_rank_col)
    return joined.drop("_dense")
