"""Connected components of an undirected graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.staging import Staging


def _signature(links: DataFrame) -> tuple:
    """Number and checksum of the links: equal for equal sets of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component): for every node that has a link to another, the smallest node reachable from it.

    ``edges`` has columns ``a`` and ``b``. Two steps alternate until nothing
    changes: every node links its larger neighbours to the smallest node it
    knows, then its smaller ones. Paths shorten exponentially, and neighbours
    are only ever reduced to their minimum, so a node with very many links is
    no burden for a task. Each round is written to shared storage.
    """
    staging = Staging(edges.sparkSession, "components")
    links = staging.write(edges.where(F.col("a") != F.col("b"))
                          .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _signature(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = staging.write(both.where(F.col("b") > F.col("a")).join(least, "a")
                              .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = (large.join(least, "a").where(F.col("b") != F.col("least"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        following = staging.write(moved.union(least).distinct())
        staging.discard(links, large)
        links, after = following, _signature(following)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after
