"""What app users do next and what they buy together, from typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.operators.ranking import top_k_with_ties
from switchyard.operators.sequences import followers, running_max
from switchyard.plans.event_reports import user_sessions
from switchyard.plans.events import flatten_events
from switchyard.sources.tables import read_table
from switchyard.staging import Staging

#: Items of one buyer that meet in one place to form pairs.
BASKET_BLOCK = 500


def items_also_bought(events: DataFrame, k: int = 10, least_buyers: int = 2) -> DataFrame:
    """For each item, the ``k`` other items with the most buyers in common, ties kept.

    A buyer counts once for a pair, whenever and however often they bought the
    two. An item with fewer buyers than ``least_buyers`` can't be in a pair that
    counts, so it is left out first. The items of a buyer who bought a great
    many are dealt into blocks, and every two blocks form their pairs in a place
    of their own. Pairs are summed where they arise, and each is counted in one
    direction only.
    """
    staging = Staging(events.sparkSession, "baskets")
    bought = (events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
              .select("user_id", "item_id").distinct())
    bought = staging.write(bought)
    shared = bought.groupBy("item_id").count().where(F.col("count") >= least_buyers).select("item_id")
    bought = staging.write(bought.join(shared, "item_id"))
    sizes = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_BLOCK).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = staging.write(bought.join(sizes, "user_id", "left").select(
        "user_id", "item_id", blocks.alias("blocks"), F.pmod(F.xxhash64("item_id"), blocks).alias("block")))

    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = dealt.select("user_id", F.col("item_id").alias("a"), F.col("block").alias("a_block"), every.alias("b_block"))
    right = dealt.select("user_id", F.col("item_id").alias("b"), every.alias("a_block"), F.col("block").alias("b_block"))
    pairs = (left.join(right, ["user_id", "a_block", "b_block"]).where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_buyers")).where(F.col("common_buyers") >= least_buyers))
    both = F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_item_id")),
                             F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_item_id"))))
    ranked = top_k_with_ties(pairs.select(both.alias("_p"), "common_buyers").select("_p.*", "common_buyers"),
                             "common_buyers", k, partition_by=["item_id"], tie_break=["other_item_id"])
    return ranked.select("item_id", "other_item_id", "common_buyers", "rank")


def page_transitions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How often each page leads to each next page of the same session, or to an exit (null).

    Sessions end after ``gap_seconds`` without any event of the user. Views are
    ordered by time, then by page; repeated events are one view. Each view
    learns when its session began, and looks for the user's next view, slice of
    time by slice of time, so even the busiest user is spread over many tasks.
    ``share`` is the part of the page's views that go there.
    """
    staging = Staging(events.sparkSession, "journeys")
    known = staging.write(events.where(F.col("user_id").isNotNull())
                          .select("user_id", "timestamp", "event_type", "page_url"))
    views = (known.where((F.col("event_type") == "page_view") & F.col("page_url").isNotNull())
             .select("user_id", "timestamp", "page_url").distinct())
    starts = user_sessions(known, gap_seconds).select(
        "user_id", F.col("session_start").alias("timestamp"), F.lit(None).cast("string").alias("page_url"),
        F.col("session_start").alias("_start"))
    marked = views.withColumn("_start", F.lit(None).cast("timestamp_ntz")).unionByName(starts)
    placed = staging.write(running_max(marked, "user_id", "timestamp", "_start", "session")
                           .where(F.col("page_url").isNotNull()).drop("_start"))
    same = F.col("next.session") == F.col("session")
    steps = (followers(placed, "user_id", "timestamp", ["page_url"], "next")
             .groupBy("page_url", F.when(same, F.col("next.page_url")).alias("next_page_url"), "user_id")
             .agg(F.count(F.lit(1)).alias("views")))
    counts = steps.groupBy("page_url", "next_page_url").agg(
        F.sum("views").alias("transitions"), F.count(F.lit(1)).alias("users"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("page_url")))


# --- jobs over a data folder ------------------------------------------------

def items_also_bought_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_also_bought(flatten_events(read_table(spark, data_dir, "event_files"), keys=[]))


def page_transitions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_transitions(flatten_events(read_table(spark, data_dir, "event_files"), keys=[]))
