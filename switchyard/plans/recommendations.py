"""Items to recommend to app users, learned from what buyers of the same items bought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.plans.app_journeys import items_also_bought
from switchyard.plans.events import flatten_events
from switchyard.sources.tables import read_table
from switchyard.staging import Staging

#: Best-selling items that every task may hold. Only users who own about as many need others.
BEST_SELLERS = 1_000


def _purchases(events: DataFrame) -> DataFrame:
    return (events.where((F.col("event_type") == "purchase") & F.col("item_id").isNotNull())
            .select("user_id", "item_id").distinct())


def recommend_items(events: DataFrame, score_date: dt.date, k: int = 10, caution: int = 100) -> DataFrame:
    """The ``k`` items each user is most likely to buy next: user_id, rank, item_id, bought.

    An item's chance is the share of all buyers who have it. Where the user owns
    or once put into the cart something that tells more, the chance is the share
    among the people who did the same, with ``caution`` average buyers added to
    them, so that a few people prove little. The best such chance counts.

    Everyone with an event before ``score_date`` gets ``k`` items that somebody
    bought before and they did not, or all of these if there are fewer. Ties go
    to the smaller item_id. Nothing from that date on is learned from; ``bought``
    tells whether the user then bought the item on that day.

    A user who owns m items finds k others among the k + m best sellers, so no
    user has to be paired with the whole catalogue.
    """
    staging = Staging(events.sparkSession, "recommendations")
    known = staging.write(events.where(F.col("user_id").isNotNull() & (F.col("event_date") <= F.lit(score_date)))
                          .select("user_id", "event_type", "item_id", "event_date"))
    past = known.where(F.col("event_date") < F.lit(score_date))
    owned = staging.write(_purchases(past))
    everyone = owned.select("user_id").distinct().count()
    items = staging.write(owned.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
                          .withColumn("share", F.col("buyers") / F.lit(float(max(everyone, 1)))))

    def chance(both: Column, people: Column) -> Column:
        return F.greatest("share", (both + caution * F.col("share")) / (people + caution))

    # people who own one item and another
    owners = items.select(F.col("item_id").alias("own_item"), F.col("buyers").alias("people"))
    related = staging.write(
        items_also_bought(past, k).select(F.col("item_id").alias("own_item"), F.col("other_item_id").alias("item_id"), "common_buyers")
        .join(owners, "own_item").join(items, "item_id")
        .select("own_item", "item_id", chance(F.col("common_buyers"), F.col("people")).alias("chance")))
    by_purchase = owned.withColumnRenamed("item_id", "own_item").join(related, "own_item").select("user_id", "item_id", "chance")

    # people who put an item into the cart, and those of them who bought it
    carts = past.where((F.col("event_type") == "add_to_cart") & F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    carts = staging.write(carts.join(owned.withColumn("owns", F.lit(1)), ["user_id", "item_id"], "left"))
    kept = carts.groupBy("item_id").agg(F.count("owns").alias("both"), F.count(F.lit(1)).alias("people")).join(items, "item_id")
    by_cart = (carts.where("owns IS NULL").join(kept.select("item_id", chance(F.col("both"), F.col("people")).alias("chance")), "item_id")
               .select("user_id", "item_id", "chance"))

    users = staging.write(past.select("user_id").distinct().join(owned.groupBy("user_id").count(), "user_id", "left")
                          .select("user_id", (F.coalesce("count", F.lit(0)) + k).alias("depth")))
    deepest = users.agg(F.max("depth")).first()[0] or 0
    place = F.row_number().over(Window.orderBy(F.desc("buyers"), "item_id"))
    sellers = staging.write(items.withColumn("place", place).where(F.col("place") <= deepest)
                            .select("place", "item_id", F.col("share").alias("chance")))
    near, far = F.col("place") <= BEST_SELLERS, F.col("place") > BEST_SELLERS
    places = users.select("user_id", F.explode(F.sequence(F.lit(1), F.col("depth").cast("int"))).alias("place"))
    by_sales = (places.where(near).join(F.broadcast(sellers.where(near)), "place")
                .unionByName(places.where(far).join(sellers.where(far), "place")).drop("place"))

    candidates = (by_sales.unionByName(by_purchase).unionByName(by_cart)
                  .groupBy("user_id", "item_id").agg(F.max("chance").alias("chance"))
                  .join(owned, ["user_id", "item_id"], "left_anti"))
    best_first = Window.partitionBy("user_id").orderBy(F.desc("chance"), "item_id")
    chosen = candidates.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    then = _purchases(known.where(F.col("event_date") == F.lit(score_date))).withColumn("bought", F.lit(True))
    return chosen.join(then, ["user_id", "item_id"], "left").select(
        "user_id", "rank", "item_id", F.coalesce("bought", F.lit(False)).alias("bought"))


# --- jobs over a data folder ------------------------------------------------

def user_item_recommendations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for the last day with events, next to what was bought on it."""
    events = Staging(spark, "app-events").write(
        flatten_events(read_table(spark, data_dir, "event_files"), keys=[])
        .where(F.col("user_id").isNotNull()).select("user_id", "event_type", "item_id", "event_date"))
    last = events.agg(F.max("event_date")).first()[0]
    return recommend_items(events, last or dt.date.today())
