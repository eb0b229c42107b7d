"""The four traffic rankings: cities by voice duration and by revenue,
subscribers by spend and roamers by data volume.

Each is sum-then-rank over the typed traffic table. Sums happen in one hash
aggregate with a map-side partial step, so a hot subscriber or city is folded
down inside each map task before the shuffle. The rank filter keeps ties and
uses a partial window-group limit, so only about k rows per task reach the
final single-partition ranking step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.timestamps import truncate_to_second
from switchyard.operators.ranking import top_k_with_ties
from switchyard.sources.tables import read_table

WEEK_START = "2025-06-01"
WEEK_END = "2025-06-07"


def ntz(text: str) -> Column:
    """A zoneless timestamp literal."""
    return F.lit(text).cast("timestamp_ntz")


def city_legs(traffic: DataFrame, measure: str = "duration") -> DataFrame:
    """One row per (call, city role): the caller city and the callee city.

    ``explode`` over a two-element array scans the table once, where a union
    of two projections would scan it twice.
    """
    return traffic.select(
        F.explode(F.array(F.col("caller_city"), F.col("callee_city"))).alias("city"),
        F.col(measure))


def voice_duration_by_city(traffic: DataFrame) -> DataFrame:
    """Total voice duration per city, each call credited to both of its cities."""
    voice = traffic.where(F.col("event_type") == "voice")
    return (city_legs(voice)
            .groupBy("city")
            .agg(F.sum("duration").cast("double").alias("total_duration"),
                 F.count(F.lit(1)).alias("legs")))


def top_cities_by_voice_duration(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Cities ranked by voice duration, ties kept; returns only ``city``."""
    ranked = top_k_with_ties(voice_duration_by_city(traffic), "total_duration", k,
                             tie_break=["city"])
    return ranked.select("city")


def revenue_pivot(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: revenue of each event type (0 when none) and the total.

    One aggregate with conditional sums: one exchange, where ``pivot`` after a
    grouped sum would need two. The total is not zero-filled, so a group
    whose costs are all null keeps a null total.
    """
    def by_type(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("event_type") == kind, F.col("cost"))),
                          F.lit(0)).cast("long").alias(f"{kind}_revenue")

    return df.groupBy(*keys).agg(by_type("voice"), by_type("sms"), by_type("data"),
                                 F.sum("cost").cast("long").alias("total_revenue"))


def in_period(ts: Column, start: str, end: str, whole_end_day: bool = False) -> Column:
    """``start <= ts <= end`` on bare dates (the end at 00:00:00), or up to the
    end of the last day when ``whole_end_day`` is set."""
    if whole_end_day:
        end_next = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()
        return (ts >= ntz(start)) & (ts < ntz(end_next))
    return ts.between(ntz(start), ntz(end))


def top_cities_by_revenue(traffic: DataFrame, start: str = WEEK_START,
                          end: str = WEEK_END, k: int = 10,
                          whole_end_day: bool = False) -> DataFrame:
    """Caller cities ranked by total revenue in a period, with per-type revenue."""
    period = traffic.where(in_period(F.col("timestamp"), start, end, whole_end_day))
    pivoted = revenue_pivot(period, ["caller_city"])
    return top_k_with_ties(pivoted, "total_revenue", k, tie_break=["caller_city"]).select(
        "caller_city", "voice_revenue", "sms_revenue", "data_revenue",
        "total_revenue", "rank")


def cost_by_subscriber(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("caller_msisdn").agg(
        F.sum("cost").cast("long").alias("total_cost"))


def top_subscribers_by_cost(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Calling subscribers ranked by total cost over all types and dates."""
    return top_k_with_ties(cost_by_subscriber(traffic), "total_cost", k,
                           tie_break=["caller_msisdn"]).select(
        "caller_msisdn", "total_cost", "rank")


def top_roamers_by_volume(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Subscribers ranked by data volume of records made while roaming."""
    roaming = traffic.where((F.col("event_type") == "data") & (F.col("is_roaming") == F.lit(True)))
    totals = roaming.groupBy("caller_msisdn").agg(
        F.sum("volume").cast("double").alias("total_data_volume"))
    return top_k_with_ties(totals, "total_data_volume", k,
                           tie_break=["caller_msisdn"]).select(
        "caller_msisdn", "total_data_volume", "rank")


def events_as_traffic(events: DataFrame) -> DataFrame:
    """Stand-in typed call records built from the shared ``events`` table.

    Lets every traffic job run on the shared test data: clicks and purchases
    become calls, views and signups data sessions, everything else messages.
    """
    kind = (F.when(F.col("event_type").isin("click", "purchase"), "voice")
             .when(F.col("event_type").isin("view", "signup"), "data")
             .otherwise("sms"))
    quarter = (F.floor(F.col("value") * 4) / 4).cast("float")
    return events.select(
        F.timestamp_add("DAY", F.lit(517), truncate_to_second(F.col("ts"))).alias("timestamp"),
        (F.lit(989120000000) + F.col("user_id")).cast("long").alias("caller_msisdn"),
        (F.lit(989350000000) + F.col("event_id") % 1000).cast("long").alias("callee_msisdn"),
        kind.alias("event_type"),
        F.concat(F.lit("city_"), (F.col("user_id") % 25).cast("string")).alias("caller_city"),
        F.concat(F.lit("city_"), (F.col("event_id") % 25).cast("string")).alias("callee_city"),
        F.when(kind == "voice", quarter).otherwise(F.lit(0.0).cast("float")).alias("duration"),
        F.when(kind == "data", quarter).otherwise(F.lit(0.0).cast("float")).alias("volume"),
        F.floor(F.col("value")).cast("int").alias("cost"),
        ((F.col("event_id") % 3) == 0).alias("is_roaming"),
    )


# --- jobs over a data folder ------------------------------------------------

def top_cities_voice_duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cities_by_voice_duration(read_table(spark, data_dir, "sub_traffic"))


def top_cities_revenue_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cities_by_revenue(read_table(spark, data_dir, "sub_traffic"))


def top_cities_revenue_week_full_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cities_by_revenue(read_table(spark, data_dir, "sub_traffic"),
                                 whole_end_day=True)


def top_subscribers_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_subscribers_by_cost(read_table(spark, data_dir, "sub_traffic"))


def top_roamers_data_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_roamers_by_volume(read_table(spark, data_dir, "sub_traffic"))


def events_as_traffic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_as_traffic(read_table(spark, data_dir, "events"))


def top_subscribers_cost_on_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_subscribers_by_cost(events_as_traffic_table(spark, data_dir))


# --- the same results stated in SQL (DuckDB dialect), used as test oracles --

TOP_CITIES_VOICE_DURATION_SQL = """
WITH legs AS (
  SELECT caller_city AS city, duration FROM sub_traffic WHERE event_type = 'voice'
  UNION ALL
  SELECT callee_city AS city, duration FROM sub_traffic WHERE event_type = 'voice'),
totals AS (SELECT city, CAST(sum(duration) AS DOUBLE) AS total FROM legs GROUP BY city),
ranked AS (SELECT city, rank() OVER (ORDER BY total DESC NULLS FIRST) AS rk FROM totals)
SELECT city FROM ranked WHERE rk <= 10 ORDER BY rk, city
"""

_REVENUE_WEEK_TEMPLATE = """
WITH period AS (
  SELECT caller_city, event_type, cost FROM sub_traffic WHERE {condition}),
pivoted AS (
  SELECT caller_city,
         CAST(coalesce(sum(CASE WHEN event_type = 'voice' THEN cost END), 0) AS BIGINT) AS voice_revenue,
         CAST(coalesce(sum(CASE WHEN event_type = 'sms' THEN cost END), 0) AS BIGINT) AS sms_revenue,
         CAST(coalesce(sum(CASE WHEN event_type = 'data' THEN cost END), 0) AS BIGINT) AS data_revenue,
         CAST(sum(cost) AS BIGINT) AS total_revenue
  FROM period GROUP BY caller_city),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS BIGINT) AS rank FROM pivoted)
SELECT caller_city, voice_revenue, sms_revenue, data_revenue, total_revenue, rank
FROM ranked WHERE rank <= 10 ORDER BY rank, caller_city
"""

TOP_CITIES_REVENUE_WEEK_SQL = _REVENUE_WEEK_TEMPLATE.format(
    condition="timestamp BETWEEN TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-06-07 00:00:00'")

TOP_CITIES_REVENUE_WEEK_FULL_DAYS_SQL = _REVENUE_WEEK_TEMPLATE.format(
    condition="timestamp >= TIMESTAMP '2025-06-01 00:00:00' AND timestamp < TIMESTAMP '2025-06-08 00:00:00'")

TOP_SUBSCRIBERS_COST_SQL = """
WITH totals AS (SELECT caller_msisdn, CAST(sum(cost) AS BIGINT) AS total_cost
                FROM sub_traffic GROUP BY caller_msisdn),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY total_cost DESC NULLS FIRST) AS BIGINT) AS rank FROM totals)
SELECT caller_msisdn, total_cost, rank FROM ranked WHERE rank <= 10 ORDER BY rank, caller_msisdn
"""

TOP_ROAMERS_DATA_VOLUME_SQL = """
WITH totals AS (SELECT caller_msisdn, CAST(sum(volume) AS DOUBLE) AS total_data_volume
                FROM sub_traffic WHERE is_roaming AND event_type = 'data' GROUP BY caller_msisdn),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY total_data_volume DESC NULLS FIRST) AS BIGINT) AS rank FROM totals)
SELECT caller_msisdn, total_data_volume, rank FROM ranked WHERE rank <= 10 ORDER BY rank, caller_msisdn
"""

EVENTS_AS_TRAFFIC_SQL = """
SELECT CAST(date_trunc('second', ts) + INTERVAL 517 DAY AS TIMESTAMP) AS timestamp,
       CAST(989120000000 + user_id AS BIGINT) AS caller_msisdn,
       CAST(989350000000 + event_id % 1000 AS BIGINT) AS callee_msisdn,
       CASE WHEN event_type IN ('click', 'purchase') THEN 'voice'
            WHEN event_type IN ('view', 'signup') THEN 'data' ELSE 'sms' END AS event_type,
       'city_' || CAST(user_id % 25 AS VARCHAR) AS caller_city,
       'city_' || CAST(event_id % 25 AS VARCHAR) AS callee_city,
       CAST(CASE WHEN event_type IN ('click', 'purchase') THEN floor(value * 4) / 4 ELSE 0 END AS FLOAT) AS duration,
       CAST(CASE WHEN event_type IN ('view', 'signup') THEN floor(value * 4) / 4 ELSE 0 END AS FLOAT) AS volume,
       CAST(floor(value) AS INTEGER) AS cost,
       event_id % 3 = 0 AS is_roaming
FROM events
"""

TOP_SUBSCRIBERS_COST_ON_EVENTS_SQL = """
WITH cdr AS (""" + EVENTS_AS_TRAFFIC_SQL + """),
totals AS (SELECT caller_msisdn, CAST(sum(cost) AS BIGINT) AS total_cost FROM cdr GROUP BY caller_msisdn),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY total_cost DESC NULLS FIRST) AS BIGINT) AS rank FROM totals)
SELECT caller_msisdn, total_cost, rank FROM ranked WHERE rank <= 10 ORDER BY rank, caller_msisdn
"""
