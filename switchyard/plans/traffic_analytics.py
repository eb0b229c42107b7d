"""Traffic analytics over the typed traffic table: revenue, usage, roaming,
contact graph measures, sessions, anomalies and table maintenance.

All aggregates run as hash aggregates with a map-side partial step, so a
subscriber or city holding a large share of rows is folded inside every map
task before the shuffle. Rankings keep ties. Time-ordered measures use the
bucketed operators of ``switchyard.operators.sequences``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions.text import trim_white_space
from switchyard.functions.timestamps import truncate_to_hour
from switchyard.operators.ranking import rank_all, top_k_with_ties
from switchyard.operators.sequences import neighbour_gaps, sessionize
from switchyard.plans.traffic_reports import (WEEK_END, WEEK_START, city_legs, in_period,
                                              revenue_pivot, voice_duration_by_city)
from switchyard.schemas import TRAFFIC_COLUMNS
from switchyard.session import table_name, work_dir
from switchyard.sinks.catalog import replace_rows
from switchyard.sources.tables import read_table

CONTACT_TYPES = ["voice", "sms"]


def _day() -> Column:
    return F.to_date(F.col("timestamp"))


def _sum0(col: Column, cast: str = "long") -> Column:
    """A sum that ignores nulls and is 0 when nothing is summed."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(cast)


def _rows() -> Column:
    return F.count(F.lit(1))


def _timed(traffic: DataFrame) -> DataFrame:
    return traffic.where(F.col("timestamp").isNotNull()).withColumn("day", _day())


# --- revenue ---------------------------------------------------------------

def city_revenue_by_type(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("caller_city", "event_type").agg(
        F.sum("cost").cast("long").alias("revenue"), _rows().alias("records"))


def city_daily_revenue_pivot(traffic: DataFrame) -> DataFrame:
    return revenue_pivot(_timed(traffic), ["day", "caller_city"])


def top_cities_revenue_per_type(traffic: DataFrame, start: str = WEEK_START,
                                end: str = WEEK_END, k: int = 10) -> DataFrame:
    period = traffic.where(in_period(F.col("timestamp"), start, end))
    revenue = period.groupBy("event_type", "caller_city").agg(
        F.sum("cost").cast("long").alias("revenue"))
    return top_k_with_ties(revenue, "revenue", k, partition_by=["event_type"],
                           tie_break=["caller_city"])


def top_subscribers_per_city(traffic: DataFrame, k: int = 3) -> DataFrame:
    totals = traffic.groupBy("caller_city", "caller_msisdn").agg(
        F.sum("cost").cast("long").alias("total_cost"))
    return top_k_with_ties(totals, "total_cost", k, partition_by=["caller_city"],
                           tie_break=["caller_msisdn"])


def subscriber_cost_rank(traffic: DataFrame) -> DataFrame:
    totals = traffic.groupBy("caller_msisdn").agg(F.sum("cost").cast("long").alias("total_cost"))
    return rank_all(totals, "total_cost").select("caller_msisdn", "total_cost", "rank", "dense_rank")


def revenue_rollup(traffic: DataFrame) -> DataFrame:
    """Revenue and records from (day, caller_city, event_type) up to the total.

    ``level`` 0 groups by all three, 1 by day and city, 2 by day, 3 is the
    grand total; it tells a rolled-up null from a real null.
    """
    gid_to_level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1) \
        .when(F.col("_gid") == 3, 2).otherwise(3)
    # the roll-up copies its input for every level, so it gets sums, not records
    cells = (traffic.groupBy(_day().alias("day"), "caller_city", "event_type")
             .agg(_sum0(F.col("cost")).alias("cost"), _rows().alias("rows")))
    rolled = (cells.rollup("day", "caller_city", "event_type")
              .agg(F.grouping_id().alias("_gid"), _sum0(F.col("cost")).alias("revenue"),
                   F.coalesce(F.sum("rows"), F.lit(0)).alias("records")))
    return rolled.select(gid_to_level.cast("int").alias("level"), "day", "caller_city",
                         "event_type", "revenue", "records")


# --- usage -----------------------------------------------------------------

def traffic_daily_summary(traffic: DataFrame) -> DataFrame:
    return (traffic.withColumn("day", _day()).groupBy("day", "event_type").agg(
        _rows().alias("records"),
        F.count_distinct("caller_msisdn").alias("subscribers"),
        _sum0(F.col("duration"), "double").alias("total_duration"),
        _sum0(F.col("volume"), "double").alias("total_volume"),
        _sum0(F.col("cost")).alias("total_cost")))


def traffic_hourly_profile(traffic: DataFrame) -> DataFrame:
    """Records and revenue per hour of day and type, with each cell's share.

    The share's denominator is a window over the aggregated cells: at most
    24 rows per event type, whatever the table size.
    """
    cells = (traffic.where(F.col("timestamp").isNotNull())
             .groupBy(F.hour("timestamp").alias("hour"), "event_type")
             .agg(_rows().alias("records"), _sum0(F.col("cost")).alias("total_cost")))
    everything = Window.partitionBy()
    return cells.withColumn("share", F.col("records") / F.sum("records").over(everything))


def subscriber_daily_usage(traffic: DataFrame) -> DataFrame:
    t = F.col("event_type")
    return _timed(traffic).groupBy("caller_msisdn", "day").agg(
        F.count_if(t == "voice").alias("voice_calls"),
        _sum0(F.when(t == "voice", F.col("duration")), "double").alias("voice_seconds"),
        F.count_if(t == "sms").alias("sms_count"),
        F.count_if(t == "data").alias("data_sessions"),
        _sum0(F.when(t == "data", F.col("volume")), "double").alias("data_mb"),
        _sum0(F.col("cost")).alias("cost"))


def subscriber_usage_summary(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("caller_msisdn").agg(
        _rows().alias("records"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count_distinct(_day()).alias("active_days"),
        F.count_if(F.col("is_roaming") == F.lit(True)).alias("roaming_records"),
        F.count_distinct("callee_msisdn").alias("distinct_callees"),
        _sum0(F.col("cost")).alias("total_cost"))


def subscriber_rolling_7d_cost(traffic: DataFrame) -> DataFrame:
    """Spend and records over the seven days ending on each active day.

    Days are aggregated first, so the window sees one row per subscriber and
    active day: even the busiest subscriber has at most one row per day.
    """
    daily = _timed(traffic).groupBy("caller_msisdn", "day").agg(
        _sum0(F.col("cost")).alias("cost"), _rows().alias("records"))
    week = (Window.partitionBy("caller_msisdn").orderBy(F.unix_date("day"))
            .rangeBetween(-6, 0))
    return daily.select("caller_msisdn", "day",
                        F.sum("cost").over(week).cast("long").alias("cost_7d"),
                        F.sum("records").over(week).cast("long").alias("records_7d"))


def cost_outlier_days(traffic: DataFrame, min_days: int = 7, sigmas: int = 3) -> DataFrame:
    """Subscriber days spending more than ``sigmas`` population standard
    deviations above the subscriber's own daily mean (with ``min_days`` days
    of history or more).

    The limit is compared in whole numbers, squared and multiplied by the
    number of days, so a day exactly at the limit is never flagged.
    """
    daily = _timed(traffic).groupBy("caller_msisdn", "day").agg(
        _sum0(F.col("cost")).alias("day_cost"))
    per_sub = Window.partitionBy("caller_msisdn")
    exact = F.col("day_cost").cast("decimal(19,0)")
    stats = daily.select("caller_msisdn", "day", "day_cost",
                         F.avg("day_cost").over(per_sub).alias("mean_cost"),
                         F.stddev_pop("day_cost").over(per_sub).alias("std_cost"),
                         F.count(F.lit(1)).over(per_sub).alias("_days"),
                         F.sum("day_cost").over(per_sub).alias("_sum"),
                         F.sum(exact * exact).over(per_sub).alias("_squares"))
    above = (F.col("_days") * F.col("day_cost") - F.col("_sum")).cast("decimal(19,0)")
    total = F.col("_sum").cast("decimal(19,0)")
    spread = F.col("_days") * F.col("_squares") - total * total
    return stats.where((F.col("_days") >= min_days) & (above > 0) & (above * above > sigmas * sigmas * spread)) \
        .drop("_days", "_sum", "_squares")


def cost_quantiles_by_type(traffic: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of cost per type (rank error 1/accuracy)."""
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], accuracy)
    return (traffic.where(F.col("cost").isNotNull()).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("event_type", "records",
                    *[F.col("_q")[i].cast("double").alias(n) for i, n in
                      enumerate(["p50", "p90", "p99"])]))


def daily_active_subscribers_approx(traffic: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct calling subscribers per day and type from HLL sketches.

    Each group keeps a fixed-size sketch (exact for small counts), so memory
    does not grow with the number of subscribers.
    """
    return (_timed(traffic).groupBy("day", "event_type")
            .agg(_rows().alias("records"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("caller_msisdn", lg_config_k))
                 .cast("double").alias("subscribers_estimate")))


# --- cities and roaming ----------------------------------------------------

def city_voice_duration_totals(traffic: DataFrame) -> DataFrame:
    return voice_duration_by_city(traffic)


def top_cities_voice_duration_daily(traffic: DataFrame, k: int = 5) -> DataFrame:
    voice = traffic.where((F.col("event_type") == "voice") & F.col("timestamp").isNotNull())
    legs = voice.select(_day().alias("day"),
                        F.explode(F.array(F.col("caller_city"), F.col("callee_city"))).alias("city"),
                        "duration")
    totals = legs.groupBy("day", "city").agg(F.sum("duration").cast("double").alias("total_duration"))
    return top_k_with_ties(totals, "total_duration", k, partition_by=["day"], tie_break=["city"])


def city_pair_voice_minutes(traffic: DataFrame) -> DataFrame:
    return (traffic.where(F.col("event_type") == "voice")
            .groupBy("caller_city", "callee_city")
            .agg(_rows().alias("calls"),
                 (_sum0(F.col("duration"), "double") / 60.0).alias("total_minutes")))


def roaming_share_by_city(traffic: DataFrame) -> DataFrame:
    roaming = F.col("is_roaming") == F.lit(True)
    return (traffic.groupBy("caller_city")
            .agg(_rows().alias("records"), F.count_if(roaming).alias("roaming_records"),
                 F.count_distinct(F.when(roaming, F.col("caller_msisdn"))).alias("roaming_subscribers"))
            .select("caller_city", "records", "roaming_records",
                    (F.col("roaming_records") / F.col("records")).alias("roaming_share"),
                    "roaming_subscribers"))


def roaming_daily_volume(traffic: DataFrame) -> DataFrame:
    roaming_data = _timed(traffic).where((F.col("is_roaming") == F.lit(True))
                                         & (F.col("event_type") == "data"))
    return roaming_data.groupBy("day").agg(
        _rows().alias("sessions"), _sum0(F.col("volume"), "double").alias("total_volume"),
        F.count_distinct("caller_msisdn").alias("roamers"))


def city_name_variants(traffic: DataFrame) -> DataFrame:
    """Spellings of one city that differ only in case or surrounding space."""
    names = city_legs(traffic, "cost").where(F.col("city").isNotNull())
    return (names.groupBy(F.lower(trim_white_space(F.col("city"))).alias("city_key"))
            .agg(F.count_distinct("city").alias("variants"), _rows().alias("occurrences")))


def subscriber_city_mobility(traffic: DataFrame) -> DataFrame:
    """Per subscriber and day: distinct caller cities after case and
    white-space normalisation, and records. Many cities in one day points to
    a cloned SIM or a misrouted switch feed."""
    timed = _timed(traffic).where(F.col("caller_city").isNotNull())
    city_key = F.lower(trim_white_space(F.col("caller_city")))
    return timed.groupBy("caller_msisdn", "day").agg(
        F.count_distinct(city_key).alias("cities"), _rows().alias("records"))


# --- contact graph ---------------------------------------------------------

def _contacts(traffic: DataFrame) -> DataFrame:
    return traffic.where(F.col("event_type").isin(*CONTACT_TYPES))


def subscriber_distinct_callees(traffic: DataFrame) -> DataFrame:
    return _contacts(traffic).groupBy("caller_msisdn").agg(
        F.count_distinct("callee_msisdn").alias("distinct_callees"), _rows().alias("contacts"))


def subscriber_distinct_callees_approx(traffic: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Distinct callees per subscriber from a fixed-size HLL sketch each.

    The sketch counts exactly while it is small (list mode), so subscribers
    with few callees get exact counts; large counts have about 1% error.
    """
    return _contacts(traffic).groupBy("caller_msisdn").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("callee_msisdn", lg_config_k))
        .cast("double").alias("distinct_callees_estimate"))


def callee_heavy_hitters(traffic: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-contacted numbers.

    Counts are exact: a grouped count is a distributed aggregate whose
    partial step folds each hot number inside every map task, and the top k
    comes from a bounded take-ordered step; no number list reaches the driver.
    """
    counts = (traffic.where(F.col("callee_msisdn").isNotNull())
              .groupBy("callee_msisdn").agg(_rows().cast("double").alias("contacts_estimate")))
    return counts.orderBy(F.desc("contacts_estimate"), "callee_msisdn").limit(k)


def reciprocal_call_pairs(traffic: DataFrame) -> DataFrame:
    """Pairs a < b that contacted each other both ways, with counts each way.

    One aggregate over the unordered pair; no self-join of the contact table.
    """
    c = _contacts(traffic).where(F.col("callee_msisdn").isNotNull()
                                 & (F.col("caller_msisdn") != F.col("callee_msisdn")))
    a = F.least("caller_msisdn", "callee_msisdn")
    b = F.greatest("caller_msisdn", "callee_msisdn")
    pairs = c.groupBy(a.alias("a"), b.alias("b")).agg(
        F.count_if(F.col("caller_msisdn") < F.col("callee_msisdn")).alias("a_to_b"),
        F.count_if(F.col("caller_msisdn") > F.col("callee_msisdn")).alias("b_to_a"))
    return pairs.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))


def contact_edges(traffic: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) contact pairs from voice and SMS records."""
    return (_contacts(traffic).where(F.col("callee_msisdn").isNotNull())
            .select(F.col("caller_msisdn").alias("src"), F.col("callee_msisdn").alias("dst"))
            .distinct())


def call_graph_degrees(traffic: DataFrame) -> DataFrame:
    """Out- and in-degree per number, from one aggregate over both edge ends."""
    ends = contact_edges(traffic).select(F.explode(F.array(
        F.struct(F.col("src").alias("msisdn"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("msisdn"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e"))
    return ends.groupBy(F.col("e.msisdn").alias("msisdn")).agg(
        F.sum("e.o").cast("long").alias("out_degree"), F.sum("e.i").cast("long").alias("in_degree"))


# --- time-ordered measures --------------------------------------------------

def subscriber_longest_silence(traffic: DataFrame) -> DataFrame:
    timed = traffic.where(F.col("timestamp").isNotNull())
    return neighbour_gaps(timed, "caller_msisdn", "timestamp")


def data_sessions(traffic: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    data = traffic.where((F.col("event_type") == "data") & F.col("timestamp").isNotNull())
    return sessionize(data, "caller_msisdn", "timestamp", gap_seconds,
                      [_rows().alias("records"),
                       F.sum("volume").cast("double").alias("total_volume")]) \
        .select("caller_msisdn", "session_start", "session_end", "records",
                F.coalesce(F.col("total_volume"), F.lit(0.0)).alias("total_volume"))


# --- table maintenance ------------------------------------------------------

def duplicate_rows(traffic: DataFrame) -> DataFrame:
    """Rows stored more than once (all ten columns equal, nulls equal)."""
    return (traffic.groupBy(*TRAFFIC_COLUMNS).agg(_rows().alias("copies"))
            .where(F.col("copies") >= 2))


def distinct_rows(traffic: DataFrame) -> DataFrame:
    return traffic.select(*TRAFFIC_COLUMNS).distinct()


def dedup_table(spark: SparkSession, table: str, storage: str) -> DataFrame:
    """Replace the rows of a traffic table in the catalog by its distinct rows, in one step."""
    replace_rows(distinct_rows(spark.table(table)), table, storage)
    return spark.table(table)


def partition_by_day(spark: SparkSession, traffic: DataFrame, path: str) -> DataFrame:
    """Write the table partitioned by calendar day (null timestamps in the
    null-day partition), so period reports read only the days they need."""
    (traffic.select(*TRAFFIC_COLUMNS).withColumn("day", _day())
     .hint("rebalance", "day")
     .write.mode("overwrite").partitionBy("day").parquet(path))
    return read_day_partitioned(spark, path)


def read_day_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TRAFFIC_COLUMNS, F.col("day").cast("date").alias("day"))


# --- jobs over a data folder ------------------------------------------------

def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sub_traffic")


def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_traffic(spark, data_dir))
    run.__name__ = f"{fn.__name__}_report"
    run.__doc__ = f"Run ``{fn.__name__}`` over the data folder's traffic table."
    return run


city_revenue_by_type_report = _job(city_revenue_by_type)
city_daily_revenue_pivot_report = _job(city_daily_revenue_pivot)
top_cities_revenue_per_type_report = _job(top_cities_revenue_per_type)
top_subscribers_per_city_report = _job(top_subscribers_per_city)
subscriber_cost_rank_report = _job(subscriber_cost_rank)
revenue_rollup_report = _job(revenue_rollup)
traffic_daily_summary_report = _job(traffic_daily_summary)
traffic_hourly_profile_report = _job(traffic_hourly_profile)
subscriber_daily_usage_report = _job(subscriber_daily_usage)
subscriber_usage_summary_report = _job(subscriber_usage_summary)
subscriber_rolling_7d_cost_report = _job(subscriber_rolling_7d_cost)
cost_outlier_days_report = _job(cost_outlier_days)
cost_quantiles_by_type_report = _job(cost_quantiles_by_type)
daily_active_subscribers_report = _job(daily_active_subscribers_approx)
city_voice_duration_totals_report = _job(city_voice_duration_totals)
top_cities_voice_duration_daily_report = _job(top_cities_voice_duration_daily)
city_pair_voice_minutes_report = _job(city_pair_voice_minutes)
roaming_share_by_city_report = _job(roaming_share_by_city)
roaming_daily_volume_report = _job(roaming_daily_volume)
city_name_variants_report = _job(city_name_variants)
subscriber_distinct_callees_report = _job(subscriber_distinct_callees)
subscriber_distinct_callees_approx_report = _job(subscriber_distinct_callees_approx)
callee_heavy_hitters_report = _job(callee_heavy_hitters)
reciprocal_call_pairs_report = _job(reciprocal_call_pairs)
call_graph_degrees_report = _job(call_graph_degrees)
subscriber_longest_silence_report = _job(subscriber_longest_silence)
data_sessions_report = _job(data_sessions)
traffic_duplicate_rows_report = _job(duplicate_rows)
subscriber_city_mobility_report = _job(subscriber_city_mobility)


def traffic_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the traffic table into the catalog, replace it by its distinct rows and read it back."""
    storage = work_dir(spark, "dedup")
    table = table_name(storage)
    replace_rows(_traffic(spark, data_dir), table, storage)
    return dedup_table(spark, table, storage)


def traffic_partition_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the traffic table partitioned by day to a new folder and read it back."""
    return partition_by_day(spark, _traffic(spark, data_dir),
                            f"{work_dir(spark, 'by-day')}/traffic")


# --- the same results stated in SQL (DuckDB dialect), used as test oracles --

CITY_REVENUE_BY_TYPE_SQL = """
SELECT caller_city, event_type, CAST(sum(cost) AS BIGINT) AS revenue, count(*) AS records
FROM sub_traffic GROUP BY caller_city, event_type
"""

CITY_DAILY_REVENUE_PIVOT_SQL = """
SELECT CAST(timestamp AS DATE) AS day, caller_city,
       CAST(coalesce(sum(CASE WHEN event_type = 'voice' THEN cost END), 0) AS BIGINT) AS voice_revenue,
       CAST(coalesce(sum(CASE WHEN event_type = 'sms' THEN cost END), 0) AS BIGINT) AS sms_revenue,
       CAST(coalesce(sum(CASE WHEN event_type = 'data' THEN cost END), 0) AS BIGINT) AS data_revenue,
       CAST(sum(cost) AS BIGINT) AS total_revenue
FROM sub_traffic WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

TOP_CITIES_REVENUE_PER_TYPE_SQL = """
WITH r AS (
  SELECT event_type, caller_city, CAST(sum(cost) AS BIGINT) AS revenue FROM sub_traffic
  WHERE timestamp BETWEEN TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-06-07 00:00:00'
  GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY event_type ORDER BY revenue DESC NULLS FIRST) AS BIGINT) AS rank FROM r)
SELECT event_type, caller_city, revenue, rank FROM k WHERE rank <= 10
"""

TOP_SUBSCRIBERS_PER_CITY_SQL = """
WITH t AS (SELECT caller_city, caller_msisdn, CAST(sum(cost) AS BIGINT) AS total_cost
           FROM sub_traffic GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY caller_city ORDER BY total_cost DESC NULLS FIRST) AS BIGINT) AS rank FROM t)
SELECT caller_city, caller_msisdn, total_cost, rank FROM k WHERE rank <= 3
"""

SUBSCRIBER_COST_RANK_SQL = """
WITH t AS (SELECT caller_msisdn, CAST(sum(cost) AS BIGINT) AS total_cost FROM sub_traffic GROUP BY 1)
SELECT caller_msisdn, total_cost,
       CAST(rank() OVER (ORDER BY total_cost DESC NULLS FIRST) AS BIGINT) AS rank,
       CAST(dense_rank() OVER (ORDER BY total_cost DESC NULLS FIRST) AS BIGINT) AS dense_rank
FROM t
"""

REVENUE_ROLLUP_SQL = """
WITH t AS (SELECT CAST(timestamp AS DATE) AS day, caller_city, event_type, cost FROM sub_traffic)
SELECT 0 AS level, day, caller_city, event_type, CAST(coalesce(sum(cost), 0) AS BIGINT) AS revenue, count(*) AS records FROM t GROUP BY day, caller_city, event_type
UNION ALL
SELECT 1, day, caller_city, NULL, CAST(coalesce(sum(cost), 0) AS BIGINT), count(*) FROM t GROUP BY day, caller_city
UNION ALL
SELECT 2, day, NULL, NULL, CAST(coalesce(sum(cost), 0) AS BIGINT), count(*) FROM t GROUP BY day
UNION ALL
SELECT 3, NULL, NULL, NULL, CAST(coalesce(sum(cost), 0) AS BIGINT), count(*) FROM t
"""

TRAFFIC_DAILY_SUMMARY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, event_type, count(*) AS records,
       count(DISTINCT caller_msisdn) AS subscribers,
       CAST(coalesce(sum(duration), 0) AS DOUBLE) AS total_duration,
       CAST(coalesce(sum(volume), 0) AS DOUBLE) AS total_volume,
       CAST(coalesce(sum(cost), 0) AS BIGINT) AS total_cost
FROM sub_traffic GROUP BY 1, 2
"""

TRAFFIC_HOURLY_PROFILE_SQL = """
WITH c AS (SELECT CAST(hour(timestamp) AS INTEGER) AS hour, event_type, count(*) AS records,
                  CAST(coalesce(sum(cost), 0) AS BIGINT) AS total_cost
           FROM sub_traffic WHERE timestamp IS NOT NULL GROUP BY 1, 2)
SELECT hour, event_type, records, total_cost, records / sum(records) OVER () AS share FROM c
"""

SUBSCRIBER_DAILY_USAGE_SQL = """
SELECT caller_msisdn, CAST(timestamp AS DATE) AS day,
       count(*) FILTER (WHERE event_type = 'voice') AS voice_calls,
       CAST(coalesce(sum(duration) FILTER (WHERE event_type = 'voice'), 0) AS DOUBLE) AS voice_seconds,
       count(*) FILTER (WHERE event_type = 'sms') AS sms_count,
       count(*) FILTER (WHERE event_type = 'data') AS data_sessions,
       CAST(coalesce(sum(volume) FILTER (WHERE event_type = 'data'), 0) AS DOUBLE) AS data_mb,
       CAST(coalesce(sum(cost), 0) AS BIGINT) AS cost
FROM sub_traffic WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

SUBSCRIBER_USAGE_SUMMARY_SQL = """
SELECT caller_msisdn, count(*) AS records, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(DISTINCT CAST(timestamp AS DATE)) AS active_days,
       count(*) FILTER (WHERE is_roaming) AS roaming_records,
       count(DISTINCT callee_msisdn) AS distinct_callees,
       CAST(coalesce(sum(cost), 0) AS BIGINT) AS total_cost
FROM sub_traffic GROUP BY 1
"""

SUBSCRIBER_ROLLING_7D_COST_SQL = """
WITH d AS (SELECT caller_msisdn, CAST(timestamp AS DATE) AS day, coalesce(sum(cost), 0) AS cost, count(*) AS records
           FROM sub_traffic WHERE timestamp IS NOT NULL GROUP BY 1, 2)
SELECT a.caller_msisdn, a.day, CAST(sum(b.cost) AS BIGINT) AS cost_7d, CAST(sum(b.records) AS BIGINT) AS records_7d
FROM d a JOIN d b ON a.caller_msisdn = b.caller_msisdn AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2
"""

COST_OUTLIER_DAYS_SQL = """
WITH d AS (SELECT caller_msisdn, CAST(timestamp AS DATE) AS day, CAST(coalesce(sum(cost), 0) AS BIGINT) AS day_cost
           FROM sub_traffic WHERE timestamp IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, avg(day_cost) OVER w AS mean_cost, stddev_pop(day_cost) OVER w AS std_cost, count(*) OVER w AS n
      FROM d WINDOW w AS (PARTITION BY caller_msisdn))
SELECT caller_msisdn, day, day_cost, mean_cost, std_cost FROM s
WHERE n >= 7 AND day_cost > mean_cost + 3 * std_cost
"""

CITY_VOICE_DURATION_TOTALS_SQL = """
WITH legs AS (
  SELECT caller_city AS city, duration FROM sub_traffic WHERE event_type = 'voice'
  UNION ALL SELECT callee_city, duration FROM sub_traffic WHERE event_type = 'voice')
SELECT city, CAST(sum(duration) AS DOUBLE) AS total_duration, count(*) AS legs FROM legs GROUP BY city
"""

TOP_CITIES_VOICE_DURATION_DAILY_SQL = """
WITH legs AS (
  SELECT CAST(timestamp AS DATE) AS day, caller_city AS city, duration FROM sub_traffic
  WHERE event_type = 'voice' AND timestamp IS NOT NULL
  UNION ALL SELECT CAST(timestamp AS DATE), callee_city, duration FROM sub_traffic
  WHERE event_type = 'voice' AND timestamp IS NOT NULL),
t AS (SELECT day, city, CAST(sum(duration) AS DOUBLE) AS total_duration FROM legs GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY total_duration DESC NULLS FIRST) AS BIGINT) AS rank FROM t)
SELECT day, city, total_duration, rank FROM k WHERE rank <= 5
"""

CITY_PAIR_VOICE_MINUTES_SQL = """
SELECT caller_city, callee_city, count(*) AS calls,
       CAST(coalesce(sum(duration), 0) AS DOUBLE) / 60.0 AS total_minutes
FROM sub_traffic WHERE event_type = 'voice' GROUP BY 1, 2
"""

ROAMING_SHARE_BY_CITY_SQL = """
SELECT caller_city, count(*) AS records, count(*) FILTER (WHERE is_roaming) AS roaming_records,
       (count(*) FILTER (WHERE is_roaming)) / count(*) AS roaming_share,
       count(DISTINCT CASE WHEN is_roaming THEN caller_msisdn END) AS roaming_subscribers
FROM sub_traffic GROUP BY 1
"""

ROAMING_DAILY_VOLUME_SQL = """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS sessions,
       CAST(coalesce(sum(volume), 0) AS DOUBLE) AS total_volume, count(DISTINCT caller_msisdn) AS roamers
FROM sub_traffic WHERE is_roaming AND event_type = 'data' AND timestamp IS NOT NULL GROUP BY 1
"""

CITY_NAME_VARIANTS_SQL = """
WITH names AS (SELECT caller_city AS city FROM sub_traffic UNION ALL SELECT callee_city FROM sub_traffic)
SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key,
       count(DISTINCT city) AS variants, count(*) AS occurrences
FROM names WHERE city IS NOT NULL GROUP BY 1
"""

SUBSCRIBER_DISTINCT_CALLEES_SQL = """
SELECT caller_msisdn, count(DISTINCT callee_msisdn) AS distinct_callees, count(*) AS contacts
FROM sub_traffic WHERE event_type IN ('voice', 'sms') GROUP BY 1
"""

RECIPROCAL_CALL_PAIRS_SQL = """
WITH c AS (SELECT caller_msisdn AS s, callee_msisdn AS d FROM sub_traffic
           WHERE event_type IN ('voice', 'sms') AND callee_msisdn IS NOT NULL AND caller_msisdn <> callee_msisdn),
p AS (SELECT least(s, d) AS a, greatest(s, d) AS b,
             count(*) FILTER (WHERE s < d) AS a_to_b, count(*) FILTER (WHERE s > d) AS b_to_a
      FROM c GROUP BY 1, 2)
SELECT a, b, a_to_b, b_to_a FROM p WHERE a_to_b > 0 AND b_to_a > 0
"""

CALL_GRAPH_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT caller_msisdn AS src, callee_msisdn AS dst FROM sub_traffic
           WHERE event_type IN ('voice', 'sms') AND callee_msisdn IS NOT NULL),
o AS (SELECT src AS msisdn, count(*) AS n FROM e GROUP BY 1),
i AS (SELECT dst AS msisdn, count(*) AS n FROM e GROUP BY 1)
SELECT coalesce(o.msisdn, i.msisdn) AS msisdn, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree
FROM o FULL OUTER JOIN i ON o.msisdn = i.msisdn
"""

SUBSCRIBER_LONGEST_SILENCE_SQL = """
WITH g AS (SELECT caller_msisdn, timestamp,
                  date_diff('second', lag(timestamp) OVER (PARTITION BY caller_msisdn ORDER BY timestamp), timestamp) AS gap
           FROM sub_traffic WHERE timestamp IS NOT NULL),
m AS (SELECT caller_msisdn, count(*) AS records, max(gap) AS longest FROM g GROUP BY 1)
SELECT m.caller_msisdn, m.records, CAST(m.longest AS BIGINT) AS longest_gap_seconds,
       (SELECT min(g.timestamp) FROM g WHERE g.caller_msisdn = m.caller_msisdn AND g.gap = m.longest) AS gap_end
FROM m
"""

DATA_SESSIONS_SQL = """
WITH d AS (SELECT caller_msisdn, timestamp, volume FROM sub_traffic
           WHERE event_type = 'data' AND timestamp IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                       OR date_diff('second', lag(timestamp) OVER w, timestamp) > 1800 THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY caller_msisdn ORDER BY timestamp)),
n AS (SELECT *, sum(s) OVER (PARTITION BY caller_msisdn ORDER BY timestamp
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT caller_msisdn, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS records,
       CAST(coalesce(sum(volume), 0) AS DOUBLE) AS total_volume
FROM n GROUP BY caller_msisdn, sid
"""

TRAFFIC_DUPLICATE_ROWS_SQL = """
SELECT timestamp, caller_msisdn, callee_msisdn, event_type, caller_city, callee_city, duration, volume,
       cost, is_roaming, count(*) AS copies
FROM sub_traffic GROUP BY ALL HAVING count(*) >= 2
"""

TRAFFIC_DEDUP_SQL = "SELECT DISTINCT * FROM sub_traffic"

SUBSCRIBER_CITY_MOBILITY_SQL = """
SELECT caller_msisdn, CAST(timestamp AS DATE) AS day,
       count(DISTINCT lower(regexp_replace(caller_city, '^\\s+|\\s+$', '', 'g'))) AS cities,
       count(*) AS records
FROM sub_traffic WHERE timestamp IS NOT NULL AND caller_city IS NOT NULL GROUP BY 1, 2
"""

TRAFFIC_PARTITION_BY_DAY_SQL = "SELECT *, CAST(timestamp AS DATE) AS day FROM sub_traffic"
