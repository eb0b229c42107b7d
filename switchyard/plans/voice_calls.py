"""Reports on single voice calls in time: how many run at once, and which were reported twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.operators.sequences import epoch, epoch_seconds
from switchyard.schemas import TRAFFIC_COLUMNS
from switchyard.sources.tables import read_table
from switchyard.staging import Staging

#: A call reported to be longer than a day is an error of the switch.
LONGEST_CALL_SECONDS = 86_400


def _after(at: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, at)


def _voice_records(traffic: DataFrame) -> DataFrame:
    """Voice records with a time. Rows equal in all columns are one, as they come from a repeated load."""
    return traffic.where((F.col("event_type") == "voice") & F.col("timestamp").isNotNull()).select(TRAFFIC_COLUMNS).distinct()


def peak_concurrent_calls(traffic: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Per caller city and day: the most calls under way at once, and the first moment with that many.

    A call runs from its timestamp for its duration in whole seconds, rounded
    up; calls past midnight count on both days. Cities compare exactly, null
    being one of them.

    Every start adds one call and every end takes one away. Changes are summed
    per moment and then within slices of the day, each on its own; a slice is
    reduced to its highest point and its balance, and only these few rows meet
    per city and day, where the calls still running are carried along.
    """
    seconds = F.ceil("duration").cast("long")
    calls = (_voice_records(traffic).where((F.col("duration") > 0) & (F.col("duration") <= LONGEST_CALL_SECONDS))
             .select("caller_city", F.col("timestamp").alias("start"), _after(F.col("timestamp"), seconds).alias("end")))
    midnight = F.date_add(F.to_date("start"), 1).cast("timestamp_ntz")
    start, end = F.col("start"), F.col("end")

    def change(day_of: Column, at: Column, calls_more: int) -> Column:
        return F.struct(F.to_date(day_of).alias("day"), at.alias("at"), F.lit(calls_more).alias("change"))

    # a day ends with no change, so a call that runs on begins anew at midnight
    changes = F.when(end < midnight, F.array(change(start, start, 1), change(start, end, -1))) \
        .when(end == midnight, F.array(change(start, start, 1))) \
        .otherwise(F.array(change(start, start, 1), change(midnight, midnight, 1), change(midnight, end, -1)))
    place = ["caller_city", "day"]
    moments = (calls.select("caller_city", F.explode(changes).alias("_c")).select("caller_city", "_c.*")
               .groupBy(*place, "at").agg(F.sum("change").alias("change"))
               .withColumn("_slice", F.floor(epoch_seconds(F.col("at")) / slice_seconds)))

    def highest(calls_now: Column) -> Column:
        # of equal peaks the earliest is the greatest
        return F.max(F.struct(calls_now.alias("calls"), F.timestamp_diff("MICROSECOND", F.col("at"), epoch()).alias("early"),
                              F.col("at").alias("at")))

    within = Window.partitionBy(*place, "_slice").orderBy("at")
    slices = (moments.withColumn("_now", F.sum("change").over(within)).groupBy(*place, "_slice")
              .agg(highest(F.col("_now")).alias("_top"), F.sum("change").alias("_left")))
    before = Window.partitionBy(*place).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*place, F.col("_top.at").alias("at"),
                            (F.col("_top.calls") + F.coalesce(F.sum("_left").over(before), F.lit(0))).alias("_now"))
    return carried.groupBy(*place).agg(highest(F.col("_now")).alias("_top")).select(
        *place, F.col("_top.calls").alias("peak_calls"), F.col("_top.at").alias("peak_at"))


CITY_PEAK_CONCURRENT_CALLS_SQL = """
WITH calls AS (
  SELECT DISTINCT * FROM sub_traffic
  WHERE event_type = 'voice' AND timestamp IS NOT NULL AND duration > 0 AND duration <= 86400),
spans AS (
  SELECT caller_city, timestamp AS s, timestamp + to_seconds(CAST(ceil(duration) AS BIGINT)) AS e FROM calls),
days AS (
  SELECT caller_city, CAST(s AS DATE) AS day, s, e FROM spans
  UNION ALL
  SELECT caller_city, CAST(s AS DATE) + 1, CAST(CAST(s AS DATE) + 1 AS TIMESTAMP), e FROM spans
  WHERE e > CAST(CAST(s AS DATE) + 1 AS TIMESTAMP)),
counted AS (
  SELECT a.caller_city, a.day, a.s, count(*) AS n
  FROM (SELECT DISTINCT caller_city, day, s FROM days) a
  JOIN days b ON a.caller_city IS NOT DISTINCT FROM b.caller_city AND a.day = b.day AND b.s <= a.s AND b.e > a.s
  GROUP BY ALL)
SELECT caller_city, day, max(n) AS peak_calls, arg_min(s, (-n, s)) AS peak_at FROM counted GROUP BY ALL
"""


def double_reported_calls(traffic: DataFrame, tolerance_seconds: int = 5) -> DataFrame:
    """Pairs of voice records between the same two numbers that start within a few seconds of each other.

    One row per pair, the earlier record first; at equal times the one of
    smaller cost, null before any number. Time is cut into slices as long as
    the tolerance: two such records lie in one slice or in neighbouring ones,
    so each record meets only those of two slices. Records are staged, as both
    sides of the join read them.
    """
    slice_no = F.floor(epoch_seconds(F.col("timestamp")) / (tolerance_seconds + 1))
    others = F.struct("timestamp", "cost", *(name for name in TRAFFIC_COLUMNS if name not in ("timestamp", "cost")))
    records = Staging(traffic.sparkSession, "voice-records").write(
        _voice_records(traffic.where(F.col("callee_msisdn").isNotNull()))
        .select("caller_msisdn", "callee_msisdn", slice_no.alias("_slice"), others.alias("_record")))
    first = records.withColumnRenamed("_record", "_first").withColumn(
        "_slice", F.explode(F.array(F.col("_slice"), F.col("_slice") + 1)))
    pairs = first.join(records.withColumnRenamed("_record", "_second"), ["caller_msisdn", "callee_msisdn", "_slice"])
    limit = _after(F.col("_first.timestamp"), F.lit(tolerance_seconds))
    return pairs.where((F.col("_first") < F.col("_second")) & (F.col("_second.timestamp") <= limit)).select(
        "caller_msisdn", "callee_msisdn", F.col("_first.timestamp").alias("first_at"),
        F.col("_second.timestamp").alias("second_at"), F.col("_first.cost").alias("first_cost"),
        F.col("_second.cost").alias("second_cost"))


DOUBLE_REPORTED_CALLS_SQL = """
WITH records AS (
  SELECT *, row_number() OVER (ORDER BY timestamp, cost NULLS FIRST) AS n FROM (
    SELECT DISTINCT * FROM sub_traffic
    WHERE event_type = 'voice' AND timestamp IS NOT NULL AND callee_msisdn IS NOT NULL))
SELECT a.caller_msisdn, a.callee_msisdn, a.timestamp AS first_at, b.timestamp AS second_at,
       a.cost AS first_cost, b.cost AS second_cost
FROM records a JOIN records b ON a.caller_msisdn = b.caller_msisdn AND a.callee_msisdn = b.callee_msisdn
  AND a.n < b.n AND b.timestamp <= a.timestamp + INTERVAL 5 SECOND
"""


# --- jobs over a data folder ------------------------------------------------

def city_peak_concurrent_calls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrent_calls(read_table(spark, data_dir, "sub_traffic"))


def double_reported_calls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_reported_calls(read_table(spark, data_dir, "sub_traffic"))
