"""Continuous call-record loading and the reports maintained from it.

Raw CSV files land in a folder and are picked up as they arrive, each read
whole within one micro-batch, so the header rule and line numbers work per
file exactly as in the batch load. Progress lives in the query checkpoints:
after a stop, a restart continues with the files not yet committed. The
load commits typed rows to the traffic table through a Parquet file sink;
the hourly reports are separate streams over that table, so each query's
plan stays small and each layer can be restarted on its own.
Run with ``available_now=True`` the same query is an incremental batch load
that can be stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from switchyard.functions.timestamps import truncate_to_hour
from switchyard.plans.cdr_load import ACCEPTED, accepted_records, classify_lines, rejected_lines
from switchyard.schemas import CDR_HEADER, TRAFFIC_COLUMNS, TRAFFIC_SCHEMA
from switchyard.sinks.versioned import read_log, write_batch
from switchyard.sources.files import ANY_AGE, file_lines, stream_files


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def classified_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                      allow_missing_callee: bool = False) -> DataFrame:
    """Every data line of arriving files with its outcome, reason and typed values."""
    lines = file_lines(stream_files(spark, landing, max_files_per_trigger), header=CDR_HEADER)
    return classify_lines(lines, allow_missing_callee=allow_missing_callee)


def start_traffic_load(spark: SparkSession, landing: str, table_path: str,
                       checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None,
                       max_files_per_trigger: int | None = None,
                       allow_missing_callee: bool = False) -> StreamingQuery:
    """Append every data line of arriving files to the loaded table, exactly once.

    The table is partitioned by ``outcome``: accepted records are the traffic
    table, dropped and quarantined lines keep their text and reason. So each
    file is parsed once, and both become visible together: the sink's commit
    log publishes a micro-batch's files all at once, and a restarted query
    resumes after the last committed batch. Downstream streams read the table
    through that log, so they also see every row once.
    """
    classified = classified_stream(spark, landing, max_files_per_trigger, allow_missing_callee)
    accepted = F.col("outcome") == ACCEPTED
    rows = classified.select("outcome", "file_name", "line_no", "reason", F.when(~accepted, F.col("line")).alias("line"),
                             *(F.when(accepted, F.col(name)).alias(name) for name in TRAFFIC_COLUMNS))
    writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("outcome")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def read_loaded_traffic(spark: SparkSession, table_path: str) -> DataFrame:
    """The traffic rows the load appended, in the table's ten columns."""
    return accepted_records(spark.read.parquet(table_path))


def read_rejected_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The lines the load dropped or quarantined, with file, line number, reason and text."""
    return rejected_lines(spark.read.parquet(table_path))


def traffic_table_stream(spark: SparkSession, table_path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed traffic table as a stream of newly committed rows.

    A table without the load's ``outcome`` holds accepted records only.
    """
    schema = T.StructType([*TRAFFIC_SCHEMA, T.StructField("outcome", T.StringType())])
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return accepted_records(reader.load(table_path).na.fill(ACCEPTED, ["outcome"]))


def start_city_hourly(spark: SparkSession, table_path: str, log_path: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly records, voice seconds and revenue per caller city, maintained
    from the records the load commits to the traffic table.

    Each micro-batch logs its own sums per hour and city, which
    ``city_hourly`` adds up. No state is kept, so a record counts however
    late it comes and whatever other records' dates are.
    """
    voice = F.when(F.col("event_type") == "voice", F.col("duration"))

    def log_sums(batch: DataFrame, batch_id: int) -> None:
        sums = (batch.where(F.col("timestamp").isNotNull())
                .groupBy(truncate_to_hour(F.col("timestamp")).alias("window_start"), "caller_city")
                .agg(F.count(F.lit(1)).alias("records"), F.sum(voice.cast("double")).alias("voice_seconds"),
                     F.sum("cost").alias("revenue")))
        write_batch(sums, log_path, batch_id)

    accepted = traffic_table_stream(spark, table_path, max_files_per_trigger)
    writer = accepted.writeStream.foreachBatch(log_sums).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def city_hourly(spark: SparkSession, log_path: str) -> DataFrame:
    return read_log(spark, log_path).groupBy("window_start", "caller_city").agg(
        F.sum("records").alias("records"),
        (F.coalesce(F.sum("voice_seconds"), F.lit(0.0)) / 60.0).alias("voice_minutes"),
        F.sum("revenue").alias("revenue"))


def start_roaming_sums(spark: SparkSession, table_path: str, log_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Log every micro-batch's roaming data volume per subscriber and clock hour."""
    def log_sums(batch: DataFrame, batch_id: int) -> None:
        roaming = batch.where((F.col("is_roaming") == F.lit(True)) & (F.col("event_type") == "data")
                              & F.col("timestamp").isNotNull())
        sums = (roaming.groupBy("caller_msisdn", truncate_to_hour(F.col("timestamp")).alias("window_start"))
                .agg(F.sum(F.col("volume").cast("double")).alias("volume"), F.count(F.lit(1)).alias("sessions")))
        write_batch(sums, log_path, batch_id)

    accepted = traffic_table_stream(spark, table_path, max_files_per_trigger)
    writer = accepted.writeStream.foreachBatch(log_sums).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def roaming_alerts(spark: SparkSession, log_path: str, threshold_mb: float = 500.0) -> DataFrame:
    """Subscribers whose roaming data in one clock hour exceeds the threshold so far."""
    return (read_log(spark, log_path).groupBy("caller_msisdn", "window_start")
            .agg(F.sum("volume").alias("total_volume"), F.sum("sessions").alias("sessions"))
            .where(F.col("total_volume") > threshold_mb))
