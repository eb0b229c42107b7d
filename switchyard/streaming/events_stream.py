"""Continuous event enrichment and hourly event counts from arriving files.

Event files are picked up oldest first, each read whole in one micro-batch,
and their events stored; enrichment is a second stream over the stored events.
Enriched rows go to a Parquet file sink partitioned by ``event_date``: the
sink's commit log makes every micro-batch visible at once and exactly once,
so readers never see a partly written batch, and a restart from the
checkpoint neither loses nor repeats a file. Profiles are a static table
joined to the stream. With ``available_now=True`` the same query is an
incremental batch job over whatever files have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from switchyard.functions.timestamps import truncate_to_hour
from switchyard.plans.events import (assign_event_ids, complete_details, enrich,
                                     parse_elements, with_flat_columns)
from switchyard.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA, FLAT_EVENT_COLUMNS
from switchyard.sinks.versioned import read_log, write_batch
from switchyard.sources.files import ANY_AGE, stream_files
from switchyard.streaming.traffic_stream import _trigger

#: Events as stored between parsing and enrichment: their place, the timestamp as sent, and the flat columns.
PARSED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("element_no", T.LongType()),
    T.StructField("timestamp_text", T.StringType()), *(ENRICHED_SCHEMA[name] for name in FLAT_EVENT_COLUMNS)])
PARSED_COLUMNS = PARSED_SCHEMA.fieldNames()


def events_stream(spark: SparkSession, landing: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every event of arriving files, those that can't be typed included."""
    return parse_elements(stream_files(spark, landing, max_files_per_trigger))


def start_events_parse(spark: SparkSession, landing: str, parsed_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse arriving files once and store their events, those that can't be typed included."""
    parsed = events_stream(spark, landing, max_files_per_trigger)
    rows = with_flat_columns(parsed, keys=None, keep_untyped=True).select(*PARSED_COLUMNS)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", parsed_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def read_untyped_events(spark: SparkSession, parsed_path: str) -> DataFrame:
    """The stored events without a valid timestamp: the quarantine of the load."""
    return (spark.read.parquet(parsed_path).where(F.col("timestamp").isNull())
            .select("file_name", "element_no", "timestamp_text"))


def start_events_enrich(spark: SparkSession, parsed_path: str, profiles: DataFrame, out_path: str,
                        checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Enrich newly stored events (ids first, then a left join with the static
    profiles) and append them to the date-partitioned dataset."""
    reader = spark.readStream.schema(PARSED_SCHEMA).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    typed = reader.load(parsed_path).where(F.col("timestamp").isNotNull())
    # ids salted by the checkpoint location: a replayed micro-batch gets the same ids
    enriched = enrich(assign_event_ids(typed, salt=checkpoint).select("event_id", *FLAT_EVENT_COLUMNS), profiles)
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .option("compression", "snappy").partitionBy("event_date"))
    return _trigger(writer, available_now, processing_time).start()


def read_stream_enriched(spark: SparkSession, out_path: str) -> DataFrame:
    """The enriched dataset as committed so far, with complete ``details_raw``."""
    stored = spark.read.parquet(out_path).select(*ENRICHED_COLUMNS)
    return complete_details(stored).select(*ENRICHED_COLUMNS)


def start_hourly_counts(spark: SparkSession, landing: str, log_path: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Log every micro-batch's event counts per hour, type and user.

    ``hourly_counts`` adds them up into events and distinct users per hour
    and type. No state is kept, so late events always count.
    """
    def log_counts(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.where(F.col("timestamp").isNotNull())
                  .groupBy(truncate_to_hour(F.col("timestamp")).alias("window_start"), "event_type", "user_id")
                  .agg(F.count(F.lit(1)).alias("events")))
        write_batch(counts, log_path, batch_id)

    # untyped events leave in each micro-batch: a filter here would parse every event a second time
    events = events_stream(spark, landing, max_files_per_trigger).select("timestamp", "event_type", "user_id")
    writer = events.writeStream.foreachBatch(log_counts).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def hourly_counts(spark: SparkSession, log_path: str) -> DataFrame:
    per_user = read_log(spark, log_path).groupBy("window_start", "event_type", "user_id").agg(
        F.sum("events").alias("events"))
    return per_user.groupBy("window_start", "event_type").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users"))
