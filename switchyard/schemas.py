"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# The typed traffic table: one row per call, message or data session.
TRAFFIC_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("caller_msisdn", T.LongType()),
    T.StructField("callee_msisdn", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("caller_city", T.StringType()),
    T.StructField("callee_city", T.StringType()),
    T.StructField("duration", T.FloatType()),
    T.StructField("volume", T.FloatType()),
    T.StructField("cost", T.IntegerType()),
    T.StructField("is_roaming", T.BooleanType()),
])
TRAFFIC_COLUMNS = [f.name for f in TRAFFIC_SCHEMA.fields]

# Header line of a call-record CSV file, in table column order.
CDR_HEADER = ("timestamp,caller_msisdn,callee_msisdn,event_type,caller_city,"
              "callee_city,duration,volume,cost,is_roaming")

# Raw text tables: one row per line of a delivered file.
LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Raw event files: one row per delivered JSON file.
EVENT_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("body", T.StringType(), False),
])

# Typed user profiles.
PROFILE_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("location", T.StringType()),
])
PROFILE_HEADER = "user_id,name,registration_date,location"

# Parsed app events, before enrichment.
FLAT_EVENT_COLUMNS = ["user_id", "event_type", "timestamp", "event_date",
                      "details_raw", "page_url", "button_id", "item_id",
                      "price", "quantity"]

# The enriched event dataset, in its stored column order.
ENRICHED_COLUMNS = ["event_id", "user_id", "name", "location",
                    "registration_date", "event_type", "timestamp",
                    "event_date", "details_raw", "page_url", "button_id",
                    "item_id", "price", "quantity"]
ENRICHED_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("details_raw", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("button_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("quantity", T.LongType()),
])
