"""App events: flatten JSON event files, quarantine untypable events, and
enrich events with user profiles into the date-partitioned event dataset.

Each file body is one JSON array. ``from_json`` splits it into element texts
and each element is parsed once into a ``variant``; every field is then read
from the variant by path, all inside the JVM. ``details`` differs by event
type, so ``details_raw`` re-encodes it with every key seen anywhere in the
input (null where absent). The key set is found by one distinct-keys pass,
like JSON schema inference, or passed in by the caller to skip that pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.timestamps import date_from_name, parse_iso_z_timestamp
from switchyard.operators.parallelism import spread
from switchyard.plans.profiles import typed_profiles
from switchyard.schemas import ENRICHED_COLUMNS, FLAT_EVENT_COLUMNS
from switchyard.sources.tables import read_table
from switchyard.staging import Staging

# details keys lifted into their own columns, with their types
LIFTED_DETAILS = [("page_url", "string"), ("button_id", "string"),
                  ("item_id", "string"), ("price", "bigint"), ("quantity", "bigint")]


def _vget(variant: str, path: str, type_name: str = "variant") -> Column:
    return F.try_variant_get(F.col(variant), path, type_name)


def _by_key(variant: Column, key: str) -> Column:
    """The value of an object's key, whatever characters the key has."""
    return F.try_element_at(F.try_variant_get(variant, "$", "map<string,variant>"), F.lit(key))


def _element_texts(body: Column) -> Column:
    """JSON texts of the elements of a body's array; null when it is none.

    Read as text, an element that is itself a JSON string loses its quotes and
    could pass for the object written in it. Bodies where a string starts with
    a brace are therefore read as variants, which keep the quotes.
    """
    quoted = F.transform(F.from_json(body, "array<variant>"), lambda element: F.to_json(element))
    return F.coalesce(F.when(body.rlike(r'[\[,]\s*"\s*\{'), quoted), F.from_json(body, "array<string>"))


def _parse_element(text: Column) -> Column:
    """An element as a variant. Of a key given twice the last value counts, at
    the top and in ``details``; elsewhere such an object is null."""
    fields = F.from_json(text, "timestamp variant, user_id variant, event_type variant, details map<string,variant>")
    keys = F.map_keys(fields["details"])
    last = F.filter(F.map_entries(fields["details"]),
                    lambda entry, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), entry["key"]))
    return F.coalesce(F.try_parse_json(text), F.to_variant_object(fields.withField("details", F.map_from_entries(last))))


def split_elements(event_files: DataFrame) -> DataFrame:
    """One row per array element of every body.

    Columns: ``file_name``, ``received_at``, ``element_no`` (1-based; null
    for a body that is not a JSON array, which yields one row) and ``v``, the
    element parsed as a variant (null when it is not valid JSON).
    """
    rows = spread(event_files, by=["file_name"]).select(
        "file_name", "received_at", _element_texts(F.col("body")).alias("_array"))
    rows = rows.select(
        "file_name", "received_at", F.col("_array").isNotNull().alias("_is_array"),
        F.coalesce("_array", F.array(F.lit(None).cast("string"))).alias("_elements"))
    rows = rows.select("file_name", "received_at", "_is_array",
                       F.posexplode("_elements").alias("_pos", "_text"))
    return rows.select(
        "file_name", "received_at",
        F.when(F.col("_is_array"), F.col("_pos") + 1).cast("long").alias("element_no"),
        _parse_element(F.col("_text")).alias("v"))


def parse_elements(event_files: DataFrame) -> DataFrame:
    """Typed fields of every element, typable or not.

    Adds ``timestamp_text`` (the value when it is a JSON string),
    ``timestamp`` (null when not exactly ``yyyy-MM-ddTHH:mm:ssZ`` naming a
    real instant), ``user_id``, ``event_type``, ``details`` (variant) and
    ``details_is_object``.
    """
    el = split_elements(event_files)
    ts_v = _vget("v", "$.timestamp")
    details = _vget("v", "$.details")
    el = el.select(
        "file_name", "received_at", "element_no", "v",
        F.when(F.schema_of_variant(ts_v) == "STRING",
               _vget("v", "$.timestamp", "string")).alias("timestamp_text"),
        F.when(F.schema_of_variant(_vget("v", "$.user_id")) == "BIGINT",
               _vget("v", "$.user_id", "bigint")).alias("user_id"),
        _vget("v", "$.event_type", "string").alias("event_type"),
        (F.schema_of_variant(_vget("v", "$.event_type")) == "STRING").alias("event_type_is_text"),
        details.alias("details"),
        F.coalesce(F.schema_of_variant(details).startswith("OBJECT"),
                   F.lit(False)).alias("details_is_object"))
    return el.withColumn("timestamp", parse_iso_z_timestamp(F.col("timestamp_text"))).drop("v")


def detail_keys(parsed: DataFrame) -> list[str]:
    """Every key that occurs in any element's details object, sorted.

    A distinct over the keys: partial aggregation leaves one small row per
    key per task, and only the key list (a schema, not data) reaches the
    driver.
    """
    keys = (parsed.where(F.col("details_is_object"))
            .select(F.explode(F.json_object_keys(F.to_json(F.col("details")))).alias("k"))
            .distinct().collect())
    return sorted(r["k"] for r in keys)


def with_flat_columns(parsed: DataFrame, keys: Sequence[str] | None, keep_untyped: bool = False) -> DataFrame:
    """Typed events (valid timestamp) with the lifted detail fields and
    ``details_raw``; the ``details`` variant is kept for further reports.

    With ``keys`` every ``details_raw`` holds exactly those keys (null where
    absent); with ``None`` it holds the event's own keys, as a stream must
    before the full key set is known (see ``complete_details``).
    ``keep_untyped`` keeps events without a valid timestamp, and adds its text.
    """
    if keys is None:
        raw = F.to_json(F.col("details"))
    else:
        raw = F.to_json(F.struct(*[_by_key(F.col("details"), k).alias(k) for k in keys]),
                        {"ignoreNullFields": "false"})
    typed = parsed if keep_untyped else parsed.where(F.col("timestamp").isNotNull())
    return typed.select(
        *(["timestamp_text"] if keep_untyped else []), "file_name", "received_at", "element_no", "user_id", "event_type", "timestamp",
        F.to_date(F.col("timestamp")).alias("event_date"),
        F.when(F.col("details_is_object"), raw).alias("details_raw"),
        *[_vget("details", f"$.{name}", kind).alias(name) for name, kind in LIFTED_DETAILS],
        "details")


def flatten_events(event_files: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One typed row per event with a valid timestamp, in the flat event columns."""
    parsed = parse_elements(event_files)
    if keys is None:
        keys = detail_keys(parsed)
    return with_flat_columns(parsed, keys).select(*FLAT_EVENT_COLUMNS)


def events_with_details(event_files: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Flat events plus file_name, received_at, element_no and the details variant."""
    parsed = parse_elements(event_files)
    if keys is None:
        keys = detail_keys(parsed)
    return with_flat_columns(parsed, keys)


def complete_details(events: DataFrame) -> DataFrame:
    """Rewrite ``details_raw`` to hold every key seen in the dataset.

    For data written incrementally, where each event kept its own keys: one
    distinct-keys pass over the stored details, then each object is
    re-encoded with all keys, null where absent, as a full batch run writes
    it.
    """
    keys = sorted(r["k"] for r in events.where(F.col("details_raw").isNotNull())
                  .select(F.explode(F.json_object_keys(F.col("details_raw"))).alias("k"))
                  .distinct().collect())
    full = F.to_json(F.struct(*[F.try_element_at("_fields", F.lit(k)).alias(k)
                                for k in keys]), {"ignoreNullFields": "false"})
    # a column of its own: within the condition, the text would be parsed again for every key
    fields = F.try_variant_get(F.try_parse_json(F.col("details_raw")), "$", "map<string,variant>")
    return (events.withColumn("_fields", fields)
            .withColumn("details_raw", F.when(F.col("details_raw").isNotNull(), full)).drop("_fields"))


def detail_value(name: str, type_name: str = "string") -> Column:
    """A details field of an event row from ``events_with_details``."""
    return _vget("details", f"$.{name}", type_name)


def parse_rejects(event_files: DataFrame) -> DataFrame:
    """Elements that cannot be typed (timestamp missing, not a string or
    malformed) and bodies that are not JSON arrays, for quarantine."""
    return (parse_elements(event_files).where(F.col("timestamp").isNull())
            .select("file_name", "element_no", "timestamp_text"))


def assign_event_ids(events: DataFrame, salt: str | None = None) -> DataFrame:
    """A random-looking version-4 UUID per parsed event, so identical events
    stay distinct.

    When the rows still carry their position (``file_name``, ``element_no``)
    the id is built from a SHA-256 of a per-run random salt and that
    position. Every parsed event gets its own id, a new run gives new ids,
    and a task recomputed after a lost executor gives the same ids as before,
    so rows already written stay consistent. Rows without a position get
    Spark's ``uuid()``.
    """
    if not {"file_name", "element_no"} <= set(events.columns):
        return events.withColumn("event_id", F.expr("uuid()"))
    salt = salt or uuid.uuid4().hex
    digest = F.sha2(F.concat_ws("|", F.lit(salt), F.col("file_name"),
                                F.coalesce(F.col("element_no").cast("string"), F.lit(""))), 256)
    part = lambda start, length: F.substring(digest, start, length)
    # RFC 4122 variant: the first digit of the fourth group is 8, 9, a or b
    variant = F.substring(F.lit("89ab"), (F.conv(part(17, 1), 16, 10).cast("int") % 4) + 1, 1)
    event_id = F.concat(part(1, 8), F.lit("-"), part(9, 4), F.lit("-4"), part(14, 3), F.lit("-"),
                        variant, part(18, 3), F.lit("-"), part(21, 12))
    return events.withColumn("event_id", event_id)


def enrich(events: DataFrame, profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Left-join events (with ids) to profiles on ``user_id``.

    Every event stays; a user with k profile rows gives k rows sharing one
    event id. Events with a null user can never match; a second key, which
    varies for them alone, keeps them from piling into one shuffle partition.
    A hot user is split by adaptive skew-join handling, or the profile side is
    broadcast when it is measured small.
    """
    people = profiles.select(F.col("user_id").cast("long").alias("user_id"),
                             "name", "location", "registration_date", F.lit(0).cast("long").alias("_spread"))
    spread_nulls = F.when(F.col("user_id").isNull(), F.xxhash64("timestamp")).otherwise(F.lit(0).cast("long"))
    joined = events.withColumn("_spread", spread_nulls).join(people, ["user_id", "_spread"], "left")
    return joined.select(*[c for c in ENRICHED_COLUMNS if c in joined.columns], *keep)


def write_enriched(enriched: DataFrame, path: str) -> None:
    """Write Snappy Parquet partitioned by ``event_date``.

    Dynamic partition overwrite replaces only the dates being written, so a
    rerun replaces its dates instead of adding rows. The rebalance on the
    date spreads a big date over several partitions and files.
    """
    (enriched.select(*ENRICHED_COLUMNS)
     .hint("rebalance", "event_date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy("event_date")
     .parquet(path))


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Read the enriched dataset back in its stored column order."""
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def late_arrivals(event_files: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Typed events dated at least one day before the date in their file name."""
    ev = events_with_details(event_files, keys=keys or [])
    file_date = date_from_name(F.col("file_name"), "user_events_")
    days_late = F.datediff(file_date, F.col("event_date"))
    return (ev.select("file_name", "received_at", days_late.alias("days_late"))
            .where(F.col("days_late") >= 1)
            .groupBy("file_name", "days_late")
            .agg(F.count(F.lit(1)).alias("events"), F.max("received_at").alias("received_at")))


# --- jobs over a data folder ------------------------------------------------

def events_flatten_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_events(read_table(spark, data_dir, "event_files"))


def event_parse_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rejects(read_table(spark, data_dir, "event_files"))


def enrich_files(event_files: DataFrame, profile_lines: DataFrame, out_path: str,
                 quarantine_path: str) -> None:
    """The whole enrichment load: repair and type profiles, type events, give
    them ids, join, and write the dataset; untypable profile lines and
    events go to ``<quarantine_path>/profiles`` and ``/events``."""
    from switchyard.plans.profiles import PROFILE_COLUMNS, parse_profiles
    from switchyard.sinks.tables import append_table

    # parsed once, onto shared storage, for the job's three passes
    staging = Staging(event_files.sparkSession, "enrichment")
    parsed, people = staging.write(parse_elements(event_files)), staging.write(parse_profiles(profile_lines))
    append_table(people.where(F.col("reason").isNotNull())
                 .select("file_name", "line_no", "repaired", "reason"), f"{quarantine_path}/profiles")
    append_table(parsed.where(F.col("timestamp").isNull())
                 .select("file_name", "element_no", "timestamp_text"), f"{quarantine_path}/events")
    flat = assign_event_ids(with_flat_columns(parsed, detail_keys(parsed)))
    flat = flat.select("event_id", *FLAT_EVENT_COLUMNS)
    profiles = people.where(F.col("reason").isNull()).select(*PROFILE_COLUMNS)
    write_enriched(enrich(flat, profiles), out_path)
    staging.discard(parsed, people)


def events_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment load into a new folder and read the dataset back."""
    from switchyard.session import work_dir
    root = work_dir(spark, "events")
    enrich_files(read_table(spark, data_dir, "event_files"),
                 read_table(spark, data_dir, "profile_lines"),
                 f"{root}/enriched", f"{root}/quarantine")
    return read_enriched(spark, f"{root}/enriched")


def late_event_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, data_dir, "event_files"))
