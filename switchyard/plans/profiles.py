"""User profiles: repair exported CSV lines, type them, quarantine the rest,
and keep one current profile per user.

The export tool wraps every line in double quotes and adds a byte-order mark
and CRLF endings; repair strips those from the line ends. Parsing is a
per-line projection, so profile files of any size split across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from switchyard.functions.text import csv_fields, strip_bom
from switchyard.operators.parallelism import spread
from switchyard.schemas import PROFILE_HEADER, PROFILE_SCHEMA
from switchyard.session import table_name, work_dir
from switchyard.sinks.catalog import catalog_table, replace_rows
from switchyard.sources.tables import read_table
from switchyard.staging import Staging

PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]
_DATE_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INT_FORM = r"\A[+-]?[0-9]+\z"


def repair_lines(lines: DataFrame) -> DataFrame:
    """``repaired``: a leading BOM removed from line 1, then every run of double
    quotes, carriage returns and line feeds removed from both ends. Inner
    text, including spaces at the ends, is kept."""
    text = F.when(F.col("line_no") == 1, strip_bom(F.col("line"))).otherwise(F.col("line"))
    return spread(lines, by=["file_name", "line_no"]).select("file_name", "line_no",
                                F.btrim(text, F.lit('"\r\n')).alias("repaired"))


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Every non-empty, non-header repaired line with its typed fields and the
    reason it cannot be typed (null when it can).

    Reasons, first match wins: ``field_count`` (not exactly four CSV fields),
    ``bad_user_id`` (not empty and not a base-10 integer within 32 bits),
    ``bad_date`` (not empty and not a real ``yyyy-MM-dd`` date).
    """
    repaired = repair_lines(lines).where(
        (F.col("repaired") != "") & (F.col("repaired") != PROFILE_HEADER))
    ok, fields = csv_fields(F.col("repaired"), 4)
    parsed = repaired.select("file_name", "line_no", "repaired", ok.alias("fields_ok"),
                             fields.alias("fields"))
    parsed = parsed.select("file_name", "line_no", "repaired", "fields_ok",
                           *[F.get(F.col("fields"), i).alias(f"f{i}") for i in range(4)])
    empty_to_null = {i: F.when(F.col(f"f{i}") != "", F.col(f"f{i}")) for i in range(4)}
    user_id = F.when(empty_to_null[0].rlike(_INT_FORM), empty_to_null[0].try_cast("int"))
    reg_date = F.when(empty_to_null[2].rlike(_DATE_FORM), empty_to_null[2].try_cast("date"))
    parsed = parsed.select(
        "file_name", "line_no", "repaired", "fields_ok",
        empty_to_null[0].alias("user_id_text"), empty_to_null[2].alias("date_text"),
        user_id.alias("user_id"), empty_to_null[1].alias("name"),
        reg_date.alias("registration_date"), empty_to_null[3].alias("location"))
    reason = (F.when(~F.col("fields_ok"), "field_count")
               .when(F.col("user_id_text").isNotNull() & F.col("user_id").isNull(), "bad_user_id")
               .when(F.col("date_text").isNotNull() & F.col("registration_date").isNull(), "bad_date"))
    return parsed.withColumn("reason", reason).drop("user_id_text", "date_text", "fields_ok")


def typed_profiles(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Typed profiles: one row per typable line, no deduplication."""
    cols = (["file_name", "line_no"] if keep_position else []) + PROFILE_COLUMNS
    return parse_profiles(lines).where(F.col("reason").isNull()).select(*cols)


def profile_rejects(lines: DataFrame) -> DataFrame:
    """The quarantine of the profile load: untypable lines with their reason."""
    return parse_profiles(lines).where(F.col("reason").isNotNull()) \
        .select("file_name", "line_no", "repaired", "reason")


def load_profiles(spark: SparkSession, lines: DataFrame, table_path: str,
                  quarantine_path: str) -> int:
    """Append typed profiles to a table and untypable lines, with their
    reason, to a quarantine table; returns the number of typed rows."""
    from pyspark.sql import Observation

    from switchyard.sinks.tables import append_table

    staging = Staging(spark, "profiles")
    parsed = staging.write(parse_profiles(lines))
    observation = Observation("profile_load")
    typed = (parsed.where(F.col("reason").isNull()).select(*PROFILE_COLUMNS)
             .observe(observation, F.count(F.lit(1)).alias("typed")))
    append_table(typed, table_path)
    append_table(parsed.where(F.col("reason").isNotNull())
                 .select("file_name", "line_no", "repaired", "reason"), quarantine_path)
    staging.discard(parsed)
    return int(observation.get["typed"])


def duplicate_users(profiles: DataFrame) -> DataFrame:
    """Users listed more than once, with the number of distinct locations."""
    return (profiles.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("profile_rows"),
                 F.count_distinct("location").alias("locations"))
            .where(F.col("profile_rows") >= 2))


def current_profiles(positioned: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per user: the listing from the greatest file name, then line.

    ``max_by`` over a (file_name, line_no) struct is an ordinary aggregate with
    a partial step, so a user listed many times never needs a sort of its
    rows.
    """
    position = F.struct(F.col("file_name"), F.col("line_no"))
    carried = ["file_name", "line_no"] + PROFILE_COLUMNS[1:]
    latest = F.max_by(F.struct(*carried), position)
    current = (positioned.where(F.col("user_id").isNotNull())
               .groupBy("user_id").agg(latest.alias("p"))
               .select("user_id", "p.*"))
    cols = (["file_name", "line_no"] if keep_position else []) + PROFILE_COLUMNS
    return current.select(*cols)


def upsert_profiles(spark: SparkSession, positioned: DataFrame, table: str, storage: str) -> DataFrame:
    """Upsert profile rows into a catalog table keyed by ``user_id``, whose rows are kept under ``storage``.

    New users are inserted and listed users replaced by their latest listing;
    applying the same rows again leaves the table unchanged. The table keeps
    each user's winning (file_name, line_no) so later upserts compare by
    position. Readers see either the old or the new table.
    """
    schema = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("line_no", T.LongType())] + PROFILE_SCHEMA.fields)
    existing = catalog_table(spark, table, schema)
    incoming = positioned.select(*schema.fieldNames())
    merged = current_profiles(existing.unionByName(incoming), keep_position=True)
    replace_rows(merged, table, storage)
    return spark.table(table).select(*PROFILE_COLUMNS)


# --- jobs over a data folder ------------------------------------------------

def profile_line_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_lines(read_table(spark, data_dir, "profile_lines"))


def profiles_typed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_profiles(read_table(spark, data_dir, "profile_lines"))


def profile_line_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_rejects(read_table(spark, data_dir, "profile_lines"))


def profile_duplicate_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_users(typed_profiles(read_table(spark, data_dir, "profile_lines")))


def profile_current_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all profile files into a new keyed profile table and read it back."""
    positioned = typed_profiles(read_table(spark, data_dir, "profile_lines"), keep_position=True)
    storage = work_dir(spark, "profiles")
    return upsert_profiles(spark, positioned, table_name(storage), storage)
