"""Validate, type and load raw call-record CSV lines into the traffic table.

Input is a table of text lines, one row per line of a delivered CSV file
(``file_name``, ``line_no``, ``line``). Every line is classified in one
projection: an ordered chain of rules gives its outcome (accepted, dropped,
quarantined) and the first rule it breaks. Accepted lines are typed into the
traffic table's schema and appended to it; the rest go to a quarantine table.

The only join is with the files whose header is right, one row per file. That
list is written down first, so Spark knows its size and need not shuffle the
lines for it. Lines of one file are never gathered into one task, so a huge
file splits like any other input.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.functions.text import (BOM, ascii_digits, csv_fields, is_decimal_text,
                                       is_digits, is_integer_text, strip_bom,
                                       strip_trailing_cr)
from switchyard.functions.timestamps import date_from_name, parse_space_timestamp
from switchyard.operators.parallelism import spread
from switchyard.schemas import CDR_HEADER, LINES_SCHEMA, TRAFFIC_COLUMNS, TRAFFIC_SCHEMA
from switchyard.session import work_dir
from switchyard.sinks.catalog import add_rows
from switchyard.sinks.tables import append_table, ensure_table
from switchyard.sources.tables import read_table
from switchyard.staging import Staging

logger = logging.getLogger(__name__)

ACCEPTED, DROPPED, QUARANTINED = "accepted", "dropped", "quarantined"

# Rules whose failure silently drops a line, in the order they are applied.
DROP_RULES = ["missing_caller", "bad_event_type", "missing_duration",
              "missing_volume", "bad_caller", "missing_callee", "bad_callee"]
# Rules whose failure quarantines a line.
QUARANTINE_RULES = ["bad_header", "malformed", "bad_timestamp", "bad_number",
                    "bad_measure", "bad_flag", "city_too_long"]

EVENT_TYPES = ["voice", "sms", "data"]
MAX_CITY_CHARS = 64
INT32_MIN, INT32_MAX = -2147483648, 2147483647
_INF = float("inf")


def frame_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without a leading byte-order mark (line 1) and
    without the carriage return of a CRLF ending."""
    text = F.when(F.col("line_no") == 1, strip_bom(F.col("line"))).otherwise(F.col("line"))
    return lines.withColumn("text", strip_trailing_cr(text))


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: BOM, CRLF framing, header match and count of data lines.

    One grouped aggregate over the lines (partial aggregation first, so a
    large file costs one small row per map task).
    """
    framed = frame_lines(lines)
    first = F.col("line_no") == 1
    return framed.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(first, F.col("line").startswith(BOM))), F.lit(False)).alias("has_bom"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.coalesce(F.max(F.when(first, F.col("text") == CDR_HEADER)), F.lit(False)).alias("header_ok"),
        F.count_if((F.col("line_no") > 1) & (F.col("text") != "")).alias("data_lines"),
    )


def headed_files(lines: DataFrame) -> DataFrame:
    """(file_name, header_ok): the files whose first line is the standard header, written down."""
    headed = (frame_lines(lines.where(F.col("line_no") == 1)).where(F.col("text") == CDR_HEADER)
              .select("file_name", F.lit(True).alias("header_ok")).distinct())
    return Staging(lines.sparkSession, "headers").write(headed)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_INF))


def _measure(text: Column) -> Column:
    """A decimal number as a double, else null. Most records have a measure of plain 0, which needs no pattern."""
    return F.when(text == "0", 0.0).when(is_decimal_text(text), text.try_cast("double"))


def classify_lines(lines: DataFrame, allow_missing_callee: bool = False) -> DataFrame:
    """Every non-blank data line with its outcome, reason and typed values.

    Columns: ``file_name``, ``line_no``, ``line`` (the raw text), ``outcome``,
    ``reason`` and the ten traffic columns (typed values are meaningful only for accepted lines).
    Rules, first match wins: a file whose line 1 is not the standard header
    quarantines all its lines; a line without exactly ten CSV fields is
    malformed; then the drop rules (missing or bad caller, event type,
    required measure, callee); then the typing rules (timestamp, 64-bit
    numbers, finite measures and a 32-bit cost, integer flag, city length).
    With ``allow_missing_callee`` an empty callee loads as null instead of
    dropping the line. When ``lines`` already carries ``header_ok`` (lines
    cut from whole files, as in a stream) the per-file header join is skipped.
    """
    framed = frame_lines(spread(lines, by=["file_name", "line_no"]))
    body = framed.where((F.col("line_no") > 1) & (F.col("text") != ""))
    if "header_ok" not in lines.columns:
        body = body.join(headed_files(lines), "file_name", "left")

    ok, fields = csv_fields(F.col("text"), 10)
    body = body.select("file_name", "line_no", "line", "header_ok",
                       ok.alias("fields_ok"), fields.alias("f"))
    names = ["ts", "caller", "callee", "event_type", "caller_city", "callee_city", "dur", "vol", "cost", "roam"]
    body = body.select("file_name", "line_no", "line", "header_ok", "fields_ok",
                       *(F.get(F.col("f"), i).alias(name) for i, name in enumerate(names)))
    # columns of their own, so that each is made once however often it is used below
    body = body.select("*", *(ascii_digits(F.col(name)).alias(f"{name}_d")
                              for name in ("ts", "caller", "callee", "dur", "vol", "cost", "roam")))
    body = body.select(
        "*", parse_space_timestamp(F.col("ts_d")).alias("timestamp"),
        *(_measure(F.col(f"{name}_d")).alias(f"{name}_x") for name in ("dur", "vol", "cost")))
    c = F.col
    caller_l = c("caller_d").try_cast("long")
    callee_l = c("callee_d").try_cast("long")
    callee_empty = c("callee") == ""
    cost_trunc = F.when(c("cost_x") >= 0, F.floor(c("cost_x"))).otherwise(F.ceil(c("cost_x")))
    measures_ok = (_finite(c("dur_x")) & _finite(c("dur_x").cast("float"))
                   & _finite(c("vol_x")) & _finite(c("vol_x").cast("float"))
                   & _finite(c("cost_x"))
                   & (c("cost_x") > INT32_MIN - 1) & (c("cost_x") < INT32_MAX + 1))

    rules = F.when(~F.coalesce(c("header_ok"), F.lit(False)), "bad_header") \
        .when(~c("fields_ok"), "malformed") \
        .when(c("caller") == "", "missing_caller") \
        .when(~c("event_type").isin(*EVENT_TYPES), "bad_event_type") \
        .when((c("event_type") == "voice") & (c("dur") == ""), "missing_duration") \
        .when((c("event_type") == "data") & (c("vol") == ""), "missing_volume") \
        .when(~is_digits(c("caller_d")), "bad_caller")
    if not allow_missing_callee:
        rules = rules.when(callee_empty, "missing_callee")
    rules = rules \
        .when(~callee_empty & ~is_digits(c("callee_d")), "bad_callee") \
        .when(c("timestamp").isNull(), "bad_timestamp") \
        .when(caller_l.isNull() | (~callee_empty & callee_l.isNull()), "bad_number") \
        .when(~measures_ok, "bad_measure") \
        .when(~(c("roam_d").isin("0", "1") | is_integer_text(c("roam_d"))), "bad_flag") \
        .when((F.length(c("caller_city")) > MAX_CITY_CHARS)
              | (F.length(c("callee_city")) > MAX_CITY_CHARS), "city_too_long")

    # exploded, so that a filter on the outcome stays above the rules; below them it would apply each rule again
    classified = body.select("*", F.explode(F.array(rules)).alias("reason"))
    outcome = (F.when(c("reason").isNull(), ACCEPTED)
                .when(c("reason").isin(*DROP_RULES), DROPPED)
                .otherwise(QUARANTINED))
    return classified.select(
        "file_name", "line_no", "line", outcome.alias("outcome"), "reason",
        c("timestamp"),
        caller_l.alias("caller_msisdn"),
        F.when(~callee_empty, callee_l).alias("callee_msisdn"),
        c("event_type"), c("caller_city"), c("callee_city"),
        c("dur_x").cast("float").alias("duration"),
        c("vol_x").cast("float").alias("volume"),
        F.when(c("reason").isNull(), cost_trunc.try_cast("int")).alias("cost"),
        ((c("roam_d") != "0") & ~c("roam_d").rlike(r"\A[+-]?0+\z")).alias("is_roaming"),
    )


def line_outcomes(lines: DataFrame) -> DataFrame:
    """file_name, line_no, outcome, reason for every non-blank data line."""
    return classify_lines(lines).select("file_name", "line_no", "outcome", "reason")


def accepted_records(classified: DataFrame) -> DataFrame:
    """The typed traffic rows of accepted lines."""
    return classified.where(F.col("outcome") == ACCEPTED).select(*TRAFFIC_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Dropped and quarantined lines with their reason and original text."""
    return (classified.where(F.col("outcome") != ACCEPTED)
            .select("file_name", "line_no", "outcome", "reason", "line"))


def reject_summary(lines: DataFrame) -> DataFrame:
    """Lines per file, outcome and reason: the load's audit report."""
    return line_outcomes(lines).groupBy("file_name", "outcome", "reason") \
        .agg(F.count(F.lit(1)).alias("lines"))


def late_records(lines: DataFrame) -> DataFrame:
    """Accepted records dated at least one day before their file's delivery day."""
    accepted = classify_lines(lines).where(F.col("outcome") == ACCEPTED)
    delivery = date_from_name(F.col("file_name"), "cdr_")
    days_late = F.datediff(delivery, F.to_date(F.col("timestamp")))
    return (accepted.select("file_name", days_late.alias("days_late"))
            .where(F.col("days_late") >= 1)
            .groupBy("file_name", "days_late").agg(F.count(F.lit(1)).alias("records")))


def ingest_lines(spark: SparkSession, lines: DataFrame, table_path: str,
                 quarantine_path: str, allow_missing_callee: bool = False,
                 with_line_no: bool = False) -> dict[str, int]:
    """Load raw CSV lines into the traffic table; returns the number of lines by outcome.

    Creates the table when absent, appends the accepted rows (no
    deduplication: the table has no key, so loading a file twice appends its
    rows twice) and appends dropped and quarantined lines, with file, line
    number and reason, to the quarantine table. ``with_line_no`` gives the
    table a first column ``line_no`` that leads back to the file. The
    classified lines are staged on shared storage, so both writes and the
    counts share one pass over the input, and a repeated task counts once.
    """
    origin = LINES_SCHEMA["line_no"]
    schema = T.StructType([*([T.StructField(origin.name, origin.dataType)] if with_line_no else []), *TRAFFIC_SCHEMA])
    ensure_table(spark, table_path, schema)
    staging = Staging(spark, "classified")
    classified = staging.write(classify_lines(lines, allow_missing_callee))
    counts = {outcome: 0 for outcome in (ACCEPTED, DROPPED, QUARANTINED)}
    counts |= {row["outcome"]: row["count"] for row in classified.groupBy("outcome").count().collect()}
    append_table(classified.where(F.col("outcome") == ACCEPTED).select(schema.fieldNames()), table_path)
    append_table(rejected_lines(classified), quarantine_path)
    staging.discard(classified)
    logger.info("lines loaded: %s", counts)
    return counts


def load_with_report(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load raw CSV lines and return one row that reconciles the load with the table.

    ``lines``, ``accepted``, ``dropped`` and ``quarantined`` count the input;
    ``rows_before`` and ``rows_after`` count the rows stored in the table. The
    load fails if the table did not grow by the accepted lines, as when another
    writer came between or a file was lost.
    """
    ensure_table(spark, table_path, TRAFFIC_SCHEMA)
    before = spark.read.parquet(table_path).count()
    counts = ingest_lines(spark, lines, table_path, quarantine_path)
    after = spark.read.parquet(table_path).count()
    if after != before + counts[ACCEPTED]:
        raise RuntimeError(f"{table_path} went from {before} to {after} rows, but {counts[ACCEPTED]} lines were accepted")
    row = (sum(counts.values()), counts[ACCEPTED], counts[DROPPED], counts[QUARANTINED], before, after)
    return spark.createDataFrame([row], "lines long, accepted long, dropped long, quarantined long, "
                                        "rows_before long, rows_after long")


# --- jobs over a data folder ------------------------------------------------

def cdr_line_outcomes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_outcomes(read_table(spark, data_dir, "cdr_lines"))


def cdr_header_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_check(read_table(spark, data_dir, "cdr_lines"))


def traffic_reject_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reject_summary(read_table(spark, data_dir, "cdr_lines"))


def late_cdr_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_records(read_table(spark, data_dir, "cdr_lines"))


def _ingest_job(spark: SparkSession, data_dir: str, allow_missing_callee: bool) -> DataFrame:
    root = work_dir(spark, "traffic-load")
    table, quarantine = f"{root}/traffic", f"{root}/quarantine"
    ingest_lines(spark, read_table(spark, data_dir, "cdr_lines"), table, quarantine,
                 allow_missing_callee=allow_missing_callee)
    return spark.read.parquet(table)


def traffic_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw call-record lines into a new traffic table and read it back."""
    return _ingest_job(spark, data_dir, allow_missing_callee=False)


def traffic_ingest_keep_empty_callee_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the standard load, but records with an empty callee load with a null one."""
    return _ingest_job(spark, data_dir, allow_missing_callee=True)


def new_records(candidates: DataFrame, table: DataFrame) -> DataFrame:
    """Distinct candidate rows that the table does not already hold.

    Candidates have a timestamp, so of the table only the days that occur
    among them are compared. ``EXCEPT DISTINCT`` compares all ten columns with
    nulls equal, planned as one anti-join on all columns after a distinct.
    """
    day = F.to_date("timestamp")
    days = candidates.select(day.alias("_day")).distinct()
    held = table.join(days, F.to_date(table["timestamp"]) == days["_day"], "left_semi")
    return candidates.select(*TRAFFIC_COLUMNS).subtract(held.select(*TRAFFIC_COLUMNS))


def merge_new_records(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Insert the accepted records of ``lines`` that a catalog table lacks;
    returns the inserted rows.

    Running the merge again inserts nothing, or after a run that was stopped,
    what is still missing.
    """
    staging = Staging(spark, "merge")
    # staged before the accepted lines are picked: a filter on the outcome would apply every rule a second time
    classified = staging.write(classify_lines(lines).select("outcome", *TRAFFIC_COLUMNS))
    inserted = add_rows(new_records(accepted_records(classified), spark.table(table)), table)
    staging.discard(classified)
    return inserted


def traffic_quarantine_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped or quarantined raw line with its reason and original
    text, as the load's quarantine table holds them, for inspection and replay."""
    return rejected_lines(classify_lines(read_table(spark, data_dir, "cdr_lines")))


# --- resends ----------------------------------------------------------------

def compare_resends(lines: DataFrame) -> DataFrame:
    """For every file that arrived again as ``..._resend.csv``: its data lines,
    the first delivery's, and how many the two have in common.

    Lines compare exactly, but for carriage returns at their end; headers and
    empty lines don't count, nor does the order. Each distinct line is first
    counted per delivery, so no file is ever gathered in one place. Resends
    without a first delivery are left out. A resend that was itself sent again
    is compared twice, once with each of the two.
    """
    text = F.rtrim("line", F.lit("\r"))
    name = F.col("file_name")
    as_original = F.struct(name.alias("original_file"), F.lit(False).alias("again"))
    as_resend = F.struct(F.regexp_replace(name, r"_resend\.csv\z", ".csv").alias("original_file"), F.lit(True).alias("again"))
    roles = F.when(name.endswith("_resend.csv"), F.array(as_original, as_resend)).otherwise(F.array(as_original))
    rows = lines.select(F.explode(roles).alias("_role"), text.alias("text"), F.col("line_no")).select(
        "_role.*", "text", ((F.col("line_no") > 1) & (F.col("text") != "")).alias("is_data"))
    deliveries = (rows.groupBy("original_file").agg(F.bool_or("again").alias("resent"), F.bool_or(~F.col("again")).alias("sent"))
                  .where("resent and sent").select("original_file"))
    first, second = F.count_if(~F.col("again")), F.count_if(F.col("again"))
    per_line = (rows.where("is_data").groupBy("original_file", "text").agg(first.alias("first"), second.alias("second")))
    counts = per_line.groupBy("original_file").agg(
        F.sum("first").alias("original_lines"), F.sum("second").alias("resend_lines"),
        F.sum(F.least("first", "second")).alias("common_lines"))
    found = deliveries.join(counts, "original_file", "left").na.fill(0)
    return found.select(
        F.regexp_replace("original_file", r"\.csv\z", "_resend.csv").alias("file_name"), "original_file",
        "original_lines", "resend_lines", "common_lines",
        ((F.col("original_lines") == F.col("common_lines")) & (F.col("resend_lines") == F.col("common_lines"))).alias("identical"))


def cdr_file_resend_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit files delivered twice before they load twice."""
    columns = ["file_name", "line_no", "line"]
    return compare_resends(read_table(spark, data_dir, "cdr_lines").select(columns)
                           .union(read_table(spark, data_dir, "cdr_resends").select(columns)))
