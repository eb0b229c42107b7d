"""Corrections to the loaded traffic table: files delivered again, and subscribers to be forgotten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.plans.cdr_load import ACCEPTED, classify_lines, rejected_lines
from switchyard.schemas import LINES_SCHEMA, TRAFFIC_COLUMNS
from switchyard.session import table_name, work_dir
from switchyard.sinks.catalog import location, replace_partitions, replace_rows
from switchyard.sinks.tables import append_table
from switchyard.sources.tables import read_table
from switchyard.staging import Staging

#: Deliveries are kept by the day in their file's name; names without one share a partition.
DAY, NO_DAY = "delivery_day", "unknown"


def first_name(file_name: Column) -> Column:
    """The name under which a resent file came first."""
    return F.regexp_replace(file_name, r"(_resend)+\.csv\z", ".csv")


def _delivery_day(file_name: Column) -> Column:
    day = F.regexp_extract(file_name, r"\Acdr_([0-9]{8})_", 1)
    return F.when(day == "", NO_DAY).otherwise(day)


def load_deliveries(spark: SparkSession, lines: DataFrame, table: str, storage: str, quarantine_path: str) -> None:
    """Load delivered files into a catalog table that knows each record's file and line, replacing earlier deliveries.

    All that the table holds of a file goes when the file comes again, even if
    the new one is shorter or has no valid line. Of several deliveries of a file
    among ``lines`` only the one resent most often counts. Loading the same
    files again changes nothing in the table; bad lines are appended to the
    quarantine table each time.

    The table is partitioned by delivery day. A file and its resends share a
    day, so only the days with new files are rewritten, and every file's
    records change in one step.
    """
    staging = Staging(spark, "deliveries")
    name = F.col("file_name")
    files = lines.select("file_name").distinct().select(name, first_name(name).alias("_first"), _delivery_day(name).alias(DAY))
    newest = staging.write(files.groupBy("_first", DAY).agg(F.max_by("file_name", F.length("file_name")).alias("file_name")))
    days = sorted(row[0] for row in newest.select(DAY).distinct().collect())

    classified = staging.write(classify_lines(lines.join(newest.select("file_name"), "file_name", "left_semi")))
    columns = ["file_name", "line_no", *TRAFFIC_COLUMNS]
    rows = classified.where(F.col("outcome") == ACCEPTED).select(*columns, _delivery_day(name).alias(DAY))
    if spark.catalog.tableExists(table):
        held = spark.table(table).where(F.col(DAY).isin(days))
        again = newest.select("_first")
        rows = rows.unionByName(held.join(again, first_name(held["file_name"]) == again["_first"], "left_anti"))
    replace_partitions(rows, table, storage, DAY, days)
    append_table(rejected_lines(classified), quarantine_path)
    staging.discard(classified)


def without_subscribers(traffic: DataFrame, numbers: DataFrame) -> DataFrame:
    """``traffic`` without a trace of the numbers in column ``msisdn``.

    Records that a listed subscriber made go. Records that others made to one
    stay, with a null callee. All other rows stay as they are, repeated ones
    included.
    """
    listed = numbers.select(F.col("msisdn").alias("_erased")).where(F.col("_erased").isNotNull()).distinct()
    others = traffic.join(listed, traffic["caller_msisdn"] == listed["_erased"], "left_anti")
    called = listed.withColumnRenamed("_erased", "_called")
    callee = F.when(F.col("_called").isNull(), F.col("callee_msisdn")).alias("callee_msisdn")
    return others.join(called, others["callee_msisdn"] == called["_called"], "left").select(
        *(callee if name == "callee_msisdn" else name for name in traffic.columns))


def erase_subscribers(spark: SparkSession, numbers: DataFrame, table: str, storage: str) -> str:
    """Remove every trace of the listed numbers from a traffic table of the catalog, in one step.

    Returns the folder that held the table's rows until now. Erasure is only
    complete once the storage's owner has deleted it; this library deletes
    nothing that another run wrote. Fails if a listed number is still in the table.
    """
    before = location(spark, table)
    replace_rows(without_subscribers(spark.table(table), numbers), table, storage)
    stored = spark.table(table)
    held = stored.select(F.explode(F.array("caller_msisdn", "callee_msisdn")).alias("msisdn"))
    if not held.join(numbers, "msisdn", "left_semi").isEmpty():
        raise RuntimeError(f"{table} still holds numbers that were to be erased")
    return before


# --- jobs over a data folder ------------------------------------------------

def traffic_apply_resends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first deliveries, then the files that were sent again, and read the table back."""
    storage = work_dir(spark, "deliveries")
    table = table_name(storage)
    for name in ("cdr_lines", "cdr_resends"):
        lines = read_table(spark, data_dir, name).select(LINES_SCHEMA.fieldNames())
        load_deliveries(spark, lines, table, storage, f"{storage}/quarantine")
    return spark.table(table).select("file_name", "line_no", *TRAFFIC_COLUMNS)
