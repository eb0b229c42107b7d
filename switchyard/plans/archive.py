"""One CSV file that holds the call records of many deliveries, written and loaded.

An archive can be far larger than a machine's memory. It is written by many
tasks at once and read in splits, so its size only decides how many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.plans.cdr_load import headed_files, ingest_lines
from switchyard.schemas import CDR_HEADER
from switchyard.session import work_dir
from switchyard.sinks.text import write_text_file
from switchyard.sources.files import read_lines
from switchyard.sources.tables import read_table


def write_archive(lines: DataFrame, path: str) -> None:
    """Merge delivered call-record files into one CSV file: the header, then each file's lines in order.

    Files follow each other by name. Lines keep their text, blank ones and
    carriage returns included. Files without the standard header stay out, as
    their columns may mean something else.
    """
    spark = lines.sparkSession
    body = lines.where(F.col("line_no") > 1).join(headed_files(lines), "file_name", "left_semi")
    header = spark.createDataFrame([(None, 1, CDR_HEADER)], "file_name string, line_no long, line string")
    merged = header.union(body.select("file_name", "line_no", "line"))
    write_text_file(merged.orderBy(F.asc_nulls_first("file_name"), "line_no").select("line"), path)


def load_archive(spark: SparkSession, path: str, table_path: str, quarantine_path: str) -> dict[str, int]:
    """Load one call-record CSV file of any length; returns the number of lines by outcome.

    The rules are those of every load. The table's ``line_no`` and that of the
    quarantine table is the line's place in the file, however it was split.
    """
    return ingest_lines(spark, read_lines(spark, path, CDR_HEADER), table_path, quarantine_path, with_line_no=True)


def traffic_archive_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delivered files into an archive, load it and read the table back."""
    root = work_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "cdr_lines"), f"{root}/archive.csv")
    load_archive(spark, f"{root}/archive.csv", f"{root}/traffic", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/traffic")
