"""Readers for delivered files in a folder.

``read_lines`` splits large files. The other readers take files whole, one row
each (text source, ``wholetext``), so a file's lines are
always processed together, by one task and in one micro-batch of a stream.
That keeps per-file rules (the CSV header, line numbers) exact without any
join. The file name comes from a ``file_name=...`` folder when the landing
area is laid out that way, else from the file's own name; ``received_at`` is
the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions.text import strip_bom, strip_trailing_cr
from switchyard.staging import Staging

#: A stream takes files of any age; by default Spark skips those a week older than the newest.
ANY_AGE = "36500d"


def _shape(raw: DataFrame) -> DataFrame:
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    if "file_name" in raw.columns:
        name = F.coalesce(F.col("file_name").cast("string"), name)
    received = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return raw.select(name.alias("file_name"), received.alias("received_at"),
                      F.col("value").alias("body"))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, received_at, body for every file under ``folder``."""
    raw = spark.read.format("text").option("wholetext", "true").load(folder)
    return _shape(raw)


def stream_files(spark: SparkSession, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream: files are picked up as they arrive, oldest
    first, and each file is read whole within one micro-batch."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _shape(reader.load(folder))


def file_lines(files: DataFrame, header: str | None = None) -> DataFrame:
    """Cut file bodies into (file_name, line_no, line) rows.

    Lines keep their carriage returns, as the line tables do. A final empty
    piece after the last newline is not a line. With ``header`` the rows also
    carry ``header_ok``: whether the file's first line, without a byte-order
    mark and a carriage return, is exactly that header.
    """
    pieces = F.split(F.col("body"), "\n", -1)
    # everything per file is computed before the explode, so the generator
    # drops the body and the array instead of copying them into every line
    per_file = [F.col("file_name"), pieces.alias("_pieces"), F.size(pieces).alias("_n")]
    if header is not None:
        first: Column = strip_trailing_cr(strip_bom(F.get(pieces, 0)))
        per_file.append((first == header).alias("header_ok"))
    split = files.select(*per_file)
    keep = [c for c in split.columns if c != "_pieces"]
    # before a plain posexplode, Spark would filter on the array's size and split every body again for that
    exploded = split.select(*keep, F.posexplode_outer("_pieces").alias("_pos", "line"))
    kept = exploded.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("line") == "")))
    return kept.withColumn("line_no", (F.col("_pos") + 1).cast("long")) \
        .select("file_name", "line_no", "line", *(["header_ok"] if header is not None else []))


def read_lines(spark: SparkSession, folder: str, header: str | None = None) -> DataFrame:
    """(file_name, line_no, line) of every file under ``folder``, large files in several splits.

    The rows are those of ``file_lines``, ``header_ok`` included, but for a
    byte-order mark, which is gone; no file has to fit into a row. A line's
    number is its place in its split after the lines of the splits before it.
    The lines are staged before they are counted: Spark may cut a file anew each
    time it is read, for instance when executors have come or gone.
    """
    staging = Staging(spark, "lines")
    raw = staging.write(spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    in_file = Window.partitionBy("_path").orderBy("_start")
    first_line = F.when(F.col("_start") == 0, strip_trailing_cr(strip_bom(F.col("line"))))
    splits = (raw.groupBy("_path", "_start")
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"),
                   F.min_by(first_line, "_id").alias("_header"))
              .select("_path", "_start", "_first",
                      F.coalesce(F.sum("_lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                      .alias("_before"),
                      F.coalesce(F.first("_header").over(in_file) == header, F.lit(False)).alias("header_ok")))
    numbered = raw.join(staging.write(splits), ["_path", "_start"])
    return numbered.select(
        F.regexp_extract("_path", r"([^/]+)$", 1).alias("file_name"),
        (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line",
        *(["header_ok"] if header is not None else []))
