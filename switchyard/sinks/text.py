"""One text file from rows that many tasks hold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchyard.session import work_dir

#: The name under which Hadoop file systems say whether they can join files.
CAN_JOIN = "fs.capability.paths.concat"


def write_text_file(lines: DataFrame, path: str) -> None:
    """Write a sorted table of one text column as a single file, one line a row, in the table's order.

    All tasks write their own part of the file at once, beside ``path``. HDFS
    then joins the parts without moving their data. Storage that can't join
    files allows one writer a file, so there the parts are copied one after
    another, through a buffer of fixed size.
    """
    spark = lines.sparkSession
    conf, hadoop = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop
    target = hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    folder = hadoop.fs.Path(target.getParent(), work_dir(spark, "_parts").rsplit("/", 1)[1])
    lines.write.option("compression", "none").text(folder.toString())
    parts = sorted((status.getPath() for status in fs.listStatus(folder)
                    if status.getPath().getName().startswith("part-") and status.getLen() > 0), key=lambda part: part.getName())
    if parts and fs.hasPathCapability(target, CAN_JOIN):
        first, *others = parts
        if others:
            sources = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(others))
            for at, part in enumerate(others):
                sources[at] = part
            fs.concat(first, sources)
        fs.rename(first, target)
    else:
        out = fs.create(target, False)
        for part in parts:
            source = fs.open(part)
            hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            source.close()
        out.close()
    fs.delete(folder, True)
