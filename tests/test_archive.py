"""Merging deliveries into one CSV file and loading it in splits."""

from __future__ import annotations

from collections import Counter

import pytest

from switchyard.plans.archive import load_archive, traffic_archive_load_job, write_archive
from switchyard.plans.cdr_load import line_outcomes, load_with_report, traffic_ingest_job
from switchyard.schemas import CDR_HEADER, TRAFFIC_COLUMNS
from switchyard.sources.tables import read_table


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_same_rows_as_the_load_of_single_files(spark, request, which):
    folder = request.getfixturevalue(which)
    got = traffic_archive_load_job(spark, folder)
    assert got.columns == ["line_no", *TRAFFIC_COLUMNS]
    assert got.select("line_no").distinct().count() == got.count()
    assert Counter(map(tuple, got.drop("line_no").collect())) == Counter(map(tuple, traffic_ingest_job(spark, folder).collect()))


def test_line_numbers_lead_back_whatever_the_split(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "cdr_lines").repartition(7)
    path = f"{scratch}/merged.csv"
    write_archive(lines, path)

    # the same file, put together by hand
    files: dict[str, dict[int, str]] = {}
    for row in lines.collect():
        files.setdefault(row.file_name, {})[row.line_no] = row.line
    text = [CDR_HEADER]
    for _, of_file in sorted(files.items(), key=lambda item: item[0].encode()):
        if of_file[1].removeprefix("﻿").removesuffix("\r") == CDR_HEADER:
            text += [of_file[number] for number in sorted(of_file)[1:]]
    with open(path.removeprefix("file:"), newline="\n", encoding="utf-8") as file:
        assert file.read() == "".join(f"{line}\n" for line in text)

    results, size = [], "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        for number, split in enumerate(["3000", "50000", before]):
            spark.conf.set(size, split)
            table, rejects = f"{scratch}/{number}", f"{scratch}/{number}-rejects"
            counts = load_archive(spark, path, table, rejects)
            loaded = spark.read.parquet(table).collect()
            rejected = spark.read.parquet(rejects).collect()
            assert counts == {"accepted": len(loaded), "dropped": sum(row.outcome == "dropped" for row in rejected),
                              "quarantined": sum(row.outcome == "quarantined" for row in rejected)}
            assert all(text[row.line_no - 1] == row.line for row in rejected)
            assert all(str(row.caller_msisdn) in text[row.line_no - 1] or not text[row.line_no - 1].isascii()
                       for row in loaded)
            results.append(Counter(map(repr, loaded + rejected)))
    finally:
        spark.conf.set(size, before)
    assert results[0] == results[1] == results[2]


def test_report_agrees_with_the_table(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "cdr_lines")
    table, rejects = f"{scratch}/traffic", f"{scratch}/rejects"
    read_table(spark, data_dir, "sub_traffic").write.parquet(table)
    stored = spark.read.parquet(table).count()
    outcomes = Counter(row.outcome for row in line_outcomes(lines).collect())
    for loads in (0, 1):
        report = load_with_report(spark, lines, table, rejects).first()
        before = stored + loads * outcomes["accepted"]
        assert tuple(report) == (outcomes.total(), outcomes["accepted"], outcomes["dropped"], outcomes["quarantined"],
                                 before, before + outcomes["accepted"])
    nothing = load_with_report(spark, lines.where("line_no < 0"), f"{scratch}/new", rejects).first()
    assert tuple(nothing) == (0, 0, 0, 0, 0, 0)
