"""Replacing resent files and erasing subscribers, against plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from switchyard.plans import corrections as co
from switchyard.plans.cdr_load import classify_lines
from switchyard.schemas import LINES_SCHEMA, TRAFFIC_COLUMNS
from switchyard.session import table_name
from switchyard.sinks.catalog import location, replace_rows
from switchyard.sources.tables import read_table


def _rows(df):
    return Counter(map(repr, map(tuple, df.collect())))


def _newest(batches):
    """The name of each file's delivery that counts: of the last batch, then resent most often."""
    newest = {}
    for number, names in enumerate(batches):
        for name in names:
            stem, times = name.removesuffix(".csv"), 0
            while name.endswith(".csv") and stem.endswith("_resend"):
                stem, times = stem.removesuffix("_resend"), times + 1
            newest[stem] = max(newest.get(stem, (0, 0, "")), (number, times, name))
    return {name for _, _, name in newest.values()}


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_resends_replace_first_deliveries(spark, request, which):
    folder = request.getfixturevalue(which)
    tables = [read_table(spark, folder, name).select(LINES_SCHEMA.fieldNames()) for name in ("cdr_lines", "cdr_resends")]
    count = _newest([{row[0] for row in table.select("file_name").distinct().collect()} for table in tables])
    accepted = classify_lines(tables[0].union(tables[1])).where("outcome = 'accepted'")
    want = accepted.where(accepted.file_name.isin(*count)).select("file_name", "line_no", *TRAFFIC_COLUMNS)
    assert _rows(co.traffic_apply_resends_job(spark, folder)) == _rows(want)


def test_loading_again_changes_nothing(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "cdr_lines").select(LINES_SCHEMA.fieldNames())
    first = lines.select("file_name").orderBy("file_name").first()[0]
    one = lines.where(lines.file_name == first)
    table = table_name(scratch)
    co.load_deliveries(spark, lines, table, scratch, f"{scratch}/quarantine")
    loaded = _rows(spark.table(table))
    co.load_deliveries(spark, one, table, scratch, f"{scratch}/quarantine")
    assert _rows(spark.table(table)) == loaded
    co.load_deliveries(spark, one.where("line_no = 1"), table, scratch, f"{scratch}/quarantine")  # resent without records
    assert _rows(spark.table(table)) == Counter({row: n for row, n in loaded.items() if f"'{first}'" not in row})


@pytest.mark.parametrize("numbers", [[989129999999], [989129999999, None, 1, 1], []])
def test_subscribers_are_forgotten(spark, odd_dir, numbers):
    traffic = read_table(spark, odd_dir, "sub_traffic")
    some = [row[0] for row in traffic.select("callee_msisdn").where("callee_msisdn is not null").limit(3).collect()]
    gone = set(numbers + some if numbers else []) - {None}
    listed = spark.createDataFrame([(number,) for number in [*numbers, *(some if numbers else [])]], "msisdn long")
    want = [(*row[:2], None if row[2] in gone else row[2], *row[3:]) for row in traffic.collect() if row[1] not in gone]
    got = co.without_subscribers(traffic, listed)
    assert got.columns == traffic.columns and _rows(got) == Counter(map(repr, want))


def test_erasure_replaces_the_table(spark, odd_dir, scratch):
    traffic, table = read_table(spark, odd_dir, "sub_traffic"), table_name(scratch)
    listed = spark.createDataFrame([(989129999999,), (5,)], "msisdn long")
    replace_rows(traffic, table, scratch)
    first = location(spark, table)
    assert co.erase_subscribers(spark, listed, table, scratch) == first != location(spark, table)
    left = _rows(spark.table(table))
    assert left == _rows(co.without_subscribers(traffic, listed)) and "989129999999" not in repr(left)
    co.erase_subscribers(spark, listed, table, scratch)
    assert _rows(spark.table(table)) == left
